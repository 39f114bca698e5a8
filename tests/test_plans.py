"""Physical plans: no Python UDF, no cartesian product, filters reach the scan,
and dense ids never funnel a large table through one partition."""

import pytest

from motorlake.operators.normalize import build_all, normalization_keys, published_columns, weighted_sales
from motorlake.operators import reports as R
from motorlake.operators.parse import parse_staging
from motorlake.operators.repair import judge_feed
from motorlake.plans import jobs, upkeep
from motorlake.session import enough_partitions, materialize
from motorlake.sources.tables import read_staging
from tests.conftest import sf_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [
    "parse_staging", "avg_price_by_brand_year", "avg_price_by_brand_year_from_staging", "cars_per_customer",
    "list_price_range_by_origin_from_staging", "audit_published_tables", "quarantine_staging_rows",
    "dropped_sales_report", "collapsed_purchases_report", "approx_distinct_buyers_by_brand",
])
def test_no_python_and_no_cartesian(spark, name):
    plan = _plan(getattr(jobs, f"{name}_job")(spark, sf_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name}: {bad}"


def test_filters_pushed_to_scan(spark):
    prefix = _plan(jobs.count_customers_by_prefix_job(spark, sf_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(phone), StringStartsWith(phone,+1)]" in prefix
    month = _plan(jobs.avg_price_by_month_job(spark, sf_dir("sf0.001")))
    assert "GreaterThanOrEqual(sale_date,2022-01-01)" in month and "LessThan(sale_date,2023-01-01)" in month


def test_column_pruning(spark):
    plan = _plan(jobs.count_customers_by_prefix_job(spark, sf_dir("sf0.001")))
    assert "ReadSchema: struct<phone:string>" in plan


def test_ids_without_single_partition_window(spark):
    plan = _plan(jobs.build_sales_job(spark, sf_dir("sf0.001")))
    assert "SinglePartition" not in plan and "Window" not in plan


def test_sales_are_stored_by_ids(spark):
    raw = read_staging(spark, f"{sf_dir('sf0.001')}/staging_sales.parquet")
    stored = spark.read.parquet(*published_columns(build_all(parse_staging(raw)))["sales"].inputFiles()).columns
    assert {"model_id", "customer_id", "color_id"} <= set(stored)
    assert not {"brand_name", "model_name", "color_name", "last_name", "phone"} & set(stored)


def test_purchases_are_compared_after_their_shuffle(spark):
    raw = read_staging(spark, f"{sf_dir('sf0.001')}/staging_sales.parquet")
    plan = _plan(normalization_keys(parse_staging(raw), kinds=["sale"], store=False))
    assert plan.count("Exchange") == 1 and "HashAggregate" in plan[:plan.index("Exchange")]
    assert "HashAggregate" not in plan[plan.index("Exchange"):]


def test_purchases_are_not_shuffled_by_brand(spark):
    purchases = spark.sql("select string(id % 3) as brand_name, string(id) as phone, id as price from range(9)")
    brands, customers = purchases.select("brand_name").distinct(), purchases.select("phone")
    rows = weighted_sales(purchases, brands.unionByName(brands), customers)
    assert {r["times"] for r in rows.collect()} == {2}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin [brand_name" in _plan(weighted_sales(purchases, brands, customers))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_audit_groups_ids_without_their_rows(spark):
    plan = _plan(jobs.audit_published_tables_job(spark, sf_dir("sf0.001")))
    grouped = [line for line in plan.splitlines() if "HashAggregate(keys=[sale_id" in line or "HashAggregate(keys=[_id" in line]
    assert grouped and not any("price" in line or "length" in line for line in grouped)


def test_only_repeated_feed_rows_are_shuffled(spark):
    plan = _plan(judge_feed(read_staging(spark, f"{sf_dir('sf0.001')}/staging_sales.parquet")))
    assert not [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "person_name" in line]


def test_previewed_sales_are_grouped_once(spark):
    plan = _plan(upkeep.preview_refresh_changes_job(spark, sf_dir("sf0.001")))
    assert "HashAggregate(keys=[brand_name" in plan


def test_partitions_grow_with_rows(spark):
    assert enough_partitions(materialize(spark.range(1000)), rows_each=10) == 100
    bought = spark.sql("""select id as customer_id, 1 as model_id, 1 as color_id, id as price, 0 as discount, date_add(date'2024-01-01', int(id)) as sale_date, id as sale_id,
        'A' as brand_name, 'B' as model_name, 'C' as first_name, 'D' as last_name from range(9)""")
    assert ", 77)" in _plan(R.brand_transitions(bought, 77))
    assert ", 77)" in _plan(R.cars_per_customer(bought, ["customer_id"], 77))
