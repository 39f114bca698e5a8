"""Batch jobs over a folder that holds the staging feed and the published tables.

Each function takes ``(spark, data_dir)`` and returns a DataFrame; nothing is
collected. ``data_dir`` holds ``staging_sales.parquet`` and the published tables
``brand_dim``, ``model_dim``, ``color_dim``, ``customer_dim`` and ``sale_facts``.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorlake.operators import audits as A
from motorlake.operators import diagnostics as D
from motorlake.operators import normalize as N
from motorlake.operators import reports as R
from motorlake.operators import merges as M
from motorlake.operators.denormalize import denormalize_sale_facts
from motorlake.operators.parse import parse_staging
from motorlake.plans import load as L
from motorlake.streaming import jobs as SJ
from motorlake.streaming.sightings import cast_failures, follow_cast_failures, follow_new_customers, new_customers
from motorlake.streaming.feed import table_stream
from motorlake.session import enough_partitions, new_run_id, scratch_path
from motorlake.sources.ingest import ingest_feed
from motorlake.sources.tables import PUBLISHED_FILES, read_published, read_staging, staging_path
from motorlake.sources.warehouse import Warehouse

#: The day on which the data was taken; later sales are in the future.
SNAPSHOT_DAY = dt.date(2025, 12, 31)


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_staging(read_staging(spark, staging_path(data_dir)))


def _pub(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_published(spark, data_dir, n) for n in names]


# ------------------------------------------------------------------ staging
def read_staging_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_staging(spark, staging_path(data_dir))


def parse_staging_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _parsed(spark, data_dir)


# ------------------------------------------------------------------ builds
def build_brands_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.build_dimensions(_parsed(spark, data_dir), ["brands"])["brands"]


def build_brands_v1_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.build_dimensions(_parsed(spark, data_dir), ["brands"], require_origin=True)["brands"]


def build_models_job(spark: SparkSession, data_dir: str, require_origin: bool = False) -> DataFrame:
    return N.build_dimensions(_parsed(spark, data_dir), ["brands", "models"], require_origin)["models"]


def build_models_v1_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_models_job(spark, data_dir, require_origin=True)


def build_colors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.build_dimensions(_parsed(spark, data_dir), ["colors"])["colors"]


def build_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.build_dimensions(_parsed(spark, data_dir), ["customers"])["customers"]


def number_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with ids 1..n in (phone, first_name, last_name) order, nulls last."""
    return build_customers_job(spark, data_dir)


def build_sales_job(spark: SparkSession, data_dir: str, require_origin: bool = False) -> DataFrame:
    return N.build_all(_parsed(spark, data_dir), require_origin).sales


def build_sales_v1_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_sales_job(spark, data_dir, require_origin=True)


def load_row_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the five built tables (natural-key rows: ids do not change counts)."""
    t = N.natural_tables(_parsed(spark, data_dir))
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in (("brands", t.brands), ("models", t.models), ("colors", t.colors),
                              ("customers", t.customers), ("sales", t.sales))]
    return reduce(DataFrame.unionByName, parts)


# ------------------------------------------------------------------ published reports
def denormalize_sale_facts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return denormalize_sale_facts(*_pub(spark, data_dir, "sales", "models", "brands", "colors", "customers"))


def _matched_pub(spark: SparkSession, data_dir: str, with_customers: bool = False) -> DataFrame:
    sales, models, brands, customers = _pub(spark, data_dir, "sales", "models", "brands", "customers")
    return R.matched_published(sales, models, brands, customers if with_customers else None)


def missing_consumption_pct_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.missing_consumption_pct(read_published(spark, data_dir, "models"))


def avg_price_by_brand_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.avg_price_by_brand_year(_matched_pub(spark, data_dir))


def avg_price_by_brand_year_v1_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.avg_price_by_brand_year(_matched_pub(spark, data_dir), apply_discount=True)


def avg_price_by_month_job(spark: SparkSession, data_dir: str, year: int = 2022) -> DataFrame:
    return R.avg_price_by_month(read_published(spark, data_dir, "sales"), year=year)


def avg_price_by_month_v1_job(spark: SparkSession, data_dir: str, year: int = 2022) -> DataFrame:
    return R.avg_price_by_month(read_published(spark, data_dir, "sales"), year, apply_discount=True)


def cars_per_customer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.cars_per_customer(_matched_pub(spark, data_dir, with_customers=True), ["customer_id"])


def list_price_range_by_origin_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.list_price_range_by_origin(_matched_pub(spark, data_dir))


def count_customers_by_prefix_job(spark: SparkSession, data_dir: str, prefix: str = "+1") -> DataFrame:
    return R.count_customers_by_prefix(read_published(spark, data_dir, "customers"), prefix)


def revenue_by_origin_and_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.revenue_by_origin_and_year(_matched_pub(spark, data_dir))


def brand_loyalty_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which brand customers buy next after each brand."""
    sales, models, brands, customers = (read_published(spark, data_dir, t) for t in ("sales", "models", "brands", "customers"))
    return R.brand_transitions(R.matched_published(sales, models, brands, customers), enough_partitions(sales))


def approx_list_price_quantiles_by_origin_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.approx_list_price_quantiles_by_origin(_matched_pub(spark, data_dir))


def approx_distinct_buyers_by_brand_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.approx_distinct_buyers_by_brand(_parsed(spark, data_dir))


# ------------------------------------------------------------------ reports from staging
def missing_consumption_pct_from_staging_job(spark: SparkSession, data_dir: str) -> DataFrame:
    keys = N.normalization_keys(_parsed(spark, data_dir), kinds=["brand", "model"], store=False)
    brands = keys.where("kind = 'brand'").select(*N.BRAND_KEY)
    model_keys = keys.where("kind = 'model'").select("brand_name", "model_name", "gasoline_consumption")
    return R.missing_consumption_pct(N.model_rows(model_keys, brands))


def avg_price_by_brand_year_from_staging_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.avg_price_by_brand_year(N.feed_purchases(_parsed(spark, data_dir)), times="times")


def avg_price_by_brand_year_v1_from_staging_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.avg_price_by_brand_year(N.feed_purchases(_parsed(spark, data_dir), require_origin=True), apply_discount=True, times="times")


def avg_price_by_month_from_staging_job(spark: SparkSession, data_dir: str, year: int = 2022) -> DataFrame:
    purchases = N.feed_purchases(_parsed(spark, data_dir), keep_sale=R.in_year(year))
    return R.avg_price_by_month(purchases, year, times="times")


def cars_per_customer_from_staging_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_staging_job(spark, data_dir)
    sales = N.natural_tables(parse_staging(raw)).sales
    return R.cars_per_customer(sales, ["first_name", "last_name", "phone"], enough_partitions(raw))


def list_price_range_by_origin_from_staging_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.list_price_range_from_feed(_parsed(spark, data_dir))


def count_customers_by_prefix_from_staging_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.count_customers_by_prefix(N.customer_rows(_parsed(spark, data_dir)))


# ------------------------------------------------------------------ audits of published tables
def _published(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {t: read_published(spark, data_dir, t) for t in PUBLISHED_FILES}


def audit_primary_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    staging = A.primary_key_violations(read_staging_job(spark, data_dir), "staging_sales", "id")
    return A.audit_primary_keys(_published(spark, data_dir), PUBLISHED_FILES, extra=[staging])


def audit_unique_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.audit_unique_keys(_published(spark, data_dir), PUBLISHED_FILES)


def audit_not_null_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.audit_not_null(_published(spark, data_dir), PUBLISHED_FILES)


def audit_foreign_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.audit_foreign_keys(_published(spark, data_dir), PUBLISHED_FILES)


def audit_lengths_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.audit_lengths(_published(spark, data_dir), PUBLISHED_FILES)


def audit_check_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.audit_check_rules(_published(spark, data_dir), PUBLISHED_FILES, SNAPSHOT_DAY)


def audit_check_rules_v1_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.audit_check_rules(_published(spark, data_dir), PUBLISHED_FILES, SNAPSHOT_DAY, require_origin_rule=True)


def audit_published_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.audit_summary(_published(spark, data_dir), SNAPSHOT_DAY)


# ------------------------------------------------------------------ staging diagnostics
def audit_casts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.audit_casts(read_staging_job(spark, data_dir))


def dropped_sales_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.dropped_sales_report(_parsed(spark, data_dir))


def collapsed_purchases_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.collapsed_purchases_report(_parsed(spark, data_dir))


def staging_key_conflicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.staging_key_conflicts(_parsed(spark, data_dir))


def staging_completeness_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.staging_completeness_profile(read_staging_job(spark, data_dir))


def quarantine_staging_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rows that break a rule, with their reasons, and list (id, reason) from there."""
    store = _scratch_warehouse(spark, "quarantine")
    rows = D.quarantine_reasons(read_staging_job(spark, data_dir), SNAPSHOT_DAY).where(F.size("reasons") > 0)
    store.publish({"staging_quarantine": rows})
    return store.read("staging_quarantine").select("id", F.explode("reasons").alias("reason")).distinct()


# ------------------------------------------------------------------ loads and merges
def _scratch_warehouse(spark: SparkSession, purpose: str) -> Warehouse:
    """A fresh warehouse folder under the shared checkpoint folder, for runs that only
    demonstrate a load (production callers pass their own warehouse root)."""
    return Warehouse(spark, scratch_path(spark, purpose, new_run_id()))


def audit_staging_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_staging_job(spark, data_dir)
    built = N.build_all(parse_staging(raw))
    return L.staging_load_audit(raw, built, SNAPSHOT_DAY)


def _load_job(spark: SparkSession, data_dir: str, require_origin: bool) -> DataFrame:
    raw = read_staging_job(spark, data_dir)
    outcome = L.load_car_shop(raw, _scratch_warehouse(spark, "load_car_shop"), require_origin,
                              SNAPSHOT_DAY, raise_on_violation=False)
    return outcome.audit.where(F.col("violations") > 0)


def load_car_shop_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violated rules of a full-refresh load (nothing is published when there are any)."""
    return _load_job(spark, data_dir, require_origin=False)


def load_car_shop_v1_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_job(spark, data_dir, require_origin=True)


def run_car_shop_script_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_staging_job(spark, data_dir)
    return L.run_car_shop_script(raw, _scratch_warehouse(spark, "car_shop_script"), as_of=SNAPSHOT_DAY)


def upsert_customers_from_staging_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed's customers and publish the merged table in place of the old one."""
    merged = M.upsert_customers(read_published(spark, data_dir, "customers"), _parsed(spark, data_dir))
    _scratch_warehouse(spark, "customers").publish({"customers": merged.drop("is_new")})
    return merged


def merge_sales_into_published_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feed's new sales to a table of their own, next to the published ones, and return them."""
    parsed = _parsed(spark, data_dir)
    sales, brands, models, colors, customers = _pub(spark, data_dir, "sales", "brands", "models", "colors", "customers")
    merged_customers = M.upsert_customers(customers, parsed)
    out = M.merge_sales(parsed, sales, brands, models, colors, merged_customers)
    _scratch_warehouse(spark, "sales").append("sales", out.select(*sales.columns))
    return out.select("sale_id", "model_id", "color_id", "phone", "price", "discount", "sale_date")


def ingest_staging_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed into a staging table, with its conflicts in quarantine, and read it back."""
    store = _scratch_warehouse(spark, "ingest")
    ingest_feed(read_staging_job(spark, data_dir), store)
    return store.read("staging_sales")


# ------------------------------------------------------------------ streaming
def _stream_root(spark: SparkSession, name: str) -> str:
    """A fresh folder for a stream's results and progress, so that each call is a complete run."""
    return scratch_path(spark, "streams", name, new_run_id())


def stream_audit_casts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root = _stream_root(spark, "cast-failures")
    follow_cast_failures(table_stream(spark, staging_path(data_dir)), root)
    return cast_failures(spark, root)


def stream_quarantine_staging_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root = _stream_root(spark, "quarantine")
    SJ.follow_quarantine(spark, staging_path(data_dir), root, SNAPSHOT_DAY)
    return SJ.quarantine_result(spark, root)


def stream_new_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root = _stream_root(spark, "new-customers")
    follow_new_customers(table_stream(spark, staging_path(data_dir)), root)
    return new_customers(spark, root)


def stream_avg_price_by_brand_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root = _stream_root(spark, "average-by-brand")
    SJ.follow_avg_price_by_brand_year(table_stream(spark, staging_path(data_dir)), root)
    return SJ.avg_price_by_brand_year(spark, root)


def stream_avg_price_by_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root = _stream_root(spark, "average-by-month")
    SJ.follow_avg_price_by_month(table_stream(spark, staging_path(data_dir)), root)
    return SJ.avg_price_by_month(spark, root)


def stream_load_staging_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root = _stream_root(spark, "load")
    SJ.follow_load(table_stream(spark, staging_path(data_dir)), root)
    return SJ.load_result(spark, root)
