"""The full-refresh load publishes only clean tables, atomically, and reruns identically."""

import tempfile

import pytest
from pyspark.sql import functions as F

from motorlake.plans.load import LoadRejected, load_car_shop
from motorlake.schemas import WAREHOUSE_SCHEMAS
from motorlake.sources.warehouse import Warehouse

TABLES = ["brands", "models", "colors", "customers", "sales"]


def _clean(golden):
    # The golden rows break no rule: the bad discount text of row 7 never reaches the
    # load (no phone), and row 8 has a model but no color.
    return golden


@pytest.fixture(scope="module")
def published(spark):
    from motorlake.schemas import STAGING_SCHEMA
    from tests.conftest import GOLDEN_ROWS
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-", dir="/tmp"))
    load_car_shop(spark.createDataFrame(GOLDEN_ROWS, STAGING_SCHEMA), wh)
    return wh, _snapshot(wh)


def _snapshot(wh):
    return {t: sorted(tuple(r) for r in wh.read(t).collect()) for t in TABLES}


def test_clean_load_publishes_and_reruns_identically(spark, golden):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-", dir="/tmp"))
    first = load_car_shop(_clean(golden), wh)
    assert first.violations == [] and first.version == 1
    snap = _snapshot(wh)
    assert len(snap["sales"]) == 7 and len(snap["customers"]) == 5
    ids = sorted(r[0] for r in snap["sales"])
    assert ids == list(range(1, 8))
    second = load_car_shop(_clean(golden), wh)
    assert second.version == 2 and _snapshot(wh) == snap


def test_created_tables_are_empty_until_loaded(spark, golden):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-", dir="/tmp"))
    assert wh.create_tables() == wh.create_tables() == 1
    assert all(wh.read(t).schema == WAREHOUSE_SCHEMAS[t] and wh.read(t).count() == 0 for t in TABLES)
    load_car_shop(golden, wh)
    assert wh.create_tables() == 2 and wh.read("sales").count() == 7


def test_foreign_keys_of_published_tables_resolve(spark, golden):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-", dir="/tmp"))
    load_car_shop(golden, wh)
    sales, models, customers, colors = (wh.read(t) for t in ("sales", "models", "customers", "colors"))
    assert sales.join(models, "model_id", "left_anti").count() == 0
    assert sales.join(customers, "customer_id", "left_anti").count() == 0
    assert sales.join(colors, "color_id", "left_anti").count() == 0


@pytest.mark.parametrize("column,value,rule", [
    ("price", -1.0, "chk_price_positive"),
    ("price", 0.004, "chk_price_positive"),
    ("discount", "120", "chk_discount_range"),
    ("date", "2099-01-01", "chk_sale_date_not_future"),
    ("discount", "null", "cast_discount"),
    ("date", "2022-02-30", "cast_date"),
    ("price", 100000000.0, "cast_price"),
    ("gasoline_consumption", "8,3", "cast_gasoline_consumption"),
    ("gasoline_consumption", "-1", "chk_gasoline_positive"),
    ("person_name", "Solo", "chk_names_not_empty"),
    ("person_name", None, "chk_name_present"),
    ("auto", " Tesla Model 3, red", "chk_brand_name_not_empty"),
    ("auto", "Tesla Model 3, redredredredredredredredredredredred", "length_color_name"),
    ("id", 2, "primary_key"),
    ("brand_origin", "Elsewhere", "unique_brand_name"),
])
def test_violation_rejects_and_keeps_published(spark, golden, published, column, value, rule):
    wh, before = published
    dirty = golden.withColumn(column, F.when(F.col("id") == 1, F.lit(value)).otherwise(F.col(column)))
    with pytest.raises(LoadRejected) as err:
        load_car_shop(dirty, wh)
    assert rule in {r["rule"] for r in err.value.violations}
    assert wh.versions() == [1] and _snapshot(wh) == before


def test_first_version_rules(spark, golden):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-", dir="/tmp"))
    blank = golden.withColumn("brand_origin", F.when(F.col("id") == 6, F.lit(" ")).otherwise(F.col("brand_origin")))
    with pytest.raises(LoadRejected) as err:
        load_car_shop(blank, wh, require_origin=True)
    assert "chk_origin_country_not_empty" in {r["rule"] for r in err.value.violations}
    assert load_car_shop(blank, wh).version == 1          # the second version has no such rule
    null_origin = golden.withColumn("brand_origin", F.when(F.col("id") == 1, F.lit(None)).otherwise(F.col("brand_origin")))
    with pytest.raises(LoadRejected) as err:
        load_car_shop(null_origin, wh)
    assert "unique_brand_name" in {r["rule"] for r in err.value.violations}
    assert load_car_shop(null_origin, wh, require_origin=True).violations == []


def test_values_of_a_left_out_brand_reject_nothing(spark, golden):
    """The first version leaves out brands that never have an origin, with their bad values."""
    bad = golden.withColumn("discount", F.when(F.col("id") == 6, F.lit("10%")).otherwise(F.col("discount")))
    assert load_car_shop(bad, None, require_origin=True).violations == []
    with pytest.raises(LoadRejected) as err:
        load_car_shop(bad, None)
    assert "cast_discount" in {r["rule"] for r in err.value.violations}
