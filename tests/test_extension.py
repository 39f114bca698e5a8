"""Extending published tables by a feed. All rows are made up for the test."""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest

from motorlake.operators.audits import audit_summary
from motorlake.operators.repair import repair_tables
from motorlake.plans.upkeep import extend_warehouse
from motorlake.schemas import STAGING_SCHEMA, WAREHOUSE_SCHEMAS
from motorlake.sources.tables import PUBLISHED_FILES, read_published_all, read_staging, staging_path
from motorlake.sources.warehouse import Warehouse
from tests.conftest import odd_dir, sf_dir

DAY = dt.date(2022, 1, 1)
AS_OF = dt.date(2025, 12, 31)


def _warehouse(spark, tables) -> Warehouse:
    store = Warehouse(spark, tempfile.mkdtemp(prefix="wh-", dir="/tmp"))
    store.publish(tables)
    return store


def test_only_unknown_names_become_rows(spark):
    price = Decimal("10.00")
    rows = {
        "brands": [(4, "Land Rover", "UK"), (7, "Land", None), (9, None, None)],
        "models": [(5, "Defender", 4, 9.0)],
        "colors": [(3, "Red")],
        "customers": [(8, "Ed", "Poe", "+1-555")],
        "sales": [(6, 5, 8, 3, price, 0.0, DAY), (20, None, None, None, None, None, None)],
    }
    store = _warehouse(spark, {t: spark.createDataFrame(r, WAREHOUSE_SCHEMAS[t]) for t, r in rows.items()})

    def row(id, auto, phone="001 555", use=None):
        return (id, auto, use, 10.0, "2022-01-01", "Al Fox", phone, "0", None)

    feed = spark.createDataFrame([
        row(1, "LAND Rover  defender, red"),        # published already
        row(2, "Land Rover Sport, red"), row(3, "Land rover SPORT, RED", use="8"),  # one new model of a published brand
        row(4, "Land Cruiser, dark  blue", "77"), row(5, "Land Cruiser, Dark blue", "7-7"),  # one new color and customer
        row(6, "Kia Rio, red"), row(7, "KIA Ceed, red", "none"),  # one new brand
        row(8, "Land Rover, red"),                  # a brand without a model
    ], STAGING_SCHEMA)
    added = extend_warehouse(feed, store, AS_OF).added
    got = {tuple(r) for r in added.select("brand_name", "model_name", "color_name", "phone", "new_model", "new_color", "new_customer").collect()}
    assert got == {
        ("Land Rover", "SPORT", "Red", "+1-555", True, False, False),
        ("Land", "Cruiser", "Dark blue", "7-7", True, True, True),
        ("KIA", "Rio", "Red", "+1-555", True, False, False),
        ("KIA", "Ceed", "Red", "none", True, False, True)}
    assert added.count() == 4
    assert {tuple(r) for r in store.read("brands").collect()} == {*rows["brands"], (10, "KIA", None)}
    assert store.read("models").where("model_name = 'SPORT'").first()["gasoline_consumption"] == 8.0
    assert extend_warehouse(feed, store, AS_OF).added.count() == 0


@pytest.mark.parametrize("folder", [odd_dir(), sf_dir("sf0.001")])
def test_extended_tables_keep_old_rows_and_rules(spark, folder):
    published = repair_tables(read_published_all(spark, folder), PUBLISHED_FILES, AS_OF).tables
    store = _warehouse(spark, published)
    feed = read_staging(spark, staging_path(folder))
    added = extend_warehouse(feed, store, AS_OF).added.count()
    assert added > 0 and store.read("sales").count() == published["sales"].count() + added
    for table, old in published.items():
        assert old.exceptAll(store.read(table)).count() == 0
    assert audit_summary({t: store.read(t) for t in published}, AS_OF).where("violations > 0").collect() == []
    assert extend_warehouse(feed, store, AS_OF).added.count() == 0
