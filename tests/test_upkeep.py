"""Repairing, matching and preparing tables, on hand-worked rows made up for the tests."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from motorlake.operators.audits import audit_summary
from motorlake.operators.changes import refresh_changes
from motorlake.operators.matching import match_cars, unify_customers
from motorlake.operators.parse import parse_staging
from motorlake.operators.repair import repair_tables
from motorlake.operators.reports import repeat_buyers
from motorlake.plans.upkeep import load_repaired_feed, load_repaired_feed_job, preview_refresh_changes_job, recreate_published_tables, repair_published
from motorlake.schemas import STAGING_SCHEMA, WAREHOUSE_SCHEMAS
from motorlake.sources.tables import PUBLISHED_FILES, read_published_all, read_staging, staging_path
from motorlake.sources.warehouse import Warehouse
from motorlake.streaming import sightings
from motorlake.streaming.feed import staging_stream
from tests.conftest import odd_dir, sf_dir

DAY = dt.date(2025, 12, 31)


def _warehouse(spark) -> Warehouse:
    return Warehouse(spark, tempfile.mkdtemp(prefix="wh-", dir="/tmp"))


def test_repaired_load_settles_conflicts_by_majority(spark):
    def row(id, auto="Kia Rio, red", use="6.1", price=10.0, date="2022-01-01", name="Ed Poe", phone="1", origin="Korea"):
        return (id, auto, use, price, date, name, phone, "0", origin)

    feed = [
        row(1), row(1),                                 # delivered twice
        row(2, name="Al Poe", date="2022-01-02"),       # names tie: the smaller one wins
        row(3, use="7", origin="Asia", phone="2"),
        row(4, use=None, origin=None, phone="3"),
        row(5, price=1.0), row(5, price=2.0),           # an id in conflict
        row(6, auto="Kia Rio"),                         # no color
        row(7, date="2026-01-01"),                      # in the future
    ]
    store = _warehouse(spark)
    built = load_repaired_feed(spark.createDataFrame(feed, STAGING_SCHEMA), store, DAY)
    got = built.sales.select("phone", "sale_date", "first_name", "origin_country", "gasoline_consumption").collect()
    assert sorted(tuple(r) for r in got) == [
        ("1", dt.date(2022, 1, 1), "Al", "Korea", 6.1), ("1", dt.date(2022, 1, 2), "Al", "Korea", 6.1),
        ("2", dt.date(2022, 1, 1), "Ed", "Korea", 6.1), ("3", dt.date(2022, 1, 1), "Ed", "Korea", 6.1)]
    aside = {(r["id"], *r["reasons"]) for r in store.read("staging_quarantine").collect()}
    assert aside == {(5, "conflicting_id"), (6, "no_color"), (7, "future_date")}
    assert store.read("sales").count() == 4 and store.read("customers").count() == 3


def test_repaired_load_accepts_dirty_tables(spark):
    assert load_repaired_feed_job(spark, odd_dir()).count() > 0


def test_changes_of_a_refresh(spark):
    day, price = dt.date(2022, 1, 1), Decimal("10.00")
    new = spark.createDataFrame(
        [("Kia", "Korea", "Rio", 6.1, "red", "Ed", "Poe", "1", price, 0.0, day),
         ("Kia", "Korea", "Ceed", None, "red", "Al", None, "2", price, 0.0, day)],
        "brand_name string, origin_country string, model_name string, gasoline_consumption double, color_name string,"
        " first_name string, last_name string, phone string, price decimal(10,2), discount double, sale_date date")
    rows = {
        "brands": [(1, "Kia", "Asia"), (2, "BMW", None)],
        "models": [(1, 1, "Rio", 6.1), (2, 1, "Ceed", None), (3, 9, "Lost", None)],
        "colors": [(1, "red"), (2, "red"), (3, None)],
        "customers": [(1, "Ed", "Roe", "1"), (2, "Ed", "Poe", "1"), (3, "Al", "Fox", "2")],
        "sales": [(1, 1, 2, 1, price, 0.0, day), (2, 8, None, 1, price, 0.0, day)],
    }
    order = {"brands": ["brand_id", "brand_name", "origin_country"], "models": ["model_id", "brand_id", "model_name", "gasoline_consumption"],
             "colors": ["color_id", "color_name"], "customers": ["customer_id", "first_name", "last_name", "phone"],
             "sales": ["sale_id", "model_id", "color_id", "customer_id", "price", "discount", "sale_date"]}
    old = {}
    for table, schema in WAREHOUSE_SCHEMAS.items():
        place = [order[table].index(c) for c in schema.names]
        old[table] = spark.createDataFrame([tuple(r[i] for i in place) for r in rows[table]], schema)
    none = (None,) * 3
    assert {tuple(r) for r in refresh_changes(new, old).collect()} == {
        ("brands", "Kia", *none, *none, "changed"), ("brands", "BMW", *none, *none, "removed"),
        ("models", None, "Lost", None, None, *none, "removed"),
        ("colors", None, *none, *none, "removed"),
        ("customers", *none, "2", *none, "changed"),
        ("sales", "Kia", "Ceed", "red", "2", price, 0.0, day, "added"),
        ("sales", *none, "1", price, 0.0, day, "removed"),
    }


def test_refresh_preview_runs_on_dirty_tables(spark):
    assert {r["change"] for r in preview_refresh_changes_job(spark, odd_dir()).collect()} <= {"added", "removed", "changed"}


def test_repair_merges_repoints_and_removes(spark):
    rows = {
        "brands": [(1, None, None), (2, "Kia ", "Korea"), (3, "Kia", None), (4, " ", None)],
        "models": [(1, "Rio", 3, 6.0), (2, "Rio", 2, -1.0), (3, "Rio ", 2, 5.0), (4, "Ceed", 4, 5.0), (5, "Ceed", 2, 0.0)],
        "colors": [(1, "red"), (2, "red ")],
        "customers": [(1, None, None, "1"), (2, "Ed", "Poe", "1 "), (3, "Al", "", "2")],
        "sales": [(1, 3, 1, 2, Decimal("5.00"), 0.0, DAY), (2, 4, 2, 1, None, None, None), (3, None, None, None, Decimal("0.00"), 0.0, DAY),
                  (4, None, 3, None, None, None, None), (5, None, None, None, None, None, None)],
    }
    tables = {t: spark.createDataFrame(r, WAREHOUSE_SCHEMAS[t]) for t, r in rows.items()}
    store = _warehouse(spark)
    actions = repair_published(tables, store, DAY).actions
    assert sorted(tuple(r)[:2] + (r["kept_id"],) for r in actions.collect()) == [
        ("brand_dim", 1, None), ("brand_dim", 3, 2), ("brand_dim", 4, None), ("color_dim", 2, 1),
        ("customer_dim", 1, 2), ("customer_dim", 3, None),
        ("model_dim", 2, 1), ("model_dim", 3, 1), ("model_dim", 4, None), ("model_dim", 5, None),
        ("sale_facts", 2, None), ("sale_facts", 3, None), ("sale_facts", 4, None)]
    sale = store.read("sales").where("sale_id = 1").first()
    assert (sale["model_id"], sale["customer_id"], sale["color_id"]) == (1, 2, 1)
    assert {tuple(r) for r in store.read("brands_quarantine").collect()} == {(1, None, None), (4, " ", None)}


@pytest.mark.parametrize("folder", [odd_dir(), sf_dir("sf0.001")])
def test_repaired_tables_break_no_rule(spark, folder):
    repaired = repair_tables(read_published_all(spark, folder), PUBLISHED_FILES, DAY).tables
    assert audit_summary(repaired, DAY).where("violations > 0").collect() == []
    assert repair_tables(repaired, PUBLISHED_FILES, DAY).actions.count() == 0


def test_cars_match_whole_names(spark):
    brands = spark.createDataFrame([(1, "Land", None), (2, "Land Rover", None), (3, "Citroën", None), (4, None, None)], WAREHOUSE_SCHEMAS["brands"])
    models = spark.createDataFrame([(1, "Rover Sport", 1, None), (3, "Sport", 2, None), (2, " SPORT", 2, None), (4, "C4", 3, None), (5, "", 1, None), (6, "X", 4, None)], WAREHOUSE_SCHEMAS["models"])
    colors = spark.createDataFrame([(2, "Red"), (1, "red "), (3, "")], WAREHOUSE_SCHEMAS["colors"])
    texts = ["Land  rover\tSport,RED", "Citroën C4", "Citroen C4, red, soft seats", "Land, ", "X", None, "Citroën C4"]
    feed = spark.createDataFrame([(i, t, *[None] * 7) for i, t in enumerate(texts)], STAGING_SCHEMA)
    assert {tuple(r) for r in match_cars(feed, brands, models, colors).collect()} == {
        (texts[0], 2, 1, 1), (texts[1], 4, None, 2), (texts[2], None, 1, 1), ("Land, ", None, None, 1), ("X", None, None, 1)}


def test_customers_are_one_by_phone_digits(spark):
    feed = spark.createDataFrame([(i, None, None, None, None, name, phone, None, None) for i, name, phone in [
        (1, None, "001 555"), (1, None, "001 555"), (2, "Ed Poe", "+1-555 "), (3, "Al Roe", "null"), (4, None, "7")]], STAGING_SCHEMA)
    published = spark.createDataFrame([(9, None, None, "+1-555"), (8, None, None, "1555")], WAREHOUSE_SCHEMAS["customers"])
    assert {tuple(r) for r in unify_customers(parse_staging(feed), published).collect()} == {
        ("1555", 8, "Ed", "Poe", 2, 2, 3), ("7", None, None, None, 0, 1, 1)}


def test_recreated_tables_are_empty_and_keep_the_feed(spark, golden):
    store = _warehouse(spark)
    store.append("staging_sales", golden)
    store.publish({"colors": spark.createDataFrame([(1, "red")], WAREHOUSE_SCHEMAS["colors"])})
    for _ in range(2):
        rows = {(r["table_name"], r["column_name"]): tuple(r)[1:2] + tuple(r)[3:] for r in recreate_published_tables(store).collect()}
        assert len(rows) == 9 + 3 + 4 + 2 + 4 + 7
        assert rows["colors", "color_name"] == (2, "string", 20, False, 0)
        assert rows["sales", "price"] == (5, "decimal(10,2)", None, True, 0)
        assert rows["staging_sales", "id"] == (1, "bigint", None, False, 11)
    sale = spark.createDataFrame([(1, 1, 1, 1, Decimal("5.00"), 0.0, DAY)], WAREHOUSE_SCHEMAS["sales"]).drop("discount")
    store.append("sales", sale)
    assert store.read("sales").first()["discount"] == 0


def test_repeat_buyers_count_a_purchase_once(spark):
    sales = [(1, 1, 1, 1, Decimal("5.00"), 0.0, DAY), (2, 1, 1, 1, Decimal("5.00"), 0.0, DAY), (3, 1, 1, 2, None, 0.0, DAY),
             (4, 1, 2, 1, None, None, DAY), (5, 1, 2, 1, None, None, DAY), (6, 1, 3, 1, None, None, DAY), (7, 1, 3, 2, None, None, DAY),
             (8, 1, None, 1, None, None, DAY), (9, 2, None, 1, None, None, DAY)]
    customers = [(1, "Ed", "Poe", "1"), (2, "Al", "Roe", "2")]
    got = repeat_buyers(spark.createDataFrame(sales, WAREHOUSE_SCHEMAS["sales"]), spark.createDataFrame(customers, WAREHOUSE_SCHEMAS["customers"]))
    assert [tuple(r) for r in got.collect()] == [(1, "Ed", "Poe", "1", 2, Decimal("5.00"))]


def test_streams_go_on_after_a_stop_in_any_order(spark):
    table = pq.read_table(staging_path(sf_dir("sf0.001")))
    half = table.num_rows // 2
    folder, root = (tempfile.mkdtemp(prefix=p, dir="/tmp") for p in ("feed-", "stream-"))
    for part in (table.slice(half), table.slice(0, half + 50)):  # the later half first, 50 rows twice
        pq.write_table(part, os.path.join(folder, f"{len(os.listdir(folder))}.parquet"))
        sightings.follow_cast_failures(staging_stream(spark, folder), f"{root}/casts")
        sightings.follow_new_customers(staging_stream(spark, folder), f"{root}/customers")
    parsed = parse_staging(read_staging(spark, staging_path(sf_dir("sf0.001"))))
    for column, count in sightings.cast_failures(spark, f"{root}/casts").collect():
        assert parsed.where(sightings.CAST_FLAGS[column]).select("id").distinct().count() == count
    got = {r["phone"]: r["first_id"] for r in sightings.new_customers(spark, f"{root}/customers").collect()}
    assert got == {r["phone"]: r["id"] for r in parsed.where("phone is not null").groupBy("phone").agg({"id": "min"}).toDF("phone", "id").collect()}
