"""Writes to the warehouse that a stop, a rerun or a feed in several files must not break."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from motorlake.functions.text import parse_number
from motorlake.operators.diagnostics import dropped_sales_report
from motorlake.operators.parse import parse_staging
from motorlake.plans import jobs
from motorlake.schemas import STAGING_SCHEMA
from motorlake.session import new_run_id, scratch_path
from motorlake.sources.ingest import ingest_feed, split_feed
from motorlake.sources.tables import read_staging
from motorlake.sources.warehouse import Warehouse
from motorlake.streaming.feed import staging_stream
from motorlake.streaming.sightings import follow_new_customers
from tests.conftest import GOLDEN_ROWS


def _store(spark):
    return Warehouse(spark, scratch_path(spark, "tests", new_run_id()))


@pytest.mark.parametrize("name", [
    "stream_audit_casts_job", "stream_quarantine_staging_rows_job", "stream_new_customers_job",
    "stream_avg_price_by_brand_year_job", "stream_avg_price_by_month_job", "stream_load_staging_job"])
def test_streams_read_a_folder_like_a_file(spark, tmp_path, name):
    rows = spark.createDataFrame(GOLDEN_ROWS[:8], STAGING_SCHEMA).coalesce(1)
    rows.write.parquet(str(tmp_path / "parts/staging_sales.parquet"))
    one = next((tmp_path / "parts/staging_sales.parquet").glob("part-*"))
    (tmp_path / "single").mkdir()
    (tmp_path / "single/staging_sales.parquet").write_bytes(one.read_bytes())
    results = [sorted(map(str, getattr(jobs, name)(spark, str(tmp_path / d)).collect())) for d in ("parts", "single")]
    assert results[0] == results[1] and results[0]


def test_a_stop_before_the_end_leaves_the_old_tables(spark, monkeypatch):
    store = _store(spark)
    store.publish({"notes": spark.range(3)})

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(Warehouse, "_make_visible", stop)
        with pytest.raises(KeyboardInterrupt):
            store.publish({"notes": spark.range(5)})
    assert store.read("notes").count() == 3
    store.publish({"notes": spark.range(5)})
    assert store.read("notes").count() == 5


def test_of_two_loads_at_once_one_is_read_whole(spark, monkeypatch):
    store = _store(spark)
    make_visible = Warehouse._make_visible

    def meanwhile(self, *args):
        monkeypatch.setattr(Warehouse, "_make_visible", make_visible)
        store.publish({"notes": spark.range(2), "marks": spark.range(2)})
        make_visible(self, *args)

    monkeypatch.setattr(Warehouse, "_make_visible", meanwhile)
    store.publish({"notes": spark.range(1), "marks": spark.range(1)})
    assert store.read("notes").count() == store.read("marks").count()


def _parts_without(spark, tmp_path, column):
    """A feed of three files, of which the second has no such column."""
    rows = spark.createDataFrame(GOLDEN_ROWS[:6], STAGING_SCHEMA).coalesce(1)
    for k in range(3):
        part = rows.where(f"id % 3 = {k}")
        (part.drop(column) if k == 1 else part).write.mode("append").parquet(str(tmp_path / "feed"))
    return str(tmp_path / "feed")


@pytest.mark.parametrize("column", ["id", "phone", "price"])
def test_a_column_missing_from_one_part_fails_the_read(spark, tmp_path, column):
    feed = _parts_without(spark, tmp_path, column)
    for _ in range(3):
        with pytest.raises(ValueError, match=f"'{column}' is missing"):
            read_staging(spark, feed)
    with pytest.raises(StreamingQueryException, match=f"'{column}' is missing"):
        follow_new_customers(staging_stream(spark, feed), scratch_path(spark, "tests", new_run_id()))


def test_a_column_without_values_is_not_missing(spark, tmp_path):
    for k in (0, 1):
        rows = spark.createDataFrame(GOLDEN_ROWS[:6], STAGING_SCHEMA).where(f"id % 2 = {k}").coalesce(1)
        (rows.withColumn("phone", F.lit(None).cast("string")) if k else rows).write.mode("append").parquet(str(tmp_path / "feed"))
    assert read_staging(spark, str(tmp_path / "feed")).count() == 6


def test_a_part_with_another_type_fails_the_read(spark, tmp_path):
    rows = spark.createDataFrame(GOLDEN_ROWS[:2], STAGING_SCHEMA)
    rows.write.parquet(str(tmp_path / "feed"))
    rows.withColumn("price", F.col("price").cast("string")).write.mode("append").parquet(str(tmp_path / "feed"))
    with pytest.raises(Exception, match="(?i)merge|price"):
        read_staging(spark, str(tmp_path / "feed"))


def test_the_first_reason_of_a_dropped_sale_does_not_depend_on_row_order(spark):
    row = lambda auto, phone: (1, auto, None, 1.0, "2022-01-01", "Ann Lee", phone, "0", None)
    for rows in ([row("Kia Rio, red", None), row(None, "1")], [row(None, "1"), row("Kia Rio, red", None)]):
        feed = parse_staging(spark.createDataFrame(rows, STAGING_SCHEMA))
        assert [tuple(r) for r in dropped_sales_report(feed).collect()] == [(1, "no_brand")]


def test_ingest_keeps_conflicting_ids_out(spark):
    row = lambda id, price: (id, "Kia Rio, red", "6.1", price, "2022-01-01", "Ann Lee", "1", "0", "Korea")
    feed = lambda *rows: spark.createDataFrame(list(rows), STAGING_SCHEMA)
    store = _store(spark)
    first = feed(row(1, 1.0), row(1, 1.0), row(2, 1.0), row(2, 2.0))
    for _ in range(2):  # a rerun changes nothing
        ingest_feed(first, store)
        assert [r.id for r in store.read("staging_sales").collect()] == [1]
        assert sorted(r.price for r in store.read("staging_quarantine").collect()) == [1.0, 2.0]
    ingest_feed(feed(row(2, 3.0), row(3, 1.0)), store)
    assert sorted(r.id for r in store.read("staging_sales").collect()) == [1, 3]
    assert sorted(r.price for r in store.read("staging_quarantine").collect()) == [1.0, 2.0, 3.0]


def test_ingest_shuffles_no_row_of_an_id_that_comes_once(spark):
    # Made-up deliveries: id 1 twice alike, id 2 with two prices, one row without an id, the others once.
    row = lambda id, price: (id, "Kia Rio, red", "6.1", price, "2022-01-01", "Ann Lee", "1", "0", "Korea")
    feed = spark.createDataFrame([row(1, 1.0), row(1, 1.0), row(2, 1.0), row(2, 2.0), row(None, 1.0), row(3, None), row(4, 1.0)], STAGING_SCHEMA)
    path = scratch_path(spark, "tests", new_run_id())
    feed.write.parquet(path)
    accepted, conflicts = split_feed(read_staging(spark, path))
    assert sorted((r.id, r.price) for r in accepted.collect() if r.id != 3) == [(1, 1.0), (4, 1.0)] and accepted.count() == 3
    assert sorted(str(r.id) for r in conflicts.collect()) == ["2", "2", "None"]
    once = accepted._jdf.queryExecution().executedPlan().toString().split("SortAggregate")[0]
    assert "BroadcastHashJoin" in once and "SortMergeJoin" not in once


def test_a_number_with_a_line_break_is_none(spark):
    text = spark.createDataFrame([("8.3\n",), ("8.3",)], "t string")
    assert [tuple(r) for r in text.select(*parse_number(text.t)).collect()] == [(None, False), (8.3, True)]
