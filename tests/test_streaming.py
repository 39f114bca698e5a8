"""Streaming jobs end with the batch result, across micro-batches, a stop and a repeated batch."""

import os
import tempfile
import time

import pyarrow.parquet as pq
import pytest

from motorlake.operators import normalize as N
from motorlake.operators import reports as R
from motorlake.operators.diagnostics import quarantine_staging_rows
from motorlake.operators.parse import parse_staging
from motorlake.sources.tables import read_staging, staging_path
from motorlake.streaming import jobs as SJ
from motorlake.streaming.feed import add_rows, new_batch, staging_stream
from tests.conftest import sf_dir


def _split_feed(chunks: int) -> tuple[str, list]:
    """The sf0.001 feed cut into id-ordered files, to be released a few at a time."""
    table = pq.read_table(staging_path(sf_dir("sf0.001"))).sort_by("id")
    step = -(-table.num_rows // chunks)
    return tempfile.mkdtemp(prefix="feed-", dir="/tmp"), [table.slice(i * step, step) for i in range(chunks)]


def _release(folder, parts, start, stop):
    for i in range(start, stop):
        pq.write_table(parts[i], os.path.join(folder, f"part-{i:03d}.parquet"))
        time.sleep(0.05)  # distinct modification times keep the arrival order


def _run(spark, folder, root, follow):
    stream = staging_stream(spark, folder, max_files_per_trigger=1)
    if follow is SJ.follow_quarantine:
        follow(spark, folder, root, feed=stream)
    else:
        follow(stream, root)


def _rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


CASES = {
    "load": (SJ.follow_load, SJ.load_result,
             lambda raw: N.natural_tables(parse_staging(raw)).sales.select(*SJ.SALE_NATURAL_KEY)),
    "brand_year": (SJ.follow_avg_price_by_brand_year, SJ.avg_price_by_brand_year,
                   lambda raw: R.avg_price_by_brand_year(N.natural_tables(parse_staging(raw)).sales)),
    "month": (SJ.follow_avg_price_by_month, SJ.avg_price_by_month,
              lambda raw: R.avg_price_by_month(N.natural_tables(parse_staging(raw)).sales)),
    "quarantine": (SJ.follow_quarantine, SJ.quarantine_result, quarantine_staging_rows),
}


@pytest.mark.parametrize("case", sorted(CASES))
def test_stream_with_stop_and_restart_equals_batch(spark, case):
    follow, result, batch = CASES[case]
    folder, parts = _split_feed(4)
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    _release(folder, parts, 0, 2)
    _run(spark, folder, root, follow)          # two micro-batches, then the job stops
    _release(folder, parts, 2, 4)
    _run(spark, folder, root, follow)          # restart from the checkpoint
    raw = read_staging(spark, staging_path(sf_dir("sf0.001")))
    assert _rows(result(spark, root)) == _rows(batch(raw))


def test_updates_written_twice_change_nothing(spark):
    folder, parts = _split_feed(2)
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    _release(folder, parts, 0, 2)
    _run(spark, folder, root, SJ.follow_avg_price_by_month)
    once = _rows(SJ.avg_price_by_month(spark, root))
    totals = spark.read.parquet(f"{root}/totals")
    totals.write.mode("append").parquet(f"{root}/totals")   # as after a failure within a micro-batch
    assert _rows(SJ.avg_price_by_month(spark, root)) == once


def test_continuous_load_never_renumbers(spark):
    folder, parts = _split_feed(4)
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    _release(folder, parts, 0, 2)
    _run(spark, folder, root, SJ.follow_load)
    before = {t: {tuple(str(v) for v in r[1:]): r[0] for r in df.collect()}
              for t, df in SJ.load_tables(spark, root).items()}
    _release(folder, parts, 2, 4)
    _run(spark, folder, root, SJ.follow_load)
    after = SJ.load_tables(spark, root)
    for table, df in after.items():
        rows = df.collect()
        ids = [r[0] for r in rows]
        assert len(ids) == len(set(ids)), table
        now = {tuple(str(v) for v in r[1:]): r[0] for r in rows}
        assert all(now[k] == v for k, v in before[table].items()), table


def test_quarantine_copies_first_delivery_of_later_repeats(spark):
    folder, parts = _split_feed(4)
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    _release(folder, parts, 0, 4)
    _run(spark, folder, root, SJ.follow_quarantine)
    rows = SJ.quarantine_rows(spark, root)
    repeated = rows.where("array_contains(reasons, 'repeated_id')").groupBy("id").count()
    raw = read_staging(spark, staging_path(sf_dir("sf0.001")))
    want = {r["id"]: r["count"] for r in raw.groupBy("id").count().where("count >= 2").collect()}
    assert {r["id"]: r["count"] for r in repeated.collect()} == want


def test_quarantine_holds_each_delivery_once(spark):
    _, parts = _split_feed(4)
    folder, root = (tempfile.mkdtemp(prefix=p, dir="/tmp") for p in ("feed-", "stream-"))
    _release(folder, [parts[0].slice(0, 1)] * 3, 0, 3)
    _run(spark, folder, root, SJ.follow_quarantine)
    assert SJ.quarantine_rows(spark, root).count() == 3


def test_load_keeps_no_keys_in_memory(spark):
    """Recorded keys are in tables, not in a state store, and an attempt that stopped half-way counts for nothing."""
    folder, parts = _split_feed(2)
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    _release(folder, parts, 0, 1)
    _run(spark, folder, root, SJ.follow_load)
    assert not [path for path, *_ in os.walk(root) if os.path.basename(path) == "state"]
    once = _rows(SJ.load_result(spark, root))
    sales = spark.read.parquet(f"{root}/sales").drop("batch")
    add_rows(sales, f"{root}/sales", new_batch(1))
    assert once and _rows(SJ.load_result(spark, root)) == once
