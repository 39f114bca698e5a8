"""Merging a feed into published tables adds only what is new, so reruns add nothing."""

import tempfile

from pyspark.sql import functions as F

from motorlake.operators import merges as M
from motorlake.operators.parse import parse_staging
from motorlake.plans.load import load_car_shop
from motorlake.sources.ingest import accepted_rows, conflicting_rows, ingest_feed
from motorlake.sources.warehouse import Warehouse


def test_upsert_and_merge_are_idempotent(spark, golden):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-", dir="/tmp"))
    load_car_shop(golden.where("id <= 5"), wh)
    parsed = parse_staging(golden)
    customers = M.upsert_customers(wh.read("customers"), parsed)
    new = customers.where("is_new")
    assert sorted(r["phone"] for r in new.collect()) == ["+1-555-0104", "+1-555-0105"]
    ids = [r["customer_id"] for r in customers.collect()]
    assert len(ids) == len(set(ids))
    sales = M.merge_sales(parsed, wh.read("sales"), wh.read("brands"), wh.read("models"), wh.read("colors"),
                          customers)
    fresh = sales.collect()
    # rows 9 and 6 name brands the published tables do not have, so only row 11 resolves
    assert len(fresh) == 1 and fresh[0]["price"] is None
    wh.append("sales", sales.drop("phone"))
    wh.append("customers", customers.where("is_new").drop("is_new"))
    again = M.upsert_customers(wh.read("customers"), parsed)
    assert again.where("is_new").count() == 0
    assert M.merge_sales(parsed, wh.read("sales"), wh.read("brands"), wh.read("models"), wh.read("colors"),
                         again).count() == 0


def test_ingest_keeps_repeats_once_and_sets_conflicts_aside(spark, golden):
    conflicting = golden.unionByName(golden.where("id = 4").withColumn("price", F.lit(1.0)))
    feed = conflicting.unionByName(golden.where("id = 5"))
    assert sorted(r["id"] for r in accepted_rows(feed).collect()) == [i for i in range(1, 12) if i != 4]
    assert sorted(r["id"] for r in conflicting_rows(feed).collect()) == [4, 4]
    store = Warehouse(spark, tempfile.mkdtemp(prefix="stage-", dir="/tmp"))
    ingest_feed(feed, store)
    first = sorted(tuple(r) for r in store.read("staging_sales").collect())
    ingest_feed(feed, store)
    assert sorted(tuple(r) for r in store.read("staging_sales").collect()) == first
    assert store.read("staging_quarantine").count() == 2
