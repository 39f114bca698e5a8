"""Approximate reports stay within their stated error of the exact answers."""

from pyspark.sql import functions as F

from motorlake.operators import reports as R
from motorlake.operators.parse import parse_staging
from motorlake.sources.tables import read_published_all, read_staging, staging_path
from tests.conftest import odd_dir, sf_dir


def test_distinct_buyers_within_bounds(spark):
    parsed = parse_staging(read_staging(spark, staging_path(sf_dir("sf0.01"))))
    got = {r["brand_name"]: (r["rows"], r["buyers_estimate"]) for r in R.approx_distinct_buyers_by_brand(parsed).collect()}
    exact = (parsed.where("brand_name IS NOT NULL AND brand_name <> 'null'").groupBy("brand_name")
             .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("phone").alias("buyers")).collect())
    assert set(got) == {r["brand_name"] for r in exact}
    for r in exact:
        rows, est = got[r["brand_name"]]
        assert rows == r["rows"]
        if r["buyers"] < 100:
            assert est == r["buyers"]
        else:
            assert abs(est - r["buyers"]) <= 0.05 * r["buyers"]


def test_distinct_buyers_on_large_groups_uses_sketch(spark):
    parsed = parse_staging(read_staging(spark, staging_path(sf_dir("sf0.01"))))
    got = {r["brand_name"]: r["buyers_estimate"]
           for r in R.approx_distinct_buyers_by_brand(parsed, log_size=10).collect()}
    exact = {r["brand_name"]: r["b"] for r in parsed.where("brand_name IS NOT NULL AND brand_name <> 'null'")
             .groupBy("brand_name").agg(F.count_distinct("phone").alias("b")).collect()}
    for brand, value in exact.items():
        assert abs(got[brand] - value) <= max(0.05 * value, 0 if value < 10 else 0.05 * value)


def test_quantiles_rank_error(spark):
    t = read_published_all(spark, odd_dir())
    matched = R.matched_published(t["sales"], t["models"], t["brands"])
    got = {r["brand_origin"]: r for r in R.approx_list_price_quantiles_by_origin(matched).collect()}
    prices = R.list_price(matched).where("list_price IS NOT NULL").collect()
    groups = {}
    for r in prices:
        groups.setdefault(r["brand_origin"], []).append(r["list_price"])
    assert set(groups) == set(got)
    for origin, values in groups.items():
        row = got[origin]
        assert row["sales"] == len(values)
        for q, v in ((0.5, row["p50"]), (0.9, row["p90"])):
            at_or_below = sum(x <= v for x in values) / len(values)
            below = sum(x < v for x in values) / len(values)
            assert at_or_below >= q - 0.01 and below <= q + 0.01
