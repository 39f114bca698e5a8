"""Hand-worked results of the load and the six reports on eleven made-up rows."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from motorlake.operators import normalize as N
from motorlake.operators import reports as R
from motorlake.operators.parse import parse_staging


def _natural(golden, v1=False):
    return N.natural_tables(parse_staging(golden), require_origin=v1)


def test_parse_splits_and_types(golden):
    p = {r["id"]: r for r in parse_staging(golden).collect()}
    assert (p[9]["brand_name"], p[9]["model_name"], p[9]["color_name"]) == ("Land", "Rover Defender", "green")
    assert (p[4]["first_name"], p[4]["last_name"]) == ("Dr.", "Bo Kim")
    assert p[8]["color_name"] == "" and p[8]["model_name"] == "Rio"
    assert p[9]["price"] == Decimal("70000.01")          # 15 significant digits, then half away from zero
    assert p[9]["discount"] == 0.0 and p[5]["discount"] == 0.0
    assert p[7]["bad_discount"] and p[7]["discount"] is None
    assert p[1]["gasoline_consumption"] is None and p[4]["gasoline_consumption"] == 8.3
    assert str(p[9]["sale_date"]) == "2023-02-07"
    assert p[3]["phone"] == "+1-555-0101" and p[7]["phone"] is None and p[10]["phone"] is None
    assert p[11]["price"] is None and not p[11]["bad_price"]


@pytest.mark.parametrize("v1", [False, True])
def test_dimensions(golden, v1):
    t = _natural(golden, v1)
    brands = sorted(r["brand_name"] for r in t.brands.collect())
    expected = ["BMW", "Kia", "Lada", "Land", "Porsche", "Tesla"]
    assert brands == [b for b in expected if not (v1 and b == "Porsche")]
    models = sorted(r["model_name"] for r in t.models.collect())
    assert models == sorted(m for m in ["F80", "Rio", "Vesta", "Rover Defender", "911", "Model 3"]
                            if not (v1 and m == "911"))
    assert sorted(r["color_name"] for r in t.colors.collect()) == ["black", "blue", "green", "grey", "red"]
    assert sorted(r["phone"][-4:] for r in t.customers.collect()) == ["0101", "0102", "0103", "0104", "0105"]
    assert t.sales.count() == (6 if v1 else 7)


def test_reports_v2(golden):
    t = _natural(golden)
    assert R.missing_consumption_pct(t.models).first()[0] == Decimal("16.67")
    a2 = [tuple(r) for r in R.avg_price_by_brand_year(t.sales).collect()]
    assert a2 == [("BMW", 2021, Decimal("60000.02")), ("BMW", 2022, Decimal("55000.00")), ("BMW", None, None),
                  ("Land", 2023, Decimal("70000.01")), ("Porsche", 2022, Decimal("90000.00")),
                  ("Tesla", 2022, Decimal("41000.01"))]
    a3 = [tuple(r) for r in R.avg_price_by_month(t.sales).collect()]
    assert a3 == [(1, 2022, Decimal("41000.01")), (3, 2022, Decimal("72500.00"))]
    a4 = sorted(tuple(r) for r in R.cars_per_customer(t.sales, ["first_name", "last_name", "phone"]).collect())
    assert a4 == [("Ann Lee", "BMW F80"), ("Ann Lee", "Tesla Model 3, Tesla Model 3"),
                  ("Cy Fox", "Land Rover Defender, Porsche 911"), ("Dr. Bo Kim", "BMW F80, BMW F80")]
    a5 = [tuple(r) for r in R.list_price_range_by_origin(t.sales).collect()]
    assert a5 == [("Germany", Decimal("75000.03"), Decimal("55000.00")), ("UK", Decimal("70000.01"), Decimal("70000.01")),
                  ("USA", Decimal("50000.00"), Decimal("42000.01")), (None, Decimal("100000.00"), Decimal("100000.00"))]
    assert R.count_customers_by_prefix(t.customers).first()[0] == 3


def test_reports_v1(golden):
    t = _natural(golden, v1=True)
    assert R.missing_consumption_pct(t.models).first()[0] == Decimal("20.00")
    a2 = [tuple(r) for r in R.avg_price_by_brand_year(t.sales, apply_discount=True).collect()]
    assert a2 == [("BMW", 2021, Decimal("48000.02")), ("BMW", 2022, Decimal("55000.00")), ("BMW", None, None),
                  ("Land", 2023, Decimal("70000.01")), ("Tesla", 2022, Decimal("37000.01"))]
    a3 = [tuple(r) for r in R.avg_price_by_month(t.sales, apply_discount=True).collect()]
    assert a3 == [(1, 2022, Decimal("37000.01")), (3, 2022, Decimal("55000.00"))]
    a4 = {r["person"]: r["cars"] for r in R.cars_per_customer(t.sales, ["first_name", "last_name", "phone"]).collect()}
    assert a4["Cy Fox"] == "Land Rover Defender"


def test_reports_count_every_name_and_origin(spark, golden):
    """A phone with two names has each purchase twice, a brand with two origins likewise."""
    rows = [(12, "BMW F80, black", "8.3", 30000.02, "2021-06-02", "Bo Kim", "001-555-0102", "0", "Germany"),
            (13, "BMW F80, black", "8.3", 100.00, "2021-06-03", "Cy Fox", "+1-555-0104", "0", "Austria")]
    parsed = parse_staging(golden.union(spark.createDataFrame(rows, golden.schema)))
    means = {tuple(r)[:2]: r[2] for r in R.avg_price_by_brand_year(N.feed_purchases(parsed), times="times").collect()}
    assert means["BMW", 2021] == Decimal("36020.02")  # (4 * 60000.02 + 4 * 30000.02 + 2 * 100) / 10
    assert means["BMW", 2022] == Decimal("55000.00") and means["BMW", None] is None
    march = N.feed_purchases(parsed, keep_sale=R.in_year(2022))
    assert (3, 2022, Decimal("66666.67")) in [tuple(r) for r in R.avg_price_by_month(march, times="times").collect()]
    ranges = [tuple(r) for r in R.list_price_range_from_feed(parsed).collect()]
    assert ranges == [tuple(r) for r in R.list_price_range_by_origin(N.natural_tables(parsed).sales).collect()]
    assert ranges[:2] == [(origin, Decimal("75000.03"), Decimal("100.00")) for origin in ("Austria", "Germany")]


def test_full_discount_fails_list_price(spark, golden):
    rows = golden.withColumn("discount", F.when(F.col("id") == 3, F.lit("100")).otherwise(F.col("discount")))
    with pytest.raises(Exception, match="division by zero"):
        R.list_price_range_by_origin(_natural(rows).sales).collect()
    with pytest.raises(Exception, match="division by zero"):
        R.list_price_range_from_feed(parse_staging(rows)).collect()


def test_no_rows(spark, golden):
    t = _natural(golden.where("id < 0"))
    with pytest.raises(Exception, match="division by zero"):
        R.missing_consumption_pct(t.models).collect()
    assert R.avg_price_by_brand_year(t.sales).count() == 0
    assert R.count_customers_by_prefix(t.customers).first()[0] == 0
