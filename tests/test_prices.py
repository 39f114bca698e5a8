"""Price predictions, on made-up sales and on the test tables."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from motorlake.operators.prices import learn_prices, median_error, predict_prices
from motorlake.plans.upkeep import predict_car_prices_job
from tests.conftest import odd_dir, sf_dir

SCHEMA = "brand_name string, model_name string, color_name string, phone string, price decimal(10,2), discount double, sale_date date"
DAY = dt.date(2024, 5, 1)


def _sale(brand, model, price, discount=0.0, color="red"):
    return (brand, model, color, "1", Decimal(price), discount, DAY)


def test_level_of_car_then_brand_then_all(spark):
    past = [_sale("Kia", "Rio", "10000")] * 5 + [_sale("Kia", "Rio", "8000", 20.0), _sale("Kia", "Rio", "99999999")] + [_sale("BMW", "X", "50000")] * 3
    model = learn_prices(spark.createDataFrame(past, SCHEMA))
    new = [_sale("Kia", "Rio", "1", 50.0), _sale("Kia", "Ceed", "1"), _sale("Lada", "Niva", "1", color="unseen"), _sale("BMW", "X", "1", 100.0)]
    got = {(r["brand_name"], r["model_name"]): r["predicted_price"] for r in predict_prices(spark.createDataFrame(new, SCHEMA), model).collect()}
    assert abs(got["Kia", "Rio"] / 5000 - 1) < 0.01
    assert abs(got["Kia", "Ceed"] / 10000 - 1) < 0.01
    assert abs(got["Lada", "Niva"] / 10000 - 1) < 0.01
    assert got["BMW", "X"] == 0.01


def test_an_empty_past_still_predicts(spark):
    model = learn_prices(spark.createDataFrame([], SCHEMA))
    got = predict_prices(spark.createDataFrame([_sale("Kia", "Rio", "5")], SCHEMA), model).collect()
    assert [r["predicted_price"] for r in got] == [0.01]


def test_predictions_are_close_and_complete(spark):
    for folder in (odd_dir(), sf_dir("sf0.001")):
        got = predict_car_prices_job(spark, folder)
        assert got.where("predicted_price is null or predicted_price <= 0").count() == 0
        assert got.where(F.col("sale_date") < F.lit(dt.date(2025, 1, 1))).count() == 0
    assert median_error(got) <= 0.05
