"""Learn what cars sell for from past sales, and predict net prices.

A price before discount is the product of a level (of the car; for an unknown car that of its brand,
else that of all sales), a factor of the color, and a factor for how prices stood in the last year
learned from. Each is a median of logarithms, so single absurd prices do no harm. The model is one
small table, to be stored and used on later feeds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorlake.session import materialize

#: Logarithms are counted in steps of a thousandth, so a key has at most some 25,000 different ones.
STEPS = 1000
#: A color or year counts fully only with many more sales than this.
DAMPING = 20
CAR = ["brand_name", "model_name"]


def _medians(rows: DataFrame, keys: list[str], value: Column) -> DataFrame:
    """The median of ``value`` per key, as ``_median``, and the number of rows ``_n``.

    Equal steps are counted before they meet, so a key that most rows share does no harm, and the
    order of rows never matters.
    """
    counts = rows.groupBy(*keys, F.round(value * STEPS).cast("long").alias("_step")).agg(F.count("*").alias("_n"))
    return counts.groupBy(*keys).agg((F.percentile("_step", 0.5, F.col("_n")) / STEPS).alias("_median"), F.sum("_n").alias("_n"))


def _damped() -> Column:
    return F.col("_median") * F.col("_n") / (F.col("_n") + DAMPING)


def learn_prices(sales: DataFrame) -> DataFrame:
    """The price model of ``sales``, which have a price, a discount and a sale_date.

    Sales with a price of zero or a full discount say nothing about the price before discount.
    """
    list_price = F.log(F.col("price").cast("double") / (1 - F.col("discount") / 100))
    known = sales.where("price > 0 and discount < 100").select(*CAR, "color_name", "sale_date", list_price.alias("_log"))
    cars = materialize(_medians(known, CAR, F.col("_log")), "car-prices")
    rest = known.join(cars.select(*CAR, "_median"), CAR).withColumn("_rest", F.col("_log") - F.col("_median")).drop("_median")
    colors = materialize(_medians(rest, ["color_name"], F.col("_rest")).select("color_name", _damped().alias("_median")), "color-factors")
    last_year = known.agg(F.add_months(F.max("sale_date"), -12)).first()[0]
    recent = rest.where(F.col("sale_date") > F.lit(last_year)).join(colors, "color_name")
    levels = {
        "car": cars.select(*CAR, "_median"),
        "brand": _medians(known, ["brand_name"], F.col("_log")),
        "all": _medians(known, [], F.col("_log")),
        "color": colors,
        "recent": _medians(recent, [], F.col("_rest") - F.col("_median")).select(_damped().alias("_median")),
    }
    model = None
    for level, medians in levels.items():
        names = [(F.col(c) if c in medians.columns else F.lit(None).cast("string")).alias(c) for c in [*CAR, "color_name"]]
        part = medians.select(F.lit(level).alias("level"), *names, F.col("_median").alias("log_price"))
        model = part if model is None else model.unionByName(part)
    return model


def predict_prices(sales: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_price``: the net price expected for a sale's car, color and discount.

    It is at least a cent, also for a full discount. A model without sales predicts that cent.
    """
    def level(name: str, *keys: str) -> DataFrame:
        return model.where(F.col("level") == name).select(*keys, F.col("log_price").alias(f"_{name}"))

    whole = {r["level"]: r["log_price"] for r in model.where("level in ('all', 'recent')").collect()}  # two rows
    rows = (sales.join(level("car", *CAR), CAR, "left").join(level("brand", "brand_name"), "brand_name", "left")
            .join(level("color", "color_name"), "color_name", "left"))
    known = F.coalesce("_car", "_brand", F.lit(whole.get("all")).cast("double"))
    log_price = known + F.coalesce("_color", F.lit(0.0)) + F.lit(whole.get("recent") or 0.0)
    net = F.exp(log_price) * (1 - F.coalesce("discount", F.lit(0.0)) / 100)
    return rows.select(*sales.columns, F.greatest(F.round(net, 2), F.lit(0.01)).alias("predicted_price"))


def median_error(predicted: DataFrame) -> float | None:
    """The median of |predicted_price - price| / price; null without sales."""
    error = F.abs(F.col("predicted_price") - F.col("price")) / F.col("price")
    return _medians(predicted.where("price > 0"), [], F.least(error, F.lit(10.0))).first()["_median"]
