"""Extend published tables by what a feed adds, without touching a published row.

A full refresh drops what the feed no longer holds. Here the feed's sales are looked up among the
published cars, colors and customers by comparable names and phone digits; what is not found becomes
a new row with an unused id. Running it again with the same feed finds everything and adds nothing.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorlake.operators.keys import number_rows
from motorlake.operators.matching import comparable, phone_digits, published_cars, published_colors
from motorlake.operators.merges import max_id
from motorlake.schemas import WAREHOUSE_SCHEMAS
from motorlake.session import materialize

#: What makes a sale, apart from its id.
SALE_KEY = ["model_id", "color_id", "customer_id", "price", "discount", "sale_date"]


@dataclass
class Extension:
    """New rows of each published table, and the new sales with their names.

    ``added`` tells in new_model, new_color and new_customer what a sale needed that was not published.
    """
    new_rows: dict[str, DataFrame]
    added: DataFrame


def _or_exact(key: Column, text: Column) -> Column:
    """``key``, or the exact text (marked, so that it equals no key) where nothing is left to compare."""
    return F.when(key == "", F.concat(F.lit("="), text)).otherwise(key)


def _first_present(value: str, spelling: str) -> Column:
    """The value that comes with the smallest spelling, nulls only if there is nothing else."""
    return F.min(F.struct(F.col(value).isNull().alias("missing"), spelling, F.col(value).alias("value")))["value"]


def _new_cars(cars: DataFrame, brands: DataFrame) -> DataFrame:
    """Split unpublished cars into brand and model: one row per comparable car.

    The longest published brand name that begins a car as whole words is its brand (``brand_id``), else
    its first word is a new one. Cars without further words have no model and are left out.
    """
    words = F.split("_car", " ")
    beginnings = cars.select("_car").distinct().select("_car", F.explode(F.sequence(F.lit(1), F.size(words))).alias("_words")).withColumn(
        "_brand", F.array_join(F.slice(words, F.lit(1), F.col("_words")), " "))
    names = brands.select("brand_id", comparable(F.col("brand_name")).alias("_brand"))
    longest = beginnings.join(names, "_brand").groupBy("_car").agg(
        F.min(F.struct((-F.col("_words")).alias("less"), "brand_id")).alias("_found"))
    owned = cars.join(longest, "_car", "left").select(
        *cars.columns, F.col("_found.brand_id").alias("brand_id"), F.coalesce(-F.col("_found.less"), F.lit(1)).alias("_words"))
    beginning = F.concat(F.lit("^[ \t]*([^ \t]+[ \t]+){"), F.col("_words"), F.lit("}"))
    split = owned.where(F.size(words) > F.col("_words")).select(
        "_car", "brand_id", "brand_origin", "gasoline_consumption", F.get(words, F.lit(0)).alias("_brand"),
        F.regexp_extract("_text", "[^ \t]+", 0).alias("brand_name"),
        F.regexp_replace(F.regexp_replace("_text", beginning, F.lit("")), r"[ \t]+\z", "").alias("model_name"))
    return split.groupBy("_car", "_brand", "brand_id").agg(
        F.min("brand_name").alias("brand_name"), F.min("model_name").alias("model_name"),
        _first_present("brand_origin", "brand_name").alias("origin_country"),
        _first_present("gasoline_consumption", "model_name").alias("gasoline_consumption"))


def _extend_models(sales: DataFrame, brands: DataFrame, models: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """New brands, new models, and every published or new car by ``_car``."""
    known = published_cars(brands, models)
    cars = sales.select("_car", "_text", "brand_origin", "gasoline_consumption").distinct().join(known, "_car", "left_anti")
    found = materialize(_new_cars(cars, brands), "new-cars")
    firms = found.where("brand_id is null").groupBy("_brand").agg(
        F.min("brand_name").alias("brand_name"), _first_present("origin_country", "brand_name").alias("origin_country"))
    new_brands = number_rows(firms, "brand_id", ["_brand"], start=max_id(brands, "brand_id") + 1)
    names = brands.select("brand_id", "brand_name").unionByName(new_brands.select("brand_id", "brand_name"))
    own = new_brands.select("_brand", F.col("brand_id").alias("_new_brand"))
    owned = found.drop("brand_name").join(own, "_brand", "left").withColumn("brand_id", F.coalesce("brand_id", "_new_brand")).join(names, "brand_id")
    new_models = number_rows(
        owned.select("_car", "brand_name", "model_name", "brand_id", "gasoline_consumption"), "model_id", ["_car"], start=max_id(models, "model_id") + 1)
    columns = ["_car", "model_id", "brand_name", "model_name"]
    every = known.select(*columns, F.lit(False).alias("new_model")).unionByName(new_models.select(*columns, F.lit(True).alias("new_model")))
    return new_brands, new_models, every


def _extend_colors(sales: DataFrame, colors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """New colors, and every published or new color by ``_color``."""
    known = published_colors(colors).unionByName(
        colors.where(comparable(F.col("color_name")) == "").groupBy(_or_exact(F.lit(""), F.col("color_name")).alias("_color")).agg(
            F.min(F.struct("color_id", "color_name")).alias("_best")).select("_color", "_best.*"))
    fresh = sales.join(known, "_color", "left_anti").groupBy("_color").agg(F.min("color_name").alias("color_name"))
    new = number_rows(fresh, "color_id", ["_color"], start=max_id(colors, "color_id") + 1)
    return new, known.withColumn("new_color", F.lit(False)).unionByName(new.withColumn("new_color", F.lit(True)))


def _extend_customers(sales: DataFrame, customers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """New customers, and every published or new one by ``_buyer``."""
    known = customers.where("phone is not null").groupBy(buyer_key(F.col("phone")).alias("_buyer")).agg(
        F.min(F.struct("customer_id", "phone")).alias("_best")).select("_buyer", "_best.*")
    nameless = F.col("first_name").isNull() & F.col("last_name").isNull()
    fresh = sales.join(known, "_buyer", "left_anti").groupBy("_buyer").agg(
        F.min("phone").alias("phone"), F.min(F.struct(nameless.alias("nameless"), "phone", "first_name", "last_name")).alias("_name")).select(
        "_buyer", "phone", "_name.first_name", "_name.last_name")
    new = number_rows(fresh, "customer_id", ["_buyer"], start=max_id(customers, "customer_id") + 1)
    columns = ["_buyer", "customer_id", "phone"]
    return new, known.select(*columns, F.lit(False).alias("new_customer")).unionByName(new.select(*columns, F.lit(True).alias("new_customer")))


def buyer_key(phone: Column) -> Column:
    """What makes phones equal: their digits, or the exact text of a phone without any."""
    return _or_exact(phone_digits(phone), phone)


def extend_tables(sales: DataFrame, published: dict[str, DataFrame]) -> Extension:
    """What ``sales``, settled rows of a feed, add to the published tables.

    New entries that compare as equal are one, spelled as the smallest. Sales that agree in all of
    ``SALE_KEY`` (nulls equal) are one, and those already published are not added.
    """
    car = F.concat_ws(" ", "brand_name", "model_name")
    keyed = materialize(sales.select(
        "*", car.alias("_text"), comparable(car).alias("_car"), buyer_key(F.col("phone")).alias("_buyer"),
        _or_exact(comparable(F.col("color_name")), F.col("color_name")).alias("_color")), "keyed-sales")
    brands, models, cars = _extend_models(keyed, published["brands"], published["models"])
    colors, shades = _extend_colors(keyed, published["colors"])
    customers, buyers = _extend_customers(keyed, published["customers"])

    # Most sales are of published customers, so the customer join is the only large one.
    resolved = (keyed.select("_car", "_color", "_buyer", "price", "discount", "sale_date")
                .join(cars, "_car").join(shades, "_color").join(buyers, "_buyer").drop("_car", "_color", "_buyer").distinct())
    old = published["sales"].select(*[F.col(c).alias(f"_old_{c}") for c in SALE_KEY])
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_old_{c}")) for c in SALE_KEY])
    added = number_rows(resolved.join(old, same, "left_anti"), "sale_id", SALE_KEY, start=max_id(published["sales"], "sale_id") + 1)

    new = {"brands": brands, "models": models, "colors": colors, "customers": customers, "sales": added}
    return Extension({t: new[t].select(*schema.names) for t, schema in WAREHOUSE_SCHEMAS.items()}, added)
