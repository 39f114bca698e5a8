"""Match free text of the feed to what is already published: cars, colors and customers."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from motorlake.functions.text import trim_spaces


@F.pandas_udf(StringType())
def _composed(text: pd.Series) -> pd.Series:
    """Text in its composed Unicode form, which no built-in function gives."""
    return text.map(lambda t: unicodedata.normalize("NFC", t), na_action="ignore")


def comparable(text: Column) -> Column:
    """Text as it is compared: composed, in lower case, runs of spaces and tabs as one space."""
    # Only text beyond ASCII has two forms; the rest goes to Python as null.
    composed = F.coalesce(_composed(F.when(text.rlike(r"[^\x00-\x7F]"), text)), text)
    return F.trim(F.regexp_replace(F.lower(composed), "[ \t]+", " "))


def published_cars(brands: DataFrame, models: DataFrame) -> DataFrame:
    """The model behind each comparable car text ``_car``, with its published names.

    If a text fits several models, the one with the longest brand name counts, then the smallest id.
    """
    brand_names = brands.select("brand_id", "brand_name", comparable(F.col("brand_name")).alias("_brand")).where("_brand != ''")
    model_names = models.select("model_id", "model_name", "brand_id", comparable(F.col("model_name")).alias("_model")).where("_model != ''")
    best = F.min_by(F.struct("model_id", "brand_name", "model_name"), F.struct(-F.length("_brand"), "model_id"))
    return model_names.join(brand_names, "brand_id").groupBy(F.concat_ws(" ", "_brand", "_model").alias("_car")).agg(
        best.alias("_best")).select("_car", "_best.*")


def published_colors(colors: DataFrame) -> DataFrame:
    """The smallest color id of each comparable color name ``_color``, with its published name."""
    return colors.withColumn("_color", comparable(F.col("color_name"))).where("_color != ''").groupBy("_color").agg(
        F.min(F.struct("color_id", "color_name")).alias("_best")).select("_color", "_best.*")


def match_cars(raw: DataFrame, brands: DataFrame, models: DataFrame, colors: DataFrame) -> DataFrame:
    """The published model and color of each distinct car text ``<brand> <model>, <color>``.

    Whole names are compared, so a brand may have several words.
    """
    texts = raw.where("auto is not null").groupBy("auto").agg(F.count("*").alias("rows"))
    fields = F.split("auto", ",")
    texts = texts.select("auto", "rows", comparable(F.get(fields, F.lit(0))).alias("_car"), comparable(F.get(fields, F.lit(1))).alias("_color"))
    return texts.join(published_cars(brands, models), "_car", "left").join(published_colors(colors), "_color", "left").select(
        "auto", "model_id", "color_id", "rows")


def phone_digits(phone: Column) -> Column:
    """The digits of a phone without an international prefix 00; '' if there are none."""
    return F.regexp_replace(F.regexp_replace(phone, "[^0-9]", ""), "^00", "")


def unify_customers(parsed: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per customer of the parsed feed and the published table, told apart by phone digits.

    The name is that of one row, the smallest by first and last name; rows without any name
    count only if there is no other.
    """
    none = F.lit(None).cast("long")
    sightings = parsed.select(none.alias("customer_id"), F.col("id").alias("feed_id"), "first_name", "last_name", "phone").unionByName(
        customers.select("customer_id", none.alias("feed_id"), "first_name", "last_name", "phone"))
    nameless = F.col("first_name").isNull() & F.col("last_name").isNull()
    register = sightings.withColumn("phone_digits", phone_digits(F.col("phone"))).where("phone_digits != ''").groupBy("phone_digits").agg(
        F.min("customer_id").alias("customer_id"),
        F.min(F.struct(nameless.alias("nameless"), "first_name", "last_name")).alias("_name"),
        F.count("customer_id").alias("published_rows"),
        F.count_distinct("feed_id").alias("feed_ids"),
        F.count_distinct(trim_spaces("phone")).alias("spellings"))
    return register.select("phone_digits", "customer_id", "_name.first_name", "_name.last_name", "published_rows", "feed_ids", "spellings")
