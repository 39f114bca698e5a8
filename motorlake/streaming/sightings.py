"""Streaming jobs that record what the feed shows: values that cannot be typed, and new customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorlake.operators.parse import parse_staging, phone_usable
from motorlake.streaming.feed import append_available, append_updates, check_new_parts

#: Typed column of the feed to the flag that marks text which cannot be typed.
CAST_FLAGS = {"gasoline_consumption": "bad_consumption", "price": "bad_price", "discount": "bad_discount", "date": "bad_date"}


# ------------------------------------------------------------------ cast failures
def follow_cast_failures(feed: DataFrame, root: str) -> None:
    """Record each (column, id) with a value that cannot be typed, once."""
    check_new_parts(feed, root)
    flags = F.array_compact(F.array(*[F.when(F.col(flag), F.lit(column)) for column, flag in CAST_FLAGS.items()]))
    failures = parse_staging(feed).select(F.explode(flags).alias("column_name"), "id").dropDuplicates(["column_name", "id"])
    append_available(failures, f"{root}/failures")


def cast_failures(spark: SparkSession, root: str) -> DataFrame:
    """The number of ids per column with a value that could not be typed so far."""
    failures = spark.read.schema("column_name string, id long").parquet(f"{root}/failures")
    names = spark.createDataFrame([(c,) for c in CAST_FLAGS], "column_name string")
    return names.join(failures, "column_name", "left").groupBy("column_name").agg(F.count("id").alias("bad_ids"))


# ------------------------------------------------------------------ customers
def follow_new_customers(feed: DataFrame, root: str) -> None:
    """Record each phone with its smallest id and the name there, and again when a smaller id arrives.

    Records only ever get smaller, so the smallest one of a phone is valid however often a
    micro-batch is written, and in whatever order rows arrive.
    """
    check_new_parts(feed, root)
    name = [part for c in ("first_name", "last_name") for part in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))]  # nulls last
    first = parse_staging(feed).where(phone_usable()).groupBy("phone").agg(F.min(F.struct("id", *name)).alias("first"))
    append_updates(first, f"{root}/customers")


def new_customers(spark: SparkSession, root: str) -> DataFrame:
    """One row per phone seen so far."""
    schema = "phone string, first struct<id: long, no_first_name: boolean, first_name: string, no_last_name: boolean, last_name: string>"
    latest = spark.read.schema(schema).parquet(f"{root}/customers").groupBy("phone").agg(F.min("first").alias("first"))
    return latest.select("phone", F.col("first.id").alias("first_id"), "first.first_name", "first.last_name")
