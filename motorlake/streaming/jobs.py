"""Streaming jobs: the continuous load, running averages and quarantine.

Each ``follow_*`` function takes the feed and a folder and processes what is available. The
others read the job's results from that folder.

The load and the averages keep what they know in Parquet tables, not in memory: a micro-batch is
compared with the keys of those before it by ordinary joins, which may spill to disk. It reads
these keys once, so few large micro-batches cost less than many small ones.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motorlake.functions.numeric import exact_mean
from motorlake.operators import normalize as N
from motorlake.operators.diagnostics import rows_with_reasons
from motorlake.operators.parse import parse_staging
from motorlake.operators.reports import in_year
from motorlake.schemas import SALE_NATURAL_KEY, STAGING_SCHEMA
from motorlake.sources.tables import FEED_POSITION, read_staging
from motorlake.streaming.feed import (
    add_rows, append_available, append_updates, check_new_parts, complete_batch, completed_rows, new_batch, process_available,
    table_stream,
)

_KEYS = ", ".join(f"{name} {kind}" for name, kind in N.KEY_FIELDS) + ", kind string"
_COLUMNS = {"brand": N.BRAND_KEY, "model": ["brand_name", "model_name", "gasoline_consumption"], "color": N.COLOR_KEY,
            "customer": ["first_name", "last_name", "phone"], "sale": N.TUPLE_COLUMNS}


# ------------------------------------------------------------------ continuous load
def follow_load(feed: DataFrame, root: str) -> None:
    """Record each brand, model, color, customer and purchase once, and each sale when its parts are there.

    A brand with a new origin, or a phone with a new name, gives further sales of old purchases.
    """
    def sales(purchases: DataFrame, brands: DataFrame, customers: DataFrame) -> DataFrame:
        return purchases.join(brands, "brand_name").join(customers, "phone").select(*SALE_NATURAL_KEY)

    def record(rows: DataFrame, batch_id: int) -> None:
        spark, batch = rows.sparkSession, new_batch(batch_id)
        old, new = _record_keys(rows, root, batch)
        add_rows(_new_sales(sales, old, new), f"{root}/sales", batch)
        complete_batch(spark, root, batch)

    check_new_parts(feed, root)
    process_available(feed.writeStream, record, f"{root}/load-checkpoint")


def _record_keys(rows: DataFrame, root: str, batch: str, kinds: list[str] | None = None,
                 keep_sale: Column | None = None) -> tuple[dict[str, DataFrame] | None, dict[str, DataFrame]]:
    """Store the keys that no earlier micro-batch had; return the earlier keys, if any, and the new ones, by kind."""
    spark = rows.sparkSession
    keys = N.normalization_keys(parse_staging(rows), kinds=kinds, keep_sale=keep_sale, store=False)
    earlier = completed_rows(spark, root, "keys", _KEYS, before=batch)
    if earlier is not None:
        keys = keys.select(*earlier.columns).subtract(earlier)
    add_rows(keys, f"{root}/keys", batch, partition_by="kind")
    new = spark.read.schema(f"{_KEYS}, batch string").parquet(f"{root}/keys").where(F.col("batch") == batch)
    return None if earlier is None else _by_kind(earlier), _by_kind(new)


def _by_kind(keys: DataFrame) -> dict[str, DataFrame]:
    return {kind: keys.where(F.col("kind") == kind).select(*columns) for kind, columns in _COLUMNS.items()}


def _new_sales(join: Callable[[DataFrame, DataFrame, DataFrame], DataFrame], old: dict[str, DataFrame] | None,
               new: dict[str, DataFrame]) -> DataFrame:
    """``join`` of purchases, brands and customers, for sales with at least one new part, each once."""
    if old is None:
        return join(new["sale"], new["brand"], new["customer"])
    brands, customers = (old[kind].unionByName(new[kind]) for kind in ("brand", "customer"))
    return (join(new["sale"], brands, customers)
            .unionByName(join(old["sale"], new["brand"], customers))
            .unionByName(join(old["sale"], old["brand"], new["customer"])))


def _id(*columns: str) -> Column:
    """An id that follows from the natural key, so that it never changes, whatever arrives later."""
    return F.md5(F.to_json(F.struct(*columns)))


def load_result(spark: SparkSession, root: str) -> DataFrame:
    """The sales so far, with their natural keys."""
    schema = ", ".join(f"{name} {kind}" for name, kind in N.KEY_FIELDS)
    sales = completed_rows(spark, root, "sales", schema)
    return (spark.createDataFrame([], schema) if sales is None else sales).select(*SALE_NATURAL_KEY)


def load_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The five tables so far, with ids first."""
    keys = completed_rows(spark, root, "keys", _KEYS)
    rows = _by_kind(spark.createDataFrame([], _KEYS) if keys is None else keys)
    brand, model, color, customer = _id(*N.BRAND_KEY), _id(*N.MODEL_KEY), _id(*N.COLOR_KEY), _id(*_COLUMNS["customer"])
    return {
        "brands": rows["brand"].select(brand.alias("brand_id"), "*"),
        "models": N.model_rows(rows["model"], rows["brand"]).select(model.alias("model_id"), brand.alias("brand_id"), "*"),
        "colors": rows["color"].select(color.alias("color_id"), "*"),
        "customers": rows["customer"].select(customer.alias("customer_id"), "*"),
        "sales": load_result(spark, root).select(
            _id(*SALE_NATURAL_KEY).alias("sale_id"), model.alias("model_id"), customer.alias("customer_id"), color.alias("color_id"), "*"),
    }


# ------------------------------------------------------------------ running averages
_TOTALS = "sales long, total decimal(20,2), prices long"


def _follow_average(feed: DataFrame, root: str, groups: dict[str, Column], keep_sale: Column | None = None) -> None:
    """Keep the sum and number of prices per group; each micro-batch adds the new totals of the groups that it changes."""
    names = [F.col(name) for name in groups]

    def record(rows: DataFrame, batch_id: int) -> None:
        spark, batch = rows.sparkSession, new_batch(batch_id)
        old, new = _record_keys(rows, root, batch, ["brand", "customer", "sale"], keep_sale)
        # Purchases are weighted by the number of their sales, never multiplied out.
        changes = _new_sales(N.weighted_sales, old, new).groupBy(*[group.alias(name) for name, group in groups.items()]).agg(
            F.sum("times").alias("sales"), F.sum(F.col("price") * F.col("times")).cast("decimal(20,2)").alias("total"),
            F.coalesce(F.sum(F.when(F.col("price").isNotNull(), F.col("times"))), F.lit(0)).alias("prices"))
        columns = ", ".join(f"{name} {kind}" for name, kind in changes.dtypes if name in groups)
        earlier = completed_rows(spark, root, "totals", f"{columns}, {_TOTALS}", before=batch)
        if earlier is not None:
            both = _latest(earlier, list(groups)).withColumn("changed", F.lit(False)).unionByName(changes.withColumn("changed", F.lit(True)))
            changes = both.groupBy(*names).agg(
                F.sum("sales").alias("sales"), F.sum("total").cast("decimal(20,2)").alias("total"), F.sum("prices").alias("prices"),
                F.bool_or("changed").alias("changed")).where("changed").drop("changed")
        add_rows(changes, f"{root}/totals", batch)
        complete_batch(spark, root, batch)

    check_new_parts(feed, root)
    process_available(feed.writeStream, record, f"{root}/average-checkpoint")


def _latest(totals: DataFrame, names: list[str]) -> DataFrame:
    """The latest totals of each group. Sales are never taken back, so these have the most."""
    return totals.groupBy(*names).agg(F.max(F.struct("sales", "total", "prices")).alias("t")).select(*names, "t.*")


def _average(spark: SparkSession, root: str, groups: str) -> DataFrame:
    names = [column.split()[0] for column in groups.split(", ")]
    schema = f"{groups}, {_TOTALS}"
    totals = completed_rows(spark, root, "totals", schema)
    latest = _latest(spark.createDataFrame([], schema) if totals is None else totals, names)
    return latest.select(*names, exact_mean(F.col("total"), F.col("prices"), 2, "decimal(10,2)").alias("price_avg"))


def follow_avg_price_by_brand_year(feed: DataFrame, root: str) -> None:
    _follow_average(feed, root, {"brand_name": F.col("brand_name"), "year": F.year("sale_date")})


def avg_price_by_brand_year(spark: SparkSession, root: str) -> DataFrame:
    averages = _average(spark, root, "brand_name string, year int")
    return averages.orderBy(F.col("brand_name").asc_nulls_last(), F.col("year").asc_nulls_last())


def follow_avg_price_by_month(feed: DataFrame, root: str, year: int = 2022) -> None:
    _follow_average(feed, root, {"month": F.month("sale_date"), "year": F.year("sale_date")}, in_year(year))


def avg_price_by_month(spark: SparkSession, root: str) -> DataFrame:
    return _average(spark, root, "month int, year int").orderBy("year", "month")


# ------------------------------------------------------------------ quarantine
def follow_quarantine(spark: SparkSession, path: str, root: str, as_of: dt.date | None = None, feed: DataFrame | None = None) -> None:
    """Set aside the rows of the feed at ``path`` that break a row-level rule, and all deliveries of repeated ids.

    Rules of a single row are judged in the stream. Spark's state store counts the deliveries of each
    id; rows of repeated ids are then copied from the feed, the first delivery among them, once each.
    ``feed`` may give the stream of the same files, with options of its own.
    """
    feed = table_stream(spark, path) if feed is None else feed
    check_new_parts(feed, root)
    broken = rows_with_reasons(feed, as_of, keep=[FEED_POSITION]).where(F.size("reasons") > 0)
    append_available(broken, f"{root}/broken")
    append_updates(feed.groupBy("id").count(), f"{root}/repeated", keep="count > 1")

    held = _repeated_rows(spark, root).select(FEED_POSITION)
    repeated = _repeated_ids(spark, root)
    rows = read_staging(spark, path, with_position=True).join(repeated, "id", "left_semi").join(held, FEED_POSITION, "left_anti")
    rows.write.mode("append").parquet(f"{root}/repeated-rows")


def _repeated_ids(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema("id long, count long").parquet(f"{root}/repeated").select("id").distinct()


def _repeated_rows(spark: SparkSession, root: str) -> DataFrame:
    position = f"{FEED_POSITION} struct<file: string, row: long>"
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in STAGING_SCHEMA.fields] + [position])
    spark.createDataFrame([], schema).write.mode("append").parquet(f"{root}/repeated-rows")  # there may be no rows yet
    return spark.read.schema(schema).parquet(f"{root}/repeated-rows")


def quarantine_rows(spark: SparkSession, root: str) -> DataFrame:
    """The rows set aside, with their original columns and all reasons."""
    repeated = _repeated_rows(spark, root).withColumn("reasons", F.array(F.lit("repeated_id")))
    broken = spark.read.schema(repeated.schema).parquet(f"{root}/broken")
    reasons = F.array_sort(F.flatten(F.collect_set("reasons"))).alias("reasons")
    return broken.unionByName(repeated).groupBy(FEED_POSITION, *STAGING_SCHEMA.names).agg(reasons).drop(FEED_POSITION)


def quarantine_result(spark: SparkSession, root: str) -> DataFrame:
    """Each (id, reason) once."""
    broken = spark.read.schema("id long, reasons array<string>").parquet(f"{root}/broken")
    return broken.select("id", F.explode("reasons").alias("reason")).unionByName(
        _repeated_ids(spark, root).where("id is not null").withColumn("reason", F.lit("repeated_id"))).distinct()
