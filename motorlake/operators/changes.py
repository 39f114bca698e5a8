"""What a full refresh would add to the published tables, remove from them or change."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorlake.operators.repair import PURCHASE

# Per table: the columns of its natural key, and those that may change under a key.
COMPARED = {
    "brands": (["brand_name"], ["origin_country"]),
    "models": (["brand_name", "model_name"], ["gasoline_consumption"]),
    "colors": (["color_name"], []),
    "customers": (["phone"], ["first_name", "last_name"]),
    "sales": (PURCHASE, []),
}
_VALUES = ["origin_country", "gasoline_consumption", "first_name", "last_name"]


def _tagged(rows: DataFrame, tables: list[str]) -> DataFrame:
    """One row per row and table, with the table's keys and values; other columns are null."""
    types = dict(rows.dtypes)
    entries = [
        F.struct(F.lit(table).alias("table_name"), *[
            (F.col(c) if c in COMPARED[table][0] + COMPARED[table][1] else F.lit(None).cast(types[c])).alias(c)
            for c in PURCHASE + _VALUES])
        for table in tables]
    return rows.select(F.inline(F.array(*entries)))


def refresh_changes(new_sales: DataFrame, old: dict[str, DataFrame]) -> DataFrame:
    """(table_name, the columns of ``PURCHASE``, change) for each key that a refresh touches.

    ``new_sales`` are the sales of the refresh with the attributes of their brand, model, color
    and customer; ``old`` are the published tables. ``change`` is added, removed, or changed: no
    old row with the key has the new attributes. Nulls are equal. Rows are only aggregated, first
    by key and attributes, then by key, so a value that most rows share does no harm. Sales have no
    attributes and are aggregated once.
    """
    models = old["models"].join(old["brands"].select("brand_id", "brand_name"), "brand_id", "left")
    sales = (old["sales"].join(models.select("model_id", "model_name", "brand_name"), "model_id", "left")
             .join(old["colors"], "color_id", "left").join(old["customers"].select("customer_id", "phone"), "customer_id", "left"))
    new = new_sales.select(*PURCHASE, *_VALUES)
    dimensions = [table for table in COMPARED if table != "sales"]
    rows = _tagged(new, dimensions).withColumn("is_new", F.lit(True))
    for table, published in {**{t: old[t] for t in dimensions}, "models": models}.items():
        filled = published.select(*[
            (F.col(c) if c in published.columns else F.lit(None)).cast(t).alias(c) for c, t in new.dtypes])
        rows = rows.unionByName(_tagged(filled, [table]).withColumn("is_new", F.lit(False)))
    key = ["table_name", *PURCHASE]
    entries = rows.groupBy(*key, *_VALUES).agg(F.bool_or("is_new").alias("in_new"), F.bool_or(~F.col("is_new")).alias("in_old"))
    found = entries.groupBy(*key).agg(
        F.bool_or("in_new").alias("in_new"), F.bool_or("in_old").alias("in_old"), F.bool_or(F.col("in_new") & F.col("in_old")).alias("same"))
    both = new.select(*PURCHASE, F.lit(True).alias("is_new")).unionByName(sales.select(*PURCHASE, F.lit(False).alias("is_new")))
    traded = both.groupBy(*PURCHASE).agg(F.bool_or("is_new").alias("in_new"), F.bool_or(~F.col("is_new")).alias("in_old"))
    found = found.unionByName(traded.select(F.lit("sales").alias("table_name"), "*", (F.col("in_new") & F.col("in_old")).alias("same")))
    change = F.when(~F.col("in_old"), "added").when(~F.col("in_new"), "removed").when(~F.col("same"), "changed")
    return found.select(*key, change.alias("change")).where("change is not null")
