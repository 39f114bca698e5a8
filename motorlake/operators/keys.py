"""Dense surrogate keys 1..n that do not depend on partitioning or on reruns.

A ``row_number`` over a whole table runs in one task, and ``monotonically_increasing_id`` leaves gaps.
Both functions here number the rows of many small parts, store them once with their part and place,
and add where each part begins. Only one count per part reaches the driver.

* ``number_rows`` takes hash buckets of the key as parts. Ids follow no visible order, and the rows are
  shuffled once.
* ``number_in_order`` takes ranges of the key, for tables whose ids must follow it. Spark samples the
  rows to find the ranges, so they should be cheap to read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from motorlake.session import materialize

#: Hash buckets of a table; ids depend on this number.
BUCKETS = 4096
_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in its low 33 bits


def _place() -> Column:
    """A row's number in its task."""
    return F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _ROW_BITS) - 1)).alias("_place")


def _shifts(parts: list[Row], start: int = 1) -> Column:
    """What to add to the places of each part (_part, n, first), which count from ``first`` on."""
    own = {r["_part"]: r for r in parts}
    shifts, running = [], start
    for part in range(max(own, default=0) + 1):
        shifts.append(running - own[part]["first"] if part in own else 0)
        running += own[part]["n"] if part in own else 0
    return _at_part(shifts)


def _at_part(values: list[int]) -> Column:
    """The value of a row's ``_part``. One literal holds them all, as thousands would be slow to plan."""
    return F.element_at(F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>"), F.col("_part") + F.lit(1))


def distinct_rows(df: DataFrame) -> DataFrame:
    """The distinct rows of a large table in which few rows repeat, dealt by ``_part``, their hash bucket.

    ``distinct`` first compares the rows that each task reads. Where few repeat, that fills the task's
    memory and then its disk, and saves nothing. Here rows are compared only after they were dealt out.
    """
    part = F.pmod(F.xxhash64(*df.columns), F.lit(BUCKETS)).cast("int")
    return df.withColumn("_part", part).repartition("_part").dropDuplicates()


def number_rows(df: DataFrame, id_col: str, key: list[str], start: int = 1, repeats: bool = False) -> DataFrame:
    """Prepend ``id_col``, which numbers the rows from ``start`` on without gaps.

    ``key`` must be unique, unless ``repeats`` asks for distinct rows, which takes no further shuffle; ``key`` then
    names all columns. Equal rows get equal ids in every run.
    """
    df = df.select(*key) if repeats else df
    # The second hash settles the rare keys that share the first one. Tasks compute both anew, so only the rows are shuffled.
    first, second = F.xxhash64(*key), F.xxhash64(F.lit(1), *key)
    part = F.pmod(first, F.lit(BUCKETS)).cast("int")
    dealt = distinct_rows(df) if repeats else df.repartition(part)
    ordered = dealt.sortWithinPartitions(part, first, second)
    stored = materialize(ordered.select(*df.columns, part.alias("_part"), _place()), "numbered-rows")
    parts = stored.groupBy("_part").agg(F.count("*").alias("n"), F.min("_place").alias("first")).collect()  # at most BUCKETS rows
    return stored.select((_shifts(parts, start) + F.col("_place")).alias(id_col), *df.columns)


def number_in_order(df: DataFrame, id_col: str, order: list[str], within: str | None = None, num_partitions: int | None = None) -> DataFrame:
    """Prepend ``id_col``, which numbers the rows 1..n ascending by ``order``, nulls last.

    ``within`` names a column of few values (such as the table that a row belongs to), each of which
    is numbered by itself, all in one pass. ``order`` must be unique there.
    """
    columns = df.columns
    by = [F.col(c).asc_nulls_last() for c in ([within] if within else []) + order]
    ranged = df.repartitionByRange(num_partitions, *by) if num_partitions else df.repartitionByRange(*by)
    stored = materialize(ranged.sortWithinPartitions(*by).select(*columns, F.spark_partition_id().alias("_part"), _place()), "ordered-rows")
    group = F.col(within) if within else F.lit("")
    parts = stored.groupBy(group.alias("_group"), "_part").agg(F.count("*").alias("n"), F.min("_place").alias("first")).collect()
    number = F.lit(None).cast("long")
    for value in {r["_group"] for r in parts}:
        shift = _shifts([r for r in parts if r["_group"] == value])
        number = F.when(group.eqNullSafe(F.lit(value)), shift + F.col("_place")).otherwise(number)
    return stored.select(number.alias(id_col), *columns)
