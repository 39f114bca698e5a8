"""Ingest a raw feed file into the staging table, enforcing its primary key.

Ids are counted first, which shuffles nothing but them. Only rows of repeated ids are then compared:
the smallest and largest whole row of an id are equal exactly when every delivery of that id is
identical, in which case the row is kept once. Ids whose deliveries differ, and a null id, are set
aside with all their rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorlake.schemas import STAGING_SCHEMA
from motorlake.session import materialize
from motorlake.sources.warehouse import Warehouse

RAW_COLUMNS = [f.name for f in STAGING_SCHEMA.fields]


def repeated_ids(raw: DataFrame) -> DataFrame:
    """The ids that several rows have."""
    ids = raw.where("id is not null").groupBy("id").agg(F.count("*").alias("_n")).where("_n > 1").select("id")
    # Stored, the repeated ids have a known size, so that Spark need not shuffle the feed to look up a few.
    return materialize(ids, "repeated-ids")


def split_feed(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row per id whose rows are all identical (nulls equal), and every row of the other ids and of a null id."""
    raw = raw.select(*RAW_COLUMNS)
    repeated = repeated_ids(raw)
    rows = materialize(raw.join(repeated, "id", "left_semi"), "repeated-rows")
    row = F.struct(*RAW_COLUMNS)
    per_id = rows.groupBy("id").agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    same = F.col("_lo").eqNullSafe(F.col("_hi"))
    once = raw.where("id is not null").join(repeated, "id", "left_anti")
    accepted = once.unionByName(per_id.where(same).select("_lo.*"))
    conflicts = rows.join(per_id.where(~same).select("id"), "id", "left_semi").unionByName(raw.where("id is null"))
    return accepted, conflicts


def accepted_rows(raw: DataFrame) -> DataFrame:
    """One row per id whose rows are all identical (nulls equal)."""
    return split_feed(raw)[0]


def conflicting_rows(raw: DataFrame) -> DataFrame:
    """Every row of an id whose rows differ, and every row with a null id."""
    return split_feed(raw)[1]


def ingest_feed(raw: DataFrame, store: Warehouse, table: str = "staging_sales",
                quarantine: str = "staging_quarantine") -> None:
    """Append the feed's clean rows to the staging table and its conflicts to quarantine.

    Ids already staged are skipped when their row is unchanged and quarantined when it
    differs. An id in quarantine stays there with every new row that it gets. A rerun with
    the same file changes neither table, and completes a run that stopped between the two.
    """
    accepted, conflicts = split_feed(raw)
    if store.has(table):
        staged = store.read(table)
        row = F.struct(*[F.col(c) for c in RAW_COLUMNS])
        staged_rows = staged.select(F.col("id").alias("_sid"), row.alias("_srow"))
        joined = accepted.join(staged_rows, F.col("id") == F.col("_sid"), "left")
        changed = joined.where(F.col("_sid").isNotNull() & ~row.eqNullSafe(F.col("_srow"))).select(*RAW_COLUMNS)
        accepted = joined.where(F.col("_sid").isNull()).select(*RAW_COLUMNS)
        conflicts = conflicts.unionByName(changed)
    if store.has(quarantine):
        held = store.read(quarantine).select(*RAW_COLUMNS)
        ids = held.select("id").distinct()
        conflicts = conflicts.unionByName(accepted.join(ids, "id", "left_semi").select(*RAW_COLUMNS))
        accepted = accepted.join(ids, "id", "left_anti").select(*RAW_COLUMNS)
        row = F.struct(*RAW_COLUMNS)
        known = held.select(row.alias("_held")).distinct()
        conflicts = conflicts.join(known, row.eqNullSafe(F.col("_held")), "left_anti")
    # Ids go to quarantine first, so that a stop never leaves one in the staging table only.
    store.append(quarantine, conflicts)
    store.append(table, accepted)
