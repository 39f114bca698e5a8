"""Make dirty rows fit the declared constraints instead of rejecting them.

``judge_feed`` and ``settle_attributes`` prepare a feed for a load that always passes its
audit; ``repair_tables`` brings tables that are already published back in order. What cannot
be kept is never lost: it comes out with its original columns, for a quarantine table.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorlake.functions.text import rtrim_spaces, trim_spaces
from motorlake.operators.audits import TableRules, table_rules
from motorlake.operators.diagnostics import RAW_TEXT, drop_reason, row_reasons
from motorlake.operators.normalize import DIMENSIONS, KEY_FIELDS, BuiltTables, number_dimensions, with_sales
from motorlake.operators.parse import PARSED_COLUMNS, parse_staging
from motorlake.schemas import STAGING_SCHEMA
from motorlake.session import materialize
from motorlake.sources.ingest import repeated_ids

# What makes a purchase, apart from attributes that belong to its brand, model or customer.
PURCHASE = ["brand_name", "model_name", "color_name", "phone", "price", "discount", "sale_date"]
ATTRIBUTES = ["brand_origin", "gasoline_consumption", "first_name", "last_name"]


# ------------------------------------------------------------------ feeds
def judge_feed(raw: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Each distinct feed row, parsed, with its original columns (``_row``) and ``reasons``.

    Rows without a reason can be loaded. An id whose rows differ is in conflict, and all of
    its rows are set aside: nothing says which of them is right. Only rows of repeated ids and
    without an id are compared, so the others are not shuffled.
    """
    columns = STAGING_SCHEMA.names
    raw = raw.select(*columns)
    repeated = repeated_ids(raw)
    again = raw.join(repeated, "id", "left_semi").unionByName(raw.where("id is null")).distinct()
    again = materialize(again, "repeated-rows")
    conflicts = again.where("id is not null").groupBy("id").agg(F.count("*").alias("_n")).where("_n > 1").select("id", F.lit(True).alias("_conflict"))
    once = raw.where("id is not null").join(repeated, "id", "left_anti").withColumn("_conflict", F.lit(None).cast("boolean"))
    marked = once.unionByName(again.join(conflicts, "id", "left")).select(
        *columns, "_conflict", F.struct(*columns).alias("_row"), F.col("person_name").isNotNull().alias("_person_present"),
        *[F.col(source).alias(name) for source, name in RAW_TEXT.items()])
    parsed = parse_staging(marked, keep=["_conflict", "_row", "_person_present", *RAW_TEXT.values()])
    whole_feed = F.array_compact(F.array(F.when(F.col("_conflict"), F.lit("conflicting_id")), drop_reason()))
    return parsed.select(*PARSED_COLUMNS, "_row", F.array_union(whole_feed, row_reasons(as_of)).alias("reasons"))


def sound_rows(raw: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """The feed's rows that can be loaded, with what ``settle_attributes`` and ``build_settled`` need."""
    # Stored before they are filtered, or Spark would parse each row once for the filter and once more for its values.
    judged = materialize(judge_feed(raw, as_of).select(*PURCHASE, *ATTRIBUTES, "reasons"), "judged-feed")
    return judged.where(F.size("reasons") == 0)


def _most_frequent(rows: DataFrame, key: list[str], values: list[str]) -> DataFrame:
    """Per key, the most frequent non-null values; of equally frequent ones, the smallest. Nulls if there are none."""
    missing = reduce(lambda a, b: a & b, [F.col(v).isNull() for v in values])
    counts = rows.groupBy(*key, *values).agg(F.count("*").alias("_n"))
    best = counts.groupBy(*key).agg(F.min(F.struct(missing.alias("_missing"), (-F.col("_n")).alias("_n"), *values)).alias("_best"))
    return best.select(*key, *[F.col(f"_best.{v}").alias(v) for v in values])


def settle_attributes(rows: DataFrame) -> DataFrame:
    """Distinct purchases of parsed rows, with one origin per brand, one consumption per model
    and one name per phone.

    Conflicting attributes are settled by majority. The result can be built into tables like
    parsed rows, and their natural keys are then unique.
    """
    settled = (
        rows.select(*PURCHASE).distinct()
        .join(_most_frequent(rows, ["brand_name"], ["brand_origin"]), "brand_name", "left")
        .join(_most_frequent(rows, ["brand_name", "model_name"], ["gasoline_consumption"]), ["brand_name", "model_name"], "left")
        .join(_most_frequent(rows, ["phone"], ["first_name", "last_name"]), "phone", "left"))
    return settled.select("*", *[F.lit(False).alias(c) for c in PARSED_COLUMNS if c.startswith("bad_")])


def build_settled(rows: DataFrame) -> BuiltTables:
    """The five tables of parsed rows, with attributes settled as in ``settle_attributes``.

    Each dimension has one row per name or phone, so purchases are looked up by these alone and
    never carry the attributes.
    """
    found = {
        "brand": _most_frequent(rows, ["brand_name"], ["brand_origin"]).withColumnRenamed("brand_origin", "origin_country"),
        "model": _most_frequent(rows, ["brand_name", "model_name"], ["gasoline_consumption"]),
        "color": rows.select("color_name").distinct(),
        "customer": _most_frequent(rows, ["phone"], ["first_name", "last_name"]),
    }
    keys = reduce(DataFrame.unionByName, [
        table.select(F.lit(kind).alias("kind"), *[(F.col(c) if c in table.columns else F.lit(None)).cast(t).alias(c) for c, t in KEY_FIELDS])
        for kind, table in found.items()])
    built = number_dimensions(materialize(keys, "settled-keys", partition_by=["kind"]), list(DIMENSIONS))
    sales = (rows.select(*PURCHASE).distinct()
             .join(built["models"].select("model_id", "brand_name", "model_name"), ["brand_name", "model_name"])
             .join(built["colors"], "color_name").join(built["customers"].select("customer_id", "phone"), "phone"))
    return with_sales(built, sales)


# ------------------------------------------------------------------ published tables
@dataclass
class Repair:
    """The repaired tables, the removed rows as they were, and what happened to which row."""
    tables: dict[str, DataFrame]
    removed: dict[str, DataFrame]
    actions: DataFrame


# Text that is trimmed before rules and keys are looked at.
TRIMMED = {"brand_name", "model_name", "color_name", "first_name", "last_name", "phone"}


def _breaks_rule(rules: TableRules, as_of: dt.date | None) -> Column:
    """Whether a row breaks a rule that needs no other row; ``_orphan`` marks missing parents."""
    found = [F.col("_orphan"), *[F.col(c).isNull() for c in rules.not_null]]
    found += [F.length(rtrim_spaces(c)) > n for c, n in rules.lengths.items()]
    found += [violated(as_of) for violated in rules.checks.values()]
    return reduce(lambda a, b: a | b, [F.coalesce(c, F.lit(False)) for c in found])


def _repoint(rows: DataFrame, column: str, parents: DataFrame, parent_id: str) -> DataFrame:
    """Let ``column`` refer to the row that its parent was merged into."""
    kept = parents.where("_kept is not null").select(F.col(parent_id).alias("_parent"), F.col("_kept").alias("_moved"))
    joined = rows.join(kept, F.col(column) == F.col("_parent"), "left")
    orphan = F.col("_orphan") | (F.col(column).isNotNull() & F.col("_moved").isNull())
    # An orphan keeps its old reference, which tells it apart from rows without one.
    return joined.withColumns({"_orphan": orphan, column: F.coalesce("_moved", column)}).drop("_parent", "_moved")


def _settle_ids(rows: DataFrame, rules: TableRules, as_of: dt.date | None) -> DataFrame:
    """Add ``_kept``: the id of the row that stands for this one, or null if none does."""
    rows = rows.withColumn("_sound_id", F.when(~_breaks_rule(rules, as_of), F.col(rules.id_col)))
    if not rules.unique:
        return rows.withColumnRenamed("_sound_id", "_kept").drop("_orphan")
    (_, key), = rules.unique
    whole_key = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key])
    groups = rows.where(whole_key).groupBy(*key).agg(F.min("_sound_id").alias("_group_id"))
    kept = F.when(whole_key, F.col("_group_id")).otherwise(F.col("_sound_id"))
    return rows.join(groups, key, "left").withColumn("_kept", kept).drop("_orphan", "_sound_id", "_group_id")


def repair_tables(tables: dict[str, DataFrame], names: dict[str, str], as_of: dt.date | None = None) -> Repair:
    """Merge dimension rows that share a unique key, and remove rows that break a rule.

    Of the rows that share a key, the smallest id among those that break no rule stays, and
    references move to it. ``names`` gives the table names used in ``actions``: (table_name,
    row_id, action, kept_id). Parents are settled before the tables that refer to them.
    """
    settled: dict[str, DataFrame] = {}
    rules = table_rules()
    for table, r in rules.items():
        df = tables[table]
        rows = df.select(*[trim_spaces(c).alias(c) if c in TRIMMED else F.col(c) for c in df.columns],
                         F.struct(*df.columns).alias("_row"), F.lit(False).alias("_orphan"))
        for column, parent, parent_id in r.foreign:
            rows = _repoint(rows, column, settled[parent], parent_id)
        settled[table] = materialize(_settle_ids(rows, r, as_of), f"repaired-{table}")
    actions = reduce(DataFrame.unionByName, [
        rows.where(~F.col("_kept").eqNullSafe(F.col(rules[t].id_col))).select(
            F.lit(names[t]).alias("table_name"), F.col(rules[t].id_col).alias("row_id"),
            F.when(F.col("_kept").isNull(), "removed").otherwise("merged").alias("action"), F.col("_kept").alias("kept_id"))
        for t, rows in settled.items()])
    return Repair(
        {t: rows.where(F.col("_kept") == F.col(rules[t].id_col)).select(*tables[t].columns) for t, rows in settled.items()},
        {t: rows.where("_kept is null").select("_row.*") for t, rows in settled.items()},
        actions)
