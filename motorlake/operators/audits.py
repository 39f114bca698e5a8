"""Constraint audits: each returns the violating rows as a DataFrame.

Spark's Parquet tables enforce no keys, lengths or CHECK rules, so the constraints of
the warehouse are evaluated as queries. A rule is violated only when it is false; a
null result passes. Row-level rules of a table are evaluated in one pass (an array of
violated rule names, exploded); key rules are grouped aggregations with map-side
combining; foreign keys are left-anti joins.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from functools import reduce
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorlake.functions.text import rtrim_spaces, trim_spaces
from motorlake.schemas import LENGTH_LIMITS


def day(as_of: dt.date | None) -> Column:
    """The given day, or else today."""
    return F.current_date() if as_of is None else F.lit(as_of)


def _c(name: str) -> Column:
    return F.col(name)


@dataclass
class TableRules:
    """The declared constraints of one warehouse table, in declaration order."""
    id_col: str
    unique: list[tuple[str, list[str]]] = field(default_factory=list)  # (rule, key columns)
    not_null: list[str] = field(default_factory=list)
    foreign: list[tuple[str, str, str]] = field(default_factory=list)  # (column, parent, parent key)
    lengths: dict[str, int] = field(default_factory=dict)
    checks: dict[str, Callable[[dt.date | None], Column]] = field(default_factory=dict)  # rule -> violated
    order: list[str] = field(default_factory=list)


def _rules() -> dict[str, TableRules]:
    return {
        "brands": TableRules(
            "brand_id", unique=[("unique_brand_name", ["brand_name"])], not_null=["brand_name"],
            lengths=LENGTH_LIMITS["brands"],
            checks={"chk_brand_name_not_empty": lambda _: trim_spaces("brand_name") == ""},
            order=["primary_key", "unique_brand_name", "not_null_brand_name", "length_brand_name",
                   "length_origin_country", "chk_brand_name_not_empty"]),
        "models": TableRules(
            "model_id", unique=[("unique_brand_id_model_name", ["brand_id", "model_name"])],
            not_null=["model_name", "brand_id"], foreign=[("brand_id", "brands", "brand_id")],
            lengths=LENGTH_LIMITS["models"],
            checks={"chk_model_name_not_empty": lambda _: trim_spaces("model_name") == "",
                    "chk_gasoline_positive": lambda _: _c("gasoline_consumption") <= 0},
            order=["primary_key", "unique_brand_id_model_name", "not_null_model_name", "not_null_brand_id",
                   "foreign_key_brand_id", "length_model_name", "chk_model_name_not_empty",
                   "chk_gasoline_positive"]),
        "colors": TableRules(
            "color_id", unique=[("unique_color_name", ["color_name"])], not_null=["color_name"],
            lengths=LENGTH_LIMITS["colors"],
            checks={"chk_color_name_trim": lambda _: (trim_spaces("color_name") != _c("color_name"))
                    | (_c("color_name") == "")},
            order=["primary_key", "unique_color_name", "not_null_color_name", "length_color_name",
                   "chk_color_name_trim"]),
        "customers": TableRules(
            "customer_id", unique=[("unique_phone", ["phone"])], lengths=LENGTH_LIMITS["customers"],
            checks={"chk_name_present": lambda _: _c("first_name").isNull() & _c("last_name").isNull(),
                    "chk_names_not_empty": lambda _: (F.coalesce(trim_spaces("first_name") == "", F.lit(False))
                                                      | F.coalesce(trim_spaces("last_name") == "", F.lit(False)))},
            order=["primary_key", "unique_phone", "length_first_name", "length_last_name", "length_phone",
                   "chk_name_present", "chk_names_not_empty"]),
        "sales": TableRules(
            "sale_id", foreign=[("model_id", "models", "model_id"), ("customer_id", "customers", "customer_id"),
                                ("color_id", "colors", "color_id")],
            checks={"chk_price_positive": lambda _: _c("price") <= 0,
                    "chk_discount_range": lambda _: (_c("discount") < 0) | (_c("discount") > 100),
                    "chk_sale_date_not_future": lambda as_of: _c("sale_date") > day(as_of)},
            order=["primary_key", "foreign_key_model_id", "foreign_key_customer_id", "foreign_key_color_id",
                   "chk_price_positive", "chk_discount_range", "chk_sale_date_not_future"]),
    }


def table_rules(require_origin_rule: bool = False) -> dict[str, TableRules]:
    """Constraints per table; the first rule version adds a non-blank origin rule."""
    rules = _rules()
    if require_origin_rule:
        brands = rules["brands"]
        brands.checks["chk_origin_country_not_empty"] = lambda _: trim_spaces("origin_country") == ""
        brands.order.append("chk_origin_country_not_empty")
    return rules


# ---------------------------------------------------------------- detail audits
def primary_key_violations(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Key values that are null or carried by two or more rows, with their row count."""
    counts = df.groupBy(F.col(key).alias("key_value")).agg(F.count(F.lit(1)).alias("rows"))
    return counts.where(F.col("key_value").isNull() | (F.col("rows") >= 2)).select(
        F.lit(table_name).alias("table_name"), F.col("key_value").cast("long"), "rows")


def unique_violations(df: DataFrame, table_name: str, cols: list[str]) -> DataFrame:
    """Natural keys held by two or more rows; a key with a null part never conflicts.

    ``key_value`` is the value itself, or the parts joined by '|' for composite keys.
    """
    present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
    key = F.col(cols[0]).cast("string") if len(cols) == 1 else F.concat_ws("|", *[F.col(c).cast("string") for c in cols])
    counts = df.where(present).groupBy(*cols).agg(F.count(F.lit(1)).alias("rows"))
    return counts.where(F.col("rows") >= 2).select(
        F.lit(table_name).alias("table_name"), key.alias("key_value"), "rows")


def not_null_violations(df: DataFrame, table_name: str, id_col: str, cols: list[str]) -> DataFrame:
    found = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols]))
    return (df.select(F.col(id_col).cast("long").alias("row_id"), F.explode(found).alias("column_name"))
            .select(F.lit(table_name).alias("table_name"), "column_name", "row_id").distinct())


def foreign_key_violations(child: DataFrame, table_name: str, id_col: str, column: str,
                           parent: DataFrame, parent_key: str) -> DataFrame:
    """Child rows whose non-null key equals no parent key (left-anti join)."""
    keys = parent.select(F.col(parent_key).alias("_parent_key")).where(F.col("_parent_key").isNotNull())
    orphans = (child.where(F.col(column).isNotNull())
               .join(keys, F.col(column) == F.col("_parent_key"), "left_anti"))
    return orphans.select(F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"),
                          F.col(id_col).cast("long").alias("row_id"),
                          F.col(column).cast("long").alias("missing_key")).distinct()


def length_violations(df: DataFrame, table_name: str, id_col: str, limits: dict[str, int]) -> DataFrame:
    """Text longer than its limit, counted in characters after removing trailing spaces."""
    over = F.array_compact(F.array(*[
        F.when(F.length(rtrim_spaces(c)) > n, F.struct(F.lit(c).alias("column_name"),
                                                       F.length(rtrim_spaces(c)).alias("length")))
        for c, n in limits.items()]))
    return (df.select(F.col(id_col).cast("long").alias("row_id"), F.explode(over).alias("v"))
            .select(F.lit(table_name).alias("table_name"), F.col("v.column_name"), "row_id",
                    F.col("v.length").cast("int").alias("length")).distinct())


def check_violations(df: DataFrame, table_name: str, id_col: str,
                     checks: dict[str, Callable[[dt.date | None], Column]], as_of: dt.date | None) -> DataFrame:
    """Rows breaking named rules (only a true violation predicate counts)."""
    broken = F.array_compact(F.array(*[F.when(pred(as_of), F.lit(rule)) for rule, pred in checks.items()]))
    return (df.select(F.col(id_col).cast("long").alias("row_id"), F.explode(broken).alias("rule"))
            .select(F.lit(table_name).alias("table_name"), "rule", "row_id").distinct())


# ---------------------------------------------------------------- over a set of tables
def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def audit_primary_keys(tables: dict[str, DataFrame], names: dict[str, str], extra: list[DataFrame] = ()) -> DataFrame:
    rules = table_rules()
    return _union(list(extra) + [primary_key_violations(tables[t], names[t], rules[t].id_col) for t in rules])


def audit_unique_keys(tables: dict[str, DataFrame], names: dict[str, str]) -> DataFrame:
    rules = table_rules()
    return _union([unique_violations(tables[t], names[t], cols)
                   for t in rules for _, cols in rules[t].unique])


def audit_not_null(tables: dict[str, DataFrame], names: dict[str, str]) -> DataFrame:
    rules = table_rules()
    return _union([not_null_violations(tables[t], names[t], rules[t].id_col, rules[t].not_null)
                   for t in rules if rules[t].not_null])


def audit_foreign_keys(tables: dict[str, DataFrame], names: dict[str, str]) -> DataFrame:
    rules = table_rules()
    return _union([foreign_key_violations(tables[t], names[t], rules[t].id_col, col, tables[parent], pkey)
                   for t in rules for col, parent, pkey in rules[t].foreign])


def audit_lengths(tables: dict[str, DataFrame], names: dict[str, str]) -> DataFrame:
    rules = table_rules()
    return _union([length_violations(tables[t], names[t], rules[t].id_col, rules[t].lengths)
                   for t in rules if rules[t].lengths])


def audit_check_rules(tables: dict[str, DataFrame], names: dict[str, str], as_of: dt.date | None = None,
                      require_origin_rule: bool = False) -> DataFrame:
    rules = table_rules(require_origin_rule)
    return _union([check_violations(tables[t], names[t], rules[t].id_col, rules[t].checks, as_of)
                   for t in rules if rules[t].checks])


# ---------------------------------------------------------------- summaries
def _row_rules(r: TableRules, as_of: dt.date | None) -> dict[str, Column]:
    """Whether a row violates each rule that needs no other row."""
    found = {f"not_null_{c}": F.col(c).isNull() for c in r.not_null}
    found |= {f"length_{c}": F.length(rtrim_spaces(c)) > n for c, n in r.lengths.items()}
    return found | {rule: violated(as_of) for rule, violated in r.checks.items()}


def _table_counts(tables: dict[str, DataFrame], table: str, r: TableRules, as_of: dt.date | None) -> list[DataFrame]:
    """Violation counts of all rules of a table but the unique ones.

    Rules of a single row are counted in one pass that shuffles nothing. Keys are checked by themselves, so that
    only ids and references are shuffled. A repeated row with a missing parent counts once.
    """
    rows = tables[table]
    ids = rows.groupBy(F.col(r.id_col).alias("_id")).agg(F.count("*").alias("_rows"))
    parts = [_count(ids.where(F.col("_id").isNull() | (F.col("_rows") > 1)), table, "primary_key")]
    for column, parent, parent_id in r.foreign:
        orphans = foreign_key_violations(rows, table, r.id_col, column, tables[parent], parent_id)
        parts.append(_count(orphans.select("row_id").distinct(), table, f"foreign_key_{column}"))
    counts = {rule: F.count_if(F.coalesce(violated, F.lit(False))) for rule, violated in _row_rules(r, as_of).items()}
    pairs = ", ".join(f"'{rule}', `{rule}`" for rule in counts)
    found = rows.agg(*[total.alias(rule) for rule, total in counts.items()])
    return [*parts, found.select(F.lit(table).alias("table_name"), F.expr(f"stack({len(counts)}, {pairs}) AS (rule, violations)"))]


def _count(df: DataFrame, table: str, rule: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), "violations")


def audit_summary(tables: dict[str, DataFrame], as_of: dt.date | None = None,
                  require_origin_rule: bool = False) -> DataFrame:
    """Violation counts per (table, rule) for every declared rule, zeros included.

    Key rules count distinct offending key values; the others count violating rows.
    Tables are keyed by their short names: brands, models, colors, customers, sales.
    """
    rules = table_rules(require_origin_rule)
    parts = [part for t, r in rules.items() for part in _table_counts(tables, t, r, as_of)]
    parts += [_count(unique_violations(tables[t], t, cols), t, rule) for t, r in rules.items() for rule, cols in r.unique]
    summary = _union(parts).select("table_name", "rule", F.col("violations").cast("long"))
    order = [(t, rule, i) for i, (t, rule) in enumerate((t, rule) for t, r in rules.items() for rule in r.order)]
    ranks = summary.sparkSession.createDataFrame(order, "table_name string, rule string, _pos int")
    return summary.join(ranks, ["table_name", "rule"]).orderBy("_pos").drop("_pos")
