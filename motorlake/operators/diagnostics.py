"""Staging-feed diagnostics: cast failures, dropped and collapsed sales, key conflicts,
column completeness and row quarantine.

All of them are row-local predicates over parsed rows plus grouped aggregations;
none needs the dimension tables, because in the load every dimension row a staging
row needs is built from that same row (a usable brand, model, color or phone always
resolves), so whether a row yields a sale is decided by the row alone.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorlake.functions.text import is_blank, is_null_text, rtrim_spaces
from motorlake.operators.audits import day
from motorlake.operators.normalize import TUPLE_COLUMNS, model_rows, normalization_keys
from motorlake.operators.parse import (
    brand_usable, color_usable, model_usable, no_bad_flags, parse_staging, phone_usable,
)
from motorlake.schemas import SALE_NATURAL_KEY, STAGING_SCHEMA

RAW_TEXT = {"gasoline_consumption": "_raw_consumption", "discount": "_raw_discount", "date": "_raw_date",
            "price": "_raw_price"}


def parse_with_raw(raw: DataFrame) -> DataFrame:
    """Parsed rows that also keep the raw text of the four typed columns."""
    renamed = raw.select("*", *[F.col(src).alias(dst) for src, dst in RAW_TEXT.items()])
    return parse_staging(renamed, keep=list(RAW_TEXT.values()))


def reaches_model_load() -> Column:
    return brand_usable() & model_usable()


def reaches_sale_load() -> Column:
    """The row yields a sale once its price, discount and date parse."""
    return brand_usable() & model_usable() & ~F.col("bad_consumption") & color_usable() & phone_usable()


def decimal_text(value: Column) -> Column:
    """A double written in plain decimal notation, without trailing zeros."""
    fixed = value.try_cast("decimal(38,10)").cast("string")
    plain = F.regexp_replace(F.regexp_replace(fixed, "0+$", ""), r"\.$", "")
    return F.coalesce(plain, value.cast("string"))


# ------------------------------------------------------------------ casts
def audit_casts(raw: DataFrame) -> DataFrame:
    """Staging values that cannot be typed, and whether each would abort the load.

    A consumption error aborts the load when the row reaches the model load; the other
    three abort it when the row would otherwise yield a sale.
    """
    p = parse_with_raw(raw)
    found = F.array_compact(F.array(
        F.when(F.col("bad_consumption"), F.struct(F.lit("gasoline_consumption").alias("column_name"),
                                                  F.col("_raw_consumption").alias("value"),
                                                  reaches_model_load().alias("reaches_load"))),
        F.when(F.col("bad_price"), F.struct(F.lit("price").alias("column_name"),
                                            decimal_text(F.col("_raw_price")).alias("value"),
                                            reaches_sale_load().alias("reaches_load"))),
        F.when(F.col("bad_discount"), F.struct(F.lit("discount").alias("column_name"),
                                               F.col("_raw_discount").alias("value"),
                                               reaches_sale_load().alias("reaches_load"))),
        F.when(F.col("bad_date"), F.struct(F.lit("date").alias("column_name"),
                                           F.col("_raw_date").alias("value"),
                                           reaches_sale_load().alias("reaches_load"))),
    ))
    rows = p.select("id", F.explode(found).alias("v")).select("id", "v.*")
    return rows.groupBy("id", "column_name").agg(
        F.min("value").alias("value"), F.max(F.coalesce("reaches_load", F.lit(False))).alias("reaches_load"))


# ------------------------------------------------------------------ dropped sales
def _drop_reasons() -> dict[str, Column]:
    """Why a parsed row yields no sale; the first reason that applies counts."""
    return {
        "no_brand": ~brand_usable(), "no_model": ~model_usable(), "bad_consumption": F.col("bad_consumption"),
        "no_color": ~color_usable(), "no_phone": ~phone_usable(),
        "bad_value": F.col("bad_price") | F.col("bad_discount") | F.col("bad_date"),
    }


def _first(reasons: dict[str, Column]) -> Column:
    return F.coalesce(*[F.when(applies, F.lit(reason)) for reason, applies in reasons.items()])


def drop_reason() -> Column:
    """The first reason a parsed row yields no sale; null when it yields one."""
    return _first(_drop_reasons())


def dropped_sales_report(parsed: DataFrame) -> DataFrame:
    """One row per id that yields no sale, with the first reason that applies to any of its rows.

    An id on several rows yields no sale only if none of its rows does.
    """
    per_id = parsed.groupBy("id").agg(
        F.bool_or(drop_reason().isNull()).alias("_yields"), *[F.bool_or(drop_reason() == reason).alias(reason) for reason in _drop_reasons()])
    return per_id.where("not _yields").select("id", _first({reason: F.col(reason) for reason in _drop_reasons()}).alias("reason"))


# ------------------------------------------------------------------ collapsed purchases
def collapsed_purchases_report(parsed: DataFrame) -> DataFrame:
    """Sales into which several staging rows collapse, with the number of rows and ids.

    Rows are counted per (purchase, id) and then per purchase, both map-side combined,
    before the counted purchases are resolved like the load resolves them.
    """
    usable = no_bad_flags() & brand_usable() & model_usable() & color_usable() & phone_usable()
    per_id = parsed.where(usable).groupBy(*TUPLE_COLUMNS, "id").agg(F.count(F.lit(1)).alias("_n"))
    per_tuple = per_id.groupBy(*TUPLE_COLUMNS).agg(F.sum("_n").alias("staging_rows"),
                                                    F.count(F.lit(1)).alias("distinct_ids"))
    keys = normalization_keys(parsed, kinds=["brand", "model", "customer"])
    brands = keys.where(F.col("kind") == "brand").select("brand_name", "origin_country")
    models = model_rows(keys.where(F.col("kind") == "model").select("brand_name", "model_name", "gasoline_consumption"),
                        brands)
    customers = keys.where(F.col("kind") == "customer").select("first_name", "last_name", "phone")
    m = models.select(F.col("brand_name").alias("_m_brand"), F.col("model_name").alias("_m_model"),
                      F.col("gasoline_consumption").alias("_m_cons"), "origin_country")
    resolved = (per_tuple.where(F.col("staging_rows") > 1)
                .join(m, (F.col("brand_name") == F.col("_m_brand")) & (F.col("model_name") == F.col("_m_model"))
                      & F.col("gasoline_consumption").eqNullSafe(F.col("_m_cons")))
                .join(customers, "phone"))
    return resolved.select(*SALE_NATURAL_KEY, F.col("staging_rows").cast("long"), F.col("distinct_ids").cast("long"))


# ------------------------------------------------------------------ key conflicts
def _variants(rows: DataFrame, kind: str, key: Column, attr: Column) -> DataFrame:
    pairs = rows.select(key.alias("key_value"), attr.alias("_attr")).distinct()
    counted = pairs.groupBy("key_value").agg(F.count(F.lit(1)).alias("variants"))
    return counted.where(F.col("variants") >= 2).select(F.lit(kind).alias("kind"), "key_value",
                                                        F.col("variants").cast("long"))


def _or_null_text(c: Column) -> Column:
    return F.coalesce(c, F.lit("null"))


def staging_key_conflicts(parsed: DataFrame) -> DataFrame:
    """Natural keys whose rows carry two or more distinct attributes (null is one value):
    a brand with several origins, a model with several consumptions, a phone with
    several names. Each would break a uniqueness rule of the load."""
    brands = parsed.where(brand_usable())
    models = parsed.where(brand_usable() & model_usable() & ~F.col("bad_consumption"))
    phones = parsed.where(phone_usable())
    return reduce(DataFrame.unionByName, [
        _variants(brands, "brand", F.col("brand_name"), F.col("brand_origin")),
        _variants(models, "model", F.concat(F.col("brand_name"), F.lit("|"), F.col("model_name")),
                  F.col("gasoline_consumption").cast("string")),
        _variants(phones, "phone", F.col("phone"),
                  F.concat(_or_null_text(F.col("first_name")), F.lit(" "), _or_null_text(F.col("last_name")))),
    ])


# ------------------------------------------------------------------ completeness
def staging_completeness_profile(raw: DataFrame) -> DataFrame:
    """Per staging column: rows, nulls, blanks, null-like text and distinct values.

    One small aggregation per column, each reading only that column from the scan.
    """
    parts = []
    for f in STAGING_SCHEMA.fields:
        c = F.col(f.name)
        text = f.dataType.simpleString() == "string"
        parts.append(raw.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(c.isNull()).alias("nulls"),
            (F.count_if(F.coalesce(is_blank(c), F.lit(False))) if text else F.lit(0)).alias("blanks"),
            (F.count_if(F.coalesce(is_null_text(c), F.lit(False))) if text else F.lit(0)).alias("null_texts"),
            F.count_distinct(c).alias("distinct_values"),
        ).select(F.lit(f.name).alias("column_name"),
                 *[F.col(x).cast("long").alias(x) for x in ("rows", "nulls", "blanks", "null_texts", "distinct_values")]))
    return reduce(DataFrame.unionByName, parts)


# ------------------------------------------------------------------ quarantine
QUARANTINE_LIMITS = {"brand_name": 30, "brand_origin": 50, "model_name": 50, "color_name": 20,
                     "first_name": 50, "last_name": 50, "phone": 25}


def row_reasons(as_of: dt.date | None = None) -> Column:
    """Row-level rules a parsed row breaks, as an array of reason names."""
    def flag(cond: Column, name: str) -> Column:
        return F.when(F.coalesce(cond, F.lit(False)), F.lit(name))

    too_long = reduce(lambda a, b: a | b, [F.coalesce(F.length(rtrim_spaces(c)) > n, F.lit(False))
                                           for c, n in QUARANTINE_LIMITS.items()])
    blank_name = F.col("_person_present") & (
        F.coalesce(F.trim(F.col("first_name")) == "", F.lit(False))
        | F.coalesce(F.trim(F.col("last_name")) == "", F.lit(False)))
    return F.array_compact(F.array(
        flag(F.col("bad_consumption"), "bad_consumption"),
        flag(F.col("bad_price"), "bad_price"),
        flag(F.col("bad_discount"), "bad_discount"),
        flag(F.col("bad_date"), "bad_date"),
        flag(F.col("brand_name") == "", "brand_blank"),
        flag(F.col("gasoline_consumption") <= 0, "consumption_not_positive"),
        flag(~F.col("_person_present"), "name_missing"),
        flag(blank_name, "name_blank"),
        flag(F.col("price") <= 0, "price_not_positive"),
        flag((F.col("discount") < 0) | (F.col("discount") > 100), "discount_out_of_range"),
        flag(F.col("sale_date") > day(as_of), "future_date"),
        flag(too_long, "too_long"),
    ))


def rows_with_reasons(raw: DataFrame, as_of: dt.date | None = None, keep: list[str] | None = None) -> DataFrame:
    """Every raw row (original columns) with the row-level rules it breaks, as an array.

    Rules that need other rows (``repeated_id``) are not included. ``keep`` names further columns to carry.
    """
    keep = keep or []
    raw_cols = [f.name for f in STAGING_SCHEMA.fields]
    marked = raw.select(*raw_cols, *keep, F.col("person_name").isNotNull().alias("_person_present"),
                        *[F.col(c).alias(f"_raw_{c}") for c in raw_cols])
    parsed = parse_staging(marked, keep=["_person_present", *keep] + [f"_raw_{c}" for c in raw_cols])
    return parsed.select(*[F.col(f"_raw_{c}").alias(c) for c in raw_cols], *keep, row_reasons(as_of).alias("reasons"))


def add_reason(reasons: Column, flag: Column, name: str) -> Column:
    return F.when(F.coalesce(flag, F.lit(False)), F.array_append(reasons, F.lit(name))).otherwise(reasons)


def quarantine_reasons(raw: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Every raw row with the array of reasons it is set aside for (possibly empty).

    ``repeated_id`` needs the whole feed: ids are counted in a grouped aggregation and
    joined back (adaptive execution splits a hot id's partition if one exists).
    """
    raw_cols = [f.name for f in STAGING_SCHEMA.fields]
    repeated = (raw.groupBy("id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2)
                .select("id", F.lit(True).alias("_repeated")))
    joined = rows_with_reasons(raw, as_of).join(repeated, "id", "left")
    return joined.select(*raw_cols, add_reason(F.col("reasons"), F.col("_repeated"), "repeated_id").alias("reasons"))


def quarantine_staging_rows(raw: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Distinct (id, reason) of staging rows that break a row-level rule."""
    rows = quarantine_reasons(raw, as_of)
    return rows.select("id", F.explode("reasons").alias("reason")).distinct()
