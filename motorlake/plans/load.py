"""The full-refresh load and the whole-script run.

``load_car_shop`` builds the five tables from the staging feed, audits them together
with the feed's own keys and casts, and publishes all five in one warehouse commit
only when no rule is violated. Nothing is written before the audit has passed, so a
rejected or interrupted load leaves the previously published tables as they were, and
a rerun starts again from the feed.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from motorlake.operators import reports as R
from motorlake.operators.audits import audit_summary, primary_key_violations
from motorlake.operators.diagnostics import audit_casts
from motorlake.operators.normalize import BuiltTables, build_all, published_columns
from motorlake.operators.parse import brand_expr, parse_staging
from motorlake.session import materialize
from motorlake.sources.warehouse import Warehouse

CAST_RULES = ["gasoline_consumption", "price", "discount", "date"]


class LoadRejected(RuntimeError):
    """The audit found violations; nothing was written."""

    def __init__(self, violations: list[Row]):
        self.violations = violations
        first = violations[0]
        super().__init__(f"load rejected: {first['table_name']}.{first['rule']} has "
                         f"{first['violations']} violation(s) ({len(violations)} rule(s) violated)")


def raw_sales_audit(raw: DataFrame, brands: DataFrame) -> DataFrame:
    """The feed's own rules: its primary key, and casts that would abort the load.

    Rows of a brand that is not among ``brands`` never reach the load, so their values violate nothing.
    """
    spark = raw.sparkSession
    pk = primary_key_violations(raw, "raw_sales", "id").agg(F.count(F.lit(1)).alias("violations")).select(
        F.lit("raw_sales").alias("table_name"), F.lit("primary_key").alias("rule"), "violations")
    loaded = brands.select(F.col("brand_name").alias("_loaded")).distinct()
    reaching = raw.join(loaded, brand_expr(F.col("auto")) == F.col("_loaded"), "left_semi")
    casts = (audit_casts(reaching).where(F.col("reaches_load"))
             .groupBy("column_name").agg(F.count(F.lit(1)).alias("n")))
    names = spark.createDataFrame([(c,) for c in CAST_RULES], "column_name string")
    cast_rows = names.join(casts, "column_name", "left").select(
        F.lit("raw_sales").alias("table_name"), F.concat(F.lit("cast_"), F.col("column_name")).alias("rule"),
        F.coalesce(F.col("n"), F.lit(0)).alias("violations"))
    return pk.unionByName(cast_rows).select("table_name", "rule", F.col("violations").cast("long"))


def staging_load_audit(raw: DataFrame, built: BuiltTables, as_of: dt.date | None = None,
                       require_origin_rule: bool = False) -> DataFrame:
    """Violation counts of every rule of the built tables and of the feed, zeros included."""
    summary = audit_summary(published_columns(built), as_of, require_origin_rule)
    return summary.unionByName(raw_sales_audit(raw, built.brands))


@dataclass
class LoadOutcome:
    audit: DataFrame          # every (table_name, rule, violations), checkpointed
    violations: list[Row]     # the rules with violations (a handful of rows)
    built: BuiltTables
    version: int | None       # the warehouse version published, or None


def load_car_shop(raw: DataFrame, warehouse: Warehouse | None, require_origin: bool = False,
                  as_of: dt.date | None = None, raise_on_violation: bool = True) -> LoadOutcome:
    """Normalize, audit, then publish all five tables only when clean.

    ``require_origin`` selects the first rule version: brands need an origin and a
    blank origin violates a rule. Sales after ``as_of`` (today, if not given) violate one too.
    On violations nothing is written; by default
    ``LoadRejected`` names the first violated rule.
    """
    built = build_all(parse_staging(raw), require_origin)
    audit = materialize(staging_load_audit(raw, built, as_of, require_origin_rule=require_origin), "load-audit")
    violations = audit.where(F.col("violations") > 0).collect()  # at most one row per rule
    if violations:
        if raise_on_violation:
            raise LoadRejected(violations)
        return LoadOutcome(audit, violations, built, None)
    version = warehouse.publish(published_columns(built)) if warehouse is not None else None
    return LoadOutcome(audit, [], built, version)


def script_reports(tables: dict[str, DataFrame]) -> DataFrame:
    """The six reports over a set of published-shape tables, as (report, row) JSON lines."""
    matched = R.matched_published(tables["sales"], tables["models"], tables["brands"])
    with_customers = R.matched_published(tables["sales"], tables["models"], tables["brands"], tables["customers"])
    reports = {
        "missing_consumption_pct": R.missing_consumption_pct(tables["models"]),
        "avg_price_by_brand_year": R.avg_price_by_brand_year(matched),
        "avg_price_by_month": R.avg_price_by_month(tables["sales"]),
        "cars_per_customer": R.cars_per_customer(with_customers, ["customer_id"]),
        "list_price_range_by_origin": R.list_price_range_by_origin(matched),
        "count_customers_by_prefix": R.count_customers_by_prefix(tables["customers"]),
    }
    return reduce(DataFrame.unionByName, [
        df.select(F.lit(name).alias("report"), F.to_json(F.struct(*df.columns)).alias("row"))
        for name, df in reports.items()])


def run_car_shop_script(raw: DataFrame, warehouse: Warehouse, require_origin: bool = False,
                        as_of: dt.date | None = None) -> DataFrame:
    """Create and load the tables, then answer the six reports.

    When the load is clean the reports read the published tables. When the audit
    rejects the feed nothing is published, and the reports describe the tables as
    built, flagged ``published = false``, so the run still shows what the feed holds.
    """
    warehouse.create_tables()
    outcome = load_car_shop(raw, warehouse, require_origin, as_of, raise_on_violation=False)
    if outcome.version is not None:
        tables = {t: warehouse.read(t) for t in ("brands", "models", "colors", "customers", "sales")}
    else:
        tables = published_columns(outcome.built)
    return script_reports(tables).withColumn("published", F.lit(outcome.version is not None))
