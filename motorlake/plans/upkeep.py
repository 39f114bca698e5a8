"""Jobs that prepare, repair and match tables, next to the load that only accepts clean feeds.

Each ``*_job`` takes ``(spark, data_dir)``, publishes to a warehouse folder of its own and
returns a DataFrame. The functions they call take the caller's warehouse.
"""

from __future__ import annotations

import datetime as dt
import logging
import secrets
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorlake.operators import reports as R
from motorlake.operators.audits import audit_summary, table_rules
from motorlake.operators.changes import refresh_changes
from motorlake.operators.extension import Extension, extend_tables
from motorlake.operators.masking import mask_people
from motorlake.operators.matching import match_cars, unify_customers
from motorlake.operators.normalize import BuiltTables, published_columns
from motorlake.operators.parse import parse_staging
from motorlake.operators.prices import learn_prices, median_error, predict_prices
from motorlake.operators.repair import (
    ATTRIBUTES, PURCHASE, Repair, build_settled, judge_feed, repair_tables, settle_attributes, sound_rows,
)
from motorlake.plans.jobs import SNAPSHOT_DAY
from motorlake.plans.load import LoadRejected
from motorlake.schemas import LENGTH_LIMITS, SALE_NATURAL_KEY, STAGING_SCHEMA, WAREHOUSE_SCHEMAS
from motorlake.session import materialize, new_run_id, scratch_path
from motorlake.sources.tables import PUBLISHED_FILES, read_published, read_published_all, read_staging, staging_path, table_path
from motorlake.sources.warehouse import Warehouse


def load_repaired_feed(raw: DataFrame, warehouse: Warehouse, as_of: dt.date | None = None) -> BuiltTables:
    """Publish what a dirty feed holds, with conflicts settled, and quarantine its broken rows.

    All tables appear together, ``staging_quarantine`` among them. They are audited
    first: a violation here means that the repair misses a rule, and nothing is published.
    """
    sound = F.size("reasons") == 0
    # Only the quarantine needs rows as they came.
    judged = materialize(judge_feed(raw, as_of).select(*PURCHASE, *ATTRIBUTES, F.when(~sound, F.col("_row")).alias("_row"), "reasons"), "judged-feed")
    built = build_settled(judged.where(sound))
    tables = published_columns(built)
    violations = audit_summary(tables, as_of).where("violations > 0").collect()  # at most one row per rule
    if violations:
        raise LoadRejected(violations)
    warehouse.publish({**tables, "staging_quarantine": judged.where(~sound).select("_row.*", "reasons")})
    return built


def extend_warehouse(raw: DataFrame, warehouse: Warehouse, as_of: dt.date | None = None) -> Extension:
    """Append what a feed adds to the five published tables, whose rows all stay as they are.

    Published sales are never copied. Parents are appended before the rows that refer to them, so every
    rule holds at any time; after a stop, the next run finds what was added and appends the rest.
    """
    sales = settle_attributes(sound_rows(raw, as_of))
    extension = extend_tables(sales, {t: warehouse.read(t) for t in WAREHOUSE_SCHEMAS})
    for table, rows in extension.new_rows.items():
        warehouse.append(table, rows)
    return extension


def write_masked_copy(raw: DataFrame, customers: DataFrame, target: str, secret: bytes) -> None:
    """Write the feed and the published customers into the new folder ``target``, people masked alike in both."""
    mask_people(raw, ["person_name"], secret).write.parquet(staging_path(target))
    mask_people(customers, ["first_name", "last_name"], secret).write.parquet(table_path(target, PUBLISHED_FILES["customers"]))


def repair_published(tables: dict[str, DataFrame], warehouse: Warehouse, as_of: dt.date | None = None) -> Repair:
    """Publish the repaired tables, and the removed rows in one quarantine table for each."""
    repair = repair_tables(tables, PUBLISHED_FILES, as_of)
    warehouse.publish({**repair.tables, **{f"{t}_quarantine": rows for t, rows in repair.removed.items()}})
    return repair


def recreate_published_tables(warehouse: Warehouse) -> DataFrame:
    """Leave the five published tables empty and the staging table as it is; describe all six.

    A missing staging table is created without rows. The empty tables are a load like any other,
    so a stop leaves the old tables.
    """
    spark = warehouse.spark
    if not warehouse.has("staging_sales"):
        warehouse.append("staging_sales", spark.createDataFrame([], STAGING_SCHEMA))
    warehouse.publish({table: spark.createDataFrame([], schema) for table, schema in WAREHOUSE_SCHEMAS.items()})

    required = {t: {r.id_col, *r.not_null} for t, r in table_rules().items()} | {"staging_sales": {"id"}}
    schemas = {"staging_sales": STAGING_SCHEMA, **WAREHOUSE_SCHEMAS}
    columns = spark.createDataFrame(
        [(table, position, f.name, f.dataType.simpleString(), LENGTH_LIMITS.get(table, {}).get(f.name), f.name not in required[table])
         for table, schema in schemas.items() for position, f in enumerate(schema.fields, 1)],
        "table_name string, position int, column_name string, data_type string, max_length int, nullable boolean")
    counts = reduce(DataFrame.unionByName, [
        warehouse.read(t).agg(F.count("*").alias("row_count")).select(F.lit(t).alias("table_name"), "row_count") for t in schemas])
    return columns.join(counts, "table_name")


# ------------------------------------------------------------------ jobs over a data folder
def _own_warehouse(spark: SparkSession, purpose: str) -> Warehouse:
    return Warehouse(spark, scratch_path(spark, purpose, new_run_id()))


def load_repaired_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales that a repaired load publishes, with their brand, model, color and customer."""
    built = load_repaired_feed(read_staging(spark, staging_path(data_dir)), _own_warehouse(spark, "repaired-load"), SNAPSHOT_DAY)
    return built.sales.select(*SALE_NATURAL_KEY)


def extend_warehouse_from_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales that the feed adds to the published tables, and which names they bring along.

    The folder's tables are published to a warehouse of this run first, and extended there.
    """
    warehouse = _own_warehouse(spark, "extended-tables")
    warehouse.publish(read_published_all(spark, data_dir))
    added = extend_warehouse(read_staging(spark, staging_path(data_dir)), warehouse, SNAPSHOT_DAY).added
    return added.select(*PURCHASE, "new_model", "new_color", "new_customer")


def mask_personal_data_job(spark: SparkSession, data_dir: str, secret: bytes | None = None) -> DataFrame:
    """The feed with other names and phones, as written next to equally masked customers.

    Without a ``secret`` a random one is drawn, and nobody can repeat the copy.
    """
    target = scratch_path(spark, "masked-copy", new_run_id())
    write_masked_copy(read_staging(spark, staging_path(data_dir)), read_published(spark, data_dir, "customers"),
                      target, secret or secrets.token_bytes(32))
    return read_staging(spark, staging_path(target))


def predict_car_prices_job(spark: SparkSession, data_dir: str, test_from: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """Predicted net prices of the sales from ``test_from`` on, learned from those before.

    The log names the stored model and the median error.
    """
    judged = judge_feed(read_staging(spark, staging_path(data_dir)), SNAPSHOT_DAY)
    priced = (F.size("reasons") == 0) & F.col("price").isNotNull() & F.col("sale_date").isNotNull()
    sales = materialize(judged.where(priced).select(*PURCHASE).distinct(), "priced-sales")
    path = scratch_path(spark, "price-models", new_run_id())
    learn_prices(sales.where(F.col("sale_date") < F.lit(test_from))).write.parquet(path)
    predicted = predict_prices(sales.where(F.col("sale_date") >= F.lit(test_from)), spark.read.parquet(path))
    logging.getLogger(__name__).info("price model %s: median error %s", path, median_error(predicted))
    return predicted


def preview_refresh_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a repaired load of the feed would add to the published tables, remove or change; publishes nothing."""
    built = build_settled(sound_rows(read_staging(spark, staging_path(data_dir)), SNAPSHOT_DAY))
    return refresh_changes(built.sales, read_published_all(spark, data_dir))


def repair_published_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which published rows a repair merges or removes."""
    return repair_published(read_published_all(spark, data_dir), _own_warehouse(spark, "repaired-tables"), SNAPSHOT_DAY).actions


def create_published_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The columns and row counts of a warehouse that holds the feed and is ready for a load."""
    warehouse = _own_warehouse(spark, "created-tables")
    warehouse.append("staging_sales", read_staging(spark, staging_path(data_dir)))
    return recreate_published_tables(warehouse)


def match_cars_to_published_models_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published model and color behind each car text of the feed."""
    brands, models, colors = (read_published(spark, data_dir, t) for t in ("brands", "models", "colors"))
    return match_cars(read_staging(spark, staging_path(data_dir)), brands, models, colors)


def unify_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One register of the feed's and the published customers."""
    return unify_customers(parse_staging(read_staging(spark, staging_path(data_dir))), read_published(spark, data_dir, "customers"))


def sales_by_origin_and_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of sales and revenue per brand origin and year."""
    sales, models, brands = (read_published(spark, data_dir, t) for t in ("sales", "models", "brands"))
    return R.revenue_by_origin_and_year(R.matched_published(sales, models, brands)).drop("avg_discount")


def repeat_buyers_report_job(spark: SparkSession, data_dir: str, min_purchases: int = 2) -> DataFrame:
    """Customers with several purchases, and what they spent."""
    return R.repeat_buyers(read_published(spark, data_dir, "sales"), read_published(spark, data_dir, "customers"), min_purchases)
