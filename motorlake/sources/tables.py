"""Reading the staging feed and the published tables from a folder of Parquet tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from motorlake.schemas import STAGING_SCHEMA

# Published table names as they are stored next to the staging feed.
PUBLISHED_FILES = {
    "brands": "brand_dim",
    "models": "model_dim",
    "colors": "color_dim",
    "customers": "customer_dim",
    "sales": "sale_facts",
}
STAGING_FILE = "staging_sales"

# Column carrying a row's position in the feed: (file path, row index in that file).
FEED_POSITION = "_feed_pos"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def check_schema(actual: T.StructType, declared: T.StructType, what: str) -> None:
    """Fail when a declared column is missing or has another type."""
    found = {f.name: f.dataType for f in actual.fields}
    for field in declared.fields:
        if field.name not in found:
            raise ValueError(f"{what}: column {field.name!r} is missing")
        if found[field.name] != field.dataType:
            raise ValueError(
                f"{what}: column {field.name!r} is {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}")


def check_parts(rows: DataFrame) -> None:
    """Fail when a file among ``rows``, which carry their ``_feed_pos``, lacks a declared column.

    Spark fills a column that only some files lack with nulls. So one aggregation finds the files in which
    a column has no value at all, and only the schemas of those are read.
    """
    empty = reduce(lambda a, b: a | b, [F.count(c) == 0 for c in STAGING_SCHEMA.names])
    doubtful = rows.groupBy(F.col(f"{FEED_POSITION}.file").alias("file")).agg(empty.alias("empty")).where("empty")
    for row in doubtful.select("file").toLocalIterator():
        check_schema(rows.sparkSession.read.parquet(row["file"]).schema, STAGING_SCHEMA, row["file"])


def read_staging(spark: SparkSession, path: str, with_position: bool = False) -> DataFrame:
    """Read the raw staging feed with its declared nine-column schema.

    The schema of every part file is checked against the declaration first, so a missing or
    differently typed column fails the read instead of silently becoming null. No
    value is trimmed, cleaned or cast. With ``with_position`` a ``_feed_pos`` struct
    (file path, row index) records each row's place in the feed.
    """
    # Merging schemas fails when files give a column different types. Executors read the files' footers.
    found = spark.read.option("mergeSchema", True).parquet(path)
    check_schema(found.schema, STAGING_SCHEMA, path)
    position = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")).alias(FEED_POSITION)
    rows = spark.read.schema(STAGING_SCHEMA).parquet(path).select(*STAGING_SCHEMA.names, position)
    if len(found.inputFiles()) > 1:
        check_parts(rows)
    return rows if with_position else rows.drop(FEED_POSITION)


def read_published(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one published table (brands, models, colors, customers or sales)."""
    from motorlake.schemas import WAREHOUSE_SCHEMAS
    path = table_path(data_dir, PUBLISHED_FILES[table])
    schema = WAREHOUSE_SCHEMAS[table]
    check_schema(spark.read.parquet(path).schema, schema, path)
    return spark.read.schema(schema).parquet(path)


def read_published_all(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {t: read_published(spark, data_dir, t) for t in PUBLISHED_FILES}


def staging_path(data_dir: str) -> str:
    return table_path(data_dir, STAGING_FILE)
