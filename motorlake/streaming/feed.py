"""The staging feed as a stream, and runs that process what has arrived."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorlake.schemas import STAGING_SCHEMA
from motorlake.session import new_run_id
from motorlake.sources.tables import FEED_POSITION, check_parts


def staging_stream(spark: SparkSession, directory: str, file_glob: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """The staging feed as a stream of Parquet files (declared schema) arriving in ``directory``.

    ``file_glob`` limits the stream to matching file names. Each row also carries
    ``_feed_pos`` (file path, row index): its place in the feed.
    """
    reader = spark.readStream.schema(STAGING_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.parquet(directory)
    return df.select(*STAGING_SCHEMA.names, F.struct(F.col("_metadata.file_path").alias("file"),
                                                     F.col("_metadata.row_index").alias("row")).alias(FEED_POSITION))


def table_stream(spark: SparkSession, path: str) -> DataFrame:
    """The staging feed at ``path`` as a stream: a folder of part files, or a single file."""
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getFileStatus(location).isDirectory():
        return staging_stream(spark, path)
    # A stream reads folders only, so a single file is picked from its folder by name.
    return staging_stream(spark, str(location.getParent()), file_glob=location.getName())


def append_available(stream: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Append what the stream has to the table at ``path``, each row once, and stop."""
    writer = stream.writeStream.partitionBy(partition_by) if partition_by else stream.writeStream
    (writer.format("parquet").option("path", path).option("checkpointLocation", f"{path}-checkpoint")
     .trigger(availableNow=True).start().awaitTermination())


def append_updates(stream: DataFrame, path: str, keep: str = "true") -> None:
    """Append every changed group of an aggregated stream that ``keep`` selects, and stop.

    After a failure, a micro-batch may be appended twice, so readers take the latest state of a group.
    """

    def append(changed: DataFrame, batch_id: int) -> None:
        changed.where(keep).write.mode("append").parquet(path)

    process_available(stream.writeStream.outputMode("update"), append, f"{path}-checkpoint")


def process_available(writer, handle: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    (writer.foreachBatch(handle).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


def new_batch(batch_id: int) -> str:
    """A name for one attempt at a micro-batch; names follow the order of the micro-batches."""
    return f"{batch_id:012d}-{new_run_id()}"


def add_rows(rows: DataFrame, path: str, batch: str, partition_by: str | None = None) -> None:
    """Append rows of a micro-batch, which count once it is complete."""
    writer = rows.withColumn("batch", F.lit(batch)).write.mode("append")
    (writer.partitionBy(partition_by) if partition_by else writer).parquet(path)


def complete_batch(spark: SparkSession, root: str, batch: str) -> None:
    """Make all rows of a micro-batch count, in every table under ``root``."""
    spark.createDataFrame([(batch,)], "batch string").coalesce(1).write.mode("append").parquet(f"{root}/batches")


def completed_rows(spark: SparkSession, root: str, table: str, schema: str, before: str | None = None) -> DataFrame | None:
    """The table's rows from complete micro-batches, or None if there are no such batches.

    ``before`` leaves out that micro-batch and later ones. After a failure a micro-batch may be
    complete twice, with the same rows, of which one attempt counts.
    """
    spark.createDataFrame([], "batch string").write.mode("append").parquet(f"{root}/batches")  # there may be none yet
    number = F.substring_index("batch", "-", 1)
    done = spark.read.schema("batch string").parquet(f"{root}/batches").groupBy(number.alias("number")).agg(F.min("batch").alias("batch"))
    if before:
        done = done.where(F.col("number") < before.split("-")[0])
    batches = [row["batch"] for row in done.collect()]  # a short name for each micro-batch
    if not batches:
        return None
    return spark.read.schema(f"{schema}, batch string").parquet(f"{root}/{table}").where(F.col("batch").isin(batches)).drop("batch")


def check_new_parts(feed: DataFrame, root: str) -> None:
    """Fail if a file that has arrived since the last run lacks a declared column."""
    process_available(feed.writeStream, lambda rows, batch_id: check_parts(rows), f"{root}/parts-checkpoint")
