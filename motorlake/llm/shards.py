"""Shuffle records into shards in two passes, with memory for one bucket at a time."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motorlake.session import new_run_id, scratch_path

#: Text bytes in a bucket on average; a task holds a few times as much.
BUCKET_BYTES = 24 << 20


def jump_shards(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each key (uint64) by jump consistent hashing, in steps that grow with log(shards)."""
    state, shard = keys.copy(), np.zeros(len(keys), np.int64)
    moving, target = np.arange(len(keys)), np.zeros(len(keys), np.int64)
    while len(moving):
        shard[moving] = target
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        target = ((target + 1) * (2.0**31 / ((state[moving] >> np.uint64(33)) + np.uint64(1)))).astype(np.int64)
        moving, target = moving[target < shards], target[target < shards]
    return shard


def key_shard(key: Column, shards: int, seed: int = 0) -> Column:
    """The shard of a key, from 0 to ``shards`` - 1.

    Only the key and the number of shards count. One more shard takes its keys from all others
    and moves none between them.
    """

    @F.arrow_udf("int")
    def jump(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_shards(hashes.to_numpy(zero_copy_only=False).view(np.uint64), shards), pa.int32())

    return jump(F.xxhash64(key, F.lit(seed)))


def shuffle_to_shards(records: DataFrame, path: str, shards: int, id_column: str = "doc_id", text_column: str = "text", seed: int = 0, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Write (doc_id, text) of all records in random order to ``shards`` folders below ``path``.

    First, seeded hashes of the id scatter the records into buckets that fit in memory, each
    within one shard. Then every bucket is put in order, shuffled after Fisher and Yates with a
    seed of its own, and written. The same records, seed and sizes give the same order, however
    Spark splits the work. Returns the written table: doc_id, text, shard, and ``slot``, the
    place in the shard, from 0 without gaps.

    Null texts stay null and count as empty. Records without an id are scattered by their text.
    Repeated rows all get slots of their own. Other columns are ignored.
    """
    key = F.coalesce(F.col(id_column).cast("long"), F.xxhash64(text_column))
    rows = records.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"), key_shard(key, shards, seed).alias("shard"), F.xxhash64(key, F.lit(seed), F.lit("bucket")).alias("place"))
    total = rows.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 64)).first()[0] or 0
    buckets = -(-total // (shards * bucket_bytes)) or 1
    rows = rows.withColumn("bucket", F.pmod("place", F.lit(buckets)).cast("int")).drop("place")
    counts = rows.groupBy("shard", "bucket").agg(F.count("*").alias("n"))
    starts = counts.selectExpr("shard", "bucket", "sum(n) over (partition by shard order by bucket) - n as start")

    def mixed(key: tuple, table: pa.Table) -> pa.Table:
        shard, bucket, start = (x.as_py() for x in key)
        table = table.sort_by([("doc_id", "ascending"), ("tie", "ascending")]).select(["doc_id", "text", "shard"])
        order = np.random.default_rng([seed, shard, bucket]).permutation(len(table))  # a Fisher-Yates shuffle
        return table.take(pa.array(order)).append_column("slot", pa.array(np.arange(start, start + len(table)), pa.int64()))

    placed = rows.withColumn("tie", F.xxhash64("text")).join(starts, ["shard", "bucket"])
    placed = placed.groupBy("shard", "bucket", "start").applyInArrow(mixed, "doc_id long, text string, shard int, slot long")
    placed.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
    return records.sparkSession.read.schema("doc_id long, text string, slot long, shard int").parquet(path)


def shard_documents(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Shuffle all documents into shards and return where each one is, as read from the shards.

    ``grown_shard`` is the document's shard if there was one more.
    """
    written = shuffle_to_shards(spark.read.parquet(f"{data_dir}/documents.parquet"), scratch_path(spark, "shards", new_run_id()), shards)
    text = F.coalesce("text", F.lit("")).cast("binary")
    key = F.coalesce("doc_id", F.xxhash64("text"))
    return written.select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"), "shard", "slot", key_shard(key, shards + 1).alias("grown_shard"),
    )
