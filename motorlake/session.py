"""Session settings and lineage cuts.

Jobs never create their own session; callers hand one in. ``build_session`` is a
convenience for command-line use and tests: it turns on adaptive execution (runtime
re-planning, skew splitting and partition coalescing), which every join and
aggregation in this package relies on at scale.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

def build_session(master: str = "local[*]", app_name: str = "motorlake",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution and UTC dates."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's reliable checkpoint folder.

    The cluster names a shared folder in ``spark.checkpoint.dir``; it is used as is.
    Only a local-mode session without that setting (a developer machine or a test)
    gets a fresh private folder, because a machine-local folder is unsafe on a cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    path = tempfile.mkdtemp(prefix="motorlake-ckpt-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared checkpoint folder, for tables a job writes for itself."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return "/".join([base, "motorlake", *parts])


def materialize(df: DataFrame, purpose: str = "table", partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` once as Parquet in the shared checkpoint folder and read it back.

    This cuts the lineage: later reads never recompute the plan (whose sampled range
    bounds could differ on recomputation), and a lost executor costs only its part of
    the files. Unlike an RDD checkpoint, the plan runs once (an RDD checkpoint computes
    it a second time to write it), the files are compressed and columnar, and the
    planner sees their real size. ``partition_by`` lays the files out in folders by
    those columns, so filters on them read only the matching folders.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "tables", f"{purpose}-{new_run_id()}")
    writer = df.write.partitionBy(*partition_by) if partition_by else df.write
    writer.parquet(path)
    # The known schema also covers an empty result, which leaves no files to read it from.
    return spark.read.schema(df.schema).parquet(path)


def default_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def enough_partitions(table: DataFrame, rows_each: int = 400_000) -> int:
    """Shuffle partitions for as many rows as ``table`` has, so that a task's share does not grow with them.

    ``table`` should be read from Parquet, where counting reads the files' footers only.
    """
    return max(default_partitions(table.sparkSession), -(-table.count() // rows_each))


def new_run_id() -> str:
    return os.urandom(6).hex()
