"""Structured Streaming jobs over the staging feed.

Each job reads the feed with ``readStream``, processes what is available and stops; run again, it goes
on from its checkpoint. The load and the averages remember keys and purchases in Parquet tables, which each
micro-batch reads once, so that no memory has to hold them. The other jobs use Spark's own state store; for
many keys, set ``spark.sql.streaming.stateStore.providerClass`` to the RocksDB provider.
"""
