"""Link vectors of nearly the same direction, through the reference points that they are nearest to.

Each vector is described by its nearest pivots, in order. Random directions serve as pivots, so how
many pivots two vectors share depends on the angle between them only, not on the data. An inverted
list per group and pivot holds the vectors near it. Vectors that share enough pivots are verified, in the
list of the first pivot that they share.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorlake.llm.components import connected_components
from motorlake.session import materialize

#: Pivots that describe a vector, and how many of them two vectors must share to be compared.
NEAREST, SHARED = 8, 3
MIN_PIVOTS, MAX_PIVOTS = 64, 4096
#: Vectors of one list that meet in a task; a longer list is compared block by block.
BLOCK = 1024


def pivots(count: int, dimensions: int, seed: int = 0) -> np.ndarray:
    """Random unit vectors, one per column."""
    points = np.random.default_rng([seed, dimensions]).standard_normal((dimensions, count))
    return points / np.linalg.norm(points, axis=0)


def _describe(vectors: DataFrame, count: int, seed: int) -> DataFrame:
    """Scale each vector to unit length and add its nearest pivots, nearest first."""
    schema = "key long, n long, size int, grp long, vector array<double>, near array<int>"

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[int, np.ndarray] = {}
        for batch in batches:
            for first in range(0, batch.num_rows, BLOCK):
                part = batch.slice(first, BLOCK)
                sizes, flat = part["size"].to_numpy(), part["vector"].flatten().to_numpy(zero_copy_only=False).copy()
                starts = np.cumsum(sizes) - sizes
                near = np.zeros((len(sizes), NEAREST), np.int32)
                for size in np.unique(sizes):
                    rows = np.flatnonzero(sizes == size)
                    if size not in known:
                        known[size] = pivots(count, size, seed)
                    own = starts[rows][:, None] + np.arange(size)
                    unit = flat[own] / np.abs(flat[own]).max(1, keepdims=True)  # or squares may be too large or too small
                    flat[own] = unit = unit / np.linalg.norm(unit, axis=1, keepdims=True)
                    cosines = unit @ known[size]
                    top = np.argpartition(-cosines, NEAREST - 1, axis=1)[:, :NEAREST]
                    near[rows] = np.take_along_axis(top, np.argsort(-np.take_along_axis(cosines, top, 1), axis=1), 1)
                offsets = np.arange(len(sizes) + 1, dtype=np.int32) * NEAREST
                units = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes)], pa.int32()), pa.array(flat))
                yield pa.record_batch([*part.columns[:4], units, pa.ListArray.from_arrays(pa.array(offsets), pa.array(near.ravel()))], [*part.schema.names, "near"])

    return vectors.select("key", "n", "size", "grp", "vector").mapInArrow(nearest, schema)


def _posted(described: DataFrame) -> DataFrame:
    """The inverted lists, cut into pairs of blocks: (grp, size, pivot, one, other) tells where a vector goes.

    Of two vectors' shared pivots the lowest is not among the last of either, so those get no entry.
    """
    early = F.slice(F.array_sort("near"), 1, NEAREST - SHARED + 1)
    entries = described.withColumn("pivot", F.explode(early))
    place = ["grp", "size", "pivot"]
    long_lists = described.select("grp", "size", F.explode(early).alias("pivot")).groupBy(place).count().filter(F.col("count") > BLOCK)
    entries = entries.join(long_lists.select(*place, F.ceil(F.col("count") / BLOCK).alias("blocks")), place, "left")
    entries = entries.withColumn("blocks", F.coalesce("blocks", F.lit(1))).withColumn("own", F.pmod(F.xxhash64("key"), "blocks"))
    entries = entries.withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    return entries.select("*", F.least("own", "with").alias("one"), F.greatest("own", "with").alias("other"))


def _roots(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric table of links, the first row that it is connected with."""
    root = np.arange(len(linked))
    rows, columns = np.nonzero(linked)
    while len(rows):
        low = root.copy()
        np.minimum.at(low, rows, root[columns])
        low = low[low]
        if (low == root).all():
            break
        root = low
    return root


def _verify(threshold: float):
    """Links within one pair of blocks: how many vectors each one is linked with, and a link that connects it."""

    def verify(table: pa.Table) -> pa.Table:
        pivot, one, other = (table[c][0].as_py() for c in ("pivot", "one", "other"))
        size = table["size"][0].as_py()
        keys, n, own = (table[c].to_numpy() for c in ("key", "n", "own"))
        vectors = table["vector"].combine_chunks().flatten().to_numpy().reshape(-1, size)
        near = table["near"].combine_chunks().flatten().to_numpy().reshape(-1, NEAREST)
        names, column = np.unique(near, return_inverse=True)
        has = np.zeros((len(near), len(names)), np.float32)
        has[np.arange(len(near))[:, None], column.reshape(near.shape)] = 1
        first = np.searchsorted(names, pivot)
        linked = (has @ has.T >= SHARED) & (has[:, :first] @ has[:, :first].T == 0)
        linked &= vectors @ vectors.T >= threshold
        if one != other:
            linked &= own[:, None] != own
        np.fill_diagonal(linked, False)
        links = linked @ n
        rows = np.flatnonzero(links)
        return pa.table({"key": keys[rows], "links": links[rows], "root": keys[_roots(linked)[rows]]})

    return verify


def link_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", group_column: str = "label", threshold: float = 0.93, seed: int = 0) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of each row of ``vectors``.

    Two vectors are linked when their groups are equal and their cosine is ``threshold`` or more.
    ``n_links`` counts the other vectors that one is linked with, ``component_id`` is the smallest id
    that links lead to, and ``kept`` marks the vector that has this id. Found links are exact; of
    vectors just at a threshold of 0.93, some pairs in a hundred share too few pivots and are missed,
    of nearer ones hardly any. A much lower threshold needs a lower ``SHARED``.

    Vectors that are null, empty, zero, or hold a null, an infinity or NaN, and rows without a group,
    are linked with nothing. So are vectors of different sizes. Repeated rows are vectors like any
    others. Rows without an id take part; their component has an id if any member has one. Other
    columns are ignored.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("vec_id"), F.xxhash64(group_column).alias("grp"), F.col(group_column).isNotNull().alias("usable"), F.col(vector_column).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = F.col("usable") & finite & F.exists("vector", lambda x: x != 0)
    rows = rows.select("vec_id", "grp", "vector", F.when(sound, F.xxhash64("grp", "vector")).alias("key"))

    # Equal vectors are one class, which links all its members.
    classes = rows.filter("key is not null").groupBy("key").agg(F.count("*").alias("n"), F.min("vec_id").alias("low"), F.first("grp").alias("grp"), F.first("vector").alias("vector"))
    classes = materialize(classes.withColumn("size", F.size("vector")), "vector-classes")
    count = min(MAX_PIVOTS, max(MIN_PIVOTS, math.isqrt(classes.count())))
    posted = _posted(materialize(_describe(classes, count, seed), "described-vectors"))
    found = posted.groupBy("grp", "size", "pivot", "one", "other").applyInArrow(_verify(threshold), "key long, links long, root long")
    found = materialize(found, "vector-links")

    components = connected_components(found.selectExpr("key as a", "root as b")).withColumnsRenamed({"node": "key"})
    links = found.groupBy("key").agg(F.sum("links").alias("links"))
    labelled = classes.select("key", "n", "low").join(links, "key", "left").join(components, "key", "left").withColumn("component", F.coalesce("component", "key"))
    lowest = labelled.groupBy("component").agg(F.min("low").alias("component_id"))
    labelled = labelled.join(lowest, "component").select("key", (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id")
    joined = rows.select("vec_id", "key").join(labelled, "key", "left")
    component = F.when(F.col("key").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectors of the embeddings table that are nearly the same within their label."""
    return link_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
