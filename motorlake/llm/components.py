"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorlake.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (a, b) with the smallest node that it is linked to.

    Returns (node, component), one row per node that has an edge to another node. Large-star
    and small-star steps alternate: every neighbour moves to the smallest node in sight, until
    each component is a star around its smallest node. A step is an aggregation and a join on
    the node, so that a node with very many edges never meets in one task. The number of
    rounds grows with the logarithm of the graph's diameter.
    """
    edges = _tidy(edges.select("a", "b"))
    edges = materialize(edges, "edges")
    before = None
    while (now := _fingerprint(edges)) != before:
        before = now
        edges = materialize(_tidy(_star(_star(edges, large=True), large=False)), "edges")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _tidy(edges: DataFrame) -> DataFrame:
    """Edges from the larger to the smaller node, once each."""
    return edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Link each node's larger (or else smaller) neighbours to the smallest node near it."""
    if large:
        near = edges.select("a", "b").union(edges.select("b", "a"))
        lowest = near.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        return near.join(lowest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    edges = _tidy(edges)
    lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(lowest, "a").filter("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(lowest)


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
