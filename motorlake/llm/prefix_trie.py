"""Merge conversations that begin alike into a trie, and tell what sharing their beginnings saves.

Turns become columns of ids, a fixed number for each block of a conversation, and one ROLLUP over
these columns gives every prefix. A further block of a long conversation is keyed by the node where the
block before it ends, so all blocks are aggregated together.

A node belongs to its smallest conversation, and its descendants there follow it up to the end. So
a sum over a subtree is the sum of what its conversations own, less what the first of them owns
above it; no pass level by level is needed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from motorlake.session import materialize

#: Turns in a block of columns.
WIDTH = 8
_TURNS = [f"t{k}" for k in range(1, WIDTH + 1)]


@dataclass
class Trie:
    """The prefixes of a set of conversations.

    ``nodes`` has one row per prefix: conv_id (the smallest conversation that begins so), depth (its
    number of turns), parent_conv_id, n_convs, n_children, n_leaves and saved_chars. Depth and conv_id
    name a node. ``ends`` has (conv_id, depth, node_conv_id): the node at which each conversation ends.
    """

    nodes: DataFrame
    ends: DataFrame


def _numbered(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """(conv_id, depth, turn_id, chars, a, b, prior_a, prior_b, last) of each turn, and of each conversation's start.

    ``a`` and ``b`` are digests of all turns so far, ``prior_a`` and ``prior_b`` without this one.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"), F.xxhash64(role, text).alias("turn_id"), F.char_length(text).cast("long").alias("chars"))
    starts = (turns if conversations is None else conversations).select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    rows = rows.unionByName(starts, allowMissingColumns=True).filter("conv_id is not null")
    order = Window.partitionBy("conv_id").orderBy(F.col("turn_id").isNotNull(), F.asc_nulls_first("turn"), "role", "turn_id")
    rows = rows.select("conv_id", "turn_id", F.coalesce("chars", F.lit(0)).alias("chars"), (F.row_number().over(order) - 1).cast("long").alias("depth"), F.lead(F.lit(1)).over(order).isNull().alias("last"))
    # A digest is the exclusive or of hashes that hold the place, so a running aggregate gives it.
    for name, salt in (("a", 1), ("b", 2)):
        own = F.when(F.col("turn_id").isNull(), 0).otherwise(F.xxhash64(F.lit(salt), "depth", "turn_id", "chars"))
        so_far = F.bit_xor(own).over(Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0))
        rows = rows.withColumn(name, so_far).withColumn(f"prior_{name}", F.col(name).bitwiseXOR(own))
    return rows


def _blocks(numbered: DataFrame) -> DataFrame:
    """(conv_id, block, from_a, from_b, t1, t2, ...): each conversation's turns, a block a row."""
    block = F.greatest(F.floor((F.col("depth") - 1) / WIDTH), F.lit(0))
    rows = numbered.withColumn("block", block).withColumn("place", F.col("depth") - F.col("block") * WIDTH)
    begin = [F.coalesce(F.max(F.when(F.col("place") == 1, F.col(f"prior_{x}"))), F.lit(0)).alias(f"from_{x}") for x in ("a", "b")]
    return rows.groupBy("conv_id", "block").agg(*begin, *[F.max(F.when(F.col("place") == k, F.col("turn_id"))).alias(c) for k, c in enumerate(_TURNS, 1)])


def _prefixes(blocks: DataFrame, totals: str) -> DataFrame:
    """(conv_id, depth) of every prefix, with ``totals`` over the conversations that have it."""
    columns = ", ".join(_TURNS)
    found = blocks.sparkSession.sql(
        f"""select min(conv_id) as conv_id, block, {WIDTH} - bit_count(grouping_id()) as level, {columns}, {totals}
        from {{blocks}} group by rollup ((block, from_a, from_b), {columns})""",
        blocks=blocks,
    )
    # A block begins at a node of the block before it, which only the first block has to report. Where a
    # conversation has ended before a level, the last turn is missing.
    filled = " + ".join(f"int({c} is not null)" for c in _TURNS)
    found = found.filter(f"{filled} = level and (block = 0 or level > 0)")
    return found.withColumn("depth", F.col("block") * WIDTH + F.col("level")).drop("block", "level", *_TURNS)


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The trie of the conversations in ``turns`` (conv_id, turn, role, text).

    A conversation's turns are ordered by ``turn``, null first, then by role and text digest. Turns are
    equal if role and text are; null counts as empty. The root has depth 0 and no parent.
    ``n_leaves`` and ``saved_chars`` cover a node's whole subtree: nodes without children, and the
    characters of each node's last turn for every conversation but one that has the node.

    ``conversations`` (conv_id) may name conversations without turns, which end at the root; then all
    conversations have to be in it. Repeated ids count once, repeated turns are turns. Rows without a conv_id are
    left out. Other columns are ignored. Without any conversation, there is no node.
    """
    numbered = materialize(_numbered(turns, conversations), "turns")
    blocks = materialize(_blocks(numbered), "turn-blocks")
    found = _prefixes(blocks, "count(*) as n_convs")
    nodes = materialize(found.join(numbered.drop("turn_id", "last"), ["conv_id", "depth"]), "trie-nodes")

    children = nodes.filter("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("prior_a").alias("a"), F.col("prior_b").alias("b")).agg(F.count("*").alias("n_children"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("prior_a"), F.col("b").alias("prior_b"), F.col("conv_id").alias("parent_conv_id"))
    nodes = nodes.join(children, ["depth", "a", "b"], "left").join(parents, ["depth", "prior_a", "prior_b"], "left").fillna(0, "n_children")
    nodes = nodes.withColumn("leaves", (F.col("n_children") == 0).cast("long")).withColumn("saved", (F.col("n_convs") - 1) * F.col("chars"))
    above = "over (partition by conv_id order by depth) - "
    nodes = nodes.selectExpr("*", f"sum(leaves) {above} leaves as leaves_above", f"sum(saved) {above} saved as saved_above")
    nodes = materialize(nodes, "trie-families")

    owned = nodes.groupBy("conv_id").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    below = _prefixes(blocks.join(owned, "conv_id", "left"), "coalesce(sum(leaves), 0) as leaves_below, coalesce(sum(saved), 0) as saved_below")
    whole = nodes.join(below, ["conv_id", "depth"]).selectExpr(
        "conv_id", "cast(depth as long) as depth", "parent_conv_id", "n_convs", "n_children",
        "leaves_below - leaves_above as n_leaves", "saved_below - saved_above as saved_chars",
    )
    ends = numbered.filter("last").select("conv_id", "depth", "a", "b")
    ends = ends.join(nodes.select("depth", "a", "b", F.col("conv_id").alias("node_conv_id")), ["depth", "a", "b"]).select("conv_id", "depth", "node_conv_id")
    return Trie(whole, ends)
