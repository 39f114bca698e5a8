"""Mix text sources to target weights, in blocks of a fixed number of words.

The words of each source are packed into blocks, in a pseudorandom order of its documents.
A pseudorandom permutation deals the sources' slots to output shards, so that a shard's source counts
are a multinomial draw, on condition that all shards together meet the targets. Shard after shard then
takes that many slots of each source. These run through the source's blocks in the order of another
permutation, and start again when all blocks were used. Slots and blocks are joined by the block's index.

Everything is a DataFrame expression, and depends on the documents and the seed only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motorlake.llm.words import bound, count_words
from motorlake.session import default_partitions, materialize

BLOCK_WORDS = 64
SHARD_BLOCKS = 1 << 14
#: Hash groups that each source's documents are numbered in; more of them make smaller tasks.
GROUPS = 4096
#: Slots that one task makes at once.
_STRIDE = 1 << 12
_ROUNDS = 24


def permuted(index: Column, size: Column, seed: Column) -> Column:
    """A pseudorandom permutation of 0 to ``size`` - 1, by swap-or-not rounds.

    In each round a number and its partner, which add up to a random constant, either swap or
    stay, as a hash of the larger of the two decides.
    """

    def step(at: Column, k: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(seed, k), size) - at, size)
        return bound(partner, lambda other: F.when(F.xxhash64(F.greatest(at, other), k, seed) < 0, other).otherwise(at))

    return F.aggregate(F.sequence(F.lit(1), F.lit(_ROUNDS)), index.cast("long"), step)


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: int = 3) -> DataFrame:
    """Add ``target`` to (source, source_size): the words that the mix takes from each source.

    Sources by code point, null last, have ``weights`` in turn. Together they get as many words
    as they have, shared by weight; none gets more than ``most`` times its own, and what is
    above that goes to the others by weight.
    """
    # One row per source: these windows see no documents.
    number = "row_number() over (order by source asc nulls last)"
    weighted = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.expr(f"cast(({number} - 1) % {len(weights)} + 1 as int)")))
    # In order of the share at which a source is full, each source's level supposes that all before it are full.
    order = f"order by source_size * {most} / weight, source nulls last rows between"
    level = f"""((sum(source_size) over ()) - coalesce(sum(source_size * {most}) over ({order} unbounded preceding and 1 preceding), 0))
        / sum(weight) over ({order} current row and unbounded following)"""
    levels = weighted.withColumn("level", F.expr(level))
    level = f"max(case when source_size * {most} > level * weight then level end) over ()"
    return levels.selectExpr("source", "source_size", f"cast(coalesce(least(source_size * {most}, weight * {level}), source_size * {most}) as double) as target")


def _sized(docs: DataFrame, seed: int, carry: bool) -> DataFrame:
    """(source, size, source_key, doc_id, place, tie) of each document, and its whole ``row`` if asked for."""
    row = [F.struct("*").alias("row")] if carry else []
    place = F.xxhash64("doc_id", F.lit(seed))
    return docs.select("source", count_words("text").alias("size"), _source_key().alias("source_key"), "doc_id", place.alias("place"), F.xxhash64("text").alias("tie"), *row)


def _source_key() -> Column:
    """A key that is never null, so that documents without a source are a source as well."""
    return F.xxhash64("source", F.col("source").isNull())


def _placed(sized: DataFrame) -> DataFrame:
    """Add ``start`` to sized documents: where their words begin in their source.

    Offsets come from sums per hash group first, so that no task sees a whole source.
    """
    rows = sized.withColumn("grp", F.pmod("place", F.lit(GROUPS)))
    groups = rows.groupBy("source_key", "grp").agg(F.sum("size").alias("n"))
    groups = groups.selectExpr("source_key", "grp", "sum(n) over (partition by source_key order by grp) - n as before")
    own = "sum(size) over (partition by source_key, grp order by place, doc_id, size, tie rows between unbounded preceding and current row) - size"
    return rows.withColumn("own", F.expr(own)).join(groups, ["source_key", "grp"]).withColumn("start", F.expr("before + own")).drop("grp", "before", "own")


def _numbers(rows: DataFrame, count: str, partition_by: list[str]) -> DataFrame:
    """Each row once for every ``i`` from 0 to ``count`` - 1, made in parts so that many tasks share a large count."""
    parts = rows.filter(F.col(count) > 0).withColumn("part", F.explode(F.sequence(F.lit(0), F.col(count) - 1, F.lit(_STRIDE))))
    # The number of partitions is stated, or Spark would merge these small ones.
    parts = parts.repartition(default_partitions(rows.sparkSession), *partition_by, "part")
    return parts.withColumn("i", F.explode(F.sequence("part", F.least(F.col("part") + _STRIDE, count) - 1))).drop("part")


def draw_counts(targets: DataFrame, seed: int = 0, block_words: int = BLOCK_WORDS, shard_blocks: int = SHARD_BLOCKS) -> DataFrame:
    """(shard, source_key, blocks, drawn): how many of a source's blocks each output shard takes."""
    blocks = F.ceil(F.col("source_size") / block_words)
    passes = F.floor(F.col("target") / F.col("source_size") + 1e-9)
    rest = F.round((F.col("target") - passes * F.col("source_size")) * blocks / F.col("source_size"))
    counts = targets.filter("source_size > 0").select(
        _source_key().alias("source_key"), blocks.cast("long").alias("blocks"),
        (passes * blocks + F.greatest(rest, F.lit(0))).cast("long").alias("slots"),
    )
    counts = counts.selectExpr("*", "sum(slots) over (order by source_key) - slots as first", "sum(slots) over () as total")
    dealt = permuted(F.col("first") + F.col("i"), F.col("total"), F.lit(seed))
    slots = _numbers(counts, "slots", ["source_key"]).select("source_key", "blocks", F.floor(dealt / shard_blocks).alias("shard"))
    return slots.groupBy("shard", "source_key", "blocks").agg(F.count("*").alias("drawn"))


def draw_blocks(targets: DataFrame, seed: int = 0, block_words: int = BLOCK_WORDS, shard_blocks: int = SHARD_BLOCKS) -> DataFrame:
    """(shard, source_key, block): the blocks that each output shard takes, some of them several times."""
    counts = draw_counts(targets, seed, block_words, shard_blocks)
    counts = counts.withColumn("before", F.expr("sum(drawn) over (partition by source_key order by shard) - drawn"))
    at = (F.col("before") + F.col("i")) % F.col("blocks")
    block = permuted(at, F.col("blocks"), F.col("source_key") + seed)
    return _numbers(counts, "drawn", ["source_key", "shard"]).select("shard", "source_key", block.alias("block"))


def _source_sizes(sized: DataFrame) -> DataFrame:
    return sized.groupBy("source").agg(F.sum("size").alias("source_size"))


def _parts(placed: DataFrame, drawn: DataFrame, block_words: int) -> DataFrame:
    """(source_key, start, block, begin, n, times): the words of each document that lie in a drawn block."""
    first, last = F.floor(F.col("start") / block_words), F.floor((F.col("start") + F.col("size") - 1) / block_words)
    blocks = placed.filter("size > 0").select("source_key", "start", "size", F.explode(F.sequence(first, last)).alias("block"))
    begin = F.greatest(F.col("block") * block_words - F.col("start"), F.lit(0))
    end = F.least((F.col("block") + 1) * block_words - F.col("start"), "size")
    # Spark takes the drawn blocks for a few rows, as they are made from the sources; there are as many as the words need.
    times = drawn.groupBy("source_key", "block").agg(F.count("*").alias("times")).hint("merge")
    return blocks.join(times, ["source_key", "block"]).select("source_key", "start", "block", begin.alias("begin"), (end - begin).alias("n"), "times")


def _stretches(parts: DataFrame) -> DataFrame:
    """(source_key, start, stretches): what is taken of a document, as runs of words without gaps.

    Blocks that were drawn several times are in as many stretches.
    """
    copies = parts.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "times")))
    copies = copies.withColumn("run", F.expr("block - row_number() over (partition by source_key, start, copy order by block)"))
    runs = copies.groupBy("source_key", "start", "copy", "run").agg(F.min("begin").alias("begin"), F.sum("n").alias("n"))
    return runs.groupBy("source_key", "start").agg(F.collect_list(F.struct("begin", "n")).alias("stretches"))


def mix_documents(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), seed: int = 0, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix as documents, with the columns of ``docs``.

    Each row is a stretch of a document without gaps, with its own white space: the whole text if all of
    its blocks were drawn. A document comes once for each stretch, and again for blocks that were drawn
    again. ``n_chars`` follows, if there is such a column. Texts without words belong to no block and are
    left out. Repeated rows are documents like any others.
    """
    sized = materialize(_sized(docs, seed, carry=False), "mix-sizes")
    drawn = draw_blocks(source_targets(_source_sizes(sized), weights), seed, block_words)
    taken = _stretches(_parts(_placed(sized), drawn, block_words))
    rows = _placed(_sized(docs, seed, carry=True)).filter("size > 0").join(taken, ["source_key", "start"])
    # Words with the white space after them, so that a stretch keeps its line breaks.
    spaced = F.regexp_extract_all("row.text", F.lit(r"([^\x20\x09-\x0D]+[\x20\x09-\x0D]*)"), F.lit(1))
    cut = lambda own: F.transform("stretches", lambda run: F.rtrim(F.array_join(F.slice(own, (run["begin"] + 1).cast("int"), run["n"].cast("int")), ""), F.lit(" \t\n\v\f\r")))
    whole = F.forall("stretches", lambda run: run["n"] == F.col("size"))
    texts = F.when(whole, F.transform("stretches", lambda run: F.col("row.text"))).otherwise(bound(spaced, cut))
    mixed = rows.select("row", F.explode(texts).alias("text"))
    new = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return mixed.select(*[new[c].alias(c) if c in new else F.col("row")[c].alias(c) for c in docs.columns])


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of all documents takes from each of them."""
    sized = materialize(_sized(spark.read.parquet(f"{data_dir}/documents.parquet"), seed=0, carry=False), "mix-sizes")
    placed, targets = _placed(sized), source_targets(_source_sizes(sized))
    taken = _parts(placed, draw_blocks(targets), BLOCK_WORDS).groupBy("source_key", "start").agg(F.sum(F.col("n") * F.col("times")).alias("taken"))
    keyed = targets.select(_source_key().alias("source_key"), "source_size", "target")
    # An empty document shares its start with the next one, and takes nothing.
    rows = placed.join(taken, ["source_key", "start"], "left").join(keyed, "source_key")
    return rows.select("doc_id", "size", "source_size", "target", F.when(F.col("size") > 0, F.coalesce("taken", F.lit(0))).otherwise(0).cast("long").alias("taken"))
