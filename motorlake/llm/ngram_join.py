"""Join documents whose sets of word n-grams overlap, by vertical partitioning.

The global order of n-grams (by hash) is cut into fragments. Each fragment is worked on by
itself: it finds the n-grams that occur in several distinct sets, and folds those that occur
in exactly the same sets into one weighted block, since such n-grams always count together.
Overlaps are then sums of block weights per pair of sets, so that neither a passage in very
many documents nor a large family of copies is ever expanded n-gram by n-gram.

Pairs are only compared where they can still matter:

* documents with equal sets are one class from the start;
* a class needs that share of its n-grams in other classes which the threshold asks for;
* within a class, blocks are ordered from rare to frequent, and two classes can only reach the
  threshold if the first block that they share leaves enough n-grams behind it;
* every class is first compared with the most typical class that shares such a block, the one
  whose n-grams are the most frequent. Only classes that are still in different components
  after that are compared pair by pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorlake.llm.components import connected_components
from motorlake.llm.text_arrays import mix, shingle_sets, text_slices
from motorlake.session import materialize

#: N-grams in a fragment on average; a task holds about 60 bytes for each.
FRAGMENT_NGRAMS = 1_500_000
#: N-grams of about so many sets or more are dealt by set instead of by n-gram.
HOT_SETS = 20_000
#: A set with so many copies or more is scattered once.
HOT_COPIES = 100
#: Hot n-grams, and sets with many copies, that every task is told of; others go the usual way.
HOT_ENTRIES = 100_000
#: One n-gram in so many is sampled to find the hot ones.
SAMPLED = 256
_KEY_BYTES = 6


def _set_key(shingles: np.ndarray) -> int:
    """A 63-bit digest of a sorted set, never negative."""
    weights = mix(shingles + np.uint64(0x5851F42D4C957F2D))
    return int(mix(np.array([weights.sum(dtype=np.uint64) + np.uint64(len(shingles))], np.uint64))[0] >> np.uint64(1))


def shingle_signatures(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", n: int = 5) -> DataFrame:
    """(id, n_shingles, set_key, sampled) of each document; ``set_key`` is null for an empty set.

    Equal sets have equal keys; different sets share one with a chance of 2^-63 a pair.
    ``sampled`` holds one n-gram in SAMPLED, others for each set.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, sampled = [], [], []
            for shingles in shingle_sets(batch.column(1), n):
                sizes.append(len(shingles))
                keys.append(_set_key(shingles) if len(shingles) else None)
                sampled.append(shingles[(keys[-1] or 0) % SAMPLED :: SAMPLED].view(np.int64))
            yield pa.record_batch(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), pa.array(sampled, pa.list_(pa.int64()))],
                ["id", "n_shingles", "set_key", "sampled"],
            )

    columns = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return columns.mapInArrow(sign, "id long, n_shingles long, set_key long, sampled array<long>")


def _hot_ngrams(signed: DataFrame) -> np.ndarray:
    """The n-grams of very many different sets, in order, judged by the sample."""
    seen = signed.select("set_key", F.explode("sampled").alias("ngram")).distinct().groupBy("ngram").count()
    hot = seen.filter(F.col("count") >= HOT_SETS // SAMPLED).orderBy(F.desc("count"), "ngram").limit(HOT_ENTRIES)
    return np.sort(hot.select("ngram").toArrow()["ngram"].to_numpy().view(np.uint64))


def _scatter(docs: DataFrame, n: int, fragments: int, hot: np.ndarray, copied: dict[int, int]) -> DataFrame:
    """Cut each set of ``docs`` (id, text) at the fragment bounds: one row per fragment and slice of the input.

    ``hot`` n-grams, named by their place in that list, go to as many further fragments by their
    set, so that none of them meets in one task. Of the sets in ``copied``, only the document
    given there takes part.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, rows, _, _ in text_slices(batch.column(1)):
                named = zip(batch.column(0).slice(first, rows).to_pylist(), shingle_sets(batch.column(1).slice(first, rows), n))
                named = [(key, s) for i, s in named if len(s) and copied.get(key := _set_key(s), i) == i]
                if not named:
                    continue
                keys, sets = np.array([key for key, _ in named], np.int64), [s for _, s in named]
                tokens = np.concatenate(sets)
                part = ((tokens >> np.uint64(40)) * np.uint64(fragments) >> np.uint64(24)).astype(np.int64)
                owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
                if len(hot):
                    place = np.minimum(np.searchsorted(hot, tokens), len(hot) - 1)
                    is_hot = hot[place] == tokens
                    tokens[is_hot] = place[is_hot]
                    part[is_hot] = fragments + keys[owner[is_hot]] % fragments
                # A stable sort by fragment keeps each set's run in one piece.
                order = np.argsort(part, kind="stable")
                owner, part = owner[order], part[order]
                raw = np.ascontiguousarray(tokens[order]).view(np.uint8).reshape(-1, 8)[:, :_KEY_BYTES]
                new_part = np.r_[True, part[1:] != part[:-1]]
                runs = np.flatnonzero(new_part | np.r_[True, owner[1:] != owner[:-1]])
                lengths = np.diff(np.r_[runs, len(part)]).astype(np.uint32)
                starts = np.flatnonzero(new_part)
                ends = np.r_[starts[1:], len(part)]
                run_cuts = np.searchsorted(runs, np.r_[starts, len(part)])
                run_keys = keys[owner[runs]]
                yield pa.record_batch(
                    [
                        pa.array(part[starts], pa.int64()),
                        pa.array([raw[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
                        pa.array([run_keys[a:b].tobytes() for a, b in zip(run_cuts, run_cuts[1:])], pa.binary()),
                        pa.array([lengths[a:b].tobytes() for a, b in zip(run_cuts, run_cuts[1:])], pa.binary()),
                    ],
                    ["fragment", "tokens", "sets", "lengths"],
                )

    return docs.mapInArrow(cut, "fragment long, tokens binary, sets binary, lengths binary")


def _unpack(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """(n-gram, set) of each n-gram in the pieces of one fragment."""
    raw = np.frombuffer(b"".join(table["tokens"].to_pylist()), np.uint8).reshape(-1, _KEY_BYTES)
    tokens = np.zeros((len(raw), 8), np.uint8)
    tokens[:, :_KEY_BYTES] = raw
    tokens = tokens.view(np.uint64).ravel()
    sets = np.frombuffer(b"".join(table["sets"].to_pylist()), np.int64)
    return tokens, np.repeat(sets, np.frombuffer(b"".join(table["lengths"].to_pylist()), np.uint32))


def _fold(table: pa.Table) -> pa.Table:
    """The blocks of one fragment: n-grams of two sets or more, folded by the sets that have them."""
    tokens, sets = _unpack(table)
    # N-grams that occur once are most of them and go before the costlier sort.
    order = np.argsort(tokens)
    same = tokens[order[1:]] == tokens[order[:-1]]
    order = order[np.r_[False, same] | np.r_[same, False]]
    tokens, sets = tokens[order], sets[order]
    order = np.lexsort((sets, tokens))
    tokens, sets = tokens[order], sets[order]
    fresh = np.r_[True, (tokens[1:] != tokens[:-1]) | (sets[1:] != sets[:-1])][: len(tokens)]
    tokens, sets = tokens[fresh], sets[fresh]  # copies of a document count once
    starts = np.flatnonzero(np.r_[True, tokens[1:] != tokens[:-1]][: len(tokens)])
    count = np.diff(np.r_[starts, len(tokens)])
    block = np.add.reduceat(mix(sets.view(np.uint64)), starts) if len(starts) else np.zeros(0, np.uint64)
    starts, count, block = starts[count > 1], count[count > 1], block[count > 1]
    block, one, weight = np.unique(block, return_index=True, return_counts=True)
    count, starts = count[one], starts[one]
    rows = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(starts, count)
    return pa.table({"block": np.repeat(block.view(np.int64), count), "set_key": sets[rows], "weight": np.repeat(weight.astype(np.int64), count), "hot": np.zeros(count.sum(), bool)})


def _fold_hot(rows: DataFrame) -> DataFrame:
    """The same blocks for hot n-grams, from rows (block: the n-gram, set_key) by partial aggregation."""
    rows = rows.select(F.col("block").alias("ngram"), "set_key").distinct()
    names = rows.groupBy("ngram").agg(F.bit_xor(F.xxhash64("set_key")).alias("block"))
    # There are HOT_ENTRIES names at most.
    return rows.join(F.broadcast(names), "ngram").groupBy("block", "set_key").agg(F.count("*").alias("weight"))


def _shared_blocks(pieces: DataFrame, sizes: DataFrame, fragments: int, any_hot: bool, percent: int) -> DataFrame:
    """(set_key, n, block, weight, left, typical) of every class that can have a partner.

    ``left`` is the number of n-grams in this block and in the class's more frequent ones;
    ``typical`` is the mean frequency of the class's n-grams.
    """

    def fold(key: tuple, table: pa.Table) -> pa.Table:
        if key[0].as_py() < fragments:
            return _fold(table)
        ngrams, sets = _unpack(table)
        return pa.table({"block": ngrams.view(np.int64), "set_key": sets, "weight": np.ones(len(sets), np.int64), "hot": np.ones(len(sets), bool)})

    folded = pieces.groupBy("fragment").applyInArrow(fold, "block long, set_key long, weight long, hot boolean")
    if any_hot:
        folded = materialize(folded, "ngram-folded")
        folded = folded.filter("not hot").drop("hot").unionByName(_fold_hot(folded.filter("hot")))
    blocks = materialize(folded.groupBy("block", "set_key").agg(F.sum("weight").alias("weight")), "ngram-blocks")
    able = (
        blocks.groupBy("set_key").agg(F.sum("weight").alias("shared")).join(sizes, "set_key")
        .filter(F.col("shared") * 100 >= F.col("n") * percent).select("set_key", "n")
    )
    blocks = blocks.join(able, "set_key")
    frequency = blocks.groupBy("block").agg(F.count("*").alias("frequency")).filter("frequency > 1")
    blocks = blocks.join(frequency, "block")
    by_set = "partition by set_key order by frequency desc, block rows between unbounded preceding and current row"
    typical = "sum(weight * frequency) over (partition by set_key) / n as typical"
    return materialize(blocks.selectExpr("set_key", "n", "block", "weight", f"sum(weight) over ({by_set}) as left", typical), "ngram-classes")


def _links(pairs: DataFrame, blocks: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that reach the threshold, by partial overlaps summed per pair."""
    one = blocks.select(F.col("set_key").alias("a"), F.col("n").alias("n_a"), "block", "weight")
    other = blocks.select(F.col("set_key").alias("b"), F.col("n").alias("n_b"), "block")
    overlap = pairs.join(one, "a").join(other, ["b", "block"]).groupBy("a", "b").agg(F.sum("weight").alias("both"), F.first("n_a").alias("n_a"), F.first("n_b").alias("n_b"))
    return overlap.filter(F.col("both") * 100 >= (F.col("n_a") + F.col("n_b") - F.col("both")) * percent).select("a", "b")


def _set_components(blocks: DataFrame, percent: int) -> DataFrame:
    """(set_key, component) of every class that is linked with another."""
    # Ordered from rare to frequent, the first shared block of a pair leaves the pair's whole overlap.
    heads = blocks.filter(F.col("left") * 100 >= F.col("n") * percent).select("set_key", "n", "block", "left", "typical")
    reach = f"least(left, left_b) * {100 + percent} >= (n + n_b) * {percent}"
    centre = heads.groupBy("block").agg(F.max(F.struct("typical", "set_key", "n", "left")).alias("c")).selectExpr("block", "c.set_key as b", "c.n as n_b", "c.left as left_b")
    star = heads.join(centre, "block").filter(f"set_key <> b and {reach}").selectExpr("least(set_key, b) as a", "greatest(set_key, b) as b").distinct()
    found = connected_components(_links(star, blocks, percent))
    # What is left: classes that share a block and are still apart. The block's largest component
    # only stands on one side of the join, so that members of one family never meet each other.
    heads = heads.join(found.withColumnRenamed("node", "set_key"), "set_key", "left").withColumn("component", F.coalesce("component", "set_key"))
    heads = materialize(heads, "ngram-heads")
    parts = heads.groupBy("block", "component").agg(F.count("*").alias("members"))
    mixed = parts.groupBy("block").agg(F.max(F.struct("members", "component")).alias("m"), F.count("*").alias("parts")).filter("parts > 1")
    heads = heads.join(mixed.selectExpr("block", "m.component as main"), "block")
    # A class can only reach the threshold with partners up to a size that follows from ``left``.
    # The smaller class of a pair goes to all steps of size within its reach, the larger to its own.
    heads = heads.withColumn("reach", F.expr(f"left * {100 + percent} div {percent} - n"))
    step = "cast(floor(ln({}) * 16) as int)"
    small = heads.filter("reach >= n").selectExpr(
        "block", "set_key as a", "n as n_a", "reach as reach_a", "component as component_a", "main",
        f"explode(sequence({step.format('n')}, {step.format('reach')})) as step",
    )
    large = heads.selectExpr("block", "set_key as b", "n as n_b", "reach as reach_b", "component as component_b", "component <> main as away", step.format("n") + " as step")
    fits = "component_a <> component_b and (n_a < n_b or n_a = n_b and a < b) and n_b <= reach_a and n_a <= reach_b"
    rest = small.filter("component_a <> main").join(large, ["block", "step"]).filter(fits).select("a", "b")
    rest = rest.union(small.filter("component_a = main").join(large.filter("away"), ["block", "step"]).filter(fits).select("a", "b"))
    late = _links(rest.selectExpr("least(a, b) as a", "greatest(a, b) as b").distinct(), blocks, percent)
    return connected_components(found.selectExpr("node as a", "component as b").union(late)).withColumnRenamed("node", "set_key")


def near_duplicate_components(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", n: int = 5, percent: int = 75) -> DataFrame:
    """Group documents that are linked by similar sets of word n-grams.

    A document's set holds the distinct runs of ``n`` words of its whole text, A-Z taken as
    a-z; with fewer words, the whole sequence. Two documents are linked when their sets'
    intersection is at least ``percent`` hundredths of the union. Returns (doc_id, n_shingles,
    component_id), one row per row of ``docs``; ``component_id`` is the smallest id that can be
    reached by links.

    A text that is null or has no words has an empty set and is linked with nothing, so it is
    its own component. Repeated rows are copies like any others. A row without an id takes
    part, and its component has an id if any member has one. Other columns are ignored.
    """
    signed = materialize(shingle_signatures(docs, id_column, text_column, n), "ngram-signatures")
    classes = signed.filter("set_key is not null").groupBy("set_key").agg(F.max("n_shingles").alias("n"), F.min("id").alias("low"), F.count("*").alias("copies"))
    copied = classes.filter(F.col("copies") >= HOT_COPIES).orderBy(F.desc("copies"), "set_key").limit(HOT_ENTRIES)
    copied = {r["set_key"]: r["low"] for r in copied.select("set_key", "low").collect()}
    hot = _hot_ngrams(signed)
    total = signed.agg(F.sum("n_shingles")).first()[0] or 0
    fragments = max(1, -(-total // FRAGMENT_NGRAMS))
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    blocks = _shared_blocks(_scatter(texts, n, fragments, hot, copied), classes.select("set_key", "n"), fragments, len(hot) > 0, percent)
    joined = classes.join(_set_components(blocks, percent), "set_key", "left").withColumn("component", F.coalesce("component", "set_key"))
    lowest = joined.groupBy("component").agg(F.min("low").alias("component_id"))
    ids = joined.join(lowest, "component").select("set_key", "component_id")
    return signed.join(ids, "set_key", "left").select(
        F.col("id").alias("doc_id"), "n_shingles", F.when(F.col("set_key").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame, n: int = 5, percent: int = 75) -> DataFrame:
    """Keep one document of each component, the one with the smallest doc_id.

    Documents without words are components of their own and stay. So do rows without a doc_id,
    which cannot be told apart; rows that repeat a kept doc_id and its text are dropped.
    """
    found = near_duplicate_components(docs, n=n, percent=percent)
    kept = found.filter("doc_id = component_id").select(F.col("doc_id").alias("_kept_id")).distinct()
    rows = docs.join(kept, docs["doc_id"] == kept["_kept_id"], "left_semi").dropDuplicates(["doc_id", "text"])
    return rows.union(docs.filter("doc_id is null"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, on shingles of five words at 0.75."""
    return near_duplicate_components(spark.read.parquet(f"{data_dir}/documents.parquet"))
