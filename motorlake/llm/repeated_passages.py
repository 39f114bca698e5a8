"""Find passages that documents share, with some words changed.

Runs of words that are the least by hash in their neighbourhood are seeds. Each seed is joined
with its first occurrence, in the document with the smallest id that has it, so that the
number of matches grows with the text and not with the square of a passage's copies.

The parts of a passage can have their first occurrences in other documents than the whole. So
where seeds are shared, every run of as many words as a passage needs is joined with its own
first occurrence too: each such run that an earlier document has is then found.

Matches between two documents that lie in the same order in both are chained, with a cost for the words
between them, by a Fenwick tree of best chains so far. The chains are aligned word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorlake.llm.text_arrays import hash_runs, hash_words, mix, text_slices
from motorlake.session import materialize

SEED_WORDS = 8
#: Of so many neighbouring runs, the least is a seed: a shared run of 19 words always has one.
NEIGHBOURS = 12
#: Words of a passage, at least.
MIN_WORDS = 40
#: What a match adds to a chain, and what each word between matches costs, in either text.
MATCH_GAIN, GAP_COST = 12.0, 0.25
#: Words around a chain that are aligned at first; where they are alike to the edge, whole texts are.
MARGIN = 80
#: Words whose runs are hashed at once.
SLICE_WORDS = 1 << 18


def _seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, rows, data, offsets in text_slices(batch.column(1)):
            words, _, bounds = hash_words(data, offsets)
            runs, at = hash_runs(words, bounds, SEED_WORDS)
            cuts = np.searchsorted(at, bounds)
            found, owner, place, until = [], [], [], []
            for row in range(rows):
                own = runs[cuts[row] : cuts[row + 1]]
                if len(own) == 0:
                    continue
                wide = min(NEIGHBOURS, len(own))
                near = np.lib.stride_tricks.sliding_window_view(own, wide)
                chosen = np.unique(near.argmin(axis=1) + np.arange(len(near)))
                # Where words repeat over and over, the first run stands for those close after it.
                order = chosen[np.lexsort((chosen, own[chosen]))]
                again = (own[order[1:]] == own[order[:-1]]) & (np.diff(order) <= NEIGHBOURS)
                chosen = order[np.r_[True, ~again]]
                found.append(own[chosen])
                place.append(chosen)
                until.append(order[np.r_[~again, True]])
                owner.append(np.full(len(chosen), first + row))
            if found:
                doc_ids = batch.column(0).take(pa.array(np.concatenate(owner)))
                places = [pa.array(np.concatenate(x).astype(np.int32)) for x in (place, until)]
                yield pa.record_batch([pa.array(np.concatenate(found).view(np.int64)), doc_ids, *places], ["seed", "doc_id", "at", "until"])


def _short_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's words as two bytes of hash, enough to align two passages."""
    for batch in batches:
        for first, rows, data, offsets in text_slices(batch.column(1)):
            words, _, bounds = hash_words(data, offsets)
            raw = words.astype("<u2").tobytes()
            yield pa.record_batch([batch.column(0).slice(first, rows), pa.array([raw[2 * a : 2 * b] for a, b in zip(bounds, bounds[1:])], pa.binary())], ["doc_id", "words"])


def run_keys(words: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(key, first word) of every run of ``n`` words within the bounds.

    Where a phrase repeats over and over, equal runs overlap. Their keys count them, so that a
    long stretch meets the first one that is as long. Some also have the plain key, close enough
    to cover a stretch that is longer than all before it.
    """
    runs, at = hash_runs(mix(words.astype(np.uint64) + np.uint64(1)), bounds, n)
    if len(runs) == 0:
        return runs, at
    order = np.argsort(runs, kind="stable")
    step = np.diff(at[order], prepend=at[order[0]])
    again = np.r_[False, runs[order[1:]] == runs[order[:-1]]] & (step < n)
    if not again.any():
        return runs, at
    rank = np.arange(len(order))
    count, period = np.zeros(len(order), np.int64), np.ones(len(order), np.int64)
    count[order] = rank - np.maximum.accumulate(np.where(again, 0, rank))
    period[order[again]] = step[again]
    last = np.r_[(count[1:] == 0) | (np.diff(at) > 1), True]
    plain = (count > 0) & ((count % (n // period) == 0) | last)
    counted = np.where(count > 0, mix(runs + mix(count.astype(np.uint64))), runs)
    return np.r_[counted, runs[plain]], np.r_[at, at[plain]]


def _shared_stretches(places: list[dict[str, int]], size: int) -> Iterator[tuple[int, int]]:
    """The parts of a text of ``size`` words that can be in another one, given its shared seeds."""
    start = end = None
    for place in sorted(places, key=lambda p: p["at"]):
        if end is not None and place["at"] > end + NEIGHBOURS:
            yield max(0, start - NEIGHBOURS), min(size, end + SEED_WORDS + NEIGHBOURS)
            start = end = None
        start = place["at"] if start is None else start
        end = place["until"] if end is None else max(end, place["until"])
    if end is not None:
        yield max(0, start - NEIGHBOURS), min(size, end + SEED_WORDS + NEIGHBOURS)


def _shared_runs(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    def keys(parts: list[tuple[int, int, np.ndarray]]) -> pa.RecordBatch:
        doc_ids, starts, texts = zip(*parts)
        bounds = np.cumsum([0, *map(len, texts)])
        found, at = run_keys(np.concatenate(texts), bounds, n)
        part = np.searchsorted(bounds, at, "right") - 1
        at = at - bounds[part] + np.array(starts)[part]
        return pa.record_batch([pa.array(found.view(np.int64)), pa.array(np.array(doc_ids, np.int64)[part]), pa.array(at.astype(np.int32))], ["seed", "doc_id", "at"])

    parts, size = [], 0
    for batch in batches:
        for doc_id, places, words in zip(*(batch.column(k) for k in range(3))):
            words = np.frombuffer(words.as_py(), "<u2")
            for a, b in _shared_stretches(places.as_py(), len(words)):
                if b - a >= n:
                    parts.append((doc_id.as_py(), a, words[a:b]))
                    size += b - a
            if size >= SLICE_WORDS:
                yield keys(parts)
                parts, size = [], 0
    if parts:
        yield keys(parts)


def chain_matches(at: list[int], ref_at: list[int]) -> list[list[int]]:
    """Group matches into chains that rise in both texts, the best ones first.

    A chain is worth MATCH_GAIN for each match less GAP_COST for each word that it passes over in
    either text. As that cost is a difference of sums of places, the best chain to go on from is
    a prefix maximum, which the Fenwick tree keeps by place in the other text.
    """
    order = sorted(range(len(at)), key=lambda i: (at[i], -ref_at[i]))
    rank = {place: k + 1 for k, place in enumerate(sorted(set(ref_at)))}
    tree: list[tuple[float, int]] = [(-np.inf, -1)] * (len(rank) + 1)
    worth, back = [0.0] * len(at), [-1] * len(at)
    for i in order:
        place = GAP_COST * (at[i] + ref_at[i])
        best, k = (-np.inf, -1), rank[ref_at[i]] - 1
        while k > 0:
            best, k = max(best, tree[k]), k & k - 1
        worth[i] = MATCH_GAIN
        if best[0] - place > 0:
            worth[i], back[i] = MATCH_GAIN + best[0] - place, best[1]
        k = rank[ref_at[i]]
        while k < len(tree):
            tree[k] = max(tree[k], (worth[i] + place, i))
            k += k & -k
    chains, used = [], set()
    for i in sorted(order, key=lambda i: -worth[i]):
        chain = []
        while i >= 0 and i not in used:
            used.add(i)
            chain.append(i)
            i = back[i]
        if chain:
            chains.append(chain[::-1])
    return chains


def _chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc_id, ref_id, matches in zip(*(batch.column(k).to_pylist() for k in range(3))):
            at, ref_at = [m["at"] for m in matches], [m["ref_at"] for m in matches]
            for chain in chain_matches(at, ref_at):
                rows.append((doc_id, ref_id, [at[i] for i in chain], [ref_at[i] for i in chain]))
        columns = list(zip(*rows)) or [(), (), (), ()]
        kinds = (pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32()))
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, kinds)], ["doc_id", "ref_id", "at", "ref_at"])


def _word_edits(one: np.ndarray, other: np.ndarray) -> int:
    """The word edit distance of two short sequences."""
    if len(one) == len(other) and (one == other).all():
        return 0
    row = list(range(len(other) + 1))
    for i, a in enumerate(one.tolist(), 1):
        last, row[0] = row[0], i
        for j, b in enumerate(other.tolist(), 1):
            last, row[j] = row[j], min(last + (a != b), row[j] + 1, row[j - 1] + 1)
    return row[-1]


def _extend(one: np.ndarray, other: np.ndarray) -> tuple[int, int]:
    """(words, edits) that two sequences go on alike; a changed word needs four equal ones after it."""
    n = min(len(one), len(other))
    equal = one[:n] == other[:n]
    edits = 0
    for end in np.flatnonzero(~equal).tolist():
        if end + 5 > n or not equal[end + 1 : end + 5].all():
            return end, edits
        edits += 1
    return n, edits


def align_chain(words: np.ndarray, others: np.ndarray, at: list[int], ref_at: list[int]) -> tuple[int, int, int, int, int]:
    """(start, end, start in the other text, end there, edits) of the passage around a chain."""
    before, edits = _extend(words[: at[0]][::-1], others[: ref_at[0]][::-1])
    for a, b, c, d in zip(at, at[1:], ref_at, ref_at[1:]):
        edits += _word_edits(words[a:b], others[c:d])
    after, more = _extend(words[at[-1] :], others[ref_at[-1] :])
    return at[0] - before, at[-1] + after, ref_at[0] - before, ref_at[-1] + after, edits + more


_PASSAGES = "doc_id long, start int, end int, ref_id long, ref_start int, ref_end int, edits int"
_CHAINS = "doc_id long, ref_id long, at array<int>, ref_at array<int>"


def _first_matches(seeds: DataFrame) -> DataFrame:
    """Each seed that several documents have, with its first occurrence (ref_id, ref_at)."""
    first = seeds.groupBy("seed").agg(F.min(F.struct("doc_id", "at")).alias("first"), F.max("doc_id").alias("last")).filter("first.doc_id < last")
    return seeds.join(first, "seed").withColumns({"ref_id": F.col("first.doc_id"), "ref_at": F.col("first.at")}).drop("seed", "first", "last")


def _align(chains: DataFrame, words: DataFrame, min_words: int, margin: int | None) -> DataFrame:
    """The passages around chains, within ``margin`` words of them or in the whole texts.

    Where the texts are still alike at the margin, the row has its chain in ``at`` and ``ref_at``.
    """
    for key, places, side in (("doc_id", "at", "own"), ("ref_id", "ref_at", "ref")):
        begin, near = F.lit(0), F.col("words")
        if margin is not None:
            begin = F.greatest(F.get(places, F.lit(0)) - margin, F.lit(0))
            size = F.element_at(places, -1) + margin + SEED_WORDS - begin
            near = F.substring("words", begin * 2 + 1, size * 2)
        chains = chains.join(words.withColumnRenamed("doc_id", key), key).withColumns({f"{side}_from": begin, f"{side}_words": near}).drop("words")

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in zip(*batch.columns):
                doc_id, ref_id, at, ref_at, own_from, own, ref_from, ref = (x.as_py() for x in row)
                own, ref = np.frombuffer(own, "<u2"), np.frombuffer(ref, "<u2")
                a, b, c, d, edits = align_chain(own, ref, [x - own_from for x in at], [x - ref_from for x in ref_at])
                # A changed word is only told by the four after it, so the edge begins before them.
                left = min(own_from, ref_from) > 0 and min(a, c) < 5
                right = margin is not None and min(len(own) - b, len(ref) - d) < 5 and all(
                    len(text) + begin >= places[-1] + margin + SEED_WORDS for text, begin, places in ((own, own_from, at), (ref, ref_from, ref_at))
                )
                if left or right or b - a >= min_words:
                    chain = (at, ref_at) if left or right else (None, None)
                    rows.append((doc_id, a + own_from, b + own_from, ref_id, c + ref_from, d + ref_from, edits, *chain))
            columns = list(zip(*rows)) or [()] * 9
            kinds = (pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.list_(pa.int32()), pa.list_(pa.int32()))
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, kinds)], [*(x.split()[0] for x in _PASSAGES.split(", ")), "at", "ref_at"])

    chains = chains.select("doc_id", "ref_id", "at", "ref_at", "own_from", "own_words", "ref_from", "ref_words")
    return chains.mapInArrow(align, f"{_PASSAGES}, at array<int>, ref_at array<int>")


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(doc_id, start, end, ref_id, ref_start, ref_end, edits) of passages shared by documents.

    The words ``start`` to ``end`` - 1 of a document are also in the document ``ref_id``, which
    has a smaller id, but for ``edits`` words. A-Z count as a-z. Passages have ``min_words`` words
    or more; those that lie within another one of the same document are left out. A passage in
    many documents gives a row for each but the first of them. All words of a run of ``min_words``
    or more that a document with a smaller id has unchanged are in a passage.

    Null and short texts have no passages. Rows without a doc_id are left out, and rows that
    share one count as one document. Other columns than doc_id and text are ignored.
    """
    docs = docs.filter("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    seeds = docs.mapInArrow(_seeds, "seed long, doc_id long, at int, until int")
    shared = materialize(_first_matches(seeds), "passage-seeds")
    words = docs.mapInArrow(_short_words, "doc_id long, words binary")

    places = shared.groupBy("doc_id").agg(F.collect_list(F.struct("at", "until")).alias("places"))
    runs = places.join(words, "doc_id").mapInArrow(lambda batches: _shared_runs(batches, min_words), "seed long, doc_id long, at int")
    whole = _first_matches(materialize(runs, "passage-runs")).filter("doc_id > ref_id")
    # Runs on one diagonal with a changed word between them start more than min_words apart.
    whole = whole.groupBy("doc_id", "ref_id", (F.col("at") - F.col("ref_at")).alias("shift"), F.floor(F.col("at") / min_words)).agg(F.min("at").alias("at"))

    matches = shared.filter("doc_id > ref_id").select("doc_id", "ref_id", "at", "ref_at").union(whole.selectExpr("doc_id", "ref_id", "at", "at - shift"))
    pairs = matches.groupBy("doc_id", "ref_id").agg(F.collect_set(F.struct("at", "ref_at")).alias("matches"))
    chains = materialize(pairs.mapInArrow(_chains, _CHAINS), "passage-chains")

    near = materialize(_align(chains, words, min_words, MARGIN), "passages")
    far = _align(near.filter("at is not null").select("doc_id", "ref_id", "at", "ref_at"), words, min_words, None)
    found = near.filter("at is null").union(far).drop("at", "ref_at")
    earlier = "partition by doc_id order by start, end desc, edits, ref_id, ref_start rows between unbounded preceding and 1 preceding"
    return found.withColumn("covered", F.expr(f"max(end) over ({earlier})")).filter("covered is null or end > covered").drop("covered")


def find_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The passages that documents of the whole collection share."""
    return repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
