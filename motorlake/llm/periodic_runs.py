"""Find stretches of words that repeat with a period, and cut them down to one period.

A run with period p has at least p places whose word is the same p words on, so one of them is a
multiple of p. Testing only these places for every p takes n log n steps. From each hit, common
extensions to the right and to the left give the whole run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorlake.llm.common_extension import CommonExtension
from motorlake.llm.text_arrays import hash_words, mix, text_slices

#: Shorter stretches are no runs, however short their period is.
MIN_WORDS = 12
#: Places that are extended to runs at once.
HITS_AT_ONCE = 1 << 20
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _hits(items: np.ndarray, ends: np.ndarray, lengths: np.ndarray, min_words: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(place, period) where a multiple of the period has the same item one period on, in bounded parts.

    Texts are laid out from the longest to the shortest, so those with room for two periods come first.
    """
    places, periods, held = [], [], 0
    for period in range(1, int(lengths[0]) // 2 + 1):
        end = ends[np.searchsorted(-lengths, -max(2 * period, min_words), "right") - 1]
        found = np.flatnonzero(items[: end - period : period] == items[period:end:period]) * period
        # Most hits are lone words. A run goes on by one word at least to one side.
        if period > 1:
            found = found[(items[found + 1] == items[found + 1 + period]) | (items[found - 1] == items[found - 1 + period])]
        if len(found):
            places.append(found)
            periods.append(np.full(len(found), period))
            held += len(found)
        if held > HITS_AT_ONCE:
            yield np.concatenate(places), np.concatenate(periods)
            places, periods, held = [], [], 0
    if places:
        yield np.concatenate(places), np.concatenate(periods)


def find_runs(items: np.ndarray, bounds: np.ndarray, min_words: int = MIN_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The runs of many texts at once: (text, start, length, period), by text, start and period.

    Text k has the 64-bit ``items`` from ``bounds[k]`` to ``bounds[k + 1]``. A run is at least
    ``min_words`` and two periods long, and no neighbouring item continues it.
    """
    none = (np.zeros(0, np.int64),) * 4
    lengths = np.diff(bounds)
    texts = np.flatnonzero(lengths >= max(2, min_words))
    if len(texts) == 0:
        return none
    texts = texts[np.argsort(-lengths[texts], kind="stable")]
    lengths = lengths[texts]
    starts = np.cumsum(lengths + 1) - lengths  # an item that occurs nowhere else stands before each text and at the end
    laid = mix(np.arange(1, starts[-1] + lengths[-1] + 2, dtype=np.uint64) + np.uint64(0xD1B54A32D192ED03))
    laid[np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())] = items[np.repeat(bounds[texts] - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())]

    right, last, found = None, len(laid) - 1, []
    for at, period in _hits(laid, starts + lengths, lengths, min_words):
        if right is None:
            right, left = CommonExtension(laid), CommonExtension(laid[::-1])
        before = left(last - at + 1, last - at - period + 1)
        at, period, before = (x[before < period] for x in (at, period, before))  # the leftmost hit of a run stands for it
        length = before + right(at, at + period) + period
        whole = length >= np.maximum(2 * period, min_words)
        found.append(((at - before)[whole], length[whole], period[whole]))
    if not found:
        return none
    start, length, period = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    # Multiples of a run's period give the same stretch again.
    first = np.r_[True, (start[1:] != start[:-1]) | (length[1:] != length[:-1])][: len(start)]
    start, length, period = start[first], length[first], period[first]
    place = np.searchsorted(starts, start, "right") - 1
    text, start = texts[place], start - starts[place]
    order = np.lexsort((period, start, text))
    return text[order], start[order], length[order], period[order]


def _collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words, without those that a run repeats."""
    kept, at = [], 0
    for begin, end in sorted((start + period, start + length) for start, length, period in runs):
        kept += words[at:begin]
        at = max(at, end)
    return b" ".join(kept + words[at:])


def collapse_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """(doc_id, runs, collapsed) of each row of ``docs``.

    ``runs`` lists the start, length and smallest period of every run, counted in words from 0, by
    start and period. ``collapsed`` is the text's words joined by spaces, without those that repeat
    the first period of a run. Whole texts are searched, and case matters.

    A text that is null or has no words has no runs and collapses to an empty text. Repeated rows
    each give a row, and so does a row without an id. Other columns are ignored.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, rows, data, offsets in text_slices(batch.column(1)):
                items, _, bounds = hash_words(data, offsets, lower=False)
                text, start, length, period = find_runs(items, bounds, min_words)
                cuts = np.searchsorted(text, np.arange(rows + 1))
                raw, collapsed = data.tobytes(), []
                for k in range(rows):
                    own = slice(cuts[k], cuts[k + 1])
                    words = raw[offsets[k] : offsets[k + 1]].split()
                    collapsed.append(_collapse(words, list(zip(start[own].tolist(), length[own].tolist(), period[own].tolist()))))
                runs = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (start, length, period)], fields=list(_RUNS.value_type))
                yield pa.record_batch(
                    [batch.column(0).slice(first, rows), pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), runs), pa.array(collapsed, pa.binary()).cast(pa.string())],
                    ["doc_id", "runs", "collapsed"],
                )

    columns = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return columns.mapInArrow(search, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
