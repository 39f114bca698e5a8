"""Word and shingle hashes of whole Arrow text columns, as numpy arrays.

A word is a run of characters other than space and the control characters 9 to 13.
All functions work on the bytes of many texts at once, in slices of bounded size, so
tasks need no Python loop over words and no memory beyond a few times one slice.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Text bytes that are worked on at once; a single longer text makes its own slice.
SLICE_BYTES = 2 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_BASE = 0x9E3779B97F4A7C15 | 3
_MASK = (1 << 64) - 1


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a bijection)."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return h ^ (h >> np.uint64(33))


@lru_cache(maxsize=2)
def _byte_values(lower: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64))
    if lower:
        values[65:91] = values[97:123]
    values[_SPACE] = 0
    return values


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base & _MASK, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def text_slices(column: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows of about ``limit`` bytes.

    Yields (first row, rows, bytes of these texts, start of each text and the end). A null
    counts as an empty text.
    """
    first = 0
    for chunk in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        if len(chunk) == 0:
            continue
        chunk = chunk.fill_null("").cast(pa.large_string())
        _, offsets, data = chunk.buffers()
        offsets = np.frombuffer(offsets, np.int64)[chunk.offset : chunk.offset + len(chunk) + 1]
        data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        row = 0
        while row < len(chunk):
            end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
            yield first + row, end - row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
            row = end
        first += len(chunk)


def hash_words(data: np.ndarray, offsets: np.ndarray, lower: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash every word of the texts in one slice.

    Returns (hash of each word, its first byte in ``data``, first word of each text and the
    end). ``lower`` takes A-Z as a-z.
    """
    if len(data) == 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    inside = ~_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[heads] = inside[heads]
    starts = np.flatnonzero(begins)
    words = np.searchsorted(starts, offsets)
    if len(starts) == 0:
        return np.zeros(0, np.uint64), starts, words
    size = 1 << (len(data) - 1).bit_length()
    values = _byte_values(lower)[data]
    values *= _powers(_BASE, size)[: len(data)]
    sums = np.add.reduceat(values, starts)
    return mix(sums * _powers(pow(_BASE, -1, 1 << 64), size)[starts]), starts, words


def hash_runs(words: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``n`` words that lies within one text.

    Returns (hash of each run, index of its first word).
    """
    count = len(words) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(count, np.uint64)
    for k in range(n):
        total *= np.uint64(_BASE)
        total += words[k : k + count]
    whole = np.ones(count, bool)
    for k in range(1, n):  # a run that starts up to n - 1 words before a text's end crosses it
        at = bounds[1:-1] - k
        whole[at[(at >= 0) & (at < count)]] = False
    at = np.flatnonzero(whole)
    return mix(total[at]), at


def shingle_sets(column: pa.Array | pa.ChunkedArray, n: int = 5) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, A-Z taken as a-z.

    A text of fewer than ``n`` words has its whole word sequence as one shingle, one without
    words has none.
    """
    for _, rows, data, offsets in text_slices(column):
        words, _, bounds = hash_words(data, offsets)
        runs, at = hash_runs(words, bounds, n)
        cuts = np.searchsorted(at, bounds)
        for row in range(rows):
            a, b = bounds[row], bounds[row + 1]
            if b - a >= n:
                found = np.sort(runs[cuts[row] : cuts[row + 1]])
                yield found[np.r_[True, found[1:] != found[:-1]]]
            elif b > a:
                total = np.uint64(b - a)
                for h in words[a:b]:
                    total = np.uint64((int(total) * _BASE + int(h)) & _MASK)
                yield mix(np.array([total], np.uint64))
            else:
                yield np.zeros(0, np.uint64)
