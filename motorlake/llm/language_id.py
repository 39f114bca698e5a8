"""Tell the language of texts with a small convolutional network on bytes.

Filters of several widths run over fixed-length windows of the text; each filter's highest
response in a window feeds a softmax over the languages. A filter has a weight for every byte
value at each of its places, so that running it is a sum of table rows. The network is trained
in numpy on a bounded sample of labelled texts, and applied to all windows of every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from motorlake.llm.text_arrays import text_slices

WINDOW = 128
WIDTHS = (2, 3, 4)
FILTERS = 12
#: Places in a window where each filter is tried.
POSITIONS = WINDOW - max(WIDTHS) + 1
#: Labelled texts of each language that the network is trained on, at most, and the characters of each.
SAMPLE_PER_LANGUAGE = 1500
SAMPLE_CHARS = 400
_BATCH_WINDOWS = 64

_FOLD = np.array([c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256)], np.uint8)


@dataclass
class ByteNetwork:
    languages: list[str]
    tables: list[np.ndarray]  # for each width: (place, byte, filter)
    bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    def pooled(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The highest response of each filter in each window, and where it is."""
        best, where = [], []
        for table in self.tables:
            width = len(table)
            total = table[0][windows[:, :POSITIONS]]
            for k in range(1, width):
                total += table[k][windows[:, k : POSITIONS + k]]
            at = total.argmax(axis=1)
            where.append(at)
            best.append(np.take_along_axis(total, at[:, None], axis=1)[:, 0])
        return np.concatenate(best, axis=1) + self.bias, np.concatenate(where, axis=1)

    @cached_property
    def _pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """All filters' responses to a pair of bytes at their first two places, and at the next two."""
        first, then = (np.zeros((256, 256, FILTERS * len(WIDTHS)), np.float32) for _ in range(2))
        for k, table in enumerate(self.tables):
            part = slice(k * FILTERS, (k + 1) * FILTERS)
            for place, row in enumerate(table):
                pairs = first if place < 2 else then
                pairs[:, :, part] += row[:, None] if place % 2 else row[None, :]
        return first.reshape(1 << 16, -1), then.reshape(1 << 16, -1)

    def log_chances(self, windows: np.ndarray) -> np.ndarray:
        """Log-probabilities of the languages for each window."""
        first, then = self._pairs
        pair = np.ascontiguousarray((windows[:, :-1] | windows[:, 1:].astype(np.int64) << 8).T)
        total = np.take(first, pair[:POSITIONS], axis=0)
        total += np.take(then, pair[2 : POSITIONS + 2], axis=0)
        return _log_softmax(np.maximum(total.max(axis=0) + self.bias, 0) @ self.out + self.out_bias)


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(axis=1, keepdims=True)
    return x - np.log(np.exp(x).sum(axis=1, keepdims=True))


def cut_windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(windows, text of each): the bytes of all texts in windows, the last one filled with spaces."""
    sizes = np.diff(offsets)
    counts = -(-sizes // WINDOW)
    text = np.repeat(np.arange(len(sizes)), counts)
    starts = offsets[:-1][text] + (np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)) * WINDOW
    places = starts[:, None] + np.arange(WINDOW)
    inside = places < offsets[1:][text][:, None]
    return np.where(inside, _FOLD[data[np.minimum(places, max(len(data) - 1, 0))]], np.uint8(32)), text


def train_network(texts: list[str], labels: list[str], seed: int = 0, steps: int = 1500, batch: int = 96, rate: float = 0.01) -> ByteNetwork:
    """Train on random stretches of the texts, from a few bytes to a whole window, with Adam."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    truth = np.array([languages.index(x) for x in labels])
    raw = [_FOLD[np.frombuffer(t.encode(), np.uint8)] for t in texts]
    n = FILTERS * len(WIDTHS)
    net = ByteNetwork(languages, [rng.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS], np.zeros(n, np.float32), rng.normal(0, 0.1, (n, len(languages))).astype(np.float32), np.zeros(len(languages), np.float32))
    params = [*net.tables, net.bias, net.out, net.out_bias]
    means, squares = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    by_language = [np.flatnonzero(truth == k) for k in range(len(languages))]
    for step in range(1, steps + 1):
        # Languages take turns, so that a rare one is learned as well as a common one.
        chosen = np.array([rng.choice(by_language[k % len(languages)]) for k in range(batch)])
        windows = np.full((batch, WINDOW), 32, np.uint8)
        for row, k in enumerate(chosen):
            size = min(len(raw[k]), int(rng.integers(8, WINDOW + 1)))
            start = int(rng.integers(0, len(raw[k]) - size + 1))
            windows[row, :size] = raw[k][start : start + size]
        pooled, where = net.pooled(windows)
        active = np.maximum(pooled, 0)
        error = np.exp(_log_softmax(active @ net.out + net.out_bias))
        error[np.arange(batch), truth[chosen]] -= 1
        error /= batch
        back = (error @ net.out.T) * (pooled > 0)
        slopes = []
        for k, table in enumerate(net.tables):
            part = slice(k * FILTERS, (k + 1) * FILTERS)
            slope = np.zeros_like(table)
            for place in range(len(table)):
                bytes_at = windows[np.arange(batch)[:, None], where[:, part] + place]
                np.add.at(slope[place], (bytes_at, np.arange(FILTERS)), back[:, part])
            slopes.append(slope)
        slopes += [back.sum(axis=0), active.T @ error, error.sum(axis=0)]
        for p, slope, mean, square in zip(params, slopes, means, squares):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            p -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
    return net


def hash_sample(rows: DataFrame, group: str, place: str, size: int) -> DataFrame:
    """The ``size`` rows of each group with the smallest ``place``, a hash; all rows of smaller groups.

    A threshold from the group's row count first leaves about twice as many, so that what meets
    in one task doesn't grow with the table.
    """
    share = F.lit(2.0 * size + 100) / F.count("*")
    limits = rows.groupBy(group).agg(((F.least(share, F.lit(1.0)) - 0.5) * 2.0**64).alias("_limit"))
    # Groups are few: each is a label that the caller's model tells apart.
    near = rows.join(F.broadcast(limits), group).filter(F.col(place) <= F.col("_limit")).drop("_limit")
    order = Window.partitionBy(group).orderBy(*dict.fromkeys([place, *rows.columns]))
    return near.withColumn("_rank", F.row_number().over(order)).filter(F.col("_rank") <= size).drop("_rank")


def fit_languages(docs: DataFrame, usable: Column, per_language: int = SAMPLE_PER_LANGUAGE) -> ByteNetwork | None:
    """Train on at most ``per_language`` texts of each language, in order of a hash of their doc_id.

    Of each text, a stretch of SAMPLE_CHARS characters is used, from a place that the hash
    decides. Returns None if no usable row has both a language and a text.
    """
    place = F.xxhash64("doc_id", F.lit("place"))
    start = F.pmod(place, F.greatest(F.char_length("text") - SAMPLE_CHARS, F.lit(0)) + 1) + 1
    rows = docs.filter(usable & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    rows = rows.select("lang", F.substring("text", start.cast("int"), F.lit(SAMPLE_CHARS)).alias("text"), place.alias("place"))
    sample = hash_sample(rows, "lang", "place", per_language).orderBy("lang", "place", "text").select("lang", "text").toArrow()
    return train_network(sample["text"].to_pylist(), sample["lang"].to_pylist()) if len(sample) else None


def identify_languages(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """(doc_id, lang_pred, score) of each document, from its whole text only.

    A text's windows are averaged by their log-probabilities. A text that is null or has no
    letter is ``und`` with score 0, and so is every text if there is no network.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = np.full(batch.num_rows, "und", object), np.zeros(batch.num_rows)
            for first, rows, data, offsets in text_slices(batch.column(1)) if network else ():
                if len(data) == 0:
                    continue
                total, count = np.zeros((rows, len(network.languages))), np.zeros(rows)
                windows, text = cut_windows(data, offsets)
                chances = np.concatenate([network.log_chances(windows[a : a + _BATCH_WINDOWS]) for a in range(0, len(windows), _BATCH_WINDOWS)])
                np.add.at(total, text, chances)
                np.add.at(count, text, 1)
                chance = np.exp(_log_softmax(total / np.maximum(count, 1)[:, None]))
                best = chance.argmax(axis=1)
                letter = np.array([t is not None and any(c.isalpha() for c in t) for t in batch.column(1).slice(first, rows).to_pylist()])
                at = first + np.flatnonzero(letter)
                names[at] = np.array(network.languages, object)[best[letter]]
                scores[at] = chance.max(axis=1)[letter]
            yield pa.record_batch([batch.column(0), pa.array(names, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")


def label_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of all documents; a fifth of them, by doc_id, is held out from learning."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    found = identify_languages(docs, fit_languages(docs, ~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
