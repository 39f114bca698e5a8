"""Score texts for toxicity with a linear classifier that weak supervision trains.

Many simple voters look at a bounded sample of labelled documents: word beginnings from a short
lexicon, word beginnings that the labelled texts suggest, and patterns. None of them is trusted
by itself. A generative model estimates how often each one fires on toxic and on other texts,
and how far voters repeat each other, and so gives each sampled document a probability. The
classifier learns these probabilities from the documents' word beginnings, and scores every
text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motorlake.llm.language_id import hash_sample
from motorlake.llm.text_arrays import mix, text_slices

#: Labelled documents of each kind that the model is fitted on, at most.
SAMPLE_PER_CLASS = 3000
#: Characters of each of them that the model learns from, at most; scores are of whole texts.
SAMPLE_CHARS = 20_000
#: English insults. Voters for other words and languages come from the labelled texts.
LEXICON = ("idiot", "moron", "stupid", "loser", "scum", "trash", "pathetic", "worthless", "disgusting", "clown")
PATTERNS = (r"[!?]{3,}", r"[#$%&*@]{4,}", r"(?i)\byou (are|re)\b", r"(?i)\bshut up\b", r"(?i)\bhate you\b")
#: Bytes of a word's beginning that are a feature each, if the word is as long.
BEGINNINGS = (4, 5, 6, 8)
MINED_VOTERS = 200
#: A word beginning tells of toxic texts if it is so many times as frequent there as in others.
TELLING = 12
#: Correlation, given the truth, from which two voters count as repeating each other.
REPEATS = 0.5
FEATURES = 600

_LETTERS = np.array([c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 0 for c in range(256)], np.uint8)
_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def word_beginnings(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(feature, text) for the beginnings of all runs of letters in one slice of texts."""
    letters = np.concatenate([_LETTERS[data], np.zeros(max(BEGINNINGS), np.uint8)])
    begins = letters[: len(data)] > 0
    begins[1:] &= letters[: len(data) - 1] == 0
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[heads] = letters[heads] > 0
    starts = np.flatnonzero(begins)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(np.searchsorted(starts, offsets)))
    ends = offsets[1:][text]
    total, whole, found = np.zeros(len(starts), np.uint64), np.ones(len(starts), bool), []
    for k in range(max(BEGINNINGS)):
        byte = letters[starts + k]
        whole &= (byte > 0) & (starts + k < ends)
        total = mix(total + _VALUES[byte])
        if k + 1 in BEGINNINGS:
            found.append((total[whole], text[whole]))
    return np.concatenate([f for f, _ in found]), np.concatenate([t for _, t in found])


def _beginning(word: str) -> int:
    """The feature of a word's longest beginning."""
    data = np.frombuffer(word.encode()[: max(k for k in BEGINNINGS if k <= len(word.encode()))], np.uint8)
    return int(word_beginnings(data, np.array([0, len(data)]))[0][-1])


def label_posteriors(votes: np.ndarray, labels: np.ndarray, share: float, rounds: int = 20) -> np.ndarray:
    """The probability of each document to be toxic, from its votes (documents x voters).

    Votes are taken as independent draws given the truth, each voter with rates of its own for
    toxic and other texts, of which ``share`` are toxic. The rates start from the labels, which
    stay as prior counts, and are then fitted to the probabilities in turn. Voters that agree far
    beyond what the truth explains repeat each other, and share one say. A silent voter abstains,
    since each knows few words of one language; that all are silent is a vote of its own.
    """
    votes = np.column_stack([votes, votes.sum(axis=1) == 0]).astype(np.float64)
    prior = [(np.full(votes.shape[1], 0.05), 1.0)] * 2
    prior = [(prior[y][0] + votes[labels == y].sum(axis=0), prior[y][1] + (labels == y).sum()) for y in (0, 1)]
    chance, say = labels.astype(np.float64), np.ones(votes.shape[1])
    for _ in range(rounds):
        other, toxic = ((hits + w @ votes) / (n + w.sum()) for (hits, n), w in zip(prior, (1 - chance, chance)))
        rest = votes - np.outer(chance, toxic) - np.outer(1 - chance, other)
        spread = np.sqrt((rest**2).sum(axis=0)) + 1e-9
        alike = rest.T @ rest / np.outer(spread, spread)
        alike[alike < REPEATS] = 0
        np.fill_diagonal(alike, 1)
        say = 1 / alike.sum(axis=1)
        odds = np.log(share / (1 - share)) + votes @ (say * np.log(toxic / other))
        chance = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return chance


@dataclass
class ToxicityModel:
    """A bias and the weights of some features; a text has a feature or not."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, column: pa.Array) -> np.ndarray:
        scores = np.full(len(column), self.bias)
        if len(self.features):
            for first, rows, data, offsets in text_slices(column):
                if len(data) == 0:
                    continue
                found, text = word_beginnings(data, offsets)
                at = np.minimum(np.searchsorted(self.features, found), len(self.features) - 1)
                hit = self.features[at] == found
                pairs = np.unique(text[hit] * len(self.features) + at[hit])
                scores[first : first + rows] += np.bincount(pairs // len(self.features), self.weights[pairs % len(self.features)], rows)
        return 1 / (1 + np.exp(-np.clip(scores, -30, 30)))


def fit_linear(present: np.ndarray, target: np.ndarray, amount: np.ndarray, steps: int = 400, decay: float = 1e-3) -> tuple[np.ndarray, float]:
    """Logistic regression on probabilities, by gradient steps of a size per feature.

    ``amount`` weighs the documents and has a mean of 1.
    """
    share = (target * amount).mean()
    weights, bias = np.zeros(present.shape[1]), float(np.log((share + 1e-6) / (1 - share + 1e-6)))
    scale, bias_scale = np.full(present.shape[1], 1e-8), 1e-8
    for _ in range(steps):
        error = 1 / (1 + np.exp(-np.clip(present @ weights + bias, -30, 30))) - target
        error *= amount
        slope, bias_slope = error @ present / len(target) + decay * weights, error.mean()
        scale, bias_scale = scale + slope**2, bias_scale + bias_slope**2
        weights, bias = weights - 0.3 * slope / np.sqrt(scale), bias - 0.3 * bias_slope / np.sqrt(bias_scale)
    return weights, float(bias)


def fit_toxicity(docs: DataFrame, labels: DataFrame, usable: Column, per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Fit on at most ``per_class`` documents of each label, in order of a hash of their doc_id.

    ``usable`` says which rows of ``labels`` (doc_id, toxic) may be used. If those do not hold
    documents of both kinds, every text scores 0.
    """
    ranked = labels.filter(usable & F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = hash_sample(ranked.withColumn("place", F.xxhash64("doc_id")), "toxic", "place", per_class).drop("place")

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, rows, data, offsets in text_slices(batch.column(1)):
                found, text = word_beginnings(data, offsets)
                sets = [np.unique(found[text == k]).tobytes() for k in range(rows)]
                shown = [sum(1 << k for k, p in enumerate(PATTERNS) if re.search(p, t or "")) for t in batch.column(1).slice(first, rows).to_pylist()]
                yield pa.record_batch([batch.column(0).slice(first, rows), pa.array(sets, pa.binary()), pa.array(shown, pa.int32())], ["toxic", "features", "patterns"])

    # The sample has a fixed bound, so each task can have all of it.
    start = F.pmod(F.xxhash64("doc_id", F.lit("start")), F.greatest(F.char_length("text") - SAMPLE_CHARS, F.lit(0)) + 1) + 1
    stretch = F.substring("text", start.cast("int"), F.lit(SAMPLE_CHARS)).alias("text")
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", stretch)
    sample = texts.mapInArrow(look, "toxic int, features binary, patterns int").toArrow()
    toxic = sample["toxic"].to_numpy().astype(np.int64)
    if len(set(toxic.tolist())) < 2:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), -30.0)
    sets = [np.frombuffer(x.as_py(), np.uint64) for x in sample["features"]]
    names, code = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])

    def most_telling(target: np.ndarray, n: int) -> np.ndarray:
        """Features of toxic documents that are rare in others, the surest first, at most ``n``."""
        count, hits = np.bincount(code, minlength=len(names)), np.bincount(code, target[owner], len(names))
        rate, other = hits / target.sum(), (count - hits + 0.5) / (1 - target).sum()
        excess = (hits - count * target.mean()) / np.sqrt(count * target.mean() * (1 - target.mean()) + 1)
        excess[(rate < TELLING * other) | (hits < 3.5)] = -1
        best = np.argsort(-excess, kind="stable")[:n]
        return np.sort(best[excess[best] > 0])

    def presence(chosen: np.ndarray) -> np.ndarray:
        out = np.zeros((len(sets), len(chosen)), np.float32)
        if not len(chosen):
            return out
        at = np.minimum(np.searchsorted(chosen, code), len(chosen) - 1)
        hit = chosen[at] == code
        out[owner[hit], at[hit]] = 1
        return out

    lexicon = np.flatnonzero(np.isin(names, np.array([_beginning(w) for w in LEXICON], np.uint64)))
    voters = np.union1d(lexicon, most_telling(toxic.astype(float), MINED_VOTERS))
    patterns = sample["patterns"].to_numpy()[:, None] >> np.arange(len(PATTERNS)) & 1
    # The sample has more toxic documents than the labels at large.
    kinds = dict(ranked.groupBy("toxic").count().collect())
    share = kinds[1] / (kinds[0] + kinds[1])
    chance = label_posteriors(np.hstack([presence(voters), patterns]), toxic, share)
    chosen = most_telling(chance, FEATURES)
    amount = np.where(toxic == 1, share / toxic.mean(), (1 - share) / (1 - toxic.mean()))
    weights, bias = fit_linear(presence(chosen), chance, amount)
    return ToxicityModel(names[chosen], weights, bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) of each document, from its whole text only.

    A null or empty text scores what the model gives to a text without any of its features.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch.column(0), pa.array(model.score(batch.column(1)))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(score, "doc_id long, score double")


def rate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents; a quarter of them, by doc_id, is held out from learning."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = fit_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"), ~held_out)
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
