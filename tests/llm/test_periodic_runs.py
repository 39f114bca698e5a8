"""Periodic runs against a plain search. All texts are made up for the tests."""

import random

import numpy as np
import pytest

from motorlake.llm.common_extension import CommonExtension
from motorlake.llm.periodic_runs import collapse_runs


def _plain_runs(words, least):
    """Every stretch in which words are equal a period apart, with its smallest period."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        start = None
        for k, equal in enumerate(same):
            if equal and start is None:
                start = k
            elif not equal and start is not None:
                length = k - start + period
                if length >= max(least, 2 * period):
                    found.setdefault((start, length), period)
                start = None
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda run: (run[0], run[2]))


def _texts():
    rng = random.Random(3)
    texts = [None, "", " \t\n", "a", "ab " * 12, "ab " * 11, "A a " * 10, "x y z " * 1500]
    for _ in range(60):
        n, names = rng.choice([11, 12, 40, 300]), rng.choice(["ab", "abcd", "abcdefghijklmnop"])
        words = [rng.choice(names) for _ in range(n)]
        at, period = rng.randrange(n), rng.randint(1, 9)
        texts.append("\n".join(w if k < at else words[at + (k - at) % period] if at + period < n else w for k, w in enumerate(words)))
    return texts + texts[-3:]


def test_runs_match_a_plain_search(spark):
    texts = _texts()
    # ``runs`` and ``id`` are names that the job uses itself.
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in enumerate(texts)], "doc_id long, text string, runs string, id int")
    rows = {r["doc_id"]: r for r in collapse_runs(docs).collect()}
    assert len(rows) == len(texts)
    for k, text in enumerate(texts):
        words = (text or "").split()
        runs = _plain_runs(words, 12)
        assert [tuple(r) for r in rows[k]["runs"]] == runs
        repeated = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert rows[k]["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in repeated)


def test_no_rows_and_no_ids(spark):
    schema = "doc_id long, text string"
    assert collapse_runs(spark.createDataFrame([], schema)).count() == 0
    assert [tuple(r) for r in collapse_runs(spark.createDataFrame([(None, "b c")], schema)).collect()] == [(None, [], "b c")]


@pytest.mark.parametrize("letters", [1, 2, 5])
def test_common_extensions(letters):
    rng = np.random.default_rng(letters)
    items = np.r_[rng.integers(0, letters, 700), 99].astype(np.uint64)
    a, b = rng.integers(0, 701, (2, 3000))
    a, b = a[a != b], b[a != b]
    expected = []
    for x, y in zip(a, b):
        n = 0
        while max(x, y) + n < 701 and items[x + n] == items[y + n]:
            n += 1
        expected.append(n)
    assert CommonExtension(items)(a, b).tolist() == expected
