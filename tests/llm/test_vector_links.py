"""Vector links against all cosines. All vectors are made up for the tests."""

import numpy as np
import pytest

from motorlake.llm import vector_links
from motorlake.llm.vector_links import link_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, size string, n int"


def _vectors():
    """Lone vectors, pairs just above and below the threshold, a dense family, a chain and copies."""
    rng = np.random.default_rng(2)
    unit = lambda x: x / np.linalg.norm(x, axis=-1, keepdims=True)
    lone = unit(rng.standard_normal((300, 32)))
    away = rng.standard_normal((200, 32))
    away = unit(away - (away * lone[:200]).sum(1, keepdims=True) * lone[:200])
    cosines = np.linspace(0.9, 0.99, 200)[:, None]
    near = cosines * lone[:200] + np.sqrt(1 - cosines**2) * away
    family = unit(lone[250] + 0.03 * rng.standard_normal((400, 32)))
    turn = np.arange(30)[:, None] * 0.3
    chain = np.cos(turn) * lone[:1] + np.sin(turn) * away[:1]
    vectors = np.concatenate([lone, near * 7, family, chain[:8], np.repeat(lone[260:261], 50, 0)]).astype(np.float32)
    return vectors[np.random.default_rng(1).permutation(len(vectors))]


def _expected(vectors, groups):
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93) & (groups[:, None] == groups)
    root = np.arange(len(unit))
    for _ in range(len(unit)):
        low = np.where(linked, root, len(unit)).min(1)
        if (low == root).all():
            break
        root = low
    return linked.sum(1) - 1, root


@pytest.mark.parametrize("block", [1024, 60])
def test_links_match_all_cosines(spark, monkeypatch, block):
    monkeypatch.setattr(vector_links, "BLOCK", block)
    vectors = _vectors()
    groups = np.arange(len(vectors)) % 9 // 8
    rows = [(k, v.tolist(), int(g), "x", 3) for k, (v, g) in enumerate(zip(vectors, groups))]
    found = {r["vec_id"]: r for r in link_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    links, root = _expected(vectors, groups)
    assert len(found) == len(vectors)
    assert all(found[k]["n_links"] <= n for k, n in enumerate(links))
    assert sum(r["n_links"] for r in found.values()) >= 0.99 * links.sum()
    few = [k for k, n in enumerate(links) if n == 1]  # pairs near the threshold
    assert sum(found[k]["n_links"] for k in few) >= 0.9 * len(few)
    assert np.mean([found[k]["component_id"] == r for k, r in enumerate(root)]) > 0.98
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in found.values())


def test_unusable_vectors_are_linked_with_nothing(spark):
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0, 0.0], [1.0, None], [1.0, nan], [inf, 1.0], [1.0, 2.0, 3.0]]
    rows = [(k, v, 1, "x", 3) for k, v in enumerate(odd)] + [(k, v, 1, "x", 3) for k, v in enumerate(odd[:-1], 10)]
    rows += [(20, [1.0, 2.0], None, "x", 3), (21, [1.0, 2.0], None, "x", 3), (22, [1.0, 2.0], 1, "x", 3), (23, [2.0, 4.1], 1, "x", 3), (None, [3e30, 6e30], 1, "x", 3)]
    found = link_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    linked = sorted((r["vec_id"] or 0, r["n_links"], r["component_id"]) for r in found if r["n_links"])
    assert linked == [(0, 2, 22), (22, 2, 22), (23, 2, 22)]
    assert all(r["component_id"] == r["vec_id"] and r["kept"] for r in found if not r["n_links"])
    assert link_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
