"""The embedding join against all pairs, on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from gridflux.llm import cover_tree, embedding_links


def plain_links(vectors: dict[int, list | None], cosine: float) -> list[tuple]:
    """All pairs by one matrix product, and components by spreading the smallest id."""
    good = {k: v for k, v in vectors.items() if v and None not in v and np.isfinite(v).all() and any(v)}
    ids = np.array(sorted(good))
    width = max(map(len, good.values()))
    units = np.array([good[k] + [0.0] * (width - len(good[k])) for k in ids])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    near = units @ units.T >= cosine
    least = ids.copy()
    while True:
        lower = np.where(near, least, ids.max()).min(axis=1)
        if np.array_equal(lower, least):
            break
        least = lower
    out = {k: (k, 0, k, True) for k in vectors}
    out |= {int(k): (k, n - 1, c, k == c) for k, n, c in zip(ids, near.sum(axis=1), least)}
    return sorted(out.values())


def test_links_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embedding_links, "BLOCK", 300)
    r = np.random.default_rng(3)
    centres = r.normal(size=(40, 6))
    rows = [centres[k % 40] * r.uniform(0.1, 9) + r.normal(size=6) * 0.3 for k in range(900)]
    vectors = {k * 3: v.tolist() for k, v in enumerate(rows)}
    vectors |= {5000 + k: rows[0].tolist() for k in range(200)}  # many equal ones
    vectors |= {7001: None, 7002: [], 7003: [0.0] * 6, 7004: [1.0, None] * 3, 7005: [float("nan")] * 6,
                7006: [float("inf")] + [1.0] * 5, 7007: [1.0, 2.0], 7008: [1.0, 2.0, 0.0]}
    df = spark.createDataFrame([(k, v, 0, "x") for k, v in vectors.items()],
                               "vec_id long, embedding array<double>, number int, place string").repartition(4)
    got = sorted(tuple(x) for x in embedding_links.near_vectors(df).collect())
    assert got == plain_links(vectors, 0.9)


def test_tables_without_usable_vectors(spark):
    df = spark.createDataFrame([(1, None), (2, [0.0])], "vec_id long, embedding array<float>")
    assert sorted(map(tuple, embedding_links.near_vectors(df).collect())) == [(1, 0, 1, True), (2, 0, 2, True)]
    assert embedding_links.near_vectors(df.limit(0)).collect() == []


@pytest.mark.parametrize("noise", [1.0, 0.3, 0.05, 1e-8, 0.0])
def test_dual_walk_finds_every_link_of_two_trees(noise):
    r = np.random.default_rng(7)
    units = cover_tree.unit_rows(r.normal(size=(12, 5))[r.integers(0, 12, 700)] + noise * r.normal(size=(700, 5)))
    weights = r.integers(1, 5, 700)
    (one, a), (two, b) = cover_tree.build(units[:300]), cover_tree.build(units[300:])
    links, _ = cover_tree.count_links(a, b, (weights[:300][one], weights[300:][two]), 0.9, False)
    near = units[:300] @ units[300:].T >= 0.9
    assert np.array_equal(links, np.concatenate([(near @ weights[300:])[one], (weights[:300] @ near)[two]]))
    assert (a.hi - a.lo)[a.kids == 0].max() == 1
    for k in np.flatnonzero(a.kids):
        children = slice(a.first[k], a.first[k] + a.kids[k])
        assert a.radius[children].max() <= a.radius[k] / 2 + 1e-6
