"""Near-duplicate vectors against all cosines."""

from __future__ import annotations

import numpy as np

from nearbite.llm import vector_dedup

SCHEMA = "vec_id long, embedding array<float>, label int, node string"


def brute(rows, least):
    n_links, group = [0] * len(rows), list(range(len(rows)))
    usable = [r[2] is not None and r[1] is not None and all(x is not None and np.isfinite(x) for x in r[1]) and any(r[1]) for r in rows]
    vectors = [np.array(r[1], np.float32).astype(float) if ok else None for r, ok in zip(rows, usable, strict=True)]
    for a in range(len(rows)):
        for b in range(a):
            if usable[a] and usable[b] and rows[a][2] == rows[b][2] and len(vectors[a]) == len(vectors[b]):
                x, y = vectors[a], vectors[b]
                if x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= least:
                    n_links[a] += 1
                    n_links[b] += 1
                    old, new = group[a], group[b]
                    group = [new if g == old else g for g in group]
    smallest = [min(r[0] for r, h in zip(rows, group, strict=True) if h == g) for g in group]
    return sorted((r[0], n, s, s == r[0]) for r, n, s in zip(rows, n_links, smallest, strict=True))


def test_links_match_all_cosines(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(40, 16))
    rows = [(k, (centres[k % 40] + 0.04 * rng.normal(size=16)).tolist(), k % 3, "clash") for k in range(400)]
    rows += [(500 + k, rows[0][1], 0, None) for k in range(5)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [1.0, None], [float("inf")] * 16, [1.0, 2.0], [1.0, 2.0]]
    rows += [(600 + k, v, 0, None) for k, v in enumerate(odd)] + [(700, rows[0][1], None, None), (3, rows[3][1], 0, None)]
    got = vector_dedup.near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA), 0.98)
    assert sorted(map(tuple, got.collect())) == brute(rows, 0.98)
    assert vector_dedup.near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_trees_that_grow_in_rounds_find_the_links(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "SAMPLE", 300)  # too few to split 3000 vectors into leaves of 60 at once
    rng = np.random.default_rng(6)
    base = rng.normal(size=(1500, 32))
    near = base + rng.uniform(0.02, 0.25, size=(1500, 1)) * rng.normal(size=base.shape)
    rows = [(k, v, 1, None) for k, v in enumerate([*base.tolist(), *near.tolist()])]
    links = {r["vec_id"]: r["n_links"] for r in vector_dedup.near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA), leaf=60).collect()}
    units = vector_dedup.unit([np.float32(r[1]).tolist() for r in rows])
    expected = ((units @ units.T) >= 0.98).sum(axis=1) - 1
    assert len(links) == len(rows) and all(links[k] <= n for k, n in enumerate(expected))
    assert sum(links.values()) >= 0.99 * expected.sum() > 1000


def test_leaves_and_copies_stay_level_as_the_table_grows():
    rng = np.random.default_rng(5)
    for n in (8_000, 128_000):
        x = vector_dedup.unit(rng.normal(size=(n, 32)))
        tree = vector_dedup.fit_tree(x, n, vector_dedup.overlap_of(n), 0.98, seed=1)
        leaves = np.array([leaf for _, leaf, large in vector_dedup.leaves_of(tree, x) if not large])
        assert 1.4 * n < len(leaves) < 2.4 * n
        sizes = np.bincount(leaves)
        assert 400 < sizes.mean() and sizes.max() <= vector_dedup.LEAF
