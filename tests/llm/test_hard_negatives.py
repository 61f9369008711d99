"""Hard negatives against a comparison of all rows, on small made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkstats.llm import hard_negatives as mining


def plain(rows, is_anchor):
    """The same result from the scores of all pairs."""
    kept = {}
    for i, v, label in rows:
        if None not in (i, v, label) and all(x is not None and np.isfinite(x) for x in v):
            kept[i] = min(kept.get(i, (label, v)), (label, v))
    whole = {i: (label, [int(np.floor(256 * x)) for x in v]) for i, (label, v) in kept.items()}
    found = []
    for a, (label, v) in whole.items():
        if is_anchor(a):
            score = {i: sum(x * y for x, y in zip(v, w)) for i, (_, w) in whole.items()}
            ranked = sorted((i for i in whole if i != a), key=lambda i: (-score[i], i))
            for p in [i for i in ranked if whole[i][0] == label][:5]:
                fit = [i for i in ranked if whole[i][0] != label and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
                found += [(a, p, k + 1, i, score[p], score[i]) for k, i in enumerate(fit[:3])]
    return sorted(found)


@pytest.mark.parametrize("sizes", [(1 << 15, 1 << 13, 2048), (300, 40, 16)])
def test_matches_all_pairs(spark, monkeypatch, sizes):
    for name, size in zip(("SHARD_ROWS", "ANCHOR_ROWS", "FIRST_LOOK"), sizes):
        monkeypatch.setattr(mining, name, size)
    rng = np.random.default_rng(5)
    centres = rng.normal(0, 0.3, (8, 10))
    vectors = (centres[rng.integers(0, 8, 900)] + rng.normal(0, 0.15, (900, 10))).astype("float32").tolist()
    rows = [(k, v, int(k % 3)) for k, v in enumerate(vectors)]
    rows += [(1000 + k, vectors[7], k % 2) for k in range(60)]  # many equal vectors
    rows += [(2000, None, 1), (2001, [None] * 10, 1), (2002, [float("nan")] * 10, 1), (2003, vectors[0], None), (2004, [0.0] * 10, 1),
             (2008, [], 2), (2016, [0.5, 0.5], 0), (None, vectors[1], 1), rows[8], (16, vectors[3], 0), (2024, vectors[3], 99)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, label int, anchor string")
    found = mining.hard_negatives(table, F.col("vec_id") % 8 == 0).collect()
    assert sorted(map(tuple, found)) == plain(rows, lambda i: i % 8 == 0)
    assert mining.hard_negatives(table.limit(0), F.col("vec_id") % 8 == 0).count() == 0


def test_sums_come_in_descending_order():
    rng = np.random.default_rng(2)
    left, right = rng.normal(size=7), rng.normal(size=5)
    found = list(mining.descending_sums(left, right))
    assert [s for s, _, _ in found] == pytest.approx(sorted((left[:, None] + right).ravel(), reverse=True))
    assert {(i, j) for _, i, j in found} == {(i, j) for i in range(7) for j in range(5)}


def test_search_stops_early_on_clustered_rows():
    rng = np.random.default_rng(3)
    centres = 100 * rng.normal(size=(16, 8))
    vectors = np.round(np.repeat(centres, 500, axis=0) + rng.normal(size=(8000, 8)))
    halves = [mining.codebook(h) for h in np.split(vectors, 2, axis=1)]
    index = mining.MultiIndex.build(np.arange(8000), np.zeros(8000, int), vectors, halves)
    scores = vectors @ vectors[0]
    seen = 0
    for at, _, bound in index.visits(vectors[0]):
        seen += len(at)
        if bound < np.sort(scores)[-5]:
            break
    assert seen < 6000
