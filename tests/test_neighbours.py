"""Nearest neighbours against a comparison of all pairs. All vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from tafelwerk.operators import neighbours


def all_pairs(vectors, k):
    x = np.array(vectors, float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    s = x @ x.T
    np.fill_diagonal(s, -2)
    return s, np.sort(s, axis=1)[:, -k]


@pytest.mark.parametrize("exact", [True, False])
def test_recall_against_all_pairs(spark, monkeypatch, exact):
    monkeypatch.setattr(neighbours, "CELL_VECTORS", 60)
    monkeypatch.setattr(neighbours, "BLOCK", 50)
    monkeypatch.setattr(neighbours, "SAMPLE", 200)
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((12, 16))
    vectors = centres[rng.integers(0, 12, 900)] + 0.4 * rng.standard_normal((900, 16))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id long, v array<float>")
    got = neighbours.nearest_neighbours(df, "id", "v", 10, exact).collect()
    similarity, least = all_pairs(vectors, 10)
    assert len({(r.id, r.neighbor_id) for r in got}) == len(got)
    assert all(abs(similarity[r.id, r.neighbor_id] - r.similarity) < 1e-5 for r in got)
    hits = sum(r.similarity >= least[r.id] - 1e-5 for r in got)
    assert hits >= (9000 if exact else 8100)


def test_odd_and_equal_vectors(spark):
    rows = [(1, None), (2, [0.0, 0.0]), (3, [1.0, None]), (4, [float("nan"), 1.0]), (5, [float("inf"), 1.0]), (6, []),
            (7, [1.0, 0.0, 0.0]), *((i, [1.0, 0.0]) for i in range(10, 30)), (40, [0.0, 2.0]), (41, [1e-30, 1e-30])]
    df = spark.createDataFrame(rows, "id long, v array<double>")
    got = {}
    for r in neighbours.nearest_neighbours(df, "id", "v", 3).orderBy("id", "rank").collect():
        got.setdefault(r.id, []).append((r.rank, r.neighbor_id, round(r.similarity, 3)))
    assert got[10] == [(1, 11, 1.0), (2, 12, 1.0), (3, 13, 1.0)]
    assert got[29] == [(1, 10, 1.0), (2, 11, 1.0), (3, 12, 1.0)]
    assert got[40] == [(1, 41, 0.707), (2, 10, 0.0), (3, 11, 0.0)]
    assert set(got) == {*range(10, 30), 40, 41}
    assert neighbours.nearest_neighbours(df.limit(0), "id", "v").collect() == []
