"""Raked shares against a loop over a dense array. All cells are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tafelwerk.llm import mixing


@pytest.mark.parametrize("task_cells", [200_000, 7])
def test_raked_shares_equal_a_dense_loop(spark, monkeypatch, task_cells):
    monkeypatch.setattr(mixing, "TASK_CELLS", task_cells)
    tokens = np.random.default_rng(1).integers(1, 1000, (4, 3, 2))
    rows = [(str(a), str(b) if b else None, c, int(n)) for (a, b, c), n in np.ndenumerate(tokens)]
    cells = spark.createDataFrame(rows, "source string, lang string, topic int, tokens long")
    raked = mixing.rake(cells, {m: mixing.damped_targets(cells, m) for m in ["source", "lang", "topic"]})
    got = {(r.source, r.lang, r.topic): r.share for r in raked.collect()}

    share = tokens.astype(float)
    others = [(1, 2), (0, 2), (0, 1)]
    targets = [tokens.sum(axis=o) ** mixing.DAMPING for o in others]
    for _ in range(mixing.ROUNDS):
        for axis, (o, target) in enumerate(zip(others, targets)):
            factor = target / target.sum() / share.sum(axis=o)
            share = share * np.expand_dims(factor, o)
    assert all(abs(got[str(a), str(b) if b else None, c] - s) < 2e-3 * s for (a, b, c), s in np.ndenumerate(share))


def test_columns_of_the_caller_stay(spark):
    docs = spark.createDataFrame([(i, "a", "en", 5, 7) for i in range(50)],
                                 "doc_id long, source string, lang string, cell int, n int")
    got = mixing.sample_mixture(docs, ["source", "lang"], "n")
    assert got.columns == ["doc_id", "source", "lang", "cell", "n", "probability"]
    assert got.filter(F.col("cell") != 5).count() == 0
