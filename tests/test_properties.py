"""Invariants: shares add up, densities integrate to one, negated scores
mirror the AUC, and results do not depend on partitioning."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tafelwerk.operators.evaluate import auc
from tafelwerk.operators.ordered import prefix_totals
from tafelwerk.plans import customers, flights

SETTINGS = settings(max_examples=5, deadline=None)

labelled_scores = st.lists(st.tuples(st.integers(0, 1), st.integers(-5, 5)), min_size=2, max_size=60)


@SETTINGS
@given(labelled_scores)
def test_negated_scores_mirror_auc(spark, rows):
    df = spark.createDataFrame([("m", y, float(s)) for y, s in rows], "m string, y int, s double")
    a = auc(df, ["m"], F.col("y") == 1, F.col("s")).first()["auc"]
    b = auc(df, ["m"], F.col("y") == 1, -F.col("s")).first()["auc"]
    if a is None:
        assert b is None
    else:
        assert a + b == pytest.approx(1.0)


@SETTINGS
@given(st.lists(st.integers(0, 10_000), min_size=1, max_size=300, unique=True), st.integers(1, 9))
def test_running_sums_survive_repartition(spark, keys, parts):
    df = spark.createDataFrame([(k % 3, k, float(k % 11)) for k in keys], "g long, k long, w double")
    a = {r["k"]: r["w_before"] for r in prefix_totals(df, ["g"], "k", ["w"], 8).collect()}
    b = {r["k"]: r["w_before"] for r in prefix_totals(df.repartition(parts), ["g"], "k", ["w"], 8).collect()}
    assert a == b


def test_crosstab_shares_add_up(spark, sf001):
    rows = customers.crosstab(spark, sf001).collect()
    cells = [r for r in rows if r["region"] != "Sum" and r["segment"] != "Sum"]
    assert sum(r["pct_total"] for r in cells) == pytest.approx(100.0)
    for region in {r["region"] for r in cells}:
        assert sum(r["pct_row"] for r in cells if r["region"] == region) == pytest.approx(100.0)


def test_densities_integrate_to_one(spark, sf001):
    hist = flights.histogram(spark, sf001).collect()
    assert sum(r["density"] * (r["hi"] - r["lo"]) for r in hist) == pytest.approx(1.0)
    kde = customers.kernel_density(spark, sf001).orderBy("segment", "point").collect()
    for seg in {r["segment"] for r in kde}:
        pts = [r for r in kde if r["segment"] == seg]
        x = np.array([r["x"] for r in pts])
        y = np.array([r["density"] for r in pts])
        assert np.trapezoid(y, x) == pytest.approx(1.0, abs=2e-3)


def test_stacked_percents_add_up(spark, sf001):
    rows = flights.stacked_sums(spark, sf001).collect()
    for origin in {r["origin"] for r in rows}:
        part = [r for r in rows if r["origin"] == origin]
        if any(r["percent"] is not None for r in part):
            assert sum(r["percent"] for r in part) == pytest.approx(100.0)
