"""Profile operators on small groups built here, including NaN, nulls, a
constant group and a single value."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tafelwerk.operators.profile import frequency_table, numeric_summary, numeric_summary_rounded

ROWS = ([("a", v) for v in [1.0, 2.0, 2.0, 3.0, 10.0, float("nan"), None]]
        + [("c", 5.0)] * 4 + [("one", 7.0)] + [(None, 1.0), (None, 4.0)])


@pytest.fixture(scope="module")
def df(spark):
    return spark.createDataFrame(ROWS, "g string, x double")


def test_numeric_summary(df):
    got = {r["g"]: r for r in numeric_summary(df, "x", ["g"]).collect()}
    a = got["a"]
    vals = np.array([1.0, 2.0, 2.0, 3.0, 10.0])
    assert (a["n_total"], a["n_valid"], a["n_missing"]) == (7, 5, 2)
    assert a["mode"] == 2.0 and a["median"] == 2.0 and a["mean"] == pytest.approx(3.6)
    assert a["sd"] == pytest.approx(vals.std(ddof=1))
    m = vals - vals.mean()
    g1 = (m ** 3).mean() / (m ** 2).mean() ** 1.5
    assert a["skewness"] == pytest.approx(g1) and a["skew_label"] == "right"
    assert a["kurtosis"] == pytest.approx((m ** 4).mean() / (m ** 2).mean() ** 2)
    assert got["c"]["skewness"] is None and got["c"]["kurtosis_label"] is None
    assert got["one"]["sd"] is None and got["one"]["median"] == 7.0
    assert got[None]["n_valid"] == 2


def test_rounded_summary(df):
    got = {r["g"]: r for r in numeric_summary_rounded(df, "x", ["g"]).collect()}
    a = got["a"]
    assert a["modes"] == [2.0] and got["c"]["modes"] == [5.0]
    assert a["q1"] == 2.0 and a["q3"] == 3.0 and a["iqr"] == 1.0 and a["fence_high"] == 4.5
    n = 5
    vals = np.array([1.0, 2.0, 2.0, 3.0, 10.0])
    m = vals - vals.mean()
    g1 = (m ** 3).mean() / (m ** 2).mean() ** 1.5
    assert a["skewness"] == round(g1 * ((n - 1) / n) ** 1.5, 2)


def test_frequency_table(spark):
    t = spark.createDataFrame([("x",), ("y",), ("x",), ("Y",), (None,), ("z",)], "b string")
    got = {r["value"]: r for r in frequency_table(t, "b").collect()}
    assert got["x"]["n"] == 2 and got["x"]["rank"] == 1 and got["x"]["percent"] == 40.0
    assert got["Y"]["rank"] == 2 and got["z"]["rank"] == 4
    assert got["x"]["n_total"] == 6 and got["x"]["n_missing"] == 1 and got["x"]["n_distinct"] == 4
    top = frequency_table(t, "b", top_n=2).collect()
    assert len(top) == 2 and math.isclose(sum(r["percent"] for r in top), 60.0)


def test_top_models_and_modes(spark, sf001):
    from tafelwerk.plans import customers, listings
    top = listings.frequency_table(spark, sf001).orderBy("rank").collect()
    assert len(top) == 10 and top[0]["rank"] == 1 and top[0]["n"] >= top[-1]["n"]
    modes = customers.all_modes(spark, sf001).collect()
    by_seg = {}
    for r in modes:
        by_seg.setdefault(r["segment"], set()).add(r["n"])
    assert all(len(v) == 1 for v in by_seg.values())
