"""Preparation, aggregate, scalar and user-function helpers on small tables."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tafelwerk.functions import scalar
from tafelwerk.operators import aggregates, prepare, udf

ROWS = [(1, "a", 3.0, None), (2, "b", None, 7), (3, "a", 5.0, 1), (4, None, 1.0, 2), (5, "b", 9.0, 9)]
SCHEMA = "id long, g string, x double, y int"


@pytest.fixture(scope="module")
def df(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_select_by_position_and_rename(df):
    assert prepare.select_columns(df, positions=[(2, 3)]).columns == ["g", "x"]
    assert prepare.select_columns(df, drop=["y"]).columns == ["id", "g", "x"]
    assert prepare.rename_columns(df, {"x": "value"}).columns == ["id", "g", "value", "y"]


def test_sort_rows_puts_nulls_last(df):
    assert [r["x"] for r in prepare.sort_rows(df, [("x", False)]).collect()] == [9.0, 5.0, 3.0, 1.0, None]
    assert [r["g"] for r in prepare.sort_rows(df, ["g"]).collect()][-1] is None


def test_cast_recode_and_ranges(spark):
    t = spark.createDataFrame([("12",), ("x",), (None,)], "s string")
    assert [r[0] for r in prepare.cast_columns(t, {"s": "int"}).collect()] == [12, None, None]
    v = spark.createDataFrame([(0,), (5,), (21,), (99,)], "age int")
    labels = prepare.recode_ranges(F.col("age"), [("young", 0, 5), ("mid", 5, 20), ("old", 21, 60)])
    assert [r[0] for r in v.select(labels).collect()] == ["young", "young", "old", None]


def test_impute_center_and_filters(df):
    filled = {r["id"]: r["x"] for r in prepare.impute_missing(df, "x", "median").collect()}
    assert filled[2] == pytest.approx(4.0)
    centered = {r["id"]: r["x_centered"] for r in prepare.center_columns(df, ["x"]).collect()}
    assert centered[1] == pytest.approx(3.0 - 4.5) and centered[2] is None
    above = {r["id"] for r in prepare.filter_vs_aggregate(df, "x").collect()}
    assert above == {3, 5}


def test_slice_rows_matches_python(spark):
    t = spark.range(0, 500).select((F.col("id") * 3).alias("k"))
    got = [r["k"] for r in prepare.slice_rows(t, "k", 17, 260, 7).orderBy("k").collect()]
    assert got == list(range(0, 1500, 3))[17:260:7]


def test_set_operations(spark):
    a = spark.createDataFrame([(1,), (2,), (2,), (3,)], "c long")
    b = spark.createDataFrame([(2,), (4,)], "c long")
    assert sorted(r[0] for r in prepare.union_distinct(a, b).collect()) == [1, 2, 3, 4]
    assert sorted(r[0] for r in prepare.intersect(a, b).collect()) == [2]
    assert sorted(r[0] for r in prepare.except_distinct(a, b).collect()) == [1, 3]
    m = spark.createDataFrame([(1, "p"), (1, "e"), (2, "p"), (1, "p")], "c long, s string")
    assert [r["c"] for r in prepare.in_at_least_k(m, "c", "s", 2).collect()] == [1]


def test_row_and_pooled_stats(df):
    rs = {r["id"]: r for r in aggregates.row_stats(df, ["x", "y"], keep=["id"]).collect()}
    assert rs[1]["n"] == 1 and rs[1]["median"] == 3.0 and rs[1]["sd"] is None
    assert rs[3]["mean"] == pytest.approx(3.0) and rs[3]["median"] == pytest.approx(3.0)
    pooled = aggregates.pooled_stats(df, ["x", "y"]).first()
    assert pooled["n"] == 8 and pooled["n_missing"] == 2
    assert aggregates.pooled_stats(df, ["x", "y"], skip_missing=False).first()["median"] is None


def test_python_string_semantics(spark):
    words = ["Datenanalyse", "ab", ""]
    t = spark.createDataFrame([(w,) for w in words], "s string")
    cases = [(1, 8, 2), (None, None, -1), (-5, None, 1), (8, 1, -2), (None, 3, 1)]
    for start, stop, step in cases:
        got = [r[0] for r in t.select(scalar.py_slice(F.col("s"), start, stop, step)).collect()]
        assert got == [w[start:stop:step] for w in words], (start, stop, step)
    assert [r[0] for r in t.select(scalar.py_find(F.col("s"), "an")).collect()] == [w.find("an") for w in words]


def test_week_blocks_and_weekday(spark):
    import datetime as dt
    days = [dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 7), dt.datetime(2024, 1, 8), dt.datetime(2025, 12, 31)]
    t = spark.createDataFrame([(d,) for d in days], "t timestamp_ntz")
    got = t.select(scalar.week_blocks(F.col("t")), scalar.wday_sunday0(F.col("t")),
                   scalar.weekday_de(F.col("t"))).collect()
    assert [r[0] for r in got] == [(d.timetuple().tm_yday - 1) // 7 + 1 for d in days]
    assert [r[1] for r in got] == [(d.isoweekday() % 7) for d in days]
    assert got[0][2] == "Montag" and got[1][2] == "Sonntag"


def test_user_functions(df):
    doubled = udf.apply_scalar(df, lambda s: s * 2, ["x"], "x2", DoubleType())
    assert {r["id"]: r["x2"] for r in doubled.collect()}[3] == 10.0
    med = udf.apply_aggregate(df.where(F.col("g").isNotNull() & F.col("x").isNotNull()), ["g"],
                              lambda s: float(s.median()), "x", "med", DoubleType())
    assert {r["g"]: r["med"] for r in med.collect()} == {"a": 4.0, "b": 9.0}

    def summary(p: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"g": [p["g"].iloc[0]] * 3, "stat": ["mean", "max", "min"],
                             "value": [p["x"].mean(), p["x"].max(), p["x"].min()]})
    tab = udf.apply_table(df.where(F.col("g") == "a"), ["g"], summary, "g string, stat string, value double")
    assert {r["stat"]: r["value"] for r in tab.collect()} == {"mean": 4.0, "max": 5.0, "min": 3.0}
