"""Statistical operators against brute-force computations on small tables."""

from __future__ import annotations

import itertools
import math
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from tafelwerk.functions.stats import normal_quantile, t_two_sided_p_value
from tafelwerk.operators.association import kendall_tau_b, spearman
from tafelwerk.operators.evaluate import auc, roc_points
from tafelwerk.operators.moments import profile_from_counts, value_counts
from tafelwerk.operators.ordered import prefix_totals
from tafelwerk.plans import flights


def test_t_p_values_match_published_tables():
    # Two-sided critical values: t(10) = 2.228 at 0.05, t(5) = 4.032 at 0.01, t(1) = 12.706 at 0.05.
    assert t_two_sided_p_value(2.228, 10) == pytest.approx(0.05, abs=2e-4)
    assert t_two_sided_p_value(4.032, 5) == pytest.approx(0.01, abs=2e-4)
    assert t_two_sided_p_value(12.706, 1) == pytest.approx(0.05, abs=2e-4)
    assert t_two_sided_p_value(1.96, 1e7) == pytest.approx(0.04999579, abs=1e-6)


def test_normal_quantile_matches_python(spark):
    ps = [1e-12, 1e-6, 0.001, 0.025, 0.3, 0.5, 0.77, 0.975, 0.999999, 1 - 1e-12]
    df = spark.createDataFrame([(p,) for p in ps], "p double")
    got = [r[0] for r in df.select(normal_quantile(F.col("p"))).collect()]
    for p, z in zip(ps, got):
        assert z == pytest.approx(statistics.NormalDist().inv_cdf(p), rel=1e-12, abs=1e-12)


def test_prefix_totals_matches_running_sums(spark):
    rng = np.random.default_rng(3)
    rows = []
    for g in ["hot", "a", "b"]:
        size = 3000 if g == "hot" else 40
        vals = rng.choice(np.arange(size * 3), size=size, replace=False)
        rows += [(g, int(v), float(rng.integers(1, 5))) for v in vals]
    df = spark.createDataFrame(rows, "g string, k long, w double")
    got = {(r["g"], r["k"]): r["w_before"] for r in prefix_totals(df, ["g"], "k", ["w"], 16).collect()}
    for g in ["hot", "a", "b"]:
        part = sorted((k, w) for gg, k, w in rows if gg == g)
        run = 0.0
        for k, w in part:
            assert got[(g, k)] == pytest.approx(run)
            run += w
    whole = {r["k"]: r["w_before"] for r in prefix_totals(df.where("g = 'hot'"), [], "k", ["w"]).collect()}
    assert len(whole) == 3000


def test_value_count_profile_matches_numpy(spark):
    vals = [3.0, 1.0, 4.0, 1.0, 5.0, 9.0, 2.0, 6.0, 5.0, 3.0, 5.0, None, None]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    p = profile_from_counts(value_counts(df, "x"), [], {"q1": 0.25, "median": 0.5, "q3": 0.75}).first()
    x = np.array([v for v in vals if v is not None])
    assert p["n"] == len(x)
    assert p["mean"] == pytest.approx(x.mean())
    assert p["q1"] == pytest.approx(np.quantile(x, 0.25))
    assert p["median"] == pytest.approx(np.median(x))
    assert p["q3"] == pytest.approx(np.quantile(x, 0.75))
    assert p["mode"] == 5.0
    assert p["sd_sample"] == pytest.approx(x.std(ddof=1))
    m2 = ((x - x.mean()) ** 2).mean()
    assert p["m2"] == pytest.approx(m2)
    assert p["m3"] == pytest.approx(((x - x.mean()) ** 3).mean())


def _midranks(a):
    order = sorted(range(len(a)), key=lambda i: a[i])
    ranks = [0.0] * len(a)
    i = 0
    while i < len(a):
        j = i
        while j + 1 < len(a) and a[order[j + 1]] == a[order[i]]:
            j += 1
        for k in range(i, j + 1):
            ranks[order[k]] = (i + j) / 2 + 1
        i = j + 1
    return ranks


def test_spearman_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    x = rng.integers(0, 8, 200).tolist()
    y = [int(v + rng.integers(0, 5)) for v in x]
    rows = [(a, b) for a, b in zip(x, y)] + [(None, 3), (4, None)]
    got = spearman(spark.createDataFrame(rows, "x long, y long"), "x", "y").first()
    rho = np.corrcoef(_midranks(x), _midranks(y))[0, 1]
    assert got["n"] == 200
    assert got["rho"] == pytest.approx(rho, rel=1e-9)
    t = rho * math.sqrt(198 / (1 - rho * rho))
    assert got["t"] == pytest.approx(t, rel=1e-9)
    assert got["p"] == pytest.approx(t_two_sided_p_value(t, 198), rel=1e-9)


def test_kendall_matches_pair_counting(spark):
    rng = np.random.default_rng(7)
    x = rng.integers(1, 4, 120).tolist()
    y = [int(v * 2 + rng.integers(0, 6)) for v in x]
    got = kendall_tau_b(spark.createDataFrame(list(zip(x, y)), "x long, y long"), "x", "y").first()
    s = sum(np.sign(x[i] - x[j]) * np.sign(y[i] - y[j])
            for i, j in itertools.combinations(range(len(x)), 2))
    n = len(x)
    n0 = n * (n - 1) / 2
    tx = [x.count(v) for v in set(x)]
    ty = [y.count(v) for v in set(y)]
    n1 = sum(t * (t - 1) / 2 for t in tx)
    n2 = sum(t * (t - 1) / 2 for t in ty)
    assert got["tau_b"] == pytest.approx(s / math.sqrt((n0 - n1) * (n0 - n2)), rel=1e-12)
    v0 = n * (n - 1) * (2 * n + 5)
    vt = sum(t * (t - 1) * (2 * t + 5) for t in tx)
    vu = sum(t * (t - 1) * (2 * t + 5) for t in ty)
    v1 = sum(t * (t - 1) * (t - 2) for t in tx) * sum(t * (t - 1) * (t - 2) for t in ty)
    v2 = sum(t * (t - 1) for t in tx) * sum(t * (t - 1) for t in ty)
    var = (v0 - vt - vu) / 18 + v1 / (9 * n * (n - 1) * (n - 2)) + v2 / (2 * n * (n - 1))
    z = s / math.sqrt(var)
    assert got["z"] == pytest.approx(z, rel=1e-12)
    phi = statistics.NormalDist().cdf
    assert got["p_two"] == pytest.approx(2 * (1 - phi(abs(z))), abs=1e-12)
    assert got["p_less"] == pytest.approx(phi(z), abs=1e-12)


def test_auc_and_roc_match_pair_counting(spark):
    rng = np.random.default_rng(11)
    labels = rng.integers(0, 2, 300).tolist()
    scores = [round(float(rng.normal(l, 1.0)), 1) for l in labels]  # rounded to force ties
    df = spark.createDataFrame([("m", l, s) for l, s in zip(labels, scores)], "m string, y int, s double")
    got = auc(df, ["m"], F.col("y") == 1, F.col("s")).first()
    pos = [s for l, s in zip(labels, scores) if l == 1]
    neg = [s for l, s in zip(labels, scores) if l == 0]
    brute = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg) / (len(pos) * len(neg))
    assert got["auc"] == pytest.approx(brute, rel=1e-12)
    roc = {r["score"]: (r["fpr"], r["tpr"]) for r in roc_points(df, ["m"], F.col("y") == 1, F.col("s")).collect()}
    for s in set(scores):
        assert roc[s][1] == pytest.approx(sum(p >= s for p in pos) / len(pos))
        assert roc[s][0] == pytest.approx(sum(q >= s for q in neg) / len(neg))


def test_auc_without_both_classes_is_null(spark):
    df = spark.createDataFrame([("m", 1, 0.3), ("m", 1, 0.9)], "m string, y int, s double")
    assert auc(df, ["m"], F.col("y") == 1, F.col("s")).first()["auc"] is None


def test_exact_quantiles_equal_numpy(spark):
    from tafelwerk.operators.moments import exact_quantiles
    rng = np.random.default_rng(13)
    rows = [("hot", float(v)) for v in rng.normal(0, 10, 5000).round(1)]
    rows += [("small", float(v)) for v in [1.0, 2.0, 2.0, 7.0]] + [("one", 3.0)] + [(None, 5.0), (None, 6.0)]
    vc = value_counts(spark.createDataFrame(rows, "g string, x double"), "x", ["g"])
    q = {"q1": 0.25, "median": 0.5, "p90": 0.9, "max": 1.0, "min": 0.0}
    a = {r["g"]: r for r in exact_quantiles(vc, ["g"], q).collect()}
    assert set(a) == {"hot", "small", "one", None}
    for g in a:
        vals = np.array([x for gg, x in rows if gg == g])
        for k, p in q.items():
            assert a[g][k] == pytest.approx(np.quantile(vals, p), abs=1e-9)


def test_previous_row_matches_lag(spark):
    from pyspark.sql import Window
    from tafelwerk.operators.ordered import previous_row
    rng = np.random.default_rng(17)
    rows = [("hot", int(t), i, float(rng.integers(0, 50))) for i, t in enumerate(rng.integers(0, 400, 3000))]
    rows += [("b", 5, 10_000, 1.0), ("b", 5, 10_001, None), (None, 1, 10_002, 3.0), (None, 2, 10_003, 4.0)]
    df = spark.createDataFrame(rows, "g string, t long, id long, v double")
    got = {r["id"]: (r["prev_id"], r["prev_v"]) for r in
           previous_row(df, ["g"], ["t", "id"], ["id", "v"], n_buckets=8).collect()}
    w = Window.partitionBy("g").orderBy("t", "id")
    want = {r["id"]: (r["p_id"], r["p_v"]) for r in
            df.select("id", F.lag("id").over(w).alias("p_id"), F.lag("v").over(w).alias("p_v")).collect()}
    assert got == want


def test_prefix_totals_whole_table_bucketed(spark):
    from tafelwerk.operators import ordered
    rng = np.random.default_rng(19)
    keys = rng.choice(np.arange(20000), size=2500, replace=False)
    df = spark.createDataFrame([(int(k), float(k % 7)) for k in keys], "k long, w double")
    got = {r["k"]: r["w_before"] for r in ordered.prefix_totals(df, [], "k", ["w"], 16).collect()}
    run = 0.0
    for k in sorted(keys):
        assert got[int(k)] == pytest.approx(run)
        run += float(k % 7)


def test_column_stats_can_be_written_and_selected_by_name(spark, tmp_path):
    rows = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "v double").select(
        F.col("v").alias("flight_id"), F.lit("XX").alias("carrier"), F.lit(1).alias("loaded_at"),
        *[F.col("v").alias(c) for c in flights.MEASURES])
    rows.write.parquet(str(tmp_path / "flights.parquet"))
    stats = flights.column_stats(spark, str(tmp_path))
    stats.write.parquet(str(tmp_path / "stats"))
    got = stats.select("skew_g1", "skew_G1").first()
    assert got["skew_G1"] == pytest.approx(got["skew_g1"] * math.sqrt(12) / 2)
    assert spark.conf.get("spark.sql.caseSensitive") == "false"
