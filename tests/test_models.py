"""Model and segmentation jobs against numpy re-computations, optimality
conditions and held-out quality."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from tafelwerk.operators.clustering import grid_silhouette, lloyd_fits, nearest_centre
from tafelwerk.operators.evaluate import auc
from tafelwerk.plans import segments, transitions
from tafelwerk.sources.tables import table_path


def _customers(data_dir: str):
    return duckdb.sql(f"SELECT * FROM read_parquet('{table_path(data_dir, 'customer_accounts')}')").df()


def test_kmeans_trace_matches_numpy_lloyd(spark, sf001):
    got = segments.kmeans_trace(spark, sf001).orderBy("iteration", "centre").collect()
    c = _customers(sf001).dropna(subset=["income", "annual_revenue"])
    pts = np.c_[c["income"].to_numpy(float), c["annual_revenue"].to_numpy(float) / 1000]
    cent = np.array(segments.CENTRES)
    prev = None
    it = 0
    by_it = {}
    for r in got:
        by_it.setdefault(r["iteration"], []).append(r)
    while True:
        lab = np.sqrt(((pts[:, None, :] - cent[None]) ** 2).sum(-1)).argmin(1)
        rows = by_it[it]
        for k, r in enumerate(rows):
            assert r["cx"] == pytest.approx(cent[k, 0]) and r["cy"] == pytest.approx(cent[k, 1])
            assert r["size"] == int((lab == k).sum())
        moved = None if prev is None else int((lab != prev).sum())
        assert rows[0]["reassigned"] == moved
        if moved == 0 or it == 50:
            break
        cent = np.array([pts[lab == k].mean(0) if (lab == k).any() else cent[k] for k in range(4)])
        prev = lab
        it += 1
    assert max(by_it) == it


def test_mlp_gradients_match_finite_differences(spark, sf001):
    got = {(r["param"], r["i"], r["j"]): r["grad"] for r in segments.mlp_gradients(spark, sf001).collect()}
    c = _customers(sf001)
    z = []
    for col in ("income", "annual_revenue"):
        v = c[col].dropna().to_numpy(float)
        z.append((c[col].to_numpy(float) - v.mean()) / v.std())
    keep = ~np.isnan(z[0]) & ~np.isnan(z[1]) & c["responded"].notna().to_numpy()
    X = np.c_[z[0][keep], z[1][keep]]
    y = c["responded"].to_numpy(float)[keep]
    w0 = segments.START.flat()

    def loss(w):
        net = segments.Network.from_flat(w, 3, 2)
        h = np.maximum(X @ net.w1.T + net.b1, 0)
        p = 1 / (1 + np.exp(-(h @ net.w2 + net.b2)))
        return float(np.mean(-(y * np.log(p) + (1 - y) * np.log(1 - p))))
    names = ([("W1", i + 1, j + 1) for i in range(3) for j in range(2)] + [("b1", i + 1, 0) for i in range(3)]
             + [("W2", 1, j + 1) for j in range(3)] + [("b2", 1, 0)])
    for k, name in enumerate(names):
        e = np.zeros_like(w0)
        e[k] = 1e-6
        fd = (loss(w0 + e) - loss(w0 - e)) / 2e-6
        assert got[name] == pytest.approx(fd, abs=1e-6)


def test_mlp_train_loss_falls(spark, sf001):
    losses = [r["loss"] for r in segments.mlp_train(spark, sf001, steps=15).orderBy("step").collect()]
    assert len(losses) == 16 and losses[-1] < losses[0]


def test_logistic_regression_is_the_optimum(spark, sf001):
    coef = {r["term"]: r["coefficient"] for r in segments.logistic_regression(spark, sf001).collect()}
    c = _customers(sf001).dropna(subset=["responded", *segments.FEATURES])
    train = c[c["customer_id"] % 5 != 0]
    X = np.c_[[(train[f] - train[f].mean()) / train[f].std(ddof=0) for f in segments.FEATURES]].T
    y = train["responded"].to_numpy(float)
    w = np.array([coef[f] for f in segments.FEATURES])
    p = 1 / (1 + np.exp(-(X @ w + coef["intercept"])))
    # Gradient of 0.5 |w|^2 + sum of log-losses (C = 1) vanishes at the optimum.
    grad_w = w + X.T @ (p - y)
    grad_b = np.sum(p - y)
    assert np.abs(grad_w).max() < 1e-3 * len(y) ** 0.5
    assert abs(grad_b) < 1e-3 * len(y) ** 0.5


@pytest.mark.parametrize("job,min_auc", [("linear_svm_classifier", 0.78), ("kernel_svm_classifier", 0.75),
                                         ("random_forest", 0.75)])
def test_classifiers_meet_quality_on_hold_out(spark, data_root, job, min_auc):
    from pyspark.sql import functions as F
    data_dir = f"{data_root}/sf0.1"
    scored = getattr(segments, job)(spark, data_dir)
    labels = spark.read.parquet(table_path(data_dir, "customer_accounts")).select("customer_id", "responded")
    test = scored.where(F.col("split") == "test").join(labels, "customer_id")
    n = test.count()
    assert n >= 1000
    a = auc(test.withColumn("m", F.lit(1)), ["m"], F.col("responded") == 1, F.col("score")).first()["auc"]
    acc = test.agg(F.avg((F.col("predicted") == F.col("responded")).cast("double"))).first()[0]
    majority = test.agg(F.avg("responded")).first()[0]
    assert a >= min_auc
    assert acc >= max(majority, 1 - majority)


def test_polynomial_rmse_matches_numpy(spark, sf001):
    got = {r["degree"]: r["rmse"] for r in segments.polynomial_degree_comparison(spark, sf001).collect()}
    c = _customers(sf001).dropna(subset=["income", "annual_revenue"])
    x, y = c["income"].to_numpy(float), c["annual_revenue"].to_numpy(float)
    for d in range(1, 6):
        coef = np.polynomial.polynomial.Polynomial.fit(x, y, d)
        assert got[d] == pytest.approx(math.sqrt(np.mean((y - coef(x)) ** 2)), rel=1e-6)
    assert all(got[d + 1] <= got[d] + 1e-9 for d in range(1, 10))


def test_offline_q_learning_matches_python(spark, sf001):
    got = {(r["state"], r["action"]): (r["q"], r["greedy"]) for r in
           transitions.offline_q_learning(spark, sf001).collect()}
    t = duckdb.sql(f"SELECT DISTINCT ON (transition_id) * FROM read_parquet('{table_path(sf001, 'transitions')}')").df()
    t = t[t["reward"].notna()]
    q = {k: 0.0 for k in zip(t["state"], t["action"])}
    rows = list(zip(t["state"], t["action"], t["reward"], t["next_state"], t["done"]))
    for _ in range(200):
        v = {}
        for (s, a), val in q.items():
            v[s] = max(v.get(s, -math.inf), val)
        tgt = {}
        for s, a, r, s2, d in rows:
            tgt.setdefault((s, a), []).append(r if d else r + 0.9 * v.get(s2, 0.0))
        q = {k: q[k] + 0.1 * (np.mean(tgt[k]) - q[k]) for k in q}
    for k, val in q.items():
        assert got[k][0] == pytest.approx(val, rel=1e-9)
    for s in {k[0] for k in q}:
        best = min((a for (ss, a) in q if ss == s), key=lambda a: (-q[(s, a)], a))
        assert got[(s, best)][1]


def test_stratified_split_and_folds(spark, sf001):
    split = segments.stratified_split(spark, sf001).collect()
    by_class = {}
    for r in split:
        by_class.setdefault(r["responded"], []).append(r["split"])
    for labels in by_class.values():
        assert labels.count("test") == math.ceil(0.25 * len(labels))
    again = {r["customer_id"]: r["split"] for r in segments.stratified_split(spark, sf001).collect()}
    assert again == {r["customer_id"]: r["split"] for r in split}
    other = {r["customer_id"]: r["split"] for r in segments.stratified_split(spark, sf001, seed=7).collect()}
    assert other != again
    folds = segments.stratified_folds(spark, sf001).collect()
    for cls in {r["responded"] for r in folds}:
        sizes = [sum(1 for r in folds if r["responded"] == cls and r["fold"] == f) for f in range(1, 6)]
        assert max(sizes) - min(sizes) <= 1


def test_sample_rows_is_exact_and_stable(spark, sf001):
    a = {r["customer_id"] for r in segments.sample_rows(spark, sf001).collect()}
    assert len(a) == 1000
    shuffled = spark.read.parquet(table_path(sf001, "customer_accounts")).repartition(7)
    from pyspark.sql import functions as F
    key = F.xxhash64(F.col("customer_id"), F.lit(7))
    b = {r["customer_id"] for r in shuffled.orderBy(key, "customer_id").limit(1000).collect()}
    assert a == b


def _silhouette(pts, lab):
    s = []
    sizes = {k: (lab == k).sum() for k in set(lab)}
    for i in range(len(pts)):
        d = np.sqrt(((pts - pts[i]) ** 2).sum(1))
        if sizes[lab[i]] <= 1:
            s.append(0.0)
            continue
        a = d[lab == lab[i]].sum() / (sizes[lab[i]] - 1)
        b = min(d[lab == k].mean() for k in sizes if k != lab[i])
        s.append((b - a) / max(a, b))
    return np.mean(s)


@pytest.mark.parametrize("far", [False, True])
def test_silhouette_is_close_to_exact(spark, sf001, far):
    points = segments.customer_points(spark, sf001).select("x", "y")
    if far:                # one made-up customer far from all others
        points = points.union(spark.createDataFrame([(60.0, 1000.0)], "x double, y double"))
    centre = nearest_centre(F.col("x"), F.col("y"), segments.CENTRES)["centre"]
    labelled = points.select("x", "y", centre.alias("cluster"))
    got = grid_silhouette(labelled).first()
    c = labelled.toPandas()
    lab = c["cluster"].to_numpy()
    assert got["n"] == len(c) and got["n_clusters"] == len(set(lab))
    want = _silhouette(c[["x", "y"]].to_numpy(float), lab)
    assert got["silhouette"] == pytest.approx(want, abs=0.002)
    if not far:
        assert segments.silhouette_score(spark, sf001).first() == got


def test_fits_that_share_passes_equal_single_ones(spark):
    rng = np.random.default_rng(4)
    xy = rng.normal(size=(500, 2)) + rng.integers(0, 3, (500, 1)) * 6
    starts = [xy[:2], xy[:5], np.vstack([xy[:2], [[1e3, 1e3]]])]    # the last has a centre without points
    points = spark.createDataFrame(xy.tolist(), "x double, y double")
    for start, (centres, cost) in zip(starts, lloyd_fits(points, starts)):
        want = start.copy()
        for _ in range(30):
            d = ((xy[:, None] - want) ** 2).sum(axis=2)
            label, before = d.argmin(axis=1), want
            want = np.array([xy[label == c].mean(axis=0) if (label == c).any() else want[c] for c in range(len(want))])
            if ((want - before) ** 2).sum(axis=1).max() <= 1e-8:
                break
        assert np.allclose(centres, want) and cost == pytest.approx(d.min(axis=1).sum())
