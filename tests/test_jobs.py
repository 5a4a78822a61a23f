"""Jobs without a reference SQL statement, checked against numpy/pandas
re-computations, exact round trips or invariants on the sf0.01 tables."""

from __future__ import annotations

import json
import math
import statistics

import duckdb
import numpy as np
import pytest

from tafelwerk.functions.stats import t_two_sided_p_value
from tafelwerk.plans import (customers, exports, flights, listings, notes, profiles, segments,
                             tuning)
from tafelwerk.sources.delimited import same_rows
from tafelwerk.sources.tables import read_table, table_path


def q(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in ["flights", "customer_accounts", "car_listings", "contact_notes", "lexicon", "tuning_runs"]:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_path(data_dir, t)}')")
    return con.sql(sql).df()


CUR = """WITH cur AS (SELECT * REPLACE (CASE WHEN isnan(dep_delay) THEN NULL ELSE dep_delay END AS dep_delay)
         FROM flights QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY loaded_at DESC) = 1)"""


def test_approx_quantiles_within_stated_rank_error(spark, sf001):
    got = flights.approx_column_quantiles(spark, sf001).collect()
    data = q(sf001, CUR + " SELECT dep_delay, arr_delay, air_time FROM cur")
    for r in got:
        vals = np.sort(data[r["column_name"]].dropna().to_numpy())
        n = len(vals)
        ranks = np.nonzero(vals == r["value"])[0] + 1
        assert len(ranks) > 0
        assert np.min(np.abs(ranks - r["p"] * n)) <= 0.001 * n + 1


def test_scatter_fit_matches_least_squares(spark, sf001):
    r = flights.scatter_fit(spark, sf001).first()
    d = q(sf001, CUR + " SELECT CAST(distance AS DOUBLE) x, air_time y FROM cur WHERE air_time IS NOT NULL"
                       " AND NOT isnan(air_time)").dropna()
    x, y = d["x"].to_numpy(), d["y"].to_numpy()
    slope, intercept = np.polyfit(x, y, 1)
    n = len(x)
    sse = np.sum((y - slope * x - intercept) ** 2)
    sxx = np.sum((x - x.mean()) ** 2)
    assert r["n"] == n and r["slope"] == pytest.approx(slope) and r["intercept"] == pytest.approx(intercept)
    assert r["sigma"] == pytest.approx(math.sqrt(sse / (n - 2)))
    assert r["se_slope"] == pytest.approx(math.sqrt(sse / (n - 2)) / math.sqrt(sxx))
    rr = np.corrcoef(x, y)[0, 1]
    assert r["r"] == pytest.approx(rr)
    assert r["p"] == pytest.approx(t_two_sided_p_value(rr * math.sqrt((n - 2) / (1 - rr * rr)), n - 2),
                                   abs=1e-300)


def test_target_correlation_matrix(spark, sf001):
    got = flights.target_correlation_matrix(spark, sf001).collect()
    assert len(got) == 28 and all(r["col_pos"] < r["row_pos"] for r in got)
    names = [flights.TARGET] + flights.PREDICTORS
    d = q(sf001, CUR + " SELECT " + ", ".join(f"CAST({c} AS DOUBLE) {c}" for c in names) + " FROM cur").dropna()
    c = d.corr()
    for r in got:
        assert r["r"] == pytest.approx(c.loc[r["row_var"], r["col_var"]], abs=1e-12)
        assert r["n"] == len(d)
    target_r = {r["row_var"]: r["r"] for r in got if r["col_var"] == flights.TARGET}
    order = sorted(target_r, key=lambda v: {r["row_var"]: r["row_pos"] for r in got}[v])
    assert [target_r[v] for v in order] == sorted(target_r.values(), reverse=True)


def test_pearson_and_qq(spark, sf001):
    r = customers.pearson_test(spark, sf001).first()
    d = q(sf001, "SELECT income::DOUBLE x, annual_revenue::DOUBLE y FROM customer_accounts").dropna()
    rr = np.corrcoef(d["x"], d["y"])[0, 1]
    n = len(d)
    assert r["r"] == pytest.approx(rr) and r["df"] == n - 2
    se = 1 / math.sqrt(n - 3)
    assert r["ci_low"] == pytest.approx(math.tanh(math.atanh(rr) - 1.959964 * se))
    assert r["p"] == pytest.approx(t_two_sided_p_value(r["t"], n - 2), abs=1e-300)
    qq = customers.qq_normal(spark, sf001).orderBy("rank").collect()
    y = np.sort(q(sf001, "SELECT annual_revenue::DOUBLE y FROM customer_accounts WHERE annual_revenue IS NOT NULL")["y"].to_numpy())
    n = len(y)
    mn = 0.5 ** (1 / n)
    m = [1 - mn] + [(i - 0.3175) / (n + 0.365) for i in range(2, n)] + [mn]
    theo = np.array([statistics.NormalDist().inv_cdf(v) for v in m])
    assert [r["observed"] for r in qq] == list(y)
    assert np.allclose([r["theoretical"] for r in qq], theo, atol=1e-12)
    slope, intercept = np.polyfit(theo, y, 1)
    assert qq[0]["slope"] == pytest.approx(slope) and qq[0]["intercept"] == pytest.approx(intercept)


def test_classify_and_one_hot(spark, sf001):
    kinds = {r["column_name"]: (r["kind"], r["position"]) for r in listings.classify_columns(spark, sf001).collect()}
    assert kinds["listing_id"] == ("numeric", 1) and kinds["damage"][0] == "ordinal"
    assert kinds["brand"][0] == "nominal" and kinds["crawled_at"][0] == "nominal"
    vecs = listings.one_hot(spark, sf001).collect()
    for r in vecs:
        assert sum(r["fuel_vector"]) == (0 if r["fuel"] is None else 1)


def test_summarise_across_matches_pandas(spark, sf001):
    got = {r["segment"]: r for r in customers.summarise_across(spark, sf001).collect()}
    d = q(sf001, "SELECT upper(trim(segment)) segment, income FROM customer_accounts")
    for seg, g in d.groupby("segment", dropna=False):
        key = None if isinstance(seg, float) else seg
        assert got[key]["income_mean"] == pytest.approx(g["income"].mean())
        assert got[key]["income_missing"] == int(g["income"].isna().sum())


def test_note_sentiment_by_response(spark, sf001):
    got = {r["responded"]: r for r in notes.note_sentiment_by_response(spark, sf001).collect()}
    lex = q(sf001, "SELECT lower(word) w, score FROM lexicon WHERE kind = 'sentiment' ORDER BY entry_id")
    scores = {}
    for w, s in zip(lex["w"], lex["score"]):
        scores.setdefault(w, s)
    import regex
    n = q(sf001, "SELECT DISTINCT ON (note_id) customer_id, note FROM contact_notes")
    n = n[n["note"].notna()]
    n["s"] = [sum(scores.get(t.lower(), 0.0) for t in regex.findall(r"\p{L}+", x)) for x in n["note"]]
    per = n.groupby("customer_id")["s"].mean()
    acc = q(sf001, "SELECT customer_id, responded FROM customer_accounts WHERE responded IS NOT NULL")
    j = acc.merge(per.rename("s"), left_on="customer_id", right_index=True)
    for resp, g in j.groupby("responded"):
        assert got[resp]["customers"] == len(g)
        assert got[resp]["mean_sentiment"] == pytest.approx(g["s"].mean())


def test_parse_tuning_params_matches_json(spark, sf001):
    got = {(r["study_id"], r["candidate"], r["param"]): r for r in tuning.parse_tuning_params(spark, sf001).collect()}
    raw = q(sf001, "SELECT DISTINCT study_id, candidate, params FROM tuning_runs")
    want = {}
    for s, c, p in zip(raw["study_id"], raw["candidate"], raw["params"]):
        try:
            obj = json.loads(p)
        except (TypeError, ValueError):
            continue
        if isinstance(obj, dict):
            for k, v in obj.items():
                want[(s, c, k)] = v
    assert set(got) == set(want)
    for k, v in want.items():
        r = got[k]
        if v is None:
            assert r["is_null"]
        elif isinstance(v, str):
            assert r["text_value"] == v
        elif isinstance(v, (int, float)) and not isinstance(v, bool):
            assert r["num_value"] == pytest.approx(float(v))


def test_round_trips(spark, sf001):
    assert same_rows(read_table(spark, sf001, "customer_accounts"), exports.export_table_csv(spark, sf001))
    assert same_rows(flights.current_flights(spark, sf001), exports.scan_csv(spark, sf001))
    assert same_rows(read_table(spark, sf001, "tuning_runs"), exports.scan_json(spark, sf001))
    assert same_rows(read_table(spark, sf001, "carriers"), exports.scan_xml(spark, sf001))
    snap = {r["table_name"]: r for r in exports.snapshot_tables(spark, sf001).collect()}
    assert all(r["same_rows"] for r in snap.values())
    assert snap["customer_accounts"]["levels"] == ["C", "B", "A"]


def test_model_reports(spark, sf001):
    ev = {(r["dataset"], r["metric"]): r["value"] for r in segments.evaluate_model(spark, sf001).collect()}
    d = q(sf001, "SELECT customer_id, income::DOUBLE a, age::DOUBLE b, visits::DOUBLE c, annual_revenue::DOUBLE y "
                 "FROM customer_accounts").dropna()
    tr = d[d["customer_id"] % 5 != 0]
    X = np.c_[np.ones(len(tr)), tr[["a", "b", "c"]].to_numpy()]
    beta = np.linalg.lstsq(X, tr["y"].to_numpy(), rcond=None)[0]
    pred = np.c_[np.ones(len(tr)), tr[["a", "b", "c"]].to_numpy()] @ beta
    assert ev[("train", "rmse")] == pytest.approx(math.sqrt(np.mean((tr["y"] - pred) ** 2)), rel=1e-4)
    curves = segments.polynomial_regression(spark, sf001).where("degree = 3").orderBy("point").collect()
    x, y = d["a"].to_numpy(), d["y"].to_numpy()
    dd = q(sf001, "SELECT income::DOUBLE x, annual_revenue::DOUBLE y FROM customer_accounts").dropna()
    fit = np.polynomial.polynomial.Polynomial.fit(dd["x"], dd["y"], 3)
    assert len(curves) == 300
    for r in curves[::37]:
        assert r["fit"] == pytest.approx(fit(r["x"]), rel=1e-6)


def test_kmeans_sweep_and_search(spark, sf001):
    sweep = segments.kmeans_segment_sweep(spark, sf001, k_max=5, starts=3).orderBy("k").collect()
    inertia = [r["inertia"] for r in sweep]
    assert len(sweep) == 4 and all(b <= a for a, b in zip(inertia, inertia[1:]))
    assert all(-1 <= r["silhouette"] <= 1 for r in sweep)
    res = segments.hyperparameter_search(spark, sf001, folds=3, random_candidates=2)
    rows = res.collect()
    assert {r["method"] for r in rows} == {"grid", "random"}
    best = {(r["method"], r["candidate"]) for r in rows if r["best"]}
    assert len(best) == 2
    for r in rows:
        assert 0 <= r["value"] <= 1


def test_arrange_correlations_and_profiles(spark, sf001):
    arr = customers.arrange_correlations(spark, sf001).collect()
    assert len(arr) == 10 and all(r["pos_a"] > r["pos_b"] for r in arr)
    assert all(abs(r["r"]) <= 1 for r in arr if r["r"] is not None)
    two = profiles.two_variable_profile(spark, sf001).collect()
    sections = {r["section"] for r in two}
    assert sections == {"group_stats", "histogram", "box", "binned"}
    hist = [r for r in two if r["section"] == "histogram" and r["stat"] == "count"]
    n = sum(r["value"] for r in two if r["section"] == "group_stats" and r["stat"] == "n")
    assert sum(r["value"] for r in hist) == n
    three = profiles.three_variable_profile(spark, sf001).collect()
    assert {r["facet"] for r in three} == {"region", "segment"}


def test_search_passes_need_few_tasks_on_a_small_table(spark, sf001):
    tracker = spark.sparkContext.statusTracker()
    spark.range(1).collect()
    first = max(tracker.getJobIdsForGroup())
    segments.hyperparameter_search(spark, sf001, folds=2, random_candidates=1)
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup() if job > first
              for s in tracker.getJobInfo(job).stageIds]
    passes = [s.numTasks for s in stages if s and s.name.startswith("treeAggregate")]
    assert passes and max(passes) == 1
