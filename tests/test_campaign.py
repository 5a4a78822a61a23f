"""Campaign and revenue models against numpy computations over the same customers."""

from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq
import pytest

from tafelwerk.operators.ordered import positions
from tafelwerk.plans import revenue

MEASURES = ["income", "annual_revenue", "age", "visits"]


@pytest.fixture(scope="module")
def customers(sf001):
    return pq.read_table(f"{sf001}/customer_accounts.parquet").to_pandas()


def _z(x):
    return (x - x.mean(axis=0)) / x.std(axis=0)


def test_positions_with_one_value_in_most_rows(spark):
    df = spark.range(5000).selectExpr("id", "if(id % 10 = 0, id, 7L) as v").repartition(6)
    got = positions(df, [df.v.desc(), df.id.asc()], "place").orderBy("place").collect()
    assert [r.place for r in got] == list(range(1, 5001))
    assert [(r.v, r.id) for r in got] == sorted(((r.v, r.id) for r in got), key=lambda t: (-t[0], t[1]))
    assert positions(df.limit(0), [df.v.desc(), df.id.asc()], "place").count() == 0


def test_linear_revenue_model_is_least_squares(spark, sf001, customers):
    got = {(r.model, r.dataset, r.metric): (r.n, r.value) for r in revenue.compare_revenue_models(spark, sf001).collect()}
    known = customers.dropna(subset=MEASURES)
    x = np.column_stack([np.ones(len(known)), known[["income", "age", "visits"]].to_numpy(float)])
    y, test = known["annual_revenue"].to_numpy(float), (known["customer_id"] % 5 == 0).to_numpy()
    beta, *_ = np.linalg.lstsq(x[~test], y[~test], rcond=None)
    for name, rows in (("train", ~test), ("test", test)):
        estimate = x[rows] @ beta
        assert got["linear", name, "rmse"] == (rows.sum(), pytest.approx(np.sqrt(((y[rows] - estimate) ** 2).mean())))
        assert got["linear", name, "rsq"][1] == pytest.approx(np.corrcoef(y[rows], estimate)[0, 1] ** 2)
    assert got["forest", "test", "rmse"][1] < got["linear", "test", "rmse"][1]


def test_revenue_network_follows_the_gradient(spark, sf001, customers):
    steps = 3
    got = revenue.revenue_network_training(spark, sf001, steps=steps).collect()
    d = _z(customers.dropna(subset=["income", "visits", "annual_revenue"])[["income", "visits", "annual_revenue"]]
           .to_numpy(float))
    x, y = d[:, :2], d[:, 2]

    def loss(v):
        h = np.tanh(x @ v[:6].reshape(3, 2).T + v[6:9])
        return ((h @ v[9:12] + v[12] - y) ** 2).mean()

    w, m, unit = np.array([r.start_value for r in got]), 0.0, np.eye(13) * 1e-5
    for _ in range(steps):
        m = 0.9 * m + 0.1 * np.array([(loss(w + e) - loss(w - e)) / 2e-5 for e in unit])
        w = w - 0.05 * m
    np.testing.assert_allclose([r.value for r in got], w, atol=1e-8)
    assert got[0].final_loss == pytest.approx(loss(w))
