"""Networks for several classes: numerical gradients, batches and held-out accuracy."""

from __future__ import annotations

import glob
import json
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from tafelwerk.functions.stats import uniform_of
from tafelwerk.operators import class_network as net
from tafelwerk.plans import networks


@pytest.mark.parametrize("unit", ["relu", "leaky_relu", "tanh"])
def test_gradient_equals_numerical_one(spark, unit):
    rng = np.random.default_rng(2)
    x, y = rng.standard_normal((40, 3)), rng.integers(0, 4, 40)
    rows = [(i, a.tolist(), int(b)) for i, (a, b) in enumerate(zip(x, y))]
    df = spark.createDataFrame(rows, "i int, x array<double>, y int")
    layers = net.start_layers([3, 5, 4, 4], 1, "he")
    loss, gradient = net.class_loss_and_gradient(df.repartition(3), layers, "x", "y", unit, F.col("i") < 30)

    def mean_loss(values, n):
        return -net.activations(x[:n], net.layers_of(values, layers), unit)[2][np.arange(n), y[:n]].mean()

    values = net.flat(layers)
    assert abs(loss - mean_loss(values, 40)) < 1e-12
    steps = 1e-6 * np.eye(len(values))
    numerical = [(mean_loss(values + s, 30) - mean_loss(values - s, 30)) / 2e-6 for s in steps]
    assert np.allclose(gradient, numerical, atol=1e-6)


def test_start_weights():
    (w, b), _ = net.start_layers([300, 200, 2], 7)
    assert np.abs(w).max() <= np.sqrt(6 / 500) < 1.01 * np.abs(w).max() and not b.any()
    assert abs(net.start_layers([300, 200], 7, "he")[0][0].var() - 2 / 300) < 2e-4


def test_every_row_is_in_one_batch_dealt_anew(spark):
    batch = lambda epoch: F.floor(uniform_of("id", 7, epoch) * 4).alias(f"e{epoch}")
    x = spark.range(4000).select(batch(0), batch(1)).toPandas()
    assert set(x.e0) == {0, 1, 2, 3} and 0.7 < (x.e0 != x.e1).mean() < 0.8


def test_segments_of_held_out_customers(spark, data_root):
    path = tempfile.mkdtemp(prefix="network-")
    got = networks.segment_network_training(spark, f"{data_root}/sf0.1", f"{path}/net").toPandas()
    test = got[got.dataset == "test"]
    assert len(test) >= 1000 and (test.segment == test.predicted).mean() >= 0.9
    assert np.allclose(np.stack(got.scores).sum(axis=1), 1)
    weights = [json.loads(line) for line in open(glob.glob(f"{path}/net/weights/*.json")[0])]
    assert [np.array(w["weights"]).shape for w in weights] == [(3, 3), (3, 3)]
    lines = open(glob.glob(f"{path}/net/losses/*.csv")[0]).read().split()
    assert lines[0] == "step,loss" and len(lines) == 97
