"""Networks that tell customer segments apart."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tafelwerk.operators.class_network import (Layers, class_loss_and_gradient, class_scores, layers_of, start_layers,
                                               train_classes)
from tafelwerk.operators.records import attach
from tafelwerk.session import materialize, scratch_path
from tafelwerk.sources.tables import read_table

#: A fixed network: two inputs, three leaky ReLU units, one output for each of the segments A, B and C.
FIXED: Layers = [(np.array([[0.5, -0.3], [0.8, 0.2], [-0.4, 0.9]]), np.array([0.1, 0.0, -0.2])),
                 (np.array([[1.2, -0.7, 0.5], [0.3, 0.4, -0.6], [-0.9, 0.2, 0.8]]), np.array([-0.3, 0.1, 0.2]))]
TEST = "customer_id % 5 = 0"


def _customers(spark: SparkSession, data_dir: str, measures: list[str]) -> DataFrame:
    """Customers with known measures and their tidied segment."""
    known = read_table(spark, data_dir, "customer_accounts").dropna(subset=measures)
    return known.select("customer_id", F.upper(F.trim("segment")).alias("segment"), *measures)


def _standardised(df: DataFrame, measures: list[str], fitted_on) -> DataFrame:
    """``df`` with the array ``x`` in place of the measures: standardised with the mean and
    population deviation of the rows where ``fitted_on`` is true. Constant measures give 0."""
    stats = df.filter(fitted_on).agg(*[F.avg(m).alias(f"{m}_m") for m in measures],
                                     *[F.stddev_pop(m).alias(f"{m}_s") for m in measures])
    z = [F.coalesce((F.col(m) - F.col(f"{m}_m")) / F.nullif(f"{m}_s", F.lit(0.0)), F.lit(0.0)) for m in measures]
    return attach(df, stats).withColumn("x", F.array(*z)).select(*[c for c in df.columns if c not in measures], "x")


def segment_network_gradients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loss and mean gradient of every weight of the fixed network over the customers of the
    segments A, B and C, by income and annual revenue."""
    measures = ["income", "annual_revenue"]
    customers = _customers(spark, data_dir, measures).filter(F.col("segment").isin("A", "B", "C"))
    label = F.array_position(F.array(*map(F.lit, "ABC")), F.col("segment")) - 1
    data = _standardised(customers, measures, F.lit(True)).withColumn("label", label)
    loss, gradient = class_loss_and_gradient(data, FIXED, "x", "label", "leaky_relu")
    rows = []
    for number, (weights, bias) in enumerate(layers_of(gradient, FIXED), 1):
        rows += [(f"W{number}", i + 1, j + 1, float(g), float(loss)) for (i, j), g in np.ndenumerate(weights)]
        rows += [(f"b{number}", i + 1, 0, float(g), float(loss)) for i, g in enumerate(bias)]
    return spark.createDataFrame(rows, "param string, i int, j int, grad double, loss double")


def segment_network_training(spark: SparkSession, data_dir: str, path: str | None = None, start: str = "xavier",
                             hidden: int = 3, seed: int = 7) -> DataFrame:
    """Train a network in mini-batches that tells a customer's segment from income, revenue and
    visits, and score every customer with it. Customers whose id is divisible by 5 test it.

    Below ``path`` it writes ``weights`` (JSON, a line for each layer) and ``losses`` (CSV: the
    training loss after every update)."""
    measures = ["income", "annual_revenue", "visits"]
    data = _standardised(_customers(spark, data_dir, measures), measures, ~F.expr(TEST))
    classes = [r["segment"] for r in data.select("segment").distinct().orderBy("segment").collect()]
    names = F.array(*map(F.lit, classes))
    data = materialize(data.withColumn("label", F.array_position(names, F.col("segment")) - 1))
    first = start_layers([len(measures), hidden, len(classes)], seed, start)
    layers, losses = train_classes(data.filter(~F.expr(TEST)), first, "customer_id", "x", "label", seed=seed)

    path = path or scratch_path(spark, "segment_network")
    rows = [(n, weights.tolist(), bias.tolist()) for n, (weights, bias) in enumerate(layers, 1)]
    weights = spark.createDataFrame(rows, "layer int, weights array<array<double>>, bias array<double>")
    weights.coalesce(1).write.json(f"{path}/weights")
    steps = spark.createDataFrame([(n, float(loss)) for n, loss in enumerate(losses[1:], 1)], "step int, loss double")
    steps.coalesce(1).write.option("header", True).csv(f"{path}/losses")
    scored = class_scores(data.drop("label"), layers, "x")
    best = F.get(names, F.array_position("scores", F.array_max("scores")).cast("int") - 1)
    return scored.select("customer_id", F.when(F.expr(TEST), "test").otherwise("train").alias("dataset"), "segment",
                         best.alias("predicted"), "scores")
