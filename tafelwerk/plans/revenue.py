"""Models of annual revenue per customer."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tafelwerk.operators.evaluate import regression_quality
from tafelwerk.operators.mlp import Momentum, Network, loss_and_gradient
from tafelwerk.operators.records import attach
from tafelwerk.plans.segments import START, network_rows
from tafelwerk.sources.tables import read_table

PREDICTORS = ["income", "age", "visits"]


def compare_revenue_models(spark: SparkSession, data_dir: str, trees: int = 100, seed: int = 42) -> DataFrame:
    """A linear model and a forest of annual revenue on income, age and visits, both fitted
    to the training customers and evaluated on training and test customers."""
    data = read_table(spark, data_dir, "customer_accounts").dropna(subset=["annual_revenue", *PREDICTORS]).select(
        array_to_vector(F.array(*[F.col(c).cast("double") for c in PREDICTORS])).alias("features"),
        F.col("annual_revenue").cast("double").alias("label"),
        F.when(F.col("customer_id") % 5 == 0, "test").otherwise("train").alias("dataset"))
    train = data.where(F.col("dataset") == "train")
    learners = {"linear": LinearRegression(regParam=0.0, solver="normal"),
                "forest": RandomForestRegressor(numTrees=trees, maxDepth=10, minInstancesPerNode=10, maxBins=128,
                                                featureSubsetStrategy="all", seed=seed)}
    linear, forest = [
        regression_quality(learner.fit(train), data, "label", ["dataset"]).select(F.lit(name).alias("model"), "*")
        for name, learner in learners.items()]
    return linear.unionByName(forest)


def revenue_network_training(spark: SparkSession, data_dir: str, steps: int = 100) -> DataFrame:
    """Full-batch training of a tanh network for annual revenue from fixed starting weights,
    with momentum and a rate halved after 50 steps: every weight before and after."""
    names = {"income": "x1", "visits": "x2", "annual_revenue": "y"}
    known = read_table(spark, data_dir, "customer_accounts").dropna(subset=list(names)).select(*names)
    stats = known.agg(*[F.avg(c).alias(f"{c}_m") for c in names], *[F.stddev_pop(c).alias(f"{c}_s") for c in names])
    data = attach(known, stats).select(*[
        F.coalesce(F.try_divide(F.col(c) - F.col(f"{c}_m"), F.col(f"{c}_s")), F.lit(0.0)).alias(z)
        for c, z in names.items()]).persist()
    weights, optimiser = START.flat(), Momentum()
    try:
        for t in range(steps + 1):
            loss, gradient = loss_and_gradient(data, Network.from_flat(weights, 3, 2), ["x1", "x2"], "y",
                                               activation="tanh", loss="squared")
            if t < steps:
                weights = optimiser.step(weights, gradient)
    finally:
        data.unpersist()
    rows = [(*before, after[3], loss) for before, after in zip(network_rows(START.flat()), network_rows(weights))]
    return spark.createDataFrame(rows, "param string, i int, j int, start_value double, value double, "
                                       "final_loss double")
