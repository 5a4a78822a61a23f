"""Jobs over stored hyperparameter-tuning results (one row per score of one
fold of one candidate). Repeated rows share a ``result_id`` and count once;
failed fits have a null value and are skipped."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tafelwerk.sources.tables import read_table


def tuning_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tuning_runs").dropDuplicates(["result_id"])


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regression workflows ranked by mean RMSE and by mean R-squared over
    resamples; workflow and candidate together identify a row."""
    df = tuning_runs(spark, data_dir).where(F.col("metric").isin("rmse", "rsq")
                                            & F.col("value").isNotNull())
    key = ["study_id", "workflow_id", "candidate"]
    g = df.groupBy(*key).agg(
        F.first("model").alias("model"), F.first("preproc").alias("preproc"),
        F.avg(F.when(F.col("metric") == "rmse", F.col("value"))).alias("rmse"),
        F.avg(F.when(F.col("metric") == "rsq", F.col("value"))).alias("rsq"))
    by_rmse = Window.partitionBy("study_id").orderBy(F.col("rmse").asc_nulls_last(),
                                                     "workflow_id", "candidate")
    by_rsq = Window.partitionBy("study_id").orderBy(F.col("rsq").desc_nulls_last(),
                                                    "workflow_id", "candidate")
    return g.select(*key, "model", "preproc", "rmse",
                    F.row_number().over(by_rmse).cast("int").alias("rank_rmse"), "rsq",
                    F.row_number().over(by_rsq).cast("int").alias("rank_rsq"))


def search_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population sd of test scores, mean train score, fold count and
    rank (ties share the smaller rank) per candidate and metric."""
    df = tuning_runs(spark, data_dir).where(
        F.col("metric").isin("accuracy", "f1_macro", "roc_auc_ovr") & F.col("value").isNotNull())
    test = F.when(F.col("split") == "test", F.col("value"))
    g = df.groupBy("study_id", "candidate", "metric").agg(
        F.first("params").alias("params"), F.avg(test).alias("mean_test"),
        F.stddev_pop(test).alias("sd_test"),
        F.avg(F.when(F.col("split") == "train", F.col("value"))).alias("mean_train"),
        F.count(test).alias("n_folds"))
    w = Window.partitionBy("study_id", "metric").orderBy(F.col("mean_test").desc_nulls_last())
    return g.select("study_id", "candidate", "metric", "params", "mean_test", "sd_test",
                    "mean_train", "n_folds", F.rank().over(w).cast("int").alias("rank"))


def seed_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of each study's best mean test accuracy across studies of the
    same model, search method and seed."""
    df = tuning_runs(spark, data_dir).where(
        (F.col("metric") == "accuracy") & (F.col("split") == "test") & F.col("value").isNotNull())
    cand = df.groupBy("study_id", "candidate").agg(
        F.first("model").alias("model"), F.first("method").alias("method"),
        F.first("seed").alias("seed"), F.avg("value").alias("m"))
    best = cand.groupBy("study_id").agg(F.first("model").alias("model"),
                                        F.first("method").alias("method"),
                                        F.first("seed").alias("seed"), F.max("m").alias("best"))
    return best.groupBy("model", "method", "seed").agg(
        F.count(F.lit(1)).alias("n_studies"), F.avg("best").alias("mean_best"),
        F.stddev_samp("best").alias("sd_best"), F.min("best").alias("min_best"),
        F.max("best").alias("max_best"))


def parse_tuning_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hyperparameter JSON objects as one typed row per key (numbers, text,
    JSON null); texts that are not JSON objects give no rows."""
    df = read_table(spark, data_dir, "tuning_runs").select(
        "study_id", "candidate", "params").distinct()
    v = df.select("study_id", "candidate", F.expr("try_parse_json(params)").alias("v")).where(
        F.expr("schema_of_variant(v)").startswith("OBJECT"))
    view = f"tuning_params_{uuid.uuid4().hex}"
    v.createOrReplaceTempView(view)
    kv = spark.sql(f"SELECT study_id, candidate, e.key AS param, e.value AS value "
                   f"FROM {view}, LATERAL variant_explode(v) AS e")
    kind = F.expr("schema_of_variant(value)")
    numeric = (kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
               | kind.startswith("DECIMAL"))
    return kv.select("study_id", "candidate", "param",
                     F.when(numeric, F.expr("try_variant_get(value, '$', 'double')"))
                     .alias("num_value"),
                     F.when(kind == "STRING", F.expr("try_variant_get(value, '$', 'string')"))
                     .alias("text_value"),
                     (kind == "VOID").alias("is_null")).distinct()


# Reference SQL (DuckDB, tables as views under their names) stating what the
# jobs above return; tests compare each job with its statement.

MODEL_LEADERBOARD_SQL = """
WITH t AS (SELECT DISTINCT ON (result_id) * FROM tuning_runs)
, g AS (SELECT study_id, workflow_id, candidate, any_value(model) AS model, any_value(preproc) AS preproc,
               avg(value) FILTER (WHERE metric = 'rmse') AS rmse, avg(value) FILTER (WHERE metric = 'rsq') AS rsq
        FROM t WHERE metric IN ('rmse', 'rsq') AND value IS NOT NULL GROUP BY ALL)
SELECT study_id, workflow_id, candidate, model, preproc, rmse,
       CAST(row_number() OVER (PARTITION BY study_id ORDER BY rmse NULLS LAST, workflow_id, candidate) AS INTEGER) AS rank_rmse,
       rsq,
       CAST(row_number() OVER (PARTITION BY study_id ORDER BY rsq DESC NULLS LAST, workflow_id, candidate) AS INTEGER) AS rank_rsq
FROM g
"""

SEARCH_RESULTS_SQL = """
WITH t AS (SELECT DISTINCT ON (result_id) * FROM tuning_runs)
, g AS (SELECT study_id, candidate, metric, any_value(params) AS params,
               avg(value) FILTER (WHERE split = 'test') AS mean_test,
               stddev_pop(value) FILTER (WHERE split = 'test') AS sd_test,
               avg(value) FILTER (WHERE split = 'train') AS mean_train,
               count(value) FILTER (WHERE split = 'test') AS n_folds
        FROM t WHERE metric IN ('accuracy', 'f1_macro', 'roc_auc_ovr') AND value IS NOT NULL GROUP BY ALL)
SELECT study_id, candidate, metric, params, mean_test, sd_test, mean_train, n_folds,
       CAST(rank() OVER (PARTITION BY study_id, metric ORDER BY mean_test DESC NULLS LAST) AS INTEGER) AS rank
FROM g
"""

SEED_STABILITY_SQL = """
WITH t AS (SELECT DISTINCT ON (result_id) * FROM tuning_runs)
, c AS (SELECT study_id, candidate, any_value(model) AS model, any_value(method) AS method,
               any_value(seed) AS seed, avg(value) AS m
        FROM t WHERE metric = 'accuracy' AND split = 'test' AND value IS NOT NULL GROUP BY study_id, candidate)
, b AS (SELECT study_id, any_value(model) AS model, any_value(method) AS method, any_value(seed) AS seed,
               max(m) AS best FROM c GROUP BY study_id)
SELECT model, method, seed, count(*) AS n_studies, avg(best) AS mean_best, stddev_samp(best) AS sd_best,
       min(best) AS min_best, max(best) AS max_best
FROM b GROUP BY model, method, seed
"""
