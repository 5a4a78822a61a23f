"""Evaluation jobs over stored model outputs.

``predictions`` holds one row per model output and customer: binary rows
carry a probability (or, for models named ``svm_*``, an unbounded margin),
multiclass rows three class probabilities and regression rows a target and
an estimate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tafelwerk.operators.association import pearson_r
from tafelwerk.operators.evaluate import auc, binary_counts, binary_metrics, roc_points
from tafelwerk.sources.tables import read_table

CLIP = 1e-12


def predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "predictions")


def _binary(spark: SparkSession, data_dir: str) -> DataFrame:
    return predictions(spark, data_dir).where((F.col("task") == "binary")
                                              & F.col("label").isNotNull())


def evaluate_binary_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUC, accuracy, F1, macro F1 and MCC per binary model and dataset."""
    df = _binary(spark, data_dir)
    by = ["model_id", "dataset"]
    counts = df.groupBy(*by).agg(F.count(F.lit(1)).alias("n"),
                                 *binary_counts(F.col("label"), F.col("pred_label")))
    m = binary_metrics(F.col("tp"), F.col("fp"), F.col("tn"), F.col("fn"), F.col("n"))
    scored = df.where(F.col("score").isNotNull())
    a = auc(scored, by, F.col("label") == 1, F.col("score")).select(*by, "auc")
    out = counts.join(a, by, "left")
    return out.select(*by, "n", "auc", m["accuracy"].alias("accuracy"), m["f1"].alias("f1"),
                      m["f1_macro"].alias("f1_macro"), m["mcc"].alias("mcc"))


def auc_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-set AUC of every binary model within each customer segment."""
    df = _binary(spark, data_dir).where((F.col("dataset") == "test")
                                        & F.col("score").isNotNull())
    seg = read_table(spark, data_dir, "customer_accounts").select(
        "customer_id", F.upper(F.trim("segment")).alias("segment")).where(
        F.col("segment").isNotNull())
    x = df.join(seg, "customer_id")
    return auc(x, ["model_id", "segment"], F.col("label") == 1, F.col("score"))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """False and true positive rate at each distinct score of each binary
    model's test rows."""
    df = _binary(spark, data_dir).where((F.col("dataset") == "test")
                                        & F.col("score").isNotNull())
    return roc_points(df, ["model_id"], F.col("label") == 1, F.col("score"))


N_CLASSES = 3


def roc_auc_ovr(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-versus-rest AUC per class and their unweighted mean per
    multiclass model."""
    df = predictions(spark, data_dir).where(
        (F.col("task") == "multiclass") & F.col("label").isNotNull()
        & (F.size("class_scores") == N_CLASSES))
    per_class = df.select("model_id", "label", "class_scores",
                          F.explode(F.sequence(F.lit(0), F.lit(N_CLASSES - 1))).alias("c"))
    a = auc(per_class, ["model_id", "c"], F.col("label") == F.col("c"),
            F.element_at("class_scores", F.col("c") + 1))
    wide = a.groupBy("model_id").agg(
        F.max("n").alias("n"),
        *[F.max(F.when(F.col("c") == c, F.col("auc"))).alias(f"auc_{c}") for c in range(N_CLASSES)],
        F.avg("auc").alias("auc_ovr"))
    return wide.select("model_id", F.col("n").cast("bigint").alias("n"),
                       *[f"auc_{c}" for c in range(N_CLASSES)], "auc_ovr")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truth by prediction counts per classifier, empty cells included (the
    classes of a model are those seen in its labels or predictions)."""
    df = predictions(spark, data_dir).where(
        F.col("task").isin("binary", "multiclass") & F.col("label").isNotNull()
        & F.col("pred_label").isNotNull())
    by = ["model_id", "task"]
    counts = df.groupBy(*by, F.col("label").alias("truth"),
                        F.col("pred_label").alias("predicted")).agg(F.count(F.lit(1)).alias("n"))
    classes = (counts.select(*by, F.explode(F.array("truth", "predicted")).alias("c"))
               .groupBy(*by).agg(F.array_sort(F.collect_set("c")).alias("classes")))
    grid = classes.select(*by, F.explode("classes").alias("truth"), "classes").select(
        *by, "truth", F.explode("classes").alias("predicted"))
    out = grid.join(counts, by + ["truth", "predicted"], "left")
    return out.select(*by, F.col("truth").cast("int").alias("truth"),
                      F.col("predicted").cast("int").alias("predicted"),
                      F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def loss_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean binary cross-entropy, categorical cross-entropy and squared error
    per model, probabilities clipped to [1e-12, 1 - 1e-12]."""
    df = predictions(spark, data_dir)
    clip = lambda p: F.least(F.greatest(p, F.lit(CLIP)), F.lit(1 - CLIP))
    is_bce = ((F.col("task") == "binary") & F.col("label").isNotNull() & F.col("score").isNotNull()
              & ~F.col("model_id").startswith("svm_"))
    p = clip(F.col("score"))
    y = F.col("label").cast("double")
    bce = -(y * F.log(p) + (1 - y) * F.log(1 - p))
    pc = F.try_element_at("class_scores", F.col("label") + 1)
    is_ce = ((F.col("task") == "multiclass") & F.col("label").isNotNull()
             & F.col("class_scores").isNotNull() & pc.isNotNull())
    ce = -F.log(clip(pc))
    is_mse = ((F.col("task") == "regression") & F.col("target").isNotNull()
              & F.col("estimate").isNotNull())
    err = F.col("target") - F.col("estimate")
    return df.groupBy("model_id").agg(F.avg(F.when(is_bce, bce)).alias("bce"),
                                      F.avg(F.when(is_ce, ce)).alias("cross_entropy"),
                                      F.avg(F.when(is_mse, err * err)).alias("mse"))


def hinge_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean hinge loss and margin violations of the margin-scoring models."""
    df = _binary(spark, data_dir).where(F.col("model_id").startswith("svm_")
                                        & F.col("score").isNotNull())
    ys = F.when(F.col("label") == 1, 1.0).otherwise(-1.0) * F.col("score")
    return df.groupBy("model_id", "dataset").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.greatest(F.lit(0.0), 1 - ys)).alias("mean_hinge"),
        F.count_if(ys <= 1).alias("n_violations"))


def evaluate_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE, squared correlation and 1 - SSE/SST per regression model and
    dataset, as metric rows."""
    df = predictions(spark, data_dir).where(
        (F.col("task") == "regression") & F.col("target").isNotNull() & F.col("estimate").isNotNull())
    t, e = F.col("target"), F.col("estimate")
    g = df.groupBy("model_id", "dataset").agg(
        F.count(F.lit(1)).alias("n"), F.sqrt(F.avg((t - e) * (t - e))).alias("rmse"),
        pearson_r(t, e).alias("r"), F.sum((t - e) * (t - e)).alias("sse"),
        F.regr_syy(t, e).alias("sst"))
    rows = F.array(
        F.struct(F.lit("rmse").alias("metric"), F.col("rmse").alias("value")),
        F.struct(F.lit("rsq").alias("metric"), (F.col("r") * F.col("r")).alias("value")),
        F.struct(F.lit("r2").alias("metric"),
                 (1 - F.try_divide(F.col("sse"), F.col("sst"))).alias("value")))
    return g.select("model_id", "dataset", F.inline(rows), "n")


def holdout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test and train accuracy, generalisation gap and test AUC per binary
    model; the model with the best test AUC is marked."""
    df = _binary(spark, data_dir)
    correct = (F.col("pred_label") == F.col("label")) & F.col("pred_label").isNotNull()
    acc = df.groupBy("model_id").agg(
        F.try_divide(F.count_if(correct & (F.col("dataset") == "test")).cast("double"),
                     F.count_if(F.col("dataset") == "test").cast("double")).alias("test_accuracy"),
        F.try_divide(F.count_if(correct & (F.col("dataset") == "train")).cast("double"),
                     F.count_if(F.col("dataset") == "train").cast("double")).alias("train_accuracy"))
    test = df.where((F.col("dataset") == "test") & F.col("score").isNotNull())
    a = auc(test, ["model_id"], F.col("label") == 1, F.col("score")).select(
        "model_id", F.col("auc").alias("test_auc"))
    out = acc.join(a, "model_id", "left")
    best = F.row_number().over(Window.orderBy(F.col("test_auc").desc_nulls_last(), "model_id"))
    return out.select("model_id", "test_accuracy", "train_accuracy",
                      (F.col("train_accuracy") - F.col("test_accuracy")).alias("gap"), "test_auc",
                      ((best == 1) & F.col("test_auc").isNotNull()).alias("chosen"))


# Reference SQL (DuckDB, tables as views under their names) stating what the
# jobs above return; tests compare each job with its statement. The AUC is
# written as the Mann-Whitney statistic over average ranks.

EVALUATE_BINARY_CLASSIFIER_SQL = """
WITH b AS (SELECT * FROM predictions WHERE task = 'binary' AND label IS NOT NULL)
, c AS (SELECT model_id, dataset, count(*) AS n,
               count(*) FILTER (WHERE label = 1 AND pred_label = 1) AS tp,
               count(*) FILTER (WHERE label = 0 AND pred_label = 1) AS fp,
               count(*) FILTER (WHERE label = 0 AND pred_label = 0) AS tn,
               count(*) FILTER (WHERE label = 1 AND pred_label = 0) AS fn
        FROM b GROUP BY model_id, dataset)
, r AS (SELECT model_id, dataset, label,
               (rank() OVER w + count(*) OVER (PARTITION BY model_id, dataset, score) - 1 + rank() OVER w) / 2.0 AS rk
        FROM b WHERE score IS NOT NULL
        WINDOW w AS (PARTITION BY model_id, dataset ORDER BY score))
, a AS (SELECT model_id, dataset, count(*) FILTER (WHERE label = 1) AS p, count(*) FILTER (WHERE label = 0) AS q,
               sum(rk) FILTER (WHERE label = 1) AS rs FROM r GROUP BY model_id, dataset)
SELECT c.model_id, c.dataset, n,
       CASE WHEN p > 0 AND q > 0 THEN (rs - p * (p + 1) / 2.0) / (p * q) END AS auc,
       (tp + tn) / n AS accuracy,
       CASE WHEN 2 * tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) END AS f1,
       (CASE WHEN 2 * tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) END
        + CASE WHEN 2 * tn + fn + fp > 0 THEN 2.0 * tn / (2 * tn + fn + fp) END) / 2 AS f1_macro,
       CASE WHEN (tp + fp) * (tp + fn) * (tn + fp) * (tn + fn) > 0
            THEN (tp * tn - fp * fn) / sqrt(CAST((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn) AS DOUBLE)) END AS mcc
FROM c LEFT JOIN a ON a.model_id = c.model_id AND a.dataset = c.dataset
"""

AUC_BY_SEGMENT_SQL = """
WITH b AS (SELECT p.model_id, upper(trim(c.segment)) AS segment, p.label, p.score FROM predictions p
           JOIN customer_accounts c USING (customer_id)
           WHERE p.task = 'binary' AND p.dataset = 'test' AND p.label IS NOT NULL AND p.score IS NOT NULL
             AND c.segment IS NOT NULL)
, r AS (SELECT model_id, segment, label,
               (2 * rank() OVER w + count(*) OVER (PARTITION BY model_id, segment, score) - 1) / 2.0 AS rk
        FROM b WINDOW w AS (PARTITION BY model_id, segment ORDER BY score))
, a AS (SELECT model_id, segment, count(*) AS n, count(*) FILTER (WHERE label = 1) AS p,
               count(*) FILTER (WHERE label <> 1) AS q, sum(rk) FILTER (WHERE label = 1) AS rs
        FROM r GROUP BY model_id, segment)
SELECT model_id, segment, n, p AS positives,
       CASE WHEN p > 0 AND q > 0 THEN (rs - p * (p + 1) / 2.0) / (p * q) END AS auc FROM a
"""

ROC_CURVE_SQL = """
WITH b AS (SELECT model_id, label, score FROM predictions
           WHERE task = 'binary' AND dataset = 'test' AND label IS NOT NULL AND score IS NOT NULL)
, s AS (SELECT DISTINCT model_id, score FROM b)
SELECT s.model_id, s.score,
       CASE WHEN (SELECT count(*) FROM b WHERE b.model_id = s.model_id AND label <> 1) > 0 THEN
         (SELECT count(*) FROM b WHERE b.model_id = s.model_id AND label <> 1 AND b.score >= s.score)
         / (SELECT count(*) FROM b WHERE b.model_id = s.model_id AND label <> 1) END AS fpr,
       CASE WHEN (SELECT count(*) FROM b WHERE b.model_id = s.model_id AND label = 1) > 0 THEN
         (SELECT count(*) FROM b WHERE b.model_id = s.model_id AND label = 1 AND b.score >= s.score)
         / (SELECT count(*) FROM b WHERE b.model_id = s.model_id AND label = 1) END AS tpr
FROM s
"""

CONFUSION_MATRIX_SQL = """
WITH b AS (SELECT model_id, task, label, pred_label FROM predictions
           WHERE task IN ('binary', 'multiclass') AND label IS NOT NULL AND pred_label IS NOT NULL)
, cls AS (SELECT DISTINCT model_id, task, label AS c FROM b UNION SELECT DISTINCT model_id, task, pred_label FROM b)
SELECT t.model_id, t.task, CAST(t.c AS INTEGER) AS truth, CAST(p.c AS INTEGER) AS predicted,
       (SELECT count(*) FROM b WHERE b.model_id = t.model_id AND b.task = t.task
          AND b.label = t.c AND b.pred_label = p.c) AS n
FROM cls t JOIN cls p ON p.model_id = t.model_id AND p.task = t.task
"""

LOSS_METRICS_SQL = """
SELECT model_id,
       avg(CASE WHEN task = 'binary' AND label IS NOT NULL AND score IS NOT NULL AND NOT starts_with(model_id, 'svm_')
                THEN -(label * ln(least(greatest(score, 1e-12), 1 - 1e-12))
                       + (1 - label) * ln(1 - least(greatest(score, 1e-12), 1 - 1e-12))) END) AS bce,
       avg(CASE WHEN task = 'multiclass' AND label IS NOT NULL AND class_scores[label + 1] IS NOT NULL
                THEN -ln(least(greatest(class_scores[label + 1], 1e-12), 1 - 1e-12)) END) AS cross_entropy,
       avg(CASE WHEN task = 'regression' AND target IS NOT NULL AND estimate IS NOT NULL
                THEN (target - estimate) * (target - estimate) END) AS mse
FROM predictions GROUP BY model_id
"""

HINGE_LOSS_SQL = """
SELECT model_id, dataset, count(*) AS n,
       avg(greatest(0, 1 - CASE WHEN label = 1 THEN 1 ELSE -1 END * score)) AS mean_hinge,
       count(*) FILTER (WHERE CASE WHEN label = 1 THEN 1 ELSE -1 END * score <= 1) AS n_violations
FROM predictions WHERE task = 'binary' AND starts_with(model_id, 'svm_') AND label IS NOT NULL AND score IS NOT NULL
GROUP BY model_id, dataset
"""

EVALUATE_REGRESSION_SQL = """
WITH r AS (SELECT model_id, dataset, count(*) AS n, sqrt(avg(power(target - estimate, 2))) AS rmse,
                  CASE WHEN var_pop(target) > 0 AND var_pop(estimate) > 0 THEN power(corr(target, estimate), 2) END AS rsq,
                  CASE WHEN var_pop(target) > 0 THEN 1 - sum(power(target - estimate, 2)) / (var_pop(target) * count(*)) END AS r2
           FROM predictions WHERE task = 'regression' AND target IS NOT NULL AND estimate IS NOT NULL
           GROUP BY model_id, dataset)
SELECT model_id, dataset, metric, value, n FROM r
UNPIVOT INCLUDE NULLS (value FOR metric IN (rmse, rsq, r2))
"""

HOLDOUT_REPORT_SQL = """
WITH b AS (SELECT * FROM predictions WHERE task = 'binary' AND label IS NOT NULL)
, acc AS (SELECT model_id,
                 CASE WHEN count(*) FILTER (WHERE dataset = 'test') > 0 THEN
                   count(*) FILTER (WHERE dataset = 'test' AND pred_label = label) / count(*) FILTER (WHERE dataset = 'test') END AS test_accuracy,
                 CASE WHEN count(*) FILTER (WHERE dataset = 'train') > 0 THEN
                   count(*) FILTER (WHERE dataset = 'train' AND pred_label = label) / count(*) FILTER (WHERE dataset = 'train') END AS train_accuracy
          FROM b GROUP BY model_id)
, r AS (SELECT model_id, label, (2 * rank() OVER w + count(*) OVER (PARTITION BY model_id, score) - 1) / 2.0 AS rk
        FROM b WHERE dataset = 'test' AND score IS NOT NULL WINDOW w AS (PARTITION BY model_id ORDER BY score))
, a AS (SELECT model_id, CASE WHEN count(*) FILTER (WHERE label = 1) > 0 AND count(*) FILTER (WHERE label <> 1) > 0 THEN
          (sum(rk) FILTER (WHERE label = 1) - count(*) FILTER (WHERE label = 1) * (count(*) FILTER (WHERE label = 1) + 1) / 2.0)
          / (count(*) FILTER (WHERE label = 1) * count(*) FILTER (WHERE label <> 1)) END AS test_auc
        FROM r GROUP BY model_id)
SELECT acc.model_id, test_accuracy, train_accuracy, train_accuracy - test_accuracy AS gap, test_auc,
       coalesce(row_number() OVER (ORDER BY test_auc DESC NULLS LAST, acc.model_id) = 1 AND test_auc IS NOT NULL, false) AS chosen
FROM acc LEFT JOIN a USING (model_id)
"""

ROC_AUC_OVR_SQL = """
WITH b AS (SELECT model_id, label, class_scores FROM predictions
           WHERE task = 'multiclass' AND label IS NOT NULL AND len(class_scores) = 3)
, e AS (SELECT model_id, label, c, class_scores[c + 1] AS s FROM b, range(0, 3) t(c))
, r AS (SELECT model_id, c, label = c AS pos,
               (2 * rank() OVER w + count(*) OVER (PARTITION BY model_id, c, s) - 1) / 2.0 AS rk
        FROM e WINDOW w AS (PARTITION BY model_id, c ORDER BY s))
, a AS (SELECT model_id, c, count(*) AS n, count(*) FILTER (WHERE pos) AS p, count(*) FILTER (WHERE NOT pos) AS q,
               sum(rk) FILTER (WHERE pos) AS rs FROM r GROUP BY model_id, c)
, au AS (SELECT model_id, c, n, CASE WHEN p > 0 AND q > 0 THEN (rs - p * (p + 1) / 2.0) / (p * q) END AS auc FROM a)
SELECT model_id, max(n) AS n, max(auc) FILTER (WHERE c = 0) AS auc_0, max(auc) FILTER (WHERE c = 1) AS auc_1,
       max(auc) FILTER (WHERE c = 2) AS auc_2, avg(auc) AS auc_ovr
FROM au GROUP BY model_id
"""
