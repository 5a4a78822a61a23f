"""Model evaluation from tables of predictions.

The exact ROC AUC (ties count one half) equals the Mann-Whitney statistic. It
is computed from per-score class counts: for each distinct score, the
negatives with a strictly lower score come from
:func:`tafelwerk.operators.ordered.prefix_totals`, so no group is sorted in a
single task and no pairs of rows are formed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Model
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tafelwerk.operators.ordered import prefix_totals


def score_counts(df: DataFrame, by: Sequence[str], positive: Column, score: Column) -> DataFrame:
    """(by..., score, pos, neg) class counts per distinct score."""
    return (df.select(*by, positive.alias("_pos"), score.cast("double").alias("score"))
            .groupBy(*by, "score")
            .agg(F.count_if(F.col("_pos")).alias("pos"), F.count_if(~F.col("_pos")).alias("neg")))


def auc(df: DataFrame, by: Sequence[str], positive: Column, score: Column) -> DataFrame:
    """(by..., n, positives, auc): probability that a random positive
    outscores a random negative, ties one half; null without both classes."""
    by = list(by)
    ranked = prefix_totals(score_counts(df, by, positive, score), by, "score", ["neg"])
    g = ranked.groupBy(*by).agg(
        F.sum("pos").alias("P"), F.sum("neg").alias("N"),
        F.sum(F.col("pos") * (F.col("neg_before") + 0.5 * F.col("neg"))).alias("U"))
    value = F.when((F.col("P") > 0) & (F.col("N") > 0),
                   F.col("U") / (F.col("P").cast("double") * F.col("N")))
    return g.select(*by, (F.col("P") + F.col("N")).alias("n"), F.col("P").alias("positives"),
                    value.alias("auc"))


def roc_points(df: DataFrame, by: Sequence[str], positive: Column, score: Column) -> DataFrame:
    """(by..., score, fpr, tpr) at every distinct score: the shares of
    negatives and positives scoring at least that score."""
    by = list(by)
    ranked = prefix_totals(score_counts(df, by, positive, score), by, "score", ["pos", "neg"])
    from pyspark.sql import Window
    w = Window.partitionBy(*by)
    P = F.sum("pos").over(w)
    N = F.sum("neg").over(w)
    return ranked.select(*by, "score",
                         F.try_divide((N - F.col("neg_before")).cast("double"), N).alias("fpr"),
                         F.try_divide((P - F.col("pos_before")).cast("double"), P).alias("tpr"))


def binary_counts(label: Column, pred: Column) -> list[Column]:
    """tp, fp, tn, fn aggregates with 1 as the positive class."""
    return [F.count_if((label == 1) & (pred == 1)).alias("tp"),
            F.count_if((label == 0) & (pred == 1)).alias("fp"),
            F.count_if((label == 0) & (pred == 0)).alias("tn"),
            F.count_if((label == 1) & (pred == 0)).alias("fn")]


def binary_metrics(tp: Column, fp: Column, tn: Column, fn: Column, n: Column) -> dict[str, Column]:
    tp, fp, tn, fn = [c.cast("double") for c in (tp, fp, tn, fn)]
    f1 = F.try_divide(2 * tp, 2 * tp + fp + fn)
    f1_neg = F.try_divide(2 * tn, 2 * tn + fn + fp)
    denom = (tp + fp) * (tp + fn) * (tn + fp) * (tn + fn)
    return {
        "accuracy": F.try_divide(tp + tn, n.cast("double")),
        "f1": f1,
        "f1_macro": (f1 + f1_neg) / 2,
        "mcc": F.when(denom > 0, (tp * tn - fp * fn) / F.sqrt(denom)),
    }


def regression_quality(model: Model, data: DataFrame, target: str, by: Sequence[str] = ()) -> DataFrame:
    """(by..., metric, n, value) of any fitted regression model on ``data``: `rmse` and
    `rsq`, the squared correlation of true and estimated values, null if either is constant."""
    t, e = F.col(target), F.col(model.getPredictionCol())
    g = model.transform(data).groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.sqrt(F.avg((t - e) * (t - e))).alias("_rmse"),
        F.try_divide(F.regr_sxy(t, e), F.sqrt(F.regr_sxx(t, e) * F.regr_syy(t, e))).alias("_r"))
    metrics = F.array(F.struct(F.lit("rmse").alias("metric"), F.col("_rmse").alias("value")),
                      F.struct(F.lit("rsq").alias("metric"), (F.col("_r") * F.col("_r")).alias("value")))
    return g.select(*by, "n", F.inline(metrics)).select(*by, "metric", "n", "value")
