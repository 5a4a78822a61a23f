"""Descriptive profiles of one column, optionally per group.

* :func:`numeric_summary` — counts, smallest mode, quartiles, mean, extremes,
  sample sd, fences at 1.5 IQR, skewness g1 and kurtosis (g2 + 3, the
  summary's convention, plus excess g2) with shape labels.
* :func:`numeric_summary_rounded` — the rounded convention: quartiles to one
  place before IQR and fences, mean, sd and the b1/b2 moments to two places
  (half to even), every mode, labels from the rounded values.
* :func:`frequency_table` — counts per value with percents of the valid rows
  (rounded half to even, computed before any top-n cut), ranks and the
  column's total, valid, missing and distinct counts.

All three are built on value counts, so heavily tied columns are profiled
from a much smaller table and a hot group is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tafelwerk.operators.moments import (kurtosis_b2, kurtosis_g2, profile_from_counts,
                                         skewness_b1, skewness_g1, value_counts)
from tafelwerk.operators.records import attach, join_null_safe


def _value(df: DataFrame, value: str) -> Column:
    """The column as double with NaN read as missing."""
    dtype = dict(df.dtypes)[value]
    v = F.col(value).cast("double")
    return F.nanvl(v, F.lit(None).cast("double")) if dtype in ("double", "float") else v


def numeric_summary(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Numeric profile of ``value`` per group (NaN counts as missing)."""
    by = list(by)
    # One pass over the input: value counts with a null row per group give
    # both the row counts and every statistic.
    vc = value_counts(df.select(*by, _value(df, value).alias("_x")), "_x", by, with_nulls=True)
    counts = vc.groupBy(*by).agg(F.sum("cnt").alias("n_total"),
                                 F.sum(F.when(F.col("v").isNotNull(), F.col("cnt"))).alias("_nv"))
    counts = counts.withColumn("n_valid", F.coalesce("_nv", F.lit(0)).cast("bigint")).drop("_nv")
    prof = profile_from_counts(vc.where(F.col("v").isNotNull()), by,
                               {"q1": 0.25, "median": 0.5, "q3": 0.75})
    out = join_null_safe(counts, prof, by, "left")
    iqr = F.col("q3") - F.col("q1")
    g1 = skewness_g1(F.col("m2"), F.col("m3"))
    g2 = kurtosis_g2(F.col("m2"), F.col("m4"))
    out = out.select(
        *by, "n_total", "n_valid", (F.col("n_total") - F.col("n_valid")).alias("n_missing"),
        "mode", "median", "mean", "min", "max", F.col("sd_sample").alias("sd"), "q1", "q3",
        iqr.alias("iqr"), (F.col("q1") - 1.5 * iqr).alias("fence_low"),
        (F.col("q3") + 1.5 * iqr).alias("fence_high"), g1.alias("skewness"),
        (g2 + 3).alias("kurtosis"), g2.alias("excess_kurtosis"))
    return out.withColumn(
        "skew_label", F.when(F.col("skewness") > 0, "right").when(F.col("skewness") < 0, "left")
        .when(F.col("skewness") == 0, "symmetric")).withColumn(
        "kurtosis_label", F.when(F.col("kurtosis") > 3, "leptokurtic")
        .when(F.col("kurtosis").isNotNull(), "platykurtic"))


def numeric_summary_rounded(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Numeric profile of ``value`` per group in the rounded convention."""
    by = list(by)
    every = value_counts(df.select(*by, _value(df, value).alias("_x")), "_x", by, with_nulls=True)
    groups = every.groupBy(*by).agg(
        F.sum("cnt").alias("n"),
        F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("cnt"))), F.lit(0)).cast("bigint")
        .alias("n_missing"))
    vc = every.where(F.col("v").isNotNull())
    prof = profile_from_counts(vc, by, {"median": 0.5, "_q1": 0.25, "_q3": 0.75})
    top = vc.groupBy(*by).agg(F.max("cnt").alias("_top"))
    modes = (join_null_safe(vc, top, by).where(F.col("cnt") == F.col("_top"))
             .groupBy(*by).agg(F.sort_array(F.collect_list(F.col("v"))).alias("modes")))
    nv = prof["n"].cast("double")
    prof = prof.select(
        *by, "median", F.bround("_q1", 1).alias("q1"), F.bround("_q3", 1).alias("q3"),
        F.bround("mean", 2).alias("mean"), F.bround("sd_sample", 2).alias("sd"),
        F.bround(skewness_b1(skewness_g1(F.col("m2"), F.col("m3")), nv), 2).alias("skewness"),
        F.bround(kurtosis_b2(kurtosis_g2(F.col("m2"), F.col("m4")), nv), 2).alias("kurtosis"))
    out = join_null_safe(groups, join_null_safe(prof, modes, by), by, "left")
    iqr = F.col("q3") - F.col("q1")

    def sign(c: str, pos: str, neg: str) -> Column:
        return (F.when(F.col(c) > 0, pos).when(F.col(c) < 0, neg)
                .when(F.col(c) == 0, "none"))
    return out.select(*by, "n", "n_missing", "median", "q1", "q3", iqr.alias("iqr"),
                      (F.col("q1") - 1.5 * iqr).alias("fence_low"),
                      (F.col("q3") + 1.5 * iqr).alias("fence_high"), "mean", "sd", "skewness",
                      "kurtosis", "modes", sign("skewness", "right", "left").alias("skew_label"),
                      sign("kurtosis", "peaked", "flat").alias("kurtosis_label"))


def frequency_table(df: DataFrame, column: str, by: Sequence[str] = (), top_n: int | None = None,
                    digits: int = 2) -> DataFrame:
    """(by..., value, n, percent, rank, n_total, n_valid, n_missing,
    n_distinct); rank by count descending, ties by value."""
    by = list(by)
    counts = (df.where(F.col(column).isNotNull()).groupBy(*by, F.col(column).alias("value"))
              .agg(F.count(F.lit(1)).alias("n")))
    totals = df.groupBy(*by).agg(F.count(F.lit(1)).alias("n_total"),
                                 F.count(column).alias("n_valid"))
    distinct = counts.groupBy(*by).agg(F.count(F.lit(1)).alias("n_distinct"))
    x = attach(attach(counts, totals, by), distinct, by)
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(F.col("n").desc(), "value"))
    out = x.select(*by, "value", "n",
                   F.bround(100.0 * F.col("n") / F.col("n_valid"), digits).alias("percent"),
                   rank.cast("int").alias("rank"), "n_total", "n_valid",
                   (F.col("n_total") - F.col("n_valid")).alias("n_missing"), "n_distinct")
    return out.where(F.col("rank") <= top_n) if top_n is not None else out
