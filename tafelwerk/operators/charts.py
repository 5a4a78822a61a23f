"""The numbers behind common statistical charts: bins, boxes, stars."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tafelwerk.operators.moments import profile_from_counts
from tafelwerk.operators.records import attach


def equal_width_bin(v: Column, lo: Column, hi: Column, k) -> Column:
    """Bin 1..k of ``v`` over [lo, hi] in k equal-width bins; bin i holds
    lo_i <= v < hi_i and the last bin also holds ``hi``. The index is checked
    against the same edges a chart would draw, so floating-point rounding
    never puts a value on the wrong side of an edge."""
    k = F.lit(k) if isinstance(k, int) else k
    w = (hi - lo) / k
    raw = F.least(F.greatest(F.floor((v - lo) / w) + 1, F.lit(1)), k)
    b = F.when(w > 0, raw).otherwise(F.lit(1))
    b = (F.when((w > 0) & (b > 1) & (v < lo + (b - 1) * w), b - 1)
         .when((w > 0) & (b < k) & (v >= lo + b * w), b + 1)
         .otherwise(b))
    return F.when(v.isNotNull(), b.cast("int"))


def box_numbers(vc: DataFrame, by: Sequence[str]) -> DataFrame:
    """Quartiles, fences at 1.5 IQR, whiskers at the most extreme observed
    values inside the fences and the outlier count, from value counts."""
    by = list(by)
    prof = profile_from_counts(vc, by, {"q1": 0.25, "median": 0.5, "q3": 0.75}, moments=False)
    iqr = F.col("q3") - F.col("q1")
    prof = (prof.withColumn("iqr", iqr)
            .withColumn("fence_low", F.col("q1") - 1.5 * F.col("iqr"))
            .withColumn("fence_high", F.col("q3") + 1.5 * F.col("iqr")))
    x = attach(vc, prof.select(*by, "fence_low", "fence_high"), by)
    inside = (F.col("v") >= F.col("fence_low")) & (F.col("v") <= F.col("fence_high"))
    whiskers = x.groupBy(*by).agg(
        F.min(F.when(F.col("v") >= F.col("fence_low"), F.col("v"))).alias("whisker_low"),
        F.max(F.when(F.col("v") <= F.col("fence_high"), F.col("v"))).alias("whisker_high"),
        F.coalesce(F.sum(F.when(~inside, F.col("cnt"))), F.lit(0)).cast("bigint")
        .alias("n_outliers"))
    return attach(prof, whiskers, by)


def stars(p: Column) -> Column:
    """Significance stars at 0.001, 0.01 and 0.05."""
    return (F.when(p < 0.001, "***").when(p < 0.01, "**").when(p < 0.05, "*")
            .otherwise(""))
