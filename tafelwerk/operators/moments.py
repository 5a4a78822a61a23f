"""Numeric profiles computed from value counts.

Business measures such as delays in whole minutes, horsepower or income in
thousands are heavily tied, so the first step aggregates (group, value) →
count. That aggregate is partial on the map side and shuffled by (group,
value), which spreads even a hot group across many tasks. Everything else —
exact quantiles by linear interpolation (Spark's ``percentile`` with a
frequency column), the smallest mode, min, max, and central moments by a
stable two-pass sum — is computed from that much smaller table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tafelwerk.operators.ordered import prefix_totals
from tafelwerk.session import materialize
from tafelwerk.operators.records import attach, join_null_safe


def value_counts(df: DataFrame, value: Column | str, by: Sequence[str] = (),
                 keep: bool = True, with_nulls: bool = False) -> DataFrame:
    """(by..., v, cnt) for non-null values (and one null row per group with
    ``with_nulls``). With ``keep`` the (small) result is written to the
    checkpoint folder once, so the several statistics derived from it never
    recompute the input's lineage."""
    v = F.col(value) if isinstance(value, str) else value
    x = df.select(*by, v.cast("double").alias("v"))
    if not with_nulls:
        x = x.where(F.col("v").isNotNull())
    vc = x.groupBy(*by, "v").agg(F.count(F.lit(1)).alias("cnt"))
    return materialize(vc) if keep else vc


def exact_quantiles(vc: DataFrame, by: Sequence[str], quantiles: Mapping[str, float]) -> DataFrame:
    """Exact quantiles by linear interpolation at position p(n-1), one column
    per name, from value counts ``(by..., v, cnt)``.

    Bucketed running counts give every distinct value its rank range; the
    values at the two ranks around each position are then picked by partial
    aggregates, so no task holds a whole group."""
    by = list(by)
    sizes = vc.groupBy(*by).agg(F.sum("cnt").alias("_n"))
    x = attach(prefix_totals(vc, by, "v", ["cnt"]), sizes, by)

    def value_at(rank: Column) -> Column:
        held = (rank >= F.col("cnt_before")) & (rank < F.col("cnt_before") + F.col("cnt"))
        return F.max(F.when(held, F.col("v")))
    position = {k: F.lit(float(p)) * (F.col("_n") - 1) for k, p in quantiles.items()}
    ends = x.groupBy(*by).agg(F.max("_n").alias("_n"), *[
        F.struct(value_at(F.floor(h)).alias("lo"), value_at(F.ceil(h)).alias("hi")).alias(k)
        for k, h in position.items()])
    return ends.select(*by, *[
        (F.col(k)["lo"] + (h - F.floor(h)) * (F.col(k)["hi"] - F.col(k)["lo"])).alias(k)
        for k, h in position.items()])


def profile_from_counts(vc: DataFrame, by: Sequence[str] = (),
                        quantiles: Mapping[str, float] | None = None,
                        moments: bool = True) -> DataFrame:
    """Per group: n, sum, mean, min, max, mode, the requested quantiles and,
    with ``moments``, biased central moments m2, m3, m4 plus sd_sample and
    sd_pop. ``vc`` is the output of :func:`value_counts`."""
    by = list(by)
    quantiles = dict(quantiles or {})
    aggs = [
        F.sum("cnt").alias("n"),
        F.sum(F.col("v") * F.col("cnt")).alias("sum"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
        F.min_by("v", F.struct(-F.col("cnt"), F.col("v"))).alias("mode"),
    ]
    first = vc.groupBy(*by).agg(*aggs).withColumn("mean", F.col("sum") / F.col("n"))
    if quantiles:
        first = attach(first, exact_quantiles(vc, by, quantiles), by)
    if not moments:
        return first
    centred = attach(vc, first.select(*by, "mean"), by)
    d = F.col("v") - F.col("mean")
    second = centred.groupBy(*by).agg(
        (F.sum(d * d * F.col("cnt"))).alias("_s2"),
        (F.sum(d * d * d * F.col("cnt"))).alias("_s3"),
        (F.sum(d * d * d * d * F.col("cnt"))).alias("_s4"))
    out = attach(first, second, by)
    n = F.col("n")
    return (out
            .withColumn("m2", F.col("_s2") / n)
            .withColumn("m3", F.col("_s3") / n)
            .withColumn("m4", F.col("_s4") / n)
            .withColumn("sd_pop", F.sqrt(F.col("m2")))
            .withColumn("sd_sample", F.when(n >= 2, F.sqrt(F.col("_s2") / (n - 1))))
            .drop("_s2", "_s3", "_s4"))


def skewness_g1(m2: Column, m3: Column) -> Column:
    return F.when(m2 > 0, m3 / F.pow(m2, 1.5))


def kurtosis_g2(m2: Column, m4: Column) -> Column:
    return F.when(m2 > 0, m4 / (m2 * m2) - 3.0)


def skewness_G1(g1: Column, n: Column) -> Column:
    """Adjusted Fisher-Pearson skewness (spreadsheet and pandas convention)."""
    return F.when(n > 2, g1 * F.sqrt(n * (n - 1)) / (n - 2))


def kurtosis_G2(g2: Column, n: Column) -> Column:
    """Sample excess kurtosis with the small-sample correction."""
    return F.when(n > 3, ((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3)))


def skewness_b1(g1: Column, n: Column) -> Column:
    return g1 * F.pow((n - 1) / n, 1.5)


def kurtosis_b2(g2: Column, n: Column) -> Column:
    return (g2 + 3) * F.pow(1 - 1 / n, 2) - 3
