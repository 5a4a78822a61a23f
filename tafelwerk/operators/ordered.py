"""Running totals over an ordered numeric key without a single-task window.

A window ordered over a whole table (or over one hot group) runs in one task.
``prefix_totals`` splits each group's key range into buckets at approximate
quantiles, runs the running sum inside each bucket in parallel, adds the
totals of all earlier buckets (a tiny table of buckets) and so gets exact
"sum over strictly smaller keys" values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tafelwerk.operators.records import attach, join_null_safe
from tafelwerk.session import materialize

DEFAULT_BUCKETS = 64


def prefix_totals(df: DataFrame, by: Sequence[str], order: str, cols: Sequence[str],
                  n_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add ``<c>_before`` = sum of ``c`` over rows of the same group whose
    ``order`` value is strictly smaller.

    ``df`` must hold at most one row per (by, order): aggregate value counts
    first. ``order`` must be numeric and non-null.
    """
    by = list(by)
    probs = [i / n_buckets for i in range(1, n_buckets)]
    approx = F.percentile_approx(F.col(order).cast("double"), probs, 10000)
    if by:
        splits = df.groupBy(*by).agg(approx.alias("_splits"))
        x = join_null_safe(df, splits, by)
    else:
        x = attach(df, df.agg(approx.alias("_splits")))
    x = x.withColumn(
        "_bucket",
        F.size(F.filter("_splits", lambda s: s < F.col(order).cast("double")))).drop("_splits")
    w_in = (Window.partitionBy(*by, "_bucket").orderBy(order)
            .rowsBetween(Window.unboundedPreceding, -1))
    for c in cols:
        x = x.withColumn(f"_{c}_in", F.coalesce(F.sum(c).over(w_in), F.lit(0)))
    totals = x.groupBy(*by, "_bucket").agg(*[F.sum(c).alias(f"_{c}_bt") for c in cols])
    w_b = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*by, "_bucket", *[
        F.coalesce(F.sum(f"_{c}_bt").over(w_b), F.lit(0)).alias(f"_{c}_off") for c in cols])
    x = join_null_safe(x, totals, by + ["_bucket"])
    for c in cols:
        x = x.withColumn(f"{c}_before", F.col(f"_{c}_off") + F.col(f"_{c}_in"))
    return x.drop("_bucket", *[f"_{c}_in" for c in cols], *[f"_{c}_off" for c in cols])


def previous_row(df: DataFrame, by: Sequence[str], order: Sequence[str], carry: Sequence[str],
                 n_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add ``prev_<c>`` for each ``carry`` column: the value in the previous
    row of the same group in ``order`` (the first order column numeric or a
    timestamp; the order columns together unique within a group).

    Rows are bucketed at approximate quantiles of the first order column per
    group; ``lag`` runs inside each bucket, and the first row of a bucket
    takes the last row of the nearest earlier non-empty bucket from a small
    per-bucket table. A group holding a large share of all rows is therefore
    spread over many tasks."""
    by, order, carry = list(by), list(order), list(carry)
    key = F.col(order[0])
    if dict(df.dtypes)[order[0]].startswith("timestamp"):
        key = F.unix_micros(key.cast("timestamp"))
    x = df.withColumn("_key", key.cast("double"))
    probs = [i / n_buckets for i in range(1, n_buckets)]
    splits = x.groupBy(*by).agg(F.percentile_approx("_key", probs, 10000).alias("_splits"))
    x = join_null_safe(x, splits, by)
    x = x.withColumn("_bucket", F.size(F.filter("_splits", lambda s: s < F.col("_key")))).drop(
        "_splits")
    w = Window.partitionBy(*by, "_bucket").orderBy(*order)
    for c in carry:
        x = x.withColumn(f"_lag_{c}", F.lag(c).over(w))
    x = x.withColumn("_first", F.row_number().over(w) == 1)
    ordering = F.struct(*[F.col(o) for o in order])
    last = x.groupBy(*by, "_bucket").agg(
        F.max_by(F.struct(*[F.col(c).alias(c) for c in carry]), ordering).alias("_last"))
    wb = Window.partitionBy(*by).orderBy("_bucket")
    last = last.select(*by, "_bucket", F.lag("_last").over(wb).alias("_before"))
    x = join_null_safe(x, last, by + ["_bucket"])
    for c in carry:
        x = x.withColumn(f"prev_{c}", F.when(F.col("_first"), F.col("_before")[c])
                         .otherwise(F.col(f"_lag_{c}")))
    return x.drop("_key", "_bucket", "_first", "_before", *[f"_lag_{c}" for c in carry])


def positions(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Add ``name`` = position from 1 in ``order``, whose columns together identify a row.

    Rows are split into ordered ranges of the whole key, so equal values of its first
    column spread too; each range is numbered by itself behind the rows of earlier ones."""
    x = materialize(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = x.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows")).select(
        "_range", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return attach(x.withColumn(name, within), before, ["_range"]).withColumn(
        name, F.col(name) + F.col("_before")).drop("_range", "_before")
