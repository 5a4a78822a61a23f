"""Grouped, across-column, per-row and pooled aggregates."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tafelwerk.operators.moments import exact_quantiles, value_counts
from tafelwerk.operators.prepare import numeric_columns
from tafelwerk.operators.records import attach

# Named aggregate functions usable in summarise_across (quantiles come from
# tafelwerk.operators.moments.exact_quantiles, which bounds per-task memory).
AGGREGATES: dict[str, Callable[[Column], Column]] = {
    "n": F.count,
    "sum": F.sum,
    "mean": F.avg,
    "min": F.min,
    "max": F.max,
    "sd": F.stddev_samp,
    "missing": lambda c: F.count_if(c.isNull()),
}


def group_count(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows per group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def summarise_across(df: DataFrame, by: Sequence[str], funcs: Sequence[str],
                     cols: Sequence[str] | None = None) -> DataFrame:
    """Apply several named functions to every chosen column (all numeric
    columns by default) in one aggregate; output columns are col_func."""
    cols = list(cols) if cols else [c for c in numeric_columns(df) if c not in by]
    return df.groupBy(*by).agg(*[AGGREGATES[f](F.col(c)).alias(f"{c}_{f}")
                                 for c in cols for f in funcs])


def row_stats(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Per row, across ``cols`` (nulls skipped): count, sum, min, max, mean,
    median, sample sd. Array expressions only; no shuffle."""
    arr = F.array_compact(F.array(*[F.col(c).cast("double") for c in cols]))
    n = F.size(arr)
    total = F.aggregate(arr, F.lit(0.0), lambda a, v: a + v)
    mean = total / n
    srt = F.array_sort(arr)
    mid = F.when(n % 2 == 1, F.element_at(srt, (n / 2 + 0.5).cast("int")))
    median = F.when(n > 0, F.coalesce(mid, (F.element_at(srt, (n / 2).cast("int"))
                                            + F.element_at(srt, (n / 2 + 1).cast("int"))) / 2))
    ss = F.aggregate(arr, F.lit(0.0), lambda a, v: a + (v - mean) * (v - mean))
    return df.select(*keep, n.alias("n"), F.when(n > 0, total).alias("sum"),
                     F.array_min(arr).alias("min"), F.array_max(arr).alias("max"),
                     F.when(n > 0, mean).alias("mean"), median.alias("median"),
                     F.when(n > 1, F.sqrt(ss / (n - 1))).alias("sd"))


def pooled_stats(df: DataFrame, cols: Sequence[str], quantiles: Mapping[str, float] | None = None,
                 skip_missing: bool = True) -> DataFrame:
    """One set of statistics over every cell of ``cols``. With
    ``skip_missing=False`` the quantiles are null when any cell is null (the
    plain, non-nan-aware convention)."""
    quantiles = dict(quantiles or {"median": 0.5})
    long = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).unpivot(
        [], list(cols), "column_name", "v")
    aggs = [F.count("v").alias("n"), F.count_if(F.col("v").isNull()).alias("n_missing"),
            F.avg("v").alias("mean"), F.min("v").alias("min"), F.max("v").alias("max")]
    out = attach(long.agg(*aggs), exact_quantiles(value_counts(long, "v"), [], quantiles))
    if not skip_missing:
        out = out.withColumns({name: F.when(F.col("n_missing") == 0, F.col(name))
                               for name in quantiles})
    return out
