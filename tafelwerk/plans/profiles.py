"""Summary bundles of one customer measure against one or two categories.

A bundle is the set of tables a two- or three-variable summary chart shows,
returned as one long table: ``section`` names the part (group statistics,
histogram, box, binned counts), ``facet`` the category it is split by,
``level`` the category level, ``item`` the bin or box position and
``stat``/``value`` the number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tafelwerk.operators.charts import box_numbers, equal_width_bin
from tafelwerk.operators.moments import exact_quantiles, profile_from_counts, value_counts
from tafelwerk.operators.records import attach
from tafelwerk.plans.customers import accounts, top_levels

LONG = ["section", "facet", "level", "item", "stat", "value"]


def _melt(df: DataFrame, section: str, facet: str, level: str, item, stats: list[str]) -> DataFrame:
    rows = F.array(*[F.struct(F.lit(s).alias("stat"), F.col(s).cast("double").alias("value"))
                     for s in stats])
    item_col = item if not isinstance(item, str) else F.col(item)
    return df.select(F.lit(section).alias("section"), F.lit(facet).alias("facet"),
                     F.col(level).cast("string").alias("level"),
                     item_col.cast("int").alias("item"), F.inline(rows)).select(*LONG)


def _group_stats(df: DataFrame, measure: str, cat: str) -> DataFrame:
    prof = profile_from_counts(value_counts(df, measure, [cat]), [cat],
                               {"q1": 0.25, "median": 0.5, "q3": 0.75})
    return _melt(prof, "group_stats", cat, cat, F.lit(0),
                 ["n", "mean", "sd_sample", "min", "q1", "median", "q3", "max"])


def _histograms(df: DataFrame, measure: str, cat: str, bins: int = 20) -> DataFrame:
    rng = df.agg(F.min(measure).cast("double").alias("lo0"), F.max(measure).cast("double").alias("hi0"))
    b = attach(df, rng).withColumn("bin", equal_width_bin(F.col(measure).cast("double"),
                                                          F.col("lo0"), F.col("hi0"), bins))
    counts = b.groupBy(cat, "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = df.select(cat).distinct().withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
    full = attach(grid.join(counts, [cat, "bin"], "left"), rng)
    w = (F.col("hi0") - F.col("lo0")) / bins
    full = full.select(cat, "bin", F.coalesce("count", F.lit(0)).alias("count"),
                       (F.col("lo0") + (F.col("bin") - 1) * w).alias("lo"),
                       (F.col("lo0") + F.col("bin") * w).alias("hi"))
    return _melt(full, "histogram", cat, cat, "bin", ["lo", "hi", "count"])


def _boxes(df: DataFrame, measure: str, cat: str, each_side: int = 5) -> DataFrame:
    vc = value_counts(df, measure, [cat])
    box = box_numbers(vc, [cat])
    up = Window.orderBy(F.col("mean").asc(), cat)
    down = Window.orderBy(F.col("mean").desc(), cat)
    r = (box.withColumn("_lo", F.row_number().over(up)).withColumn("_hi", F.row_number().over(down))
         .withColumn("_k", F.count(F.lit(1)).over(Window.partitionBy())))
    kept = r.where((F.col("_k") <= 2 * each_side) | (F.col("_lo") <= each_side)
                   | (F.col("_hi") <= each_side)).withColumn("order", F.row_number().over(up))
    return _melt(kept, "box", cat, cat, "order",
                 ["n", "mean", "q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers"])


def _binned(df: DataFrame, measure: str, cat: str, bins: int = 5) -> DataFrame:
    vc = value_counts(df, measure)
    qs = exact_quantiles(vc, [], {f"b{i}": i / bins for i in range(bins + 1)})
    breaks = qs.select(F.array_distinct(F.array(*[F.col(f"b{i}") for i in range(bins + 1)]))
                       .alias("breaks"))
    x = attach(df.select(cat, F.col(measure).cast("double").alias("v")), breaks)
    upper = F.slice("breaks", 2, F.size("breaks") - 1)
    x = x.withColumn("bin", F.size(F.filter(upper, lambda b: b < F.col("v"))) + 1)
    counts = x.groupBy(cat, "bin").agg(F.count(F.lit(1)).alias("count"))
    return _melt(counts, "binned", cat, cat, "bin", ["count"])


def two_variable_profile(spark: SparkSession, data_dir: str, measure: str = "annual_revenue",
                         category: str = "segment") -> DataFrame:
    """Group statistics, shared-bin histograms, boxes ordered by mean (five
    lowest and highest when over ten levels) and equal-frequency binned counts."""
    df = accounts(spark, data_dir).where(F.col(measure).isNotNull() & F.col(category).isNotNull())
    parts = [_group_stats(df, measure, category), _histograms(df, measure, category),
             _boxes(df, measure, category), _binned(df, measure, category)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def three_variable_profile(spark: SparkSession, data_dir: str, measure: str = "annual_revenue",
                           first: str = "region", second: str = "segment", top: int = 10) -> DataFrame:
    """Faceted histograms and boxes of one measure by each of two categories,
    each keeping its ten most frequent levels (all filters applied together)."""
    df = accounts(spark, data_dir).where(F.col(measure).isNotNull() & F.col(first).isNotNull()
                                         & F.col(second).isNotNull())
    kept = (df.join(F.broadcast(top_levels(df, first, top)), first, "left_semi")
            .join(F.broadcast(top_levels(df, second, top)), second, "left_semi"))
    parts = []
    for cat in (first, second):
        parts += [_histograms(kept, measure, cat), _boxes(kept, measure, cat)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
