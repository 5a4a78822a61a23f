"""Correlation and association measures as aggregates.

Pearson statistics come from Spark's numerically stable ``regr_*`` central
moment aggregates and ``try_divide``, so a constant column gives null rather
than an error. Rank statistics never sort rows in one task: they work on value
counts and on :func:`tafelwerk.operators.ordered.prefix_totals`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tafelwerk.functions.stats import nan_safe, normal_cdf, t_two_sided_p
from tafelwerk.operators.ordered import prefix_totals
from tafelwerk.operators.records import attach


def pearson_r(y: Column, x: Column) -> Column:
    """Pearson correlation over rows where both are non-null (an aggregate)."""
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def t_statistic(r: Column, n: Column) -> Column:
    """t = r sqrt((n-2)/(1-r^2)); null when |r| = 1 or n <= 2."""
    return F.when((F.abs(r) < 1) & (n > 2), r * F.sqrt((n - 2) / (1 - r * r)))


def t_test_p(t: Column, df: Column) -> Column:
    """Two-sided p-value of a t statistic (computed on aggregated rows)."""
    return nan_safe(t_two_sided_p(t.cast("double"), df.cast("double")))


def average_ranks(vc: DataFrame, col: str, weight: str, rank_col: str) -> DataFrame:
    """(col, rank_col): mean 1-based rank of every distinct value of ``col``,
    given one row per value with its row count in ``weight`` (ties share the
    mean of their ranks)."""
    ranked = prefix_totals(vc, [], col, [weight])
    return ranked.select(
        col, (F.col(f"{weight}_before") + (F.col(weight) + 1) / 2.0).alias(rank_col))


def spearman(df: DataFrame, x: str, y: str) -> DataFrame:
    """One row: n, rho (Pearson correlation of average ranks), t and p.
    Works on (x, y) pair counts; ranks come from value counts."""
    pairs = (df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
             .groupBy(x, y).agg(F.count(F.lit(1)).alias("w")))
    rx = average_ranks(pairs.groupBy(x).agg(F.sum("w").alias("w")), x, "w", "rx")
    ry = average_ranks(pairs.groupBy(y).agg(F.sum("w").alias("w")), y, "w", "ry")
    joined = pairs.join(rx, x).join(ry, y)
    j = attach(joined, joined.agg(F.sum("w").alias("n")))
    mid = (F.col("n") + 1) / 2.0
    dx, dy = F.col("rx") - mid, F.col("ry") - mid
    s = j.agg(F.first("n").alias("n"), F.sum(F.col("w") * dx * dy).alias("sxy"),
              F.sum(F.col("w") * dx * dx).alias("sxx"), F.sum(F.col("w") * dy * dy).alias("syy"))
    rho = F.try_divide(F.col("sxy"), F.sqrt(F.col("sxx") * F.col("syy")))
    out = s.select(F.col("n").cast("bigint").alias("n"), rho.alias("rho"))
    out = out.withColumn("t", t_statistic(F.col("rho"), F.col("n").cast("double")))
    return out.withColumn("p", t_test_p(F.col("t"), F.col("n") - 2))


def kendall_tau_b(df: DataFrame, x: str, y: str) -> DataFrame:
    """Kendall tau-b with the tie-corrected normal approximation.

    Concordant minus discordant pairs are counted from the (x, y) cell counts
    with two-dimensional running sums: every cell is copied once to each
    higher x level (so x should be the column with fewer levels), and a running sum over y within each target level gives, per cell, the
    rows that are smaller in x and smaller (or larger) in y. No row pairs are
    formed.
    """
    cells = (df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
             .groupBy(x, y).agg(F.count(F.lit(1)).alias("c")))
    levels = cells.agg(F.collect_set(x).alias("_levels"))
    # Source rows: a cell counted for every strictly higher x level.
    sources = attach(cells, levels).select(
        F.explode(F.filter("_levels", lambda t: t > F.col(x))).alias("target"), F.col(y),
        F.col("c").alias("src"), F.lit(0).cast("bigint").alias("tgt"))
    targets = cells.select(F.col(x).alias("target"), F.col(y),
                           F.lit(0).cast("bigint").alias("src"), F.col("c").alias("tgt"))
    both = (sources.unionByName(targets).groupBy("target", y)
            .agg(F.sum("src").alias("src"), F.sum("tgt").alias("tgt")))
    ranked = prefix_totals(both, ["target"], y, ["src"])
    src_total = F.sum("src").over(_by("target"))
    ranked = ranked.withColumn("src_total", src_total)
    below = F.col("src_before")
    above = F.col("src_total") - F.col("src_before") - F.col("src")
    s_part = ranked.agg(F.sum(F.col("tgt").cast("double") * (below - above)).alias("S"))
    tx = cells.groupBy(x).agg(F.sum("c").cast("double").alias("t"))
    uy = cells.groupBy(y).agg(F.sum("c").cast("double").alias("t"))

    def tie_sums(t: DataFrame, tag: str) -> DataFrame:
        v = F.col("t")
        return t.agg(F.sum(v * (v - 1) / 2).alias(f"{tag}1"),
                     F.sum(v * (v - 1) * (2 * v + 5)).alias(f"{tag}v"),
                     F.sum(v * (v - 1) * (v - 2)).alias(f"{tag}3"),
                     F.sum(v * (v - 1)).alias(f"{tag}2"),
                     F.sum(v).alias(f"{tag}n"))

    stats = attach(attach(s_part, tie_sums(tx, "x")), tie_sums(uy, "y"))
    n = F.col("xn")
    n0 = n * (n - 1) / 2
    tau = F.try_divide(F.col("S"), F.sqrt((n0 - F.col("x1")) * (n0 - F.col("y1"))))
    var_s = ((n * (n - 1) * (2 * n + 5) - F.col("xv") - F.col("yv")) / 18
             + F.try_divide(F.col("x3") * F.col("y3"), 9 * n * (n - 1) * (n - 2))
             + F.try_divide(F.col("x2") * F.col("y2"), 2 * n * (n - 1)))
    z = F.try_divide(F.col("S"), F.sqrt(var_s))
    out = stats.select(n.cast("bigint").alias("n"), tau.alias("tau_b"), z.alias("z"))
    phi = nan_safe(normal_cdf(F.col("z")))
    phi_abs = nan_safe(normal_cdf(F.abs(F.col("z"))))
    return out.select("n", "tau_b", "z", (2 * (1 - phi_abs)).alias("p_two"),
                      (1 - phi).alias("p_greater"), phi.alias("p_less"))


def _by(*cols: str):
    from pyspark.sql import Window
    return Window.partitionBy(*cols)


def pair_correlations(df: DataFrame, variables: Sequence[str], by: Sequence[str] = (),
                      ordered: bool = False) -> DataFrame:
    """Long table (by..., var_a, var_b, n, r) with pairwise deletion, all pairs
    in one aggregate. ``ordered`` gives all ordered pairs with the diagonal;
    otherwise var_a comes before var_b in ``variables``."""
    vs = list(variables)
    if ordered:
        pairs = [(a, b) for a in vs for b in vs]
    else:
        pairs = [(a, b) for i, a in enumerate(vs) for b in vs[i + 1:]]
    cols = {c: F.col(c).cast("double") for c in vs}
    aggs = []
    for k, (a, b) in enumerate(pairs):
        aggs += [F.regr_count(cols[a], cols[b]).alias(f"n{k}"),
                 pearson_r(cols[a], cols[b]).alias(f"r{k}")]
    wide = df.groupBy(*by).agg(*aggs)
    rows = F.array(*[F.struct(F.lit(a).alias("var_a"), F.lit(b).alias("var_b"),
                              F.col(f"n{k}").alias("n"), F.col(f"r{k}").alias("r"))
                     for k, (a, b) in enumerate(pairs)])
    return wide.select(*by, F.inline(rows))
