"""Profiles, charts and association tests over customer accounts.

``customer_accounts`` has one row per customer. Region and segment arrive
with stray blanks and mixed case, so jobs normalise them (region lower case,
segment upper case) before grouping.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tafelwerk.functions.stats import normal_quantile
from tafelwerk.operators.association import (kendall_tau_b, pair_correlations, pearson_r,
                                             spearman, t_statistic, t_test_p)
from tafelwerk.operators.charts import equal_width_bin
from tafelwerk.operators.grid import complete_grid
from tafelwerk.operators.moments import kurtosis_g2, profile_from_counts, value_counts
from tafelwerk.operators.normality import normality_tests
from tafelwerk.operators.ordered import prefix_totals
from tafelwerk.operators.records import attach
from tafelwerk.sources.tables import read_table

MEASURES = ["income", "annual_revenue", "age", "visits"]


def accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """customer_accounts with region trimmed and lower-cased and segment
    trimmed and upper-cased."""
    df = read_table(spark, data_dir, "customer_accounts")
    return (df.withColumn("region", F.lower(F.trim("region")))
            .withColumn("segment", F.upper(F.trim("segment"))))


def top_levels(df: DataFrame, col: str, k: int) -> DataFrame:
    """The k most frequent non-null levels of ``col`` (ties by level); a
    bounded k-row table, safe to broadcast."""
    return (df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
            .orderBy(F.col("_n").desc(), F.col(col)).limit(k).select(col))


def crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region by segment counts with margins (`Sum`) and percentages of the
    grand total, of the row and of the column."""
    df = accounts(spark, data_dir).where(F.col("region").isNotNull()
                                         & F.col("segment").isNotNull())
    counts = df.groupBy("region", "segment").agg(F.count(F.lit(1)).alias("n"))
    cells = complete_grid(counts, ["region"], "segment", {"n": 0})
    cube = (cells.cube("region", "segment").agg(F.sum("n").alias("n"),
                                               F.grouping_id().alias("_g"))
            .withColumn("region", F.when(F.col("_g").bitwiseAND(2) > 0, F.lit("Sum"))
                        .otherwise(F.col("region")))
            .withColumn("segment", F.when(F.col("_g").bitwiseAND(1) > 0, F.lit("Sum"))
                        .otherwise(F.col("segment"))))
    row_total = F.max(F.when(F.col("segment") == "Sum", F.col("n"))).over(
        Window.partitionBy("region"))
    col_total = F.max(F.when(F.col("region") == "Sum", F.col("n"))).over(
        Window.partitionBy("segment"))
    grand = F.max(F.when(F.col("_g") == 3, F.col("n"))).over(Window.partitionBy())
    n = F.col("n").cast("double")
    return cube.select(
        "region", "segment", F.col("n").cast("bigint").alias("n"),
        F.try_divide(100 * n, grand).alias("pct_total"),
        F.try_divide(100 * n, row_total).alias("pct_row"),
        F.try_divide(100 * n, col_total).alias("pct_col"))


def grouped_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean annual revenue per region and segment with a 95 % normal interval."""
    df = accounts(spark, data_dir).dropna(subset=["region", "segment", "annual_revenue"])
    g = df.groupBy("region", "segment").agg(
        F.count(F.lit(1)).alias("n"), F.avg("annual_revenue").alias("mean"),
        F.stddev_samp("annual_revenue").alias("sd"))
    sd = F.when(F.col("n") >= 2, F.col("sd"))
    half = 1.96 * sd / F.sqrt(F.col("n"))
    return g.select("region", "segment", "n", "mean", sd.alias("sd"),
                    (F.col("mean") - half).alias("lower"), (F.col("mean") + half).alias("upper"))


def filter_vs_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose annual revenue exceeds the mean of all customers."""
    df = read_table(spark, data_dir, "customer_accounts").select("customer_id", "annual_revenue")
    mean = df.agg(F.avg("annual_revenue").alias("mean_revenue"))
    return attach(df, mean).where(F.col("annual_revenue") > F.col("mean_revenue"))


def impute_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing income filled with the mean income rounded half to even."""
    df = read_table(spark, data_dir, "customer_accounts").select("customer_id", "income")
    fill = df.agg(F.bround(F.avg("income"), 0).alias("_fill"))
    return attach(df, fill).select(
        "customer_id", "income",
        F.coalesce(F.col("income").cast("double"), F.col("_fill")).alias("income_filled"),
        F.col("income").isNull().alias("imputed"))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population z-scores of income, revenue, age and visits (sd 0 gives 0)."""
    df = read_table(spark, data_dir, "customer_accounts")
    stats = df.agg(*[F.avg(c).alias(f"{c}_m") for c in MEASURES],
                   *[F.stddev_pop(c).alias(f"{c}_s") for c in MEASURES])
    x = attach(df.select("customer_id", *MEASURES), stats)
    zs = [F.when(F.col(c).isNotNull(),
                 F.when(F.col(f"{c}_s") > 0, (F.col(c) - F.col(f"{c}_m")) / F.col(f"{c}_s"))
                 .otherwise(F.lit(0.0))).alias(f"z_{c}") for c in MEASURES]
    return x.select("customer_id", *zs)


def describe_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min, quartiles, mean, max and missing count of every numeric column,
    per segment and over all rows (`ALL`)."""
    df = accounts(spark, data_dir)
    long = (df.select(F.explode(F.array(F.col("segment"), F.lit("ALL"))).alias("segment_group"),
                      *[F.col(c).cast("double").alias(c) for c in MEASURES])
            .unpivot(["segment_group"], MEASURES, "column_name", "value"))
    missing = long.groupBy("segment_group", "column_name").agg(
        F.count_if(F.col("value").isNull()).alias("n_missing"))
    by = ["segment_group", "column_name"]
    prof = profile_from_counts(value_counts(long, "value", by), by,
                               {"q1": 0.25, "median": 0.5, "q3": 0.75}, moments=False)
    return missing.join(prof, by, "left").select(
        "segment_group", "column_name", "min", "q1", "median", "mean", "q3", "max", "n_missing")


def distribution_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skew from the order of mode, median and mean; peakedness from the sign
    of excess kurtosis, per numeric column."""
    df = read_table(spark, data_dir, "customer_accounts")
    long = df.select(*[F.col(c).cast("double").alias(c) for c in MEASURES]).unpivot(
        [], MEASURES, "column_name", "value")
    prof = profile_from_counts(value_counts(long, "value", ["column_name"]), ["column_name"],
                               {"median": 0.5})
    mo, me, mn = F.col("mode"), F.col("median"), F.col("mean")
    skew = (F.when((mo < me) & (me < mn), "right").when((mn < me) & (me < mo), "left")
            .when((mo == me) & (me == mn), "symmetric").otherwise("mixed"))
    ek = kurtosis_g2(F.col("m2"), F.col("m4"))
    peak = F.when(ek > 0, "peaked").when(ek < 0, "flat").when(ek == 0, "normal")
    return prof.select("column_name", "mode", "median", "mean", skew.alias("skew_shape"),
                       ek.alias("excess_kurtosis"), peak.alias("peak_shape"))


def normality_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shapiro-Wilk and Jarque-Bera tests of income per segment."""
    df = accounts(spark, data_dir).where(F.col("segment").isNotNull())
    return normality_tests(df, "income", ["segment"])


def faceted_histogram(spark: SparkSession, data_dir: str, bins: int = 20,
                      top: int = 10) -> DataFrame:
    """Twenty shared equal-width bins of annual revenue per region (the ten
    largest regions), empty bins included."""
    df = accounts(spark, data_dir).dropna(subset=["region", "annual_revenue"])
    kept = df.join(F.broadcast(top_levels(df, "region", top)), "region")
    rng = kept.agg(F.min("annual_revenue").cast("double").alias("lo0"),
                   F.max("annual_revenue").cast("double").alias("hi0"))
    b = attach(kept, rng).withColumn(
        "bin", equal_width_bin(F.col("annual_revenue").cast("double"), F.col("lo0"),
                               F.col("hi0"), bins))
    counts = b.groupBy("region", "bin").agg(F.count(F.lit(1)).alias("count"))
    levels = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    grid = complete_grid(counts, ["region"], "bin", {"count": 0}, levels)
    w = (F.col("hi0") - F.col("lo0")) / bins
    out = attach(grid, rng)
    return out.select("region", "bin", (F.col("lo0") + (F.col("bin") - 1) * w).alias("lo"),
                      F.when(F.col("bin") == bins, F.col("hi0"))
                      .otherwise(F.col("lo0") + F.col("bin") * w).alias("hi"),
                      F.col("count").cast("bigint").alias("count"))


def qq_normal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normal Q-Q points of annual revenue (Filliben positions) with the
    least-squares reference line and its correlation."""
    df = read_table(spark, data_dir, "customer_accounts")
    vc = value_counts(df, "annual_revenue")
    ranked = prefix_totals(vc, [], "v", ["cnt"])
    n = vc.agg(F.sum("cnt").alias("n"))
    rows = attach(ranked.select("v", F.explode(F.sequence(F.col("cnt_before") + 1,
                                                          F.col("cnt_before") + F.col("cnt")))
                                .alias("rank")), n)
    i, nn = F.col("rank").cast("double"), F.col("n").cast("double")
    last = F.pow(F.lit(0.5), 1 / nn)
    m = (F.when(F.col("rank") == F.col("n"), last)
         .when(F.col("rank") == 1, 1 - last)
         .otherwise((i - 0.3175) / (nn + 0.365)))
    pts = rows.select(F.col("rank").cast("bigint").alias("rank"),
                      normal_quantile(m).alias("theoretical"), F.col("v").alias("observed"))
    line = pts.agg(F.regr_slope("observed", "theoretical").alias("slope"),
                   F.regr_intercept("observed", "theoretical").alias("intercept"),
                   pearson_r(F.col("observed"), F.col("theoretical")).alias("r"))
    return attach(pts, line)


def cumulative_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visit counts with percents rounded half to even and the running total
    of those rounded percents."""
    df = read_table(spark, data_dir, "customer_accounts")
    counts = df.where(F.col("visits").isNotNull()).groupBy("visits").agg(
        F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n").alias("_total"))
    pct = attach(counts, total).withColumn("percent",
                                           F.bround(100.0 * F.col("n") / F.col("_total"), 2))
    run = prefix_totals(pct, [], "visits", ["percent"])
    return run.select("visits", "n", "percent",
                      (F.col("percent_before") + F.col("percent")).alias("cum_percent"))


def pearson_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson test of income against annual revenue with a Fisher interval."""
    df = read_table(spark, data_dir, "customer_accounts")
    y, x = F.col("annual_revenue").cast("double"), F.col("income").cast("double")
    s = df.agg(F.regr_count(y, x).alias("n"), pearson_r(y, x).alias("r"))
    n = F.col("n").cast("double")
    ok = (F.col("n") >= 4) & (F.abs(F.col("r")) < 1)
    r = F.when(F.col("n") >= 4, F.col("r"))
    t = F.when(ok, t_statistic(F.col("r"), n))
    z = F.atanh(F.col("r"))
    se = 1 / F.sqrt(n - 3)
    out = s.select(F.col("n").cast("bigint").alias("n"), r.alias("r"),
                   (F.col("n") - 2).cast("bigint").alias("df"), t.alias("t"),
                   F.when(ok, F.tanh(z - 1.959964 * se)).alias("ci_low"),
                   F.when(ok, F.tanh(z + 1.959964 * se)).alias("ci_high"))
    out = out.withColumn("p", t_test_p(F.col("t"), F.col("df")))
    return out.select("n", "r", "df", "t", "p", "ci_low", "ci_high")


CORRELATION_VARIABLES = ["income", "annual_revenue", "age", "visits", "responded"]


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation and sample covariance of every ordered pair of customer
    measures, with pairwise and with listwise deletion, in one pass."""
    df = read_table(spark, data_dir, "customer_accounts")
    vs = CORRELATION_VARIABLES
    complete = F.lit(True)
    for v in vs:
        complete = complete & F.col(v).isNotNull()
    cols = {v: F.col(v).cast("double") for v in vs}
    lcols = {v: F.when(complete, F.col(v).cast("double")) for v in vs}
    pairs = [(a, b) for a in vs for b in vs]
    aggs = []
    for k, (a, b) in enumerate(pairs):
        aggs += [F.regr_count(cols[a], cols[b]).alias(f"np{k}"),
                 pearson_r(cols[a], cols[b]).alias(f"rp{k}"),
                 F.covar_samp(cols[a], cols[b]).alias(f"cp{k}"),
                 F.regr_count(lcols[a], lcols[b]).alias(f"nl{k}"),
                 pearson_r(lcols[a], lcols[b]).alias(f"rl{k}"),
                 F.covar_samp(lcols[a], lcols[b]).alias(f"cl{k}")]
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(
        F.lit(a).alias("var_a"), F.lit(b).alias("var_b"),
        F.col(f"np{k}").alias("n_pair"), F.col(f"rp{k}").alias("r_pair"),
        F.col(f"cp{k}").alias("cov_pair"), F.col(f"nl{k}").alias("n_list"),
        F.col(f"rl{k}").alias("r_list"), F.col(f"cl{k}").alias("cov_list"))
        for k, (a, b) in enumerate(pairs)])
    long = wide.select(F.inline(rows))

    def fix(r: str, n: str):
        return F.when(F.col(n) < 2, F.lit(None).cast("double")).otherwise(
            F.when(F.col(r).isNotNull() & (F.col("var_a") == F.col("var_b")), F.lit(1.0))
            .otherwise(F.col(r)))
    return long.select("var_a", "var_b", "n_pair", fix("r_pair", "n_pair").alias("r_pair"),
                       F.when(F.col("n_pair") >= 2, F.col("cov_pair")).alias("cov_pair"),
                       "n_list", fix("r_list", "n_list").alias("r_list"),
                       F.when(F.col("n_list") >= 2, F.col("cov_list")).alias("cov_list"))


PAIR_PROFILE_VARIABLES = ["income", "annual_revenue", "age", "visits"]


def correlation_pair_profile(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Pairwise correlations overall (`ALL`) and within each of the ten
    largest segments, for a pair-plot matrix. One grouped aggregate with a
    rollup computes both."""
    df = accounts(spark, data_dir)
    kept = top_levels(df, "segment", top).withColumn("_kept", F.lit(True))
    x = df.join(F.broadcast(kept), "segment", "left").withColumn(
        "hue", F.when(F.col("_kept"), F.col("segment")))
    vs = PAIR_PROFILE_VARIABLES
    pairs = [(a, b) for i, a in enumerate(vs) for b in vs[i + 1:]]
    aggs = []
    for k, (a, b) in enumerate(pairs):
        ca, cb = F.col(a).cast("double"), F.col(b).cast("double")
        aggs += [F.regr_count(ca, cb).alias(f"n{k}"), pearson_r(ca, cb).alias(f"r{k}")]
    wide = x.rollup("hue").agg(F.grouping_id().alias("_g"), *aggs)
    wide = wide.where((F.col("_g") == 1) | F.col("hue").isNotNull()).withColumn(
        "hue", F.when(F.col("_g") == 1, F.lit("ALL")).otherwise(F.col("hue")))
    rows = F.array(*[F.struct(F.lit(a).alias("var_a"), F.lit(b).alias("var_b"),
                              F.col(f"n{k}").alias("n"),
                              F.when(F.col(f"n{k}") >= 2, F.col(f"r{k}")).alias("r"))
                     for k, (a, b) in enumerate(pairs)])
    return wide.select("hue", F.inline(rows))


def spearman_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spearman correlation of age and visits with a t-approximation p-value."""
    return spearman(read_table(spark, data_dir, "customer_accounts"), "age", "visits")


SEGMENT_CODES = {"C": 1, "B": 2, "A": 3}


def kendall_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kendall tau-b of segment order (C < B < A) against visits."""
    df = accounts(spark, data_dir)
    code = F.element_at(F.create_map(*[F.lit(x) for kv in SEGMENT_CODES.items() for x in kv]),
                        F.col("segment"))
    x = df.where(F.col("segment").isin(list(SEGMENT_CODES))).select(
        code.alias("seg_code"), "visits")
    return kendall_tau_b(x, "seg_code", "visits")


def association_2x2(spark: SparkSession, data_dir: str, min_visits: int = 3) -> DataFrame:
    """Phi, odds ratio and Yule's Q of frequent visiting against response."""
    df = read_table(spark, data_dir, "customer_accounts").where(F.col("responded").isNotNull())
    xv = F.coalesce(F.col("visits") >= min_visits, F.lit(False))
    yv = F.col("responded") == 1
    c = df.agg(F.count_if(xv & yv).alias("a"), F.count_if(xv & ~yv).alias("b"),
               F.count_if(~xv & yv).alias("c"), F.count_if(~xv & ~yv).alias("d"))
    a, b, cc, d = [F.col(k).cast("double") for k in "abcd"]
    return c.select("a", "b", "c", "d",
                    F.try_divide(a * d - b * cc, F.sqrt((a + b) * (cc + d) * (a + cc) * (b + d)))
                    .alias("phi"),
                    F.try_divide(a * d, b * cc).alias("odds_ratio"),
                    F.try_divide(a * d - b * cc, a * d + b * cc).alias("yule_q"))


def arrange_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlations of customer measures reordered so that similar variables
    sit together (by the angle of each variable in the plane of the two
    leading eigenvectors), lower triangle only, rounded to two places and
    labelled by strength at 0.1, 0.3 and 0.5. Spark computes all pairs in one
    aggregate; only the p × p matrix is ordered on the driver."""
    vs = CORRELATION_VARIABLES
    df = read_table(spark, data_dir, "customer_accounts")
    pairs = pair_correlations(df, vs, ordered=True)
    got = {(r["var_a"], r["var_b"]): r["r"] for r in pairs.collect()}
    mat = np.array([[1.0 if a == b else (got.get((a, b)) or 0.0) for b in vs] for a in vs])
    vals, vecs = np.linalg.eigh(mat)
    lead = vecs[:, np.argsort(vals)[::-1][:2]] * np.sqrt(np.maximum(vals[np.argsort(vals)[::-1][:2]], 0))
    angles = np.mod(np.arctan2(lead[:, 1], lead[:, 0]), 2 * math.pi)
    order = [vs[i] for i in np.argsort(angles, kind="stable")]
    pos = spark.createDataFrame([(v, i + 1) for i, v in enumerate(order)], "var string, pos int")
    pa = pos.select(F.col("var").alias("var_a"), F.col("pos").alias("pos_a"))
    pb = pos.select(F.col("var").alias("var_b"), F.col("pos").alias("pos_b"))
    x = pairs.join(F.broadcast(pa), "var_a").join(F.broadcast(pb), "var_b").where(
        F.col("pos_a") > F.col("pos_b"))
    r = F.bround(F.col("r"), 2)
    strength = (F.when(F.abs(F.col("r")) >= 0.5, "strong").when(F.abs(F.col("r")) >= 0.3, "moderate")
                .when(F.abs(F.col("r")) >= 0.1, "weak").when(F.col("r").isNotNull(), "negligible"))
    return x.select("var_a", "var_b", "pos_a", "pos_b", "n", r.alias("r"),
                    strength.alias("strength"))


def kernel_density(spark: SparkSession, data_dir: str, points: int = 512) -> DataFrame:
    """Gaussian kernel density of income per segment on a 512-point grid with
    the normal-reference bandwidth 0.9 min(sd, IQR/1.34) n^-1/5. Densities are
    exact sums over the distinct incomes weighted by their counts."""
    df = accounts(spark, data_dir).where(F.col("segment").isNotNull())
    vc = value_counts(df, "income", ["segment"])
    prof = profile_from_counts(vc, ["segment"], {"q1": 0.25, "q3": 0.75})
    lo = F.least(F.col("sd_sample"), (F.col("q3") - F.col("q1")) / 1.34)
    lo = (F.when(lo > 0, lo).when(F.col("sd_sample") > 0, F.col("sd_sample"))
          .when(F.abs(F.col("min")) > 0, F.abs(F.col("min"))).otherwise(F.lit(1.0)))
    h = 0.9 * lo * F.pow(F.col("n").cast("double"), -0.2)
    bw = prof.select("segment", "n", "min", "max", h.alias("bandwidth"))
    grid = bw.select("segment", "n", "bandwidth",
                     F.posexplode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point", "_k"),
                     "min", "max")
    step = (F.col("max") - F.col("min") + 6 * F.col("bandwidth")) / (points - 1)
    grid = grid.select("segment", "n", "bandwidth", (F.col("point") + 1).alias("point"),
                       (F.col("min") - 3 * F.col("bandwidth") + F.col("point") * step).alias("x"))
    x = grid.join(vc, "segment")
    u = (F.col("x") - F.col("v")) / F.col("bandwidth")
    dens = x.groupBy("segment", "point").agg(
        F.first("x").alias("x"), F.first("bandwidth").alias("bandwidth"),
        (F.sum(F.col("cnt") * F.exp(-0.5 * u * u)) / (F.first("n") * F.first("bandwidth")
                                                       * math.sqrt(2 * math.pi))).alias("density"))
    return dens.select("segment", F.col("point").cast("int").alias("point"), "x", "density",
                       "bandwidth")


def smooth_trend(spark: SparkSession, data_dir: str, points: int = 50,
                 span: float = 0.75) -> DataFrame:
    """Tricube-weighted local linear fit of annual revenue on income at 50
    grid points per segment. The bandwidth at a grid point is the distance to
    its q-th nearest income (q = ceil(span n)); all sums run over distinct
    incomes with their counts and revenue sums, not over rows."""
    df = accounts(spark, data_dir).dropna(subset=["segment", "income", "annual_revenue"])
    by_x = df.groupBy("segment", F.col("income").cast("double").alias("xv")).agg(
        F.count(F.lit(1)).alias("c"), F.sum(F.col("annual_revenue").cast("double")).alias("sy"))
    seg = by_x.groupBy("segment").agg(F.sum("c").alias("n"), F.count(F.lit(1)).alias("k"),
                                      F.min("xv").alias("x0"), F.max("xv").alias("x1"))
    seg = seg.where(F.col("k") >= 3)
    grid = seg.select("segment", "n", "x0", "x1",
                      F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point"))
    grid = grid.withColumn("xg", F.col("x0") + (F.col("point") - 1)
                           * (F.col("x1") - F.col("x0")) / (points - 1))
    pairs = grid.join(by_x, "segment").withColumn("d", F.abs(F.col("xv") - F.col("xg")))
    # Bandwidth: the q-th smallest distance (q = ceil(span n)), found from
    # running totals of the distance counts.
    dist = pairs.groupBy("segment", "point", "d").agg(F.sum("c").alias("c"),
                                                      F.first("n").alias("n"))
    ranked = prefix_totals(dist, ["segment", "point"], "d", ["c"])
    q = F.ceil(span * F.col("n"))
    bw = ranked.where((F.col("c_before") < q) & (F.col("c_before") + F.col("c") >= q)).select(
        "segment", "point", F.col("d").alias("h"))
    x = pairs.join(bw, ["segment", "point"])
    u = F.col("d") / F.col("h")
    w = F.when(F.col("d") < F.col("h"), F.pow(1 - F.pow(u, 3), 3)).otherwise(F.lit(0.0))
    dx = F.col("xv") - F.col("xg")
    s = x.groupBy("segment", "point").agg(
        F.first("xg").alias("x"), F.sum(w * F.col("c")).alias("sw"),
        F.sum(w * F.col("c") * dx).alias("swx"), F.sum(w * F.col("c") * dx * dx).alias("swxx"),
        F.sum(w * F.col("sy")).alias("swy"), F.sum(w * F.col("sy") * dx).alias("swxy"))
    slope = F.try_divide(F.col("sw") * F.col("swxy") - F.col("swx") * F.col("swy"),
                         F.col("sw") * F.col("swxx") - F.col("swx") * F.col("swx"))
    fit = F.try_divide(F.col("swy") - F.coalesce(slope, F.lit(0.0)) * F.col("swx"), F.col("sw"))
    return s.select("segment", F.col("point").cast("int").alias("point"), "x", fit.alias("fit"))


# Reference SQL (DuckDB, tables as views under their names) stating what the
# jobs above return; tests compare each job with its statement.

ACCOUNTS_CTE = """
WITH acc AS (SELECT * REPLACE (lower(trim(region)) AS region, upper(trim(segment)) AS segment)
             FROM customer_accounts)
"""

CROSSTAB_SQL = ACCOUNTS_CTE + """
, f AS (SELECT region, segment FROM acc WHERE region IS NOT NULL AND segment IS NOT NULL)
, cells AS (SELECT r.region, s.segment,
                   (SELECT count(*) FROM f WHERE f.region = r.region AND f.segment = s.segment) AS n
            FROM (SELECT DISTINCT region FROM f) r, (SELECT DISTINCT segment FROM f) s)
, allrows AS (
  SELECT region, segment, n FROM cells
  UNION ALL SELECT region, 'Sum', sum(n) FROM cells GROUP BY region
  UNION ALL SELECT 'Sum', segment, sum(n) FROM cells GROUP BY segment
  UNION ALL SELECT 'Sum', 'Sum', sum(n) FROM cells)
, t AS (SELECT *, max(CASE WHEN segment = 'Sum' THEN n END) OVER (PARTITION BY region) AS rt,
               max(CASE WHEN region = 'Sum' THEN n END) OVER (PARTITION BY segment) AS ct,
               max(CASE WHEN region = 'Sum' AND segment = 'Sum' THEN n END) OVER () AS gt
        FROM allrows)
SELECT region, segment, CAST(n AS BIGINT) AS n, 100.0 * n / gt AS pct_total,
       100.0 * n / rt AS pct_row, 100.0 * n / ct AS pct_col
FROM t
"""

GROUPED_MEANS_SQL = ACCOUNTS_CTE + """
SELECT region, segment, count(*) AS n, avg(annual_revenue) AS mean,
       CASE WHEN count(*) >= 2 THEN stddev_samp(annual_revenue) END AS sd,
       avg(annual_revenue) - 1.96 * (CASE WHEN count(*) >= 2 THEN stddev_samp(annual_revenue) END)
         / sqrt(count(*)) AS lower,
       avg(annual_revenue) + 1.96 * (CASE WHEN count(*) >= 2 THEN stddev_samp(annual_revenue) END)
         / sqrt(count(*)) AS upper
FROM acc WHERE region IS NOT NULL AND segment IS NOT NULL AND annual_revenue IS NOT NULL
GROUP BY region, segment
"""

FILTER_VS_MEAN_SQL = """
SELECT customer_id, annual_revenue, (SELECT avg(annual_revenue) FROM customer_accounts) AS mean_revenue
FROM customer_accounts
WHERE annual_revenue > (SELECT avg(annual_revenue) FROM customer_accounts)
"""

IMPUTE_MISSING_SQL = """
SELECT customer_id, income,
       coalesce(CAST(income AS DOUBLE), (SELECT round_even(avg(income), 0) FROM customer_accounts))
         AS income_filled,
       income IS NULL AS imputed
FROM customer_accounts
"""

STANDARDIZE_FEATURES_SQL = """
WITH s AS (SELECT avg(income) mi, stddev_pop(income) si, avg(annual_revenue) mr,
                  stddev_pop(annual_revenue) sr, avg(age) ma, stddev_pop(age) sa,
                  avg(visits) mv, stddev_pop(visits) sv FROM customer_accounts)
SELECT customer_id,
       CASE WHEN income IS NOT NULL THEN CASE WHEN si > 0 THEN (income - mi) / si ELSE 0.0 END END AS z_income,
       CASE WHEN annual_revenue IS NOT NULL THEN CASE WHEN sr > 0 THEN (annual_revenue - mr) / sr ELSE 0.0 END END
         AS z_annual_revenue,
       CASE WHEN age IS NOT NULL THEN CASE WHEN sa > 0 THEN (age - ma) / sa ELSE 0.0 END END AS z_age,
       CASE WHEN visits IS NOT NULL THEN CASE WHEN sv > 0 THEN (visits - mv) / sv ELSE 0.0 END END AS z_visits
FROM customer_accounts, s
"""

DESCRIBE_TABLE_SQL = ACCOUNTS_CTE + """
, long AS (
  SELECT g AS segment_group, column_name, v FROM (
    SELECT unnest([segment, 'ALL']) AS g, CAST(income AS DOUBLE) AS income,
           CAST(annual_revenue AS DOUBLE) AS annual_revenue, CAST(age AS DOUBLE) AS age,
           CAST(visits AS DOUBLE) AS visits FROM acc)
  UNPIVOT INCLUDE NULLS (v FOR column_name IN (income, annual_revenue, age, visits)))
SELECT segment_group, column_name, min(v) AS min, quantile_cont(v, 0.25) AS q1,
       quantile_cont(v, 0.5) AS median, avg(v) AS mean, quantile_cont(v, 0.75) AS q3, max(v) AS max,
       count(*) FILTER (WHERE v IS NULL) AS n_missing
FROM long GROUP BY segment_group, column_name
"""

DISTRIBUTION_SHAPE_SQL = """
WITH long AS (
  SELECT column_name, v FROM (
    SELECT CAST(income AS DOUBLE) AS income, CAST(annual_revenue AS DOUBLE) AS annual_revenue,
           CAST(age AS DOUBLE) AS age, CAST(visits AS DOUBLE) AS visits FROM customer_accounts)
  UNPIVOT (v FOR column_name IN (income, annual_revenue, age, visits)))
, s AS (SELECT column_name, avg(v) AS mean, quantile_cont(v, 0.5) AS median FROM long GROUP BY 1)
, m AS (SELECT l.column_name, avg(power(v - mean, 2)) AS m2, avg(power(v - mean, 4)) AS m4
        FROM long l JOIN s USING (column_name) GROUP BY 1)
, md AS (SELECT column_name, v AS mode FROM long GROUP BY column_name, v
         QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, v) = 1)
, r AS (SELECT column_name, mode, median, mean,
               CASE WHEN m2 > 0 THEN m4 / (m2 * m2) - 3 END AS excess_kurtosis
        FROM s JOIN m USING (column_name) JOIN md USING (column_name))
SELECT column_name, mode, median, mean,
       CASE WHEN mode < median AND median < mean THEN 'right'
            WHEN mean < median AND median < mode THEN 'left'
            WHEN mode = median AND median = mean THEN 'symmetric' ELSE 'mixed' END AS skew_shape,
       excess_kurtosis,
       CASE WHEN excess_kurtosis > 0 THEN 'peaked' WHEN excess_kurtosis < 0 THEN 'flat'
            WHEN excess_kurtosis = 0 THEN 'normal' END AS peak_shape
FROM r
"""

FACETED_HISTOGRAM_SQL = ACCOUNTS_CTE + """
, f AS (SELECT region, CAST(annual_revenue AS DOUBLE) AS x FROM acc
        WHERE region IS NOT NULL AND annual_revenue IS NOT NULL)
, top AS (SELECT region FROM f GROUP BY region ORDER BY count(*) DESC, region LIMIT 10)
, k AS (SELECT * FROM f WHERE region IN (SELECT region FROM top))
, r AS (SELECT min(x) AS x0, max(x) AS x1 FROM k)
, b AS (SELECT CAST(i AS INTEGER) AS bin, x0 + (i - 1) * (x1 - x0) / 20 AS lo,
               CASE WHEN i = 20 THEN x1 ELSE x0 + i * (x1 - x0) / 20 END AS hi FROM r, range(1, 21) t(i))
SELECT t.region, b.bin, b.lo, b.hi,
       (SELECT count(*) FROM k WHERE k.region = t.region AND k.x >= b.lo
          AND (k.x < b.hi OR (b.bin = 20 AND k.x <= b.hi))) AS count
FROM top t, b
"""

CUMULATIVE_FREQUENCY_SQL = """
WITH c AS (SELECT visits, count(*) AS n FROM customer_accounts WHERE visits IS NOT NULL GROUP BY visits)
, p AS (SELECT visits, n, round_even(100.0 * n / sum(n) OVER (), 2) AS percent FROM c)
SELECT visits, n, percent, sum(percent) OVER (ORDER BY visits) AS cum_percent FROM p
"""

ASSOCIATION_2X2_SQL = """
WITH c AS (SELECT count(*) FILTER (WHERE coalesce(visits >= 3, false) AND responded = 1) AS a,
                  count(*) FILTER (WHERE coalesce(visits >= 3, false) AND responded <> 1) AS b,
                  count(*) FILTER (WHERE NOT coalesce(visits >= 3, false) AND responded = 1) AS c,
                  count(*) FILTER (WHERE NOT coalesce(visits >= 3, false) AND responded <> 1) AS d
           FROM customer_accounts WHERE responded IS NOT NULL)
SELECT a, b, c, d,
       CASE WHEN (a + b) * (c + d) * (a + c) * (b + d) > 0
            THEN (a * d - b * c) / sqrt(CAST((a + b) * (c + d) * (a + c) * (b + d) AS DOUBLE)) END AS phi,
       CASE WHEN b * c > 0 THEN CAST(a * d AS DOUBLE) / (b * c) END AS odds_ratio,
       CASE WHEN a * d + b * c > 0 THEN CAST(a * d - b * c AS DOUBLE) / (a * d + b * c) END AS yule_q
FROM c
"""

CORRELATION_MATRIX_SQL = """
WITH v AS (SELECT CAST(income AS DOUBLE) AS income, CAST(annual_revenue AS DOUBLE) AS annual_revenue,
                  CAST(age AS DOUBLE) AS age, CAST(visits AS DOUBLE) AS visits,
                  CAST(responded AS DOUBLE) AS responded, row_number() OVER () AS rid FROM customer_accounts)
, long AS (SELECT rid, name, val FROM v
           UNPIVOT INCLUDE NULLS (val FOR name IN (income, annual_revenue, age, visits, responded)))
, complete AS (SELECT rid FROM long GROUP BY rid HAVING count(val) = 5)
, pairs AS (SELECT a.name AS var_a, b.name AS var_b, a.val AS x, b.val AS y,
                   a.rid IN (SELECT rid FROM complete) AS full_row
            FROM long a JOIN long b USING (rid))
, s AS (SELECT var_a, var_b,
               count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS n_pair,
               var_pop(x) FILTER (WHERE y IS NOT NULL) AS vx, var_pop(y) FILTER (WHERE x IS NOT NULL) AS vy,
               corr(y, x) AS r, covar_samp(x, y) AS cov,
               count(*) FILTER (WHERE full_row) AS n_list,
               var_pop(x) FILTER (WHERE full_row) AS lvx, var_pop(y) FILTER (WHERE full_row) AS lvy,
               corr(y, x) FILTER (WHERE full_row) AS lr, covar_samp(x, y) FILTER (WHERE full_row) AS lcov
        FROM pairs GROUP BY var_a, var_b)
SELECT var_a, var_b, n_pair,
       CASE WHEN n_pair >= 2 AND vx > 0 AND vy > 0 THEN CASE WHEN var_a = var_b THEN 1.0 ELSE r END END AS r_pair,
       CASE WHEN n_pair >= 2 THEN cov END AS cov_pair, n_list,
       CASE WHEN n_list >= 2 AND lvx > 0 AND lvy > 0 THEN CASE WHEN var_a = var_b THEN 1.0 ELSE lr END END AS r_list,
       CASE WHEN n_list >= 2 THEN lcov END AS cov_list
FROM s
"""

CORRELATION_PAIR_PROFILE_SQL = ACCOUNTS_CTE + """
, top AS (SELECT segment FROM acc WHERE segment IS NOT NULL GROUP BY segment
          ORDER BY count(*) DESC, segment LIMIT 10)
, g AS (SELECT 'ALL' AS hue, * FROM acc
        UNION ALL SELECT segment AS hue, * FROM acc WHERE segment IN (SELECT segment FROM top))
, long AS (SELECT hue, a, b, x, y FROM g,
             (VALUES ('income', 'annual_revenue', 1), ('income', 'age', 2), ('income', 'visits', 3),
                     ('annual_revenue', 'age', 4), ('annual_revenue', 'visits', 5), ('age', 'visits', 6)) p(a, b, k),
             LATERAL (SELECT CAST(CASE a WHEN 'income' THEN income WHEN 'annual_revenue' THEN annual_revenue
                                          WHEN 'age' THEN age END AS DOUBLE) AS x,
                             CAST(CASE b WHEN 'annual_revenue' THEN annual_revenue WHEN 'age' THEN age
                                          WHEN 'visits' THEN visits END AS DOUBLE) AS y))
SELECT hue, a AS var_a, b AS var_b, count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS n,
       CASE WHEN count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) >= 2
             AND var_pop(x) FILTER (WHERE y IS NOT NULL) > 0
             AND var_pop(y) FILTER (WHERE x IS NOT NULL) > 0 THEN corr(y, x) END AS r
FROM long GROUP BY hue, a, b
"""

KERNEL_DENSITY_SQL = ACCOUNTS_CTE + """
, v AS (SELECT segment, CAST(income AS DOUBLE) AS x FROM acc WHERE segment IS NOT NULL AND income IS NOT NULL)
, s AS (SELECT segment, count(*) AS n, min(x) AS mn, max(x) AS mx, stddev_samp(x) AS sd,
               quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr FROM v GROUP BY segment)
, h AS (SELECT segment, n, mn, mx,
               0.9 * CASE WHEN least(sd, iqr / 1.34) > 0 THEN least(sd, iqr / 1.34)
                          WHEN sd > 0 THEN sd WHEN abs(mn) > 0 THEN abs(mn) ELSE 1.0 END
                   * pow(n, -0.2) AS bw FROM s)
, g AS (SELECT segment, n, bw, CAST(i + 1 AS INTEGER) AS point,
               mn - 3 * bw + i * (mx - mn + 6 * bw) / 511 AS gx FROM h, range(0, 512) t(i))
SELECT g.segment, g.point, g.gx AS x,
       sum(exp(-0.5 * power((g.gx - v.x) / g.bw, 2))) / (g.n * g.bw * sqrt(2 * pi())) AS density,
       g.bw AS bandwidth
FROM g JOIN v USING (segment) GROUP BY g.segment, g.point, g.gx, g.n, g.bw
"""

SMOOTH_TREND_SQL = ACCOUNTS_CTE + """
, v AS (SELECT segment, CAST(income AS DOUBLE) AS x, CAST(annual_revenue AS DOUBLE) AS y FROM acc
        WHERE segment IS NOT NULL AND income IS NOT NULL AND annual_revenue IS NOT NULL)
, s AS (SELECT segment, count(*) AS n, min(x) AS x0, max(x) AS x1 FROM v GROUP BY segment
        HAVING count(DISTINCT x) >= 3)
, g AS (SELECT segment, n, CAST(i AS INTEGER) AS point, x0 + (i - 1) * (x1 - x0) / 49 AS gx
        FROM s, range(1, 51) t(i))
, d AS (SELECT g.segment, g.point, g.gx, g.n, v.x, v.y, abs(v.x - g.gx) AS dist FROM g JOIN v USING (segment))
, hh AS (SELECT segment, point, list_sort(list(dist))[CAST(ceil(0.75 * any_value(n)) AS INTEGER)] AS h
         FROM d GROUP BY segment, point)
, w AS (SELECT d.*, CASE WHEN dist < h THEN power(1 - power(dist / h, 3), 3) ELSE 0 END AS w
        FROM d JOIN hh USING (segment, point))
, sums AS (SELECT segment, point, any_value(gx) AS gx, sum(w) AS sw, sum(w * (x - gx)) AS swx,
                  sum(w * (x - gx) * (x - gx)) AS swxx, sum(w * y) AS swy, sum(w * y * (x - gx)) AS swxy
           FROM w GROUP BY segment, point)
SELECT segment, point, gx AS x,
       (swy - coalesce(CASE WHEN sw * swxx - swx * swx <> 0
                            THEN (sw * swxy - swx * swy) / (sw * swxx - swx * swx) END, 0) * swx) / sw AS fit
FROM sums
"""


def summarise_across(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, sample sd, min, max and missing count of every numeric customer
    measure per segment, in one aggregate."""
    from tafelwerk.operators.aggregates import summarise_across as across
    df = accounts(spark, data_dir).select("segment", *MEASURES)
    return across(df, ["segment"], ["mean", "sd", "min", "max", "missing"], MEASURES)


def all_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value tied for the highest count of visits, per segment, with
    that count."""
    df = accounts(spark, data_dir).where(F.col("visits").isNotNull())
    counts = df.groupBy("segment", "visits").agg(F.count(F.lit(1)).alias("n"))
    top = counts.groupBy("segment").agg(F.max("n").alias("_top"))
    x = attach(counts, top, ["segment"]).where(F.col("n") == F.col("_top"))
    return x.select("segment", "visits", "n")


ALL_MODES_SQL = ACCOUNTS_CTE + """
, c AS (SELECT segment, visits, count(*) AS n FROM acc WHERE visits IS NOT NULL GROUP BY segment, visits)
SELECT segment, visits, n FROM c
WHERE n = (SELECT max(n) FROM c c2 WHERE c2.segment IS NOT DISTINCT FROM c.segment)
"""
