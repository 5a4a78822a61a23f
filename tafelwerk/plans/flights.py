"""Jobs over the flight records.

Flight records are delivered more than once: exact repeats, corrections with
a later ``loaded_at`` and late arrivals. Every job starts from the *current*
flights — per ``flight_id`` the record with the greatest ``loaded_at`` — with
carrier codes trimmed and upper-cased and NaN delays turned into nulls.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tafelwerk.functions.dates import GERMAN_MONTHS, GERMAN_WEEKDAYS
from tafelwerk.functions.stats import nan_safe, nan_to_null, t_two_sided_p, t_two_sided_p_value
from tafelwerk.operators.charts import box_numbers, equal_width_bin
from tafelwerk.operators.grid import complete_grid
from tafelwerk.operators.moments import (exact_quantiles, kurtosis_G2, profile_from_counts,
                                         skewness_G1, value_counts)
from tafelwerk.operators.ordered import previous_row
from tafelwerk.operators.records import attach, latest_per_key
from tafelwerk.session import case_sensitive_session
from tafelwerk.sources.tables import read_table

DELAY_COLUMNS = ["dep_delay", "arr_delay"]
MEASURES = ["dep_delay", "arr_delay", "air_time", "distance", "seats", "plane_age",
            "origin_precip", "origin_visib"]


def normalise_flights(df: DataFrame) -> DataFrame:
    """Carrier trimmed and upper-cased; NaN delays and air time become null."""
    out = df.withColumn("carrier", F.upper(F.trim("carrier")))
    for c in ("dep_delay", "arr_delay", "air_time"):
        out = out.withColumn(c, nan_to_null(c))
    return out


def current_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per flight_id the record with the greatest loaded_at, normalised."""
    raw = read_table(spark, data_dir, "flights")
    return normalise_flights(latest_per_key(raw, ["flight_id"], ["loaded_at"]))


def _month(col: str = "sched_dep"):
    return F.trunc(F.col(col).cast("date"), "month")


def group_delay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly totals per carrier: flights, mean delays, distance flown by
    arrived flights and the sum of dep_delay × arr_delay."""
    f = current_flights(spark, data_dir)
    return (f.groupBy("carrier", _month().alias("month"))
            .agg(F.count(F.lit(1)).alias("flights"),
                 F.avg("dep_delay").alias("mean_dep_delay"),
                 F.avg("arr_delay").alias("mean_arr_delay"),
                 F.sum(F.when(F.col("status") == "arrived", F.col("distance")))
                 .cast("bigint").alias("distance_km"),
                 F.sum(F.col("dep_delay") * F.col("arr_delay")).alias("sum_dep_arr")))


def _long_measures(f: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value) pairs of the chosen measures, nulls dropped."""
    return (f.select(*[F.col(c).cast("double").alias(c) for c in columns])
            .unpivot([], columns, "column_name", "value")
            .where(F.col("value").isNotNull()))


def column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, sum, extremes, mean, both standard deviations and the g1/g2 and
    G1/G2 moment conventions for every flight measure, in one pass.

    Some names differ only in case, so the result belongs to a session that tells them apart."""
    f = current_flights(case_sensitive_session(spark), data_dir)
    aggs = []
    for c in MEASURES:
        v = nan_to_null(c)
        aggs += [F.count(v).alias(f"{c}__n"), F.sum(v).alias(f"{c}__sum"),
                 F.min(v).alias(f"{c}__min"), F.max(v).alias(f"{c}__max"),
                 F.avg(v).alias(f"{c}__mean"), F.stddev_samp(v).alias(f"{c}__sds"),
                 F.stddev_pop(v).alias(f"{c}__sdp"), F.skewness(v).alias(f"{c}__g1"),
                 F.kurtosis(v).alias(f"{c}__g2")]
    wide = f.agg(*aggs)
    stats = ["n", "sum", "min", "max", "mean", "sds", "sdp", "g1", "g2"]
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"),
                              *[F.col(f"{c}__{s}").cast("bigint" if s == "n" else "double")
                                .alias(s) for s in stats]) for c in MEASURES])
    long = wide.select(F.inline(rows))
    n = F.col("n").cast("double")
    g1 = F.when(F.col("sdp") > 0, nan_safe(F.col("g1")))
    g2 = F.when(F.col("sdp") > 0, nan_safe(F.col("g2")))
    return long.select(
        "column_name", "n", "sum", "min", "max", "mean",
        F.col("sds").alias("sd_sample"), F.col("sdp").alias("sd_pop"),
        g1.alias("skew_g1"), g2.alias("kurt_g2"),
        skewness_G1(g1, n).alias("skew_G1"), kurtosis_G2(g2, n).alias("kurt_G2"))


QUANTILE_COLUMNS = ["dep_delay", "arr_delay", "air_time"]
DECILES_AND_QUARTILES = [0.1, 0.25, 0.5, 0.75, 0.9]
APPROX_PROBS = [0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99]


def column_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quantiles (linear interpolation at p(n-1)) of delays and air time."""
    f = current_flights(spark, data_dir)
    vc = value_counts(_long_measures(f, QUANTILE_COLUMNS), "value", ["column_name"])
    names = {f"p{i}": p for i, p in enumerate(DECILES_AND_QUARTILES)}
    q = exact_quantiles(vc, ["column_name"], names)
    rows = F.array(*[F.struct(F.lit(p).alias("p"), F.col(k).cast("double").alias("value"))
                     for k, p in names.items()])
    return q.select("column_name", F.inline(rows))


def approx_column_quantiles(spark: SparkSession, data_dir: str,
                            accuracy: int = 10_000) -> DataFrame:
    """Greenwald-Khanna percentiles: bounded memory per group, rank error at
    most n / accuracy (1e-4 n by default)."""
    f = current_flights(spark, data_dir)
    probs = F.array(*[F.lit(p) for p in APPROX_PROBS])
    q = (_long_measures(f, QUANTILE_COLUMNS).groupBy("column_name")
         .agg(F.percentile_approx("value", probs, accuracy).alias("q")))
    return q.select("column_name", F.posexplode("q").alias("i", "value")).select(
        "column_name", F.element_at(probs, F.col("i") + 1).alias("p"),
        F.col("value").cast("double").alias("value"))


def arg_extreme(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per carrier the flight with the largest and the smallest arrival delay;
    earliest departure, then smallest flight_id, win ties."""
    f = current_flights(spark, data_dir).where(F.col("arr_delay").isNotNull())
    top = F.min_by(F.struct("flight_id", "arr_delay"),
                   F.struct(-F.col("arr_delay"), F.col("sched_dep"), F.col("flight_id")))
    low = F.min_by(F.struct("flight_id", "arr_delay"),
                   F.struct(F.col("arr_delay"), F.col("sched_dep"), F.col("flight_id")))
    return (f.groupBy("carrier").agg(top.alias("hi"), low.alias("lo"))
            .select("carrier", F.col("hi.flight_id").alias("max_flight_id"),
                    F.col("hi.arr_delay").alias("max_delay"),
                    F.col("lo.flight_id").alias("min_flight_id"),
                    F.col("lo.arr_delay").alias("min_delay")))


def pivot_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carriers by calendar month table of mean arrival delay."""
    f = current_flights(spark, data_dir).where(F.col("arr_delay").isNotNull())
    wide = (f.withColumn("m", F.month("sched_dep")).groupBy("carrier")
            .pivot("m", list(range(1, 13))).agg(F.avg("arr_delay")))
    return wide.select("carrier", *[F.col(str(m)).alias(f"m{m:02d}") for m in range(1, 13)])


TARGET = "arr_delay"
PREDICTORS = ["dep_delay", "air_time", "distance", "seats", "plane_age",
              "origin_precip", "origin_visib"]


def target_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict lower triangle of the correlation matrix of flight measures,
    target first and predictors by descending signed correlation with it,
    with two-sided t-test p-values and significance stars.

    One aggregate over the complete rows yields all 28 pair correlations in
    a single row; ordering and testing those 28 numbers happens on the
    driver, so the data is read and aggregated exactly once."""
    variables = [TARGET] + PREDICTORS
    f = current_flights(spark, data_dir).select(
        *[F.col(c).cast("double").alias(c) for c in variables]).dropna()
    pairs = [(a, b) for i, a in enumerate(variables) for b in variables[i + 1:]]
    # Rows are complete, so every pair shares the per-variable variances:
    # 28 covariances and 8 variances in one pass instead of 84 pair moments.
    row = f.agg(F.count(F.lit(1)).alias("n"),
                *[F.var_pop(v).alias(f"var__{v}") for v in variables],
                *[F.covar_pop(a, b).alias(f"{a}__{b}") for a, b in pairs]).first()
    n = int(row["n"])
    r = {}
    for a, b in pairs:
        va, vb, cov = row[f"var__{a}"], row[f"var__{b}"], row[f"{a}__{b}"]
        r[(a, b)] = (None if va is None or vb is None or cov is None or va <= 0 or vb <= 0
                     else max(-1.0, min(1.0, cov / math.sqrt(va * vb))))
    with_target = sorted(PREDICTORS, key=lambda v: (r[(TARGET, v)] is None,
                                                    -(r[(TARGET, v)] or 0.0), v))
    pos = {TARGET: 1, **{v: i + 2 for i, v in enumerate(with_target)}}
    out = []
    for (a, b), value in r.items():
        hi, lo = (a, b) if pos[a] > pos[b] else (b, a)
        p = None
        if value is not None and n > 2:
            if abs(value) >= 1:
                p = 0.0
            else:
                p = t_two_sided_p_value(value * math.sqrt((n - 2) / (1 - value * value)), n - 2)
        out.append((hi, lo, pos[hi], pos[lo], n, value, p,
                    "" if p is None else "***" if p < 0.001 else "**" if p < 0.01
                    else "*" if p < 0.05 else ""))
    return spark.createDataFrame(out, "row_var string, col_var string, row_pos int, col_pos int, "
                                      "n bigint, r double, p double, stars string")


def _arr_delay_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_flights(spark, data_dir).where(F.col("arr_delay").isNotNull())


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers of arrival delay; whiskers are observed values."""
    f = _arr_delay_values(spark, data_dir)
    box = box_numbers(value_counts(f, "arr_delay"), [])
    return box.select("n", "min", "q1", "median", "q3", "max", "iqr", "fence_low",
                      "fence_high", "whisker_low", "whisker_high", "n_outliers")


def box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights outside their carrier's box-plot fences."""
    f = _arr_delay_values(spark, data_dir)
    fences = box_numbers(value_counts(f, "arr_delay", ["carrier"]), ["carrier"]).select(
        "carrier", "fence_low", "fence_high")
    x = attach(f.select("flight_id", "carrier", "arr_delay"), fences, ["carrier"])
    return (x.where((F.col("arr_delay") < F.col("fence_low"))
                    | (F.col("arr_delay") > F.col("fence_high")))
            .select("flight_id", "carrier", "arr_delay", "fence_low", "fence_high",
                    F.when(F.col("arr_delay") < F.col("fence_low"), "low").otherwise("high")
                    .alias("side")))


def box_by_mean(spark: SparkSession, data_dir: str, keep_each_side: int = 5) -> DataFrame:
    """Arrival-delay boxes per origin ordered by mean; with more than ten
    origins only the five lowest and five highest means are kept."""
    f = _arr_delay_values(spark, data_dir)
    vc = value_counts(f, "arr_delay", ["origin"])
    box = box_numbers(vc, ["origin"])
    overall = vc.agg((F.sum(F.col("v") * F.col("cnt")) / F.sum("cnt")).alias("overall_mean"))
    up = Window.orderBy(F.col("mean").asc(), F.col("origin"))
    down = Window.orderBy(F.col("mean").desc(), F.col("origin"))
    n_groups = Window.partitionBy()
    ranked = (box.withColumn("_lo", F.row_number().over(up))
              .withColumn("_hi", F.row_number().over(down))
              .withColumn("_k", F.count(F.lit(1)).over(n_groups)))
    kept = ranked.where((F.col("_k") <= 2 * keep_each_side)
                        | (F.col("_lo") <= keep_each_side) | (F.col("_hi") <= keep_each_side))
    kept = kept.withColumn("box_order", F.row_number().over(up))
    kept = attach(kept, overall)
    return kept.select("origin", "n", "mean", F.bround("mean", 2).alias("mean_rounded"),
                       "q1", "median", "q3", "whisker_low", "whisker_high",
                       F.col("box_order").cast("int").alias("box_order"), "overall_mean")


def scatter_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of air time on distance with standard errors,
    Pearson r and its two-sided t-test p-value."""
    f = current_flights(spark, data_dir).where(F.col("air_time").isNotNull())
    y, x = F.col("air_time"), F.col("distance").cast("double")
    s = f.agg(F.regr_count(y, x).alias("n"), F.regr_sxx(y, x).alias("sxx"),
              F.regr_sxy(y, x).alias("sxy"), F.regr_syy(y, x).alias("syy"),
              F.regr_avgx(y, x).alias("mx"), F.regr_avgy(y, x).alias("my"))
    n = F.col("n").cast("double")
    slope = F.try_divide(F.col("sxy"), F.col("sxx"))
    sse = F.col("syy") - F.col("sxy") * slope
    sigma = F.sqrt(F.greatest(sse, F.lit(0.0)) / (n - 2))
    r = F.try_divide(F.col("sxy"), F.sqrt(F.col("sxx") * F.col("syy")))
    out = s.select(
        F.col("n").cast("bigint").alias("n"), slope.alias("slope"),
        (F.col("my") - slope * F.col("mx")).alias("intercept"),
        F.when(n > 2, sigma).alias("sigma"),
        F.when(n > 2, sigma / F.sqrt(F.col("sxx"))).alias("se_slope"),
        F.when(n > 2, sigma * F.sqrt(1 / n + F.col("mx") * F.col("mx") / F.col("sxx")))
        .alias("se_intercept"),
        r.alias("r"))
    t = F.when((F.abs(F.col("r")) < 1) & (F.col("n") > 2),
               F.col("r") * F.sqrt((F.col("n") - 2) / (1 - F.col("r") * F.col("r"))))
    out = out.withColumn("t", t)
    return out.withColumn("p", nan_safe(t_two_sided_p(F.col("t"), F.col("n") - 2)))


def joint_distribution(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Two-dimensional bin counts of distance and air time with both
    marginal histograms (empty marginal bins included)."""
    f = (current_flights(spark, data_dir).where(F.col("air_time").isNotNull())
         .select(F.col("distance").cast("double").alias("x"), F.col("air_time").alias("y")))
    rng = f.agg(F.min("x").alias("x0"), F.max("x").alias("x1"),
                F.min("y").alias("y0"), F.max("y").alias("y1"))
    b = attach(f, rng).select(
        equal_width_bin(F.col("x"), F.col("x0"), F.col("x1"), bins).alias("xbin"),
        equal_width_bin(F.col("y"), F.col("y0"), F.col("y1"), bins).alias("ybin"))
    counted = b.groupBy("xbin", "ybin").agg(F.count(F.lit(1)).alias("n"))
    cells = counted.where(F.col("xbin").isNotNull() & F.col("ybin").isNotNull()).select(
        F.lit("cell").alias("kind"), "xbin", "ybin", "n")
    all_bins = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    xm = counted.where(F.col("xbin").isNotNull()).groupBy(F.col("xbin").alias("bin")).agg(
        F.sum("n").alias("n"))
    ym = counted.where(F.col("ybin").isNotNull()).groupBy(F.col("ybin").alias("bin")).agg(
        F.sum("n").alias("n"))
    xm = all_bins.join(xm, "bin", "left").select(
        F.lit("x").alias("kind"), F.col("bin").alias("xbin"), F.lit(0).alias("ybin"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))
    ym = all_bins.join(ym, "bin", "left").select(
        F.lit("y").alias("kind"), F.lit(0).alias("xbin"), F.col("bin").alias("ybin"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))
    return cells.unionByName(xm).unionByName(ym)


def carrier_punctuality_report(spark: SparkSession, data_dir: str,
                               on_time_minutes: float = 15.0) -> DataFrame:
    """On-time share, mean delay and league rank per carrier code with the
    carrier name; codes unknown to the carrier table keep a null name."""
    f = current_flights(spark, data_dir)
    arrived = F.col("arr_delay").isNotNull()
    per = f.groupBy("carrier").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(arrived).alias("arrived"),
        F.count_if(arrived & (F.col("arr_delay") < on_time_minutes)).alias("on_time"),
        F.avg("arr_delay").alias("mean_arr_delay"))
    per = per.withColumn("on_time_share", F.try_divide(F.col("on_time").cast("double"),
                                                       F.col("arrived").cast("double")))
    names = read_table(spark, data_dir, "carriers").select("carrier", "name")
    # Aggregate first: the join sees one row per carrier code.
    out = per.join(names, "carrier", "left")
    rank = Window.orderBy(F.col("on_time_share").desc_nulls_last(), F.col("carrier"))
    return out.select("carrier", "name", "flights", "arrived", "on_time", "on_time_share",
                      "mean_arr_delay", F.row_number().over(rank).cast("int").alias("rank"))


def top_delayed_flights(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k current flights with the largest arrival delay (a top-k report:
    each task keeps its own k best, then the k overall)."""
    f = current_flights(spark, data_dir).where(F.col("arr_delay").isNotNull())
    top = f.orderBy(F.col("arr_delay").desc(), F.col("flight_id")).limit(k).select(
        "flight_id", "carrier", "origin", "sched_dep", "arr_delay")
    pos = Window.orderBy(F.col("arr_delay").desc(), F.col("flight_id"))
    return top.select(F.row_number().over(pos).cast("int").alias("position"),
                      "flight_id", "carrier", "origin", "sched_dep", "arr_delay")


def bar_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current flights per carrier and status, zero cells included."""
    f = current_flights(spark, data_dir)
    counts = f.groupBy("carrier", "status").agg(F.count(F.lit(1)).alias("n"))
    grid = complete_grid(counts, ["carrier"], "status", {"n": 0})
    order = F.dense_rank().over(Window.orderBy("carrier"))
    return grid.select("carrier", "status", F.col("n").cast("bigint").alias("n"),
                       order.cast("int").alias("carrier_order"))


def stacked_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seats per origin stacked by carrier (ascending code) with offsets and
    shares of each origin's total."""
    f = current_flights(spark, data_dir)
    sums = f.groupBy("origin", "carrier").agg(F.sum("seats").alias("seats"))
    grid = complete_grid(sums, ["origin"], "carrier", {"seats": 0})
    w = Window.partitionBy("origin").orderBy("carrier")
    total = F.sum("seats").over(Window.partitionBy("origin"))
    offset = F.coalesce(F.sum("seats").over(w.rowsBetween(Window.unboundedPreceding, -1)),
                        F.lit(0))
    out = grid.select("origin", "carrier", F.col("seats").cast("bigint").alias("seats"),
                      offset.cast("bigint").alias("offset"), total.alias("_total"))
    return out.select("origin", "carrier", "seats", "offset",
                      F.try_divide(100.0 * F.col("seats"), F.col("_total")).alias("percent"),
                      F.try_divide(100.0 * F.col("offset"), F.col("_total"))
                      .alias("percent_offset"))


def line_series(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Monthly mean departure delay of the ten busiest carriers."""
    f = current_flights(spark, data_dir)
    busiest = (f.groupBy("carrier").agg(F.count(F.lit(1)).alias("_n"))
               .orderBy(F.col("_n").desc(), F.col("carrier")).limit(top).select("carrier"))
    kept = f.where(F.col("dep_delay").isNotNull()).join(F.broadcast(busiest), "carrier")
    series = kept.groupBy("carrier", _month().alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("dep_delay").alias("mean_dep_delay"))
    point = F.row_number().over(Window.partitionBy("carrier").orderBy("month"))
    return series.select("carrier", "month", "n", "mean_dep_delay",
                         point.cast("int").alias("point"))


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival-delay histogram with one equal-width bin per distinct value,
    densities that integrate to one, and mean, median and mode markers."""
    f = _arr_delay_values(spark, data_dir)
    vc = value_counts(f, "arr_delay")
    k = vc.agg(F.count(F.lit(1)).alias("k"))
    prof = attach(profile_from_counts(vc, [], {"median": 0.5}, moments=False), k)
    width = (F.col("max") - F.col("min")) / F.col("k")
    binned = attach(vc, prof.select("min", "max", "k")).select(
        F.col("v"), F.col("cnt"), equal_width_bin(F.col("v"), F.col("min"), F.col("max"),
                                                  F.col("k")).alias("bin"))
    counts = binned.groupBy("bin").agg(F.sum("cnt").alias("count"))
    k_value = k.first()["k"] or 0
    bins = spark.range(1, k_value + 1).select(F.col("id").cast("int").alias("bin"))
    out = attach(bins.join(counts, "bin", "left"), prof)
    w = width
    lo = F.col("min") + (F.col("bin") - 1) * w
    hi = F.when(F.col("bin") == F.col("k"), F.col("max")).otherwise(F.col("min") + F.col("bin") * w)
    cnt = F.coalesce(F.col("count"), F.lit(0)).cast("bigint")
    return out.select(
        "bin", lo.alias("lo"), hi.alias("hi"), cnt.alias("count"),
        F.when(w > 0, cnt / (F.col("n") * w)).alias("density"),
        "mean", "median", "mode")


def datetime_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar fields of the scheduled departure: 7-day weeks from 1 January,
    weekday 0 = Sunday, and German day and month names."""
    f = current_flights(spark, data_dir)
    t = F.col("sched_dep")
    doy = F.dayofyear(t)
    wday = F.dayofweek(t) - 1
    days = F.array(*[F.lit(d) for d in GERMAN_WEEKDAYS])     # Monday first
    months = F.array(*[F.lit(m) for m in GERMAN_MONTHS])
    return f.select(
        "flight_id", F.year(t).alias("year"), F.quarter(t).alias("quarter"),
        F.month(t).alias("month"), F.dayofmonth(t).alias("day"), F.hour(t).alias("hour"),
        F.minute(t).alias("minute"), doy.alias("day_of_year"),
        (F.floor((doy - 1) / 7) + 1).cast("int").alias("week"), wday.alias("wday"),
        (F.hour(t) < 12).alias("am"),
        F.element_at(days, F.pmod(wday + 6, F.lit(7)) + 1).alias("weekday_de"),
        F.element_at(months, F.month(t)).alias("month_de"))


def unpivot_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departure and arrival delay in long form, missing values kept."""
    f = current_flights(spark, data_dir)
    return f.select("flight_id", "dep_delay", "arr_delay").unpivot(
        ["flight_id"], DELAY_COLUMNS, "measure", "minutes")


def flights_with_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current flight with its carrier's name and country (left join)."""
    f = current_flights(spark, data_dir).select("flight_id", "carrier")
    carriers = read_table(spark, data_dir, "carriers").select("carrier", "name", "country")
    return f.join(carriers, "carrier", "left").select("flight_id", "carrier", "name", "country")


def successive_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change in arrival delay from the aircraft's previous flight (ordered
    by scheduled departure, then flight_id). Previous rows come from
    bucketed windows, so a very busy aircraft is not one task."""
    f = current_flights(spark, data_dir).where(F.col("tailnum").isNotNull()).select(
        "flight_id", "tailnum", "sched_dep", "arr_delay")
    x = previous_row(f, ["tailnum"], ["sched_dep", "flight_id"], ["flight_id", "arr_delay"])
    return x.where(F.col("prev_flight_id").isNotNull()).select(
        "flight_id", "tailnum", "prev_flight_id",
        (F.col("arr_delay") - F.col("prev_arr_delay")).alias("diff"))


def summarize_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric profile of arrival delay per carrier (the summary's conventions:
    sample sd, skewness g1, kurtosis g2 + 3, fences at 1.5 IQR)."""
    from tafelwerk.operators.profile import numeric_summary
    out = numeric_summary(current_flights(spark, data_dir), "arr_delay", ["carrier"])
    return out.select("carrier", "n_total", "n_valid", "n_missing", "mode", "median", "mean", "min",
                      "max", "sd", "q1", "q3", "iqr", "fence_low", "fence_high", "skewness",
                      "kurtosis", "skew_label", "kurtosis_label")


# Reference SQL (DuckDB, tables as views under their names) stating what the
# jobs above return; tests compare each job with its statement.

CURRENT_FLIGHTS_CTE = """
WITH cur AS (
  SELECT * REPLACE (upper(trim(carrier)) AS carrier,
                    CASE WHEN isnan(dep_delay) THEN NULL ELSE dep_delay END AS dep_delay,
                    CASE WHEN isnan(arr_delay) THEN NULL ELSE arr_delay END AS arr_delay,
                    CASE WHEN isnan(air_time) THEN NULL ELSE air_time END AS air_time)
  FROM flights
  QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY loaded_at DESC) = 1)
"""

GROUP_DELAY_SUMMARY_SQL = CURRENT_FLIGHTS_CTE + """
SELECT carrier, CAST(date_trunc('month', sched_dep) AS DATE) AS month, count(*) AS flights,
       avg(dep_delay) AS mean_dep_delay, avg(arr_delay) AS mean_arr_delay,
       CAST(sum(CASE WHEN status = 'arrived' THEN distance END) AS BIGINT) AS distance_km,
       sum(dep_delay * arr_delay) AS sum_dep_arr
FROM cur GROUP BY ALL
"""

COLUMN_STATS_SQL = CURRENT_FLIGHTS_CTE + """
, long AS (
  UNPIVOT (SELECT dep_delay, arr_delay, air_time, CAST(distance AS DOUBLE) AS distance,
                  CAST(seats AS DOUBLE) AS seats, CAST(plane_age AS DOUBLE) AS plane_age,
                  origin_precip, origin_visib FROM cur)
  ON dep_delay, arr_delay, air_time, distance, seats, plane_age, origin_precip, origin_visib
  INTO NAME column_name VALUE v)
, s AS (SELECT column_name, count(v) AS n, sum(v) AS total, min(v) AS mn, max(v) AS mx,
               avg(v) AS mean, stddev_samp(v) AS sds, stddev_pop(v) AS sdp
        FROM long GROUP BY column_name)
, m AS (SELECT l.column_name, avg(power(v - s.mean, 2)) AS m2, avg(power(v - s.mean, 3)) AS m3,
               avg(power(v - s.mean, 4)) AS m4
        FROM long l JOIN s USING (column_name) GROUP BY l.column_name)
SELECT column_name, n, total AS sum, mn AS min, mx AS max, mean, sds AS sd_sample, sdp AS sd_pop,
       CASE WHEN m2 > 0 THEN m3 / pow(m2, 1.5) END AS skew_g1,
       CASE WHEN m2 > 0 THEN m4 / (m2 * m2) - 3 END AS kurt_g2,
       CASE WHEN m2 > 0 AND n > 2 THEN m3 / pow(m2, 1.5) * sqrt(n * (n - 1)) / (n - 2) END AS skew_G1,
       CASE WHEN m2 > 0 AND n > 3
            THEN ((n + 1) * (m4 / (m2 * m2) - 3) + 6) * (n - 1) / ((n - 2) * (n - 3)) END AS kurt_G2
FROM s JOIN m USING (column_name)
"""

COLUMN_QUANTILES_SQL = CURRENT_FLIGHTS_CTE + """
, long AS (UNPIVOT (SELECT dep_delay, arr_delay, air_time FROM cur)
           ON dep_delay, arr_delay, air_time INTO NAME column_name VALUE v)
SELECT column_name, unnest([0.1, 0.25, 0.5, 0.75, 0.9]::DOUBLE[]) AS p,
       unnest(quantile_cont(v, [0.1, 0.25, 0.5, 0.75, 0.9])) AS value
FROM long GROUP BY column_name
"""

ARG_EXTREME_SQL = CURRENT_FLIGHTS_CTE + """
, v AS (SELECT * FROM cur WHERE arr_delay IS NOT NULL)
, hi AS (SELECT carrier, flight_id AS max_flight_id, arr_delay AS max_delay FROM v
         QUALIFY row_number() OVER (PARTITION BY carrier ORDER BY arr_delay DESC, sched_dep, flight_id) = 1)
, lo AS (SELECT carrier, flight_id AS min_flight_id, arr_delay AS min_delay FROM v
         QUALIFY row_number() OVER (PARTITION BY carrier ORDER BY arr_delay, sched_dep, flight_id) = 1)
SELECT carrier, max_flight_id, max_delay, min_flight_id, min_delay FROM hi JOIN lo USING (carrier)
"""

PIVOT_MEAN_SQL = CURRENT_FLIGHTS_CTE + """
SELECT carrier,
""" + ",\n".join(f"       avg(arr_delay) FILTER (WHERE month(sched_dep) = {m}) AS m{m:02d}"
                 for m in range(1, 13)) + """
FROM cur WHERE arr_delay IS NOT NULL GROUP BY carrier
"""

BOX_STATS_SQL = CURRENT_FLIGHTS_CTE + """
, v AS (SELECT arr_delay AS x FROM cur WHERE arr_delay IS NOT NULL)
, q AS (SELECT count(*) AS n, min(x) AS mn, max(x) AS mx, quantile_cont(x, 0.25) AS q1,
               quantile_cont(x, 0.5) AS med, quantile_cont(x, 0.75) AS q3 FROM v)
, f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS fl, q3 + 1.5 * (q3 - q1) AS fh FROM q)
SELECT n, mn AS min, q1, med AS median, q3, mx AS max, iqr, fl AS fence_low, fh AS fence_high,
       (SELECT min(x) FROM v WHERE x >= fl) AS whisker_low,
       (SELECT max(x) FROM v WHERE x <= fh) AS whisker_high,
       (SELECT count(*) FROM v WHERE x < fl OR x > fh) AS n_outliers
FROM f
"""

BOX_OUTLIERS_SQL = CURRENT_FLIGHTS_CTE + """
, v AS (SELECT * FROM cur WHERE arr_delay IS NOT NULL)
, q AS (SELECT carrier, quantile_cont(arr_delay, 0.25) AS q1, quantile_cont(arr_delay, 0.75) AS q3
        FROM v GROUP BY carrier)
SELECT flight_id, carrier, arr_delay, q1 - 1.5 * (q3 - q1) AS fence_low,
       q3 + 1.5 * (q3 - q1) AS fence_high,
       CASE WHEN arr_delay < q1 - 1.5 * (q3 - q1) THEN 'low' ELSE 'high' END AS side
FROM v JOIN q USING (carrier)
WHERE arr_delay < q1 - 1.5 * (q3 - q1) OR arr_delay > q3 + 1.5 * (q3 - q1)
"""

BOX_BY_MEAN_SQL = CURRENT_FLIGHTS_CTE + """
, v AS (SELECT origin, arr_delay AS x FROM cur WHERE arr_delay IS NOT NULL)
, g AS (SELECT origin, count(*) AS n, avg(x) AS mean, quantile_cont(x, 0.25) AS q1,
               quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3 FROM v GROUP BY origin)
, w AS (SELECT g.origin, min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
               max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS whisker_high
        FROM v JOIN g USING (origin) GROUP BY g.origin)
, r AS (SELECT *, row_number() OVER (ORDER BY mean, origin) AS lo,
               row_number() OVER (ORDER BY mean DESC, origin) AS hi, count(*) OVER () AS k FROM g)
, kept AS (SELECT * FROM r WHERE k <= 10 OR lo <= 5 OR hi <= 5)
SELECT origin, n, mean, round_even(mean, 2) AS mean_rounded, q1, median, q3, whisker_low,
       whisker_high, CAST(row_number() OVER (ORDER BY mean, origin) AS INTEGER) AS box_order,
       (SELECT avg(x) FROM v) AS overall_mean
FROM kept JOIN w USING (origin)
"""

CARRIER_PUNCTUALITY_REPORT_SQL = CURRENT_FLIGHTS_CTE + """
, g AS (SELECT carrier, count(*) AS flights, count(arr_delay) AS arrived,
               count(*) FILTER (WHERE arr_delay < 15) AS on_time, avg(arr_delay) AS mean_arr_delay
        FROM cur GROUP BY carrier)
SELECT g.carrier, c.name, flights, arrived, on_time,
       CASE WHEN arrived > 0 THEN on_time / arrived END AS on_time_share, mean_arr_delay,
       CAST(row_number() OVER (ORDER BY CASE WHEN arrived > 0 THEN on_time / arrived END DESC NULLS LAST,
                                        g.carrier) AS INTEGER) AS rank
FROM g LEFT JOIN carriers c ON c.carrier = g.carrier
"""

TOP_DELAYED_FLIGHTS_SQL = CURRENT_FLIGHTS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY arr_delay DESC, flight_id) AS INTEGER) AS position,
       flight_id, carrier, origin, sched_dep, arr_delay
FROM cur WHERE arr_delay IS NOT NULL
ORDER BY arr_delay DESC, flight_id LIMIT 100
"""

BAR_COUNTS_SQL = CURRENT_FLIGHTS_CTE + """
, c AS (SELECT DISTINCT carrier FROM cur), s AS (SELECT DISTINCT status FROM cur)
, n AS (SELECT carrier, status, count(*) AS n FROM cur GROUP BY ALL)
SELECT c.carrier, s.status, coalesce(n.n, 0) AS n,
       CAST(dense_rank() OVER (ORDER BY c.carrier) AS INTEGER) AS carrier_order
FROM c CROSS JOIN s LEFT JOIN n ON n.carrier = c.carrier AND n.status = s.status
"""

STACKED_SUMS_SQL = CURRENT_FLIGHTS_CTE + """
, o AS (SELECT DISTINCT origin FROM cur), c AS (SELECT DISTINCT carrier FROM cur)
, s AS (SELECT origin, carrier, sum(seats) AS seats FROM cur GROUP BY ALL)
, g AS (SELECT o.origin, c.carrier, CAST(coalesce(s.seats, 0) AS BIGINT) AS seats
        FROM o CROSS JOIN c LEFT JOIN s ON s.origin = o.origin AND s.carrier = c.carrier)
, x AS (SELECT *, coalesce(sum(seats) OVER (PARTITION BY origin ORDER BY carrier
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off,
               sum(seats) OVER (PARTITION BY origin) AS total FROM g)
SELECT origin, carrier, seats, CAST(off AS BIGINT) AS "offset",
       CASE WHEN total <> 0 THEN 100.0 * seats / total END AS percent,
       CASE WHEN total <> 0 THEN 100.0 * off / total END AS percent_offset
FROM x
"""

LINE_SERIES_SQL = CURRENT_FLIGHTS_CTE + """
, top AS (SELECT carrier FROM cur GROUP BY carrier ORDER BY count(*) DESC, carrier LIMIT 10)
, s AS (SELECT carrier, CAST(date_trunc('month', sched_dep) AS DATE) AS month, count(*) AS n,
               avg(dep_delay) AS mean_dep_delay
        FROM cur WHERE dep_delay IS NOT NULL AND carrier IN (SELECT carrier FROM top) GROUP BY ALL)
SELECT *, CAST(row_number() OVER (PARTITION BY carrier ORDER BY month) AS INTEGER) AS point FROM s
"""

HISTOGRAM_SQL = CURRENT_FLIGHTS_CTE + """
, v AS (SELECT arr_delay AS x FROM cur WHERE arr_delay IS NOT NULL)
, st AS (SELECT count(*) AS n, count(DISTINCT x) AS k, min(x) AS mn, max(x) AS mx, avg(x) AS mean,
                quantile_cont(x, 0.5) AS median FROM v)
, md AS (SELECT x AS mode FROM v GROUP BY x ORDER BY count(*) DESC, x LIMIT 1)
, b AS (SELECT CAST(i AS INTEGER) AS bin, mn + (i - 1) * (mx - mn) / k AS lo,
               CASE WHEN i = k THEN mx ELSE mn + i * (mx - mn) / k END AS hi, i = k AS last
        FROM st, range(1, k + 1) t(i))
SELECT b.bin, b.lo, b.hi,
       (SELECT count(*) FROM v WHERE x >= b.lo AND (x < b.hi OR (b.last AND x <= b.hi))) AS count,
       CASE WHEN (mx - mn) > 0 THEN
         (SELECT count(*) FROM v WHERE x >= b.lo AND (x < b.hi OR (b.last AND x <= b.hi)))
         / (n * (mx - mn) / k) END AS density,
       mean, median, mode
FROM b, st, md
"""

DATETIME_PARTS_SQL = CURRENT_FLIGHTS_CTE + """
SELECT flight_id, CAST(year(sched_dep) AS INTEGER) AS year, CAST(quarter(sched_dep) AS INTEGER) AS quarter,
       CAST(month(sched_dep) AS INTEGER) AS month, CAST(day(sched_dep) AS INTEGER) AS day,
       CAST(hour(sched_dep) AS INTEGER) AS hour, CAST(minute(sched_dep) AS INTEGER) AS minute,
       CAST(dayofyear(sched_dep) AS INTEGER) AS day_of_year,
       CAST(floor((dayofyear(sched_dep) - 1) / 7) + 1 AS INTEGER) AS week,
       CAST(dayofweek(sched_dep) AS INTEGER) AS wday, hour(sched_dep) < 12 AS am,
       ['Montag', 'Dienstag', 'Mittwoch', 'Donnerstag', 'Freitag', 'Samstag', 'Sonntag'][isodow(sched_dep)]
         AS weekday_de,
       ['Januar', 'Februar', 'März', 'April', 'Mai', 'Juni', 'Juli', 'August', 'September',
        'Oktober', 'November', 'Dezember'][month(sched_dep)] AS month_de
FROM cur
"""

UNPIVOT_DELAYS_SQL = CURRENT_FLIGHTS_CTE + """
SELECT flight_id, measure, minutes
FROM (SELECT flight_id, dep_delay, arr_delay FROM cur)
UNPIVOT INCLUDE NULLS (minutes FOR measure IN (dep_delay, arr_delay))
"""

FLIGHTS_WITH_CARRIER_SQL = CURRENT_FLIGHTS_CTE + """
SELECT f.flight_id, f.carrier, c.name, c.country FROM cur f LEFT JOIN carriers c ON c.carrier = f.carrier
"""

SUCCESSIVE_DIFF_SQL = CURRENT_FLIGHTS_CTE + """
SELECT * FROM (
  SELECT flight_id, tailnum,
         lag(flight_id) OVER (PARTITION BY tailnum ORDER BY sched_dep, flight_id) AS prev_flight_id,
         arr_delay - lag(arr_delay) OVER (PARTITION BY tailnum ORDER BY sched_dep, flight_id) AS diff
  FROM cur WHERE tailnum IS NOT NULL)
WHERE prev_flight_id IS NOT NULL
"""

SUMMARIZE_ARRIVAL_DELAY_SQL = CURRENT_FLIGHTS_CTE + """
, t AS (SELECT carrier, count(*) AS n_total, count(arr_delay) AS n_valid FROM cur GROUP BY carrier)
, v AS (SELECT carrier, arr_delay AS x FROM cur WHERE arr_delay IS NOT NULL)
, s AS (SELECT carrier, avg(x) AS mean, min(x) AS mn, max(x) AS mx, stddev_samp(x) AS sd,
               quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
               quantile_cont(x, 0.75) AS q3 FROM v GROUP BY carrier)
, m AS (SELECT v.carrier, avg(power(x - mean, 2)) AS m2, avg(power(x - mean, 3)) AS m3,
               avg(power(x - mean, 4)) AS m4 FROM v JOIN s USING (carrier) GROUP BY v.carrier)
, md AS (SELECT carrier, x AS mode FROM v GROUP BY carrier, x
         QUALIFY row_number() OVER (PARTITION BY carrier ORDER BY count(*) DESC, x) = 1)
, r AS (SELECT t.carrier, n_total, n_valid, n_total - n_valid AS n_missing, mode, median, mean,
               mn AS min, mx AS max, sd, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS fence_low,
               q3 + 1.5 * (q3 - q1) AS fence_high,
               CASE WHEN m2 > 0 THEN m3 / pow(m2, 1.5) END AS skewness,
               CASE WHEN m2 > 0 THEN m4 / (m2 * m2) END AS kurtosis
        FROM t LEFT JOIN s USING (carrier) LEFT JOIN m USING (carrier) LEFT JOIN md USING (carrier))
SELECT *, CASE WHEN skewness > 0 THEN 'right' WHEN skewness < 0 THEN 'left'
               WHEN skewness = 0 THEN 'symmetric' END AS skew_label,
          CASE WHEN kurtosis > 3 THEN 'leptokurtic' WHEN kurtosis IS NOT NULL THEN 'platykurtic' END
            AS kurtosis_label
FROM r
"""

JOINT_DISTRIBUTION_SQL = CURRENT_FLIGHTS_CTE + """
, v AS (SELECT CAST(distance AS DOUBLE) AS x, air_time AS y FROM cur WHERE air_time IS NOT NULL)
, r AS (SELECT min(x) AS x0, max(x) AS x1, min(y) AS y0, max(y) AS y1 FROM v)
, bins AS (SELECT CAST(i AS INTEGER) AS b FROM range(1, 21) t(i))
, xb AS (SELECT b, x0 + (b - 1) * (x1 - x0) / 20 AS lo, CASE WHEN b = 20 THEN x1 ELSE x0 + b * (x1 - x0) / 20 END AS hi
         FROM bins, r)
, yb AS (SELECT b, y0 + (b - 1) * (y1 - y0) / 20 AS lo, CASE WHEN b = 20 THEN y1 ELSE y0 + b * (y1 - y0) / 20 END AS hi
         FROM bins, r)
, lab AS (SELECT (SELECT b FROM xb WHERE v.x >= xb.lo AND (v.x < xb.hi OR (xb.b = 20 AND v.x <= xb.hi))) AS xbin,
                 (SELECT b FROM yb WHERE v.y >= yb.lo AND (v.y < yb.hi OR (yb.b = 20 AND v.y <= yb.hi))) AS ybin
          FROM v)
SELECT 'cell' AS kind, xbin, ybin, count(*) AS n FROM lab WHERE xbin IS NOT NULL AND ybin IS NOT NULL
GROUP BY xbin, ybin
UNION ALL
SELECT 'x', bins.b, 0, (SELECT count(*) FROM lab WHERE lab.xbin = bins.b) FROM bins
UNION ALL
SELECT 'y', 0, bins.b, (SELECT count(*) FROM lab WHERE lab.ybin = bins.b) FROM bins
"""


def row_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per current flight, statistics across its departure and arrival delay
    (count of known values, sum, min, max, mean, median, sd)."""
    from tafelwerk.operators.aggregates import row_stats as across
    return across(current_flights(spark, data_dir), DELAY_COLUMNS, keep=["flight_id"])


def pooled_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """One set of statistics over every departure and arrival delay cell of
    the current flights, missing cells skipped."""
    from tafelwerk.operators.aggregates import pooled_stats as pooled
    return pooled(current_flights(spark, data_dir), DELAY_COLUMNS,
                  {"q1": 0.25, "median": 0.5, "q3": 0.75})


def slice_rows(spark: SparkSession, data_dir: str, start: int = 1000, stop: int = 2000,
               step: int = 10) -> DataFrame:
    """Every tenth current flight among positions 1000-1999 in flight_id
    order, with its 0-based position; positions come from bucketed running
    counts, not a single-task window."""
    from tafelwerk.operators.prepare import slice_rows as take
    f = current_flights(spark, data_dir).select("flight_id", "carrier", "sched_dep", "arr_delay")
    return take(f, "flight_id", start, stop, step).select(
        F.col("position").cast("bigint").alias("position"), "flight_id", "carrier", "sched_dep",
        "arr_delay")
