"""Jobs that explain flight delays: by weather, by carrier and by late records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tafelwerk.functions.scalar import round_half_even
from tafelwerk.functions.stats import nan_to_null
from tafelwerk.operators.moments import profile_from_counts, value_counts
from tafelwerk.operators.records import join_null_safe
from tafelwerk.plans.flights import current_flights, normalise_flights
from tafelwerk.session import materialize, scratch_path
from tafelwerk.sources.tables import read_table


def delay_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival-delay profile of current flights by precipitation and visibility
    at the origin; unknown or negative measurements form a group of their own."""
    p, v = nan_to_null("origin_precip"), nan_to_null("origin_visib")
    precip = (F.when(p == 0, "dry").when((p > 0) & (p <= 0.1), "light")
              .when((p > 0.1) & (p <= 0.5), "moderate").when(p > 0.5, "heavy")
              .otherwise("unknown"))
    visib = (F.when((v >= 0) & (v < 5), "poor").when((v >= 5) & (v < 8), "fair")
             .when(v >= 8, "good").otherwise("unknown"))
    f = current_flights(spark, data_dir).select(precip.alias("precip"), visib.alias("visib"),
                                                "arr_delay")
    by = ["precip", "visib"]
    vc = value_counts(f, "arr_delay", by, with_nulls=True)
    known = vc.where(F.col("v").isNotNull())
    late = F.coalesce(F.sum(F.when(F.col("v") >= 15, F.col("cnt"))), F.lit(0))
    arrived = F.coalesce(F.sum(F.when(F.col("v").isNotNull(), F.col("cnt"))), F.lit(0))
    counts = vc.groupBy(*by).agg(F.sum("cnt").alias("flights"), arrived.alias("arrived"),
                                 F.try_divide(late, arrived).alias("late_share"))
    prof = profile_from_counts(known, by, {"q1": 0.25, "median": 0.5, "q3": 0.75})
    return join_null_safe(counts, prof, by, "left").select(
        *by, "flights", "arrived", "mean", F.col("sd_sample").alias("sd"), "q1", "median", "q3",
        "late_share")


def delay_fit_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of arrival delay on departure delay per carrier: a slope
    below one means that the carrier makes up delay in the air."""
    f = current_flights(spark, data_dir).where(F.col("dep_delay").isNotNull()
                                               & F.col("arr_delay").isNotNull())
    y, x = F.col("arr_delay"), F.col("dep_delay")
    s = f.groupBy("carrier").agg(
        F.count(F.lit(1)).alias("n"), F.regr_sxx(y, x).alias("sxx"), F.regr_syy(y, x).alias("syy"),
        F.regr_sxy(y, x).alias("sxy"), F.avg(x).alias("mx"), F.avg(y).alias("my"))
    slope = F.try_divide("sxy", "sxx")
    sse = F.greatest(F.col("syy") - slope * F.col("sxy"), F.lit(0.0))
    return s.select(
        "carrier", "n", slope.alias("slope"), (F.col("my") - slope * F.col("mx")).alias("intercept"),
        F.try_divide(F.col("sxy"), F.sqrt(F.col("sxx") * F.col("syy"))).alias("r"),
        F.when((F.col("n") > 2) & slope.isNotNull(), F.sqrt(sse / (F.col("n") - 2) / F.col("sxx")))
        .alias("se_slope"))


def month_end_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How records loaded after the end of a month changed each carrier's figures
    for it: flights and mean arrival delay as known at closing and today.

    All versions of a flight meet once, by flight_id."""
    raw = normalise_flights(read_table(spark, data_dir, "flights")).select(
        "flight_id", "loaded_at", "arr_delay", "carrier",
        F.trunc(F.col("sched_dep").cast("date"), "month").alias("month"))
    today = F.max_by(F.struct("carrier", "month", "arr_delay"), "loaded_at").over(
        Window.partitionBy("flight_id"))
    x = raw.withColumn("today", today)
    at_closing = F.when(F.col("loaded_at") < F.add_months("today.month", 1), F.col("loaded_at"))
    f = x.groupBy("flight_id").agg(
        F.first("today").alias("today"), F.count(at_closing).alias("versions"),
        F.max_by("arr_delay", at_closing).alias("was"))
    known, now, was = F.col("versions") > 0, F.col("today.arr_delay"), F.col("was")
    g = f.groupBy(F.col("today.carrier").alias("carrier"), F.col("today.month").alias("month")).agg(
        F.count_if(known).alias("closed_flights"), F.count(F.lit(1)).alias("current_flights"),
        F.count_if(~known).alias("late_flights"),
        F.count_if(known & ~now.eqNullSafe(was)).alias("revised_flights"),
        F.avg(F.when(known, was)).alias("closed_mean"), F.avg(now).alias("current_mean"))
    return g.withColumn("change", F.col("current_mean") - F.col("closed_mean"))


NAME_WIDTH = 25


def punctuality_bulletin(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Monthly punctuality bulletin, written as plain text in order of month and carrier:
    name, month, flights, share of arrivals less than 15 minutes late and mean delay.

    Returns the lines with their carrier and month."""
    per = current_flights(spark, data_dir).groupBy(
        "carrier", F.trunc(F.col("sched_dep").cast("date"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("flights"), F.count("arr_delay").alias("arrived"),
        F.count_if(F.col("arr_delay") < 15).alias("on_time"), F.avg("arr_delay").alias("mean"))
    names = read_table(spark, data_dir, "carriers").select("carrier", "name")
    x = per.join(names, "carrier", "left").withColumn("name", F.coalesce("name", "carrier"))
    mean = round_half_even(F.col("mean"), 1)
    share = round_half_even(F.try_divide(100 * F.col("on_time"), F.col("arrived")), 1)
    line = F.concat_ws(
        " | ", F.when(F.length("name") < NAME_WIDTH, F.rpad("name", NAME_WIDTH, " ")).otherwise(F.col("name")),
        F.date_format("month", "MM.yyyy"), F.format_string("%,d", "flights"),
        F.when(F.col("arrived") > 0, F.format_string("%.1f%%", share)).otherwise("-"),
        F.when(F.col("arrived") > 0, F.format_string("%+.1f", F.when(mean == 0, 0.0).otherwise(mean)))
        .otherwise("-"))
    lines = materialize(x.select("carrier", "month", line.alias("line")))
    path = output_path or scratch_path(spark, "punctuality_bulletin")
    lines.orderBy("month", "carrier").select("line").write.text(path)
    return lines


# Reference SQL (DuckDB, tables as views under their names) stating what the
# jobs above return; tests compare each job with its statement.

_CURRENT = """
WITH c AS (SELECT * REPLACE (upper(trim(carrier)) AS carrier,
                             CASE WHEN isnan(arr_delay) THEN NULL ELSE arr_delay END AS arr_delay,
                             CASE WHEN isnan(dep_delay) THEN NULL ELSE dep_delay END AS dep_delay)
           FROM flights QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY loaded_at DESC) = 1)
"""

DELAY_BY_WEATHER_SQL = _CURRENT + """
SELECT CASE WHEN isnan(origin_precip) THEN 'unknown' WHEN origin_precip = 0 THEN 'dry'
            WHEN origin_precip > 0.5 THEN 'heavy' WHEN origin_precip > 0.1 THEN 'moderate'
            WHEN origin_precip > 0 THEN 'light' ELSE 'unknown' END AS precip,
       CASE WHEN isnan(origin_visib) THEN 'unknown' WHEN origin_visib >= 8 THEN 'good'
            WHEN origin_visib >= 5 THEN 'fair' WHEN origin_visib >= 0 THEN 'poor' ELSE 'unknown' END AS visib,
       count(*) AS flights, count(arr_delay) AS arrived, avg(arr_delay) AS mean, stddev_samp(arr_delay) AS sd,
       quantile_cont(arr_delay, 0.25) AS q1, quantile_cont(arr_delay, 0.5) AS median,
       quantile_cont(arr_delay, 0.75) AS q3,
       count(*) FILTER (WHERE arr_delay >= 15) / nullif(count(arr_delay), 0) AS late_share
FROM c GROUP BY ALL
"""

DELAY_FIT_BY_CARRIER_SQL = _CURRENT + """
, s AS (SELECT carrier, count(*) AS n, regr_sxx(arr_delay, dep_delay) AS sxx, regr_syy(arr_delay, dep_delay) AS syy,
               regr_sxy(arr_delay, dep_delay) AS sxy, avg(arr_delay) AS my, avg(dep_delay) AS mx
        FROM c WHERE arr_delay IS NOT NULL AND dep_delay IS NOT NULL GROUP BY carrier)
SELECT carrier, n, sxy / nullif(sxx, 0) AS slope, my - sxy / nullif(sxx, 0) * mx AS intercept,
       sxy / nullif(sqrt(sxx * syy), 0) AS r,
       CASE WHEN n > 2 THEN sqrt(greatest(syy - sxy * sxy / nullif(sxx, 0), 0) / (n - 2) / nullif(sxx, 0)) END AS se_slope
FROM s
"""

MONTH_END_RESTATEMENT_SQL = _CURRENT + """
, t AS (SELECT flight_id, carrier, CAST(date_trunc('month', sched_dep) AS DATE) AS month, arr_delay AS now FROM c)
, b AS (SELECT f.flight_id, CASE WHEN isnan(f.arr_delay) THEN NULL ELSE f.arr_delay END AS was
        FROM flights f JOIN t USING (flight_id) WHERE f.loaded_at < t.month + INTERVAL 1 MONTH
        QUALIFY row_number() OVER (PARTITION BY f.flight_id ORDER BY f.loaded_at DESC) = 1)
SELECT t.carrier, t.month, count(b.flight_id) AS closed_flights, count(*) AS current_flights,
       count(*) - count(b.flight_id) AS late_flights,
       count(*) FILTER (WHERE b.flight_id IS NOT NULL AND now IS DISTINCT FROM was) AS revised_flights,
       avg(was) AS closed_mean, avg(now) AS current_mean, avg(now) - avg(was) AS change
FROM t LEFT JOIN b USING (flight_id) GROUP BY t.carrier, t.month
"""

PUNCTUALITY_BULLETIN_SQL = """
WITH f AS (SELECT upper(trim(carrier)) AS carrier, CAST(date_trunc('month', sched_dep) AS DATE) AS month,
                  CASE WHEN NOT isnan(arr_delay) THEN arr_delay END AS d
           FROM (SELECT DISTINCT ON (flight_id) * FROM flights ORDER BY flight_id, loaded_at DESC))
, g AS (SELECT carrier, month, count(*) AS n, count(d) AS k, round_even(100 * count(*) FILTER (WHERE d < 15) / count(d), 1) AS share,
               round_even(avg(d), 1) AS mean FROM f GROUP BY ALL)
SELECT carrier, month, concat_ws(' | ', coalesce(name, carrier) || repeat(' ', 25 - length(coalesce(name, carrier))),
       strftime(month, '%m.%Y'), format('{:,}', n), CASE WHEN k > 0 THEN printf('%.1f%%', share) ELSE '-' END,
       CASE WHEN k > 0 THEN printf('%+.1f', CASE WHEN mean = 0 THEN 0.0 ELSE mean END) ELSE '-' END) AS line
FROM g LEFT JOIN carriers USING (carrier)
"""
