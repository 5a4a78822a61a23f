"""Jobs on the event stream of users: time since other events, session paths, properties.

A user may hold any share of all events. Each user's time is therefore cut into ranges:
events meet within their range first, and only a few rows per range cross over to others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tafelwerk.functions.scalar import difftime, up_to_first
from tafelwerk.sources.tables import read_table

UNITS = ["secs", "mins", "hours", "days", "weeks"]


def user_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct events whose time, user and type are known."""
    events = read_table(spark, data_dir, "events")
    return events.dropna(subset=["ts", "user_id", "event_type"]).distinct()


def _steps_back(moments: DataFrame, keys: list[str]) -> DataFrame:
    """``near``: the moment before each one. ``far``: the latest earlier moment whose types
    differ from those of ``near``. Moments have a ``ts`` and the sorted ``types`` at that time."""
    order = Window.partitionBy(*keys).orderBy("ts")
    moment = F.struct("ts", "types")
    changed = F.when(F.lag("types").over(order) != F.col("types"), F.lag(moment).over(order))
    run = F.last("changed", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    return (moments.withColumn("near", F.lag(moment).over(order)).withColumn("changed", changed)
            .withColumn("before_run", run).withColumn("far", F.lag("before_run").over(order)).drop("changed"))


def previous_other(events: DataFrame, range_unit: str = "hour") -> DataFrame:
    """As-of join of every event (``user_id``, ``ts``, ``event_type``) with the same user's
    latest strictly earlier event of another type: ``prev_type`` and ``prev_ts``, null if
    there is none. Of several types at that time the alphabetically first is taken."""
    moments = (events.groupBy("user_id", F.date_trunc(range_unit, "ts").alias("range"), "ts")
               .agg(F.array_sort(F.collect_set("event_type")).alias("types")))
    inside = _steps_back(moments, ["user_id", "range"])
    # What a range hands on: its last moment, and the last one before that with other types.
    last = inside.groupBy("user_id", "range").agg(
        F.max_by(F.array_compact(F.array("before_run", F.struct("ts", "types"))), "ts").alias("ends"))
    carried = (_steps_back(last.select("user_id", "range", F.inline("ends")), ["user_id"])
               .groupBy("user_id", "range").agg(F.min_by(F.array("near", "far"), "ts").alias("carried")))
    reached = inside.join(carried, ["user_id", "range"]).select(
        "user_id", "ts", F.array_compact(F.concat(F.array("near", "far"), "carried")).alias("earlier"))
    own = F.array(F.col("event_type"))
    other = F.get(F.filter("earlier", lambda m: m.types != own), F.lit(0))
    return (events.join(reached, ["user_id", "ts"]).withColumn("_other", other)
            .withColumn("prev_type", F.get(F.array_except("_other.types", own), F.lit(0)))
            .withColumn("prev_ts", F.col("_other.ts")).drop("_other", "earlier"))


def time_since_other_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time from every event back to the user's latest earlier event of another type, in
    seconds, minutes, hours, days and weeks."""
    found = previous_other(user_events(spark, data_dir))
    gaps = [difftime(F.col("ts"), F.col("prev_ts"), unit).alias(f"gap_{unit}") for unit in UNITS]
    return found.select("event_id", "user_id", "event_type", "ts", "prev_type", "prev_ts", *gaps)


TIME_SINCE_OTHER_EVENT_SQL = """
WITH e AS (SELECT DISTINCT * FROM events WHERE ts IS NOT NULL AND user_id IS NOT NULL AND event_type IS NOT NULL),
m AS (SELECT DISTINCT user_id, ts, event_type FROM e),
p AS (SELECT a.user_id, a.ts, a.event_type, b.ts AS prev_ts, b.event_type AS prev_type
      FROM m a JOIN m b ON b.user_id = a.user_id AND b.ts < a.ts AND b.event_type <> a.event_type
      QUALIFY row_number() OVER (PARTITION BY a.user_id, a.ts, a.event_type ORDER BY b.ts DESC, b.event_type) = 1),
g AS (SELECT e.*, prev_type, prev_ts, (epoch_us(e.ts) - epoch_us(prev_ts)) / 1e6 AS s
      FROM e LEFT JOIN p USING (user_id, ts, event_type))
SELECT event_id, user_id, event_type, ts, prev_type, prev_ts, s AS gap_secs, s / 60 AS gap_mins,
       s / 3600 AS gap_hours, s / 86400 AS gap_days, s / 604800 AS gap_weeks FROM g"""


def sessions(events: DataFrame, pause_hours: float = 12.0) -> DataFrame:
    """``user_id``, ``session_no``, ``started_at``, ``ended_at`` and the ordered ``path`` of event
    types of every session. A pause longer than ``pause_hours`` ends a session.

    Time is cut into ranges as long as a pause, so that no session ends within a range: a
    user's events are sorted range by range, and only ranges are compared and numbered."""
    micros = round(pause_hours * 3_600_000_000)
    clock = lambda ts: F.unix_micros(ts.cast("timestamp"))
    ranges = events.groupBy("user_id", F.floor(clock(F.col("ts")) / micros).alias("range")).agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"),
        F.array_sort(F.collect_list(F.struct("ts", "event_id", "event_type"))).alias("events"))
    order = Window.partitionBy("user_id").orderBy("range")
    pause = clock(F.col("first")) - clock(F.lag("last").over(order))
    numbered = (ranges.withColumn("starts", F.coalesce(pause > micros, F.lit(True)).cast("int"))
                .withColumn("session_no", F.sum("starts").over(order).cast("int")))
    path = F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("range", "events"))), lambda r: r.events))
    return (numbered.groupBy("user_id", "session_no")
            .agg(F.min("first").alias("started_at"), F.max("last").alias("ended_at"), path.alias("path"))
            .withColumn("path", F.transform("path", lambda e: e.event_type)))


def user_session_paths(spark: SparkSession, data_dir: str, goal: str = "purchase", noise: str = "error",
                       pause_hours: float = 12.0) -> DataFrame:
    """Path of every user session: whole, up to the first ``goal``, and without ``noise``."""
    path: Column = F.col("path")
    return sessions(user_events(spark, data_dir), pause_hours).select(
        "user_id", "session_no", "started_at", "ended_at", "path",
        F.nullif(F.array_position(path, goal), F.lit(0)).cast("int").alias(f"first_{goal}"),
        up_to_first(path, goal).alias(f"to_{goal}"), F.array_remove(path, noise).alias(f"without_{noise}s"),
        F.array_sort(F.array_distinct(path)).alias("types"))


USER_SESSION_PATHS_SQL = """
WITH e AS (SELECT DISTINCT * FROM events WHERE ts IS NOT NULL AND user_id IS NOT NULL AND event_type IS NOT NULL),
s AS (SELECT *, CASE WHEN ts - lag(ts) OVER w <= INTERVAL 12 HOUR THEN 0 ELSE 1 END AS starts FROM e
      WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_id, event_type)),
n AS (SELECT *, sum(starts) OVER w AS no FROM s
      WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_id, event_type ROWS UNBOUNDED PRECEDING)),
p AS (SELECT user_id, no::INT AS session_no, min(ts) AS started_at, max(ts) AS ended_at,
             list(event_type ORDER BY ts, event_id, event_type) AS path FROM n GROUP BY user_id, no)
SELECT *, nullif(coalesce(list_position(path, 'purchase'), 0), 0)::INT AS first_purchase,
       CASE WHEN list_contains(path, 'purchase') THEN path[1:list_position(path, 'purchase')] END AS to_purchase,
       list_filter(path, lambda x: x <> 'error') AS without_errors, list_sort(list_distinct(path)) AS types FROM p"""
