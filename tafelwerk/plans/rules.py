"""Jobs that run a calculation handed in by the caller, and random columns."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tafelwerk.functions.stats import normal_of, uniform_of
from tafelwerk.operators.udf import Aggregate, merge_aggregate, split_rows
from tafelwerk.plans.flights import current_flights
from tafelwerk.plans.notes import notes_once
from tafelwerk.session import scratch_path
from tafelwerk.sources.delimited import numbered_lines, write_lines
from tafelwerk.sources.tables import read_table

#: State: number of values and sum of their logarithms.
GEOMETRIC_MEAN = Aggregate(
    start=(0, 0.0), add=lambda state, values: (state[0] + len(values), state[1] + math.fsum(map(math.log, values))),
    merge=lambda a, b: (a[0] + b[0], a[1] + b[1]), finish=lambda state: math.exp(state[1] / state[0]))


def typical_speed_by_rule(spark: SparkSession, data_dir: str, rule: Aggregate = GEOMETRIC_MEAN) -> DataFrame:
    """Flights, flights with a known speed and their typical ground speed (km/h) per carrier.
    ``rule`` is any aggregate of positive numbers with a merge step."""
    timed = (F.col("distance") > 0) & (F.col("air_time") > 0)
    speed = F.when(timed, F.col("distance") / (F.col("air_time") / 60))
    flights = current_flights(spark, data_dir).select("carrier", speed.alias("speed"))
    counts = flights.groupBy("carrier").agg(F.count(F.lit(1)).alias("flights"), F.count("speed").alias("timed"))
    return counts.join(merge_aggregate(flights, "carrier", "speed", rule, "typical_speed"), "carrier", "left")


TYPICAL_SPEED_BY_RULE_SQL = """
WITH cur AS (SELECT * FROM flights QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY loaded_at DESC) = 1),
s AS (SELECT upper(trim(carrier)) AS carrier,
             CASE WHEN distance > 0 AND air_time > 0 AND NOT isnan(air_time) THEN distance / (air_time / 60) END AS v
      FROM cur)
SELECT carrier, count(*) AS flights, count(v) AS timed, exp(avg(ln(v))) AS typical_speed FROM s GROUP BY carrier
"""


def sentences(text: str) -> Iterator[tuple[str, int]]:
    """Each sentence with its number of words. It ends after marks that white space follows."""
    for piece in re.split(r"(?<=[.!?])(?=\s)", text):
        n_words = len(re.findall(r"[^\W_]+", piece))
        if n_words:
            yield piece.strip(), n_words


def split_notes_by_rule(spark: SparkSession, data_dir: str,
                        rule: Callable[[str], Iterable[tuple[str, int]]] = sentences) -> DataFrame:
    """Every contact note split into numbered parts with their numbers of words. ``rule`` turns
    a text into any number of (part, words) pairs."""
    notes = notes_once(spark, data_dir).select("note_id", "channel", "note")
    return split_rows(notes, "note", rule, "part string, n_words int").select(
        "note_id", "part_no", "channel", "part", "n_words")


def seeded_random_columns(spark: SparkSession, data_dir: str, seed: int = 12345) -> DataFrame:
    """Customers with reproducible random numbers: uniform, normal, log-normal, and visits moved
    a little so that points do not cover each other. They depend on customer and seed alone."""
    key = "customer_id"
    return read_table(spark, data_dir, "customer_accounts").select(
        key, "visits", uniform_of(key, seed, 1).alias("uniform"), normal_of(key, seed, 2).alias("std_normal"),
        (3 + normal_of(key, seed, 3)).alias("normal"), F.exp(3 + normal_of(key, seed, 4)).alias("log_normal"),
        (F.col("visits") + 0.6 * (uniform_of(key, seed, 5) - 0.5)).alias("visits_jittered"))


def number_text_lines(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the contact notes as one text in order of their ids, and read it as numbered lines."""
    path = path or scratch_path(spark, "notes_text")
    write_lines(notes_once(spark, data_dir).dropna(subset=["note"]).orderBy("note_id"), "note", path)
    return numbered_lines(spark, path)
