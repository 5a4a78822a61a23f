"""Edge cases of upload fields, German dates, modulo and constant histogram input."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tafelwerk.functions.dates import parse_german_date
from tafelwerk.functions.scalar import py_mod
from tafelwerk.plans.uploads import _fields


def test_empty_fields_keep_their_place(spark):
    # Made-up upload lines with an empty first, middle and last field.
    lines = [",70,10800", "VW,,10800", "VW,70,", '"a,b",,']
    for delim in ",;":
        rows = spark.createDataFrame([(x.replace(",", delim),) for x in lines], "line string")
        got = [r[0] for r in rows.select(_fields(F.col("line"), delim)).collect()]
        assert got == [["", "70", "10800"], ["VW", "", "10800"], ["VW", "70", ""], [f"a{delim}b", "", ""]]


def test_german_date_needs_a_blank(spark):
    rows = spark.createDataFrame([("3. März 2024",), ("3.März 2024",)], "t string")
    assert [r[0] for r in rows.select(parse_german_date(F.col("t"))).collect()] == [dt.date(2024, 3, 3), None]


def test_modulo_takes_the_divisors_sign(spark):
    pairs = [(7, -3), (-7, 3), (6, -3), (-7, -3), (7, 3)]
    rows = spark.createDataFrame(pairs, "a int, b int").select(py_mod(F.col("a"), F.col("b")))
    assert [r[0] for r in rows.collect()] == [a % b for a, b in pairs]
