"""German calendar names and dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# German weekday names, Monday first.
GERMAN_WEEKDAYS = ["Montag", "Dienstag", "Mittwoch", "Donnerstag", "Freitag", "Samstag",
                   "Sonntag"]

# German month names, January first.
GERMAN_MONTHS = ["Januar", "Februar", "März", "April", "Mai", "Juni", "Juli", "August",
                 "September", "Oktober", "November", "Dezember"]


def german_month_number(name: Column) -> Column:
    """1..12 for a German month name (case-insensitive), else null."""
    lowered = F.array(*[F.lit(m.lower()) for m in GERMAN_MONTHS])
    pos = F.array_position(lowered, F.lower(name))
    return F.when(pos > 0, pos.cast("int"))


def parse_german_date(text: Column) -> Column:
    """Date from `D. Monatsname YYYY`, `DD.MM.YYYY` or `YYYY-MM-DD`; null for
    anything else or an impossible date."""
    t = F.trim(text)
    long_form = F.regexp_extract(t, r"^(\d{1,2})\.\s+(\p{L}+)\s+(\d{4})$", 0) != ""
    day_l = F.regexp_extract(t, r"^(\d{1,2})\.\s+(\p{L}+)\s+(\d{4})$", 1)
    mon_l = german_month_number(F.regexp_extract(t, r"^(\d{1,2})\.\s+(\p{L}+)\s+(\d{4})$", 2))
    year_l = F.regexp_extract(t, r"^(\d{1,2})\.\s+(\p{L}+)\s+(\d{4})$", 3)
    dotted = t.rlike(r"^\d{2}\.\d{2}\.\d{4}$")
    iso = t.rlike(r"^\d{4}-\d{2}-\d{2}$")
    return (F.when(long_form & mon_l.isNotNull(),
                   _safe_make_date(year_l.cast("int"), mon_l, day_l.cast("int")))
            .when(dotted, _safe_make_date(F.substring(t, 7, 4).cast("int"),
                                          F.substring(t, 4, 2).cast("int"),
                                          F.substring(t, 1, 2).cast("int")))
            .when(iso, _safe_make_date(F.substring(t, 1, 4).cast("int"),
                                       F.substring(t, 6, 2).cast("int"),
                                       F.substring(t, 9, 2).cast("int"))))


def _safe_make_date(y: Column, m: Column, d: Column) -> Column:
    """make_date that gives null for impossible dates even under ANSI mode."""
    text = F.format_string("%04d-%02d-%02d", y, m, d)
    return F.try_to_date(text, "yyyy-MM-dd")
