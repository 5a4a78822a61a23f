"""Physical plans: filters and projections reach the scan, duplicate
deliveries are cut before the shuffle, relational jobs stay on the JVM."""

from __future__ import annotations

import pytest

from tafelwerk.plans import customers, flights, listings


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_current_flights_limits_before_the_shuffle(spark, sf001):
    p = plan(flights.current_flights(spark, sf001))
    assert "WindowGroupLimit" in p


@pytest.mark.parametrize("job", [flights.summarize_arrival_delay, flights.group_delay_summary,
                                 flights.box_by_mean, customers.describe_table, listings.box_by_median])
def test_relational_jobs_have_no_python_stage(spark, sf001, job):
    p = plan(job(spark, sf001))
    assert "ArrowEvalPython" not in p and "BatchEvalPython" not in p


def _read_schema(p: str, table: str) -> set[str]:
    import re
    line = [ln for ln in p.splitlines() if "FileScan parquet" in ln and f"{table}.parquet" in ln][0]
    attrs = re.search(r"FileScan parquet \[([^\]]*)\]", line).group(1)
    return {a.split("#")[0] for a in attrs.split(",")}


def test_scan_reads_only_needed_columns(spark, sf001):
    p = plan(flights.flights_with_carrier(spark, sf001))
    assert _read_schema(p, "flights") == {"flight_id", "carrier", "loaded_at"}
    p = plan(flights.group_delay_summary(spark, sf001))
    assert _read_schema(p, "flights") == {"flight_id", "carrier", "sched_dep", "dep_delay",
                                          "arr_delay", "distance", "status", "loaded_at"}


def test_filters_pushed_to_scan(spark, sf001):
    p = plan(customers.filter_vs_mean(spark, sf001))
    assert "PushedFilters" in p
