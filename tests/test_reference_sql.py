"""Every job that has a reference SQL statement must return the same rows as
that statement run by DuckDB over the same tables (regular and odd data)."""

from __future__ import annotations

import importlib

import pytest

from tests.oracle import assert_same

MODULES = ["flights", "customers", "listings", "uploads", "notes", "predictions", "tuning",
           "transitions", "segments", "punctuality", "market", "contacts", "web", "events", "rules"]

# Sort keys of jobs whose rows are not identified by their non-float columns.
KEYS = {
    "column_quantiles": ["column_name", "p"],
    "box_by_mean": ["origin"],
    "histogram": ["bin"],
    "stacked_sums": ["origin", "carrier"],
    "roc_curve": ["model_id", "score"],
    "kernel_density": ["segment", "point"],
    "smooth_trend": ["segment", "point"],
}


def _cases():
    out = []
    for mod_name in MODULES:
        mod = importlib.import_module(f"tafelwerk.plans.{mod_name}")
        for attr in sorted(dir(mod)):
            if not attr.endswith("_SQL") or attr.startswith("_"):
                continue
            job = attr[: -len("_SQL")].lower()
            if hasattr(mod, job):
                out.append(pytest.param(mod, job, getattr(mod, attr), id=f"{mod_name}.{job}"))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("mod,job,sql", _cases())
def test_job_matches_reference_sql(spark, data_root, folder, mod, job, sql):
    data_dir = f"{data_root}/{folder}"
    got = getattr(mod, job)(spark, data_dir)
    cols = got.columns
    key = KEYS.get(job) or [c for c, t in got.dtypes if t not in ("double", "float")] or cols
    assert_same(got, sql, data_dir, key=key)
