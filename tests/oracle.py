"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb
import numpy as np


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (np.floating,)):
        f = float(v)
        return None if math.isnan(f) else f
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, np.bool_):
        return bool(v)
    if isinstance(v, np.ndarray):
        return [_norm(x) for x in v.tolist()]
    if hasattr(v, "asDict"):
        return {k: _norm(x) for k, x in v.asDict().items()}
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if isinstance(v, dict):
        return {k: _norm(x) for k, x in v.items()}
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_close(a[k], b[k], rel, abs_) for k in a)
    return a == b


def _sort_key(row, key_idx):
    return tuple((0, "") if row[i] is None else (1, str(row[i])) for i in key_idx)


def assert_same(spark_df, sql: str, data_dir: str, key: list[str] | None = None,
                rel: float = 1e-6, abs_: float = 1e-9) -> None:
    got_rows = [[_norm(x) for x in r] for r in spark_df.collect()]
    cols = spark_df.columns
    con = duck(data_dir)
    res = con.sql(sql)
    exp_cols = res.columns
    assert list(cols) == list(exp_cols), f"columns {cols} != {exp_cols}"
    exp_rows = [[_norm(x) for x in r] for r in res.fetchall()]
    assert len(got_rows) == len(exp_rows), f"row count {len(got_rows)} != {len(exp_rows)}"
    idx = [cols.index(k) for k in (key or cols)]
    got_rows.sort(key=lambda r: _sort_key(r, idx))
    exp_rows.sort(key=lambda r: _sort_key(r, idx))
    for g, e in zip(got_rows, exp_rows):
        for c, a, b in zip(cols, g, e):
            assert _close(a, b, rel, abs_), f"{c}: {a!r} != {b!r} in row {g} vs {e}"
