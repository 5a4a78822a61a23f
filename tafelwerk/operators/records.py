"""Record selection: the latest version of each keyed record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order_by`` values.

    Written as ``row_number() = 1`` so Spark plans a WindowGroupLimit on both
    sides of the shuffle: each map task keeps only its best row per key before
    the exchange, so repeated deliveries never cross the network twice. In the
    tables this is used on, rows that tie on keys and order are exact copies,
    so which copy survives does not matter.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order_by])
    return (df.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).drop("_rn"))


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str],
                   how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where a null key matches a null key, keeping one
    copy of each key column (null is a group of its own in profiles)."""
    keys = list(keys)
    renamed = right.select(*[F.col(k).alias(f"_rk_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(renamed[f"_rk_{k}"]) for k in keys]
    out = left.join(renamed, cond, how)
    if how in ("full", "outer", "right"):
        for k in keys:
            out = out.withColumn(k, F.coalesce(F.col(k), F.col(f"_rk_{k}")))
    return out.drop(*[f"_rk_{k}" for k in keys])


def attach(df: DataFrame, stats: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Attach per-group statistics to every row of ``df``.

    With ``by`` this is a null-safe equi-join; adaptive execution broadcasts
    the statistics at run time when they are small and splits skewed keys
    when not. Without ``by`` the statistics are a single row, which is
    broadcast.
    """
    by = list(by)
    if by:
        return join_null_safe(df, stats, by)
    return (df.withColumn("_attached", F.lit(1))
            .join(F.broadcast(stats.withColumn("_attached", F.lit(1))), "_attached")
            .drop("_attached"))
