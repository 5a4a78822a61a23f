"""Small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Largest table, in bytes, that the operators hint for broadcasting.
BROADCAST_BYTES = 32 << 20


def broadcast_if_small(df: DataFrame, row_bytes: int, items: str | None = None, item_bytes: int = 16) -> DataFrame:
    """``df`` with a broadcast hint when its rows, and the elements of the array column
    ``items``, fit ``BROADCAST_BYTES``; otherwise ``df`` as it is, which Spark joins by
    shuffling both sides. Call it on a checkpointed table: it counts the rows."""
    elements = F.sum(F.size(items)) if items else F.lit(0)
    rows, elements = df.agg(F.count(F.lit(1)), elements).first()
    return F.broadcast(df) if rows * row_bytes + (elements or 0) * item_bytes <= BROADCAST_BYTES else df


def without_rows(df: DataFrame, dropped: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` is not in the checkpointed table ``dropped``.
    Rows with a null key stay."""
    return df.join(broadcast_if_small(dropped.select(key), 16), key, "left_anti").select(df.columns)


def draw(column: str) -> Column:
    """A number from 0 to 1 that depends on the value of ``column`` alone. Keeping rows below
    n / count gives about n rows, whichever tasks they are in."""
    return F.shiftrightunsigned(F.xxhash64(column), 11) / float(1 << 53)
