"""Zero-filled grids for contingency tables and charts.

A chart of counts needs a cell for every combination of levels, including
empty ones. The grid is the output itself, so the two tables of distinct
levels are crossed; the counted rows are never part of that product.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def complete_grid(counts: DataFrame, row_keys: Sequence[str], col_key: str, fill: dict,
                  levels: DataFrame | None = None) -> DataFrame:
    """Every (row_keys..., col_key) combination of the row levels present in
    ``counts`` and the column levels; missing cells take ``fill``. The column
    levels are the rows of ``levels``, or the non-null ones in ``counts``."""
    row_keys = list(row_keys)
    if levels is None:
        levels = counts.select(col_key).where(F.col(col_key).isNotNull()).distinct()
    grid = counts.select(*row_keys).distinct().crossJoin(levels.select(col_key))
    out = grid.join(counts, row_keys + [col_key], "left")
    for c, v in fill.items():
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(v)))
    return out
