"""Cells of flat HTML tables held in a column of stored pages.

Each page is processed where it lies: regular expressions find the tables, their rows and
cells, and `posexplode` numbers them, so a page never leaves its task. Nested tables,
spanning and unclosed cells are not supported.
"""

from __future__ import annotations

from html import unescape

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

COMMENT = r"(?s)<!--.*?-->"
# The rest of a tag behind its name: attributes, whose quoted values may hold `>`.
REST = r"""(?=[\s/>])(?:[^>"']++|"[^"]*"|'[^']*')*+>"""
TABLE = rf"(?is)<table{REST}(.*?)</table\s*>"
ROW = rf"(?is)<tr{REST}(.*?)</tr\s*>"
CELL = rf"(?is)<(t[hd]){REST}(.*?)</\1\s*>"
LINE_BREAK = rf"(?i)</?br{REST}"
TAG = rf"(?i)</?[a-z][^\s/>]*{REST}"


@F.pandas_udf(StringType())
def plain_text(raw: pd.Series) -> pd.Series:
    """Text with character references decoded and white space, no-break spaces
    included, collapsed to single blanks."""
    return raw.map(lambda s: None if s is None else " ".join(unescape(s).split()))


def cell_text(raw: Column) -> Column:
    """Visible text of a cell: a line break counts as a blank, other tags vanish."""
    return plain_text(F.regexp_replace(F.regexp_replace(raw, LINE_BREAK, " "), TAG, ""))


def extract_html_tables(pages: DataFrame, page_id: str, html: str = "html") -> DataFrame:
    """One row per data cell: (``page_id``, table_no, row_no, col_no, header, text), all
    positions from 1.

    The first row of a table names its columns and is no data row; ``header`` is null
    where it has no cell at that position. Pages without tables and null pages give no
    rows."""
    def cells(row: Column) -> Column:
        return F.regexp_extract_all(row, F.lit(CELL), F.lit(2))

    tables = pages.select(page_id, F.posexplode(F.regexp_extract_all(
        F.regexp_replace(html, COMMENT, ""), F.lit(TABLE), F.lit(1))).alias("_t", "_body"))
    rows = tables.select(page_id, "_t", F.regexp_extract_all("_body", F.lit(ROW), F.lit(1)).alias("_rows"))
    rows = rows.select(page_id, "_t", cells(F.get("_rows", F.lit(0))).alias("_names"),
                       F.posexplode("_rows").alias("_r", "_row")).where(F.col("_r") > 0)
    found = rows.select(page_id, "_t", "_r", "_names", F.posexplode(cells(F.col("_row"))).alias("_c", "_cell"))
    return found.select(
        page_id, (F.col("_t") + 1).alias("table_no"), F.col("_r").alias("row_no"),
        (F.col("_c") + 1).alias("col_no"), cell_text(F.get("_names", "_c")).alias("header"),
        cell_text(F.col("_cell")).alias("text"))
