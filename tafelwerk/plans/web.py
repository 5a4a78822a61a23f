"""Jobs over saved web pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tafelwerk.sources import html
from tafelwerk.sources.tables import read_table


def extract_html_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data cells of every table in the saved pages, with the names of their columns."""
    return html.extract_html_tables(read_table(spark, data_dir, "saved_pages"), "snapshot_id")
