"""Building small tables for jobs that read a data folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def data_folder(spark: SparkSession, tables: dict[str, tuple[list, str]]) -> str:
    """Write each (rows, schema) as <name>.parquet in a new folder; return it."""
    folder = tempfile.mkdtemp(prefix="tafelwerk-data-")
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
