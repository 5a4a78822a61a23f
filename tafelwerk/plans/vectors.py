"""Jobs on stored vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tafelwerk.operators.neighbours import nearest_neighbours
from tafelwerk.sources.tables import read_table


def nearest_vectors(spark: SparkSession, data_dir: str, k: int = 10, exact: bool = False) -> DataFrame:
    """The ten most similar other vectors of every stored vector."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding", k, exact)
