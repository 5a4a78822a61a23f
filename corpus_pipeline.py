"""A training corpus from raw documents: five stages, each written before the next.

Every stage takes the documents that its predecessor kept and returns documents; the
last one adds what the sample needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tafelwerk.llm.decontamination import drop_contaminated
from tafelwerk.llm.exact_dedup import drop_exact_duplicates
from tafelwerk.llm.mixing import mix_documents
from tafelwerk.llm.quality import keep_good_documents
from tafelwerk.llm.simhash import drop_near_duplicates
from tafelwerk.session import scratch_path
from tafelwerk.sources.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return keep_good_documents(docs, read_table(spark, data_dir, "labels"))


def exact_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that share no passage with a benchmark text."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mixture(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """A sample with target weights of sources, languages and topics."""
    return mix_documents(docs)


STAGES = [("quality", quality), ("exact_dedup", exact_dedup), ("near_dedup", near_dedup),
          ("decontamination", decontamination), ("mixture", mixture)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
