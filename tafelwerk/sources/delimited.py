"""Delimited text, numbered lines and table snapshots.

CSV is written so that reading it back with the same options gives the same
rows: a header line, ``NA`` for null, RFC 4180 quoting (quotes doubled),
blanks kept, microsecond ISO timestamps and multi-line fields allowed.
Snapshots save several named tables under one name as Parquet folders;
declared category levels travel in the column metadata, which Parquet keeps.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tafelwerk.session import materialize

LEVELS_KEY = "levels"

CSV_OPTIONS = {
    "header": "true",
    "nullValue": "NA",
    "emptyValue": '""',
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
}


def write_csv(df: DataFrame, path: str, sep: str = ",") -> None:
    """Write ``df`` as delimited text with a header, replacing ``path``."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).option("sep", sep).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType, sep: str = ",") -> DataFrame:
    """Read delimited text written by :func:`write_csv` with a declared schema."""
    return (spark.read.options(**CSV_OPTIONS).option("sep", sep).option("multiLine", "true")
            .option("emptyValue", "").schema(schema).csv(path))


def with_levels(df: DataFrame, column: str, levels: list[str]) -> DataFrame:
    """Declare ``column`` an ordered category with ``levels`` (lowest first)."""
    return df.withMetadata(column, {LEVELS_KEY: list(levels)})


def levels_of(df: DataFrame) -> dict[str, list[str]]:
    """Declared category levels per column, from the column metadata."""
    return {f.name: list(f.metadata[LEVELS_KEY]) for f in df.schema.fields
            if LEVELS_KEY in f.metadata}


def save_snapshot(tables: dict[str, DataFrame], root: str, name: str) -> None:
    """Save named tables under snapshot ``name``. Each save writes a folder of its own and, last
    of all, a list of its tables: it replaces the whole snapshot at once or, if it stops
    before that, not at all."""
    spark = next(iter(tables.values())).sparkSession
    saved = time.time_ns()
    for table, df in tables.items():
        df.write.parquet(f"{root}/{name}/tables/saved={saved}/{table}")
    listed = spark.createDataFrame([(table,) for table in tables], "table_name string").coalesce(1)
    listed.write.parquet(f"{root}/{name}/lists/saved={saved}")


def load_snapshot(spark: SparkSession, root: str, name: str) -> dict[str, DataFrame]:
    """All tables of the last complete save under ``name``."""
    lists = spark.read.parquet(f"{root}/{name}/lists")
    complete = lists.groupBy("saved").agg(F.array_sort(F.collect_list("table_name")))
    saved, tables = complete.orderBy(F.desc("saved")).first()
    return {table: spark.read.parquet(f"{root}/{name}/tables/saved={saved}/{table}") for table in tables}


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """Equal column names and types, and equal as multisets of rows."""
    if [(f.name, f.dataType) for f in a.schema.fields] != [(f.name, f.dataType)
                                                           for f in b.schema.fields]:
        return False
    return a.exceptAll(b).limit(1).count() == 0 and b.exceptAll(a).limit(1).count() == 0


def write_csv2(df: DataFrame, path: str) -> None:
    """Semicolon-separated text with a decimal comma in floating columns."""
    floats = {f.name for f in df.schema.fields if f.dataType.simpleString() in ("double", "float")}
    out = df.select(*[F.regexp_replace(F.col(c).cast("string"), r"\.", ",").alias(c)
                      if c in floats else F.col(c) for c in df.columns])
    write_csv(out, path, sep=";")


def read_csv2(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read semicolon-separated text with a decimal comma: floating columns
    are read as text, the comma becomes a point and the value is cast; text
    that is not a number gives null."""
    floats = {f.name for f in schema.fields if f.dataType.simpleString() in ("double", "float")}
    as_text = StructType([StructField(f.name, StringType(), True) if f.name in floats else f
                          for f in schema.fields])
    raw = read_csv(spark, path, as_text, sep=";")
    return raw.select(*[F.translate(F.col(c), ",", ".").try_cast(schema[c].dataType).alias(c)
                        if c in floats else F.col(c) for c in schema.fieldNames()])


def write_json(df: DataFrame, path: str) -> None:
    """JSON lines with null fields kept and microsecond timestamps."""
    (df.write.mode("overwrite").option("ignoreNullFields", "false")
     .option("timestampNTZFormat", CSV_OPTIONS["timestampNTZFormat"]).json(path))


def read_json(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return (spark.read.schema(schema)
            .option("timestampNTZFormat", CSV_OPTIONS["timestampNTZFormat"]).json(path))


def write_xml(df: DataFrame, path: str, row_tag: str = "row", root_tag: str = "rows") -> None:
    df.write.mode("overwrite").option("rowTag", row_tag).option("rootTag", root_tag).xml(path)


def read_xml(spark: SparkSession, path: str, schema: StructType, row_tag: str = "row") -> DataFrame:
    return spark.read.schema(schema).option("rowTag", row_tag).xml(path)


def write_lines(df: DataFrame, column: str, path: str) -> None:
    """Write the texts of ``column``, each followed by a line feed, in the order of ``df``: the
    part files one after the other are one text."""
    df.select(column).write.text(path)


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """``line_no`` (from 1) and ``line`` of the text files under ``path``, which count as one text
    in the order of their names. Lines end at a line feed, a carriage return or both.

    Large files are read in blocks. The lines are written once with their place in their
    block; a running total over the blocks, a small table, gives the number of each
    block's first line."""
    lines = materialize(spark.read.text(path).select(
        F.col("value").alias("line"), F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("at")))
    blocks = lines.groupBy("file", "block").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    # Longer names later, so that part 100000 follows part 99999.
    earlier = Window.orderBy(F.length("file"), "file", "block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    return lines.join(blocks, ["file", "block"]).select(
        (F.col("before") + F.col("at") - F.col("first") + 1).alias("line_no"), "line")


def sequence_table(spark: SparkSession, start: float, stop: float, step: float | None = None,
                   n: int | None = None) -> DataFrame:
    """Numbers from start below stop by step (like arange), or n evenly spaced
    numbers from start to stop inclusive (like linspace), as column `x`."""
    if n is not None:
        width = (stop - start) / (n - 1) if n > 1 else 0.0
        return spark.range(n).select((F.lit(start) + F.col("id") * width).alias("x"))
    count = max(int(-(-(stop - start) // step)), 0)
    return spark.range(count).select((F.lit(start) + F.col("id") * step).alias("x"))
