"""Export and snapshot jobs over the business tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tafelwerk.session import scratch_path
from tafelwerk.sources.delimited import (levels_of, load_snapshot, read_csv, same_rows,
                                         save_snapshot, with_levels, write_csv)
from tafelwerk.sources.tables import read_table

# Customer segments from lowest to highest.
SEGMENT_LEVELS = ["C", "B", "A"]


def export_table_csv(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write customer_accounts as comma-separated text with a header and
    return the rows read back with the table's declared schema."""
    df = read_table(spark, data_dir, "customer_accounts")
    target = path or scratch_path(spark, "customer_accounts_csv")
    write_csv(df, target)
    return read_csv(spark, target, df.schema)


def snapshot_tables(spark: SparkSession, data_dir: str, root: str | None = None,
                    name: str = "accounts") -> DataFrame:
    """Save customer_accounts (segment declared ordinal C < B < A), carriers
    and lexicon under one snapshot name, restore them and report per table
    the restored rows, whether they equal the saved table and the declared
    levels."""
    root = root or scratch_path(spark, "snapshots")
    tables = {
        "customer_accounts": with_levels(read_table(spark, data_dir, "customer_accounts"),
                                         "segment", SEGMENT_LEVELS),
        "carriers": read_table(spark, data_dir, "carriers"),
        "lexicon": read_table(spark, data_dir, "lexicon"),
    }
    save_snapshot(tables, root, name)
    restored = load_snapshot(spark, root, name)
    rows = []
    for t, original in tables.items():
        back = restored[t]
        levels = levels_of(back)
        rows.append((t, back.count(), same_rows(original, back),
                     next(iter(levels.values())) if levels else None))
    return spark.createDataFrame(rows, "table_name string, rows bigint, same_rows boolean, "
                                       "levels array<string>")


def scan_csv(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Current flights written as semicolon-separated text with a decimal
    comma and read back with the declared schema."""
    from tafelwerk.plans.flights import current_flights
    from tafelwerk.sources.delimited import read_csv2, write_csv2
    df = current_flights(spark, data_dir)
    target = path or scratch_path(spark, "flights_csv2")
    write_csv2(df, target)
    return read_csv2(spark, target, df.schema)


def scan_json(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Tuning results written as JSON lines and read back with their schema."""
    from tafelwerk.sources.delimited import read_json, write_json
    df = read_table(spark, data_dir, "tuning_runs")
    target = path or scratch_path(spark, "tuning_runs_json")
    write_json(df, target)
    return read_json(spark, target, df.schema)


def scan_xml(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The carrier table written as XML records and read back."""
    from tafelwerk.sources.delimited import read_xml, write_xml
    df = read_table(spark, data_dir, "carriers")
    target = path or scratch_path(spark, "carriers_xml")
    write_xml(df, target, row_tag="carrier_row")
    return read_xml(spark, target, df.schema, row_tag="carrier_row")
