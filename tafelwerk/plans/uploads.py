"""Jobs over raw dealer CSV uploads stored one physical line per row.

Each upload's first line is its header; a `;` in it makes `;` the delimiter of
the whole upload (with a decimal comma in prices), otherwise `,`. The
delimiter table (one row per upload) is joined back to the lines, so even an
upload holding a large share of all lines is split across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tafelwerk.session import scratch_path
from tafelwerk.sources.tables import read_table

# Header of a dealer upload: brand, horsepower, price, age in years, age
# class, mileage in thousands of km.
UPLOAD_COLUMNS = ["Marke", "PS", "Preis", "Alter", "Kategorie", "Kilometer"]


def _fields(line: Column, delim: str) -> Column:
    """Fields of a delimited line; a field wrapped in double quotes may hold
    the delimiter and loses its quotes. With one delimiter put before the line,
    every field, an empty first one too, consumes exactly one."""
    d = "\\" + delim if delim in ".^$|?*+()[]{}" else delim
    parts = F.regexp_extract_all(F.concat(F.lit(delim), line), F.lit(f'{d}("[^"]*"|[^{d}]*)'), 1)
    return F.transform(parts, lambda f: F.regexp_replace(f, r'^"(.*)"$', "$1"))


def upload_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines with their upload's delimiter, trailing carriage return dropped,
    split into fields; header lines flagged."""
    raw = read_table(spark, data_dir, "listing_uploads")
    lines = raw.select("upload_id", "line_no", "line",
                       F.regexp_replace("line", "\r$", "").alias("text"))
    headers = lines.where(F.col("line_no") == 1).select(
        "upload_id", F.when(F.col("text").contains(";"), F.lit(";")).otherwise(F.lit(","))
        .alias("delim"))
    x = lines.join(headers, "upload_id", "left").withColumn(
        "delim", F.coalesce(F.col("delim"), F.lit(",")))
    fields = F.when(F.col("delim") == ";", _fields(F.col("text"), ";")).otherwise(
        _fields(F.col("text"), ","))
    return x.withColumn("fields", fields).withColumn("is_header", F.col("line_no") == 1)


def _price_pattern(delim: Column, signed: bool) -> Column:
    sign = "-?" if signed else ""
    return F.when(delim == ";", F.lit(f"^{sign}[0-9]+(,[0-9]+)?$")).otherwise(
        F.lit(f"^{sign}[0-9]+(\\.[0-9]+)?$"))


def _to_number(text: Column, delim: Column) -> Column:
    return F.when(delim == ";", F.regexp_replace(text, ",", ".")).otherwise(text) \
        .try_cast("double")


def _missing(f: Column) -> Column:
    return (f == "NA") | (f == "")


def load_listing_uploads(spark: SparkSession, data_dir: str,
                         output_path: str | None = None,
                         quarantine_path: str | None = None) -> DataFrame:
    """Parse upload lines into typed listing rows. Valid rows are written as
    a Parquet table, invalid lines (with a reason) to a quarantine table; the
    parsed table is returned."""
    x = upload_lines(spark, data_dir).where(~F.col("is_header"))
    f = F.col("fields")
    n_fields = F.size(f)
    get = lambda i: F.element_at(f, i)
    integer_ok = lambda c: _missing(c) | c.rlike("^[0-9]+$")
    price_ok = _missing(get(3)) | F.regexp_like(get(3), _price_pattern(F.col("delim"), False))
    reason = (F.when(F.col("text") == "", "empty line")
              .when(n_fields != 6, "field count")
              .when(~integer_ok(get(2)), "bad PS")
              .when(~price_ok, "bad Preis")
              .when(~integer_ok(get(4)), "bad Alter")
              .when(~integer_ok(get(6)), "bad Kilometer"))
    # Both outputs come from one parse: keep it for the two writes.
    checked = x.withColumn("reason", reason).persist()
    as_int = lambda c: F.when(~_missing(c), c.try_cast("int"))
    brand = F.trim(get(1))
    parsed = checked.where(F.col("reason").isNull()).select(
        "upload_id", "line_no",
        F.when((brand != "") & (brand != "NA"), brand).alias("brand"),
        as_int(get(2)).alias("hp"),
        F.when(~_missing(get(3)), _to_number(get(3), F.col("delim"))).alias("price"),
        as_int(get(4)).alias("age"),
        F.when(~_missing(get(5)), get(5)).alias("age_class"),
        as_int(get(6)).alias("mileage_k"))
    quarantine = checked.where(F.col("reason").isNotNull()).select(
        "upload_id", "line_no", "line", "reason")
    out = output_path or scratch_path(spark, "listing_uploads_parsed")
    bad = quarantine_path or scratch_path(spark, "listing_uploads_quarantine")
    try:
        parsed.write.mode("overwrite").parquet(out)
        quarantine.write.mode("overwrite").parquet(bad)
    finally:
        checked.unpersist()
    return spark.read.parquet(out)


def _data_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-empty data lines with their third field and whether it is a price
    (optional minus, digits, optional decimal part with the upload's
    decimal separator)."""
    x = upload_lines(spark, data_dir).where(~F.col("is_header") & (F.col("text") != ""))
    third = F.element_at(F.col("fields"), 3)
    has_third = F.size("fields") >= 3
    valid = has_third & F.regexp_like(third, _price_pattern(F.col("delim"), True))
    return x.select("upload_id", "line_no", has_third.alias("has_third"), valid.alias("valid"),
                    F.when(valid, _to_number(third, F.col("delim"))).alias("price"))


def sum_valid_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per upload: total of the prices that parse, and counts of invalid and
    too-short lines."""
    p = _data_prices(spark, data_dir)
    uploads = read_table(spark, data_dir, "listing_uploads").select("upload_id").distinct()
    g = p.groupBy("upload_id").agg(
        F.count_if(F.col("valid")).alias("n_valid"), F.sum("price").alias("total"),
        F.count_if(F.col("has_third") & ~F.col("valid")).alias("n_invalid"),
        F.count_if(~F.col("has_third")).alias("n_short"))
    out = uploads.join(g, "upload_id", "left")
    return out.select("upload_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                     if c != "total" else F.col(c)
                                     for c in ["n_valid", "total", "n_invalid", "n_short"]])


def total_until_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per upload: count and total of prices read in line order up to the
    first line without a valid price, and that line's number."""
    p = _data_prices(spark, data_dir)
    uploads = read_table(spark, data_dir, "listing_uploads").select("upload_id").distinct()
    stops = p.where(~F.col("valid")).groupBy("upload_id").agg(
        F.min("line_no").alias("stopped_at"))
    x = p.join(stops, "upload_id", "left").where(
        F.col("stopped_at").isNull() | (F.col("line_no") < F.col("stopped_at")))
    read = x.groupBy("upload_id").agg(F.count(F.lit(1)).alias("n_read"),
                                      F.sum("price").alias("total"))
    out = uploads.join(read, "upload_id", "left").join(stops, "upload_id", "left")
    return out.select("upload_id", F.coalesce("n_read", F.lit(0)).cast("bigint").alias("n_read"),
                      F.coalesce("total", F.lit(0.0)).alias("total"),
                      F.col("stopped_at").cast("int").alias("stopped_at"))
