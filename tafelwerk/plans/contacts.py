"""Jobs that bring customers together with their contacts and orders."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tafelwerk.plans.customers import accounts
from tafelwerk.plans.notes import customer_sentiment, notes_once
from tafelwerk.session import scratch_path
from tafelwerk.sources.tables import read_table


def response_by_channel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign response rate by the set of channels through which customers
    were contacted, `none` for customers without contacts."""
    mixes = read_table(spark, data_dir, "contact_notes").groupBy("customer_id").agg(
        F.array_sort(F.collect_set("channel")).alias("channels"))
    cust = read_table(spark, data_dir, "customer_accounts").where(
        F.col("responded").isNotNull()).select("customer_id", "responded")
    channels = F.coalesce("channels", F.array().cast("array<string>"))
    g = cust.join(mixes, "customer_id", "left").groupBy(channels.alias("channels")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("responded") == 1).alias("responders"))
    return g.select(
        F.when(F.size("channels") == 0, "none").otherwise(F.array_join("channels", "+"))
        .alias("channel_mix"), F.size("channels").alias("n_channels"), "n", "responders",
        (F.col("responders") / F.col("n")).alias("rate"))


def customer_feature_table(spark: SparkSession, data_dir: str,
                           output_path: str | None = None) -> DataFrame:
    """Write one modelling row per customer: tidied master data, contact counts,
    last contact and the mood of the notes. Returns the written table."""
    email = F.lower(F.trim("email"))
    cust = accounts(spark, data_dir).select(
        "customer_id", "region", "segment",
        F.when(email.rlike(r"^[^@\s]+@[^@\s]+$"), email).alias("email"),
        "income", "annual_revenue", "age", "visits", "responded")
    contacts = notes_once(spark, data_dir).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_contacts"),
        F.size(F.collect_set("channel")).alias("n_channels"), F.max("noted_at").alias("last_contact"))
    table = (cust.join(contacts, "customer_id", "left")
             .join(customer_sentiment(spark, data_dir), "customer_id", "left")
             .fillna(0, ["n_contacts", "n_channels"]))
    path = output_path or scratch_path(spark, "customer_feature_table")
    table.write.parquet(path)
    return spark.read.parquet(path)


def discounted_price() -> Column:
    """Revenue of an order line: its price less the discount."""
    return F.col("l_extendedprice") * (1 - F.col("l_discount"))


def customer_revenue_by_rule(spark: SparkSession, data_dir: str,
                             line_revenue: Callable[[], Column] = discounted_price,
                             total: Callable[[Column], Column] = F.sum) -> DataFrame:
    """Revenue per customer from order lines. The caller's ``line_revenue`` gives
    the revenue of a line from its columns, ``total`` aggregates a customer's lines."""
    orders = read_table(spark, data_dir, "orders").where(F.col("o_custkey").isNotNull()).select(
        "o_orderkey", "o_custkey")
    lines = read_table(spark, data_dir, "lineitem").select(
        F.col("l_orderkey").alias("o_orderkey"), line_revenue().cast("double").alias("revenue")).where(
        F.col("revenue").isNotNull())
    revenue = orders.join(lines, "o_orderkey").groupBy("o_custkey").agg(
        F.count(F.lit(1)).alias("n_lines"), total(F.col("revenue")).alias("revenue"))
    return (orders.groupBy("o_custkey").agg(F.count(F.lit(1)).alias("n_orders"))
            .join(revenue, "o_custkey", "left").fillna(0, ["n_lines", "revenue"]))


# Reference SQL (DuckDB, tables as views under their names) stating what the
# jobs above return; tests compare each job with its statement.

RESPONSE_BY_CHANNEL_MIX_SQL = """
WITH m AS (SELECT customer_id, list_sort(list(DISTINCT channel)) AS channels FROM contact_notes GROUP BY customer_id)
, x AS (SELECT responded, coalesce(channels, []) AS channels FROM customer_accounts LEFT JOIN m USING (customer_id)
        WHERE responded IS NOT NULL)
SELECT CASE WHEN len(channels) = 0 THEN 'none' ELSE array_to_string(channels, '+') END AS channel_mix,
       CAST(len(channels) AS INTEGER) AS n_channels, count(*) AS n,
       count(*) FILTER (WHERE responded = 1) AS responders, count(*) FILTER (WHERE responded = 1) / count(*) AS rate
FROM x GROUP BY channels
"""

CUSTOMER_REVENUE_BY_RULE_SQL = """
WITH l AS (SELECT l_orderkey, CAST(l_extendedprice AS DOUBLE) * (1 - CAST(l_discount AS DOUBLE)) AS r FROM lineitem)
, t AS (SELECT o_custkey, count(r) AS n_lines, sum(r) AS revenue FROM orders JOIN l ON l_orderkey = o_orderkey
        GROUP BY o_custkey)
, o AS (SELECT o_custkey, count(*) AS n_orders FROM orders WHERE o_custkey IS NOT NULL GROUP BY o_custkey)
SELECT o_custkey, n_orders, coalesce(n_lines, 0) AS n_lines, coalesce(revenue, 0) AS revenue
FROM o LEFT JOIN t USING (o_custkey)
"""

CUSTOMER_FEATURE_TABLE_SQL = """
WITH n AS (SELECT DISTINCT ON (note_id) * FROM contact_notes)
, s AS (SELECT lower(word) AS token, CAST(arg_min(score, entry_id) AS DOUBLE) AS value FROM lexicon
        WHERE kind = 'sentiment' GROUP BY lower(word))
, t AS (SELECT note_id, lower(unnest(regexp_extract_all(note, '\\pL+'))) AS token FROM n)
, v AS (SELECT note_id, sum(value) AS value FROM t JOIN s USING (token) GROUP BY note_id)
, c AS (SELECT customer_id, count(*) AS n_contacts, count(DISTINCT channel) AS n_channels,
               max(noted_at) AS last_contact,
               avg(CASE WHEN note IS NOT NULL THEN coalesce(value, 0) END) AS sentiment
        FROM n LEFT JOIN v USING (note_id) GROUP BY customer_id)
SELECT customer_id, lower(trim(region)) AS region, upper(trim(segment)) AS segment,
       CASE WHEN regexp_full_match(lower(trim(email)), '[^@\\s]+@[^@\\s]+') THEN lower(trim(email)) END AS email,
       income, annual_revenue, age, visits, responded, coalesce(n_contacts, 0) AS n_contacts,
       CAST(coalesce(n_channels, 0) AS INTEGER) AS n_channels, last_contact, sentiment
FROM customer_accounts LEFT JOIN c USING (customer_id)
"""
