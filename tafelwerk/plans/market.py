"""Jobs on asking prices: how they change, what explains them, and how dealers' prices compare."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tafelwerk.operators.moments import exact_quantiles, value_counts
from tafelwerk.operators.records import attach, join_null_safe
from tafelwerk.plans.listings import age_class, current_listings, listings, parse_price
from tafelwerk.plans.uploads import load_listing_uploads


def listing_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price history of listings crawled more than once. Crawls without a readable
    price count as crawls, but not as steps."""
    crawls = listings(spark, data_dir).select(
        "listing_id", "crawled_at", parse_price(F.col("price_text")).alias("price")).dropDuplicates(
        ["listing_id", "crawled_at"])
    earlier = Window.partitionBy("listing_id").orderBy("crawled_at").rowsBetween(
        Window.unboundedPreceding, -1)
    x = crawls.withColumn("before", F.last("price", ignorenulls=True).over(earlier))
    priced = F.when(F.col("price").isNotNull(), F.col("crawled_at"))
    g = x.groupBy("listing_id").agg(
        F.count(F.lit(1)).cast("int").alias("crawls"), F.min("crawled_at").alias("first_crawl"),
        F.max("crawled_at").alias("last_crawl"), F.min_by("price", priced).alias("first_price"),
        F.max_by("price", priced).alias("last_price"),
        F.count_if(F.col("price") < F.col("before")).cast("int").alias("cuts"),
        F.count_if(F.col("price") > F.col("before")).cast("int").alias("rises"))
    change = F.try_divide(100.0 * (F.col("last_price") - F.col("first_price")), F.col("first_price"))
    return g.where(F.col("crawls") >= 2).withColumn("change_pct", change)


def dealer_price_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median price of dealers' cars against that of listings per brand and age
    class; classes found on one side alone stay."""
    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select(F.lit(name).alias("side"), F.lower(F.trim("brand")).alias("brand"),
                         age_class(F.col("age")).alias("age_class"),
                         F.col("price").cast("double").alias("price"))
    cars = side(load_listing_uploads(spark, data_dir), "dealer").unionByName(
        side(current_listings(spark, data_dir), "listing")).where(
        (F.col("brand") != "") & F.col("age_class").isNotNull() & (F.col("price") > 0))
    by = ["side", "brand", "age_class"]
    vc = value_counts(cars, "price", by)
    stats = attach(vc.groupBy(*by).agg(F.sum("cnt").alias("n")),
                   exact_quantiles(vc, by, {"median": 0.5}), by)
    pick = lambda name, col: F.max(F.when(F.col("side") == name, F.col(col)))
    g = stats.groupBy("brand", "age_class").agg(
        F.coalesce(pick("dealer", "n"), F.lit(0)).alias("dealer_n"),
        F.coalesce(pick("listing", "n"), F.lit(0)).alias("listing_n"),
        pick("dealer", "median").alias("dealer_median"),
        pick("listing", "median").alias("listing_median"))
    return g.withColumn("gap_pct", 100 * (F.col("dealer_median") - F.col("listing_median"))
                        / F.col("listing_median"))


def _determinant(m: list[list[Column]]) -> Column:
    (a, b, c), (d, e, f), (g, h, i) = m
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)


def listing_price_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares price model of current listings on age, mileage and horsepower
    per fuel. Prices outside the box-plot fences of their fuel are only counted.

    One pass gives the covariances; the coefficients follow from them by Cramer's
    rule. Collinear predictors give no coefficients."""
    names = ["age", "mileage_k", "hp"]
    cars = current_listings(spark, data_dir).where(
        (F.col("price") > 0) & F.col("hp").isNotNull() & F.col("age").isNotNull()
        & F.col("mileage_k").isNotNull()).select(
        "fuel", *[F.col(c).cast("double").alias(c) for c in ["price", *names]])
    q = exact_quantiles(value_counts(cars, "price", ["fuel"]), ["fuel"], {"q1": 0.25, "q3": 0.75})
    reach = 1.5 * (F.col("q3") - F.col("q1"))
    x = attach(cars, q, ["fuel"]).withColumn(
        "inside", F.col("price").between(F.col("q1") - reach, F.col("q3") + reach))
    kept = lambda c: F.when(F.col("inside"), F.col(c))
    cov = lambda a, b: F.covar_pop(kept(a), kept(b))
    s = x.groupBy("fuel").agg(
        F.count_if("inside").alias("n"), F.count_if(~F.col("inside")).alias("n_outliers"),
        cov("price", "price").alias("yy"), F.avg(kept("price")).alias("my"),
        *[F.avg(kept(c)).alias(f"m{i}") for i, c in enumerate(names)],
        *[cov(c, "price").alias(f"y{i}") for i, c in enumerate(names)],
        *[cov(a, b).alias(f"c{i}{j}") for i, a in enumerate(names) for j, b in enumerate(names)])
    m = [[F.col(f"c{i}{j}") for j in range(3)] for i in range(3)]
    s = s.withColumn("det", _determinant(m))
    # Relative to the variances the determinant is 1 for uncorrelated predictors, 0 for collinear ones.
    unique = F.col("det") > 1e-10 * m[0][0] * m[1][1] * m[2][2]
    swapped = lambda k: [[F.col(f"y{i}") if j == k else m[i][j] for j in range(3)] for i in range(3)]
    s = s.select("*", *[F.when(unique, _determinant(swapped(k)) / F.col("det")).alias(f"b{k}")
                        for k in range(3)])
    explained = sum(F.col(f"b{k}") * F.col(f"y{k}") for k in range(3))
    mse = F.greatest(F.col("yy") - explained, F.lit(0.0))
    fitted = F.col("b0").isNotNull()
    return s.select(
        "fuel", "n", "n_outliers",
        (F.col("my") - sum(F.col(f"b{k}") * F.col(f"m{k}") for k in range(3))).alias("intercept"),
        F.col("b0").alias("b_age"), F.col("b1").alias("b_mileage"), F.col("b2").alias("b_hp"),
        F.when(fitted, F.sqrt(mse)).alias("rmse"),
        F.when(fitted, 1 - F.try_divide(mse, F.col("yy"))).alias("r2"))


# Reference SQL (DuckDB, tables as views under their names) stating what the
# job above returns; tests compare it with this statement.

LISTING_PRICE_CHANGES_SQL = """
WITH c AS (SELECT DISTINCT ON (listing_id, crawled_at) listing_id, crawled_at,
                  TRY_CAST(CASE WHEN regexp_full_match(regexp_replace(price_text, '[\\s$,]', '', 'g'), '[0-9]+')
                                THEN regexp_replace(price_text, '[\\s$,]', '', 'g') END AS BIGINT) AS price
           FROM car_listings)
, a AS (SELECT listing_id, CAST(count(*) AS INTEGER) AS crawls, min(crawled_at) AS first_crawl,
               max(crawled_at) AS last_crawl FROM c GROUP BY listing_id HAVING count(*) >= 2)
, s AS (SELECT *, lag(price) OVER (PARTITION BY listing_id ORDER BY crawled_at) AS before FROM c WHERE price IS NOT NULL)
, p AS (SELECT listing_id, arg_min(price, crawled_at) AS first_price, arg_max(price, crawled_at) AS last_price,
               count(*) FILTER (WHERE price < before) AS cuts, count(*) FILTER (WHERE price > before) AS rises
        FROM s GROUP BY listing_id)
SELECT a.*, first_price, last_price, CAST(coalesce(cuts, 0) AS INTEGER) AS cuts,
       CAST(coalesce(rises, 0) AS INTEGER) AS rises,
       100.0 * (last_price - first_price) / nullif(first_price, 0) AS change_pct
FROM a LEFT JOIN p USING (listing_id)
"""
