"""Jobs over crawled used-car listings.

A listing is crawled repeatedly (exact repeats and re-crawls, sometimes at a
lower price). Profiling jobs take every crawl as given; cleaning jobs keep the
latest crawl per listing. Asking prices are raw text such as ``$12,500``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tafelwerk.functions.dates import parse_german_date
from tafelwerk.operators.charts import box_numbers
from tafelwerk.operators.moments import exact_quantiles, profile_from_counts, value_counts
from tafelwerk.operators.records import attach, join_null_safe, latest_per_key
from tafelwerk.session import scratch_path
from tafelwerk.sources.tables import read_table

# Age classes of a car by years since first registration, inclusive bounds.
AGE_CLASSES = [("Neuwertig", 0, 4), ("Mittelalt", 5, 9), ("Alt", 10, 20), ("Oldtimer", 21, 60)]

# Declared vehicle types in their declared order.
VEHICLE_TYPES = ["limousine", "kleinwagen", "kombi", "bus", "cabrio", "coupe", "suv",
                 "pickup", "andere"]

# Columns declared ordinal, with their levels from lowest to highest.
ORDINAL_COLUMNS = {"damage": ["nein", "ja"]}


def listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "car_listings")


def parse_price(text) -> F.Column:
    """Integer asking price: blanks, `$` and `,` removed; anything but digits
    left over gives null."""
    t = F.regexp_replace(text, r"[\s$,]", "")
    return F.when(t.rlike(r"^[0-9]+$"), t.try_cast("bigint"))


def age_class(age) -> F.Column:
    out = None
    for name, lo, hi in AGE_CLASSES:
        cond = age.between(lo, hi)
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out


def current_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest crawl per listing with parsed price, plausibility-checked
    horsepower and registration year, age and age class."""
    df = latest_per_key(listings(spark, data_dir), ["listing_id"], ["crawled_at"])
    crawl_year = F.year("crawled_at")
    reg_year = F.when(F.col("reg_year").between(F.lit(1900), crawl_year), F.col("reg_year"))
    age = crawl_year - reg_year
    return df.select(
        "listing_id", "crawled_at", F.lower(F.trim("brand")).alias("brand"), "model",
        parse_price(F.col("price_text")).alias("price"),
        F.when(F.col("hp").between(1, 1000), F.col("hp")).alias("hp"),
        reg_year.alias("reg_year"), age.alias("age"), age_class(age).alias("age_class"),
        (F.col("odometer_km") / 1000).cast("int").alias("mileage_k"),
        "fuel", "gearbox", "vehicle_type", "damage")


def clean_car_listings(spark: SparkSession, data_dir: str,
                       output_path: str | None = None) -> DataFrame:
    """Write one current, typed and checked row per listing as a Parquet
    table and return the written table."""
    path = output_path or scratch_path(spark, "clean_car_listings")
    current_listings(spark, data_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def price_by_age_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Asking-price profile per age class of the current listings (null class
    is its own group); unpriced listings are counted apart."""
    df = current_listings(spark, data_dir)
    unpriced = df.groupBy("age_class").agg(
        F.count_if(F.col("price").isNull() | (F.col("price") == 0)).alias("n_unpriced"))
    priced = df.where(F.col("price") > 0)
    prof = profile_from_counts(value_counts(priced, "price", ["age_class"]), ["age_class"],
                               {"q1": 0.25, "median": 0.5, "q3": 0.75})
    out = join_null_safe(unpriced, prof, ["age_class"], "full")
    return out.select("age_class", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
                      "mean", "median", "q1", "q3", F.col("sd_sample").alias("sd"),
                      F.coalesce(F.col("n_unpriced"), F.lit(0)).cast("bigint").alias("n_unpriced"))


def parse_posted_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posting dates typed as `3. März 2024`, `03.03.2024` or `2024-03-03`
    parsed to dates, with days online at crawl time."""
    df = listings(spark, data_dir).select("listing_id", "crawled_at", "posted_text") \
        .dropDuplicates(["listing_id", "crawled_at"])
    posted = parse_german_date(F.col("posted_text"))
    return df.select("listing_id", "crawled_at", posted.alias("posted_date"),
                     F.datediff(F.col("crawled_at").cast("date"), posted).alias("days_online"))


def _n_distinct_by_column(df: DataFrame) -> DataFrame:
    """(column_name, n_distinct) for every column: values are unpivoted as
    text and deduplicated by a shuffle on (column, value), so no single task
    holds all values of a column."""
    cols = df.columns
    long = df.select(*[F.col(c).cast("string").alias(c) for c in cols]).unpivot(
        [], cols, "column_name", "value").where(F.col("value").isNotNull())
    return long.distinct().groupBy("column_name").agg(F.count(F.lit(1)).alias("n_distinct"))


def missing_and_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, missing values and distinct values of every listing column."""
    df = listings(spark, data_dir)
    counts = df.agg(F.count(F.lit(1)).alias("n_rows"),
                    *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    long = counts.select("n_rows", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("n_missing"))
        for c in df.columns])))
    out = long.join(_n_distinct_by_column(df), "column_name", "left")
    return out.select("column_name", "n_rows", "n_missing",
                      F.coalesce(F.col("n_distinct"), F.lit(0)).cast("bigint").alias("n_distinct"),
                      (F.col("n_missing") / F.col("n_rows")).alias("share_missing"))


NUMERIC_TYPES = ("tinyint", "smallint", "int", "bigint", "float", "double")


def classify_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric, nominal, ordinal or three-level ordinal per listing column."""
    df = listings(spark, data_dir)
    meta = spark.createDataFrame(
        [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)],
        "position int, column_name string, dtype string")
    x = meta.join(_n_distinct_by_column(df), "column_name", "left").withColumn(
        "n_distinct", F.coalesce(F.col("n_distinct"), F.lit(0)).cast("bigint"))
    ordinal = F.col("column_name").isin(list(ORDINAL_COLUMNS))
    kind = (F.when(F.col("dtype").isin(*NUMERIC_TYPES) | F.col("dtype").startswith("decimal"),
                   "numeric")
            .when(ordinal & (F.col("n_distinct") == 3), "ordinal3")
            .when(ordinal, "ordinal").otherwise("nominal"))
    return x.select("position", "column_name", kind.alias("kind"), "n_distinct")


def _brand(df: DataFrame) -> DataFrame:
    return df.withColumn("brand", F.lower(F.trim("brand")))


def encode_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle-type level table: 1-based codes in sorted order with counts."""
    df = listings(spark, data_dir).where(F.col("vehicle_type").isNotNull())
    counts = df.groupBy(F.col("vehicle_type").alias("level")).agg(F.count(F.lit(1)).alias("n"))
    return counts.select("level", F.row_number().over(Window.orderBy("level")).cast("int")
                         .alias("code"), "n")


def order_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brands ordered by descending frequency and by first appearance."""
    df = _brand(listings(spark, data_dir)).where(F.col("brand").isNotNull())
    g = df.groupBy("brand").agg(F.count(F.lit(1)).alias("n"),
                                F.min("crawled_at").alias("first_seen"))
    return g.select(
        "brand", "n", "first_seen",
        F.row_number().over(Window.orderBy(F.col("n").desc(), "brand")).cast("int").alias("by_count"),
        F.row_number().over(Window.orderBy("first_seen", "brand")).cast("int").alias("by_first"))


def reorder_levels_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuel types ordered by median horsepower, with mean and maximum."""
    df = listings(spark, data_dir).where(F.col("fuel").isNotNull() & F.col("hp").isNotNull())
    prof = profile_from_counts(value_counts(df, "hp", ["fuel"]), ["fuel"], {"median_hp": 0.5},
                               moments=False)
    order = Window.orderBy("median_hp", "fuel")
    return prof.select("fuel", F.col("n").cast("bigint").alias("n"), "median_hp",
                       F.col("mean").alias("mean_hp"), F.col("max").cast("int").alias("max_hp"),
                       F.row_number().over(order).cast("int").alias("level_order"))


def level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of the declared vehicle types (zero when unseen), plus
    undeclared values and missing values as two extra rows."""
    df = listings(spark, data_dir)
    counts = df.groupBy(F.col("vehicle_type").alias("level")).agg(F.count(F.lit(1)).alias("n"))
    declared = spark.createDataFrame([(v, i + 1) for i, v in enumerate(VEHICLE_TYPES)],
                                     "level string, code int")
    known = declared.join(counts, "level", "left").select(
        "level", "code", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))
    other = counts.agg(
        F.coalesce(F.sum(F.when(F.col("level").isNotNull() & ~F.col("level").isin(VEHICLE_TYPES),
                                F.col("n"))), F.lit(0)).cast("bigint").alias("undeclared"),
        F.coalesce(F.sum(F.when(F.col("level").isNull(), F.col("n"))), F.lit(0))
        .cast("bigint").alias("missing"))
    extra = other.select(F.inline(F.array(
        F.struct(F.lit("(undeclared)").alias("level"), F.lit(0).alias("code"),
                 F.col("undeclared").alias("n")),
        F.struct(F.lit("(missing)").alias("level"), F.lit(-1).alias("code"),
                 F.col("missing").alias("n")))))
    return known.unionByName(extra)


def _top_brands(df: DataFrame, k: int) -> DataFrame:
    return (df.groupBy("brand").agg(F.count(F.lit(1)).alias("_n"))
            .orderBy(F.col("_n").desc(), "brand").limit(k).select("brand"))


def keep_top_levels(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Listings of the ten most frequent brands only (others dropped)."""
    df = _brand(listings(spark, data_dir)).where(F.col("brand").isNotNull())
    # A k-row table: broadcast for the semi-join.
    return df.join(F.broadcast(_top_brands(df, k)), "brand", "left_semi").select(
        "listing_id", "crawled_at", "brand", "hp")


def keep_extreme_levels(spark: SparkSession, data_dir: str, each_side: int = 5) -> DataFrame:
    """With more than ten brands, the five with the lowest and the five with
    the highest mean horsepower."""
    df = _brand(listings(spark, data_dir)).where(F.col("brand").isNotNull()
                                                 & F.col("hp").isNotNull())
    g = df.groupBy("brand").agg(F.count(F.lit(1)).alias("n"), F.avg("hp").alias("mean_hp"))
    up = Window.orderBy(F.col("mean_hp").asc(), "brand")
    down = Window.orderBy(F.col("mean_hp").desc(), "brand")
    r = (g.withColumn("_lo", F.row_number().over(up)).withColumn("_hi", F.row_number().over(down))
         .withColumn("_k", F.count(F.lit(1)).over(Window.partitionBy())))
    many = F.col("_k") > 2 * each_side
    side = (F.when(~many, "all").when(F.col("_lo") <= each_side, "low")
            .when(F.col("_hi") <= each_side, "high"))
    kept = r.withColumn("side", side).where(F.col("side").isNotNull())
    return kept.select("brand", "n", "mean_hp", "side",
                       F.row_number().over(up).cast("int").alias("level_order"))


def box_by_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Horsepower boxes per brand ordered by median, with the overall median."""
    df = _brand(listings(spark, data_dir)).where(F.col("brand").isNotNull()
                                                 & F.col("hp").isNotNull())
    vc = value_counts(df, "hp", ["brand"])
    box = box_numbers(vc, ["brand"])
    overall = exact_quantiles(vc.groupBy("v").agg(F.sum("cnt").alias("cnt")), [],
                              {"overall_median": 0.5})
    box = attach(box, overall)
    return box.select("brand", F.col("n").cast("bigint").alias("n"), "q1", "median", "q3",
                      "whisker_low", "whisker_high", "n_outliers",
                      F.row_number().over(Window.orderBy("median", "brand")).cast("int")
                      .alias("box_order"), "overall_median")


def binned_counts(spark: SparkSession, data_dir: str, top: int = 10, bins: int = 5) -> DataFrame:
    """Listings per equal-frequency horsepower bin and fuel (the ten most
    common fuels); repeated quantile breaks are merged."""
    df = listings(spark, data_dir).where(F.col("hp").isNotNull() & F.col("fuel").isNotNull())
    fuels = (df.groupBy("fuel").agg(F.count(F.lit(1)).alias("_n"))
             .orderBy(F.col("_n").desc(), "fuel").limit(top).select("fuel"))
    kept = df.join(F.broadcast(fuels), "fuel")
    probs = [i / bins for i in range(bins + 1)]
    vc = value_counts(kept, "hp")
    qs = exact_quantiles(vc, [], {f"b{i}": p for i, p in enumerate(probs)})
    breaks = qs.select(F.array_distinct(F.array(*[F.col(f"b{i}") for i in range(len(probs))]))
                       .alias("breaks"))
    x = attach(kept.select("fuel", F.col("hp").cast("double").alias("hp")), breaks)
    upper = F.slice("breaks", 2, F.size("breaks") - 1)
    x = x.withColumn("bin", (F.size(F.filter(upper, lambda b: b < F.col("hp"))) + 1).cast("int"))
    counts = x.groupBy("fuel", "bin").agg(F.count(F.lit(1)).alias("n"))
    grid = attach(fuels, breaks).select(
        "fuel", "breaks", F.explode(
            F.slice(F.sequence(F.lit(1), F.size("breaks")), 1, F.size("breaks") - 1)).alias("bin"))
    out = grid.join(counts, ["fuel", "bin"], "left")
    return out.select(F.col("bin").cast("int").alias("bin"),
                      F.element_at("breaks", F.col("bin")).alias("lo"),
                      F.element_at("breaks", F.col("bin") + 1).alias("hi"), "fuel",
                      F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def top_bottom_levels(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The five rarest and five most frequent models and the model count."""
    df = listings(spark, data_dir).where(F.col("model").isNotNull())
    counts = df.groupBy("model").agg(F.count(F.lit(1)).alias("n"))
    levels = counts.agg(F.count(F.lit(1)).alias("n_levels"))
    bottom = counts.orderBy("n", "model").limit(k).withColumn("side", F.lit("bottom"))
    top = counts.orderBy(F.col("n").desc(), "model").limit(k).withColumn("side", F.lit("top"))
    w_b = Window.partitionBy("side").orderBy("n", "model")
    w_t = Window.partitionBy("side").orderBy(F.col("n").desc(), "model")
    out = (bottom.withColumn("position", F.row_number().over(w_b))
           .unionByName(top.withColumn("position", F.row_number().over(w_t))))
    return attach(out, levels).select("side", F.col("position").cast("int").alias("position"),
                                      "model", "n", "n_levels")


def summarize_brand_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency table of brands as written with percents of the valid rows
    and the column's total, valid, missing and distinct counts."""
    from tafelwerk.operators.profile import frequency_table
    return frequency_table(listings(spark, data_dir), "brand").withColumnRenamed("value", "brand")


def summarize_hp_rounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Horsepower profile per fuel in the rounded convention: quartiles to one
    place before IQR and fences, mean, sd and b1/b2 moments to two places
    (half to even), and every mode."""
    from tafelwerk.operators.profile import numeric_summary_rounded
    out = numeric_summary_rounded(listings(spark, data_dir), "hp", ["fuel"])
    return out.withColumn("modes", F.col("modes").cast("array<int>"))


# Reference SQL (DuckDB, tables as views under their names) stating what the
# jobs above return; tests compare each job with its statement.

CURRENT_LISTINGS_CTE = """
WITH latest AS (SELECT * FROM car_listings
                QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY crawled_at DESC) = 1)
, cur AS (
  SELECT listing_id, crawled_at, lower(trim(brand)) AS brand, model,
         CASE WHEN regexp_matches(regexp_replace(price_text, '[\\s$,]', '', 'g'), '^[0-9]+$')
              THEN TRY_CAST(regexp_replace(price_text, '[\\s$,]', '', 'g') AS BIGINT) END AS price,
         CASE WHEN hp BETWEEN 1 AND 1000 THEN hp END AS hp,
         CASE WHEN reg_year BETWEEN 1900 AND year(crawled_at) THEN reg_year END AS reg_year,
         year(crawled_at) - CASE WHEN reg_year BETWEEN 1900 AND year(crawled_at) THEN reg_year END AS age,
         CAST(odometer_km // 1000 AS INTEGER) AS mileage_k, fuel, gearbox, vehicle_type, damage
  FROM latest)
, cls AS (SELECT *, CASE WHEN age BETWEEN 0 AND 4 THEN 'Neuwertig' WHEN age BETWEEN 5 AND 9 THEN 'Mittelalt'
                         WHEN age BETWEEN 10 AND 20 THEN 'Alt' WHEN age BETWEEN 21 AND 60 THEN 'Oldtimer'
                    END AS age_class FROM cur)
"""

CLEAN_CAR_LISTINGS_SQL = CURRENT_LISTINGS_CTE + """
SELECT listing_id, crawled_at, brand, model, price, hp, reg_year, CAST(age AS INTEGER) AS age, age_class,
       mileage_k, fuel, gearbox, vehicle_type, damage FROM cls
"""

PRICE_BY_AGE_CLASS_SQL = CURRENT_LISTINGS_CTE + """
SELECT age_class, count(*) FILTER (WHERE price > 0) AS n,
       avg(price) FILTER (WHERE price > 0) AS mean,
       quantile_cont(price, 0.5) FILTER (WHERE price > 0) AS median,
       quantile_cont(price, 0.25) FILTER (WHERE price > 0) AS q1,
       quantile_cont(price, 0.75) FILTER (WHERE price > 0) AS q3,
       stddev_samp(price) FILTER (WHERE price > 0) AS sd,
       count(*) FILTER (WHERE price IS NULL OR price = 0) AS n_unpriced
FROM cls GROUP BY age_class
"""

PARSE_POSTED_DATES_SQL = """
WITH d AS (SELECT DISTINCT ON (listing_id, crawled_at) listing_id, crawled_at, trim(posted_text) AS t
           FROM car_listings)
, p AS (SELECT listing_id, crawled_at, CASE
          WHEN regexp_matches(t, '^[0-9]{1,2}\\.\\s*\\pL+\\s+[0-9]{4}$') THEN
            try_strptime(regexp_extract(t, '^([0-9]{1,2})', 1) || '.' ||
              list_position(['januar', 'februar', 'märz', 'april', 'mai', 'juni', 'juli', 'august',
                             'september', 'oktober', 'november', 'dezember'],
                            lower(regexp_extract(t, '^[0-9]{1,2}\\.\\s*(\\pL+)', 1))) || '.' ||
              regexp_extract(t, '([0-9]{4})$', 1), '%d.%m.%Y')
          WHEN regexp_matches(t, '^[0-9]{2}\\.[0-9]{2}\\.[0-9]{4}$') THEN try_strptime(t, '%d.%m.%Y')
          WHEN regexp_matches(t, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_strptime(t, '%Y-%m-%d')
        END AS ts FROM d)
SELECT listing_id, crawled_at, CAST(ts AS DATE) AS posted_date,
       CAST(datediff('day', CAST(ts AS DATE), CAST(crawled_at AS DATE)) AS INTEGER) AS days_online
FROM p
"""

MISSING_AND_DISTINCT_SQL = """
WITH t AS (SELECT row_number() OVER () AS rid, * FROM car_listings)
, long AS (SELECT column_name, v FROM (SELECT rid, COLUMNS(* EXCLUDE (rid))::VARCHAR FROM t)
           UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (rid)))))
SELECT column_name, count(*) AS n_rows, count(*) FILTER (WHERE v IS NULL) AS n_missing,
       count(DISTINCT v) AS n_distinct, count(*) FILTER (WHERE v IS NULL) / count(*) AS share_missing
FROM long GROUP BY column_name
"""

ENCODE_LEVELS_SQL = """
SELECT vehicle_type AS level, CAST(row_number() OVER (ORDER BY vehicle_type) AS INTEGER) AS code,
       count(*) AS n
FROM car_listings WHERE vehicle_type IS NOT NULL GROUP BY vehicle_type
"""

ORDER_LEVELS_SQL = """
WITH b AS (SELECT lower(trim(brand)) AS brand, crawled_at FROM car_listings WHERE brand IS NOT NULL)
, g AS (SELECT brand, count(*) AS n, min(crawled_at) AS first_seen FROM b GROUP BY brand)
SELECT brand, n, first_seen,
       CAST(row_number() OVER (ORDER BY n DESC, brand) AS INTEGER) AS by_count,
       CAST(row_number() OVER (ORDER BY first_seen, brand) AS INTEGER) AS by_first
FROM g
"""

REORDER_LEVELS_BY_SQL = """
WITH g AS (SELECT fuel, count(*) AS n, quantile_cont(hp, 0.5) AS median_hp, avg(hp) AS mean_hp,
                  max(hp) AS max_hp FROM car_listings WHERE fuel IS NOT NULL AND hp IS NOT NULL GROUP BY fuel)
SELECT *, CAST(row_number() OVER (ORDER BY median_hp, fuel) AS INTEGER) AS level_order FROM g
"""

LEVEL_COUNTS_SQL = """
WITH lv AS (SELECT * FROM (VALUES ('limousine', 1), ('kleinwagen', 2), ('kombi', 3), ('bus', 4),
                                  ('cabrio', 5), ('coupe', 6), ('suv', 7), ('pickup', 8), ('andere', 9)) t(level, code))
SELECT lv.level, lv.code, (SELECT count(*) FROM car_listings WHERE vehicle_type = lv.level) AS n FROM lv
UNION ALL
SELECT '(undeclared)', 0, count(*) FROM car_listings
WHERE vehicle_type IS NOT NULL AND vehicle_type NOT IN (SELECT level FROM lv)
UNION ALL
SELECT '(missing)', -1, count(*) FROM car_listings WHERE vehicle_type IS NULL
"""

KEEP_TOP_LEVELS_SQL = """
WITH b AS (SELECT listing_id, crawled_at, lower(trim(brand)) AS brand, hp FROM car_listings WHERE brand IS NOT NULL)
, top AS (SELECT brand FROM b GROUP BY brand ORDER BY count(*) DESC, brand LIMIT 10)
SELECT listing_id, crawled_at, brand, hp FROM b WHERE brand IN (SELECT brand FROM top)
"""

KEEP_EXTREME_LEVELS_SQL = """
WITH b AS (SELECT lower(trim(brand)) AS brand, hp FROM car_listings WHERE brand IS NOT NULL AND hp IS NOT NULL)
, g AS (SELECT brand, count(*) AS n, avg(hp) AS mean_hp FROM b GROUP BY brand)
, r AS (SELECT *, row_number() OVER (ORDER BY mean_hp, brand) AS lo,
               row_number() OVER (ORDER BY mean_hp DESC, brand) AS hi, count(*) OVER () AS k FROM g)
, kept AS (SELECT brand, n, mean_hp, CASE WHEN k <= 10 THEN 'all' WHEN lo <= 5 THEN 'low'
                                          WHEN hi <= 5 THEN 'high' END AS side FROM r)
SELECT brand, n, mean_hp, side, CAST(row_number() OVER (ORDER BY mean_hp, brand) AS INTEGER) AS level_order
FROM kept WHERE side IS NOT NULL
"""

BOX_BY_MEDIAN_SQL = """
WITH b AS (SELECT lower(trim(brand)) AS brand, CAST(hp AS DOUBLE) AS x FROM car_listings
           WHERE brand IS NOT NULL AND hp IS NOT NULL)
, g AS (SELECT brand, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
               quantile_cont(x, 0.75) AS q3 FROM b GROUP BY brand)
, w AS (SELECT g.brand, min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
               max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
               count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS n_outliers
        FROM b JOIN g USING (brand) GROUP BY g.brand)
SELECT brand, n, q1, median, q3, whisker_low, whisker_high, n_outliers,
       CAST(row_number() OVER (ORDER BY median, brand) AS INTEGER) AS box_order,
       (SELECT quantile_cont(x, 0.5) FROM b) AS overall_median
FROM g JOIN w USING (brand)
"""

BINNED_COUNTS_SQL = """
WITH b AS (SELECT fuel, CAST(hp AS DOUBLE) AS x FROM car_listings WHERE hp IS NOT NULL AND fuel IS NOT NULL)
, top AS (SELECT fuel FROM b GROUP BY fuel ORDER BY count(*) DESC, fuel LIMIT 10)
, k AS (SELECT * FROM b WHERE fuel IN (SELECT fuel FROM top))
, br AS (SELECT list_distinct(quantile_cont(x, [0.0, 0.2, 0.4, 0.6, 0.8, 1.0])) AS raw FROM k)
, brs AS (SELECT list_sort(raw) AS breaks FROM br)
, bins AS (SELECT CAST(i AS INTEGER) AS bin, breaks[i] AS lo, breaks[i + 1] AS hi, len(breaks) AS m
           FROM brs, range(1, len(breaks)) t(i))
SELECT bins.bin, bins.lo, bins.hi, top.fuel,
       (SELECT count(*) FROM k WHERE k.fuel = top.fuel
          AND ((k.x > bins.lo AND k.x <= bins.hi) OR (bins.bin = 1 AND k.x = bins.lo))) AS n
FROM bins, top
"""

TOP_BOTTOM_LEVELS_SQL = """
WITH c AS (SELECT model, count(*) AS n FROM car_listings WHERE model IS NOT NULL GROUP BY model)
SELECT 'bottom' AS side, CAST(row_number() OVER (ORDER BY n, model) AS INTEGER) AS position, model, n,
       (SELECT count(*) FROM c) AS n_levels FROM c QUALIFY position <= 5
UNION ALL
SELECT 'top', CAST(row_number() OVER (ORDER BY n DESC, model) AS INTEGER), model, n,
       (SELECT count(*) FROM c) FROM c QUALIFY row_number() OVER (ORDER BY n DESC, model) <= 5
"""

SUMMARIZE_BRAND_FREQUENCIES_SQL = """
WITH c AS (SELECT brand, count(*) AS n FROM car_listings WHERE brand IS NOT NULL GROUP BY brand)
, t AS (SELECT count(*) AS n_total, count(brand) AS n_valid FROM car_listings)
SELECT brand, n, round_even(100.0 * n / n_valid, 2) AS percent,
       CAST(row_number() OVER (ORDER BY n DESC, brand) AS INTEGER) AS rank, n_total, n_valid,
       n_total - n_valid AS n_missing, (SELECT count(*) FROM c) AS n_distinct
FROM c, t
"""

SUMMARIZE_HP_ROUNDED_SQL = """
WITH g AS (SELECT fuel, count(*) AS n, count(*) FILTER (WHERE hp IS NULL) AS n_missing FROM car_listings GROUP BY fuel)
, v AS (SELECT fuel, CAST(hp AS DOUBLE) AS x FROM car_listings WHERE hp IS NOT NULL)
, s AS (SELECT fuel, count(*) AS nv, avg(x) AS mean, stddev_samp(x) AS sd, quantile_cont(x, 0.5) AS median,
               round_even(quantile_cont(x, 0.25), 1) AS q1, round_even(quantile_cont(x, 0.75), 1) AS q3
        FROM v GROUP BY fuel)
, m AS (SELECT v.fuel, avg(power(x - mean, 2)) AS m2, avg(power(x - mean, 3)) AS m3, avg(power(x - mean, 4)) AS m4
        FROM v JOIN s ON v.fuel IS NOT DISTINCT FROM s.fuel GROUP BY v.fuel)
, c AS (SELECT fuel, x, count(*) AS cnt FROM v GROUP BY fuel, x)
, md AS (SELECT fuel, list_sort(list(CAST(x AS INTEGER))) AS modes FROM c
         WHERE cnt = (SELECT max(cnt) FROM c c2 WHERE c2.fuel IS NOT DISTINCT FROM c.fuel) GROUP BY fuel)
, r AS (SELECT g.fuel, n, n_missing, median, q1, q3, round_even(mean, 2) AS mean, round_even(sd, 2) AS sd,
               round_even(CASE WHEN m2 > 0 THEN m3 / pow(m2, 1.5) * pow((nv - 1) / nv, 1.5) END, 2) AS skewness,
               round_even(CASE WHEN m2 > 0 THEN (m4 / (m2 * m2)) * pow(1 - 1 / nv, 2) - 3 END, 2) AS kurtosis,
               modes
        FROM g LEFT JOIN s ON g.fuel IS NOT DISTINCT FROM s.fuel
               LEFT JOIN m ON g.fuel IS NOT DISTINCT FROM m.fuel
               LEFT JOIN md ON g.fuel IS NOT DISTINCT FROM md.fuel)
SELECT fuel, n, n_missing, median, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS fence_low,
       q3 + 1.5 * (q3 - q1) AS fence_high, mean, sd, skewness, kurtosis, modes,
       CASE WHEN skewness > 0 THEN 'right' WHEN skewness < 0 THEN 'left' WHEN skewness = 0 THEN 'none' END AS skew_label,
       CASE WHEN kurtosis > 0 THEN 'peaked' WHEN kurtosis < 0 THEN 'flat' WHEN kurtosis = 0 THEN 'none' END
         AS kurtosis_label
FROM r
"""


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuel of every listing crawl as an indicator vector over all fuel
    levels in sorted order (null fuel gives all zeros)."""
    df = listings(spark, data_dir).select("listing_id", "crawled_at", "fuel")
    levels = df.agg(F.array_sort(F.collect_set("fuel")).alias("_levels"))
    vector = F.transform("_levels", lambda v: F.coalesce((v == F.col("fuel")).cast("int"), F.lit(0)))
    return attach(df, levels).select("listing_id", "crawled_at", "fuel",
                                     vector.alias("fuel_vector"))


def frequency_table(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """The ten most frequent car models with percents of all valid rows
    (computed before the cut) and the column's counts."""
    from tafelwerk.operators.profile import frequency_table as table
    return table(listings(spark, data_dir), "model", top_n=top_n).withColumnRenamed("value", "model")


FREQUENCY_TABLE_SQL = """
WITH c AS (SELECT model, count(*) AS n FROM car_listings WHERE model IS NOT NULL GROUP BY model)
, t AS (SELECT count(*) AS n_total, count(model) AS n_valid FROM car_listings)
SELECT model, n, round_even(100.0 * n / n_valid, 2) AS percent,
       CAST(row_number() OVER (ORDER BY n DESC, model) AS INTEGER) AS rank, n_total, n_valid,
       n_total - n_valid AS n_missing, (SELECT count(*) FROM c) AS n_distinct
FROM c, t QUALIFY rank <= 10
"""
