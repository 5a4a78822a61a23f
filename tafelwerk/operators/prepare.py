"""Table preparation: projection, renaming, derived columns, filters, casts,
recoding, missing values, reshaping, joins, sorting, slicing and set
operations.

These are thin on purpose where Spark already has the operation; they exist
where the semantics people expect from R or pandas differ from Spark's
defaults: 1-based column positions, nulls sorted last, failed casts giving
null, first-matching range labels, Python-style row slices, null-safe key
matching on request, and the exact row count of a slice without a
single-task window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tafelwerk.operators.ordered import prefix_totals
from tafelwerk.operators.records import attach, join_null_safe

NUMERIC = ("tinyint", "smallint", "int", "bigint", "float", "double")


def select_columns(df: DataFrame, keep: Sequence[str] | None = None,
                   drop: Sequence[str] | None = None,
                   positions: Sequence[int | tuple[int, int]] | None = None) -> DataFrame:
    """Keep columns by name or by 1-based position or inclusive position
    range, then drop the named ones."""
    cols = list(df.columns)
    chosen: list[str] = []
    if keep:
        chosen += list(keep)
    for p in positions or []:
        if isinstance(p, tuple):
            chosen += cols[p[0] - 1:p[1]]
        else:
            chosen.append(cols[p - 1])
    out = df.select(*chosen) if chosen else df
    return out.drop(*drop) if drop else out


def rename_columns(df: DataFrame, mapping: Mapping[str, str] | None = None,
                   names: Sequence[str] | None = None) -> DataFrame:
    """Rename some columns (old → new) or all of them in order."""
    if names is not None:
        return df.toDF(*names)
    return df.withColumnsRenamed(dict(mapping or {}))


def derive_columns(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Add or replace computed columns (division by zero gives null when the
    expression uses ``try_divide``)."""
    return df.withColumns(dict(exprs))


def filter_rows(df: DataFrame, *predicates: Column) -> DataFrame:
    """Rows meeting all predicates (ANDed); a null predicate drops the row."""
    cond = F.lit(True)
    for p in predicates:
        cond = cond & p
    return df.where(cond)


def filter_in(df: DataFrame, col: str, values: Iterable) -> DataFrame:
    return df.where(F.col(col).isin(list(values)))


def filter_vs_aggregate(df: DataFrame, col: str, how: str = "above",
                        stat: Callable[[Column], Column] = F.avg) -> DataFrame:
    """Rows whose ``col`` lies above (or below) a statistic of the whole
    column; the one-row statistic is broadcast."""
    s = df.agg(stat(F.col(col)).alias("_stat"))
    x = attach(df, s)
    cond = F.col(col) > F.col("_stat") if how == "above" else F.col(col) < F.col("_stat")
    return x.where(cond).drop("_stat")


def cast_columns(df: DataFrame, types: Mapping[str, str], strict: bool = False) -> DataFrame:
    """Cast columns; text that does not convert becomes null unless ``strict``."""
    return df.withColumns({c: (F.col(c).cast(t) if strict else F.col(c).try_cast(t))
                           for c, t in types.items()})


def recode_ranges(value: Column, rules: Sequence[tuple[str, float, float]]) -> Column:
    """Label from the first rule whose inclusive [lo, hi] holds the value;
    null when none does."""
    out = None
    for label, lo, hi in rules:
        cond = value.between(lo, hi)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out if out is not None else F.lit(None).cast("string")


def null_out_of_range(value: Column, lo: float | None = None, hi: float | None = None) -> Column:
    """The value, or null where it lies outside [lo, hi]."""
    ok = F.lit(True)
    if lo is not None:
        ok = ok & (value >= lo)
    if hi is not None:
        ok = ok & (value <= hi)
    return F.when(ok, value)


def drop_missing(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    return df.dropna(how="any", subset=list(subset) if subset else None)


def impute_missing(df: DataFrame, col: str, method: str = "mean", digits: int | None = None,
                   out: str | None = None) -> DataFrame:
    """Fill nulls with the column's mean, median or mode (smallest on ties),
    optionally rounded half to even."""
    v = F.col(col)
    if method == "mean":
        stat = F.avg(v)
    elif method == "median":
        from tafelwerk.operators.moments import exact_quantiles, value_counts
        fill = exact_quantiles(value_counts(df, col), [], {"_fill": 0.5})
        stat = None
    elif method == "mode":
        counts = df.where(v.isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
        fill = counts.agg(F.min_by(F.col(col), F.struct(-F.col("_n"), F.col(col))).alias("_fill"))
        stat = None
    else:
        raise ValueError(f"unknown method {method}")
    if stat is not None:
        fill = df.agg(stat.cast("double").alias("_fill"))
    if digits is not None:
        fill = fill.select(F.bround("_fill", digits).alias("_fill"))
    x = attach(df, fill)
    return x.withColumn(out or col, F.coalesce(v.cast("double") if method != "mode" else v,
                                               F.col("_fill"))).drop("_fill")


def parse_currency(text: Column, rate: float = 1.0) -> Column:
    """Amount from text such as `$12,500`: every non-digit except the decimal
    point removed, converted at ``rate``; null when nothing numeric is left."""
    t = F.regexp_replace(text, r"[^0-9.]", "")
    return F.when(t.rlike(r"^[0-9]+(\.[0-9]+)?$"), t.try_cast("double") * rate)


def update_where(df: DataFrame, key_col: str, key, col: str, value) -> DataFrame:
    """Overwrite ``col`` in the rows whose ``key_col`` equals ``key``."""
    return df.withColumn(col, F.when(F.col(key_col) == key, F.lit(value)).otherwise(F.col(col)))


def numeric_columns(df: DataFrame) -> list[str]:
    return [c for c, t in df.dtypes if t in NUMERIC or t.startswith("decimal")]


def map_all_columns(df: DataFrame, fn: Callable[[Column], Column]) -> DataFrame:
    """Apply one expression to every numeric column in a single projection."""
    num = set(numeric_columns(df))
    return df.select(*[fn(F.col(c)).alias(c) if c in num else F.col(c) for c in df.columns])


def center_columns(df: DataFrame, cols: Sequence[str], suffix: str = "_centered") -> DataFrame:
    """Add deviation-from-mean columns (one aggregate, broadcast back)."""
    means = df.agg(*[F.avg(c).alias(f"_m_{c}") for c in cols])
    x = attach(df, means)
    return x.withColumns({f"{c}{suffix}": F.col(c) - F.col(f"_m_{c}") for c in cols}).drop(
        *[f"_m_{c}" for c in cols])


def unpivot_long(df: DataFrame, ids: Sequence[str], values: Sequence[str], names_to: str = "name",
                 values_to: str = "value") -> DataFrame:
    """Wide to long; missing values are kept as rows."""
    return df.unpivot(list(ids), list(values), names_to, values_to)


def one_hot(index: Column, k: int) -> Column:
    """Indicator array of length k with 1 at the 0-based ``index``."""
    return F.transform(F.sequence(F.lit(0), F.lit(k - 1)),
                       lambda i: F.when(i == index, 1).otherwise(0))


def lookup_with_default(df: DataFrame, col: str, mapping: Mapping, default, out: str) -> DataFrame:
    """Map a key through a small dictionary held as a literal map; keys not
    in it get ``default``."""
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return df.withColumn(out, F.coalesce(F.try_element_at(m, F.col(col)), F.lit(default)))


def join_inner(x: DataFrame, y: DataFrame, left_on: str, right_on: str,
               null_safe: bool = False) -> DataFrame:
    """Inner join on differently named keys keeping one key column
    (``left_on``); duplicate keys multiply rows."""
    y2 = y.withColumnRenamed(right_on, left_on)
    return join_null_safe(x, y2, [left_on]) if null_safe else x.join(y2, left_on)


def join_left(x: DataFrame, y: DataFrame, left_on: str, right_on: str,
              null_safe: bool = False) -> DataFrame:
    """Left outer join with null padding, keeping one key column."""
    y2 = y.withColumnRenamed(right_on, left_on)
    return join_null_safe(x, y2, [left_on], "left") if null_safe else x.join(y2, left_on, "left")


def bind_columns(a: DataFrame, b: DataFrame, key: str) -> DataFrame:
    """Align two tables side by side on an explicit row key."""
    return a.join(b, key)


def sort_rows(df: DataFrame, keys: Sequence[str | tuple[str, bool]]) -> DataFrame:
    """Multi-key sort with missing values last in either direction."""
    order = []
    for k in keys:
        name, asc = (k, True) if isinstance(k, str) else k
        order.append(F.col(name).asc_nulls_last() if asc else F.col(name).desc_nulls_last())
    return df.orderBy(*order)


def row_positions(df: DataFrame, order: str, by: Sequence[str] = ()) -> DataFrame:
    """0-based position of every row in ``order`` (a numeric column with
    unique values per group), from bucketed running counts."""
    x = df.withColumn("_one", F.lit(1))
    return prefix_totals(x, list(by), order, ["_one"]).withColumnRenamed(
        "_one_before", "position").drop("_one")


def slice_rows(df: DataFrame, order: str, start: int, stop: int | None = None,
               step: int = 1) -> DataFrame:
    """Rows at 0-based positions start, start+step, ... below stop in
    ``order`` (Python slice semantics for non-negative bounds)."""
    pos = row_positions(df, order)
    cond = (F.col("position") >= start) & (F.pmod(F.col("position") - start, F.lit(step)) == 0)
    if stop is not None:
        cond = cond & (F.col("position") < stop)
    return pos.where(cond)


def union_all(*dfs: DataFrame) -> DataFrame:
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out


def union_distinct(*dfs: DataFrame) -> DataFrame:
    return union_all(*dfs).distinct()


def intersect(*dfs: DataFrame) -> DataFrame:
    out = dfs[0].distinct()
    for d in dfs[1:]:
        out = out.intersect(d)
    return out


def except_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    return a.subtract(b)


def in_at_least_k(memberships: DataFrame, member: str, set_name: str, k: int) -> DataFrame:
    """Members found in at least k distinct sets, with how many."""
    return (memberships.select(member, set_name).distinct().groupBy(member)
            .agg(F.count(F.lit(1)).alias("n_sets")).where(F.col("n_sets") >= k))
