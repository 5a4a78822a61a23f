"""User functions applied through Arrow batches.

Prefer a built-in column expression; where a caller's own Python function
is needed these helpers run it vectorised: per value (scalar pandas UDF),
per group returning one value (grouped-aggregate pandas UDF) or per group
returning a table (``applyInPandas``). ``merge_aggregate`` builds a group's result
from partial states, so a group may be of any size; ``split_rows`` turns each value
into any number of rows.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any, NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def apply_scalar(df: DataFrame, fn: Callable[..., pd.Series], cols: Sequence[str], out: str,
                 return_type: DataType) -> DataFrame:
    """``out`` = fn(series of each col...) evaluated on Arrow batches."""
    udf = F.pandas_udf(_hinted_scalar(fn, len(cols)), return_type)
    return df.withColumn(out, udf(*[F.col(c) for c in cols]))


def apply_aggregate(df: DataFrame, by: Sequence[str], fn: Callable[[pd.Series], float],
                    col: str, out: str, return_type: DataType) -> DataFrame:
    """One value per group from a function of the group's values. The whole
    group is passed to the function, so use it for groups of bounded size."""
    def reduce(values: pd.Series) -> float:
        return fn(values)
    udf = F.pandas_udf(reduce, return_type)
    return df.groupBy(*by).agg(udf(F.col(col)).alias(out))


def apply_table(df: DataFrame, by: Sequence[str], fn: Callable[[pd.DataFrame], pd.DataFrame],
                schema: str) -> DataFrame:
    """A table per group from a function of the group's rows."""
    return df.groupBy(*by).applyInPandas(fn, schema)


def _hinted_scalar(fn: Callable[..., pd.Series], arity: int) -> Callable[..., pd.Series]:
    """Wrap ``fn`` with pandas type hints so Spark runs it as a scalar
    (series to series) function."""
    if arity == 1:
        def one(a: pd.Series) -> pd.Series:
            return fn(a)
        return one
    if arity == 2:
        def two(a: pd.Series, b: pd.Series) -> pd.Series:
            return fn(a, b)
        return two

    def many(*cols: pd.Series) -> pd.Series:
        return fn(*cols)
    return many


class Aggregate(NamedTuple):
    """A caller's aggregate over numbers: a first state, how a state takes in a list of values,
    how two states merge, and the result of a state. States must be picklable."""
    start: Any
    add: Callable[[Any, list[float]], Any]
    merge: Callable[[Any, Any], Any]
    finish: Callable[[Any], float | None]


def merge_aggregate(df: DataFrame, by: str, value: str, aggregate: Aggregate, out: str) -> DataFrame:
    """``by`` and ``out`` = the aggregate over the non-null values of each group.

    Every task reduces its Arrow batches to one state per group and batch; only states are
    shuffled and merged, so a large group costs no more than others."""
    kind = df.schema[by].dataType.simpleString()

    def reduce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = pa.TableGroupBy(pa.table(batch), by).aggregate([(value, "list")])
            states = [pickle.dumps(aggregate.add(aggregate.start, v)) for v in lists[f"{value}_list"].to_pylist()]
            yield pa.RecordBatch.from_arrays([lists[by].combine_chunks(), pa.array(states, pa.binary())], [by, "state"])

    def merge_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows are sorted by group: only the state of the current one is held.
        key, state, known = None, None, False
        for batch in batches:
            keys, states = [], []
            for next_key, part in zip(batch.column(0), batch.column(1)):
                part = pickle.loads(part.as_py())
                if known and next_key.equals(key):
                    state = aggregate.merge(state, part)
                    continue
                if known:
                    keys.append(key), states.append(aggregate.finish(state))
                key, state, known = next_key, part, True
            yield result(keys, states, batch.schema.field(0).type)
        if known:
            yield result([key], [aggregate.finish(state)], key.type)

    def result(keys: list, values: list, key_type: pa.DataType) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([k.as_py() for k in keys], key_type),
                                           pa.array(values, pa.float64())], [by, out])

    states = df.select(by, value).dropna(subset=[value]).mapInArrow(reduce_batches, f"`{by}` {kind}, state binary")
    return (states.repartition(by).sortWithinPartitions(by)
            .mapInArrow(merge_states, f"`{by}` {kind}, `{out}` double"))


def split_rows(df: DataFrame, text: str, rule: Callable[[str], Iterable[tuple]], schema: str) -> DataFrame:
    """Every row of ``df`` once for each tuple that ``rule`` makes of its ``text``, with the
    tuple's fields (``schema``) and its number ``part_no``, from 1. Null texts give no rows."""
    class Split:
        def eval(self, value: str):
            for number, part in enumerate(rule(value) if value is not None else (), 1):
                yield number, *part

    table = F.udtf(Split, returnType=f"part_no int, {schema}")
    return df.lateralJoin(table(F.col(text).outer()))
