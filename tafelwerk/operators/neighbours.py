"""Nearest neighbours by cosine similarity, with an index of random hyperplanes.

Hyperplanes through the origin cut space into cells. A vector is compared with the vectors
of the cells that lie nearest to it. How many cells that takes is measured: a sample of
vectors is compared with all others, and enough cells are searched to hold the wanted share
of their true neighbours. Data without clusters therefore cost more cells, not accuracy.
Equal vectors count as one during the search, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tafelwerk.functions.stats import uniform_of
from tafelwerk.session import materialize

#: Vectors of a cell, about; most hyperplanes; vectors of one side of a comparison in a task.
CELL_VECTORS, MOST_PLANES, BLOCK = 2000, 12, 4096
#: Sampled vectors, about, and the share of their neighbours that the searched cells must hold.
SAMPLE, WANTED_RECALL = 500, 0.97


def _planes(dim: int, n: int) -> np.ndarray:
    return np.random.default_rng(dim).standard_normal((dim, n))


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(vectors.to_pylist()), np.float32).reshape(len(vectors), -1)


def unit_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id``, ``dim`` and ``vector`` (float bytes of length 1) of vectors with a direction: not
    null or zero, and all elements finite numbers."""
    values = F.transform(vector_col, lambda x: x.cast("double"))
    unusable = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    known = df.select(F.col(id_col).alias("id"), values.alias("values")).filter(
        F.exists("values", lambda x: x != 0) & ~F.exists("values", unusable))

    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = [np.array(v) / np.max(np.abs(v)) for v in batch.column(1).to_pylist()]
            data = [(v / np.linalg.norm(v)).astype(np.float32).tobytes() for v in vectors]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([len(v) for v in vectors], pa.int32()),
                                              pa.array(data, pa.binary())], ["id", "dim", "vector"])

    return known.mapInArrow(scale, f"id {known.schema['id'].dataType.simpleString()}, dim int, vector binary")


def with_cells(distinct: DataFrame, planes: int, probes: int) -> DataFrame:
    """``distinct`` with the numbers of the ``probes`` nearest cells, the vector's own first."""
    corners = 2.0 * (np.arange(1 << planes)[:, None] >> np.arange(planes) & 1) - 1

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = np.zeros((len(batch), probes), np.int32)
            dims = batch.column(1).to_numpy()
            for dim in np.unique(dims):
                rows = np.nonzero(dims == dim)[0]
                side = _matrix(batch.column(2).take(pa.array(rows))) @ _planes(dim, planes)
                # The distance to a cell is that to the hyperplanes in between.
                cells[rows] = np.argsort(-(side @ corners.T), axis=1, kind="stable")[:, :probes]
            lists = pa.ListArray.from_arrays(np.arange(len(batch) + 1, dtype=np.int32) * probes, cells.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "cells"])

    kind = distinct.schema["id"].dataType.simpleString()
    return distinct.select("id", "dim", "vector", "ids").mapInArrow(
        place, f"id {kind}, dim int, vector binary, ids array<{kind}>, cells array<int>")


def search_cells(wanted: DataFrame, base: DataFrame, k: int) -> DataFrame:
    """The ``k`` most similar ids of ``base`` for each vector of ``wanted`` within its cells: ``id``,
    ``neighbor_id``, ``similarity`` and the place of the cell among those searched.

    Both sides of a cell are cut into parts of about ``BLOCK`` vectors; every pair of parts is
    compared in a group of its own and passes on its best ``k``."""
    place = ["dim", "cell"]
    asked = wanted.select("id", "dim", "vector", F.posexplode("cells").alias("probe", "cell"))
    held = base.select("dim", "vector", "ids", F.get("cells", F.lit(0)).alias("cell"))
    parts = lambda df, name: df.groupBy(*place).agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias(name))
    sizes = materialize(parts(asked, "asked_parts").join(parts(held, "held_parts"), place))
    every = lambda name: F.explode(F.sequence(F.lit(0), F.col(name) - 1))
    own = lambda name: F.pmod(F.xxhash64("vector"), name).cast("int")
    asked = (asked.join(sizes, place).withColumn("p", own("asked_parts")).withColumn("q", every("held_parts"))
             .select(*place, "p", "q", "id", "probe", F.col("vector").alias("asked")))
    held = (held.join(sizes, place).withColumn("q", own("held_parts")).withColumn("p", every("asked_parts"))
            .select(*place, "p", "q", "ids", "vector"))
    kind = wanted.schema["id"].dataType.simpleString()

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        rows, near, similarity = [], [], []
        if len(left) and len(right):
            found = _matrix(left["asked"]) @ _matrix(right["vector"]).T
            ids = right["ids"].to_pylist()
            for row, values in enumerate(found):
                # Ties at the end of the list are settled by id.
                least = np.partition(values, -k)[-k] if len(values) > k else -2.0
                best = sorted((-float(values[j]), i) for j in np.nonzero(values >= least)[0] for i in ids[j])[:k]
                rows += [row] * len(best)
                near += [i for _, i in best]
                similarity += [-s for s, _ in best]
        taken = left.select(["id", "probe"]).take(pa.array(rows, pa.int64()))
        return pa.table({"id": taken["id"], "neighbor_id": pa.array(near, left["id"].type),
                         "similarity": pa.array(similarity, pa.float64()), "probe": taken["probe"]})

    key = [*place, "p", "q"]
    best = Window.partitionBy("id").orderBy(F.desc("similarity"), "neighbor_id")
    return (asked.groupBy(*key).cogroup(held.groupBy(*key))
            .applyInArrow(compare, f"id {kind}, neighbor_id {kind}, similarity double, probe int")
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k))


def nearest_neighbours(df: DataFrame, id_col: str, vector_col: str, k: int = 10, exact: bool = False) -> DataFrame:
    """The ``k`` most similar other vectors of each vector: the id, ``rank``, ``neighbor_id`` and
    ``similarity`` (cosine); equal ones are ranked by id. Only vectors of the same length are
    compared; vectors without a direction are left out. ``exact`` searches all cells."""
    vectors = materialize(unit_vectors(df, id_col, vector_col))
    same = ["dim", "vector"]
    order = F.row_number().over(Window.partitionBy(*same).orderBy("id"))
    # k + 1 ids stand for all equal vectors: one of them may be the vector itself.
    ids = F.array_sort(F.collect_list("id")).alias("ids")
    distinct = materialize(vectors.withColumn("n", order).filter(F.col("n") <= k + 1).groupBy(*same).agg(ids)
                           .withColumn("id", F.get("ids", F.lit(0))))
    n = distinct.count()
    planes = min(MOST_PLANES, max(0, (n // CELL_VECTORS).bit_length()))
    probes = 1 << planes
    if planes and not exact:
        whole = with_cells(distinct.filter(uniform_of("id", 1) < SAMPLE / n), planes, probes)
        found = search_cells(whole, with_cells(distinct, planes, 1), k + 1)
        needed = found.agg(F.percentile("probe", F.lit(WANTED_RECALL))).first()[0]
        probes = probes if needed is None else 1 + int(np.ceil(needed))
    found = search_cells(with_cells(distinct, planes, probes), with_cells(distinct, planes, 1), k + 1)
    near = F.array_sort(F.collect_list(F.struct("rank", "neighbor_id", "similarity"))).alias("near")
    lists = found.groupBy("id").agg(near)
    listed = vectors.join(distinct.select(*same, F.col("id").alias("first")), same).select("id", "first").join(
        lists.withColumnRenamed("id", "first"), "first")
    others = F.slice(F.filter("near", lambda x: x.neighbor_id != F.col("id")), 1, k)
    return listed.select("id", F.posexplode(others).alias("at", "other")).select(
        F.col("id").alias(id_col), (F.col("at") + 1).cast("int").alias("rank"), "other.neighbor_id",
        F.col("other.similarity").alias("similarity"))
