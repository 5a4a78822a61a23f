"""Centre-based clustering operators.

Centres are few (k small), so assignment is a JVM expression over literal
centres. Lloyd iterations keep only the k centres on the driver between
passes, so lineage never grows; each pass sums per partition over Arrow
batches and then per centre. The Euclidean silhouette, which is quadratic in
the number of points, is computed on a grid: points are summarised per
(cluster, cell) and each cell's mean distance to every cluster is a weighted
sum over occupied cells, whose number depends on the grid, not on the number
of points.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tafelwerk.operators.records import attach
from tafelwerk.session import materialize


def nearest_centre(x: Column, y: Column, centres: Sequence[tuple[float, float]]) -> Column:
    """struct(distance, centre): the nearest centre (1-based) by Euclidean
    distance, the lowest number winning ties."""
    cands = [F.struct(F.sqrt((x - F.lit(float(cx))) ** 2 + (y - F.lit(float(cy))) ** 2)
                      .alias("distance"), F.lit(i + 1).alias("centre"))
             for i, (cx, cy) in enumerate(centres)]
    return F.array_min(F.array(*cands))


def lloyd_step(points: DataFrame, centres: Sequence[tuple[float, float]],
               previous: Sequence[tuple[float, float]] | None) -> list:
    """One Lloyd pass over points ``(x, y)``: per centre (1-based ``c``) the
    size and coordinate sums of its points and the number of points whose
    nearest centre differs from the one under ``previous`` centres.

    Each partition assigns its Arrow batches with numpy (lowest centre
    number on ties) and emits one row of partial sums per centre; Spark adds
    them up, so one row per centre reaches the driver."""
    now_c = np.asarray(centres, dtype=float)
    prev_c = np.asarray(previous if previous is not None else centres, dtype=float)
    k = len(centres)

    def nearest(xy: np.ndarray, c: np.ndarray) -> np.ndarray:
        d = np.sqrt(((xy[:, None, :] - c[None, :, :]) ** 2).sum(-1))
        return d.argmin(1)             # first minimum: the lowest centre number

    def partial_sums(batches):
        acc = np.zeros((k, 4))
        for pdf in batches:
            xy = pdf[["x", "y"]].to_numpy(dtype=float)
            lab = nearest(xy, now_c)
            moved = (lab != nearest(xy, prev_c)).astype(float)
            for c in range(k):
                m = lab == c
                acc[c] += [m.sum(), xy[m, 0].sum(), xy[m, 1].sum(), moved[m].sum()]
        yield pd.DataFrame({"c": np.arange(1, k + 1), "size": acc[:, 0], "sx": acc[:, 1],
                            "sy": acc[:, 2], "moved": acc[:, 3]})

    parts = points.select("x", "y").mapInPandas(
        partial_sums, "c int, size double, sx double, sy double, moved double")
    totals = parts.groupBy("c").agg(
        F.sum("size").cast("bigint").alias("size"), F.sum("sx").alias("sx"),
        F.sum("sy").alias("sy"), F.sum("moved").cast("bigint").alias("moved"))
    return sorted((r.asDict() for r in totals.where(F.col("size") > 0).collect()),
                  key=lambda r: r["c"])


def lloyd_fits(points: DataFrame, starts: Sequence[np.ndarray], max_iterations: int = 30,
               tolerance: float = 1e-4) -> list[tuple[np.ndarray, float]]:
    """Lloyd iterations over points ``(x, y)`` from each of ``starts``, arrays of centres: per start
    the last centres and the summed squared distance to the ones before them.

    A pass over the points moves the centres of all fits, so the number of passes does not grow
    with the number of fits. A fit ends when none of its centres moves further than ``tolerance``."""
    fits = [(np.array(centres, dtype=float), 0.0) for centres in starts]
    active = list(range(len(fits)))
    for _ in range(max_iterations):
        if not active:
            break
        moving = [(f, fits[f][0]) for f in active]

        def partial_sums(batches, moving=moving):
            sums = {f: np.zeros((4, len(centres))) for f, centres in moving}
            for batch in batches:
                x, y = (batch.column(c).to_numpy() for c in (0, 1))
                for f, centres in moving:
                    best, label = np.full(len(x), np.inf), np.zeros(len(x), np.int64)
                    for c, (cx, cy) in enumerate(centres):
                        d = (x - cx) ** 2 + (y - cy) ** 2
                        np.copyto(label, c, where=d < best)
                        np.minimum(best, d, out=best)
                    sums[f] += [np.bincount(label, w, len(centres)) for w in (None, x, y, best)]
            rows = [(f, c, *row) for f, found in sums.items() for c, row in enumerate(found.T.tolist())]
            yield pa.RecordBatch.from_pylist([dict(zip(("fit", "c", "size", "sx", "sy", "cost"), r)) for r in rows])

        totals = points.select("x", "y").mapInArrow(
            partial_sums, "fit long, c long, size double, sx double, sy double, cost double").groupBy("fit", "c").agg(
            *[F.sum(v).alias(v) for v in ("size", "sx", "sy", "cost")]).toPandas()
        active = []
        for f, rows in totals.groupby("fit"):
            rows, before = rows[rows["size"] > 0], fits[f][0]
            centres = before.copy()
            centres[rows["c"]] = rows[["sx", "sy"]].to_numpy() / rows[["size"]].to_numpy()
            fits[f] = centres, float(rows["cost"].sum())
            if ((centres - before) ** 2).sum(axis=1).max() > tolerance ** 2:
                active.append(f)
    return fits


def grid_silhouette(points: DataFrame, cells_per_scale: int = 24) -> DataFrame:
    """Mean Euclidean silhouette of labelled points ``(x, y, cluster)``.

    Points are summarised per (cluster, cell): count, centroid and spread. Cells
    are equally wide around a cluster's median and grow in proportion to the
    distance from it further out (inverse hyperbolic sine), so single far points
    neither coarsen the grid nor add many cells. The summed distance from a cell to
    a cluster is the count-weighted distance to that cluster's cell centroids;
    inside a cell it follows from the spread. Returns one row: n, n_clusters,
    silhouette.
    """
    quartiles = lambda c: F.percentile_approx(F.col(c).cast("double"), [0.25, 0.5, 0.75], 1000)
    frame = points.groupBy("cluster").agg(
        quartiles("x").alias("qx"), quartiles("y").alias("qy"),
        F.stddev_pop("x").alias("sx"), F.stddev_pop("y").alias("sy"))

    def cell(v: str) -> Column:
        q = F.col(f"q{v}")
        scale = F.coalesce(F.nullif((q[2] - q[0]) / 2, F.lit(0.0)),
                           F.nullif(F.col(f"s{v}"), F.lit(0.0)), F.lit(1.0))
        return F.floor(F.asinh((F.col(v) - q[1]) / scale) * cells_per_scale)
    p = attach(points, frame, ["cluster"]).select(
        "cluster", "x", "y", cell("x").alias("i"), cell("y").alias("j"))
    cells = materialize(p.groupBy("cluster", "i", "j").agg(
        F.count(F.lit(1)).alias("cnt"), F.avg("x").alias("cx"), F.avg("y").alias("cy"),
        F.coalesce(F.var_samp("x") + F.var_samp("y"), F.lit(0.0)).alias("spread")))
    found = cells.select("cluster", "cnt", "cx", "cy").toPandas()
    sources = [(k, *(of[c].to_numpy(float) for c in ("cnt", "cx", "cy"))) for k, of in found.groupby("cluster")]

    def silhouettes(batches):
        for batch in batches:
            cluster, cnt, cx, cy, spread = (c.to_numpy() for c in batch.columns)
            a, b, scored = np.zeros(len(cnt)), np.full(len(cnt), np.inf), np.zeros(len(cnt), bool)
            for k, w, sx, sy in sources:
                step = 1 + (1 << 16) // len(w)      # distances that fit a processor's cache
                total = np.concatenate([np.sqrt((sx - cx[t:t + step, None]) ** 2 + (sy - cy[t:t + step, None]) ** 2) @ w
                                        for t in range(0, len(cnt), step)])
                own = cluster == k
                b[~own] = np.minimum(b, total / w.sum())[~own]
                if w.sum() > 1:
                    # Two points of a filled square are on average 0.9 sqrt(2 spread) apart.
                    inside = (cnt - 1) * 0.9 * np.sqrt(2 * spread)
                    a[own] = ((total + inside) / (w.sum() - 1))[own]
                    scored |= own
            larger = np.maximum(a, b)
            scored &= np.isfinite(b) & (larger > 0)
            s = np.divide(b - a, larger, out=np.zeros(len(cnt)), where=scored)
            yield pa.RecordBatch.from_arrays([pa.array(cnt), pa.array(s)], ["cnt", "s"])

    # Cells are few bytes but much work: every task gets some.
    per_cell = cells.select("cluster", "cnt", "cx", "cy", "spread").repartition(
        cells.sparkSession.sparkContext.defaultParallelism).mapInArrow(silhouettes, "cnt long, s double")
    return per_cell.agg(F.sum("cnt").cast("bigint").alias("n"),
                        F.lit(len(sources)).cast("int").alias("n_clusters"),
                        (F.sum(F.col("cnt") * F.col("s")) / F.sum("cnt")).alias("silhouette"))
