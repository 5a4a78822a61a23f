"""A fully connected network that tells several classes apart, trained in mini-batches.

The weights are small and live on the driver. Each training step is one pass over the
rows: every task sums the losses of its rows and the gradients of those in the batch, and
Spark adds the sums up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from tafelwerk.functions.stats import uniform_of
from tafelwerk.operators.mlp import Adam

#: Weights (outputs x inputs) and biases of each layer.
Layers = list[tuple[np.ndarray, np.ndarray]]
#: Hidden units: value and slope at a.
UNITS: dict[str, Callable] = {
    "relu": lambda a: (np.maximum(a, 0.0), np.where(a > 0, 1.0, 0.0)),
    "leaky_relu": lambda a: (np.where(a < 0, 0.01 * a, a), np.where(a < 0, 0.01, 1.0)),
    "tanh": lambda a: (np.tanh(a), 1.0 - np.tanh(a) ** 2)}


def start_layers(sizes: Sequence[int], seed: int, start: str = "xavier") -> Layers:
    """First weights for layers of the given sizes, biases 0: ``xavier`` is uniform up to
    sqrt(6 / (inputs + outputs)), ``he`` normal with variance 2 / inputs."""
    rng = np.random.default_rng(seed)
    draw = {"xavier": lambda n, m: rng.uniform(-1, 1, (m, n)) * np.sqrt(6 / (n + m)),
            "he": lambda n, m: rng.standard_normal((m, n)) * np.sqrt(2 / n)}[start]
    return [(draw(n, m), np.zeros(m)) for n, m in zip(sizes, sizes[1:])]


def flat(layers: Layers) -> np.ndarray:
    return np.concatenate([part.ravel() for layer in layers for part in layer])


def layers_of(values: np.ndarray, like: Layers) -> Layers:
    parts = np.split(values, np.cumsum([part.size for layer in like for part in layer])[:-1])
    shaped = [part.reshape(old.shape) for part, old in zip(parts, (p for layer in like for p in layer))]
    return list(zip(shaped[::2], shaped[1::2]))


def activations(x: np.ndarray, layers: Layers, unit: str) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
    """Inputs of each layer, slopes of the hidden ones, and the logarithms of the class probabilities."""
    inputs, slopes = [x], []
    for weights, bias in layers[:-1]:
        value, slope = UNITS[unit](inputs[-1] @ weights.T + bias)
        inputs.append(value)
        slopes.append(slope)
    out = inputs[-1] @ layers[-1][0].T + layers[-1][1]
    out = out - out.max(axis=1, keepdims=True)
    return inputs, slopes, out - np.log(np.exp(out).sum(axis=1, keepdims=True))


def _features(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def class_loss_and_gradient(df: DataFrame, layers: Layers, features: str, label: str, unit: str = "relu",
                            batch: Column | None = None) -> tuple[float, np.ndarray]:
    """Mean cross-entropy over all rows, and its mean gradient (in the order of :func:`flat`)
    over the rows where ``batch`` is true, or all. ``features`` are arrays of doubles,
    ``label`` is the number of the class, from 0."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(3 + flat(layers).size)
        for rows in batches:
            if not len(rows):
                continue
            x, y, chosen = _features(rows.column(0)), rows.column(1).to_numpy(), rows.column(2).to_numpy(False)
            inputs, slopes, log_p = activations(x, layers, unit)
            total[:3] += len(y), -log_p[np.arange(len(y)), y].sum(), chosen.sum()
            error = (np.exp(log_p) - np.eye(log_p.shape[1])[y]) * chosen[:, None]
            parts = []
            for at in reversed(range(len(layers))):
                parts = [(error.T @ inputs[at]).ravel(), error.sum(axis=0), *parts]
                if at:
                    error = error @ layers[at][0] * slopes[at - 1]
            total[3:] += np.concatenate(parts)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["at", "value"])

    chosen = (F.lit(True) if batch is None else batch).alias("chosen")
    found = df.select(features, F.col(label).cast("int"), chosen).mapInArrow(sums, "at long, value double")
    rows = found.groupBy("at").agg(F.sum("value").alias("value")).orderBy("at").collect()
    total = np.array([r["value"] for r in rows])
    return total[1] / total[0], total[3:] / max(total[2], 1.0)


def train_classes(df: DataFrame, layers: Layers, key: str, features: str, label: str, unit: str = "relu",
                  epochs: int = 12, batches: int = 8, rate: float = 0.05, seed: int = 7) -> tuple[Layers, list[float]]:
    """Layers after training with Adam, and the loss over all rows before the first and after
    every update. In each epoch a hash of ``key`` deals every row to one of the batches."""
    values, optimiser, losses = flat(layers), Adam(rate=rate), []
    for epoch in range(epochs):
        dealt = F.floor(uniform_of(key, seed, epoch) * batches)
        for number in range(batches):
            now = layers_of(values, layers)
            loss, gradient = class_loss_and_gradient(df, now, features, label, unit, dealt == number)
            losses.append(loss)
            values = optimiser.step(values, gradient)
    trained = layers_of(values, layers)
    return trained, [*losses, class_loss_and_gradient(df, trained, features, label, unit, F.lit(False))[0]]


def class_scores(df: DataFrame, layers: Layers, features: str, unit: str = "relu") -> DataFrame:
    """``df`` with ``scores`` in place of ``features``: the probability of every class."""
    others = [c for c in df.columns if c != features]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            if not len(rows):
                continue
            p = np.exp(activations(_features(rows.column(len(others))), layers, unit)[2])
            lists = pa.ListArray.from_arrays(np.arange(len(p) + 1, dtype=np.int32) * p.shape[1], p.ravel())
            yield pa.RecordBatch.from_arrays([*rows.columns[:-1], lists], [*others, "scores"])

    schema = StructType([*df.select(*others).schema, StructField("scores", ArrayType(DoubleType()))])
    return df.select(*others, features).mapInArrow(score, schema)
