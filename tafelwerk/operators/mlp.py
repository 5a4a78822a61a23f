"""A small fully connected network with one hidden layer: ReLU units and a sigmoid
output for classes, or tanh units and a linear output for amounts.

The weights are a handful of numbers held on the driver. Scoring is a
column expression; the mean loss and its analytic gradient are summed per
partition over Arrow batches, so a training step is one distributed pass over
the data.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class Network:
    w1: np.ndarray          # hidden × inputs
    b1: np.ndarray          # hidden
    w2: np.ndarray          # hidden (single output)
    b2: float

    def copy(self) -> "Network":
        return Network(self.w1.copy(), self.b1.copy(), self.w2.copy(), float(self.b2))

    def flat(self) -> np.ndarray:
        return np.concatenate([self.w1.ravel(), self.b1, self.w2, [self.b2]])

    @staticmethod
    def from_flat(v: np.ndarray, hidden: int, inputs: int) -> "Network":
        k = hidden * inputs
        return Network(v[:k].reshape(hidden, inputs), v[k:k + hidden],
                       v[k + hidden:k + 2 * hidden], float(v[-1]))


def hidden_pre(net: Network, inputs: list[Column]) -> list[Column]:
    return [sum((F.lit(float(net.w1[k, j])) * inputs[j] for j in range(len(inputs))),
                F.lit(0.0)) + F.lit(float(net.b1[k])) for k in range(len(net.b1))]


def forward(net: Network, inputs: list[Column]) -> tuple[list[Column], Column]:
    """Hidden activations (ReLU) and output probability (sigmoid)."""
    h = [F.greatest(a, F.lit(0.0)) for a in hidden_pre(net, inputs)]
    z = sum((F.lit(float(net.w2[k])) * h[k] for k in range(len(h))), F.lit(0.0)) + F.lit(net.b2)
    return h, 1 / (1 + F.exp(-z))


# Hidden units: value and derivative at a. Losses: value and derivative at the output z.
ACTIVATIONS = {"relu": lambda a: (np.maximum(a, 0.0), a > 0),
               "tanh": lambda a: (np.tanh(a), 1.0 - np.tanh(a) ** 2)}
# The log-loss takes log(p) and log(1 - p) through softplus of z, stable for large |z|.
LOSSES = {"cross_entropy": lambda z, y: (y * np.logaddexp(0.0, -z) + (1.0 - y) * np.logaddexp(0.0, z),
                                         1.0 / (1.0 + np.exp(-z)) - y),
          "squared": lambda z, y: ((z - y) ** 2, 2.0 * (z - y))}


def loss_and_gradient(df: DataFrame, net: Network, inputs: list[str], label: str,
                      activation: str = "relu", loss: str = "cross_entropy") -> tuple[float, np.ndarray]:
    """Mean loss and its gradient (ordered as Network.flat) over all rows of ``df``.

    Each partition runs the forward and backward pass vectorised over its
    Arrow batches and emits one row of partial sums (rows, loss, gradient);
    only those rows, one per partition, reach the driver. A training step is
    therefore a single stage without a shuffle."""
    hidden, n_in = net.w1.shape
    w1, b1, w2, b2 = net.w1.copy(), net.b1.copy(), net.w2.copy(), float(net.b2)
    unit, row_loss = ACTIVATIONS[activation], LOSSES[loss]
    size = hidden * n_in + 2 * hidden + 1
    names = ["_rows", "_loss"] + [f"_g{i}" for i in range(size)]

    def partial_sums(batches):
        acc = np.zeros(size + 2)
        for pdf in batches:
            x = pdf[list(inputs)].to_numpy(dtype=float)
            y = pdf[label].to_numpy(dtype=float)
            h, slope = unit(x @ w1.T + b1)
            losses, d = row_loss(h @ w2 + b2, y)
            dh = d[:, None] * w2[None, :] * slope
            grad = np.concatenate([(dh[:, :, None] * x[:, None, :]).sum(0).ravel(), dh.sum(0),
                                   (d[:, None] * h).sum(0), [d.sum()]])
            acc += np.concatenate([[len(y), losses.sum()], grad])
        yield pd.DataFrame([acc], columns=names)

    schema = ", ".join(f"{c} double" for c in names)
    parts = df.select(*inputs, F.col(label).cast("double").alias(label)).mapInPandas(
        partial_sums, schema)
    total = np.array(parts.agg(*[F.coalesce(F.sum(c), F.lit(0.0)) for c in names]).first())
    n = total[0] or float("nan")
    return float(total[1] / n), total[2:] / n


@dataclass
class Adam:
    rate: float = 0.05
    beta1: float = 0.9
    beta2: float = 0.999
    eps: float = 1e-8
    m: np.ndarray | None = field(default=None)
    v: np.ndarray | None = field(default=None)
    t: int = 0

    def step(self, w: np.ndarray, g: np.ndarray) -> np.ndarray:
        if self.m is None:
            self.m = np.zeros_like(w)
            self.v = np.zeros_like(w)
        self.t += 1
        self.m = self.beta1 * self.m + (1 - self.beta1) * g
        self.v = self.beta2 * self.v + (1 - self.beta2) * g * g
        m_hat = self.m / (1 - self.beta1 ** self.t)
        v_hat = self.v / (1 - self.beta2 ** self.t)
        return w - self.rate * m_hat / (np.sqrt(v_hat) + self.eps)


@dataclass
class Momentum:
    """Steps along a moving average of gradients, at a rate halved every ``halve_every`` steps."""
    rate: float = 0.05
    keep: float = 0.9
    halve_every: int = 50
    m: np.ndarray | float = 0.0
    t: int = 0

    def step(self, w: np.ndarray, g: np.ndarray) -> np.ndarray:
        self.m = self.keep * self.m + (1 - self.keep) * g
        rate = self.rate * 0.5 ** (self.t // self.halve_every)
        self.t += 1
        return w - rate * self.m
