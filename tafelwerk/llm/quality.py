"""Text quality classifier: random-indexing word vectors and a small neural network.

Word vectors come from the whole corpus: every word bucket sums the fixed random
vectors of its neighbours. A document is the mean of its words' vectors. A network
with one hidden layer, fitted on a bounded sample of labelled documents, turns that
mean into a probability, which a temperature fitted on further labelled documents
calibrates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tafelwerk.llm.byte_arrays import RollingHash, slim_texts, text_slices, tokens
from tafelwerk.llm.frames import draw, without_rows
from tafelwerk.session import materialize
from tafelwerk.sources.tables import read_table

#: Word buckets, dimensions of a word vector, and its non-zero index entries.
BUCKETS, DIMENSIONS, ENTRIES = 2048, 64, 4
#: Labelled documents, about, that the network is fitted and calibrated on.
LABELLED_ROWS = 12_000
HIDDEN, STEPS, RATE = 32, 250, 0.02


def word_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Ids, the bucket of every word or run of signs, and its row. Case is folded. Words in
    capitals share bucket 0, and words that repeat the one before them bucket 1."""
    for ids, data, bounds in text_slices(batches):
        found = tokens(data, bounds)
        name = RollingHash(data, fold_case=True).of(found.start, found.end)
        word = (name % np.uint64(BUCKETS)).astype(np.int64)
        capital = (data >= 65) & (data <= 90)
        word[(found.end - found.start > 1) & capital[found.start] & capital[found.end - 1]] = 0
        word[1:][(name[1:] == name[:-1]) & (found.row[1:] == found.row[:-1])] = 1
        yield ids, word, found.row


def index_vectors() -> np.ndarray:
    """Fixed sparse vectors of +1 and -1, one per bucket."""
    random = np.random.default_rng(7)
    vectors = np.zeros((BUCKETS, DIMENSIONS))
    for row in vectors:
        row[random.choice(DIMENSIONS, ENTRIES, replace=False)] = random.choice((-1.0, 1.0), ENTRIES)
    return vectors


def word_vectors(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """One vector per word bucket, from the neighbours of all its occurrences. Tasks
    return ``BUCKETS`` rows each, which Spark adds up; the table has a fixed size."""
    dims = [f"d{i}" for i in range(DIMENSIONS)]

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros(BUCKETS * BUCKETS, np.int64)
        for _, word, row in word_buckets(batches):
            near = row[1:] == row[:-1]
            np.add.at(pairs, word[:-1][near] * BUCKETS + word[1:][near], 1)
        pairs = pairs.reshape(BUCKETS, BUCKETS).astype(np.float64)
        if pairs.any():
            sums = (pairs + pairs.T) @ index_vectors()
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(BUCKETS)), *(pa.array(c) for c in sums.T)], ["bucket", *dims])

    sums = (slim_texts(docs, text_col, text_col)
            .mapInArrow(gather, "bucket long, " + ", ".join(f"{d} double" for d in dims))
            .groupBy("bucket").agg(*(F.sum(d).alias(d) for d in dims)).toPandas())
    context = np.zeros((BUCKETS, DIMENSIONS))
    context[sums["bucket"].to_numpy(np.int64)] = sums[dims].to_numpy(np.float64)
    context /= np.maximum(np.linalg.norm(context, axis=1, keepdims=True), 1e-9)
    return index_vectors() + context


def document_vectors(docs: DataFrame, vectors: np.ndarray, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """``id`` and ``vector``, the mean word vector; zeros for a text without words."""
    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, word, row in word_buckets(batches):
            mean = np.zeros((len(ids), DIMENSIONS))
            for at in range(0, len(ids), 256):
                part = slice(*np.searchsorted(row, (at, at + 256)))
                rows = min(256, len(ids) - at)
                counts = np.bincount((row[part] - at) * BUCKETS + word[part], minlength=rows * BUCKETS)
                counts = counts.reshape(rows, BUCKETS)
                mean[at:at + rows] = counts @ vectors / np.maximum(counts.sum(axis=1, keepdims=True), 1)
            flat = pa.array(mean.astype(np.float32).ravel())
            yield pa.RecordBatch.from_arrays(
                [ids, pa.ListArray.from_arrays(np.arange(len(ids) + 1, dtype=np.int32) * DIMENSIONS, flat)],
                ["id", "vector"])

    slim = slim_texts(docs, id_col, text_col)
    return slim.mapInArrow(pool, f"id {slim.schema['id'].dataType.simpleString()}, vector array<float>")


class Network:
    """tanh hidden layer and one logistic output, with a temperature."""

    def __init__(self, x: np.ndarray, y: np.ndarray):
        random = np.random.default_rng(11)
        fit = random.random(len(y)) < 0.8
        self.mean, self.scale = (x.mean(axis=0), x.std(axis=0) + 1e-6) if len(y) else (0.0, 1.0)
        self.weights = [random.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN),
                        random.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(1)]
        self.temperature = 1.0
        if not len(y):
            self.weights[2][:] = 0
            return
        self.descend((x[fit] - self.mean) / self.scale, y[fit])
        margins, held = self.margins(x[~fit]), y[~fit]
        losses = {t: np.logaddexp(0, np.where(held == 1, -margins, margins) / t).sum()
                  for t in np.geomspace(0.25, 8, 41)}
        self.temperature = float(min(losses, key=losses.get)) if len(held) else 1.0

    def descend(self, x: np.ndarray, y: np.ndarray) -> None:
        """Adam on the mean logistic loss with a small weight penalty."""
        first, second = ([np.zeros_like(w) for w in self.weights] for _ in range(2))
        for step in range(1, STEPS + 1):
            a, b, c, d = self.weights
            hidden = np.tanh(x @ a + b)
            error = (1 / (1 + np.exp(-np.clip(hidden @ c + d, -30, 30))) - y) / len(y)
            back = np.outer(error, c) * (1 - hidden ** 2)
            for i, g in enumerate((x.T @ back + 1e-4 * a, back.sum(axis=0), hidden.T @ error + 1e-4 * c,
                                   error.sum(keepdims=True))):
                first[i] = 0.9 * first[i] + 0.1 * g
                second[i] = 0.999 * second[i] + 0.001 * g * g
                self.weights[i] = self.weights[i] - RATE * (first[i] / (1 - 0.9 ** step)) / (
                    np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-8)

    def margins(self, x: np.ndarray) -> np.ndarray:
        a, b, c, d = self.weights
        return np.tanh((x - self.mean) / self.scale @ a + b) @ c + d

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margins(x) / self.temperature, -30, 30)))


def quality_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "quality", labelled_rows: int = LABELLED_ROWS) -> DataFrame:
    """The id and ``score``, the probability of label 1, of every document.

    ``labels`` holds ids and 0/1 labels; about ``labelled_rows`` of them at most, chosen by
    a hash of the id, are fitted on, and rows with a null label or id are not. Without any
    label all scores are 0.5. Null texts are scored as empty ones. Other columns are
    ignored, and repeated rows are scored alike.
    """
    vectors = word_vectors(docs, text_col)
    pooled = materialize(document_vectors(docs, vectors, id_col, text_col))
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")).dropna()
    share = labelled_rows / max(1, known.count())
    sample = pooled.join(known.filter(draw("id") < share), "id").select("vector", "label").toPandas()
    x = np.array(sample["vector"].tolist(), np.float64).reshape(-1, DIMENSIONS)
    network = Network(x, sample["label"].to_numpy(np.float64))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, DIMENSIONS)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(network.probabilities(x))],
                                             [id_col, "score"])

    return pooled.mapInArrow(score, f"{id_col} {pooled.schema['id'].dataType.simpleString()}, score double")


def labelled_part(labels: DataFrame) -> DataFrame:
    """Labels of the documents that the classifier may learn from: two thirds, by CRC-32."""
    return labels.filter(F.crc32(F.col("doc_id").cast("string")) % 3 != 1)


def keep_good_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``docs`` without those whose quality score is below ``threshold``."""
    scores = quality_scores(docs, labelled_part(labels))
    return without_rows(docs, materialize(scores.filter(F.col("score") < threshold).select("doc_id")), "doc_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a third of the documents is held out from fitting."""
    scores = quality_scores(read_table(spark, data_dir, "documents"),
                            labelled_part(read_table(spark, data_dir, "labels")))
    return scores.select("doc_id", (F.crc32(F.col("doc_id").cast("string")) % 3 == 1).alias("held_out"), "score",
                         F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"))
