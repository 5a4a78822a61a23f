"""Topics of documents from the words of their whole texts.

Every word has its own fixed sparse vector, drawn from its hash. A text is the mean of its
words' vectors, as a direction from the mean of its language. Directions are clustered per
language, and clusters that no gap parts are one topic.

All documents take part. Each pass over their vectors serves every language at once and only
sums per cluster leave the tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tafelwerk.llm.byte_arrays import RollingHash, mixed, text_slices, tokens
from tafelwerk.session import temporary_table

#: Dimensions of a word's vector and its non-zero entries.
DIMENSIONS, ENTRIES = 128, 2
#: Most topics of a language; starts of its clustering, of which the best counts, and passes of each.
TOPICS, STARTS, ROUNDS = 8, 4, 30
#: Clusters whose centres are fewer standard deviations apart are one topic: parts of one even
#: cloud of texts are 2.6 to 4.1 apart, subjects with words of their own 11 or more.
GAP = 5.0
#: Documents that a language needs for more than one topic.
LEAST = 100


class Topics(NamedTuple):
    """Mean and scale of a language's text vectors, cluster centres, and the topic of each."""
    mean: np.ndarray
    scale: np.ndarray
    centres: np.ndarray
    topic: np.ndarray

    def of(self, vectors: np.ndarray) -> np.ndarray:
        return self.topic[np.argmax(standard(vectors, self.mean, self.scale) @ self.centres.T, axis=1)]


def directions(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-9)


def standard(vectors: np.ndarray, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Directions from the mean in multiples of 2^-20: their sums are exact, so the same in any order."""
    return np.round(directions((vectors - mean) / scale) * (1 << 20)) / (1 << 20)


def text_vectors(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Mean word vector of each text; zeros for a text without words."""
    found = tokens(data, bounds)
    word = found.kind == 1
    row, rows = found.row[word], len(bounds) - 1
    name = RollingHash(data, fold_case=True).of(found.start[word], found.end[word])
    sums = np.zeros(rows * DIMENSIONS)
    for _ in range(ENTRIES):
        at = row * DIMENSIONS + (name % np.uint64(DIMENSIONS)).astype(np.int64)
        sums += np.bincount(at, 1.0 - 2.0 * (name >> np.uint64(63)), len(sums))
        name = mixed(name + np.uint64(1))
    return sums.reshape(rows, DIMENSIONS) / np.maximum(np.bincount(row, minlength=rows), 1)[:, None]


def per_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Number, draws and vectors of every language in each batch."""
    for batch in batches:
        if batch.num_rows:
            language, draws = (batch.column(k).to_numpy() for k in (0, 1))
            vectors = np.frombuffer(batch.column(2).buffers()[2], np.float32, len(draws) * DIMENSIONS)
            vectors = vectors.reshape(-1, DIMENSIONS).astype(np.float64)
            for k in np.unique(language):
                yield k, draws[language == k].view(np.uint64), vectors[language == k]


class TextVectors(NamedTuple):
    """A table of ``language`` (its number), ``draw`` (random bits) and ``vector`` (32-bit floats)."""
    table: DataFrame
    languages: int

    def total(self, shape: tuple[int, ...], amounts: Callable[[int, np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
        """Sum per language of what ``amounts`` makes of its number, draws and vectors, an array of ``shape``."""
        shape = (self.languages, *shape)

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(shape)
            for k, draws, vectors in per_language(batches):
                sums[k] += amounts(k, draws, vectors)
            at = np.flatnonzero(sums)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(sums.ravel()[at])], ["at", "amount"])

        rows = self.table.mapInArrow(add, "at long, amount double").groupBy("at").agg(F.sum("amount").alias("amount"))
        rows, sums = rows.toArrow(), np.zeros(shape)
        sums.ravel()[rows["at"].to_numpy()] = rows["amount"].to_numpy()
        return sums

    def chosen(self, weights: Callable[[int, np.ndarray, np.ndarray], np.ndarray], seed: int) -> np.ndarray:
        """One vector per language and start, drawn with a chance in proportion to its weight (a column
        per start): the first to arrive if each does so at the rate of its weight."""
        def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            best = {}
            for k, draws, vectors in per_language(batches):
                for start, weight in enumerate(weights(k, draws, vectors).T):
                    bits = mixed(draws + mixed(np.array([seed * STARTS + start + 1], np.uint64)))
                    arrival = -np.log(((bits >> np.uint64(11)) + 0.5) / (1 << 53)) / np.maximum(weight, 1e-300)
                    at = np.argmin(arrival)
                    best[k, start] = min(best.get((k, start), (np.inf, b"")), (arrival[at], vectors[at].tobytes()))
            rows = [(k * STARTS + start, *found) for (k, start), found in best.items()]
            yield pa.RecordBatch.from_arrays([pa.array([row[c] for row in rows], kind) for c, kind in enumerate(
                (pa.int64(), pa.float64(), pa.binary()))], ["at", "arrival", "vector"])

        rows = (self.table.mapInArrow(first, "at long, arrival double, vector binary").groupBy("at")
                .agg(F.min(F.struct("arrival", "vector"))["vector"].alias("vector")).orderBy("at").toArrow())
        return np.frombuffer(b"".join(rows["vector"].to_pylist())).reshape(self.languages, STARTS, DIMENSIONS)


def members(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """A column per centre: 1 for the rows that it is nearest to, else 0."""
    return np.eye(len(centres))[np.argmax(x @ centres.T, axis=1)]


def fit_topics(texts: TextVectors) -> list[Topics]:
    """Topics of every language by k-means on the directions of its texts, begun at texts far from
    each other. One half of the texts places the clusters and the other half tells which of them a
    gap parts, as a cluster always looks apart to the texts that placed it. The centres are then
    those of all texts."""
    sums = texts.total((3, DIMENSIONS), lambda k, draws, v: np.stack(
        [np.full(DIMENSIONS, len(v)), v.sum(0), (v * v).sum(0)]))
    mean = sums[:, 1] / sums[:, 0]
    scale = np.sqrt(np.maximum(sums[:, 2] / sums[:, 0] - mean ** 2, 0)) + 1e-6
    mean, scale = mean.astype(np.float32), scale.astype(np.float32)    # without digits that depend on the order

    def placing(draws: np.ndarray) -> np.ndarray:
        return (mixed(draws) & np.uint64(1)).astype(bool)

    centres = np.zeros((texts.languages, STARTS, 0, DIMENSIONS))
    while centres.shape[2] < TOPICS:
        def far(k: int, draws: np.ndarray, v: np.ndarray, centres=centres) -> np.ndarray:
            x = standard(v, mean[k], scale[k])
            near = [(x @ c.T).max(axis=1) if len(c) else np.zeros(len(x)) for c in centres[k]]
            return (np.maximum(1 - np.stack(near, axis=1), 0) + 1e-12) * placing(draws)[:, None]

        found = standard(texts.chosen(far, centres.shape[2]), mean[:, None], scale[:, None])
        centres = np.concatenate([centres, found[:, :, None]], axis=2)

    for _ in range(ROUNDS):
        def moved(k: int, draws: np.ndarray, v: np.ndarray, centres=centres) -> np.ndarray:
            x = standard(v[placing(draws)], mean[k], scale[k])
            return np.stack([members(x, c).T @ x for c in centres[k]])

        sums = texts.total((STARTS, TOPICS, DIMENSIONS), moved)
        before, centres = centres, np.where(np.any(sums, axis=3, keepdims=True), directions(sums), centres)
        if np.array_equal(before, centres):
            break
    # The nearness of all texts to their centres is the length of the clusters' sums.
    best = np.linalg.norm(sums, axis=3).sum(axis=2).round(6).argmax(axis=1)
    centres = centres[np.arange(len(best)), best]

    pairs = [(a, b) for a in range(TOPICS) for b in range(a)]
    one, other = np.array(pairs).T

    def apart(k: int, draws: np.ndarray, v: np.ndarray) -> np.ndarray:
        x = standard(v, mean[k], scale[k])
        of, judges = members(x, centres[k]), ~placing(draws)
        along = x[judges] @ (centres[k][one] - centres[k][other]).T
        return np.hstack([of.T @ x, of[judges].sum(0)[:, None], of[judges].T @ along, of[judges].T @ along ** 2])

    sums = texts.total((TOPICS, DIMENSIONS + 1 + 2 * len(pairs)), apart)
    models = []
    for k, (whole, n, along, squares) in enumerate(zip(*np.split(
            sums, [DIMENSIONS, DIMENSIONS + 1, DIMENSIONS + 1 + len(pairs)], axis=2))):
        middle = along / np.maximum(n, 1)
        spread = squares - along * middle
        topic = np.arange(TOPICS)
        for p, (a, b) in enumerate(pairs):
            if n[a] and n[b]:
                wide = np.sqrt(max(spread[a, p] + spread[b, p], 0) / (n[a] + n[b]))
                if middle[a, p] - middle[b, p] < GAP * wide:
                    topic[topic == topic[a]] = topic[b]
        placed = np.where(np.any(whole, axis=1, keepdims=True), directions(whole), centres[k])
        models.append(Topics(mean[k], scale[k], placed, topic))
    return models


def language_topics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    lang_col: str = "lang") -> dict[str | None, Topics]:
    """Topics of the languages with ``LEAST`` documents or more, from all of these."""
    rows = docs.groupBy(F.col(lang_col).alias("lang")).count().filter(F.col("count") >= LEAST).toArrow()
    langs = sorted(rows["lang"].to_pylist(), key=lambda lang: (lang is not None, lang))
    if not langs:
        return {}

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, data, bounds in text_slices(batches):
            lang, draws = keys.flatten()
            packed = text_vectors(data, bounds).astype(np.float32)
            found = pa.RecordBatch.from_arrays(
                [pc.index_in(lang, pa.array(langs, lang.type)), draws,
                 pa.array([row.tobytes() for row in packed], pa.binary())], ["language", "draw", "vector"])
            yield found.filter(found.column(0).is_valid())

    texts = docs.select(F.struct(F.col(lang_col).alias("lang"), F.xxhash64(id_col, text_col).alias("draw")).alias("key"),
                        F.col(text_col).cast("binary").alias("text"))
    with temporary_table(texts.mapInArrow(vectors, "language int, draw long, vector binary"), "text_vectors") as table:
        return dict(zip(langs, fit_topics(TextVectors(table, len(langs)))))


def topic_labels(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 lang_col: str = "lang") -> Callable[[pa.Array, pa.Array], pa.Array]:
    """A function from Arrow arrays of languages and texts to their topics: the language and a
    number. Null is a language too. Topics are fitted on all documents, and each gets its own
    from its whole text."""
    models = language_topics(docs, id_col, text_col, lang_col)

    def label(lang: pa.Array, text: pa.Array) -> pa.Array:
        names = []
        for part, data, bounds in text_slices([pa.RecordBatch.from_arrays([lang, text], ["lang", "text"])]):
            found, part = text_vectors(data, bounds), np.array(part.to_pylist(), object)
            name = np.full(len(part), None, object)
            for of in set(part):
                at = np.array([other == of for other in part])
                name[at] = [f"{of or 'und'}-{k}" for k in models[of].of(found[at])] if of in models else f"{of or 'und'}-0"
            names.extend(name)
        return pa.array(names, pa.string())

    return label
