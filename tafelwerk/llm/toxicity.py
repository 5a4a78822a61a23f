"""Toxic spans and document scores from a linear-chain conditional random field.

The field tags every word of a sentence as clean or toxic. It is fitted on labelled
tokens; where only whole documents are labelled, their words are labelled first: a word
is toxic if it stands in a toxic document and it, or its first five bytes, is far more
frequent in toxic documents than in clean ones, in many different surroundings. Forward-backward marginals give the
offending spans, and the chance of a document's most toxic word, calibrated on labelled
documents, gives its score.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tafelwerk.llm.byte_arrays import RollingHash, mixed, slim_texts, text_slices, tokens
from tafelwerk.llm.frames import draw
from tafelwerk.session import materialize
from tafelwerk.sources.tables import read_table

#: Labelled documents of each class, about, that are learned from, most terms that the field
#: weighs, and sentences that it is fitted on.
LABELLED_PER_CLASS, TERMS, SENTENCES = 5_000, 4_000, 20_000
#: A term is toxic evidence from this many standard deviations and this ratio on.
DEVIATIONS, RATIO = 5.0, 8.0
STEM_BYTES = 5
STEPS, RATE = 60, 0.3


class Words(NamedTuple):
    """Words of a slice of texts: terms are hashes of the word and of its stem."""
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    terms: np.ndarray
    sentence: np.ndarray


def words(data: np.ndarray, bounds: np.ndarray) -> Words:
    found = tokens(data, bounds)
    hashes = RollingHash(data, fold_case=True)
    ends = np.isin(data[found.start], np.frombuffer(b".!?", np.uint8)) & (found.kind == 3)
    first = np.append(True, found.row[1:] != found.row[:-1]) if len(found.row) else np.zeros(0, bool)
    sentence = np.cumsum(first | np.append(False, ends[:-1])[:len(first)])
    word = found.kind == 1
    start, end = found.start[word], found.end[word]
    stem = hashes.of(start, np.minimum(end, start + STEM_BYTES)) ^ np.uint64(1)
    return Words(start, end, found.row[word], np.stack([hashes.of(start, end), stem]).view(np.int64), sentence[word])


def lookup(terms: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Position of each term in the sorted array ``known``, or its length if unknown."""
    if not len(known):
        return np.zeros(terms.shape, np.int64)
    at = np.searchsorted(known, terms)
    return np.where(known[np.minimum(at, len(known) - 1)] == terms, at, len(known))


class Chain(NamedTuple):
    """Log weights of the field: of each known term (the last is 0, for unknown ones) and
    a bias for the toxic tag, and of going from tag i to tag j."""
    known: np.ndarray
    weights: np.ndarray
    bias: float
    moves: np.ndarray

    def emissions(self, at: np.ndarray) -> np.ndarray:
        return self.weights[at].sum(axis=0) + self.bias


def marginals(emissions: np.ndarray, starts: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance of the toxic tag at every word, and the expected number of moves between
    tags, by forward-backward on all sentences at once. ``starts``: first word of each."""
    sizes = np.diff(np.append(starts, len(emissions)))
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = starts[order], sizes[order]
    odds, move = np.exp(np.clip(emissions, -30, 30)), np.exp(moves)
    ahead, back = (np.ones((len(emissions), 2)) for _ in range(2))
    longest = int(sizes[0]) if len(sizes) else 0
    running = np.searchsorted(-sizes, -np.arange(longest + 1), "left")  # sentences longer than t words
    for t in range(longest):
        at = starts[:running[t]] + t
        now = ahead[at - 1] @ move if t else np.ones((len(at), 2))
        now[:, 1] *= odds[at]
        ahead[at] = now / now.sum(axis=1, keepdims=True)
    for t in range(longest - 2, -1, -1):
        at = starts[:running[t + 1]] + t
        after = back[at + 1].copy()
        after[:, 1] *= odds[at + 1]
        now = after @ move.T
        back[at] = now / now.sum(axis=1, keepdims=True)
    both = ahead * back
    inner = np.ones(len(emissions), bool)
    inner[starts] = False
    at = np.nonzero(inner)[0]
    after = back[at].copy()
    after[:, 1] *= odds[at]
    pairs = ahead[at - 1][:, :, None] * move * after[:, None, :]
    pairs /= pairs.sum(axis=(1, 2), keepdims=True)
    return both[:, 1] / both.sum(axis=1), pairs.sum(axis=0)


def fit_chain(known: np.ndarray, at: np.ndarray, tags: np.ndarray, starts: np.ndarray) -> Chain:
    """Maximum-likelihood weights by Adam. ``at``: term positions of each word (two rows)."""
    size = len(known)
    inner = np.ones(len(tags), bool)
    inner[starts] = False
    to = np.nonzero(inner)[0]
    moved = np.bincount(tags[to - 1] * 2 + tags[to], minlength=4).reshape(2, 2)
    used = lambda share: np.bincount(at[0], share, size + 1) + np.bincount(at[1], share, size + 1)
    seen = used(tags.astype(float))
    weights = np.zeros(size + 6)  # terms, unknown term, bias, four moves
    weights[size + 1] = -3.0
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        chance, expected = marginals(weights[at].sum(axis=0) + weights[size + 1], starts,
                                     weights[size + 2:].reshape(2, 2))
        slope = np.concatenate([seen - used(chance), [tags.sum() - chance.sum()], (moved - expected).ravel()])
        slope = slope - 0.1 * weights
        slope[size] = 0
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
        weights += RATE * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    return Chain(known, weights[:size + 1], float(weights[size + 1]), weights[size + 2:].reshape(2, 2))


def positions(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of the stretches that begin at ``starts``, one after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def tagged(chain: Chain, found: Words) -> np.ndarray:
    """Chance of the toxic tag at every word. Sentences without a known term have the same
    chances as any other of their length, so one of each length is worked out."""
    at = lookup(found.terms, chain.known)
    starts = np.nonzero(np.append(True, found.sentence[1:] != found.sentence[:-1]))[0]
    sizes = np.diff(np.append(starts, len(found.row)))
    marked = np.logical_or.reduceat((at < len(chain.known)).any(axis=0), starts)
    plain = np.nonzero(~marked)[0]
    _, first, like = np.unique(sizes[plain], return_index=True, return_inverse=True)
    own = np.append(np.nonzero(marked)[0], plain[first])
    word = positions(starts[own], sizes[own])
    chance = np.zeros(len(found.row))
    chance[word], _ = marginals(chain.emissions(at[:, word]), np.cumsum(sizes[own]) - sizes[own], chain.moves)
    chance[positions(starts[plain], sizes[plain])] = chance[positions(starts[plain[first][like]], sizes[plain])]
    return chance


def most_toxic(chain: Chain, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, Words, np.ndarray]:
    """Log odds of each text's most toxic word; all words and their chances. The length of
    a text has no part in it."""
    found = words(data, bounds)
    chance = tagged(chain, found) if len(found.row) else np.zeros(0)
    most = np.full(len(bounds) - 1, 1e-9)
    if len(chance):
        first = np.nonzero(np.append(True, found.row[1:] != found.row[:-1]))[0]
        most[found.row[first]] = np.clip(np.maximum.reduceat(chance, first), 1e-9, 1 - 1e-9)
    return np.log(most / (1 - most)), found, chance


def labelled_documents(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str,
                       per_class: int) -> DataFrame:
    """``id`` (the label, 0 or 1) and ``text`` of about ``per_class`` documents of each class
    at most, chosen by a hash of the id."""
    known = labels.select(F.col(id_col).alias("key"), F.col(label_col).cast("long").alias("label")).dropna()
    sizes = {r["label"]: r["count"] for r in known.filter("label in (0, 1)").groupBy("label").count().collect()}
    share = F.when(F.col("label") == 1, per_class / sizes.get(1, 1)).otherwise(per_class / sizes.get(0, 1))
    chosen = known.filter(F.col("label").isin(0, 1) & (draw("key") < share))
    chosen = F.broadcast(materialize(chosen))  # about 2 * per_class rows of two numbers at most
    return materialize(slim_texts(docs, id_col, text_col).withColumnRenamed("id", "key").join(chosen, "key")
                       .select(F.col("label").alias("id"), "text"))


def term_counts(sample: DataFrame, known: np.ndarray | None = None) -> DataFrame:
    """``term`` with the numbers ``toxic`` and ``clean`` of places that it has in toxic and
    clean documents. A place is a document or, for given terms, a pair of neighbouring
    words, so that many copies of a text count once."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for labels, data, bounds in text_slices(batches):
            found = words(data, bounds)
            label = np.tile(labels.to_numpy(zero_copy_only=False)[found.row], 2)
            term, place = found.terms.ravel(), np.tile(found.row, 2)
            if known is not None:
                around = np.concatenate([[0], found.terms[0], [0]])
                place = np.tile(mixed(around[:-2].view(np.uint64)).view(np.int64) ^ around[2:], 2)
                hit = lookup(term, known) < len(known)
                term, place, label = term[hit], place[hit], label[hit]
            both = mixed(term.view(np.uint64) + mixed(place.view(np.uint64)))
            _, once = np.unique(both + label.view(np.uint64), return_index=True)
            term, place, label = term[once], place[once], label[once]
            if known is None:
                term, at = np.unique(term, return_inverse=True)
                place, label = np.bincount(at, label, len(term)).astype(np.int64), np.bincount(at, minlength=len(term))
            yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(place), pa.array(label)], ["term", "a", "b"])

    rows = sample.mapInArrow(count, "term long, a long, b long")
    if known is None:  # a: in toxic documents, b: in all
        return rows.groupBy("term").agg(F.sum("a").alias("toxic"), F.sum(F.col("b") - F.col("a")).alias("clean"))
    return rows.distinct().groupBy("term").agg(F.sum("b").alias("toxic"), F.sum(1 - F.col("b")).alias("clean"))


def toxic_terms(sample: DataFrame, terms: int) -> np.ndarray:
    """Terms that mark toxic documents, sorted, at most ``terms`` of them."""
    sizes = {r["id"]: r["count"] for r in sample.groupBy("id").count().collect()}
    if not sizes.get(1) or not sizes.get(0):
        return np.zeros(0, np.int64)
    share = sizes[1] / (sizes[0] + sizes[1])
    n = F.col("toxic") + F.col("clean")
    excess = (F.col("toxic") - n * share) / F.sqrt(n * share * (1 - share))
    ratio = (F.col("toxic") + 0.5) / (F.col("clean") + 0.5) * (sizes[0] / sizes[1])
    marked = (excess > DEVIATIONS) & (ratio > RATIO)
    known = np.zeros(0, np.int64)
    for counts in (lambda: term_counts(sample), lambda: term_counts(sample, known)):
        rows = counts().filter(marked).orderBy(excess.desc(), "term").limit(terms).select("term").collect()
        known = np.sort(np.array([r["term"] for r in rows], np.int64))
    return known


def labelled_sentences(sample: DataFrame, known: np.ndarray, sentences: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Term positions, tags and starts of up to ``sentences`` sentences: those with a known
    term, and every twentieth other one."""
    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for labels, data, bounds in text_slices(batches):
            found = words(data, bounds)
            if not len(found.row):
                continue
            at = lookup(found.terms, known)
            hit = (at < len(known)).any(axis=0)
            starts = np.nonzero(np.append(True, found.sentence[1:] != found.sentence[:-1]))[0]
            tag = hit & (labels.to_numpy(zero_copy_only=False)[found.row] == 1)
            keep = np.nonzero(np.logical_or.reduceat(hit, starts) | (np.arange(len(starts)) % 20 == 0))[0]
            ends = np.append(starts[1:], len(tag))
            rows = [(at[0, s:e], at[1, s:e], tag[s:e].astype(np.int64)) for s, e in zip(starts[keep], ends[keep])]
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], pa.list_(pa.int64())) for k in range(3)],
                                             ["word", "stem", "tag"])

    rows = (sample.mapInArrow(label, "word array<long>, stem array<long>, tag array<long>")
            .orderBy(F.xxhash64("word", "stem", "tag")).limit(sentences).toPandas())
    sizes = rows["tag"].map(len).to_numpy(np.int64)
    flat = [np.concatenate([*rows[c], np.zeros(0, np.int64)]).astype(np.int64) for c in ("word", "stem", "tag")]
    return np.stack(flat[:2]), flat[2], np.cumsum(sizes) - sizes


def calibrate(odds: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve from log odds to labels, by Newton's method."""
    x, w = np.stack([odds, np.ones_like(odds)], axis=1), np.zeros(2)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (label - p) - 1e-3 * w
        w = w + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), slope)
    return float(w[0]), float(w[1])


def toxicity_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    label_col: str = "toxic", per_class: int = LABELLED_PER_CLASS) -> DataFrame:
    """The id, ``score`` (0 to 1) and ``spans`` of every document.

    ``spans`` lists the byte offsets (start, end) in the UTF-8 text of words that are
    toxic rather than not. ``labels`` holds ids and 0/1 labels; about ``per_class`` of each
    class are learned from, and null ids or labels are not. With labels of one
    class or none nothing is learned and all scores are 0. Null texts are scored as empty
    ones, repeated rows alike, and other columns are ignored.
    """
    sample = labelled_documents(docs, labels, id_col, text_col, label_col, per_class)
    known = toxic_terms(sample, TERMS)
    kind = docs.schema[id_col].dataType.simpleString()
    if len(known):
        chain = fit_chain(known, *labelled_sentences(sample, known, SENTENCES))
    else:
        chain = Chain(known, np.zeros(1), -30.0, np.zeros((2, 2)))

    def odds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for labels_, data, bounds in text_slices(batches):
            yield pa.RecordBatch.from_arrays([labels_, pa.array(most_toxic(chain, data, bounds)[0])], ["label", "odds"])

    slope, offset = 1.0, 0.0
    if len(known):
        fitted = sample.mapInArrow(odds, "label long, odds double").toPandas()
        slope, offset = calibrate(fitted["odds"].to_numpy(), fitted["label"].to_numpy(np.float64))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, data, bounds in text_slices(batches):
            found, word, chance = most_toxic(chain, data, bounds)
            bad = np.nonzero(chance >= 0.5)[0]
            at = np.searchsorted(word.row[bad], np.arange(len(ids) + 1)).astype(np.int32)
            base = bounds[word.row[bad]]
            spans = pa.StructArray.from_arrays([pa.array(word.start[bad] - base), pa.array(word.end[bad] - base)],
                                               ["start", "end"])
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(1 / (1 + np.exp(-np.clip(slope * found + offset, -30, 30)))),
                 pa.ListArray.from_arrays(at, spans)], [id_col, "score", "spans"])

    return slim_texts(docs, id_col, text_col).mapInArrow(
        score, f"{id_col} {kind}, score double, spans array<struct<start: long, end: long>>")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the documents is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scores = toxicity_scores(read_table(spark, data_dir, "documents"),
                             read_table(spark, data_dir, "labels").filter(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"), "spans")
