"""Language identification by prediction with partial matching.

For each language, a tree of byte contexts up to three bytes long holds how often each
byte followed. The cost of a byte is that of its longest known context; a byte the
context has not seen costs an escape and is coded in the next shorter one (method C). A
text belongs to the language that codes all of its bytes in the fewest bits. The counts
are frozen after learning.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tafelwerk.llm.byte_arrays import KINDS, slim_texts, text_slices
from tafelwerk.llm.frames import draw
from tafelwerk.session import materialize
from tafelwerk.sources.tables import read_table

#: Documents of each language, about, that the counts are learned from.
LEARNED_PER_LANGUAGE = 3_000
#: Bytes of context at most.
ORDER = 3
UNDETERMINED = "und"


def letters_only(data: np.ndarray) -> np.ndarray:
    """Bytes in lower case (ASCII and Latin-1 letters), all other signs as blanks."""
    folded = np.where(KINDS[data] == 1, data, np.uint8(32))
    folded[(data >= 65) & (data <= 90)] += 32
    accented = np.nonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E))[0] + 1
    folded[accented] += 32
    return folded


def grams(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Each byte as a number with its three predecessors; none reach into another text."""
    symbols = letters_only(data).astype(np.uint32)
    codes = symbols.copy()
    for back in range(1, ORDER + 1):
        before = np.full(len(symbols), 32, np.uint32)
        before[back:] = symbols[:-back]
        for k in range(back):
            at = bounds[:-1] + k
            before[at[at < bounds[1:]]] = 32
        codes |= before << np.uint32(8 * back)
    return codes


def gram_counts(docs: DataFrame, lang_col: str, text_col: str) -> DataFrame:
    """``lang``, ``gram`` (four bytes as a number) and ``n``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for langs, data, bounds in text_slices(batches):
            names, lang = np.unique(np.array(langs.to_pylist()), return_inverse=True)
            keys = grams(data, bounds).astype(np.int64) | np.repeat(lang, np.diff(bounds)) << 32
            keys, n = np.unique(keys, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(names[keys >> 32]), pa.array(keys & 0xFFFFFFFF), pa.array(n)],
                                             ["lang", "gram", "n"])

    return (slim_texts(docs, lang_col, text_col).mapInArrow(count, "lang string, gram long, n long")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n")))


class ContextTrees:
    """Code lengths in bits under the context trees of all languages."""

    def __init__(self, langs: list[str], lang: np.ndarray, gram: np.ndarray, n: np.ndarray):
        self.langs, self.levels = langs, []
        known = np.full((1, len(langs)), 8.0)  # every byte alike: eight bits
        for order in range(ORDER + 1):
            grams_, at = np.unique(gram & ((1 << 8 * (order + 1)) - 1), return_inverse=True)
            contexts, context = np.unique(grams_ >> 8, return_inverse=True)
            seen = np.zeros((len(grams_), len(langs)))
            np.add.at(seen, (at, lang), n)
            total, kinds = (np.zeros((len(contexts), len(langs))) for _ in range(2))
            np.add.at(total, context, seen)
            np.add.at(kinds, context, seen > 0)
            with np.errstate(divide="ignore", invalid="ignore"):
                escape = np.where(total > 0, np.log2((total + kinds) / kinds), 0.0)
                own = np.log2((total + kinds)[context] / seen)
            shorter = self.bits(grams_, order - 1) if order else known
            bits = np.where(seen > 0, own, escape[context] + shorter)
            self.levels.append(Level(order, grams_, contexts, context, bits, escape))

    def bits(self, codes: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Bits of the last byte of each gram, a column per language."""
        if order < 0:
            return np.full((len(codes), len(self.langs)), 8.0, np.float32)
        level = self.levels[order]
        context = level.context_of[codes >> 8 & ((1 << 8 * order) - 1)]
        at = level.gram_of[context, codes & 0xFF]
        found = level.bits[at]
        new = np.nonzero(at == 0)[0]
        if len(new):
            found[new] = level.escape[context[new]] + self.bits(codes[new], order - 1)
        return found


class Level:
    """Contexts of one length: where each is, what it has seen, and the costs. Row 0 of
    each table stands for what is unknown."""

    def __init__(self, order, grams_, contexts, context, bits, escape):
        none = np.zeros((1, bits.shape[1]))
        self.context_of = np.zeros(1 << 8 * order, np.int32)
        self.context_of[contexts] = np.arange(1, len(contexts) + 1)
        self.gram_of = np.zeros((len(contexts) + 1, 256), np.int32)
        self.gram_of[context + 1, grams_ & 0xFF] = np.arange(1, len(grams_) + 1)
        self.bits = np.concatenate([none, bits]).astype(np.float32)
        self.escape = np.concatenate([none, escape]).astype(np.float32)


#: The trees of each broadcast that this Python worker has built.
BUILT: dict[int, ContextTrees] = {}


def trees_of(key: int, counts: Broadcast) -> ContextTrees:
    if key not in BUILT:
        BUILT.clear()
        BUILT[key] = ContextTrees(*counts.value)
    return BUILT[key]


def learning_sample(docs: DataFrame, id_col: str, lang_col: str, per_language: int) -> DataFrame:
    """About ``per_language`` documents of each language, chosen by a hash of the id."""
    known = docs.filter(F.col(lang_col).isNotNull())
    shares = known.groupBy(lang_col).agg((F.lit(float(per_language)) / F.count(F.lit(1))).alias("share"))
    return known.join(F.broadcast(materialize(shares)), lang_col).filter(draw(id_col) < F.col("share"))


def identify_languages(docs: DataFrame, learn: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       lang_col: str = "lang", per_language: int = LEARNED_PER_LANGUAGE) -> DataFrame:
    """The id, ``lang_pred`` and ``score`` (its probability, 0 to 1) of every document.

    The counts come from ``learn``, about ``per_language`` documents of each language;
    rows without a language or text teach nothing. A null text, one without a letter, and
    every text when nothing was learned are ``und`` with score 0. Of equally probable
    languages the first by name is taken. Other columns are ignored.
    """
    sample = learning_sample(learn.select(id_col, lang_col, text_col), id_col, lang_col, per_language)
    counts = gram_counts(sample, lang_col, text_col).toPandas()
    langs, lang = np.unique(counts["lang"].to_numpy(str), return_inverse=True)
    shared = docs.sparkSession.sparkContext.broadcast(
        (langs.tolist(), lang, counts["gram"].to_numpy(np.int64), counts["n"].to_numpy(np.int64)))
    key = shared._jbroadcast.id() if hasattr(shared, "_jbroadcast") else id(shared)
    names = np.array([*langs.tolist(), UNDETERMINED])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = trees_of(key, shared) if len(names) > 1 else None
        for ids, data, bounds in text_slices(batches):
            best, score = np.full(len(ids), len(names) - 1), np.zeros(len(ids))
            filled = np.nonzero(np.diff(bounds))[0]
            if trees and len(filled):
                bits = np.add.reduceat(trees.bits(grams(data, bounds)), bounds[filled], axis=0, dtype=np.float64)
                odds = np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000))
                best[filled] = bits.argmin(axis=1)
                score[filled] = 1 / odds.sum(axis=1)
            yield pa.RecordBatch.from_arrays([ids, pa.array(names[best]), pa.array(score)],
                                             [id_col, "lang_pred", "score"])

    lettered = docs.select(id_col, F.when(F.col(text_col).rlike(r"\p{L}"), F.col(text_col)).alias(text_col))
    kind = docs.schema[id_col].dataType.simpleString()
    return slim_texts(lettered, id_col, text_col).mapInArrow(
        predict, f"{id_col} {kind}, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of the documents is held out from learning."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = identify_languages(docs, docs.filter(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
