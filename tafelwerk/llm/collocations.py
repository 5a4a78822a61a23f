"""Phrases that occur more often than their parts suggest.

Every task sorts the phrases of its texts and builds a count transducer from them: an
acyclic automaton whose arcs read a word and whose weights are the counts of the phrase
read so far. Phrases with a common beginning share its arcs. The transducers are cut into
ranges of prefixes, and all that belong to one range are united by summing their weights.
The counts of a phrase's parts are read by composing the transducer of the frequent
phrases with that of the wanted parts.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tafelwerk.llm.byte_arrays import RollingHash, mixed
from tafelwerk.session import materialize
from tafelwerk.sources.tables import read_table

#: Words of a phrase at most.
WORDS = 3
#: End of a piece of text. The byte occurs in no UTF-8 text.
STOP = 0xFF
#: A-Z lowered, sentence marks and line ends as STOP, tabs as blanks.
TEXT_BYTES = bytes(STOP if chr(b) in ".,;:!?\n\v\f\r" else 32 if b == 9 else b + 32 if 65 <= b <= 90 else b
                   for b in range(256))
#: Bytes of text that a task holds, that a transducer is built from, and that a range of
#: prefixes stands for.
HELD_BYTES, SHARD_BYTES, RANGE_BYTES = 4 << 20, 2 << 20, 8 << 20
#: Frequent phrases, about, whose transducer is composed in one task.
COMPOSED_PHRASES = 500_000
#: Least count, listed phrases per language, and the share of a phrase's occurrences, in
#: percent, within a longer phrase that makes it redundant.
MIN_COUNT, TOP_PHRASES, COVERED_PERCENT = 10, 2000, 50


class Transducer(NamedTuple):
    """Arcs, each after the one it continues. An arc starts where the arc ``up`` ends, or at
    the start of the transducer (-1), and reads the word with the number ``word``; ``weight``
    counts the phrase up to there."""
    up: np.ndarray
    word: np.ndarray
    weight: np.ndarray

    @classmethod
    def from_depths(cls, depth: np.ndarray, word: np.ndarray, weight: np.ndarray) -> Transducer:
        """Arcs that each continue the last one before them of the depth above."""
        up, at = np.full(len(depth), -1), np.arange(len(depth))
        for above in range(WORDS - 1):
            last = np.maximum.accumulate(np.where(depth == above, at, -1))
            up = np.where(depth == above + 1, last, up)
        return cls(up, word, weight)

    def depths(self) -> Iterator[np.ndarray]:
        """Numbers of the arcs of each depth."""
        at = np.nonzero(self.up < 0)[0]
        while len(at):
            yield at
            inside = np.zeros(len(self.up) + 1, bool)
            inside[at] = True
            at = np.nonzero(inside[self.up])[0]

    def united(self) -> Transducer:
        """Arcs that read the same phrase as one, with the sum of their weights."""
        arcs, made, target = [], 0, np.full(len(self.up) + 1, -1)
        for old in self.depths():
            keys, same = np.unique(target[self.up[old]] + 1 << 32 | self.word[old], return_inverse=True)
            weight = np.zeros(len(keys), np.int64)
            np.add.at(weight, same, self.weight[old])
            arcs.append(((keys >> 32) - 1, keys & 0xFFFFFFFF, weight))
            target[old] = made + same
            made += len(keys)
        return Transducer(*map(np.concatenate, zip(*arcs)))

    def compose(self, wanted: Transducer) -> np.ndarray:
        """For each arc of ``wanted``, the weight that this transducer gives its phrase, or 0.
        Both must have the same word numbers."""
        keys = self.up + 1 << 32 | self.word
        order = np.argsort(keys)
        keys, order = np.append(keys[order], -1), np.append(order, -1)
        state = np.full(len(wanted.up) + 1, -1)
        for arcs in wanted.depths():
            above = state[wanted.up[arcs]]
            key = np.where((wanted.up[arcs] >= 0) & (above < 0), -2, above + 1 << 32 | wanted.word[arcs])
            at = np.searchsorted(keys[:-1], key)
            state[arcs] = np.where(keys[at] == key, order[at], -1)
        return np.append(self.weight, 0)[state[:-1]]

    def read(self, arcs: np.ndarray, words: list[bytes]) -> list[bytes]:
        """The phrase up to the end of each given arc."""
        texts = [words[w] for w in self.word[arcs]]
        at = self.up[arcs]
        while (at >= 0).any():
            texts = [text if i < 0 else words[self.word[i]] + b" " + text for i, text in zip(at, texts)]
            at = np.where(at >= 0, self.up[at], -1)
        return texts


def sorted_arcs(phrases: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Depth, word and weight of the arcs of distinct phrases in ascending order: rows of word
    numbers, shorter ones filled up with -1. A phrase adds arcs from the first word in which
    it differs from the one before; its last arc has its count, the others have 0."""
    new = np.ones(phrases.shape, bool)
    new[1:] = np.logical_or.accumulate(phrases[1:] != phrases[:-1], axis=1)
    row, depth = np.nonzero(new & (phrases >= 0))
    ends = np.count_nonzero(phrases >= 0, axis=1)[row] == depth + 1
    return depth, phrases[row, depth], np.where(ends, counts[row], 0)


def whole_pieces(texts: list[bytes]) -> Iterator[bytes]:
    """The translated texts, joined and cut at ends of pieces after up to ``SHARD_BYTES``."""
    data = bytes([STOP]).join(texts).translate(TEXT_BYTES) + bytes([STOP])
    at = 0
    while at < len(data):
        to = data.rfind(STOP, at, at + SHARD_BYTES) + 1 or data.find(STOP, at) + 1
        yield data[at:to]
        at = to


def counted_phrases(data: bytes) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct words of a translated text, and its distinct phrases (rows of word numbers,
    filled up with -1) with their counts."""
    words = pa.array(data.replace(b"\xff", b" \xff ").split(), pa.binary()).dictionary_encode()
    ids, names = words.indices.to_numpy().astype(np.int64), words.dictionary
    phrases, counts = [], []
    state, rows = np.zeros(len(ids), np.int64), np.zeros((1, 0), np.int64)
    for size in range(1, WORDS + 1):
        # ``state`` numbers the phrase of size - 1 words that starts at each word.
        inside = np.nonzero((state[:len(ids) - size + 1] >= 0) & (ids[size - 1:] != ids[-1]))[0]
        keys, same, n = np.unique(state[inside] << 32 | ids[inside + size - 1], return_inverse=True, return_counts=True)
        rows = np.column_stack([rows[keys >> 32], keys & 0xFFFFFFFF])
        state = np.full(len(ids), -1)
        state[inside] = same
        phrases.append(np.pad(rows, ((0, 0), (0, WORDS - size)), constant_values=-1))
        counts.append(n)
    return names, np.concatenate(phrases), np.concatenate(counts)


def prefix_ranges(words: pa.Array, phrases: np.ndarray, ranges: int) -> np.ndarray:
    """Range of the first two words of each phrase. Words are in order of their hashes, so
    that all ranges hold about equally many phrases."""
    bounds = np.frombuffer(words.buffers()[1], np.int32)[:len(words) + 1]
    hashes = RollingHash(np.frombuffer(words.buffers()[2], np.uint8)).of(bounds[:-1], bounds[1:])
    second = np.where(phrases[:, 1] < 0, np.uint64(0), hashes[phrases[:, 1]])
    return (mixed(hashes[phrases[:, 0]] + mixed(second)) >> np.uint64(32)).astype(np.int64) * ranges >> 32


def shard_transducers(docs: DataFrame, ranges: int) -> DataFrame:
    """Transducers of the phrases in texts (columns lang and text, as bytes), one for each
    shard of a task and range of prefixes. As phrases are sorted, the depths of the arcs say
    which one each continues."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = defaultdict(list), 0
        for batch in batches:
            for lang, text in zip(*(column.to_pylist() for column in batch.columns)):
                held[lang].append(text)
                size += len(text)
                if size > HELD_BYTES:
                    yield from shards(held)
                    held, size = defaultdict(list), 0
        yield from shards(held)

    def shards(held: dict[str, list[bytes]]) -> Iterator[pa.RecordBatch]:
        for lang, texts in held.items():
            for data in whole_pieces(texts):
                words, phrases, counts = counted_phrases(data)
                if len(phrases):
                    yield cut(lang, words, phrases, counts)

    def cut(lang: str, words: pa.Array, phrases: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        place, names = prefix_ranges(words, phrases, ranges), np.array(words.to_pylist(), object)
        order = np.lexsort((*phrases.T[::-1], place))
        place, phrases, counts = place[order], phrases[order], counts[order]
        edges = np.append(np.nonzero(np.append(True, place[1:] != place[:-1]))[0], len(place))
        parts = [sorted_arcs(phrases[i:j], counts[i:j]) for i, j in zip(edges, edges[1:])]
        return pa.RecordBatch.from_arrays(
            [pa.repeat(lang, len(parts)), pa.array(place[edges[:-1]]),
             pa.array([depth.astype(np.uint8).tobytes() for depth, _, _ in parts], pa.binary()),
             pa.array([b" ".join(names[word]) for _, word, _ in parts], pa.binary()),
             pa.array([weight.tobytes() for _, _, weight in parts], pa.binary())],
            ["lang", "range", "depths", "words", "weights"])

    return docs.mapInArrow(build, "lang string, range long, depths binary, words binary, weights binary")


def frequent_phrases(transducers: DataFrame, min_count: int) -> DataFrame:
    """``lang``, ``phrase`` and ``n`` of phrases with ``min_count`` occurrences or more. Rows
    without a phrase count the words of each range."""
    def unite(key: tuple, rows: pa.Table) -> pa.Table:
        depth, weight = (np.frombuffer(b"".join(rows[name].to_pylist()), kind)
                         for name, kind in (("depths", np.uint8), ("weights", np.int64)))
        coded = pa.array(b" ".join(rows["words"].to_pylist()).split(b" "), pa.binary()).dictionary_encode()
        whole = Transducer.from_depths(depth, coded.indices.to_numpy().astype(np.int64), weight).united()
        often = np.nonzero(whole.weight >= min_count)[0]
        total = whole.weight[whole.up < 0].sum()
        return pa.table({"lang": pa.repeat(key[0], len(often) + 1),
                         "phrase": pa.array([None, *whole.read(often, coded.dictionary.to_pylist())], pa.binary()),
                         "n": np.append(total, whole.weight[often])})

    found = transducers.groupBy("lang", "range").applyInArrow(unite, "lang string, phrase binary, n long")
    return found.withColumn("phrase", F.col("phrase").cast("string"))


def numbered(phrases: list[bytes], counts: np.ndarray, numbers: dict[bytes, int]) -> Transducer:
    """Transducer of distinct phrases; ``numbers`` gets the numbers of their words."""
    rows = np.full((len(phrases), WORDS), -1)
    for row, phrase in zip(rows, phrases):
        words = [numbers.setdefault(word, len(numbers)) for word in phrase.split(b" ")]
        row[:len(words)] = words
    order = np.lexsort(rows.T[::-1])
    return Transducer.from_depths(*sorted_arcs(rows[order], counts[order]))


def part_counts(frequent: DataFrame, parts: DataFrame, groups: int) -> DataFrame:
    """``parts`` (lang, part, phrase, cut and side) with ``n``, the count of ``part``, in its place."""
    def look_up(known: pa.Table, wanted: pa.Table) -> pa.Table:
        names = wanted["part"].combine_chunks().dictionary_encode()
        found = np.zeros(len(names.dictionary) + 1, np.int64)
        if len(known) and len(wanted):
            numbers: dict[bytes, int] = {}
            counts = numbered(known["known"].to_pylist(), known["n"].to_numpy(), numbers)
            # The weight of a wanted phrase is its place in the dictionary, counted from 1.
            asked = numbered(names.dictionary.to_pylist(), np.arange(1, len(found)), numbers)
            found[asked.weight - 1] = np.where(asked.weight > 0, counts.compose(asked), 0)
        return wanted.select(["lang", "phrase", "cut", "side"]).append_column(
            "n", pa.array(found[names.indices.to_numpy()]))

    place = lambda name: ("lang", F.pmod(F.xxhash64(name), F.lit(groups)).alias("place"),
                          F.col(name).cast("binary").alias("known" if name == "phrase" else name))
    known, wanted = frequent.select(*place("phrase"), "n"), parts.select(*place("part"), "phrase", "cut", "side")
    return (known.groupBy("lang", "place").cogroup(wanted.groupBy("lang", "place"))
            .applyInArrow(look_up, "lang string, phrase string, cut int, side string, n long"))


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", min_count: int = MIN_COUNT,
                 top: int = TOP_PHRASES, covered_percent: int = COVERED_PERCENT) -> DataFrame:
    """The ``top`` phrases of two and three words of each language whose words attract each
    other most.

    A-Z is lowered; texts are split at sentence marks and line ends, and words at blanks and
    tabs. A phrase needs ``min_count`` occurrences. Cut in two parts, it scores
    floor(10^6 a^2 / (l r)) for a, l and r occurrences of the phrase and both parts; the cut
    with the lowest score counts, the first of equal ones. A phrase inside a longer frequent
    phrase goes if that has ``covered_percent`` percent of its occurrences. Returns ``lang``,
    ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the language) and ``score``;
    equal scores are ranked by a, then by phrase. Null languages are ``und``, null texts
    empty; repeated rows count each. Other columns are ignored.
    """
    slim = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"),
                       F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    size = slim.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    found = materialize(frequent_phrases(shard_transducers(slim, 1 + size // RANGE_BYTES), min_count))
    totals = found.filter("phrase IS NULL").groupBy("lang").agg(F.sum("n").alias("total"))
    frequent = found.filter("phrase IS NOT NULL")

    words = F.split("phrase", " ")
    joined = lambda first, n: F.array_join(F.slice("words", first, n), " ")
    candidates = frequent.withColumn("words", words).withColumn("size", F.size("words")).filter("size > 1")
    cuts = candidates.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    parts = cuts.select("lang", "phrase", "cut", F.inline(F.array(
        F.struct(F.lit("l").alias("side"), joined(F.lit(1), F.col("cut")).alias("part")),
        F.struct(F.lit("r").alias("side"), joined(F.col("cut") + 1, F.col("size") - F.col("cut")).alias("part")))))
    of_side = lambda side: F.sum(F.when(F.col("side") == side, F.col("n"))).alias(side)
    counted = (part_counts(frequent, parts, 1 + frequent.count() // COMPOSED_PHRASES)
               .groupBy("lang", "phrase", "cut").agg(of_side("l"), of_side("r")))

    exact = lambda name: f"cast({name} as decimal(15, 0))"
    score = F.expr(f"cast(1000000 as decimal(7, 0)) * ({exact('a')} * {exact('a')}) div ({exact('l')} * {exact('r')})")
    inner = F.explode(F.array(joined(F.lit(1), F.lit(2)), joined(F.lit(2), F.lit(2)))).alias("phrase")
    longer = (candidates.filter("size > 2").select("lang", inner, "n")
              .groupBy("lang", "phrase").agg(F.max("n").alias("longer")))
    alone = (candidates.select("lang", "phrase", F.col("n").alias("a")).join(longer, ["lang", "phrase"], "left")
             .filter(F.coalesce(100 * F.col("longer") < covered_percent * F.col("a"), F.lit(True))))
    scored = (counted.join(alone, ["lang", "phrase"])
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("s"))
              .select("lang", "phrase", "a", "s.l", "s.r", "s.score"))
    # The best of each of many parts of a language first, so that no task orders all phrases.
    rank = lambda *by: F.row_number().over(Window.partitionBy(*by).orderBy(F.desc("score"), F.desc("a"), "phrase"))
    best = scored.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(256))).withColumn("rank", rank("lang", "part"))
    return (best.filter(F.col("rank") <= top).withColumn("rank", rank("lang").cast("long"))
            .filter(F.col("rank") <= top).join(totals, "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score"))


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collocations of all documents, by language."""
    return collocations(read_table(spark, data_dir, "documents"))
