"""Near-duplicate detection with SimHash fingerprints and bit-sliced comparison.

Two fingerprints within ``radius`` bits of each other agree on at least two of
``radius + 2`` blocks of bits. Fingerprints are therefore dealt by every pair of
blocks, and only those that meet are compared: a block of up to 1,024 fingerprints is
stored as 64 vertical bit planes, and one bitwise operation adds a bit to the
distances of 64 pairs at once. Comparison of a fingerprint with a block ends as soon
as all distances exceed the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tafelwerk.llm.components import connected_components
from tafelwerk.llm.frames import without_rows
from tafelwerk.session import materialize
from tafelwerk.sources.tables import read_table

BITS = 64
#: Words per shingle and largest distance in bits of linked fingerprints.
SHINGLE_WORDS, RADIUS = 4, 4
#: Fingerprints compared at once, and the largest part of a bucket in one task.
BLOCK, TILE = 1024, 4096
#: Shingles whose bits are counted at once.
COUNTED = 1 << 16


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text: bit i is set if it is set in over half of the XXH64
    hashes (seed 42) of its shingles. Words are split at ASCII white space and A-Z is
    lower-cased. A shorter text is one shingle; a text without words gives 0."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = np.zeros(len(words) + 1, np.int64)
    np.cumsum([len(w) + 1 for w in words], out=starts[1:])
    size = min(shingle_words, len(words))
    first, last = starts[:len(words) - size + 1].tolist(), (starts[size:] - 1).tolist()
    digest, ones = xxhash.xxh64_intdigest, np.zeros(BITS, np.int64)
    for at in range(0, len(first), COUNTED):
        hashes = np.array([digest(joined[i:j], 42) for i, j in
                           zip(first[at:at + COUNTED], last[at:at + COUNTED])], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(first)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``id`` and ``fingerprint`` (64 bits as a signed long) of every document."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_buffer().to_pybytes(), shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(found, np.uint64).view(np.int64))], ["id", "fingerprint"])

    slim = docs.select(F.col(id_col).alias("id"),
                       F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    kind = slim.schema["id"].dataType.simpleString()
    return slim.mapInArrow(score, f"id {kind}, fingerprint long")


def block_keys(print_: Column, radius: int) -> Column:
    """One key for each pair of the ``radius + 2`` blocks of a fingerprint: the bits of
    both blocks, and the pair's number above them."""
    edges = [round(i * BITS / (radius + 2)) for i in range(radius + 3)]
    blocks = [(lo, hi - lo) for lo, hi in zip(edges, edges[1:])]
    part = lambda lo, width: F.shiftrightunsigned(print_, lo).bitwiseAND(F.lit((1 << width) - 1))
    return F.array(*(
        F.shiftleft(F.lit(n).cast("long"), 48).bitwiseOR(F.shiftleft(part(*x), y[1])).bitwiseOR(part(*y))
        for n, (x, y) in enumerate(combinations(blocks, 2))))


def bit_planes(prints: np.ndarray) -> np.ndarray:
    """Row i holds bit i of every fingerprint, 64 fingerprints to a word."""
    bits = np.unpackbits(prints.astype(">u8").view(np.uint8)).reshape(-1, BITS)
    padded = np.zeros((BITS, -(-len(prints) // 64) * 64), np.uint8)
    padded[:, :len(prints)] = bits.T
    return np.packbits(padded, axis=1).view(np.uint64)


def beyond(counters: list[np.ndarray], over: np.ndarray, radius: int) -> np.ndarray:
    """Bits of the distances that exceed the radius, from vertical counters."""
    more, same = over.copy(), ~over
    for i in reversed(range(len(counters))):
        if radius >> i & 1:
            same &= counters[i]
        else:
            more |= same & counters[i]
            same &= ~counters[i]
    return more


def near_pairs(left: np.ndarray, right: np.ndarray, radius: int,
               same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Positions (i, j) with at most ``radius`` differing bits between left[i] and
    right[j]; with ``same``, both are one array and only i < j counts."""
    planes = bit_planes(right)
    flips = np.where(np.unpackbits(left.astype(">u8").view(np.uint8)).reshape(-1, BITS).T == 1,
                     ~np.uint64(0), np.uint64(0))
    settled = np.ones((len(left), planes.shape[1] * 64), np.uint8)
    settled[:, :len(right)] = np.tri(len(left), len(right), dtype=np.uint8) if same else 0
    over = np.packbits(settled, axis=1).view(np.uint64)
    rows = np.arange(len(left))
    counters = [np.zeros_like(over) for _ in range(max(1, radius.bit_length()))]
    for at in range(0, BITS, 2):
        # Carry-save addition of two planes to the lowest counter.
        x, y = planes[at] ^ flips[at, rows, None], planes[at + 1] ^ flips[at + 1, rows, None]
        low = counters[0]
        half = low ^ x
        carry = (low & x) | (half & y)
        counters[0] = half ^ y
        for i in range(1, len(counters)):
            counters[i], carry = counters[i] ^ carry, counters[i] & carry
        over = over | carry
        if at % 8 == 6:
            open_ = (~beyond(counters, over, radius)).any(axis=1)
            if not open_.all():
                rows, over, counters = rows[open_], over[open_], [c[open_] for c in counters]
            if not len(rows):
                break
    found = np.unpackbits((~beyond(counters, over, radius)).view(np.uint8), axis=1)
    i, j = np.nonzero(found)
    return rows[i], j


def spanning_links(prints: np.ndarray, i: np.ndarray, j: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each linked fingerprint with the first one it is connected to, so that k
    connected fingerprints give k - 1 links."""
    first = np.arange(len(prints))
    while True:
        least = np.minimum(first[i], first[j])
        after = first.copy()
        np.minimum.at(after, i, least)
        np.minimum.at(after, j, least)
        after = after[after]
        if (after == first).all():
            moved = np.nonzero(first != np.arange(len(prints)))[0]
            return prints[moved], prints[first[moved]]
        first = after


def bucket_links(prints: np.ndarray, starts: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links inside consecutive buckets, which begin at ``starts``. Small buckets share a
    block; a large one is compared block by block."""
    ends, at = np.append(starts[1:], len(prints)), 0
    while at < len(starts):
        low = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, low + BLOCK, "right")))
        part = prints[low:ends[to - 1]]
        found = [(p + i, q + j) for p in range(0, len(part), BLOCK) for q in range(p, len(part), BLOCK)
                 for i, j in [near_pairs(part[p:p + BLOCK], part[q:q + BLOCK], radius, p == q)]]
        i, j = (np.concatenate(x) for x in zip(*found))
        if len(i):
            yield spanning_links(part, i, j)
        at = to


def linked_fingerprints(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct values of the column ``fingerprint``
    with at most ``radius`` differing bits. Buckets of over ``TILE`` fingerprints are
    split into parts, and every pair of parts meets in a task of its own."""
    dealt = prints.select("fingerprint", F.explode(block_keys(F.col("fingerprint"), radius)).alias("key"))
    sizes = dealt.groupBy("key").count().filter("count > 1").select(
        "key", F.ceil(F.col("count") / TILE).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    met = (dealt.join(sizes, "key").select("key", "fingerprint", own.alias("own"), other.alias("other"))
           .select("key", F.least("own", "other").alias("p"), F.greatest("own", "other").alias("q"), "fingerprint"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            rows = np.column_stack([batch.column(n).to_numpy(zero_copy_only=False).astype(np.int64) for n in range(4)])
            rows = rows if rest is None else np.concatenate([rest, rows])
            starts = bucket_starts(rows)
            rest, whole = rows[starts[-1]:], rows[:starts[-1]]
            yield from links(whole, starts[:-1])
        if rest is not None:
            yield from links(rest, np.zeros(1, np.int64))

    def bucket_starts(rows: np.ndarray) -> np.ndarray:
        return np.append(0, 1 + np.nonzero((rows[1:, :3] != rows[:-1, :3]).any(axis=1))[0])

    def links(rows: np.ndarray, starts: np.ndarray) -> Iterator[pa.RecordBatch]:
        if len(rows):
            for a, b in bucket_links(rows[:, 3].copy().view(np.uint64), starts, radius):
                yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return (met.repartition("key", "p", "q").sortWithinPartitions("key", "p", "q")
            .mapInArrow(compare, "a long, b long").distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """Group documents whose fingerprints are connected by steps of ``radius`` bits.

    Returns one row per input row: the id, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest id of the group. Null texts count as empty; texts
    without words have fingerprint zero and are linked like any other. Null ids never
    name a group, unless it has no other. Other columns are ignored.
    """
    prints = materialize(fingerprints(docs, id_col, text_col, shingle_words))
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("id").alias("least_id")))
    component = connected_components(linked_fingerprints(distinct, radius), "a", "b")
    member = (distinct.join(component, distinct.fingerprint == component.node, "left")
              .select("fingerprint", "least_id", F.coalesce("component", "fingerprint").alias("component")))
    least = member.groupBy("component").agg(F.min("least_id").alias("component_id"))
    named = member.join(least, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``docs`` with the document of the smallest id of each group."""
    found = near_duplicates(docs, id_col, text_col, shingle_words, radius)
    return without_rows(docs, materialize(found.filter(F.col(id_col) != F.col("component_id")).select(id_col)), id_col)


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint and group of near copies."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
