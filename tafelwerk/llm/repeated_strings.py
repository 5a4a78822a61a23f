"""Removal of long repeated strings by prefix doubling over sampled positions.

A byte goes if a string of ``LENGTH`` bytes that covers it also starts anywhere else.
Prefix doubling ranks positions by what follows them, at growing lengths, and drops those
whose rank is unique. Ranks are 64-bit hashes here, so a rank at twice the length comes
from the text and needs no lookup.

* Length 100: only the smallest of the 101 ranks inside each string of 200 bytes is
  ranked. Equal strings sample the same position, so none is missed, and two positions
  in a hundred remain.
* Sampled positions with a repeated rank are compared with all the text that their
  strings reach. If that repeats, all of their strings do.
* Length 193: of the remaining positions, the bytes that ``BLOCK`` neighbouring strings have in
  common are ranked, once for all of them. If the bytes around them repeat too, all do.
* Length 200: only the strings of blocks that differ there are ranked one by one.

Texts are shuffled twice, compressed, and nothing is broadcast by hint: the disk space needed
meanwhile grows in proportion to the texts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tafelwerk.llm.byte_arrays import RollingHash, mixed, slim_texts, text_slices
from tafelwerk.session import materialize, temporary_table
from tafelwerk.sources.tables import read_table

#: Bytes of a repeated string, and of the grams that are ranked first.
LENGTH, GRAM = 200, 100
#: Neighbouring strings that are ranked together. The bytes on either side of what they have
#: in common fit a long, with one byte to spare.
BLOCK = 8
#: Low bits of a rank that give way to its position, so that the first of equal ranks is
#: sampled. Texts may have up to 2^28 bytes.
POSITION_BITS = np.uint64(28)


def sampled(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Row, place, rank of the gram and rank of the whole reach of every sampled position. A
    place holds the first string (byte offset in the text), the bytes from there to the gram
    and the number of further strings, the last two in 8 bits each."""
    ends = len(data) - LENGTH + 1
    if ends < 1:
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    hashes = RollingHash(data)
    grams = hashes.raw(slice(0, len(data) - GRAM + 1), slice(GRAM, len(data) + 1))
    least = (grams >> POSITION_BITS << POSITION_BITS) | np.arange(len(grams), dtype=np.uint64)
    width, reach = LENGTH - GRAM + 1, 1
    while reach * 2 <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    least = np.minimum(least[:ends], least[width - reach:][:ends])
    place = (least & ((np.uint64(1) << POSITION_BITS) - np.uint64(1))).astype(np.int64)
    start = np.arange(ends)
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[:ends]
    inside = start + LENGTH <= bounds[row + 1]
    start, place, row = start[inside], place[inside], row[inside]
    new = np.append(True, (place[1:] != place[:-1]) | (row[1:] != row[:-1])) if len(start) else np.zeros(0, bool)
    first = np.nonzero(new)[0]
    last = np.append(first[1:], len(start)) - 1 if len(first) else first
    low, high, place, row = start[first], start[last], place[first], row[first]
    shape = (place - low) << 8 | (high - low)
    whole = mixed(hashes.of(low, high + LENGTH) + mixed(shape.astype(np.uint64)))
    return row, (low - bounds[row]) << 16 | shape, mixed(grams[place]).view(np.int64), whole.view(np.int64)


def sampled_positions(texts: DataFrame) -> DataFrame:
    """``id``, ``place``, ``gram`` and ``reach`` of all sampled positions."""
    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, data, bounds in text_slices(batches):
            row, *columns = sampled(data, bounds)
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(row)), *map(pa.array, columns)],
                                             ["id", "place", "gram", "reach"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(sample, f"id {kind}, place long, gram long, reach long")


def repeated(rows: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` another row has too. Keys are counted before they are joined, so
    that no task gets all rows of a frequent one."""
    return rows.join(materialize(rows.groupBy(key).count().filter("count > 1").select(key)), key)


@contextmanager
def compared(rows: DataFrame, key: str, *rest: str) -> Iterator[tuple[DataFrame, DataFrame]]:
    """``id`` and ``place`` of the rows that share ``key`` and ``rest`` with another row; and
    the rows that share only ``key``, one example of each kind. To be used inside the block."""
    with temporary_table(repeated(rows, key), "alike") as alike:
        kinds = alike.groupBy(key, *rest).agg(F.count(F.lit(1)).alias("n"), *(F.first(c).alias(c) for c in ("id", "place")))
        with temporary_table(kinds, "kinds") as kinds:
            whole = alike.join(kinds.filter("n > 1").select(key, *rest), [key, *rest])
            yield whole.select("id", "place"), repeated(kinds, key).drop("n")


def with_places(texts: DataFrame, places: DataFrame, how: str) -> DataFrame:
    """``id``, ``text`` and the list ``places`` of every text. Texts are compressed (zlib), as
    the join shuffles them."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [zlib.compress(t.as_buffer(), 1) if t.is_valid else None for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], ["id", "text"])

    by_text = places.groupBy("id").agg(F.collect_list("place").alias("places"))
    return texts.mapInArrow(pack, texts.schema).join(by_text, "id", how).select("id", "text", "places")


def blocks(data: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, ...]:
    """Place and rank of each block of the strings in ``places``, and the bytes before and
    after what its strings have in common, which is ranked. The nearest byte is the lowest;
    the highest holds the most and the fewest bytes that a string of the block has before it."""
    start, ahead, more = places >> 16, places >> 8 & 255, places & 255
    # Strings are numbered by their distance to the gram, so equal ones are in equal blocks.
    first = (ahead - more) // BLOCK
    count = ahead // BLOCK - first + 1
    block = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
    start, ahead, more = (np.repeat(c, count) for c in (start, ahead, more))
    core = start + ahead - block * BLOCK
    end = core + LENGTH - BLOCK + 1
    most, fewest = np.minimum(core - start, BLOCK - 1), np.maximum(core - start - more, 0)
    before, after = most << 56, fewest << 56
    padded = np.pad(data, BLOCK)
    for k in range(BLOCK - 1):
        before |= np.where(k < most, padded[core + BLOCK - 1 - k], 0).astype(np.int64) << 8 * k
        after |= np.where(k < BLOCK - 1 - fewest, padded[end + BLOCK + k], 0).astype(np.int64) << 8 * k
    return core - most << 16 | most - fewest, RollingHash(data).of(core, end).view(np.int64), before, after


def ranked_blocks(texts: DataFrame, places: DataFrame) -> DataFrame:
    """``id`` and the columns of ``blocks`` for all ``places``."""
    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, (text, own) in enumerate(zip(batch.column(1), batch.column(2))):
                columns = blocks(np.frombuffer(zlib.decompress(text.as_buffer()), np.uint8), own.values.to_numpy())
                ids = batch.column(0).take(pa.array(np.full(len(columns[0]), row)))
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, columns)], ["id", "place", "rank", "before", "after"])

    kind = texts.schema["id"].dataType.simpleString()
    return with_places(texts.filter("text is not null"), places, "inner").mapInArrow(
        rank, f"id {kind}, place long, rank long, before long, after long")


def single_strings(blocks: DataFrame) -> DataFrame:
    """``id``, ``place`` and ``string``, a hash, of every string of ``blocks``."""
    return (blocks.withColumn("k", F.explode(F.expr("sequence(cast(after >> 56 as int), cast(before >> 56 as int))")))
            .select("id", F.expr("(place >> 16) + (before >> 56) - k << 16").alias("place"), F.xxhash64(
                "rank", "k", F.expr("before & ((1L << 8 * k) - 1)"),
                F.expr(f"after & ((1L << 8 * ({BLOCK - 1} - k)) - 1)")).alias("string")))


def repeated_places(texts: DataFrame) -> DataFrame:
    """``id`` and ``place`` of all repeated strings, in any order."""
    with (compared(sampled_positions(texts), "gram", "reach") as (whole, differing),
          temporary_table(ranked_blocks(texts, differing), "blocks") as ranked,
          compared(ranked, "rank", "before", "after") as (whole_blocks, differing_blocks),
          temporary_table(single_strings(differing_blocks), "strings") as strings):
        return materialize(whole.union(whole_blocks).union(repeated(strings, "string").select("id", "place")))


def remove_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document without the bytes that repeated strings cover.

    Returns the id, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and
    ``kept``, the remaining bytes. Strings are judged on the input; matches may overlap and
    lie in one document but never cross documents. Null texts are empty. Ids must be
    unique and not null: rows that share an id are taken for one another, and a row
    without one keeps its text. Other columns are ignored.
    """
    texts = slim_texts(docs, id_col, text_col)
    places = repeated_places(texts)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, own in zip(batch.column(1), batch.column(2)):
                data = np.frombuffer(zlib.decompress(text.as_buffer()) if text.is_valid else b"", np.uint8)
                edge = np.zeros(len(data) + 1, np.int32)
                if own.is_valid:
                    start = own.values.to_numpy() >> 16
                    np.add.at(edge, start, 1)
                    np.add.at(edge, start + (own.values.to_numpy() & 255) + LENGTH, -1)
                gone = np.cumsum(edge[:-1]) > 0
                spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                rows.append((len(data), int(gone.sum()), spans, data[~gone].tobytes()))
            n_bytes, removed, spans, kept = zip(*rows) if rows else ((),) * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.int64()) for c in (n_bytes, removed, spans)), pa.array(kept, pa.binary())],
                [id_col, "n_bytes", "n_removed", "n_spans", "kept"])

    kind = texts.schema["id"].dataType.simpleString()
    return with_places(texts, places, "left").mapInArrow(
        remove, f"{id_col} {kind}, n_bytes long, n_removed long, n_spans long, kept binary")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What repeated strings of 200 bytes leave of every document."""
    left = remove_repeated_strings(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
