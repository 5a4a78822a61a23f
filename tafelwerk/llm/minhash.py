"""Near-duplicate detection with b-bit MinHash signatures.

Each set of shingles is hashed by ``BANDS * BAND_ROWS`` functions. Sets that share all
minima of a band are candidates. Of each minimum only ``LOW_BITS`` bits are kept, packed
into bit planes: counting equal bits and correcting for chance matches estimates the
similarity, and only pairs that may reach the threshold are compared as full sets.

Large groups of copies need few comparisons: equal sets count as one, every set is first
compared with the leader it resembles most, and after that only sets of different
components are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tafelwerk.llm.byte_arrays import RollingHash, mixed, slim_texts, text_slices
from tafelwerk.llm.components import connected_components
from tafelwerk.llm.frames import broadcast_if_small
from tafelwerk.session import materialize
from tafelwerk.sources.tables import read_table

#: Words per shingle, and percent of all shingles of two texts that linked texts share.
SHINGLE_WORDS, SHARED_PERCENT = 3, 85
#: Minima per signature: BANDS keys of BAND_ROWS minima each.
BANDS, BAND_ROWS = 32, 6
#: Low bits of each minimum that a signature keeps.
LOW_BITS = 2
#: Chance, at most, that the estimate alone rejects a pair at the threshold.
REJECTED = 1e-9
#: Shingles, about, of the sets that are compared in one group.
GROUP_SHINGLES = 1 << 21
SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


@lru_cache(1)
def multipliers() -> np.ndarray:
    drawn = np.random.default_rng(7).integers(1, 1 << 63, BANDS * BAND_ROWS).astype(np.uint64)
    return drawn * np.uint64(2) + np.uint64(1)


def shingle_sets(data: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the distinct shingles of each text in ascending order, and their
    bounds. A text with fewer words is one shingle; one without words has none."""
    edge = np.ones(len(data) + 1, bool)
    blank = SPACES[data]
    edge[1:-1] = blank[1:] != blank[:-1]
    edge[bounds] = True
    cuts = np.nonzero(edge)[0]
    word = ~blank[cuts[:-1]]
    start, end = cuts[:-1][word], cuts[1:][word]
    hashes = RollingHash(data, fold_case=True).of(start, end)
    first = np.searchsorted(start, bounds)
    n_words = np.diff(first)
    row = np.repeat(np.arange(len(n_words)), n_words)
    left = first[1:][row] - np.arange(len(row))          # words from here to the end of the text
    whole = np.minimum(size, n_words)[row]
    shingles = np.zeros(len(row), np.uint64)
    for k in range(size):
        inside = np.nonzero((left > k) & (k < whole))[0]
        shingles[inside] = mixed(shingles[inside] + hashes[inside + k] + np.uint64(k + 1))
    real = left >= whole
    row, shingles = row[real], shingles[real]
    order = np.lexsort((shingles, row))
    row, shingles = row[order], shingles[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (shingles[1:] != shingles[:-1])
    return shingles[new], np.searchsorted(row[new], np.arange(len(n_words) + 1))


def minima(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Smallest 32-bit hash of each non-empty set under each hash function."""
    starts = bounds[:-1][np.diff(bounds) > 0]
    found = np.array([np.minimum.reduceat(shingles * m, starts) for m in multipliers()])
    return np.ascontiguousarray(found.T >> np.uint64(32))


def packed_signatures(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bit planes of the low bits of each row of minima, and a key for each band."""
    planes = [np.packbits(values >> np.uint64(k) & np.uint64(1) != 0, axis=1) for k in range(LOW_BITS)]
    bands = values.reshape(len(values), BANDS, BAND_ROWS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(values), BANDS))
    for k in range(BAND_ROWS):
        keys = mixed(keys + bands[:, :, k])
    return np.concatenate(planes, axis=1).view(np.int64), keys.view(np.int64)


def signatures(docs: DataFrame, id_col: str, text_col: str, size: int) -> DataFrame:
    """``id``, ``text_hash``, ``n`` (distinct shingles), ``node`` (digest of the set),
    ``planes`` and ``bands`` of every document; the last two are empty for an empty set."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, data, bounds in text_slices(batches):
            shingles, ends = shingle_sets(data, bounds, size)
            n = np.diff(ends)
            packed = packed_signatures(minima(shingles, ends)) if n.any() else np.zeros((2, 0, 0), np.int64)
            filled = np.append(0, np.cumsum(n > 0)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(filled * part.shape[1], part.ravel()) for part in packed]
            yield pa.RecordBatch.from_arrays([ids, pa.array(n), set_digests(shingles, ends), *lists],
                                             ["key", "n", "node", "planes", "bands"])

    keyed = docs.select(F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash")).alias("key"),
                        F.col(text_col).alias("text"))
    kind = keyed.schema["key"].dataType.simpleString()
    return (slim_texts(keyed, "key", "text")
            .mapInArrow(sign, f"key {kind}, n long, node binary, planes array<long>, bands array<long>")
            .select("key.*", "n", "node", "planes", "bands"))


def set_digests(shingles: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.array([hashlib.blake2b(shingles[i:j], digest_size=16).digest() for i, j in zip(ends, ends[1:])], pa.binary())


def full_sets(docs: DataFrame, text_col: str, size: int, wanted: DataFrame) -> DataFrame:
    """``node`` and ``shingles`` of the documents whose ``text_hash`` is in ``wanted``."""
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, bounds in text_slices(batches):
            shingles, ends = shingle_sets(data, bounds, size)
            yield pa.RecordBatch.from_arrays(
                [set_digests(shingles, ends), pa.LargeListArray.from_arrays(ends, shingles.view(np.int64)).cast(
                    pa.list_(pa.int64()))], ["node", "shingles"])

    texts = docs.select(F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"))
    texts = texts.join(broadcast_if_small(wanted.select("text_hash"), 16), "text_hash", "left_semi")
    return (slim_texts(texts, "text_hash", "text").mapInArrow(collect, "node binary, shingles array<long>")
            .groupBy("node").agg(F.first("shingles").alias("shingles")))


def least_matches(percent: int) -> int:
    """Equal packed minima below which a pair is rejected. Minima are equal if the shingle
    is shared, or else by chance in one of 2^LOW_BITS cases."""
    total, chance = BANDS * BAND_ROWS, 0.5 ** LOW_BITS
    equal = chance + (1 - chance) * percent / 100
    lost, n = 0.0, 0
    while True:
        lost += comb(total, n) * equal ** n * (1 - equal) ** (total - n)
        if lost > REJECTED:
            return n
        n += 1


def matches(a: str, b: str) -> Column:
    """Number of equal packed minima of two signatures."""
    words = BANDS * BAND_ROWS // 64
    differ = lambda k, w: F.get(a, F.lit(k * words + w)).bitwiseXOR(F.get(b, F.lit(k * words + w)))
    unequal = [F.bit_count(differ(0, w).bitwiseOR(differ(1, w))) for w in range(words)]
    return F.lit(BANDS * BAND_ROWS) - sum(unequal[1:], unequal[0])


def links_to_leaders(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Confirmed links ``a``, ``b`` of every set to the leader it resembles most. The
    leader of a band key is its first member in an order by hash."""
    leaders = members.groupBy("band").agg(
        F.min_by(F.struct(F.col("node").alias("leader"), F.col("planes").alias("others")), F.xxhash64("node")).alias("l"))
    nearest = (members.join(leaders, "band").select("node", "planes", "l.*").filter("node != leader")
               .withColumn("matches", matches("planes", "others")).filter(F.col("matches") >= least_matches(percent))
               .groupBy("node").agg(F.max_by("leader", F.struct("matches", "leader")).alias("leader")))
    shared = F.size(F.array_intersect("shingles", "theirs"))
    return (nearest.join(sets, "node")
            .join(sets.select(F.col("node").alias("leader"), F.col("shingles").alias("theirs")), "leader")
            .filter(100 * shared >= percent * (F.size("shingles") + F.size("theirs") - shared))
            .select(F.col("node").alias("a"), F.col("leader").alias("b")))


def links_between_components(members: DataFrame, component: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Confirmed links ``a``, ``b`` between sets that share a band key but no component yet.
    Keys with many shingles are split into parts, and every pair of parts is a group."""
    least = least_matches(percent)
    placed = (members.join(component, "node", "left")
              .withColumn("component", F.coalesce("component", "node")))
    open_ = (placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                        F.ceil(F.sum("n") / GROUP_SHINGLES).cast("int").alias("parts"))
             .filter("low != high").select("band", "parts"))
    rows = materialize(placed.join(open_, "band"))
    groups = 1 + (rows.agg(F.sum("n")).first()[0] or 0) // GROUP_SHINGLES
    own = F.pmod(F.xxhash64("node"), "parts").cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    rows = (rows.withColumn("own", own).withColumn("other", other)
            .withColumn("group", F.when(F.col("parts") > 1, F.col("band")).otherwise(F.pmod("band", F.lit(groups))))
            .withColumn("p", F.least("own", "other")).withColumn("q", F.greatest("own", "other"))
            .join(sets, "node").select("group", "p", "q", "own", "band", "node", "component", "planes", "bands", "shingles"))

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by([("band", "ascending")])
        band = table["band"].to_numpy()
        cuts = np.append(np.nonzero(np.append(True, band[1:] != band[:-1]))[0], len(band))
        found = [pair for i, j in zip(cuts, cuts[1:])
                 for pair in bucket_links(table.slice(i, j - i), key[1].as_py(), key[2].as_py(), least, percent)]
        return pa.table({"a": pa.array([a for a, _ in found], pa.binary()),
                         "b": pa.array([b for _, b in found], pa.binary())})

    return rows.groupBy("group", "p", "q").applyInArrow(compare, "a binary, b binary")


def bucket_links(rows: pa.Table, p: int, q: int, least: int, percent: int) -> Iterator[tuple[bytes, bytes]]:
    """Links that connect the components of the sets of one band key: between the parts
    ``p`` and ``q``, or within one part if both are the same."""
    column = lambda name: rows[name].combine_chunks()
    matrix = lambda name: column(name).flatten().to_numpy().reshape(len(rows), -1)
    nodes, own, planes, bands = column("node"), column("own").to_numpy(), matrix("planes"), matrix("bands")
    component = np.unique(np.array(column("component").to_pylist(), object), return_inverse=True)[1]
    codes = np.unique(column("shingles").flatten().to_numpy(), return_inverse=True)[1]
    ends = np.append(0, np.cumsum(column("shingles").value_lengths().to_numpy()))
    size, marked = np.diff(ends), np.zeros(codes.max() + 1, bool)
    earlier = int(np.nonzero(bands[0] == rows["band"][0].as_py())[0][0])
    planes = planes.view(np.uint64).reshape(len(rows), LOW_BITS, -1)
    for i in np.nonzero(own == p)[0]:
        j = np.nonzero((component != component[i]) & (own == q) & ((np.arange(len(rows)) > i) | (p != q)))[0]
        differ = np.bitwise_or.reduce(planes[j] ^ planes[i], axis=1)
        j = j[BANDS * BAND_ROWS - np.bitwise_count(differ).sum(axis=1, dtype=np.int64) >= least]
        # A pair that shares an earlier band is compared there.
        j = j[~(bands[j, :earlier] == bands[i, :earlier]).any(axis=1)]
        marked[codes[ends[i]:ends[i + 1]]] = True
        for k in j:
            if component[k] != component[i]:
                shared = np.count_nonzero(marked[codes[ends[k]:ends[k + 1]]])
                if 100 * shared >= percent * (size[i] + size[k] - shared):
                    yield nodes[int(i)].as_py(), nodes[int(k)].as_py()
                    component[component == component[k]] = component[i]
        marked[codes[ends[i]:ends[i + 1]]] = False


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      shingle_words: int = SHINGLE_WORDS, percent: int = SHARED_PERCENT) -> DataFrame:
    """Group documents that are connected by steps of ``percent`` shared shingles.

    A document's set holds its distinct runs of ``shingle_words`` words, split at ASCII white
    space and with A-Z in lower case; all words if there are fewer. Two documents are linked
    if their common shingles are at least ``percent`` percent of all shingles of both.
    Returns one row per input row: the id, ``n_shingles``, ``component_id`` (the smallest id
    of the group) and ``kept`` (whether that is the row's own id). Texts that are null or
    without words have no shingles and are linked with nothing. Null ids never name a group,
    unless it has no other. Other columns are ignored.
    """
    signed = materialize(signatures(docs, id_col, text_col, shingle_words))
    classes = materialize(signed.filter("n > 0").groupBy("node").agg(
        F.min("id").alias("least_id"), F.min("text_hash").alias("text_hash"), F.first("n").alias("n"),
        F.first("planes").alias("planes"), F.first("bands").alias("bands")))
    dealt = classes.select("*", F.explode("bands").alias("band"))
    shared = materialize(dealt.groupBy("band").count().filter("count > 1").select("band"))
    members = materialize(dealt.join(broadcast_if_small(shared, 16), "band"))
    sets = materialize(full_sets(docs, text_col, shingle_words, members.select("text_hash").distinct()))

    links = materialize(links_to_leaders(members, sets, percent))
    more = links_between_components(members, connected_components(links, "a", "b"), sets, percent)
    component = connected_components(links.union(more), "a", "b")
    placed = (classes.select("node", "least_id").join(component, "node", "left")
              .withColumn("component", F.coalesce("component", "node")))
    least = placed.groupBy("component").agg(F.min("least_id").alias("component_id"))
    named = placed.join(least, "component").select("node", "component_id")
    return (signed.select("id", "n", F.when(F.col("n") > 0, F.col("node")).alias("node")).join(named, "node", "left")
            .withColumn("component_id", F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")))
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), "component_id",
                    F.col("id").eqNullSafe(F.col("component_id")).alias("kept")))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near copies."""
    return similar_documents(read_table(spark, data_dir, "documents"))
