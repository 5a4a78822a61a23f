"""Texts of Arrow batches as flat byte arrays, with tokens and rolling hashes in numpy.

The texts of many documents lie in one array of bytes, so one numpy operation works on
all of them; nothing runs per document or per word in Python.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes worked on at once; a longer text is worked on alone and whole.
SLICE_BYTES = 1 << 18
#: Odd base of the rolling hash and its inverse modulo 2^64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def slim_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id`` and ``text`` as UTF-8 bytes; null texts stay null."""
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))


def text_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """First column, bytes of the second and their bounds (one more than rows), for runs
    of rows of up to ``SLICE_BYTES``. A null text has no bytes."""
    for batch in batches:
        texts = batch.column(1).cast(pa.large_binary()).fill_null(b"")
        bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        at = 0
        while at < len(texts):
            to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + SLICE_BYTES, "right")) - 1)
            yield batch.column(0).slice(at, to - at), data[bounds[at]:bounds[to]], bounds[at:to + 1] - bounds[at]
            at = to


@lru_cache(4)
def powers(base: int, size: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(size, base, np.uint64)), dtype=np.uint64)


@lru_cache(2)
def byte_values(fold_case: bool) -> np.ndarray:
    values = np.random.default_rng(3).integers(1, 1 << 63, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)
    if fold_case:
        values[65:91] = values[97:123]
    return values


class RollingHash:
    """64-bit hashes of any stretches of a byte array, from one running sum."""

    def __init__(self, data: np.ndarray, fold_case: bool = False):
        self.size = max(SLICE_BYTES, 1 << int(len(data)).bit_length())
        terms = byte_values(fold_case)[data]
        terms *= powers(BASE, self.size)[:len(data)]
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(terms, out=self.sums[1:])

    def raw(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        """Equal for equal stretches, but only the high bits are well spread."""
        found = self.sums[ends] - self.sums[starts]
        found *= powers(INVERSE, self.size)[starts][:len(found)]
        return found

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        return mixed(self.raw(starts, ends))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread all bits of 64-bit values over all bits (the finaliser of MurmurHash3)."""
    values = values ^ (values >> np.uint64(33))
    values *= np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(33)
    values *= np.uint64(0xC4CEB9FE1A85EC53)
    values ^= values >> np.uint64(33)
    return values


#: Kind of each byte: 0 white space, 1 letter (all bytes above 127 too), 2 digit, 3 other.
KINDS = np.full(256, 3, np.uint8)
KINDS[[9, 10, 11, 12, 13, 32]] = 0
KINDS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = 1
KINDS[48:58] = 2


class Tokens(NamedTuple):
    """Runs of bytes of one kind, white space left out, in order."""
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    kind: np.ndarray


def tokens(data: np.ndarray, bounds: np.ndarray) -> Tokens:
    kinds = KINDS[data]
    cut = np.ones(len(data) + 1, bool)
    np.not_equal(kinds[1:], kinds[:-1], out=cut[1:len(data)])
    cut[bounds] = True
    edges = np.nonzero(cut)[0]
    kind = kinds[edges[:-1]]
    real = kind > 0
    start = edges[:-1][real]
    return Tokens(start, edges[1:][real], np.searchsorted(bounds, start, "right") - 1, kind[real])
