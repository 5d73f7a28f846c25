"""Words of whole texts as NumPy arrays, for the tasks of the text operators.

A word is a longest run of bytes other than space and the controls 9 to 13.
All functions here work on one slice of an Arrow batch inside a Spark task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bytes of text that a task turns into arrays at a time (a longer text is a slice of its own).
SLICE_BYTES = 2 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def row_key(*cols: str) -> Column:
    """A number that equal rows share, to find a row again without holding its text."""
    return F.xxhash64(F.lit("row"), *cols)


def slices(batches: Iterator[pa.RecordBatch], text: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each piece hold about ``size`` bytes, or one long text."""
    for batch in batches:
        column = batch.column(batch.schema.get_field_index(text))
        ends = offsets_of(column)[1:]
        at, rows = 0, batch.num_rows
        while at < rows:
            begin = ends[at - 1] if at else offsets_of(column)[0]
            upto = max(at + 1, int(np.searchsorted(ends, begin + size, side="right")))
            yield batch.slice(at, upto - at)
            at = upto


def offsets_of(column: pa.Array) -> np.ndarray:
    """Byte offsets of an Arrow text column, one more than it has rows."""
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    kind = np.int64 if wide else np.int32
    if not len(column):
        return np.zeros(1, np.int64)
    return np.frombuffer(column.buffers()[1], kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)


def bytes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column in a row, and where each text starts and the last ends."""
    offsets = offsets_of(column)
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


@lru_cache(maxsize=4)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2**64."""
    n = 1 << bits
    inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
    up, down = np.full(n, _BASE), np.full(n, inverse)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection that spreads the difference of two numbers over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def spans_hashed(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``values[start:end]`` for every pair of bounds, from running sums."""
    up, down = _powers(max(10, int(len(values) + 1).bit_length()))
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=total[1:])
    return mixed((total[end] - total[start]) * down[start])


@dataclass
class Words:
    """The words of a slice: bounds in its bytes, hash, and the first word of every text."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def doc(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def hashes(self) -> np.ndarray:
        return spans_hashed(_BYTE_CODES[self.data], self.start, self.end)


def words_of(column: pa.Array) -> Words:
    """Split every text of a column at white space."""
    data, offsets = bytes_of(column)
    space = np.ones(len(data) + 1, bool)
    space[:-1] = _SPACE[data]
    before = np.ones(len(data) + 1, bool)
    before[1:] = space[:-1]
    before[offsets] = True
    start = np.flatnonzero(~space & before)
    after = np.ones(len(data), bool)
    after[:-1] = space[1:-1]
    after[offsets[1:][offsets[1:] > 0] - 1] = True
    end = np.flatnonzero(~space[:-1] & after) + 1
    return Words(data, start, end, np.searchsorted(start, offsets))


def byte_codes(data: np.ndarray) -> np.ndarray:
    return _BYTE_CODES[data]


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` neighbouring values."""
    n = len(values) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    at = np.arange(n)
    return spans_hashed(values, at, at + width)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values."""
    n, have = len(values) - width + 1, 1
    if n <= 0:
        return values[:0]
    least = values
    while have < width:
        step = min(have, width - have)
        least = np.minimum(least[: len(least) - step], least[step:])
        have += step
    return least
