"""Whole Arrow batches of texts as flat byte arrays.

Spark hands Python workers Arrow batches. A string column of such a batch is
one run of UTF-8 bytes with an offset per row, so numpy can scan all its texts
at once. The functions here cut batches into blocks of bounded size, find
words and hash words or byte windows without a Python loop over characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

#: Bytes of text handled at once. Temporary arrays take about 60 times as much.
#: A longer text gets a block of its own.
BLOCK_BYTES = 1 << 18

#: Rows that a Python worker gets at once, unless the session sets another number.
BATCH_ROWS = 1000
_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * 2 + 1

#: The bytes that part words: space, tab, line feed, vertical tab, form feed, return.
SEPARATOR = np.zeros(256, dtype=bool)
SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True

#: Maps each byte to itself, A-Z to a-z.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_powers: dict[np.uint64, np.ndarray] = {}


@dataclass
class TextBlock:
    """Rows `first` to `last` of a batch: their bytes and where each row starts.

    `data[starts[i]:starts[i + 1]]` is the text of row `first + i`; a null text
    is empty.
    """

    first: int
    last: int
    data: np.ndarray
    starts: np.ndarray

    def __len__(self) -> int:
        return self.last - self.first

    def row_of(self, positions: np.ndarray) -> np.ndarray:
        """The row within the block that holds each byte position."""
        return np.searchsorted(self.starts, positions, side="right") - 1


def small_batches(spark: SparkSession) -> None:
    """Have texts sent to Python in smaller batches than Spark's default of 10,000 rows, which suits numbers."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, str(BATCH_ROWS))


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut a string column into blocks of about `block_bytes` of text each."""
    column = column.cast(pa.large_string()).fill_null("")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, values = column.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(values, dtype=np.uint8) if values else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(ends, ends[first] + block_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield TextBlock(first, last, data[ends[first]:ends[last]],
                        ends[first:last + 1] - ends[first])
        first = last


def power_table(base: np.uint64, length: int) -> np.ndarray:
    """base**0 .. base**(length - 1) modulo 2**64."""
    table = _powers.get(base)
    if table is None or len(table) < length:
        factors = np.full(max(length, BLOCK_BYTES + 1), base, dtype=np.uint64)
        factors[0] = 1
        table = np.multiply.accumulate(factors)
        if len(table) <= 4 * BLOCK_BYTES:
            _powers[base] = table
    return table[:length]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all others."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running sums from which `span_hashes` hashes any span of `data`."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[data] * power_table(_BASE, len(data)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of data[begin:end]: equal bytes have equal hashes."""
    return mixed((sums[end] - sums[begin]) * power_table(_INVERSE, len(sums))[begin])


def window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """The hash that `span_hashes` gives data[i:i + width], for every i that has so many bytes."""
    sums = prefix_hashes(data)
    count = len(sums) - width
    return mixed((sums[width:] - sums[:count]) * power_table(_INVERSE, len(sums))[:count])


def word_spans(block: TextBlock, separator: np.ndarray = SEPARATOR) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of every run without `separator` bytes; runs never reach across rows."""
    inside = np.zeros(len(block.data) + 1, dtype=bool)
    np.logical_not(separator[block.data], out=inside[:-1])
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    row_starts = block.starts[:-1]
    begins[row_starts] |= inside[row_starts]
    ends = np.zeros(len(inside), dtype=bool)
    ends[1:] = inside[:-1] & ~inside[1:]
    row_ends = block.starts[1:]
    row_ends = row_ends[row_ends > 0]
    ends[row_ends] |= inside[row_ends - 1]
    return np.flatnonzero(begins), np.flatnonzero(ends)


def word_runs(hashes: np.ndarray, rows: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of `length` words within one row, and the index of its first word."""
    count = len(hashes) - length + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    total = np.zeros(count, dtype=np.uint64)
    for k in range(length):
        total = total * _BASE + hashes[k:k + count]
    at = np.flatnonzero(rows[:count] == rows[length - 1:])
    return mixed(total[at]), at
