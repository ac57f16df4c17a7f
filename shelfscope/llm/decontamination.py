"""Finding benchmark items inside training texts, even when a few characters differ.

An item of m bytes that a text repeats with at most e edits shares at least
m + 1 - q - q*e of its q-grams with the text, all close to one diagonal (text
position minus item position). Each text's shared q-grams are counted in
overlapping bands of diagonals, bands that reach the bound are kept, and a
banded alignment decides. Items shorter than a q-gram must occur exactly, as
whole words. Lengths and edits count UTF-8 bytes; case of ASCII letters and
kinds of white space don't matter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm.text_arrays import LOWER, SEPARATOR, TextBlock, text_blocks
from shelfscope.plans.workspace import save

#: Bytes in a q-gram, and the edits allowed for each byte of an item.
GRAM, EDIT_RATE = 10, 0.08

#: Benchmark text that is sent to the tasks at once; a larger benchmark is searched in several blocks.
BLOCK_BYTES = 8 << 20

#: Alignments computed together.
_AT_ONCE = 256

_PLAIN = LOWER.copy()
_PLAIN[SEPARATOR] = 0x20

_MIX = np.uint64(0x9E3779B97F4A7C15)

#: Bytes of letters and digits; bytes beyond ASCII count as letters.
_WORDY = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])

#: The first bytes of punctuation beyond ASCII, such as curly quotes, and its length.
_MARKS = ((b"\xe2\x80", 3), (b"\xe2\x81", 3), (b"\xe3\x80", 3), (b"\xc2", 2))


@dataclass(frozen=True)
class ItemIndex:
    """Items as flat bytes, their edit budgets, and where each q-gram occurs in them.

    Occurrences of `keys[k]` are `items[first[k]:first[k + 1]]` at `positions[...]`.
    `maybe` tells quickly that a q-gram occurs in no item. Items shorter than a
    q-gram are in `ids` after all others, and only `short` has their bytes.
    """

    ids: np.ndarray
    data: np.ndarray
    starts: np.ndarray
    budgets: np.ndarray
    keys: np.ndarray
    first: np.ndarray
    items: np.ndarray
    positions: np.ndarray
    maybe: np.ndarray
    short: list[bytes]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.starts)


def gram_keys(data: np.ndarray) -> np.ndarray:
    """A 64-bit key of the q-gram that begins at each byte."""
    padded = np.concatenate([_PLAIN[data], np.zeros(GRAM, dtype=np.uint8)])
    head = np.ndarray(len(data), dtype="<u8", buffer=padded, strides=(1,))
    tail = np.ndarray(len(data), dtype="<u8", buffer=padded, offset=GRAM - 8, strides=(1,))
    return head * _MIX + tail


def _slots(keys: np.ndarray, size: int) -> np.ndarray:
    return (keys * _MIX) >> np.uint64(64 - (size.bit_length() - 1))


def index_items(items: list[tuple[int, str]], edit_rate: float = EDIT_RATE) -> ItemIndex:
    """Index (item_id, text) pairs; items without a word are left out."""
    cleaned = [(i, " ".join(t.split()).encode()) for i, t in items]
    encoded = [(i, t) for i, t in cleaned if len(t) >= GRAM]
    short = [(i, t) for i, t in cleaned if 0 < len(t) < GRAM]
    lengths = np.array([len(t) for _, t in encoded], dtype=np.int64)
    starts = np.r_[0, np.cumsum(lengths)].astype(np.int64)
    data = np.frombuffer(b"".join(t for _, t in encoded), dtype=np.uint8)
    item = np.repeat(np.arange(len(encoded)), lengths)
    position = np.arange(len(data)) - starts[item]
    whole = position + GRAM <= lengths[item]
    keys, item, position = gram_keys(data)[whole], item[whole], position[whole]
    order = np.argsort(keys, kind="stable")
    keys, first = np.unique(keys[order], return_index=True)
    maybe = np.zeros(1 << max(16, (16 * len(keys)).bit_length()), dtype=bool)
    maybe[_slots(keys, len(maybe))] = True
    budgets = np.minimum((lengths * edit_rate).astype(np.int64), (lengths - GRAM) // GRAM)
    return ItemIndex(np.array([i for i, _ in encoded + short], dtype=np.int64), _PLAIN[data], starts, budgets, keys,
                     np.r_[first, len(item)].astype(np.int64), item[order], position[order], maybe,
                     [_PLAIN[np.frombuffer(t, dtype=np.uint8)].tobytes() for _, t in short])


def candidate_bands(block: TextBlock, index: ItemIndex) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, item and lowest diagonal of each band with enough shared q-grams."""
    none = np.zeros(0, dtype=np.int64)
    keys = gram_keys(block.data)
    at = np.flatnonzero(index.maybe[_slots(keys, len(index.maybe))])
    place = np.minimum(np.searchsorted(index.keys, keys[at]), len(index.keys) - 1)
    met = index.keys[place] == keys[at]
    at, place = at[met], place[met]
    row = block.row_of(at)
    inside = at + GRAM <= block.starts[row + 1]
    at, place, row = at[inside], place[inside], row[inside]
    if not len(at):
        return none, none, none
    times = index.first[place + 1] - index.first[place]
    posting = np.repeat(index.first[place] - np.cumsum(times) + times, times) + np.arange(times.sum())
    item, row = index.items[posting], np.repeat(row, times)
    diagonal = np.repeat(at, times) - block.starts[row] - index.positions[posting]
    width = 2 * index.budgets[item] + 1
    band = diagonal // width
    lowest = band.min()
    span = band.max() - lowest + 2
    found, counts = np.unique((row * len(index.ids) + item) * span + band - lowest, return_counts=True)
    # A band and its right neighbour make one wide band; these overlap, so any true match lies within one.
    follows = np.r_[found[1:] == found[:-1] + 1, False]
    counts = counts + np.where(follows, np.r_[counts[1:], 0], 0)
    item = found // span % len(index.ids)
    enough = counts >= index.lengths[item] + 1 - GRAM - GRAM * index.budgets[item]
    found, item = found[enough], item[enough]
    return found // span // len(index.ids), item, (found % span + lowest) * (2 * index.budgets[item] + 1)


def fewest_edits(block: TextBlock, index: ItemIndex, row: np.ndarray, item: np.ndarray,
                 diagonal: np.ndarray) -> np.ndarray:
    """The edits between each item and the part of its text that it matches best around its band.

    Edits near an item's start or end can move that part out of the band, by the item's budget at most.
    """
    lengths = index.lengths[item]
    diagonal = diagonal - index.budgets[item]
    width = int(6 * index.budgets[item].max() + 2)
    column = np.arange(width)
    costs = np.zeros((len(item), width), dtype=np.int32)
    best = np.full(len(item), np.iinfo(np.int32).max)
    first, last = block.starts[row], block.starts[row + 1]
    for step in range(int(lengths.max())):
        at = (first + diagonal + step)[:, None] + column
        inside = (at >= first[:, None]) & (at < last[:, None])
        letters = np.where(inside, _PLAIN[block.data[np.clip(at, 0, len(block.data) - 1)]], 0)
        wanted = index.data[np.minimum(index.starts[item] + step, len(index.data) - 1)]
        matched = costs + (letters != wanted[:, None])
        matched[:, :-1] = np.minimum(matched[:, :-1], costs[:, 1:] + 1)
        costs = np.minimum.accumulate(matched - column, axis=1) + column
        done = lengths == step + 1
        best[done] = costs[done].min(axis=1)
    return best


def with_single_blanks(block: TextBlock) -> TextBlock:
    """The block with one blank for each run of white space, as in the items."""
    blank = SEPARATOR[block.data]
    kept = np.ones(len(block.data) + 1, dtype=bool)
    kept[1:-1] = ~(blank[1:] & blank[:-1])
    starts = np.append(0, np.cumsum(kept[:-1]))[block.starts]
    return TextBlock(block.first, block.last, _PLAIN[block.data[kept[:-1]]], starts)


def short_leaks(block: TextBlock, index: ItemIndex) -> set[tuple[int, int]]:
    """(row, item) of the items shorter than a q-gram that a text has as whole words."""
    if not index.short or not len(block.data):
        return set()
    data, starts = block.data, block.starts
    wordy, whole = _WORDY[data], data.tobytes()
    for mark, size in _MARKS:
        at = np.flatnonzero(data == mark[0])
        if len(mark) > 1:
            at = at[data[np.minimum(at + 1, len(data) - 1)] == mark[1]]
        for k in range(size):
            wordy[np.minimum(at + k, len(data) - 1)] = False
    wanted: dict[int, dict[bytes, list[int]]] = {}
    for item, text in enumerate(index.short, len(index.ids) - len(index.short)):
        wanted.setdefault(len(text), {}).setdefault(text, []).append(item)
    edge = np.r_[True, ~(wordy[1:] & wordy[:-1]), True]
    edge[starts] = True
    found = set()
    for size, items in wanted.items():
        at = np.flatnonzero(edge[:-size] & edge[size:])
        firsts = np.zeros(256, dtype=bool)
        firsts[[text[0] for text in items]] = True
        at = at[firsts[data[at]]]
        row = np.searchsorted(starts, at, side="right") - 1
        inside = at + size <= starts[row + 1]
        for r, a in zip(row[inside].tolist(), at[inside].tolist()):
            found.update((r, item) for item in items.get(whole[a:a + size], ()))
    return found


def leaks_in_block(block: TextBlock, index: ItemIndex) -> dict[tuple[int, int], int]:
    """(row, item) of each leak, with its number of edits."""
    block = with_single_blanks(block)
    found = dict.fromkeys(short_leaks(block, index), 0)
    row, item, diagonal = candidate_bands(block, index)
    order = np.argsort(index.lengths[item], kind="stable")
    for start in range(0, len(order), _AT_ONCE):
        part = order[start:start + _AT_ONCE]
        edits = fewest_edits(block, index, row[part], item[part], diagonal[part])
        for r, i, e, most in zip(row[part].tolist(), item[part].tolist(), edits.tolist(),
                                 index.budgets[item[part]].tolist()):
            if e <= most:
                found[r, i] = min(e, found.get((r, i), e))
    return found


def leaked_items(text: Column, spark: SparkSession, index: ItemIndex) -> Column:
    """The items found in each text as an array of (item_id, edits); empty for null texts."""
    shared = spark.sparkContext.broadcast(index)
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("edits", pa.int32())]))

    @F.arrow_udf("array<struct<item_id long, edits int>>")
    def found(texts: pa.Array) -> pa.Array:
        rows: list[list[dict]] = [[] for _ in range(len(texts))]
        if len(shared.value.ids):
            for block in text_blocks(texts):
                for (row, item), edits in sorted(leaks_in_block(block, shared.value).items()):
                    rows[block.first + row].append({"item_id": int(shared.value.ids[item]), "edits": edits})
        return pa.array(rows, kind)

    return found(text)


def benchmark_indexes(benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> Iterator[ItemIndex]:
    """The benchmark in blocks of about `block_bytes`, so that a task and the driver hold no more at once.

    Items with a null id or text are skipped; repeated items stay.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").dropna()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-total // block_bytes))
    for block in range(blocks):
        mine = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text")
        yield index_items([tuple(r) for r in mine.toLocalIterator()])


def find_leaks(docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(doc_id, item_id, edits) for every benchmark item that a document contains.

    Documents without a leak have no row. Repeated documents are reported each,
    repeated items once for each row of the benchmark. Each block of the
    benchmark is searched by tasks of its own.
    """
    found = [docs.select("doc_id", F.explode(leaked_items(F.col("text"), docs.sparkSession, index)).alias("leak"))
             .select("doc_id", "leak.item_id", "leak.edits") for index in benchmark_indexes(benchmark, block_bytes)]
    return reduce(DataFrame.union, found)


def drop_leaking(docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns.

    What one block of the benchmark leaves is written before the next is searched.
    """
    left = None
    for index in benchmark_indexes(benchmark, block_bytes):
        docs = docs if left is None else save(docs.sparkSession, left, "documents-without-leaks")
        left = docs.where(F.size(leaked_items(F.col("text"), docs.sparkSession, index)) == 0)
    return left


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that occur in the documents table."""
    return find_leaks(spark.read.parquet(f"{folder}/documents.parquet"),
                      spark.read.parquet(f"{folder}/benchmark.parquet"))
