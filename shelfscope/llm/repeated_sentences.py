"""Removing sentences that repeat what an earlier document says.

Texts are cut into short pieces: at every sentence, at every capitalised word,
and, where neither comes for 8 words, at the word with the least hash. What
cuts a passage thus lies within it, and wherever the passage is pasted it is cut
alike, but for its edges. Every run of pieces that reaches 20 words is hashed.
Of the runs with one hash the first, by doc_id and position, stays; what any
other covers is removed. Any 50 words in a row hold a whole run.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm.bit_maps import bit_map, in_map, with_spans
from shelfscope.llm.text_arrays import LOWER, SEPARATOR, TextBlock, prefix_hashes, span_hashes, text_blocks, word_spans
from shelfscope.plans.workspace import save

#: Fewest words in a run, and most in a piece. A passage of RUN_WORDS + 4 * PIECE_WORDS - 2 words holds a run.
RUN_WORDS, PIECE_WORDS = 20, 8

_PLAIN = LOWER.copy()
_PLAIN[SEPARATOR] = 0x20

_STOP = np.zeros(256, dtype=bool)
_STOP[list(b".!?")] = True


def piece_starts(block: TextBlock, begins: np.ndarray, ends: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """The indexes of the words that begin a piece; `sums` are the block's prefix hashes."""
    data, row = block.data, block.row_of(begins)
    following = np.where(begins + 1 < ends, data[np.minimum(begins + 1, len(data) - 1)], 0)
    capital = (data[begins] >= 65) & (data[begins] <= 90) & (following >= 97) & (following <= 122)
    capital |= (data[begins] == 0xC3) & (following >= 0x80) & (following <= 0x9E)
    breaks = np.r_[0, np.cumsum(data == 0x0A)]
    first = np.ones(len(begins), dtype=bool)
    first[1:] = (row[1:] != row[:-1]) | _STOP[data[ends[:-1] - 1]] | (breaks[begins[1:]] > breaks[ends[:-1]])
    first |= capital
    windows = len(begins) - PIECE_WORDS + 1
    if windows > 0:
        # Starts count as the least, so only windows without one add a cut.
        order = np.where(first, np.uint64(0), span_hashes(sums, begins, ends) | np.uint64(1))
        least, at = order[:windows].copy(), np.arange(windows)
        for k in range(1, PIECE_WORDS):
            lower = order[k:k + windows] < least
            least[lower] = order[k:k + windows][lower]
            at[lower] = np.flatnonzero(lower) + k
        first[at] = True
    return np.flatnonzero(first)


def sentence_runs(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, hash, begin and end of every run; a run reaches up to the piece that follows it."""
    begins, ends = word_spans(block)
    if not len(begins):
        return (np.zeros(0, dtype=np.int64),) * 4
    sums = prefix_hashes(_PLAIN[block.data])
    starts = piece_starts(block, begins, ends, sums)
    stops = np.r_[starts[1:], len(begins)]
    # The shortest run from each start and the shortest to each stop: together they cover a passage up to both its ends.
    count = len(starts)
    onward, back = np.searchsorted(stops, starts + RUN_WORDS), np.searchsorted(starts, stops - RUN_WORDS, side="right") - 1
    runs = np.unique(np.r_[(np.arange(count) * count + onward)[onward < count], (back * count + np.arange(count))[back >= 0]])
    first, last = runs // count, runs % count
    row = block.row_of(begins[starts])
    inside = row[first] == row[last]
    first, last = first[inside], last[inside]
    begin, end = begins[starts[first]], ends[stops[last] - 1]
    following = np.minimum(last + 1, len(starts) - 1)
    up_to = np.where((last + 1 < len(starts)) & (row[following] == row[first]), begins[starts[following]],
                     block.starts[row[first] + 1])
    hashes = span_hashes(sums, begin, end)
    return row[first], hashes.view(np.int64), begin - block.starts[row[first]], up_to - block.starts[row[first]]


def run_hashes(text: Column) -> Column:
    """The low 40 bits of the hash of every run of a text: enough to set a bit map, and less to shuffle."""

    @F.arrow_udf("array<long>")
    def found(texts: pa.Array) -> pa.Array:
        lists = []
        for block in text_blocks(texts):
            row, hashes, _, _ = sentence_runs(block)
            ends = np.searchsorted(row, np.arange(len(block) + 1)).astype(np.int32)
            lists.append(pa.ListArray.from_arrays(ends, hashes & ((1 << 40) - 1)))
        return pa.concat_arrays(lists) if lists else pa.array([], pa.list_(pa.int64()))

    return found(text)


def likely_repeats(text: Column, spark: SparkSession, bits: np.ndarray) -> Column:
    """(hash, begin, end) of the runs whose hash is in the map; positions count bytes."""
    shared = spark.sparkContext.broadcast(bits)

    @F.arrow_udf("array<struct<hash long, begin long, end long>>")
    def found(texts: pa.Array) -> pa.Array:
        lists = []
        for block in text_blocks(texts):
            row, *run = sentence_runs(block)
            keep = in_map(run[0], shared.value)
            ends = np.searchsorted(row[keep], np.arange(len(block) + 1)).astype(np.int32)
            lists.append(pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(
                [pa.array(x[keep], pa.int64()) for x in run], ["hash", "begin", "end"])))
        return pa.concat_arrays(lists) if lists else pa.array([], pa.list_(pa.struct(
            [("hash", pa.int64()), ("begin", pa.int64()), ("end", pa.int64())])))

    return found(text)


def without_spans(text: Column, spans: Column) -> Column:
    """(text, n_removed): each text without the bytes that its (begin, end) spans cover, and their number."""

    @F.arrow_udf("struct<text string, n_removed long>")
    def cleaned(texts: pa.Array, lists: pa.Array) -> pa.Array:
        kept, removed = texts.to_pylist(), [0] * len(texts)
        for row in np.flatnonzero(lists.is_valid().to_numpy(zero_copy_only=False)).tolist():
            data, left, at = (kept[row] or "").encode(), [], 0
            for span in sorted(lists[row].as_py(), key=lambda s: s["begin"]):
                left.append(data[at:max(at, span["begin"])])
                at = max(at, span["end"])
            rest = b"".join([*left, data[at:]])
            kept[row], removed[row] = rest.decode(), len(data) - len(rest)
        return pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(removed, pa.int64())],
                                          ["text", "n_removed"])

    return cleaned(text, spans)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, text) of every document, with repeated sentences removed from `text`.

    A null text stays null; a text of fewer than 20 words stays whole. Rows
    that share a doc_id count as the same document, and their equal positions
    as one occurrence; a null doc_id comes before all others.
    """
    spark = docs.sparkSession
    repeated = (docs.select(F.explode(run_hashes(F.col("text"))).alias("hash"))
                .groupBy("hash").agg(F.count("*").alias("n")).where("n > 1"))
    runs = (docs.select("doc_id", F.explode(likely_repeats(F.col("text"), spark, bit_map(repeated, "hash"))).alias("run"))
            .select("run.*", F.struct("doc_id", "run.begin").alias("place")))
    # Read back from a table, the join can split what many copies of one text pile up on a hash.
    first = save(spark, runs.groupBy("hash").agg(F.min("place").alias("first"), F.max("place").alias("last"))
                 .where("first != last").select("hash", "first"), "sentence-runs")
    later = runs.join(first, "hash").where("place != first").select("place.doc_id", "begin", "end")
    # Runs overlap; keeping each begin's farthest end leaves at most one row per piece.
    spans = (later.groupBy("doc_id", "begin").agg(F.max("end").alias("end"))
             .groupBy("doc_id").agg(F.collect_list(F.struct("begin", "end")).alias("spans")))
    return (with_spans(docs, spans)
            .select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                    without_spans(F.col("text"), F.col("spans")).alias("cleaned"))
            .select("doc_id", "n_bytes", "cleaned.n_removed", "cleaned.text"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table without sentences that repeat across or within documents."""
    return remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
