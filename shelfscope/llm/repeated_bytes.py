"""Removing bytes covered by a 100-byte string that also starts earlier in the corpus.

All 100-byte strings of the corpus are compared exactly, but only those that
can match meet in one task:

1. Every 100-byte string has an anchor, the least hash of its 40-byte parts.
   Equal strings have equal anchors. Neighbouring strings mostly share theirs
   and form a segment; segments whose anchor occurs once are done.
2. Of segments with equal bytes the first stands for all; every byte of the
   others is covered.
3. The differing segments of an anchor go to one shard, whose suffixes are
   ranked by their first 8, 16, 32, 64 and 100 bytes, each ranking induced from
   the one before. Of the suffixes with equal rank all but the first are covered.
4. An anchor with more segments than a shard holds, such as a phrase that very
   many documents use, is split: each of its 100-byte strings gets a digest, and
   Spark finds the first place of each digest.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm.bit_maps import bit_map, in_map, with_spans
from shelfscope.llm.text_arrays import TextBlock, small_batches, text_blocks, window_hashes
from shelfscope.plans.workspace import save

#: Length of the strings that may not repeat, and of the parts that anchor them.
LENGTH, PART = 100, 40

#: Bytes of segments that are ranked together. An anchor with more is compared string by string.
SHARD_BYTES = 512 << 10

#: The bits of a hash that give way to its place while the least is sought.
_PLACE = np.uint64((1 << 26) - 1)


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of values[i:i + width] for every i that has so many."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def segments(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, anchor, begin and end of every segment: a run of strings that one place anchors, within the block.

    Of equally low parts the leftmost is the anchor, so a string that repeats
    nearby has its anchor elsewhere and lies in another segment.
    """
    if len(block.data) < LENGTH:
        return (np.zeros(0, dtype=np.int64),) * 4
    hashes = window_hashes(block.data, PART)
    ordered = (hashes & ~_PLACE) | (np.arange(len(hashes), dtype=np.uint64) & _PLACE)
    places = sliding_least(ordered, LENGTH - PART + 1) & _PLACE
    whole = np.ones(len(places), dtype=bool)
    for end in block.starts[1:-1].tolist():
        whole[max(end - LENGTH + 1, 0):end] = False
    moved = places[1:] != places[:-1]
    new, last = whole.copy(), whole.copy()
    new[1:] &= moved | ~whole[:-1]
    last[:-1] &= moved | ~whole[1:]
    begin = np.flatnonzero(new)
    # A place counts from the last multiple of 64 MB; it is within the string that it anchors.
    place = begin + (places[begin].astype(np.int64) - begin) % (int(_PLACE) + 1)
    return block.row_of(begin), hashes[place].view(np.int64), begin, np.flatnonzero(last) + LENGTH


def anchor_counts(text: Column) -> Column:
    """The anchor of every segment of a text."""

    @F.arrow_udf("array<long>")
    def found(texts: pa.Array) -> pa.Array:
        lists = [pa.array([], pa.list_(pa.int64()))]
        for block in text_blocks(texts):
            row, anchor, _, _ = segments(block)
            ends = np.searchsorted(row, np.arange(len(block) + 1)).astype(np.int32)
            lists.append(pa.ListArray.from_arrays(ends, anchor))
        return pa.concat_arrays(lists)

    return found(text)


def chosen_segments(text: Column, spark: SparkSession, bits: np.ndarray, with_bytes: bool) -> Column:
    """(anchor, digest, begin, size, content) of the segments whose anchor is in the map.

    Positions count bytes. `content` is null unless asked for.
    """
    shared = spark.sparkContext.broadcast(bits)
    names = ["anchor", "digest", "begin", "size", "content"]
    kind = pa.struct(list(zip(names, [pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.binary()])))

    @F.arrow_udf("array<struct<anchor long, digest binary, begin long, size long, content binary>>")
    def found(texts: pa.Array) -> pa.Array:
        lists = [pa.array([], pa.list_(kind))]
        for block in text_blocks(texts):
            row, anchor, begin, end = segments(block)
            keep = in_map(anchor, shared.value)
            row, anchor, begin, end = row[keep], anchor[keep], begin[keep], end[keep]
            data = block.data.tobytes()
            parts = [data[b:e] for b, e in zip(begin.tolist(), end.tolist())]
            values = [pa.array(anchor, pa.int64()),
                      pa.array([blake2b(p, digest_size=16).digest() for p in parts], pa.binary()),
                      pa.array(begin - block.starts[row], pa.int64()), pa.array(end - begin, pa.int64()),
                      pa.array(parts, pa.binary()) if with_bytes else pa.nulls(len(parts), pa.binary())]
            ends = np.searchsorted(row, np.arange(len(block) + 1)).astype(np.int32)
            lists.append(pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(values, fields=list(kind))))
        return pa.concat_arrays(lists)

    return found(text)


def later_spans(doc: np.ndarray, begin: np.ndarray, contents: list[bytes]) -> Iterator[tuple[int, int, int]]:
    """(segment, begin, end) of the runs of strings that also start earlier in one of the segments."""
    sizes = np.fromiter(map(len, contents), dtype=np.int64, count=len(contents))
    data = b"".join(contents) + bytes(2 * LENGTH)
    size = int(sizes.sum())
    rank = np.ndarray(size + LENGTH, dtype=">u8", buffer=data, strides=(1,)).astype(np.uint64)
    length = 8
    rank = np.unique(rank, return_inverse=True)[1]
    while length < LENGTH:
        step = min(length, LENGTH - length)
        after = np.r_[rank[step:], np.zeros(step, dtype=rank.dtype)]
        rank = np.unique(rank * (int(rank.max()) + 1) + after, return_inverse=True)[1]
        length += step
    segment = np.repeat(np.arange(len(contents)), sizes)
    offset = np.arange(size) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    starts = np.flatnonzero(offset + LENGTH <= sizes[segment])
    segment, offset, rank = segment[starts], offset[starts], rank[starts]
    place = begin[segment] + offset
    order = np.lexsort((place, doc[segment], rank))
    same = np.r_[False, (rank[order][1:] == rank[order][:-1])]
    # Segments of one text may overlap, so the same string can be listed twice at one place.
    moved = np.r_[True, (place[order][1:] != place[order][:-1]) | (doc[segment[order]][1:] != doc[segment[order]][:-1])]
    group = np.cumsum(~same)
    first_moves = np.cumsum(moved)
    base = first_moves[np.flatnonzero(~same)][group - 1]
    later = np.zeros(len(starts), dtype=bool)
    later[order] = first_moves > base
    at = np.flatnonzero(later)
    breaks = np.flatnonzero(np.r_[True, (np.diff(at) > 1) | (np.diff(segment[at]) > 0)]) if len(at) else at
    for first, last in zip(at[breaks], at[np.r_[breaks[1:], len(at)] - 1] if len(at) else at):
        yield int(segment[first]), int(place[first]), int(place[last]) + LENGTH


def _ranked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare segments that arrive by anchor, some megabytes at a time."""
    waiting: list[tuple[int, int | None, int, bytes]] = []
    size = 0

    def compared() -> pa.RecordBatch:
        docs = [doc for _, doc, _, _ in waiting]
        ids = np.array([np.iinfo(np.int64).min if doc is None else doc for doc in docs], dtype=np.int64)
        found = list(later_spans(ids, np.array([b for _, _, b, _ in waiting]), [c for _, _, _, c in waiting]))
        return pa.RecordBatch.from_arrays([
            pa.array([docs[s] for s, _, _ in found], pa.int64()), pa.array([b for _, b, _ in found], pa.int64()),
            pa.array([e for _, _, e in found], pa.int64())], ["doc_id", "begin", "end"])

    for batch in batches:
        for row in zip(*(batch.column(name).to_pylist() for name in ("anchor", "doc_id", "begin", "content"))):
            if size >= SHARD_BYTES and row[0] != waiting[-1][0]:
                yield compared()
                waiting, size = [], 0
            waiting.append(row)
            size += len(row[3])
    if waiting:
        yield compared()


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(string, doc_id, begin) of every 100-byte string of the segments; `string` is a digest."""
    for batch in batches:
        for at in range(0, len(batch), 500):
            part = batch.slice(at, 500)
            contents = part.column("content").to_pylist()
            counts = np.array([len(c) - LENGTH + 1 for c in contents])
            segment = np.repeat(np.arange(len(contents)), counts)
            offset = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            digests = [blake2b(c[i:i + LENGTH], digest_size=16).digest() for c, n in zip(contents, counts) for i in range(n)]
            begin = part.column("begin").to_numpy(zero_copy_only=False)[segment] + offset
            yield pa.RecordBatch.from_arrays([pa.array(digests, pa.binary()), part.column("doc_id").take(pa.array(segment)),
                                              pa.array(begin, pa.int64())], ["string", "doc_id", "begin"])


def later_strings(segments_: DataFrame) -> DataFrame:
    """(doc_id, begin, end) of the 100-byte strings that also start earlier in one of the segments."""
    place = F.struct("doc_id", "begin")
    strings = save(segments_.sparkSession, segments_.select("doc_id", "begin", "content").mapInArrow(
        _strings, "string binary, doc_id long, begin long"), "segment-strings")
    first = save(segments_.sparkSession, strings.groupBy("string").agg(F.min(place).alias("first"), F.max(place).alias("last"))
                 .where("first != last").select("string", "first"), "string-firsts")
    return (strings.join(first, "string").where(place != F.col("first"))
            .select("doc_id", "begin", (F.col("begin") + LENGTH).alias("end")))


def repeated_spans(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """(doc_id, begin, end) of spans whose every 100-byte string also starts earlier; spans may overlap."""
    spark = docs.sparkSession
    small_batches(spark)
    anchors = docs.select(F.explode(anchor_counts(F.col("text"))).alias("anchor"))
    repeated = anchors.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1")
    bits = bit_map(repeated, "anchor")

    def chosen(bits: np.ndarray, with_bytes: bool) -> DataFrame:
        return docs.select("doc_id", F.explode(chosen_segments(F.col("text"), spark, bits, with_bytes))
                           .alias("segment")).select("doc_id", "segment.*")

    found = save(spark, chosen(bits, False).drop("content"), "segments")
    first = save(spark, found.groupBy("digest").agg(
        F.min(F.struct("doc_id", "begin")).alias("first"), F.max(F.struct("doc_id", "begin")).alias("last"),
        F.first("anchor").alias("anchor"), F.first("size").alias("size")), "segment-firsts")
    copies = (found.join(first.where("first != last").select("digest", "first"), "digest")
              .where(F.struct("doc_id", "begin") != F.col("first"))
              .select("doc_id", "begin", (F.col("begin") + F.col("size")).alias("end")))
    contested = save(spark, first.groupBy("anchor").agg(F.count("*").alias("n"), F.sum("size").alias("bytes"))
                     .where("n > 1").select("anchor", "bytes"), "segment-anchors")
    large = F.col("bytes") > shard_bytes

    def differing(anchors: DataFrame) -> DataFrame:
        return (chosen(bit_map(anchors, "anchor"), True)
                .groupBy("anchor", "digest").agg(F.min(F.struct("doc_id", "begin", "content")).alias("one"))
                .select("anchor", "one.*").join(anchors.select("anchor"), "anchor", "left_semi"))

    shards = differing(contested.where(~large)).repartition("anchor").sortWithinPartitions("anchor")
    spans = copies.union(shards.mapInArrow(_ranked, "doc_id long, begin long, end long"))
    return spans.union(later_strings(differing(contested.where(large)))) if contested.where(large).head(1) else spans


def kept_bytes(text: Column, spans: Column) -> Column:
    """(n_removed, n_spans, kept): what is left of each text without its (begin, end) spans."""

    @F.arrow_udf("struct<n_removed long, n_spans long, kept binary>")
    def cut(texts: pa.Array, lists: pa.Array) -> pa.Array:
        rows = []
        for text_, own in zip(texts.fill_null("").to_pylist(), lists):
            data, left, at, count = text_.encode(), [], 0, 0
            if own.is_valid:
                for begin, end in sorted(zip(own.values.field("begin").to_pylist(), own.values.field("end").to_pylist())):
                    if begin > at or not count:
                        left.append(data[at:begin])
                        count += 1
                    at = max(at, end)
            kept = b"".join([*left, data[at:]])
            rows.append({"n_removed": len(data) - len(kept), "n_spans": count, "kept": kept})
        return pa.array(rows, pa.struct([("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]))

    return cut(text, spans)


def remove_repeated_bytes(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) of every document; `kept` may cut a character.

    Earlier means a smaller doc_id, then an earlier start; a null doc_id comes
    first. Rows that share a doc_id count as one document, equal positions in
    them as one place. A null text is empty.
    """
    spans = (repeated_spans(docs).groupBy("doc_id", "begin").agg(F.max("end").alias("end"))
             .groupBy("doc_id").agg(F.collect_list(F.struct("begin", "end")).alias("spans")))
    return (with_spans(docs, spans)
            .select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                    kept_bytes(F.col("text"), F.col("spans")).alias("cut"))
            .select("doc_id", "n_bytes", "cut.*"))


def documents_without_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each row of the documents table repeats, and a hash of what is left."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return remove_repeated_bytes(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
