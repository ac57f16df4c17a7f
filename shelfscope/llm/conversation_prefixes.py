"""The tree of all beginnings that conversations share.

Every distinct sequence of first turns is a node; its members are the
conversations that start with it. Conversations are sorted by their turns, so a
node's members follow each other. In every block of the sorted order, numpy
builds sparse tables over the lengths that neighbours have in common. Each
candidate beginning then binary-searches the table for its left and right extent
on its own, which gives the node's members as an interval; sums and minima over
an interval come from running sums and a second table. Nodes that reach over a
block's border are merged by Spark.

Only a digest and the length of each turn are shuffled, never its text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.plans.workspace import save

#: Conversations that one set of sparse tables covers.
BLOCK_ROWS = 1 << 14

_DIGEST = 32  # hexadecimal digits of a turn's MD5 digest

#: Positions of the rows that stand for the neighbouring parts.
_BEFORE, _AFTER = -1, (1 << 63) - 1

_SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_NODES = pa.schema([
    ("block", pa.int64()), ("node", pa.string()), ("parent", pa.string()), ("conv_id", pa.int64()),
    ("depth", pa.int64()), ("parent_conv_id", pa.int64()), *[(name, pa.int64()) for name in _SUMS],
    ("ends_sha256", pa.string()), ("ends", pa.string())])
_NODE_COLUMNS = ("block long, node string, parent string, conv_id long, depth long, parent_conv_id long, "
                 "n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string, ends string")
_NO_ENDS = hashlib.sha256(b"").hexdigest()


class RangeTable:
    """Minima over all runs of 1, 2, 4, 8 ... values."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while (width := 1 << len(self.levels)) <= len(values):
            below = self.levels[-1]
            self.levels.append(np.minimum(below[:-width // 2], below[width // 2:]))

    def least(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The minimum of values[first..last], both included."""
        level = np.log2(last - first + 1).astype(np.int64)
        found = np.empty(len(first), dtype=np.int64)
        for k, minima in enumerate(self.levels):
            at = np.flatnonzero(level == k)
            found[at] = np.minimum(minima[first[at]], minima[last[at] - (1 << k) + 1])
        return found

    def right_extent(self, start: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The last place up to which all values after `start` are `least` or more."""
        end = start.copy()
        for k in range(len(self.levels) - 1, -1, -1):
            at = np.flatnonzero(end + 1 < len(self.levels[k]))
            at = at[self.levels[k][end[at] + 1] >= least[at]]
            end[at] += 1 << k
        return end

    def left_extent(self, start: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The first place after which all values up to `start` are `least` or more."""
        begin = start.copy()
        for k in range(len(self.levels) - 1, -1, -1):
            at = np.flatnonzero(begin + 1 >= 1 << k)
            at = at[self.levels[k][begin[at] + 1 - (1 << k)] >= least[at]]
            begin[at] -= 1 << k
        return begin


@dataclass
class Sorted:
    """Neighbouring conversations of the sorted order.

    `common` and `following` count the turns in common with the conversation
    before and after, -1 where there is none. `texts[starts[i] + d]` is the
    length of the first d texts of conversation i.
    """

    ids: np.ndarray
    keys: pa.Array
    lengths: np.ndarray
    common: np.ndarray
    following: np.ndarray
    starts: np.ndarray
    texts: np.ndarray

    def slice(self, first: int, last: int) -> Sorted:
        rows = slice(first, last)
        return Sorted(self.ids[rows], self.keys[rows], self.lengths[rows], self.common[rows], self.following[rows],
                      self.starts[rows], self.texts)


def _sorted(keys: pa.Array, ids: np.ndarray, sizes: pa.Array) -> Sorted:
    """Compare neighbours turn by turn; all turns of the rows at once."""
    lengths = sizes.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    starts = np.cumsum(lengths) - lengths
    digests = np.frombuffer("".join(keys.to_pylist()).encode(), dtype=np.uint64).reshape(-1, _DIGEST // 8)
    row = np.repeat(np.arange(len(ids)), lengths)
    depth = np.arange(len(row)) - starts[row]
    differs = (row == 0) | (depth >= lengths[row - 1])
    before = np.where(differs, 0, starts[row - 1] + depth)
    differs |= (digests != digests[before]).any(axis=1)
    common = lengths.copy()
    np.minimum.at(common, row[differs], depth[differs])
    common[:1] = -1
    texts = np.zeros(len(row) + len(ids), dtype=np.int64)
    texts[np.arange(len(row)) + row + 1] = sizes.flatten().to_numpy(zero_copy_only=False)
    texts = np.cumsum(texts)
    starts += np.arange(len(ids))
    texts -= np.repeat(texts[starts], lengths + 1)
    return Sorted(ids, keys, lengths, common, np.append(common[1:], -1), starts, texts)


def _names(key: str, depth: int) -> list[str]:
    """What the first 0, 1 ... `depth` turns are called in every block."""
    name, names = hashlib.sha256(), []
    for d in range(depth + 1):
        names.append(name.hexdigest())
        name.update(key[d * _DIGEST:(d + 1) * _DIGEST].encode())
    return names


def _block_nodes(block: int, rows: Sorted) -> pa.Table:
    """The nodes among some neighbouring conversations, with what these add to each node's sums."""
    ids, lengths, common, following = rows.ids, rows.lengths, rows.common, rows.following
    final = len(ids) - 1

    def text_before(row: np.ndarray, depth: np.ndarray) -> np.ndarray:
        return rows.texts[rows.starts[row] + np.maximum(depth, 0)]

    # Candidates: each row brings the beginnings that the row before it doesn't have.
    within = common.copy()
    within[0] = -1
    shared_turns, smallest = RangeTable(within), RangeTable(ids)
    fresh = lengths - within
    first_node = np.cumsum(fresh) - fresh
    row = np.repeat(np.arange(len(ids)), fresh)
    depth = np.arange(len(row)) - first_node[row] + within[row] + 1
    last = shared_turns.right_extent(row, depth)
    continued = depth <= common[row]
    is_open = continued | ((last == final) & (depth <= following[-1]))

    above = np.maximum(depth - 1, 0)
    top, bottom = shared_turns.left_extent(row, above), shared_turns.right_extent(row, above)
    open_parent = ((top == 0) & (above <= common[0])) | ((bottom == final) & (above <= following[-1]))

    # A text that the conversation before has too is saved, in every node above it.
    saved = np.append(0, np.cumsum(text_before(np.arange(len(ids)), common)))
    repeats = last - row + continued
    saved_tokens = saved[last + 1] - saved[row + 1 - continued] - repeats * text_before(row, depth - 1)
    leaves = np.append(0, np.cumsum(following < lengths))

    # A row that leaves the path of the one before it is one more child of the node where they part.
    child = np.flatnonzero((within >= 0) & (lengths > within))
    parting = shared_turns.left_extent(child, within[child])
    children = np.bincount(first_node[parting] + within[child] - within[parting] - 1, minlength=len(row))
    children += (lengths[row] > depth) & (depth >= common[row])

    # Conversations that end at a node are its first members, in order of their ids.
    ending = np.flatnonzero(depth == lengths[row])
    last_end = RangeTable(np.where(lengths == within, lengths, -1)).right_extent(row[ending], depth[ending])
    ends, digests, texts = [None] * len(row), [_NO_ENDS] * len(row), list(map(str, ids.tolist()))
    for node, begin, end in zip(ending.tolist(), row[ending].tolist(), last_end.tolist()):
        joined = ",".join(texts[begin:end + 1])
        if is_open[node]:
            ends[node] = joined
        else:
            digests[node] = hashlib.sha256(joined.encode()).hexdigest()

    # Other blocks may have part of an open node, so it and its children get its name.
    names, parents = [None] * len(row), [None] * len(row)
    open_nodes = np.flatnonzero(is_open | (open_parent & (depth > 0)))
    deepest = np.zeros(len(ids), dtype=np.int64)
    np.maximum.at(deepest, row[open_nodes], depth[open_nodes])
    named, known = -1, []
    for node, at, d in zip(open_nodes.tolist(), row[open_nodes].tolist(), depth[open_nodes].tolist()):
        if at != named:
            named, known = at, _names(rows.keys[at].as_py(), int(deepest[at]))
        names[node] = known[d] if is_open[node] else None
        parents[node] = known[d - 1] if d else None

    parent_id = pa.array(smallest.least(top, bottom), mask=open_parent | (depth == 0))
    columns = [np.full(len(row), block), names, parents, smallest.least(row, last), depth, parent_id, last - row + 1,
               children, leaves[last + 1] - leaves[row], saved_tokens, digests, ends]
    return pa.Table.from_arrays([pa.array(c, t) if not isinstance(c, pa.Array) else c
                                 for c, t in zip(columns, _NODES.types)], schema=_NODES)


def _part_nodes(part: pa.Table) -> pa.Table:
    """The nodes of one part of the sorted order, block by block."""
    part = part.sort_by("position").combine_chunks()
    position = part["position"].to_numpy()
    rows = _sorted(part["key"].combine_chunks(), part["conv_id"].fill_null(0).to_numpy(), part["sizes"].combine_chunks())
    first, last = int(position[0] == _BEFORE), len(position) - int(position[-1] == _AFTER)
    return pa.concat_tables([_block_nodes(int(position[at]), rows.slice(at, min(at + BLOCK_ROWS, last)))
                             for at in range(first, last, BLOCK_ROWS)])


def _digests_of_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 digest for each node's ids, which come in order and in pieces."""
    open_node, digest = None, hashlib.sha256()
    for batch in batches:
        done: list[tuple] = []
        for node, ends in zip(batch["node"].to_pylist(), batch["ends"].to_pylist()):
            if node != open_node:
                done.append((open_node, digest.hexdigest()))
                open_node, digest = node, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(ends.encode())
        yield _digest_batch(done)
    yield _digest_batch([(open_node, digest.hexdigest())])


def _digest_batch(rows: list[tuple]) -> pa.RecordBatch:
    rows = [row for row in rows if row[0] is not None]
    return pa.RecordBatch.from_arrays([pa.array([row[k] for row in rows], pa.string()) for k in (0, 1)],
                                      ["node", "ends_sha256"])


def sorted_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(key, conv_id, sizes) of all conversations, written in order of `key`, a digest of each turn in a row."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text))
    rows = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", F.struct(F.col("turn").cast("long").alias("turn"), digest.alias("digest"),
                            F.char_length(text).cast("long").alias("size")).alias("t"))
    if conversations is not None:
        named = conversations.select("conv_id").where(F.col("conv_id").isNotNull()).distinct()
        rows = rows.unionByName(named, allowMissingColumns=True)
    listed = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t")).select(
        F.array_join("t.digest", "").alias("key"), "conv_id", F.col("t.size").alias("sizes"))
    ordered = (listed.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id")
               .select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("position")))
    return save(turns.sparkSession, ordered, "sorted_conversations")


def conversation_prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct sequence of first turns, and what its conversations have in common.

    `turns` has conv_id, turn, role and text; other columns are ignored.
    `conversations` names more conv_ids, which may have no turns. Returns one row
    for each node: conv_id (the smallest member's), depth (turns; 0 for the root),
    parent_conv_id (null for the root), n_convs (members), n_children, n_leaves
    (nodes without children from here down), saved_tokens (characters that need
    no second copy if members share their beginnings, from here down) and
    ends_sha256 (digest of the ids of the conversations that end here).

    Turns are ordered by number, nulls first; turns of one number by a digest of
    their content. A null role or text counts as empty, repeated rows as turns of
    their own. Turns without a conv_id belong to no conversation. An empty table
    has no nodes.
    """
    spark = turns.sparkSession
    rows = sorted_conversations(turns, conversations)

    # Each part also gets the last conversation of the part before and the first of the next.
    order = Window.orderBy("part")  # one row for each partition of the sort
    edges = rows.groupBy("part").agg(
        F.min_by(F.struct("key", "sizes"), "position").alias("head"),
        F.max_by(F.struct("key", "sizes"), "position").alias("tail"))
    edges = edges.select("part", F.lag("tail").over(order).alias("before"), F.lead("head").over(order).alias("after"))
    edges = edges.select("part", F.explode(F.array(
        F.struct(F.col("before").alias("row"), F.lit(_BEFORE).alias("position")),
        F.struct(F.col("after").alias("row"), F.lit(_AFTER).alias("position")))).alias("edge"))
    edges = edges.where("edge.row IS NOT NULL").select(
        "edge.row.key", F.lit(None).cast("long").alias("conv_id"), "edge.row.sizes", "part", "edge.position")
    found = save(spark, rows.unionByName(edges).groupBy("part").applyInArrow(_part_nodes, _NODE_COLUMNS),
                 "conversation_nodes")

    columns = ["conv_id", "depth", "parent_conv_id", *_SUMS, "ends_sha256"]
    parts = found.where(F.col("node").isNotNull())
    merged = save(spark, parts.groupBy("node").agg(
        F.max("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"),
        *[F.sum(c).alias(c) for c in _SUMS]), "open_conversation_nodes")
    ends = (parts.where(F.col("ends").isNotNull()).select("node", "block", "ends")
            .repartition("node").sortWithinPartitions("node", "block")
            .mapInArrow(_digests_of_ends, "node string, ends_sha256 string"))
    known = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    open_nodes = (merged.join(known, "parent", "left").join(ends, "node", "left")
                  .withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(_NO_ENDS))))

    # A block's own rows of its open nodes lead its other nodes to their parents, so that no key is hot.
    closed = found.where(F.col("node").isNull())
    by_block = parts.select("block", F.col("node").alias("parent")).join(known, "parent")
    below = closed.where(F.col("parent").isNotNull()).drop("parent_conv_id").join(by_block, ["block", "parent"])
    return (closed.where(F.col("parent").isNull()).select(*columns)
            .unionByName(below.select(*columns)).unionByName(open_nodes.select(*columns)))
