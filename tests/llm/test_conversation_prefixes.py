"""The tree of beginnings against a plain tree in memory; the chat turns are made up for the test."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest

from shelfscope.llm import conversation_prefixes as module
from shelfscope.llm.conversation_prefixes import conversation_prefixes

SCHEMA = "conv_id long, turn long, role string, text string, node string, depth int"


def plain_tree(conversations):
    members = {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    children = {node: [c for c in members if len(c) == len(node) + 1 and c[:-1] == node] for node in members}

    def below(node):
        return [node] + [x for child in children[node] for x in below(child)]

    rows = []
    for node, convs in members.items():
        ends = ",".join(map(str, sorted(c for c in convs if len(conversations[c]) == len(node))))
        rows.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children[node]),
                     sum(not children[x] for x in below(node)),
                     sum((len(members[x]) - 1) * len(x[-1][1]) for x in below(node) if x),
                     hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=repr)


def found(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture()
def many_parts(spark):
    """Keeps the parts of the sorted order apart, small as they are."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("seed", range(3))
def test_tree_equals_plain_tree(spark, many_parts, seed):
    pick = random.Random(seed)
    conversations = {i * 3: [(pick.choice("ua"), "x" * pick.randint(0, 2)) for _ in range(pick.randint(0, 5))]
                     for i in range(80)}
    conversations |= {1000 + i: [("u", "x"), ("a", "yy")] for i in range(60)}
    rows = [(c, k, role, text, "clash", 1) for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    turns = spark.createDataFrame(rows, SCHEMA)
    assert found(conversation_prefixes(turns, ids)) == plain_tree(conversations)


@pytest.mark.parametrize("size", [1, 2, 7])
def test_small_blocks_give_the_same_tree(size):
    """Blocks of few rows make nearly every node reach over a border; merged by hand here."""
    pick = random.Random(size)
    conversations = {i: [("u", pick.choice(["", "a", "bb"])) for _ in range(pick.randint(0, 4))] for i in range(40)}
    nodes = {}
    for row in block_rows(conversations, size):
        known = nodes.setdefault(row["node"] or (row["conv_id"], row["depth"]), row | {"n": 0, "c": 0, "l": 0, "s": 0})
        known["conv_id"] = min(known["conv_id"], row["conv_id"])
        for short, name in zip("ncls", ("n_convs", "n_children", "n_leaves", "saved_tokens")):
            known[short] += row[name]
    got = sorted((r["conv_id"], r["depth"], r["n"], r["c"], r["l"], r["s"]) for r in nodes.values())
    assert got == sorted((r[0], r[1], r[3], r[4], r[5], r[6]) for r in plain_tree(conversations))


def block_rows(conversations, size):
    key = lambda turns: "".join(hashlib.md5(repr(t).encode()).hexdigest() for t in turns)
    ordered = sorted(conversations.items(), key=lambda c: (key(c[1]), c[0]))
    rows = module._sorted(pa.array([key(t) for _, t in ordered], pa.string()), np.array([c for c, _ in ordered]),
                          pa.array([[len(x[1]) for x in t] for _, t in ordered], pa.list_(pa.int64())))
    return [r for at in range(0, len(ordered), size)
            for r in module._block_nodes(at, rows.slice(at, min(at + size, len(ordered)))).to_pylist()]


def test_odd_turns(spark):
    rows = [(1, None, None, None), (1, 2, "user", "Hi."), (2, None, "", ""), (2, 1, "user", "Hi."),
            (2, 1, "user", "Hi."), (None, 1, "user", "Nobody's.")]
    turns = spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA)
    expected = plain_tree({1: [("", ""), ("user", "Hi.")], 2: [("", ""), ("user", "Hi."), ("user", "Hi.")]})
    assert found(conversation_prefixes(turns)) == expected


def test_only_conversations_without_turns(spark):
    none = spark.createDataFrame([], SCHEMA)
    ids = spark.createDataFrame([(7,), (5,), (5,), (None,)], "conv_id long")
    assert conversation_prefixes(none).count() == 0
    assert found(conversation_prefixes(none, ids)) == plain_tree({5: [], 7: []})
