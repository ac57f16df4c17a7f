"""Repairs against a search over all edits; the chat turns are made up for the test."""

import heapq
import itertools
import re

import pyarrow as pa

from shelfscope.llm.conversation_repair import repaired_conversations, signature_repairs

SCHEMA = "conv_id long, turn long, role string, text string, signature string, cost int"
GOOD = re.compile(r"(s?(ua)+)?")


def cheapest(signature):
    """The first complete repair in order of cost, then of its edits."""
    heap, seen = [(0, "", 0, "")], set()
    while True:
        cost, audit, at, roles = heapq.heappop(heap)
        if at == len(signature) and GOOD.fullmatch(roles):
            return cost, audit
        if (at, roles[-1:], audit) in seen or not re.fullmatch(r"s?(ua)*u?", roles):
            continue
        seen.add((at, roles[-1:], audit))
        for role in "ua":
            heapq.heappush(heap, (cost + 3, audit + "I", at, roles + role))
        if at < len(signature):
            letter = signature[at]
            heapq.heappush(heap, (cost + 4, audit + "D", at + 1, roles))
            if letter != "x":
                extra = 3 * letter.isupper()
                heapq.heappush(heap, (cost + extra, audit + "K", at + 1, roles + letter.lower()))
                for role in "ua":
                    heapq.heappush(heap, (cost + 3 + extra, audit + "R", at + 1, roles + role))


def repairs(signatures):
    ordered = sorted(signatures, key=lambda s: s[::-1])
    batch = pa.RecordBatch.from_arrays([pa.array(ordered, pa.string())], ["signature"])
    return {r["signature"]: r for out in signature_repairs(iter([batch])) for r in out.to_pylist()}


def test_repairs_are_the_cheapest():
    signatures = ["".join(s) for n in range(4) for s in itertools.product("suaoxSUAO", repeat=n)]
    signatures += ["".join(s) for s in itertools.product("suax", repeat=5)]
    found = repairs(signatures)
    for signature in signatures:
        assert (found[signature]["cost"], found[signature]["audit"]) == cheapest(signature), signature


def test_long_signature():
    found = repairs(["ua" * 30_000 + "x"])
    assert found.popitem()[1]["audit"] == "K" * 60_000 + "D"


def test_odd_conversations(spark):
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello."),
        (2, None, "user", "Hi."), (2, 3, "user", "Hi."), (2, 5, None, "Yes."), (2, 6, "assistant", None),
        (3, 0, "assistant", "Cut off"),
        (None, 0, "user", "Nobody's."),
        (5, 0, "system", "Be short. \n"), (5, 1, "user", "So?"),
    ]
    turns = spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA)
    ids = spark.createDataFrame([(4,), (1,), (None,)], "conv_id long")
    out = {r.conv_id: r for r in repaired_conversations(turns, ids).collect()}
    assert sorted(out) == [1, 2, 3, 4, 5]
    assert (out[1].cost, out[1].audit, out[1].illegal) == (0, "KK", 0)
    assert (out[2].gaps, out[2].blank, out[2].duplicate, out[2].truncated, out[2].illegal) == (1, 1, 1, 0, 3)
    assert out[2].audit == "KDRD" and [tuple(t) for t in out[2].repaired] == [("user", "Hi."), ("assistant", "Yes.")]
    assert (out[3].truncated, out[3].cost, out[3].audit, out[3].repaired) == (1, 4, "D", [])
    assert (out[4].cost, out[4].audit, out[4].repaired) == (0, "", [])
    assert out[5].audit == "KKI" and tuple(out[5].repaired[2]) == ("assistant", "")


def test_empty_table(spark):
    assert repaired_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
