"""Repairing the structure of conversations at the least cost.

A repaired conversation is empty, or an optional system turn followed by pairs
of a user and an assistant turn. What a repair costs depends only on each turn's
role and fault, so a conversation is reduced to a signature of one letter a
turn. Distinct signatures are sorted by their ends. Signatures with a common end
then follow each other and share the automaton's nodes for it: cost-to-go and
the best rest of the edits are worked out once for each node and grammar state,
however many conversations end that way. Spark joins the finished repairs back
to the conversations.

A task holds one conversation's turns at a time, and the nodes of one signature.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.text_arrays import small_batches
from shelfscope.plans.workspace import save

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"

#: Edit costs. A truncated turn that stays costs TRUNCATED more.
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED = 3

#: Grammar states: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
STATES = (START, SYSTEM, USER, ASSISTANT)
ROLES = {USER: "user", ASSISTANT: "assistant"}

#: The state after a turn of each role initial; other turns do not fit.
_FITS = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
#: The state after the one turn that may be put in, or made by a new role.
_NEXT = (USER, USER, ASSISTANT, USER)

_SPACE = " \t\n\x0b\f\r"
_REPAIR_SCHEMA = "signature string, cost long, audit string, plan array<struct<row int, role string>>"


@dataclass(slots=True)
class Node:
    """What follows one end of signatures.

    For each grammar state: the least cost to go, the edit to start with, the
    state it leads to, and the place of the state's edits in text order.
    """

    after: Node | None
    cost: list[int]
    edit: list[str]
    to: list[int]
    rank: list[int]


def _ranks(keys: list[tuple]) -> list[int]:
    order = sorted(set(keys))
    return [order.index(key) for key in keys]


def _node(letter: str | None, after: Node | None) -> Node:
    """The node for `letter` followed by `after`; without a letter, the end of all signatures."""
    best: list[tuple] = []
    for state in STATES:
        if letter is None:
            options = [(0, "", 0, state)] if state in (START, ASSISTANT) else []
        else:
            options = [(COSTS[DELETE] + after.cost[state], DELETE, after.rank[state], state)]
            if letter != "x":
                extra = TRUNCATED if letter.isupper() else 0
                moves = [(REROLE, _NEXT[state])]
                if letter.lower() in _FITS[state]:
                    moves.append((KEEP, _FITS[state][letter.lower()]))
                options += [(COSTS[edit] + extra + after.cost[to], edit, after.rank[to], to) for edit, to in moves]
        best.append(min(options, default=(float("inf"), "", 0, state)))
    # A turn may be put in first. Two in a row that lead back to the same state are never cheapest.
    user, assistant = best[USER], best[ASSISTANT]
    for state, then in ((USER, assistant), (ASSISTANT, user)):
        best[state] = min(best[state], (COSTS[INSERT] + then[0], INSERT, 0, _NEXT[state]))
    for state in (START, SYSTEM):
        best[state] = min(best[state], (COSTS[INSERT] + best[USER][0], INSERT, 0, USER))
    keys: dict[int, tuple] = {}

    def key(state: int) -> tuple:
        if state not in keys:
            _, edit, rank, to = best[state]
            keys[state] = (edit, key(to)) if edit == INSERT else (edit, rank)
        return keys[state]

    return Node(after, [b[0] for b in best], [b[1] for b in best], [b[3] for b in best],
                _ranks([key(state) for state in STATES]))


def _repair(node: Node) -> tuple[int, str, list[dict]]:
    """Cost, edit initials and resulting turns of the signature that starts at `node`."""
    cost, audit, plan = node.cost[START], [], []
    state, row = START, 0
    while node.edit[state]:
        edit, to = node.edit[state], node.to[state]
        audit.append(edit)
        if edit != DELETE:
            plan.append({"row": None if edit == INSERT else row, "role": None if edit == KEEP else ROLES[to]})
        if edit != INSERT:
            node, row = node.after, row + 1
        state = to
    return cost, "".join(audit), plan


def signature_repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repairs of signatures that come sorted by their reversed letters.

    `path` holds the nodes for the ends of the latest signature, shortest first.
    """
    path, last = [_node(None, None)], ""
    for batch in batches:
        rows = []
        for signature in batch.column(0).to_pylist():
            ending = signature[::-1]
            del path[len(commonprefix([last, ending])) + 1:]
            for letter in ending[len(path) - 1:]:
                path.append(_node(letter, path[-1]))
            last = ending
            rows.append((signature, *_repair(path[-1])))
        columns = list(zip(*rows)) or [[]] * 4
        plan = pa.list_(pa.struct([("row", pa.int32()), ("role", pa.string())]))
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.string(), plan))],
            ["signature", "cost", "audit", "plan"])


def _initial(role: Column) -> Column:
    initial = F.left(role, F.lit(1))
    return F.when(initial.isin("s", "u", "a"), initial).otherwise("o")


def coded_conversations(turns: DataFrame) -> DataFrame:
    """One row for each conversation: its turns in order, its signature and its faults."""
    rows = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    end = F.right(F.rtrim("text", F.lit(_SPACE)), F.lit(1))
    copy = F.expr("row_number() OVER (PARTITION BY conv_id, role, text ORDER BY turn)") > 1
    fault = (F.when(end == "", "blank").when(copy, "duplicate")
             .when(~end.isin(".", "!", "?"), "truncated").otherwise(""))
    faults = rows.repartition("conv_id").select("conv_id", "turn", "role", "text", fault.alias("fault"))
    letter = (F.when(F.col("fault").isin("blank", "duplicate"), "x")
              .when(F.col("fault") == "truncated", F.upper(_initial(F.col("role"))))
              .otherwise(_initial(F.col("role"))))
    grouped = faults.select("*", letter.alias("letter")).groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text", "letter"))).alias("rows"),
        *[F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")])
    numbers = F.array_compact("rows.turn")
    initials = F.array_join(F.transform("rows", lambda r: _initial(r["role"])), "")
    return grouped.select(
        "conv_id", "rows", F.array_join("rows.letter", "").alias("signature"),
        F.when(F.size(numbers) > 0, F.array_max(numbers) - F.array_min(numbers) + 1
               - F.size(F.array_distinct(numbers))).otherwise(0).cast("long").alias("gaps"),
        "blank", "duplicate", "truncated",
        (F.size("rows") - 1 - F.regexp_count(initials, F.lit("(?=su|ua|au)"))).cast("long").alias("illegal"))


def repaired_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every conversation with its faults, the cheapest repair and the repaired turns.

    `turns` has conv_id, turn, role and text; other columns are ignored.
    `conversations` names more conv_ids, which may have no turns. Returns
    conv_id, gaps (turn numbers missing between the first and the last), blank,
    duplicate, truncated, illegal (neighbours whose roles may not follow each
    other), cost, audit (the initials of the edits Keep, Rerole, Delete and
    Insert) and repaired, an array of (role, text).

    Turns are ordered by number, nulls first, then by role and text, so equal
    rows are one turn and its duplicates. A null role or text counts as one
    space: such a role fits nowhere, such a text is blank. Turns without a
    conv_id belong to no conversation. A conversation without turns, and an
    empty table, need no repair.
    """
    spark = turns.sparkSession
    small_batches(spark)
    coded = save(spark, coded_conversations(turns), "coded_conversations")
    ends = F.reverse("signature")
    repairs = (coded.select("signature").distinct().repartitionByRange(ends).sortWithinPartitions(ends)
               .mapInArrow(signature_repairs, _REPAIR_SCHEMA))

    def repaired(step: Column) -> Column:
        row = F.get("rows", step["row"])
        return F.struct(F.coalesce(step["role"], row["role"]).alias("role"),
                        F.coalesce(row["text"], F.lit("")).alias("text"))

    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    done = coded.join(repairs, "signature").select(
        "conv_id", *counts, "audit", F.transform("plan", repaired).alias("repaired"))
    if conversations is None:
        return done
    named = conversations.select("conv_id").where(F.col("conv_id").isNotNull()).distinct()
    empty = F.array().cast("array<struct<role string, text string>>")
    return (named.join(done, "conv_id", "full")
            .select("conv_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
                    F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired", empty).alias("repaired")))
