"""Repairing the structure of conversations with the cheapest edits.

A sound conversation is empty, or an optional system turn followed by one or
more pairs of a user and an assistant turn. Edits, each named by its initial:

====== ==================================================== =====
Keep   the turn as it is                                        0
Rerole the turn to user or assistant                            2
Insert an empty turn of user or assistant                       2
Delete the turn; the only way for blank and repeated turns      3
====== ==================================================== =====

A turn that breaks off in mid-sentence costs 1 more unless it is deleted.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from berthlake.operators.components import cut

REROLE, INSERT, DELETE, BROKEN_OFF = 2, 2, 3, 1
#: What the turns so far end in: nothing, a system, a user or an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
SOUND = (NOTHING, ASSISTANT)
#: The state that a kept turn leads to, by state and initial of its role.
KEPT = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
#: The state that an inserted or reroled turn leads to; its role follows from the state before.
MADE = {NOTHING: USER, SYSTEM: USER, ASSISTANT: USER, USER: ASSISTANT}
#: Most that one way through a stretch can cost over another and still be part of the best whole: two inserted turns
#: bring it to the same role, and a system turn that only the other one can keep is deleted.
CATCH_UP = 2 * INSERT + DELETE
#: Turns searched at a time.
STRETCH = 64

REPORT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _suffix_bounds(turns: list[tuple[str, str]]) -> list[int]:
    """For every turn, what it and all later ones cost at least, whatever comes before them."""
    bounds = [0]
    for initial, fault in reversed(turns):
        broken = BROKEN_OFF if fault == "truncated" else 0
        least = DELETE if fault in ("blank", "duplicate") else broken if initial in ("s", "u", "a") else min(DELETE, REROLE + broken)
        bounds.append(bounds[-1] + least)
    return bounds[::-1]


def search(turns: list[tuple[str, str]], ways: dict[int, tuple[int, str]], last: bool) -> dict[int, tuple[int, str]]:
    """The cheapest edits of a stretch of turns, by the state that they end in, by depth-first branch and bound.

    ``turns`` are initials of roles and faults; ``ways`` has the cost and edits
    so far for each state that the stretch can begin in, and the result the same
    for its end. Of equal costs the edits that sort first win. The ``last``
    stretch has to end in a sound state, and only its best way is returned.

    The stack holds prefixes of edits. One is given up if its cost and the suffix
    bound exceed the incumbent, or if the table of its node (place and state)
    knows a better prefix. When the stack is empty, no better way is left.
    """
    bounds, end = _suffix_bounds(turns), len(turns)
    best: dict[tuple[int, int], tuple[int, int, str]] = {}
    incumbent: tuple[int, int, str] | None = None
    slack = 0 if last else CATCH_UP
    stack: list[tuple[int, int, tuple[int, int, str]]] = []

    def better(a: tuple[int, int, str], b: tuple[int, int, str] | None) -> bool:
        if b is None or a[0] != b[0]:
            return b is None or a[0] < b[0]
        return a[2] < b[2] if a[1] == b[1] else ways[a[1]][1] + a[2] < ways[b[1]][1] + b[2]

    def push(place: int, state: int, way: tuple[int, int, str]) -> None:
        if (incumbent is None or way[0] + bounds[place] <= incumbent[0] + slack) and better(way, best.get((place, state))):
            best[place, state] = way
            stack.append((place, state, way))

    for state in sorted(ways, key=ways.get, reverse=True):
        push(0, state, (ways[state][0], state, ""))
    while stack:
        place, state, way = stack.pop()
        if best[place, state] is not way or (incumbent is not None and way[0] + bounds[place] > incumbent[0] + slack):
            continue
        cost, entry, edits = way
        if place == end and (state in SOUND or not last):
            if better(way, incumbent):
                incumbent = way
            if last:
                continue
        # The cheapest edit goes on top of the stack, so that good incumbents come early.
        if place < end:
            initial, fault = turns[place]
            push(place + 1, state, (cost + DELETE, entry, edits + "D"))
        push(place, MADE[state], (cost + INSERT, entry, edits + "I"))
        if place < end and fault not in ("blank", "duplicate"):
            broken = BROKEN_OFF if fault == "truncated" else 0
            push(place + 1, MADE[state], (cost + REROLE + broken, entry, edits + "R"))
            if (state, initial) in KEPT:
                push(place + 1, KEPT[state, initial], (cost + broken, entry, edits + "K"))
    if last:
        return {ASSISTANT: (incumbent[0], ways[incumbent[1]][1] + incumbent[2])}
    return {state: (way[0], ways[way[1]][1] + way[2]) for state in range(4) if (way := best.get((end, state)))}


def cheapest_edits(turns: Iterator[tuple[str, str]], stretch: int = STRETCH) -> tuple[int, str]:
    """Cost and edits of a whole conversation, searched stretch by stretch, so that it is never held whole."""
    ways, settled, ahead = {NOTHING: (0, "")}, [], []
    for turn in turns:
        ahead.append(turn)
        if len(ahead) > stretch:
            ways = search(ahead[:stretch], ways, last=False)
            del ahead[:stretch]
            same = commonprefix([edits for _, edits in ways.values()])
            settled.append(same)
            ways = {state: (cost, edits[len(same):]) for state, (cost, edits) in ways.items()}
    (cost, edits), = search(ahead, ways, last=True).values()
    return cost, "".join(settled) + edits


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    schema = pa.schema([("conv_id", pa.int64()), *((n, pa.int64()) for n in (
        "gaps", "blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string())])
    done, size = [], 0
    for conv_id, group in groupby(rows, key=lambda row: row[0]):
        faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        seen = {"illegal": 0, "first": None, "last": None, "distinct": 0, "before": None}

        def turns() -> Iterator[tuple[str, str]]:
            for _, turn, initial, fault in group:
                if fault:
                    faults[fault] += 1
                if seen["before"] is not None and seen["before"] + initial not in ("su", "ua", "au"):
                    seen["illegal"] += 1
                seen["before"] = initial
                if turn is not None and turn != seen["last"]:
                    seen["first"] = turn if seen["first"] is None else seen["first"]
                    seen["last"] = turn
                    seen["distinct"] += 1
                yield initial, fault

        cost, audit = cheapest_edits(turns())
        gaps = seen["last"] - seen["first"] + 1 - seen["distinct"] if seen["distinct"] else 0
        done.append((conv_id, gaps, *faults.values(), seen["illegal"], cost, audit))
        size += len(audit) + 64
        if size > 1 << 20:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), schema)], schema=schema)
            done, size = [], 0
    if done:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), schema)], schema=schema)


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """Each turn with its place ``n`` in its conversation (from 1) and its first ``fault``, or an empty text.

    Turns stand by ``turn``, nulls first, equal ones by role and text. A turn is
    ``blank`` without a visible character, a ``duplicate`` if its role and text
    came before, ``truncated`` if its last visible character is none of ``. ! ?``.
    Null roles and texts read as empty. Turns without a conv_id make up one
    conversation.
    """
    turns = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                                 *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]).repartition("conv_id")
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    visible = F.expr("trim(trailing '\t\n\v\f\r ' from text)")
    fault = (F.when(visible == "", "blank").when(F.col("again"), "duplicate")
             .when(~F.right(visible, F.lit(1)).isin(".", "!", "?"), "truncated").otherwise(""))
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text", "again"))
    return turns.withColumn("again", again).select("conv_id", place.alias("n"), "turn", "role", "text", fault.alias("fault"))


def plan_repairs(turns: DataFrame) -> DataFrame:
    """Faults of each conversation and the cheapest edits that make it sound, from its ``ordered_turns``.

    Result: conv_id; gaps, turn numbers missing between the first and the last;
    blank, duplicate and truncated turns; illegal, neighbours whose roles don't
    follow each other; cost, and audit, the initials of the edits in order.
    """
    return (turns.select("conv_id", "n", "turn", F.substring("role", 1, 1).alias("initial"), "fault")
            .repartition("conv_id").sortWithinPartitions("conv_id", "n").drop("n").mapInArrow(_reports, REPORT))


def apply_repairs(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations, a row per turn: conv_id, place (from 1), role and text."""
    edits = (plans.select("conv_id", F.length(F.replace("audit", F.lit("D"), F.lit(""))).alias("size"),
                          F.posexplode(F.split("audit", "")).alias("at", "edit")).where("edit != ''"))
    so_far = Window.partitionBy("conv_id").orderBy("at")
    count = lambda test: F.sum(test.cast("int")).over(so_far)
    edits = edits.select("conv_id", "size", "edit", count(F.col("edit") != "I").alias("n"),
                         count(F.col("edit") != "D").alias("place")).where("edit != 'D'")
    own = turns.select(F.col("conv_id").alias("own_id"), F.col("n").alias("own_n"), "role", "text")
    # The last turn is an assistant's, the one before it a user's, and so on.
    made: Column = F.when((F.col("size") - F.col("place")) % 2 == 1, "user").otherwise("assistant")
    return edits.join(own, F.col("conv_id").eqNullSafe(F.col("own_id")) & (F.col("n") == F.col("own_n")), "left").select(
        "conv_id", "place", F.when(F.col("edit") == "K", F.col("role")).otherwise(made).alias("role"),
        F.when(F.col("edit") == "I", "").otherwise(F.col("text")).alias("text"))


def conversation_hashes(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation (conv_id, place, role, text) as lines of ``role:text``, read in a stream."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        done = []
        for conv_id, group in groupby(rows, key=lambda row: row[0]):
            digest = sha256()
            for i, (_, line) in enumerate(group):
                digest.update((("\n" if i else "") + line).encode())
            done.append((conv_id, digest.hexdigest()))
            if len(done) == 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["conv_id", "sha256"])
                done = []
        if done:
            yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.int64()), pa.array([d[1] for d in done])],
                                             ["conv_id", "sha256"])

    return (turns.select("conv_id", "place", F.concat_ws(":", "role", "text").alias("line")).repartition("conv_id")
            .sortWithinPartitions("conv_id", "place").drop("place").mapInArrow(run, "conv_id long, sha256 string"))


def repair_conversations(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Plans (``plan_repairs``) and repaired turns (``apply_repairs``) of conversations (conv_id, turn, role, text).

    Repeated rows are turns like any other. Other columns are left out.
    """
    turns = cut(ordered_turns(conversations))
    plans = cut(plan_repairs(turns))
    return plans, apply_repairs(turns, plans)
