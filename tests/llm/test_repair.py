"""Repaired conversations against an exhaustive search."""

import hashlib
import re
from heapq import heappop, heappush

import numpy as np

from berthlake.llm.repair import cheapest_edits, conversation_hashes, repair_conversations

SOUND = re.compile(r"(s?(ua)+)?")


def plain_edits(turns):
    """Try all edits in order of cost, then of their initials; the first sound result wins."""
    heap = [(0, "", 0, "")]
    while heap:
        cost, audit, at, roles = heappop(heap)
        if at == len(turns) and SOUND.fullmatch(roles):
            return cost, audit
        if not re.fullmatch(r"s?(ua)*u?", roles):
            continue
        heappush(heap, (cost + 2, audit + "I", at, roles + ("a" if roles.endswith("u") else "u")))
        if at < len(turns):
            role, fault = turns[at]
            heappush(heap, (cost + 3, audit + "D", at + 1, roles))
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                heappush(heap, (cost + extra, audit + "K", at + 1, roles + (role or "?")))
                for new in "ua":
                    heappush(heap, (cost + 2 + extra, audit + "R", at + 1, roles + new))


def made_up_turns(rng, n):
    return [(str(rng.choice(["u", "a", "s", "t", ""], p=[.4, .35, .15, .05, .05])),
             str(rng.choice(["", "truncated", "blank", "duplicate"], p=[.6, .2, .1, .1]))) for _ in range(n)]


def test_cheapest_edits_equal_an_exhaustive_search():
    rng = np.random.default_rng(3)
    for i in range(400):
        turns = made_up_turns(rng, int(rng.integers(0, 8)))
        assert cheapest_edits(iter(turns)) == plain_edits(turns)


def test_stretches_give_what_one_search_gives():
    rng = np.random.default_rng(4)
    for i in range(60):
        turns = made_up_turns(rng, int(rng.integers(20, 60)))
        whole = cheapest_edits(iter(turns), stretch=100)
        assert all(cheapest_edits(iter(turns), stretch=n) == whole for n in (1, 2, 7, 16))


def test_long_conversations_take_linear_work():
    same = [("u", "")] * 3000
    cost, audit = cheapest_edits(iter(same))
    assert (cost, len(audit)) == (3000, 3000) and set(audit) == {"K", "R"}


def test_conversations_from_table_to_hash(spark):
    # Made-up conversations: gaps, repeats, odd roles, nulls and a very long one.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi?"), (1, 2, "assistant", "Hello."),
            (2, 5, "user", "One"), (2, 5, "user", "One"), (2, 9, "assistant", "  \n"), (2, None, "assistant", "First!"),
            (3, None, None, None), (4, 1, "tool", "Done. \t"), (4, 2, "", "Yes."), (None, 1, "user", "Who?"),
            *[(5, i, "user" if i % 2 else "assistant", f"Turn {i}.") for i in range(1, 1501)]]
    table = spark.createDataFrame([(*r, "other", 7) for r in rows], "conv_id long, turn long, role string, text string, place string, n int")
    plans, turns = repair_conversations(table.repartition(4))
    got = {r.conv_id: tuple(r)[1:] for r in plans.collect()}
    assert got[1] == (0, 0, 0, 0, 0, 0, "KKK")
    # First!, One, One, blank: a user turn before the first, and all others go.
    assert got[2] == (3, 1, 1, 1, 1, 11, "IKDDD")
    assert got[3] == (0, 1, 0, 0, 0, 3, "D")
    assert got[4] == (0, 0, 0, 0, 1, 4, "RR")
    assert got[None] == (0, 0, 0, 0, 0, 2, "KI")
    assert got[5] == (0, 0, 0, 0, 0, 0, "K" * 1500)
    repaired = {}
    for r in turns.orderBy("place").collect():
        repaired.setdefault(r.conv_id, []).append((r.role, r.text))
    assert repaired[4] == [("user", "Done. \t"), ("assistant", "Yes.")]
    assert repaired[None] == [("user", "Who?"), ("assistant", "")]
    assert 3 not in repaired and len(repaired[5]) == 1500
    assert all(SOUND.fullmatch("".join(role[0] for role, _ in t)) for t in repaired.values())
    hashes = {r.conv_id: r.sha256 for r in conversation_hashes(turns).collect()}
    assert hashes == {k: hashlib.sha256("\n".join(f"{r}:{t}" for r, t in v).encode()).hexdigest() for k, v in repaired.items()}


def test_no_conversations(spark):
    plans, turns = repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert plans.count() == turns.count() == 0
