"""Conversation repair against an exhaustive search; all turns are made up for the tests."""

from __future__ import annotations

import random

from learnsync.llm import conversations
from learnsync.llm.conversations import ASSISTANT, START, Lattice, cheapest_edits, repair_conversations


def exhaustive(turns: str) -> tuple[int, str]:
    """Cheapest cost and least edits, by improving whole strings until none gets better."""
    lattice, best, changed = Lattice(turns), {(0, START): (0, "")}, True
    while changed:
        changed = False
        for place, (cost, edits) in list(best.items()):
            for edit, more, reached in lattice.after(place):
                if reached not in best or (cost + more, edits + edit) < best[reached]:
                    best[reached], changed = (cost + more, edits + edit), True
    return min(best[len(turns) // 2, state] for state in (START, ASSISTANT) if (len(turns) // 2, state) in best)


def test_search_from_both_ends_equals_exhaustive_search():
    pick = random.Random(3)
    for _ in range(1500):
        turns = "".join(pick.choice("suuaat ") + pick.choice("...tx") for _ in range(pick.randint(0, 9)))
        assert cheapest_edits(turns) == exhaustive(turns), turns


def test_long_conversations_need_no_deep_search():
    assert cheapest_edits("u.a." * 5000) == (0, "K" * 10000)


def test_repairs_of_small_conversations(spark):
    schema = "conv_id long, turn long, role string, text string, cost string"
    rows = [
        (1, 0, "system", "Be kind.", "x"), (1, 1, "user", "Hi!", "x"), (1, 2, "assistant", "Hello.", "x"),
        (2, 0, "user", "Hi!", "x"), (2, 3, "user", "Hi!", "x"), (2, 4, "user", " \t", None), (2, 5, "assistant", "Yes", "x"),
        (None, None, None, None, None), (None, 1, "assistant", "Good.", "x"),
        (2**60 + 1, 1, "user", "One?", "x"), (2**60, 1, "assistant", "Two.", "x"),
    ]
    turns = spark.createDataFrame(rows, schema)
    ids = spark.createDataFrame([(1,), (2,), (7,), (7,)], "conv_id long")
    found = {r.conv_id: r for r in repair_conversations(turns, ids).collect()}
    assert len(found) == 6
    counts = lambda conv: tuple(found[conv][name] for name in conversations.COUNTS)
    assert (counts(1), found[1].edits, len(found[1].turns)) == ((0, 0, 0, 0, 0, 0), "KKK", 3)
    assert (counts(2), found[2].edits) == ((2, 1, 1, 1, 2, 7), "KDDK")
    assert (counts(7), found[7].edits, found[7].turns) == ((0,) * 6, "", [])
    assert [tuple(turn) for turn in found[None].turns] == [("user", ""), ("assistant", "Good.")]
    assert [found[2**60 + 1].edits, found[2**60].edits] == ["KI", "IK"]
