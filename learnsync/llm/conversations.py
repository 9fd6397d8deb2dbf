"""Repair of the turn structure of conversations.

A sound conversation is an optional system turn followed by pairs of a user and an assistant turn.
Broken ones are repaired by the cheapest edits: turns are kept, given another role, deleted, or empty
ones inserted.  Blank and repeated turns must go.

The edits form a lattice: a place in it says how many turns are done and what must come next.  Two
searches by rising cost (Dijkstra) run through it, one from the start and one from the end, until no
path through both can be as cheap as the best known.  Among all cheapest repairs the one whose edits
read first in alphabetical order is taken.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
CUT_OFF = 1  # what a turn that breaks off costs if it isn't deleted
BLANK = " \t\n\v\f\r"

# States: nothing yet, after a system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
DUE = ("user", "user", "assistant", "user")  # the role that may follow each state, besides a first system turn
COMPLETE = (START, ASSISTANT)
SOUND_PAIRS = ("su", "ua", "au")

Place = tuple[int, int]  # turns done, state
ROWS_PER_BATCH = 512


class Lattice:
    """The edits of a conversation whose turns are given by two characters each.

    The first is the initial of the role, the second ``x`` for a turn that must go, ``t`` for one that
    breaks off and ``.`` for any other.
    """

    def __init__(self, turns: str):
        self.turns = [(turns[n], turns[n + 1]) for n in range(0, len(turns), 2)]

    def _edits(self, turn: int, state: int) -> Iterator[tuple[str, int, int]]:
        """Edits of one turn after ``state``: which, cost and the state that follows."""
        role, fault = self.turns[turn]
        yield DELETE, COSTS[DELETE], state
        if fault != "x":
            extra = CUT_OFF * (fault == "t")
            yield REROLE, COSTS[REROLE] + extra, NEXT[state, DUE[state][0]]
            if (state, role) in NEXT:
                yield KEEP, COSTS[KEEP] + extra, NEXT[state, role]

    def after(self, place: Place) -> Iterator[tuple[str, int, Place]]:
        done, state = place
        yield INSERT, COSTS[INSERT], (done, NEXT[state, DUE[state][0]])
        if done < len(self.turns):
            for edit, cost, following in self._edits(done, state):
                yield edit, cost, (done + 1, following)

    def before(self, place: Place) -> Iterator[tuple[str, int, Place]]:
        done, state = place
        for earlier in range(4):
            if NEXT[earlier, DUE[earlier][0]] == state:
                yield INSERT, COSTS[INSERT], (done, earlier)
            if done:
                for edit, cost, following in self._edits(done - 1, earlier):
                    if following == state:
                        yield edit, cost, (done - 1, earlier)


class Search:
    """The cheapest ways to places, found by rising cost.

    A way is a chain of (way before, edit, length).  Seen from the end, the edit comes first.
    """

    def __init__(self, starts: list[Place], forward: bool):
        self.forward = forward
        self.ways: dict[Place, tuple[int, tuple | None]] = {place: (0, None) for place in starts}
        self.settled: set[Place] = set()
        self.heap = [(0, place[0] if forward else -place[0], place) for place in starts]
        heapq.heapify(self.heap)

    def least(self) -> float:
        while self.heap and self.heap[0][2] in self.settled:
            heapq.heappop(self.heap)
        return self.heap[0][0] if self.heap else float("inf")

    def settle(self) -> Place:
        place = heapq.heappop(self.heap)[2]
        self.settled.add(place)
        return place

    def offer(self, place: Place, cost: int, way: tuple) -> None:
        """Equally cheap ways that end in a place all come before it is settled."""
        known = self.ways.get(place)
        if known is None or cost < known[0]:
            heapq.heappush(self.heap, (cost, place[0] if self.forward else -place[0], place))
        elif cost > known[0] or not self._precedes(way, known[1]):
            return
        self.ways[place] = (cost, way)

    def _precedes(self, way: tuple, other: tuple) -> bool:
        if self.forward:
            while way[2] > other[2]:
                way = way[0]
            while other[2] > way[2]:
                other = other[0]
            while way[0] is not other[0]:
                way, other = way[0], other[0]
        return way[1] < other[1]

    def edits(self, place: Place) -> str:
        way, out = self.ways[place][1], []
        while way is not None:
            out.append(way[1])
            way = way[0]
        return "".join(reversed(out) if self.forward else out)


@lru_cache(maxsize=100_000)
def cheapest_edits(turns: str) -> tuple[int, str]:
    """The cost of the cheapest repair and the initials of its edits (see ``Lattice``)."""
    lattice, size = Lattice(turns), len(turns) // 2
    start, ends = (0, START), [(size, state) for state in COMPLETE]
    ahead, back = Search([start], True), Search(ends, False)
    back.settled.update(ends)
    for end in ends:
        for edit, cost, place in lattice.before(end):
            back.offer(place, cost, (None, edit, 1))
    best = 0 if start in ends else float("inf")
    while ahead.least() + back.least() <= best:
        side, other = (ahead, back) if (ahead.least(), len(ahead.settled)) <= (back.least(), len(back.settled)) else (back, ahead)
        place = side.settle()
        cost, way = side.ways[place]
        for edit, more, reached in lattice.after(place) if side is ahead else lattice.before(place):
            side.offer(reached, cost + more, (way, edit, 1 + (way[2] if way else 0)))
            if reached in other.ways:
                best = min(best, cost + more + other.ways[reached][0])
    if start in back.settled:
        return back.ways[start][0], back.edits(start)
    crossings = [
        ahead.edits(place) + edit + back.edits(reached)
        for place in ahead.settled - back.settled
        for edit, cost, reached in lattice.after(place)
        if reached in back.settled and ahead.ways[place][0] + cost + back.ways[reached][0] == best
    ]
    return int(best), min(crossings)


def repaired_turns(turns: list[tuple[str, str]], edits: str) -> list[tuple[str, str]]:
    """(role, text) of each turn after the edits."""
    state, left, out = START, iter(turns), []
    for edit in edits:
        role, text = ("", "") if edit == INSERT else next(left)
        if edit == DELETE:
            continue
        if edit != KEEP:
            role = DUE[state]
        state = NEXT[state, role[0]]
        out.append((role, text))
    return out


def repair(numbers: list[int | None], turns: list[tuple[str, str]]) -> dict:
    """Faults, cost, edits and repaired turns of one conversation, given in order."""
    known = {number for number in numbers if number is not None}
    faults, seen = [], set()
    for turn in turns:
        visible = turn[1].rstrip(BLANK)
        faults.append("b" if not visible else "d" if turn in seen else "." if visible[-1] in ".!?" else "t")
        seen.add(turn)
    initials = [role[:1] or " " for role, _ in turns]
    cost, edits = cheapest_edits("".join(initial + ("x" if fault in "bd" else fault) for initial, fault in zip(initials, faults)))
    return {
        "gaps": max(known) - min(known) + 1 - len(known) if known else 0,
        "blank": faults.count("b"),
        "duplicate": faults.count("d"),
        "truncated": faults.count("t"),
        "illegal": sum(a + b not in SOUND_PAIRS for a, b in zip(initials, initials[1:])),
        "cost": cost,
        "edits": edits,
        "turns": [{"role": role, "text": text} for role, text in repaired_turns(turns, edits)],
    }


COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``; others are ignored).

    ``gaps`` counts numbers missing between the first and the last turn; ``blank``, ``duplicate`` (role
    and text as in an earlier turn) and ``truncated`` (no full stop, question or exclamation mark at the
    end) count turns by their first fault; ``illegal`` counts neighbours whose roles don't follow each
    other; ``cost`` and ``edits`` (K keep, R change the role, D delete, I insert) tell the repair, whose
    result is ``turns``.

    Turns are taken by number, NULL first; those with the same number by role and text.  NULL roles and
    texts count as empty.  Ids of ``conversations`` without turns have zeros and no edits; a NULL id is a
    conversation like others.  A conversation is read turn by turn in one task, as its result is one row.
    """
    rows = turns.select("conv_id", F.lit(True).alias("_turn"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", F.lit(False).alias("_turn")).distinct(), allowMissingColumns=True)
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "_turn", "turn", "role", "text")
    counts = ", ".join(f"{name} long" for name in COUNTS)
    id_type = turns.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {id_type}, {counts}, edits string, turns array<struct<role: string, text: string>>"

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = None

        def read() -> Iterator[tuple]:
            nonlocal kind
            for batch in batches:
                kind = batch.schema.field("conv_id").type
                yield from zip(*(batch.column(name).to_pylist() for name in ("conv_id", "_turn", "turn", "role", "text")))

        def written(done: list[dict]) -> pa.RecordBatch:
            struct = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
            target = pa.schema([("conv_id", kind), *((name, pa.int64()) for name in COUNTS), ("edits", pa.string()), ("turns", struct)])
            return pa.RecordBatch.from_pylist(done, schema=target)

        done: list[dict] = []
        for conversation, found in groupby(read(), key=itemgetter(0)):
            own = [row for row in found if row[1]]
            done.append({"conv_id": conversation, **repair([row[2] for row in own], [row[3:] for row in own])})
            if len(done) == ROWS_PER_BATCH:
                yield written(done)
                done = []
        if done:
            yield written(done)

    return ordered.mapInArrow(repaired, schema)
