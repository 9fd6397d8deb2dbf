"""Mixing sources to target weights by proportionate-fair (Pfair) scheduling.

The documents of each source are cut into blocks.  Block ``k`` (from 0) of a source with weight
``w`` may start at slot ``floor(k / w)`` and must be done by slot ``ceil((k + 1) / w)``; serving
the released block with the earliest deadline keeps every source less than one block away from
its target share at every moment.  Weights are whole numbers of slots in a frame, and the
schedule repeats from frame to frame, so one frame is scheduled and all blocks of the corpus are
placed by a join with it.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnsync.llm.frames import never_null, numbered, small_table

BLOCK = 16
FRAME = 1024


def shares(weights: Mapping[str, float], frame: int) -> dict[str, int]:
    """Whole slots per source in one frame: largest remainders, at least one slot each."""
    frame = max(frame, 4 * len(weights))
    total = sum(weights.values())
    exact = {name: weight / total * frame for name, weight in weights.items()}
    slots = {name: max(1, int(value)) for name, value in exact.items()}
    by_need = sorted(exact, key=lambda name: (slots[name] - exact[name], name))
    spare = frame - sum(slots.values())
    while spare:
        for name in by_need if spare > 0 else reversed(by_need):
            if spare > 0 or slots[name] > 1:
                slots[name] += 1 if spare > 0 else -1
                spare += -1 if spare > 0 else 1
            if not spare:
                break
    return slots


def schedule(slots: Mapping[str, int]) -> list[tuple[str, int, int]]:
    """(source, block within the frame, slot) under earliest deadline first with release times."""
    frame = sum(slots.values())
    upcoming = [(0, -(-frame // count), name, 0) for name, count in slots.items()]
    heapq.heapify(upcoming)
    ready: list[tuple[int, str, int]] = []
    out = []
    for slot in range(frame):
        while upcoming and upcoming[0][0] <= slot:
            _, deadline, name, block = heapq.heappop(upcoming)
            heapq.heappush(ready, (deadline, name, block))
        _, name, block = heapq.heappop(ready)
        out.append((name, block, slot))
        if (after := block + 1) < slots[name]:
            release, deadline = after * frame // slots[name], -(-(after + 1) * frame // slots[name])
            heapq.heappush(upcoming, (release, deadline, name, after))
    return out


def smoothed_weights(docs: DataFrame, power: float, source: str = "source") -> dict[str, float]:
    """Weights that follow each source's number of documents to ``power``.

    1 keeps the corpus as it is, 0 gives every source the same share.  One number per source
    leaves the executors.
    """
    counts = docs.groupBy(never_null(F.col(source)).alias("lane")).count().collect()
    return {row["lane"]: row["count"] ** power for row in counts}


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str, float],
    source: str = "source",
    key: str = "doc_id",
    block: int = BLOCK,
    frame: int = FRAME,
) -> DataFrame:
    """Add ``mix_block``, ``mix_slot`` and ``mix_position`` to every document.

    ``weights`` are keyed as ``smoothed_weights`` gives them (``never_null`` of the source).
    Ascending ``mix_position`` is the training order: until the first source runs out, any
    prefix holds each source's target share to within one block; later the remaining sources keep
    their proportions to each other.  Positions are unique and have gaps where a source that
    ran out would have come.  Within a source the order is a hash of the key.  No document is
    dropped or repeated.  Documents without a source form a source of their own; NULL and
    repeated keys are placed like others.  A source without a weight raises an error when the
    result is read.
    """
    spark = docs.sparkSession
    if not weights:
        return docs.selectExpr("*", "0L AS mix_block", "0L AS mix_slot", "0L AS mix_position")
    if min(weights.values()) <= 0:
        raise ValueError("weights must be positive")
    slots = shares(weights, frame)
    plan = small_table(
        spark, [(name, slots[name], n, slot) for name, n, slot in schedule(slots)], "_lane string, _per long, _nth long, _at long"
    )
    per_frame = small_table(spark, list(slots.items()), "_lane string, _per_frame long")
    laned = docs.withColumn("_lane", never_null(F.col(source))).withColumn("_key", F.xxhash64(F.lit("mix"), F.col(key)))
    ranked = numbered(laned, "_lane", ["_key"], "_rank").join(F.broadcast(per_frame), "_lane", "left")
    known = F.when(F.col("_per_frame").isNull(), F.raise_error(F.lit("a source has no weight"))).otherwise(F.col("_per_frame"))
    blocks = ranked.withColumn("mix_block", F.floor(F.col("_rank") / block)).withColumn("_nth", F.pmod("mix_block", known))
    frame_slots = sum(slots.values())
    return (
        blocks.join(F.broadcast(plan.drop("_per")), ["_lane", "_nth"])
        .withColumn("mix_slot", F.floor(F.col("mix_block") / F.col("_per_frame")) * frame_slots + F.col("_at"))
        .withColumn("mix_position", F.col("mix_slot") * block + F.pmod("_rank", F.lit(block)))
        .drop("_lane", "_key", "_rank", "_per_frame", "_nth", "_at")
    )
