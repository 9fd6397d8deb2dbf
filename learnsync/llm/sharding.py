"""Consistent-hash sharding with bounded loads.

Every shard owns ``virtual_nodes`` points on a ring; a document belongs to the first point at or
after the hash of its key.  A shard accepts no more than its capacity: documents beyond it walk
on clockwise to the next shard with room.  With ``load_factor=1`` capacities add up to the
number of rows, so shard sizes differ by one row at most; a larger factor moves fewer documents
when shards are added and allows that much imbalance.

Only counts per ring point (``shards * virtual_nodes`` numbers) are planned outside the
executors; documents themselves are placed by joins and windows over narrow rows.
"""

from __future__ import annotations

import math
import zlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnsync.llm.frames import numbered, small_table
from learnsync.session import materialize

RING = 1 << 16


def ring_points(shards: int, virtual_nodes: int) -> list[tuple[int, int]]:
    """(position, shard) of every virtual node in clockwise order; positions are distinct."""
    taken: dict[int, int] = {}
    for node in range(virtual_nodes):
        for shard in range(shards):
            at = zlib.crc32(f"shard {shard} node {node}".encode()) % RING
            while at in taken:
                at = (at + 1) % RING
            taken[at] = shard
    return sorted(taken.items())


def capacities(rows: int, shards: int, load_factor: float) -> list[int]:
    if load_factor == 1:
        return [rows // shards + (shard < rows % shards) for shard in range(shards)]
    return [math.ceil(load_factor * rows / shards)] * shards


def place(counts: list[int], owners: list[int], room: list[int]) -> list[tuple[int, int, int, int, int]]:
    """Distribute the documents of each ring point over shards.

    Returns runs (point, first rank, end rank, shard, first slot).  All points first offer their
    documents to their own shard; what finds no room moves on to the following point's shard,
    and so on, until everything has a place.
    """
    room, filled = list(room), [0] * len(room)
    offset = [0] * len(counts)
    waiting = [point for point, count in enumerate(counts) if count]
    runs, step = [], 0
    while waiting:
        still = []
        for point in waiting:
            shard = owners[(point + step) % len(owners)]
            taken = min(room[shard], counts[point] - offset[point])
            if taken:
                runs.append((point, offset[point], offset[point] + taken, shard, filled[shard]))
                room[shard] -= taken
                filled[shard] += taken
                offset[point] += taken
            if offset[point] < counts[point]:
                still.append(point)
        waiting, step = still, step + 1
    return runs


def assign_shards(
    docs: DataFrame,
    shards: int,
    key: str = "doc_id",
    text: str = "text",
    virtual_nodes: int = 64,
    load_factor: float = 1.0,
) -> DataFrame:
    """Per document: its key, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    ``size`` is the UTF-8 length of the text plus 8; a NULL text counts as empty.  ``slot``
    numbers the documents of a shard from 0 without gaps.  A NULL key is a key like any other;
    repeated keys meet at the same ring point and spill over like all others, so each row gets
    a slot of its own.  An empty frame gives an empty result.
    """
    if load_factor < 1:
        raise ValueError("load_factor must be at least 1")
    spark = docs.sparkSession
    points = ring_points(shards, virtual_nodes)
    owners = [shard for _, shard in points]
    starts = [points[-1][0] - RING, *(at for at, _ in points[:-1])]
    arcs = small_table(
        spark, [(n, start + 1, at) for n, (start, (at, _)) in enumerate(zip(starts, points))], "point int, low int, high int"
    )
    cells = arcs.select("point", F.explode(F.sequence("low", "high")).alias("cell")).withColumn(
        "cell", F.pmod("cell", F.lit(RING))
    )
    narrow = docs.select(
        F.col(key).alias("doc_id"),
        (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col(text), F.lit("")).cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64(F.lit("ring"), F.col(key)), F.lit(RING)).cast("int").alias("cell"),
    )
    placed = materialize(narrow.join(F.broadcast(cells), "cell").drop("cell"), "shard-keys")
    counts = [0] * len(points)
    for row in placed.groupBy("point").count().collect():
        counts[row["point"]] = row["count"]
    runs = small_table(
        spark,
        place(counts, owners, capacities(sum(counts), shards, load_factor)),
        "point int, first long, end long, shard int, first_slot long",
    )
    ranked = numbered(placed, "point", ["doc_id", "text_crc32", "size"], "rank")
    own = (ranked["point"] == runs["point"]) & (ranked["rank"] >= runs["first"]) & (ranked["rank"] < runs["end"])
    return ranked.join(F.broadcast(runs), own).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("first_slot") + F.col("rank") - F.col("first")).alias("slot")
    )
