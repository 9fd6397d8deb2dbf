"""Connected components of a large graph with DataFrame operations.

Alternates two steps that hang every neighbour of a node under the smallest node it knows
("large star" and "small star") until each component is a star around its smallest node.  A node
with very many neighbours is never gathered: its minimum is a partial aggregation and the join
that spreads it can be split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnsync.session import materialize


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("node", "root").union(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
    least = both.groupBy("node").agg(F.least(F.min("root"), F.first("node")).alias("least"))
    return (
        both.join(least, "node")
        .where(F.col("root") > F.col("node"))
        .select(F.col("root").alias("node"), F.col("least").alias("root"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("node").agg(F.min("root").alias("least"))
    moved = edges.join(least, "node").where(F.col("root") > F.col("least"))
    return (
        moved.select(F.col("root").alias("node"), F.col("least").alias("root"))
        .union(least.select("node", F.col("least").alias("root")))
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """``node``, ``root`` for every node that has an edge in ``edges`` (columns ``a``, ``b``).

    ``root`` is the smallest node of the component; it is listed with itself as root.  Loops
    and repeated or NULL-ended edges have no effect.
    """
    stars = (
        edges.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
        .distinct()
    )
    state = F.struct(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)")))
    stars = materialize(stars, "component-edges")
    before = stars.agg(state).first()[0]
    while before[0]:
        stars = materialize(_small_star(_large_star(stars)), "component-edges")
        after = stars.agg(state).first()[0]
        if after == before:
            break
        before = after
    return stars.union(stars.select("root", "root").distinct())
