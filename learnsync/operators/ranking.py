"""Consecutive numbering of rows without moving them to one partition.

A global ``row_number()`` window needs every row in one task.  Here rows are first spread over
sub-groups (by a hash of their sort key, or by quantile buckets of it); each sub-group is
numbered in parallel and shifted by the sizes of the sub-groups before it.  The table of
sub-group sizes is bounded by the number of sub-groups, whatever the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPREAD = 256


def sub_group(order: Sequence[str], spread: int = SPREAD) -> Column:
    """The sub-group that a row falls into by its order columns."""
    return F.pmod(F.xxhash64(F.lit("sub-group"), *order), F.lit(spread))


def number_within(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[str],
    output: str,
    spread: int = SPREAD,
) -> DataFrame:
    """Add ``output``: 0, 1, 2, ... within each group, in an order fixed by the data alone.

    Rows are ordered by ``(hash of order columns mod spread, order columns)``.  Ties in the
    order columns make the numbering arbitrary among tied rows only.
    """
    groups, order = list(groups), list(order)
    sub = "_sub"
    keyed = df.withColumn(sub, sub_group(order, spread))
    sizes = keyed.groupBy(*groups, sub).count()
    before = Window.partitionBy(*groups).orderBy(sub).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*groups, sub, F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset"))
    inner = Window.partitionBy(*groups, sub).orderBy(*order)
    numbered = keyed.join(offsets, [*groups, sub]).withColumn(
        output, F.col("_offset") + F.row_number().over(inner) - 1
    )
    return numbered.drop(sub, "_offset")


def number_by(df: DataFrame, order: str, output: str, buckets: int = 64) -> DataFrame:
    """Add ``output``: 1, 2, 3, ... over the whole frame in ascending numeric ``order``.

    Approximate quantiles of ``order`` (at most ``buckets - 1`` numbers reach the driver) cut
    the rows into ordered buckets; equal values always share a bucket.  Each bucket is
    numbered in its own task and shifted by the sizes of the buckets before it.
    """
    probabilities = [i / buckets for i in range(1, buckets)]
    bounds = sorted(set(df.approxQuantile(order, probabilities, 0.001))) if buckets > 1 else []
    bucket = sum((F.col(order) > F.lit(b)).cast("int") for b in bounds) if bounds else F.lit(0)
    keyed = df.withColumn("_bucket", bucket)
    sizes = keyed.groupBy("_bucket").count()
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset"))
    inner = Window.partitionBy("_bucket").orderBy(order)
    return (
        keyed.join(F.broadcast(offsets), "_bucket")
        .withColumn(output, F.col("_offset") + F.row_number().over(inner))
        .drop("_bucket", "_offset")
    )
