"""Keyed deduplication: the last listed row of a key replaces every earlier one whole."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_last_per_key(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """One row per key: the row with the highest ``order``, every column copied unchanged.

    A NULL in the winning row wins over a value in an earlier row; values are never merged.
    Written as an aggregate of ``max(struct(order, ...))`` rather than a ranking window, so
    each map task first keeps one row per key (partial aggregation) and a key repeated
    millions of times does not reach a single task.  Rows equal in ``order`` are copies, and
    the struct comparison makes the pick deterministic regardless.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c != order]
    last = df.groupBy(*keys).agg(F.max(F.struct(order, *rest)).alias("_last"))
    return last.select(*[F.col(k) if k in keys else F.col(f"_last.{k}").alias(k) for k in df.columns])
