"""Parallel numbering: consecutive, ordered, independent of partitioning."""

from __future__ import annotations

import random

from learnsync.operators.ranking import number_by, number_within


def test_number_by_is_a_global_ascending_rank(spark):
    rng = random.Random(7)
    values = [rng.randrange(0, 500) for _ in range(3000)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id bigint, added_at bigint").repartition(11)
    ranked = sorted((r.rank, r.added_at) for r in number_by(df, "added_at", "rank", buckets=16).collect())
    assert [r for r, _ in ranked] == list(range(1, len(values) + 1))
    assert [v for _, v in ranked] == sorted(values)


def test_number_within_groups(spark):
    rows = [(g, f"k{i:04d}") for g in ("a", "b") for i in range(700 if g == "a" else 5)]
    df = spark.createDataFrame(rows, "g string, key string")
    first = {(r.g, r.key): r.n for r in number_within(df, ["g"], ["key"], "n", spread=8).collect()}
    again = {(r.g, r.key): r.n for r in number_within(df.repartition(5), ["g"], ["key"], "n", spread=8).collect()}
    assert first == again
    for g, size in (("a", 700), ("b", 5)):
        assert sorted(n for (grp, _), n in first.items() if grp == g) == list(range(size))
