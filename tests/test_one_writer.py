"""Only one run builds a state version; a run that died gives way; merges rewrite only their buckets."""

from __future__ import annotations

import tempfile
import threading
from pathlib import Path

import pytest

from learnsync.plans.kept import Kept
from learnsync.plans.state import KeyedTable, RunActive, StateStore
from learnsync.operators import idmaps
from learnsync.operators.dedup import keep_last_per_key


def test_of_runs_started_together_one_goes_on(spark):
    store, outcomes, start = StateStore(spark, tempfile.mkdtemp(prefix="claims-")), [], threading.Barrier(4)

    def run() -> None:
        start.wait()
        try:
            with store.claim(1):
                start.wait(timeout=60)  # hold the claim until all have tried
                outcomes.append("went on")
        except RunActive:
            outcomes.append("stopped")
            start.wait(timeout=60)

    threads = [threading.Thread(target=run) for _ in range(4)]
    for thread in threads:
        thread.start()
    for thread in threads:
        thread.join()
    assert sorted(outcomes) == ["stopped"] * 3 + ["went on"]


def test_claims_of_failed_and_dead_runs(spark):
    store = StateStore(spark, tempfile.mkdtemp(prefix="claims-"))
    with pytest.raises(ValueError):
        with store.claim(1):
            raise ValueError("the run fails")
    with store.claim(1) as still_held:  # released by the failed run
        with pytest.raises(RunActive):
            with store.claim(1):
                pass
        still_held()
        with store.claim(1, lease_seconds=0):  # as if the first had died long ago
            pass
        with pytest.raises(RunActive):
            still_held()
    store.commit(1, "first")
    with pytest.raises(RunActive):
        with store.claim(1):
            pass


def test_merge_rewrites_only_the_buckets_of_its_rows(spark):
    store = StateStore(spark, tempfile.mkdtemp(prefix="buckets-"))
    table = KeyedTable(store, "numbers", ["k"], "k long, v long", buckets=32)
    rows = lambda low, high, v: spark.createDataFrame([(k, v) for k in range(low, high)], "k long, v long")
    assert table.merge(0, None, rows(0, 500, 1)) == 32
    assert table.merge(1, 0, rows(497, 503, 2)) <= 6
    assert table.merge(2, 1, rows(0, 0, 3)) == 0
    assert {tuple(r) for r in table.read(2).collect()} == {(k, 1 if k < 497 else 2) for k in range(503)}
    assert table.read(0).count() == 500
    assert len(list(Path(store.root, "numbers", "v=000001").glob("bucket=*"))) <= 6


def test_older_rows_that_arrive_late_change_nothing(spark):
    store = StateStore(spark, tempfile.mkdtemp(prefix="late-"))
    newest = lambda old, new: keep_last_per_key(old.unionByName(new), ["k"], "at")
    table = KeyedTable(store, "latest", ["k"], "k long, at long, v string", newest)
    frame = lambda *rows: spark.createDataFrame(rows, "k long, at long, v string")
    table.merge(0, None, frame((1, 5, "new"), (2, 5, "new")))
    table.merge(1, 0, frame((1, 4, "old"), (2, 6, "newer")))
    assert sorted(tuple(r) for r in table.read(1).collect()) == [(1, 5, "new"), (2, 6, "newer")]


def test_ledger_has_one_row_per_crm_id(spark):
    given = idmaps.long_maps(
        spark.createDataFrame([(1, 7), (2, 7), (3, None)], "user_id bigint, remote_id bigint"),
        spark.createDataFrame([(1, 7)], "course_id bigint, remote_id bigint"),
        spark.createDataFrame([], "user_id bigint, course_id bigint, remote_id bigint"),
    )
    kept = Kept(StateStore(spark, tempfile.mkdtemp(prefix="ledger-")))
    kept.seed_maps(given)
    found = {(r.entity, r.remote_id, r.owner, r.holders) for r in kept.ledger.read(0).collect()}
    assert found == {("contacts", 7, "1", 2), ("courses", 7, "1", 1)}
