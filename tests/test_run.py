"""Whole runs: creates and updates partition the staged records, a stopped run resumes cleanly,
and a replayed run creates nothing already acknowledged."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from learnsync.plans import jobs
from learnsync.plans import run as run_plan
from learnsync.plans.kept import Kept
from learnsync.plans.state import StateStore
from learnsync.sources.tables import load_tables


class Stop(RuntimeError):
    pass


def _outbox_rows(spark, result):
    return sorted(tuple(r) for r in result.outbox(spark).select("entity", "action", "record_key", "payload").collect())


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return load_tables(spark, str(data_root / "sf0.001"))


@pytest.fixture(scope="module")
def clean_run(spark, tables):
    work = tempfile.mkdtemp(prefix="run-clean-")
    return work, run_plan.run_sync(spark, tables, work, jobs.DEFAULT_RUN_MS)


def test_creates_and_updates_partition_staged(spark, clean_run):
    work, result = clean_run
    outbox = result.outbox(spark)
    for entity in ("contacts", "courses", "enrollments"):
        staged = spark.read.parquet(f"{work}/staging/{entity}")
        keys = (
            staged.select(F.concat_ws(":", *[F.col(k).cast("string") for k in (["user_id"] if entity == "contacts" else ["course_id"] if entity == "courses" else ["user_id", "course_id"])]).alias("k"))
        )
        planned = outbox.where((F.col("entity") == entity) & F.col("action").isin("create", "update"))
        assert planned.count() == planned.select("record_key").distinct().count()
        assert sorted(r.k for r in keys.collect()) == sorted(r.record_key for r in planned.collect())


def test_stopped_run_resumes_without_loss_or_doubles(spark, tables, clean_run):
    _, clean = clean_run
    work = tempfile.mkdtemp(prefix="run-stopped-")

    def stop(step):
        if step == "outbox:courses":
            raise Stop(step)

    with pytest.raises(Stop):
        run_plan.run_sync(spark, tables, work, jobs.DEFAULT_RUN_MS, on_step=stop)
    store = StateStore(spark, f"{work}/state")
    assert store.latest_version() is None
    resumed = run_plan.run_sync(spark, tables, work, jobs.DEFAULT_RUN_MS)
    assert resumed.run_id == clean.run_id
    assert store.latest_version() == 1
    assert _outbox_rows(spark, resumed) == _outbox_rows(spark, clean)


def test_replayed_run_creates_only_pending_contacts(spark, tables, data_root):
    work = tempfile.mkdtemp(prefix="run-replay-")
    run_plan.run_sync(spark, tables, work, jobs.DEFAULT_RUN_MS)
    second = run_plan.run_sync(spark, tables, work, jobs.DEFAULT_RUN_MS)
    assert second.version == 2
    creates = {
        int(r.record_key)
        for r in second.outbox(spark).where((F.col("entity") == "contacts") & (F.col("action") == "create")).collect()
    }
    pending = {r.user_id for r in jobs.pending_contact_creates(spark, str(data_root / "sf0.001")).collect()}
    # The second run starts from a watermark advanced to the run start, so it stages a subset.
    assert creates <= pending
    watermark = StateStore(spark, f"{work}/state").read("watermark").first().last_modified_time
    assert watermark == run_plan.advance_watermark(0, jobs.DEFAULT_RUN_MS)


@pytest.mark.parametrize("stop_at", ["staged", "outbox:enrollments", "state-written"])
def test_stop_at_any_step_resumes(spark, tables, clean_run, stop_at):
    _, clean = clean_run
    work = tempfile.mkdtemp(prefix="run-stop-")

    def stop(step):
        if step == stop_at:
            raise Stop(step)

    with pytest.raises(Stop):
        run_plan.run_sync(spark, tables, work, jobs.DEFAULT_RUN_MS, on_step=stop)
    resumed = run_plan.run_sync(spark, tables, work, jobs.DEFAULT_RUN_MS)
    assert (resumed.run_id, resumed.version) == (clean.run_id, 1)
    assert StateStore(spark, f"{work}/state").latest_version() == 1
    assert _outbox_rows(spark, resumed) == _outbox_rows(spark, clean)


def test_resumed_run_parses_again_only_if_more_has_landed(spark, tables, monkeypatch):
    parsed, take_in = [], Kept.take_in
    monkeypatch.setattr(Kept, "take_in", lambda self, *given: parsed.append(given) or take_in(self, *given))
    work = tempfile.mkdtemp(prefix="run-parsed-")

    def stop(step):
        if step == "staged":
            raise Stop(step)

    fewer = tables.replace(lms_responses=tables.lms_responses.where("response_id % 2 = 0"))
    for given, times in ((fewer, 1), (fewer, 1), (tables, 2)):
        with pytest.raises(Stop):
            run_plan.run_sync(spark, given, work, jobs.DEFAULT_RUN_MS, on_step=stop)
        assert len(parsed) == times
    assert Kept(StateStore(spark, f"{work}/state")).responses.read(1).count() == tables.lms_responses.count()
