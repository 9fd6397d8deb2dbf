"""The sync stream over several landings ends where a full computation over all landed rows ends."""

from __future__ import annotations

import json
import shutil
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from learnsync import streaming
from learnsync.plans.staging import Staging
from learnsync.sources.tables import load_tables
from learnsync.streaming.sync import ARRIVALS
from tests.test_streaming import land

PARTS = 3


@pytest.fixture(scope="module")
def landed(spark, data_root):
    """Tables landed in three steps, with one run of the stream after each; the folder and the outbox."""
    source, folder, work = data_root / "sf0.001", Path(tempfile.mkdtemp(prefix="landing-")), tempfile.mkdtemp(prefix="sync-")
    for path in source.glob("*.parquet"):
        if path.stem not in ARRIVALS:
            shutil.copy(path, folder / path.name)
    for part in range(PARTS):
        for name, at in ARRIVALS.items():
            target = folder / f"{name}.parquet"
            target.mkdir(exist_ok=True)
            land(source / f"{name}.parquet", at, PARTS, folder=target, only={part})
        outbox = streaming.stream_sync(spark, str(folder), work)
    return folder, work, outbox


def sent(outbox, entity):
    """Key -> properties as last sent."""
    rows = outbox.where((F.col("entity") == entity) & F.col("action").isin("create", "update")).orderBy("run_id").collect()
    return {row.record_key: json.loads(row.payload)["properties"] for row in rows}


def test_every_change_reaches_the_outbox(spark, landed):
    folder, work, outbox = landed
    assert {row.run_id for row in outbox.select("run_id").distinct().collect()} == {f"batch-{n}" for n in range(PARTS)}
    # Before every update time, so that all readable rows count as changed.
    whole = Staging(spark, load_tables(spark, str(folder)), 0, watermark=-1)
    contacts = {str(row.user_id): row.asDict() for row in whole.contacts.collect()}
    assert sent(outbox, "contacts") == contacts
    assert set(sent(outbox, "courses")) == {str(row.course_id) for row in whole.courses.select("course_id").collect()}
    enrollments = {f"{row.user_id}:{row.course_id}": row.asDict() for row in whole.enrollments.collect()}
    assert sent(outbox, "enrollments") == enrollments


def test_nothing_is_both_sent_and_quarantined(spark, landed):
    _, work, outbox = landed
    quarantined = spark.read.parquet(f"{work}/quarantine").select("run_id", "entity", "record_key")
    actions = outbox.where(F.col("action").isin("create", "update"))
    assert quarantined.count() > 0
    assert actions.join(quarantined, ["run_id", "entity", "record_key"], "left_semi").count() == 0


def test_restart_changes_nothing(spark, landed):
    folder, work, outbox = landed
    before = sorted(map(tuple, outbox.collect()))
    assert sorted(map(tuple, streaming.stream_sync(spark, str(folder), work).collect())) == before
