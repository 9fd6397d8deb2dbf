"""Streaming jobs equal their batch counterparts for any split into landed files and restarts."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pyarrow.parquet as pq

from learnsync import streaming
from learnsync.operators import idmaps
from learnsync.plans import jobs
from learnsync.plans.staging import Staging
from learnsync.plans.state import KeyedTable, StateStore
from learnsync.sources.tables import load_tables


def land(source: Path, order_by: str, parts: int, folder: Path | None = None, only=None) -> list[Path]:
    """Split a table into ``parts`` files in ``order_by`` order, oldest modification time first.

    ``only`` lands just the listed parts (later calls land the rest into the same folder).
    """
    table = pq.read_table(source).sort_by(order_by)
    folder = folder or Path(tempfile.mkdtemp(prefix="landed-"))
    size = -(-table.num_rows // parts)
    files = []
    for i in range(parts):
        if only is not None and i not in only:
            continue
        path = folder / f"part-{i:03d}.parquet"
        pq.write_table(table.slice(i * size, size), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        files.append(path)
    return files


def test_learner_changes_stream_equals_batch_after_restart(spark, data_root):
    sf = data_root / "sf0.001"
    tables = load_tables(spark, str(sf))
    files = land(sf / "learner_listing.parquet", "landed_at", 3, only={0, 1})
    work = tempfile.mkdtemp(prefix="learners-")
    streaming.stream_learner_changes(spark, str(files[0].parent), tables.contact_map, work, max_files_per_trigger=1)
    land(sf / "learner_listing.parquet", "landed_at", 3, folder=files[0].parent, only={2})
    result = streaming.stream_learner_changes(spark, str(files[0].parent), tables.contact_map, work, max_files_per_trigger=1)
    batch = jobs.keep_last_per_key(spark, str(sf))
    got = {(r.user_id, r.ord, r.email) for r in result.collect()}
    assert got == {(r.id, r.ord, r.email) for r in batch.collect()}
    store = StateStore(spark, f"{work}/state")
    assert store.latest_version() == 3
    assert KeyedTable(store, "newest", ["id"], tables.learner_listing.schema).read(3).count() == len(got)
    mapped = {r.user_id for r in tables.contact_map.where("remote_id is not null").collect()}
    assert all((r.action == "update") == (r.user_id in mapped) for r in result.collect())


def test_timeline_completers_stream_equals_batch(spark, data_root):
    sf = data_root / "sf0.001"
    staging = Staging(spark, load_tables(spark, str(sf)), jobs.DEFAULT_RUN_MS)
    files = land(sf / "unit_timeline.parquet", "landed_at", 4)
    work = tempfile.mkdtemp(prefix="timeline-")
    result = streaming.stream_timeline_completers(spark, str(files[0].parent), staging.units, work, max_files_per_trigger=1)
    assert {tuple(r) for r in result.collect()} == {tuple(r) for r in staging.completers.collect()}


def test_ack_merge_stream_equals_batch(spark, data_root):
    for folder in ("sf0.001", "sf0.01"):
        sf = data_root / folder
        tables = load_tables(spark, str(sf))
        files = land(sf / "crm_responses.parquet", "received_at", 3)
        work = tempfile.mkdtemp(prefix="acks-")
        result = streaming.stream_ack_merge(
            spark, str(files[0].parent), tables.contact_map, tables.course_map, tables.enrollment_map, work,
            max_files_per_trigger=1,
        )
        whole = idmaps.apply_acks(
            idmaps.long_maps(tables.contact_map, tables.course_map, tables.enrollment_map),
            jobs.crm.harvest_acks(tables.crm_responses),
        ).maps.select("entity", "user_id", "course_id", "remote_id")
        assert {tuple(r) for r in result.collect()} == {tuple(r) for r in whole.collect()}


def test_ack_stream_restart_after_more_files_land(spark, data_root):
    sf = data_root / "sf0.01"
    tables = load_tables(spark, str(sf))
    files = land(sf / "crm_responses.parquet", "received_at", 3, only={0})
    work = tempfile.mkdtemp(prefix="acks-restart-")

    def consume():
        return streaming.stream_ack_merge(
            spark, str(files[0].parent), tables.contact_map, tables.course_map, tables.enrollment_map, work,
            max_files_per_trigger=1,
        )

    consume()
    land(sf / "crm_responses.parquet", "received_at", 3, folder=files[0].parent, only={1, 2})
    result = consume()
    whole = idmaps.apply_acks(
        idmaps.long_maps(tables.contact_map, tables.course_map, tables.enrollment_map),
        jobs.crm.harvest_acks(tables.crm_responses),
    ).maps.select("entity", "user_id", "course_id", "remote_id")
    assert {tuple(r) for r in result.collect()} == {tuple(r) for r in whole.collect()}
