"""Learner listing rows as a stream: keep each learner's newest record planned against the map."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnsync.functions.numbers import epoch_seconds_to_ms
from learnsync.operators.dedup import keep_last_per_key
from learnsync.operators.entities import CONTACTS
from learnsync.operators.reconcile import mapped_ids
from learnsync.plans.state import KeyedTable, StateStore
from learnsync.session import materialize
from learnsync.streaming.common import landed_path, landed_schema, run_available


def stream_learner_changes(
    spark: SparkSession,
    source: str,
    contact_map: DataFrame,
    work_root: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Consume landed learner rows and return each learner's newest record with its action.

    Micro-batch ``b`` merges its newest row (highest ``ord``) per learner into version ``b`` of a keyed
    table and commits version ``b + 1``; only the buckets that its learners fall into are rewritten, and
    a replayed micro-batch rebuilds the same version.  So the table has one row per learner however
    long the stream runs, and does not depend on how the rows were split into micro-batches or on
    restarts.  Every landed row counts, however late.
    """
    root = work_root.rstrip("/")
    schema = landed_schema(spark, source)
    store = StateStore(spark, f"{root}/state")
    newest = KeyedTable(store, "newest", ["id"], schema, lambda old, new: keep_last_per_key(old.unionByName(new), ["id"], "ord"))
    if store.latest_version() is None:
        newest.start(0)
        store.commit(0, "empty")
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def merge(batch: DataFrame, batch_id: int) -> None:
        newest.merge(batch_id + 1, batch_id, materialize(keep_last_per_key(batch, ["id"], "ord"), "learners"))
        store.commit(batch_id + 1, f"batch-{batch_id}")

    query = (
        reader.parquet(landed_path(source))
        .writeStream.foreachBatch(merge)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
    latest = newest.read(store.latest_version())
    ids = mapped_ids(contact_map, CONTACTS)
    return latest.join(ids, latest["id"] == ids["user_id"], "left").select(
        latest["id"].alias("user_id"),
        "ord",
        epoch_seconds_to_ms(F.col("last_updated_timestamp")).alias("last_updated_ms"),
        F.when(F.col("remote_id").isNotNull(), "update").otherwise("create").alias("action"),
        "remote_id",
        "email",
    )
