"""CRM responses as a stream: merge each micro-batch's acks into the id maps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from learnsync.operators import idmaps
from learnsync.plans.kept import Kept
from learnsync.plans.state import StateStore
from learnsync.streaming.common import landed_path, landed_schema, run_available


def stream_ack_merge(
    spark: SparkSession,
    source: str,
    contact_map: DataFrame,
    course_map: DataFrame,
    enrollment_map: DataFrame,
    work_root: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Consume landed CRM responses; return the final id maps in long form.

    Micro-batch ``b`` reads state version ``b`` (version 0 holds the given maps and their
    ledger of CRM ids), applies its acks and commits version ``b + 1``; a replayed micro-batch
    rebuilds the same version from the same predecessor.  Only the buckets that its acks fall into are
    rewritten.  Since the ledger remembers the owner of every CRM id, the final maps equal applying all
    acks at once, for any split into micro-batches.
    Responses are expected to land in ``received_at`` order.
    """
    root = work_root.rstrip("/")
    store = StateStore(spark, f"{root}/state")
    kept = Kept(store)
    if store.latest_version() is None:
        kept.seed_maps(idmaps.long_maps(contact_map, course_map, enrollment_map))
        store.commit(0, "given")
    reader = spark.readStream.schema(landed_schema(spark, source))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    responses = reader.parquet(landed_path(source))

    def merge(batch: DataFrame, batch_id: int) -> None:
        kept.merge_acks(batch_id + 1, batch_id, batch)
        store.commit(batch_id + 1, f"batch-{batch_id}")

    query = (
        responses.writeStream.foreachBatch(merge)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
    return kept.maps.read(store.latest_version()).select("entity", "user_id", "course_id", "remote_id")
