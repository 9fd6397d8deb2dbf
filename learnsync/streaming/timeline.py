"""Timeline events as a stream: keep the set of learners who answered each course's assignments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnsync.sources.lms import ANSWERED
from learnsync.streaming.common import landed_path, landed_schema, read_batches, run_available


def stream_timeline_completers(
    spark: SparkSession,
    source: str,
    units: DataFrame,
    work_root: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Consume landed timeline events; return distinct ``(course_id, user_id)`` completers.

    ``units`` (``course_id, unit_id`` of assignment units) is a static table joined to each
    micro-batch.  A streaming de-duplication on ``(course_id, user_id)`` emits each pair once,
    however many answers or re-landed copies arrive; no event-time cut-off applies, so late
    events count.  Emitted pairs are written under their batch id.
    """
    root = work_root.rstrip("/")
    schema = landed_schema(spark, source)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    events = reader.parquet(landed_path(source))
    answered = events.where((F.col("event_type") == ANSWERED) & F.col("user_id").isNotNull()).select(
        "unit_id", "user_id"
    )
    pairs = (
        answered.join(units.select("course_id", "unit_id"), "unit_id")
        .select("course_id", "user_id")
        .dropDuplicates(["course_id", "user_id"])
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/pairs/batch={batch_id}")

    query = (
        pairs.writeStream.outputMode("append")
        .foreachBatch(write)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
    return read_batches(spark, f"{root}/pairs", pairs.schema).select("course_id", "user_id").distinct()
