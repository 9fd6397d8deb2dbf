"""CRM payloads: create, update and association records, and batch requests.

Payloads are JSON text.  Every property is present, NULL as ``null``; numbers stay numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learnsync.operators.entities import EntitySpec
from learnsync.operators.ranking import sub_group

CONTACT_TO_ENROLLMENT = "student_class_instance_to_contact"
COURSE_TO_ENROLLMENT = "course_to_student_class_instance"

# Requests with fewer than N records: at most one per bucket, per entity and action.
BATCH_BUCKETS = 64
DEFAULT_BATCH_SIZE = 100


def properties_json(columns: Sequence[str]) -> Column:
    """The columns as one JSON object, NULL members kept."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "false"})


def sync_records(planned: DataFrame, spec: EntitySpec) -> DataFrame:
    """``(entity, action, record_key, remote_id, properties, payload)`` of records with their CRM ids.

    A record without an id is a create, any other an update of that id.
    """
    props = properties_json([c for c in planned.columns if c != "remote_id"])
    records = planned.select(
        F.lit(spec.name).alias("entity"),
        F.when(F.col("remote_id").isNull(), "create").otherwise("update").alias("action"),
        spec.record_key().alias("record_key"),
        "remote_id",
        props.alias("properties"),
    )
    create = F.concat(F.lit('{"properties":'), F.col("properties"), F.lit("}"))
    update = with_id(F.col("remote_id"), F.col("properties"))
    return records.withColumn("payload", F.when(F.col("remote_id").isNull(), create).otherwise(update))


def with_id(remote_id: Column, properties: Column) -> Column:
    return F.concat(F.lit('{"id":'), remote_id.cast("string"), F.lit(',"properties":'), properties, F.lit("}"))


def latest_conflicts(conflicts: DataFrame) -> DataFrame:
    """The id that the latest conflict of a key (by ``received_at, response_id``) reports."""
    return conflicts.groupBy("entity", "record_key").agg(
        F.max_by("remote_id", F.struct("received_at", "response_id")).alias("remote_id")
    )


def conflicts_to_updates(conflicts: DataFrame, creates: DataFrame) -> DataFrame:
    """Creates refused as already existing, re-planned as updates on the id the CRM returned."""
    return latest_conflicts(conflicts).join(creates.select("entity", "record_key", "properties"), ["entity", "record_key"]).select(
        "entity", "record_key", "remote_id", with_id(F.col("remote_id"), F.col("properties")).alias("payload")
    )


def association_records(edges: DataFrame, association_type: str) -> DataFrame:
    """``(type, from_id, to_id, payload)`` with ids as decimal text."""
    return edges.select(
        F.lit(association_type).alias("type"),
        F.col("from_id").cast("string").alias("from_id"),
        F.col("to_id").cast("string").alias("to_id"),
    ).withColumn(
        "payload",
        F.to_json(
            F.struct(
                F.struct(F.col("from_id").alias("id")).alias("from"),
                F.struct(F.col("to_id").alias("id")).alias("to"),
                F.col("type"),
            )
        ),
    )


def batch_payloads(records: DataFrame, size: int = DEFAULT_BATCH_SIZE, buckets: int = BATCH_BUCKETS) -> DataFrame:
    """Group ``(entity, action, record_key, payload)`` records into requests of at most ``size``.

    Records are spread over ``buckets`` by a hash of their key and numbered within their
    bucket in a fixed order; consecutive runs of ``size`` records form one request, so each bucket
    has at most one short request.  Request ids and contents depend on the records alone, not on
    partitioning or run order.  Payloads are shuffled once, by bucket, and sorted there; a request,
    the only thing gathered in memory, holds at most ``size`` records.
    """
    if size < 1:
        raise ValueError("batch size must be at least 1")
    keyed = records.withColumn("_bucket", F.pmod(F.xxhash64("record_key"), F.lit(buckets)))
    within = Window.partitionBy("entity", "action", "_bucket").orderBy(sub_group(["record_key"]), "record_key")
    numbered = keyed.withColumn("_n", F.row_number().over(within) - 1)
    chunked = numbered.withColumn("_chunk", F.floor(F.col("_n") / size).cast("bigint"))
    grouped = chunked.groupBy("entity", "action", "_bucket", "_chunk").agg(
        F.array_sort(F.collect_list(F.struct("_n", "payload"))).alias("_items")
    )
    payloads = F.transform("_items", lambda item: item["payload"])
    return grouped.select(
        "entity",
        "action",
        (F.col("_chunk") * buckets + F.col("_bucket")).alias("batch_id"),
        F.size("_items").cast("int").alias("n_records"),
        F.concat(F.lit('{"inputs": ['), F.array_join(payloads, ", "), F.lit("]}")).alias("body"),
    )
