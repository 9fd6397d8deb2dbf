"""Scans over the CRM's answers to earlier dispatches: acknowledged ids, conflicts, refusals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnsync.functions.numbers import parse_int
from learnsync.operators.entities import key_is_complete, record_key_of
from learnsync.sources.schemas import CRM_BATCH_BODY, CRM_SINGLE_BODY

CREATED = 201
CONFLICT = 409
INVALID = 400


def _valid_json(body: Column) -> Column:
    return F.json_object_keys(body).isNotNull()


def _keys(entity: Column, props: Column) -> list[Column]:
    """Source key columns of an ack; an entity never carries the key it does not use."""
    return [
        F.when(entity != "courses", parse_int(props["user_id"])).alias("user_id"),
        F.when(entity != "contacts", parse_int(props["course_id"])).alias("course_id"),
    ]


def _with_bad(df: DataFrame) -> DataFrame:
    complete = key_is_complete(F.col("entity"), F.col("user_id"), F.col("course_id"))
    return df.withColumn("bad", ~complete | F.col("remote_id").isNull())


def harvest_batch_ids(responses: DataFrame) -> DataFrame:
    """One row per ``results[]`` element of successful batch creates, with its position.

    Keys and ids are decimal-integer text (surrounding spaces ignored) and NULL otherwise;
    ``bad`` marks an element missing a value its entity needs.  Bodies that are not valid JSON
    give no rows (``crm_quarantine`` lists them).
    """
    batches = responses.where(
        (F.col("status_code") == CREATED) & (F.col("operation") == "batch_create") & _valid_json(F.col("body"))
    ).select(
        "response_id", "entity", "received_at", F.from_json("body", CRM_BATCH_BODY).alias("doc")
    )
    elements = batches.select(
        "response_id", "entity", "received_at", F.posexplode("doc.results").alias("pos", "r")
    )
    return _with_bad(
        elements.select(
            "response_id",
            F.col("pos").cast("int").alias("pos"),
            "entity",
            *_keys(F.col("entity"), F.col("r.properties")),
            parse_int(F.col("r.id")).alias("remote_id"),
            "received_at",
        )
    )


def harvest_single_ids(responses: DataFrame) -> DataFrame:
    """One row per successful single-record create whose body is valid JSON."""
    singles = responses.where(
        (F.col("status_code") == CREATED) & (F.col("operation") == "create") & _valid_json(F.col("body"))
    ).select("response_id", "entity", "received_at", F.from_json("body", CRM_SINGLE_BODY).alias("doc"))
    return _with_bad(
        singles.select(
            "response_id",
            "entity",
            *_keys(F.col("entity"), F.col("doc.properties")),
            parse_int(F.col("doc.id")).alias("remote_id"),
            "received_at",
        )
    )


def harvest_acks(responses: DataFrame) -> DataFrame:
    """Batch and single acks together, each with its claim position ``(received_at, response_id, pos)``."""
    batch = harvest_batch_ids(responses)
    single = harvest_single_ids(responses).withColumn("pos", F.lit(0))
    columns = ["entity", "user_id", "course_id", "remote_id", "received_at", "response_id", "pos", "bad"]
    return batch.select(*columns).unionByName(single.select(*columns))


def conflicts(responses: DataFrame) -> DataFrame:
    """Creates the CRM refused as already existing, with the id it reported for the key."""
    refused = responses.where((F.col("status_code") == CONFLICT) & _valid_json(F.col("body"))).select(
        "response_id", "entity", "received_at", F.from_json("body", CRM_SINGLE_BODY).alias("doc")
    )
    rows = refused.where(F.col("doc.category") == "CONFLICT").select(
        "response_id",
        "entity",
        "received_at",
        *_keys(F.col("entity"), F.col("doc.properties")),
        parse_int(F.element_at("doc.context.id", 1)).alias("remote_id"),
    )
    complete = key_is_complete(F.col("entity"), F.col("user_id"), F.col("course_id"))
    return rows.where(complete & F.col("remote_id").isNotNull()).withColumn(
        "record_key", record_key_of(F.col("entity"), F.col("user_id"), F.col("course_id"))
    )


def validation_errors(responses: DataFrame) -> DataFrame:
    """Creates the CRM refused as invalid (status 400), by entity and source key, with its message."""
    refused = responses.where((F.col("status_code") == INVALID) & _valid_json(F.col("body"))).select(
        "response_id",
        "entity",
        "received_at",
        F.get_json_object("body", "$.message").alias("message"),
        F.from_json("body", CRM_SINGLE_BODY).alias("doc"),
    )
    return refused.select(
        "response_id", "entity", "received_at", "message", *_keys(F.col("entity"), F.col("doc.properties"))
    )


def crm_quarantine(responses: DataFrame) -> DataFrame:
    """Create responses that cannot be used: unparsable bodies and acks missing a value.

    Columns: ``response_id, pos, entity, reason`` with reason ``unparsable_body`` or ``bad_ack``.
    """
    created = responses.where(F.col("status_code") == CREATED)
    unparsable = created.where(~_valid_json(F.col("body"))).select(
        "response_id", F.lit(None).cast("int").alias("pos"), "entity", F.lit("unparsable_body").alias("reason")
    )
    bad = harvest_acks(responses).where("bad").select(
        "response_id", F.col("pos").cast("int"), "entity", F.lit("bad_ack").alias("reason")
    )
    return unparsable.unionByName(bad)
