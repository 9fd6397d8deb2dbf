"""Id maps: merging CRM acknowledgements, refusing colliding claims, checking the maps.

The three maps are handled together in a long form ``(entity, record_key, user_id,
course_id, remote_id)``; ``user_id`` is NULL for courses and ``course_id`` NULL for contacts.

Claims are ordered by ``(received_at, response_id, pos)``.  Every CRM id is first owned by
the map that already holds it, then by the earliest claim of it; any other key claiming that
id is refused.  A ledger remembers this with one row per CRM id, so applying acks in several
micro-batches in the order they were received gives the same maps as applying them all at once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnsync.operators.entities import record_key_of
from learnsync.session import materialize

LONG_COLUMNS = ["entity", "record_key", "user_id", "course_id", "remote_id"]
MAP_SCHEMA = "entity string, record_key string, user_id long, course_id long, remote_id long"
LEDGER_SCHEMA = "entity string, remote_id long, owner string, holders long, acked boolean"
LEDGER_COLUMNS = ["entity", "remote_id", "owner", "holders", "acked"]


def long_maps(contact_map: DataFrame, course_map: DataFrame, enrollment_map: DataFrame) -> DataFrame:
    """The three id maps as one long frame."""
    none = F.lit(None).cast("bigint")
    parts = [
        contact_map.select(F.lit("contacts").alias("entity"), "user_id", none.alias("course_id"), "remote_id"),
        course_map.select(F.lit("courses").alias("entity"), none.alias("user_id"), "course_id", "remote_id"),
        enrollment_map.select(F.lit("enrollments").alias("entity"), "user_id", "course_id", "remote_id"),
    ]
    both = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return both.withColumn("record_key", _key()).select(*LONG_COLUMNS)


def split_maps(long: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Back to ``(contact_map, course_map, enrollment_map)``."""
    entity = F.col("entity")
    return (
        long.where(entity == "contacts").select("user_id", "remote_id"),
        long.where(entity == "courses").select("course_id", "remote_id"),
        long.where(entity == "enrollments").select("user_id", "course_id", "remote_id"),
    )


def _key() -> Column:
    return record_key_of(F.col("entity"), F.col("user_id"), F.col("course_id"))


def seed_ledger(long: DataFrame) -> DataFrame:
    """The ledger of the given maps: one row per CRM id with its ``owner`` and how many keys hold it."""
    return long.where(F.col("remote_id").isNotNull()).groupBy("entity", "remote_id").agg(
        F.min("record_key").alias("owner"), F.count_distinct("record_key").alias("holders"), F.lit(False).alias("acked")
    )


def distinct_acks(acks: DataFrame) -> DataFrame:
    """Usable acks (``bad`` false), identical ones counted once at their earliest claim."""
    at = F.struct("received_at", F.col("response_id").cast("bigint").alias("response_id"), F.col("pos").cast("int").alias("pos"))
    return (
        acks.where(~F.col("bad"))
        .withColumn("record_key", _key())
        .groupBy(*LONG_COLUMNS)
        .agg(F.min(at).alias("at"))
    )


@dataclass(frozen=True)
class JudgedAcks:
    map_rows: DataFrame  # rows that take the place of their keys' map rows, long form
    rejected: DataFrame  # entity, user_id, course_id, remote_id, reason
    ledger_rows: DataFrame  # new and changed rows of the ledger


def judge_acks(incoming: DataFrame, ledger: DataFrame) -> JudgedAcks:
    """Decide which of ``distinct_acks`` hold.

    ``ledger`` needs no rows besides those of the ids that the acks name.  An accepted ack that is
    delivered again changes nothing; a refused one is refused again.
    """
    id_key = ["entity", "remote_id"]
    known = ledger.join(incoming.select(*id_key).distinct(), id_key, "left_semi")
    first = incoming.groupBy(*id_key).agg(F.min(F.struct("at", "record_key"))["record_key"].alias("_first"))
    judged = (
        incoming.join(first, id_key)
        .join(known, id_key, "left")
        .withColumn("_known", F.col("owner").isNotNull())
        .withColumn("owner", F.coalesce("owner", "_first"))
        .withColumn("holders", F.coalesce("holders", F.lit(0)))
        .withColumn("acked", F.coalesce("acked", F.lit(False)))
    )
    other = F.col("owner") != F.col("record_key")
    owned = (F.col("holders") > 1) | ((F.col("holders") == 1) & other)
    judged = materialize(judged.withColumn("reason", F.when(owned, "owned").when(other, "claimed")), "judged-acks")
    rejected = judged.where("reason IS NOT NULL").select("entity", "user_id", "course_id", "remote_id", "reason")
    latest = judged.where("reason IS NULL AND NOT acked").groupBy("entity", "record_key").agg(
        F.max_by(F.struct("user_id", "course_id", "remote_id"), "at").alias("_m")
    )
    ledger_rows = judged.groupBy(*id_key).agg(
        F.first("owner").alias("owner"),
        F.first("holders").alias("holders"),
        F.max(F.col("acked") | F.col("reason").isNull()).alias("acked"),
        F.first(F.col("_known") & F.col("acked")).alias("_same"),
    ).where("NOT _same")
    return JudgedAcks(
        map_rows=latest.select("entity", "record_key", "_m.user_id", "_m.course_id", "_m.remote_id"),
        rejected=rejected,
        ledger_rows=ledger_rows.select(*LEDGER_COLUMNS),
    )


@dataclass(frozen=True)
class AckResult:
    maps: DataFrame  # long form of the new maps
    rejected: DataFrame  # entity, user_id, course_id, remote_id, reason
    ledger: DataFrame  # to carry into the next application


def apply_acks(long: DataFrame, acks: DataFrame, ledger: DataFrame | None = None) -> AckResult:
    """Merge acks into the long maps, all as frames.

    Without a ``ledger`` of earlier applications it starts from the given maps.  A claim is refused
    when its id belongs to another key: ``owned`` when the given maps hold it, ``claimed`` when an
    earlier ack does.  Among a key's accepted claims the latest wins; it replaces the key's map row.
    Other map rows stay, NULL ids included; nothing is deleted.
    """
    ledger = seed_ledger(long) if ledger is None else ledger
    judged = judge_acks(materialize(distinct_acks(acks), "acks"), ledger)
    kept = long.join(judged.map_rows.select("entity", "record_key"), ["entity", "record_key"], "left_anti")
    old_claims = ledger.join(judged.ledger_rows.select("entity", "remote_id"), ["entity", "remote_id"], "left_anti")
    return AckResult(
        maps=kept.select(*LONG_COLUMNS).unionByName(judged.map_rows),
        rejected=judged.rejected,
        ledger=old_claims.select(*LEDGER_COLUMNS).unionByName(judged.ledger_rows),
    )


def id_map_violations(long: DataFrame) -> DataFrame:
    """Broken one-to-one rules: NULL ids, ids held by several keys, keys with several rows."""
    null_ids = long.where(F.col("remote_id").isNull()).select(
        "entity", "record_key", F.lit("null_remote_id").alias("reason"), F.lit(None).cast("bigint").alias("remote_id")
    )
    held = long.where(F.col("remote_id").isNotNull())
    shared_ids = held.groupBy("entity", "remote_id").agg(F.count_distinct("record_key").alias("_n")).where("_n > 1")
    shared = (
        held.join(shared_ids.select("entity", "remote_id"), ["entity", "remote_id"], "left_semi")
        .groupBy("entity", "record_key")
        .agg(F.min("remote_id").alias("remote_id"))
        .select("entity", "record_key", F.lit("shared_remote_id").alias("reason"), "remote_id")
    )
    repeated = (
        long.groupBy("entity", "record_key")
        .count()
        .where("count > 1")
        .select("entity", "record_key", F.lit("repeated_key").alias("reason"), F.lit(None).cast("bigint").alias("remote_id"))
    )
    return null_ids.unionByName(shared).unionByName(repeated).dropDuplicates(["entity", "record_key", "reason"])
