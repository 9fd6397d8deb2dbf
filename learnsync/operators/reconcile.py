"""Reconciling staged records with the id maps: creates, updates and association edges.

Id maps keep every source key the CRM ever acknowledged and grow without bound, so they are
never broadcast by hint; adaptive execution picks the join strategy from measured sizes.  A
map row with a NULL CRM id counts as absent, which makes its record a create only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnsync.operators.entities import EntitySpec


def mapped_ids(id_map: DataFrame, spec: EntitySpec) -> DataFrame:
    """One non-NULL CRM id per source key (the largest if a key was mapped twice)."""
    keys = list(spec.keys)
    return id_map.where(F.col("remote_id").isNotNull()).groupBy(*keys).agg(F.max("remote_id").alias("remote_id"))


def with_refused(id_map: DataFrame, conflicts: DataFrame, spec: EntitySpec) -> DataFrame:
    """One CRM id per source key: that of the map, else the one its latest conflict reports.

    Both sides are narrow, so staged records need only one join to find either.
    """
    none = F.lit(None).cast("bigint")
    latest = F.max_by("remote_id", F.struct("received_at", "response_id"))
    reported = conflicts.groupBy(*spec.keys).agg(latest.alias("_reported")).withColumn("_mapped", none)
    known = id_map.select(*spec.keys, none.alias("_reported"), F.col("remote_id").alias("_mapped")).unionByName(reported)
    return known.groupBy(*spec.keys).agg(F.coalesce(F.max("_mapped"), F.max("_reported")).alias("remote_id"))


def plan_creates(staged: DataFrame, id_map: DataFrame, spec: EntitySpec) -> DataFrame:
    """Staged records whose key has no CRM id; columns unchanged."""
    return staged.join(mapped_ids(id_map, spec).select(*spec.keys), list(spec.keys), "left_anti")


def plan_updates(staged: DataFrame, id_map: DataFrame, spec: EntitySpec) -> DataFrame:
    """Staged records whose key has a CRM id, with that id; values are not compared."""
    return staged.join(mapped_ids(id_map, spec), list(spec.keys), "inner").select(*staged.columns, "remote_id")


def with_remote_ids(staged: DataFrame, id_map: DataFrame, spec: EntitySpec) -> DataFrame:
    """Every staged record with its CRM id, NULL where it has none: creates and updates in one pass."""
    return staged.join(mapped_ids(id_map, spec), list(spec.keys), "left").select(*staged.columns, "remote_id")


def contact_enrollment_edges(contact_map: DataFrame, enrollment_map: DataFrame) -> DataFrame:
    """CRM contact id -> CRM enrollment id for every mapped enrollment of a mapped contact."""
    contacts = contact_map.where(F.col("remote_id").isNotNull()).select("user_id", F.col("remote_id").alias("from_id"))
    enrollments = enrollment_map.where(F.col("remote_id").isNotNull()).select(
        "user_id", F.col("remote_id").alias("to_id")
    )
    return enrollments.join(contacts, "user_id").select("from_id", "to_id")


def course_enrollment_edges(course_map: DataFrame, enrollment_map: DataFrame) -> DataFrame:
    """CRM course id -> CRM enrollment id for every mapped enrollment of a mapped course.

    A mandatory course holds a large share of all enrollments; the course side is small and
    adaptive execution either broadcasts it or splits the hot course's partition.
    """
    courses = course_map.where(F.col("remote_id").isNotNull()).select("course_id", F.col("remote_id").alias("from_id"))
    enrollments = enrollment_map.where(F.col("remote_id").isNotNull()).select(
        "course_id", F.col("remote_id").alias("to_id")
    )
    return enrollments.join(courses, "course_id").select("from_id", "to_id")
