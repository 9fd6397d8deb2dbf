"""The three synced entities and their source keys.

Contacts are keyed by user id, courses by course id and enrollments by both.  A record key is
the same key as text (``'user_id:course_id'`` for enrollments); it names a record in the
outbox, the quarantine and the id-map reports.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class EntitySpec:
    name: str
    keys: tuple[str, ...]
    map_table: str

    def record_key(self) -> Column:
        parts = [F.col(k).cast("string") for k in self.keys]
        return parts[0] if len(parts) == 1 else F.concat_ws(":", *parts)


CONTACTS = EntitySpec("contacts", ("user_id",), "contact_map")
COURSES = EntitySpec("courses", ("course_id",), "course_map")
ENROLLMENTS = EntitySpec("enrollments", ("user_id", "course_id"), "enrollment_map")
ENTITIES = (CONTACTS, COURSES, ENROLLMENTS)


def record_key_of(entity: Column, user_id: Column, course_id: Column) -> Column:
    """Record key for rows that mix entities."""
    return (
        F.when(entity == "contacts", user_id.cast("string"))
        .when(entity == "courses", course_id.cast("string"))
        .otherwise(F.concat_ws(":", user_id.cast("string"), course_id.cast("string")))
    )


def key_is_complete(entity: Column, user_id: Column, course_id: Column) -> Column:
    """True when a row carries every key its entity needs."""
    return (
        F.when(entity == "contacts", user_id.isNotNull())
        .when(entity == "courses", course_id.isNotNull())
        .when(entity == "enrollments", user_id.isNotNull() & course_id.isNotNull())
        .otherwise(F.lit(False))
    )
