"""Selecting what changed since the stored watermark."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CUSTOM_FIELDS = ("custom_field_3", "custom_field_4", "custom_field_5", "custom_field_6", "custom_field_7")


# Condition on flagged courses: those that a run sends.
SELECTED = "by_fields OR by_time"


def _scheduled() -> Column:
    return F.coalesce(*[F.col(c) for c in CUSTOM_FIELDS]).isNotNull()


def read_watermark(sync_cursor: DataFrame) -> int:
    """The largest stored watermark in epoch ms, 0 when none is stored.

    A single scalar reaches the driver; it is then a literal in every filter that uses it.
    """
    value = sync_cursor.agg(F.max("last_modified_time").alias("w")).first()["w"]
    return 0 if value is None else int(value)


def changed_users(users: DataFrame, watermark: int) -> DataFrame:
    """Learners (one typed row per user) updated strictly after the watermark.

    Rows without a readable update time are not selected; they are quarantined instead.
    Inactive learners are selected like active ones.
    """
    return users.where(F.col("updated_ms") > F.lit(watermark)).select("user_id", "updated_ms")


def syncable_courses(courses: DataFrame, watermark: int) -> DataFrame:
    """Courses (one typed row per course) to sync: any custom field 3-7 set, or updated later.

    An empty custom field counts as set, so scheduled courses are selected on every run.  An
    unreadable update time counts as not updated.
    """
    by_time = F.coalesce(F.col("updated_ms") > F.lit(watermark), F.lit(False))
    return courses.withColumn("by_fields", _scheduled()).withColumn("by_time", by_time).where(SELECTED)


def flag_landed_courses(courses: DataFrame, landed: DataFrame) -> DataFrame:
    """All courses, flagged as in ``syncable_courses``; ``by_time`` marks those among ``landed`` (``course_id``).

    A stream knows which rows are new.  Their update times don't tell, since every update happens
    before it lands.
    """
    marks = landed.select("course_id").distinct().withColumn("_landed", F.lit(True))
    flagged = courses.withColumn("by_fields", _scheduled()).join(marks, "course_id", "left")
    return flagged.withColumn("by_time", F.coalesce("_landed", F.lit(False))).drop("_landed")


def affected_users(changed: DataFrame, rosters: DataFrame, staged_courses: DataFrame) -> DataFrame:
    """Learners whose enrollments are refreshed: changed learners and members of staged courses."""
    members = rosters.join(staged_courses.select("course_id"), "course_id", "left_semi").select("user_id")
    return changed.select("user_id").unionByName(members).distinct()
