"""Scans over the learning system's landed data: listings, detail responses and timeline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnsync.functions.dates import with_epoch_ms
from learnsync.functions.numbers import epoch_seconds_to_ms, parse_int
from learnsync.sources.schemas import COURSE_DOCUMENT, USER_DOCUMENT

COURSE_ENDPOINT = "courses/id"
USER_ENDPOINT = "users/id"
# Timeline event that marks an answered assignment.
ANSWERED = "unitprogress_assignment_answered"
# Unit type of an assignment in a course document (compared case-sensitively).
ASSIGNMENT = "Assignment"

NOT_FOUND_TEXT = "does not exist"
ERROR_TEXT = "error"


def response_class(body: Column, whole_body: bool = False) -> Column:
    """``not_found``, ``error`` or ``ok`` for a response body; the HTTP status is ignored.

    By default only a top-level ``error`` member counts: ``not_found`` when its JSON text
    contains "does not exist", else ``error``.  A body that is not a JSON object or array
    (empty, HTML, truncated) is ``error``.  With ``whole_body`` the two substring tests run on
    the whole text instead, so a valid document that mentions "error" anywhere is ``error``.
    """
    keys = F.json_object_keys(body)
    is_json = keys.isNotNull() | F.json_array_length(body).isNotNull()
    if whole_body:
        not_found = body.contains(NOT_FOUND_TEXT)
        error = body.contains(ERROR_TEXT)
    else:
        error = F.coalesce(F.array_contains(keys, ERROR_TEXT), F.lit(False))
        not_found = error & F.coalesce(F.get_json_object(body, "$.error").contains(NOT_FOUND_TEXT), F.lit(False))
    return (
        F.when(not_found, "not_found")
        .when(error, "error")
        .when(~is_json, "error")
        .otherwise("ok")
    )


def classify_responses(responses: DataFrame, whole_body: bool = False) -> DataFrame:
    """Every landed response with its class; the body itself is left behind."""
    return responses.select(
        "response_id",
        "endpoint",
        "user_id",
        "course_id",
        "page",
        "fetched_at",
        response_class(F.col("body"), whole_body).alias("class"),
    )


def latest_ok_responses(classified: DataFrame, endpoint: str, keys: list[str]) -> DataFrame:
    """Response ids of the latest ``ok`` response per key (ties: the higher response id).

    Only narrow columns are grouped; bodies are fetched afterwards by a semi join on the
    winning ids, so documents cross the network once.
    """
    latest = F.max(F.struct("fetched_at", "response_id")).alias("latest")
    return (
        classified.where((F.col("endpoint") == endpoint) & (F.col("class") == "ok"))
        .groupBy(*keys)
        .agg(latest)
        .select(*keys, F.col("latest.response_id").alias("response_id"))
    )


def course_pages(responses: DataFrame, classified: DataFrame | None = None) -> DataFrame:
    """One parsed course document per (course_id, page): the latest ok response of that page."""
    classified = classify_responses(responses) if classified is None else classified
    winners = latest_ok_responses(classified, COURSE_ENDPOINT, ["course_id", "page"]).select("response_id")
    bodies = responses.where(F.col("endpoint") == COURSE_ENDPOINT)
    return bodies.join(winners, "response_id", "left_semi").select(
        "course_id", "page", "fetched_at", "response_id", F.from_json("body", COURSE_DOCUMENT).alias("doc")
    )


def course_units(pages: DataFrame) -> DataFrame:
    """Every unit entry of every kept page: ``(course_id, page, unit_id, type, bad)``."""
    return pages.select("course_id", "page", F.explode("doc.units").alias("u")).select(
        "course_id",
        "page",
        parse_int(F.col("u.id")).alias("unit_id"),
        F.col("u.type").alias("type"),
        parse_int(F.col("u.id")).isNull().alias("bad"),
    )


def course_members(pages: DataFrame) -> DataFrame:
    """Every roster entry of every kept page: ``(course_id, page, user_id, bad)``."""
    return pages.select("course_id", "page", F.explode("doc.users").alias("m")).select(
        "course_id",
        "page",
        parse_int(F.col("m.id")).alias("user_id"),
        parse_int(F.col("m.id")).isNull().alias("bad"),
    )


def assignment_units(pages: DataFrame) -> DataFrame:
    """Distinct ``(course_id, unit_id)`` whose unit type is exactly ``Assignment``."""
    units = course_units(pages)
    return (
        units.where(~F.col("bad") & (F.col("type") == ASSIGNMENT))
        .select("course_id", "unit_id")
        .distinct()
    )


def course_rosters(pages: DataFrame) -> DataFrame:
    """Distinct ``(course_id, user_id)`` over all roster pages, whatever the role or status."""
    return course_members(pages).where(~F.col("bad")).select("course_id", "user_id").distinct()


def scan_course_details(pages: DataFrame) -> DataFrame:
    """One row per course with an ok document: its pages, units, roster and skipped entries.

    This is the report form, with the units and roster as sorted arrays.  The sync itself
    works on the exploded forms (``course_units``, ``course_rosters``) so that a course with a
    very large roster is never gathered into a single row.
    """
    units = course_units(pages)
    members = course_members(pages)
    unit_summary = units.groupBy("course_id").agg(
        F.array_sort(F.collect_set(F.when(~F.col("bad"), F.struct("unit_id", "type")))).alias("units"),
        F.sum(F.col("bad").cast("int")).alias("bad_units"),
    )
    member_keys = members.where(~F.col("bad")).select("course_id", "user_id").distinct()
    member_summary = member_keys.groupBy("course_id").agg(
        F.array_sort(F.collect_list("user_id")).alias("user_ids")
    )
    bad_members = members.groupBy("course_id").agg(F.sum(F.col("bad").cast("int")).alias("bad_members"))
    page_counts = pages.groupBy("course_id").agg(F.count_distinct("page").cast("int").alias("pages"))
    empty_units = F.array().cast("array<struct<unit_id:bigint,type:string>>")
    return (
        page_counts.join(unit_summary, "course_id", "left")
        .join(member_summary, "course_id", "left")
        .join(bad_members, "course_id", "left")
        .select(
            "course_id",
            "pages",
            F.coalesce("units", empty_units).alias("units"),
            F.coalesce("user_ids", F.array().cast("array<bigint>")).alias("user_ids"),
            (F.coalesce("bad_units", F.lit(0)) + F.coalesce("bad_members", F.lit(0))).cast("int").alias("bad_entries"),
        )
    )


def user_documents(responses: DataFrame, users: DataFrame | None = None, classified: DataFrame | None = None) -> DataFrame:
    """The latest ok learner document per user id, optionally only for the given users."""
    classified = classify_responses(responses) if classified is None else classified
    winners = latest_ok_responses(classified, USER_ENDPOINT, ["user_id"])
    if users is not None:
        winners = winners.join(users.select("user_id"), "user_id", "left_semi")
    bodies = responses.where(F.col("endpoint") == USER_ENDPOINT)
    return bodies.join(winners.select("response_id"), "response_id", "left_semi").select(
        "user_id", "fetched_at", "response_id", F.from_json("body", USER_DOCUMENT).alias("doc")
    )


def document_courses(docs: DataFrame) -> DataFrame:
    """Distinct ``(user_id, course_id)`` of the course entries of learner documents."""
    entries = docs.select("user_id", F.explode("doc.courses").alias("c"))
    return entries.select("user_id", parse_int(F.col("c.id")).alias("course_id")).where("course_id IS NOT NULL").distinct()


def scan_timeline(timeline: DataFrame, units: DataFrame, event_type: str = ANSWERED) -> DataFrame:
    """Events of one type on assignment units, once per event and listing course.

    The course is the one whose document lists the unit, not the event's own course id.
    """
    events = timeline.where(F.col("event_type") == event_type).select(
        "event_id", "unit_id", "user_id", "occurred_at"
    )
    return (
        events.join(units.select("course_id", "unit_id"), "unit_id")
        .dropDuplicates(["event_id", "course_id"])
        .select("event_id", "course_id", "unit_id", "user_id", "occurred_at")
    )


def scan_users(listing: DataFrame) -> DataFrame:
    """The learner listing typed: one row per listed record, with the update time in ms."""
    updated = epoch_seconds_to_ms(F.col("last_updated_timestamp"))
    return listing.select(
        F.col("id").alias("user_id"),
        "ord",
        "login",
        "first_name",
        "last_name",
        "email",
        "status",
        updated.alias("updated_ms"),
        F.when(updated.isNull(), F.array(F.lit("last_updated_timestamp")))
        .otherwise(F.array().cast("array<string>"))
        .alias("bad_fields"),
    )


COURSE_COLUMNS = (
    "name",
    "code",
    "description",
    "custom_field_3",
    "custom_field_4",
    "custom_field_5",
    "custom_field_6",
    "custom_field_7",
)


def scan_courses(listing: DataFrame) -> DataFrame:
    """The course listing typed: one row per listed record, with the update time in ms."""
    typed = with_epoch_ms(
        listing.select(F.col("id").alias("course_id"), "ord", "last_update_on", *COURSE_COLUMNS),
        "last_update_on",
        "updated_ms",
        "updated_bad",
    )
    return typed.select(
        "course_id",
        "ord",
        "name",
        "code",
        "description",
        "updated_ms",
        "custom_field_3",
        "custom_field_4",
        "custom_field_5",
        "custom_field_6",
        "custom_field_7",
        F.when(F.col("updated_bad"), F.array(F.lit("last_update_on")))
        .otherwise(F.array().cast("array<string>"))
        .alias("bad_fields"),
    )


def scan_template_catalog(options: DataFrame) -> DataFrame:
    """The CRM option list as a catalog: per value its last label and its first position.

    Hidden options count like visible ones; values and labels are kept exactly as stored.
    ``added_at`` is -1 for every entry that existed before the run.
    """
    return options.groupBy("value").agg(
        F.max_by("label", "display_order").alias("label"),
        F.min("display_order").alias("pos"),
    ).select("value", "label", "pos", F.lit(-1).cast("bigint").alias("added_at"))
