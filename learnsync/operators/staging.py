"""Building the staged contact, course and enrollment records of a run, and the quarantine.

A record that fails conversion is set aside with the names of its failing source fields and
never stops the run; no record is both staged and quarantined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnsync.functions.dates import with_epochs_ms, with_session_time
from learnsync.functions.html import decode_entities_by_value
from learnsync.functions.numbers import epoch_seconds_to_ms, parse_int
from learnsync.sources.lms import ANSWERED

CONTACT_COLUMNS = (
    "user_id",
    "firstname",
    "lastname",
    "login",
    "email",
    "membership_status",
    "most_recent_linkedin_badge",
)

COURSE_COLUMNS = (
    "course_id",
    "course_name",
    "code",
    "description",
    "start_date",
    "end_date",
    "live_session_datetime",
    "session_time",
    "assignment_due_date",
    "cohort_id",
    "course_template_code",
    "course_template_name",
    "trigger_datetime",
)

ENROLLMENT_COLUMNS = (
    "user_id",
    "course_id",
    "instance_name",
    "firstname",
    "lastname",
    "course_name",
    "code",
    "company_cohort_id",
    "completed_on",
    "completion_status",
    "completion_percent",
    "email",
    "live_session_datetime",
    "role",
    "session_time",
    "status",
    "total_time",
    "total_time_seconds",
    "last_accessed_unit_url",
    "linkedin_badge",
    "assignment_complete",
)


def reasons(*checks: tuple[str, Column]) -> Column:
    """Sorted names of the failing fields: ``checks`` are (field name, failed) pairs."""
    return F.array_sort(F.array_compact(F.array(*[F.when(failed, F.lit(name)) for name, failed in checks])))


# ----------------------------------------------------------------------------- contacts


def changed_since(latest_listing: DataFrame, watermark: int) -> DataFrame:
    """Listed learners updated strictly after the watermark."""
    return latest_listing.where(epoch_seconds_to_ms(F.col("last_updated_timestamp")) > F.lit(watermark))


def readable(latest_listing: DataFrame) -> DataFrame:
    """Listed learners with a readable update time; the others are quarantined."""
    return latest_listing.where(epoch_seconds_to_ms(F.col("last_updated_timestamp")).isNotNull())


def contact_records(changed: DataFrame) -> DataFrame:
    """Changed learners as contact records, copied as landed; the badge is always NULL."""
    return changed.select(
        F.col("id").alias("user_id"),
        F.col("first_name").alias("firstname"),
        F.col("last_name").alias("lastname"),
        "login",
        "email",
        F.col("status").alias("membership_status"),
        F.lit(None).cast("string").alias("most_recent_linkedin_badge"),
    )


def contact_quarantine(latest_listing: DataFrame) -> DataFrame:
    """Listed learners whose update time is NULL, empty or not whole seconds."""
    bad = epoch_seconds_to_ms(F.col("last_updated_timestamp")).isNull()
    return latest_listing.where(bad).select(
        F.lit("contacts").alias("entity"),
        F.col("id").cast("string").alias("record_key"),
        F.array(F.lit("last_updated_timestamp")).alias("reasons"),
    )


# ----------------------------------------------------------------------------- courses


def convert_course_fields(selected: DataFrame) -> DataFrame:
    """Add converted dates (fields 3, 4, 6), live session (field 5) and quarantine reasons."""
    out = with_epochs_ms(
        selected,
        [
            ("custom_field_3", "start_date", "_bad3"),
            ("custom_field_4", "end_date", "_bad4"),
            ("custom_field_6", "assignment_due_date", "_bad6"),
        ],
    )
    out = with_session_time(out, "custom_field_5", "live_session_datetime", "session_time", "_bad5")
    out = out.withColumn(
        "reasons",
        reasons(
            ("code", F.col("code").isNull()),
            ("custom_field_3", F.col("_bad3")),
            ("custom_field_4", F.col("_bad4")),
            ("custom_field_5", F.col("_bad5")),
            ("custom_field_6", F.col("_bad6")),
            ("last_update_on", F.array_contains("bad_fields", "last_update_on")),
        ),
    )
    return out.drop("_bad3", "_bad4", "_bad5", "_bad6")


def course_quarantine(latest_courses: DataFrame, converted: DataFrame) -> DataFrame:
    """Selected courses with failing fields, and any listed course with an unreadable update time."""
    selected = converted.where(F.size("reasons") > 0).select("course_id", "reasons")
    unreadable = latest_courses.where(F.array_contains("bad_fields", "last_update_on")).select(
        "course_id", F.array(F.lit("last_update_on")).alias("reasons")
    )
    both = selected.unionByName(unreadable.join(selected, "course_id", "left_anti"))
    return both.select(
        F.lit("courses").alias("entity"), F.col("course_id").cast("string").alias("record_key"), "reasons"
    )


def project_courses(converted: DataFrame, resolved: DataFrame, run_ms: int) -> DataFrame:
    """Selected, not quarantined courses as 13-column course records."""
    good = converted.where(F.size("reasons") == 0)
    return good.join(resolved, "course_id", "left").select(
        "course_id",
        F.col("name").alias("course_name"),
        "code",
        "description",
        "start_date",
        "end_date",
        "live_session_datetime",
        "session_time",
        "assignment_due_date",
        F.col("custom_field_7").alias("cohort_id"),
        "course_template_code",
        "course_template_name",
        F.lit(run_ms).cast("bigint").alias("trigger_datetime"),
    )


# ----------------------------------------------------------------------------- enrollments


def last_entries(courses: Column) -> Column:
    """``pos`` and ``entry`` of a document's course entries, of each course only the last one."""
    listed = F.transform(courses, lambda entry, pos: F.struct(parse_int(entry["id"]).alias("id"), pos.alias("pos"), entry.alias("entry")))

    def last(ordered: Column) -> Column:
        return F.filter(ordered, lambda item, n: ~item["id"].eqNullSafe(F.get(ordered, n + 1)["id"]))

    # The array is sorted once and then known by name.
    return F.transform(F.array(F.array_sort(listed)), last)[0]


def scope_enrollments(user_docs: DataFrame, staged_courses: DataFrame, last_only: bool = False) -> DataFrame:
    """Each course entry of an affected learner's document that names a staged course.

    Keeps the learner fields and the whole entry alongside the staged course's code and
    session fields.  A course listed twice in one document gives two rows (``pos`` differs), or
    with ``last_only`` that of the later entry.
    """
    if last_only:
        listed = [F.inline(last_entries(F.col("doc.courses"))).alias("_id", "pos", "entry")]
    else:
        listed = [F.posexplode("doc.courses").alias("pos", "entry")]
    entries = user_docs.select(
        "user_id",
        F.col("doc.first_name").alias("first_name"),
        F.col("doc.last_name").alias("last_name"),
        F.col("doc.email").alias("email"),
        F.col("doc.status").alias("status"),
        F.col("doc.custom_field_4").alias("company_cohort_id"),
        *listed,
    ).drop("_id").withColumn("course_id", parse_int(F.col("entry.id")))
    courses = staged_courses.select("course_id", "code", "live_session_datetime", "session_time")
    return entries.join(courses, "course_id").withColumn("course_name", F.col("entry.name")).withColumn(
        "pos", F.col("pos").cast("int")
    )


def latest_entries(scoped: DataFrame) -> DataFrame:
    """One scoped entry per (user_id, course_id): the later entry of a document wins."""
    rest = [c for c in scoped.columns if c not in ("user_id", "course_id", "pos")]
    last = scoped.groupBy("user_id", "course_id").agg(F.max(F.struct("pos", *rest)).alias("_e"))
    return last.select("user_id", "course_id", *[F.col(f"_e.{c}").alias(c) for c in ["pos", *rest]])


def assignment_completers(timeline: DataFrame, units: DataFrame) -> DataFrame:
    """Distinct (course_id, user_id) with an answered event on an assignment of the course.

    Events are first reduced to distinct (unit_id, user_id) pairs; the reduction runs map-side
    too, so a hot unit with a large share of all events is shrunk before any shuffle and a
    repeated answer costs nothing further.  Event time plays no part.
    """
    answered = (
        timeline.where((F.col("event_type") == ANSWERED) & F.col("user_id").isNotNull())
        .select("unit_id", "user_id")
        .distinct()
    )
    return completers_of(answered, units)


def completers_of(answered: DataFrame, units: DataFrame) -> DataFrame:
    """Distinct (course_id, user_id) of distinct answered (unit_id, user_id) pairs."""
    return answered.join(units.select("course_id", "unit_id"), "unit_id").select("course_id", "user_id").distinct()


def flag_assignment_complete(pairs: DataFrame, completers: DataFrame) -> DataFrame:
    """Add ``assignment_complete``: ``Yes`` for a pair among the completers, else ``No``."""
    hits = completers.select("user_id", "course_id", F.lit(True).alias("_done"))
    return pairs.join(hits, ["user_id", "course_id"], "left").withColumn(
        "assignment_complete", F.when(F.col("_done"), "Yes").otherwise("No")
    ).drop("_done")


def build_instance_names(entries: DataFrame) -> DataFrame:
    """Add ``instance_name`` = ``'last first: course'`` for entries with a course name.

    Only the course name has its HTML character references decoded (once); a missing first
    or last name counts as empty; nothing is trimmed.
    """
    named = decode_entities_by_value(entries.where(F.col("course_name").isNotNull()), "course_name", "_decoded")
    return named.withColumn(
        "instance_name",
        F.concat(
            F.coalesce("last_name", F.lit("")),
            F.lit(" "),
            F.coalesce("first_name", F.lit("")),
            F.lit(": "),
            F.col("_decoded"),
        ),
    ).drop("_decoded")


def convert_entry_fields(entries: DataFrame) -> DataFrame:
    """Add typed entry fields and the quarantine ``reasons`` of each latest entry."""
    e = F.col("entry")
    completed = parse_int(e["completed_on_timestamp"])
    percent = parse_int(e["completion_percentage"])
    seconds = parse_int(e["total_time_seconds"])
    return (
        entries.withColumn("completed_on", F.try_multiply(completed, F.lit(1000)))
        .withColumn("completion_percent", percent)
        .withColumn("total_time_seconds", seconds)
        .withColumn(
            "reasons",
            reasons(
                ("name", e["name"].isNull()),
                ("completed_on_timestamp", e["completed_on_timestamp"].isNotNull() & F.col("completed_on").isNull()),
                ("completion_percentage", e["completion_percentage"].isNotNull() & percent.isNull()),
                ("total_time_seconds", e["total_time_seconds"].isNotNull() & seconds.isNull()),
            ),
        )
    )


def enrollment_quarantine(converted: DataFrame) -> DataFrame:
    return converted.where(F.size("reasons") > 0).select(
        F.lit("enrollments").alias("entity"),
        F.concat_ws(":", F.col("user_id").cast("string"), F.col("course_id").cast("string")).alias("record_key"),
        "reasons",
    )


def project_enrollments(converted: DataFrame, completers: DataFrame) -> DataFrame:
    """Latest, not quarantined entries as 21-column enrollment records."""
    good = converted.where(F.size("reasons") == 0)
    flagged = flag_assignment_complete(good, completers)
    named = build_instance_names(flagged)
    e = F.col("entry")
    return named.select(
        "user_id",
        "course_id",
        "instance_name",
        F.col("first_name").alias("firstname"),
        F.col("last_name").alias("lastname"),
        "course_name",
        "code",
        "company_cohort_id",
        "completed_on",
        e["completion_status"].alias("completion_status"),
        "completion_percent",
        "email",
        "live_session_datetime",
        e["role"].alias("role"),
        "session_time",
        "status",
        e["total_time"].alias("total_time"),
        "total_time_seconds",
        e["last_accessed_unit_url"].alias("last_accessed_unit_url"),
        F.lit(None).cast("string").alias("linkedin_badge"),
        "assignment_complete",
    )
