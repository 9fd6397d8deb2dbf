"""Reports for those who run the sync and its courses: deadlines, progress, requests, catching up.

Each callable takes ``(spark, data_dir)`` like those in ``learnsync.plans.jobs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnsync.functions.dates import with_epoch_ms
from learnsync.functions.numbers import parse_int
from learnsync.operators.dedup import keep_last_per_key
from learnsync.operators.templates import option_records
from learnsync.plans import run as run_plan
from learnsync.plans.jobs import DEFAULT_RUN_MS, merged_maps
from learnsync.plans.outbox import read_outbox, write_outbox
from learnsync.plans.staging import Changes, Staging
from learnsync.session import configure, fresh_folder
from learnsync.sources import lms
from learnsync.sources.tables import load_tables

TIMELINE_ENDPOINT = "gettimeline"


def assignment_deadlines(spark: SparkSession, data_dir: str, report_ms: int = DEFAULT_RUN_MS) -> DataFrame:
    """Who answered the assignments of each course with a due date on time, late, or not yet.

    One row per member of a course that lists an assignment.  The first answer counts, when it was
    given and not when it landed; without one the outcome is ``missing`` after the due date and ``open``
    until then.
    """
    configure(spark)
    st = Staging(spark, load_tables(spark, data_dir), report_ms)
    listing = keep_last_per_key(st.tables.course_listing.select("id", "ord", "custom_field_6"), ["id"], "ord")
    due = with_epoch_ms(listing, "custom_field_6", "due_ms", "_bad").where("due_ms IS NOT NULL")
    due = due.select(F.col("id").alias("course_id"), "due_ms").join(st.units, "course_id", "left_semi")
    # A unit with very many events shrinks to one row per learner before it is shuffled.
    answers = (
        st.tables.unit_timeline.where((F.col("event_type") == lms.ANSWERED) & F.col("user_id").isNotNull())
        .groupBy("unit_id", "user_id")
        .agg(F.min("occurred_at").alias("at"))
        .join(st.units, "unit_id")
        .groupBy("course_id", "user_id")
        .agg(F.min("at").alias("first_answer"))
    )
    in_time = F.unix_micros("first_answer") <= F.col("due_ms") * 1000
    outcome = (
        F.when(in_time, "on_time")
        .when(F.col("first_answer").isNotNull(), "late")
        .when(F.col("due_ms") < report_ms, "missing")
        .otherwise("open")
    )
    members = st.rosters.join(due, "course_id").join(answers, ["course_id", "user_id"], "left")
    return members.select("course_id", "user_id", "due_ms", "first_answer", outcome.alias("outcome"))


def cohort_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrollments, completions, progress and time spent of each company cohort in each course.

    Taken from the latest document of every learner, changed or not.  Learners without a cohort form one
    of their own.  Values that aren't whole numbers are left out of the mean and the sum.
    """
    configure(spark)
    st = Staging(spark, load_tables(spark, data_dir), DEFAULT_RUN_MS)
    docs = lms.user_documents(st.tables.lms_responses, None, st.learner_classes).where("user_id IS NOT NULL")
    entries = docs.select("user_id", F.col("doc.custom_field_4").alias("company_cohort_id"), F.posexplode("doc.courses").alias("pos", "entry"))
    entries = entries.withColumn("course_id", parse_int(F.col("entry.id"))).where("course_id IS NOT NULL")
    latest = entries.groupBy("user_id", "course_id").agg(F.max(F.struct("pos", "company_cohort_id", "entry")).alias("e"))
    answered = st.completers.withColumn("answered", F.lit(1))
    entry = F.col("e.entry")
    return (
        latest.join(answered, ["user_id", "course_id"], "left")
        .groupBy(F.col("e.company_cohort_id").alias("company_cohort_id"), "course_id")
        .agg(
            F.count("*").alias("enrolled"),
            F.count(F.when(entry["completion_status"] == "completed", 1)).alias("completed"),
            F.count("answered").alias("answered"),
            F.avg(parse_int(entry["completion_percentage"])).alias("mean_percent"),
            F.sum(parse_int(entry["total_time_seconds"])).alias("total_seconds"),
        )
    )


def plan_lms_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every detail request of a run, and for courses and learners what the LMS has answered so far."""
    configure(spark)
    st = Staging(spark, load_tables(spark, data_dir), DEFAULT_RUN_MS)

    def answers(classes: DataFrame, key: str) -> DataFrame:
        at = F.struct("fetched_at", "response_id")
        latest = classes.groupBy(F.col(key).alias("record_id")).agg(
            F.max(F.col("class") == "ok").alias("ok"), F.max_by("class", at).alias("latest")
        )
        return latest.select("record_id", F.when(F.col("ok"), "ok").otherwise(F.col("latest")).alias("answer"))

    def requests(keys: DataFrame, key: str, endpoint: str, path: str) -> DataFrame:
        number = F.col(key).alias("record_id")
        return keys.select(F.lit(endpoint).alias("endpoint"), number, F.concat(F.lit(path), F.col(key).cast("string")).alias("url"))

    courses = st.courses.select("course_id")
    units = st.units.join(courses, "course_id", "left_semi").select("unit_id").distinct()
    unanswered = F.coalesce("answer", F.lit("none")).alias("answer")
    course_requests = requests(courses, "course_id", lms.COURSE_ENDPOINT, "api/v1/courses/id:")
    learner_requests = requests(st.affected, "user_id", lms.USER_ENDPOINT, "api/v1/users/id:")
    unit_requests = requests(units, "unit_id", TIMELINE_ENDPOINT, f"api/v1/gettimeline/event_type:{lms.ANSWERED},unit_id:")
    return (
        course_requests.join(answers(st.course_classes, "course_id"), "record_id", "left")
        .select("endpoint", "record_id", "url", unanswered)
        .unionByName(
            learner_requests.join(answers(st.learner_classes, "user_id"), "record_id", "left").select(
                "endpoint", "record_id", "url", unanswered
            )
        )
        .unionByName(unit_requests.withColumn("answer", F.lit(None).cast("string")))
    )


def backfill_missing_records(spark: SparkSession, data_dir: str, run_ms: int = DEFAULT_RUN_MS) -> DataFrame:
    """Creates for every learner, course and enrollment without a CRM record, however old their last change.

    A run plans only what changed since the watermark, so a create that was lost or refused is not tried
    again until the record changes.  Here all listed learners and courses count as changed.  The creates
    and new template options are written to an outbox; the watermark stays where it is.
    """
    configure(spark)
    tables = load_tables(spark, data_dir)
    everyone = Changes(
        tables.course_listing.select(F.col("id").alias("course_id")).distinct(),
        lms.scan_users(keep_last_per_key(tables.learner_listing, ["id"], "ord")).where("updated_ms IS NOT NULL").select("user_id"),
    )
    st = Staging(spark, tables, run_ms, changes=everyone)
    root = fresh_folder(spark, "backfill")
    maps = run_plan.map_frames(merged_maps(spark, tables))
    planned = run_plan.plan_records(st.materialize(f"{root}/staging"), maps)
    options = option_records(st.additions)
    for entity, records in planned.items():
        creates = records.where("action = 'create'").select("entity", "action", "record_key", "payload")
        write_outbox(creates.unionByName(options), f"{root}/outbox", "backfill", [entity])
    return read_outbox(spark, f"{root}/outbox", "backfill").where("action = 'create'").select("entity", "record_key", "payload")
