"""One callable per report or job, each taking ``(spark, data_dir)``.

``data_dir`` is a folder holding the landed tables (see ``learnsync.sources.tables``).  Every
callable returns a DataFrame over the whole tables; the ones that write (staging, outbox,
state, streaming checkpoints) do so under a fresh folder below the session's checkpoint
folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnsync.functions.codes import clean_template_label
from learnsync.functions.dates import with_epochs_ms, with_session_time
from learnsync.operators import idmaps, payloads, reconcile, staging
from learnsync.operators.changes import read_watermark
from learnsync.operators.dedup import keep_last_per_key as _keep_last
from learnsync.operators.entities import CONTACTS, COURSES, ENROLLMENTS, key_is_complete, record_key_of
from learnsync.operators.templates import TEMPLATE_PROPERTY, option_records, with_template_parts
from learnsync.plans import run as run_plan
from learnsync.plans.kept import Kept
from learnsync.plans.outbox import read_outbox, write_outbox
from learnsync.plans.state import StateStore
from learnsync.plans.staging import Staging
from learnsync import streaming
from learnsync.session import configure, fresh_folder, materialize
from learnsync.sources import crm, lms
from learnsync.sources.tables import SyncTables, load_tables, table_path

DEFAULT_BATCH_SIZE = payloads.DEFAULT_BATCH_SIZE
# The run start that reports assume (2026-12-01T00:00:00Z in epoch ms), and the time between runs.
DEFAULT_RUN_MS = 1796083200000
RUN_INTERVAL_MS = 900_000


def _tables(spark: SparkSession, data_dir: str) -> SyncTables:
    configure(spark)
    return load_tables(spark, data_dir)


def _staging(spark: SparkSession, data_dir: str, run_ms: int = DEFAULT_RUN_MS) -> Staging:
    return Staging(spark, _tables(spark, data_dir), run_ms)


def _given_maps(tables: SyncTables) -> DataFrame:
    return idmaps.long_maps(tables.contact_map, tables.course_map, tables.enrollment_map)


def _map_frames(long: DataFrame) -> dict[str, DataFrame]:
    contact_map, course_map, enrollment_map = idmaps.split_maps(long)
    return {"contacts": contact_map, "courses": course_map, "enrollments": enrollment_map}


# ----------------------------------------------------------------------------- scans


def scan_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return lms.scan_users(_tables(spark, data_dir).learner_listing)


def scan_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    return lms.scan_courses(_tables(spark, data_dir).course_listing)


def classify_responses(spark: SparkSession, data_dir: str, whole_body: bool = False) -> DataFrame:
    responses = _tables(spark, data_dir).lms_responses
    return lms.classify_responses(responses, whole_body).select("response_id", "endpoint", "class")


def scan_course_details(spark: SparkSession, data_dir: str) -> DataFrame:
    return lms.scan_course_details(_staging(spark, data_dir).pages)


def scan_timeline(spark: SparkSession, data_dir: str, event_type: str = lms.ANSWERED) -> DataFrame:
    st = _staging(spark, data_dir)
    return lms.scan_timeline(st.tables.unit_timeline, st.units, event_type)


def scan_template_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return lms.scan_template_catalog(_tables(spark, data_dir).template_options)


def assignment_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return _staging(spark, data_dir).units


def course_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    return _staging(spark, data_dir).rosters


def assignment_completers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _staging(spark, data_dir).completers


# ----------------------------------------------------------------------------- normalization


def keep_last_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return _keep_last(_tables(spark, data_dir).learner_listing, ["id"], "ord")


def normalize_epoch_ms(spark: SparkSession, data_dir: str) -> DataFrame:
    listing = _tables(spark, data_dir).course_listing
    fields = [("last_update_on", "last_update_ms"), ("custom_field_3", "start_ms"), ("custom_field_4", "end_ms"), ("custom_field_6", "due_ms")]
    out = listing.select(F.col("id").alias("course_id"), "ord", *[f for f, _ in fields])
    out = with_epochs_ms(out, [(source, target, f"_bad_{source}") for source, target in fields])
    bad = staging.reasons(*[(source, F.col(f"_bad_{source}")) for source, _ in fields])
    return out.select("ord", "course_id", *[t for _, t in fields], bad.alias("bad_fields"))


def localize_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    listing = _tables(spark, data_dir).course_listing
    out = with_session_time(
        listing.select("ord", F.col("id").alias("course_id"), "custom_field_5"),
        "custom_field_5",
        "session_ms",
        "session_time",
        "bad",
    )
    return out.select("ord", "course_id", "session_ms", "session_time", "bad")


def split_course_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    listing = _tables(spark, data_dir).course_listing
    parts = with_template_parts(listing.select("ord", F.col("id").alias("course_id"), "code", "name"))
    return parts.select(
        "ord", "course_id", "template_code", "suffix", "is_template", F.col("code").isNull().alias("bad")
    )


def clean_template_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    listing = _tables(spark, data_dir).course_listing
    return listing.where(F.col("name").isNotNull()).select(
        "ord", F.col("id").alias("course_id"), clean_template_label(F.col("name")).alias("label")
    )


# ----------------------------------------------------------------------------- selection and staging


def changed_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return _staging(spark, data_dir).changed


def syncable_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    return _staging(spark, data_dir).selected.select("course_id", "ord", "by_fields", "by_time")


def project_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _staging(spark, data_dir).contacts


def project_courses(spark: SparkSession, data_dir: str, run_ms: int = DEFAULT_RUN_MS) -> DataFrame:
    return _staging(spark, data_dir, run_ms).courses


def project_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    return _staging(spark, data_dir).enrollments


def affected_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return _staging(spark, data_dir).affected


def scope_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    return _staging(spark, data_dir).scoped.select(
        "user_id", "course_id", "pos", "course_name", "code", "live_session_datetime", "session_time"
    )


def flag_assignment_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    st = _staging(spark, data_dir)
    pairs = st.scoped.select("user_id", "course_id").distinct()
    return staging.flag_assignment_complete(pairs, st.completers).select("user_id", "course_id", "assignment_complete")


def build_instance_names(spark: SparkSession, data_dir: str) -> DataFrame:
    st = _staging(spark, data_dir)
    return staging.build_instance_names(staging.latest_entries(st.scoped)).select("user_id", "course_id", "instance_name")


def quarantine_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records a run sets aside, written as the run's quarantine table."""
    return materialize(_staging(spark, data_dir).quarantine, "quarantine")


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _staging(spark, data_dir).quarantine
    return (
        rows.select("entity", F.explode("reasons").alias("reason"))
        .groupBy("entity", "reason")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def sync_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a run fetches, stages and sets aside, counted over the written tables."""
    st = Staging(spark, _tables(spark, data_dir), DEFAULT_RUN_MS)
    root = fresh_folder(spark, "staging")
    st.write_quarantine(f"{root}/quarantine")
    st.materialize(root)
    return st.counts()


# ----------------------------------------------------------------------------- templates


def _sent(spark: SparkSession, records: DataFrame, entities: list[str], run_id: str = "manual") -> DataFrame:
    """Write records to a fresh outbox and read them back, with the CRM id an update names."""
    root = fresh_folder(spark, "outbox")
    write_outbox(records, root, run_id, entities)
    return read_outbox(spark, root, run_id).withColumn(
        "remote_id", F.get_json_object("payload", "$.id").cast("bigint")
    )


def _send_options(spark: SparkSession, additions: DataFrame) -> DataFrame:
    return _sent(spark, option_records(additions), ["courses", "enrollments"])


def send_template_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every added template as a new option of the course and of the enrollment object."""
    sent = _send_options(spark, _staging(spark, data_dir).additions)
    return sent.select("entity", "action", F.lit(TEMPLATE_PROPERTY).alias("property"), "record_key", "payload")


def _committed_catalog(spark: SparkSession, st: Staging) -> DataFrame:
    """Write the grown catalog as a committed state version and read it back."""
    store = StateStore(spark, fresh_folder(spark, "catalog"))
    store.write(1, "catalog", st.catalog_after)
    store.commit(1, "catalog")
    return store.read("catalog", 1)


def extend_template_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog additions, sent to both CRM objects and committed with the grown catalog."""
    st = _staging(spark, data_dir)
    _send_options(spark, st.additions)
    _committed_catalog(spark, st)
    return st.additions


def resolve_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    return _staging(spark, data_dir).resolved


def catalog_after_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return _committed_catalog(spark, _staging(spark, data_dir))


# ----------------------------------------------------------------------------- plans and payloads


def _plan(spark: SparkSession, data_dir: str, entity: str, kind: str) -> DataFrame:
    st = _staging(spark, data_dir)
    spec = {"contacts": CONTACTS, "courses": COURSES, "enrollments": ENROLLMENTS}[entity]
    id_map = getattr(st.tables, spec.map_table)
    staged = st.staged()[entity]
    if kind == "create":
        return reconcile.plan_creates(staged, id_map, spec)
    return reconcile.plan_updates(staged, id_map, spec)


def plan_contact_creates(spark: SparkSession, data_dir: str) -> DataFrame:
    return _plan(spark, data_dir, "contacts", "create")


def plan_contact_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return _plan(spark, data_dir, "contacts", "update")


def plan_course_creates(spark: SparkSession, data_dir: str) -> DataFrame:
    return _plan(spark, data_dir, "courses", "create")


def plan_course_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return _plan(spark, data_dir, "courses", "update")


def plan_enrollment_creates(spark: SparkSession, data_dir: str) -> DataFrame:
    return _plan(spark, data_dir, "enrollments", "create")


def plan_enrollment_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return _plan(spark, data_dir, "enrollments", "update")


def _planned(spark: SparkSession, data_dir: str) -> tuple[Staging, DataFrame]:
    """The outbox records of all staged records, planned against the given maps."""
    st = _staging(spark, data_dir)
    staged = st.materialize(fresh_folder(spark, "staging"))
    return st, run_plan.union_all(list(run_plan.plan_records(staged, _map_frames(_given_maps(st.tables))).values()))


def create_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return _planned(spark, data_dir)[1].where("action = 'create'").select("entity", "record_key", "payload")


def update_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return _planned(spark, data_dir)[1].where("action = 'update'").select("entity", "record_key", "remote_id", "payload")


def conflicts_to_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    st, records = _planned(spark, data_dir)
    return payloads.conflicts_to_updates(crm.conflicts(st.tables.crm_responses), records.where("action = 'create'"))


def contact_enrollment_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return reconcile.contact_enrollment_edges(t.contact_map, t.enrollment_map)


def course_enrollment_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return reconcile.course_enrollment_edges(t.course_map, t.enrollment_map)


def association_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_plan.association_records(_map_frames(_given_maps(_tables(spark, data_dir))))


def batch_payloads(spark: SparkSession, data_dir: str, size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    st, records = _planned(spark, data_dir)
    associations = run_plan.association_records(_map_frames(_given_maps(st.tables)))
    both = records.select("entity", "action", "record_key", "payload").unionByName(run_plan.association_outbox(associations))
    return payloads.batch_payloads(both, size)


def _contact_sync(st: Staging) -> DataFrame:
    return payloads.sync_records(reconcile.with_remote_ids(st.contacts, st.tables.contact_map, CONTACTS), CONTACTS)


def sync_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contact creates and updates as written to the outbox; unreadable learners are set aside."""
    st = _staging(spark, data_dir)
    materialize(staging.contact_quarantine(st.latest_listing), "quarantine")
    sent = _sent(spark, _contact_sync(st), ["contacts"])
    return sent.select(F.col("record_key").cast("bigint").alias("user_id"), "action", "remote_id", "payload")


def sync_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Course creates and updates, plus each catalog addition as an option of both CRM objects."""
    st = _staging(spark, data_dir)
    planned = payloads.sync_records(reconcile.with_remote_ids(st.courses, st.tables.course_map, COURSES), COURSES)
    options = option_records(st.additions).withColumn("remote_id", F.lit(None).cast("bigint"))
    columns = ["entity", "record_key", "action", "remote_id", "payload"]
    return planned.select(*columns).unionByName(options.select(*columns))


def sync_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    st = _staging(spark, data_dir)
    planned = reconcile.with_remote_ids(st.enrollments, st.tables.enrollment_map, ENROLLMENTS)
    return payloads.sync_records(planned, ENROLLMENTS).select("record_key", "action", "remote_id", "payload")


# ----------------------------------------------------------------------------- acks and id maps


def harvest_batch_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return crm.harvest_batch_ids(_tables(spark, data_dir).crm_responses)


def harvest_single_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return crm.harvest_single_ids(_tables(spark, data_dir).crm_responses)


def merged_maps(spark: SparkSession, tables: SyncTables) -> DataFrame:
    """Merge the CRM's acks into the given maps, write the new version and read it back."""
    store = StateStore(spark, fresh_folder(spark, "id-maps"))
    kept = Kept(store)
    kept.seed_maps(_given_maps(tables))
    store.write(1, "rejected_acks", kept.merge_acks(1, 0, tables.crm_responses))
    store.write(1, "unusable_acks", crm.crm_quarantine(tables.crm_responses))
    store.commit(1, "acks")
    return kept.maps.read(1)


def reject_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return idmaps.apply_acks(_given_maps(t), crm.harvest_acks(t.crm_responses)).rejected


def apply_crm_acks(spark: SparkSession, data_dir: str) -> DataFrame:
    return merged_maps(spark, _tables(spark, data_dir)).select("entity", "user_id", "course_id", "remote_id")


def merge_id_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return _map_frames(merged_maps(spark, _tables(spark, data_dir)))["contacts"]


def id_map_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return idmaps.id_map_violations(_given_maps(_tables(spark, data_dir))).select(
        "entity", "record_key", "reason", "remote_id"
    )


def sync_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every association over the merged maps, as written to the outbox."""
    merged = merged_maps(spark, _tables(spark, data_dir))
    records = run_plan.association_outbox(run_plan.association_records(_map_frames(merged)))
    sent = _sent(spark, records, [payloads.CONTACT_TO_ENROLLMENT, payloads.COURSE_TO_ENROLLMENT])
    return sent.select(
        F.col("entity").alias("type"),
        F.get_json_object("payload", "$.from.id").alias("from_id"),
        F.col("record_key").alias("to_id"),
        "payload",
    )


def create_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What became of every planned create: created, collision, conflict, invalid or unanswered."""
    st, records = _planned(spark, data_dir)
    answers, key = st.tables.crm_responses, ["entity", "record_key"]
    source_key = record_key_of(F.col("entity"), F.col("user_id"), F.col("course_id")).alias("record_key")
    merged = merged_maps(spark, st.tables).where("remote_id IS NOT NULL")
    created = merged.groupBy(*key).agg(F.max("remote_id").alias("_created"))
    acks = idmaps.apply_acks(_given_maps(st.tables), crm.harvest_acks(answers))
    collided = acks.rejected.select("entity", source_key, F.lit(True).alias("_collided")).distinct()
    existing = payloads.latest_conflicts(crm.conflicts(answers)).withColumnRenamed("remote_id", "_existing")
    refused = (
        crm.validation_errors(answers)
        .where(key_is_complete(F.col("entity"), F.col("user_id"), F.col("course_id")))
        .groupBy("entity", source_key)
        .agg(F.max(F.struct("received_at", "response_id", "message")).alias("_refused"))
    )
    joined = records.where("action = 'create'").select(*key)
    for side in (created, collided, existing, refused):
        joined = joined.join(side, key, "left")
    outcome = (
        F.when(F.col("_created").isNotNull(), "created")
        .when(F.col("_collided"), "collision")
        .when(F.col("_existing").isNotNull(), "conflict")
        .when(F.col("_refused").isNotNull(), "invalid")
        .otherwise("unanswered")
    )
    return joined.withColumn("outcome", outcome).select(
        *key,
        "outcome",
        F.when(F.col("outcome") == "created", F.col("_created"))
        .when(F.col("outcome") == "conflict", F.col("_existing"))
        .alias("remote_id"),
        F.when(F.col("outcome") == "invalid", F.col("_refused.message")).alias("message"),
    )


def orphaned_crm_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mapped CRM records whose learner, course or enrollment the learning system no longer has."""
    st = _staging(spark, data_dir)
    t = st.tables
    users = t.learner_listing.select(F.col("id").alias("user_id")).distinct().withColumn("_user", F.lit(True))
    courses = t.course_listing.select(F.col("id").alias("course_id")).distinct().withColumn("_course", F.lit(True))
    docs = lms.user_documents(t.lms_responses, None, st.learner_classes)
    entries = lms.document_courses(docs).withColumn("_enrolled", F.lit(True))
    known = docs.select("user_id").distinct().withColumn("_document", F.lit(True))
    entity = F.col("entity")
    lost_user = (entity != "courses") & F.col("_user").isNull()
    lost_course = (entity != "contacts") & F.col("_course").isNull()
    unenrolled = (entity == "enrollments") & F.col("_document").isNotNull() & F.col("_enrolled").isNull()
    mapped = _given_maps(t).where("remote_id IS NOT NULL")
    joined = mapped.join(users, "user_id", "left").join(courses, "course_id", "left").join(known, "user_id", "left")
    reason = F.when(lost_user | lost_course, "not_listed").when(unenrolled, "unenrolled")
    return (
        joined.join(entries, ["user_id", "course_id"], "left")
        .withColumn("reason", reason)
        .where("reason IS NOT NULL")
        .select("entity", "record_key", "remote_id", "reason")
    )


def unsynced_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster members of staged courses without a staged enrollment, and what is missing."""
    st = _staging(spark, data_dir)
    pair = ["user_id", "course_id"]
    staged = st.rosters.join(st.courses.select("course_id"), "course_id", "left_semi")
    missing = staged.join(st.enrollments.select(*pair), pair, "left_anti")
    known = st.user_docs.select("user_id").distinct().withColumn("_document", F.lit(True))
    entries = lms.document_courses(st.user_docs).withColumn("_entry", F.lit(True))
    reason = F.when(F.col("_document").isNull(), "no_document").when(F.col("_entry").isNull(), "not_listed")
    return (
        missing.join(known, "user_id", "left")
        .join(entries, pair, "left")
        .select(*pair, reason.otherwise("quarantined").alias("reason"))
    )


def pending_contact_creates(spark: SparkSession, data_dir: str) -> DataFrame:
    st = _staging(spark, data_dir)
    merged = merged_maps(spark, st.tables)
    pending = reconcile.plan_creates(st.contacts, _map_frames(merged)["contacts"], CONTACTS).select("user_id")
    refused = (
        crm.validation_errors(st.tables.crm_responses)
        .where((F.col("entity") == "contacts") & F.col("user_id").isNotNull())
        .select("user_id")
        .distinct()
        .withColumn("had_error", F.lit(True))
    )
    return pending.join(refused, "user_id", "left").select(
        "user_id", F.coalesce("had_error", F.lit(False)).alias("had_error")
    )


def advance_watermark(spark: SparkSession, data_dir: str, run_ms: int = DEFAULT_RUN_MS) -> DataFrame:
    """The watermark after a run, committed in one state version with the id maps."""
    t = _tables(spark, data_dir)
    store = StateStore(spark, fresh_folder(spark, "watermark"))
    store.write(1, "maps", _given_maps(t))
    store.write(1, "watermark", run_plan.watermark_frame(spark, run_plan.advance_watermark(read_watermark(t.sync_cursor), run_ms)))
    store.commit(1, "watermark")
    return store.read("watermark", 1)


# ----------------------------------------------------------------------------- writing jobs


def stage_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three staging tables (replacing earlier ones) and list what was staged."""
    st = _staging(spark, data_dir)
    root = fresh_folder(spark, "staging")
    frames = []
    for spec in (CONTACTS, COURSES, ENROLLMENTS):
        st.staged()[spec.name].write.mode("overwrite").parquet(f"{root}/{spec.name}")
        written = spark.read.parquet(f"{root}/{spec.name}")
        frames.append(written.select(F.lit(spec.name).alias("entity"), spec.record_key().alias("record_key")))
    return run_plan.union_all(frames)


def write_contact_outbox(spark: SparkSession, data_dir: str, run_id: str = "manual") -> DataFrame:
    """Write the contact payloads of ``sync_contacts`` to a fresh outbox and read it back."""
    sent = _sent(spark, _contact_sync(_staging(spark, data_dir)), ["contacts"], run_id)
    return sent.drop("remote_id")


def run_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """One whole run under a fresh work folder; returns the run's outbox."""
    tables = _tables(spark, data_dir)
    return run_plan.run_sync(spark, tables, fresh_folder(spark, "sync"), DEFAULT_RUN_MS).outbox(spark)


def next_run(spark: SparkSession, data_dir: str, run_ms: int = DEFAULT_RUN_MS) -> DataFrame:
    """The outbox of the run that follows a finished one, without new answers from the CRM."""
    tables, root = _tables(spark, data_dir), fresh_folder(spark, "sync")
    run_plan.run_sync(spark, tables, root, run_ms)
    unanswered = tables.replace(crm_responses=tables.crm_responses.where(F.lit(False)))
    second = run_plan.run_sync(spark, unanswered, root, run_ms + RUN_INTERVAL_MS)
    remote_id = F.get_json_object("payload", "$.id").cast("bigint").alias("remote_id")
    return second.outbox(spark).select("entity", "action", "record_key", remote_id, "payload")


def outbox_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and requests of one run, by entity and action; template options travel singly."""
    result = run_plan.run_sync(spark, _tables(spark, data_dir), fresh_folder(spark, "sync"), DEFAULT_RUN_MS)
    records = result.outbox(spark).groupBy("run_id", "entity", "action").agg(F.count("*").alias("n_records"))
    requests = result.requests(spark).groupBy("entity", "action").agg(F.count("*").alias("_requests"))
    return records.join(requests, ["entity", "action"], "left").select(
        "run_id", "entity", "action", "n_records", F.coalesce("_requests", "n_records").alias("n_requests")
    )


# ----------------------------------------------------------------------------- streaming


def stream_learner_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The learner listing consumed as a stream; newest record per learner with its action."""
    tables = _tables(spark, data_dir)
    return streaming.stream_learner_changes(
        spark, table_path(data_dir, "learner_listing"), tables.contact_map, fresh_folder(spark, "learner-stream")
    )


def stream_timeline_completers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unit timeline consumed as a stream against the static course documents."""
    st = _staging(spark, data_dir)
    return streaming.stream_timeline_completers(
        spark, table_path(data_dir, "unit_timeline"), st.units, fresh_folder(spark, "timeline-stream")
    )


def stream_ack_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """CRM responses consumed as a stream, merged into the id maps batch by batch."""
    t = _tables(spark, data_dir)
    return streaming.stream_ack_merge(
        spark,
        table_path(data_dir, "crm_responses"),
        t.contact_map,
        t.course_map,
        t.enrollment_map,
        fresh_folder(spark, "ack-stream"),
    )


def stream_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed files of every input consumed as a stream, one sync run per micro-batch."""
    configure(spark)
    return streaming.stream_sync(spark, data_dir, fresh_folder(spark, "sync-stream"))


def crm_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create responses the id maps cannot use: unparsable bodies and acks missing a value."""
    return crm.crm_quarantine(_tables(spark, data_dir).crm_responses)


def scan_user_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest ok learner document of every affected learner, typed, with its course count."""
    docs = _staging(spark, data_dir).user_docs
    return docs.select(
        "user_id",
        "response_id",
        F.col("doc.first_name").alias("first_name"),
        F.col("doc.last_name").alias("last_name"),
        F.col("doc.email").alias("email"),
        F.col("doc.status").alias("status"),
        F.col("doc.custom_field_4").alias("company_cohort_id"),
        F.coalesce(F.size("doc.courses"), F.lit(0)).cast("int").alias("n_courses"),
    )
