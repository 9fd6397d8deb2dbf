"""The recurring poll as a stream: each micro-batch of landed files is one sync run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnsync.operators import templates
from learnsync.operators.changes import read_watermark
from learnsync.operators.dedup import keep_last_per_key
from learnsync.plans.kept import Intake, Kept
from learnsync.plans.outbox import read_outbox
from learnsync.plans.run import complete_run
from learnsync.plans.staging import LEARNER_COLUMNS, Changes, Staging
from learnsync.plans.state import KeyedTable, StateStore
from learnsync.sources import lms
from learnsync.sources.tables import load_tables, table_path
from learnsync.streaming.common import landed_path, landed_schema, run_available

# The inputs whose new files start a run, and the time of landing in each.
ARRIVALS = {
    "learner_listing": "landed_at",
    "course_listing": "landed_at",
    "lms_responses": "fetched_at",
    "unit_timeline": "landed_at",
    "crm_responses": "received_at",
}


def _newest_listed(old: DataFrame, new: DataFrame) -> DataFrame:
    return keep_last_per_key(old.unionByName(new), ["id"], "ord")


def _changes(intake: Intake, answers: DataFrame, listed_learners: DataFrame, listed_courses: DataFrame) -> Changes:
    """Whom the new rows of a micro-batch concern.

    These are listed learners, learners with a new document or new answers, members on new roster pages,
    and those who once answered a unit that a new page lists.
    """
    answerers = answers.join(lms.assignment_units(intake.pages), "unit_id", "left_semi")
    learners = listed_learners.select(F.col("id").alias("user_id"))
    for frame in (intake.learners, lms.course_rosters(intake.pages), intake.answers, answerers):
        learners = learners.union(frame.select("user_id"))
    return Changes(listed_courses.select(F.col("id").alias("course_id")), learners.where("user_id IS NOT NULL").distinct())


def stream_sync(
    spark: SparkSession, data_dir: str, work_root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Run one sync per micro-batch of files landed in ``data_dir``; return the whole outbox.

    A run works on the rows of its batch and on what earlier batches left in the state: the newest
    listed row of each learner and course, parsed documents, answered units, id maps and catalog.  It
    sends

    * the learners listed in the batch, from their newest row: an older row that lands late changes
      nothing;
    * the courses listed in the batch, and all scheduled ones;
    * the enrollments in a listed course, and those of learners with a new listing row, document,
      membership or answer.  They may be in any course that landed before, so it doesn't matter in which
      order a course, its roster and a learner's document arrive;
    * every association.

    The run's start is the newest landing time of the batch, and the watermark advances with it.

    Micro-batch ``b`` builds state version ``b + 1`` from version ``b`` (the given maps, options and
    cursor for the first) under run id ``batch-<b>``.  It reads no landed rows besides its own, so a
    repeated micro-batch builds the same version again and replaces its own outbox.
    """
    root = work_root.rstrip("/")
    store = StateStore(spark, f"{root}/state")
    kept = Kept(store)
    arrivals, schemas = None, {}
    for name, landed in ARRIVALS.items():
        path = table_path(data_dir, name)
        schemas[name] = landed_schema(spark, path)
        reader = spark.readStream.schema(schemas[name])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        rows = reader.parquet(landed_path(path)).select(
            F.col(landed).cast("timestamp").alias("_at"), F.struct("*").alias(name)
        )
        arrivals = rows if arrivals is None else arrivals.unionByName(rows, allowMissingColumns=True)
    learners = KeyedTable(store, "learner_listing", ["id"], landed_listing(schemas["learner_listing"]), _newest_listed)
    courses = KeyedTable(store, "course_listing", ["id"], schemas["course_listing"], _newest_listed)

    def sync(batch: DataFrame, batch_id: int) -> None:
        version, base = batch_id + 1, batch_id
        if not batch_id:
            kept.seed(load_tables(spark, data_dir))
            for table in (learners, courses):
                table.start(0)
        new = {name: batch.where(F.col(name).isNotNull()).select(f"{name}.*") for name in ARRIVALS}
        learners.merge(version, base, new["learner_listing"])
        courses.merge(version, base, new["course_listing"])
        intake = kept.take_in(version, base, new["lms_responses"], new["unit_timeline"])
        listed = new["learner_listing"].select("id").distinct()
        tables = load_tables(spark, data_dir).replace(
            learner_listing=learners.read_near(version, listed).join(listed, "id", "left_semi"),
            course_listing=courses.read(version),
            crm_responses=new["crm_responses"],
        )
        newest = batch.agg(F.max(F.unix_millis("_at")).alias("ms")).first()["ms"]
        documents = kept.documents(version)
        staging = Staging(
            spark,
            tables,
            newest or 0,
            watermark=read_watermark(store.read("watermark", base)),
            catalog=templates.as_existing(store.read("catalog", base)),
            documents=documents,
            changes=_changes(intake, documents.answers, listed, new["course_listing"]),
        )
        complete_run(kept, staging, root, version, base, f"batch-{batch_id}")

    query = (
        arrivals.writeStream.foreachBatch(sync)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
    return read_outbox(spark, f"{root}/outbox")


def landed_listing(schema):
    """The learner columns that a run reads."""
    return type(schema)([schema[name] for name in LEARNER_COLUMNS])
