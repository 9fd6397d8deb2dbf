"""One whole sync run.

Order of work:

0. take in what landed since the last run: parse new responses, reduce new timeline events
   (see ``plans.kept``);
1. stage: replace the staging tables with this run's contacts, courses and enrollments and
   write the run's quarantine; later steps read the written tables, which cuts lineage;
2. merge the CRM's acknowledgements into the id maps and record those that cannot be used;
3. plan creates, updates and associations over the merged maps, so nothing acknowledged is
   created again; a create the CRM refused as existing becomes an update of the id it returned;
4. write the outbox, entity by entity, with new template options among its records, and the
   batch requests that carry it;
5. write the next state version (maps, documents, catalog, watermark, ledger of CRM ids) and commit it.

The run id is derived from the state version being built, so a run that stops anywhere
before step 5 commits is repeated under the same run id, replaces its partial outbox and
stages the same state again: nothing is lost or sent twice.  What the stopped run took in is
used again unless more has landed since.  A run that starts while another one
is building the same version stops before it writes anything.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from learnsync.operators import idmaps, payloads, reconcile, templates
from learnsync.operators.changes import read_watermark
from learnsync.operators.entities import ENTITIES
from learnsync.plans.kept import Kept
from learnsync.plans.outbox import read_outbox, write_outbox
from learnsync.plans.staging import Staging
from learnsync.plans.state import StateStore
from learnsync.sources import crm
from learnsync.sources.tables import SyncTables


def advance_watermark(current: int, run_ms: int) -> int:
    """The run's start cut to whole seconds, never moving the watermark backwards."""
    return max(current, run_ms - run_ms % 1000)


def watermark_frame(spark: SparkSession, value: int) -> DataFrame:
    schema = StructType([StructField("last_modified_time", LongType())])
    return spark.createDataFrame([(value,)], schema)


def map_frames(long: DataFrame) -> dict[str, DataFrame]:
    contact_map, course_map, enrollment_map = idmaps.split_maps(long)
    return {"contacts": contact_map, "courses": course_map, "enrollments": enrollment_map}


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Union frames with the same columns, matched by name."""
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame)
    return result


def plan_records(
    staged: dict[str, DataFrame], maps: dict[str, DataFrame], refused: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Each entity's outbox records (see ``payloads.sync_records``), planned in one pass.

    ``refused`` has the creates that the CRM refused as existing (``crm.conflicts``).
    """
    planned = {}
    for spec in ENTITIES:
        ids = maps[spec.name]
        if refused is not None:
            ids = reconcile.with_refused(ids, refused.where(F.col("entity") == spec.name), spec)
        planned[spec.name] = payloads.sync_records(reconcile.with_remote_ids(staged[spec.name], ids, spec), spec)
    return planned


def association_records(maps: dict[str, DataFrame]) -> DataFrame:
    """Both association kinds as ``(type, from_id, to_id, payload)``."""
    contact_edges = reconcile.contact_enrollment_edges(maps["contacts"], maps["enrollments"])
    course_edges = reconcile.course_enrollment_edges(maps["courses"], maps["enrollments"])
    return payloads.association_records(contact_edges, payloads.CONTACT_TO_ENROLLMENT).unionByName(
        payloads.association_records(course_edges, payloads.COURSE_TO_ENROLLMENT)
    )


def association_outbox(associations: DataFrame) -> DataFrame:
    """Association records as outbox records, keyed by the enrollment's CRM id."""
    return associations.select(
        F.col("type").alias("entity"), F.lit("associate").alias("action"), F.col("to_id").alias("record_key"), "payload"
    )


@dataclass(frozen=True)
class RunResult:
    run_id: str
    version: int
    work_root: str

    @property
    def outbox_root(self) -> str:
        return f"{self.work_root}/outbox"

    def outbox(self, spark: SparkSession) -> DataFrame:
        return read_outbox(spark, self.outbox_root, self.run_id)

    def requests(self, spark: SparkSession) -> DataFrame:
        """The batch requests that carry the run's creates, updates and associations."""
        return spark.read.parquet(f"{self.work_root}/requests/run_id={self.run_id}")

    def counts(self, spark: SparkSession) -> DataFrame:
        """Rows fetched, staged and quarantined."""
        return spark.read.parquet(f"{self.work_root}/counts/run_id={self.run_id}")


def run_sync(
    spark: SparkSession,
    tables: SyncTables,
    work_root: str,
    run_ms: int,
    on_step: Callable[[str], None] | None = None,
) -> RunResult:
    """Run one sync over ``tables`` with state, staging and outbox under ``work_root``.

    The first run starts from the id maps, cursor and template options in ``tables``; later
    runs start from the newest committed state version and parse only responses that have landed
    since.  ``run_ms`` is the run's start in epoch ms.  ``on_step`` is called with the name of each
    finished step (``claimed``, ``staged``, ``outbox:<entity>``, ``state-written``, ``committed``).
    Raises ``RunActive``, with nothing written, while another run is active.
    """
    step = on_step or (lambda name: None)
    root = work_root.rstrip("/")
    store = StateStore(spark, f"{root}/state")
    current = store.latest_version()
    version = (current or 0) + 1
    with store.claim(version) as still_held:
        step("claimed")
        kept = Kept(store)
        base = kept.seed(tables) if current is None else current
        kept.take_in_once(version, base, tables)
        staging = Staging(
            spark,
            tables,
            run_ms,
            watermark=read_watermark(store.read("watermark", base)),
            catalog=templates.as_existing(store.read("catalog", base)),
            documents=kept.documents(version),
        )
        return complete_run(kept, staging, root, version, base, f"run-{version:06d}", step, still_held)


def complete_run(
    kept: Kept,
    staging: Staging,
    root: str,
    version: int,
    base: int,
    run_id: str,
    step: Callable[[str], None] = lambda name: None,
    still_held: Callable[[], None] = lambda: None,
) -> RunResult:
    """Steps 1 to 5 of a run that builds ``version`` from ``base``, whose documents are taken in.

    The CRM's answers are those in the tables of ``staging``.
    """
    spark, store, answers = staging.spark, kept.store, staging.tables.crm_responses

    # 1. stage
    staging.write_quarantine(f"{root}/quarantine/run_id={run_id}")
    staged = staging.materialize(f"{root}/staging")
    staging.catalog_after.write.mode("overwrite").parquet(f"{root}/catalog/run_id={run_id}")
    staging.counts().write.mode("overwrite").parquet(f"{root}/counts/run_id={run_id}")
    step("staged")

    # 2. merge acks into the next (not yet committed) state version
    rejected = kept.merge_acks(version, base, answers)
    rejected.write.mode("overwrite").parquet(f"{root}/rejected_acks/run_id={run_id}")
    crm.crm_quarantine(answers).write.mode("overwrite").parquet(f"{root}/unusable_acks/run_id={run_id}")
    maps = map_frames(kept.maps.read(version))

    # 3. and 4. plan over the merged maps and write the outbox
    outbox = plan_records(staged, maps, crm.conflicts(answers))
    options = templates.option_records(staging.additions)
    associations = association_outbox(association_records(maps))
    for entity in (*outbox, payloads.CONTACT_TO_ENROLLMENT, payloads.COURSE_TO_ENROLLMENT):
        records = associations
        if entity in outbox:
            records = outbox[entity].select("entity", "action", "record_key", "payload").unionByName(options)
        write_outbox(records, f"{root}/outbox", run_id, [entity])
        step(f"outbox:{entity}")
    batched = read_outbox(spark, f"{root}/outbox", run_id).where(F.col("action") != "add_option")
    payloads.batch_payloads(batched).write.mode("overwrite").parquet(f"{root}/requests/run_id={run_id}")

    # 5. state
    store.write(version, "catalog", spark.read.parquet(f"{root}/catalog/run_id={run_id}"))
    store.write(version, "watermark", watermark_frame(spark, advance_watermark(read_watermark(store.read("watermark", base)), staging.run_ms)))
    step("state-written")
    still_held()
    store.commit(version, run_id)
    step("committed")
    return RunResult(run_id=run_id, version=version, work_root=root)
