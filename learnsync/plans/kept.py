"""What a sync keeps between runs, and how newly landed rows are taken in.

Documents are parsed once, in the run that first sees their response: the latest one per course page
and per learner is kept, together with who answered which unit.  Id maps and the ledger of CRM ids
take in acknowledgements.  Each table is keyed (see ``plans.state``), so a run rewrites only the
buckets that its new rows fall into.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from learnsync.operators import idmaps
from learnsync.operators.changes import read_watermark
from learnsync.operators.dedup import keep_last_per_key
from learnsync.plans.state import KeyedTable, StateStore, exists
from learnsync.session import materialize
from learnsync.sources import crm, lms
from learnsync.sources.schemas import COURSE_DOCUMENT, USER_DOCUMENT
from learnsync.sources.tables import SyncTables


def _document_schema(keys: str, document: StructType) -> StructType:
    fetched = [StructField("fetched_at", TimestampType()), StructField("response_id", LongType()), StructField("doc", document)]
    return StructType([*StructType.fromDDL(keys), *fetched])


def latest_documents(keys: list[str]):
    """Of two documents with a key the one fetched later stays (ties: the higher response id)."""
    return lambda old, new: keep_last_per_key(old.unionByName(new), keys, "fetched_at")


def _landed(tables: SyncTables) -> DataFrame:
    """One row that tells whether the same responses and events had landed."""

    responses = tables.lms_responses.select(F.lit("response").alias("kind"), F.col("response_id").alias("id"), F.col("fetched_at").alias("at"))
    events = tables.unit_timeline.select(F.lit("event").alias("kind"), F.col("event_id").alias("id"), F.col("landed_at").alias("at"))
    digest = F.sum(F.xxhash64("kind", "id", "at").cast("decimal(20,0)"))
    return materialize(responses.unionByName(events).agg(F.count(F.lit(1)).alias("n"), digest.alias("digest")), "landed")


@dataclass(frozen=True)
class Documents:
    """Parsed documents and answers of all runs so far."""

    pages: DataFrame  # course_id, page, response_id, doc
    learners: DataFrame  # user_id, response_id, doc
    answers: DataFrame  # unit_id, user_id of answered units


@dataclass(frozen=True)
class Intake:
    """What one run took in: the parsed rows themselves."""

    pages: DataFrame
    learners: DataFrame
    answers: DataFrame


class Kept:
    def __init__(self, store: StateStore):
        self.store = store
        self.maps = KeyedTable(store, "maps", ["entity", "record_key"], idmaps.MAP_SCHEMA)
        self.ledger = KeyedTable(store, "ledger", ["entity", "remote_id"], idmaps.LEDGER_SCHEMA)
        page_key, learner_key = ["course_id", "page"], ["user_id"]
        self.pages = KeyedTable(
            store, "course_pages", page_key, _document_schema("course_id long, page int", COURSE_DOCUMENT), latest_documents(page_key)
        )
        self.learners = KeyedTable(
            store, "learner_documents", learner_key, _document_schema("user_id long", USER_DOCUMENT), latest_documents(learner_key)
        )
        self.answers = KeyedTable(store, "answers", ["unit_id", "user_id"], "unit_id long, user_id long, landed_at timestamp")
        self.responses = KeyedTable(store, "responses", ["response_id"], "response_id long")

    def seed(self, tables: SyncTables) -> int:
        """Write version 0 from the given maps, template options and cursor; it is never committed."""
        given = idmaps.long_maps(tables.contact_map, tables.course_map, tables.enrollment_map)
        self.seed_maps(given)
        for table in (self.pages, self.learners, self.answers, self.responses):
            table.start(0)
        self.store.write(0, "catalog", lms.scan_template_catalog(tables.template_options))
        cursor = read_watermark(tables.sync_cursor)
        self.store.write(0, "watermark", self.store.spark.createDataFrame([(cursor,)], "last_modified_time long"))
        return 0

    def seed_maps(self, given: DataFrame) -> None:
        self.maps.merge(0, None, given)
        self.ledger.merge(0, None, materialize(idmaps.seed_ledger(given), "ledger"))

    def merge_acks(self, version: int, base: int, responses: DataFrame) -> DataFrame:
        """Take the acks of CRM responses into the maps; returns the refused ones."""
        incoming = materialize(idmaps.distinct_acks(crm.harvest_acks(responses)), "acks")
        judged = idmaps.judge_acks(incoming, self.ledger.read_near(base, incoming))
        self.maps.merge(version, base, materialize(judged.map_rows, "acknowledged"))
        self.ledger.merge(version, base, materialize(judged.ledger_rows, "ledger"))
        return judged.rejected

    def not_taken_in(self, base: int, tables: SyncTables) -> tuple[DataFrame, DataFrame]:
        """The landed responses and timeline events that version ``base`` doesn't hold yet.

        Responses are told by their id.  Events land in the order of ``landed_at``, so only those that
        landed no earlier than the newest known answer are read; repeated ones do no harm.
        """
        responses = tables.lms_responses
        if self.responses.has_rows(base):
            # Ids are compared first, so that the bodies of known responses aren't moved.
            landed = responses.select("response_id").join(self.responses.read(base), "response_id", "left_anti")
            responses = responses.join(materialize(landed.distinct(), "new-responses"), "response_id", "left_semi")
        newest = self.answers.read(base).agg(F.max("landed_at").alias("at")).first()["at"]
        events = tables.unit_timeline
        return responses, events if newest is None else events.where(F.col("landed_at") >= F.lit(newest))

    def take_in(self, version: int, base: int, responses: DataFrame, events: DataFrame) -> Intake:
        """Classify and parse new responses, reduce new events to answers, and merge all into the state."""
        classes = materialize(lms.classify_responses(responses), "response-classes")
        pages = materialize(lms.course_pages(responses, classes), "course-pages")
        learners = materialize(lms.user_documents(responses, None, classes), "learner-documents")
        answered = events.where((F.col("event_type") == lms.ANSWERED) & F.col("user_id").isNotNull())
        answers = materialize(answered.groupBy("unit_id", "user_id").agg(F.max("landed_at").alias("landed_at")), "answers")
        self.pages.merge(version, base, pages)
        self.learners.merge(version, base, learners)
        self.answers.merge(version, base, answers)
        self.responses.merge(version, base, classes)
        return Intake(pages, learners, answers)

    def take_in_once(self, version: int, base: int, tables: SyncTables) -> None:
        """Take in what landed since ``base``, unless a stopped run of ``version`` did so with the same rows."""
        landed = _landed(tables)
        if exists(self.store.spark, f"{self.store.path(version, 'taken_in')}/_SUCCESS"):
            if self.store.read("taken_in", version).first() == landed.first():
                return
            self.store.write(version, "taken_in", landed.where(F.lit(False)))
        self.take_in(version, base, *self.not_taken_in(base, tables))
        self.store.write(version, "taken_in", landed)

    def documents(self, version: int) -> Documents:
        return Documents(self.pages.read(version), self.learners.read(version), self.answers.read(version))
