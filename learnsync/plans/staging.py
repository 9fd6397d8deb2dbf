"""Everything a run stages, built lazily from its input tables.

Each attribute is a DataFrame assembled from the operators on first use; nothing runs until
a job writes or collects one of them.  The watermark is read once (a single scalar).

The course listing is a dimension (one row per course, however many learners and events
there are).  Its typed and converted forms are written once below the session's checkpoint
folder and read back: date conversion builds large expressions, and filters on their results
(selection, quarantine) would otherwise be rewritten through every conversion step by the
optimizer.  The response classes (narrow: no bodies) of an endpoint are written the same way;
classifying parses bodies, so only the endpoint that is asked for is classified.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnsync.operators import changes, staging, templates
from learnsync.operators.dedup import keep_last_per_key
from learnsync.operators.entities import ENTITIES
from learnsync.plans.kept import Documents
from learnsync.session import materialize
from learnsync.sources import lms
from learnsync.sources.tables import SyncTables

# Learner listing columns a run reads.
LEARNER_COLUMNS = ("id", "ord", "login", "first_name", "last_name", "email", "status", "last_updated_timestamp")


@dataclass(frozen=True)
class Changes:
    """What new rows tell a run, in place of the watermark."""

    courses: DataFrame  # course_id of newly listed courses
    learners: DataFrame  # user_id of learners whose documents, memberships or answers are new


class Staging:
    """The staged contacts, courses and enrollments of one run, and what they derive from."""

    def __init__(
        self,
        spark: SparkSession,
        tables: SyncTables,
        run_ms: int,
        watermark: int | None = None,
        catalog: DataFrame | None = None,
        documents: Documents | None = None,
        changes: Changes | None = None,
    ):
        self.spark = spark
        self.tables = tables
        self.run_ms = run_ms
        self._watermark = watermark
        self._catalog = catalog
        # Documents that earlier runs parsed; without them all responses are parsed.
        self.documents = documents
        # With changes, the learner listing holds only the newly listed learners, and all of them count.
        self.changes = changes

    def counts(self) -> DataFrame:
        """``stage``, ``entity`` and ``n`` of what was fetched, staged and quarantined, once all is written."""
        set_aside = {row["entity"]: row["count"] for row in self.quarantine.groupBy("entity").count().collect()}
        rows = [("fetched", "users", self.tables.learner_listing.count()), ("fetched", "courses", self.tables.course_listing.count())]
        rows += [("staged", name, frame.count()) for name, frame in self.staged().items()]
        rows += [("quarantined", spec.name, set_aside.get(spec.name, 0)) for spec in ENTITIES]
        return self.spark.createDataFrame(rows, "stage string, entity string, n long").coalesce(1)

    @cached_property
    def watermark(self) -> int:
        if self._watermark is not None:
            return self._watermark
        return changes.read_watermark(self.tables.sync_cursor)

    # -- learners ------------------------------------------------------------------------
    @cached_property
    def latest_listing(self) -> DataFrame:
        # Only the columns a run uses take part in the dedup, so the scan reads no others.
        return keep_last_per_key(self.tables.learner_listing.select(*LEARNER_COLUMNS), ["id"], "ord")

    @cached_property
    def users(self) -> DataFrame:
        return lms.scan_users(self.latest_listing)

    @cached_property
    def changed(self) -> DataFrame:
        if self.changes is not None:
            return self.users.where("updated_ms IS NOT NULL").select("user_id", "updated_ms")
        return changes.changed_users(self.users, self.watermark)

    @cached_property
    def contacts(self) -> DataFrame:
        if self.changes is not None:
            return staging.contact_records(staging.readable(self.latest_listing))
        return staging.contact_records(staging.changed_since(self.latest_listing, self.watermark))

    # -- courses -------------------------------------------------------------------------
    @cached_property
    def latest_courses(self) -> DataFrame:
        return materialize(lms.scan_courses(keep_last_per_key(self.tables.course_listing, ["id"], "ord")), "courses")

    @cached_property
    def flagged(self) -> DataFrame:
        """The courses that enrollments may belong to, with flags that tell why they are sent."""
        if self.changes is not None:
            return changes.flag_landed_courses(self.latest_courses, self.changes.courses)
        return changes.syncable_courses(self.latest_courses, self.watermark)

    @cached_property
    def selected(self) -> DataFrame:
        return self.flagged.where(changes.SELECTED)

    @cached_property
    def catalog(self) -> DataFrame:
        if self._catalog is not None:
            return self._catalog
        return lms.scan_template_catalog(self.tables.template_options)

    @cached_property
    def additions(self) -> DataFrame:
        candidates = templates.template_candidates(self.selected.where(F.col("code").isNotNull()))
        return templates.extend_template_catalog(self.spark, candidates, self.catalog)

    @cached_property
    def catalog_after(self) -> DataFrame:
        return templates.catalog_after_run(self.catalog, self.additions)

    @cached_property
    def resolved(self) -> DataFrame:
        coded = self.selected.where(F.col("code").isNotNull()).select("course_id", "ord", "code", "name")
        return templates.resolve_templates(coded, self.catalog, self.additions)

    @cached_property
    def converted_courses(self) -> DataFrame:
        return materialize(staging.convert_course_fields(self.flagged), "converted-courses")

    @cached_property
    def courses(self) -> DataFrame:
        return staging.project_courses(self.converted_courses.where(changes.SELECTED), self.resolved, self.run_ms)

    # -- course documents and timeline ---------------------------------------------------
    def _classified(self, endpoint: str) -> DataFrame:
        asked = self.tables.lms_responses.where(F.col("endpoint") == endpoint)
        return materialize(lms.classify_responses(asked), "response-classes")

    @cached_property
    def course_classes(self) -> DataFrame:
        return self._classified(lms.COURSE_ENDPOINT)

    @cached_property
    def pages(self) -> DataFrame:
        if self.documents is not None:
            return self.documents.pages
        return lms.course_pages(self.tables.lms_responses, self.course_classes)

    @cached_property
    def units(self) -> DataFrame:
        return lms.assignment_units(self.pages)

    @cached_property
    def rosters(self) -> DataFrame:
        return lms.course_rosters(self.pages)

    @cached_property
    def completers(self) -> DataFrame:
        if self.documents is not None:
            answers = self.documents.answers
            if self.changes is not None:
                answers = answers.join(self.affected, "user_id", "left_semi")
            return staging.completers_of(answers.select("unit_id", "user_id"), self.units)
        return staging.assignment_completers(self.tables.unit_timeline, self.units)

    # -- enrollments ---------------------------------------------------------------------
    @cached_property
    def affected(self) -> DataFrame:
        if self.changes is None:
            return changes.affected_users(self.changed, self.rosters, self.courses)
        landed = self.courses.join(self.changes.courses, "course_id", "left_semi")
        return materialize(changes.affected_users(self.changes.learners, self.rosters, landed), "affected-learners")

    @cached_property
    def learner_classes(self) -> DataFrame:
        return self._classified(lms.USER_ENDPOINT)

    @cached_property
    def user_docs(self) -> DataFrame:
        if self.documents is not None:
            return self.documents.learners.join(self.affected, "user_id", "left_semi")
        return lms.user_documents(self.tables.lms_responses, self.affected, self.learner_classes)

    @cached_property
    def scoped(self) -> DataFrame:
        return self._scoped()

    def _scoped(self, last_only: bool = False) -> DataFrame:
        if self.changes is None:
            return staging.scope_enrollments(self.user_docs, self.courses, last_only)
        readable = self.converted_courses.where(F.size("reasons") == 0)
        known = staging.scope_enrollments(self.user_docs, readable, last_only)
        courses = self.changes.courses.distinct().withColumn("_course", F.lit(True))
        learners = self.changes.learners.distinct().withColumn("_learner", F.lit(True))
        marked = known.join(courses, "course_id", "left").join(learners, "user_id", "left")
        return marked.where("_course OR _learner").drop("_course", "_learner")

    @cached_property
    def entries(self) -> DataFrame:
        # Both the staged enrollments and the quarantine read these; write them once.
        # Kept documents are one per learner, so the latest entry of a course is the last in its document.
        latest = staging.latest_entries(self.scoped) if self.documents is None else self._scoped(last_only=True)
        return materialize(staging.convert_entry_fields(latest), "entries")

    @cached_property
    def enrollments(self) -> DataFrame:
        return staging.project_enrollments(self.entries, self.completers)

    # -- quarantine ----------------------------------------------------------------------
    @cached_property
    def quarantine(self) -> DataFrame:
        return (
            staging.contact_quarantine(self.latest_listing)
            .unionByName(staging.course_quarantine(self.latest_courses, self.converted_courses))
            .unionByName(staging.enrollment_quarantine(self.entries))
        )

    def staged(self) -> dict[str, DataFrame]:
        return {"contacts": self.contacts, "courses": self.courses, "enrollments": self.enrollments}

    def materialize(self, root: str) -> dict[str, DataFrame]:
        """Write the three staged tables under ``root`` (replacing what is there) and read them back.

        Later steps then plan from the written tables, so staging runs once however many
        plans read it, and a lost executor recomputes from the written files.
        """
        out = {}
        for name, frame in self.staged().items():
            frame.write.mode("overwrite").parquet(f"{root.rstrip('/')}/{name}")
            out[name] = self.spark.read.parquet(f"{root.rstrip('/')}/{name}")
        self.contacts, self.courses, self.enrollments = out["contacts"], out["courses"], out["enrollments"]
        return out

    def write_quarantine(self, path: str) -> None:
        self.quarantine.write.mode("overwrite").parquet(path)
        self.quarantine = self.spark.read.parquet(path)
