"""Runs that follow one another over small hand-made tables."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pytest

from learnsync.plans import run as run_plan
from learnsync.sources.tables import TABLE_NAMES, SyncTables, load_tables

NOW = dt.datetime(2026, 12, 1)


@pytest.fixture(scope="module")
def small(spark, data_root):
    """Tables with the landed schemas and only the given rows; absent columns are NULL."""
    schemas = {name: getattr(load_tables(spark, str(data_root / "sf0.001")), name).schema for name in TABLE_NAMES}

    def build(**rows) -> SyncTables:
        frames = {}
        for name, schema in schemas.items():
            values = [tuple(row.get(field.name) for field in schema) for row in rows.get(name, [])]
            frames[name] = spark.createDataFrame(values, schema)
        return SyncTables(**frames)

    return build


LEARNER = {"id": 1, "ord": 1, "login": "ann", "last_updated_timestamp": "1790000000", "landed_at": NOW}
COURSES = [
    {"id": 10, "ord": 1, "name": "Lesson", "code": "22A-01", "last_update_on": "", "custom_field_7": "c", "landed_at": NOW},
    {"id": 11, "ord": 2, "name": "Maths (Template)", "code": "22A-T", "last_update_on": "", "custom_field_7": "c", "landed_at": NOW},
]
# Made-up answer of the CRM to the first run's create.
ACK = {
    "response_id": 1,
    "entity": "contacts",
    "operation": "create",
    "status_code": 201,
    "received_at": NOW,
    "body": json.dumps({"id": "501", "properties": {"user_id": "1"}}),
}


def outbox(spark, result) -> dict:
    return {(r.entity, r.action, r.record_key): json.loads(r.payload) for r in result.outbox(spark).collect()}


def test_three_runs(spark, small):
    work = tempfile.mkdtemp(prefix="three-runs-")
    silent = small(learner_listing=[LEARNER], course_listing=COURSES)
    answered = small(learner_listing=[LEARNER], course_listing=COURSES, crm_responses=[ACK])

    first = outbox(spark, run_plan.run_sync(spark, silent, work, 1000))
    assert ("contacts", "create", "1") in first
    assert first["courses", "create", "10"]["properties"]["course_template_name"] is None
    option = {"label": "Maths", "value": "A"}
    assert first["courses", "add_option", "A"] == first["enrollments", "add_option", "A"] == option

    second = outbox(spark, run_plan.run_sync(spark, answered, work, 2000))
    assert second["contacts", "update", "1"]["id"] == 501
    assert ("contacts", "create", "1") not in second
    assert second["courses", "create", "10"]["properties"]["course_template_name"] == "A"
    assert not [key for key in second if key[1] == "add_option"]

    third = outbox(spark, run_plan.run_sync(spark, silent, work, 3000))
    assert third.keys() == second.keys()


def test_refused_acks_are_recorded(spark, small):
    work = tempfile.mkdtemp(prefix="refused-")
    owned = {"user_id": 2, "remote_id": 501}
    broken = ACK | {"response_id": 2, "body": "{"}
    tables = small(learner_listing=[LEARNER], contact_map=[owned], crm_responses=[ACK, broken])
    result = run_plan.run_sync(spark, tables, work, 1000)
    rejected = spark.read.parquet(f"{work}/rejected_acks/run_id={result.run_id}").collect()
    assert [(r.user_id, r.remote_id, r.reason) for r in rejected] == [(1, 501, "owned")]
    unusable = spark.read.parquet(f"{work}/unusable_acks/run_id={result.run_id}").collect()
    assert [(r.response_id, r.reason) for r in unusable] == [(2, "unparsable_body")]
    requests = result.requests(spark).collect()
    assert [(r.entity, r.action, r.n_records) for r in requests] == [("contacts", "create", 1)]


def test_only_asked_documents_are_classified(spark, small):
    from learnsync.plans.staging import Staging

    made_up = {"endpoint": "users/id", "method": "GET", "url": "", "status_code": 200, "page": 0, "fetched_at": NOW, "body": "{}"}
    staging = Staging(spark, small(lms_responses=[made_up | {"response_id": 1, "user_id": 1}]), 1000)
    assert staging._classified("courses/id").count() == 0
    assert staging._classified("users/id").count() == 1


def test_bodies_are_not_joined_while_nothing_is_known(spark, small):
    from learnsync.plans.kept import Kept
    from learnsync.plans.state import StateStore

    kept, tables = Kept(StateStore(spark, tempfile.mkdtemp(prefix="intake-"))), small(lms_responses=[{"response_id": 1}])
    responses, _ = kept.not_taken_in(kept.seed(tables), tables)
    assert responses.count() == 1 and "Join" not in responses._jdf.queryExecution().executedPlan().toString()


def test_last_entry_of_a_course_wins_within_its_document(spark):
    from learnsync.operators.staging import latest_entries, scope_enrollments

    entry = "struct<id:string,name:string>"
    docs = spark.sql(f"""SELECT user_id, from_json(body, 'first_name string, last_name string, email string, status string,
        custom_field_4 string, courses array<{entry}>') AS doc FROM VALUES
        (1, '{{"courses": [{{"id": "7", "name": "a"}}, {{"id": "x"}}, {{"id": "8", "name": "b"}}, {{"id": " 7", "name": "c"}}]}}'),
        (2, '{{"courses": []}}'), (3, '{{}}'), (4, '{{"courses": [{{"id": "8", "name": "d"}}, null]}}') AS t(user_id, body)""")
    courses = spark.sql("SELECT id AS course_id, 'k' AS code, 1L AS live_session_datetime, 't' AS session_time FROM VALUES (7L), (8L) AS t(id)")
    last = scope_enrollments(docs, courses, last_only=True)
    assert sorted((r.user_id, r.course_id, r.pos, r.course_name) for r in last.collect()) == [(1, 7, 3, "c"), (1, 8, 2, "b"), (4, 8, 0, "d")]
    grouped = latest_entries(scope_enrollments(docs, courses))
    assert sorted(map(str, grouped.select(*last.columns).collect())) == sorted(map(str, last.collect()))
