"""Operators and whole jobs over small tables made up here, with every expected row written out."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from learnsync.operators import changes, payloads, reconcile, staging
from learnsync.plans import jobs
from learnsync.sources import crm, lms
from learnsync.sources.tables import TABLE_NAMES, load_tables, table_path

NOW = dt.datetime(2026, 12, 1)
EDGE_MAPS = {
    "contacts": ([(1, 501), (2, None), (3, 503)], "user_id bigint, remote_id bigint"),
    "courses": ([(10, 601), (11, None)], "course_id bigint, remote_id bigint"),
    "enrollments": (
        [(1, 10, 701), (1, 11, 702), (2, 10, 703), (3, 10, None), (9, 10, 704)],
        "user_id bigint, course_id bigint, remote_id bigint",
    ),
}


def rows(df) -> list[tuple]:
    return sorted(tuple(row) for row in df.collect())


def test_affected_are_changed_learners_and_members_of_staged_courses(spark):
    changed = spark.createDataFrame([(1, 5), (2, 6)], "user_id bigint, updated_ms bigint")
    rosters = spark.createDataFrame([(10, 2), (10, 3), (11, 4)], "course_id bigint, user_id bigint")
    staged = spark.createDataFrame([(10,)], "course_id bigint")
    assert rows(changes.affected_users(changed, rosters, staged)) == [(1,), (2,), (3,)]


def test_edges_need_both_crm_ids(spark):
    maps = {name: spark.createDataFrame(*table) for name, table in EDGE_MAPS.items()}
    contact_edges = reconcile.contact_enrollment_edges(maps["contacts"], maps["enrollments"])
    assert rows(contact_edges) == [(501, 701), (501, 702)]
    assert rows(reconcile.course_enrollment_edges(maps["courses"], maps["enrollments"])) == [(601, 701), (601, 703), (601, 704)]
    record = payloads.association_records(contact_edges, payloads.CONTACT_TO_ENROLLMENT).orderBy("to_id").first()
    assert (record.from_id, record.to_id) == ("501", "701")
    assert json.loads(record.payload) == {"from": {"id": "501"}, "to": {"id": "701"}, "type": payloads.CONTACT_TO_ENROLLMENT}


def test_latest_conflict_turns_a_create_into_an_update(spark):
    def refused(response_id: int, remote_id: str, user_id: str) -> tuple:
        body = {"category": "CONFLICT", "context": {"id": [remote_id]}, "properties": {"user_id": user_id}}
        return response_id, "contacts", "create", 409, NOW, json.dumps(body)

    schema = "response_id bigint, entity string, operation string, status_code int, received_at timestamp, body string"
    answers = spark.createDataFrame([refused(1, "501", "1"), refused(2, " 502", "1"), refused(3, "509", "9")], schema)
    creates = spark.createDataFrame(
        [("contacts", "1", '{"user_id":1}'), ("contacts", "2", '{"user_id":2}')], "entity string, record_key string, properties string"
    )
    (update,) = payloads.conflicts_to_updates(crm.conflicts(answers), creates).collect()
    assert (update.record_key, update.remote_id) == ("1", 502)
    assert json.loads(update.payload) == {"id": 502, "properties": {"user_id": 1}}


def test_timeline_counts_copies_once_for_each_listing_course(spark):
    events = [
        (1, lms.ANSWERED, 70, 1, 99, NOW),
        (1, lms.ANSWERED, 70, 1, 99, NOW),
        (2, "unitprogress_started", 70, 1, 10, NOW),
        (3, lms.ANSWERED, 71, 1, 10, NOW),
        (4, lms.ANSWERED, 70, None, 10, NOW),
    ]
    timeline = spark.createDataFrame(
        events, "event_id bigint, event_type string, unit_id bigint, user_id bigint, course_id bigint, occurred_at timestamp"
    )
    units = spark.createDataFrame([(10, 70), (12, 70)], "course_id bigint, unit_id bigint")
    found = lms.scan_timeline(timeline, units).select("event_id", "course_id", "unit_id")
    assert rows(found) == [(1, 10, 70), (1, 12, 70), (4, 10, 70), (4, 12, 70)]
    assert rows(staging.assignment_completers(timeline, units)) == [(10, 1), (12, 1)]


def test_repeated_template_keeps_last_label_and_first_position(spark):
    options = spark.createDataFrame(
        [("A", "Old", 1, False), ("B", " Same", 2, True), ("A", "New", 3, False)],
        "value string, label string, display_order bigint, hidden boolean",
    )
    assert rows(lms.scan_template_catalog(options)) == [("A", "New", 1, -1), ("B", " Same", 2, -1)]


@pytest.fixture(scope="module")
def data_dir(spark, data_root, tmp_path_factory) -> str:
    """A folder of landed tables: one learner, three courses, their documents and an answered assignment."""
    entry = {"role": "learner", "completed_on_timestamp": "1790000000", "completion_percentage": "50", "total_time_seconds": "60"}
    document = {
        "id": "1",
        "first_name": "Ann",
        "last_name": "Lee",
        "courses": [
            entry | {"id": "10", "name": "Old"},
            entry | {"id": "10", "name": "R&amp;D"},
            entry | {"id": "11", "name": "Maths", "completion_percentage": "half"},
            entry | {"id": "99", "name": "Not staged"},
        ],
    }
    course = {"id": "10", "units": [{"id": "70", "type": "Assignment"}], "users": [{"id": "1"}]}
    response = {"method": "GET", "url": "", "status_code": 200, "page": 0, "fetched_at": NOW}
    listed = {"last_update_on": "", "custom_field_7": "c", "landed_at": NOW}
    given = {
        "learner_listing": [{"id": 1, "ord": 1, "login": "ann", "last_updated_timestamp": "1", "landed_at": NOW}],
        "course_listing": [
            listed | {"id": 10, "ord": 1, "name": "R&amp;D", "code": "22B-01"},
            listed | {"id": 11, "ord": 2, "name": "Maths (Template)", "code": "22A-T"},
            listed | {"id": 12, "ord": 3, "name": "Junk date", "code": "22A-02", "custom_field_3": "TBD"},
        ],
        "lms_responses": [
            response | {"response_id": 1, "endpoint": "users/id", "user_id": 1, "body": json.dumps(document)},
            response | {"response_id": 2, "endpoint": "courses/id", "course_id": 10, "body": json.dumps(course)},
        ],
        "unit_timeline": [{"event_id": 1, "event_type": lms.ANSWERED, "unit_id": 70, "user_id": 1, "occurred_at": NOW}],
        "sync_cursor": [{"last_modified_time": 5000}],
        "course_map": [{"course_id": 10, "remote_id": 601}],
    }
    folder = str(tmp_path_factory.mktemp("landed"))
    landed = load_tables(spark, str(data_root / "sf0.001"))
    for name in TABLE_NAMES:
        schema = getattr(landed, name).schema
        values = [tuple(row.get(field.name) for field in schema) for row in given.get(name, [])]
        spark.createDataFrame(values, schema).write.parquet(table_path(folder, name))
    return folder


def test_sync_courses(spark, data_dir):
    sent = {(r.entity, r.action, r.record_key): r for r in jobs.sync_courses(spark, data_dir).collect()}
    assert sent.keys() == {
        ("courses", "update", "10"),
        ("courses", "create", "11"),
        ("courses", "add_option", "A"),
        ("enrollments", "add_option", "A"),
    }
    assert sent["courses", "update", "10"].remote_id == 601
    properties = json.loads(sent["courses", "create", "11"].payload)["properties"]
    assert (properties["course_id"], properties["cohort_id"], properties["start_date"]) == (11, "c", None)


def test_unreadable_fields_are_set_aside(spark, data_dir):
    found = {(r.entity, r.record_key): list(r.reasons) for r in jobs.quarantine_rows(spark, data_dir).collect()}
    assert found == {("courses", "12"): ["custom_field_3"], ("enrollments", "1:11"): ["completion_percentage"]}


def test_sync_enrollments(spark, data_dir):
    (sent,) = jobs.sync_enrollments(spark, data_dir).collect()
    assert (sent.record_key, sent.action, sent.remote_id) == ("1:10", "create", None)
    properties = json.loads(sent.payload)["properties"]
    expected = {
        "instance_name": "Lee Ann: R&D",
        "course_name": "R&amp;D",
        "code": "22B-01",
        "completed_on": 1790000000000,
        "completion_percent": 50,
        "total_time_seconds": 60,
        "assignment_complete": "Yes",
        "linkedin_badge": None,
    }
    assert {name: properties[name] for name in expected} == expected
    assert len(properties) == 21


def test_counts_of_a_run(spark, data_dir):
    counted = {(r.stage, r.entity): r.n for r in jobs.sync_counts(spark, data_dir).collect()}
    assert counted == {
        ("fetched", "courses"): 3,
        ("fetched", "users"): 1,
        ("staged", "contacts"): 0,
        ("staged", "courses"): 2,
        ("staged", "enrollments"): 1,
        ("quarantined", "contacts"): 0,
        ("quarantined", "courses"): 1,
        ("quarantined", "enrollments"): 1,
    }
