"""CRM answers built by the test (made-up ids): harvesting, conflicts and the quarantine."""

from __future__ import annotations

import datetime as dt

from learnsync.sources import crm

SCHEMA = "response_id bigint, entity string, operation string, status_code int, received_at timestamp, body string"
T = dt.datetime(2026, 12, 1, 2, 0, 0)

ROWS = [
    (1, "contacts", "batch_create", 201, T,
     '{"status": "COMPLETE", "results": [{"id": " 501", "properties": {"user_id": "7"}},'
     ' {"id": "x", "properties": {"user_id": "8"}}]}'),
    (2, "enrollments", "create", 201, T, '{"id": "601", "properties": {"user_id": "7", "course_id": "3"}}'),
    (3, "enrollments", "create", 201, T, '{"id": "602", "properties": {"user_id": '),
    (4, "contacts", "create", 409, T,
     '{"status": "error", "category": "CONFLICT", "context": {"id": ["777"]}, "properties": {"user_id": "9"}}'),
    (5, "contacts", "create", 400, T, '{"status": "error", "category": "VALIDATION_ERROR", "properties": {"user_id": "10"}}'),
    (6, "courses", "create", 201, T, '{"id": "801", "properties": {"course_id": "3", "user_id": "7"}}'),
]


def test_harvest_and_quarantine(spark):
    responses = spark.createDataFrame(ROWS, SCHEMA)
    batch = {(r.response_id, r.pos): (r.user_id, r.remote_id, r.bad) for r in crm.harvest_batch_ids(responses).collect()}
    assert batch == {(1, 0): (7, 501, False), (1, 1): (8, None, True)}
    single = {r.response_id: (r.entity, r.user_id, r.course_id, r.remote_id, r.bad) for r in crm.harvest_single_ids(responses).collect()}
    assert single == {2: ("enrollments", 7, 3, 601, False), 6: ("courses", None, 3, 801, False)}
    quarantined = {(r.response_id, r.pos, r.reason) for r in crm.crm_quarantine(responses).collect()}
    assert quarantined == {(3, None, "unparsable_body"), (1, 1, "bad_ack")}
    conflicts = [(r.entity, r.record_key, r.remote_id) for r in crm.conflicts(responses).collect()]
    assert conflicts == [("contacts", "9", 777)]
    refused = [(r.entity, r.user_id) for r in crm.validation_errors(responses).collect()]
    assert refused == [("contacts", 10)]
