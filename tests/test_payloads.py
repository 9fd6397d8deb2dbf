"""Payload shapes and batch request laws."""

from __future__ import annotations

import json
from collections import Counter

from learnsync.operators.entities import CONTACTS
from learnsync.operators.payloads import batch_payloads, sync_records


def test_create_and_update_payloads_keep_nulls(spark):
    schema = "user_id bigint, firstname string, email string, remote_id bigint"
    staged = spark.createDataFrame([(7, "Jo", None, None), (8, "Jo", None, 99)], schema)
    created, updated = sync_records(staged, CONTACTS).orderBy("record_key").collect()
    assert (created.action, updated.action) == ("create", "update")
    assert json.loads(created.payload) == {"properties": {"user_id": 7, "firstname": "Jo", "email": None}}
    assert json.loads(updated.payload) == {"id": 99, "properties": {"user_id": 8, "firstname": "Jo", "email": None}}


def test_batch_laws(spark):
    rows = [("contacts", "create", str(i), json.dumps({"k": i})) for i in range(1, 1234)]
    rows += [("contacts", "update", str(i), json.dumps({"u": i})) for i in range(1, 77)]
    rows += [("enrollments", "create", f"{i}:{i % 7}", json.dumps({"e": i})) for i in range(1, 500)]
    records = spark.createDataFrame(rows, "entity string, action string, record_key string, payload string")
    size = 40
    batches = batch_payloads(records, size).collect()
    seen = Counter()
    short = Counter()
    for b in batches:
        inputs = json.loads(b.body)["inputs"]
        assert 1 <= b.n_records == len(inputs) <= size
        if b.n_records < size:
            short[(b.entity, b.action)] += 1
        for payload in inputs:
            seen[(b.entity, b.action, json.dumps(payload))] += 1
    expected = Counter((e, a, json.dumps(json.loads(p))) for e, a, _, p in rows)
    assert seen == expected
    assert all(n <= 64 for n in short.values())
    again = batch_payloads(records.repartition(13), size).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, batches))


def test_payloads_are_shuffled_once(spark):
    records = spark.range(500).selectExpr("'contacts' AS entity", "'create' AS action", "string(id) AS record_key", "'{}' AS payload")
    plan = batch_payloads(records, 7)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
