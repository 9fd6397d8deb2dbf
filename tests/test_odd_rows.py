"""Odd rows, each built by the test: classification, watermark edges, dedup, NULL ids, names."""

from __future__ import annotations

import datetime as dt


from learnsync.operators import changes, reconcile, staging
from learnsync.operators.dedup import keep_last_per_key
from learnsync.operators.entities import CONTACTS
from learnsync.sources import lms

T = dt.datetime(2026, 12, 1, 1, 0, 0)
RESPONSE_SCHEMA = (
    "response_id bigint, endpoint string, user_id bigint, course_id bigint, page int, fetched_at timestamp, body string"
)


def test_response_classes(spark):
    bodies = [
        '{"error": {"message": "user does not exist"}}',
        '{"error": {"type": "rate_limit", "message": "an error occurred"}}',
        '{"id": "5", "description": "<p>error handling</p>", "units": [], "users": []}',
        "<html><body><h1>502 Bad Gateway</h1></body></html>",
        "",
        '{"id": "5", "name": "trunc',
        '{"id": "6", "error": null}',
    ]
    rows = [(i, "courses/id", None, 5, 0, T, b) for i, b in enumerate(bodies)]
    df = spark.createDataFrame(rows, RESPONSE_SCHEMA)
    default = [r["class"] for r in lms.classify_responses(df).orderBy("response_id").collect()]
    assert default == ["not_found", "error", "ok", "error", "error", "error", "error"]
    whole = [r["class"] for r in lms.classify_responses(df, whole_body=True).orderBy("response_id").collect()]
    assert whole == ["not_found", "error", "error", "error", "error", "error", "error"]


def test_latest_ok_page_wins_and_pages_union(spark):
    doc = '{{"id": "7", "units": [{{"id": "{u}", "type": "{t}"}}], "users": [{{"id": "{m}"}}, {{"id": "x"}}]}}'
    rows = [
        (1, "courses/id", None, 7, 0, T, doc.format(u=70, t="Assignment", m=1)),
        (2, "courses/id", None, 7, 0, T + dt.timedelta(minutes=1), ""),  # later failed retry
        (3, "courses/id", None, 7, 1, T, doc.format(u=70, t="Assignment", m=2)),
        (4, "courses/id", None, 7, 1, T, doc.format(u=71, t="assignment", m=3)),  # same time, higher id wins
    ]
    pages = lms.course_pages(spark.createDataFrame(rows, RESPONSE_SCHEMA))
    assert sorted(r.response_id for r in pages.collect()) == [1, 4]
    assert [tuple(r) for r in lms.assignment_units(pages).collect()] == [(7, 70)]
    assert sorted(r.user_id for r in lms.course_rosters(pages).collect()) == [1, 3]
    detail = lms.scan_course_details(pages).first()
    assert (detail.pages, detail.bad_entries, list(detail.user_ids)) == (2, 2, [1, 3])


def test_watermark_edges(spark):
    users = spark.createDataFrame(
        [(1, 1000), (2, 1001), (3, None)], "user_id bigint, updated_ms bigint"
    )
    assert [r.user_id for r in changes.changed_users(users, 1000).collect()] == [2]
    empty_cursor = spark.createDataFrame([], "last_modified_time bigint")
    assert changes.read_watermark(empty_cursor) == 0


def test_courses_selected_by_any_custom_field(spark):
    fields = ["custom_field_3", "custom_field_4", "custom_field_5", "custom_field_6", "custom_field_7"]
    rows = []
    for i, name in enumerate(fields):
        values = [None] * 5
        values[i] = "" if i == 2 else "x"
        rows.append((i, 1, *values))
    rows.append((9, 5000, None, None, None, None, None))
    rows.append((10, 500, None, None, None, None, None))
    schema = "course_id bigint, updated_ms bigint, " + ", ".join(f"{f} string" for f in fields)
    selected = changes.syncable_courses(spark.createDataFrame(rows, schema), 1000)
    assert sorted(r.course_id for r in selected.collect()) == [0, 1, 2, 3, 4, 9]


def test_null_in_last_row_wins(spark):
    listing = spark.createDataFrame(
        [(1, 1, "a@example.invalid"), (1, 2, None), (2, 3, "b@example.invalid")], "id bigint, ord bigint, email string"
    )
    got = {r.id: (r.ord, r.email) for r in keep_last_per_key(listing, ["id"], "ord").collect()}
    assert got == {1: (2, None), 2: (3, "b@example.invalid")}


def test_null_map_id_is_a_create_only(spark):
    staged = spark.createDataFrame([(1, "Jo"), (2, "Al"), (3, "Bo")], "user_id bigint, firstname string")
    id_map = spark.createDataFrame([(1, None), (2, 42), (9, 99)], "user_id bigint, remote_id bigint")
    creates = sorted(r.user_id for r in reconcile.plan_creates(staged, id_map, CONTACTS).collect())
    updates = sorted((r.user_id, r.remote_id) for r in reconcile.plan_updates(staged, id_map, CONTACTS).collect())
    assert creates == [1, 3]
    assert updates == [(2, 42)]


def test_instance_names_decode_course_only(spark):
    entries = spark.createDataFrame(
        [(1, 5, "Jo", "Doe", "R&amp;D"), (2, 5, None, "Li", "A &amp;lt; B"), (3, 5, "Al", "Ng", None)],
        "user_id bigint, course_id bigint, first_name string, last_name string, course_name string",
    )
    got = {r.user_id: r.instance_name for r in staging.build_instance_names(entries).collect()}
    assert got == {1: "Doe Jo: R&D", 2: "Li : A &lt; B"}


def test_assignment_flag(spark):
    pairs = spark.createDataFrame([(1, 5), (2, 5), (1, 6)], "user_id bigint, course_id bigint")
    completers = spark.createDataFrame([(5, 1)], "course_id bigint, user_id bigint")
    got = {(r.user_id, r.course_id): r.assignment_complete for r in staging.flag_assignment_complete(pairs, completers).collect()}
    assert got == {(1, 5): "Yes", (2, 5): "No", (1, 6): "No"}


def test_completers_count_one_answer_once(spark):
    timeline = spark.createDataFrame(
        [
            (1, "unitprogress_assignment_answered", 70, 1),
            (2, "unitprogress_assignment_answered", 70, 1),
            (3, "unitprogress_assignment_graded", 71, 2),
            (4, "unitprogress_assignment_answered", 71, None),
            (5, "unitprogress_assignment_answered", 99, 3),
        ],
        "event_id bigint, event_type string, unit_id bigint, user_id bigint",
    )
    units = spark.createDataFrame([(7, 70), (7, 71), (8, 70)], "course_id bigint, unit_id bigint")
    got = sorted(tuple(r) for r in staging.assignment_completers(timeline, units).collect())
    assert got == [(7, 1), (8, 1)]
