"""Merging CRM acks into id maps: a brute-force model, replay, and micro-batch splits."""

from __future__ import annotations

import datetime as dt

from learnsync.operators import idmaps

ACK_SCHEMA = (
    "entity string, user_id bigint, course_id bigint, remote_id bigint, "
    "received_at timestamp, response_id bigint, pos int, bad boolean"
)
T0 = dt.datetime(2026, 12, 1, 2, 0, 0)


def _acks(spark, rows):
    return spark.createDataFrame(rows, ACK_SCHEMA)


def _maps(spark, contacts, courses, enrollments):
    return idmaps.long_maps(
        spark.createDataFrame(contacts, "user_id bigint, remote_id bigint"),
        spark.createDataFrame(courses, "course_id bigint, remote_id bigint"),
        spark.createDataFrame(enrollments, "user_id bigint, course_id bigint, remote_id bigint"),
    )


def _key(entity, user_id, course_id):
    return (entity, user_id, course_id)


def model(maps, acks):
    """The merge rules written as a plain loop over acks in claim order."""
    usable = [a for a in acks if not a[7]]
    usable.sort(key=lambda a: (a[4], a[5], a[6]))
    first_seen = {}
    for a in usable:
        first_seen.setdefault((a[0], a[1], a[2], a[3]), a)
    distinct = sorted(first_seen.values(), key=lambda a: (a[4], a[5], a[6]))
    owners = {}
    for entity, u, c, r in maps:
        if r is not None:
            owners.setdefault((entity, r), set()).add(_key(entity, u, c))
    result = {_key(e, u, c): r for e, u, c, r in maps}
    latest = {}
    rejected = set()
    for i, a in enumerate(distinct):
        key = _key(a[0], a[1], a[2])
        holders = owners.get((a[0], a[3]), set())
        earlier = {_key(b[0], b[1], b[2]) for b in distinct[:i] if b[0] == a[0] and b[3] == a[3]}
        if holders - {key}:
            rejected.add((*key, a[3], "owned"))
        elif earlier - {key}:
            rejected.add((*key, a[3], "claimed"))
        else:
            latest[key] = a[3]
    result.update(latest)
    return {(k[0], k[1], k[2], v) for k, v in result.items()}, rejected


# Made-up ids for the test: maps, acks with a collision, an owned id, a duplicate and a bad row.
MAP_ROWS = ([(1, 101), (2, None), (3, 103)], [(10, 210)], [(1, 10, 310), (2, 10, None)])
ACK_ROWS = [
    ("contacts", 2, None, 102, T0, 1, 0, False),
    ("contacts", 4, None, 102, T0, 1, 1, False),  # same id claimed later by another key
    ("contacts", 5, None, 103, T0, 2, 0, False),  # id already owned by user 3
    ("contacts", 2, None, 102, T0 + dt.timedelta(seconds=5), 7, 0, False),  # delivered twice
    ("contacts", 6, None, None, T0, 3, 0, True),
    ("courses", None, 11, 211, T0, 4, 0, False),
    ("enrollments", 2, 10, 320, T0, 5, 0, False),
    ("enrollments", 3, 11, 321, T0, 5, 1, False),
    ("contacts", 1, None, 111, T0 + dt.timedelta(seconds=9), 8, 0, False),  # new id for a mapped key
]


def _flat_maps():
    contacts, courses, enrollments = MAP_ROWS
    return (
        [("contacts", u, None, r) for u, r in contacts]
        + [("courses", None, c, r) for c, r in courses]
        + [("enrollments", u, c, r) for u, c, r in enrollments]
    )


def test_apply_acks_matches_model(spark):
    result = idmaps.apply_acks(_maps(spark, *MAP_ROWS), _acks(spark, ACK_ROWS))
    got_maps = {(r.entity, r.user_id, r.course_id, r.remote_id) for r in result.maps.collect()}
    got_rejected = {(r.entity, r.user_id, r.course_id, r.remote_id, r.reason) for r in result.rejected.collect()}
    expected_maps, expected_rejected = model(_flat_maps(), ACK_ROWS)
    assert got_maps == expected_maps
    assert got_rejected == expected_rejected
    assert ("contacts", 4, None, 102, "claimed") in got_rejected
    assert ("contacts", 5, None, 103, "owned") in got_rejected


def test_replay_changes_nothing(spark):
    first = idmaps.apply_acks(_maps(spark, *MAP_ROWS), _acks(spark, ACK_ROWS))
    maps1 = spark.createDataFrame(first.maps.collect(), first.maps.schema)
    ledger1 = spark.createDataFrame(first.ledger.collect(), first.ledger.schema)
    again = idmaps.apply_acks(maps1, _acks(spark, ACK_ROWS), ledger1)
    assert sorted(map(tuple, again.maps.collect()), key=repr) == sorted(map(tuple, maps1.collect()), key=repr)


def test_split_batches_equal_whole(spark):
    whole = {tuple(r) for r in idmaps.apply_acks(_maps(spark, *MAP_ROWS), _acks(spark, ACK_ROWS)).maps.collect()}
    ordered = sorted(ACK_ROWS, key=lambda a: (a[4], a[5], a[6]))
    for cut in range(1, len(ordered)):
        maps = _maps(spark, *MAP_ROWS)
        ledger = None
        for part in (ordered[:cut], ordered[cut:]):
            step = idmaps.apply_acks(maps, _acks(spark, part), ledger)
            maps = spark.createDataFrame(step.maps.collect(), step.maps.schema)
            ledger = spark.createDataFrame(step.ledger.collect(), step.ledger.schema)
        assert {tuple(r) for r in maps.collect()} == whole, cut


def test_violations(spark):
    long = _maps(spark, [(1, 7), (2, 7), (3, None)], [], [(1, 1, 9), (1, 1, 9)])
    got = {(r.entity, r.record_key, r.reason, r.remote_id) for r in idmaps.id_map_violations(long).collect()}
    assert got == {
        ("contacts", "1", "shared_remote_id", 7),
        ("contacts", "2", "shared_remote_id", 7),
        ("contacts", "3", "null_remote_id", None),
        ("enrollments", "1:1", "repeated_key", None),
    }


def test_ack_that_restates_the_map_is_the_last_claim(spark):
    later = [dt.timedelta(seconds=n) for n in range(2)]
    acks = [("contacts", 1, None, 11, T0 + later[0], 1, 0, False), ("contacts", 1, None, 10, T0 + later[1], 2, 0, False)]
    given = _maps(spark, [(1, 10)], [], [])
    assert [r.remote_id for r in idmaps.apply_acks(given, _acks(spark, acks)).maps.collect()] == [10]
    first = idmaps.apply_acks(given, _acks(spark, acks[:1]))
    second = idmaps.apply_acks(first.maps, _acks(spark, acks[1:]), first.ledger)
    assert [r.remote_id for r in second.maps.collect()] == [10]
