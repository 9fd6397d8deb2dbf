"""Column functions: integer text, date spellings, live sessions, codes, labels, entities."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from learnsync.functions import (
    clean_template_label,
    decode_entities,
    parse_int,
    split_course_code,
    with_epoch_ms,
    with_session_time,
)

EPOCH_CASES = [
    (None, None, False),
    ("", None, False),
    ("   ", None, False),
    ("1660673266", 1660673266000, False),
    (" 1660673266 ", 1660673266000, False),
    ("20220816", 20220816000, False),
    ("2022-08-16", 1660608000000, False),
    ("2022-08-16T18:07:46", 1660673266000, False),
    ("2022-08-16T18:07:46.999999", 1660673266000, False),
    ("2022-08-16T18:07:46-04:00", 1660673266000, False),
    ("2022-08-16T18:07:46Z", 1660673266000, False),
    ("2022-08-16 18:07:46", 1660673266000, False),
    ("3/4/2022", 1646352000000, False),
    ("16/08/2022, 18:07:46", 1660673266000, False),
    ("08/16/2022, 18:07:46", 1660673266000, False),
    ("August 16, 2022 2:00 PM", 1660658400000, False),
    ("august 16, 2022 12:00 am", 1660608000000, False),
    ("soon", None, True),
    ("TBD", None, True),
    ("week 3", None, True),
    ("2022-02-30", None, True),
    ("4/31/2022", None, True),
    ("13/13/2022", None, True),
    ("1660673266.0", None, True),
    ("August 16, 2022 13:00 PM", None, True),
    ("99999999999999999999", None, True),
]

SESSION_CASES = [
    ("2022-07-01 14:00:00", 1656698400000, "14:00:00 EDT", False),
    ("2022-01-10 14:00:00", 1641841200000, "14:00:00 EST", False),
    ("2022-11-06 01:30:00", 1667716200000, "01:30:00 EST", False),
    ("2022-03-13 02:30:00", 1647156600000, "02:30:00 EST", False),
    (" 2022-07-01 14:00:00 ", 1656698400000, "14:00:00 EDT", False),
    ("7/1/2022", 1656648000000, "00:00:00 EDT", False),
    (None, None, None, False),
    ("", None, None, True),
    ("1656698400", None, None, True),
    ("2022-07-01T14:00:00-04:00", None, None, True),
    ("2022-07-01T14:00:00Z", None, None, True),
    ("later", None, None, True),
]


def test_epoch_ms_cases(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _, _) in enumerate(EPOCH_CASES)], "i int, v string")
    got = {r.i: (r.ms, r.bad) for r in with_epoch_ms(df, "v", "ms", "bad").collect()}
    for i, (text, ms, bad) in enumerate(EPOCH_CASES):
        assert got[i] == (ms, bad), text


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Kolkata"])
def test_sessions_do_not_depend_on_session_zone(spark, zone):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(i, v) for i, (v, *_rest) in enumerate(SESSION_CASES)], "i int, v string")
        out = with_session_time(df, "v", "ms", "label", "bad")
        got = {r.i: (r.ms, r.label, r.bad) for r in out.collect()}
        for i, (text, ms, label, bad) in enumerate(SESSION_CASES):
            assert got[i] == (ms, label, bad), text
        epochs = {r.i: r.ms for r in with_epoch_ms(df, "v", "ms", "bad").collect()}
        assert epochs[0] == 1656684000000
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_parse_int(spark):
    values = [(" 12 ", 12), ("-3", -3), ("+7", 7), ("12.0", None), ("", None), (None, None), ("1e3", None), ("9" * 30, None)]
    df = spark.createDataFrame([(v,) for v, _ in values], "v string")
    assert [r.n for r in df.select(parse_int("v").alias("n")).collect()] == [n for _, n in values]


def test_split_course_codes(spark):
    cases = [
        ("22A-01", ("A", "01", False)),
        ("22A-T", ("A", "T", True)),
        ("23A-02", ("A", "02", False)),
        ("A-T", ("A", "T", True)),
        ("1C-D-t", ("C-D", "t", False)),
        ("ABC", ("", "ABC", False)),
        ("7T", ("", "T", True)),
        ("24VWDU-36 ", ("VWDU", "36 ", False)),
        ("22A-T ", ("A", "T ", False)),
        (None, None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "code string")
    got = [r.s for r in df.select(split_course_code(F.col("code")).alias("s")).collect()]
    assert [None if g is None else tuple(g) for g in got] == [e for _, e in cases]


def test_clean_template_labels(spark):
    cases = [
        ("X (Template)", "X"),
        ("Y  (Template) ", "Y  "),
        ("Z(Template)", "Z(Template)"),
        ("Y (TEMPLATE)", "Y"),
        ("Basics (template) (Template)", "Basics"),
        ("R&amp;D (Template)", "R&amp;D"),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "name string")
    assert [r.l for r in df.select(clean_template_label(F.col("name")).alias("l")).collect()] == [e for _, e in cases]


def test_decode_entities_once(spark):
    cases = [("R&amp;D", "R&D"), ("&amp;lt;", "&lt;"), ("it&apos;s &#39;x&#x27;", "it's 'x'"), ("plain", "plain"), (None, None)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "name string")
    got = [r.d for r in df.select(decode_entities(F.col("name")).alias("d")).collect()]
    assert got == [e for _, e in cases]


def test_integer_text_must_end_with_its_digits(spark):
    from pyspark.sql import functions as F

    from learnsync.functions.numbers import parse_int

    rows = spark.createDataFrame([("123",), ("123\n",)], "t string").select(parse_int(F.col("t")).alias("n")).collect()
    assert [r.n for r in rows] == [123, None]
