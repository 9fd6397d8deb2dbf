"""Comparing Spark results with DuckDB results as multisets of normalized rows."""

from __future__ import annotations

import datetime as dt
import html
import json
import math
from collections import Counter

import duckdb

TABLES = (
    "learner_listing",
    "course_listing",
    "lms_responses",
    "unit_timeline",
    "template_options",
    "sync_cursor",
    "contact_map",
    "course_map",
    "enrollment_map",
    "crm_responses",
)
JSON_COLUMNS = {"payload", "body"}


def duckdb_rows(data_dir, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.create_function("decode_html_entities", html.unescape, ["VARCHAR"], "VARCHAR", null_handling="special")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def _norm(value, column: str):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if column in JSON_COLUMNS and isinstance(value, str):
        try:
            return json.dumps(json.loads(value), sort_keys=True)
        except ValueError:
            return value
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v, k)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return tuple(sorted((k, _norm(v, k)) for k, v in value.asDict().items()))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, column) for v in value)
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return int(value)
    return value


def normalize(columns, rows) -> Counter:
    return Counter(tuple(_norm(v, c) for v, c in zip(row, columns)) for row in rows)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(spark_result, duck_result, name: str) -> None:
    s_cols, s_rows = spark_result
    d_cols, d_rows = duck_result
    assert s_cols == d_cols, f"{name}: columns {s_cols} != {d_cols}"
    left, right = normalize(s_cols, s_rows), normalize(d_cols, d_rows)
    only_spark = left - right
    only_duck = right - left
    assert not only_spark and not only_duck, (
        f"{name}: {sum(only_spark.values())} rows only in Spark, {sum(only_duck.values())} only in DuckDB; "
        f"e.g. {list(only_spark)[:3]} vs {list(only_duck)[:3]}"
    )
