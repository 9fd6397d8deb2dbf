"""Listings in JSON: whole, damaged and repeated pages, and JSON Lines; all records are made up here."""

from __future__ import annotations

import json
import tempfile
from pathlib import Path

from learnsync.sources import json_pages, lms
from learnsync.sources.tables import read_table

RECORDS = [{"id": str(n), "login": f"l{n}", "first_name": 'A "q"\nÜ' if n % 2 else None, "last_name": "", "last_updated_timestamp": "5"} for n in range(7)]


def test_pages_in_files_give_the_table_again(spark, data_root):
    folder = Path(tempfile.mkdtemp(prefix="pages-"))
    pages = [RECORDS[:3], RECORDS[3:6], RECORDS[6:]]
    for number, page in enumerate(pages):
        (folder / f"page-{number}.json").write_text(json.dumps(page))
    (folder / "page-3.json").write_text(json.dumps(pages[0])[:40])
    landed = json_pages.read_pages(spark, str(folder), "users")
    assert [(r.listing, r.page) for r in json_pages.damaged_pages(landed).collect()] == [("users", 3)]
    records = json_pages.page_records(landed)
    found = sorted((r.page, r.pos, r.record_id, json.loads(r.record)["login"]) for r in records.collect())
    assert found == [(n // 3, n % 3, n, f"l{n}") for n in range(7)]
    schema = read_table(spark, str(data_root / "sf0.001"), "learner_listing").schema
    table = json_pages.typed_listing(records, schema)
    assert table.schema.names == schema.names
    typed = lms.scan_users(table).orderBy("ord").collect()
    assert [(r.user_id, r.first_name, r.last_name, r.updated_ms) for r in typed] == [
        (n, RECORDS[n]["first_name"], "", 5000) for n in range(7)
    ]


def test_repeated_and_damaged_deliveries(spark):
    body = json.dumps(RECORDS[:2])
    rows = [("users", 1, 0, body[:30]), ("users", 1, 1, body), ("users", 1, 2, body), ("courses", 1, 0, "[]"), ("users", 2, 0, None)]
    pages = spark.createDataFrame(rows, "listing string, page long, received_at long, body string")
    assert json_pages.page_records(pages).count() == 2
    assert json_pages.damaged_pages(pages).count() == 2


def test_json_lines(spark):
    folder = Path(tempfile.mkdtemp(prefix="lines-"))
    (folder / "part-4.jsonl").write_text("\n".join(map(json.dumps, RECORDS)) + '\n{"id": "9", "lo\n')
    found = json_pages.read_lines(spark, str(folder), "users").collect()
    assert sorted((r.page, r.pos, r.record_id) for r in found) == [(4, n, n) for n in range(7)]
