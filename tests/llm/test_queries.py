"""The corpus reports over a landed folder, against plain Python over the same rows."""

from __future__ import annotations

import os
import re
import tempfile
import zlib
from collections import Counter

import pytest

from learnsync.llm import queries
from learnsync.sources.tables import read_table


@pytest.fixture(scope="module")
def landed(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def texts(spark, landed):
    return {r.doc_id: r.text or "" for r in read_table(spark, landed, "documents").select("doc_id", "text").collect()}


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the vocabulary files")
def test_a_second_count_encodes_nothing(spark, landed, texts):
    from tokenizers import Tokenizer

    cache = tempfile.mkdtemp(prefix="counts-") + "/cache"
    spark.conf.set("spark.learnsync.tokenCounts", cache)
    try:
        first = queries.count_tokens(spark, landed).collect()
        stored = spark.read.parquet(cache).count()
        again = queries.count_tokens(spark, landed).collect()
    finally:
        spark.conf.unset("spark.learnsync.tokenCounts")
    library = Tokenizer.from_file(queries.tokenizer_file("byte_bpe_50k.json"))
    expected = {
        doc_id: (len(text.encode()), n := len(library.encode(text, add_special_tokens=False).ids), n > 512)
        for doc_id, text in texts.items()
    }
    assert {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in first} == expected
    assert sorted(first) == sorted(again)
    assert stored == spark.read.parquet(cache).count() == len(set(texts.values()))


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the vocabulary files")
def test_counting_does_not_shuffle_texts(spark, landed):
    plan = queries.count_tokens(spark, landed)._jdf.queryExecution().executedPlan().toString()
    assert "octet_length(text#" in plan
    assert not re.search(r"Project \[[^()]*\btext#", plan)


def test_shards_follow_the_stated_law(spark, landed, texts):
    rows = queries.shard_documents(spark, landed).collect()
    sizes = Counter(r.shard for r in rows)
    assert len(rows) == len(texts) and set(sizes) <= set(range(24)) and max(sizes.values()) - min(sizes[n] for n in range(24)) <= 1
    assert {(r.shard, r.slot) for r in rows} == {(shard, slot) for shard, n in sizes.items() for slot in range(n)}
    for r in rows:
        raw = texts[r.doc_id].encode()
        assert (r.size, r.text_crc32, r.law, r.grown_shard) == (len(raw) + 8, zlib.crc32(raw), "rows", None)


def test_predictions_follow_the_score(spark, landed, texts):
    rows = queries.toxicity_scores(spark, landed).collect()
    assert {r.doc_id for r in rows} == set(texts) and len(rows) == len(texts)
    for r in rows:
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3)
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2)
    by_text = {}
    for r in rows:
        assert by_text.setdefault(texts[r.doc_id], r.score) == r.score
