"""Token alignment against the two libraries and a plain count over all documents."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from learnsync.llm import token_alignment
from tests.llm.test_corpus import prose

TEXTS = [
    None, "", " ", "  two  spaces ", "line\n\n next\tline \n", "don't stop 12345 it's 6,789.01", "a▁b", "日本語のテキスト。 これは", "emoji 👩‍👩‍👧 <|endoftext|> <s> end",
    "x" * 3000, "trailing\n", "\x1c control \x00 bytes", prose(1, 400), prose(1, 400), prose(2, 30), "ends here  ", " ends here",
]


def test_runs_and_irregular_groups():
    pick = random.Random(5)
    for _ in range(300):
        size = pick.randint(1, 60)
        a, b = (sorted({*pick.sample(range(1, size + 1), pick.randint(0, size)), size}) for _ in range(2))
        common = sorted(set(a) & set(b))
        expected = ([a.index(end) + 1 for end in common], [b.index(end) + 1 for end in common])
        assert token_alignment.align(a, b) == expected


@pytest.mark.parametrize("block_chars", [1, 3_000_000])
def test_counts_equal_the_libraries(spark, block_chars):
    byte_file, piece_file = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    a, b = token_alignment.load_vocabularies(byte_file, piece_file)
    groups, documents = {}, Counter()
    for n, text in enumerate(TEXTS):
        whole = f" {text}".encode()
        ids_a = a.tokenizer.encode(f" {text}", add_special_tokens=False).ids if text else []
        ids_b = b.processor.encode(text) if text else []
        groups[n] = []
        if b"".join(b.bytes[i] for i in ids_b) != whole:
            continue
        ends = [[sum(sizes[i] for i in ids[: at + 1]) for at in range(len(ids))] for ids, sizes in ((ids_a, a.sizes), (ids_b, b.sizes))]
        before = 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            groups[n].append([[i for i, at in zip(ids, own) if before < at <= end] for ids, own in zip((ids_a, ids_b), ends)])
            before = end
        documents.update({(x, y) for left, right in groups[n] for x in left for y in right})
    highest = defaultdict(int)
    for (x, _), count in documents.items():
        highest[x] = max(highest[x], count)
    frame = spark.createDataFrame([(n, text, "x") for n, text in enumerate(TEXTS)], "doc_id long, text string, n_a string").repartition(3)
    rows = token_alignment.align_tokens(frame, byte_file, piece_file, block_chars=block_chars).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        found = groups[row.doc_id]
        links = [(x, y) for left, right in found for x in left for y in right]
        shown = ";".join(f"{','.join(map(str, left))}|{','.join(map(str, right))}" for left, right in found)
        assert (row.n_groups, row.n_links) == (len(found), len(links)), TEXTS[row.doc_id]
        assert (row.n_a, row.n_b) == tuple(sum(len(group[side]) for group in found) for side in (0, 1))
        assert row.n_best == sum(documents[link] == highest[link[0]] for link in links)
        assert row.count_sum == sum(documents[link] for link in links)
        assert row.groups_sha256 == (sha256(shown.encode()).hexdigest() if found else "")


def test_no_documents(spark):
    byte_file, piece_file = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.align_tokens(empty, byte_file, piece_file).count() == 0
