"""The licence scan against a plain loop, and quoted notices with small changes."""

from __future__ import annotations

import re

from learnsync.llm import licenses

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
FILLER = " river stone cloud light grain of the north and paper "


def brute_force(text: str | None) -> tuple:
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = WORD.findall(lowered)
    found = [
        (at, label)
        for phrase, label in licenses.PHRASES.items()
        for at in range(len(words))
        if words[at : at + len(phrase.split())] == phrase.split()
    ]
    starts = [at for at, _ in found]
    return len(words), len(found), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in found}))


def test_phrases_equal_a_plain_loop(spark):
    texts = [
        None, "", " .,-", "MIT license", "The MIT  License; an Apache-License. MIT", "GNU General\nPublic\nLicense" * 2,
        "general public licensed", "mit Mit LICENSE mit license", "Ünïcode Kelvin K mit license", FILLER * 2000 + "apache license",
    ]
    docs = spark.createDataFrame([(n, text, "kept", "kept") for n, text in enumerate(texts)], "doc_id long, text string, lang string, score string")
    rows = {r.doc_id: r for r in licenses.find_licenses(docs).collect()}
    for n, text in enumerate(texts):
        row = rows[n]
        assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == brute_force(text), text
        assert row.lang == "kept" and 0 <= row.score <= 1


def test_notices_are_found_by_position_and_phrase(spark):
    notice = {license.label: license.notice for license in reversed(licenses.LICENSES)}
    docs = {
        1: FILLER * 50 + notice["bsd"].replace("source and binary", "source\n# and binary") + FILLER,
        2: FILLER + notice["mpl"].upper() + FILLER + notice["isc"],
        3: " ".join(sorted(notice["bsd"].split())),  # the same words out of place
        4: notice["bsd"].replace("binary forms", "some forms"),  # a key phrase is changed
        5: FILLER * 30,
    }
    frame = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    found = {r.doc_id: r for r in licenses.find_licenses(frame).collect()}
    assert [found[n].labels for n in docs] == ["bsd", "isc,mpl", "", "", ""]
    assert found[1].score == 1 and found[5].score == 0
    (notice,) = found[1].notices
    assert notice.first_word in range(495, 501)


def test_no_documents(spark):
    assert licenses.find_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0
