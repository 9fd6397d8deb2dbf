"""Scores and surrogates that must not depend on neighbours or on how crowded a corpus is."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from learnsync.llm import fingerprints, surrogates, toxicity


def test_a_text_scores_alike_alone_repeated_and_in_any_batch():
    pick = np.random.default_rng(1)
    model = toxicity.SentenceModel(pick.normal(0, 0.5, toxicity.BUCKETS).astype("float32"), -2.0)
    texts = ["idiot", "idiot", "you idiot idiot.", "idiot. Go", "", "Go on", "on", "悪い。良い！" * 40, "long" * 100]

    def plain(text: str) -> float:
        """One sentence after the other, one word after the other."""
        words, clean, at = toxicity.split_words(text), 1.0, 0
        while at < len(words):
            stop = next((n + 1 for n in range(at, len(words)) if toxicity.ends_sentence(words[n])), len(words))
            stop = min(stop, at + toxicity.SENTENCE_WORDS)
            score = model.bias
            for n in range(at, stop):
                if not n or words[n] != words[n - 1]:
                    grams, _ = toxicity.word_ngrams([words[n]])
                    score += model.weights[grams].sum(dtype=float)
            clean *= 1 / (1 + np.exp(score))
            at = stop
        return 1 - clean if words else 1 / (1 + np.exp(-model.bias))

    together = model.score(texts)["score"].tolist()
    assert np.allclose(together, [plain(text) for text in texts], atol=1e-5)
    assert np.allclose(together, [model.score([text])["score"][0] for text in texts])


def test_surrogates_of_all_numbers_of_a_format_are_distinct(spark):
    # Made-up numbers: every social-security number of one area and group, and neighbouring addresses.
    numbers = [f"123-45-{n:04d}" for n in range(3000)] + [f"10.0.{n // 250}.{n % 250}" for n in range(1000)]
    docs = spark.createDataFrame([(n, f"it is {number} here") for n, number in enumerate(numbers)], "doc_id long, text string")
    texts = [r.text for r in surrogates.replace_entities(docs, "key").collect()]
    assert len(set(texts)) == len(numbers)
    assert sum(text in {f"it is {number} here" for number in numbers} for text in texts) < 10


def test_rows_of_dashes_take_no_time(spark):
    docs = spark.createDataFrame([(1, "-" * 1_000_000 + " a@b.example"), (2, ".%+" * 100_000)], "doc_id long, text string")
    assert [r.n_entities for r in surrogates.replace_entities(docs, "key").orderBy("doc_id").collect()] == [1, 0]


def test_next_document_of_very_large_ids(spark):
    ids = [2**60 + n for n in (3, 0, 2, 1)]
    docs = spark.createDataFrame([(each, f"text {each} " * 5) for each in ids], "doc_id long, text string")
    found = {r.doc_id: r.edited_sha256 for r in fingerprints.compare_with_edits(docs).collect()}
    text = {each: f"text {each} " * 5 for each in ids}
    for each, after in zip(sorted(ids), [*sorted(ids)[1:], min(ids)]):
        half = len(text[each]) // 2
        expected = text[each][: len(text[each]) - half] + text[after][:half]
        assert found[each] == spark.range(1).select(F.sha2(F.lit(expected), 256)).first()[0]
