"""Corpus operations on small tables: brute-force comparisons, round trips and odd rows."""

from __future__ import annotations

import os
import random
import re
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from learnsync.llm import (
    byte_bpe,
    components,
    fertility,
    fingerprints,
    mixing,
    near_duplicates,
    sharding,
    surrogates,
    token_counts,
    toxicity,
    url_filters,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, _text string, shard string"
WORDS = "river stone cloud light grain north paper glass field water metal house".split()


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(40)) for _ in range(words))


@pytest.fixture(scope="module")
def odd(spark):
    """NULLs in every column, empty and long texts, repeated rows and ids, clashing column names."""
    rows = [
        (1, prose(1, 60), "en", "a"),
        (1, prose(1, 60), "en", "a"),
        (1, prose(2, 60), "en", "b"),
        (2, "", None, None),
        (3, None, "fr", "a"),
        (None, prose(3, 9), "fr", None),
        (None, None, None, None),
        (4, "  \n\n\t", "en", "b"),
        (5, "x" * 70_000, "en", "b"),
        (6, prose(6, 9000), "en", "a"),
        (7, "naïve 日本 🙂 é   tail  ", "xx", "a"),
    ]
    return spark.createDataFrame([(i, t, g, s, None if t is None else len(t), "old", "old", "old") for i, t, g, s in rows], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


# ---------------------------------------------------------------- toxicity


def test_toxic_sentences_are_learned_from_document_labels(spark):
    # Made-up insults: one stem with changing endings, in one sentence of a toxic document.
    rows = []
    for n in range(240):
        sentences = [prose(1000 * n + k, 8) + "." for k in range(5)]
        if n % 3 == 0:
            sentences[n % 5] = f"you grumbl{WORDS[n % 12]} {prose(n, 5)}."
        rows.append((n, " ".join(sentences), int(n % 3 == 0)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(frame.select("doc_id", "text"), frame.select("doc_id", "toxic"), F.col("doc_id") < 160)
    scored = toxicity.score_toxicity(frame, model).where("doc_id >= 160").collect()
    right = [r for r in scored if (r.score >= 0.3) == (r.toxic == 1)]
    assert len(right) >= 0.9 * len(scored), f"{len(right)} of {len(scored)}"
    located = ["grumbl" in r.worst_sentence for r in right if r.toxic and r.worst_sentence]
    assert located and all(located)


def test_toxicity_of_odd_rows(spark, odd, empty):
    labels = spark.createDataFrame([(1, 1), (1, None), (2, 0), (None, 1)], "doc_id long, toxic int")
    model = toxicity.train(odd, labels, F.lit(True))
    scored = toxicity.score_toxicity(odd, model)
    assert set(scored.columns) == {*odd.columns, "toxic_sentences", "worst_sentence"}
    assert all(0 <= r.score <= 1 for r in scored.collect())
    assert toxicity.score_toxicity(empty, toxicity.train(empty, labels.limit(0), F.lit(True))).count() == 0


def test_long_documents_stay_clean_without_labels_of_both_kinds(spark):
    docs = spark.createDataFrame([(1, "A calm sentence. " * 400), (2, "Short."), (3, None)], "doc_id long, text string")
    for known in ([], [(1, 0)], [(1, 1), (2, 1)], [(1, 1), (9, 0)], [(1, 1), (3, 0)]):
        labels = spark.createDataFrame(known, "doc_id long, toxic int")
        scores = {r.score for r in toxicity.score_toxicity(docs, toxicity.train(docs, labels, F.lit(True))).collect()}
        assert len(scores) == 1 and max(scores) < 0.01, known


# ---------------------------------------------------------------- near duplicates


def test_classes_equal_brute_force(spark):
    texts = [prose(n, 80) for n in range(12)]
    pick = random.Random(5)
    for base in range(6):
        for edits in (1, 1, 2, 3, 4):
            words = texts[base].split()
            for _ in range(edits):
                words[pick.randrange(80)] = "changed"
            texts.append(" ".join(words))
    texts += texts[:4] + ["one two", "One  two", "", ""]
    sets = [frozenset(near_duplicates.Shingler().shingles(text).tolist()) for text in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if texts[i] == texts[j] or (a | b and len(a & b) >= 0.8 * len(a | b)):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    smallest = {g: min(i for i, h in enumerate(group) if h == g) for g in group}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert found == {i: smallest[g] for i, g in enumerate(group)}
    kept = near_duplicates.drop_near_duplicates(docs)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(smallest.values()))


def test_texts_that_repeat_a_passage_are_still_found(spark):
    texts = [prose(n, 200).split() for n in range(12)]
    rows = [(n, " ".join(words)) for n, words in enumerate(texts)]
    rows += [(100 + n, " ".join(words[:60] * 29 + words)) for n, words in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert found == {n: n % 100 for n, _ in rows}


def linked_groups(texts: list[str]) -> dict[int, int]:
    """The smallest index of each text's class, from all pairs, with the letters of words as weights."""
    sets = []
    for text in texts:
        words = text.lower().split()
        size = min(5, len(words))
        sets.append({tuple(words[n : n + size]) for n in range(len(words) - size + 1)} if words else set())
    weigh = lambda shingles: sum(len("".join(words)) for words in shingles)
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if texts[i] == texts[j] or (a & b and weigh(a & b) >= 0.8 * weigh(a | b)):
                group = [group[j] if g == group[i] else g for g in group]
    return {n: group.index(g) for n, g in enumerate(group)}


@pytest.mark.parametrize("block", [4, 4096])
def test_groups_of_any_size_equal_brute_force(spark, monkeypatch, block):
    """Near copies, texts at the edge of a group, and chains of edits; a small block makes all groups large."""
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    pick, texts = random.Random(11), []
    for base in range(3):
        words = prose(base, 90).split()
        for copy in range(14):
            edited = list(words)
            for _ in range(copy % 5):
                edited[pick.randrange(90)] = "extraordinarily" if copy % 2 else "a"
            texts.append(" ".join(edited))
        for step in range(12):
            words[7 * step] = f"step{step}"
            texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert found == linked_groups(texts)


def test_large_clusters_are_cut_into_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)
    clusters = spark.createDataFrame([(n, 0) for n in range(11)], "node long, root long")
    met = near_duplicates._in_blocks(clusters).groupBy("block").agg(F.collect_set("node").alias("nodes")).collect()
    pairs = {(a, b) for r in met for a in r.nodes for b in r.nodes}
    assert pairs == {(a, b) for a in range(11) for b in range(11)}


def test_near_duplicates_of_odd_rows(odd, empty):
    rows = near_duplicates.near_duplicate_classes(odd).collect()
    assert len(rows) == odd.count()
    assert near_duplicates.drop_near_duplicates(odd).count() == odd.count() - 1
    assert near_duplicates.near_duplicate_classes(empty).count() == 0


def test_components(spark):
    edges = [(n, n + 1) for n in range(30)] + [(50, 40), (40, 60), (60, 60), (None, 1)]
    found = {r.node: r.root for r in components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {n: 0 for n in range(31)} | {40: 40, 50: 40, 60: 40}


# ---------------------------------------------------------------- sharding and mixing


def test_shards_are_full_and_numbered(spark, odd, empty):
    docs = odd.select("doc_id", "text").union(spark.range(500).select("id", F.lit("t")))
    rows = sharding.assign_shards(docs, 7).collect()
    sizes = Counter(r.shard for r in rows)
    assert len(rows) == docs.count() and max(sizes.values()) - min(sizes.values()) <= 1
    assert {(r.shard, r.slot) for r in rows} == {(s, n) for s, size in sizes.items() for n in range(size)}
    assert sharding.assign_shards(empty, 7).count() == 0


def test_few_documents_move_when_a_shard_is_added(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"))
    before, after = (
        {r.doc_id: r.shard for r in sharding.assign_shards(docs, n, load_factor=1.3).collect()} for n in (10, 11)
    )
    assert sum(before[d] != after[d] for d in before) < 0.4 * len(before)


def test_mixing_stays_within_a_block(spark, odd, empty):
    docs = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 2 == 0, "a").when(F.col("id") % 3 == 0, "b").otherwise("c").alias("source")
    )
    weights = {"+a": 0.5, "+b": 0.2, "+c": 0.3}
    rows = mixing.mix_sources(docs, weights, block=5).orderBy("mix_position").collect()
    assert len({r.mix_position for r in rows}) == 3000
    seen, slots = Counter(), mixing.shares(weights, mixing.FRAME)
    ends = {s: max(r.mix_slot for r in rows if r.source == s) for s in "abc"}
    for slot, source in sorted({(r.mix_slot, r.source) for r in rows}):
        if slot > min(ends.values()):
            break
        seen[source] += 1
        assert all(abs(seen[s] - (slot + 1) * slots[f"+{s}"] / sum(slots.values())) < 1 for s in "abc")
    assert mixing.mix_sources(odd, mixing.smoothed_weights(odd, 0.5)).count() == odd.count()
    assert mixing.mix_sources(empty, mixing.smoothed_weights(empty, 0.5)).count() == 0


# ---------------------------------------------------------------- fingerprints


def test_fingerprints_are_multiset_hashes(odd, empty):
    text = "\n".join(prose(n, 5) for n in range(9))
    lines = text.split("\n")
    assert fingerprints.fingerprint(text) == fingerprints.fingerprint("\n".join(reversed(lines)))
    assert fingerprints.revised(fingerprints.fingerprint(text), ["new"], [lines[3]]) == fingerprints.fingerprint(
        "\n".join([*lines[:3], "new", *lines[4:]])
    )
    rows = fingerprints.compare_with_edits(odd).collect()
    assert len(rows) == odd.count() and all(0 <= r.near_next <= 1 for r in rows)
    assert fingerprints.compare_with_edits(empty).count() == 0


def test_edited_text_takes_from_the_next_document(spark):
    from hashlib import sha256

    texts = [prose(n, n % 7) for n in range(90)]
    docs = spark.createDataFrame([(3 * n, text) for n, text in enumerate(texts)], "doc_id long, text string").repartition(5)
    found = {r.doc_id: r.edited_sha256 for r in fingerprints.compare_with_edits(docs).collect()}
    for n, text in enumerate(texts):
        half = len(text) // 2
        edited = text[: len(text) - half] + texts[(n + 1) % 90][:half]
        assert found[3 * n] == sha256(edited.encode()).hexdigest()


# ---------------------------------------------------------------- URL filters


def test_block_reaches_aliases_unless_one_is_allowed(spark):
    link = '<link rel="canonical" href="{}">'.format
    refresh = '<meta http-equiv="refresh" content="0; url={}">'.format
    pages = [
        (1, "http://bad.example/x", None),
        (2, "http://mirror.example/x/?utm_source=a", link("http://bad.example/x")),
        (3, "https://mirror.example/x#top", None),
        (4, "http://other.example/y", refresh("http://bad.example/y")),
        (5, "http://good.example/y", link("http://other.example/y")),
        (6, "no address", ""),
        (7, None, None),
        (8, "HTTP://Sub.BAD.example?q", None),
    ]
    rules = [("block", "bad.example", ""), ("allow", "good.example", "/")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {r.page_id: (r.verdict, r.host) for r in url_filters.judge_urls(frame, rules).collect()}
    assert {n: v for n, (v, _) in found.items()} == {
        1: "block", 2: "block", 3: "block", 4: "allow", 5: "allow", 6: "allow", 7: "allow", 8: "block",
    }
    assert found[8][1] == "sub.bad.example" and found[6][1] == found[7][1] == ""
    assert url_filters.judge_urls(frame.limit(0), rules).count() == 0


# ---------------------------------------------------------------- tokens and quality


@pytest.mark.parametrize("chunk,overlap", [(32_768, 1_024), (50, 12)])
def test_chunks_encode_like_whole_texts(odd, chunk, overlap):
    ranks = vocabulary("byte_bpe_50k.tiktoken")
    encoding = byte_bpe.load_encoding(ranks)
    docs = odd.withColumn("same", F.coalesce("text", F.lit("")))
    rows = byte_bpe.encode_documents(docs, ranks, chunk=chunk, overlap=overlap).withColumn(
        "bytes", byte_bpe.decoded_bytes(F.col("ids"), ranks)
    )
    rows = rows.collect()
    assert len(rows) == odd.count()
    assert all(r.ids == encoding.encode_ordinary(r.same) and bytes(r["bytes"]) == r.same.encode() for r in rows)


def test_no_cut_between_a_blank_line_and_the_next_paragraph(spark):
    ranks = vocabulary("byte_bpe_50k.tiktoken")
    text = "word " * 9 + "end\n\n" + "word " * 40
    assert text[48:51] == "\n\nw"
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    ids = byte_bpe.encode_documents(docs, ranks, chunk=50, overlap=30).first().ids
    assert ids == byte_bpe.load_encoding(ranks).encode_ordinary(text)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_cached_counts_equal_the_library(spark, odd, name):
    file, cache = vocabulary(name), tempfile.mkdtemp(prefix="counts-") + "/cache"
    docs = odd.select("doc_id", "text").union(spark.createDataFrame([(9, "a<|endoftext|> b")], "doc_id long, text string"))
    if name.endswith(".model"):
        import sentencepiece

        count = lambda text: len(sentencepiece.SentencePieceProcessor(model_file=file).encode(text))
    else:
        from tokenizers import Tokenizer

        count = lambda text: len(Tokenizer.from_file(file).encode(text, add_special_tokens=False).ids)
    for _ in range(2):
        rows = token_counts.count_tokens(docs, file, cache).collect()
        assert len(rows) == docs.count() and all(r.n_tokens == count(r.text or "") for r in rows)
    assert spark.read.parquet(cache).count() == docs.select(F.coalesce("text", F.lit(""))).distinct().count()


def test_quality_rules(spark, odd, empty):
    model = vocabulary("piece_bpe_32k.model")
    good = [(n, prose(n, 120), "en") for n in range(80)]
    junk = [(100, " ".join("Q9%x!" for n in range(120)), "en"), (101, "☃☄ " * 30 + prose(1, 40) + " ௵௶" * 60, "en")]
    frame = spark.createDataFrame(good + junk, "doc_id long, text string, lang string")
    rows = {r.doc_id: r for r in fertility.judge_quality(frame, model, ["doc_id"]).collect()}
    assert sum(rows[n].kept for n in range(80)) >= 78 and not rows[100].kept and not rows[101].kept
    assert rows[100].base_failed and not rows[0].base_failed
    assert fertility.judge_quality(odd, model, ["doc_id", "score"]).count() == odd.count()
    assert fertility.judge_quality(empty, model, ["doc_id"]).count() == 0


def test_repeated_words_and_lines():
    assert fertility.repeated_words("a b c x a b c".split()) == 6
    assert fertility.repeated_words("a a a a".split()) == 4
    assert fertility.repeated_words("a b".split()) == 0
    assert fertility.repeated_lines("a\n\n \na\na\nb") == 2


# ---------------------------------------------------------------- surrogates


def test_surrogates_keep_kind_format_and_identity(spark, odd, empty):
    # Made-up people, numbers and credentials.
    text = (
        "Frau Anna Schmidt, mail anna.s@firm.example.org or ANNA.S@firm.example.org, card 4111 1111 1111 1111, "
        'again 4111111111111111, call +49 (030) 123-4567, host 10.1.2.3, token = "0123456789abcdef0123". Г-н Иванов'
    )
    docs = spark.createDataFrame([(1, text), (2, "card 4111-1111-1111-1111"), (3, "clean 2020-2021 text")], "doc_id long, text string")
    found = {r.doc_id: r for r in surrogates.replace_entities(docs, "key").collect()}
    new = found[1].text
    for secret in ("Schmidt", "anna", "ANNA", "4111 1111", "123-4567", "10.1.2.3", "0123456789abcdef", "Иванов"):
        assert secret not in new
    assert new.startswith("Frau ") and 'token = "' in new and "Г-н " in new and "+49 (" in new
    card = found[2].text.removeprefix("card ").replace("-", "")
    assert new.replace(" ", "").count(card) == 2
    digits = [int(c) for c in reversed(card)]
    assert sum(d if n % 2 == 0 else sum(divmod(2 * d, 10)) for n, d in enumerate(digits)) % 10 == 0
    assert found[3].text == "clean 2020-2021 text" and found[3].n_entities == 0
    assert surrogates.replace_entities(docs, "other").where("doc_id = 2").first().text != found[2].text
    assert surrogates.replace_entities(odd, "key").count() == odd.count()
    assert surrogates.replace_entities(empty, "key").count() == 0


def test_neighbouring_entities_are_told_apart(spark):
    # Made-up numbers; each is replaced as if it stood alone, whatever comes after it.
    numbers = [
        "4845168114407329", "4111 1111 1111 1111", "4111-1111-1111-1111", "+1 (826) 555-4081", "+49 (030) 123-4567", "+4915112345678",
        "555-123-4567", "123-45-6789",
    ]
    others = ["97.51.17.204", "190.137.223.204", "123-45-6789", "4845168114407320", "4111 1111 1111 1112", "7up@firm.example.org"]
    pairs = [(a, b) for a in numbers for b in others] + [("+49 30 1234 5678", b) for b in others]
    rows = [(f"{a} {b}", a, b) for a, b in pairs] + [(f"{a} 25", a, "25") for a in numbers]
    rows += [(a, a, "") for a in {a for a, _ in pairs}] + [(b, b, "") for b in others]
    docs = spark.createDataFrame(rows, "text string, a string, b string")
    found = {(r.a, r.b): r.text for r in surrogates.replace_entities(docs, "key").collect()}
    for (a, b), text in found.items():
        if b:
            assert text == f"{found[a, '']} {found.get((b, ''), b)}", (a, b)
        else:
            assert text != a


def test_a_name_reads_the_same_with_and_without_title(spark):
    # Made-up people.
    texts = [
        "Mr. John Smith met Mr. Smith. Smith left, and so did John Smith's dog.",
        "Mrs. Smith knows Smithers, Smith-Jones and the smith.",
        "Smith and John are names that nobody introduces, 10.1.2.3",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in surrogates.replace_entities(docs, "key").collect()}
    told = re.fullmatch(r"Mr\. (\S+) (\w+) met Mr\. (\w+)\. (\w+) left, and so did (\S+) (\w+)'s dog\.", found[0].text)
    given, family = told[1], told[2]
    assert told.groups() == (given, family, family, family, given, family) and {given, family}.isdisjoint({"John", "Smith"})
    assert found[1].text == f"Mrs. {family} knows Smithers, Smith-Jones and the smith."
    assert found[2].text.startswith("Smith and John are") and [found[n].n_entities for n in range(3)] == [5, 1, 1]


def test_colliding_surrogates_are_drawn_again(spark, monkeypatch):
    # With three family names of one syllable each, four people collide until titles are told apart.
    monkeypatch.setattr(surrogates, "SYLLABLES", {"latin": ["ka", "lo"], "cyrillic": ["ка"]})
    names = ["Ames", "Birch", "Crane", "Dahl", "Eaton", "Frost", "Glenn", "Hart", "Irwin", "Jonas"]
    docs = spark.createDataFrame([(n, f"Mr {name} spoke") for n, name in enumerate(names * 2)], "doc_id long, text string")
    rows = surrogates.replace_entities(docs, "key").collect()
    by_name: dict = {}
    for r in rows:
        by_name.setdefault(names[r.doc_id % 10], set()).add(r.text)
    assert all(len(texts) == 1 for texts in by_name.values())
    assert len(set.union(*by_name.values())) == 10
