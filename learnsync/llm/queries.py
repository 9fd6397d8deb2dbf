"""Corpus reports over whole tables, one function of ``(spark, data_dir)`` each."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from learnsync.llm import (
    byte_bpe,
    fertility,
    fingerprints,
    licenses,
    mixing,
    near_duplicates,
    sharding,
    surrogates,
    token_alignment,
    token_counts,
    toxicity,
    url_filters,
)
from learnsync.session import fresh_folder
from learnsync.sources.tables import read_table

SHARDS = 24
TOXIC_FROM = 0.3
TOKEN_LIMIT = 512
# Sources count with the 0.7th power of their documents, so large ones give way to small ones.
SMOOTHING = 0.7
SITE_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def surrogate_key(spark: SparkSession) -> str:
    """The secret that surrogates depend on: ``spark.learnsync.surrogateKey``, or a new one for each call."""
    return spark.conf.get("spark.learnsync.surrogateKey", None) or secrets.token_hex(16)


def count_cache(spark: SparkSession) -> str:
    """The folder that ``spark.learnsync.tokenCounts`` names, kept between calls, or a new one for each call."""
    return spark.conf.get("spark.learnsync.tokenCounts", None) or fresh_folder(spark, "token-counts")


def held_out(doc_id: str = "doc_id") -> Column:
    """Documents whose labels are kept for measuring accuracy: a quarter, by a checksum of the id."""
    checksum = F.crc32(F.col(doc_id).cast("string").cast("binary"))
    return F.coalesce(checksum % 4 == 2, F.lit(False))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity, learned from the labels of documents that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.train(docs, read_table(spark, data_dir, "labels"), ~held_out())
    scored = toxicity.score_toxicity(docs, model, ["doc_id"])
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
        "toxic_sentences",
        "worst_sentence",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the class of equal and near-equal texts it belongs to."""
    classes = near_duplicates.near_duplicate_classes(read_table(spark, data_dir, "documents"))
    return classes.select("doc_id", "class_id", "class_size")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents dealt to shards whose numbers of documents differ by one at most."""
    placed = sharding.assign_shards(read_table(spark, data_dir, "documents"), SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def fingerprint_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of edited forms, with their likeness."""
    return fingerprints.compare_with_edits(read_table(spark, data_dir, "documents"))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training order of all documents under smoothed source weights."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source")
    return mixing.mix_sources(docs, mixing.smoothed_weights(docs, SMOOTHING))


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page allowed or blocked by the site rules, directly or through an alias."""
    return url_filters.judge_urls(read_table(spark, data_dir, "pages"), SITE_RULES)


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    encoded = byte_bpe.encode_documents(read_table(spark, data_dir, "documents"), ranks, ["doc_id"])
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decoded_bytes(F.col("ids"), ranks), 256).alias("decoded_sha256"),
    )


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, vocabulary measures and the verdict of the quality rules for every document."""
    docs = read_table(spark, data_dir, "documents")
    judged = fertility.judge_quality(docs, tokenizer_file("piece_bpe_32k.model"), ["doc_id"])
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *counts, "base_failed", "kept", *fertility.MEASURES)


def replace_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text with personal data replaced by surrogates."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return surrogates.replace_entities(docs, surrogate_key(spark))


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's size in bytes and tokens; only texts missing from the cache are encoded."""
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", n_bytes)
    counted = token_counts.count_tokens(docs, tokenizer_file("byte_bpe_50k.json"), count_cache(spark))
    return counted.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that every document names or quotes."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return licenses.find_licenses(docs).drop("text")


def align_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies align in every document."""
    docs = read_table(spark, data_dir, "documents")
    byte_file, piece_file = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    return token_alignment.align_tokens(docs, byte_file, piece_file, ["doc_id"])
