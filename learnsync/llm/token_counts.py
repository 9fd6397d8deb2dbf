"""Token counts from a cache of content digests.

Texts are encoded in the first run that meets them: the cache holds the token count for the digest of a text and
the digest of the tokenizer file.  A run encodes the texts that the cache lacks where they are read,
appends one count per new digest and reads every document's count from the cache.  Texts themselves
aren't shuffled unless stored counts have to be looked up for them first.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from learnsync.llm.byte_bpe import SPLIT
from learnsync.llm.frames import in_small_batches

CACHE_SCHEMA = "tokenizer string, digest string, n_tokens long"
CACHED_PIECES = 500_000


def tokenizer_version(tokenizer_file: str) -> str:
    with open(tokenizer_file, "rb") as file:
        return sha256(file.read()).hexdigest()


class JsonCounter:
    """Counts as the tokenizers library gives them for a .json file.

    With byte-level pre-tokens and no normaliser, tokens never cross pre-tokens, so each distinct
    pre-token is encoded once and its count kept.  Special strings are one token each.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.by_piece = self.tokenizer.normalizer is None and isinstance(self.tokenizer.pre_tokenizer, pre_tokenizers.ByteLevel)
        self.by_piece &= not self.tokenizer.pre_tokenizer.add_prefix_space if self.by_piece else False
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.by_piece &= not any(token.lstrip or token.rstrip or token.single_word for token in added)
        special = sorted((token.content for token in added), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.split = regex.compile(SPLIT)
        self.pieces: dict[str, int] = {}

    def _encoded(self, texts: list[str]) -> list[int]:
        return [len(each.ids) for each in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def count(self, texts: list[str]) -> list[int]:
        if not self.by_piece:
            return self._encoded(texts)
        out = []
        for text in texts:
            parts = self.special.split(text) if self.special else [text]
            found = [piece for part in parts for piece in self.split.findall(part)]
            if len(self.pieces) > CACHED_PIECES:
                self.pieces.clear()
            if missing := list(set(found).difference(self.pieces)):
                self.pieces.update(zip(missing, self._encoded(missing)))
            out.append(len(parts) - 1 + sum(map(self.pieces.__getitem__, found)))
        return out


class ModelCounter:
    """Counts as the sentencepiece library gives them for a .model file."""

    def __init__(self, path: str):
        import sentencepiece

        self.processor = sentencepiece.SentencePieceProcessor(model_file=path)

    def count(self, texts: list[str]) -> list[int]:
        return [len(ids) for ids in self.processor.encode(texts, num_threads=1)]


@lru_cache(maxsize=2)
def load_counter(path: str) -> JsonCounter | ModelCounter:
    return ModelCounter(path) if path.endswith(".model") else JsonCounter(path)


def read_cache(spark: SparkSession, cache: str, version: str) -> DataFrame | None:
    """``digest`` and ``n_tokens`` of one tokenizer; None where nothing has been stored yet."""
    try:
        stored = spark.read.schema(CACHE_SCHEMA).parquet(cache)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return stored.where(F.col("tokenizer") == version).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, tokenizer_file: str, cache: str, text: str = "text", output: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of each text.

    ``cache`` is a folder shared by all executors; new counts are appended to it.  The digest is
    taken of the text as it is, since no normalising step is sure to keep the count.  NULL
    counts as the empty text, which has no tokens.  Two runs that append the same text at once
    do no harm.
    """
    spark, version = docs.sparkSession, tokenizer_version(tokenizer_file)
    content = F.coalesce(F.col(text), F.lit(""))
    missing = docs.select(F.sha2(content, 256).alias("digest"), content.alias("content"))
    stored = read_cache(spark, cache, version)
    if stored is not None:
        missing = missing.join(stored, "digest", "left_anti")

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = load_counter(tokenizer_file)
        for batch in batches:
            batch = batch.drop_duplicates("digest")
            yield pd.DataFrame({"digest": batch["digest"], "n_tokens": counter.count(batch["content"].tolist())})

    counts = in_small_batches(missing).mapInPandas(counted, "digest string, n_tokens long")
    new = counts.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    new.select(F.lit(version).alias("tokenizer"), "digest", "n_tokens").write.mode("append").parquet(cache)
    known = read_cache(spark, cache, version).select(F.col("digest").alias("_digest"), F.col("n_tokens").alias("_n_tokens"))
    kept = [F.col(f"`{c}`") for c in docs.columns if c != output]
    return (
        docs.select(*kept, F.sha2(content, 256).alias("_digest"))
        .join(known, "_digest")
        .select(*kept, F.col("_n_tokens").alias(output))
    )
