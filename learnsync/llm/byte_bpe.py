"""Byte-level BPE encoding and decoding of documents of any length.

Texts longer than a chunk are cut into chunks that overlap, and each chunk is pre-tokenised on its
own.  A chunk may start inside a pre-token, but its boundaries soon fall on those of the chunk
before it; from the first boundary that both have in the overlap, the two agree.  The text is cut
there, the pieces are encoded in parallel and their ids joined.  No cut follows white space, since
how a run of it is taken depends on what comes after.  Where an overlap has no common boundary to
cut at (one pre-token longer than it), the document is encoded in one piece.  Decoding joins the
bytes of the ids.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from learnsync.llm.frames import in_small_batches

# How texts are cut before bytes are merged, as published with the vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK = 32_768
OVERLAP = 1_024
IDS = ArrayType(IntegerType())


@lru_cache(maxsize=4)
def load_encoding(ranks_file: str, split: str = SPLIT) -> tiktoken.Encoding:
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}
    return tiktoken.Encoding("corpus", pat_str=split, mergeable_ranks=ranks, special_tokens={})


def boundaries(text: str, split: str = SPLIT) -> list[int]:
    """Where pre-tokens start that don't follow white space.

    The last two pre-tokens are left out, as more text could change them.
    """
    starts = [match.start() for match in regex.finditer(split, text)][:-2]
    return [at for at in starts if at == 0 or not text[at - 1].isspace()]


def _encoded(frame: DataFrame, ranks_file: str, split: str) -> DataFrame:
    """Replace the column ``_text`` by ``ids``."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks_file, split)
        for batch in batches:
            ids = [encoding.encode_to_numpy(text or "") for text in batch.column("_text").to_pylist()]
            ends = np.cumsum([0, *map(len, ids)]).astype("int32")
            values = np.concatenate(ids).astype("int32") if ids else np.empty(0, "int32")
            rest = batch.drop_columns(["_text"])
            yield rest.append_column("ids", pa.ListArray.from_arrays(pa.array(ends), pa.array(values)))

    rest = frame.drop("_text").schema
    return in_small_batches(frame).select(*rest.names, "_text").mapInArrow(encode, rest.add("ids", IDS))


def _pieces(long: DataFrame, split: str, chunk: int, overlap: int) -> DataFrame:
    """Cut texts at common boundaries: ``_row``, ``_rest``, ``_group`` (order of pieces), ``_text``."""
    counts = F.ceil(F.length("_text") / chunk).cast("int")
    chunks = (
        long.withColumn("_chunk", F.explode(F.sequence(F.lit(0), counts - 1)))
        .withColumn("_text", F.substring("_text", F.col("_chunk") * chunk + 1, F.lit(chunk + overlap)))
        .repartition("_row", "_chunk")
    )

    def bounded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.array(boundaries(text, split), dtype="int32") for text in batch["_text"]]
            yield batch.assign(
                _head=[at[at < overlap] for at in found], _tail=[at[at >= chunk] - chunk for at in found]
            )

    marked = chunks.select("_row", "_chunk", "_text", "_rest").mapInPandas(
        bounded, chunks.select("_row", "_chunk", "_text", "_rest").schema.add("_head", IDS).add("_tail", IDS)
    )
    by_row = Window.partitionBy("_row").orderBy("_chunk")
    whole = Window.partitionBy("_row")
    cut = marked.withColumn("_start", F.array_min(F.array_intersect("_head", F.lag("_tail").over(by_row))))
    cut = cut.withColumn("_start", F.when(F.col("_chunk") == 0, 0).otherwise(F.col("_start")))
    agreed = F.count("_start").over(whole) == F.count("*").over(whole)
    cut = cut.withColumn("_agreed", agreed).withColumn("_start", F.when(F.col("_agreed"), F.col("_start")).otherwise(0))
    end = F.coalesce(F.lead("_start").over(by_row), F.lit(0)) + chunk
    return (
        cut.withColumn("_text", F.substring("_text", F.col("_start") + 1, end - F.col("_start")))
        .withColumn("_group", F.when(F.col("_agreed"), F.col("_chunk")).otherwise(0))
        .groupBy("_row", "_group")
        .agg(F.array_sort(F.collect_list(F.struct("_chunk", "_text"))).alias("_parts"), F.first("_rest").alias("_rest"))
        .select("_row", "_rest", "_group", F.array_join("_parts._text", "").alias("_text"))
    )


def encode_documents(
    docs: DataFrame,
    ranks_file: str,
    keep: list[str] | None = None,
    text: str = "text",
    split: str = SPLIT,
    chunk: int = CHUNK,
    overlap: int = OVERLAP,
) -> DataFrame:
    """The columns ``keep`` (all but the text if not given) and ``ids``, the token ids of the text.

    ``ranks_file`` is a path that every executor can open.  NULL and empty texts have no ids.
    """
    keep = [c for c in (docs.columns if keep is None else keep) if c not in (text, "ids")]
    rest = F.struct(*keep) if keep else F.struct(F.lit(None).cast("string").alias("_none"))
    rows = docs.select(F.coalesce(text, F.lit("")).alias("_text"), rest.alias("_rest"))
    is_long = F.length("_text") > chunk
    short = _encoded(rows.where(~is_long), ranks_file, split).select("_rest", "ids")
    long = _pieces(rows.where(is_long).withColumn("_row", F.monotonically_increasing_id()), split, chunk, overlap)
    joined = (
        _encoded(long, ranks_file, split)
        .groupBy("_row")
        .agg(F.first("_rest").alias("_rest"), F.array_sort(F.collect_list(F.struct("_group", "ids"))).alias("_parts"))
        .select("_rest", F.flatten("_parts.ids").alias("ids"))
    )
    return short.union(joined).select(*[F.col(f"_rest.`{c}`").alias(c) for c in keep], "ids")


def decoded_bytes(ids: Column, ranks_file: str) -> Column:
    """The bytes that token ids stand for; NULL for NULL."""

    @F.pandas_udf("binary")
    def decode(lists: pd.Series) -> pd.Series:
        encoding = load_encoding(ranks_file)
        return lists.map(lambda each: None if each is None else encoding.decode_bytes(each.tolist()))

    return decode(ids)
