"""Document fingerprints by a homomorphic multiset hash.

A document is a multiset of pieces: its lines, long lines cut after every PIECE_WORDS words.  Each
piece is hashed to a wide vector, and the fingerprint is the sum of the vectors modulo 2**16 in
every lane.  So the order of pieces has no influence, and pieces can be added to or taken out of a
fingerprint without the rest of the text.

The vector has two parts.  DENSE_LANES random lanes tell different multisets apart (512 bits).  In
the SIGN_LANES other lanes a piece adds 1 or -1; the cosine of two such sums estimates the share of
pieces that two documents have in common.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from decimal import Decimal
from hashlib import blake2b, sha256

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnsync.llm.frames import in_small_batches

PIECE_WORDS = 20
# Where documents without an id stand; large ids are compared as they are, since doubles would merge them.
BEFORE_ALL = Decimal(-(10**19))
DENSE_LANES = 32
SIGN_LANES = 64


def pieces(text: str) -> list[str]:
    """The parts of a text; joined with line breaks and spaces they give the text again."""
    out = []
    for line in text.split("\n"):
        words = line.split(" ")
        if len(words) <= PIECE_WORDS:
            out.append(line)
        else:
            out.extend(" ".join(words[i : i + PIECE_WORDS]) for i in range(0, len(words), PIECE_WORDS))
    return out


def multiset_hash(parts: Iterable[str]) -> np.ndarray:
    """The sum of the vectors of all parts."""
    digests = b"".join(blake2b(part.encode("utf-8", "surrogatepass")).digest() for part in parts)
    dense = np.frombuffer(digests, "<u2").reshape(-1, DENSE_LANES)
    signs = np.unpackbits(np.frombuffer(digests, "u1").reshape(-1, 64)[:, : SIGN_LANES // 8], axis=1)
    sign_sums = 2 * signs.sum(axis=0, dtype="int64") - len(dense)
    return np.concatenate([dense.sum(axis=0, dtype="int64"), sign_sums]).astype("uint16")


def to_text(vector: np.ndarray) -> str:
    return vector.astype("<u2").tobytes().hex()


def from_text(fingerprint: str) -> np.ndarray:
    return np.frombuffer(bytes.fromhex(fingerprint), "<u2")


def fingerprint(text: str) -> str:
    return to_text(multiset_hash(pieces(text)))


def revised(old: str, inserted: Iterable[str] = (), deleted: Iterable[str] = ()) -> str:
    """The fingerprint after pieces were added and removed, without the text."""
    return to_text(from_text(old) + multiset_hash(inserted) - multiset_hash(deleted))


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """About the share of pieces in common, 0 to 1; exactly 1 for equal fingerprints."""
    if np.array_equal(a, b):
        return 1.0
    x, y = (v[DENSE_LANES:].astype("int16").astype(float) for v in (a, b))
    norm = np.sqrt((x @ x) * (y @ y))
    return float(min(max(x @ y / norm, 0.0), 0.999)) if norm else 0.0


def add_fingerprints(docs: DataFrame, text: str = "text", output: str = "fingerprint") -> DataFrame:
    """Add each text's fingerprint; NULL counts as the empty text."""

    @F.pandas_udf("string")
    def printed(texts: pd.Series) -> pd.Series:
        return texts.fillna("").map(fingerprint)

    return docs.withColumn(output, printed(F.col(text)))


def _with_successors(docs: DataFrame, tasks: int) -> DataFrame:
    """Documents in ranges of ids: ``range``, ``extra``, ``at``, ``tie``, ``doc_id``, ``text``.

    Each range ends with an extra copy of the document that follows it, so the successor of every
    document is at hand in its own range.  The last range is followed by the first document.
    """
    keyed = docs.select(
        F.coalesce(F.col("doc_id").cast("decimal(20,0)"), F.lit(BEFORE_ALL)).alias("at"),
        F.coalesce(F.col("doc_id").cast("double"), F.lit(float("-inf"))).alias("spot"),
        F.coalesce("text", F.lit("")).alias("text"),
        "doc_id",
    ).withColumn("tie", F.xxhash64("text"))
    shares = [n / tasks for n in range(1, tasks)]
    bounds = sorted(set(docs.select(F.col("doc_id").cast("double")).approxQuantile("doc_id", shares, 0.2 / tasks))) if shares else []
    splits = [float("-inf"), *bounds, float("inf")]
    ranged = Bucketizer(splits=splits, inputCol="spot", outputCol="range").transform(keyed) if bounds else keyed.withColumn("range", F.lit(0.0))
    ranged = ranged.drop("spot")
    firsts = sorted((row["range"], row["at"]) for row in ranged.groupBy("range").agg(F.min("at").alias("at")).collect())
    if not firsts:
        return ranged.withColumn("extra", F.lit(False))
    before = F.lit(firsts[-1][0])
    for (left, _), (right, _) in zip(firsts, firsts[1:]):
        before = F.when(F.col("range") == right, left).otherwise(before)
    heads = (
        ranged.where(F.col("at").isin([at for _, at in firsts]))
        .groupBy("range", "at")
        .agg(F.min(F.struct("tie", "text")).alias("head"))
        .select(before.alias("range"), "at", F.col("head.tie").alias("tie"), F.col("head.text").alias("text"))
        .withColumn("doc_id", F.lit(None).cast(docs.schema["doc_id"].dataType))
    )
    both = ranged.withColumn("extra", F.lit(False)).unionByName(heads.withColumn("extra", F.lit(True)))
    return both.repartition(tasks, "range").sortWithinPartitions("range", "extra", "at", "tie")


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text, of an edited form of it, and of the next document.

    The edited text has its last ``floor(n_chars / 2)`` characters replaced by as many from the
    start of the document with the next higher id (the first document follows the last).  NULL
    texts count as empty; NULL ids come first; among repeated ids a hash of the text decides.
    ``near_edited`` and ``near_next`` are the likeness to the edited text and to the next document.
    """
    spark = docs.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None
        for batch in batches:
            rows = []
            for part, extra, doc_id, text in zip(batch["range"], batch["extra"], batch["doc_id"], batch["text"]):
                vector = multiset_hash(pieces(text))
                if last is not None and last[0] == part:
                    rows.append(row_of(*last[1:], text, vector))
                last = None if extra else (part, doc_id, text, vector)
            yield pd.DataFrame(rows, columns=[name for name, _ in columns])

    def row_of(doc_id: str | None, text: str, vector: np.ndarray, after: str, after_vector: np.ndarray) -> tuple:
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        edited_vector = multiset_hash(pieces(edited))
        return (
            doc_id,
            len(text),
            sha256(edited.encode()).hexdigest(),
            to_text(vector),
            to_text(edited_vector),
            likeness(vector, edited_vector),
            likeness(vector, after_vector),
        )

    columns = [
        ("doc_id", "string"),  # as text, since pandas turns whole numbers beside NULL into doubles
        ("n_chars", "long"),
        ("edited_sha256", "string"),
        ("fingerprint", "string"),
        ("edited_fingerprint", "string"),
        ("near_edited", "double"),
        ("near_next", "double"),
    ]
    rows = _with_successors(docs, tasks).select("range", "extra", F.col("doc_id").cast("string"), "text")
    done = in_small_batches(rows).mapInPandas(compared, ", ".join(f"{name} {kind}" for name, kind in columns))
    return done.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))
