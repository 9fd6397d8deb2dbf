"""Quality rules on how a public vocabulary takes a text.

Natural prose of a language is cut into tokens at a steady rate.  Texts far outside what is usual
for their language in characters per token, share of byte-fallback tokens or entropy of tokens are
junk, encoded data or another language.  The bands come from the corpus itself: per language, the
middle of the measure and its spread between the quartiles, widened by a tolerance.  The fewer
documents a language has, the more of the spread of all documents is added to its own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnsync.llm.frames import in_small_batches, never_null
from learnsync.session import materialize

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOLS = "#*$%&|<>"
MEASURES = ("chars_per_token", "byte_share", "token_entropy")
# Accepted distance below and above the middle of a measure, in spreads, and the least spread.
BANDS = {
    "chars_per_token": (1.25, 2.0, 0.02),
    "byte_share": (8.0, 2.0, 0.02),
    "token_entropy": (1.25, 2.0, 0.2),
}
# A text of this many tokens may lie sqrt(2) times as far off as a very long one.
STEADY_TOKENS = 600
# A language with so many documents takes half of the spread of all documents in addition to its own.
HALFWAY_DOCUMENTS = 30
# Bands are broadcast up to so many languages.
FEW_LANGUAGES = 10_000
CACHED_WORDS = 300_000


class Vocabulary:
    """Token ids of single words, kept for words seen before."""

    def __init__(self, model_file: str):
        import sentencepiece

        self.processor = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.size = self.processor.vocab_size()
        self.bytes = np.array([self.processor.is_byte(i) or self.processor.is_unknown(i) for i in range(self.size)])
        self.words: dict[str, list[int]] = {}

    def encode(self, words: list[str]) -> np.ndarray:
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
        if missing := list(set(words).difference(self.words)):
            self.words.update(zip(missing, self.processor.encode(missing, num_threads=1)))
        return np.fromiter(chain.from_iterable(map(self.words.__getitem__, words)), "int32")


@lru_cache(maxsize=2)
def load_vocabulary(model_file: str) -> Vocabulary:
    return Vocabulary(model_file)


def repeated_words(words: list[str]) -> int:
    """Words that lie in a run of three words which the text has at least twice."""
    runs = list(zip(words, words[1:], words[2:]))
    if len(set(runs)) == len(runs):
        return 0
    seen: dict[tuple, int] = {}
    ids = np.fromiter((seen.setdefault(run, len(seen)) for run in runs), "int64", len(runs))
    often = np.bincount(ids)[ids] > 1
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift : shift + len(runs)] |= often
    return int(covered.sum())


def repeated_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(lines) - len(set(lines))


def measure(text: str, vocabulary: Vocabulary) -> tuple:
    """Counts of the base rules, then the three measures (NaN without words)."""
    words = WORD.findall(text)
    chars = sum(map(len, words))
    counts = (len(words), chars, sum(map(text.count, SYMBOLS)), repeated_lines(text), repeated_words(words))
    tokens = vocabulary.encode(words)
    if not tokens.size:
        return (*counts, np.nan, np.nan, np.nan)
    often = np.bincount(tokens)
    share = often[often > 0] / tokens.size
    entropy = -(share * np.log2(share)).sum()
    return (*counts, chars / tokens.size, vocabulary.bytes[tokens].mean(), entropy)


COLUMNS = {
    "n_words": "long",
    "word_chars": "long",
    "n_symbols": "long",
    "n_dup_lines": "long",
    "n_repeat_words": "long",
    **{name: "double" for name in MEASURES},
}


def measure_documents(docs: DataFrame, model_file: str, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` and the counts and measures of each text; NULL counts as empty."""
    keep = [c for c in keep if c not in COLUMNS]

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary = load_vocabulary(model_file)
        for batch in batches:
            rows = [measure(each or "", vocabulary) for each in batch["_text"]]
            found = pd.DataFrame(rows, columns=list(COLUMNS), index=batch.index)
            yield pd.concat([batch.drop(columns="_text"), found], axis=1)

    narrow = docs.select(*keep, F.col(text).alias("_text"))
    schema = narrow.drop("_text").schema
    for name, kind in COLUMNS.items():
        schema = schema.add(name, kind)
    return in_small_batches(narrow).mapInPandas(measured, schema)


def judge_quality(
    docs: DataFrame,
    model_file: str,
    keep: list[str],
    language: str = "lang",
    text: str = "text",
    least_words: int = 50,
    most_repeated: float = 0.5,
) -> DataFrame:
    """The columns ``keep``, all counts and measures, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts of fewer than ``least_words`` words or with more than
    ``most_repeated`` of them in repeated runs.  ``kept`` is false for those and for texts outside
    the bands of their language, which come from all documents that pass the base rules.
    Documents without a language are judged among themselves.  Languages of any size are judged.
    """
    keep = [c for c in keep if c not in COLUMNS and c not in ("base_failed", "kept")]
    measured = measure_documents(docs.withColumn("_language", never_null(F.col(language))), model_file, [*keep, "_language"], text)
    failed = (F.col("n_words") < least_words) | (F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    measured = materialize(measured.withColumn("base_failed", failed), "text-measures")
    quartiles = [F.percentile_approx(name, F.array(*map(F.lit, (0.25, 0.5, 0.75))), 1000).alias(f"_{name}") for name in MEASURES]
    usable = measured.where("NOT base_failed")
    overall = usable.agg(*quartiles).first()
    bands = materialize(usable.groupBy("_language").agg(F.count("*").alias("_documents"), *quartiles), "quality-bands")
    if bands.count() <= FEW_LANGUAGES:  # a frequent language then stays spread over all tasks
        bands = F.broadcast(bands)
    unsure = HALFWAY_DOCUMENTS / (F.col("_documents") + HALFWAY_DOCUMENTS)
    tokens = F.col("word_chars") / F.col("chars_per_token")
    room = F.sqrt(1 + STEADY_TOKENS / tokens)
    usual = F.lit(True)
    for name, (below, above, least) in BANDS.items():
        low, middle, high = (F.col(f"_{name}")[n] for n in range(3))
        all_low, all_middle, all_high = overall[f"_{name}"] or (0.0, 0.0, 0.0)
        elsewhere = F.greatest(F.lit(all_high - all_low), F.abs(middle - all_middle))
        off = (F.col(name) - middle) / ((F.greatest(high - low, F.lit(least)) + unsure * elsewhere) * room)
        usual = usual & off.between(-below, above)
    kept = ~F.col("base_failed") & usual
    return measured.join(bands, "_language", "left").select(*keep, *COLUMNS, "base_failed", F.coalesce(kept, F.lit(False)).alias("kept"))
