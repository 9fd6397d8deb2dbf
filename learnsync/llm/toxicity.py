"""Toxicity scores by multiple-instance learning.

Only whole documents are labelled, yet one offending sentence makes a document toxic.  A sentence
has a logistic score, and the document's score is their noisy-or: the probability that at least
one sentence is toxic.  The sentence model is trained through that combination from document
labels, and afterwards names the sentences at fault.

The score of a sentence is a sum over its words, and a word is known by its character n-grams, so
inflected and unseen forms are covered.  A word repeated in a row counts once.  The vocabulary of
n-grams is hashed to a fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain
from operator import ne

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnsync.llm.frames import in_small_batches

BUCKET_BITS = 20
BUCKETS = 1 << BUCKET_BITS
HASH = np.uint64(0x9E3779B97F4A7C15)
PUNCTUATION = ".,;:!?*$&%#|()[]«»“”。！？"
# Marks that end a sentence without a space after them, and the longest piece taken as a word.
WIDE_ENDS = "。！？"
LONGEST_WORD = 64
NGRAMS = (3, 4, 5)
SENTENCE_WORDS = 40
SAMPLE_PER_CLASS = 2000
RATES = (1.0, 0.3, 0.1)
CACHED_WORDS = 250_000
# So many texts are held as lists of words at once.
SPLIT_TEXTS = 128
ENDS = 1e6  # added to the score of a word that ends its sentence


def word_ngrams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed character n-grams of many words: bucket, and which word it belongs to.

    Words are lower-cased and taken without outer punctuation, between two marks; the word as a
    whole is a feature too.
    """
    bare = [f"<{word.lower().strip(PUNCTUATION)}>" for word in words]
    sizes = np.fromiter(map(len, bare), "int64", len(bare))
    codes = np.frombuffer("".join(bare).encode("utf-32-le", "surrogatepass"), "uint32").astype("uint64")
    word = np.repeat(np.arange(len(bare), dtype="int32"), sizes)
    first = np.cumsum(sizes) - sizes
    left = np.repeat(first + sizes, sizes) - np.arange(codes.size)
    powers = np.cumprod(np.full(64, HASH, "uint64"))
    whole = np.add.reduceat(codes * powers[(np.arange(codes.size) - np.repeat(first, sizes)) % 64], first)
    buckets, owners = [_bucket(whole)], [np.arange(len(bare), dtype="int32")]
    for size in NGRAMS:
        hashed = np.zeros(max(0, codes.size - size + 1), "uint64")
        for shift in range(size):
            hashed = hashed * HASH + codes[shift : shift + hashed.size]
        inside = left[: hashed.size] >= size
        buckets.append(_bucket(hashed[inside] + np.uint64(size)))
        owners.append(word[: hashed.size][inside])
    return np.concatenate(buckets), np.concatenate(owners)


def _bucket(hashed: np.ndarray) -> np.ndarray:
    return ((hashed ^ (hashed >> np.uint64(29))) * HASH >> np.uint64(64 - BUCKET_BITS)).astype("int32")


def split_words(text: str) -> list[str]:
    """Words between white space; text without any is parted after sentences and into pieces."""
    for mark in WIDE_ENDS:
        text = text.replace(mark, f"{mark} ")
    words = text.split()
    if max(map(len, words), default=0) <= LONGEST_WORD:
        return words
    return [word[at : at + LONGEST_WORD] for word in words for at in range(0, len(word), LONGEST_WORD)]


def ends_sentence(word: str) -> bool:
    return word[-1] in ".!?。！？"


def first_of_run(changed: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Words that don't repeat the one before them in their document.

    ``changed`` compares the joined words of some documents with their neighbours.
    """
    fresh = np.append(True, changed)
    fresh[np.cumsum(lengths)[:-1]] = True
    return fresh


def sentence_starts(ends: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Where sentences start in the joined words of some documents.

    ``ends`` marks last words of sentences, ``lengths`` has the words per document.  A sentence
    of more than SENTENCE_WORDS words is cut into pieces of that length.
    """
    documents = np.cumsum(lengths)[:-1]
    starts = np.unique(np.concatenate(([0], documents, np.flatnonzero(ends) + 1)))
    starts = starts[starts < ends.size]
    sizes = np.diff(np.append(starts, ends.size))
    pieces = -(-sizes // SENTENCE_WORDS)
    within = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    return np.repeat(starts, pieces) + within * SENTENCE_WORDS


def noisy_or(logits: np.ndarray, owners: np.ndarray, documents: int) -> np.ndarray:
    """Log-probability per document that none of its sentences is toxic."""
    return -np.bincount(owners, weights=np.logaddexp(0, logits), minlength=documents)


@dataclass
class SentenceModel:
    """Weights of n-grams and the score of a sentence without any.

    A model without weights can't tell sentences apart: every text, however long, scores like an
    empty one.
    """

    weights: np.ndarray
    bias: float
    _words: dict[str, float] = field(default_factory=dict, repr=False)

    def word_scores(self, words: list[list[str]]) -> np.ndarray:
        """The scores of all words in a row; ENDS is added for the last word of a sentence."""
        distinct = set(chain.from_iterable(words))
        if len(self._words) > CACHED_WORDS:
            self._words.clear()
        if missing := list(distinct.difference(self._words)):
            buckets, owners = word_ngrams(missing)
            scores = np.bincount(owners, weights=self.weights[buckets], minlength=len(missing))
            scores += ENDS * np.fromiter(map(ends_sentence, missing), bool, len(missing))
            self._words.update(zip(missing, scores.tolist()))
        return np.fromiter(map(self._words.__getitem__, chain.from_iterable(words)), float)

    def score(self, texts: list[str]) -> pd.DataFrame:
        """Per text: ``score``, the number of sentences above one half, and the worst sentence."""
        parts = [self._score(texts[start : start + SPLIT_TEXTS]) for start in range(0, len(texts), SPLIT_TEXTS)]
        return pd.concat(parts, ignore_index=True) if parts else self._score([])

    def _score(self, texts: list[str]) -> pd.DataFrame:
        words = [split_words(text) for text in texts]
        lengths = np.array([len(each) for each in words])
        out = pd.DataFrame({"score": np.zeros(len(texts)), "toxic_sentences": 0, "worst_sentence": None})
        out["score"] = 1 / (1 + np.exp(-self.bias))
        if not lengths.sum() or not self.weights.any():
            return out
        flat = self.word_scores(words)
        ends = flat > ENDS / 2
        starts = sentence_starts(ends, lengths[lengths > 0])
        joined = list(chain.from_iterable(words))
        changed = np.fromiter(map(ne, joined[1:], joined), bool, len(joined) - 1)
        counted = (flat - ENDS * ends) * first_of_run(changed, lengths[lengths > 0])
        logits = np.add.reduceat(counted, starts) + self.bias
        first = np.cumsum(lengths) - lengths
        owners = np.searchsorted(np.cumsum(lengths), starts, side="right")
        clean = noisy_or(logits, owners, len(texts))
        filled = lengths > 0
        out.loc[filled, "score"] = -np.expm1(clean[filled])
        out["toxic_sentences"] = np.bincount(owners, weights=logits > 0, minlength=len(texts)).astype(int)
        stops = np.append(starts[1:], flat.size)
        order = np.lexsort((-logits, owners))
        worst = order[np.unique(owners[order], return_index=True)[1]]
        sentences = out["worst_sentence"].to_numpy(copy=True)
        for at in worst[logits[worst] > 0]:
            doc = owners[at]
            sentences[doc] = " ".join(words[doc][starts[at] - first[doc] : stops[at] - first[doc]])
        out["worst_sentence"] = sentences
        return out


def fit(texts: list[str], labels: np.ndarray, importance: np.ndarray, steps: int = 80, rates: tuple[float, ...] = RATES) -> SentenceModel:
    """Train sentence weights from document labels on the noisy-or likelihood.

    Full-batch gradient steps with momentum, scaled by the steepest weight alone: n-grams seen
    in many sentences move first, rare ones hardly at all.  Few labels can make long steps
    overshoot: if the likelihood ends below that of a constant score, training starts again with
    the next of ``rates``, and the likeliest model is kept.  Without texts of both labels there is
    nothing to learn, and the model has no weights.
    """
    ids: dict[str, int] = {}
    words = [np.fromiter((ids.setdefault(word, len(ids)) for word in split_words(text)), "int32") for text in texts]
    kept = [n for n, each in enumerate(words) if each.size]
    weights, bias = np.zeros(BUCKETS), -5.0
    if len(set(labels[kept])) < 2:
        return SentenceModel(weights.astype("float32"), bias)
    words, labels, importance = [words[n] for n in kept], labels[kept], importance[kept] / importance[kept].sum()
    lengths = np.array([each.size for each in words])
    flat = np.concatenate(words)
    starts = sentence_starts(np.fromiter(map(ends_sentence, ids), bool, len(ids))[flat], lengths)
    owners = np.searchsorted(np.cumsum(lengths), starts, side="right")
    fresh = first_of_run(flat[1:] != flat[:-1], lengths)
    sentence_of = np.repeat(np.arange(starts.size, dtype="int32"), np.diff(np.append(starts, flat.size)))
    grams, word_of = word_ngrams(list(ids))

    toxic = np.clip((importance * labels).sum(), 1e-9, 1 - 1e-9)
    constant = -toxic * np.log(toxic) - (1 - toxic) * np.log(1 - toxic)
    best, lowest = None, np.inf
    for rate in rates:
        weights, bias = np.zeros(BUCKETS), -5.0
        moments, steepest = np.zeros(BUCKETS + 1), 0.0
        for step in range(1, steps + 1):
            word_scores = np.bincount(word_of, weights=weights[grams], minlength=len(ids))
            logits = np.add.reduceat(word_scores[flat] * fresh, starts) + bias
            clean = np.minimum(noisy_or(logits, owners, len(words)), -1e-9)
            pull = importance * np.where(labels == 1, -np.exp(clean) / -np.expm1(clean), 1.0)
            slope = pull[owners] / (1 + np.exp(-np.clip(logits, -60, 60)))
            by_word = np.bincount(flat, weights=slope[sentence_of] * fresh, minlength=len(ids))
            gradient = np.append(np.bincount(grams, weights=by_word[word_of], minlength=BUCKETS), slope.sum())
            gradient[:-1] += 1e-7 * weights
            moments = 0.9 * moments + 0.1 * gradient
            steepest = 0.99 * steepest + 0.01 * np.abs(gradient).max() ** 2
            move = rate * (moments / (1 - 0.9**step)) / (np.sqrt(steepest / (1 - 0.99**step)) + 1e-12)
            weights -= move[:-1]
            bias -= move[-1]
        loss = -(importance * np.where(labels == 1, np.log(-np.expm1(clean)), clean)).sum()
        if best is None or loss < lowest:
            best, lowest = SentenceModel(weights.astype("float32"), float(bias)), loss
        if lowest < constant:
            break
    return best


def train(docs: DataFrame, labels: DataFrame, usable: Column, sample_per_class: int = SAMPLE_PER_CLASS) -> SentenceModel:
    """Fit on about ``sample_per_class`` documents of each label, chosen by a hash of the id.

    ``labels`` has ``doc_id`` and ``toxic``; ``usable`` selects the ids that may be learned from.
    An id labelled twice counts as toxic if one label says so; NULL ids and labels are left out.
    The sample is the only text that meets in one task.  Without documents of both labels every
    document gets the same low score.
    """
    known = (
        labels.where(usable & F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
    )
    counts = {row["toxic"]: row["count"] for row in known.groupBy("toxic").count().collect()}
    if len(counts) < 2:
        return SentenceModel(np.zeros(BUCKETS, "float32"), -5.0)
    share = F.lit(0.0)
    for label, count in counts.items():
        share = F.when(F.col("toxic") == label, min(1.0, sample_per_class / count)).otherwise(share)
    chosen = known.where(F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    sample = docs.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic")

    def fitted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame(columns=["doc_id", "text", "toxic"]), *batches]).sort_values(["doc_id", "text"])
        truth = rows["toxic"].to_numpy(int)
        seen = np.bincount(truth, minlength=2)
        importance = np.array([counts[label] / max(1, seen[label]) for label in truth])
        model = fit(rows["text"].tolist(), truth, importance)
        yield pd.DataFrame({"weights": [model.weights.tobytes()], "bias": [model.bias]})

    row = in_small_batches(sample).repartition(1).mapInPandas(fitted, "weights binary, bias double").first()
    return SentenceModel(np.frombuffer(bytes(row["weights"]), "float32"), row["bias"])


def score_toxicity(docs: DataFrame, model: SentenceModel, keep: list[str] | None = None) -> DataFrame:
    """Add ``score`` (0 to 1), ``toxic_sentences`` and ``worst_sentence`` to the columns ``keep``.

    Only the text is looked at.  NULL and empty texts get the low score of an empty sentence.
    ``worst_sentence`` is NULL where no sentence is more likely toxic than not.
    """
    keep = [c for c in (docs.columns if keep is None else keep) if c not in ("score", "toxic_sentences", "worst_sentence")]
    plain, with_text = SentenceModel(model.weights, model.bias), "text" in keep

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = plain.score(batch["text"].fillna("").tolist())
            rest = batch if with_text else batch.drop(columns="text")
            yield pd.concat([rest.reset_index(drop=True), found], axis=1)

    narrow = docs.select(*keep) if with_text else docs.select(*keep, "text")
    schema = docs.select(*keep).schema
    for name, kind in (("score", "double"), ("toxic_sentences", "integer"), ("worst_sentence", "string")):
        schema = schema.add(name, kind)
    return in_small_batches(narrow).mapInPandas(scored, schema)
