"""Near-duplicate documents by ProbMinHash signatures, banding and exact verification.

A document is a weighted set of five-word shingles; a shingle weighs as much as it has letters, so
likeness is the share of common text rather than of common places.  In ProbMinHash every shingle
sends arrivals at exponentially distributed times, the faster the heavier it is, to random places of
a signature; each place keeps the shingle that came first.  Arrivals later than the slowest place
are never drawn.  Two documents agree in a place with the probability of their probability Jaccard
similarity.  As a shingle has the same weight in every text, however often the text repeats it, that
is the weight of the common shingles over the weight of all, which is verified in the end.

1. Equal texts are reduced to one.
2. Signatures are cut into bands; texts that share a band meet in a bucket.  Within it, those whose
   signatures agree well enough are tied together, which gives loose clusters.
3. In each cluster the exact similarity decides.  Pairs already known to be in one class need no
   comparison, so a group of copies costs about one pass.

No task holds an unbounded group.  Both distances, of signatures and of shingle sets, keep the triangle
inequality, so a large group is first compared with one of its texts: whatever lies close to that
text can only be linked to texts that lie close enough to it too, and all others need no comparison
with it.  A group of near copies thus costs one comparison per text, whatever its size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from learnsync.llm.components import connected_components
from learnsync.llm.frames import in_small_batches
from learnsync.session import materialize

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_PLACES = 25, 5
PLACES = BANDS * BAND_PLACES
# Signatures of texts with similarity 0.8 agree in fewer places once in ten thousand pairs.
LOOSE = 0.66
BLOCK = 4096
# How often a large bucket is compared with one of its texts before the rest is left to the exact step.
CANOPIES = 3
CACHED_WORDS = 500_000

MIX = np.uint64(0x9E3779B97F4A7C15)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (the finaliser of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class Shingler:
    """Hashed shingles of texts; words are lower-cased and parted by white space."""

    def __init__(self):
        self.words: dict[str, int] = {}

    def _word(self, word: str) -> int:
        value = self.words.get(word)
        if value is None:
            if len(self.words) >= CACHED_WORDS:
                self.words.clear()
            value = self.words[word] = xxhash.xxh64_intdigest(word.encode("utf-8", "surrogatepass"))
        return value

    def shingles(self, text: str) -> np.ndarray:
        """All shingles in order; a shorter text is one shingle, a text without words has none."""
        return self._joined(text.lower().split())

    def weighted(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The distinct shingles and how many letters each has."""
        words = text.lower().split()
        shingles = self._joined(words)
        if not shingles.size:
            return shingles, np.zeros(0)
        ends = np.zeros(len(words) + 1)
        np.cumsum(np.fromiter(map(len, words), float, len(words)), out=ends[1:])
        size = len(words) - shingles.size + 1
        distinct, first = np.unique(shingles, return_index=True)
        return distinct, ends[first + size] - ends[first]

    def _joined(self, words: list[str]) -> np.ndarray:
        words = np.fromiter(map(self._word, words), "uint64")
        if not words.size:
            return words
        size = min(SHINGLE_WORDS, words.size)
        total = np.zeros(words.size - size + 1, "uint64")
        for shift in range(size):
            total = total * MIX + words[shift : shift + total.size]
        return mixed(total)


def signatures(sets: Sequence[np.ndarray], weights: Sequence[np.ndarray]) -> np.ndarray:
    """ProbMinHash signatures (rows of PLACES shingles) of non-empty weighted sets."""
    count = len(sets)
    owner = np.repeat(np.arange(count), [each.size for each in sets])
    shingle, weight = np.concatenate(sets), np.concatenate(weights)
    earliest = np.full(count * PLACES, np.inf)
    winner = np.zeros(count * PLACES, "uint64")
    clock, stream = np.zeros(shingle.size), shingle.copy()
    while shingle.size:
        stream = mixed(stream + MIX)
        uniform = ((stream >> np.uint64(11)).astype(float) + 0.5) / 2**53
        clock = clock - np.log(uniform) / weight
        place = owner * PLACES + (mixed(stream ^ MIX) % np.uint64(PLACES)).astype("int64")
        np.minimum.at(earliest, place, clock)
        first = earliest[place] == clock
        winner[place[first]] = shingle[first]
        going = clock < earliest.reshape(count, PLACES).max(axis=1)[owner]
        owner, shingle, weight, clock, stream = (each[going] for each in (owner, shingle, weight, clock, stream))
    return winner.reshape(count, PLACES)


def tie(size: int, alike: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """Classes 0..size-1 under the closure of ``alike(one, others)``, a mask over ``others``.

    A pair is compared only while its members are in different classes.
    """
    classes = np.arange(size)
    for one in range(size - 1):
        others = np.flatnonzero(classes != classes[one])
        if not others.size:
            break
        others = others[others > one]
        if others.size:
            merged = np.unique(classes[others[alike(one, others)]])
            if merged.size:
                classes[np.isin(classes, merged)] = classes[one]
    return classes


def ties(nodes: np.ndarray, classes: np.ndarray) -> pd.DataFrame:
    """One row per node and class of several: the node and the first node of its class."""
    _, first, which = np.unique(classes, return_index=True, return_inverse=True)
    roots = nodes[first[which]]
    return pd.DataFrame({"a": nodes, "b": roots})[nodes != roots]


def _by_group(batches: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Whole groups of a sorted stream."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if batch.empty:
            continue
        values = batch[key].to_numpy()
        cuts = np.flatnonzero(values[1:] != values[:-1]) + 1
        parts = [batch.iloc[start:end] for start, end in zip([0, *cuts], [*cuts, len(batch)])]
        if held and held[0][key].iat[0] != values[0]:
            yield pd.concat(held)
            held = []
        held.append(parts[0])
        for part in parts[1:]:
            yield pd.concat(held)
            held = [part]
    if held:
        yield pd.concat(held)


def _signed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add ``bands`` (hashes of the signature's bands) and ``signature`` (a byte per place)."""
    shingler = Shingler()
    for batch in batches:
        bands, compact = [None] * len(batch), [None] * len(batch)
        found = [shingler.weighted(text) for text in batch["text"]]
        filled = [n for n, (shingles, _) in enumerate(found) if shingles.size]
        for start in range(0, len(filled), 256):
            part = filled[start : start + 256]
            rows = signatures(*zip(*(found[n] for n in part)))
            keys = np.zeros((len(part), BANDS), "uint64")
            for place in range(BAND_PLACES):
                keys = mixed(keys * MIX + rows[:, place::BAND_PLACES] + np.arange(1, BANDS + 1, dtype="uint64"))
            for n, key, row in zip(part, keys.view("int64"), rows):
                bands[n], compact[n] = key, row.astype("uint8").tobytes()
        yield batch.drop(columns="text").assign(bands=bands, signature=compact)


def _loose_ties(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Tie the texts of each bucket whose signatures agree in LOOSE of their places."""
    out = [pd.DataFrame({"a": pd.Series(dtype="int64"), "b": pd.Series(dtype="int64")})]
    for bucket in _by_group(batches, "bucket"):
        rows = np.frombuffer(b"".join(bucket["signature"]), "uint8").reshape(-1, PLACES)
        classes = tie(len(rows), lambda one, others: (rows[others] == rows[one]).mean(axis=1) >= LOOSE)
        out.append(ties(bucket["node"].to_numpy(), classes))
        if len(out) > 2000:
            yield pd.concat(out)
            out = []
    if out:
        yield pd.concat(out)


def _compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Replace the columns ``signature`` and ``other`` by ``likeness``, the share of places in which they agree."""
    for batch in batches:
        own, other = (np.frombuffer(b"".join(batch[c]), "uint8").reshape(-1, PLACES) for c in ("signature", "other"))
        yield batch.drop(columns=["signature", "other"]).assign(likeness=(own == other).mean(axis=1))


def _exact_ties(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Tie the texts of each block whose similarity is at least SIMILARITY.

    Gives a row for each text: its node, the first node of its class, and its ``likeness`` to the
    block's smallest node.
    """
    shingler = Shingler()
    for block in _by_group(batches, "block"):
        block = block.drop_duplicates("node").sort_values("node")
        sets, weights = zip(*(shingler.weighted(text) for text in block["text"]))
        sizes, totals = np.array([each.size for each in sets]), np.array([each.sum() for each in weights])
        vocabulary, ids = np.unique(np.concatenate(sets), return_inverse=True)
        weight, starts, present = np.concatenate(weights), np.cumsum(sizes) - sizes, np.zeros(vocabulary.size)

        def likeness(one: int, others: np.ndarray) -> np.ndarray:
            own = ids[starts[one] : starts[one] + sizes[one]]
            present[own] = 1
            if others.size * 4 > sizes.size:
                common = np.add.reduceat(present[ids] * weight, starts)[others]
            else:
                spans = [slice(starts[n], starts[n] + sizes[n]) for n in others]
                common = np.array([present[ids[span]] @ weight[span] for span in spans])
            present[own] = 0
            return common / (totals[one] + totals[others] - common)

        classes = tie(len(sets), lambda one, others: likeness(one, others) >= SIMILARITY - 1e-9)
        nodes = block["node"].to_numpy()
        _, first, which = np.unique(classes, return_index=True, return_inverse=True)
        yield pd.DataFrame({"a": nodes, "b": nodes[first[which]], "likeness": likeness(0, np.arange(len(sets)))})


def _meet_in_buckets(texts: DataFrame) -> DataFrame:
    """Ties ``a``, ``b`` between texts that share a band and have signatures that agree in LOOSE of their places.

    Texts of a bucket with more than BLOCK texts are compared with its first one.  Those that agree
    with it in LOOSE of the places are done: whatever they are tied to agrees with the first text in at
    least 2 * LOOSE - 1 of the places, and is tied to it.  The others stay in the bucket.
    """
    places = texts.where("bands IS NOT NULL").select("node", F.explode("bands").alias("bucket"))
    signature = texts.select("node", "signature")

    def sized(rows: DataFrame) -> DataFrame:
        sizes = rows.groupBy("bucket").agg(F.count("*").alias("n"), F.min("node").alias("least")).where("n > 1")
        return materialize(rows.join(sizes, "bucket"), "buckets")

    small, tied = [], []
    met = sized(places)
    for _ in range(CANOPIES):
        small.append(met.where(F.col("n") <= BLOCK))
        large = met.where(F.col("n") > BLOCK)
        if large.isEmpty():
            break
        firsts = signature.select(F.col("node").alias("least"), F.col("signature").alias("other"))
        pairs = large.select("bucket", "node", "least").join(signature, "node").join(firsts, "least")
        pairs = pairs.select("bucket", "node", "least", "signature", "other")
        compared = materialize(pairs.mapInPandas(_compared, "bucket long, node long, least long, likeness double"), "compared")
        tied.append(compared.where(F.col("likeness") >= 2 * LOOSE - 1).select("node", "least"))
        met = sized(compared.where(F.col("likeness") < LOOSE).select("node", "bucket"))
    else:
        small.append(met.where(F.col("n") <= BLOCK))
        tied.append(met.where(F.col("n") > BLOCK).select("node", "least"))
    held = reduce(DataFrame.union, small).select("bucket", "node").join(signature, "node")
    loose = held.repartition("bucket").sortWithinPartitions("bucket", "node").mapInPandas(_loose_ties, "a long, b long")
    return reduce(DataFrame.union, tied, loose)


def _with_first(clusters: DataFrame) -> DataFrame:
    """Add ``n`` and ``block`` to ``node`` and ``root``: parts of about BLOCK nodes, each with the root besides."""
    sized = clusters.join(clusters.groupBy("root").agg(F.count("*").alias("n")), "root")
    parts = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.array(F.pmod(F.xxhash64("node"), parts).cast("int"))
    part = F.explode(F.when(F.col("node") == F.col("root"), F.sequence(F.lit(0), parts - 1)).otherwise(own))
    return sized.withColumn("part", part).select("node", "root", "n", F.xxhash64("root", "part").alias("block"))


def _still_open(clusters: DataFrame, compared: DataFrame) -> DataFrame:
    """The ``node`` and ``root`` of clusters in several parts that may have links to other parts.

    ``compared`` has the likeness of each node ``a`` to its root.  Nodes linked to the root are in one
    class.  A node can only be linked to one whose distance to the root differs by 1 - SIMILARITY at
    most, so those closer to the root than that to all nodes outside its class are done.
    """
    large = clusters.where(F.col("n") > BLOCK).select("node", "root").distinct()
    seen = large.join(compared.groupBy(F.col("a").alias("node")).agg(F.max("likeness").alias("likeness")), "node")
    outside = F.max(F.when(F.col("likeness") < SIMILARITY - 1e-9, F.col("likeness")))
    nearest = seen.groupBy("root").agg(outside.alias("nearest")).where("nearest IS NOT NULL")
    return seen.join(nearest, "root").where(F.col("likeness") <= F.col("nearest") + (1 - SIMILARITY) + 1e-9).select("node", "root")


def _in_blocks(clusters: DataFrame) -> DataFrame:
    """Add ``block`` to ``node`` and ``root`` so that any two nodes of a cluster meet in a block.

    A cluster of up to BLOCK nodes is one block.  A larger one is dealt into parts, and each pair
    of parts is a block.
    """
    parts = F.ceil(F.col("n") / BLOCK).cast("int")
    sized = clusters.join(clusters.groupBy("root").agg(F.count("*").alias("n")), "root")
    own = sized.withColumn("part", F.pmod(F.xxhash64("node"), parts).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), parts - 1))
    )
    return own.select("node", F.xxhash64("root", F.least("part", "other"), F.greatest("part", "other")).alias("block"))


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``text_md5``, ``class_id``, ``class_md5``, ``class_size``.

    Documents are in one class if a chain of links joins them; a link is an equal text or a similarity
    of at least 0.8 between the five-word shingles, weighted by their letters.  ``class_id`` is the
    smallest ``doc_id`` of the class and ``class_md5`` the digest of its text.  Texts of fewer than five
    words are like only those of the same words, texts without words only equal ones.  A document
    without text is a class of its own.  Very long texts are compared whole, like all others.
    """
    keyed = docs.select("doc_id", F.md5("text").alias("text_md5"), "text")
    schema = keyed.drop("text").schema.add("bands", ArrayType(LongType())).add("signature", "binary")
    signed = materialize(in_small_batches(keyed).where("text IS NOT NULL").mapInPandas(_signed, schema), "signatures")
    texts = signed.groupBy("text_md5").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies"), F.first("bands").alias("bands"), F.first("signature").alias("signature")
    )
    texts = materialize(texts.withColumn("node", F.monotonically_increasing_id()), "distinct-texts")

    clusters = materialize(_with_first(connected_components(_meet_in_buckets(texts))), "clusters")
    bodies = docs.select("doc_id", F.md5("text").alias("text_md5"), "text")

    def verified(blocks: DataFrame) -> DataFrame:
        members = blocks.select("block", "node").join(texts.select("node", "text_md5", "first_id"), "node")
        same = (bodies["text_md5"] == members["text_md5"]) & bodies["doc_id"].eqNullSafe(members["first_id"])
        rows = bodies.join(members, same).select("block", "node", "text").repartition("block").sortWithinPartitions("block")
        return materialize(rows.mapInPandas(_exact_ties, "a long, b long, likeness double"), "links")

    links = verified(clusters)
    rest = materialize(_still_open(clusters, links), "open")
    if not rest.isEmpty():
        links = links.union(verified(_in_blocks(rest)))
    classes = connected_components(links)

    grouped = texts.select("text_md5", "node", "first_id", "copies").join(classes, "node", "left")
    grouped = grouped.withColumn("root", F.coalesce("root", "node"))
    first = F.min(F.struct(F.col("first_id").isNull(), "first_id", "text_md5"))
    totals = grouped.groupBy("root").agg(first.alias("first"), F.sum("copies").alias("class_size"))
    named = grouped.select("root", "text_md5").join(totals, "root").select(
        "text_md5", F.col("first.first_id").alias("class_id"), F.col("first.text_md5").alias("class_md5"), "class_size"
    )
    columns = ["doc_id", "text_md5", "class_id", "class_md5", "class_size"]
    none = F.lit(None).cast("string")
    alone = docs.where("text IS NULL").select("doc_id", none, "doc_id", none, F.lit(1).cast("long"))
    return signed.select("doc_id", "text_md5").join(named, "text_md5").select(*columns).union(alone)


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of every class: the one with the smallest id.

    Of rows that repeat id and text one stays; documents without text all stay.
    """
    chosen = near_duplicate_classes(docs).where("class_md5 IS NOT NULL").select("class_md5", "class_id").distinct()
    pick = chosen.select(F.concat_ws("|", "class_md5", "class_id").alias("_pick"))
    keyed = docs.withColumn("_pick", F.concat_ws("|", F.md5("text"), "doc_id"))
    kept = keyed.where("text IS NOT NULL").join(pick, "_pick").dropDuplicates(["_pick"])
    return kept.drop("_pick").unionByName(docs.where("text IS NULL"))
