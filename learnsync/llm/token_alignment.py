"""Alignment of the tokens that two vocabularies give for the same texts.

Both token sequences are lists of byte offsets at which tokens end.  Where both have an end, the text
is cut into groups: the smallest stretches that hold whole tokens of either.  The ends are compared
at the current index shift, over stretches that double as long as they agree, so a run of one-to-one
tokens is jumped at once.  The group after a run is resolved token by token, and the shift follows
from it.

Neither vocabulary has tokens that go on over a space after a visible character, so texts are cut
there into pieces, and every distinct piece is encoded and aligned once per block of documents.

How many documents hold a pair of tokens linked is counted over the whole corpus.  A block hands out
its distinct pairs once, the counts come back to the block as one row, and every document adds up
those of its own links.  No pair is ever looked up by document, and no table of pairs is broadcast.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from learnsync.llm.frames import in_small_batches
from learnsync.session import materialize

# From a space after a visible character to before the next one; a last space stays with its piece.
PIECE = re.compile(r" (?:[^ ]+|(?<!\S) | \Z)*")
# A block ends when its distinct pieces have so many characters.
BLOCK_CHARS = 3_000_000
# Pairs are numbers: the first vocabulary's id, then this many bits for the second's.
ID_BITS = 24

COUNTS = ("n_a", "n_b", "n_groups", "n_links")
BLOCK_COLUMNS = "_block string, _pairs array<int>, _times array<int>, _codes array<long>, _documents array<long>"


def align(a: Sequence[int], b: Sequence[int]) -> tuple[list[int], list[int]]:
    """How many tokens of either sequence lie before the end of each group.

    ``a`` and ``b`` are ascending ends of tokens over the same bytes.
    """
    stops_a: list[int] = []
    stops_b: list[int] = []
    i = j = 0
    while i < len(a):
        run, step = 0, 1
        while i + run < len(a) and a[i + run : i + run + step] == b[j + run : j + run + step]:
            run += step
            step *= 2
        run = min(run, len(a) - i)
        while step > 1:
            step //= 2
            if i + run + step <= len(a) and a[i + run : i + run + step] == b[j + run : j + run + step]:
                run += step
        stops_a.extend(range(i + 1, i + run + 1))
        stops_b.extend(range(j + 1, j + run + 1))
        i, j = i + run, j + run
        if i < len(a):
            while a[i] != b[j]:
                if a[i] < b[j]:
                    i += 1
                else:
                    j += 1
            i, j = i + 1, j + 1
            stops_a.append(i)
            stops_b.append(j)
    return stops_a, stops_b


class ByteVocabulary:
    """A byte-level vocabulary of the tokenizers library; a token has a character for each byte."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab()
        self.sizes = np.zeros(max(vocabulary.values()) + 1, "int64")
        for token, at in vocabulary.items():
            self.sizes[at] = len(token)

    def encode(self, pieces: list[str]) -> np.ndarray:
        """The ids of all pieces in a row, of which those that end in white space come last."""
        visible = next((n for n, piece in enumerate(pieces) if piece[-1].isspace()), len(pieces))
        encoded = self.tokenizer.encode_batch_fast(["".join(pieces[:visible]), *pieces[visible:]], add_special_tokens=False)
        return np.concatenate([np.array(each.ids, "int64") for each in encoded])


class PieceVocabulary:
    """A vocabulary of the sentencepiece library, which puts a space before each text."""

    def __init__(self, path: str):
        import sentencepiece

        self.processor = sentencepiece.SentencePieceProcessor(model_file=path)
        tokens = range(self.processor.vocab_size())
        self.bytes = [self._bytes(self.processor.id_to_piece(at), self.processor.is_byte(at)) for at in tokens]
        self.sizes = np.array([len(each) for each in self.bytes], "int64")

    @staticmethod
    def _bytes(piece: str, is_byte: bool) -> bytes:
        return bytes([int(piece[3:5], 16)]) if is_byte else piece.replace("▁", " ").encode("utf-8")

    def encode(self, pieces: list[str]) -> list[list[int]]:
        return self.processor.encode([piece[1:] for piece in pieces], num_threads=1)


@lru_cache(maxsize=2)
def load_vocabularies(byte_file: str, piece_file: str) -> tuple[ByteVocabulary, PieceVocabulary]:
    return ByteVocabulary(byte_file), PieceVocabulary(piece_file)


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The indexes ``start, start + 1, ...`` of each range of the given size, one after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class Block:
    """The distinct pieces of a block of documents, with the groups and links of each."""

    def __init__(self, vocabularies: tuple[ByteVocabulary, PieceVocabulary]):
        self.a, self.b = vocabularies
        self.chars = 0
        self.pieces: dict[str, int] = {}
        self.groups: list[str | None] = []  # None: the tokens don't give the piece again
        self.counts = np.zeros((0, 4), "int64")
        self.pairs: dict[int, int] = {}
        self.links = np.zeros(0, "int32")  # of all pieces in a row, as numbers of pairs
        self.starts = np.zeros(0, "int64")
        self.documents = np.zeros(0, "int64")  # by pair

    def add(self, pieces: list[str]) -> None:
        """Encode and align pieces that the block hasn't met."""
        for piece in pieces:
            self.pieces[piece] = len(self.pieces)
        self.chars += sum(map(len, pieces))
        raw = [piece.encode("utf-8") for piece in pieces]
        ids_b = self.b.encode(pieces)
        same = [b"".join(map(self.b.bytes.__getitem__, ids)) == text for ids, text in zip(ids_b, raw)]
        good = sorted(np.flatnonzero(same).tolist(), key=lambda n: pieces[n][-1].isspace())
        a = self.a.encode([pieces[n] for n in good])
        b = np.fromiter(chain.from_iterable(ids_b[n] for n in good), "int64")
        ends_a, ends_b = np.cumsum(self.a.sizes[a]), np.cumsum(self.b.sizes[b])
        stops = align(ends_a.tolist(), ends_b.tolist())
        stop_a, stop_b = (np.array(each, "int64") for each in stops)
        size_a, size_b = np.diff(stop_a, prepend=0), np.diff(stop_b, prepend=0)
        from_a, from_b = stop_a - size_a, stop_b - size_b
        # Each token of the first vocabulary with every token of the second in its group.
        partners = np.repeat(size_b, size_a)
        codes = np.repeat(a, partners) << ID_BITS | b[spread(np.repeat(from_b, size_a), partners)]
        number = self.pairs
        links = np.fromiter((number.setdefault(code, len(number)) for code in codes.tolist()), "int32", codes.size)
        # Pieces end where groups end.
        ends = np.cumsum([len(raw[n]) for n in good]).astype("int64")
        group_stop = np.searchsorted(ends_a[stop_a - 1], ends, side="right")
        before = lambda totals: np.diff(np.append(0, totals)[group_stop], prepend=0)
        counts = np.zeros((len(pieces), 4), "int64")
        counts[good] = np.stack([before(each) for each in (stop_a, stop_b, np.arange(1, stop_a.size + 1), np.cumsum(size_a * size_b))], axis=1)
        starts = np.zeros(len(pieces), "int64")
        starts[good] = self.links.size + np.cumsum(counts[good, 3]) - counts[good, 3]
        self.starts = np.append(self.starts, starts)
        self.counts = np.concatenate([self.counts, counts])
        self.links = np.concatenate([self.links, links])
        names_a, names_b = list(map(str, a.tolist())), list(map(str, b.tolist()))
        shown = [
            f"{','.join(names_a[i:m])}|{','.join(names_b[j:n])}"
            for i, m, j, n in zip(from_a.tolist(), stop_a.tolist(), from_b.tolist(), stop_b.tolist())
        ]
        groups: list[str | None] = [None] * len(pieces)
        start = 0
        for n, stop in zip(good, group_stop.tolist()):
            groups[n] = ";".join(shown[start:stop])
            start = stop
        self.groups += groups

    def measure(self, texts: list[str]) -> dict[str, pa.Array]:
        """Counts, digest of groups and linked pairs of each text; counts its pairs' documents."""
        cut = [PIECE.findall(f" {text}") if text else [] for text in texts]
        if missing := list(dict.fromkeys(piece for pieces in cut for piece in pieces if piece not in self.pieces)):
            self.add(missing)
        lengths = np.array([len(pieces) for pieces in cut], "int64")
        piece = np.fromiter(map(self.pieces.__getitem__, chain.from_iterable(cut)), "int64", lengths.sum())
        owner = np.repeat(np.arange(len(texts)), lengths)
        lossy = np.zeros(len(texts), bool)
        lossy[owner[self.counts[piece, 0] == 0]] = True
        names = piece.tolist()
        stops = np.cumsum(lengths).tolist()
        digests = [
            "" if bad or start == stop else sha256(";".join(map(self.groups.__getitem__, names[start:stop])).encode()).hexdigest()
            for bad, start, stop in zip(lossy.tolist(), [0, *stops], stops)
        ]
        piece, owner = piece[~lossy[owner]], owner[~lossy[owner]]
        counts = np.zeros((len(texts), 4), "int64")
        np.add.at(counts, owner, self.counts[piece])
        sizes = self.counts[piece, 3]
        linked, times = np.unique(np.repeat(owner, sizes) << 32 | self.links[spread(self.starts[piece], sizes)], return_counts=True)
        pairs = linked & 0xFFFFFFFF
        seen = np.bincount(pairs, minlength=len(self.pairs))
        seen[: self.documents.size] += self.documents
        self.documents = seen
        bounds = pa.array(np.searchsorted(linked >> 32, np.arange(len(texts) + 1)).astype("int32"))
        return {
            **{name: pa.array(counts[:, n]) for n, name in enumerate(COUNTS)},
            "groups_sha256": pa.array(digests),
            "_pairs": pa.ListArray.from_arrays(bounds, pa.array(pairs.astype("int32"))),
            "_times": pa.ListArray.from_arrays(bounds, pa.array(times.astype("int32"))),
        }


def _measured(docs: DataFrame, byte_file: str, piece_file: str, block_chars: int) -> DataFrame:
    """Documents with the pairs they link, and a row for each block with all of its pairs."""
    kept = [StructField(field.name, field.dataType) for field in docs.drop("_text").schema]
    counts = ", ".join(f"{name} long" for name in COUNTS)
    schema = StructType([*kept, *StructType.fromDDL(f"{counts}, groups_sha256 string, {BLOCK_COLUMNS}")])

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabularies = load_vocabularies(byte_file, piece_file)
        block, number, target = Block(vocabularies), 0, None

        def rows(columns: dict[str, pa.Array], count: int) -> pa.RecordBatch:
            columns["_block"] = pa.array([f"{TaskContext.get().partitionId()}-{number}"] * count)
            arrays = [columns[field.name].cast(field.type) if field.name in columns else pa.nulls(count, field.type) for field in target]
            return pa.RecordBatch.from_arrays(arrays, schema=target)

        def closed() -> pa.RecordBatch:
            one = pa.array([0, len(block.pairs)], "int32")
            codes, documents = pa.array(list(block.pairs), "int64"), pa.array(block.documents)
            return rows({"_codes": pa.ListArray.from_arrays(one, codes), "_documents": pa.ListArray.from_arrays(one, documents)}, 1)

        for batch in batches:
            if target is None:
                own = [pa.field(field.name, field.type) for field in batch.schema if field.name != "_text"]
                longs, ints = pa.list_(pa.int64()), pa.list_(pa.int32())
                kinds = {"groups_sha256": pa.string(), "_block": pa.string(), "_pairs": ints, "_times": ints, "_codes": longs, "_documents": longs}
                target = pa.schema([*own, *((name, pa.int64()) for name in COUNTS), *kinds.items()])
            found = block.measure([text or "" for text in batch.column("_text").to_pylist()])
            yield rows({**dict(zip(batch.schema.names, batch.columns)), **found}, batch.num_rows)
            if block.chars > block_chars:
                yield closed()
                block, number = Block(vocabularies), number + 1
        if block.pairs:
            yield closed()

    return in_small_batches(docs).mapInArrow(measured, schema)


def _pair_counts(blocks: DataFrame) -> DataFrame:
    """Each block's pairs in their order, with corpus-wide counts: ``_block``, ``_documents``, ``_best``.

    A block's pairs are bounded by its size, so one row can hold their counts.
    """
    pairs = blocks.select("_block", F.posexplode(F.arrays_zip("_codes", "_documents")).alias("at", "pair"))
    pairs = pairs.select("_block", "at", F.col("pair._codes").alias("code"), F.col("pair._documents").alias("documents"))
    counts = pairs.groupBy("code").agg(F.sum("documents").alias("documents")).withColumn("a", F.shiftright("code", ID_BITS))
    highest = counts.groupBy("a").agg(F.max("documents").alias("highest"))
    judged = counts.join(highest, "a").select("code", "documents", (F.col("documents") == F.col("highest")).alias("best"))
    ordered = F.array_sort(F.collect_list(F.struct("at", "documents", "best")))
    back = pairs.select("_block", "at", "code").join(judged, "code").groupBy("_block").agg(ordered.alias("pairs"))
    return back.select("_block", F.col("pairs.documents").alias("_documents"), F.col("pairs.best").alias("_best"))


def align_tokens(
    docs: DataFrame,
    byte_file: str,
    piece_file: str,
    keep: list[str] | None = None,
    text: str = "text",
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """The columns ``keep`` (all but the text if not given) and how the tokens of each text align.

    ``byte_file`` is a byte-level vocabulary of the tokenizers library, applied to a space and the text;
    ``piece_file`` one of sentencepiece, which adds the space itself.  Both are paths that every
    executor can open.  Special tokens are plain text.

    Added are the numbers of tokens (``n_a``, ``n_b``), groups and links (pairs of tokens in one
    group); ``n_best``, the links whose pair is in as many documents as any pair of its first token;
    ``count_sum``, the documents of its pair summed over all links; and ``groups_sha256``, the digest
    of the groups as ``a1,a2|b1;a3|b2``.  NULL and empty texts, and texts that one vocabulary changes,
    have no tokens: zeros and an empty digest.  Columns of ``docs`` with names of added ones are left out.
    """
    added = {*COUNTS, "groups_sha256", "n_best", "count_sum", text}
    keep = [c for c in (docs.columns if keep is None else keep) if c not in added]
    rows = docs.select(F.struct(F.lit(0).alias("_row"), *[F.col(f"`{c}`") for c in keep]).alias("_rest"), F.col(text).alias("_text"))
    measured = materialize(_measured(rows, byte_file, piece_file, block_chars), "token-links")
    counts = _pair_counts(measured.where("_codes IS NOT NULL")).withColumn("_first", F.lit(0))
    texts = measured.where("_codes IS NULL").drop("_codes", "_documents").withColumn("_first", F.lit(1))
    both = texts.unionByName(counts, allowMissingColumns=True).repartition("_block").sortWithinPartitions("_block", "_first")
    schema = texts.drop("_block", "_pairs", "_times", "_first").schema.add("n_best", "long").add("count_sum", "long")

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = best = np.zeros(0, "int64")
        for batch in batches:
            table = {name: batch.column(name) for name in batch.schema.names}
            first = table["_first"].to_numpy(zero_copy_only=False)
            heads = [*np.flatnonzero(first == 0).tolist(), batch.num_rows]
            for start, stop in zip([-1, *heads[:-1]], heads):
                if start >= 0:
                    documents = table["_documents"][start].values.to_numpy()
                    best = table["_best"][start].values.to_numpy(zero_copy_only=False)
                part = {name: column.slice(start + 1, stop - start - 1) for name, column in table.items()}
                if not len(part["_first"]):
                    continue
                pairs, times = (part[name].flatten().to_numpy() for name in ("_pairs", "_times"))
                bounds = np.append(0, np.cumsum(part["_pairs"].value_lengths().to_numpy()))
                total = lambda values: pa.array(np.diff(np.append(0, np.cumsum(values))[bounds]).astype("int64"))
                kept = [part[name] for name in schema.names[:-2]]
                yield pa.RecordBatch.from_arrays([*kept, total(times * best[pairs]), total(times * documents[pairs])], names=schema.names)

    done = both.mapInArrow(summed, schema)
    return done.select(*[F.col(f"_rest.`{c}`").alias(c) for c in keep], *COUNTS, "n_best", "count_sum", "groups_sha256")
