"""Which tokens of one tokenizer stand for which tokens of another, counted over a whole collection.

Both tokenizers cut the same bytes. Where a token of each ends at the same byte, the two are linked, and
the text between two such places is a group: so many tokens of one for so many of the other.

Every text is encoded once and its ids are written. A first pass over them counts the links of every
task. The different pairs get places in a dense vector through a minimal perfect hash, the tasks'
counts become such vectors, and these are summed in a tree. A second pass aligns each text again and
looks its links up in the sum.

How many pairs there can be depends on the vocabularies alone: where two tokens end together, the bytes
of one end with those of the other, so a token has at most one partner for each of its suffixes, or is
such a suffix itself. The pairs are therefore few enough to be sent to every task, whatever the input.
"""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm.tables import stored
from foldwise.sources.tables import read_table

BYTE_RANKS = "byte_bpe_50k.tiktoken"  # the byte-level vocabulary as one line of token and id each
PIECE_BPE = "piece_bpe_32k.model"
# How texts are cut before the byte-level merges: endings after an apostrophe, letters, digits and
# marks with one space before them, and white space.
CUTS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Count vectors that one task sums.
FAN_IN = 16
# Bytes of results handed back to Spark at a time.
_BYTES_PER_BATCH = 16 << 20
_SPACE = "\u2581"


@dataclass
class Tokenizers:
    """Both tokenizers' files: the ranks of a byte-level vocabulary, and a sentencepiece model that
    puts a space before each text; the byte-level tokenizer is given that space too."""

    ranks: bytes
    pieces_model: bytes

    @classmethod
    def read(cls, folder: str | None = None) -> Tokenizers:
        """From ``folder``, which defaults to TOKENIZER_DIR."""
        folder = folder or os.environ["TOKENIZER_DIR"]
        files = []
        for name in (BYTE_RANKS, PIECE_BPE):
            with open(os.path.join(folder, name), "rb") as f:
                files.append(f.read())
        return cls(*files)

    @functools.cached_property
    def _a(self):
        import tiktoken

        ranks = {base64.b64decode(token): int(i) for token, i in map(bytes.split, self.ranks.splitlines())}
        return tiktoken.Encoding("bytes", pat_str=CUTS, mergeable_ranks=ranks, special_tokens={})

    @functools.cached_property
    def _b(self):
        import sentencepiece

        return sentencepiece.SentencePieceProcessor(model_proto=self.pieces_model)

    @functools.cached_property
    def token_bytes(self) -> tuple[list[bytes], list[bytes]]:
        """The bytes of every token, by id."""
        pieces = map(self._b.id_to_piece, range(self._b.get_piece_size()))
        return [self._a.decode_single_token_bytes(i) for i in range(self._a.n_vocab)], [
            bytes([int(p[3:-1], 16)]) if self._b.is_byte(i) else p.replace(_SPACE, " ").encode() for i, p in enumerate(pieces)
        ]

    def encode(self, text: str | None) -> tuple[bytes, bytes] | None:
        """The ids of both, packed as little-endian unsigned 16-bit numbers, or None without a text or
        where the tokens do not spell it. Strings of special tokens count as plain text."""
        if not text:
            return None
        spaced = (" " + text).encode()
        ids = self._a.encode_ordinary(" " + text), self._b.encode(text)
        for own, known in zip(ids, self.token_bytes, strict=True):
            if b"".join(map(known.__getitem__, own)) != spaced:
                return None
        return np.array(ids[0], "<u2").tobytes(), np.array(ids[1], "<u2").tobytes()

@functools.lru_cache(maxsize=1)
def _in_worker(ranks: bytes, pieces_model: bytes) -> Tokenizers:
    return Tokenizers(ranks, pieces_model)


def encode_texts(docs: DataFrame, tokenizers: Tokenizers, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id and the packed ids of both tokenizers (a, b), written once; null where ``encode`` gives none."""
    files = docs.sparkSession.sparkContext.broadcast((tokenizers.ranks, tokenizers.pieces_model))
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _in_worker(*files.value)
        for batch in batches:
            a, b = zip(*(own.encode(t.as_py()) or (None, None) for t in batch.column(1)), strict=True)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(a, pa.binary()), pa.array(b, pa.binary())], names=["doc_id", "a", "b"]
            )

    kind = source.schema["doc_id"].dataType.simpleString()
    return stored(source.mapInArrow(run, f"doc_id {kind}, a binary, b binary"), "tokens_of_both")


class Aligner:
    """Finds the groups of a text from the byte lengths of its tokens."""

    def __init__(self, token_bytes: tuple[list[bytes], list[bytes]]):
        self._a_size, self._b_size = (np.array(list(map(len, known)), np.int64) for known in token_bytes)

    def groups(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The last a token and the last b token of every group."""
        a_ends, b_ends = np.cumsum(self._a_size[a]), np.cumsum(self._b_size[b])
        at = np.searchsorted(b_ends, a_ends)
        a_last = np.flatnonzero(b_ends[at] == a_ends)
        return a_last, at[a_last]

    @functools.cached_property
    def _written(self) -> np.ndarray:
        """Every a id with a comma, every a id with a bar, every b id with a comma and with a semicolon."""
        sizes = (len(self._a_size), ","), (len(self._a_size), "|"), (len(self._b_size), ","), (len(self._b_size), ";")
        return np.array([f"{i}{mark}" for n, mark in sizes for i in range(n)], object)

    def text(self, a: np.ndarray, b: np.ndarray, a_last: np.ndarray, b_last: np.ndarray) -> str:
        """The groups as a1,a2|b1 with semicolons between them."""
        order = np.concatenate([np.searchsorted(a_last, np.arange(len(a))) * 2, np.searchsorted(b_last, np.arange(len(b))) * 2 + 1])
        known = np.concatenate([a.astype(np.int64), b.astype(np.int64) + 2 * len(self._a_size)])
        known[a_last] += len(self._a_size)
        known[len(a) + b_last] += len(self._b_size)
        return "".join(self._written[known[np.argsort(order, kind="stable")]].tolist())[:-1]


def _unpacked(batch: pa.RecordBatch, first: int) -> Iterator[tuple[np.ndarray, np.ndarray] | None]:
    for a, b in zip(batch.column(first), batch.column(first + 1), strict=True):
        yield (np.frombuffer(a.as_py(), "<u2"), np.frombuffer(b.as_py(), "<u2")) if a.is_valid else None


def _pairs(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return a.astype(np.int64) << 32 | b


class PerfectHash:
    """Gives each of n different numbers its own place from 0 to n - 1, and -1 to all others.

    On every level the numbers left are hashed to bits, and those alone on their bit stay there; a
    number's place is how many bits are set before its own. ``keys`` verifies a place."""

    def __init__(self, keys: np.ndarray):
        self._levels, placed, left = [], 0, keys.astype(np.uint64)
        while len(left):
            size = 64 * (len(left) // 32 + 1)
            at = self._hash(left, len(self._levels), size)
            alone = np.bincount(at, minlength=size) == 1
            bits = np.packbits(alone, bitorder="little").view("<u8")
            before = placed + np.cumsum(np.bitwise_count(bits), dtype=np.int64) - np.bitwise_count(bits)
            self._levels.append((size, bits, before))
            placed += int(alone.sum())
            left = left[~alone[at]]
        self.keys = np.zeros(len(keys), np.int64)
        self.keys[self._places(keys)] = keys

    @staticmethod
    def _hash(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        x = keys + np.uint64(0x9E3779B97F4A7C15 * (level + 1) % (1 << 64))
        for factor in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
            x = (x ^ (x >> np.uint64(29))) * np.uint64(factor)
        return ((x ^ (x >> np.uint64(32))) % np.uint64(size)).astype(np.int64)

    def _places(self, keys: np.ndarray) -> np.ndarray:
        places, left = np.full(len(keys), -1), np.arange(len(keys))
        for level, (size, bits, before) in enumerate(self._levels):
            at = self._hash(keys[left].astype(np.uint64), level, size)
            word, bit = bits[at >> 6], (at & 63).astype(np.uint64)
            here = (word >> bit & np.uint64(1)).astype(bool)
            lower = word & ((np.uint64(1) << bit) - np.uint64(1))
            places[left[here]] = (before[at >> 6] + np.bitwise_count(lower))[here]
            left = left[~here]
        return places

    def places(self, keys: np.ndarray) -> np.ndarray:
        places = self._places(keys)
        known = places >= 0
        known[known] = self.keys[places[known]] == keys[known]
        return np.where(known, places, -1)


def _summed_vectors(counts: DataFrame, places: PerfectHash) -> np.ndarray:
    """One count per place from all rows of (pair, links)."""
    shared = counts.sparkSession.sparkContext.broadcast(places)

    def dense(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(shared.value.keys), np.int64)
        for batch in batches:
            np.add.at(total, shared.value.places(batch.column(0).to_numpy()), batch.column(1).to_numpy())
        yield pa.RecordBatch.from_arrays(
            [pa.array([TaskContext.get().partitionId()]), pa.array([total.tobytes()])], names=["node", "vector"]
        )

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(v.as_py(), np.int64) for v in table["vector"])
        return pa.table({"node": table["node"][:1], "vector": [total.tobytes()]})

    vectors = counts.mapInArrow(dense, "node long, vector binary")
    width = counts.rdd.getNumPartitions()
    while width > 1:
        width = -(-width // FAN_IN)
        vectors = vectors.select(F.floor(F.col("node") / FAN_IN).alias("node"), "vector")
        vectors = vectors.groupBy("node").applyInArrow(add, "node long, vector binary")
    rows = vectors.collect()
    return np.frombuffer(rows[0].vector, np.int64) if rows else np.zeros(len(places.keys), np.int64)


@dataclass
class TokenLinks:
    """How often each pair of tokens is linked in the texts it was counted on."""

    token_bytes: tuple[list[bytes], list[bytes]]
    places: PerfectHash
    counts: np.ndarray

    def table(self, spark: SparkSession) -> DataFrame:
        """One row per linked pair: a, b (token ids) and links."""
        keys = self.places.keys
        return spark.createDataFrame(pa.table({"a": keys >> 32, "b": keys & 0xFFFFFFFF, "links": self.counts}))

    def align(self, tokens: DataFrame) -> DataFrame:
        """One row per row of ``encode_texts``: doc_id, its tokens in both tokenizers (n_a, n_b),
        n_groups, n_links, n_best (links to a b token whose most frequent partner, or one of several, is
        this a token), count_sum (over its links, how often the pair is linked in all texts) and groups.

        Texts without tokens have zeros and no groups. Links never counted have count 0 and are not best."""
        b_ids = self.places.keys & 0xFFFFFFFF
        best = np.zeros(len(self.token_bytes[1]), np.int64)
        np.maximum.at(best, b_ids, self.counts)
        known = self.token_bytes, self.places, np.append(self.counts, 0), best
        shared = tokens.sparkSession.sparkContext.broadcast(known)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            token_bytes, places, counts, best = shared.value
            aligner = Aligner(token_bytes)
            for batch in batches:
                first, size, rows = 0, 0, []
                for row, ids in enumerate(_unpacked(batch, 1), 1):
                    if ids is None:
                        rows.append((0, 0, 0, 0, 0, ""))
                    else:
                        a, b = ids
                        a_last, b_last = aligner.groups(a, b)
                        own = counts[places.places(_pairs(a[a_last], b[b_last]))]  # the last one, 0, without a place
                        n_best = int(((own > 0) & (own == best[b[b_last]])).sum())
                        rows.append((len(a), len(b), len(own), n_best, int(own.sum()), aligner.text(a, b, a_last, b_last)))
                    size += len(rows[-1][5])
                    if size >= _BYTES_PER_BATCH or row == len(batch):
                        n_a, n_b, n_links, n_best, count_sum, groups = map(list, zip(*rows, strict=True))
                        yield pa.RecordBatch.from_arrays(
                            [batch.column(0).slice(first, len(rows)),
                             *map(pa.array, (n_a, n_b, n_links, n_links, n_best, count_sum, groups))],
                            names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"],
                        )
                        first, size, rows = row, 0, []

        return tokens.select("doc_id", "a", "b").mapInArrow(
            run, f"doc_id {tokens.schema['doc_id'].dataType.simpleString()}, n_a long, n_b long, n_groups long,"
            " n_links long, n_best long, count_sum long, groups string"
        )


def count_links(tokens: DataFrame, tokenizers: Tokenizers) -> TokenLinks:
    """Counts the linked pairs of all rows of ``encode_texts``. Repeated rows count repeatedly; an empty
    table gives no pairs."""
    token_bytes = tokenizers.token_bytes
    shared = tokens.sparkSession.sparkContext.broadcast(token_bytes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, pairs, counts = Aligner(shared.value), np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            found = []
            for a, b in filter(None, _unpacked(batch, 0)):
                a_last, b_last = aligner.groups(a, b)
                found.append(_pairs(a[a_last], b[b_last]))
            if found:
                own, n = np.unique(np.concatenate(found), return_counts=True)
                pairs, at = np.unique(np.concatenate([pairs, own]), return_inverse=True)
                n = np.concatenate([counts, n])
                counts = np.zeros(len(pairs), np.int64)
                np.add.at(counts, at, n)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], names=["pair", "links"])

    counts = stored(tokens.select("a", "b").mapInArrow(run, "pair long, links long"), "token_links")
    places = PerfectHash(counts.select("pair").distinct().toArrow()["pair"].to_numpy())
    return TokenLinks(token_bytes, places, _summed_vectors(counts, places))


def aligned_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The alignment figures of every document with a checksum of its groups."""
    tokenizers = Tokenizers.read(tokenizer_dir)
    tokens = encode_texts(read_table(spark, data_dir, "documents"), tokenizers)
    found = count_links(tokens, tokenizers).align(tokens)
    checksum = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return found.select("*", checksum.alias("groups_sha256")).drop("groups")
