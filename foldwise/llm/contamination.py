"""Benchmark passages in training documents, found with an FM-index per shard of documents.

Phrases are the windows of 13 consecutive words of the benchmark items (an item with fewer words is
one phrase). A shard's words are numbered by the phrases' vocabulary; only stretches of known words
at least as long as the shortest phrase can hold one, so only they are indexed. All phrases are then
matched from their last word backwards at once: each word narrows a range of the sorted suffixes by
two rank queries on a wavelet tree. Matches are located over sampled suffix positions and merged to
spans that can be removed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.sources.tables import read_table

WINDOW_WORDS = 13
# A document is contaminated when at least one in this many of its words is hit.
CLEAN_SHARE = 20
# Words of the documents in one index, and benchmark words searched for at a time.
SHARD_WORDS = 2_000_000
PHRASE_WORDS = 4_000_000
# Every SAMPLE-th text position keeps its place in the index.
SAMPLE = 8

# ASCII letters in lower case, digits and all bytes of other characters stay; the rest separates.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words: runs of ASCII letters, digits and non-ASCII characters."""
    return (text or "").encode().translate(_WORD_BYTES).split()


class FmIndex:
    """Suffixes of stretches of symbols 1, 2, ... that are separated by 0, which never matches.

    The last column of the sorted suffixes is kept as a wavelet tree, laid out level by level.
    """

    def __init__(self, text: np.ndarray):
        n = len(text)
        separators = text == 0
        # Each separator sorts by its own position, so comparisons end with the stretch.
        rank = np.where(separators, np.cumsum(separators) - 1, text.astype(np.int64) + separators.sum())
        width, longest = 1, int(np.diff(np.flatnonzero(separators), prepend=-1).max(initial=1))
        order = np.argsort(rank, kind="stable")
        while True:
            sorted_rank = rank[order]
            dense = np.empty(n, np.int64)
            dense[order] = np.cumsum(np.append(0, sorted_rank[1:] != sorted_rank[:-1]))
            if width >= longest or dense.max(initial=0) == n - 1:
                break
            after = np.append(dense[width:], np.zeros(min(width, n), np.int64))[:n]
            rank = dense * (n + 1) + np.where(separators, 0, after)
            order = np.argsort(rank, kind="stable")
            width *= 2
        self.n = n
        before = np.append(text[-1:], text[:-1])[order]  # the symbol before each suffix
        self.first = np.searchsorted(text[order], np.arange(int(text.max(initial=0)) + 2))
        starts = np.append(True, separators[:-1])
        self.sampled = ((np.arange(n) % SAMPLE == 0) | starts)[order]
        self.place = order[self.sampled]
        self.samples_before = np.append(0, np.cumsum(self.sampled))
        self.levels = []
        for bit in range(max(1, int(text.max(initial=0)).bit_length()) - 1, -1, -1):
            ones = (before >> bit & 1).astype(bool)
            self.levels.append((bit, ones, np.append(0, np.cumsum(ones)), n - int(ones.sum())))
            before = np.concatenate([before[~ones], before[ones]])

    def _rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol stands before position ``at`` of the last column."""
        start = np.zeros_like(at)
        for bit, _, ones, zeros in self.levels:
            one = (symbol >> bit & 1).astype(bool)
            at = np.where(one, zeros + ones[at], at - ones[at])
            start = np.where(one, zeros + ones[start], start - ones[start])
        return at - start

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that begin with each phrase (a row of symbols)."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), self.n, np.int64)
        live = np.arange(len(phrases))
        for symbol in phrases.T[::-1]:
            symbol = symbol[live]
            known = symbol < len(self.first) - 1
            live, symbol = live[known], symbol[known]
            a = self.first[symbol] + self._rank(symbol, low[live])
            b = self.first[symbol] + self._rank(symbol, high[live])
            low[live], high[live] = a, b
            live = live[a < b]
        found = np.zeros(len(phrases), bool)
        found[live] = True
        return np.where(found, low, 0), np.where(found, high, 0)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes: step to the suffix one symbol earlier until one is sampled."""
        steps = np.zeros(len(rows), np.int64)
        rows = rows.copy()
        walking = np.flatnonzero(~self.sampled[rows])
        while len(walking):
            at, symbol = rows[walking], np.zeros(len(walking), np.int64)
            start = np.zeros_like(at)
            for bit, one_at, ones, zeros in self.levels:
                one = one_at[at]
                symbol |= one.astype(np.int64) << bit
                at = np.where(one, zeros + ones[at], at - ones[at])
                start = np.where(one, zeros + ones[start], start - ones[start])
            rows[walking] = self.first[symbol] + at - start
            steps[walking] += 1
            walking = walking[~self.sampled[rows[walking]]]
        return self.place[self.samples_before[rows]] + steps


class Phrases:
    """Distinct phrases of some benchmark items, by length, with the items each belongs to."""

    def __init__(self, items: Iterable[tuple[str, list[bytes]]], window: int):
        self.vocabulary: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = {}
        for item, words in items:
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words]
            for i in range(max(1, len(ids) - window + 1) if ids else 0):
                owners.setdefault(tuple(ids[i:i + window]), set()).add(item)
        self.by_length: dict[int, tuple[np.ndarray, list[list[str]]]] = {}
        for n in sorted({len(p) for p in owners}):
            own = [p for p in owners if len(p) == n]
            self.by_length[n] = np.array(own, np.int64), [sorted(owners[p]) for p in own]

    def mark(self, words: list[bytes], doc_of: np.ndarray, hit: np.ndarray, items: list[set[str]]) -> None:
        """Sets ``hit`` for the words inside any phrase and adds the items found to their documents.
        ``doc_of`` has the document of each word."""
        if not self.by_length or not words:
            return
        number = self.vocabulary.get
        ids = np.fromiter((number(w, 0) for w in words), np.int64, len(words))
        ends = np.append((ids[1:] == 0) | (ids[:-1] == 0) | (doc_of[1:] != doc_of[:-1]), True)
        stretch = np.append(0, np.cumsum(ends)[:-1])
        sizes = np.bincount(stretch)
        keep = (ids > 0) & (sizes[stretch] >= min(self.by_length))
        place = np.flatnonzero(keep)
        if not len(place):
            return
        new = np.flatnonzero(np.diff(stretch[place])) + 1
        text = np.append(np.insert(ids[place], new, 0), 0)
        place = np.append(np.insert(place, new, -1), -1)
        index = FmIndex(text)
        for length, (phrases, owners) in self.by_length.items():
            low, high = index.search(phrases)
            count = high - low
            which = np.repeat(np.arange(len(phrases)), count)
            if not len(which):
                continue
            rows = np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count) + low[which]
            start = place[index.locate(rows)]
            change = np.bincount(start, minlength=len(hit) + 1) - np.bincount(start + length, minlength=len(hit) + 1)
            hit |= np.cumsum(change)[:len(hit)] > 0
            for doc, phrase in np.unique(np.stack([doc_of[start], which], 1), axis=0).tolist():
                items[doc].update(owners[phrase])


def _phrase_blocks(benchmark: DataFrame, window: int) -> Iterator[Phrases]:
    """The benchmark in blocks of at most PHRASE_WORDS words (or one item)."""
    held, size = [], 0
    for item, text in benchmark.toLocalIterator():
        held.append((item, words_of(text)))
        size += len(held[-1][1])
        if size >= PHRASE_WORDS:
            yield Phrases(held, window)
            held, size = [], 0
    if held:
        yield Phrases(held, window)


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW_WORDS,
) -> DataFrame:
    """``docs`` with one more column, ``passages``: a struct of n_words, n_hit, item_ids (strings in
    order) and spans (start and end word of each hit stretch, end not included).

    Null and empty texts have no words. Items without words or without an id are skipped, and equal
    items count once. The benchmark is the query set: it is broadcast in blocks of bounded size,
    and each task matches all blocks against its own documents, so documents are never shuffled.
    A column of ``docs`` that is called passages is replaced.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_id).cast("string"), F.col(item_text)).where(F.col(item_id).isNotNull())
    blocks = [spark.sparkContext.broadcast(b) for b in _phrase_blocks(items, window)]
    docs = docs.drop("passages")
    names = [*docs.columns, "passages"]
    found_type = "struct<n_words:bigint,n_hit:bigint,item_ids:array<string>,spans:array<struct<start:bigint,end:bigint>>>"
    arrow_type = pa.struct([
        ("n_words", pa.int64()), ("n_hit", pa.int64()), ("item_ids", pa.list_(pa.string())),
        ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
    ])

    def shard(texts: list[list[bytes]]) -> list[dict]:
        sizes = np.array([len(t) for t in texts], np.int64)
        doc_of = np.repeat(np.arange(len(texts)), sizes)
        words = [w for t in texts for w in t]
        hit, found = np.zeros(len(words), bool), [set() for _ in texts]
        for block in blocks:
            block.value.mark(words, doc_of, hit, found)
        first = np.cumsum(sizes) - sizes
        out = []
        for i, (n, at) in enumerate(zip(sizes.tolist(), first.tolist(), strict=True)):
            spans = []
            if found[i]:
                edges = np.flatnonzero(np.diff(np.concatenate([[0], hit[at:at + n].view(np.int8), [0]])))
                spans = [{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()]
            out.append({"n_words": n, "n_hit": sum(s["end"] - s["start"] for s in spans),
                        "item_ids": sorted(found[i]), "spans": spans})
        return out

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column, at, texts, size = batch.column(batch.num_columns - 1), 0, [], 0
            for i, value in enumerate(column):
                texts.append(words_of(value.as_py()))
                size += len(texts[-1])
                if size >= SHARD_WORDS or i == batch.num_rows - 1:
                    part = batch.slice(at, len(texts))
                    yield pa.RecordBatch.from_arrays(
                        [*part.columns[:-1], pa.array(shard(texts), arrow_type)], names=names
                    )
                    at, texts, size = i + 1, [], 0

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.select("*", F.col(text).alias("passages")).mapInArrow(run, f"{schema}, passages {found_type}")


def is_contaminated(passages: str = "passages"):
    """Whether benchmark passages make up at least a twentieth of a document's words."""
    n_hit, n_words = F.col(f"{passages}.n_hit"), F.col(f"{passages}.n_words")
    return (n_hit > 0) & (CLEAN_SHARE * n_hit >= n_words)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document stands in the benchmark, and in which items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_passages(docs.select("doc_id", "text"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "passages.n_words", "passages.n_hit",
        F.size("passages.item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("passages.item_ids", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )
