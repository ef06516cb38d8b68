"""Near copies of documents: 64-bit SimHash fingerprints linked by covering hashing.

Every fingerprint is looked up in 2 ** (r + 1) - 1 tables, each keyed by the bits that one mask
keeps. The masks come from the dual of a linear code: whichever r bits two fingerprints differ
in, some mask keeps none of them, so every pair within r bits meets in a table. Nothing is left to
chance, unlike with random bit samples.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm.tables import stored
from foldwise.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_BITS_APART = 4
_SEED = 42
# Shingles whose bits are counted at a time.
_STEP = 1 << 16


def simhash(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The bits set in over half of the text's shingle hashes; 0 for a text without words."""
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1)
    last = ends[min(words, len(tokens)) - 1:] - 1
    first = np.append(0, ends)[:len(last)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], _SEED) for a, b in zip(first.tolist(), last.tolist(), strict=True)], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _STEP):
        bits = np.unpackbits(hashes[at:at + _STEP].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def covering_masks(radius: int, bits: int = 64) -> list[int]:
    """Masks of which at least one avoids any given ``radius`` bit positions.

    Each position has a nonzero vector of radius + 1 bits; a mask belongs to a nonzero vector v
    and keeps the positions whose vector has an odd overlap with v. ``radius`` vectors never span
    the whole space, so some v is orthogonal to all of them.
    """
    n = (1 << (radius + 1)) - 1
    return [sum(1 << i for i in range(bits) if ((1 + i % n) & v).bit_count() & 1) for v in range(1, n + 1)]


def bucket_links(prints: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray]]:
    """Links that join exactly the fingerprints of a bucket which are connected in it, at most one
    for each: every reached fingerprint is compared with those not reached yet."""
    left = prints
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            near = np.bitwise_count(left ^ at) <= radius
            if near.any():
                found, left = left[near], left[~near]
                yield int(at), found
                reached.extend(found)


def fingerprints(docs: DataFrame, doc_id: str, text: str, words: int) -> DataFrame:
    """doc_id, text_hash and fingerprint (the 64 bits as a signed long) of every row."""
    source = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([simhash(t.as_py(), words) for t in batch.column(2)], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(prints.view(np.int64))],
                names=["doc_id", "text_hash", "fingerprint"],
            )

    id_type = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(run, f"doc_id {id_type}, text_hash long, fingerprint long")


def fingerprint_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) between different fingerprints that connect exactly those within ``radius``
    bits, directly or over others. ``prints`` has each fingerprint once."""
    masks = [m - (1 << 64) if m >> 63 else m for m in covering_masks(radius)]
    keys = F.array(*[
        F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("kept"))
        for i, m in enumerate(masks)
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((3, 0), np.int64)
        for batch in batches:
            rows = np.concatenate([held, np.stack([c.to_numpy().astype(np.int64) for c in batch.columns])], axis=1)
            new = np.flatnonzero((rows[:2, 1:] != rows[:2, :-1]).any(0)) + 1
            last = int(new[-1]) if len(new) else 0
            yield from links(rows[2, :last], np.append(0, new))
            held = rows[:, last:]
        yield from links(held[2], np.array([0, held.shape[1]]))

    def links(values: np.ndarray, borders: np.ndarray) -> Iterator[pa.RecordBatch]:
        a, b = [], []
        for i in np.flatnonzero(np.diff(borders) > 1).tolist():
            for at, found in bucket_links(values[borders[i]:borders[i + 1]].view(np.uint64), radius):
                a.append(np.full(len(found), at, np.uint64))
                b.append(found)
        if a:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(x).view(np.int64)) for x in (a, b)], names=["a", "b"]
            )

    return (
        prints.select(F.explode(keys).alias("key"), "fingerprint")
        .select("key.*", "fingerprint")
        .repartition("mask", "kept")
        .sortWithinPartitions("mask", "kept")
        .mapInArrow(run, "a long, b long")
        .distinct()
    )


def connected(links: DataFrame) -> DataFrame:
    """node, root for every node of the links (a, b): root is the smallest node of its component.

    Alternates two star steps until nothing changes: each node first hands its larger neighbours to
    its smallest one, then its smaller ones. Every round is a few joins and grouped minima over the
    links; only a count and a checksum reach the driver.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        edges = stored(small.where("a != b").distinct(), "links")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now


def near_copy_groups(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    words: int = SHINGLE_WORDS,
    radius: int = MAX_BITS_APART,
) -> DataFrame:
    """doc_id, text_hash, fingerprint (signed long), component_id, the smallest id that can be reached
    over fingerprints at most ``radius`` bits apart, and root, for every row of ``docs``.

    root is one fingerprint of the group. It tells groups apart that have no id at all, whose
    component_id is null.

    Texts are split at ASCII white space with A-Z lower-cased; a text of fewer than ``words`` words
    is one shingle, and null or empty texts share the fingerprint 0, which links like any other.
    Equal fingerprints are one node from the start, so a group of exact copies costs one lookup.
    """
    prints = stored(fingerprints(docs, doc_id, text, words), "fingerprints")
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    roots = connected(fingerprint_links(nodes.select("fingerprint"), radius))
    rooted = nodes.join(roots, nodes.fingerprint == roots.node, "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    of_print = rooted.join(smallest, "root").select("fingerprint", "component_id", "root")
    return prints.join(of_print, "fingerprint").select("doc_id", "text_hash", "fingerprint", "component_id", "root")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and its group of near copies."""
    groups = near_copy_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
