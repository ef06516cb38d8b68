"""Nearest neighbours by inner product over randomly rotated one-bit codes.

A vector is rotated and kept as the signs of its components, with its norm and one correction
scalar: the overlap of the rotated unit vector with its own code. From the packed bits and these
scalars follows an unbiased estimate of the inner product with any query, and a bound on its
error. Only vectors whose upper bound reaches the best exact scores so far are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldwise.llm.tables import stored
from foldwise.sources.tables import read_table

TOP_K = 20
# Error bound in standard deviations of the estimate; about one neighbour in 100 falls outside.
BOUND = 2.5
# Bits of a quantised query component.
QUERY_BITS = 4
ROWS_PER_BLOCK = 8192
QUERIES_PER_BLOCK = 16384
# Queries estimated at a time against a block.
_QUERIES_PER_STEP = 64


def rotation(dim: int, seed: int = 7) -> np.ndarray:
    """A random orthogonal matrix, the same for every task."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((dim, dim)))
    return q * np.sign(np.diag(r))


def _words(bits: np.ndarray) -> np.ndarray:
    """Rows of 0/1 packed into 64-bit words."""
    packed = np.packbits(bits, axis=1, bitorder="little")
    return np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64)


class Codes:
    """One-bit codes of a block of vectors and the estimates they give."""

    def __init__(self, vectors: np.ndarray, turn: np.ndarray):
        self.norms = np.linalg.norm(vectors, axis=1)
        turned = vectors @ turn / self.norms[:, None]
        self.dim = vectors.shape[1]
        self.words = _words(turned > 0)
        self.ones = np.bitwise_count(self.words).sum(1, dtype=np.int64)
        self.overlap = np.abs(turned).sum(1) / np.sqrt(self.dim)
        off = np.sqrt(np.maximum(0, 1 - self.overlap**2)) / self.overlap
        self.error = (self.norms * off / np.sqrt(max(1, self.dim - 1))).astype(np.float32)
        self.scale = (self.norms / (self.overlap * np.sqrt(self.dim))).astype(np.float32)

    def estimate(self, queries: np.ndarray) -> np.ndarray:
        """Inner products with rotated unit ``queries``, one row for each."""
        low = queries.min(1, keepdims=True)
        step = np.maximum(queries.max(1, keepdims=True) - low, 1e-12) / ((1 << QUERY_BITS) - 1)
        levels = np.rint((queries - low) / step).astype(np.uint8)
        total = np.zeros((len(queries), len(self.words)), np.int32)
        for b in range(QUERY_BITS):
            plane = _words(levels >> b & 1)
            for w in range(plane.shape[1]):
                total += np.bitwise_count(plane[:, w, None] & self.words[None, :, w]).astype(np.int32) << b
        kept = total * step.astype(np.float32) + self.ones.astype(np.float32) * low.astype(np.float32)
        return (2 * kept - queries.sum(1, keepdims=True).astype(np.float32)) * self.scale


def search_block(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int, bound: float = BOUND
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query id, vector id, exact score) of each query's k best vectors with different ids in a block."""
    turn = rotation(vectors.shape[1])
    codes = Codes(vectors, turn)
    norms = np.linalg.norm(queries, axis=1)
    turned = queries @ turn / norms[:, None]
    _, first, number = np.unique(ids, return_index=True, return_inverse=True)
    seen = min(len(first), 2 * k + 1)
    out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for at in range(0, len(queries), _QUERIES_PER_STEP):
        part = slice(at, at + _QUERIES_PER_STEP)
        q, q_ids = queries[part], query_ids[part]
        guess = codes.estimate(turned[part])
        # One row of each id, so that k scores belong to k different ids.
        top = first[np.argpartition(guess[:, first], len(first) - seen, axis=1)[:, len(first) - seen:]]
        score = np.einsum("qd,qkd->qk", q, vectors[top])
        score[ids[top] == q_ids[:, None]] = -np.inf
        reach = np.sort(score, axis=1)[:, -k] if seen >= k else np.full(len(q), -np.inf)
        upper = guess + np.float32(bound) * codes.error
        upper[np.arange(len(q))[:, None], top] = np.inf
        row, col = np.nonzero(upper >= (reach / norms[part])[:, None])
        other = ids[col] != q_ids[row]
        row, col = row[other], col[other]
        score = np.einsum("nd,nd->n", q[row], vectors[col])
        order = np.lexsort((ids[col], -score, row))
        if len(first) < len(ids):
            _, best = np.unique(row[order] * len(first) + number[col[order]], return_index=True)
            order = order[np.sort(best)]
        row, col, score = row[order], col[order], score[order]
        rank = np.arange(len(row)) - np.searchsorted(row, row)
        best = rank < k
        out.append((q_ids[row[best]], ids[col[best]], score[best]))
    return tuple(np.concatenate(x) for x in zip(*out, strict=True))


def _blocks(vectors: DataFrame, size: int) -> DataFrame:
    """Rows of up to ``size`` vectors: ids and values, packed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, size):
                part = batch.slice(at, size)
                values = part.column(1).flatten().to_numpy(zero_copy_only=False).astype("<f8")
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part.column(0).to_numpy().astype("<i8").tobytes()]), pa.array([values.tobytes()])],
                    names=["ids", "vectors"],
                )

    return vectors.mapInArrow(run, "ids binary, vectors binary")


def nearest(
    vectors: DataFrame,
    queries: DataFrame,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    k: int = TOP_K,
) -> DataFrame:
    """query_id, rank, vec_id, score: the k vectors with the largest inner product for each query,
    nearest first, ties to the smaller id; a query's own id is left out.

    Vectors that are null, zero, or hold null or non-finite components take no part, nor do those
    of another length than most. Rows with one id count as one, at their best score. Queries are
    joined to the vectors in blocks, so no task holds more than one block of each.
    """

    def usable(df: DataFrame) -> DataFrame:
        v = F.col("embedding")
        fine = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return df.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).alias("embedding")).where(
            F.col("vec_id").isNotNull() & v.isNotNull() & fine & F.exists(v, lambda x: x != 0)
        )

    rows = usable(vectors)
    usual = rows.groupBy(F.size("embedding").alias("dim")).count().orderBy(F.desc("count"), "dim").first()
    dim = usual.dim if usual else 1
    of_dim = F.size("embedding") == dim
    asked = stored(
        _blocks(usable(queries).where(of_dim), QUERIES_PER_BLOCK).select(
            F.monotonically_increasing_id().alias("block"), F.col("ids").alias("query_ids"), F.col("vectors").alias("queries")
        ),
        "query_blocks",
    )
    numbers = [r.block for r in asked.select("block").collect()]  # one number for 16,384 queries
    pairs = _blocks(rows.where(of_dim), ROWS_PER_BLOCK).withColumn(
        "block", F.explode(F.array(*map(F.lit, numbers)).cast("array<long>"))
    ).join(asked, "block")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ids, values, q_ids, q = (np.frombuffer(c[i].as_buffer(), t) for c, t in zip(batch.columns, ("<i8", "<f8") * 2, strict=True))
                found = search_block(q_ids, q.reshape(-1, dim), ids, values.reshape(-1, dim), k)
                yield pa.RecordBatch.from_arrays(list(map(pa.array, found)), names=["query_id", "vec_id", "score"])

    found = pairs.select("ids", "vectors", "query_ids", "queries").mapInArrow(run, "query_id long, vec_id long, score double")
    best = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every embedding whose id is divisible by 20."""
    table = read_table(spark, data_dir, "embeddings")
    return nearest(table, table.where(F.col("vec_id") % 20 == 0))
