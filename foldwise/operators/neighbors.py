"""Exact k-nearest-neighbour search and the vote rules built on it.

Spark has no exact kNN join, and a cross join would materialise every pair. ``knn_join``
instead hashes both sides into blocks and brings every (query block, train block) pair together
in one task. The task holds the queries, lets the training rows stream past and keeps the k
nearest of each query in NumPy; a window takes the k nearest over all blocks. Work stays
O(n m p) as exact search must, but as only the queries have to fit in a task, blocks are large and
each row is copied only a few times.

Both sides carry context columns (for instance an outer fold, or an outer and an inner
fold). Neighbours are only searched within the same context, which lets one job serve every
fold of a cross-validation. Ties in distance go to the smaller training id.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql import types as T

BLOCK_ROWS = 2048
# Contexts of more than one block are cut into up to four blocks a side, for enough tasks. Every row is
# copied once per block of the other side, so there are more only where a block would hold more than this
# many times as many queries, or training rows, or more feature values than a task should hold.
MIN_BLOCKS = 4
HELD_BLOCK = 32
STREAMED_BLOCK = 128
HELD_VALUES = 1 << 24
# Values of a matrix of differences held at a time, and of a distance matrix, which is read several times.
CHUNK_VALUES = 4_000_000
CACHED_VALUES = 1 << 18


def _squared_distances(Q: np.ndarray, X: np.ndarray, qi: np.ndarray, ti: np.ndarray) -> np.ndarray:
    """Of the rows ``qi`` of Q to the rows ``ti`` of X, from exact differences."""
    step = max(1, CHUNK_VALUES // max(1, Q.shape[1]))
    parts = [X[ti[s : s + step]] - Q[qi[s : s + step]] for s in range(0, len(qi), step)]
    return np.concatenate([(d**2).sum(axis=1) for d in parts]) if parts else np.zeros(0)


def _pack_fn(keys: list[str]):
    """Puts the rows of each batch that share all keys together: one row with their features, compressed, and
    the other columns as lists. A feature that repeats its values compresses well, so it is stored on its own."""

    def run(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            group = batch.select(keys).to_pandas().groupby(keys, dropna=False, sort=False).ngroup().to_numpy()
            order = np.argsort(group, kind="stable")
            starts = np.flatnonzero(np.diff(group[order], prepend=-1))
            ends = [*starts[1:].tolist(), batch.num_rows]
            X = batch["_f"].flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            packed = [pa.compress(np.ascontiguousarray(X[order[start:end]].T), "zstd", asbytes=True)
                      for start, end in zip(starts, ends, strict=True)]
            columns = {c: batch[c].take(pa.array(order[starts])) for c in keys}
            columns |= {"_f": pa.array(packed, pa.binary()), "_width": pa.array(np.full(len(starts), X.shape[1], np.int32))}
            offsets = pa.array([*starts.tolist(), batch.num_rows], pa.int32())
            for c in batch.schema.names:
                if c not in columns:
                    columns[c] = pa.ListArray.from_arrays(offsets, batch[c].take(pa.array(order)))
            yield pa.RecordBatch.from_pydict(columns)

    return run


def _matrices(part: pa.RecordBatch):
    """The features of each packed row, with the values of its other columns."""
    lists = [c for c in ("_id", "label", "_g") if c in part.schema.names]
    for i in range(part.num_rows):
        rest = {c: part[c][i].values for c in lists}
        width, n = part["_width"][i].as_py(), len(rest["_id"])
        values = pa.decompress(part["_f"][i].as_buffer(), 8 * width * n, "zstd")
        yield np.ascontiguousarray(np.frombuffer(values, np.float64).reshape(width, n).T), rest


class _Nearest:
    """The k nearest of the training rows seen so far, for each query of a block."""

    def __init__(self, held: list[pa.RecordBatch], k: int):
        found = [m for part in held for m in _matrices(part)]
        self.k, self.Q = k, np.concatenate([X for X, _ in found])
        self.ids = np.concatenate([rest["_id"].to_numpy() for _, rest in found])
        self.groups = pd.concat([rest["_g"].to_pandas() for _, rest in found]) if "_g" in held[0].schema.names else None
        self.norms = np.einsum("ij,ij->i", self.Q, self.Q)
        self.rows = np.column_stack([self.Q, np.ones(len(self.Q))])
        self.distance = np.full((len(self.Q), k), np.inf)
        self.train_id = np.zeros((len(self.Q), k), np.int64)
        self.place = np.full((len(self.Q), k), -1)  # among the training rows seen; -1: none yet
        self.labels: list[pa.Array] = []
        self.seen = 0

    def add(self, part: pa.RecordBatch) -> None:
        """Some thousand training rows at a time, as packed rows may hold few."""
        waiting, n = [], 0
        for found in _matrices(part):
            waiting.append(found)
            n += len(found[0])
            if n >= BLOCK_ROWS:
                self._add(waiting)
                waiting, n = [], 0
        if waiting:
            self._add(waiting)

    def _add(self, found: list[tuple[np.ndarray, dict[str, pa.Array]]]) -> None:
        X, k = np.concatenate([m for m, _ in found]), self.k
        tid = np.concatenate([rest["_id"].to_numpy() for _, rest in found])
        # The product with a row of these is the squared distance less the query's norm, and less what rounding
        # may have added.
        columns = np.vstack([-2.0 * X.T, np.einsum("ij,ij->i", X, X) * (1 - 1e-9)])
        if self.groups is not None:
            groups = pd.factorize(pd.concat([self.groups, *(rest["_g"].to_pandas() for _, rest in found)]), use_na_sentinel=False)[0]
            query_group, train_group = groups[: len(self.Q)], groups[len(self.Q) :]
        step, shortlist = max(1, CACHED_VALUES // len(X)), []
        for s in range(0, len(self.Q), step):
            at = slice(s, s + step)
            near = self.rows[at] @ columns
            if self.groups is not None:
                near[query_group[at, None] == train_group] = np.inf
            most = self.distance[at, -1] ** 2
            if len(X) > k and np.isinf(most).any():
                first = np.argpartition(near, k - 1, axis=1)[:, :k]
                rows = np.repeat(np.arange(len(first)), k)
                d2 = _squared_distances(self.Q[at], X, rows, first.ravel()).reshape(first.shape)
                d2[np.isinf(np.take_along_axis(near, first, axis=1))] = np.inf
                most = np.minimum(most, d2.max(axis=1))
            # The dot-product form can misorder near ties, so it only shortlists candidates;
            # their distances are then recomputed exactly from the differences.
            close = near <= (most * (1 + 1e-12) - self.norms[at] * (1 - 1e-9) + 1e-12)[:, None]
            if self.groups is not None:
                close &= near < np.inf
            shortlist.append(np.flatnonzero(close) + s * len(X))
            if s + step >= len(self.Q) or sum(map(len, shortlist)) > CACHED_VALUES:
                qi, ti = np.divmod(np.concatenate(shortlist), len(X))
                shortlist = []
                if len(qi):
                    self._merge(qi, np.sqrt(_squared_distances(self.Q, X, qi, ti)), tid[ti], self.seen + ti)
        self.labels += [rest["label"] for _, rest in found]
        self.seen += len(X)

    def _merge(self, qi: np.ndarray, distance: np.ndarray, train_id: np.ndarray, place: np.ndarray) -> None:
        k, rows = self.k, np.unique(qi)
        qi = np.concatenate([np.repeat(rows, k), qi])
        distance = np.concatenate([self.distance[rows].ravel(), distance])
        train_id = np.concatenate([self.train_id[rows].ravel(), train_id])
        place = np.concatenate([self.place[rows].ravel(), place])
        order = np.lexsort((train_id, distance, place < 0, qi))
        qi = qi[order]
        rank = np.arange(len(qi)) - np.searchsorted(qi, qi)
        order, qi, rank = order[rank < k], qi[rank < k], rank[rank < k]
        self.distance[qi, rank], self.train_id[qi, rank], self.place[qi, rank] = distance[order], train_id[order], place[order]

    def found(self) -> dict[str, pa.Array]:
        qi, rank = np.nonzero(self.place >= 0)
        labels = pa.chunked_array(self.labels).take(pa.array(self.place[qi, rank])).combine_chunks()
        return {"query_id": pa.array(self.ids[qi]), "train_id": pa.array(self.train_id[qi, rank]),
                "label": labels, "distance": pa.array(self.distance[qi, rank])}


def _blocks_of(batches, keys: list[str]):
    """The batches cut where a key changes, each with whether it starts a block."""
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        new = np.zeros(batch.num_rows - 1, bool)
        for c in [*keys, "_side"]:
            new |= pc.not_equal(batch[c][1:], batch[c][:-1]).to_numpy(zero_copy_only=False)
        ends = [0, *(np.flatnonzero(new) + 1).tolist(), batch.num_rows]
        for start, end in zip(ends[:-1], ends[1:], strict=True):
            part = batch.slice(start, end - start)
            key = [part[c][0].as_py() for c in keys]
            yield part, key != last
            last = key


def _nearest_fn(k: int, ctx: list[str], keys: list[str]):
    """The task over partitions sorted by block, with the queries of each block first."""

    def result(nearest: _Nearest, part: pa.RecordBatch) -> pa.RecordBatch:
        found = nearest.found()
        n = len(found["query_id"])
        return pa.RecordBatch.from_pydict({**{c: pa.repeat(part[c][0], n) for c in ctx}, **found})

    def run(batches):
        held, nearest, last = [], None, None
        for part, starts in _blocks_of(batches, keys):
            if starts:
                if nearest:
                    yield result(nearest, last)
                held, nearest = [], None
            if part["_side"][0].as_py() == 0:
                held.append(part)
            elif held or nearest:
                if not nearest:
                    held, nearest = [], _Nearest(held, k)
                nearest.add(part)
            last = part.slice(0, 1)
        if nearest:
            yield result(nearest, last)

    return run


def block_pairs(queries: DataFrame, train: DataFrame, ctx: list[str], block_rows: int = BLOCK_ROWS,
                apart: str | None = None) -> DataFrame:
    """Both sides of ``knn_join``, each row once for every block of the other side, with the rows of a pair
    of blocks together and its queries first. Rows of a block are packed before they are copied, so that
    copies are small to shuffle and to sort."""
    label = train.schema["label"].dataType

    def side(rows: DataFrame, number: int, id_col: str, label_col: Column) -> DataFrame:
        return rows.select(*ctx, F.lit(number).alias("_side"), F.col(id_col).cast("long").alias("_id"),
                           F.col("features").cast("array<double>").alias("_f"), label_col.alias("label"),
                           *([F.col(apart).alias("_g")] if apart else []))

    rows = side(queries, 0, "query_id", F.lit(None).cast(label)).unionByName(side(train, 1, "train_id", F.col("label")))

    def n_blocks(n: str, most: Column, wanted: Column) -> Column:
        few = F.least(wanted, F.ceil(F.col(n) / F.lit(block_rows)))
        return F.greatest(F.lit(1), few, F.ceil(F.col(n) / most)).cast("int")

    # Block counts are set per context from its own row counts, so one large context (a hot
    # fold or list) gets many blocks without multiplying the rows of every other context.
    # The count table has one row per context, so it is broadcast.
    held = F.least(F.lit(HELD_BLOCK * block_rows), F.lit(HELD_VALUES) / F.greatest(F.col("_width"), F.lit(1)))
    # Each query returns its neighbours once per block of training rows, so a context with a small share of all
    # pairs has fewer of these.
    pairs = F.col("_nq").cast("double") * F.col("_nt")
    wanted = F.least(F.lit(MIN_BLOCKS), F.ceil(F.col("_share") * (3 * MIN_BLOCKS)))
    blocks = F.broadcast(
        rows.groupBy(*ctx)
        .agg(F.count_if(F.col("_side") == 0).alias("_nq"), F.count_if(F.col("_side") == 1).alias("_nt"),
             F.max(F.size("_f")).alias("_width"))
        .where("_nq > 0 AND _nt > 0")
        .withColumn("_share", pairs / F.sum(pairs).over(Window.partitionBy()))
        .select(*ctx, n_blocks("_nq", held, F.lit(MIN_BLOCKS)).alias("_bq"),
                n_blocks("_nt", F.lit(STREAMED_BLOCK * block_rows), wanted).alias("_bt"))
    )
    rows = rows.join(blocks, ctx, "inner") if ctx else rows.crossJoin(blocks)

    is_query = F.col("_side") == 0
    own = F.pmod(F.xxhash64("_id"), F.when(is_query, F.col("_bq")).otherwise(F.col("_bt"))).cast("int")
    rows = rows.withColumn("_own", own)
    same = [*ctx, "_side", "_own", "_bq", "_bt"]
    lists = ["_id", "label", *(["_g"] if apart else [])]
    packed = T.StructType([*(rows.schema[c] for c in same), T.StructField("_f", T.BinaryType()), T.StructField("_width", T.IntegerType()),
                           *(T.StructField(c, T.ArrayType(rows.schema[c].dataType)) for c in lists)])
    other = F.explode(F.sequence(F.lit(0), F.when(is_query, F.col("_bt")).otherwise(F.col("_bq")) - 1))
    keys = [*ctx, "_qb", "_tb"]
    # A number of its own, as Spark would put many pairs in one task: packed they are small, but slow to compare.
    spark = rows.sparkSession
    n_tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 8 * spark.sparkContext.defaultParallelism)
    return (
        rows.select(*same, "_f", *lists).mapInArrow(_pack_fn(same), packed).withColumn("_other", other)
        .withColumn("_qb", F.when(is_query, F.col("_own")).otherwise(F.col("_other")))
        .withColumn("_tb", F.when(is_query, F.col("_other")).otherwise(F.col("_own")))
        .drop("_bq", "_bt", "_own", "_other")
        .repartition(n_tasks, *keys).sortWithinPartitions(*keys, "_side")
    )


def knn_join(
    queries: DataFrame,
    train: DataFrame,
    k: int,
    ctx_cols: Sequence[str] = (),
    block_rows: int = BLOCK_ROWS,
    apart: str | None = None,
) -> DataFrame:
    """The k nearest training rows of every query row, within the same context.

    ``queries``: ctx columns, ``query_id`` long, ``features`` array<double>.
    ``train``: ctx columns, ``train_id`` long, ``features`` array<double>, ``label``.
    ``apart``: a column of both sides; a query then only finds rows with another value of it.
    Returns ctx columns, ``query_id``, ``rank`` (1..k), ``train_id``, ``label``, ``distance``.
    """
    ctx = list(ctx_cols)
    pairs = block_pairs(queries, train, ctx, block_rows, apart)
    schema = T.StructType(
        [
            *[T.StructField(c, pairs.schema[c].dataType) for c in ctx],
            T.StructField("query_id", T.LongType()),
            T.StructField("train_id", T.LongType()),
            T.StructField("label", train.schema["label"].dataType),
            T.StructField("distance", T.DoubleType()),
        ]
    )
    local = pairs.mapInArrow(_nearest_fn(k, ctx, [*ctx, "_qb", "_tb"]), schema)
    w = Window.partitionBy(*ctx, "query_id").orderBy("distance", "train_id")
    return local.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def vote_nearest_tie(neighbours: DataFrame, group_cols: Sequence[str], ks: Sequence[int] = ()) -> DataFrame:
    """Majority label of each group of neighbours; a tied vote goes to the tied label that
    holds the nearest neighbour (smallest rank). With ``ks``, for the ``k`` nearest of each of these."""
    g = list(group_cols)
    if ks:
        return _vote_of_each_k(neighbours, g, ks, F.min("rank").over(_nearest_first([*g, "label"])))
    tally = neighbours.groupBy(*g, "label").agg(
        F.count(F.lit(1)).alias("votes"), F.min("rank").alias("best_rank")
    )
    return tally.groupBy(*g).agg(
        F.min_by("label", F.struct(-F.col("votes"), F.col("best_rank"))).alias("prediction")
    )


def vote_smallest_tie(neighbours: DataFrame, group_cols: Sequence[str], ks: Sequence[int] = ()) -> DataFrame:
    """Majority label of each group of neighbours; a tied vote goes to the smallest label. With ``ks``,
    for the ``k`` nearest of each of these."""
    g = list(group_cols)
    if ks:
        return _vote_of_each_k(neighbours, g, ks, F.col("label"))
    tally = neighbours.groupBy(*g, "label").agg(F.count(F.lit(1)).alias("votes"))
    return tally.groupBy(*g).agg(
        F.min_by("label", F.struct(-F.col("votes"), F.col("label"))).alias("prediction")
    )


def mean_target(neighbours: DataFrame, group_cols: Sequence[str], ks: Sequence[int] = ()) -> DataFrame:
    """Unweighted mean target of each group of neighbours. With ``ks``, of the ``k`` nearest of each of these."""
    if ks:
        mean = F.avg("label").over(_nearest_first(group_cols))
        return expand_k(neighbours.withColumn("prediction", mean), group_cols, ks)
    return neighbours.groupBy(*group_cols).agg(F.avg("label").alias("prediction"))


def _nearest_first(group_cols: Sequence[str]) -> WindowSpec:
    """Each neighbour and all nearer ones."""
    return Window.partitionBy(*group_cols).orderBy("rank").rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _vote_of_each_k(neighbours: DataFrame, g: list[str], ks: Sequence[int], tie: Column) -> DataFrame:
    """A label's votes only change where it occurs, so the winner so far is the best of all neighbours so far."""
    votes = F.count(F.lit(1)).over(_nearest_first([*g, "label"]))
    counted = neighbours.select(*g, "rank", "label", F.struct(-votes, tie).alias("_place"))
    winner = F.min_by("label", "_place").over(_nearest_first(g))
    return expand_k(counted.withColumn("prediction", winner), g, ks)


def expand_k(predictions: DataFrame, group_cols: Sequence[str], ks: Sequence[int]) -> DataFrame:
    """One row for each grid value ``k`` from the prediction after each neighbour, so one search at the
    largest k serves every k of a grid. Groups with fewer neighbours keep their last prediction."""
    following = F.lead("rank").over(Window.partitionBy(*group_cols).orderBy("rank"))
    grid = F.array(*[F.lit(int(v)) for v in ks])
    return predictions.withColumn("_next", following).select(
        *group_cols, "prediction",
        F.explode(F.filter(grid, lambda v: (F.col("rank") <= v) & (F.col("_next").isNull() | (v < F.col("_next"))))).alias("k"),
    )


def _block_distances(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
    if left.empty or right.empty:
        return pd.DataFrame({"query_id": [], "train_id": [], "distance": []})
    Q = np.stack(left["_qf"].to_numpy()).astype(np.float64)
    X = np.stack(right["_tf"].to_numpy()).astype(np.float64)
    # Exact differences, in query chunks that keep the temporary array bounded.
    chunk = max(1, 4_000_000 // max(1, X.shape[0] * X.shape[1]))
    parts = []
    for s in range(0, Q.shape[0], chunk):
        diff = Q[s : s + chunk, None, :] - X[None, :, :]
        parts.append(np.sqrt(np.einsum("ijk,ijk->ij", diff, diff)))
    d = np.concatenate(parts, axis=0)
    return pd.DataFrame(
        {
            "query_id": np.repeat(left["query_id"].to_numpy(), X.shape[0]),
            "train_id": np.tile(right["train_id"].to_numpy(), Q.shape[0]),
            "distance": d.ravel(),
        }
    )


def pair_distances(queries: DataFrame, train: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Euclidean distance of every (query, training row) pair, in bounded co-grouped blocks.
    Only for outputs that are the full product by definition."""
    q = queries.select(F.col("query_id").alias("query_id"), F.col("features").alias("_qf"))
    t = train.select(F.col("train_id").alias("train_id"), F.col("features").alias("_tf"))
    counts = q.agg(F.count(F.lit(1)).alias("nq")).crossJoin(t.agg(F.count(F.lit(1)).alias("nt"))).first()
    bq = max(1, math.ceil((counts["nq"] or 0) / block_rows))
    bt = max(1, math.ceil((counts["nt"] or 0) / block_rows))
    qb = q.withColumn("_qb", F.pmod(F.xxhash64("query_id"), F.lit(bq)).cast("int")).withColumn(
        "_tb", F.explode(F.sequence(F.lit(0), F.lit(bt - 1)))
    )
    tb = t.withColumn("_tb", F.pmod(F.xxhash64("train_id"), F.lit(bt)).cast("int")).withColumn(
        "_qb", F.explode(F.sequence(F.lit(0), F.lit(bq - 1)))
    )
    schema = "query_id long, train_id long, distance double"
    return qb.groupBy("_qb", "_tb").cogroup(tb.groupBy("_qb", "_tb")).applyInPandas(
        _block_distances, schema
    )
