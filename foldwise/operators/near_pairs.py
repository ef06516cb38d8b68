"""Exact searches for near rows that skip what the triangle inequality rules out.

A bounded sample of rows serves as pivots. Every row has its home in the cell of its nearest pivot, and
cells with many rows are cut into blocks. A row x whose nearest pivot is p can only be within r of a row
in the cell of pivot q if d(x, q) - d(x, p) <= 2 r, so it visits the blocks of those cells and no others.
Visitors come to a block in bounded groups, each of which gets a copy of the block. What is shuffled
thus grows with the visits, not with the square of the rows.

Rows carry a context, and are only compared within it. A small context is one cell, a hot one is cut into
as many as it needs.

For links within a small radius, ``Regions`` cuts space where few rows lie instead: only rows close to a cut
are copied, and any two near rows share a region.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.operators.neighbors import knn_join

BLOCK_ROWS = 1024
# Pivots are held by every task. More rows than this many blocks only make cells of several blocks.
MAX_PIVOTS = 4096
# Only contexts with more than one row in so many get several cells. There are at most that many of them,
# so every task can know them.
MAX_LARGE = 10_000
# Rows of a region of space, of which half to twice as many are compared in one task.
REGION_ROWS = 4096
# Main axes across which space may be cut.
MAX_AXES = 32
_BLOCK = ["ctx", "cell", "block"]
_HOME = "ctx string, id long, features array<double>, cell int, cells array<int>, gaps array<double>"


def _stacked(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)


def squared_distances(A: np.ndarray, B: np.ndarray) -> np.ndarray:
    """From exact differences, a bounded number of values at a time."""
    step = max(1, 4_000_000 // max(1, B.size))
    return np.concatenate([((A[s:s + step, None] - B[None]) ** 2).sum(2) for s in range(0, len(A), step)])


class Cells:
    """Rows of (ctx, id, features) in their home blocks, written once below ``path``. Rows without a
    context are left out."""

    def __init__(self, rows: DataFrame, path: str, block_rows: int = BLOCK_ROWS):
        spark, self.path, self.block_rows = rows.sparkSession, path, block_rows
        rows = rows.select(F.col("ctx").cast("string").alias("ctx"), F.col("id").cast("long").alias("id"), "features")
        rows = rows.where("ctx IS NOT NULL")
        counts = rows.groupBy("ctx").agg(F.count(F.lit(1)).alias("n"))
        least = max(block_rows, (counts.agg(F.sum("n")).first()[0] or 0) // MAX_LARGE)
        large = counts.where(F.col("n") > least).select("ctx", F.lit(True).alias("large"))
        rows = rows.join(F.broadcast(large), "ctx", "left").fillna(False, "large")
        n_large = rows.where("large").count()
        n_pivots = min(MAX_PIVOTS, -(-n_large // block_rows))
        sample = rows.where("large").orderBy(F.xxhash64("id"), "id").limit(n_pivots).select("features")
        pivots = spark.sparkContext.broadcast(_stacked(sample.toPandas()["features"]) if n_pivots else None)

        def settle(batches):
            for pdf in batches:
                if pdf.empty:
                    continue
                cell, cells, gaps = np.full(len(pdf), -1), [[-1]] * len(pdf), [[0.0]] * len(pdf)
                at = np.flatnonzero(pdf["large"].to_numpy())
                if len(at):
                    d = np.sqrt(squared_distances(_stacked(pdf["features"].iloc[at]), pivots.value))
                    order = np.argsort(d, axis=1, kind="stable")
                    near = np.take_along_axis(d, order, axis=1)
                    cell[at] = order[:, 0]
                    for i, own, gap in zip(at, order, (near - near[:, :1]) / 2, strict=True):
                        cells[i], gaps[i] = own, gap
                yield pdf[["ctx", "id", "features"]].assign(cell=cell, cells=cells, gaps=gaps)

        settled = rows.select("ctx", "id", "features", "large").mapInPandas(settle, _HOME)
        settled.write.parquet(f"{path}/cells")
        settled = spark.read.parquet(f"{path}/cells")
        sizes = settled.groupBy("ctx", "cell").agg(F.ceil(F.count(F.lit(1)) / block_rows).cast("int").alias("blocks"))
        self.sizes = sizes
        home = settled.join(self.sizes, ["ctx", "cell"])
        self.home = home.withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")).drop("blocks")

    def at_home(self, compare: Callable, schema: str) -> DataFrame:
        """``compare(rows, rows)`` for every block with itself."""
        own = self.home.select(*_BLOCK, "id", "features")
        return own.groupBy(*_BLOCK).applyInPandas(lambda pdf: compare(pdf, pdf), schema)

    def visits(self, reach: DataFrame) -> DataFrame:
        """The blocks that rows must visit beyond their own, for ``reach`` (ctx, id, radius)."""
        rows = self.home.join(reach, ["ctx", "id"])
        # A little more than the radius makes up for rounding.
        far = F.col("radius") * (1 + 1e-9) + 1e-9
        pairs = F.filter(F.arrays_zip("cells", "gaps"), lambda c: c["gaps"] <= far)
        rows = rows.select("ctx", "id", "features", "radius", F.col("cell").alias("own_cell"), F.col("block").alias("own_block"),
                           F.explode(F.transform(pairs, lambda c: c["cells"])).alias("cell"))
        rows = rows.join(self.sizes, ["ctx", "cell"]).withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        return rows.where((F.col("cell") != F.col("own_cell")) | (F.col("block") != F.col("own_block"))).select(
            *_BLOCK, "id", "features", "radius"
        )

    def away(self, reach: DataFrame, compare: Callable, schema: str) -> DataFrame:
        """``compare(visitors, rows)`` for every block and each bounded group of its visitors."""
        self.visits(reach).write.parquet(f"{self.path}/visits")
        visits = self.home.sparkSession.read.parquet(f"{self.path}/visits")
        groups = visits.groupBy(*_BLOCK).agg(F.ceil(F.count(F.lit(1)) / self.block_rows).cast("int").alias("groups"))
        visitors = visits.join(groups, _BLOCK).withColumn("group", F.pmod(F.xxhash64("id", F.lit(1)), F.col("groups")).cast("int"))
        hosts = self.home.join(groups, _BLOCK).withColumn("group", F.explode(F.sequence(F.lit(0), F.col("groups") - 1)))
        keys = [*_BLOCK, "group"]
        hosts = hosts.select(*keys, F.col("id").alias("id"), F.col("features").alias("features"))
        return visitors.drop("groups").groupBy(*keys).cogroup(hosts.groupBy(*keys)).applyInPandas(compare, schema)


def nearest_in_context(rows: DataFrame, k: int, path: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The k nearest other rows of the same context for every row of (ctx, id, features), with ids that
    occur once: ctx, id, rank, neighbour_id and distance, equal distances by smaller id. A row alone in its
    context has none. The rows are written once below ``path``.

    In many dimensions the nearest rows are almost as far as any others, so no cell could be skipped, and
    all rows of a context are compared, in blocks."""
    rows.select(F.col("ctx").cast("string").alias("ctx"), F.col("id").cast("long").alias("id"), "features").where(
        "ctx IS NOT NULL").write.parquet(f"{path}/rows")
    rows = rows.sparkSession.read.parquet(f"{path}/rows")
    near = knn_join(
        rows.select("ctx", "id", F.col("id").alias("query_id"), "features"),
        rows.select("ctx", "id", F.col("id").alias("train_id"), "features", F.lit(0).alias("label")),
        k, ["ctx"], block_rows=block_rows, apart="id",
    )
    return near.select("ctx", F.col("query_id").alias("id"), "rank", F.col("train_id").alias("neighbour_id"), "distance")


def _spanning_links(ids: np.ndarray, near: Callable[[int], np.ndarray]) -> list[tuple[int, int]]:
    """Links that join the same rows as all near pairs do, one for each row reached."""
    links, left = [], np.ones(len(ids), bool)
    for start in range(len(ids)):
        if not left[start]:
            continue
        left[start], reached = False, [start]
        while reached:
            found = np.flatnonzero(near(reached.pop()) & left)
            left[found] = False
            links += [(int(ids[start]), int(i)) for i in ids[found]]
            reached += found.tolist()
    return links


class Regions:
    """A division of space such that any two rows within ``radius`` share a region.

    It is learnt from a bounded sample: a region with more than ``region_rows`` rows is cut across one of
    the main axes, where few rows lie. Rows below the cut by at most the radius belong to both sides. Where
    no cut would keep most rows apart, the region stays whole."""

    def __init__(self, sample: np.ndarray, n_rows: int, radius: float, region_rows: int):
        # A little more than the radius makes up for rounding.
        self.margin = radius * (1 + 1e-9) + 1e-9
        centred = sample - sample.mean(0)
        self.axes = np.linalg.eigh(centred.T @ centred)[1][:, ::-1][:, :MAX_AXES]
        self.cuts: list[tuple[int, float, int, int] | None] = []
        self._cut(sample @ self.axes, region_rows * len(sample) / max(1, n_rows))

    def _cut(self, Z: np.ndarray, most: float) -> int:
        node = len(self.cuts)
        self.cuts.append(None)
        if len(Z) > max(most, 8):
            spread = np.argsort(-Z.std(0), kind="stable")[:4]
            at = np.quantile(Z[:, spread], np.linspace(0.3, 0.7, 9), axis=0)
            shared = ((Z[:, spread] > at[:, None] - self.margin) & (Z[:, spread] <= at[:, None])).mean(1)
            q, a = np.unravel_index(shared.argmin(), shared.shape)
            axis, t = int(spread[a]), float(at[q, a])
            low, high = Z[:, axis] <= t, Z[:, axis] > t - self.margin
            if shared[q, a] < 0.4 and max(low.sum(), high.sum()) < 0.9 * len(Z):
                self.cuts[node] = axis, t, self._cut(Z[low], most), self._cut(Z[high], most)
        return node

    def of(self, X: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of rows in X and a region of each, for all their regions."""
        Z, places, regions, left = X @ self.axes, [], [], [(0, np.arange(len(X)))]
        while left:
            node, rows = left.pop()
            if self.cuts[node] is None:
                places.append(rows)
                regions.append(np.full(len(rows), node))
            else:
                axis, t, low, high = self.cuts[node]
                z = Z[rows, axis]
                left += [(low, rows[z <= t]), (high, rows[z > t - self.margin])]
        return np.concatenate(places), np.concatenate(regions)


def _within(X: np.ndarray, radius: float) -> np.ndarray:
    """Which rows are within ``radius`` of each other. Distances from products are exact enough for all
    but a few pairs, whose differences are taken."""
    C = X - X.mean(0)
    norms, near = (C**2).sum(1), np.zeros((len(X), len(X)), bool)
    doubt = 1e-12 * X.shape[1] * (norms.max() + radius**2)
    step = max(1, 4_000_000 // len(X))
    for s in range(0, len(X), step):
        d = norms[s:s + step, None] + norms - 2 * (C[s:s + step] @ C.T) - radius**2
        near[s:s + step] = d <= 0
        i, j = np.nonzero(np.abs(d) <= doubt)
        for k in range(0, len(i), 10_000):
            a, b = i[k:k + 10_000] + s, j[k:k + 10_000]
            near[a, b] = ((X[a] - X[b]) ** 2).sum(1) <= radius**2
    return near


def linked_within(rows: DataFrame, radius: float, path: str, block_rows: int = REGION_ROWS) -> DataFrame:
    """Links (a, b) between rows of (id, features) that join exactly those which are connected through
    steps of at most ``radius``. Rows with equal features are linked to one of them, which alone is
    compared with others, so copies cost nothing. The rows compared are written once below ``path``.

    Rows are compared within their region, and in pairs of blocks where a region is still large."""
    spark = rows.sparkSession
    rows.groupBy("features").agg(F.min("id").alias("first")).write.parquet(f"{path}/different")
    equal = spark.read.parquet(f"{path}/different")
    copies = rows.join(equal.hint("merge"), "features").where(F.col("id") != F.col("first")).select(
        F.col("first").alias("a"), F.col("id").alias("b"))
    n = equal.count()
    if not n:
        return copies
    # About MAX_PIVOTS rows, at most twice as many.
    sample = equal.where(F.pmod(F.xxhash64("first"), F.lit(max(1, n // MAX_PIVOTS))) == 0).select("features").toPandas()
    regions = spark.sparkContext.broadcast(Regions(_stacked(sample["features"]), n, radius, block_rows))

    def settle(batches):
        for pdf in batches:
            if len(pdf):
                at, region = regions.value.of(_stacked(pdf["features"]))
                yield pdf.iloc[at].assign(region=region)

    settled = equal.select(F.col("first").alias("id"), "features").mapInPandas(settle, "id long, features array<double>, region int")
    # Regions are counted without their rows' features.
    sizes = settled.groupBy("region").agg(F.ceil(F.count(F.lit(1)) / block_rows / 2).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    # With two blocks or more, every pair of blocks meets once; a block also meets itself there.
    other = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
        F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda o: o != F.col("own")))
    met = settled.join(F.broadcast(sizes), "region").withColumn("own", own).withColumn("other", F.explode(other)).select(
        "region", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"), "id", "features")

    def link(pdf: pd.DataFrame) -> pd.DataFrame:
        near = _within(_stacked(pdf["features"]), radius)
        return pd.DataFrame(_spanning_links(pdf["id"].to_numpy(), lambda i: near[i]), columns=["a", "b"])

    return copies.unionByName(met.groupBy("region", "one", "two").applyInPandas(link, "a long, b long"))


def connected_groups(links: DataFrame) -> DataFrame:
    """id and group (the smallest id that can be reached) of every id in ``links`` (a, b).

    In turns, every id's larger and smaller neighbours are tied to the smallest one, until each group is a
    star. Each turn is checkpointed, so a lost executor costs one turn."""
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e"))
        turned = small.select("e.a", "e.b").where("a != b").distinct().checkpoint()
        changed = turned.exceptAll(edges).union(edges.exceptAll(turned)).limit(1).count()
        edges = turned
        if not changed:
            break
    ends = edges.select(F.col("b").alias("id")).distinct().select("id", F.col("id").alias("group"))
    return edges.select(F.col("a").alias("id"), F.col("b").alias("group")).unionByName(ends)
