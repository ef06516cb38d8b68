"""Approximate k-nearest-neighbour search over an inverted file of k-means lists.

Exact search compares every query with every training row, which grows as n x m. When that
is too costly, the training rows are clustered with MLlib's k-means into ``n_lists`` lists,
and each query is compared only with the rows of its ``n_probe`` nearest lists. The
comparisons reuse the exact search's bounded co-grouped blocks with the list as context, so
a list that holds a large share of the rows is split into many blocks instead of landing on
one task. The per-list results are merged into one top-k per query with a window.

Work is about n_probe / n_lists of exact search when lists are even. The answer can miss a
true neighbour whose list was not probed; raising ``n_probe`` trades time for recall, and
``n_probe = n_lists`` is exact.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldwise.operators.neighbors import BLOCK_ROWS, knn_join

MAX_LISTS = 4096
# The list centres travel with every task that assigns queries to lists; refuse sizes that
# would not fit comfortably in a task's memory.
CENTRE_BYTES_LIMIT = 256 << 20
KMEANS_ITERATIONS = 10
# The list centres are fitted on at most this many training rows per list. Every training
# row is still assigned to a list and searched; the sample only bounds the k-means cost,
# which would otherwise grow with the table.
FIT_ROWS_PER_LIST = 256


def default_lists(n_train: int) -> int:
    """About the square root of the training rows, which balances list count and list size."""
    return int(min(MAX_LISTS, max(1, round(math.sqrt(max(n_train, 1))))))


def _probe_udf(centres: np.ndarray, n_probe: int):
    sq = np.einsum("ij,ij->i", centres, centres)
    p = int(min(n_probe, centres.shape[0]))

    @F.pandas_udf("array<int>")
    def nearest_lists(features: pd.Series) -> pd.Series:
        if features.empty:
            return pd.Series([], dtype=object)
        Q = np.stack(features.to_numpy()).astype(np.float64)
        d = sq[None, :] - 2.0 * (Q @ centres.T)
        idx = np.argpartition(d, p - 1, axis=1)[:, :p].astype(np.int32)
        return pd.Series(list(idx))

    return nearest_lists


def approx_knn_join(
    queries: DataFrame,
    train: DataFrame,
    k: int,
    n_lists: int | None = None,
    n_probe: int = 8,
    seed: int = 0,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Approximately the k nearest training rows of every query row.

    ``queries``: ``query_id`` long, ``features`` array<double>.
    ``train``: ``train_id`` long, ``features`` array<double>, ``label``.
    Returns ``query_id``, ``rank`` (1..k), ``train_id``, ``label``, ``distance``; distances
    are exact, only the candidate set is approximate. Ties go to the smaller training id.
    """
    t = train.select("train_id", "features", "label")
    n_train = t.count()
    if n_lists is None:
        n_lists = default_lists(n_train)
    fit_rows = t
    if n_train > FIT_ROWS_PER_LIST * n_lists:
        fit_rows = t.sample(fraction=FIT_ROWS_PER_LIST * n_lists / n_train, seed=seed)
    vec = fit_rows.select("train_id", array_to_vector("features").alias("_v"))
    model = KMeans(
        k=n_lists, seed=seed, maxIter=KMEANS_ITERATIONS, featuresCol="_v", predictionCol="_list"
    ).fit(vec)
    centres = np.stack([np.asarray(c, dtype=np.float64) for c in model.clusterCenters()])
    if centres.nbytes > CENTRE_BYTES_LIMIT:
        raise ValueError(
            f"{centres.shape[0]} list centres of {centres.shape[1]} values exceed "
            f"{CENTRE_BYTES_LIMIT} bytes; use fewer lists"
        )
    # Training rows join their nearest centre's list; the assignment is a narrow projection.
    assigned = model.transform(
        t.withColumn("_v", array_to_vector("features"))
    ).select(F.col("_list").cast("int").alias("_list"), "train_id", "features", "label")
    probes = queries.select(
        "query_id", "features",
        F.explode(_probe_udf(centres, n_probe)(F.col("features"))).alias("_list"),
    )
    per_list = knn_join(probes, assigned, k, ["_list"], block_rows=block_rows)
    w = Window.partitionBy("query_id").orderBy("distance", "train_id")
    return (
        per_list.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "train_id", "label", "distance")
    )


def recall_at_k(approx: DataFrame, exact: DataFrame, keys: Sequence[str] = ("query_id",)) -> DataFrame:
    """Share of the exact neighbours that the approximate search returned, per query."""
    k = list(keys)
    hit = exact.join(
        approx.select(*k, "train_id").withColumn("_hit", F.lit(1)), [*k, "train_id"], "left"
    )
    return hit.groupBy(*k).agg(
        (F.count("_hit") / F.count(F.lit(1))).alias("recall")
    )
