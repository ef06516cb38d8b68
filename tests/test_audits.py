"""Cut-offs chosen on other folds, and neighbours outside a row's own group, against brute force."""

from __future__ import annotations

import numpy as np

from foldwise.operators.neighbors import knn_join


def test_neighbours_of_other_groups_only(spark):
    rng = np.random.default_rng(6)
    X, groups = rng.integers(0, 3, (50, 3)).astype(float), [None if g == 3 else f"g{g}" for g in rng.integers(0, 4, 50)]
    rows = [(0, i, X[i].tolist(), 0, groups[i]) for i in range(50)]
    train = spark.createDataFrame(rows, "ctx int, train_id long, features array<double>, label int, g string")
    for block in (2048, 7):
        found = knn_join(train.withColumnRenamed("train_id", "query_id"), train, 4, ["ctx"], block_rows=block, apart="g").collect()
        for i in range(50):
            order = sorted((((X[j] - X[i]) ** 2).sum(), j) for j in range(50) if groups[j] != groups[i])
            near = sorted((r["rank"], r["train_id"]) for r in found if r["query_id"] == i)
            assert [j for _, j in near] == [j for _, j in order[:4]]


def test_a_group_that_holds_every_row_has_no_neighbours(spark):
    train = spark.createDataFrame([(0, i, [float(i)], 0, "one") for i in range(5)],
                                  "ctx int, train_id long, features array<double>, label int, g string")
    assert knn_join(train.withColumnRenamed("train_id", "query_id"), train, 3, ["ctx"], apart="g").isEmpty()
