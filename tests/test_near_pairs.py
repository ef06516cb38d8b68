"""Pruned searches against comparing all pairs, on rows with copies, chains and a hot context."""

from __future__ import annotations

import numpy as np
import pytest

from foldwise.operators.near_pairs import Cells, Regions, connected_groups, linked_within, nearest_in_context
from foldwise.operators.neighbors import block_pairs
from foldwise.plans.near_copies_of_scans import knn_join_skewed_context, leak_free_folds
from foldwise.sources import datasets


@pytest.fixture(scope="module")
def points():
    rng = np.random.default_rng(12)
    X = rng.normal(size=(12, 6))[rng.integers(0, 12, 400)] * 8 + rng.normal(size=(400, 6))
    X[50:90] = X[50]
    X[100:140] = X[100] + np.arange(40)[:, None] * 0.4  # a chain: its ends are far apart
    return X


def _frame(spark, X, ctx):
    rows = [(c, i, x.tolist()) for i, (c, x) in enumerate(zip(ctx, X, strict=True))]
    return spark.createDataFrame(rows, "ctx string, id long, features array<double>")


@pytest.mark.parametrize("block_rows", [16, 60, 1000])
def test_neighbours_equal_those_of_all_pairs(spark, points, tmp_path, block_rows):
    ctx = np.array(["hot"] * 250 + [f"c{i % 30}" for i in range(149)] + ["alone"])
    got = nearest_in_context(_frame(spark, points, ctx), 5, str(tmp_path / "cells"), block_rows).collect()
    want = []
    for i, x in enumerate(points):
        others = np.flatnonzero((ctx == ctx[i]) & (np.arange(len(ctx)) != i))
        d = np.sqrt(((points[others] - x) ** 2).sum(1))
        for rank, j in enumerate(np.lexsort((others, d))[:5], 1):
            want.append((str(ctx[i]), i, rank, int(others[j])))
    assert sorted((r.ctx, r.id, r.rank, r.neighbour_id) for r in got) == sorted(want)


def test_rows_of_a_hot_context_are_copied_a_few_times(spark):
    # 75 times as many rows as the smallest block that is cut.
    rows = spark.range(3000).selectExpr("'hot' AS ctx", "id", "id AS query_id", "id AS train_id", "array(double(id)) AS features", "0 AS label")
    assert block_pairs(rows, rows, ["ctx"], block_rows=40, apart="id").count() <= 8 * 3000


@pytest.mark.parametrize("block_rows", [16, 1000])
def test_groups_equal_those_of_all_pairs(spark, points, tmp_path, block_rows):
    rows = _frame(spark, points, [""] * len(points)).drop("ctx")
    got = {r.id: r.group for r in connected_groups(linked_within(rows, 1.0, str(tmp_path / "cells"), block_rows)).collect()}
    near = ((points[:, None] - points[None]) ** 2).sum(2) <= 1
    group = np.arange(len(points))
    while True:
        least = np.where(near, group, len(points)).min(1)
        if (least == group).all():
            break
        group = least
    assert {i: int(g) for i, g in enumerate(group) if (group == g).sum() > 1} == got
    assert len({got[i] for i in range(100, 140)}) == 1


def test_visits_grow_far_slower_than_the_square(spark, tmp_path):
    from pyspark.sql import functions as F

    rng = np.random.default_rng(3)
    visits = []
    for n in (400, 1600):
        X = rng.uniform(0, 100, (n, 2))
        cells = Cells(_frame(spark, X, ["all"] * n), str(tmp_path / str(n)), 40)
        near = F.lit(300 / n**0.5)  # about as far as some neighbours
        visits.append(cells.visits(cells.home.select("ctx", "id", near.alias("radius"))).count())
    assert visits[1] < 8 * visits[0]


def test_folds_keep_copies_together(spark, mid_dir):
    got = leak_free_folds(spark, mid_dir).toPandas().set_index("scan_id")
    scans = datasets.valid_digits(spark, mid_dir).toPandas()
    assert sorted(got.index) == sorted(scans.row_id)
    X, fold, group = np.stack(scans.features), got.fold_id[scans.row_id].to_numpy(), got.group_id[scans.row_id].to_numpy()
    near = ((X[:, None] - X[None]) ** 2).sum(2) <= 1
    assert (group[:, None] == group)[near].all() and (fold[:, None] == fold)[near].all()
    assert (got.groupby("group_id").size()[got.group_id].to_numpy() == got.group_size).all()
    sizes = got.groupby("fold_id").group_id.nunique()
    assert sizes.max() - sizes.min() <= 1


def test_scans_have_neighbours_in_their_own_batch(spark, small_dir):
    got = knn_join_skewed_context(spark, small_dir).toPandas()
    batch = spark.read.parquet(f"{small_dir}/digit_scans.parquet").select("scan_id", "batch_code", "label").toPandas().set_index("scan_id")
    assert len(got) and (batch.batch_code[got.neighbour_id].to_numpy() == got.batch_code).all()
    assert (batch.label[got.neighbour_id].to_numpy() == got.neighbour_label).all() and (got.scan_id != got.neighbour_id).all()


def test_near_rows_share_a_region_and_few_rows_have_many():
    rng = np.random.default_rng(8)
    copies = []
    for n in (2000, 16000):
        X = rng.normal(size=(n, 12)) * np.array([9, 8, 7, 6, *[0.5] * 8])
        X[1::2] = X[::2] + rng.normal(size=(n // 2, 12)) * 0.2
        regions = Regions(X[:1500], n, 1.0, 250)
        at, region = regions.of(X)
        found = [set() for _ in X]
        for i, r in zip(at, region, strict=True):
            found[i].add(r)
        near = np.flatnonzero(((X[::2] - X[1::2]) ** 2).sum(1) <= 1) * 2
        assert len(near) and all(found[i] & found[i + 1] for i in near)
        copies.append(len(at))
    # Eight times as many rows; all pairs would be 64 times as many.
    assert copies[1] < 16 * copies[0] and len(set(region)) > 16
