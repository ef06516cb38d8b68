"""Fold rules on small hand-built tables, including odd sizes, against plain Python."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from foldwise.operators import folds as FO


def _ids_frame(spark, ids, labels=None):
    rows = [(int(i), int(labels[j]) if labels else 0) for j, i in enumerate(ids)]
    return spark.createDataFrame(rows, "row_id long, label int")


def _hash_order(ids, salt):
    return sorted(ids, key=lambda i: (hashlib.md5(f"{salt}:{i}".encode()).hexdigest(), i))


def test_kfold_matches_hash_order_and_sizes(spark):
    ids = random.Random(1).sample(range(10**12), 10)
    got = {r["row_id"]: r["fold_id"] for r in FO.kfold_assign(_ids_frame(spark, ids), "row_id", 3, 3).collect()}
    order = _hash_order(ids, 3)
    assert got == {i: r % 3 for r, i in enumerate(order)}
    sizes = [list(got.values()).count(f) for f in range(3)]
    assert sizes == [4, 3, 3]


def test_bucketed_rank_equals_global_rank(spark):
    ids = random.Random(7).sample(range(1, 10**15), 500)
    df = _ids_frame(spark, ids)
    ranked = FO.id_rank(df, "row_id", n_buckets=7).collect()
    assert sorted((r["_rank"], r["row_id"]) for r in ranked) == list(enumerate(sorted(ids), start=1))
    hashed = {r["row_id"]: r["_rank"] for r in FO.hash_rank(df, "row_id", "x", prefix=1).collect()}
    assert [hashed[i] for i in _hash_order(ids, "x")] == list(range(1, 501))


def test_contiguous_cut_sizes(spark):
    for n in (1, 2, 3, 4, 10, 11):
        df = _ids_frame(spark, list(range(100, 100 + n)))
        got = [r["fold_id"] for r in FO.contiguous_folds(df, "row_id", 3).orderBy("row_id").collect()]
        q, r = divmod(n, 3)
        expected = [f for f in range(3) for _ in range(q + 1 if f < r else q)]
        assert got == expected


def test_stratified_keeps_class_shares(spark):
    labels = [0] * 7 + [1] * 11
    ids = list(range(50, 68))
    out = FO.stratified_folds(_ids_frame(spark, ids, labels), "row_id", "label", 5).collect()
    for lab, n in ((0, 7), (1, 11)):
        sizes = [sum(1 for r in out if r["label"] == lab and r["fold_id"] == f) for f in range(5)]
        q, r = divmod(n, 5)
        assert sizes == [q + 1 if f < r else q for f in range(5)]
        ordered = sorted((r["row_id"], r["fold_id"]) for r in out if r["label"] == lab)
        assert [f for _, f in ordered] == sorted(f for _, f in ordered)


def test_nested_folds_exclude_the_test_fold(spark):
    df = FO.kfold_assign(_ids_frame(spark, list(range(1, 31))), "row_id", 3, 3)
    nested = FO.nested_folds(df, "row_id", 3, 2).collect()
    for f in range(3):
        part = [r for r in nested if r["outer_fold"] == f]
        assert all(r["fold_id"] != f for r in part)
        sizes = [sum(1 for r in part if r["validation_fold"] == v) for v in (0, 1)]
        assert abs(sizes[0] - sizes[1]) <= 1 and sum(sizes) == 20


def test_minibatches_are_complete_and_reproducible(spark):
    df = _ids_frame(spark, list(range(1, 46)))
    a = FO.minibatch_assign(df, "row_id", [0, 1], 20).collect()
    b = FO.minibatch_assign(df, "row_id", [0, 1], 20).collect()
    assert sorted(a) == sorted(b)
    for e in (0, 1):
        rows = [r for r in a if r["epoch"] == e]
        assert sorted(r["row_id"] for r in rows) == list(range(1, 46))
        sizes = sorted((sum(1 for r in rows if r["batch_id"] == k) for k in range(3)), reverse=True)
        assert sizes == [20, 20, 5]


def test_expand_splits_tags_each_row_test_once(spark):
    df = FO.kfold_assign(_ids_frame(spark, list(range(1, 11))), "row_id", 3, 3)
    out = FO.expand_splits(df, "fold_id", 3).groupBy("row_id").agg(
        F.sum((F.col("set_name") == "test").cast("int")).alias("t"), F.count("*").alias("n")
    ).collect()
    assert all(r["t"] == 1 and r["n"] == 3 for r in out)


def test_id_rank_with_a_dense_run_of_ids(spark):
    # A third of the ids sit in one narrow run; the rest are spread over a wide range.
    rng = random.Random(11)
    dense = list(range(5_000_000, 5_000_000 + 200))
    spread = rng.sample(range(1, 10**12), 400)
    ids = dense + spread
    df = _ids_frame(spark, ids)
    ranked = FO.id_rank(df, "row_id", n_buckets=16).collect()
    assert sorted((r["_rank"], r["row_id"]) for r in ranked) == list(enumerate(sorted(ids), start=1))
    # The quantile buckets split the run: no bucket holds much more than its share.
    probs = [i / 16 for i in range(1, 16)]
    splits = sorted(set(df.approxQuantile("row_id", probs, 1.0 / 64)))
    counts = {}
    for i in ids:
        b = sum(1 for s in splits if i >= s)
        counts[b] = counts.get(b, 0) + 1
    assert max(counts.values()) <= 2 * len(ids) / 16


def test_ranking_keeps_the_rows_off_the_driver(spark, tmp_path, capsys):
    # A small file stands for a compressed one, whose rows are larger than it looks.
    spark.range(100).write.parquet(str(tmp_path / "rows"))
    FO.kfold_assign(spark.read.parquet(str(tmp_path / "rows")), "id").explain()
    assert "SortMergeJoin" in (plan := capsys.readouterr().out) and "BroadcastExchange" not in plan
