"""Exact neighbour search against a brute-force NumPy search, with ties and several blocks."""

from __future__ import annotations

import numpy as np

from foldwise.operators.neighbors import block_pairs, knn_join, mean_target, pair_distances, vote_nearest_tie, vote_smallest_tie
from foldwise.plans import neighbors


def _frames(spark, rng, n_q=23, n_t=41, p=3):
    # Integer-valued points so that equal distances really occur.
    Q = rng.integers(0, 3, (n_q, p)).astype(float)
    X = rng.integers(0, 3, (n_t, p)).astype(float)
    lab = rng.integers(0, 3, n_t)
    q = spark.createDataFrame([(0, i, Q[i].tolist()) for i in range(n_q)], "ctx int, query_id long, features array<double>")
    t = spark.createDataFrame([(0, 1000 + j, X[j].tolist(), int(lab[j])) for j in range(n_t)],
                              "ctx int, train_id long, features array<double>, label int")
    return Q, X, lab, q, t


def _brute(Q, X, k):
    out = {}
    for i in range(len(Q)):
        d = np.sqrt(((X - Q[i]) ** 2).sum(1))
        order = sorted(range(len(X)), key=lambda j: (d[j], j))[:k]
        out[i] = [(1000 + j, d[j]) for j in order]
    return out


def test_knn_join_matches_brute_force_across_blocks(spark):
    rng = np.random.default_rng(0)
    Q, X, lab, q, t = _frames(spark, rng)
    ref = _brute(Q, X, 5)
    for block in (2048, 7):
        got = knn_join(q, t, 5, ["ctx"], block_rows=block).collect()
        by_q = {}
        for r in got:
            by_q.setdefault(r["query_id"], []).append((r["rank"], r["train_id"], r["distance"]))
        for i, exp in ref.items():
            rows = sorted(by_q[i])
            assert [tid for _, tid, _ in rows] == [tid for tid, _ in exp]
            assert np.allclose([d for _, _, d in rows], [d for _, d in exp])


def test_vote_rules(spark):
    rows = [(1, 1, 7), (1, 2, 3), (1, 3, 3), (1, 4, 7), (2, 1, 5), (2, 2, 4)]
    n = spark.createDataFrame(rows, "query_id long, rank int, label int")
    nearest = {r["query_id"]: r["prediction"] for r in vote_nearest_tie(n, ["query_id"]).collect()}
    smallest = {r["query_id"]: r["prediction"] for r in vote_smallest_tie(n, ["query_id"]).collect()}
    assert nearest == {1: 7, 2: 5}
    assert smallest == {1: 3, 2: 4}


def test_votes_for_every_k_equal_a_vote_for_each(spark):
    rng = np.random.default_rng(2)
    rows = [(q, r, int(rng.integers(0, 4))) for q in range(30) for r in range(1, 3 + q % 9)]
    near = spark.createDataFrame(rows, "query_id long, rank int, label int")
    for vote in (vote_nearest_tie, vote_smallest_tie, mean_target):
        found = vote(near, ["query_id"], [1, 2, 5, 7])
        got = {(r["k"], r["query_id"]): r["prediction"] for r in found.collect()}
        one = {(k, r["query_id"]): r["prediction"] for k in (1, 2, 5, 7) for r in vote(near.where(f"rank <= {k}"), ["query_id"]).collect()}
        assert got.keys() == one.keys() and all(abs(got[x] - one[x]) < 1e-12 for x in one)


def test_copies_of_rows_are_packed(spark):
    rows = spark.range(2000).selectExpr("0 AS ctx", "id AS query_id", "id AS train_id", "transform(sequence(1, 64), i -> double(id % 7)) AS features", "0 AS label")
    pairs = block_pairs(rows, rows, ["ctx"], block_rows=400)
    copied = pairs.selectExpr("sum(length(_f)) AS bytes", "sum(size(_id)) AS rows").first()
    assert copied.rows == 2 * 4 * 2000 and copied.bytes < copied.rows * 64 * 8 / 4


def test_pair_distances_cover_every_pair(spark):
    rng = np.random.default_rng(3)
    Q, X, _, q, t = _frames(spark, rng, 5, 9)
    got = pair_distances(q.drop("ctx"), t.drop("ctx", "label"), block_rows=4).collect()
    assert len(got) == 45
    for r in got:
        d = np.sqrt(((X[r["train_id"] - 1000] - Q[r["query_id"]]) ** 2).sum())
        assert abs(r["distance"] - d) < 1e-12


def test_best_param_by_score_is_the_chosen_k_of_the_search(spark, small_dir):
    chosen = {
        (r["fold_id"], r["k"], round(r["mean_validation_accuracy"], 12))
        for r in neighbors.knn_cv(spark, small_dir).where("chosen").collect()
    }
    best = {
        (r["fold_id"], r["param_value"], round(r["mean_accuracy"], 12))
        for r in neighbors.best_param_by_score(spark, small_dir).collect()
    }
    assert best == chosen and len(best) == 3


def test_knn_join_with_one_hot_context_matches_brute_force(spark):
    # Context 0 holds most rows and gets many blocks; context 1 is tiny and gets one.
    rng = np.random.default_rng(8)
    sizes = {0: (40, 90), 1: (3, 4)}
    q_rows, t_rows, ref = [], [], {}
    for c, (n_q, n_t) in sizes.items():
        Q = rng.integers(0, 4, (n_q, 3)).astype(float)
        X = rng.integers(0, 4, (n_t, 3)).astype(float)
        q_rows += [(c, c * 10_000 + i, Q[i].tolist()) for i in range(n_q)]
        t_rows += [(c, c * 10_000 + 1000 + j, X[j].tolist(), j % 3) for j in range(n_t)]
        for i, exp in _brute(Q, X, 5).items():
            ref[c * 10_000 + i] = [c * 10_000 + tid for tid, _ in exp]
    q = spark.createDataFrame(q_rows, "ctx int, query_id long, features array<double>")
    t = spark.createDataFrame(t_rows, "ctx int, train_id long, features array<double>, label int")
    got = knn_join(q, t, 5, ["ctx"], block_rows=8).collect()
    by_q = {}
    for r in got:
        by_q.setdefault(r["query_id"], []).append((r["rank"], r["train_id"]))
    assert {k: [tid for _, tid in sorted(v)] for k, v in by_q.items()} == ref
