"""The trainer against formulas worked by hand, finite differences and its own shard modes."""

from __future__ import annotations

import numpy as np
import pytest

from foldwise.operators.trainer import REFIT, ModelSpec, gradients, init_params, run_shard, shard_order, step_size, train


def _rows(spark, X, y, hold=None, inner=None):
    n = len(y)
    hold = [1] * n if hold is None else hold
    inner = [-1] * n if inner is None else inner
    data = [(0, i + 1, [float(v) for v in X[i]], float(y[i]), int(hold[i]), int(inner[i])) for i in range(n)]
    return spark.createDataFrame(
        data, "copy_id int, row_id long, features array<double>, target double, hold int, inner int"
    )


def test_one_full_batch_step_by_hand(spark):
    # x = [1, -1], y = [1, 0] (so y = +1, -1); one step of 0.1 from zero.
    rows = _rows(spark, [[1.0], [-1.0]], [1.0, -1.0])
    spec = ModelSpec(0, [1, 1], "logistic", epochs=1, step=0.1, batch_size=None, init="zeros", outer=-1)
    res = train(rows, [spec])
    W, b = res.weights[0]
    assert W[0, 0] == pytest.approx(0.05) and b[0] == pytest.approx(0.0)
    (loss,) = [v for _, e, s, v in res.history if s == "train" and e == 0]
    assert loss == pytest.approx(0.668460, abs=1e-6)


def test_linear_step_schedule():
    spec = ModelSpec(0, [1, 1], "logistic", 1, step=("linear", 0.1, 0.001, 50))
    assert [round(step_size(spec, e), 6) for e in (0, 25, 50, 99)] == [0.1, 0.0505, 0.001, 0.001]


@pytest.mark.parametrize("loss,out", [("logistic", 1), ("square", 1), ("softmax", 4)])
def test_gradients_match_finite_differences(loss, out):
    rng = np.random.default_rng(0)
    spec = ModelSpec(0, [3, 5, 4, out], loss, 1, seed=2)
    params = init_params(spec)
    X = rng.normal(size=(7, 3))
    y = rng.choice([-1.0, 1.0], 7) if loss == "logistic" else (
        rng.integers(0, out, 7).astype(float) if loss == "softmax" else rng.normal(size=7))
    from foldwise.operators.trainer import forward, loss_and_grad

    def total(ps):
        o, _ = forward(ps, X)
        return loss_and_grad(loss, o, y)[0].mean()

    grads = gradients(params, X, y, loss, "mean", True, l2=0.0)
    for a, g in zip(params, grads):
        for idx in list(np.ndindex(a.shape))[:6]:
            old = a[idx]
            a[idx] = old + 1e-6
            up = total(params)
            a[idx] = old - 1e-6
            down = total(params)
            a[idx] = old
            assert g[idx] == pytest.approx((up - down) / 2e-6, rel=1e-4, abs=1e-7)


def _random_problem(spark, n=60, p=4, seed=5):
    rng = np.random.default_rng(seed)
    X = rng.normal(size=(n, p))
    y = np.where(X[:, 0] - X[:, 1] > 0, 1.0, -1.0)
    hold = rng.integers(0, 3, n)
    inner = np.where(hold == 0, -1, rng.integers(0, 2, n))
    return _rows(spark, X, y, hold.tolist(), inner.tolist())


def test_full_batch_is_exact_across_shards(spark):
    rows = _random_problem(spark)
    specs = [ModelSpec(m, [4, 1], "logistic", 12, 0.3, None, init="zeros", outer=0, vfold=v)
             for m, v in enumerate([0, 1, REFIT])]
    one = train(rows, specs)
    many = train(rows, specs, shard_rows=13)
    for m in range(3):
        for a, b in zip(one.weights[m], many.weights[m]):
            assert np.allclose(a, b, atol=1e-12)
    assert len(one.history) == len(many.history)
    for x, y in zip(sorted(one.history), sorted(many.history)):
        assert x[:3] == y[:3] and x[3] == pytest.approx(y[3], abs=1e-12)


def test_minibatch_local_epochs_equal_epoch_passes(spark):
    rows = _random_problem(spark)
    specs = [ModelSpec(0, [4, 6, 1], "logistic", 4, 0.1, 7, optimizer="adam", outer=0),
             ModelSpec(1, [4, 1], "logistic", 4, 0.1, 7, optimizer="momentum", momentum=0.5, outer=0)]
    local = train(rows, specs)
    passes = train(rows, specs, local_epochs=False)
    for m in (0, 1):
        for a, b in zip(local.weights[m], passes.weights[m]):
            assert np.allclose(a, b, atol=1e-12)


def test_deep_model_learns_xor_on_several_shards(spark):
    rng = np.random.default_rng(11)
    X = rng.uniform(-1, 1, (400, 2))
    y = np.where(X[:, 0] * X[:, 1] > 0, 1.0, -1.0)
    rows = _rows(spark, X, y, hold=[0 if i % 4 == 0 else 1 for i in range(400)])
    spec = ModelSpec(0, [2, 16, 16, 1], "logistic", 60, 0.2, 10, outer=0, seed=3)
    res = train(rows, [spec], shard_rows=150)
    test_losses = [v for _, e, s, v in res.history if s == "test"]
    assert test_losses[-1] < 0.45 < test_losses[0]


def test_shard_results_summed_in_spark_equal_driver_sums(spark, monkeypatch):
    from foldwise.operators import trainer

    rows = _random_problem(spark)
    specs = [ModelSpec(m, [4, 3, 1], "logistic", 5, 0.2, None, outer=0, vfold=v, seed=9)
             for m, v in enumerate([0, REFIT])]
    direct = train(rows, specs, shard_rows=13)
    # Five shards summed two at a time: two levels of reduction before the driver.
    monkeypatch.setattr(trainer, "TREE_FAN_IN", 2)
    reduced = train(rows, specs, shard_rows=13)
    for m in (0, 1):
        for a, b in zip(direct.weights[m], reduced.weights[m]):
            assert np.allclose(a, b, atol=1e-12)
    for x, y in zip(sorted(direct.history), sorted(reduced.history)):
        assert x[:3] == y[:3] and x[3] == pytest.approx(y[3], abs=1e-12)


def test_each_block_is_one_partition_with_the_rows_of_its_own_view(spark):
    from pyspark.sql import functions as F

    from foldwise.operators.trainer import prepare_rows

    view = _random_problem(spark, n=60)
    rows = view.unionByName(view.withColumn("copy_id", F.lit(1))).unionByName(view.withColumn("copy_id", F.lit(2)))
    specs = [ModelSpec(m, [4, 1], "logistic", 1, copy_id=m % 2) for m in range(6)]
    for shard_rows, shards in ((60, 1), (20, 3), (2, 30)):
        prepared, group_of, n_shards = prepare_rows(rows, specs, shard_rows)
        assert n_shards == shards
        blocks = prepared.groupBy(F.spark_partition_id().alias("p")).agg(
            F.countDistinct("_shard", "_group").alias("blocks"), F.countDistinct("copy_id").alias("views"))
        assert {(r.blocks, r.views) for r in blocks.collect()} == {(1, 1)}
        # The third view has no model; the others are copied once per group of their models.
        assert prepared.count() == 60 * len(set(group_of.values()))
        prepared.unpersist()


@pytest.mark.parametrize("shard_rows", [1000, 25])
def test_a_model_gets_the_same_weights_alone_and_within_a_search(spark, shard_rows):
    from pyspark.sql import functions as F

    view = _random_problem(spark)
    both = view.withColumn("copy_id", F.explode(F.array(F.lit(0), F.lit(1))))
    alone = ModelSpec(0, [4, 6, 1], "logistic", 3, 0.1, 7, optimizer="adam", outer=0)
    others = [ModelSpec(m, [4, 5, 1], "logistic", 3, 0.1, 7, outer=0, copy_id=m % 2) for m in range(4)]
    within = ModelSpec(4, [4, 6, 1], "logistic", 3, 0.1, 7, optimizer="adam", outer=0, copy_id=1)
    one = train(view, [alone], shard_rows=shard_rows).weights[0]
    many = train(both, [*others, within], shard_rows=shard_rows).weights[4]
    for a, b in zip(one, many):
        assert np.allclose(a, b, atol=1e-12)


def _serial_blocks(spec, rows, n_shards, shard_of):
    """The same batches in one process: every epoch over all shards in the model's order."""
    X, y = np.stack(rows.features), rows.target.to_numpy()
    params = init_params(spec)
    for epoch in range(spec.epochs):
        moments = None
        for shard in shard_order(spec, epoch, n_shards):
            own = (shard_of == shard) & (rows.hold != spec.outer).to_numpy()
            params, moments = run_shard(spec, params, moments, X[own], y[own], rows.row_id.to_numpy()[own], epoch, shard)
    return params


def test_models_visit_the_shards_in_turn(spark):
    from pyspark.sql import functions as F

    rows = _random_problem(spark)
    n_shards = 5
    table = rows.withColumn("shard", F.pmod(F.xxhash64("row_id", F.lit(0)), F.lit(n_shards))).toPandas()
    specs = [ModelSpec(0, [4, 6, 1], "logistic", 3, 0.1, 7, optimizer="adam", outer=0),
             ModelSpec(1, [4, 1], "logistic", 4, 0.1, 7, optimizer="momentum", momentum=0.5, outer=1),
             ModelSpec(2, [4, 3, 1], "logistic", 2, 0.1, 7, outer=2)]
    result = train(rows, specs, shard_rows=12)
    for spec in specs:
        for a, b in zip(result.weights[spec.model_id], _serial_blocks(spec, table, n_shards, table.shard.to_numpy())):
            assert np.allclose(a, b, atol=1e-12)
    assert {(m, e) for m, e, _, _ in result.history} == {(s.model_id, e) for s in specs for e in range(s.epochs)}


def test_stopped_training_goes_on_from_the_last_written_epoch(spark, tmp_path):
    class Stop(Exception):
        pass

    def stop(epoch, visit):
        if (epoch, visit) == (2, 1):
            raise Stop

    rows = _random_problem(spark)
    specs = [ModelSpec(0, [4, 6, 1], "logistic", 4, 0.1, 7, optimizer="adam", outer=0),
             ModelSpec(1, [4, 1], "logistic", 4, 0.1, None, outer=0)]
    path = str(tmp_path / "state")
    straight = train(rows, specs, min_shards=3)
    with pytest.raises(Stop):
        train(rows, specs, min_shards=3, state_path=path, on_visit=stop)
    visited = []
    resumed = train(rows, specs, min_shards=3, state_path=path, on_visit=lambda *at: visited.append(at))
    assert visited == [(e, v) for e in (2, 3) for v in range(3)]
    for m in (0, 1):
        for a, b in zip(straight.weights[m], resumed.weights[m]):
            assert np.allclose(a, b, atol=1e-12)
    assert sorted(resumed.history) == sorted(straight.history)
    with pytest.raises(ValueError):
        train(rows, [ModelSpec(0, [4, 1], "logistic", 4, 0.3, 7, outer=0)], state_path=path)


def test_blocks_are_arrays_in_the_partition_of_their_number(spark):
    from foldwise.operators.trainer import Block, packed_blocks, prepare_rows

    rows = _random_problem(spark)
    prepared, group_of, n_shards = prepare_rows(rows, [ModelSpec(m, [4, 1], "logistic", 1) for m in range(3)], 25)
    blocks = packed_blocks(prepared)
    n_groups = max(group_of.values()) + 1
    for i in range(n_shards * n_groups):
        # A visit runs tasks for the blocks it needs, and no others.
        block = Block(spark.sparkContext.runJob(blocks, list, [i]))
        assert block.shard * n_groups + block.group == i and block.X.shape == (len(block.y), 4)
    blocks.unpersist()


def test_plain_descent_carries_no_moments():
    spec = ModelSpec(0, [2, 1], "square", 1, batch_size=2)
    _, moments = run_shard(spec, init_params(spec), None, np.ones((4, 2)), np.ones(4), np.arange(4), 0, 0)
    assert moments.steps == 2 and moments.first is None and moments.second is None
