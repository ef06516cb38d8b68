"""Distributed training of dense networks and linear models, many models per data pass.

Rows are hashed into *shards* of about ``shard_rows`` rows, counted in the view of the data that
a model reads, so a model is trained alike alone and within a search. The models of one view form
*model groups*: several while there are fewer shards than cores, so that they spread over the
cores, else one. Each (shard, group) block holds the rows of its own view only and is one partition,
cached as NumPy arrays, so no epoch shuffles or converts the data. The tasks take the current weights
from a broadcast.

* Mini-batch models are trained by plain sequential descent at every size: in each epoch a model
  visits the shards one after another, in a seeded order of its own, and takes its batch steps over
  a shard's rows in a fresh seeded order. One Spark job moves every model on by one shard, with a task
  for each block that a model stands at, and as different models stand at different shards, a search
  keeps the cluster busy. A shard's last batch may be short.
* Full-batch models need one job for an epoch: it sums the gradient over all rows, and the driver
  takes one exact step with the mean.
* Losses are measured on each whole set with the weights after an epoch. Scoring never changes a
  model.

Only weights, gradient sums and loss sums come back to the driver: per model, a few vectors the size
of the model. Optimiser state (momentum, Adam moments and step count) travels with the weights and is
cleared at the start of every epoch. With a folder for its state, a training that stopped goes on from
the last epoch that was written and ends with the same weights.

Set membership comes from fold columns, so all folds and candidates of a search train in
the same passes. Training rows are *copies*: ``copy_id`` names a view of the data (for
instance the rows of one outer fold's training part, standardised with that part's
statistics), ``hold`` is the row's fold within the copy and ``inner`` its inner fold inside
the copy's training part (-1 for held-out rows). A model with ``(copy_id, outer, vfold)``
trains on the rows of its copy with ``hold != outer`` and ``inner != vfold`` and is validated
on the rows with ``inner == vfold``; with ``vfold = -1`` it trains on every row with
``hold != outer`` and is tested on ``hold == outer``.
"""

from __future__ import annotations

import math
import pickle
import zlib
from collections import defaultdict, deque
from collections.abc import Callable
from dataclasses import dataclass, field, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SHARD_ROWS = 50_000
REFIT = -1
# Per-shard results of one model that one task sums.
TREE_FAN_IN = 64
# Earlier steps from which L-BFGS estimates the curvature.
LBFGS_PAIRS = 20


@dataclass
class ModelSpec:
    """One model to train. ``layers`` runs from the input width to the output width."""

    model_id: int
    layers: list[int]
    loss: str  # "logistic" (y in {-1, +1}), "square" or "softmax" (class index)
    epochs: int
    step: float | tuple = 0.1  # a constant, or ("linear", start, end, over_epochs)
    batch_size: int | None = 20  # None: full batch
    optimizer: str = "sgd"  # "sgd", "momentum" or "adam"
    momentum: float = 0.0
    beta1: float = 0.9
    beta2: float = 0.999
    eps: float = 1e-8
    grad_reduce: str = "mean"  # "mean" or "sum" over a batch
    bias: bool = True
    init: str = "uniform"  # "uniform" U(-1/sqrt(fan_in), 1/sqrt(fan_in)), or "zeros"
    outer: int = 0
    vfold: int = REFIT
    copy_id: int = 0
    l2: float = 0.0  # penalty l2/2 ||W||^2 on the weight matrices (not the biases)
    seed: int = 0
    tags: dict = field(default_factory=dict)


def step_size(spec: ModelSpec, epoch: int) -> float:
    if isinstance(spec.step, tuple):
        _, start, end, over = spec.step
        return start - (start - end) * epoch / over if epoch < over else end
    return float(spec.step)


def own_seed(spec: ModelSpec) -> int:
    """A seed from what the model is, not from its place among the models of a job."""
    return zlib.crc32(repr(replace(spec, model_id=0, copy_id=0, epochs=0, tags={})).encode())


def init_params(spec: ModelSpec) -> list[np.ndarray]:
    rng = np.random.default_rng(own_seed(spec))
    params = []
    for n_in, n_out in zip(spec.layers[:-1], spec.layers[1:]):
        if spec.init == "zeros":
            W, b = np.zeros((n_out, n_in)), np.zeros(n_out)
        else:
            bound = 1.0 / math.sqrt(n_in)
            W = rng.uniform(-bound, bound, (n_out, n_in))
            b = rng.uniform(-bound, bound, n_out)
        params += [W, b if spec.bias else np.zeros(n_out)]
    return params


def forward(params: list[np.ndarray], X: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Dense layers with ReLU between them and none after the last; returns the outputs and
    the inputs of every layer (for back-propagation)."""
    h, inputs = X, []
    n_layers = len(params) // 2
    for i in range(n_layers):
        inputs.append(h)
        z = h @ params[2 * i].T + params[2 * i + 1]
        h = np.maximum(z, 0.0) if i < n_layers - 1 else z
    return h, inputs


def loss_and_grad(loss: str, out: np.ndarray, y: np.ndarray, losses: bool = True) -> tuple[np.ndarray | None, np.ndarray]:
    """Per-row losses (None without ``losses``) and their gradient with respect to the outputs."""
    per_row = None
    if loss == "logistic":
        f = out[:, 0]
        z = -y * f
        if losses:
            per_row = np.maximum(z, 0) + np.log1p(np.exp(-np.abs(z)))
        g = (-y / (1.0 + np.exp(-z)))[:, None]
        return per_row, g
    if loss == "square":
        d = out[:, 0] - y
        return d * d if losses else None, (2.0 * d)[:, None]
    if loss == "softmax":
        m = out.max(axis=1, keepdims=True)
        e = np.exp(out - m)
        s = e.sum(axis=1, keepdims=True)
        idx = y.astype(np.int64)
        if losses:
            per_row = (np.log(s[:, 0]) + m[:, 0]) - out[np.arange(len(idx)), idx]
        g = e / s
        g[np.arange(len(idx)), idx] -= 1.0
        return per_row, g
    raise ValueError(f"unknown loss {loss}")


def gradients(params, X, y, loss: str, reduce: str, bias: bool, l2: float = 0.0,
              into: list[np.ndarray] | None = None) -> list[np.ndarray]:
    """Gradient for every parameter, written to the arrays ``into`` where they are given."""
    out, inputs = forward(params, X)
    _, g = loss_and_grad(loss, out, y, losses=False)
    return _back(params, inputs, g, reduce, bias, l2, into)


def _back(params, inputs, g, reduce: str, bias: bool, l2: float = 0.0, into=None) -> list[np.ndarray]:
    """Back-propagation of the gradient ``g`` of the outputs."""
    if reduce == "mean":
        g = g / max(1, len(g))
    grads = into or [np.empty_like(a) for a in params]
    for i in reversed(range(len(params) // 2)):
        h = inputs[i]
        np.matmul(g.T, h, out=grads[2 * i])
        if bias:
            g.sum(axis=0, out=grads[2 * i + 1])
        else:
            grads[2 * i + 1][:] = 0.0
        if l2:
            grads[2 * i] += l2 * params[2 * i]
        if i > 0:
            g = (g @ params[2 * i]) * (h > 0)
    return grads


def membership(spec: ModelSpec, copy: np.ndarray, hold: np.ndarray, inner: np.ndarray):
    """Boolean masks (train set, evaluation set) of a model over a block of rows."""
    mine = copy == spec.copy_id
    in_part = mine & (hold != spec.outer)
    if spec.vfold == REFIT:
        return in_part, mine & (hold == spec.outer)
    return in_part & (inner != spec.vfold), in_part & (inner == spec.vfold)


def shard_order(spec: ModelSpec, epoch: int, n_shards: int) -> list[int]:
    """The order in which a model visits the shards in an epoch."""
    return np.random.default_rng([own_seed(spec), epoch, 11]).permutation(n_shards).tolist()


@dataclass
class Moments:
    """What an optimiser remembers within an epoch: its steps so far, and sums of gradients (momentum
    or Adam's first) and of their squares, for all parameters in a row. Those it has no use for are None."""

    steps: int
    first: np.ndarray | None
    second: np.ndarray | None


def run_shard(spec: ModelSpec, params, moments: Moments | None, X, y, row_ids, epoch: int, shard: int):
    """Mini-batch steps over the rows of one shard; returns the new parameters and moments."""
    if spec.optimizer not in ("sgd", "momentum", "adam"):
        raise ValueError(f"unknown optimizer {spec.optimizer}")
    rng = np.random.default_rng([own_seed(spec), epoch, shard, 7])
    order = np.argsort(row_ids, kind="stable")
    order = order[rng.permutation(len(order))]
    lr = step_size(spec, epoch)
    # All parameters lie in one array, and their gradients in another, so a step is a few operations.
    w = _flat(params)
    g, t = np.empty_like(w), np.empty_like(w)
    p, grads = _unflat(w, params), _unflat(g, params)
    m = moments or Moments(0, None if spec.optimizer == "sgd" else np.zeros_like(w),
                           np.zeros_like(w) if spec.optimizer == "adam" else None)
    bs = spec.batch_size
    for s in range(0, len(order), bs):
        idx = order[s : s + bs]
        gradients(p, X.take(idx, axis=0), y.take(idx), spec.loss, spec.grad_reduce, spec.bias, spec.l2, grads)
        m.steps += 1
        if spec.optimizer == "sgd":
            g *= lr
        elif spec.optimizer == "momentum":
            m.first *= spec.momentum
            m.first += g
            np.multiply(m.first, lr, out=g)
        else:
            m.first *= spec.beta1
            m.first += np.multiply(g, 1.0 - spec.beta1, out=t)
            m.second *= spec.beta2
            np.multiply(g, 1.0 - spec.beta2, out=t)
            t *= g
            m.second += t
            np.divide(m.second, 1.0 - spec.beta2**m.steps, out=t)
            np.sqrt(t, out=t)
            t += spec.eps
            np.divide(m.first, 1.0 - spec.beta1**m.steps, out=g)
            g *= lr
            g /= t
        w -= g
    return p, m


def _flat(params) -> np.ndarray:
    return np.concatenate([a.ravel() for a in params])


def _unflat(vec: np.ndarray, like) -> list[np.ndarray]:
    out, pos = [], 0
    for a in like:
        out.append(vec[pos : pos + a.size].reshape(a.shape))
        pos += a.size
    return out


class Block:
    """The rows of one (shard, group) block, which is a whole partition."""

    def __init__(self, packed: list[bytes]):
        chunks = [pickle.loads(b) for b in packed]
        self.shard, self.group = chunks[0][:2]
        self.X, self.y, self.copy, self.hold, self.inner, self.row_id = (
            c[0] if len(c) == 1 else np.concatenate(c) for c in list(zip(*chunks, strict=True))[2:])
        self._key = self._sets = None

    def sets(self, spec: ModelSpec) -> tuple[tuple, tuple]:
        """(features, targets, ids) of a model's training rows and of its evaluation rows. Models of the
        same rows that follow one another share them."""
        key = spec.copy_id, spec.outer, spec.vfold
        if key != self._key:
            self._sets = None
            self._sets = tuple(
                tuple(a if mask.all() else a[mask] for a in (self.X, self.y, self.row_id))
                for mask in membership(spec, self.copy, self.hold, self.inner))
            self._key = key
        return self._sets


def _by_rows(specs: list[ModelSpec]) -> list[ModelSpec]:
    """Models of the same rows one after another."""
    return sorted(specs, key=lambda s: (s.copy_id, s.outer, s.vfold, s.model_id))


def _pass_fn(bc, group_of: dict[int, int]):
    """The task of one epoch pass over one block: for each model, the number of its training rows, their
    loss, the same of its evaluation rows, and the summed gradient."""

    def run(packed):
        packed = list(packed)
        if not packed:
            return
        block = Block(packed)
        specs, weights, todo = pickle.loads(bc.value)
        for spec in _by_rows([s for s in specs if group_of[s.model_id] == block.group]):
            step_now, eval_now = todo[spec.model_id]
            params = weights[spec.model_id]
            (X, y, _), (X_eval, y_eval, _) = block.sets(spec)
            sums, vec = np.zeros(4), None
            if len(y):
                out, inputs = forward(params, X)
                per_row, g = loss_and_grad(spec.loss, out, y)
                sums[:2] = len(y), per_row.sum()
                if step_now:
                    vec = _flat(_back(params, inputs, g, "sum", spec.bias))
            if eval_now and len(y_eval):
                out, _ = forward(params, X_eval)
                sums[2:] = len(y_eval), loss_and_grad(spec.loss, out, y_eval)[0].sum()
            yield (spec.model_id, block.shard), (sums, vec)

    return run


def _visit_fn(bc):
    """Mini-batch steps of the models that stand at one block."""

    def run(packed):
        packed = list(packed)
        if not packed:
            return
        block = Block(packed)
        epoch, n_groups, at_block = pickle.loads(bc.value)
        models = {spec.model_id: (spec, *state) for spec, *state in at_block[block.shard * n_groups + block.group]}
        for spec in _by_rows([m[0] for m in models.values()]):
            (X, y, row_id), _ = block.sets(spec)
            if len(y):
                yield spec.model_id, run_shard(*models[spec.model_id], X, y, row_id, epoch, block.shard)

    return run


def _add_parts(a: tuple, b: tuple) -> tuple:
    """The sum of the results of two shards of one model."""
    return a[0] + b[0], b[1] if a[1] is None else a[1] if b[1] is None else a[1] + b[1]


def reduce_parts(parts: RDD, n_shards: int, fan_in: int = TREE_FAN_IN) -> RDD:
    """Sum per-shard results per model inside Spark, ``fan_in`` shards at a time, until one result
    per model remains: the driver receives one vector per model, however many shards there are."""
    width = n_shards
    while width > 1:
        width = math.ceil(width / fan_in)
        parts = parts.map(lambda kv: ((kv[0][0], kv[0][1] // fan_in), kv[1])).reduceByKey(
            _add_parts, min(parts.getNumPartitions(), parts.context.defaultParallelism))
    return parts


def _set_losses(spec, params, sets):
    out = []
    for (X, y, _), name in zip(sets, set_names(spec)):
        if len(y):
            o, _ = forward(params, X)
            per_row, _ = loss_and_grad(spec.loss, o, y)
            out.append((name, float(per_row.mean())))
    return out


def _local_fn(bc, group_of: dict[int, int], record_loss: bool):
    """All epochs of every model of a group inside one task, used when the rows form a single
    shard (at most ``shard_rows`` rows): the same steps as the per-epoch passes with one
    shard, without a Spark job per epoch."""

    def run(packed):
        packed = list(packed)
        if not packed:
            return
        block = Block(packed)
        specs, weights = pickle.loads(bc.value)
        for spec in _by_rows([s for s in specs if group_of[s.model_id] == block.group]):
            params, sets, losses = weights[spec.model_id], block.sets(spec), []
            X, y, row_id = sets[0]
            for epoch in range(spec.epochs):
                if len(y):
                    if spec.batch_size is None:
                        grads = gradients(params, X, y, spec.loss, "mean", spec.bias, spec.l2)
                        lr = step_size(spec, epoch)
                        params = [w - lr * ga for w, ga in zip(params, grads)]
                    else:
                        params, _ = run_shard(spec, params, None, X, y, row_id, epoch, 0)
                if record_loss:
                    losses += [(spec.model_id, epoch, n, v) for n, v in _set_losses(spec, params, sets)]
            yield spec.model_id, params, losses

    return run


@dataclass
class TrainResult:
    specs: list[ModelSpec]
    weights: dict[int, list[np.ndarray]]
    history: list[tuple[int, int, str, float]]  # (model_id, epoch, set, mean loss)

    def history_frame(self, spark: SparkSession) -> DataFrame:
        """Loss after every epoch, per model and set: models x epochs x 2 rows."""
        rows = [(int(m), int(e), s, float(v)) for m, e, s, v in self.history]
        return spark.createDataFrame(rows, "model_id long, epoch int, set_name string, loss double")


def set_names(spec: ModelSpec) -> tuple[str, str]:
    return ("train", "test") if spec.vfold == REFIT else ("subtrain", "validation")


def model_groups(specs: list[ModelSpec], n_groups: int) -> dict[int, int]:
    """A group for each model: models of one view of the data together, each view's models split so
    that there are about ``n_groups`` groups in all."""
    by_copy = defaultdict(list)
    for s in specs:
        by_copy[s.copy_id].append(s.model_id)
    group_of, first = {}, 0
    for _, ids in sorted(by_copy.items()):
        n = min(len(ids), math.ceil(n_groups / len(by_copy)))
        group_of |= {m: first + i % n for i, m in enumerate(ids)}
        first += n
    return group_of


def prepare_rows(rows: DataFrame, specs: list[ModelSpec], shard_rows: int = SHARD_ROWS,
                 min_shards: int = 1) -> tuple[DataFrame, dict[int, int], int]:
    """Rows with one partition per (shard, model group), the group of each model, and the number of
    shards. Rows of a view that no model reads are left out."""
    n_rows = rows.groupBy("copy_id").count().agg(F.max("count")).first()[0] or 0
    n_shards = max(min_shards, math.ceil(n_rows / shard_rows))
    group_of = model_groups(specs, math.ceil(rows.sparkSession.sparkContext.defaultParallelism / n_shards))
    readers = defaultdict(set)
    for s in specs:
        readers[s.copy_id].add(group_of[s.model_id])
    groups = F.create_map(*(c for copy, found in readers.items()
                            for c in (F.lit(copy), F.array(*map(F.lit, sorted(found))))))
    n_groups = max(group_of.values()) + 1
    prepared = (
        rows.withColumn("_shard", F.pmod(F.xxhash64("row_id", F.lit(0)), F.lit(n_shards)).cast("int"))
        .withColumn("_group", F.explode(groups[F.col("copy_id")]))
        .withColumn("_block", F.col("_shard") * n_groups + F.col("_group"))
        .repartitionById(n_shards * n_groups, F.col("_block"))
    )
    return prepared, group_of, n_shards


def packed_blocks(prepared: DataFrame) -> RDD:
    """The prepared rows as cached arrays, pickled some thousand rows at a time. Partition i is block i."""

    def pack(batches):
        for b in batches:
            if b.num_rows:
                X = b["features"].flatten().to_numpy(zero_copy_only=False).reshape(b.num_rows, -1)
                rest = [b[c].to_numpy(zero_copy_only=False) for c in ("target", "copy_id", "hold", "inner", "row_id")]
                chunk = pickle.dumps((b["_shard"][0].as_py(), b["_group"][0].as_py(), X, *rest), protocol=5)
                yield pa.RecordBatch.from_pydict({"packed": pa.array([chunk], pa.binary())})

    rows = prepared.select(
        "_shard", "_group", F.col("features").cast("array<double>").alias("features"),
        F.col("target").cast("double").alias("target"), "copy_id", "hold", "inner", "row_id")
    packed = rows.mapInArrow(pack, "packed binary").rdd
    return packed.map(lambda r: bytes(r[0])).persist(StorageLevel.MEMORY_AND_DISK_DESER)


def _run_pass(blocks: RDD, group_of: dict[int, int], n_shards: int, specs: list[ModelSpec],
              weights: dict, todo: dict) -> dict:
    """One Spark job over the blocks for the models in ``todo``; what ``_pass_fn`` gives, per model."""
    payload = pickle.dumps(([s for s in specs if s.model_id in todo], {m: weights[m] for m in todo}, todo))
    bc = blocks.context.broadcast(payload)
    parts = reduce_parts(blocks.mapPartitions(_pass_fn(bc, group_of)), n_shards, TREE_FAN_IN).collect()
    bc.unpersist()
    return {model_id: part for (model_id, _), part in parts}


def _visit_shards(blocks: RDD, group_of: dict[int, int], n_shards: int, epoch: int,
                  specs: list[ModelSpec], weights: dict, on_visit: Callable[[int, int], None] | None) -> None:
    """One epoch of mini-batch training, which updates ``weights``: a Spark job for each place in the
    models' orders of shards, with tasks only for the blocks that a model stands at."""
    sc = blocks.context
    n_groups = max(group_of.values()) + 1
    orders = {s.model_id: shard_order(s, epoch, n_shards) for s in specs}
    moments: dict[int, Moments] = {}
    for visit in range(n_shards):
        at_block = defaultdict(list)
        for s in specs:
            block = orders[s.model_id][visit] * n_groups + group_of[s.model_id]
            at_block[block].append((s, weights[s.model_id], moments.get(s.model_id)))
        bc = sc.broadcast(pickle.dumps((epoch, n_groups, dict(at_block))))
        for model_id, (params, kept) in sc.runJob(blocks, _visit_fn(bc), sorted(at_block)):
            weights[model_id], moments[model_id] = params, kept
        bc.unpersist()
        if on_visit:
            on_visit(epoch, visit)


class TrainingState:
    """The weights and losses of a training after each epoch, in a folder that every machine reaches.
    An epoch counts once its folder is committed, so a stop while writing leaves the one before."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path

    def write(self, done: int, specs: list[ModelSpec], weights: dict, history: list) -> None:
        rows = [(s.model_id, own_seed(s), pickle.dumps((weights[s.model_id], [h for h in history if h[0] == s.model_id])))
                for s in specs]
        frame = self._spark.createDataFrame(rows, "model_id long, settings long, state binary")
        frame.coalesce(1).write.mode("append").parquet(f"{self._path}/done={done}")

    def last(self, specs: list[ModelSpec]) -> tuple[int, dict, list]:
        """Epochs done, weights and losses; 0 epochs and fresh weights where nothing was written."""
        fresh = 0, {s.model_id: init_params(s) for s in specs}, []
        try:
            found = self._spark.read.schema("model_id long, settings long, state binary, done int").parquet(self._path)
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return fresh
        done = found.agg(F.max("done")).first()[0]
        if done is None:
            return fresh
        rows = {r["model_id"]: r for r in found.where(F.col("done") == done).collect()}
        if {m: r["settings"] for m, r in rows.items()} != {s.model_id: own_seed(s) for s in specs}:
            raise ValueError(f"{self._path} holds the training of other models")
        states = {m: pickle.loads(r["state"]) for m, r in rows.items()}
        return done, {m: w for m, (w, _) in states.items()}, [h for _, own in states.values() for h in own]


def train(rows: DataFrame, specs: list[ModelSpec], shard_rows: int = SHARD_ROWS,
          record_loss: bool = True, local_epochs: bool = True, min_shards: int = 1,
          state_path: str | None = None, on_visit: Callable[[int, int], None] | None = None) -> TrainResult:
    """Train every model in ``specs`` on ``rows`` (row_id, features, target, copy_id, hold, inner).

    When the rows form a single shard and ``local_epochs`` is on, each model group runs all its
    epochs in one task, with the same steps. With ``state_path`` the state is written there after
    every epoch, and a training that finds one goes on from it. ``on_visit`` is called with the epoch
    and the number of the visit whenever the mini-batch models have left a shard."""
    spark = rows.sparkSession
    sc = spark.sparkContext
    prepared, group_of, n_shards = prepare_rows(rows, specs, shard_rows, min_shards)
    blocks = packed_blocks(prepared)
    history: list[tuple[int, int, str, float]] = []
    max_epochs = max(s.epochs for s in specs)
    if n_shards == 1 and local_epochs and not state_path:
        weights = {s.model_id: init_params(s) for s in specs}
        try:
            bc = sc.broadcast(pickle.dumps((specs, weights)))
            for model_id, params, losses in blocks.mapPartitions(_local_fn(bc, group_of, record_loss)).collect():
                weights[model_id] = params
                history += losses
            bc.unpersist()
        finally:
            blocks.unpersist()
        return TrainResult(specs, weights, history)
    state = TrainingState(spark, state_path) if state_path else None
    done, weights, history = state.last(specs) if state else (0, {s.model_id: init_params(s) for s in specs}, [])
    try:
        for p in range(done, max_epochs + 1):
            todo = {}
            for s in specs:
                step_now = p < s.epochs and s.batch_size is None
                eval_now = record_loss and 1 <= p <= s.epochs
                if step_now or eval_now:
                    todo[s.model_id] = (step_now, eval_now)
            if todo:
                parts = _run_pass(blocks, group_of, n_shards, specs, weights, todo)
                _combine(specs, weights, history, parts, p, todo)
            moving = [s for s in specs if p < s.epochs and s.batch_size is not None]
            if moving:
                _visit_shards(blocks, group_of, n_shards, p, moving, weights, on_visit)
            if state and p < max_epochs:
                state.write(p + 1, specs, weights, history)
    finally:
        blocks.unpersist()
    return TrainResult(specs, weights, history)


class _Descent:
    """L-BFGS from one starting point, asked for its next ``trial`` and told the loss there."""

    def __init__(self, start: np.ndarray):
        self.trial, self.x, self.loss, self.grad = start, start, math.inf, None
        self.direction, self.step = np.zeros_like(start), 1.0
        self.pairs: deque = deque(maxlen=LBFGS_PAIRS)

    def tell(self, loss: float, grad: np.ndarray) -> None:
        if self.grad is not None:
            slope = float(self.grad @ self.direction)
            if loss > self.loss + 1e-4 * self.step * slope:
                # Too far: the lowest point of the parabola through both losses and the slope.
                lowest = -slope * self.step**2 / (2 * (loss - self.loss - self.step * slope))
                self.step = min(max(lowest, 0.1 * self.step), 0.5 * self.step)
                self.trial = self.x + self.step * self.direction
                return
            s, y = self.trial - self.x, grad - self.grad
            if s @ y > 1e-12 * (y @ y):
                self.pairs.append((s, y, 1.0 / (s @ y)))
        self.x, self.loss, self.grad = self.trial, loss, grad
        q, used = grad.copy(), []
        for s, y, r in reversed(self.pairs):
            used.append(r * (s @ q))
            q -= used[-1] * y
        if self.pairs:
            s, y, r = self.pairs[-1]
            q /= r * (y @ y)
        for (s, y, r), a in zip(self.pairs, reversed(used)):
            q += (a - r * (y @ q)) * s
        self.direction = -q
        self.step = 1.0 if self.pairs else 1.0 / max(1.0, float(np.linalg.norm(grad)))
        self.trial = self.x + self.step * self.direction

    def settled(self, tolerance: float) -> bool:
        """At the optimum, or at a point that rounding keeps from improving."""
        return self.grad is not None and (float(np.abs(self.grad).max()) <= tolerance or self.step < 1e-12)


def minimise(rows: DataFrame, specs: list[ModelSpec], tolerance: float = 1e-4,
             shard_rows: int = SHARD_ROWS) -> TrainResult:
    """Models at the least mean loss + l2/2 ||W||^2 over their whole training rows: no partial
    derivative exceeds ``tolerance``. For models with one layer that is the only optimum.

    Each pass over the rows is one Spark job that gives the loss and gradient of every model not
    settled yet, so a search with hundreds of fits reads its rows as often as its slowest fit."""
    prepared, group_of, n_shards = prepare_rows(rows, specs, shard_rows)
    blocks = packed_blocks(prepared)
    weights = {s.model_id: init_params(s) for s in specs}
    descents = {m: _Descent(_flat(w)) for m, w in weights.items()}
    l2 = {s.model_id: _flat([np.full_like(a, s.l2 * (i % 2 == 0)) for i, a in enumerate(weights[s.model_id])])
          for s in specs}
    todo = {m: (True, False) for m in weights}
    try:
        while todo:
            trials = {m: _unflat(descents[m].trial, weights[m]) for m in todo}
            told = _run_pass(blocks, group_of, n_shards, specs, trials, todo)
            for m, ((n, loss, _, _), vec) in told.items():
                if n:
                    x = descents[m].trial
                    descents[m].tell(loss / n + float(l2[m] @ (x * x)) / 2, vec / n + l2[m] * x)
            todo = {m: t for m, t in todo.items() if m in told and told[m][0][0] and not descents[m].settled(tolerance)}
    finally:
        blocks.unpersist()
    return TrainResult(specs, {m: _unflat(descents[m].x, w) for m, w in weights.items()}, [])


def _combine(specs, weights, history, parts, p, todo) -> None:
    by_id = {s.model_id: s for s in specs}
    for mid, ((n, loss, n_eval, eval_loss), vec) in parts.items():
        spec = by_id[mid]
        if todo[mid][1]:
            for name, rows, total in zip(set_names(spec), (n, n_eval), (loss, eval_loss)):
                if rows:
                    history.append((mid, p - 1, name, float(total / rows)))
        if vec is not None:
            g = _unflat(vec / n, weights[mid])
            if spec.l2:
                g = [ga + spec.l2 * w if i % 2 == 0 else ga
                     for i, (ga, w) in enumerate(zip(g, weights[mid]))]
            weights[mid] = [w - step_size(spec, p) * ga for w, ga in zip(weights[mid], g)]


def score(rows: DataFrame, result: TrainResult, model_ids: list[int] | None = None,
          only_eval_set: bool = True) -> DataFrame:
    """Outputs of trained models for rows: one row per (model, row) with ``scores``.

    With ``only_eval_set`` each model scores only its held-out rows. Weights travel in a
    broadcast; rows are processed in Arrow batches by ``mapInPandas``.
    """
    sc = rows.sparkSession.sparkContext
    chosen = [s for s in result.specs if model_ids is None or s.model_id in model_ids]
    bc = sc.broadcast(pickle.dumps({"specs": chosen,
                                    "weights": {s.model_id: result.weights[s.model_id] for s in chosen}}))
    cols = ["row_id", "features", "copy_id", "hold", "inner"]

    def run(batches):
        payload = pickle.loads(bc.value)
        for pdf in batches:
            if pdf.empty:
                continue
            X = np.stack(pdf["features"].to_numpy()).astype(np.float64)
            copy = pdf["copy_id"].to_numpy()
            hold = pdf["hold"].to_numpy()
            inner = pdf["inner"].to_numpy()
            for spec in payload["specs"]:
                if only_eval_set:
                    _, mask = membership(spec, copy, hold, inner)
                else:
                    mask = copy == spec.copy_id
                if not mask.any():
                    continue
                out, _ = forward(payload["weights"][spec.model_id], X[mask])
                yield pd.DataFrame({
                    "model_id": spec.model_id,
                    "row_id": pdf["row_id"].to_numpy()[mask],
                    "scores": list(out.astype(np.float64)),
                })

    return rows.select(*cols).mapInPandas(run, "model_id long, row_id long, scores array<double>")
