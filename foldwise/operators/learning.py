"""Cross-validated training on top of the trainer: training copies, early stopping, scoring.

``outer_copies`` builds one copy of the data per outer fold, standardised with statistics of
that fold's training part only (so no held-out value leaks into the scaling) and tagged with
inner folds. ``early_stopping`` trains every configuration on each inner fold to its epoch
limit in one trainer run, averages the validation curves, picks the first epoch of least mean
validation loss, and refits every configuration from scratch for best epoch + 1 epochs in a
second run.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.operators import folds as FO
from foldwise.operators import scaling as S
from foldwise.operators.trainer import REFIT, ModelSpec, TrainResult, score, train


def standardise_whole(rows: DataFrame) -> DataFrame:
    """Features z-scored over all rows (sample sd); constant features are dropped."""
    return S.standardise_dropping_constant(rows, S.array_stats(rows))


def kept_width(rows: DataFrame) -> int:
    """Feature width of standardised rows (a one-row aggregate)."""
    return int(rows.agg(F.max(F.size("features"))).first()[0] or 0)


def outer_copies(
    rows: DataFrame,
    k_outer: int = 3,
    k_inner: int = 3,
    scale_features: bool = True,
    scale_target: bool = False,
    inner_rule: str = "hash",
) -> DataFrame:
    """One copy of all rows per outer fold f (copy_id = f, hold = fold_id), standardised with
    the mean and sample sd of f's training part (a constant feature is only centred), with
    inner folds by md5 of '<f>:<id>' inside the training part (-1 on fold f), or with
    ``inner_rule='stratified'`` unshuffled per-class folds in id order.

    ``rows`` has row_id, features, target and fold_id."""
    copies = rows.withColumn("copy_id", F.explode(F.sequence(F.lit(0), F.lit(k_outer - 1))))
    part = copies.where(F.col("fold_id") != F.col("copy_id"))
    if scale_features:
        stats = S.array_stats(part, ["copy_id"])
        copies = S.apply_array_zscore(copies, stats, on=["copy_id"])
    if scale_target:
        t = part.groupBy("copy_id").agg(F.avg("target").alias("_tm"), F.stddev_samp("target").alias("_ts"))
        copies = copies.join(F.broadcast(t), "copy_id").withColumn(
            "target", (F.col("target") - F.col("_tm")) / F.col("_ts")
        ).drop("_tm", "_ts")
    in_part = copies.where(F.col("fold_id") != F.col("copy_id"))
    if inner_rule == "stratified":
        inner = FO.stratified_folds(in_part.select("copy_id", "row_id", F.col("target").alias("label")),
                                    "row_id", "label", k_inner, ["copy_id"], "inner").drop("label")
    else:
        inner = FO.kfold_assign(in_part.select("copy_id", "row_id"), "row_id", k_inner,
                                seed=F.col("copy_id"), partition_cols=["copy_id"], fold_col="inner")
    return (
        copies.join(inner.hint("merge"), ["copy_id", "row_id"], "left")
        .select(
            "copy_id", "row_id", "features", "target",
            F.col("fold_id").cast("int").alias("hold"),
            F.coalesce(F.col("inner"), F.lit(-1)).cast("int").alias("inner"),
        )
    )


def train_test_copy(rows: DataFrame, test_fold: int = 0) -> DataFrame:
    """A single copy for a fixed split: rows of ``test_fold`` are the test set."""
    return rows.select(
        F.lit(0).alias("copy_id"), "row_id", "features", "target",
        F.col("fold_id").cast("int").alias("hold"), F.lit(-1).alias("inner"),
    )


@dataclass
class Config:
    """One configuration trained with early stopping inside one copy of the data."""

    key: tuple
    copy_id: int
    outer: int
    make: Callable[[int, int, int, int, int], ModelSpec]  # (model_id, copy, outer, vfold, epochs)
    max_epochs: int


@dataclass
class EarlyStopped:
    refit: TrainResult
    best_epoch: dict  # key -> best epoch (from 0)
    curves: dict  # key -> list of (epoch, mean subtrain loss, mean validation loss)
    refit_ids: dict  # key -> model id of the refit
    inner: TrainResult


def _mean_curves(result: TrainResult, owner: dict) -> dict:
    sums = defaultdict(lambda: defaultdict(lambda: [0.0, 0, 0.0, 0]))
    for mid, epoch, set_name, loss in result.history:
        acc = sums[owner[mid]][epoch]
        if set_name == "subtrain":
            acc[0] += loss
            acc[1] += 1
        else:
            acc[2] += loss
            acc[3] += 1
    curves = {}
    for key, by_epoch in sums.items():
        curves[key] = [
            (e, a[0] / a[1] if a[1] else float("nan"), a[2] / a[3] if a[3] else float("nan"))
            for e, a in sorted(by_epoch.items())
        ]
    return curves


def early_stopping(rows: DataFrame, configs: list[Config], k_inner: int,
                   shard_rows: int | None = None) -> EarlyStopped:
    """Inner fits to the epoch limit, best epoch by mean validation loss (first on ties),
    then a refit of each configuration for best epoch + 1 epochs."""
    kw = {} if shard_rows is None else {"shard_rows": shard_rows}
    specs, owner = [], {}
    for c in configs:
        for v in range(k_inner):
            mid = len(specs)
            specs.append(c.make(mid, c.copy_id, c.outer, v, c.max_epochs))
            owner[mid] = c.key
    inner = train(rows, specs, **kw)
    curves = _mean_curves(inner, owner)
    best = {}
    for c in configs:
        pts = [(val, e) for e, _, val in curves.get(c.key, []) if val == val]
        best[c.key] = min(pts)[1] if pts else c.max_epochs - 1
    refit_specs, refit_ids = [], {}
    for c in configs:
        mid = len(refit_specs)
        refit_specs.append(c.make(mid, c.copy_id, c.outer, REFIT, best[c.key] + 1))
        refit_ids[c.key] = mid
    refit = train(rows, refit_specs, **kw)
    return EarlyStopped(refit, best, curves, refit_ids, inner)


def held_out_scores(rows: DataFrame, result: TrainResult) -> DataFrame:
    """Scores of every model on its held-out rows, with the row's target."""
    s = score(rows, result)
    copy_of = {sp.model_id: sp.copy_id for sp in result.specs}
    copy_map = F.create_map(*[x for m, c in copy_of.items() for x in (F.lit(m), F.lit(c))])
    return s.withColumn("copy_id", copy_map[F.col("model_id")]).join(
        rows.select("copy_id", "row_id", "target"), ["copy_id", "row_id"]
    )


def final_test_loss(result: TrainResult) -> dict[int, float]:
    """Each refit model's loss on its held-out set after its last epoch."""
    last = {}
    epochs = {s.model_id: s.epochs for s in result.specs}
    for mid, epoch, set_name, loss in result.history:
        if set_name == "test" and epoch == epochs[mid] - 1:
            last[mid] = loss
    return last
