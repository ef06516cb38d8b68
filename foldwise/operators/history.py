"""Loss histories of training runs: cleaning, mean curves, best epochs and search summaries.

A history row is one (run, set, epoch) loss. The log may hold copies of an entry, late rows
and rows whose set name differs in case or white space; ``clean_history`` settles all of
that with one grouped ``max_by`` keyed by (run_id, set_name, epoch), so the result does not
depend on file order, and groups stay small (one epoch of one run) however skewed studies are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldwise.functions.columns import norm_text

HISTORY_COLUMNS = [
    "entry_id", "run_id", "study_id", "data_set", "fold_id", "validation_fold", "candidate_id",
    "set_name", "epoch", "loss", "logged_at",
]
CURVE_KEY = ["study_id", "data_set", "fold_id", "candidate_id", "set_name", "epoch"]


def normalised(log: DataFrame) -> DataFrame:
    """Set names trimmed and lower-cased; a flag for losses that cannot be used."""
    return log.withColumn("set_name", norm_text("set_name")).withColumn(
        "bad_loss", F.col("loss").isNull() | F.isnan("loss")
    )


def latest_per_epoch(rows: DataFrame) -> DataFrame:
    """One row per (run, set, epoch): latest logged_at, ties to the larger entry_id. Copies of
    an entry are equal rows, so they collapse here too."""
    key = ["run_id", "set_name", "epoch"]
    others = [c for c in HISTORY_COLUMNS if c not in key]
    picked = rows.groupBy(*key).agg(
        F.max_by(F.struct(*others), F.struct("logged_at", "entry_id")).alias("_h")
    )
    return picked.select(*[F.col(f"_h.{c}").alias(c) if c in others else F.col(c)
                           for c in HISTORY_COLUMNS])


def clean_history(log: DataFrame) -> DataFrame:
    """Usable history: normalised set names, no null or NaN loss, one row per run, set, epoch."""
    n = normalised(log)
    return latest_per_epoch(n.where(~F.col("bad_loss")).drop("bad_loss"))


def mean_curve(history: DataFrame) -> DataFrame:
    """Mean loss over the inner-fold runs of each study, outer fold, candidate, set and epoch."""
    inner = history.where(F.col("validation_fold").isNotNull())
    return inner.groupBy(*CURVE_KEY).agg(
        F.avg("loss").alias("loss"), F.count(F.lit(1)).alias("n_runs")
    )


def best_epoch(curve: DataFrame, set_name: str = "validation") -> DataFrame:
    """Epoch of least mean loss per (study, fold, candidate), the smallest epoch on ties."""
    v = curve.where(F.col("set_name") == set_name)
    return v.groupBy("study_id", "fold_id", "candidate_id").agg(
        F.min_by("epoch", F.struct("loss", "epoch")).alias("best_epoch"),
        F.min("loss").alias("min_loss"),
    ).withColumn("refit_epochs", F.col("best_epoch") + 1)


def flag_minimum(curve: DataFrame) -> DataFrame:
    """Flag, per (study, fold, candidate, set), the row of least loss (smallest epoch on ties).
    Window partitions hold one curve: at most the epoch limit of rows."""
    w = Window.partitionBy("study_id", "fold_id", "candidate_id", "set_name").orderBy("loss", "epoch")
    return curve.withColumn("is_min", F.row_number().over(w) == 1)


def search_fits(history: DataFrame) -> DataFrame:
    """Loss of every search fit averaged over its epochs, per subtrain and validation set."""
    s = history.where(
        F.col("candidate_id").isNotNull()
        & F.col("validation_fold").isNotNull()
        & F.col("set_name").isin("subtrain", "validation")
    )
    return s.groupBy("study_id", "fold_id", "validation_fold", "candidate_id", "set_name").agg(
        F.avg("loss").alias("loss"), F.count_distinct("epoch").alias("n_epochs")
    )


def candidate_scores(summary: DataFrame) -> DataFrame:
    """Unweighted means over validation folds, per (study, fold, candidate), for each set."""
    return summary.groupBy("study_id", "fold_id", "candidate_id").agg(
        F.avg(F.when(F.col("set_name") == "subtrain", F.col("loss"))).alias("subtrain_loss"),
        F.avg(F.when(F.col("set_name") == "validation", F.col("loss"))).alias("validation_loss"),
    )


def pick_candidate(scores: DataFrame, candidates: DataFrame) -> DataFrame:
    """Per (study, fold): the candidate of least validation loss, ties to the smaller
    param_number and then the smaller candidate_id."""
    with_params = scores.where(F.col("validation_loss").isNotNull()).join(
        candidates.select("candidate_id", "param_number"), "candidate_id", "left"
    )
    order = F.struct(
        F.col("validation_loss"),
        F.coalesce(F.col("param_number"), F.lit(2**31 - 1)),
        F.col("candidate_id"),
    )
    return with_params.groupBy("study_id", "fold_id").agg(
        F.min_by(F.struct("candidate_id", "param_number", "validation_loss"), order).alias("_w")
    ).select(
        "study_id", "fold_id",
        F.col("_w.candidate_id").alias("candidate_id"),
        F.col("_w.param_number").alias("param_number"),
        F.col("_w.validation_loss").alias("mean_loss"),
    )
