"""Held-out metrics of scored rows.

Scores arrive as one row per scored row (``fold_scores``): a retry of the same
(study, fold, algorithm, row) may appear later with different scores. ``latest_scores``
keeps the final retry with a grouped ``max_by`` (partial aggregation, tiny groups), and
``clean_scores`` drops rows that cannot be scored. The metrics are then plain aggregates
keyed by (study_id, data_set, fold_id, algorithm).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.functions.columns import (
    all_finite,
    argmax_first,
    cross_entropy,
    logistic_loss,
    signed_label,
)

SCORE_KEY = ["study_id", "fold_id", "algorithm", "row_id"]
GROUP_KEY = ["study_id", "data_set", "fold_id", "algorithm"]
SCORE_COLUMNS = [
    "score_id", "study_id", "data_set", "task", "fold_id", "algorithm", "row_id", "label", "scores",
]


def latest_scores(scores: DataFrame) -> DataFrame:
    """The last retry of each (study, fold, algorithm, row): latest scored_at, then larger score_id."""
    cols = [c for c in SCORE_COLUMNS if c not in SCORE_KEY]
    picked = scores.groupBy(*SCORE_KEY).agg(
        F.max_by(F.struct(*cols), F.struct("scored_at", "score_id")).alias("_s")
    )
    return picked.select(*SCORE_KEY, *[F.col(f"_s.{c}").alias(c) for c in cols]).select(
        *SCORE_COLUMNS
    )


def usable() -> Column:
    """A scored row is usable when it has a label and only finite scores."""
    return F.col("label").isNotNull() & all_finite("scores")


def clean_scores(scores: DataFrame) -> DataFrame:
    """Latest retries with a label and only finite scores."""
    return latest_scores(scores).where(usable())


def with_prediction(scores: DataFrame) -> DataFrame:
    """Binary: 1 when scores[0] > 0; multiclass: first index of the largest score."""
    return scores.withColumn(
        "prediction",
        F.when(F.col("task") == "binary", (F.get("scores", 0) > 0).cast("int"))
        .when(F.col("task") == "multiclass", argmax_first("scores"))
        .cast("int"),
    )


def accuracy(clean: DataFrame) -> DataFrame:
    """Share of correct predictions per (study, data set, fold, algorithm), classification only."""
    p = with_prediction(clean.where(F.col("task").isin("binary", "multiclass")))
    return p.groupBy(*GROUP_KEY).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg((F.col("prediction").cast("double") == F.col("label")).cast("double")).alias("accuracy"),
    )


def square_loss(clean: DataFrame) -> DataFrame:
    """Mean squared error of scores[0] against the target, regression only."""
    r = clean.where(F.col("task") == "regression")
    return r.groupBy(*GROUP_KEY).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(F.pow(F.get("scores", 0) - F.col("label"), 2)).alias("mse"),
    )


def r2_score(clean: DataFrame) -> DataFrame:
    """1 - SSE / SST per group; null when the targets are constant (SST = 0).

    SST comes from the group's population variance times its count, so one pass suffices.
    """
    r = clean.where(F.col("task") == "regression")
    g = r.groupBy(*GROUP_KEY).agg(
        F.sum(F.pow(F.get("scores", 0) - F.col("label"), 2)).alias("sse"),
        (F.var_pop("label") * F.count(F.lit(1))).alias("sst"),
    )
    return g.select(
        *GROUP_KEY,
        F.when(F.col("sst") > 0, 1 - F.col("sse") / F.col("sst")).alias("r2"),
    )


def binary_logistic_loss(clean: DataFrame) -> DataFrame:
    """Mean ln(1 + exp(-y f)) with y = +1 for label 1, else -1, computed without overflow."""
    b = clean.where(F.col("task") == "binary")
    return b.groupBy(*GROUP_KEY).agg(
        F.avg(logistic_loss(signed_label("label"), F.get("scores", 0))).alias("loss")
    )


def multiclass_cross_entropy(clean: DataFrame) -> DataFrame:
    """Mean of logsumexp(scores) - scores[label], with a shift by the largest score."""
    m = clean.where(F.col("task") == "multiclass")
    return m.groupBy(*GROUP_KEY).agg(F.avg(cross_entropy("scores", "label")).alias("loss"))


def confusion(clean: DataFrame) -> DataFrame:
    p = with_prediction(clean.where(F.col("task") == "multiclass"))
    return p.groupBy(
        *GROUP_KEY,
        F.col("label").cast("int").alias("true_label"),
        F.col("prediction").alias("predicted_label"),
    ).agg(F.count(F.lit(1)).alias("n_rows"))


def fold_metrics(clean: DataFrame) -> DataFrame:
    """One metric per (study, data set, fold, algorithm): accuracy or mse, with its name."""
    acc = accuracy(clean).select(*GROUP_KEY, F.lit("accuracy").alias("metric"),
                                 F.col("accuracy").alias("value"), "n_rows")
    mse = square_loss(clean).select(*GROUP_KEY, F.lit("mse").alias("metric"),
                                    F.col("mse").alias("value"), "n_rows")
    return acc.unionByName(mse)

