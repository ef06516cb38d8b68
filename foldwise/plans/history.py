"""Jobs over the per-epoch loss log (``training_log``): mean curves, early-stopping epochs,
search summaries and winners."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.columns import norm_text
from foldwise.operators import history as H
from foldwise.sources.tables import CANDIDATES, TRAINING_LOG, read_table

FILTER_STUDY = 600000000077


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.clean_history(read_table(spark, data_dir, TRAINING_LOG))


def _curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.mean_curve(_clean(spark, data_dir))


def mean_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean loss over inner folds per study, outer fold, candidate, set and epoch."""
    return _curve(spark, data_dir).select(
        F.col("study_id").cast("long"), "data_set", F.col("fold_id").cast("int"),
        F.col("candidate_id").cast("long"), "set_name", F.col("epoch").cast("int"),
        F.col("loss").cast("double"), F.col("n_runs").cast("long"),
    )


def best_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Epoch of least mean validation loss per study, outer fold and candidate."""
    return H.best_epoch(_curve(spark, data_dir)).select(
        F.col("study_id").cast("long"), F.col("fold_id").cast("int"),
        F.col("candidate_id").cast("long"), F.col("best_epoch").cast("int"),
        F.col("min_loss").cast("double"), F.col("refit_epochs").cast("int"),
    )


def loss_curve_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean subtrain and validation curves with each curve's minimum flagged, for plotting."""
    return H.flag_minimum(_curve(spark, data_dir)).select(
        F.col("study_id").cast("long"), F.col("fold_id").cast("int"),
        F.col("candidate_id").cast("long"), "set_name", F.col("epoch").cast("int"),
        F.col("loss").cast("double"), "is_min",
    )


def search_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every search fit's loss averaged over all its epochs, on subtrain and validation."""
    return H.search_fits(_clean(spark, data_dir)).select(
        F.col("study_id").cast("long"), F.col("fold_id").cast("int"),
        F.col("validation_fold").cast("int"), F.col("candidate_id").cast("long"), "set_name",
        F.col("loss").cast("double"), F.col("n_epochs").cast("long"),
    )


def _winners(spark: SparkSession, data_dir: str, scores: DataFrame) -> DataFrame:
    return H.pick_candidate(scores, read_table(spark, data_dir, CANDIDATES))


def best_param_by_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per study and outer fold, the candidate with the least mean validation loss."""
    scores = H.candidate_scores(H.search_fits(_clean(spark, data_dir)))
    return _winners(spark, data_dir, scores).select(
        F.col("study_id").cast("long"), F.col("fold_id").cast("int"),
        F.col("candidate_id").cast("long"), F.col("param_number").cast("int"),
        F.col("mean_loss").cast("double"),
    )


def search_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per study, fold and candidate: its settings, mean losses and whether it won."""
    scores = H.candidate_scores(H.search_fits(_clean(spark, data_dir))).persist()
    cands = read_table(spark, data_dir, CANDIDATES).select(
        "candidate_id", "grid_name", "param_number", "hidden_layers", "optimizer"
    )
    winners = _winners(spark, data_dir, scores).select(
        "study_id", "fold_id", "candidate_id", F.lit(True).alias("_won")
    )
    return (
        scores.join(cands, "candidate_id", "left")
        .join(winners, ["study_id", "fold_id", "candidate_id"], "left")
        .select(
            F.col("study_id").cast("long"), F.col("fold_id").cast("int"),
            F.col("candidate_id").cast("long"), "grid_name", F.col("param_number").cast("int"),
            "hidden_layers", "optimizer", F.col("subtrain_loss").cast("double"),
            F.col("validation_loss").cast("double"),
            F.coalesce(F.col("_won"), F.lit(False)).alias("is_winner"),
        )
    )


def filter_history(
    spark: SparkSession, data_dir: str, study_id: int = FILTER_STUDY, set_name: str = "validation"
) -> DataFrame:
    """The raw history of one study and set (case and spaces ignored), one row per entry.
    The predicate on study_id reaches the Parquet scan."""
    log = read_table(spark, data_dir, TRAINING_LOG)
    rows = log.where((F.col("study_id") == study_id) & (norm_text("set_name") == set_name))
    return rows.groupBy("entry_id").agg(
        F.first("run_id").alias("run_id"), F.first("epoch").alias("epoch"),
        F.first("loss", ignorenulls=False).alias("loss"),
    ).select(
        F.col("entry_id").cast("long"), F.col("run_id").cast("long"),
        F.col("epoch").cast("int"), F.col("loss").cast("double"),
    )


# ---- DuckDB statements of the same results ----

CLEAN_HISTORY_SQL = """
WITH norm AS (
  SELECT entry_id, run_id, study_id, data_set, fold_id, validation_fold, candidate_id,
         lower(trim(set_name)) AS set_name, epoch, loss, logged_at
  FROM training_log WHERE loss IS NOT NULL AND NOT lower(CAST(loss AS VARCHAR)) LIKE '%nan'
), clean AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, set_name, epoch
                                 ORDER BY logged_at DESC, entry_id DESC) AS rn FROM norm)
  WHERE rn = 1
), curve AS (
  SELECT study_id, data_set, fold_id, candidate_id, set_name, epoch,
         avg(loss) AS loss, count(*) AS n_runs
  FROM clean WHERE validation_fold IS NOT NULL
  GROUP BY ALL
), fits AS (
  SELECT study_id, fold_id, validation_fold, candidate_id, set_name,
         avg(loss) AS loss, count(DISTINCT epoch) AS n_epochs
  FROM clean
  WHERE candidate_id IS NOT NULL AND validation_fold IS NOT NULL
    AND set_name IN ('subtrain', 'validation')
  GROUP BY ALL
), cand_scores AS (
  SELECT study_id, fold_id, candidate_id,
         avg(CASE WHEN set_name = 'subtrain' THEN loss END) AS subtrain_loss,
         avg(CASE WHEN set_name = 'validation' THEN loss END) AS validation_loss
  FROM fits GROUP BY ALL
), winners AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT s.study_id, s.fold_id, s.candidate_id, c.param_number, s.validation_loss,
           row_number() OVER (PARTITION BY s.study_id, s.fold_id
             ORDER BY s.validation_loss, coalesce(c.param_number, 2147483647), s.candidate_id) AS rn
    FROM cand_scores s LEFT JOIN candidates c USING (candidate_id)
    WHERE s.validation_loss IS NOT NULL)
  WHERE rn = 1
)
"""

MEAN_LOSS_CURVE_SQL = CLEAN_HISTORY_SQL + """
SELECT CAST(study_id AS BIGINT) AS study_id, data_set, CAST(fold_id AS INTEGER) AS fold_id,
       CAST(candidate_id AS BIGINT) AS candidate_id, set_name, CAST(epoch AS INTEGER) AS epoch,
       loss::DOUBLE AS loss, CAST(n_runs AS BIGINT) AS n_runs
FROM curve
"""

BEST_EPOCH_SQL = CLEAN_HISTORY_SQL + """
SELECT CAST(study_id AS BIGINT) AS study_id, CAST(fold_id AS INTEGER) AS fold_id,
       CAST(candidate_id AS BIGINT) AS candidate_id,
       CAST(arg_min(epoch, (loss, epoch)) AS INTEGER) AS best_epoch,
       min(loss)::DOUBLE AS min_loss,
       CAST(arg_min(epoch, (loss, epoch)) + 1 AS INTEGER) AS refit_epochs
FROM curve WHERE set_name = 'validation'
GROUP BY study_id, fold_id, candidate_id
"""

LOSS_CURVE_REPORT_SQL = CLEAN_HISTORY_SQL + """
SELECT CAST(study_id AS BIGINT) AS study_id, CAST(fold_id AS INTEGER) AS fold_id,
       CAST(candidate_id AS BIGINT) AS candidate_id, set_name, CAST(epoch AS INTEGER) AS epoch,
       loss::DOUBLE AS loss,
       row_number() OVER (PARTITION BY study_id, fold_id, candidate_id, set_name
                          ORDER BY loss, epoch) = 1 AS is_min
FROM curve
"""

SEARCH_SUMMARY_SQL = CLEAN_HISTORY_SQL + """
SELECT CAST(study_id AS BIGINT) AS study_id, CAST(fold_id AS INTEGER) AS fold_id,
       CAST(validation_fold AS INTEGER) AS validation_fold,
       CAST(candidate_id AS BIGINT) AS candidate_id, set_name, loss::DOUBLE AS loss,
       CAST(n_epochs AS BIGINT) AS n_epochs
FROM fits
"""

BEST_PARAM_BY_LOSS_SQL = CLEAN_HISTORY_SQL + """
SELECT CAST(study_id AS BIGINT) AS study_id, CAST(fold_id AS INTEGER) AS fold_id,
       CAST(candidate_id AS BIGINT) AS candidate_id, CAST(param_number AS INTEGER) AS param_number,
       validation_loss::DOUBLE AS mean_loss
FROM winners
"""

SEARCH_REPORT_SQL = CLEAN_HISTORY_SQL + """
SELECT CAST(s.study_id AS BIGINT) AS study_id, CAST(s.fold_id AS INTEGER) AS fold_id,
       CAST(s.candidate_id AS BIGINT) AS candidate_id, c.grid_name,
       CAST(c.param_number AS INTEGER) AS param_number, c.hidden_layers, c.optimizer,
       s.subtrain_loss::DOUBLE AS subtrain_loss, s.validation_loss::DOUBLE AS validation_loss,
       w.candidate_id IS NOT NULL AS is_winner
FROM cand_scores s
LEFT JOIN candidates c USING (candidate_id)
LEFT JOIN winners w ON w.study_id = s.study_id AND w.fold_id = s.fold_id
                   AND w.candidate_id = s.candidate_id
"""

FILTER_HISTORY_SQL = """
SELECT DISTINCT CAST(entry_id AS BIGINT) AS entry_id, CAST(run_id AS BIGINT) AS run_id,
       CAST(epoch AS INTEGER) AS epoch, loss::DOUBLE AS loss
FROM training_log
WHERE study_id = 600000000077 AND lower(trim(set_name)) = 'validation'
"""
