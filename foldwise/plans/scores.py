"""Jobs over held-out scores (``fold_scores``): predictions, per-fold metrics, summaries and
the partitioned result table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.columns import argmax_first, threshold_prediction
from foldwise.operators import metrics as M
from foldwise.session import data_tag, work_path
from foldwise.sources.sinks import write_partitioned
from foldwise.sources.tables import FOLD_SCORES, MAIL, MAIL_SCORES, read_table

def _key() -> list:
    """Group key of every per-fold result, with fixed types."""
    return [
        F.col("study_id").cast("long"),
        F.col("data_set"),
        F.col("fold_id").cast("int"),
        F.col("algorithm"),
    ]


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.clean_scores(read_table(spark, data_dir, FOLD_SCORES))


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of correct held-out predictions per study, data set, fold and algorithm."""
    return M.accuracy(_clean(spark, data_dir)).select(
        *_key(), F.col("n_rows").cast("long"), F.col("accuracy").cast("double")
    )


def square_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean squared error of held-out regression predictions per group."""
    return M.square_loss(_clean(spark, data_dir)).select(
        *_key(), F.col("n_rows").cast("long"), F.col("mse").cast("double")
    )


def r2_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficient of determination of held-out regression predictions per group."""
    return M.r2_score(_clean(spark, data_dir)).select(*_key(), F.col("r2").cast("double"))


def logistic_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean logistic loss of binary scores, finite for any finite score."""
    return M.binary_logistic_loss(_clean(spark, data_dir)).select(*_key(), "loss")


def cross_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean multiclass cross-entropy of ten-class scores."""
    return M.multiclass_cross_entropy(_clean(spark, data_dir)).select(*_key(), "loss")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of true versus predicted class per multiclass study, fold and algorithm."""
    return M.confusion(_clean(spark, data_dir)).select(
        *_key(), "true_label", "predicted_label", F.col("n_rows").cast("long")
    )


def fold_metric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, sample sd, min and max of each algorithm's per-fold metric within a study."""
    per_fold = M.fold_metrics(_clean(spark, data_dir))
    return per_fold.groupBy("study_id", "data_set", "algorithm", "metric").agg(
        F.count(F.lit(1)).cast("int").alias("n_folds"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("sd"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    ).select(
        F.col("study_id").cast("long"), "data_set", "algorithm", "metric", "n_folds", "mean",
        # One fold has no spread: the sample sd is undefined, not NaN.
        F.when(F.col("n_folds") > 1, F.col("sd")).alias("sd"), "min", "max",
    )


def baseline_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each algorithm beats the featureless baseline of the same study and fold;
    positive is better (accuracy gained, or squared error saved)."""
    per_fold = M.fold_metrics(_clean(spark, data_dir))
    base = per_fold.where(F.col("algorithm") == "featureless").select(
        "study_id", "data_set", "fold_id", "metric", F.col("value").alias("base")
    )
    others = per_fold.where(F.col("algorithm") != "featureless")
    joined = others.join(base, ["study_id", "data_set", "fold_id", "metric"])
    return joined.select(
        *_key(),
        F.when(F.col("metric") == "accuracy", F.col("value") - F.col("base"))
        .otherwise(F.col("base") - F.col("value"))
        .alias("gap"),
    )


def threshold_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """0/1 prediction of every binary score row: 1 when the score is strictly above 0."""
    s = read_table(spark, data_dir, FOLD_SCORES).where(F.col("task") == "binary")
    return s.select(
        F.col("score_id").cast("long"), threshold_prediction(F.get("scores", 0)).alias("prediction")
    )


def argmax_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of the largest score (first on ties) of every multiclass score row."""
    s = read_table(spark, data_dir, FOLD_SCORES).where(F.col("task") == "multiclass")
    return s.select(F.col("score_id").cast("long"), argmax_first("scores").alias("prediction"))


def all_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of both score tables."""
    return read_table(spark, data_dir, FOLD_SCORES).unionByName(read_table(spark, data_dir, MAIL_SCORES))


def align_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each final held-out mail prediction next to the true label of the message it scored."""
    s = M.latest_scores(all_scores(spark, data_dir).where(F.col("data_set") == "mail"))
    truth = read_table(spark, data_dir, MAIL).select(
        F.col("mail_id").alias("row_id"), F.col("is_spam").cast("int").alias("truth")
    )
    pred = threshold_prediction(F.get("scores", 0))
    return s.join(truth, "row_id").select(
        F.col("study_id").cast("long"),
        F.col("fold_id").cast("int"),
        "algorithm",
        F.col("row_id").cast("long"),
        pred.alias("prediction"),
        "truth",
        (pred == F.col("truth")).alias("correct"),
    )


def result_rows(scores: DataFrame) -> DataFrame:
    """One held-out metric per (study, data set, fold, algorithm): accuracy for
    classification, mean squared error (named test_square_loss) for regression."""
    clean = M.clean_scores(scores)
    acc = M.accuracy(clean).select(
        *_key(), F.lit("accuracy").alias("metric"), F.col("accuracy").alias("value"), "n_rows"
    )
    mse = M.square_loss(clean).select(
        *_key(), F.lit("test_square_loss").alias("metric"), F.col("mse").alias("value"), "n_rows"
    )
    return acc.unionByName(mse).withColumn("n_rows", F.col("n_rows").cast("long"))


def union_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every per-fold metric in one table: accuracy rows for classification and
    test_square_loss rows for regression, tagged with study, data set, fold and algorithm."""
    return result_rows(read_table(spark, data_dir, FOLD_SCORES)).select(
        *_key(), "metric", F.col("value").cast("double"), "n_rows"
    )


def write_results(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Store the result rows as a table partitioned by data set and read it back.

    A re-run replaces exactly the data-set partitions it writes (dynamic overwrite).
    """
    path = out_path or work_path(spark, "results", data_tag(data_dir), "fold_metrics")
    rows = result_rows(read_table(spark, data_dir, FOLD_SCORES))
    write_partitioned(rows, path, ["data_set"])
    back = spark.read.parquet(path)
    return back.select(
        F.col("study_id").cast("long"), "data_set", F.col("fold_id").cast("int"), "algorithm",
        "metric", F.col("value").cast("double"), F.col("n_rows").cast("long"),
    )


# ---- DuckDB statements of the same results, over the tables registered as views ----

CLEAN_SCORES_SQL = """
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY study_id, fold_id, algorithm, row_id
                                 ORDER BY scored_at DESC, score_id DESC) AS rn
    FROM fold_scores) WHERE rn = 1
), clean AS (
  SELECT *,
    CASE WHEN task = 'binary' THEN CASE WHEN scores[1] > 0 THEN 1 ELSE 0 END
         WHEN task = 'multiclass' THEN list_position(scores, list_max(scores)) - 1 END AS pred
  FROM latest
  WHERE label IS NOT NULL
    AND len(list_filter(scores, lambda x: x IS NULL OR NOT isfinite(x))) = 0
)
"""

ACCURACY_SQL = CLEAN_SCORES_SQL + """
SELECT CAST(study_id AS BIGINT) AS study_id, data_set, CAST(fold_id AS INTEGER) AS fold_id,
       algorithm, CAST(count(*) AS BIGINT) AS n_rows,
       avg(CASE WHEN pred = label THEN 1.0 ELSE 0.0 END)::DOUBLE AS accuracy
FROM clean WHERE task IN ('binary', 'multiclass')
GROUP BY ALL
"""

SQUARE_LOSS_SQL = CLEAN_SCORES_SQL + """
SELECT CAST(study_id AS BIGINT) AS study_id, data_set, CAST(fold_id AS INTEGER) AS fold_id,
       algorithm, CAST(count(*) AS BIGINT) AS n_rows,
       avg((scores[1] - label) * (scores[1] - label))::DOUBLE AS mse
FROM clean WHERE task = 'regression'
GROUP BY ALL
"""

R2_SCORE_SQL = CLEAN_SCORES_SQL + """
SELECT CAST(study_id AS BIGINT) AS study_id, data_set, CAST(fold_id AS INTEGER) AS fold_id,
       algorithm,
       CASE WHEN var_pop(label) * count(*) > 0
            THEN 1 - sum((scores[1] - label) * (scores[1] - label)) / (var_pop(label) * count(*))
       END::DOUBLE AS r2
FROM clean WHERE task = 'regression'
GROUP BY ALL
"""

LOGISTIC_LOSS_SQL = CLEAN_SCORES_SQL + """
SELECT CAST(study_id AS BIGINT) AS study_id, data_set, CAST(fold_id AS INTEGER) AS fold_id,
       algorithm,
       avg(greatest(z, 0) + ln(1 + exp(-abs(z))))::DOUBLE AS loss
FROM (SELECT *, -(CASE WHEN label = 1 THEN 1 ELSE -1 END) * scores[1] AS z
      FROM clean WHERE task = 'binary')
GROUP BY ALL
"""

CROSS_ENTROPY_SQL = CLEAN_SCORES_SQL + """
SELECT CAST(study_id AS BIGINT) AS study_id, data_set, CAST(fold_id AS INTEGER) AS fold_id,
       algorithm,
       avg(list_max(scores)
           + ln(list_sum(list_transform(scores, lambda x: exp(x - list_max(scores)))))
           - scores[CAST(label AS INTEGER) + 1])::DOUBLE AS loss
FROM clean WHERE task = 'multiclass'
GROUP BY ALL
"""

CONFUSION_MATRIX_SQL = CLEAN_SCORES_SQL + """
SELECT CAST(study_id AS BIGINT) AS study_id, data_set, CAST(fold_id AS INTEGER) AS fold_id,
       algorithm, CAST(label AS INTEGER) AS true_label, CAST(pred AS INTEGER) AS predicted_label,
       CAST(count(*) AS BIGINT) AS n_rows
FROM clean WHERE task = 'multiclass'
GROUP BY ALL
"""

THRESHOLD_PREDICT_SQL = """
SELECT CAST(score_id AS BIGINT) AS score_id,
       CAST(CASE WHEN lower(CAST(scores[1] AS VARCHAR)) LIKE '%nan' THEN NULL WHEN scores[1] > 0 THEN 1 ELSE 0 END AS INTEGER)
         AS prediction
FROM fold_scores WHERE task = 'binary'
"""

ARGMAX_PREDICT_SQL = """
SELECT CAST(score_id AS BIGINT) AS score_id,
       CAST(CASE WHEN len(list_filter(scores, lambda x: x IS NULL OR lower(CAST(x AS VARCHAR)) LIKE '%nan')) > 0 THEN NULL
                 ELSE list_position(scores, list_max(scores)) - 1 END AS INTEGER) AS prediction
FROM fold_scores WHERE task = 'multiclass'
"""

UNION_RESULTS_SQL = f"""
SELECT study_id, data_set, fold_id, algorithm, 'accuracy' AS metric, accuracy AS value, n_rows
FROM ({ACCURACY_SQL})
UNION ALL
SELECT study_id, data_set, fold_id, algorithm, 'test_square_loss' AS metric, mse AS value, n_rows
FROM ({SQUARE_LOSS_SQL})
"""

_FOLD_METRICS_SQL = f"""
WITH per_fold AS (
  SELECT study_id, data_set, fold_id, algorithm, 'accuracy' AS metric, accuracy AS value
  FROM ({ACCURACY_SQL})
  UNION ALL
  SELECT study_id, data_set, fold_id, algorithm, 'mse' AS metric, mse AS value
  FROM ({SQUARE_LOSS_SQL})
)
"""

FOLD_METRIC_SUMMARY_SQL = _FOLD_METRICS_SQL + """
SELECT CAST(study_id AS BIGINT) AS study_id, data_set, algorithm, metric,
       CAST(count(*) AS INTEGER) AS n_folds, avg(value)::DOUBLE AS mean,
       CASE WHEN count(*) > 1 THEN stddev_samp(value) END::DOUBLE AS sd,
       min(value)::DOUBLE AS min, max(value)::DOUBLE AS max
FROM per_fold GROUP BY study_id, data_set, algorithm, metric
"""

BASELINE_GAP_SQL = _FOLD_METRICS_SQL + """
SELECT CAST(o.study_id AS BIGINT) AS study_id, o.data_set, CAST(o.fold_id AS INTEGER) AS fold_id,
       o.algorithm,
       CASE WHEN o.metric = 'accuracy' THEN o.value - b.value ELSE b.value - o.value END::DOUBLE AS gap
FROM per_fold o
JOIN per_fold b ON b.algorithm = 'featureless' AND o.study_id = b.study_id
  AND o.data_set = b.data_set AND o.fold_id = b.fold_id AND o.metric = b.metric
WHERE o.algorithm <> 'featureless'
"""

ALIGN_PREDICTIONS_SQL = """
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY study_id, fold_id, algorithm, row_id
                                 ORDER BY scored_at DESC, score_id DESC) AS rn
    FROM (SELECT * FROM fold_scores UNION ALL BY NAME SELECT * FROM mail_scores) WHERE data_set = 'mail') WHERE rn = 1
), p AS (
  SELECT l.study_id, l.fold_id, l.algorithm, l.row_id,
         CASE WHEN l.scores[1] IS NULL OR lower(CAST(l.scores[1] AS VARCHAR)) LIKE '%nan' THEN NULL
              WHEN l.scores[1] > 0 THEN 1 ELSE 0 END AS prediction,
         CAST(m.is_spam AS INTEGER) AS truth
  FROM latest l JOIN mail_messages m ON l.row_id = m.mail_id
)
SELECT CAST(study_id AS BIGINT) AS study_id, CAST(fold_id AS INTEGER) AS fold_id, algorithm,
       CAST(row_id AS BIGINT) AS row_id, CAST(prediction AS INTEGER) AS prediction, truth,
       (prediction = truth) AS correct
FROM p
"""
