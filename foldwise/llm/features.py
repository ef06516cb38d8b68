"""Sparse text features and linear scores for the text classifiers."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Fits end when the mean loss settles within this share of its first value, far below the most steps.
TOLERANCE = 1e-3
MAX_STEPS = 1000


def words(text: str | Column) -> Column:
    """Runs of letters and digits in lower case; a null text has none."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def words_and_stems(text: str | Column) -> Column:
    """Words, and the first five letters of longer ones, which inflected and compound forms share."""
    own = words(text)
    stems = F.transform(F.filter(own, lambda w: F.length(w) > 5), lambda w: F.concat(F.lit("^"), F.left(w, F.lit(5))))
    return F.concat(own, stems)


def words_and_marks(text: str | Column) -> Column:
    """Runs of letters and digits as written, and runs of other visible characters."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"[\p{L}\p{N}]+|[^\p{L}\p{N}\s]+"), F.lit(0))


def in_hash_order(rows: DataFrame, key: str, n: int) -> DataFrame:
    """The ``n`` rows with the smallest key hashes: a repeatable sample of bounded size."""
    return rows.orderBy(F.xxhash64(key), key).limit(n)


def fit_linear(rows: DataFrame, features: str, label: str, penalty: float) -> LogisticRegressionModel:
    """Logistic regression, fitted until its loss settles, whose model only adds the linear score to what
    it transforms."""
    learner = LogisticRegression(
        featuresCol=features, labelCol=label, regParam=penalty, standardization=False, maxIter=MAX_STEPS, tol=TOLERANCE
    )
    return learner.fit(rows).setPredictionCol("").setProbabilityCol("")


def with_score(rows: DataFrame, model: LogisticRegressionModel, features: str, name: str) -> DataFrame:
    """``rows`` with the model's log-odds of label 1 in column ``name``."""
    scored = model.setFeaturesCol(features).setRawPredictionCol("_raw").transform(rows)
    return scored.withColumn(name, vector_to_array("_raw")[1]).drop("_raw")


def probability(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
