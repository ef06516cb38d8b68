"""Severity of toxic text by ordinal regression with a cumulative link.

Grades share one weight per word or stem; only the ordered thresholds between them differ:
P(grade <= k) = sigmoid(threshold_k - w.x), where x_j = ln(1 + occurrences of word j). The model maximises the
likelihood of the grades themselves. Absolute weights are penalised, so that most words have none; the
thresholds are free.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm.features import in_hash_order, probability, words_and_stems
from foldwise.llm.tables import stored
from foldwise.sources.tables import read_table

# Labelled texts a model is fitted on, in one task; more are not needed for some thousand words.
MAX_LABELLED = 20_000
VOCABULARY = 20_000
# Labelled texts that a word must occur in.
MIN_TEXTS = 5
PENALTY = 6e-4
# Fits end when no partial derivative is further from its optimum than this share of the penalty.
TOLERANCE = 0.01
# Words that join a fit at a time.
NEW_WORDS = 200


def word_values(words: pa.Array, known: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, place in ``known`` and ln(1 + occurrences) of every known word of every row's words."""
    at = pc.index_in(words.flatten(), known).fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
    row = pc.list_parent_indices(words).to_numpy()
    pairs, counts = np.unique(row[at >= 0] * len(known) + at[at >= 0], return_counts=True)
    return pairs // len(known), pairs % len(known), np.log1p(counts)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


def grade_loss(thresholds: np.ndarray, scores: np.ndarray, grades: np.ndarray):
    """Mean negative log-likelihood of grades 0, 1, ..., each row's probabilities of a grade above and below its
    own edges (their difference is the slope by its score), and the slope and curvature by the thresholds."""
    edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
    n, k = len(scores), len(thresholds) + 1
    upper, lower = edges[grades + 1] - scores, edges[grades] - scores
    gap = np.exp(edges[:-1] - edges[1:])  # per grade, below 1 while the thresholds are ordered
    loss = np.mean(np.logaddexp(0, -upper) + np.logaddexp(0, lower)) - np.mean(np.log1p(-gap)[grades])
    above, below = _sigmoid(-upper), _sigmoid(lower)
    between = (gap / (1 - gap)) * np.bincount(grades, minlength=k)

    def per_grade(values: np.ndarray) -> np.ndarray:
        return np.bincount(grades, weights=values, minlength=k)

    slope = per_grade(below)[1:] + between[1:] - per_grade(above)[:-1] - between[:-1]
    bend = between / (1 - gap)
    curve = np.diag(per_grade(above * (1 - above))[:-1] + per_grade(below * (1 - below))[1:] + bend[:-1] + bend[1:])
    inner = np.arange(k - 2)
    curve[inner, inner + 1] = curve[inner + 1, inner] = -bend[1:-1]
    return loss, above, below, slope / n, curve / n


def best_thresholds(thresholds: np.ndarray, scores: np.ndarray, grades: np.ndarray) -> np.ndarray:
    """The likeliest thresholds for given scores, by Newton steps that keep their order."""
    loss, _, _, slope, curve = grade_loss(thresholds, scores, grades)
    while np.abs(slope).max() > 1e-9:
        step = np.linalg.solve(curve, slope)
        while True:
            moved = thresholds - step
            if (np.diff(moved) > 0).all():
                found = grade_loss(moved, scores, grades)
                if found[0] <= loss:
                    break
            step = step / 2
            if np.abs(step).max() < 1e-12:
                return thresholds
        thresholds, (loss, _, _, slope, curve) = moved, found
    return thresholds


def _least_quadratic(curve: np.ndarray, slope: np.ndarray, weights: np.ndarray, penalty: float, exact: float) -> np.ndarray:
    """Weights of least penalised loss if the loss were quadratic, one weight after another, until none
    changes its slope by more than ``exact``."""
    weights, slope, size = weights.copy(), slope.copy(), np.diag(curve)
    change = np.inf
    while change > exact:
        change = 0.0
        for j, own in enumerate(size):
            free = weights[j] - slope[j] / own
            move = np.sign(free) * max(abs(free) - penalty / own, 0.0) - weights[j]
            if move:
                weights[j] += move
                slope += curve[j] * move
                change = max(change, abs(move) * own)
    return weights


def _weighted_words(X: np.ndarray, grades: np.ndarray, penalty: float, weights: np.ndarray, thresholds: np.ndarray):
    """``fit_grades`` for a few words, from given weights, by Newton steps. The thresholds are always the best
    ones for the weights, which the curvature takes into account."""
    n = len(grades)

    def at(weights, thresholds):
        scores = X @ weights
        thresholds = best_thresholds(thresholds, scores, grades)
        found = grade_loss(thresholds, scores, grades)
        return found[0] + penalty * np.abs(weights).sum(), thresholds, found

    loss, thresholds, (_, above, below, _, by_threshold) = at(weights, thresholds)
    while True:
        slope = X.T @ (above - below) / n
        off = np.where(weights != 0, np.abs(slope + penalty * np.sign(weights)), np.abs(slope) - penalty)
        if off.max() <= TOLERANCE * penalty:
            return weights, thresholds
        edges = np.zeros((n, len(thresholds) + 2))
        edges[np.arange(n), grades] = below * (1 - below)
        edges[np.arange(n), grades + 1] = above * (1 - above)
        both = X.T @ edges[:, 1:-1] / n
        curve = X.T @ (X * edges.sum(1)[:, None]) / n - both @ np.linalg.solve(by_threshold, both.T)
        curve[np.diag_indices_from(curve)] += 1e-9
        step = _least_quadratic(curve, slope, weights, penalty, 0.1 * off.max()) - weights
        while True:
            found = at(weights + step, thresholds)
            if found[0] < loss:
                break
            step = step / 2
            if np.abs(step).max() < 1e-10:  # as exact as the loss can be computed
                return weights, thresholds
        weights, (loss, thresholds, (_, above, below, _, by_threshold)) = weights + step, found


def fit_grades(row: np.ndarray, word: np.ndarray, value: np.ndarray, grades: np.ndarray, n_words: int, penalty: float):
    """Weights and thresholds of least mean loss plus ``penalty`` times the absolute weights. In text
    ``row[i]`` the word ``word[i]`` has ``value[i]`` above 0; every grade from 0 to the largest occurs.

    Most words end without a weight. So only those take part that would gain one, the strongest first, until
    there are no more."""
    n = len(grades)
    share = np.cumsum(np.bincount(grades))[:-1] / n
    thresholds, weights = np.log(share / (1 - share)), np.zeros(n_words)
    taking_part = np.zeros(n_words, bool)
    while True:
        scores = np.bincount(row, weights=value * weights[word], minlength=n)
        _, above, below, _, _ = grade_loss(thresholds, scores, grades)
        slope = np.abs(np.bincount(word, weights=value * (above - below)[row], minlength=n_words) / n)
        slope[taking_part] = 0
        new = np.argsort(-slope, kind="stable")[:NEW_WORDS]
        new = new[slope[new] > penalty * (1 + TOLERANCE)]
        if not len(new):
            return weights, thresholds
        taking_part[new] = True
        own, place = taking_part[word], np.cumsum(taking_part) - 1
        X = np.zeros((n, taking_part.sum()))
        X[row[own], place[word[own]]] = value[own]
        weights[taking_part], thresholds = _weighted_words(X, grades, penalty, weights[taking_part], thresholds)


@dataclass
class SeverityModel:
    """The grades of its labels in order, a threshold between each two, and the weights of the words that
    have one. With one grade it is a constant, with none it says 0."""

    grades: list[int]
    thresholds: list[float] = field(default_factory=list)
    weights: dict[str, float] = field(default_factory=dict)

    def _score(self, text: str) -> Column:
        if not self.weights:
            return F.lit(0.0)
        known, weights = pa.array(list(self.weights)), np.array(list(self.weights.values()))

        @F.arrow_udf("double")
        def total(words: pa.Array) -> pa.Array:
            row, word, value = word_values(words, known)
            return pa.array(np.bincount(row, weights=value * weights[word], minlength=len(words)))

        # Only words with a weight leave the JVM, so a batch stays small however long its texts are.
        return total(F.filter(words_and_stems(text), lambda w: w.isin(list(self.weights))))

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """``docs`` with expected_severity (the mean grade) and severity (the median grade), which replace
        columns of these names. A null or empty text counts as one without words, repeated rows are scored
        alike, and an empty table stays empty."""
        names = [c for c in docs.columns if c not in ("expected_severity", "severity")]
        lowest, *higher = self.grades or [0]
        rows = docs.select(F.struct(*names).alias("row"), self._score(text).alias("score"))
        mean, median = F.lit(float(lowest)), F.lit(lowest)
        for threshold, below, grade in zip(self.thresholds, self.grades[:-1], higher, strict=True):
            above = probability(F.col("score") - threshold)
            mean = mean + above * (grade - below)
            median = F.when(above >= 0.5, grade).otherwise(median)
        return rows.select(
            *(F.col("row").getField(n).alias(n) for n in names), mean.alias("expected_severity"), median.alias("severity")
        )


def fit_severity(
    labelled: DataFrame, text: str = "text", grade: str = "grade", min_texts: int = MIN_TEXTS, penalty: float = PENALTY
) -> SeverityModel:
    """Fits a model to texts with whole grades; rows without a grade are left out, repeated rows count each
    time. Words in fewer than ``min_texts`` texts have no weight. One task holds which words the texts have,
    so pass a sample of bounded size."""
    rows = labelled.where(F.col(grade).isNotNull()).select(
        words_and_stems(text).alias("words"), F.col(grade).cast("int").alias("grade")
    )
    rows = stored(rows, "severity_labels")
    grades = [r.grade for r in rows.select("grade").distinct().orderBy("grade").collect()]
    if len(grades) < 2:
        return SeverityModel(grades)
    common = rows.select(F.explode(F.array_distinct("words")).alias("word")).groupBy("word").count().where(F.col("count") >= min_texts)
    vocabulary = [r.word for r in common.orderBy(F.desc("count"), "word").limit(VOCABULARY).collect()]

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, parts, y = pa.array(vocabulary, pa.string()), [], [np.zeros(0, np.int64)]
        for batch in batches:
            row, word, value = word_values(batch.column("words"), known)
            parts.append((row + sum(map(len, y)), word, value))
            y.append(np.searchsorted(grades, batch.column("grade").to_numpy()))
        if parts:
            row, word, value = (np.concatenate(p) for p in zip(*parts, strict=True))
            weights, thresholds = fit_grades(row, word, value, np.concatenate(y), len(vocabulary), penalty)
            yield pa.RecordBatch.from_pydict({"weights": [weights], "thresholds": [thresholds]})

    found = rows.coalesce(1).mapInArrow(fit, "weights array<double>, thresholds array<double>").first()
    weights = {w: v for w, v in zip(vocabulary, found.weights, strict=True) if v}
    return SeverityModel(grades, found.thresholds, weights)


def document_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity of every document. Grades of labelled documents: 0 not toxic, 1 toxic, 2
    toxic and of low quality, where nothing of value speaks for keeping the text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where("toxic IS NOT NULL")
    grade = F.col("toxic") * (2 - F.coalesce("quality", F.lit(1)))
    chosen = in_hash_order(labels.select("doc_id", grade.alias("grade")), "doc_id", MAX_LABELLED)
    model = fit_severity(docs.join(chosen, "doc_id"))
    return model.score(docs).select("doc_id", "expected_severity", "severity", (F.col("severity") > 0).alias("toxic"))
