"""The ordinal fit against the conditions that only the likeliest model meets, and odd tables.

All texts are made up for these tests.
"""

import numpy as np
import pytest

from foldwise.llm import severity


def _loss(weights, thresholds, X, grades):
    """Mean negative log-likelihood of the grades, straight from the probabilities."""
    at_most = 1 / (1 + np.exp(-(np.concatenate([[-np.inf], thresholds, [np.inf]])[None, :] - (X @ weights)[:, None])))
    return -np.log(np.diff(at_most, axis=1)[np.arange(len(X)), grades]).mean()


@pytest.mark.parametrize("n_grades", [2, 4])
def test_fit_reaches_the_optimum(n_grades):
    rng = np.random.default_rng(n_grades)
    X = rng.poisson(0.4, (500, 30)).astype(float)
    X[:, 29] = X[:, 28]  # two words that always stand together
    score = X[:, :4] @ [2.0, -1.5, 1.0, 0.5] + rng.logistic(size=500)
    grades = np.searchsorted(np.quantile(score, np.arange(1, n_grades) / n_grades), score)
    row, word = np.nonzero(X)
    penalty = 0.01
    weights, thresholds = severity.fit_grades(row, word, X[row, word], grades, 30, penalty)
    assert (np.diff(thresholds) > 0).all() and 4 <= (weights != 0).sum() < 30

    def slope(of, other):
        h = 1e-5 * np.eye(len(of))
        return np.array([(other(of + e) - other(of - e)) / 2e-5 for e in h])

    by_weight = slope(weights, lambda w: _loss(w, thresholds, X, grades))
    by_threshold = slope(thresholds, lambda t: _loss(weights, t, X, grades))
    assert np.abs(by_threshold).max() < 1e-6
    assert np.abs(by_weight).max() < penalty * 1.02
    used = weights != 0
    assert np.allclose(by_weight[used], -penalty * np.sign(weights[used]), atol=penalty * 0.02)


def test_odd_tables(spark):
    rows = [(i, "bad word" if i % 2 else "good word", 2 * (i % 2), "x") for i in range(40)]
    rows += [(100, "good " * 300_000 + "bad", None, "x"), (101, None, None, None), (0, *rows[0][1:])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, grade int, severity string")
    model = severity.fit_severity(docs, min_texts=1)
    scored = {r.doc_id: r for r in model.score(docs).collect()}
    assert len(scored) == 42 and {scored[i].severity for i in range(0, 40, 2)} == {0}
    assert {scored[i].severity for i in range(1, 40, 2)} == {2}  # no text has grade 1
    assert scored[100].severity == 0 and 0 < scored[101].expected_severity < 2
    assert model.score(docs.limit(0)).count() == 0
    unlabelled = severity.fit_severity(docs.limit(0)).score(docs)
    assert {(r.severity, r.expected_severity) for r in unlabelled.collect()} == {(0, 0.0)}
