"""Lasso optimality, and the loss and prediction expressions on small hand-built rows."""

from __future__ import annotations

import math

import numpy as np
import pytest

from foldwise.functions import columns as C


def _stats(X, y):
    return np.concatenate([[len(y)], X.sum(0), [y.sum()], (X.T @ X).ravel(), X.T @ y, [y @ y]])


def test_losses_and_predictions(spark):
    rows = [
        (1, 0.0, [1.0] * 10, 0, [1.0, 2.0, 2.0]),
        (-1, 1000.0, [0.0] * 10, 3, [float("nan"), 1.0]),
        (1, -1.0, [2.0, 5.0, 5.0], 1, [-1.0, 0.0]),
    ]
    df = spark.createDataFrame(rows, "y int, f double, s array<double>, c int, m array<double>")
    out = df.select(
        C.logistic_loss("y", "f").alias("ll"), C.cross_entropy("s", "c").alias("ce"),
        C.argmax_first("m").alias("am"), C.threshold_prediction("f").alias("tp"),
    ).collect()
    assert out[0]["ll"] == pytest.approx(math.log(2), abs=1e-6)
    assert out[1]["ll"] == pytest.approx(1000.0)
    assert out[0]["ce"] == pytest.approx(math.log(10), abs=1e-6)
    assert [r["am"] for r in out] == [1, None, 1]
    assert [r["tp"] for r in out] == [0, 1, 0]
