"""Jobs that train models: descent repeated serially in NumPy, and what each result must satisfy."""

from __future__ import annotations

import numpy as np
import pytest

from foldwise.operators.learning import outer_copies
from foldwise.plans import linear, networks
from foldwise.sources import datasets


@pytest.fixture(scope="module")
def mail(spark, mid_dir):
    rows = linear._mail_rows(spark, mid_dir).select("row_id", "features", "target", "fold_id")
    return rows.toPandas()


@pytest.fixture(scope="module")
def digits(spark, mid_dir):
    rows = networks.outer_folds(datasets.valid_digits(spark, mid_dir))
    return rows.selectExpr("label AS target", "fold_id").toPandas()


def _majority(rows, fold: int) -> float:
    """Accuracy on a fold of the label most frequent in the others."""
    commonest = rows.target[rows.fold_id != fold].mode()[0]
    return float((rows.target[rows.fold_id == fold] == commonest).mean())


def _descend(X, y, trained, measured, steps):
    """Mean logistic losses on both sets after each full-batch step of 0.1 from zero."""
    w, b, losses = np.zeros(X.shape[1]), 0.0, []
    for _ in range(steps):
        g = -y[trained] / (1 + np.exp(y[trained] * (X[trained] @ w + b)))
        w, b = w - 0.1 * X[trained].T @ g / len(g), b - 0.1 * g.mean()
        losses.append([np.logaddexp(0, -y[s] * (X[s] @ w + b)).mean() for s in (trained, measured)])
    return np.array(losses)


def test_loss_history_equals_serial_descent(spark, mid_dir, mail):
    X = np.stack(mail.features)
    sd = X.std(axis=0, ddof=1)
    X = ((X - X.mean(axis=0)) / np.where(sd > 0, sd, 1))[:, sd > 0]
    want = _descend(X, mail.target.to_numpy(), (mail.fold_id != 0).to_numpy(), (mail.fold_id == 0).to_numpy(), 200)
    got = linear.loss_history(spark, mid_dir).toPandas().pivot(index="epoch", columns="set_name", values="loss")
    assert np.allclose(got[["subtrain", "validation"]].to_numpy(), want, atol=1e-9)


def test_iteration_search_equals_serial_descent(spark, mid_dir):
    rows = outer_copies(linear._mail_rows(spark, mid_dir), k_inner=5).where("copy_id = 1 AND hold <> 1").toPandas()
    X, y, inner = np.stack(rows.features), rows.target.to_numpy(), rows.inner.to_numpy()
    want = np.mean([_descend(X, y, inner != v, inner == v, 200) for v in range(5)], axis=0)
    found = linear.logreg_gd_cv(spark, mid_dir).where("fold_id = 1").toPandas()
    got = found.pivot(index="iteration", columns="set_name", values="loss_value")
    assert np.allclose(got[["subtrain", "validation"]].to_numpy(), want, atol=1e-9)
    assert set(found.chosen_iteration) == {int(want[:, 1].argmin()) + 1}


@pytest.mark.parametrize("job,margin", [(linear.logreg_sgd, 0.0), (networks.mlp_binary, 0.05)])
def test_mail_classifiers_score_every_held_out_row_and_beat_the_majority(spark, mid_dir, mail, job, margin):
    got = job(spark, mid_dir).toPandas()
    held_out = mail[mail.fold_id == 0].set_index("row_id").target
    assert sorted(got.iloc[:, 0]) == sorted(held_out.index)
    assert ((got.score > 0) == (got.prediction == 1)).all()
    accuracy = (held_out.loc[got.iloc[:, 0]].to_numpy() == got.prediction * 2 - 1).mean()
    assert accuracy >= _majority(mail, 0) + margin and accuracy > _majority(mail, 0)


@pytest.mark.parametrize("job,limits", [
    (linear.logreg_sgd_cv, [50]), (networks.mlp_binary_cv, [15, 20]),
])
def test_epoch_searches_stay_in_range_and_beat_the_majority(spark, mid_dir, mail, job, limits):
    got = job(spark, mid_dir).toPandas()
    assert sorted(got.fold_id) == sorted([0, 1, 2] * len(limits))
    assert got.best_epoch.between(0, max(limits) - 1).all()
    assert all(r.test_accuracy > _majority(mail, r.fold_id) for r in got.itertuples())


def test_regression_networks_beat_the_training_mean(spark, mid_dir):
    rows = outer_copies(networks._airfoil_rows(spark, mid_dir), scale_target=True).where("hold = copy_id").toPandas()
    target = rows[rows.copy_id == 0].set_index("row_id").target
    for name, found in networks.mlp_regress(spark, mid_dir).toPandas().groupby("network"):
        assert sorted(found.row_id) == sorted(target.index), name
        truth = target.loc[found.row_id].to_numpy()
        assert ((found.prediction - truth) ** 2).mean() < (truth**2).mean(), name
    stopped = networks.mlp_early_stopping(spark, mid_dir).toPandas()
    featureless = (rows.target**2).groupby(rows.copy_id).mean()
    assert len(stopped) == 6 and stopped.best_epoch.between(0, 149).all()
    assert (stopped.test_square_loss < featureless.loc[stopped.fold_id].to_numpy()).all()


@pytest.mark.parametrize("job,key", [
    (networks.mlp_multiclass, "network"), (networks.mlp_momentum, "candidate_id"),
])
def test_image_networks_are_right_on_more_than_half_the_test_images(spark, mid_dir, job, key):
    labels = datasets.valid_handwriting(spark, mid_dir).where("split = 'test'").toPandas().set_index("row_id").label
    for name, found in job(spark, mid_dir).toPandas().groupby(key):
        assert sorted(found.image_id) == sorted(labels.index), name
        assert (labels.loc[found.image_id].to_numpy() == found.prediction).mean() > 0.5, name


def test_adam_learns_with_a_tenth_of_the_step(spark, mid_dir):
    labels = datasets.valid_handwriting(spark, mid_dir).where("split = 'test'").toPandas().set_index("row_id").label
    found = networks.mlp_adam(spark, mid_dir).toPandas()
    assert set(found.first_step) == {0.1, 0.01} and found.groupby("candidate_id").first_step.nunique().eq(2).all()
    for name, own in found.groupby(["first_step", "candidate_id"]):
        assert sorted(own.image_id) == sorted(labels.index), name
        assert name[0] == 0.1 or (labels.loc[own.image_id].to_numpy() == own.prediction).mean() > 0.5, name


def test_depth_search_chooses_the_least_loss_of_each_fold(spark, mid_dir, digits):
    for fold, found in networks.mlp_depth_search(spark, mid_dir).toPandas().groupby("fold_id"):
        found = found.sort_values(["validation_loss", "param_number"])
        assert found.chosen.tolist() == [True] + [False] * 4
        assert found.test_accuracy.iloc[0] > _majority(digits, fold) and found.test_accuracy[1:].isna().all()
