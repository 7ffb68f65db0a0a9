"""The penalized fit, the fill comparison and item importance against plain versions."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from wardline.plans import jobs
from wardline.plans.modeling import features_of
from wardline.plans.training_set import build_training_set
from wardline.session import new_work_dir
from wardline.sources.tables import read_clinical


def minimum(x, y, penalty):
    """Penalized Huber minimum by Newton steps on all rows at once."""
    x = np.hstack([x, np.ones((len(y), 1))])
    free = np.append(np.full(x.shape[1] - 1, 2 * penalty), 0)
    theta = np.zeros(x.shape[1])

    def value(t):
        e = np.abs(x @ t - y)
        return np.where(e <= 1, e * e / 2, e - 0.5).mean() + free @ (t * t) / 2

    for _ in range(200):
        e = x @ theta - y
        inside = x[np.abs(e) <= 1]
        gradient = np.clip(e, -1, 1) @ x / len(y) + free * theta
        step = np.linalg.solve(inside.T @ inside / len(y) + np.diag(free + 1e-12), gradient)
        size = next((2.0 ** -k for k in range(30) if value(theta - 2.0 ** -k * step) < value(theta)), 0)
        theta = theta - size * step
    return value(theta), theta


@pytest.fixture(scope="module")
def training_set(spark, tables_dir):
    t = read_clinical(spark, tables_dir)
    return build_training_set(spark, t["chartevents"], t["labevents"], t["admissions"], new_work_dir(spark, "test-items"))


def test_item_importance_equals_replacing_one_item_at_a_time(spark, tables_dir, training_set):
    got = {r.itemid: (r.mae_hours, r.mae_without_hours) for r in jobs.item_importance(spark, tables_dir).collect()}
    rows = features_of(training_set).collect()
    train = [r for r in rows if r.split == "train"]
    test = [r for r in rows if r.split == "test"]
    x, y = np.array([r.features for r in train]), np.array([r.y_z for r in train])
    _, theta = minimum(x, y, 0.005)
    vocab = training_set.stats.vocab
    xt, hours = np.array([r.features for r in test]), np.array([r.y_hours for r in test])

    def error(features):
        return np.abs((features @ theta[:-1] + theta[-1]) * training_set.label_std + training_set.label_mean - hours).mean()

    assert sorted(got) == vocab
    for k, item in enumerate(vocab):
        columns = np.arange(k, xt.shape[1], len(vocab))
        without = xt.copy()
        without[:, columns] = x[:, columns].mean()
        assert got[item] == pytest.approx((error(xt), error(without)), rel=1e-3)


def test_fill_scopes_share_windows_and_reach_their_minimum(spark, tables_dir, training_set):
    rows = {r.scope: r for r in jobs.fill_scope_comparison(spark, tables_dir).collect()}
    train = features_of(training_set).where("split = 'train'").collect()
    best, _ = minimum(np.array([r.features for r in train]), np.array([r.y_z for r in train]), 0.005)
    assert rows["global"].objective == pytest.approx(best, rel=1e-6)
    assert rows["stay"].n_train == rows["global"].n_train == len(train)
    assert rows["stay"].n_test == rows["global"].n_test == training_set.n_windows - len(train)
    assert rows["stay"].objective != rows["global"].objective
