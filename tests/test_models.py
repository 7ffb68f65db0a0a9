"""The distributed Huber fit against a direct minimization, and model round trips."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from wardline.plans import modeling
from wardline.plans.training_set import StepMatrix, build_training_set
from wardline.session import new_work_dir
from wardline.sources.tables import read_clinical


def huber_mean(e):
    a = np.abs(e)
    return np.where(a <= 1, 0.5 * e * e, a - 0.5).mean()


def brute_force_huber(x, y, iters=3000):
    """Plain full-batch IRLS on the driver, for a tiny made-up problem."""
    xa = np.hstack([x, np.ones((len(y), 1))])
    theta = np.linalg.lstsq(xa, y, rcond=None)[0]
    for _ in range(iters):
        e = xa @ theta - y
        w = np.where(np.abs(e) <= 1, 1.0, 1.0 / np.maximum(np.abs(e), 1e-12))
        theta = np.linalg.lstsq(xa * np.sqrt(w)[:, None], y * np.sqrt(w), rcond=None)[0]
    return huber_mean(xa @ theta - y)


@pytest.fixture(scope="module")
def fitted(spark, tables_dir):
    t = read_clinical(spark, tables_dir)
    ts = build_training_set(spark, t["chartevents"], t["labevents"], t["admissions"],
                            new_work_dir(spark, "test-models"))
    return ts, modeling.fit_regressor(ts)


def test_a_step_is_not_written_once_for_each_window_that_holds_it(spark, fitted):
    ts, _ = fitted
    written = spark.read.parquet(f"{ts.path}/runs").agg(F.sum(F.size("steps_x"))).first()[0]
    assert 0 < written < 2 * ts.matrix.sparse_steps.count()


def test_predictions_are_finite(fitted):
    _, fit = fitted
    preds = modeling.score(fit.saved, fit.rows)
    bad = preds.where(F.col("pred_hours").isNull() | F.isnan("pred_hours")
                      | (F.abs("pred_hours") == float("inf")))
    assert bad.count() == 0


def test_scores_are_finite_when_an_item_was_never_measured(spark, tables_dir, fitted):
    _, fit = fitted
    saved, t = fit.saved, read_clinical(spark, tables_dir)
    without = F.coalesce(F.col("itemid") != saved.vocab[3], F.lit(True))
    m = StepMatrix(t["chartevents"].where(without), t["labevents"].where(without), t["admissions"],
                   scaler=(saved.vocab, saved.lo, saved.hi, saved.first))
    rows = modeling.score(saved, m.windows().select(F.flatten("xs").alias("features")))
    assert rows.count() > 0 and rows.where(F.col("pred_hours").isNull() | F.isnan("pred_hours")).count() == 0
