"""Boosted trees: what they learn, when they stop, and the saved copy."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from wardline.plans import jobs
from wardline.plans.modeling import split_windows


def made_up(spark, patients, signal=1.0):
    """Fifty rows a patient, whose label is a step of one feature times another's sign."""
    rng = np.random.default_rng(5)
    x = rng.uniform(-1, 1, size=(patients * 50, 4))
    y = signal * np.where(x[:, 0] > 0.2, 1, -1) * np.sign(x[:, 2]) + 0.3 * rng.normal(size=len(x))
    return spark.createDataFrame([(i // 50, r.tolist(), float(t)) for i, (r, t) in enumerate(zip(x, y))],
                                 "subject_id long, features array<double>, y_z double")


def test_every_test_window_gets_a_finite_forecast(spark, tables_dir):
    got = jobs.fit_boosted_trees(spark, tables_dir)
    want = split_windows(jobs.build_training_set(spark, tables_dir)).where("split = 'test'")
    assert sorted(got.drop("pred_hours").collect()) == sorted(want.select("subject_id", "hadm_id", "pos", "y_hours").collect())
    assert got.where(F.col("pred_hours").isNull() | F.isnan("pred_hours")).isEmpty()
