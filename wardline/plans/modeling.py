"""Model jobs over the training set: split, fit, save, reload, score, report."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline import WINDOW_KEY
from wardline.functions.loss import huber
from wardline.functions.split import hash_split
from wardline.models.linear import LinearModel, fit_huber_linear
from wardline.models.sequence_net import Network
from wardline.models.store import SavedModel, load_model, save_model
from wardline.operators.scale import restore
from wardline.plans.training_set import TrainingSet

SPLIT_SEED = 42


def split_windows(windows: DataFrame, seed: int = SPLIT_SEED, by: str = "window") -> DataFrame:
    """Add ``split``: a seeded hash of the window keys (``by='window'``) or of the
    subject (``by='subject'``, so no patient lands on both sides)."""
    keys = ["subject_id", "hadm_id", "pos"] if by == "window" else ["subject_id"]
    return windows.withColumn("split", hash_split(seed, *keys))


def features_of(ts: TrainingSet, seed: int = SPLIT_SEED) -> DataFrame:
    """Flattened windows (``features``) with ``y_hours``, ``y_z`` and ``split``."""
    return split_windows(ts.windows.select(
        "subject_id", "hadm_id", "pos", F.flatten("xs").alias("features"), "y_hours", "y_z"), seed)


@dataclass
class FittedRegressor:
    saved: SavedModel
    objective: float
    n_train: int
    rows: DataFrame          # features_of(ts) with split


def fit_regressor(ts: TrainingSet, seed: int = SPLIT_SEED) -> FittedRegressor:
    """Fit the Huber linear model on train windows of ``ts``."""
    rows = features_of(ts, seed)
    model, objective, n = fit_huber_linear(rows.where(F.col("split") == "train"), step_width=ts.stats.width)
    return FittedRegressor(with_settings(ts, model), objective, n, rows)


def with_settings(ts: TrainingSet, model: LinearModel | Network) -> SavedModel:
    """``model`` with all that scoring other data needs from the training set ``ts``."""
    return SavedModel(model=model, vocab=ts.stats.vocab, lo=ts.stats.lo, hi=ts.stats.hi,
                      first=ts.stats.first_value,
                      window=ts.options.window, fill_scope=ts.options.fill_scope,
                      label_mean=ts.label_mean, label_std=ts.label_std)


def predict_hours(saved: SavedModel, features: F.Column) -> F.Column:
    return restore(saved.model.predict(features), saved.label_mean, saved.label_std)


def score(saved: SavedModel, rows: DataFrame) -> DataFrame:
    """Add ``pred_z`` and ``pred_hours`` to rows with a ``features`` column."""
    z = saved.model.predict(F.col("features"))
    return (rows.withColumn("pred_z", z)
            .withColumn("pred_hours", restore(F.col("pred_z"), saved.label_mean, saved.label_std)))


def mean_baseline(rows: DataFrame) -> DataFrame:
    """Train mean of ``y_hours`` and the test error of predicting it everywhere (one row).

    The train mean is one number; it is fetched, then used as a literal in a single
    aggregate over all rows.
    """
    train_mean = rows.where(F.col("split") == "train").agg(F.avg("y_hours")).collect()[0][0]
    is_test = F.col("split") == "test"
    err = F.lit(train_mean).cast("double") - F.col("y_hours")
    return rows.agg(F.count(F.when(F.col("split") == "train", 1)).alias("n_train"),
                    F.count(F.when(is_test, 1)).alias("n_test"),
                    F.lit(train_mean).cast("double").alias("train_mean"),
                    F.avg(F.when(is_test, F.abs(err))).alias("test_mae"),
                    F.sqrt(F.avg(F.when(is_test, err * err))).alias("test_rmse"))


def huber_objective(model: LinearModel, rows: DataFrame, delta: float = 1.0) -> DataFrame:
    """Mean Huber loss of ``model`` on ``rows`` (one row, column ``huber``)."""
    e = model.predict(F.col("features")) - F.col("y_z")
    return rows.agg(F.avg(huber(e, delta)).alias("huber"))


def save_and_load(spark: SparkSession, saved: SavedModel, path: str) -> SavedModel:
    """Save, then load back: scoring always uses what is on disk."""
    save_model(spark, saved, path)
    return load_model(spark, path, current=saved)


def append_run(rows: DataFrame, run_id: str, path: str) -> None:
    """Add a run's scored windows (``split``, ``y_hours`` and ``pred_hours``) to a table of predictions."""
    (rows.select(F.lit(run_id).alias("run_id"), *WINDOW_KEY, "split", F.col("y_hours").alias("actual_hours"),
                 F.col("pred_hours").alias("predicted_hours"))
     .write.mode("append").parquet(path))
