"""Per-epoch training logs: consolidation and early-stopping replay."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HISTORY_COLUMNS = ["run_id", "epoch", "loss", "val_loss", "mae", "val_mae", "logged_at"]


def training_history(history: DataFrame) -> DataFrame:
    """One row per (run, epoch): the latest logged row wins; ``n_logged`` counts versions.

    A resumed run re-logs the epochs it re-ran, so the later ``logged_at`` replaces
    the earlier values.  Exact copies count once.
    """
    latest = F.max_by(F.struct(*HISTORY_COLUMNS[2:]), F.col("logged_at"))
    return (history.select(*HISTORY_COLUMNS).dropDuplicates()
            .groupBy("run_id", "epoch")
            .agg(latest.alias("w"), F.count(F.lit(1)).alias("n_logged"))
            .select("run_id", "epoch", "w.loss", "w.val_loss", "w.mae", "w.val_mae",
                    "w.logged_at", "n_logged"))


def select_best_epoch(history: DataFrame, patience: int = 10) -> DataFrame:
    """Replay early stopping on ``val_loss`` per run.

    An epoch improves when its ``val_loss`` is strictly below every earlier one (the
    first non-null always does; NULL never does).  Training stops at the first epoch
    that completes ``patience`` epochs in a row without improvement, else at the
    last epoch; the kept model is the earliest epoch up to the stop with the lowest
    ``val_loss``.
    """
    h = training_history(history)
    w = Window.partitionBy("run_id").orderBy("epoch")
    v = F.col("val_loss")
    best_before = F.min(v).over(w.rowsBetween(Window.unboundedPreceding, -1))
    h = (h.withColumn("r", F.row_number().over(w))
         .withColumn("improves", v.isNotNull() & (best_before.isNull() | (v < best_before))))
    last_improve = F.max(F.when(F.col("improves"), F.col("r"))).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    h = h.withColumn("streak", F.col("r") - F.coalesce(last_improve, F.lit(0)))
    stops = (h.groupBy("run_id")
             .agg(F.min(F.when(F.col("streak") >= patience, F.col("epoch"))).alias("early"),
                  F.max("epoch").alias("last")))
    best = F.min_by(F.struct("epoch", "val_loss"),
                    F.when(v.isNotNull(), F.struct(v, F.col("epoch"))))
    return (h.join(stops, "run_id")
            .where(F.col("epoch") <= F.coalesce("early", "last"))
            .groupBy("run_id")
            .agg(best.alias("b"), F.first("early").alias("early"), F.first("last").alias("last"))
            .select("run_id", F.col("b.epoch").cast("int").alias("best_epoch"),
                    F.col("b.val_loss").alias("best_val_loss"),
                    F.coalesce("early", "last").cast("int").alias("stop_epoch"),
                    F.col("early").isNotNull().alias("stopped_early")))


def run_leaderboard(test_mae: DataFrame, best: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` runs with the lowest test MAE (ties by run id), with their best epoch."""
    top = (test_mae.where(F.col("test_mae").isNotNull())
           .orderBy("test_mae", "run_id").limit(k))
    w = Window.orderBy("test_mae", "run_id")  # at most k rows
    return (top.join(best, "run_id", "left")
            .select(F.row_number().over(w).cast("int").alias("rank"), "run_id", "test_mae",
                    "best_epoch", "best_val_loss"))
