"""Ranges around forecasts, as wide as the errors seen on other patients call for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions.split import hash_split
from wardline.operators.metrics import PRED_KEY, scored

BANDS = (100.0, 200.0)      # predicted hours at which the second and the third band begin
BAND = ["run_id", "band"]


def _band(predicted: Column) -> Column:
    return sum(((predicted >= start).cast("int") for start in BANDS), F.lit(0))


def half_widths(calibration: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run and band, the half-width that holds nine in ten errors (``run_id, band, n, half_width``).

    Of *n* errors it is the *k*-th smallest, *k* being ``9 * (n + 1) / 10`` rounded up; where
    *k* exceeds *n*, the largest error of the run.  ``calibration`` has ``run_id``, ``band`` and
    ``error``; every run of ``runs`` gets all bands.

    Large bands are never sorted whole: a sketch brackets the wanted rank, and errors outside
    the bracket count as its ends, which leaves their ranks as they are.
    """
    bracket = F.percentile_approx("error", F.array(F.lit(0.898), F.lit(0.902)), 10_000)
    sizes = calibration.groupBy(*BAND).agg(F.count(F.lit(1)).alias("n"), F.when(F.count(F.lit(1)) > 10_000, bracket).alias("near"))
    held = F.greatest(F.least(F.col("error"), F.col("near")[1]), F.col("near")[0])
    counted = calibration.join(sizes, BAND).groupBy(*BAND, "n", held.alias("error")).agg(F.count(F.lit(1)).alias("same"))
    rank = F.sum("same").over(Window.partitionBy(*BAND).orderBy("error"))
    wanted = F.expr("(9 * (n + 1) + 9) div 10")
    widths = (counted.withColumn("rank", rank).groupBy(*BAND, "n")
              .agg(F.min(F.when(F.col("rank") >= wanted, F.col("error"))).alias("width")))
    largest = calibration.groupBy("run_id").agg(F.max("error").alias("largest"))
    bands = F.explode(F.array(*[F.lit(k) for k in range(len(BANDS) + 1)])).alias("band")
    return (runs.select("run_id").distinct().select("run_id", bands).join(widths, BAND, "left").join(largest, "run_id", "left")
            .select(*BAND, F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("width", "largest").alias("half_width")))


def split_for_intervals(predictions: DataFrame, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Test forecasts with ``band`` and ``error``: those of the patients who calibrate, and the others."""
    rows = scored(predictions, "test").withColumn("band", _band(F.col("predicted_hours"))).withColumn("error", F.abs("e"))
    calibrates = hash_split(seed, F.lit("cal"), "subject_id", threshold="80000000") == "test"
    return rows.where(calibrates), rows.where(~calibrates)


def with_intervals(forecasts: DataFrame, widths: DataFrame) -> DataFrame:
    """Forecasts (with ``band`` and ``error``) with their range and whether it holds the true hours."""
    width = F.col("half_width")
    return forecasts.join(widths.select(*BAND, "half_width"), BAND, "left").select(
        *PRED_KEY, "predicted_hours", "half_width", (F.col("predicted_hours") - width).alias("lo_hours"),
        (F.col("predicted_hours") + width).alias("hi_hours"), (F.col("error") <= width).alias("covered"))


def coverage(intervals: DataFrame) -> DataFrame:
    """Per run and band: the number of forecasts and the share whose range holds the true hours."""
    return (intervals.groupBy("run_id", _band(F.col("predicted_hours")).alias("band"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg(F.col("covered").cast("double")).alias("covered_share")))
