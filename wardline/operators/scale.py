"""Feature and label scaling with statistics fitted on the data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def minmax_scale(values: Column, lo: list[float], hi: list[float]) -> Column:
    """``(v - lo) / (hi - lo)`` per slot, unclipped; a constant item (hi == lo) maps to 0."""
    lo_a = F.array(*[F.lit(float(x)) for x in lo])
    hi_a = F.array(*[F.lit(float(x)) for x in hi])
    return F.transform(values, lambda v, i: F.when(
        hi_a[i] == lo_a[i], F.when(v.isNotNull(), F.lit(0.0)))
        .otherwise((v - lo_a[i]) / (hi_a[i] - lo_a[i])))


def label_stats(windows: DataFrame, label: str = "y_hours") -> DataFrame:
    """Count, mean, population std, min, max and negatives of a label column (one row)."""
    y = F.col(label)
    return windows.where(y.isNotNull()).agg(
        F.count(F.lit(1)).alias("n"), F.avg(y).alias("mean"), F.stddev_pop(y).alias("std"),
        F.min(y).alias("min"), F.max(y).alias("max"),
        F.count(F.when(y < 0, 1)).alias("n_negative"))


def safe_std(std: float | None) -> float:
    """The divisor used for standardizing: the std, or 1 when it is 0 or undefined."""
    return 1.0 if not std else float(std)


def standardize(label: Column, mean: float, std: float | None) -> Column:
    return (label - F.lit(float(mean))) / F.lit(safe_std(std))


def restore(z: Column, mean: float, std: float | None) -> Column:
    return z * F.lit(safe_std(std)) + F.lit(float(mean))
