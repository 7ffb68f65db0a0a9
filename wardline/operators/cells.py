"""From cleaned events to cells (one value per step and item) and the feature matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline import STEP
from wardline.functions.values import clean_numeric, is_finite, parse_decimal


def usable_measurements(events: DataFrame, keys: list[str] = STEP) -> DataFrame:
    """Events whose keys, item and cleaned value are all present; adds ``value_num``."""
    out = events.withColumn("value_num", clean_numeric(F.col("value")))
    cond = F.col("itemid").isNotNull() & F.col("value_num").isNotNull()
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return out.where(cond)


def keyed_measurements(events: DataFrame, keys: list[str] = STEP) -> DataFrame:
    """Events with every key and the item present; adds ``value_num``, the parsed
    text, which may still be NULL or infinite (see :func:`first_per_cell`)."""
    cond = F.col("itemid").isNotNull()
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return events.where(cond).withColumn("value_num", parse_decimal(F.col("value")))


def first_per_cell(rows: DataFrame, cell_keys: list[str]) -> DataFrame:
    """One row per cell: the value of the usable row with the smallest ``(src, row_id)``.

    A row is usable when ``value_num`` is a finite number; cells without a usable
    row are dropped.  Chart beats lab, then the earlier export row.  Exact copies
    share ``row_id`` and value, so they never change the winner.  The winner is
    found per source with ``min_by(value, row_id)``, whose buffers are fixed-width,
    so Spark plans a hash aggregate with map-side combining; the usability test
    sits inside the aggregate, where it is evaluated once per row.
    """
    usable = is_finite(F.col("value_num"))

    def pick(src: int):
        row = F.when((F.col("src") == src) & usable, F.col("row_id"))
        return F.min(row).alias(f"r{src}"), F.min_by("value_num", row).alias(f"v{src}")

    chart_row, chart_value = pick(0)
    lab_row, lab_value = pick(1)
    has_chart = F.col("r0").isNotNull()
    return (rows.groupBy(*cell_keys).agg(chart_row, chart_value, lab_row, lab_value)
            .where(has_chart | F.col("r1").isNotNull())
            .select(*cell_keys,
                    F.when(has_chart, F.col("v0")).otherwise(F.col("v1")).alias("value"),
                    F.when(has_chart, F.lit(0)).otherwise(F.lit(1)).alias("src"),
                    F.coalesce("r0", "r1").alias("row_id")))
