"""Training windows that are kept up to date as new measurements are stored.

Layout of the table's folder (nothing in it is ever rewritten):

* ``vocabulary``, ``labels`` -- the first build's item and label statistics, which all later
  builds use, so that a model trained on the first build can read every window;
* ``windows/run=<n>/`` -- the windows that build *n* made, as runs of steps to cut them from;
* ``builds/run=<n>/`` -- one row for each stay that build *n* made anew, and one without a stay
  that holds ``stored``, the latest storage time it has seen.  It is written last.

A stay's windows are those of the last build that lists it, or else of the first.  A build that
stops half-way lists no stay, so its windows never count, and the next one takes another number.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline import WINDOW_KEY
from wardline.operators.joins import materialize
from wardline.operators.scale import label_stats, standardize
from wardline.plans.training_set import NO_WINDOWS, Options, StepMatrix, fit_items, labelled_windows, read_items
from wardline.sources.refresh import last_run

WINDOWS = ("subject_id BIGINT, hadm_id BIGINT, first INT, steps_x ARRAY<ARRAY<DOUBLE>>, "
           "labels ARRAY<STRUCT<label_time: TIMESTAMP_NTZ, y_hours: DOUBLE>>, run INT")
BUILDS = "hadm_id BIGINT, stored TIMESTAMP_NTZ, run INT"


def latest_stored(chart: DataFrame, lab: DataFrame) -> datetime | None:
    """The latest storage time of both event tables."""
    return chart.select("storetime").union(lab.select("storetime")).agg(F.max("storetime")).first()[0]


def _time(moment: datetime) -> Column:
    """``moment`` as it reads, whatever the session's time zone."""
    return F.lit(moment.isoformat(" ")).cast("timestamp_ntz")


def _write_build(spark: SparkSession, table_dir: str, run: int, stays: DataFrame | None, stored: datetime) -> None:
    seen = spark.createDataFrame([(None, stored)], "hadm_id BIGINT, stored TIMESTAMP_NTZ")
    rows = seen if stays is None else seen.unionByName(stays, allowMissingColumns=True)
    rows.write.parquet(f"{table_dir}/builds/run={run}")


def create_windows(spark: SparkSession, chart: DataFrame, lab: DataFrame, admissions: DataFrame,
                   table_dir: str, stored: datetime, window: int = 10) -> None:
    """Build the table in the new folder ``table_dir`` from the rows stored until ``stored``.

    Gaps are filled within a stay; an item that a stay never measured takes its mean.  Raises
    ``ValueError`` when no step or no window remains.
    """
    old = F.col("storetime") <= _time(stored)
    chart, lab = chart.where(old), lab.where(old)
    cells = materialize(StepMatrix(chart, lab, admissions).cells, "cells")
    matrix = StepMatrix(chart, lab, admissions, Options(window=window, fill_scope="stay_or_default"),
                        scaler=fit_items(cells, f"{table_dir}/vocabulary"), cells=cells)
    label = label_stats(matrix.write_windows(f"{table_dir}/windows/run=1")).withColumn("window", F.lit(window))
    label.write.parquet(f"{table_dir}/labels")
    if not spark.read.parquet(f"{table_dir}/labels").first()["n"]:
        raise ValueError(NO_WINDOWS)
    _write_build(spark, table_dir, 1, None, stored)


def update_windows(spark: SparkSession, chart: DataFrame, lab: DataFrame, admissions: DataFrame, table_dir: str) -> bool:
    """Rebuild the windows of every stay that has rows stored since the last build.

    The tables hold old and new rows.  Cells of items that the first build did not know are left
    out.  Returns whether there were new rows; without any, nothing is written.
    """
    builds = spark.read.schema(BUILDS).parquet(f"{table_dir}/builds")
    seen = builds.agg(F.max("stored")).first()[0]
    latest = latest_stored(chart, lab)
    if latest is None or latest <= seen:
        return False
    new = F.col("storetime") > _time(seen)
    stays = materialize(chart.where(new).select("hadm_id").union(lab.where(new).select("hadm_id"))
                        .where("hadm_id is not null").distinct(), "stays")
    run = max(last_run(spark, f"{table_dir}/{part}") for part in ["windows", "builds"]) + 1
    scaler = read_items(spark, f"{table_dir}/vocabulary")
    window = spark.read.parquet(f"{table_dir}/labels").first()["window"]
    touched = [rows.join(stays, "hadm_id", "left_semi") for rows in (chart, lab, admissions)]
    cells = StepMatrix(*touched).cells.where(F.col("itemid").isin(scaler[0]))
    matrix = StepMatrix(*touched, Options(window=window, fill_scope="stay_or_default"), scaler=scaler, cells=cells)
    if not matrix.sparse_steps.isEmpty():
        matrix.write_windows(f"{table_dir}/windows/run={run}")
    _write_build(spark, table_dir, run, stays, latest)
    return True


def read_windows(spark: SparkSession, table_dir: str) -> DataFrame:
    """The windows as of the last build, with ``y_z`` and ``built_in``, the build that made them."""
    label = spark.read.parquet(f"{table_dir}/labels").first()
    last = (spark.read.schema(BUILDS).parquet(f"{table_dir}/builds").where("hadm_id is not null")
            .groupBy("hadm_id").agg(F.max("run").alias("built_in")))
    runs = (spark.read.schema(WINDOWS).parquet(f"{table_dir}/windows").join(last, "hadm_id", "left")
            .withColumn("built_in", F.coalesce("built_in", F.lit(1))).where("run = built_in").drop("run"))
    return (labelled_windows(runs, label["window"])
            .select(*WINDOW_KEY, "xs", "y_hours",
                    standardize(F.col("y_hours"), label["mean"], label["std"]).alias("y_z"), "built_in"))
