"""Streaming ingestion of chart rows, which arrive roughly in ``storetime`` order.

Sources are folders of Parquet files (one file per delivery); each job reads them
with ``readStream`` and keeps its progress in a checkpoint folder, so a restart
after a stop resumes where it left off.  No watermark is set: rows stored days
late still count, so de-duplication and per-cell state are kept for the whole
stream (use the RocksDB state store at scale, see :func:`use_rocksdb_state`).

* :func:`clean_measurements` -- exact de-duplication on ``row_id`` and value
  cleaning, appended to a Parquet table (exactly-once file sink).
* :func:`step_cells` -- per cell, the usable row with the lowest ``row_id``; the
  streaming aggregate emits changed cells each batch into a change log.
* :func:`hours_to_discharge` -- a stream-static join with stay end times.
* :func:`stay_progress` -- per (stay, time) the latest ``storetime``, rolled up to
  steps and windows available per stay.

Change logs are append-only.  A batch replayed after a restart appends the same
rows again, and the final tables are min/max roll-ups, so replays change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardline.functions.time import hours_between
from wardline.functions.values import clean_numeric, is_finite, parse_decimal
from wardline.sources.tables import SCHEMAS

STAY = ["subject_id", "hadm_id"]
CELL = ["subject_id", "hadm_id", "charttime", "itemid"]


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (off-heap, spills to disk) unless already chosen."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if not spark.conf.get(key, None) or "HDFSBackedStateStoreProvider" in spark.conf.get(key):
        spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def chart_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """Chart rows from the Parquet files of ``landing_dir``, oldest files first."""
    return (spark.readStream.schema(SCHEMAS["chartevents"])
            .option("maxFilesPerTrigger", files_per_trigger).parquet(landing_dir))


def clean_measurements(stream: DataFrame) -> DataFrame:
    """One row per ``row_id`` (first arrival wins; copies are identical), value cleaned."""
    return (stream.dropDuplicates(["row_id"])
            .select("row_id", "subject_id", "hadm_id", "charttime", "storetime", "itemid",
                    clean_numeric(F.col("value")).alias("value_num")))


def _usable(stream: DataFrame) -> DataFrame:
    cond = F.lit(True)
    for c in CELL:
        cond = cond & F.col(c).isNotNull()
    return stream.where(cond).withColumn("v", parse_decimal(F.col("value"))).where(is_finite(F.col("v")))


def step_cells(stream: DataFrame) -> DataFrame:
    """Running per-cell minimum: value and ``row_id`` of the lowest-``row_id`` usable row."""
    return (_usable(stream).groupBy(*CELL)
            .agg(F.min_by("v", "row_id").alias("value"), F.min("row_id").alias("row_id")))


def hours_to_discharge(stream: DataFrame, ends: DataFrame) -> DataFrame:
    """Distinct rows with a stay id and time, joined to end times, with hours left."""
    rows = (stream.where(F.col("hadm_id").isNotNull() & F.col("charttime").isNotNull())
            .dropDuplicates(["row_id"]))
    return (rows.join(ends, "hadm_id", "inner")
            .select("row_id", "subject_id", "hadm_id", "charttime",
                    hours_between(F.col("charttime"), F.col("dischtime")).alias("hours_left")))


def stay_time_progress(stream: DataFrame) -> DataFrame:
    """Per (stay, measurement time) of usable rows: the latest ``storetime`` so far."""
    return (_usable(stream).groupBy(*STAY, "charttime")
            .agg(F.max("storetime").alias("last_storetime")))


def write_append(df: DataFrame, out_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Append a stateless (or de-duplicated) stream to Parquet, exactly once."""
    return (df.writeStream.format("parquet").outputMode("append")
            .option("path", out_dir).option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True).start())


def write_changes(df: DataFrame, out_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Append the rows each batch updated, tagged with ``batch_id``, to a change log."""
    def append(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(out_dir)

    return (df.writeStream.outputMode("update").foreachBatch(append)
            .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())


def cells_from_changes(changes: DataFrame) -> DataFrame:
    """Final cell table from the change log: each cell's minimum is its last state."""
    return (changes.groupBy(*CELL)
            .agg(F.min_by("value", "row_id").alias("value"), F.min("row_id").alias("row_id")))


def progress_from_changes(changes: DataFrame, window: int = 10) -> DataFrame:
    """Steps, windows and latest times per stay from the (stay, time) change log."""
    times = changes.groupBy(*STAY, "charttime").agg(F.max("last_storetime").alias("last_storetime"))
    n = F.count(F.lit(1))
    return (times.groupBy(*STAY)
            .agg(n.alias("n_steps"), F.greatest(n - window, F.lit(0)).alias("n_windows"),
                 F.max("charttime").alias("last_charttime"),
                 F.max("last_storetime").alias("last_storetime")))
