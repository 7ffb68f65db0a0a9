"""Typed readers for the clinical tables stored as Parquet.

Each table is read with a declared schema, so a file whose columns drift from the
expected types fails at the scan instead of deep inside a job.  Only the columns a
job asks for are read (Parquet column pruning).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "chartevents": "row_id BIGINT, subject_id BIGINT, hadm_id BIGINT, charttime TIMESTAMP_NTZ, "
                   "storetime TIMESTAMP_NTZ, itemid BIGINT, value STRING, valueuom STRING",
    "labevents": "row_id BIGINT, subject_id BIGINT, hadm_id BIGINT, charttime TIMESTAMP_NTZ, "
                 "storetime TIMESTAMP_NTZ, itemid BIGINT, value STRING, valueuom STRING, flag STRING",
    "admissions": "row_id BIGINT, subject_id BIGINT, hadm_id BIGINT, admittime TIMESTAMP_NTZ, "
                  "dischtime TIMESTAMP_NTZ, deathtime TIMESTAMP_NTZ, admission_type STRING, "
                  "hospital_expire_flag INT",
    "patients": "row_id BIGINT, subject_id BIGINT, gender STRING, dob TIMESTAMP_NTZ, dod TIMESTAMP_NTZ",
    "predictions": "run_id STRING, subject_id BIGINT, hadm_id BIGINT, pos INT, split STRING, "
                   "actual_hours DOUBLE, predicted_hours DOUBLE",
    "epoch_history": "run_id STRING, epoch INT, loss DOUBLE, val_loss DOUBLE, mae DOUBLE, "
                     "val_mae DOUBLE, logged_at TIMESTAMP_NTZ",
    "export_lines": "line_id BIGINT, path STRING, line_no INT, line STRING",
}

EVENT_COLUMNS = ["row_id", "subject_id", "hadm_id", "charttime", "itemid", "value"]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Read ``name`` from ``tables_dir`` with its declared schema."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


def read_clinical(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The three tables the training set is built from, projected to what it uses."""
    return {
        "chartevents": read_table(spark, tables_dir, "chartevents", EVENT_COLUMNS),
        "labevents": read_table(spark, tables_dir, "labevents", EVENT_COLUMNS),
        "admissions": read_table(spark, tables_dir, "admissions",
                                 ["row_id", "subject_id", "hadm_id", "dischtime",
                                  "hospital_expire_flag"]),
    }
