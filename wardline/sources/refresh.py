"""A typed measurement table that follows a folder of CSV exports, file by file.

Layout of the table's folder (nothing in it is ever rewritten):

* ``data/run=<n>/`` -- the typed rows that run *n* read, with the ``file`` they came from;
* ``files/run=<n>/`` -- every file the folder held at run *n*: path, size, modification
  time and ``read_in``, the run that read it last.  It is written after the run's data.

The latest file list says which rows count, so the rows of deleted and rewritten files
drop out.  A run that stops half-way leaves no list, and the next one takes another number.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.values import clean_numeric
from wardline.sources.csv_folder import list_files, read_files

FILES = "path STRING, file STRING, size BIGINT, modified BIGINT, read_in INT, run INT"
ROWS = ("row_id BIGINT, subject_id BIGINT, hadm_id BIGINT, charttime TIMESTAMP_NTZ, itemid BIGINT, "
        "value_num DOUBLE, file STRING, run INT")


def last_run(spark: SparkSession, path: str) -> int:
    """The highest run number below ``path``, finished or not; 0 when there is none."""
    try:
        names = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    except AnalysisException:
        return 0
    run = F.regexp_extract("path", r".*/run=(\d+)/", 1).try_cast("int")
    return names.agg(F.max(run)).first()[0] or 0


def refresh_measurements(spark: SparkSession, csv_folder: str, table_dir: str, kind: str = "CHARTEVENTS") -> int:
    """Bring the table in ``table_dir`` up to date with ``csv_folder``; returns how many files were read.

    A file is read when its path, size or modification time is new.  Exact copies of a row
    within a file are kept once.  When nothing changed, nothing is written.
    """
    now = list_files(spark, csv_folder, kind)
    last = last_run(spark, f"{table_dir}/files")
    run = max(last, last_run(spark, f"{table_dir}/data")) + 1
    known = (spark.read.schema(FILES).parquet(f"{table_dir}/files").where(F.col("run") == last).drop("run") if last
             else spark.createDataFrame([], FILES).drop("run"))
    listed = now.join(known, ["path", "file", "size", "modified"], "left").persist()
    try:
        fresh = [r.path for r in listed.where("read_in is null").select("path").orderBy("path").toLocalIterator()]
        if last and not fresh and listed.count() == known.count():
            return 0
        if fresh:
            rows = read_files(spark, kind, fresh).dropDuplicates()
            (rows.select("row_id", "subject_id", "hadm_id", "charttime", "itemid",
                         clean_numeric(F.col("value")).alias("value_num"), "file")
             .write.parquet(f"{table_dir}/data/run={run}"))
        (listed.withColumn("read_in", F.coalesce("read_in", F.lit(run)))
         .write.parquet(f"{table_dir}/files/run={run}"))
        return len(fresh)
    finally:
        listed.unpersist()


def read_measurements(spark: SparkSession, table_dir: str) -> DataFrame:
    """The table as of its latest refresh, with ``read_in``: the run that last read the row's file."""
    files = spark.read.schema(FILES).parquet(f"{table_dir}/files")
    current = files.where(F.col("run") == last_run(spark, f"{table_dir}/files")).select("file", "read_in")
    rows = spark.read.schema(ROWS).parquet(f"{table_dir}/data").withColumnRenamed("run", "read_in")
    return (rows.join(current, ["file", "read_in"], "left_semi")
            .select("row_id", "subject_id", "hadm_id", "charttime", "itemid", "value_num", "read_in"))
