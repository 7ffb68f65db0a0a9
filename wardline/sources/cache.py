"""A typed copy of the exported measurements, reused while each file is unchanged.

Layout under the cache folder (never rewritten in place):

* ``data/run=<id>/fp=<fingerprint>/`` -- typed rows of one file version, written by
  one run;
* ``manifest/run=<id>/`` -- the fingerprints that run finished, written only after
  its data committed.

A fingerprint covers the file's path and lines (an order-free digest of
``(line_no, line)`` pairs plus their count), the requested columns and the row
cap.  A changed file gets a new fingerprint and is parsed again; unchanged files
are read from the copy.  A run that stops before writing its manifest leaves
data no reader looks at, so a restart neither repeats nor loses rows.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.sources.exports import ingest_exports

OUTPUT_COLUMNS = ["path", "line_no", "source", "subject_id", "hadm_id", "charttime",
                  "itemid", "value"]


def fingerprints(lines: DataFrame, columns: list[str], row_cap: int | None) -> DataFrame:
    """One row per path: ``fp``, a digest of its content and of the request."""
    h = F.xxhash64("line_no", "line")
    request = f"{','.join(columns)}|{row_cap}"
    return (lines.groupBy("path")
            .agg(F.bit_xor(h).alias("x"), F.count(F.lit(1)).alias("n"),
                 F.sum(F.pmod(h, F.lit(2147483647))).alias("s"))
            .select("path", F.concat(F.lit("f"), F.sha2(
                F.concat_ws("|", "path", "x", "n", "s", F.lit(request)), 256).substr(1, 32)).alias("fp")))


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def cached_exports(spark: SparkSession, lines: DataFrame, cache_dir: str,
                   columns: list[str] | None = None, row_cap: int | None = None) -> DataFrame:
    """Rows of :func:`ingest_exports` over ``lines``, served from ``cache_dir``."""
    columns = columns or OUTPUT_COLUMNS
    fps = fingerprints(lines, columns, row_cap).cache()
    manifest = _read_or_none(spark, f"{cache_dir}/manifest")
    done = (manifest.groupBy("fp").agg(F.min("run").alias("run"))
            if manifest is not None else None)
    todo = fps if done is None else fps.join(done, "fp", "left_anti")
    if not todo.isEmpty():
        run = "r" + uuid.uuid4().hex
        fresh_lines = lines.join(todo.select("path"), "path", "left_semi")
        rows, _ = ingest_exports(fresh_lines, row_cap)
        (rows.join(todo, "path").select(*columns, "fp")
         .write.partitionBy("fp").parquet(f"{cache_dir}/data/run={run}"))
        todo.select("fp").write.parquet(f"{cache_dir}/manifest/run={run}")
        manifest = spark.read.parquet(f"{cache_dir}/manifest")
        done = manifest.groupBy("fp").agg(F.min("run").alias("run"))
    # Declared, since runs may hold other columns, or none if all files were rejected.
    kinds = {"path": "string", "line_no": "int", "source": "string", "subject_id": "bigint", "hadm_id": "bigint",
             "charttime": "timestamp_ntz", "itemid": "bigint", "value": "string"}
    schema = ", ".join(f"{c} {kinds[c]}" for c in columns) + ", run string, fp string"
    wanted = fps.join(done, "fp", "inner").select("fp", "run")
    data = spark.read.schema(schema).parquet(f"{cache_dir}/data")
    out = data.join(wanted, ["run", "fp"], "left_semi").select(*columns)
    fps.unpersist()
    return out
