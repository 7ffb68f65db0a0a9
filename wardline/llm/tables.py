"""Intermediate tables in the shared work folder."""

from pyspark.sql import DataFrame


def written(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` and read them again: computed once, and kept if an executor is lost."""
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
