"""Helpers for tables that several joins read."""

from __future__ import annotations

from pyspark.sql import DataFrame


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as Parquet below the shared checkpoint folder and read it back.

    Used for intermediate tables that several later actions read: lineage is cut,
    a lost executor re-reads the written copy instead of recomputing the plan, and
    later reads prune to the columns they need.
    """
    from wardline.session import new_work_dir

    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def spread(df: DataFrame, key: str = "row_id") -> DataFrame:
    """Hash-spread ``df`` over the cluster's cores when its scan yields fewer splits.

    A table stored as one large row group is read by one task; the parsing and
    map-side aggregation that follow are CPU-bound, so they are spread first, on
    a unique key (no sort, deterministic on retry).  A table read in many splits
    (the normal case at scale) is returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores, key) if df.rdd.getNumPartitions() < cores else df
