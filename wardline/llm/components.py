"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.tables import written
from wardline.session import new_work_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node with an edge.

    ``edges`` has columns ``a`` and ``b``.  Alternating star steps re-hang each node's
    neighbours on the smallest of them until nothing changes.  The smallest neighbour
    is an aggregate, joined back, so a node with very many edges is never gathered in
    one task.  Each step is written to the shared work folder, which cuts the lineage.
    """
    spark = edges.sparkSession
    folder = new_work_dir(spark, "components")
    edges = written(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                     .where("a > b").distinct(), f"{folder}/0")
    state, step = None, 0
    while (now := _fingerprint(edges)) != state:
        state, step = now, step + 1
        edges = written(_small_star(_large_star(edges)), f"{folder}/{step}")
    roots = edges.select(F.col("b").alias("node")).distinct()
    return (edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
            .union(roots.select("node", F.col("node").alias("component"))))


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang each node's larger neighbours on the smallest neighbour or the node itself."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    return (both.join(least, "a").where("b > a")
            .select(F.col("b").alias("a"), F.col("root").alias("b")).where("a > b").distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang each node and its smaller neighbours on the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("root"))
    return (edges.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
            .union(least.select("a", F.col("root").alias("b"))).where("a > b").distinct())
