"""Row caps in export order, without sorting the table on one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 4096


def nth_smallest(df: DataFrame, col: str, n: int, buckets: int = BUCKETS) -> int | None:
    """The ``n``-th smallest value of integer column ``col``, duplicates counted.

    Returns None when the table has at most ``n`` rows.  Each round counts rows per
    value bucket inside the current range (a map-side-combined aggregate that
    returns at most ``buckets`` rows) and narrows to the bucket holding the n-th
    value; a 64-bit range takes at most six rounds.
    """
    c = F.col(col)
    stats = df.agg(F.count(c).alias("n"), F.min(c).alias("lo"), F.max(c).alias("hi")).collect()[0]
    if stats.n <= n:
        return None
    lo, hi, below = int(stats.lo), int(stats.hi), 0
    while lo < hi:
        width = -(-(hi - lo + 1) // buckets)
        rows = (df.where(c.between(lo, hi))
                .groupBy(F.expr(f"(CAST(`{col}` AS DECIMAL(20, 0)) - {lo}) DIV {width}").alias("b"))
                .agg(F.count(F.lit(1)).alias("k")).collect())
        for r in sorted(rows, key=lambda r: r.b):
            if below + r.k >= n:
                lo, hi = lo + int(r.b) * width, min(hi, lo + (int(r.b) + 1) * width - 1)
                break
            below += r.k
    return lo


def head_rows(df: DataFrame, n: int, order_col: str = "row_id") -> DataFrame:
    """Rows whose ``order_col`` is at most its ``n``-th smallest value (copies counted).

    All copies at the boundary are kept, and a table of ``n`` rows or fewer is
    returned whole.  This is the per-file row cap of a CSV reader, expressed on the
    export order column so any later filter sees the same rows.
    """
    cut = nth_smallest(df, order_col, n)
    return df if cut is None else df.where(F.col(order_col) <= F.lit(cut))
