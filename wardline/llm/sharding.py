"""Shards along a Hilbert curve, so that filters on any of several columns skip files.

Each dimension is cut into ranges that hold about equally many rows.  The cells of that grid
are ordered along a Hilbert curve, which keeps neighbours in the grid close together, and
the ordered rows are cut into shards of equal size.  A shard then covers a small range of
every dimension.
"""

from __future__ import annotations

from os.path import commonprefix

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from wardline.llm.tables import written
from wardline.session import new_work_dir

MAX_CELL_BITS = 16          # the grid is broadcast: 65,536 cells at most


def assign_shards(rows: DataFrame, dimensions: list[str], shards: int, bits: int = 4,
                  run_rows: int = 1_000_000) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot``, the place in the shard (from 0, gapless).

    Shards follow the curve and differ by one row at most.  ``dimensions`` are columns of
    numbers, strings, dates or times, each cut into up to ``2 ** bits`` ranges; null lies in the
    first.  Repeated rows each have a slot of their own.  Columns named ``shard`` or ``slot`` are
    replaced.  An empty table gives an empty result.

    A cell with many rows is dealt to runs of about ``run_rows``, each numbered by one task, so
    equal rows, however many, never meet in one task.
    """
    if bits * len(dimensions) > MAX_CELL_BITS:
        raise ValueError(f"bits * dimensions must not exceed {MAX_CELL_BITS}")
    folder = new_work_dir(rows.sparkSession, "shards")
    names = [f"`{c}`" for c in rows.columns if c not in ("shard", "slot")]
    placed = rows.select(F.struct(*names).alias("row"), _cell(rows, dimensions, bits).alias("cell"))

    cells = written(placed.groupBy("cell").agg(F.count("*").alias("n"))
                    .withColumn("curve", hilbert_index("cell", bits, len(dimensions))), f"{folder}/cells")
    total = cells.agg(F.sum("n")).first()[0] or 1
    runs = F.ceil(F.col("n") / run_rows)
    # Numbers that differ between attempts of a task are safe here: only one attempt is written.
    dealt = written(placed.join(F.broadcast(cells), "cell").withColumn("id", F.monotonically_increasing_id())
                    .select("row", "curve", "id", F.pmod("id", runs).alias("run")), f"{folder}/rows")

    # One row per run: as many as cells, and one more per run_rows rows.
    before = Window.orderBy("curve", "run").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("curve", "run").agg(F.count("*").alias("n")).select(
        "curve", "run", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    in_run = F.row_number().over(Window.partitionBy("curve", "run").orderBy("id")) - 1
    ranked = (dealt.withColumn("place", in_run).join(starts, ["curve", "run"])
              .withColumn("rank", F.col("start") + F.col("place"))
              .withColumn("shard", F.expr(f"CAST(rank * {shards} div {total} AS INT)")))
    first = F.expr(f"(CAST(shard AS BIGINT) * {total} + {shards - 1}) div {shards}")
    return ranked.select("row.*", "shard", (F.col("rank") - first).alias("slot"))


def write_shards(rows: DataFrame, path: str, dimensions: list[str], shards: int) -> DataFrame:
    """Write ``rows`` as one Parquet file per shard, each in curve order, and read them again."""
    (assign_shards(rows, dimensions, shards).repartition(shards, "shard").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
    return rows.sparkSession.read.parquet(path)


def _cell(rows: DataFrame, dimensions: list[str], bits: int) -> Column:
    """The grid cell of a row: for each dimension, how many of its range borders lie below the value."""
    values = _as_numbers(rows, dimensions)
    shares = [k / 2 ** bits for k in range(1, 2 ** bits)]
    borders = rows.agg(*[F.percentile_approx(v, shares, 1000).alias(str(k)) for k, v in enumerate(values)]).first()
    return F.array(*[
        F.coalesce(F.size(F.filter(F.array(*map(F.lit, sorted(set(b)))), lambda border: border < v)), F.lit(0))
        if b else F.lit(0) for v, b in zip(values, borders)])


def _as_numbers(rows: DataFrame, dimensions: list[str]) -> list[Column]:
    """Each dimension as a number of the same order; of strings, six bytes after what all begin with."""
    strings = [d for d in dimensions if isinstance(rows.schema[d].dataType, StringType)]
    ends = rows.agg(F.count("*"), *[f(f"`{d}`") for d in strings for f in (F.min, F.max)]).first()[1:]
    shared = {d: len(commonprefix([ends[2 * k] or "", ends[2 * k + 1] or ""])) for k, d in enumerate(strings)}

    def number(name: str) -> Column:
        value = F.col(f"`{name}`")
        if name in shared:
            part = F.hex(F.encode(F.substring(value, shared[name] + 1, 6), "UTF-8"))
            return F.conv(F.rpad(part, 12, "0"), 16, 10).cast("double")
        return (value if isinstance(rows.schema[name].dataType, NumericType) else value.cast("timestamp")).cast("double")

    return [number(d) for d in dimensions]


def hilbert_index(cell: str, bits: int, dimensions: int) -> Column:
    """Place on the Hilbert curve of the grid cell in array column ``cell``.

    From the highest bit down, each dimension either flips the lower bits of the first
    coordinate or swaps them with its own, which turns the curve within the chosen part of
    the grid.  A Gray code of the result gives the order of the parts (J. Skilling,
    "Programming the Hilbert curve", 2004).
    """
    levels = [1 << b for b in reversed(range(bits))]
    steps = F.array(*[F.struct(F.lit(bit).alias("bit"), F.lit(d).alias("d"))
                      for bit in levels for d in range(dimensions)])

    def turn(x: Column, t: Column) -> Column:
        own, lower = F.get(x, t["d"]), t["bit"] - 1
        is_set = own.bitwiseAND(t["bit"]) != 0
        swapped = F.get(x, F.lit(0)).bitwiseXOR(own).bitwiseAND(lower)
        return F.transform(x, lambda v, k: F.when(is_set, F.when(k == 0, v.bitwiseXOR(lower)).otherwise(v))
                           .when((k == 0) | (k == t["d"]), v.bitwiseXOR(swapped)).otherwise(v))

    turned = F.aggregate(steps, F.col(cell), turn)
    gray = F.transform(turned, lambda _, k: F.aggregate(F.slice(turned, F.lit(1), k + 1), F.lit(0),
                                                        lambda acc, v: acc.bitwiseXOR(v)))
    last = F.element_at(gray, -1)
    flips = F.aggregate(F.array(*map(F.lit, levels)), F.lit(0),
                        lambda acc, bit: F.when(last.bitwiseAND(bit) != 0, acc.bitwiseXOR(bit - 1)).otherwise(acc))
    return F.aggregate(steps, F.lit(0), lambda acc, t: acc * 2 + F.when(
        F.get(gray, t["d"]).bitwiseXOR(flips).bitwiseAND(t["bit"]) != 0, 1).otherwise(0))
