"""Gap filling of the step matrix without sending a whole stay, or the whole table,
to one task.

Steps are grouped into *blocks*: a stay's steps inside one span of ``block_days``
days.  A block is bounded by time, not by data volume, so a stay holding a third
of all rows is still cut into many small, independent pieces.  Block keys
``(subject_id, hadm_id, tb)`` sort the same way as the global step order
``(subject_id, hadm_id, charttime, hospital_expire_flag)``.

Filling runs in two levels, like a parallel prefix scan:

1. inside each block, every item's last value so far;
2. across blocks, a small table of each block's last values gives every block the
   values carried in from the blocks before it.  For the global order that table is
   itself split by *superblocks* (ranges of ``superblock_subjects`` subject ids),
   so only one row per superblock ever meets in a single partition.

All items of a row are filled at once in Arrow batches, so the plan is the same for twenty
items and for thousands.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK = ["subject_id", "hadm_id", "tb"]
WITHIN = ["charttime", "hospital_expire_flag"]
STAY = ["subject_id", "hadm_id"]


def elementwise_coalesce(first: str | Column, second: str | Column) -> Column:
    return F.zip_with(first, second, lambda a, b: F.coalesce(a, b))


def running_last(rows: DataFrame, col: str, keys: list[str], order: list[str], into: str,
                 before: bool = False) -> DataFrame:
    """Add ``into``: each element of array column ``col`` as last seen in the row's group.

    Groups share ``keys``; their rows are taken in ``order``, and ``rn`` (from 0) is added.  With
    ``before``, a row's own values do not count.  All arrays have one length.
    """
    ranked = rows.withColumn("rn", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1)

    def run(batches):
        open_group = None       # last values of the group that the next batch may go on with
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            arrays = batch.column(batch.schema.get_field_index(col))
            width = len(arrays[0])
            if open_group is None:
                open_group = pa.nulls(width, arrays.type.value_type)
            values = pa.concat_arrays([open_group, arrays.flatten()])
            row = np.arange(n + 1)
            filled = values.is_valid().to_numpy(zero_copy_only=False).reshape(n + 1, width)
            at = np.maximum.accumulate(np.where(filled, row[:, None], -1), axis=0)
            starts_group = batch.column(batch.schema.get_field_index("rn")).to_numpy() == 0
            start = np.maximum.accumulate(np.where(starts_group, row[1:], 0))

            def pick(last: np.ndarray, since: np.ndarray) -> pa.Array:
                places = last * width + np.arange(width)
                return values.take(pa.array(places.ravel(), mask=(last < since[:, None]).ravel()))

            lists = pa.ListArray.from_arrays(pa.array(row * width, pa.int32()), pick(at[:-1] if before else at[1:], start))
            open_group = pick(at[-1:], start[-1:])
            yield batch.append_column(into, lists)

    return ranked.mapInArrow(run, StructType([*ranked.schema.fields, StructField(into, ranked.schema[col].dataType)]))


def fill_in_blocks(steps: DataFrame, col: str) -> DataFrame:
    """Add ``ff_block`` (last values inside the block) and ``rn`` (0-based rank)."""
    return running_last(steps, col, BLOCK, WITHIN, "ff_block")


def block_summary(ff_steps: DataFrame) -> DataFrame:
    """Per block: step count and the last value of each item."""
    return ff_steps.groupBy(*BLOCK).agg(F.count(F.lit(1)).alias("n_block"), F.max_by("ff_block", "rn").alias("block_last"))


def stay_offsets(blocks: DataFrame) -> DataFrame:
    """Add each block's first step number within its stay and the stay's step count.

    The window runs over blocks (a stay has one per ``block_days`` of its length),
    never over the stay's steps.
    """
    w = Window.partitionBy(*STAY).orderBy("tb")
    return (blocks
            .withColumn("step_offset", F.coalesce(
                F.sum("n_block").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
            .withColumn("n_steps", F.sum("n_block").over(
                w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))))


def stay_carry(blocks: DataFrame) -> DataFrame:
    """Add ``carry``: the last value of each item over earlier blocks of the same stay."""
    return running_last(blocks, "block_last", STAY, ["tb"], "carry", before=True).drop("rn")


def global_carry(blocks: DataFrame, superblock_subjects: int) -> DataFrame:
    """Add ``carry``: the last value of each item over all earlier blocks, in global order."""
    b = blocks.withColumn("sb", F.floor(F.col("subject_id") / F.lit(superblock_subjects)))
    b = running_last(b, "block_last", ["sb"], BLOCK, "prev_in_sb", before=True)
    tails = b.groupBy("sb").agg(F.max_by(elementwise_coalesce("block_last", "prev_in_sb"), "rn").alias("sb_last"))
    # One row per superblock: the only window here that has no partition key.
    sb_carry = running_last(tails, "sb_last", [], ["sb"], "sb_carry", before=True).select("sb", "sb_carry")
    return (b.join(sb_carry, "sb").withColumn("carry", elementwise_coalesce("prev_in_sb", "sb_carry"))
            .drop("sb", "rn", "prev_in_sb", "sb_carry"))
