"""The training-set job: raw chart, lab and admission tables to labelled windows.

Stages, each a lazy DataFrame, materialized only where several actions reuse it:

1. **cohort**: admission rows whose stay occurs in the chart log, with the stay's
   end time (the ``dischtime`` of its first admission row).  Written
   once.
2. **cells**: chart and lab rows of cohort stays, cleaned, one value per
   (step, item): chart beats lab, then the lower ``row_id``.
3. **sparse steps**: one row per step with a map item -> value, hash-partitioned
   by block ``(subject_id, hadm_id, day)`` and written once.  Everything after this
   reads it without another shuffle of the raw events.
4. **item statistics**: vocabulary, min, max and first value per item (one row
   per item reaches the driver).
5. **filled steps**: dense ``vals``, forward-filled in block order plus the carry
   from earlier blocks, back-filled with each item's first value, scaled to the
   unit range, numbered within the stay and labelled with hours left.
6. **windows**: ``L`` consecutive steps per window, labelled by the next step, cut from
   written runs of steps.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline import STAY, STEP
from wardline.functions.time import day_block, hours_between
from wardline.operators import cells as cell_ops
from wardline.operators import cohort as cohort_ops
from wardline.operators import fill as fill_ops
from wardline.operators.joins import materialize, spread
from wardline.operators.scale import label_stats, minmax_scale, standardize
from wardline.operators.sequences import cut_windows, step_runs

BLOCK = fill_ops.BLOCK
NO_STEPS = "No valid data: no measurement has a stay, a time and a usable number"
NO_WINDOWS = "No sequences could be created: no stay has more steps than the window length"


@dataclass(frozen=True)
class Options:
    """Settings of the training-set job.

    ``window``: steps per window (L).  ``fill_scope``: ``'global'`` carries values
    across stays in key order (one table-wide fill, the default); ``'stay'`` keeps them
    inside a stay and drops stays that never measured an item; ``'stay_or_default'`` keeps
    those stays and gives them the scaler's stand-in value.  The remaining settings size the pieces work is split into and never change results.
    """
    window: int = 10
    fill_scope: str = "global"
    block_days: int = 1
    superblock_subjects: int = 1024
    sequence_block_steps: int = 64


@dataclass(frozen=True)
class ItemStats:
    vocab: list[int]
    lo: list[float]
    hi: list[float]
    n_cells: list[int]
    first_value: list[float]
    first_subject: list[int]
    first_hadm: list[int]

    @property
    def width(self) -> int:
        return len(self.vocab)


def build_cohort(chart: DataFrame, admissions: DataFrame) -> DataFrame:
    """Cohort rows ``(subject_id, hadm_id, hospital_expire_flag, end_time)``, written once."""
    cohort = cohort_ops.observed_cohort(admissions, chart)
    ends = cohort_ops.lookup_end_time(admissions).withColumnRenamed("dischtime", "end_time")
    rows = (cohort.select("subject_id", "hadm_id", "hospital_expire_flag")
            .join(ends, "hadm_id", "left")
            .select("subject_id", "hadm_id", "hospital_expire_flag", "end_time"))
    return materialize(rows, "cohort")


class StepMatrix:
    """Lazily staged step matrix over one set of input tables."""

    def __init__(self, chart: DataFrame, lab: DataFrame, admissions: DataFrame,
                 options: Options = Options(),
                 scaler: tuple[list[int], list[float], list[float], list[float]] | None = None,
                 cells: DataFrame | None = None):
        """``scaler``: a saved ``(vocab, lo, hi, first)`` to lay out and scale features with,
        instead of fitting them on this data (used when scoring with a saved model).
        ``first`` stands in for items that this data never measured.
        ``cells``: cells to use instead of those of the event tables."""
        self.chart, self.lab, self.admissions = chart, lab, admissions
        self.options = options
        self.scaler = scaler
        if cells is not None:
            self.cells = cells

    @cached_property
    def cohort(self) -> DataFrame:
        return build_cohort(self.chart, self.admissions)

    @cached_property
    def events(self) -> DataFrame:
        """Chart and lab rows joined to cohort rows (raw values), with ``src``."""
        return cohort_ops.cohort_events(
            cohort_ops.union_sources(spread(self.chart), spread(self.lab)), self.cohort)

    @cached_property
    def cells(self) -> DataFrame:
        """One value per step and item.

        Events are reduced before they meet the cohort: the winner does not depend on
        the death flag, and the full cell key spreads a long stay over all tasks.
        """
        cell = ["subject_id", "hadm_id", "charttime", "itemid"]
        rows = cell_ops.keyed_measurements(
            cohort_ops.union_sources(spread(self.chart), spread(self.lab)), cell[:3])
        flags = self.cohort.where(F.col("hospital_expire_flag").isNotNull()).distinct()
        return (cell_ops.first_per_cell(rows, cell).join(flags, ["subject_id", "hadm_id"])
                .withColumn("tb", day_block(F.col("charttime"), self.options.block_days)))

    @cached_property
    def sparse_steps(self) -> DataFrame:
        entries = F.map_from_entries(F.collect_list(F.struct("itemid", "value")))
        steps = (self.cells.repartition(*BLOCK)
                 .groupBy(*STEP, "tb", "end_time").agg(entries.alias("m")))
        return materialize(steps, "sparse_steps")

    @cached_property
    def stats(self) -> ItemStats:
        order = F.struct(*STEP)
        rows = (self.sparse_steps.select(*STEP, F.explode("m").alias("itemid", "value"))
                .groupBy("itemid")
                .agg(F.min("value").alias("lo"), F.max("value").alias("hi"),
                     F.count(F.lit(1)).alias("n_cells"),
                     F.min_by(F.struct("value", "subject_id", "hadm_id"), order).alias("first"))
                .orderBy("itemid").collect())
        if not rows:
            raise ValueError(NO_STEPS)
        if self.scaler is not None:
            vocab, lo, hi, saved_first = self.scaler
            seen = {r.itemid: r for r in rows}
            firsts = [seen[v].first if v in seen else None for v in vocab]
            return ItemStats(vocab=list(vocab), lo=list(lo), hi=list(hi),
                             n_cells=[seen[v].n_cells if v in seen else 0 for v in vocab],
                             first_value=[f.value if f else s for f, s in zip(firsts, saved_first)],
                             first_subject=[f.subject_id if f else None for f in firsts],
                             first_hadm=[f.hadm_id if f else None for f in firsts])
        return ItemStats(vocab=[r.itemid for r in rows], lo=[r.lo for r in rows],
                         hi=[r.hi for r in rows], n_cells=[r.n_cells for r in rows],
                         first_value=[r.first.value for r in rows],
                         first_subject=[r.first.subject_id for r in rows],
                         first_hadm=[r.first.hadm_id for r in rows])

    def dense(self) -> DataFrame:
        """One row per step with ``vals`` in vocabulary order (NULL = no cell)."""
        return self.sparse_steps.select(*STEP, "tb", "end_time", self._in_order("m").alias("vals"))

    def _in_order(self, by_item: str) -> F.Column:
        items = F.array(*[F.lit(v) for v in self.stats.vocab])
        return F.transform(items, lambda it: F.try_element_at(F.col(by_item), it))

    def _blocks(self, ff: DataFrame, scope: str) -> DataFrame:
        """Per block: its place in the stay and the values carried into it."""
        blocks = fill_ops.stay_offsets(fill_ops.block_summary(ff))
        if scope == "global":
            blocks = fill_ops.global_carry(blocks, self.options.superblock_subjects)
        else:
            blocks = fill_ops.stay_carry(blocks)
        return materialize(blocks.select(*BLOCK, "step_offset", "n_steps", "carry"), "blocks")

    def _stay_first(self) -> DataFrame:
        """Per stay, the first value of each item it measured, in vocabulary order."""
        cells = self.sparse_steps.select(*STEP, F.explode("m").alias("itemid", "value"))
        firsts = cells.groupBy(*STAY, "itemid").agg(F.min(F.struct(*fill_ops.WITHIN, "value"))["value"].alias("value"))
        by_item = F.map_from_entries(F.collect_list(F.struct("itemid", "value")))
        return firsts.groupBy(*STAY).agg(by_item.alias("m")).select(*STAY, self._in_order("m").alias("stay_first"))

    def dense_with(self, col: str) -> DataFrame:
        """Dense steps whose array column ``col`` is ``vals`` or a derived array."""
        dense = self.dense()
        if col == "vals":
            return dense
        if col == "sources":
            # each present value tagged with the stay and the time it came from
            return dense.withColumn("sources", F.transform(
                "vals", lambda v: F.when(v.isNotNull(), F.struct(
                    v.alias("v"), F.col("subject_id").alias("s"), F.col("hadm_id").alias("h"),
                    F.col("charttime").alias("t")))))
        raise ValueError(col)

    def filled(self, scope: str | None = None, col: str = "vals") -> DataFrame:
        """Steps with ``ffill`` (forward only), ``filled`` (forward then backward),
        ``step`` (0-based in the stay) and ``n_steps``.

        With ``scope='stay'``, steps still holding a NULL after filling are dropped; with
        ``'stay_or_default'`` the scaler's stand-in values take their place.
        """
        scope = scope or self.options.fill_scope
        ff = materialize(fill_ops.fill_in_blocks(self.dense_with(col), col), "filled_blocks")
        out = (ff.join(self._blocks(ff, scope), BLOCK, "inner")
               .withColumn("ffill", fill_ops.elementwise_coalesce("ff_block", "carry"))
               .withColumn("step", (F.col("step_offset") + F.col("rn")).cast("int"))
               .withColumn("n_steps", F.col("n_steps").cast("int")))
        if scope == "global":
            if col == "sources":
                first = F.array(*[F.struct(F.lit(v).alias("v"), F.lit(s).alias("s"), F.lit(h).alias("h"),
                                           F.lit(None).cast("timestamp_ntz").alias("t"))
                                  for v, s, h in zip(self.stats.first_value,
                                                     self.stats.first_subject,
                                                     self.stats.first_hadm)])
            else:
                first = F.array(*[F.lit(v).cast("double") for v in self.stats.first_value])
            out = out.withColumn("filled", fill_ops.elementwise_coalesce("ffill", first))
        else:
            out = (out.join(self._stay_first(), STAY)
                   .withColumn("filled", fill_ops.elementwise_coalesce("ffill", "stay_first")))
            if scope == "stay":
                out = out.where(F.forall("filled", lambda v: v.isNotNull()))
            else:
                default = F.array(*[F.lit(v).cast("double") for v in self.scaler[3]])
                out = out.withColumn("filled", fill_ops.elementwise_coalesce("filled", default))
        return out.drop("ff_block", "rn", "carry", "stay_first", "step_offset")

    def numbered(self) -> DataFrame:
        """Steps with ``step`` (0-based in the stay) and ``n_steps``, without filling."""
        from pyspark.sql import Window

        ordered = Window.partitionBy(*BLOCK).orderBy(*fill_ops.WITHIN)
        ranked = (self.sparse_steps.select(*STEP, "tb", "end_time")
                  .withColumn("rn", F.row_number().over(ordered) - 1))
        blocks = fill_ops.stay_offsets(ranked.groupBy(*BLOCK).agg(F.count(F.lit(1)).alias("n_block")))
        blocks = materialize(blocks.select(*BLOCK, "step_offset", "n_steps"), "offsets")
        return (ranked.join(blocks, BLOCK, "inner")
                .withColumn("step", (F.col("step_offset") + F.col("rn")).cast("int"))
                .withColumn("n_steps", F.col("n_steps").cast("int")))

    def labels(self) -> DataFrame:
        """Keys, ``label_time`` and ``y_hours`` of all windows, without their features.

        A window's label is the hours left at the first step after it, so numbering the
        steps is enough; nothing is filled or cut.
        """
        return (self.numbered().where(F.col("step") >= self.options.window)
                .select("subject_id", "hadm_id", (F.col("step") - self.options.window).cast("int").alias("pos"),
                        F.col("charttime").alias("label_time"),
                        hours_between(F.col("charttime"), F.col("end_time")).alias("y_hours")))

    def scaled(self, scope: str | None = None) -> DataFrame:
        """Filled steps with ``x`` (unit-range features) and ``hours_left``."""
        return (self.filled(scope)
                .withColumn("x", minmax_scale(F.col("filled"), self.stats.lo, self.stats.hi))
                .withColumn("hours_left", hours_between(F.col("charttime"), F.col("end_time"))))

    def runs(self, scope: str | None = None) -> DataFrame:
        """The scaled steps in runs that hold each step about once, for :func:`cut_windows`."""
        return step_runs(self.scaled(scope), self.options.window, self.options.sequence_block_steps)

    def windows(self, scope: str | None = None) -> DataFrame:
        """All windows, labelled or not: keys, ``pos``, ``xs``, ``label_time``, ``y_hours``."""
        return cut_windows(self.runs(scope), self.options.window)

    def write_windows(self, path: str) -> DataFrame:
        """The labelled windows, cut from runs of steps that are written to ``path``."""
        self.runs().write.parquet(path)
        return labelled_windows(self.sparse_steps.sparkSession.read.parquet(path), self.options.window)


def labelled_windows(runs: DataFrame, length: int) -> DataFrame:
    return cut_windows(runs, length).where(F.col("y_hours").isNotNull()).drop("label_time")


@dataclass(frozen=True)
class TrainingSet:
    """Windows over written steps, plus what scoring needs to reproduce them."""
    windows: DataFrame          # subject_id, hadm_id, pos, xs, y_hours, y_z
    stats: ItemStats
    label_mean: float
    label_std: float | None
    n_windows: int
    path: str
    options: Options
    matrix: StepMatrix


@dataclass(frozen=True)
class LabelSet:
    """The labels of a training set without its features."""
    windows: DataFrame          # subject_id, hadm_id, pos, y_hours, y_z
    label_mean: float
    label_std: float | None
    n_windows: int
    matrix: StepMatrix


def build_labels(chart: DataFrame, lab: DataFrame, admissions: DataFrame,
                 options: Options = Options()) -> LabelSet:
    """The labels that :func:`build_training_set` gives, at a fraction of its cost.

    Raises ``ValueError`` when no step or no window remains.
    """
    matrix = StepMatrix(chart, lab, admissions, options)
    rows = materialize(matrix.labels().where(F.col("y_hours").isNotNull()).drop("label_time"), "labels")
    label = label_stats(rows).first()
    if label["n"] == 0:
        raise ValueError(NO_STEPS if matrix.sparse_steps.isEmpty() else NO_WINDOWS)
    return LabelSet(rows.withColumn("y_z", standardize(F.col("y_hours"), label["mean"], label["std"])),
                    label["mean"], label["std"], int(label["n"]), matrix)


def write_metadata(spark: SparkSession, path: str, stats: ItemStats, options: Options,
                   label: dict) -> None:
    """Save vocabulary, per-item min and max, window settings and label statistics."""
    vocab_rows = [(int(v), i, float(lo), float(hi))
                  for i, (v, lo, hi) in enumerate(zip(stats.vocab, stats.lo, stats.hi))]
    (spark.createDataFrame(vocab_rows, "itemid BIGINT, idx INT, lo DOUBLE, hi DOUBLE")
     .coalesce(1).write.parquet(f"{path}/vocabulary"))
    settings = [(options.window, options.fill_scope, int(label["n"]), label["mean"],
                 label["std"], label["min"], label["max"], int(label["n_negative"]))]
    (spark.createDataFrame(settings, "window INT, fill_scope STRING, n BIGINT, mean DOUBLE, "
                                     "std DOUBLE, min DOUBLE, max DOUBLE, n_negative BIGINT")
     .coalesce(1).write.parquet(f"{path}/settings"))


def fit_items(cells: DataFrame, path: str) -> tuple[list[int], list[float], list[float], list[float]]:
    """Write each item's min, max and mean over ``cells`` to ``path``; returns them as a scaler.

    Raises ``ValueError`` when there is no cell.
    """
    (cells.groupBy("itemid").agg(F.min("value").alias("lo"), F.max("value").alias("hi"), F.avg("value").alias("mean"))
     .write.parquet(path))
    return read_items(cells.sparkSession, path)


def read_items(spark: SparkSession, path: str) -> tuple[list[int], list[float], list[float], list[float]]:
    """The scaler that :func:`fit_items` wrote, items ascending."""
    items = spark.read.parquet(path).orderBy("itemid").collect()
    if not items:
        raise ValueError(NO_STEPS)
    return tuple(list(column) for column in zip(*items))


def build_training_set(spark: SparkSession, chart: DataFrame, lab: DataFrame,
                       admissions: DataFrame, out_dir: str,
                       options: Options = Options()) -> TrainingSet:
    """Write the steps of the labelled windows and their metadata under ``out_dir``; return the windows.

    Neighbouring windows share all steps but one, so the steps are written in runs, about once
    each, and the windows are cut when they are read.  Windows whose label is NULL (the stay has
    no end time) are dropped.  Label statistics are taken from the written table, reading only
    its labels, and ``y_z`` is derived from them.

    Raises ``ValueError`` when no step or no window remains.
    """
    matrix = StepMatrix(chart, lab, admissions, options)
    written = matrix.write_windows(f"{out_dir}/runs")
    label = label_stats(written).collect()[0].asDict()
    if label["n"] == 0:
        raise ValueError(NO_WINDOWS)
    write_metadata(spark, out_dir, matrix.stats, options, label)
    out = written.withColumn("y_z", standardize(F.col("y_hours"), label["mean"], label["std"]))
    return TrainingSet(out, matrix.stats, label["mean"], label["std"], int(label["n"]),
                       out_dir, options, matrix)
