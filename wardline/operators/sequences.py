"""Fixed-length windows over each stay's step series, and their labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def step_runs(steps: DataFrame, length: int, run_steps: int = 64,
              value_col: str = "x", label_col: str = "hours_left") -> DataFrame:
    """Steps that follow each other in one row, to cut windows of ``length`` steps from.

    ``steps`` has ``subject_id, hadm_id, step`` (0-based position in the stay),
    ``charttime``, ``value_col`` and ``label_col``.  Each stay's steps are cut into runs of
    ``run_steps``; the last ``length`` steps of a run are also copied into the next one (a
    halo), so every window lies inside one bounded run.  A very long stay is spread across
    many tasks instead of landing on one, and a step is stored about once, not once for
    each of the ``length`` windows that hold it.

    Per run: ``first`` (the position of its first window), ``steps_x`` (the values), and
    ``labels`` (one entry for each window).  :func:`cut_windows` gives the windows.
    """
    size = max(run_steps, length)
    run = F.floor(F.col("step") / F.lit(size))
    in_halo = (F.col("step") % F.lit(size)) >= F.lit(size - length)
    targets = F.when(in_halo, F.array(run, run + 1)).otherwise(F.array(run))
    step = F.struct("step", "charttime", F.col(label_col).alias("label"), F.col(value_col).alias("x"))
    runs = (steps.select("subject_id", "hadm_id", step.alias("s"), F.explode(targets).alias("run"))
            .repartition("subject_id", "hadm_id", "run")
            .groupBy("subject_id", "hadm_id", "run").agg(F.sort_array(F.collect_list("s")).alias("s"))
            .where(F.size("s") > length))
    labelled = F.slice("s", F.lit(length + 1), F.size("s") - length)
    return runs.select("subject_id", "hadm_id", F.col("s")[0]["step"].cast("int").alias("first"),
                       F.col("s.x").alias("steps_x"),
                       F.transform(labelled, lambda s: F.struct(s["charttime"].alias("label_time"),
                                                                s["label"].alias("y_hours"))).alias("labels"))


def cut_windows(runs: DataFrame, length: int) -> DataFrame:
    """The windows of :func:`step_runs`; further columns of ``runs`` are kept.

    Window ``pos`` holds steps ``pos .. pos+length-1`` and takes its label from step
    ``pos+length``, so a stay of ``n`` steps gives ``max(n - length, 0)`` windows and its last
    step is never a feature.
    """
    further = [c for c in runs.columns if c not in ("subject_id", "hadm_id", "first", "steps_x", "labels")]
    return (runs.select("subject_id", "hadm_id", "first", "steps_x", *further, F.posexplode("labels").alias("i", "label"))
            .select("subject_id", "hadm_id", (F.col("first") + F.col("i")).alias("pos"),
                    F.slice("steps_x", F.col("i") + 1, F.lit(length)).alias("xs"),
                    "label.label_time", "label.y_hours", *further))


def sliding_windows(steps: DataFrame, length: int, run_steps: int = 64,
                    value_col: str = "x", label_col: str = "hours_left") -> DataFrame:
    """Windows of ``length`` consecutive steps, stride one, labelled by the next step."""
    return cut_windows(step_runs(steps, length, run_steps, value_col, label_col), length)


def latest_windows(steps: DataFrame, length: int) -> DataFrame:
    """The last ``length`` steps of every stay that has so many: keys, ``as_of`` and ``xs``.

    ``steps`` is as for :func:`sliding_windows`, with ``n_steps``.  Only those steps are gathered.
    """
    last = steps.where((F.col("n_steps") >= length) & (F.col("step") >= F.col("n_steps") - length))
    in_order = F.sort_array(F.collect_list(F.struct("step", "x")))
    return (last.groupBy("subject_id", "hadm_id")
            .agg(F.max("charttime").alias("as_of"), F.transform(in_order, lambda s: s["x"]).alias("xs")))


def flatten_windows(windows: DataFrame, width: int, length: int) -> DataFrame:
    """One flat feature vector per window: entry ``s * width + k`` is item ``k`` at step ``s``."""
    return windows.select("subject_id", "hadm_id", "pos",
                          F.flatten("xs").alias("features"),
                          F.lit(length).alias("n_steps"), F.lit(width).alias("n_features"))
