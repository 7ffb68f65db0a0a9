"""Laws that must hold whatever the data: invariance to how work is split, splits
that partition the windows, and fills that respect their scope."""

import pytest
from pyspark.sql import functions as F

from wardline.operators.scale import restore
from wardline.plans import modeling
from wardline.plans.training_set import Options, StepMatrix, build_training_set
from wardline.session import new_work_dir
from wardline.sources.tables import read_clinical


@pytest.fixture(scope="module")
def tables(spark, tables_dir):
    return read_clinical(spark, tables_dir)


@pytest.fixture(scope="module")
def training_set(spark, tables):
    return build_training_set(spark, tables["chartevents"], tables["labevents"], tables["admissions"],
                              new_work_dir(spark, "test-props"))


def _rows(df):
    return sorted((r.subject_id, r.hadm_id, r.pos, tuple(map(tuple, r.xs)), r.y_hours) for r in df.collect())


def test_results_do_not_depend_on_piece_sizes(spark, tables, training_set):
    other = Options(block_days=7, superblock_subjects=1, sequence_block_steps=16)
    again = build_training_set(spark, tables["chartevents"], tables["labevents"], tables["admissions"],
                               new_work_dir(spark, "test-props"), other)
    assert _rows(again.windows) == _rows(training_set.windows)


def test_window_count_law(spark, tables, training_set):
    m = StepMatrix(tables["chartevents"], tables["labevents"], tables["admissions"])
    lengths = m.sparse_steps.groupBy("subject_id", "hadm_id").agg(F.count(F.lit(1)).alias("n"),
                                                                 F.max(F.col("end_time").isNotNull().cast("int")).alias("e"))
    expected = lengths.agg(F.sum(F.when(F.col("e") == 1, F.greatest(F.col("n") - 10, F.lit(0))))).collect()[0][0]
    assert training_set.n_windows == expected == training_set.windows.count()


def test_split_is_disjoint_and_complete(training_set):
    rows = modeling.split_windows(training_set.windows).select("subject_id", "hadm_id", "pos", "split")
    assert rows.select("subject_id", "hadm_id", "pos").distinct().count() == training_set.n_windows
    assert rows.where(~F.col("split").isin("train", "test")).count() == 0
    by_subject = modeling.split_windows(training_set.windows, by="subject")
    assert by_subject.groupBy("subject_id").agg(F.countDistinct("split").alias("k")).where("k > 1").count() == 0


def test_restore_undoes_standardize(training_set):
    back = training_set.windows.select(
        F.abs(restore(F.col("y_z"), training_set.label_mean, training_set.label_std) - F.col("y_hours")).alias("d"))
    assert back.agg(F.max("d")).collect()[0][0] < 1e-9


def test_stay_fill_never_crosses_stays(tables):
    m = StepMatrix(tables["chartevents"], tables["labevents"], tables["admissions"], Options(fill_scope="stay"))
    filled = m.filled("stay").select("subject_id", "hadm_id", F.posexplode("filled").alias("k", "v"))
    cells = (m.dense().select("subject_id", "hadm_id", F.posexplode("vals").alias("k", "v"))
             .where(F.col("v").isNotNull()).distinct())
    assert filled.join(cells, ["subject_id", "hadm_id", "k", "v"], "left_anti").count() == 0
