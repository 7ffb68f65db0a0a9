"""Small cases worked out by hand, built in the test (all rows are made up)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wardline.functions.values import clean_numeric
from wardline.operators import history
from wardline.plans.training_set import NO_STEPS, NO_WINDOWS, Options, build_training_set

EVENT = "row_id BIGINT, subject_id BIGINT, hadm_id BIGINT, charttime TIMESTAMP_NTZ, itemid BIGINT, value STRING"
ADM = "row_id BIGINT, subject_id BIGINT, hadm_id BIGINT, dischtime TIMESTAMP_NTZ, hospital_expire_flag INT"


def at(hour, minute=0):
    return dt.datetime(2150, 1, 1, hour, minute)


@pytest.fixture()
def small_tables(spark):
    chart = spark.createDataFrame([
        (1, 1, 10, at(0), 1, "10"), (2, 1, 10, at(0), 1, "99"), (3, 1, 10, at(1), 1, "20%"),
        (4, 1, 10, at(2), 1, "see note"), (5, 1, 10, at(3), 1, "30"), (6, 2, 20, at(0), 1, "error"),
        (7, 3, None, at(0), 1, "5"), (8, 4, 40, at(0), 1, "50")], EVENT)
    lab = spark.createDataFrame([
        (101, 1, 10, at(0), 1, "77"), (102, 1, 10, at(2), 2, "1,000"), (103, 2, 20, at(0), 2, "2000"),
        (104, 2, 20, at(1), 2, "3000"), (105, 2, 20, at(2), 2, "5000"), (106, 5, 50, at(0), 2, "9999")], EVENT)
    adm = spark.createDataFrame([
        (1, 1, 10, at(5), 0), (2, 2, 20, at(1, 30), 1), (3, 4, 40, at(4), 0), (4, 5, 50, at(4), 0)], ADM)
    return chart, lab, adm


def test_two_step_windows(spark, small_tables, tmp_path):
    chart, lab, adm = small_tables
    ts = build_training_set(spark, chart, lab, adm, str(tmp_path / "ts"), Options(window=2))
    rows = {(r.hadm_id, r.pos): r for r in ts.windows.collect()}
    assert sorted(rows) == [(10, 0), (10, 1), (20, 0)]
    assert rows[(10, 0)].xs == [[0.0, 0.0], [0.25, 0.0]]
    assert rows[(10, 1)].xs == [[0.25, 0.0], [0.25, 0.0]]
    assert rows[(20, 0)].xs == [[0.5, 0.25], [0.5, 0.5]]
    assert [rows[k].y_hours for k in [(10, 0), (10, 1), (20, 0)]] == [3.0, 2.0, -0.5]
    assert ts.label_mean == pytest.approx(1.5)
    assert ts.label_std == pytest.approx(1.471960, abs=1e-6)
    assert rows[(10, 0)].y_z == pytest.approx(1.019049, abs=1e-6)
    assert rows[(20, 0)].y_z == pytest.approx(-1.358732, abs=1e-6)
    assert ts.stats.lo == [10.0, 1000.0] and ts.stats.hi == [50.0, 5000.0]


def test_no_window_raises(spark, small_tables, tmp_path):
    chart, lab, adm = small_tables
    with pytest.raises(ValueError, match="No sequences"):
        build_training_set(spark, chart, lab, adm, str(tmp_path / "ts"), Options(window=10))
    assert "No sequences" in NO_WINDOWS


def test_no_step_raises(spark, small_tables, tmp_path):
    chart, lab, adm = small_tables
    unusable = chart.withColumn("value", F.lit("n/a"))
    with pytest.raises(ValueError, match="No valid data"):
        build_training_set(spark, unusable, lab.where("false"), adm, str(tmp_path / "ts"), Options(window=2))
    assert "No valid data" in NO_STEPS


CLEAN_CASES = [("98.6", 98.6), ("98 %", 98.0), ("1,200", 1200.0), ("1,5", 15.0), ("1e3", 1000.0),
               ("-.5", -0.5), ("5.", 5.0), ("+5", 5.0), (" 72 ", 72.0), ("\t7", 7.0),
               ("120/80", None), ("<0.1", None), ("12 mg", None), ("%", None), ("nan", None),
               ("", None), ("5F", None), ("1d", None), ("0x1p3", None), ("1_000", None),
               ("１２", None), ("inf", None), ("1e999", None), ("5\n", None), (None, None)]


def test_clean_numeric_cases(spark):
    df = spark.createDataFrame([(t,) for t, _ in CLEAN_CASES], "v STRING")
    got = [r[0] for r in df.select(clean_numeric(F.col("v"))).collect()]
    assert got == [e for _, e in CLEAN_CASES]


def test_best_epoch_example(spark):
    when = dt.datetime(2150, 1, 1)
    hist = spark.createDataFrame(
        [("r", e + 1, 1.0, v, 1.0, 1.0, when) for e, v in enumerate([0.9, 0.5, 0.5, 0.6, 0.1])],
        "run_id STRING, epoch INT, loss DOUBLE, val_loss DOUBLE, mae DOUBLE, val_mae DOUBLE, logged_at TIMESTAMP_NTZ")
    r = history.select_best_epoch(hist, patience=2).collect()[0]
    assert (r.best_epoch, r.best_val_loss, r.stop_epoch, r.stopped_early) == (2, 0.5, 4, True)


def test_resumed_epochs_keep_latest(spark):
    t0, t1 = dt.datetime(2150, 1, 1), dt.datetime(2150, 1, 2)
    hist = spark.createDataFrame(
        [("r", 1, 1.0, 0.9, 1.0, 1.0, t0), ("r", 1, 1.0, 0.9, 1.0, 1.0, t0), ("r", 1, 2.0, 0.8, 1.0, 1.0, t1)],
        "run_id STRING, epoch INT, loss DOUBLE, val_loss DOUBLE, mae DOUBLE, val_mae DOUBLE, logged_at TIMESTAMP_NTZ")
    r = history.training_history(hist).collect()[0]
    assert (r.loss, r.val_loss, r.n_logged) == (2.0, 0.8, 2)
