"""Updated windows against windows built at once, and the laws of updating."""

import pytest
from pyspark.sql import functions as F

from wardline.plans import jobs, window_updates
from wardline.plans.training_set import Options, StepMatrix, read_items
from wardline.session import new_work_dir
from wardline.sources.tables import read_table


def as_dict(rows):
    return {(r.subject_id, r.hadm_id, r.pos): r for r in rows.collect()}


def test_updated_windows_equal_those_built_at_once(spark, tables_dir):
    chart, lab, admissions = (read_table(spark, tables_dir, name) for name in ["chartevents", "labevents", "admissions"])
    table = new_work_dir(spark, "test-updates")
    # Four rows in five are old, so that some stays have old and new rows.
    stored = sorted(r.storetime for r in chart.select("storetime").collect())
    since = stored[len(stored) * 4 // 5]
    window_updates.create_windows(spark, chart, lab, admissions, table, since)
    first = as_dict(window_updates.read_windows(spark, table))
    # A step is stored about once, not once for each of the ten windows that hold it.
    assert spark.read.parquet(f"{table}/windows/run=1").agg(F.sum(F.size("steps_x"))).first()[0] < 3 * len(first)
    # A build that stopped before it listed its stays leaves no trace.
    spark.read.parquet(f"{table}/windows/run=1").limit(5).write.parquet(f"{table}/windows/run=2")
    assert as_dict(window_updates.read_windows(spark, table)) == first
    assert window_updates.update_windows(spark, chart, lab, admissions, table)
    got = as_dict(window_updates.read_windows(spark, table))
    assert not window_updates.update_windows(spark, chart, lab, admissions, table)
    assert as_dict(window_updates.read_windows(spark, table)) == got

    scaler = read_items(spark, f"{table}/vocabulary")
    cells = StepMatrix(chart, lab, admissions).cells.where(F.col("itemid").isin(scaler[0]))
    whole = StepMatrix(chart, lab, admissions, Options(fill_scope="stay_or_default"), scaler=scaler, cells=cells)
    want = as_dict(whole.windows().where("y_hours is not null"))
    new = {r.hadm_id for rows in (chart, lab) for r in rows.where(F.col("storetime") > F.lit(since)).collect()}
    assert got.keys() == want.keys() and {r.built_in for r in got.values()} == {1, 3}
    for key, row in got.items():
        assert (row.xs, row.y_hours) == (want[key].xs, want[key].y_hours)
        assert row.built_in == (3 if row.hadm_id in new else 1)
    hours = [r.y_hours for r in first.values()]
    mean = sum(hours) / len(hours)
    std = (sum((h - mean) ** 2 for h in hours) / len(hours)) ** 0.5
    assert all(r.y_z == pytest.approx((r.y_hours - mean) / std) for r in got.values())


def test_job_keeps_the_windows_of_untouched_stays(spark, data_root):
    rows = jobs.update_training_set(spark, f"{data_root}/sf0.01")
    assert rows.columns == ["subject_id", "hadm_id", "pos", "xs", "y_hours", "y_z", "built_in"]
    assert {r.built_in for r in rows.select("built_in").distinct().collect()} == {1, 2}
