"""Refreshing a measurement table from CSV files (all rows are made up)."""

from wardline.sources.refresh import read_measurements, refresh_measurements

HEADER = "ROW_ID,SUBJECT_ID,HADM_ID,CHARTTIME,ITEMID,VALUE\n"


def line(row, value):
    return f"{row},1,10,2150-01-01 00:00:00,7,{value}\n"


def test_only_new_and_changed_files_are_read(spark, tmp_path):
    exports, table = tmp_path / "exports", str(tmp_path / "table")
    exports.mkdir()

    def state():
        return sorted((r.row_id, r.value_num, r.read_in) for r in read_measurements(spark, table).collect())

    (exports / "CHARTEVENTS a.csv").write_text(HEADER + line(1, "98%") + line(1, "98%") + line(2, "n/a"))
    (exports / "CHARTEVENTS_b.csv").write_text(HEADER + line(3, "5"))
    assert refresh_measurements(spark, str(exports), table) == 2
    assert state() == [(1, 98.0, 1), (2, None, 1), (3, 5.0, 1)]

    (exports / "CHARTEVENTS_b.csv").write_text(HEADER + line(3, "6.5") + line(4, "1"))
    (exports / "CHARTEVENTS_c.csv").write_text(HEADER + line(5, "2"))
    assert refresh_measurements(spark, str(exports), table) == 2
    assert state() == [(1, 98.0, 1), (2, None, 1), (3, 6.5, 2), (4, 1.0, 2), (5, 2.0, 2)]
    assert refresh_measurements(spark, str(exports), table) == 0

    # A run that stopped after writing its rows, but not its file list, leaves no trace.
    spark.range(1).selectExpr("99L as row_id", "'x' as file").write.parquet(f"{table}/data/run=3")
    (exports / "CHARTEVENTS a.csv").unlink()
    assert refresh_measurements(spark, str(exports), table) == 0
    assert state() == [(3, 6.5, 2), (4, 1.0, 2), (5, 2.0, 2)]
