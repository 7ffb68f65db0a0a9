"""CSV exports, the row cap and the content-keyed cache, on small made-up files."""

import pytest
from pyspark.sql import functions as F
from wardline.sources.head import head_rows, nth_smallest

LINES = "line_id BIGINT, path STRING, line_no INT, line STRING"


def lines_df(spark, files):
    rows, i = [], 0
    for path, text in files.items():
        for n, line in enumerate(text, start=1):
            i += 1
            rows.append((i, path, n, line))
    return spark.createDataFrame(rows, LINES)


# Made-up export files: quoting, null tokens, a mixed-case header and a bad time.
FILES = {
    "x/CHARTEVENTS_0.csv": ["row_id,subject_id,hadm_id,charttime,itemid,value",
                            '1,7,70,2150-01-01 10:00:00,5,"1,200"',
                            '2,7,70,2150-01-01T11:00,5,"say ""hi"""',
                            "3,7,70,,5,NA", "4,7,70,2150-01-01 12:00"],
    "x/LABEVENTS_1.csv": ["SUBJECT_ID,HADM_ID,CHARTTIME,ITEMID,VALUE", "8,80,2150-02-30 10:00,6,5"],
    "x/CHARTEVENTS_2.csv": ["Subject_Id,hadm_id,charttime,itemid,value", "9,90,2150-01-01 10:00,5,1"],
    "x/PATIENTS_3.csv": ["subject_id,gender,dob", "7,F,2100-01-01 00:00:00"],
}


def test_nth_smallest_with_copies(spark):
    values = [5, 1, 9, 9, 3, 3, 3, 12, 7, 1 << 40]
    df = spark.createDataFrame([(v,) for v in values], "row_id BIGINT")
    ordered = sorted(values)
    for n in range(1, len(values)):
        assert nth_smallest(df, "row_id", n, buckets=4) == ordered[n - 1]
    assert nth_smallest(df, "row_id", len(values)) is None
    assert head_rows(df, 2).count() == 4  # the 2nd smallest is 3; all three copies of 3 stay


def test_head_rows_over_the_whole_range_of_ids(spark):
    df = spark.createDataFrame([(-2 ** 63,), (-5,), (0,), (2 ** 62,), (2 ** 63 - 1,)], "row_id BIGINT")
    assert [r.row_id for r in head_rows(df, 4).orderBy("row_id").collect()] == [-2 ** 63, -5, 0, 2 ** 62]


# Made-up files: the kind inside the name, a bad header without data lines, records.
NAMED = {
    "x/site2_CHARTEVENTS_2150_01.csv": ["subject_id,hadm_id,charttime,itemid,value", "7,70,2020-03-08 02:30,5,1"],
    "x/LABEVENTS_9.csv": ["subject_id,hadm_id,charttime,itemid"],
    "x/ADMISSIONS_1.csv": ["HADM_ID,SUBJECT_ID,ADMITTIME,DISCHTIME,HOSPITAL_EXPIRE_FLAG,dob",
                           " 70 ,7,2150-01-01 10:00,,1,not a time", "7x,NA,2150-01-01T10:00:05,2150-01-02 00:00,0,"],
    "x/PATIENTS_1.csv": ["gender,subject_id,dob,dod", " M,7,2100-01-01 00:00:00,never"],
    "x/PATIENTS_2.csv": ["gender,subject_id,dob", "F,8,2100-13-01 00:00:00"],
}
