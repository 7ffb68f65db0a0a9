"""Cohort selection and the joins that attach stays to their events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline import STAY

EVENT_COLUMNS = ["row_id", "subject_id", "hadm_id", "charttime", "itemid", "value"]


def union_sources(chart: DataFrame, lab: DataFrame) -> DataFrame:
    """Chart rows (src 0) stacked on lab rows (src 1); one shared item space.

    ``src`` keeps the precedence rule: a chart value beats a lab value in a cell.
    """
    return (chart.select(F.lit(0).alias("src"), *EVENT_COLUMNS)
            .unionByName(lab.select(F.lit(1).alias("src"), *EVENT_COLUMNS)))


def distinct_keys(chart: DataFrame) -> DataFrame:
    """Distinct non-null stay ids of a log with their row counts (copies included)."""
    return (chart.where(F.col("hadm_id").isNotNull())
            .groupBy("hadm_id").agg(F.count(F.lit(1)).alias("n_rows")))


def observed_cohort(admissions: DataFrame, chart: DataFrame) -> DataFrame:
    """Admission rows whose ``hadm_id`` occurs in the chart log (values not looked at).

    The distinct stay ids are reduced map-side before the semi-join, so the hot
    stay of a skewed log costs one row per task, not its full row count.
    """
    seen = chart.select("hadm_id").where(F.col("hadm_id").isNotNull()).distinct()
    return admissions.join(seen, "hadm_id", "left_semi")


def lookup_end_time(admissions: DataFrame) -> DataFrame:
    """Per ``hadm_id``: the ``dischtime`` of its lowest-``row_id`` admission row.

    A NULL ``dischtime`` on that row stays NULL even if a later row has one.
    """
    return (admissions.where(F.col("hadm_id").isNotNull())
            .groupBy("hadm_id")
            .agg(F.min_by("dischtime", "row_id").alias("dischtime")))


def attach_entity(admissions: DataFrame, patients: DataFrame) -> DataFrame:
    """Left join of admissions to patients on ``subject_id``; unmatched rows keep NULLs."""
    adm = admissions.select(F.col("row_id").alias("adm_row_id"), "subject_id", "hadm_id",
                            "admittime", "dischtime", "hospital_expire_flag")
    pat = patients.select(F.col("row_id").alias("patient_row_id"), "subject_id", "gender", "dob")
    return (adm.join(pat, "subject_id", "left")
            .select("adm_row_id", "patient_row_id", "subject_id", "hadm_id", "admittime",
                    "dischtime", "hospital_expire_flag", "gender", "dob"))


def conflicting_admissions(admissions: DataFrame) -> DataFrame:
    """Stay ids recorded more than once, with which fields disagree (NULL differs from a value)."""
    def differs(c: str):
        # distinct count ignores NULLs, so add one when a NULL sits next to values
        n_values = F.count_distinct(c)
        has_null = F.max(F.col(c).isNull().cast("int")) == 1
        return (n_values + F.when(has_null, 1).otherwise(0)) > 1

    return (admissions.where(F.col("hadm_id").isNotNull())
            .groupBy("hadm_id")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 differs("dischtime").alias("dischtime_differs"),
                 differs("hospital_expire_flag").alias("flag_differs"),
                 differs("subject_id").alias("subject_differs"))
            .where(F.col("n_rows") >= 2))


def cohort_events(events: DataFrame, cohort: DataFrame) -> DataFrame:
    """Each event paired with every cohort row of its stay (equal subject and stay ids).

    Adaptive execution broadcasts a small cohort, and splits a long stay otherwise.
    """
    return events.join(cohort, STAY, "inner")
