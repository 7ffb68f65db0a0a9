"""Enriched windows against plain Python over the cells."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from wardline.plans import jobs
from wardline.sources.tables import read_table


def test_enriched_windows_equal_a_walk_over_the_cells(spark, tables_dir):
    got = {(r.subject_id, r.hadm_id, r.pos): r for r in jobs.enriched_training_set(spark, tables_dir).collect()}
    plain = jobs.build_training_set(spark, tables_dir).collect()
    stays, items = defaultdict(lambda: defaultdict(dict)), set()
    for r in jobs.first_per_cell(spark, tables_dir).collect():
        stays[r.subject_id, r.hadm_id][r.charttime, r.hospital_expire_flag][r.itemid] = r.value
        items.add(r.itemid)
    admission, patient = {}, {}
    for r in sorted(read_table(spark, tables_dir, "admissions").collect(), key=lambda r: r.row_id):
        admission.setdefault(r.hadm_id, r)
    for r in sorted(read_table(spark, tables_dir, "patients").collect(), key=lambda r: r.row_id):
        patient.setdefault(r.subject_id, r)
    assert len(got) == len(plain) > 0
    for w in plain:
        row, steps = got[w.subject_id, w.hadm_id, w.pos], sorted(stays[w.subject_id, w.hadm_id].items())
        (last, _), _ = steps[w.pos + 9]
        assert row.xs == w.xs and row.y_hours == w.y_hours and row.y_z == pytest.approx(w.y_z)
        adm, person = admission[w.hadm_id], patient.get(w.subject_id)
        assert row.hours_in == pytest.approx((last - adm.admittime).total_seconds() / 3600)
        assert row.admission_type == adm.admission_type.strip().upper()
        sex = (person.gender or "").strip().upper() if person else ""
        assert row.sex == (sex if sex in ("F", "M") else None)
        if person and person.dob:
            years = adm.admittime.year - person.dob.year - (
                (adm.admittime.month, adm.admittime.day) < (person.dob.month, person.dob.day))
            assert row.age == (None if years < 0 else min(years, 90))
        else:
            assert row.age is None
        for k, item in enumerate(sorted(items)):
            values = [cells[item] for _, cells in steps[w.pos:w.pos + 10] if item in cells]
            times = [time for (time, _), cells in steps[:w.pos + 10] if item in cells]
            assert row.n_measured[k] == len(values)
            assert row.change[k] == (values[-1] - values[0] if len(values) > 1 else None)
            assert row.hours_since[k] == ((last - times[-1]).total_seconds() / 3600 if times else None)
