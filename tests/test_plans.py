"""Physical plans of the step-sized stages: no Python, no single-partition exchange,
filters at the scan, and only the needed columns read."""

import contextlib
import io

import pytest

from wardline.plans.training_set import StepMatrix
from wardline.sources.tables import read_clinical


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def matrix(spark, tables_dir):
    t = read_clinical(spark, tables_dir)
    return StepMatrix(t["chartevents"], t["labevents"], t["admissions"])


@pytest.mark.parametrize("stage", ["cells", "scaled", "windows"])
def test_step_sized_stages_stay_in_the_jvm_and_partitioned(matrix, stage):
    df = matrix.cells if stage == "cells" else getattr(matrix, stage)()
    text = plan(df)
    assert "EvalPython" not in text and "PythonUDF" not in text
    assert "SinglePartition" not in text


def test_scan_prunes_columns_and_pushes_filters(matrix):
    text = plan(matrix.cells)
    assert "PushedFilters: [IsNotNull(itemid)" in text
    assert "storetime" not in text and "valueuom" not in text
