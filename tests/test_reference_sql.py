"""Every job that has reference SQL returns exactly the rows the SQL states."""

import pytest

from compare import diff_rows, duck_rows
from wardline.plans import jobs
from wardline.plans.reference_sql import reference_sql

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, tables_dir, name):
    df = getattr(jobs, name)(spark, tables_dir)
    cols, expected = duck_rows(tables_dir, SQL[name])
    assert list(df.columns) == list(cols)
    assert diff_rows([tuple(r) for r in df.collect()], expected) == []
