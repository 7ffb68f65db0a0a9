"""Carrying values forward, for any number of items (values are made up)."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from wardline.operators.fill import running_last


@pytest.mark.parametrize("width,before", [(3, False), (3, True), (1000, False)])
def test_running_last_equals_a_plain_forward_fill(spark, width, before):
    rng = np.random.default_rng(width)
    values = np.where(rng.random((400, width)) < 0.1, rng.random((400, width)), np.nan)
    group = np.repeat([0, 1, 2, 3], [1, 250, 100, 49])
    rows = [(int(g), i, [None if np.isnan(v) else float(v) for v in r]) for i, (g, r) in enumerate(zip(group, values))]
    table = spark.createDataFrame(rows, "g int, i int, v array<double>").repartition(3)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 64)      # groups span batches
    try:
        got = running_last(table, "v", ["g"], ["i"], "last", before).orderBy("i").collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    frame = pd.DataFrame(values).groupby(group)
    want = frame.ffill()
    if before:
        want = want.groupby(group).shift(1)
    assert np.array_equal(np.array([r["last"] for r in got], float), want.to_numpy(), equal_nan=True)
    assert [r.rn for r in got] == frame.cumcount().tolist()


def test_the_plan_does_not_grow_with_the_items(spark):
    def plan(width):
        table = spark.range(9).select("id", F.array(*[F.lit(None).cast("double")] * width).alias("v"))
        return running_last(table, "v", ["id"], ["id"], "last")._jdf.queryExecution().optimizedPlan().toString().count("last")

    assert plan(3) == plan(300)
