"""Half-widths of forecast ranges: the exact rank in large bands, and bands too small for one."""

import math

import numpy as np
from pyspark.sql import functions as F

from wardline.operators.intervals import half_widths


def test_half_widths_are_exact_ranks(spark):
    rng = np.random.default_rng(8)
    errors = {("a", 0): rng.gamma(2, 30, 30_000), ("a", 1): np.repeat([1.0, 2.0, 3.0], 5_000), ("a", 2): np.arange(5.0),
              ("b", 0): np.arange(40.0)}
    rows = [(run, band, float(e)) for (run, band), values in errors.items() for e in values]
    calibration = spark.createDataFrame(rows, "run_id string, band int, error double")
    runs = calibration.select("run_id").union(spark.range(1).select(F.lit("c")))
    got = {(r.run_id, r.band): (r.n, r.half_width) for r in half_widths(calibration, runs).collect()}
    largest = {"a": max(errors["a", 0]), "b": 39.0, "c": None}
    assert len(got) == 9
    for (run, band), (n, width) in got.items():
        values = np.sort(errors.get((run, band), np.zeros(0)))
        k = math.ceil(9 * (len(values) + 1) / 10)
        assert n == len(values) and width == (values[k - 1] if k <= n else largest[run])
