"""Split-aware jobs against plain Python over the windows, and their laws."""

import statistics
from collections import defaultdict

import pytest
from wardline.plans import jobs
from wardline.plans.modeling import SPLIT_SEED, split_windows


@pytest.fixture(scope="module")
def windows(spark, tables_dir):
    return split_windows(jobs.build_training_set(spark, tables_dir)).collect()


def test_feature_drift_equals_a_walk_over_all_windows(spark, tables_dir, windows):
    values = defaultdict(list)
    for w in windows:
        for step in w.xs:
            for k, v in enumerate(step):
                values[w.split, k].append(v)
    got = sorted(jobs.feature_drift_by_split(spark, tables_dir).collect(), key=lambda r: r.itemid)
    assert len(got) == len(windows[0].xs[0])
    for k, row in enumerate(got):
        for side in ["train", "test"]:
            v = values[side, k]
            assert row[f"{side}_mean"] == pytest.approx(statistics.fmean(v), abs=1e-9)
            assert (row[f"{side}_min"], row[f"{side}_max"]) == (min(v), max(v))
