"""Approximate jobs against exact answers computed by brute force in DuckDB."""

import math

from compare import duck_rows
from wardline.plans import jobs


def _rank_ok(values, v, q, n):
    """``v`` is a value of ``values`` whose 1-based rank lies within 0.01 n of ceil(q n)."""
    ordered = sorted(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, x in enumerate(ordered) if x == v]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_distinct_stays_per_item(spark, tables_dir):
    got = {r.itemid: r.approx_stays for r in jobs.approx_distinct_stays_per_item(spark, tables_dir).collect()}
    _, exact = duck_rows(tables_dir, """
        SELECT itemid, count(DISTINCT (subject_id, hadm_id)) FROM (
          SELECT subject_id, hadm_id, itemid FROM chartevents UNION ALL
          SELECT subject_id, hadm_id, itemid FROM labevents)
        WHERE subject_id IS NOT NULL AND hadm_id IS NOT NULL AND itemid IS NOT NULL GROUP BY itemid""")
    assert set(got) == {k for k, _ in exact}
    for item, n in exact:
        assert abs(got[item] - n) <= max(1, 0.05 * n)


def test_error_quantiles(spark, tables_dir):
    got = {r.run_id: r for r in jobs.approx_error_quantiles(spark, tables_dir).collect()}
    _, rows = duck_rows(tables_dir, """
        SELECT run_id, abs(predicted_hours - actual_hours) FROM (SELECT DISTINCT * FROM predictions)
        WHERE split = 'test' AND predicted_hours IS NOT NULL""")
    by_run = {}
    for run, a in rows:
        by_run.setdefault(run, []).append(a)
    assert set(got) == set(by_run)
    for run, values in by_run.items():
        r = got[run]
        assert r.n == len(values)
        assert _rank_ok(values, r.p50, 0.5, r.n) and _rank_ok(values, r.p90, 0.9, r.n)


def test_label_quantiles(spark, tables_dir):
    qs = {r.q: r.value for r in jobs.approx_label_quantiles(spark, tables_dir).collect()}
    labels = [r.y_hours for r in jobs.build_training_set(spark, tables_dir).select("y_hours").collect()]
    assert sorted(qs) == [0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99]
    for q, v in qs.items():
        assert _rank_ok(labels, v, q, len(labels))


def test_train_and_evaluate_reports_its_own_predictions(spark, tables_dir):
    report = jobs.train_and_evaluate(spark, tables_dir).collect()[0]
    base = jobs.baseline_mean_predictor(spark, tables_dir).collect()[0]
    assert (report.n_train, report.n_test) == (base.n_train, base.n_test)
    assert abs(report.baseline_mae_hours - base.test_mae) < 1e-9
    assert math.isfinite(report.mae_hours) and report.rmse_hours >= report.mae_hours
