"""Helpers to compare a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["chartevents", "labevents", "admissions", "patients", "predictions",
          "epoch_history", "export_lines"]


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v, digits=4):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    return v


def _close(a, b, tol) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def diff_rows(spark_rows: list[tuple], ref_rows: list[tuple], tol: float = 1e-6) -> list[str]:
    """Differences between two multisets of rows, floats compared with ``tol``."""
    if len(spark_rows) != len(ref_rows):
        return [f"row count {len(spark_rows)} != {len(ref_rows)}"]
    key = lambda r: repr(_norm(tuple(r)))
    a = sorted((tuple(r) for r in spark_rows), key=key)
    b = sorted((tuple(r) for r in ref_rows), key=key)
    out = []
    for x, y in zip(a, b):
        if not _close(x, y, tol):
            out.append(f"{x!r:.300} != {y!r:.300}")
            if len(out) >= 5:
                break
    return out
