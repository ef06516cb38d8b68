"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = [
    "digit_scans", "handwriting", "mail_messages", "fire_records", "airfoil_tests",
    "candidates", "net_layers", "training_log", "fold_scores", "mail_scores",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if v is None or (not isinstance(v, str) and pd.isna(v)):
        return None
    return v


def _sort_key(r):
    # Floats last and rounded, so rows differing only in the last bits sort alike.
    exact = tuple((x is None, str(type(x)), x if x is not None else 0)
                  for x in r if not isinstance(x, float))
    approx = tuple(round(x, 4) for x in r if isinstance(x, float))
    return exact + approx


def rows_of(records) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in records]
    return sorted(out, key=_sort_key)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def same_rows(a: list[tuple], b: list[tuple]) -> bool:
    """Equal row lists, with doubles equal up to 1e-9 relative (summation order differs)."""
    return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))


def compare(spark_df, sql: str, data_dir: str) -> tuple[list, list]:
    """Both results as sorted, rounded row lists (column order as in the Spark result)."""
    got = spark_df.collect()
    cols = spark_df.columns
    con = duck(data_dir)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    order = [names.index(c) for c in cols]
    ref_rows = [tuple(r[i] for i in order) for r in cur.fetchall()]
    return rows_of([tuple(r) for r in got]), rows_of(ref_rows)
