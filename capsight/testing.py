"""Helpers to compare a job's DataFrame with a DuckDB statement over the same tables.

Used by the test suite; kept in the library so the comparison rules (float
tolerance, timestamp normalisation, order-free row matching) live in one place.
"""

from __future__ import annotations

import math
import os

import pandas as pd
from pyspark.sql import DataFrame

from capsight.sources.schemas import SCHEMAS


def duckdb_frame(sql: str, base_dir: str) -> pd.DataFrame:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _normalise_value(v):
    import numpy as np

    if v is None or v is pd.NaT:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.value // 1000
    if isinstance(v, np.ndarray):
        return tuple(_normalise_value(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_normalise_value(x) for x in v)
    if isinstance(v, dict):
        return tuple(_normalise_value(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_normalise_value(x) for x in v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _rows(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in frame[columns].itertuples(index=False, name=None):
        out.append(tuple(_normalise_value(v) for v in rec))
    return out


def _sort_key(row: tuple):
    def k(v):
        if v is None:
            return (0, "")
        if isinstance(v, (int, float)):
            return (1, round(float(v), 6))
        return (2, str(v))

    return tuple(k(v) for v in row)


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    pdf = df.toPandas()
    cols = list(pdf.columns)
    return cols, _rows(pdf, cols)


def assert_same_rows(df: DataFrame, sql: str, base_dir: str, rel: float = 1e-6, abs_tol: float = 1e-6) -> int:
    """Assert that the job's rows equal the SQL's rows as multisets (columns by name). Returns the row count."""
    cols, left = spark_rows(df)
    ref = duckdb_frame(sql, base_dir)
    missing = [c for c in cols if c not in ref.columns]
    assert not missing, f"SQL result lacks columns {missing}"
    right = _rows(ref, cols)
    assert len(left) == len(right), f"row count {len(left)} != SQL result {len(right)}"
    left.sort(key=_sort_key)
    right.sort(key=_sort_key)
    for i, (a, b) in enumerate(zip(left, right)):
        assert _close(a, b, rel, abs_tol), f"row {i} differs:\n  job: {a}\n  ref: {b}"
    return len(left)
