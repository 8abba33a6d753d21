"""Compare a Spark result with a reference SQL query run by DuckDB over the same files."""

from __future__ import annotations

import math
import os
from pathlib import Path

import duckdb
import pandas as pd

TABLES = ("daily_reports", "stores", "forecast_requests")


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


def sf_dir(name: str) -> str:
    return str(data_root() / name)


def run_reference_sql(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
        if isinstance(v, float) and math.isnan(v):
            return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if v is pd.NaT:
        return None
    return v


def _key(v):
    if v is None:
        return (0, "")
    if isinstance(v, (int, float)) and not isinstance(v, bool):
        return (1, round(float(v), 6), "")
    return (2, str(v))


def _rows(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        row = []
        for v in rec:
            v = _norm(v)
            if hasattr(v, "isoformat") and not isinstance(v, str):
                v = v.isoformat().replace("T", " ")
                if v.endswith(" 00:00:00"):
                    v = v[: -len(" 00:00:00")]
            row.append(v)
        rows.append(tuple(row))
    return sorted(rows, key=lambda r: tuple(_key(x) for x in r))


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return str(a) == str(b)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel=1e-9, abs_tol=1e-6) -> None:
    cols = list(expected.columns)
    assert list(actual.columns) == cols, f"columns differ: {list(actual.columns)} vs {cols}"
    a, e = _rows(actual, cols), _rows(expected, cols)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    for i, (ra, re_) in enumerate(zip(a, e)):
        for c, x, y in zip(cols, ra, re_):
            assert _close(x, y, rel, abs_tol), f"row {i} column {c}: {x!r} != {y!r}\n{ra}\n{re_}"


def check_against_sql(df, data_dir: str, sql: str, **tol) -> None:
    """Collect a (small) Spark result and compare it with the reference query."""
    assert_same_rows(df.toPandas(), run_reference_sql(data_dir, sql), **tol)
