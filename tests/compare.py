"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import glob
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_result(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("set TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"create view {name} as select * from read_parquet('{path}')")
    return con.execute(sql).df()


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame(index=range(len(df)))
    for col in df.columns:
        s = df[col].reset_index(drop=True)
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            s = s.dt.tz_convert("UTC").dt.tz_localize(None)
        if pd.api.types.is_datetime64_any_dtype(s):
            s = s.astype("datetime64[us]")
        if pd.api.types.is_bool_dtype(s):
            s = s.astype(object)
        elif s.dtype == object:
            s = s.map(lambda v: tuple(v) if isinstance(v, (list, np.ndarray)) else v)
        out[col] = s
    return out


def _is_null(v) -> bool:
    return v is None or v is pd.NaT or v is pd.NA or (isinstance(v, (float, np.floating)) and np.isnan(v))


def _sort_key(v):
    if _is_null(v):
        return (0, "")
    if isinstance(v, (float, np.floating)):
        return (1, round(float(v), 7))
    if isinstance(v, (int, np.integer, bool, np.bool_)):
        return (1, float(v))
    return (2, str(v))


def _sorted_rows(df: pd.DataFrame) -> list[tuple]:
    rows = [tuple(r) for r in df.itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple(_sort_key(v) for v in r))


def _same(a, b, tol: float) -> bool:
    a_null, b_null = _is_null(a), _is_null(b)
    if a_null or b_null:
        return a_null and b_null
    if isinstance(a, tuple) or isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, (float, np.floating)) or isinstance(b, (float, np.floating)):
        return bool(np.isclose(float(a), float(b), rtol=tol, atol=tol))
    if isinstance(a, (int, np.integer, bool, np.bool_)) and isinstance(b, (int, np.integer, bool, np.bool_)):
        return int(a) == int(b)
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, tol: float = 1e-9) -> None:
    """The Spark result and the expected frame hold the same multiset of rows."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    a, b = _sorted_rows(_normalise(got)), _sorted_rows(_normalise(expected))
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for i, (ra, rb) in enumerate(zip(a, b)):
        if not all(_same(x, y, tol) for x, y in zip(ra, rb)):
            raise AssertionError(f"row {i} differs:\n spark    {ra}\n expected {rb}")
