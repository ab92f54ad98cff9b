"""Helpers to compare a Spark result with DuckDB running reference SQL."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["link_reports", "link_polls", "window_outputs", "app_settings", "events"]


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(base, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None)
        elif s.dtype == object and len(s) and any(hasattr(v, "tzinfo") and v.tzinfo for v in s if v is not None):
            out[c] = pd.to_datetime(s, utc=True).dt.tz_localize(None)
    for c in out.columns:
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            out[c] = out[c].astype("datetime64[us]")
        elif pd.api.types.is_integer_dtype(out[c]) or pd.api.types.is_bool_dtype(out[c]):
            out[c] = out[c].astype("float64")
        elif out[c].dtype == object:
            out[c] = out[c].map(lambda v: tuple(v) if isinstance(v, (list, np.ndarray)) else v)
    return out


def assert_same(spark_df, expected: pd.DataFrame, float_tol: float = 1e-9) -> None:
    got = _norm(spark_df.toPandas())
    exp = _norm(expected)
    assert list(got.columns) == list(exp.columns), (list(got.columns), list(exp.columns))
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    keys = list(got.columns)
    got = got.sort_values(keys, na_position="first", kind="mergesort").reset_index(drop=True)
    exp = exp.sort_values(keys, na_position="first", kind="mergesort").reset_index(drop=True)
    for c in keys:
        a, b = got[c], exp[c]
        if pd.api.types.is_float_dtype(a) and pd.api.types.is_float_dtype(b):
            ok = np.isclose(a.to_numpy(), b.to_numpy(), rtol=float_tol, atol=float_tol, equal_nan=True)
        else:
            ok = (a.isna() & b.isna()) | (a == b)
        bad = np.flatnonzero(~np.asarray(ok))
        assert len(bad) == 0, f"column {c}: {len(bad)} mismatches, first rows\n{got.iloc[bad[:3]]}\n{exp.iloc[bad[:3]]}"
