"""Comparing a Spark result with an expected table, and DuckDB views over test tables."""

from __future__ import annotations

import duckdb
import numpy as np
import pandas as pd


def duck(folder: str, tables: list[str]) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def assert_same(
    got: pd.DataFrame, expected: pd.DataFrame, key: list[str], rtol: float = 1e-9, atol: float = 0.0
) -> None:
    """Same rows, compared by key, floats within ``rtol`` (plus ``atol``) and nulls equal to nulls."""
    cols = list(expected.columns)
    assert sorted(got.columns) == sorted(cols), (list(got.columns), cols)
    got = got[cols].copy()
    expected = expected.copy()
    for c in cols:
        for frame in (got, expected):
            if getattr(frame[c].dtype, "tz", None) is not None:
                frame[c] = frame[c].dt.tz_convert(None)
    got = got.sort_values(key).reset_index(drop=True)
    expected = expected.sort_values(key).reset_index(drop=True)
    assert len(got) == len(expected), (len(got), len(expected))
    for c in cols:
        a, b = got[c], expected[c]
        if pd.api.types.is_float_dtype(b) or pd.api.types.is_float_dtype(a):
            a = pd.to_numeric(a, errors="coerce").astype(float)
            b = pd.to_numeric(b, errors="coerce").astype(float)
            same = (a.isna() & b.isna()) | np.isclose(a, b, rtol=rtol, atol=atol)
        else:
            same = (a.isna() & b.isna()) | (a.astype(str) == b.astype(str))
        assert same.all(), f"{c}: {int((~same).sum())} differ, first at {got.loc[(~same).idxmax(), key].tolist()}"
