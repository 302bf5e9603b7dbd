"""Comparison of result tables as multisets of rows, with a tolerance on doubles."""

from __future__ import annotations

import datetime

import numpy as np
import pandas as pd


def _cell(v):
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_cell(x) for x in v)
    if v is None or (not isinstance(v, (str, bytes)) and pd.isna(v)):
        return None
    if isinstance(v, (datetime.date, datetime.datetime)) and not isinstance(v, pd.Timestamp):
        v = pd.Timestamp(v)
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
    if isinstance(v, np.generic):
        return v.item()
    return v


def normalise(df: pd.DataFrame, columns: list[str]) -> pd.DataFrame:
    out = pd.DataFrame({c: pd.Series([_cell(v) for v in df[c].tolist()], dtype=object) for c in columns})
    return out


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, columns: list[str], rtol=1e-6, atol=1e-9):
    """Rows of ``actual`` equal those of ``expected`` in any order; doubles within tolerance."""
    a = normalise(actual, columns)
    e = normalise(expected, columns)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    if len(a) == 0:
        return
    floats = [c for c in columns if any(isinstance(v, float) for v in e[c].tolist() + a[c].tolist())]
    exact = [c for c in columns if c not in floats]

    def key(df):
        parts = [df[c].map(lambda v: (v is None, repr(v) if v is not None else "")) for c in exact]
        parts += [df[c].map(lambda v: (v is None, round(v, 5) if v is not None else 0.0)) for c in floats]
        return list(zip(*parts)) if parts else [()] * len(df)

    a = a.assign(__k=key(a)).sort_values("__k", kind="stable").reset_index(drop=True)
    e = e.assign(__k=key(e)).sort_values("__k", kind="stable").reset_index(drop=True)
    for c in exact:
        mism = [(i, x, y) for i, (x, y) in enumerate(zip(a[c], e[c])) if x != y]
        assert not mism, f"column {c}: {len(mism)} mismatches, first {mism[:3]}"
    for c in floats:
        x = np.array([np.nan if v is None else v for v in a[c]], dtype=float)
        y = np.array([np.nan if v is None else v for v in e[c]], dtype=float)
        ok = np.isclose(x, y, rtol=rtol, atol=atol, equal_nan=True)
        bad = np.flatnonzero(~ok)
        assert bad.size == 0, f"column {c}: {bad.size} mismatches, first {[(x[i], y[i]) for i in bad[:3]]}"
