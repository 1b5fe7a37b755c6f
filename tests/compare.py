"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import numpy as np
import pandas as pd


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if df[c].dtype == object:
            df[c] = df[c].astype(str)
    return df.sort_values(list(df.columns)).reset_index(drop=True)


def assert_same(got: pd.DataFrame, expected: pd.DataFrame, rtol: float = 1e-6) -> None:
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    g, e = _norm(got), _norm(expected)
    for c in e.columns:
        a, b = g[c], e[c]
        try:
            af, bf = a.astype(float), b.astype(float)
            ok = np.isclose(af, bf, rtol=rtol, atol=1e-9) | (af.isna() & bf.isna())
        except (TypeError, ValueError):
            ok = a.astype(str) == b.astype(str)
        assert bool(np.all(ok)), f"column {c}: {a[~ok].head(3).tolist()} vs {b[~ok].head(3).tolist()}"
