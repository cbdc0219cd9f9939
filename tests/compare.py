"""Frame comparison for tests: same rows, doubles equal within a tolerance."""

from __future__ import annotations

import numpy as np
import pandas as pd


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if s.dtype == object:
            sample = s.dropna()
            if len(sample) and hasattr(sample.iloc[0], "year") and not isinstance(sample.iloc[0], str):
                out[c] = pd.to_datetime(s)
            elif len(sample) and isinstance(sample.iloc[0], (list, np.ndarray)):
                out[c] = s.map(lambda v: None if v is None else tuple(float(x) for x in v))
        elif str(s.dtype).startswith("datetime64"):
            out[c] = pd.to_datetime(s).astype("datetime64[us]")
        elif str(s.dtype) in ("boolean", "bool"):
            out[c] = s.astype(object)
    return out


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rtol: float = 1e-9,
                     atol: float = 1e-9) -> None:
    """Assert equal column names and the same multiset of rows."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns),
                                                             list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    a, e = _normalise(actual), _normalise(expected)
    floats = [c for c in a.columns if pd.api.types.is_float_dtype(a[c])
              or pd.api.types.is_float_dtype(e[c])]
    keys = [c for c in a.columns if c not in floats]
    order = keys + floats
    a = a.sort_values(order, na_position="first", kind="mergesort").reset_index(drop=True)
    e = e.sort_values(order, na_position="first", kind="mergesort").reset_index(drop=True)
    for c in a.columns:
        if c in floats:
            x = pd.to_numeric(a[c], errors="coerce").to_numpy(dtype=float)
            y = pd.to_numeric(e[c], errors="coerce").to_numpy(dtype=float)
            bad = ~np.isclose(x, y, rtol=rtol, atol=atol, equal_nan=True)
            assert not bad.any(), f"{c}: {np.flatnonzero(bad)[:5]} {x[bad][:5]} vs {y[bad][:5]}"
        else:
            xa, ya = a[c].tolist(), e[c].tolist()
            diff = [i for i, (p, q) in enumerate(zip(xa, ya))
                    if not ((pd.isna(p) if not isinstance(p, tuple) else False)
                            and (pd.isna(q) if not isinstance(q, tuple) else False)) and p != q]
            assert not diff, f"{c}: rows {diff[:5]}: {[xa[i] for i in diff[:5]]} vs {[ya[i] for i in diff[:5]]}"
