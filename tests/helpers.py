"""Frame comparison used by the tests."""

from datetime import date

import numpy as np
import pandas as pd


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if out[c].map(lambda v: isinstance(v, date)).any():
            out[c] = pd.to_datetime(out[c])
        if out[c].dtype == object:
            out[c] = out[c].astype(object).where(out[c].notna(), None).map(lambda v: "\x00" if v is None else str(v))
        elif pd.api.types.is_datetime64_any_dtype(out[c]):
            out[c] = out[c].astype("datetime64[us]")
    return out.sort_values(list(out.columns)).reset_index(drop=True)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rtol: float = 1e-9, atol: float = 1e-9) -> None:
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    a, b = _norm(actual), _norm(expected)
    for c in a.columns:
        x, y = a[c], b[c]
        if pd.api.types.is_numeric_dtype(x) and pd.api.types.is_numeric_dtype(y):
            xv, yv = x.astype(float).to_numpy(), y.astype(float).to_numpy()
            ok = np.isclose(xv, yv, rtol=rtol, atol=atol, equal_nan=True)
            assert ok.all(), (c, xv[~ok][:5], yv[~ok][:5])
        else:
            xs, ys = x.astype(str).to_numpy(), y.astype(str).to_numpy()
            assert (xs == ys).all(), (c, xs[xs != ys][:5], ys[xs != ys][:5])
