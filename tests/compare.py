"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["stations", "zones", "archive_responses", "hourly_obs", "forecast_runs", "market_bars", "contract_quotes"]


def duck(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and hasattr(v, "shape") and v.shape != ()):
        return tuple(_norm(x) for x in (v.tolist() if hasattr(v, "tolist") else v))
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def _rows(pdf: pd.DataFrame, cols):
    out = []
    for rec in pdf[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _date_like(v):
    import datetime as dt
    if isinstance(v, dt.datetime):
        v = v.replace(tzinfo=None)
        if v.time() == dt.time(0):
            return v.date()
    return v


def assert_same(spark_df, sql: str, data_dir: str, keys, rel: float = 1e-9, abs_tol: float = 1e-9):
    """Same columns, same rows (matched on ``keys``), doubles equal within tolerance."""
    left = spark_df.toPandas()
    right = duck(sql, data_dir)
    cols = list(left.columns)
    assert sorted(cols) == sorted(right.columns), (cols, list(right.columns))
    lrows = {tuple(_date_like(_norm(x)) for x in r[: len(keys)]): r for r in _rows(left, list(keys) + [c for c in cols if c not in keys])}
    rrows = {tuple(_date_like(_norm(x)) for x in r[: len(keys)]): r for r in _rows(right, list(keys) + [c for c in cols if c not in keys])}
    assert len(lrows) == len(left), "duplicate keys in Spark result"
    assert set(lrows) == set(rrows), (len(set(lrows) - set(rrows)), len(set(rrows) - set(lrows)),
                                      list(set(lrows) ^ set(rrows))[:3])
    bad = []
    for k, lr in lrows.items():
        rr = rrows[k]
        for a, b in zip(lr, rr):
            a, b = _date_like(a), _date_like(b)
            if a is None or b is None:
                ok = a is None and b is None
            elif isinstance(a, float) or isinstance(b, float):
                ok = math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
            elif hasattr(a, "isoformat") and hasattr(b, "isoformat"):
                ok = str(a)[:19] == str(b)[:19]
            else:
                ok = a == b
            if not ok:
                bad.append((k, lr, rr))
                break
    assert not bad, bad[:3]
