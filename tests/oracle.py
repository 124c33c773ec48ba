"""Compare a Spark result with DuckDB running a report's SQL definition over the same parquet tables."""

from __future__ import annotations

import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = ["loans", "applications", "uploads", "model_terms"]


def duckdb_result(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if value is pd.NaT or value is pd.NA:
        return None
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, pd.Timestamp):
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        return value.to_pydatetime()
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        try:
            return value.item()
        except (ValueError, AttributeError):
            return value
    if isinstance(value, bool):
        return value
    return value


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def _close(a, b, rel, abs_):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_frames_match(spark_df, sql: str, data_dir: str, key: list[str] | None = None, rel: float = 1e-9, abs_: float = 1e-9, ordered: bool = False):
    """Assert the Spark DataFrame equals the DuckDB result of ``sql`` (same columns, same rows)."""
    got = spark_df.toPandas()
    want = duckdb_result(sql, data_dir)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    cols = list(got.columns)
    g = _rows(got, cols)
    w = _rows(want, cols)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    if not ordered:
        if key:
            idx = [cols.index(k) for k in key]
            g.sort(key=lambda r: _sort_key([r[i] for i in idx]))
            w.sort(key=lambda r: _sort_key([r[i] for i in idx]))
        else:
            g.sort(key=_sort_key)
            w.sort(key=_sort_key)
    bad = []
    for i, (rg, rw) in enumerate(zip(g, w)):
        for j, (a, b) in enumerate(zip(rg, rw)):
            if not _close(a, b, rel, abs_):
                bad.append((i, cols[j], a, b, rg[: min(3, len(rg))]))
    assert not bad, f"{len(bad)} mismatches, first: {bad[:5]}"
    return len(g)
