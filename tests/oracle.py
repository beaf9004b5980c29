"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import glob
import math
from decimal import Decimal
import os
from datetime import date, datetime

import duckdb
import numpy as np
import pandas as pd


def duck(base_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float | np.floating):
        if math.isnan(v):
            return "NaN"
        return float(f"{float(v):.{digits}g}")
    if isinstance(v, pd.Timestamp | datetime):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, date):
        return v.isoformat() + "T00:00:00"
    if isinstance(v, np.integer):
        return int(v)
    if isinstance(v, np.bool_):
        return bool(v)
    if isinstance(v, list | tuple | np.ndarray):
        return tuple(_norm(x, digits) for x in v)
    if v is pd.NaT:
        return None
    return v


def _sort_key(r: tuple) -> tuple:
    """Order by the exact fields first and by floats (coarsely) last."""
    exact = tuple((x is None, str(x)) for x in r if not isinstance(x, float))
    rough = tuple(f"{x:.6g}" for x in r if isinstance(x, float))
    return exact + rough


def _sorted(rs: list[tuple], digits: int) -> list[tuple]:
    out = [tuple(_norm(x, digits) for x in r) for r in rs]
    return sorted(out, key=_sort_key)


def _same(x, y, rel: float) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=rel, abs_tol=1e-12)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_same(a, b, rel) for a, b in zip(x, y))
    return x == y


def duck_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def assert_same(spark_df, base_dir: str, sql: str, digits: int = 15) -> int:
    """Spark rows equal DuckDB rows as multisets; returns the number of rows."""
    got_cols = spark_df.columns
    got = [tuple(r) for r in spark_df.collect()]
    want_cols, want = duck_rows(base_dir, sql)
    assert list(got_cols) == list(want_cols), (list(got_cols), list(want_cols))
    a, b = _sorted(got, digits), _sorted(want, digits)
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        assert _same(x, y, 1e-9), (x, y)
    return len(a)
