"""Order-insensitive comparison of a Spark result with a DuckDB statement of it."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("song_catalogue", "chart_entries", "song_lookups", "catalogue_tracks")


def duckdb_result(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t)}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float) or isinstance(v, np.floating):
        return None if math.isnan(v) else float(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if v is pd.NaT:
        return None
    return v


def _rows(df: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is None, _sort_text(x)) for x in r))


def _sort_text(x) -> str:
    if isinstance(x, (int, float)) and not isinstance(x, bool):
        return f"{float(x):.5e}"
    return str(x).removesuffix(" 00:00:00") if hasattr(x, "isoformat") else str(x)


def assert_same(spark_df, sql: str, tables_dir: str) -> None:
    got = spark_df.toPandas()
    want = duckdb_result(sql, tables_dir)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g, w = _rows(got), _rows(want)
    assert len(g) == len(w), (len(g), len(w))
    for a, b in zip(g, w):
        assert _date_eq(a, b), (a, b)


def _date_eq(a: tuple, b: tuple) -> bool:
    out = []
    for x, y in zip(a, b):
        if hasattr(x, "isoformat") and hasattr(y, "isoformat"):
            # A date may meet a timestamp at midnight; two timestamps must agree in full.
            both_timed = hasattr(x, "hour") and hasattr(y, "hour")
            out.append(str(x) == str(y) if both_timed else str(x)[:10] == str(y)[:10])
        elif isinstance(x, (int, float)) and isinstance(y, (int, float)):
            out.append(math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9))
        elif isinstance(x, tuple) and isinstance(y, tuple):
            out.append(len(x) == len(y) and _date_eq(x, y))
        else:
            out.append(x == y)
    return all(out)
