"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = [
    "incident_feed", "severity_levels", "dashboard_views", "report_files",
    "prediction_requests", "entered_points",
]


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, str):
        return _norm(v.tolist())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None).isoformat(sep=" ")
    if hasattr(v, "isoformat"):
        return v.isoformat(sep=" ") if hasattr(v, "hour") else v.isoformat()
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, int):
        return v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _sort_key(t: tuple) -> tuple:
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in t)


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return sorted((tuple(_norm(r[c]) for c in columns) for r in df.to_dict("records")), key=_sort_key)


def spark_rows(sdf) -> tuple[list[str], list[tuple]]:
    columns = sdf.columns
    return columns, sorted((tuple(_norm(r[c]) for c in columns) for r in sdf.collect()), key=_sort_key)


def assert_same(sdf, tables_dir: str, sql: str) -> None:
    columns, got = spark_rows(sdf)
    expected_df = duck(tables_dir, sql)
    assert list(expected_df.columns) == columns, (list(expected_df.columns), columns)
    expected = rows(expected_df, columns)
    assert len(got) == len(expected), (len(got), len(expected))
    for g, e in zip(got, expected):
        assert g == e, (g, e)
