"""Comparing a Spark result with a DuckDB reference result."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("invoice_lines", "line_feed", "landing_files")


def duckdb_frame(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetch_df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, np.generic):
        return _norm(v.item())
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer() and abs(v) < 2 ** 53:
            return int(v)
        return v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if type(v) is datetime.date:
        return datetime.datetime.combine(v, datetime.time())
    return v


def _key(row):
    return tuple((x is None, round(x, 3) if isinstance(x, float) else x if isinstance(
        x, int) else 0, str(x) if not isinstance(x, (int, float)) else "") for x in row)


def rows_of(df: pd.DataFrame, columns) -> list[tuple]:
    out = [tuple(_norm(x) for x in rec) for rec in df[list(columns)].itertuples(index=False)]
    return sorted(out, key=_key)


def _same(a, b) -> bool:
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and \
            not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def differences(spark_df, reference: pd.DataFrame, max_report: int = 5) -> list[str]:
    """Row multiset differences, doubles compared to a relative 1e-9."""
    got = spark_df.toPandas()
    problems = []
    if list(got.columns) != list(reference.columns):
        problems.append(f"columns {list(got.columns)} != {list(reference.columns)}")
        return problems
    if len(got) != len(reference):
        problems.append(f"row count {len(got)} != {len(reference)}")
    a, b = rows_of(got, got.columns), rows_of(reference, reference.columns)
    bad = [(x, y) for x, y in zip(a, b)
           if len(x) != len(y) or not all(_same(p, q) for p, q in zip(x, y))]
    if bad:
        problems.append(f"{len(bad)} rows differ, e.g. {bad[:max_report]}")
    return problems
