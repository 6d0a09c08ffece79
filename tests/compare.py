"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import collections
import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

from resultflow.tables import INPUT_TABLES


def _norm(x):
    if x is None or x is pd.NaT:
        return None
    if isinstance(x, (float, np.floating)):
        x = float(x)
        if math.isnan(x):
            return None
        return float(f"{x:.9g}")
    if isinstance(x, (np.integer,)):
        return int(x)
    if isinstance(x, (list, tuple, np.ndarray)):
        return tuple(_norm(v) for v in x)
    if isinstance(x, pd.Timestamp):
        return x.to_pydatetime().replace(tzinfo=None)
    if isinstance(x, dt.datetime):
        return x.replace(tzinfo=None)
    if isinstance(x, dt.date):
        return dt.datetime(x.year, x.month, x.day)
    try:
        if pd.isna(x):
            return None
    except (TypeError, ValueError):
        pass
    return x


def rows_of(frame: pd.DataFrame, columns: list[str]) -> collections.Counter:
    frame = frame[columns].astype(object)
    return collections.Counter(tuple(_norm(v) for v in row) for row in frame.itertuples(index=False, name=None))


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in INPUT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con.execute(sql).df()


def spark_rows(df) -> pd.DataFrame:
    rows = [r.asDict(recursive=True) for r in df.collect()]
    return pd.DataFrame(rows, columns=df.columns)
