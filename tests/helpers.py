"""Comparison helpers: order-free row multisets with float tolerance."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ["rides", "trip_lines", "weather_responses", "demand_history", "scenarios"]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)):
        f = float(v)
        return None if math.isnan(f) else round(f + 0.0, 9)
    if hasattr(v, "tolist"):
        return str(v.tolist())
    if isinstance(v, list):
        return str(v)
    if isinstance(v, pd.Timestamp):
        return str(v.to_pydatetime())
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return str(dt.datetime(v.year, v.month, v.day))
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return str(v)


def rows(df: pd.DataFrame) -> list[tuple]:
    out = [tuple(_norm(v) for v in rec) for rec in df.astype(object).itertuples(index=False)]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def assert_same(spark_df, want: pd.DataFrame) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(want.columns)
    g, w = rows(got), rows(want)
    assert len(g) == len(w), (len(g), len(w))
    assert g == w, ([r for r in g if r not in w][:3], [r for r in w if r not in g][:3])
