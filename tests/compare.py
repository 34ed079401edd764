"""Comparing a Spark result with DuckDB over the same Parquet tables, as multisets."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ("order_log", "payment_log", "customer_log", "stock_log", "validation_log", "record_log")


def duck(tables_dir: str, query: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t)}.parquet')")
    cur = con.execute(query)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, datetime.datetime) and not isinstance(v, pd.Timestamp):
        v = pd.Timestamp(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        return v.tz_localize("UTC") if v.tzinfo is None else v.tz_convert("UTC")
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
        if isinstance(v, float):
            return "NaN" if math.isnan(v) else round(v, 6)
    return v


def rows(result: tuple[list[str], list[tuple]], columns: list[str]) -> list[tuple]:
    names, records = result
    idx = [names.index(c) for c in columns]
    out = [tuple(_norm(rec[i]) for i in idx) for rec in records]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df, columns: list[str]) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in df.select(*columns).collect()]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(df, tables_dir: str, query: str, columns: list[str] | None = None) -> None:
    columns = columns or df.columns
    got = spark_rows(df, columns)
    want = rows(duck(tables_dir, query), columns)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    diff = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diff, f"{len(diff)} differing rows, first: {diff[:3]}"


def assert_same_frames(got_df, want_df, columns: list[str] | None = None) -> None:
    """Two Spark results hold the same rows (as multisets, doubles to 6 places)."""
    columns = columns or want_df.columns
    got = spark_rows(got_df, columns)
    want = spark_rows(want_df, columns)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    diff = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diff, f"{len(diff)} differing rows, first: {diff[:3]}"
