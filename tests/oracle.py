"""Comparison of Spark results with reference SQL run by DuckDB on the same Parquet tables."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import math
import os

import duckdb

FEED_TABLES = ("agency", "routes", "trips", "stops", "stop_times", "calendar", "transfers", "notifications")


def data_dir(sf: str) -> str:
    """Folder of one scale of the test tables; the root comes from TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in FEED_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("num", str(v.normalize()) if v == v else "nan")
    if isinstance(v, float):
        if math.isnan(v):
            return ("num", "nan")
        return ("num", repr(round(v, 9)))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", str(decimal.Decimal(v).normalize()))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    return ("v", v)


def normalise(rows) -> collections.Counter:
    return collections.Counter(tuple(_norm(v) for v in r) for r in rows)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(df, sql: str, folder: str) -> int:
    """Spark and DuckDB give the same columns and the same multiset of rows; returns the row count."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(sql, folder)
    assert s_cols == d_cols, (s_cols, d_cols)
    a, b = normalise(s_rows), normalise(d_rows)
    if a != b:
        only_s = list((a - b).items())[:5]
        only_d = list((b - a).items())[:5]
        raise AssertionError(f"{len(s_rows)} vs {len(d_rows)} rows; only in Spark {only_s}; only in DuckDB {only_d}")
    return len(s_rows)
