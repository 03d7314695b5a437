"""Order-insensitive comparison of a Spark result with a SQL statement run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("sites", "turbine_scada", "weather_messages", "forecast_files", "load_readings")


def duck_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm(v, digits=9):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if abs(v) < 1e-9:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def rows_of_spark(df, digits=9):
    return sorted((tuple(_norm(x, digits) for x in r) for r in df.collect()), key=_key)


def rows_of_sql(con, sql, digits=9):
    return sorted((tuple(_norm(x, digits) for x in r) for r in con.execute(sql).fetchall()), key=_key)


def assert_same_rows(df, con, sql, columns=None, digits=9):
    if columns is not None:
        assert df.columns == list(columns), df.columns
    got = rows_of_spark(df, digits)
    want = rows_of_sql(con, sql, digits)
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from SQL"
    bad = [(g, w) for g, w in zip(got, want) if g != w]
    assert not bad, f"{len(bad)} differing rows, first: {bad[:3]}"
