"""Helpers shared by the tests: data folders, DuckDB views of the feeds, and row comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

from pilotage.sources.schemas import RAW_TABLES

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def sf_dir(scale: str) -> str:
    return f"{DATA_ROOT}/{scale}"


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for table in RAW_TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{table}.parquet')")
    return con


def normalize(value):
    if isinstance(value, (decimal.Decimal, float)):
        return None if value != value else round(float(value), 6)
    if isinstance(value, bool) or value is None:
        return value
    if isinstance(value, int):
        return round(float(value), 6)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(normalize(v) for v in value.asDict().values())
    if isinstance(value, (dt.date, dt.datetime, str)):
        return value
    return value


def canonical(rows) -> list[tuple]:
    return sorted((tuple(normalize(v) for v in row) for row in rows), key=repr)


def assert_same_rows(spark_df, con: duckdb.DuckDBPyConnection, sql: str, ordered: bool = False) -> None:
    got = [tuple(r) for r in spark_df.collect()]
    expected = con.sql(sql).fetchall()
    assert len(got) == len(expected), f"{len(got)} rows, reference has {len(expected)}"
    if ordered:
        assert [tuple(normalize(v) for v in r) for r in got] == [tuple(normalize(v) for v in r) for r in expected]
    a, b = canonical(got), canonical(expected)
    if a != b:
        diff = [(x, y) for x, y in zip(a, b) if x != y][:5]
        raise AssertionError(f"rows differ, first differences: {diff}")
