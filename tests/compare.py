"""Order-insensitive comparison of Spark results with DuckDB reference queries."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

SOURCE_TABLES = (
    "survey_responses",
    "survey_export_lines",
    "trend_requests",
    "question_catalog",
    "item_aliases",
    "survey_editions",
)


def normalise(value):
    if hasattr(value, "asDict"):
        return tuple(normalise(v) for v in value)
    if isinstance(value, dict):
        return tuple(normalise(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 10)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, (bytes, bytearray)):
        return bytes(value)
    return value


def _key(row):
    return tuple((v is None, str(type(v)), repr(v)) for v in row)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    rel = con.execute(sql)
    columns = [d[0] for d in rel.description]
    return columns, sorted((normalise(r) for r in rel.fetchall()), key=_key)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, sorted((normalise(r) for r in df.collect()), key=_key)


def assert_same_rows(df, folder: str, sql: str) -> None:
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(folder, sql)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    assert len(s_rows) == len(d_rows), f"row counts differ: {len(s_rows)} vs {len(d_rows)}"
    for a, b in zip(s_rows, d_rows):
        assert a == b, f"first differing row:\n spark  {a}\n duckdb {b}"
