"""Helpers to compare Spark results with DuckDB results as sorted row lists."""

from __future__ import annotations

import datetime as dt
import decimal
from pathlib import Path

import duckdb

TABLES = ("accounts", "login_events", "token_grants", "auth_sessions", "api_requests",
          "provider_responses", "plays", "tracks", "chat_messages", "mood_words", "track_features")

_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def duckdb_connection(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalise(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        delta = value - _EPOCH
        return ("ts", (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds)
    if isinstance(value, dt.date):
        return ("date", value.toordinal())
    if isinstance(value, float):
        return ("num", round(value, 9))
    if isinstance(value, decimal.Decimal):
        return ("num", round(float(value), 9))
    if isinstance(value, bool):
        return ("bool", value)
    if isinstance(value, int):
        return ("num", value)
    if isinstance(value, (list, tuple)):
        return ("list", tuple(normalise(v) for v in value))
    return ("v", value)


def sorted_rows(rows) -> list[tuple]:
    out = [tuple(normalise(v) for v in row) for row in rows]
    return sorted(out, key=repr)


def spark_rows(df):
    return sorted_rows(tuple(r) for r in df.collect())


def duckdb_rows(con, sql: str):
    return sorted_rows(con.execute(sql).fetchall())
