"""Schemas of the app's tables and readers that apply them.

Every table is read with an explicit schema: nothing is inferred, so a file
with a drifting schema fails loudly instead of changing column types, and
Parquet scans prune to the columns a job uses.

Tables that may hold redelivered copies (``login_events``, ``api_requests``,
``plays``, ``chat_messages``) are collapsed to one row per key with ``distinct_rows``. Copies are
identical in every column, so a plain ``distinct`` over the needed columns
(always including the key) collapses them exactly. It plans as a hash
aggregate, where keeping one row per key with ``first`` of string columns
needs a sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from earshot.functions.json import accept_repeated_keys

_S, _L, _I, _TS, _B = T.StringType(), T.LongType(), T.IntegerType(), T.TimestampType(), T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


ACCOUNTS = _schema(
    ("user_id", _S), ("provider_id", _S), ("display_name", _S), ("email", _S),
    ("country", _S), ("access_token", _S), ("refresh_token", _S),
    ("token_expires_at", _TS), ("created_at", _TS), ("updated_at", _TS))

LOGIN_EVENTS = _schema(
    ("login_id", _L), ("login_at", _TS), ("received_at", _TS),
    ("profile_json", _S), ("grant_json", _S), ("session_token", _S))

TOKEN_GRANTS = _schema(("user_id", _S), ("fetched_at", _TS), ("body", _S))

AUTH_SESSIONS = _schema(
    ("token_hash", _S), ("user_id", _S), ("provider_id", _S), ("email", _S),
    ("issued_at", _TS), ("expires_at", _TS))

API_REQUESTS = _schema(
    ("request_id", _L), ("request_at", _TS), ("path", _S), ("auth_header", _S),
    ("limit_raw", _S), ("offset_raw", _S))

PROVIDER_RESPONSES = _schema(
    ("response_id", _L), ("user_id", _S), ("endpoint", _S), ("requested_at", _TS),
    ("status", _I), ("body", _S))

PLAYS = _schema(
    ("play_id", _L), ("user_id", _S), ("track_id", _L), ("played_at", _TS),
    ("ms_played", _I), ("ingested_at", _TS))

TRACKS = _schema(
    ("track_id", _L), ("title", _S), ("artists", T.ArrayType(_S)), ("album", _S),
    ("duration_ms", _I), ("explicit", _B))

CHAT_MESSAGES = _schema(
    ("message_id", _L), ("user_id", _S), ("sent_at", _TS), ("role", _S), ("text", _S))

MOOD_WORDS = _schema(("word", _S), ("valence", _I), ("energy", _I))

TRACK_FEATURES = _schema(("track_id", _L), ("valence", _I), ("energy", _I))

SCHEMAS: dict[str, T.StructType] = {
    "accounts": ACCOUNTS,
    "login_events": LOGIN_EVENTS,
    "token_grants": TOKEN_GRANTS,
    "auth_sessions": AUTH_SESSIONS,
    "api_requests": API_REQUESTS,
    "provider_responses": PROVIDER_RESPONSES,
    "plays": PLAYS,
    "tracks": TRACKS,
    "chat_messages": CHAT_MESSAGES,
    "mood_words": MOOD_WORDS,
    "track_features": TRACK_FEATURES,
}

# The key of each table whose rows may be redelivered as identical copies.
COPY_KEYS = {"login_events": "login_id", "api_requests": "request_id", "plays": "play_id",
             "chat_messages": "message_id"}


def table_path(data_dir: str, name: str) -> str:
    """Where table ``name`` lives inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of ``data_dir`` with its declared schema."""
    accept_repeated_keys(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def distinct_rows(df: DataFrame, key: str, columns: list[str] | tuple[str, ...] | None = None) -> DataFrame:
    """One row per ``key`` over ``key`` and ``columns`` (default: all columns).

    Exact because copies of a key are identical in every column.
    """
    if columns is None:
        columns = [c for c in df.columns if c != key]
    return df.select(key, *[c for c in columns if c != key]).distinct()


def read_distinct(spark: SparkSession, data_dir: str, name: str,
                  columns: list[str] | tuple[str, ...] | None = None) -> DataFrame:
    """Read a table, keep ``columns`` (default all) and collapse copies per key."""
    df = read_table(spark, data_dir, name)
    key = COPY_KEYS.get(name)
    if key:
        return distinct_rows(df, key, columns)
    return df.select(*columns) if columns else df
