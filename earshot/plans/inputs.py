"""Loading the app's tables into the typed DataFrames the jobs start from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot import settings as S
from earshot.functions import columns as C
from earshot.operators import auth
from earshot.operators.paging import with_paging
from earshot.sources import ingest
from earshot.sources.tables import distinct_rows, read_distinct, read_table


def accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored account table."""
    return read_table(spark, data_dir, "accounts")


def parsed_logins(spark: SparkSession, data_dir: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Distinct sign-ins with typed profile and grant fields and validation.

    With ``columns`` only these parsed columns and ``login_id`` are read,
    shuffled and returned, without validation.

    Payloads are parsed before copies are collapsed, so the shuffle that
    collapses them carries typed fields instead of the raw JSON text.
    """
    events = read_table(spark, data_dir, "login_events")
    if columns is not None:
        return distinct_rows(ingest.parse_logins(events), "login_id", columns)
    return ingest.validate_logins(distinct_rows(ingest.parse_logins(events), "login_id"))


def requests(spark: SparkSession, data_dir: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Distinct requests over ``columns`` (default all)."""
    return read_distinct(spark, data_dir, "api_requests", columns)


def sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The issued app sessions."""
    return read_table(spark, data_dir, "auth_sessions")


def plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw listening history; copies of a play_id are still present."""
    return read_table(spark, data_dir, "plays")


def tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The track catalog."""
    return read_table(spark, data_dir, "tracks")


def token_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed refresh responses, one per user."""
    return read_table(spark, data_dir, "token_grants")


def responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw provider responses."""
    return read_table(spark, data_dir, "provider_responses")


def chat_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chat between users and the assistant; copies of a message_id are still present."""
    return read_table(spark, data_dir, "chat_messages")


def mood_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that name a mood, with their valence and energy."""
    return read_table(spark, data_dir, "mood_words")


def track_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valence and energy of tracks."""
    return read_table(spark, data_dir, "track_features")


def raw_login_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed sign-in callbacks, copies included."""
    return read_table(spark, data_dir, "login_events")


def audited_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct requests with user_id and outcome (no header, no token)."""
    return _audited(spark, data_dir, ("request_at", "path", "auth_header"))


def _audited(spark: SparkSession, data_dir: str, columns: tuple[str, ...]) -> DataFrame:
    return auth.authenticate(requests(spark, data_dir, columns), sessions(spark, data_dir),
                             accounts(spark, data_dir))


def top_track_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audited top-track requests with their resolved page (``is_bad``, limit, offset)."""
    audited = _audited(spark, data_dir, ("request_at", "path", "auth_header", "limit_raw", "offset_raw"))
    return with_paging(audited.where(F.col("path") == S.TOP_TRACKS_PATH))


def landing_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct sign-ins with their landing lag in milliseconds."""
    events = read_distinct(spark, data_dir, "login_events", ("login_at", "received_at"))
    return events.select("login_id", "login_at",
                         C.millis_between("received_at", "login_at").alias("lag_ms"))
