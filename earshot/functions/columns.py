"""Scalar column expressions shared by the jobs.

Every function returns a native Spark ``Column``, so the work stays inside
whole-stage code generation; none of them calls Python per row. Time
expressions work on epoch microseconds and so give UTC results whatever the
session time zone is.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_DAY = 86_400 * _MICROS_PER_SECOND
_MICROS_PER_HOUR = 3_600 * _MICROS_PER_SECOND

# One to nine ASCII digits: the only accepted form of a paging value.
_PAGE_DIGITS = r"\A[0-9]{1,9}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts_literal(instant: datetime) -> Column:
    """A TIMESTAMP literal for a timezone-aware datetime, exact to the microsecond."""
    micros = int(instant.timestamp()) * _MICROS_PER_SECOND + instant.microsecond
    return F.timestamp_micros(F.lit(micros))


def plus_seconds(ts: Column | str, seconds: Column | str) -> Column:
    """``ts`` plus a whole number of seconds, exact to the microsecond.

    Null when either side is null or the sum leaves the timestamp range.
    """
    micros = F.try_add(F.unix_micros(_col(ts)),
                       F.try_multiply(_col(seconds).cast("bigint"), F.lit(_MICROS_PER_SECOND)))
    in_range = micros.between(F.lit(-62135596800 * _MICROS_PER_SECOND),
                              F.lit(253402300799 * _MICROS_PER_SECOND))
    return F.when(in_range, F.timestamp_micros(micros))


def millis_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in whole milliseconds (truncated toward zero)."""
    diff = F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
    return (diff / F.lit(1000)).cast("bigint")


def floor_to_second(ts: Column | str) -> Column:
    """The timestamp with its fraction of a second dropped."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_SECOND)))


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar day of a timestamp, as a DATE."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_week(ts: Column | str) -> Column:
    """The Monday starting the UTC calendar week of a timestamp."""
    day = utc_day(ts)
    return F.date_sub(day, F.weekday(day))


def utc_month(ts: Column | str) -> Column:
    """The first day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_day(ts), "month")


def hour_bucket(ts: Column | str) -> Column:
    """Whole hours since the epoch (a BIGINT), the same in every time zone."""
    return F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_HOUR)).cast("bigint")


def micros_of_day(ts: Column | str) -> Column:
    """Microseconds since midnight in UTC."""
    return F.pmod(F.unix_micros(_col(ts)), F.lit(_MICROS_PER_DAY))


def utc_hour(ts: Column | str) -> Column:
    """The hour of day, 0 to 23, in UTC."""
    return (micros_of_day(ts) / F.lit(_MICROS_PER_HOUR)).cast("int")


def iso_weekday(ts: Column | str) -> Column:
    """ISO weekday of the UTC day: 1 = Monday to 7 = Sunday."""
    return F.weekday(utc_day(ts)) + F.lit(1)


def sha256_hex(text: Column | str) -> Column:
    """Lower-case hex SHA-256 of the string's UTF-8 bytes."""
    return F.sha2(_col(text), 256)


def account_key(provider_id: Column | str) -> Column:
    """The stable account key of a provider account: 24 hex digits of MD5."""
    return F.substring(F.md5(_col(provider_id)), 1, 24)


def non_empty(text: Column | str) -> Column:
    """True when a string is neither null nor empty (whitespace passes)."""
    text = _col(text)
    return F.coalesce(F.length(text) > 0, F.lit(False))


def falsy_default(value: Column | str, fallback: Column | str) -> Column:
    """``value`` unless it is null or empty, else ``fallback``."""
    value = _col(value)
    return F.when(non_empty(value), value).otherwise(_col(fallback))


def bearer_token(header: Column | str) -> Column:
    """The token of an ``Authorization: Bearer <token>`` header.

    Null unless the header begins with exactly ``Bearer `` (capital B, one
    space); otherwise the text after that space up to the next space or the
    end, which may be empty. Text after the token is ignored.
    """
    header = _col(header)
    rest = F.substring(header, 8, 2_147_483_647)
    return F.when(header.startswith("Bearer "), F.substring_index(rest, " ", 1))


def bearer_token_hash(header: Column | str) -> Column:
    """SHA-256 of the bearer token when there is a non-empty one, else null."""
    token = bearer_token(header)
    return F.when(non_empty(token), sha256_hex(token))


def page_value(raw: Column | str, default: int) -> Column:
    """A paging value: ``default`` when null or empty, the number when it is
    one to nine ASCII digits, else null (bad)."""
    raw = _col(raw)
    return (F.when(~non_empty(raw), F.lit(default))
             .when(raw.rlike(_PAGE_DIGITS), raw.cast("int")))


def page_is_bad(raw: Column | str) -> Column:
    """True when a paging value is given but is not one to nine ASCII digits."""
    raw = _col(raw)
    return non_empty(raw) & ~F.coalesce(raw.rlike(_PAGE_DIGITS), F.lit(False))
