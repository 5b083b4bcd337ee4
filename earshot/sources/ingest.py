"""Typed views of the landed JSON payloads.

``parse_logins`` turns one landed sign-in callback into the profile fields and
the token grant the account rules need; ``parse_refresh_grants`` does the same
for refresh responses; ``archive_responses`` keeps provider responses with a
queryable VARIANT payload and a validity flag. Malformed text becomes nulls
and flags, never an exception.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.functions import columns as C
from earshot.functions import json as J

PROFILE_FIELDS = ("provider_id", "email", "display_name", "country")
GRANT_FIELDS = ("access_token", "refresh_token", "expires_in")


def profile_columns(v: Column) -> list[Column]:
    """provider_id, email, display_name, country from a parsed profile object."""
    return [J.get_string(v, "$.id").alias("provider_id"),
            J.get_string(v, "$.email").alias("email"),
            J.get_string(v, "$.display_name").alias("display_name"),
            J.get_string(v, "$.country").alias("country")]


def grant_columns(v: Column) -> list[Column]:
    """access_token, refresh_token and expires_in (seconds) from a parsed grant object."""
    return [J.get_string(v, "$.access_token").alias("access_token"),
            J.get_string(v, "$.refresh_token").alias("refresh_token"),
            J.get_integer_lifetime(v, "$.expires_in").alias("expires_in")]


def parse_logins(events: DataFrame) -> DataFrame:
    """Typed sign-ins: one row per input row, JSON replaced by typed fields.

    Keeps login_id, login_at, received_at and session_token; adds the profile
    and grant fields, ``profile_ok``/``grant_ok`` (the payload is one complete
    JSON object), ``token_expires_at`` = login_at + expires_in seconds and
    ``grant_good`` (both tokens non-empty and a lifetime present).
    """
    # Parse each payload once into a VARIANT column, then read fields from it.
    payloads = events.select(
        "login_id", "login_at", "received_at", "session_token",
        J.parse_json_object("profile_json").alias("_profile"),
        J.parse_json_object("grant_json").alias("_grant"))
    parsed = payloads.select(
        "login_id", "login_at", "received_at", "session_token",
        *profile_columns(F.col("_profile")), *grant_columns(F.col("_grant")),
        F.col("_profile").isNotNull().alias("profile_ok"),
        F.col("_grant").isNotNull().alias("grant_ok"))
    return parsed.withColumns({
        "token_expires_at": C.plus_seconds("login_at", "expires_in"),
        "grant_good": grant_is_good(F.col("access_token"), F.col("refresh_token"),
                                    C.plus_seconds("login_at", "expires_in")),
    })


def grant_is_good(access_token: Column, refresh_token: Column, expires_at: Column) -> Column:
    """Both tokens non-empty and an expiry instant (a lifetime was given and fits)."""
    return C.non_empty(access_token) & C.non_empty(refresh_token) & expires_at.isNotNull()


# Required account fields, in the order failures are reported.
REQUIRED_FIELDS = ("provider_id", "display_name", "email", "country",
                   "access_token", "refresh_token", "token_expires_at")


def missing_fields(df: DataFrame) -> Column:
    """Names of the required fields that fail: strings null or empty, the expiry null."""
    checks = [F.when(~C.non_empty(name), F.lit(name)) for name in REQUIRED_FIELDS[:-1]]
    checks.append(F.when(F.col("token_expires_at").isNull(), F.lit("token_expires_at")))
    return F.array_compact(F.array(*checks))


def validate_logins(logins: DataFrame) -> DataFrame:
    """Adds ``missing_fields`` and ``is_valid`` to parsed sign-ins."""
    return (logins.withColumn("missing_fields", missing_fields(logins))
                  .withColumn("is_valid", F.size("missing_fields") == 0))


def parse_refresh_grants(grants: DataFrame) -> DataFrame:
    """user_id, access_token, refresh_token, expires_in, is_error per refresh response."""
    v = F.col("_body")
    return grants.select("user_id", J.parse_json_object("body").alias("_body")).select(
        "user_id",
        J.get_string(v, "$.access_token").alias("access_token"),
        J.get_string(v, "$.refresh_token").alias("refresh_token"),
        J.get_integer_lifetime(v, "$.expires_in").alias("expires_in"),
        J.has_key(v, "error").alias("is_error"))


def archive_responses(responses: DataFrame) -> DataFrame:
    """Responses with ``payload`` (VARIANT), ``is_malformed`` and ``payload_kind``."""
    payload = J.parse_json_value("body")
    with_payload = responses.withColumn("payload", payload)
    has_items = F.try_variant_get(F.col("payload"), "$.items", "array<variant>").isNotNull()
    payload_kind = (F.when(F.col("payload").isNull(), F.lit(None).cast("string"))
                     .when(J.starts_object("body"),
                           F.when(has_items, F.lit("items"))
                            .when(J.has_key(F.col("payload"), "error"), F.lit("error"))
                            .otherwise(F.lit("object")))
                     .otherwise(F.lit("other")))
    return with_payload.withColumns({
        "is_malformed": F.col("body").isNotNull() & F.col("payload").isNull(),
        "payload_kind": payload_kind,
    })
