"""Refreshing provider tokens that are about to expire.

An account is due when its token expires less than the refresh margin after
the as-of instant. The due test is written as ``token_expires_at < cutoff``
with a literal cutoff, so Parquet scans skip row groups by their statistics.
A due account takes the refresh response's access token and lifetime; the
old refresh token stays unless the response carries a non-empty new one.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot import settings as S
from earshot.functions import columns as C


def due_cutoff(as_of: datetime, margin_ms: int = S.REFRESH_MARGIN_MS):
    """The instant before which a token counts as due: ``as_of`` plus the margin."""
    return C.ts_literal(as_of + timedelta(milliseconds=margin_ms))


def refresh_due(accounts: DataFrame, as_of: datetime = S.AS_OF,
                margin_ms: int = S.REFRESH_MARGIN_MS) -> DataFrame:
    """Accounts whose token has expired or expires within the margin, with ms_left."""
    return (accounts.where(F.col("token_expires_at") < due_cutoff(as_of, margin_ms))
                    .select("user_id", "token_expires_at",
                            C.millis_between("token_expires_at", C.ts_literal(as_of)).alias("ms_left")))


def apply_refresh(accounts: DataFrame, grants: DataFrame, as_of: datetime = S.AS_OF,
                  margin_ms: int = S.REFRESH_MARGIN_MS) -> DataFrame:
    """Every account after the refresh run, with its ``outcome``.

    ``grants`` holds at most one parsed refresh response per user_id
    (``sources.ingest.parse_refresh_grants``); grants of unknown users are
    ignored by the left join.
    """
    now = C.ts_literal(as_of)
    g = grants.select("user_id", F.col("access_token").alias("_at"),
                      F.col("refresh_token").alias("_rt"), F.col("expires_in").alias("_ttl"))
    joined = accounts.join(g, "user_id", "left")
    due = F.col("token_expires_at") < due_cutoff(as_of, margin_ms)
    new_expiry = C.plus_seconds(now, F.col("_ttl"))
    usable = C.non_empty(F.col("_at")) & new_expiry.isNotNull()
    refreshed = due & usable
    outcome = (F.when(~due, F.lit(S.NOT_DUE))
                .when(usable, F.lit(S.REFRESHED))
                .otherwise(F.lit(S.REFRESH_FAILED)))
    return joined.select(
        "user_id", "provider_id", "display_name", "email", "country",
        F.when(refreshed, F.col("_at")).otherwise(F.col("access_token")).alias("access_token"),
        F.when(refreshed, C.falsy_default(F.col("_rt"), F.col("refresh_token")))
         .otherwise(F.col("refresh_token")).alias("refresh_token"),
        F.when(refreshed, new_expiry).otherwise(F.col("token_expires_at")).alias("token_expires_at"),
        "created_at",
        F.when(refreshed, now).otherwise(F.col("updated_at")).alias("updated_at"),
        outcome.alias("outcome"))
