"""Provider profiles over time, and lookups as of a moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earshot.functions import columns as C

PROFILE = ("display_name", "email", "country")


def _changes(entries: DataFrame, *keys: str) -> DataFrame:
    """The entries whose profile differs from the one before, in order of time within ``keys``."""
    previous = F.lag(F.struct("profile")).over(Window.partitionBy(*keys).orderBy("at"))
    return (entries.withColumn("previous", previous)
                   .where(F.col("previous").isNull() | ~F.col("previous.profile").eqNullSafe(F.col("profile"))).drop("previous"))


def profile_history(accounts: DataFrame, logins: DataFrame) -> DataFrame:
    """user_id, profile fields, valid_from and valid_to of every period in which an account's profile stayed the same.

    ``logins`` are distinct sign-ins with readable profiles. Of entries at one
    instant the highest login counts. Repeats are dropped within each hour first,
    so that an account that signs in all the time leaves few rows to its own group.
    """
    profile = F.struct(*PROFILE).alias("profile")
    stored = accounts.select("user_id", F.col("created_at").alias("at"), F.lit(None).cast("bigint").alias("login_id"), profile)
    signed = logins.select("provider_id", F.col("login_at").alias("at"), "login_id", profile).join(
        accounts.select("provider_id", "user_id"), "provider_id").drop("provider_id")
    entries = (stored.unionByName(signed).groupBy("user_id", "at")
                     .agg(F.max_by("profile", F.struct(F.col("login_id").isNotNull(), "login_id")).alias("profile"))
                     .withColumn("hour", C.hour_bucket("at")))
    kept = _changes(_changes(entries, "user_id", "hour"), "user_id")
    return kept.select("user_id", "profile.*", F.col("at").alias("valid_from"),
                       F.lead("at").over(Window.partitionBy("user_id").orderBy("at")).alias("valid_to"))


def profiles_as_of(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Each request with its user's profile at ``request_at``; nulls where the history starts later."""
    then = ((F.col("asked.user_id") == F.col("period.user_id")) & (F.col("request_at") >= F.col("valid_from"))
            & (F.col("valid_to").isNull() | (F.col("request_at") < F.col("valid_to"))))
    return requests.alias("asked").join(history.alias("period"), then, "left").select(
        "request_id", "request_at", "asked.user_id", *PROFILE, "valid_from", "valid_to")
