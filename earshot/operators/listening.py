"""Aggregates over the listening history.

Copies of a play share every column, so a copy never changes a maximum,
minimum or distinct-user count; it does change counts and sums, which are
therefore taken over distinct plays. Where plays are joined to accounts or to
the catalog, they are aggregated first, so the join sees one row per key
instead of one per play. The catalog is fixed per deployment; Spark broadcasts
it when its measured size is under the broadcast threshold and sort-merge
joins it otherwise.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earshot import settings as S
from earshot.functions import columns as C
from earshot.operators.ranking import window_filter
from earshot.sources.tables import distinct_rows


def _ms_sum():
    """Sum of non-null ms_played, 0 when every value is null."""
    return F.coalesce(F.sum("ms_played"), F.lit(0)).cast("bigint")


def distinct_plays(plays: DataFrame, *columns: str) -> DataFrame:
    """One row per play_id over play_id and ``columns`` (default all columns)."""
    return distinct_rows(plays, "play_id", list(columns) if columns else None)


def daily_listeners(plays: DataFrame) -> DataFrame:
    """Per UTC day of play: distinct plays, distinct listeners and total listening time."""
    return (distinct_plays(plays, "user_id", "played_at", "ms_played")
            .groupBy(C.utc_day("played_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("plays"),
                 F.countDistinct("user_id").alias("listeners"),
                 _ms_sum().alias("ms_played")))


def plays_by_hour(plays: DataFrame) -> DataFrame:
    """Per ISO weekday and UTC hour: distinct plays, listeners and listening time."""
    return (distinct_plays(plays, "user_id", "played_at", "ms_played")
            .groupBy(C.iso_weekday("played_at").alias("weekday"), C.utc_hour("played_at").alias("hour"))
            .agg(F.count(F.lit(1)).alias("plays"),
                 F.countDistinct("user_id").alias("listeners"),
                 _ms_sum().alias("ms_played")))


def plays_by_country_month(plays: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per account country and UTC month: plays, listeners and listening time.

    Plays are aggregated per (user, month) before meeting the account table,
    so the join sees one row per listener-month; unknown users drop out there."""
    per_user = (distinct_plays(plays, "user_id", "played_at", "ms_played")
                .groupBy("user_id", C.utc_month("played_at").alias("month"))
                .agg(F.count(F.lit(1)).alias("plays"), F.sum("ms_played").alias("ms")))
    located = per_user.join(accounts.select("user_id", "country"), "user_id")
    return (located.groupBy("country", "month")
                   .agg(F.sum("plays").alias("plays"),
                        F.count(F.lit(1)).alias("listeners"),
                        F.coalesce(F.sum("ms"), F.lit(0)).cast("bigint").alias("ms_played")))


def listener_stats(plays: DataFrame) -> DataFrame:
    """Per user over the whole history: plays, distinct tracks, time, first and last play."""
    return (distinct_plays(plays, "user_id", "track_id", "played_at", "ms_played")
            .groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("plays"),
                 F.countDistinct("track_id").alias("tracks"),
                 _ms_sum().alias("ms_played"),
                 F.min("played_at").alias("first_played_at"),
                 F.max("played_at").alias("last_played_at")))


def track_play_totals(plays: DataFrame, tracks: DataFrame, as_of: datetime = S.AS_OF,
                      days: int = S.MEDIUM_TERM_DAYS) -> DataFrame:
    """Per catalog track in the window: plays, listeners and time, aggregated before the catalog join."""
    per_track = (distinct_plays(plays.where(window_filter(as_of, days)),
                                "user_id", "track_id", "ms_played")
                 .groupBy("track_id")
                 .agg(F.count(F.lit(1)).alias("plays"),
                      F.countDistinct("user_id").alias("listeners"),
                      _ms_sum().alias("ms_played")))
    return per_track.join(tracks.select("track_id", "title"), "track_id").select(
        "track_id", "title", "plays", "listeners", "ms_played")


def global_top_tracks(plays: DataFrame, n: int = 50, as_of: datetime = S.AS_OF,
                      days: int = S.MEDIUM_TERM_DAYS) -> DataFrame:
    """The ``n`` most played tracks in the window; a top-k report."""
    counts = (plays.where(window_filter(as_of, days))
                   .groupBy("track_id").agg(F.countDistinct("play_id").alias("plays")))
    top = counts.orderBy(F.col("plays").desc(), F.col("track_id").asc()).limit(n)
    order = Window.orderBy(F.col("plays").desc(), F.col("track_id").asc())
    return top.select(F.row_number().over(order).alias("rank"), "track_id", "plays")


def catalog_missing_plays(plays: DataFrame, tracks: DataFrame) -> DataFrame:
    """Per user, distinct plays with no track id and with an id missing from the catalog.

    Plays are counted per (user, track) before the catalog join, so the join
    sees one row per pair instead of one per play, however popular a track is.
    Plays without a track id join on a key of their own user, which matches no
    track, so that they do not all meet in one task.
    """
    per_pair = (distinct_plays(plays, "user_id", "track_id")
                .groupBy("user_id", "track_id").agg(F.count(F.lit(1)).alias("n")))
    known = tracks.select(F.col("track_id").cast("string").alias("_key"), F.lit(True).alias("_known"))
    key = F.coalesce(F.col("track_id").cast("string"), F.concat(F.lit("user "), "user_id"))
    flagged = per_pair.withColumn("_key", key).join(known, "_key", "left")
    local = F.col("track_id").isNull()
    unknown = F.col("track_id").isNotNull() & F.col("_known").isNull()
    return (flagged.where(local | unknown)
                   .groupBy("user_id")
                   .agg(F.coalesce(F.sum(F.when(local, F.col("n"))), F.lit(0)).cast("bigint").alias("local_plays"),
                        F.coalesce(F.sum(F.when(unknown, F.col("n"))), F.lit(0)).cast("bigint").alias("unknown_plays")))


def weekly_retention(plays: DataFrame) -> DataFrame:
    """Listeners active in each week after the week of their first play.

    Plays collapse to distinct (user, week) pairs first, so even a user with a
    third of all plays contributes one row per active week.
    """
    active = plays.select("user_id", C.utc_week("played_at").alias("week")).distinct()
    cohorts = active.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_users"))
    return (active.join(cohorts, "user_id")
                  .groupBy("cohort_week",
                           (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"))
                  .agg(F.count(F.lit(1)).alias("active_users"))
                  .join(sizes, "cohort_week")
                  .select("cohort_week", "week_offset", "active_users", "cohort_users",
                          (F.col("active_users") / F.col("cohort_users")).alias("retention")))


def last_activity(accounts: DataFrame, logins: DataFrame, plays: DataFrame,
                  audited_requests: DataFrame) -> DataFrame:
    """Per stored account: last sign-in, last play and last authenticated request."""
    last_login = (logins.where(F.col("provider_id").isNotNull())
                        .groupBy("provider_id").agg(F.max("login_at").alias("last_login_at")))
    last_play = plays.groupBy("user_id").agg(F.max("played_at").alias("last_played_at"))
    last_request = (audited_requests.where(F.col("outcome") == S.OK)
                                    .groupBy("user_id").agg(F.max("request_at").alias("last_request_at")))
    return (accounts.select("user_id", "provider_id")
                    .join(last_login, "provider_id", "left")
                    .join(last_play, "user_id", "left")
                    .join(last_request, "user_id", "left")
                    .select("user_id", "last_login_at", "last_played_at", "last_request_at"))
