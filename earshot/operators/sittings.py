"""Listening history cut into sittings, and summed up by month.

A sitting goes on while the next play starts soon enough after the one before.
To find them, each user's history is first cut by the UTC day, so that one user with
a large part of all plays is many groups. Only sittings that come as near to midnight
as the longest pause can go on in a neighbouring day; they are few, and are joined in
order of time.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earshot.functions import columns as C
from earshot.operators.listening import distinct_plays

LONGEST_PAUSE = timedelta(minutes=30)


def _micros(pause: timedelta) -> int:
    return int(pause.total_seconds() * 1_000_000)


def _starts_anew(start: Column, previous: Column, pause: timedelta) -> Column:
    """1 where nothing came before ``start`` or the pause was longer than ``pause``, else 0."""
    return F.when(F.unix_micros(start) - F.unix_micros(previous) <= _micros(pause), 0).otherwise(1)


def _is_near_midnight(start: str, end: str, pause: timedelta) -> Column:
    """Whether plays of the day before or after can be within ``pause``; false without times."""
    before, after = C.micros_of_day(start), _micros(timedelta(days=1)) - C.micros_of_day(end)
    return F.coalesce((before <= _micros(pause)) | (after <= _micros(pause)), F.lit(False))


def listening_sittings(plays: DataFrame, pause: timedelta = LONGEST_PAUSE) -> DataFrame:
    """user_id, started_at, ended_at, plays, tracks and ms_played of every sitting."""
    in_order = Window.partitionBy("user_id", "day").orderBy("played_at", "play_id")
    # Copies have the same user and day, so one shuffle serves to collapse them and to cut the histories.
    by_day = plays.withColumn("day", C.utc_day("played_at")).repartition("user_id", "day")
    numbered = (distinct_plays(by_day, "user_id", "day", "track_id", "played_at", "ms_played")
                .withColumn("anew", _starts_anew(F.col("played_at"), F.lag("played_at").over(in_order), pause))
                .withColumn("part", F.sum("anew").over(in_order)))
    parts = (numbered.groupBy("user_id", "day", "part")
             .agg(F.min("played_at").alias("started_at"), F.max("played_at").alias("ended_at"),
                  F.count(F.lit(1)).alias("plays"), F.collect_set("track_id").alias("heard"),
                  F.coalesce(F.sum("ms_played"), F.lit(0)).alias("ms_played"))
             .withColumn("open", _is_near_midnight("started_at", "ended_at", pause)))
    whole = parts.where(~F.col("open")).select(
        "user_id", "started_at", "ended_at", "plays", F.size("heard").cast("bigint").alias("tracks"), "ms_played")
    by_user = Window.partitionBy("user_id").orderBy("started_at")
    joined = (parts.where("open")
              .withColumn("anew", _starts_anew(F.col("started_at"), F.lag("ended_at").over(by_user), pause))
              .withColumn("sitting", F.sum("anew").over(by_user))
              .groupBy("user_id", "sitting")
              .agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
                   F.sum("plays").alias("plays"),
                   F.size(F.array_distinct(F.flatten(F.collect_list("heard")))).cast("bigint").alias("tracks"),
                   F.sum("ms_played").alias("ms_played")))
    return whole.unionByName(joined.drop("sitting"))


def listening_recap(plays: DataFrame, tracks: DataFrame) -> DataFrame:
    """One row per user and UTC month: plays, time, top track, top artist and artists heard for the first time.

    Plays are counted per user, month and track where they meet the catalog, and
    then go to their user with all artists of the track. There they count once
    without an artist, for the totals, and once for each artist. Ties go to the
    lowest track id and the first name.
    """
    dated = plays.select("play_id", "user_id", "track_id", C.utc_month("played_at").alias("month"), "ms_played")
    monthly = (distinct_plays(dated.repartition("track_id"), "user_id", "track_id", "month", "ms_played")
               .groupBy("user_id", "month", "track_id").agg(F.count(F.lit(1)).alias("plays"), F.sum("ms_played").alias("ms_played")))
    names = tracks.select("track_id", F.array_distinct(F.array_compact("artists")).alias("artists"))
    no_track, no_artist = F.lit(None).cast("bigint").alias("track_id"), F.lit(None).cast("string").alias("artist")
    counted = F.concat(F.array(F.struct("track_id", no_artist)), F.coalesce(
        F.transform("artists", lambda name: F.struct(no_track, name.alias("artist"))), F.array()))
    counts = (monthly.join(names, "track_id", "left").select("user_id", "month", "plays", "ms_played", "track_id", "artists")
              .repartition("user_id").select("user_id", "month", "plays", "ms_played", F.inline(counted))
              .groupBy("user_id", "month", "track_id", "artist").agg(F.sum("plays").alias("plays"), F.sum("ms_played").alias("ms_played"))
              .withColumn("first_month", F.min("month").over(Window.partitionBy("user_id", "artist"))))
    total, by_artist = F.col("artist").isNull(), F.col("artist").isNotNull()
    return counts.groupBy("user_id", "month").agg(
        F.sum(F.when(total, F.col("plays"))).alias("plays"),
        F.coalesce(F.sum(F.when(total, F.col("ms_played"))), F.lit(0)).alias("ms_played"),
        F.min(F.when(F.col("track_id").isNotNull(), F.struct(-F.col("plays"), "track_id")))["track_id"].alias("top_track_id"),
        F.min(F.when(by_artist, F.struct(-F.col("plays"), "artist")))["artist"].alias("top_artist"),
        F.count_if(by_artist & (F.col("month") == F.col("first_month"))).alias("new_artists"))
