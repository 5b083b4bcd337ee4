"""Recommending unheard tracks from collective listening.

Tracks are ordered by their distinct listeners over the medium-term window
(then by track id); each user is recommended the first ``top`` catalog tracks
of that order they have never played. Every user with a play or an account
gets recommendations, so new accounts do too.

The result is exact without a candidate cap: a user's ``top`` unheard tracks
lie within the first ``top + h`` places of the order, where ``h`` is the
number of distinct tracks the user has heard. Each user is expanded into
exactly those places and joined to the order on the place number, so the
work is ``top`` rows per user plus one per distinct (user, track) pair heard,
never pairs within a group. As every user wants the first places, the order is
held in ``SPREAD`` copies, each for a part of the users. A user with a third of
all plays still adds only one row per distinct track.

On held-out data (the last 60 days of plays hidden) this order found a future
play for more users than item-to-item co-listening or per-country
popularity did.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earshot import settings as S
from earshot.operators.ordering import number_in_order
from earshot.operators.ranking import window_filter

SPREAD = 32


def listener_order(plays: DataFrame, tracks: DataFrame, as_of: datetime = S.AS_OF,
                   days: int = S.MEDIUM_TERM_DAYS) -> DataFrame:
    """place, track_id, score (distinct listeners), title for catalog tracks played in the window."""
    listeners = (plays.where(window_filter(as_of, days))
                      .select("user_id", "track_id").distinct()
                      .groupBy("track_id").agg(F.count(F.lit(1)).alias("score")))
    catalog = listeners.join(tracks.select("track_id", "title"), "track_id")
    return number_in_order(catalog, F.col("score").desc(), F.col("track_id").asc())


def recommend(plays: DataFrame, tracks: DataFrame, accounts: DataFrame, top: int = 10,
              as_of: datetime = S.AS_OF, days: int = S.MEDIUM_TERM_DAYS) -> DataFrame:
    """user_id, rank, track_id, score, title: each user's ``top`` unheard tracks by listeners."""
    ordered = listener_order(plays, tracks, as_of, days)
    heard = plays.where(F.col("track_id").isNotNull()).select("user_id", "track_id").distinct()
    users = (plays.select("user_id").union(accounts.select("user_id")).distinct()
                  .join(heard.groupBy("user_id").agg(F.count(F.lit(1)).alias("heard")), "user_id", "left"))
    # Places past the end of the order find no track in the join below.
    need = F.lit(top).cast("long") + F.coalesce(F.col("heard"), F.lit(0)).cast("long")
    wanted = users.select("user_id", F.explode(F.sequence(F.lit(1).cast("long"), need)).alias("place"))
    wanted = wanted.withColumn("copy", F.pmod(F.xxhash64("user_id"), F.lit(SPREAD)).cast("int"))
    copies = ordered.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    best = Window.partitionBy("user_id").orderBy(F.col("place").asc())
    return (wanted.join(copies, ["place", "copy"])
                  .join(heard, ["user_id", "track_id"], "left_anti")
                  .withColumn("rank", F.row_number().over(best))
                  .where(F.col("rank") <= top)
                  .select("user_id", F.col("rank").cast("int").alias("rank"), "track_id",
                          F.col("score").cast("bigint").alias("score"), "title"))
