"""Ranking each user's tracks and answering top-track page requests.

A ranking counts distinct plays per (user, track) inside ``[as_of - window,
as_of)`` and numbers each user's tracks by count descending, then track id.
The time filter compares ``played_at`` with literals, so it reaches the
Parquet scan. Counting distinct play ids groups by (user, track, play id)
first, which spreads even a user with a third of all plays over many tasks;
the per-user window then sees one row per distinct track, bounded by the
catalog.

Page requests are answered by expanding each request into the ranks it asks
for (never more than the user's ranking holds) and joining on (user, rank),
so no request is ever paired with a user's whole ranking.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earshot import settings as S
from earshot.functions import columns as C


def window_filter(as_of: datetime, days: int):
    """Plays with a track inside ``[as_of - days, as_of)``, written so it reaches the scan."""
    start = C.ts_literal(as_of - timedelta(days=days))
    return (F.col("track_id").isNotNull() & (F.col("played_at") >= start)
            & (F.col("played_at") < C.ts_literal(as_of)))


def rank_tracks(plays: DataFrame, as_of: datetime = S.AS_OF,
                days: int = S.MEDIUM_TERM_DAYS, max_rank: int | None = None) -> DataFrame:
    """user_id, track_id, play_count, rank over one time window.

    ``max_rank`` keeps only the first ranks; with a literal bound Spark applies
    it per task before the window shuffle (a group limit).
    """
    counts = (plays.where(window_filter(as_of, days))
                   .groupBy("user_id", "track_id")
                   .agg(F.countDistinct("play_id").alias("play_count")))
    order = Window.partitionBy("user_id").orderBy(F.col("play_count").desc(), F.col("track_id").asc())
    ranked = counts.withColumn("rank", F.row_number().over(order))
    if max_rank is not None:
        ranked = ranked.where(F.col("rank") <= max_rank)
    return ranked


def rank_tracks_by_range(plays: DataFrame, as_of: datetime = S.AS_OF,
                         ranges: dict[str, int] | None = None) -> DataFrame:
    """time_range, user_id, track_id, play_count, rank for several windows at once.

    One scan over the longest window: plays are collapsed to distinct
    (user, track, play) first, counted per range with conditional counts, and
    unpivoted to one row per range with a play.
    """
    ranges = ranges or S.TIME_RANGES
    longest = max(ranges.values())
    distinct = (plays.where(window_filter(as_of, longest))
                     .groupBy("user_id", "track_id", "play_id")
                     .agg(F.min("played_at").alias("played_at")))
    counts = distinct.groupBy("user_id", "track_id").agg(*[
        F.count(F.when(F.col("played_at") >= C.ts_literal(as_of - timedelta(days=d)), 1)).alias(name)
        for name, d in ranges.items()])
    stacked = counts.select("user_id", "track_id", F.explode(F.array(*[
        F.struct(F.lit(name).alias("time_range"), F.col(name).alias("play_count"))
        for name in ranges])).alias("r"))
    per_range = (stacked.select(F.col("r.time_range").alias("time_range"), "user_id", "track_id",
                                F.col("r.play_count").alias("play_count"))
                        .where(F.col("play_count") > 0))
    order = (Window.partitionBy("time_range", "user_id")
                   .orderBy(F.col("play_count").desc(), F.col("track_id").asc()))
    return per_range.withColumn("rank", F.row_number().over(order))


def page(ranked: DataFrame, limit: int = S.DEFAULT_PAGE_LIMIT,
         offset: int = S.DEFAULT_PAGE_OFFSET) -> DataFrame:
    """The same page of every user's ranking: offset < rank <= offset + limit."""
    return ranked.where((F.col("rank") > offset) & (F.col("rank") <= offset + limit))


def answer_page_requests(requests: DataFrame, ranked: DataFrame) -> DataFrame:
    """One row per (request, rank) inside the request's page.

    ``requests`` needs request_id, user_id, page_limit and page_offset.
    """
    sizes = ranked.groupBy("user_id").agg(F.max("rank").alias("_ranks"))
    last = F.least(F.col("page_offset").cast("bigint") + F.col("page_limit").cast("bigint"),
                   F.col("_ranks").cast("bigint"))
    wanted = (requests.join(sizes, "user_id")
                      .where(last > F.col("page_offset"))
                      .select("request_id", "user_id",
                              F.explode(F.sequence((F.col("page_offset") + 1).cast("int"),
                                                   last.cast("int"))).alias("rank")))
    return wanted.join(ranked, ["user_id", "rank"]).select(
        "request_id", "user_id", "rank", "track_id", "play_count")
