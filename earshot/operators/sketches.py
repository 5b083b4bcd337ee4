"""Approximate distinct counts, heavy hitters and quantiles.

These reports trade exactness for cost: each group keeps a fixed-size sketch
that tasks build map-side and merge after the shuffle, so the shuffle carries
sketches instead of rows, and no step needs plays collapsed by play id first.

* Distinct counts use HyperLogLog sketches (``hll_sketch_agg``). In their
  sparse modes they count small groups almost exactly; large groups stay
  within a fraction of a percent at the chosen ``lg_k``.
* Play counts per track count distinct play ids with the same sketch, so
  redelivered copies of a play do not inflate them.
* Quantiles use ``percentile_approx`` (a Greenwald-Khanna summary) whose rank
  error is ``1 / accuracy`` of the group size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earshot.functions import columns as C

# log2 of the HLL register count; the relative standard error is about
# 1.04 / sqrt(2 ** lg_k): 0.8% at 14, 0.3% at 17, 0.07% at 21.
LG_K_TRACK = 14
LG_K_DAY = 17
# Play counts must stay within 0.001 of all plays even for a track holding a
# third of them, which needs the finest sketch. Sketches stay in their compact
# list and set modes until a track has about 200,000 plays in one task.
LG_K_PLAYS = 21
QUANTILE_ACCURACY = 10_000


def approx_distinct(col: str, lg_k: int):
    """HLL estimate of the distinct values of ``col``, as a double."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).cast("double")


def approx_distinct_listeners(plays: DataFrame, lg_k: int = LG_K_TRACK) -> DataFrame:
    """Per played track, the estimated number of distinct listeners."""
    return (plays.where(F.col("track_id").isNotNull())
                 .groupBy("track_id").agg(approx_distinct("user_id", lg_k).alias("listeners")))


def approx_daily_active_users(plays: DataFrame, lg_k: int = LG_K_DAY) -> DataFrame:
    """Per UTC day, the estimated number of distinct listeners."""
    return (plays.groupBy(C.utc_day("played_at").alias("day"))
                 .agg(approx_distinct("user_id", lg_k).alias("listeners")))


def approx_top_tracks(plays: DataFrame, n: int = 100, lg_k: int = LG_K_PLAYS) -> DataFrame:
    """The ``n`` tracks with the most distinct plays, by sketch estimate."""
    counts = (plays.where(F.col("track_id").isNotNull())
                   .groupBy("track_id").agg(approx_distinct("play_id", lg_k).alias("plays")))
    top = counts.orderBy(F.col("plays").desc(), F.col("track_id").asc()).limit(n)
    order = Window.orderBy(F.col("plays").desc(), F.col("track_id").asc())
    return top.select(F.row_number().over(order).alias("rank"), "track_id", "plays")


def approx_ms_played_quantiles(plays: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per user: exact count of distinct plays with a length, approximate p50 and p90."""
    distinct = (plays.where(F.col("ms_played").isNotNull())
                     .select("play_id", "user_id", "ms_played").distinct())
    q = F.percentile_approx("ms_played", [0.5, 0.9], accuracy)
    return (distinct.groupBy("user_id")
                    .agg(F.count(F.lit(1)).alias("plays"), q.alias("q"))
                    .select("user_id", "plays", F.col("q")[0].cast("int").alias("p50"),
                            F.col("q")[1].cast("int").alias("p90")))


def lag_quantiles_by_day(lags: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per UTC day of login_at: exact count and maximum, approximate p50 and p99 of lag_ms."""
    q = F.percentile_approx("lag_ms", [0.5, 0.99], accuracy)
    return (lags.groupBy(C.utc_day("login_at").alias("day"))
                .agg(F.count(F.lit(1)).alias("logins"), q.alias("q"), F.max("lag_ms").alias("max_lag"))
                .select("day", "logins", F.col("q")[0].cast("bigint").alias("p50"),
                        F.col("q")[1].cast("bigint").alias("p99"), "max_lag"))
