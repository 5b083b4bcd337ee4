"""Queries over the listening history and the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.operators import listening as L
from earshot.operators import ranking
from earshot.operators import recommend as rec
from earshot.operators import sketches
from earshot.plans import inputs
from earshot.plans.accounts import PARSED_LOGINS_CTE
from earshot.plans.requests import AUDITED_REQUESTS_CTE
from earshot.session import new_run_dir
from earshot.sources.store import VersionedTable
from earshot.sources.tables import PLAYS


def clean_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the listening history with one row per play and returns it read back."""
    table = VersionedTable(spark, new_run_dir(spark, "clean_plays"), PLAYS)
    version = table.write(L.distinct_plays(inputs.plays(spark, data_dir)))
    return table.read(version)


def rank_top_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's medium-term track ranking."""
    return ranking.rank_tracks(inputs.plays(spark, data_dir)).select(
        "user_id", "track_id", "play_count", "rank")


def page_top_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default page (ten tracks) of every user's ranking."""
    ranked = ranking.rank_tracks(inputs.plays(spark, data_dir), max_rank=10)
    return ranking.page(ranked).select("user_id", "rank", "track_id", "play_count")


def top_tracks_by_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's ranking over the short, medium and long ranges."""
    return ranking.rank_tracks_by_range(inputs.plays(spark, data_dir)).select(
        "time_range", "user_id", "track_id", "play_count", "rank")


def registered_user_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default page of each stored account's ranking, with its display name."""
    top = ranking.page(ranking.rank_tracks(inputs.plays(spark, data_dir), max_rank=10))
    names = inputs.accounts(spark, data_dir).select("user_id", "display_name")
    return top.join(names, "user_id").select("user_id", "display_name", "rank", "track_id", "play_count")


def top_tracks_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default page of every ranking with catalog titles and artists."""
    top = ranking.page(ranking.rank_tracks(inputs.plays(spark, data_dir), max_rank=10))
    catalog = inputs.tracks(spark, data_dir).select("track_id", "title", "artists")
    return top.join(catalog, "track_id", "left").select(
        "user_id", "rank", "track_id", "play_count", "title", "artists")


def daily_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays, listeners and listening time per UTC day."""
    return L.daily_listeners(inputs.plays(spark, data_dir))


def plays_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays, listeners and listening time per weekday and hour."""
    return L.plays_by_hour(inputs.plays(spark, data_dir))


def plays_by_country_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays, listeners and listening time per account country and month."""
    return L.plays_by_country_month(inputs.plays(spark, data_dir), inputs.accounts(spark, data_dir))


def listener_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's whole listening history in one row."""
    return L.listener_stats(inputs.plays(spark, data_dir))


def track_play_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each catalog track's plays, listeners and time in the medium-term window."""
    return L.track_play_totals(inputs.plays(spark, data_dir), inputs.tracks(spark, data_dir))


def global_top_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty most played tracks of the medium-term window."""
    return L.global_top_tracks(inputs.plays(spark, data_dir))


def catalog_missing_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, plays without a track id and plays of tracks missing from the catalog."""
    return L.catalog_missing_plays(inputs.plays(spark, data_dir), inputs.tracks(spark, data_dir))


def account_last_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored account, its last sign-in, last play and last authenticated request."""
    return L.last_activity(inputs.accounts(spark, data_dir), inputs.parsed_logins(spark, data_dir),
                           inputs.plays(spark, data_dir), inputs.audited_requests(spark, data_dir))


def orphan_user_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source table, rows whose user_id names no account (copies counted)."""
    known = inputs.accounts(spark, data_dir).select("user_id")
    parts = []
    for source, df in (("plays", inputs.plays(spark, data_dir)),
                       ("auth_sessions", inputs.sessions(spark, data_dir)),
                       ("provider_responses", inputs.responses(spark, data_dir)),
                       ("token_grants", inputs.token_grants(spark, data_dir))):
        counts = df.groupBy("user_id").agg(F.count(F.lit(1)).alias("row_count"))
        parts.append(counts.join(known, "user_id", "left_anti")
                           .select(F.lit(source).alias("source"), "user_id", "row_count"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each first-listening week's cohort still listening k weeks later."""
    return L.weekly_retention(inputs.plays(spark, data_dir))


def recommend_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten unheard catalog tracks per user, the most listened-to first."""
    return rec.recommend(inputs.plays(spark, data_dir), inputs.tracks(spark, data_dir),
                         inputs.accounts(spark, data_dir))


# -- approximate reports ----------------------------------------------------
def approx_distinct_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct listeners per track over the whole history."""
    return sketches.approx_distinct_listeners(inputs.plays(spark, data_dir))


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct listeners per UTC day."""
    return sketches.approx_daily_active_users(inputs.plays(spark, data_dir))


def approx_top_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred most played tracks by sketch estimate of distinct plays."""
    return sketches.approx_top_tracks(inputs.plays(spark, data_dir))


def approx_ms_played_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's approximate median and 90th-percentile play length."""
    return sketches.approx_ms_played_quantiles(inputs.plays(spark, data_dir))


def landing_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day, how late sign-in callbacks land: count, p50, p99 and maximum."""
    return sketches.lag_quantiles_by_day(inputs.landing_lags(spark, data_dir))


# ---------------------------------------------------------------------------
# The same results in DuckDB SQL, over the tables registered as views by name;
# the tests compare each query with its SQL.
# ---------------------------------------------------------------------------
DISTINCT_PLAYS_CTE = "dp AS (SELECT DISTINCT ON (play_id) * FROM plays)"

MEDIUM_TERM_COUNTS_CTE = """
counts AS (
  SELECT user_id, track_id, count(DISTINCT play_id) AS play_count
  FROM plays
  WHERE track_id IS NOT NULL
    AND played_at >= TIMESTAMPTZ '2025-07-01 00:00:00+00' - INTERVAL 180 DAY
    AND played_at < TIMESTAMPTZ '2025-07-01 00:00:00+00'
  GROUP BY user_id, track_id),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY play_count DESC, track_id) AS INTEGER) AS rank
  FROM counts)
"""

CLEAN_PLAYS_SQL = f"""
WITH {DISTINCT_PLAYS_CTE}
SELECT play_id, user_id, track_id, played_at, ms_played, ingested_at FROM dp
"""

RANK_TOP_TRACKS_SQL = f"""
WITH {MEDIUM_TERM_COUNTS_CTE}
SELECT user_id, track_id, play_count, rank FROM ranked
"""

PAGE_TOP_TRACKS_SQL = f"""
WITH {MEDIUM_TERM_COUNTS_CTE}
SELECT user_id, rank, track_id, play_count FROM ranked WHERE rank <= 10
"""

TOP_TRACKS_BY_RANGE_SQL = """
WITH ranges(time_range, days) AS (VALUES ('short_term', 28), ('medium_term', 180), ('long_term', 365)),
counts AS (
  SELECT r.time_range, p.user_id, p.track_id, count(DISTINCT p.play_id) AS play_count
  FROM plays p JOIN ranges r
    ON p.played_at >= TIMESTAMPTZ '2025-07-01 00:00:00+00' - to_days(r.days)
   AND p.played_at < TIMESTAMPTZ '2025-07-01 00:00:00+00'
  WHERE p.track_id IS NOT NULL
  GROUP BY ALL)
SELECT time_range, user_id, track_id, play_count,
       CAST(row_number() OVER (PARTITION BY time_range, user_id ORDER BY play_count DESC, track_id) AS INTEGER) AS rank
FROM counts
"""

REGISTERED_USER_TOP10_SQL = f"""
WITH {MEDIUM_TERM_COUNTS_CTE}
SELECT r.user_id, a.display_name, r.rank, r.track_id, r.play_count
FROM ranked r JOIN accounts a USING (user_id) WHERE r.rank <= 10
"""

TOP_TRACKS_TITLES_SQL = f"""
WITH {MEDIUM_TERM_COUNTS_CTE}
SELECT r.user_id, r.rank, r.track_id, r.play_count, t.title, t.artists
FROM ranked r LEFT JOIN tracks t USING (track_id) WHERE r.rank <= 10
"""

DAILY_LISTENERS_SQL = f"""
WITH {DISTINCT_PLAYS_CTE}
SELECT CAST(timezone('UTC', played_at) AS DATE) AS day, count(*) AS plays,
       count(DISTINCT user_id) AS listeners, coalesce(sum(ms_played), 0) AS ms_played
FROM dp GROUP BY 1
"""

PLAYS_BY_HOUR_SQL = f"""
WITH {DISTINCT_PLAYS_CTE}
SELECT CAST(isodow(timezone('UTC', played_at)) AS INTEGER) AS weekday,
       CAST(hour(timezone('UTC', played_at)) AS INTEGER) AS hour,
       count(*) AS plays, count(DISTINCT user_id) AS listeners, coalesce(sum(ms_played), 0) AS ms_played
FROM dp GROUP BY 1, 2
"""

PLAYS_BY_COUNTRY_MONTH_SQL = f"""
WITH {DISTINCT_PLAYS_CTE}
SELECT a.country, CAST(date_trunc('month', timezone('UTC', p.played_at)) AS DATE) AS month,
       count(*) AS plays, count(DISTINCT p.user_id) AS listeners,
       coalesce(sum(p.ms_played), 0) AS ms_played
FROM dp p JOIN accounts a USING (user_id) GROUP BY 1, 2
"""

LISTENER_STATS_SQL = f"""
WITH {DISTINCT_PLAYS_CTE}
SELECT user_id, count(*) AS plays, count(DISTINCT track_id) AS tracks,
       coalesce(sum(ms_played), 0) AS ms_played, min(played_at) AS first_played_at,
       max(played_at) AS last_played_at
FROM dp GROUP BY user_id
"""

TRACK_PLAY_TOTALS_SQL = f"""
WITH {DISTINCT_PLAYS_CTE}
SELECT p.track_id, t.title, count(*) AS plays, count(DISTINCT p.user_id) AS listeners,
       coalesce(sum(p.ms_played), 0) AS ms_played
FROM dp p JOIN tracks t USING (track_id)
WHERE p.played_at >= TIMESTAMPTZ '2025-07-01 00:00:00+00' - INTERVAL 180 DAY
  AND p.played_at < TIMESTAMPTZ '2025-07-01 00:00:00+00'
GROUP BY p.track_id, t.title
"""

GLOBAL_TOP_TRACKS_SQL = """
WITH counts AS (
  SELECT track_id, count(DISTINCT play_id) AS plays FROM plays
  WHERE track_id IS NOT NULL
    AND played_at >= TIMESTAMPTZ '2025-07-01 00:00:00+00' - INTERVAL 180 DAY
    AND played_at < TIMESTAMPTZ '2025-07-01 00:00:00+00'
  GROUP BY track_id)
SELECT CAST(row_number() OVER (ORDER BY plays DESC, track_id) AS INTEGER) AS rank, track_id, plays
FROM counts ORDER BY plays DESC, track_id LIMIT 50
"""

CATALOG_MISSING_PLAYS_SQL = f"""
WITH {DISTINCT_PLAYS_CTE}
SELECT p.user_id,
       count(*) FILTER (WHERE p.track_id IS NULL) AS local_plays,
       count(*) FILTER (WHERE p.track_id IS NOT NULL AND t.track_id IS NULL) AS unknown_plays
FROM dp p LEFT JOIN tracks t USING (track_id)
WHERE p.track_id IS NULL OR t.track_id IS NULL
GROUP BY p.user_id
"""

ORPHAN_USER_ROWS_SQL = """
SELECT source, user_id, count(*) AS row_count FROM (
  SELECT 'plays' AS source, user_id FROM plays
  UNION ALL SELECT 'auth_sessions', user_id FROM auth_sessions
  UNION ALL SELECT 'provider_responses', user_id FROM provider_responses
  UNION ALL SELECT 'token_grants', user_id FROM token_grants) u
WHERE user_id NOT IN (SELECT user_id FROM accounts)
GROUP BY source, user_id
"""

ACCOUNT_LAST_ACTIVITY_SQL = f"""
WITH {PARSED_LOGINS_CTE}, {AUDITED_REQUESTS_CTE},
last_login AS (
  SELECT provider_id, max(login_at) AS last_login_at FROM checked
  WHERE provider_id IS NOT NULL GROUP BY provider_id),
last_play AS (SELECT user_id, max(played_at) AS last_played_at FROM plays GROUP BY user_id),
last_request AS (
  SELECT user_id, max(request_at) AS last_request_at FROM audit WHERE outcome = 'ok' GROUP BY user_id)
SELECT a.user_id, l.last_login_at, p.last_played_at, r.last_request_at
FROM accounts a
LEFT JOIN last_login l ON l.provider_id = a.provider_id
LEFT JOIN last_play p ON p.user_id = a.user_id
LEFT JOIN last_request r ON r.user_id = a.user_id
"""

WEEKLY_RETENTION_SQL = """
WITH active AS (
  SELECT DISTINCT user_id,
         CAST(date_trunc('week', timezone('UTC', played_at)) AS DATE) AS week
  FROM plays),
cohorts AS (SELECT user_id, min(week) AS cohort_week FROM active GROUP BY user_id),
sizes AS (SELECT cohort_week, count(*) AS cohort_users FROM cohorts GROUP BY cohort_week),
counts AS (
  SELECT c.cohort_week, CAST((a.week - c.cohort_week) / 7 AS INTEGER) AS week_offset,
         count(*) AS active_users
  FROM active a JOIN cohorts c USING (user_id)
  GROUP BY 1, 2)
SELECT k.cohort_week, k.week_offset, k.active_users, s.cohort_users,
       k.active_users / s.cohort_users AS retention
FROM counts k JOIN sizes s USING (cohort_week)
"""
