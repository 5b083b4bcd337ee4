"""Queries over the raw provider responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.functions import columns as C
from earshot.operators import payload_shapes, ranking
from earshot.operators import responses as RS
from earshot.operators.catalog import refresh_catalog
from earshot.plans import inputs
from earshot.plans.requests import MEDIUM_TERM_RANKING_CTE
from earshot.session import new_run_dir
from earshot.sources import ingest
from earshot.sources.store import VersionedTable
from earshot.sources.tables import TRACKS

ARCHIVE_COLUMNS = ("response_id", "user_id", "endpoint", "requested_at", "status", "body",
                   "is_malformed", "payload_kind")


def response_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the archive (text body plus a VARIANT payload) and returns its columns."""
    archived = ingest.archive_responses(inputs.responses(spark, data_dir))
    table = VersionedTable(spark, new_run_dir(spark, "response_archive"))
    version = table.write(archived.select(*ARCHIVE_COLUMNS, "payload"))
    return table.read(version).select(*ARCHIVE_COLUMNS)


def response_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses and unreadable bodies per endpoint and status."""
    return RS.error_rates(inputs.responses(spark, data_dir)).select(
        "endpoint", "status", "responses", "malformed", "share")


def top_track_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per track listed in the provider's top-track pages."""
    return RS.top_track_items(inputs.responses(spark, data_dir))


def ranking_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each user's latest provider page agrees with the local ranking."""
    responses = inputs.responses(spark, data_dir)
    items = RS.top_track_items(responses)
    compared = inputs.plays(spark, data_dir).join(items.select("user_id").distinct(), "user_id", "left_semi")
    return RS.ranking_overlap(items, responses, ranking.rank_tracks(compared))


def catalog_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the next catalog, with the details that the provider lists, and returns it."""
    table = VersionedTable(spark, new_run_dir(spark, "catalog_refresh"), TRACKS)
    listings = RS.listed_tracks(inputs.responses(spark, data_dir))
    return table.read(table.write(refresh_catalog(inputs.tracks(spark, data_dir), listings)))


def payload_shape_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields that appear, vanish or change type between days, in sign-in payloads and provider responses."""
    answered = inputs.responses(spark, data_dir).select(
        F.col("endpoint").alias("source"), C.utc_day("requested_at").alias("day"), F.col("body").alias("text"))
    landed = [inputs.raw_login_events(spark, data_dir).select(
        F.lit(name).alias("source"), C.utc_day("login_at").alias("day"), F.col(name).alias("text"))
        for name in ("profile_json", "grant_json")]
    return payload_shapes.shape_changes(
        payload_shapes.daily_shapes(answered.unionByName(landed[0]).unionByName(landed[1])))


# ---------------------------------------------------------------------------
# The same results in DuckDB SQL, over the tables registered as views by name;
# the tests compare each query with its SQL.
# ---------------------------------------------------------------------------
RESPONSE_ARCHIVE_SQL = """
SELECT response_id, user_id, endpoint, requested_at, status, body,
       coalesce(body IS NOT NULL AND NOT json_valid(body), false) AS is_malformed,
       CASE WHEN body IS NULL OR NOT json_valid(body) THEN NULL
            WHEN json_type(body) = 'OBJECT' THEN
              CASE WHEN json_type(body, '$.items') = 'ARRAY' THEN 'items'
                   WHEN json_exists(body, '$.error') THEN 'error'
                   ELSE 'object' END
            ELSE 'other' END AS payload_kind
FROM provider_responses
"""

RESPONSE_ERROR_RATES_SQL = """
WITH counts AS (
  SELECT endpoint, status, count(*) AS responses,
         count(*) FILTER (WHERE body IS NOT NULL AND NOT json_valid(body)) AS malformed
  FROM provider_responses GROUP BY endpoint, status)
SELECT endpoint, status, responses, malformed,
       responses / sum(responses) OVER (PARTITION BY endpoint) AS share
FROM counts
"""

TOP_TRACK_ITEMS_CTE = """
pages AS (
  SELECT response_id, user_id, requested_at, body,
         CASE WHEN json_type(body, '$.offset') IN ('BIGINT', 'UBIGINT')
              THEN CAST(json_extract_string(body, '$.offset') AS BIGINT) ELSE 0 END AS off
  FROM provider_responses
  WHERE endpoint = '/me/top/tracks' AND status = 200 AND json_valid(body)
    AND json_type(body) = 'OBJECT' AND json_type(body, '$.items') = 'ARRAY'),
items AS (
  SELECT response_id, user_id, requested_at, off, unnest(json_extract(body, '$.items[*]')) AS item,
         generate_subscripts(json_extract(body, '$.items[*]'), 1) AS idx
  FROM pages),
track_items AS (
  SELECT response_id, user_id, requested_at, idx, CAST(off + idx AS INTEGER) AS position,
         CASE WHEN json_type(item, '$.duration_ms') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract_string(item, '$.duration_ms') AS INTEGER) END AS duration_ms,
         CASE WHEN json_type(item, '$.id') IN ('BIGINT', 'UBIGINT')
                THEN CAST(json_extract_string(item, '$.id') AS BIGINT)
              WHEN json_type(item, '$.id') = 'VARCHAR'
                   AND regexp_full_match(json_extract_string(item, '$.id'), '[0-9]+')
                THEN TRY_CAST(json_extract_string(item, '$.id') AS BIGINT) END AS track_id,
         json_extract_string(item, '$.name') AS name,
         coalesce(CASE WHEN json_type(item, '$.artists') = 'ARRAY'
                       THEN json_extract_string(item, '$.artists[*].name') END, []) AS artist_names
  FROM items)
"""

TOP_TRACK_ITEMS_SQL = f"""
WITH {TOP_TRACK_ITEMS_CTE}
SELECT response_id, user_id, position, track_id, name, artist_names FROM track_items
"""

RANKING_OVERLAP_SQL = f"""
WITH {TOP_TRACK_ITEMS_CTE}, {MEDIUM_TERM_RANKING_CTE},
with_ids AS (SELECT response_id, user_id, track_id FROM track_items WHERE track_id IS NOT NULL),
per_response AS (
  SELECT w.response_id, w.user_id, p.requested_at, count(*) AS items,
         count(DISTINCT w.track_id) AS distinct_ids
  FROM with_ids w JOIN provider_responses p ON p.response_id = w.response_id
  GROUP BY w.response_id, w.user_id, p.requested_at),
chosen AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY requested_at DESC, response_id DESC) AS rn
    FROM per_response) WHERE rn = 1),
shared AS (
  SELECT c.user_id, count(DISTINCT w.track_id) AS shared
  FROM chosen c
  JOIN with_ids w ON w.response_id = c.response_id
  JOIN ranked r ON r.user_id = c.user_id AND r.track_id = w.track_id AND r.rank <= c.items
  GROUP BY c.user_id)
SELECT c.user_id, c.response_id, CAST(c.items AS INTEGER) AS items,
       CAST(coalesce(s.shared, 0) AS INTEGER) AS shared,
       coalesce(s.shared, 0) / c.distinct_ids AS overlap
FROM chosen c LEFT JOIN shared s ON s.user_id = c.user_id
"""

CATALOG_REFRESH_SQL = f"""
WITH {TOP_TRACK_ITEMS_CTE},
newest AS (
  SELECT * FROM track_items WHERE track_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY requested_at DESC, response_id DESC, idx DESC) = 1)
SELECT coalesce(t.track_id, n.track_id) AS track_id, coalesce(n.name, t.title) AS title,
       CASE WHEN len(n.artist_names) > 0 THEN n.artist_names ELSE t.artists END AS artists, t.album,
       coalesce(n.duration_ms, t.duration_ms) AS duration_ms, t.explicit
FROM tracks t FULL JOIN newest n ON n.track_id = t.track_id
"""
