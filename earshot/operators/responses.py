"""Raw provider responses: archive flags, error rates and top-track pages.

Bodies keep their text; reads go through a VARIANT parsed once per row, so
no schema is imposed on bodies of any shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earshot.functions import json as J

TOP_TRACKS_ENDPOINT = "/me/top/tracks"


def error_rates(responses: DataFrame) -> DataFrame:
    """Per endpoint and status: responses, malformed bodies and share of the endpoint."""
    flagged = responses.select("endpoint", "status",
                               (F.col("body").isNotNull() & ~J.is_json_value("body")).alias("bad"))
    counts = (flagged.groupBy("endpoint", "status")
                     .agg(F.count(F.lit(1)).alias("responses"),
                          F.count(F.when(F.col("bad"), 1)).alias("malformed")))
    per_endpoint = Window.partitionBy("endpoint")
    return counts.withColumn("share", F.col("responses") / F.sum("responses").over(per_endpoint))


def top_track_items(responses: DataFrame) -> DataFrame:
    """One row per listed track of each readable top-track page (status 200).

    The position is null where the page's offset puts it beyond an INT.
    """
    return _listed_tracks(responses).select("response_id", "user_id", "position", "track_id", "name", "artist_names")


def listed_tracks(responses: DataFrame) -> DataFrame:
    """``top_track_items`` plus ``requested_at``, ``place`` (in the page, from 0) and ``duration_ms``.

    The duration is null unless the page gives an integer that fits an INT.
    """
    return _listed_tracks(responses, "requested_at")


def _listed_tracks(responses: DataFrame, *carried: str) -> DataFrame:
    """The listed tracks with the columns ``carried`` of their response."""
    pages = (responses.where((F.col("endpoint") == TOP_TRACKS_ENDPOINT) & (F.col("status") == 200))
                      .select("response_id", "user_id", *carried, J.parse_json_object("body").alias("v"))
                      .select("response_id", "user_id", *carried,
                              F.try_variant_get("v", "$.items", "array<variant>").alias("items"),
                              F.try_variant_get("v", "$.offset", "variant").alias("offset_v"))
                      .where(F.col("items").isNotNull()))
    offset = F.coalesce(F.when(J.variant_type(F.col("offset_v")) == "BIGINT",
                               F.try_variant_get("offset_v", "$", "bigint")), F.lit(0))
    items = pages.select("response_id", "user_id", *carried, offset.alias("_offset"),
                         F.posexplode("items").alias("_idx", "item"))
    id_v = F.try_variant_get("item", "$.id", "variant")
    id_kind = J.variant_type(id_v)
    id_text = F.try_variant_get(id_v, "$", "string")
    track_id = (F.when(id_kind == "BIGINT", F.try_variant_get(id_v, "$", "bigint"))
                 .when((id_kind == "STRING") & id_text.rlike(r"\A[0-9]+\z"), id_text.try_cast("bigint")))
    artists = F.try_variant_get("item", "$.artists", "array<variant>")
    artist_names = F.coalesce(
        F.transform(artists, lambda a: F.try_variant_get(a, "$.name", "string")),
        F.array().cast("array<string>"))
    duration = F.try_variant_get("item", "$.duration_ms", "variant")
    return items.select(
        "response_id", "user_id", *carried, F.col("_idx").alias("place"),
        F.when(J.variant_type(duration) == "BIGINT", F.try_variant_get(duration, "$", "int")).alias("duration_ms"),
        F.try_add("_offset", F.col("_idx") + 1).try_cast("int").alias("position"),
        track_id.alias("track_id"),
        F.try_variant_get("item", "$.name", "string").alias("name"),
        artist_names.alias("artist_names"))


def ranking_overlap(items: DataFrame, responses: DataFrame, ranked: DataFrame) -> DataFrame:
    """Each user's latest provider page compared with the local ranking."""
    with_ids = items.where(F.col("track_id").isNotNull())
    per_response = (with_ids.groupBy("response_id", "user_id")
                            .agg(F.count(F.lit(1)).alias("items"),
                                 F.collect_set("track_id").alias("provider_set")))
    timed = per_response.join(responses.select("response_id", "requested_at"), "response_id")
    latest = (timed.groupBy("user_id")
                   .agg(F.max(F.struct("requested_at", "response_id", "items", "provider_set")).alias("r"))
                   .select("user_id", F.col("r.response_id").alias("response_id"),
                           F.col("r.items").alias("items"), F.col("r.provider_set").alias("provider_set")))
    exploded = latest.select("user_id", "items", F.explode("provider_set").alias("track_id"))
    local = ranked.select("user_id", "track_id", "rank")
    matched = (exploded.join(local, ["user_id", "track_id"], "left")
                       .groupBy("user_id")
                       .agg(F.count(F.when(F.col("rank") <= F.col("items"), 1)).alias("shared")))
    return (latest.join(matched, "user_id")
                  .select("user_id", "response_id", F.col("items").cast("int").alias("items"),
                          F.col("shared").cast("int").alias("shared"),
                          (F.col("shared") / F.size("provider_set")).alias("overlap")))

