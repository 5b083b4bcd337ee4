"""Keeping the track catalog current with what the provider lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CATALOG_COLUMNS = ("track_id", "title", "artists", "album", "duration_ms", "explicit")


def refresh_catalog(tracks: DataFrame, listings: DataFrame) -> DataFrame:
    """The next catalog: every track stored or listed, with the details of its newest listing.

    ``listings`` comes from ``responses.listed_tracks``. A field that the newest
    listing leaves out keeps its stored value; older listings are not asked. The
    newest is found by an aggregate that works ahead of the shuffle, however often a
    popular track is listed.
    """
    details = F.struct("requested_at", "response_id", "place", "name", "artist_names", "duration_ms")
    newest = (listings.where("track_id is not null").groupBy("track_id")
                      .agg(F.max_by(details, F.struct("requested_at", "response_id", "place")).alias("listed")))
    return tracks.join(newest, "track_id", "full").select(
        "track_id", F.coalesce("listed.name", "title").alias("title"),
        F.when(F.size("listed.artist_names") > 0, F.col("listed.artist_names")).otherwise(F.col("artists")).alias("artists"),
        "album", F.coalesce("listed.duration_ms", "duration_ms").alias("duration_ms"), "explicit")
