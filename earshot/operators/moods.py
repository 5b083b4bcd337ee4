"""Moods that users name in the chat, and the music that fits or follows them.

A mood is a point on two scales from 0 to 100, valence and energy. Tracks lie on
the same scales, so a playlist is made of the tracks nearest to the mood. All
users' moods and all tracks share at most 101 * 101 points, so neighbours are
searched per point, in growing circles that are joined by equality.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earshot.functions import columns as C
from earshot.functions.text import folded, words_of
from earshot.operators.listening import distinct_plays
from earshot.session import checkpoint_dir
from earshot.sources.tables import distinct_rows

SCALE = 100
PLAYLIST_TRACKS = 20
FOLLOWING_HOURS = 24


def named_moods(messages: DataFrame, mood_words: DataFrame) -> DataFrame:
    """Every mood word that a user's message names as a whole word: message, user, time, word and its values."""
    said = (distinct_rows(messages, "message_id", ("user_id", "sent_at", "role", "text"))
            .where("role = 'user' and text is not null").drop("role")
            .withColumn("heard", F.explode(words_of(folded(F.col("text"))))).drop("text"))
    words = mood_words.withColumn("heard", folded(F.col("word")))
    return said.join(words, "heard").drop("heard")


def latest_moods(named: DataFrame) -> DataFrame:
    """Each user's mood: the mean of what their last message that names one says, in whole steps."""
    messages = (named.groupBy("user_id", "message_id", "sent_at")
                     .agg(F.array_sort(F.collect_set("word")).alias("moods"),
                          F.round(F.avg("valence")).cast("int").alias("valence"), F.round(F.avg("energy")).cast("int").alias("energy")))
    last = F.max_by(F.struct("sent_at", "moods", "valence", "energy"), F.struct("sent_at", "message_id"))
    return messages.groupBy("user_id").agg(last.alias("last")).select("user_id", "last.*")


def nearest_tracks(points: DataFrame, features: DataFrame, most: int) -> DataFrame:
    """The ``most`` tracks nearest to each point, by the sum of both differences, then track id.

    ``points`` and ``features`` have ``valence`` and ``energy``. Each point looks
    within a radius that doubles until enough tracks lie inside or all scales are covered.
    """
    checkpoint_dir(points.sparkSession)
    # No point needs more than its cell's first tracks.
    first = Window.partitionBy("valence", "energy").orderBy("track_id")
    cells = (features.where("valence is not null and energy is not null")
                     .withColumn("place", F.row_number().over(first)).where(F.col("place") <= most)
                     .select(F.col("valence").alias("near_valence"), F.col("energy").alias("near_energy"), "track_id"))
    waiting, found, radius = points.select("valence", "energy").distinct().checkpoint(), [], 4
    while found == [] or not waiting.isEmpty():
        steps = F.sequence(F.lit(-radius), F.lit(radius))
        reach = F.lit(radius) - F.abs("dv")
        around = (waiting.withColumn("dv", F.explode(steps)).withColumn("de", F.explode(F.sequence(-reach, reach)))
                         .withColumns({"near_valence": F.col("valence") + F.col("dv"), "near_energy": F.col("energy") + F.col("de"),
                                       "distance": F.abs("dv") + F.abs("de")}))
        order = Window.partitionBy("valence", "energy").orderBy("distance", "track_id")
        near = (around.join(cells, ["near_valence", "near_energy"]).withColumn("rank", F.row_number().over(order))
                      .where(F.col("rank") <= most).select("valence", "energy", "rank", "track_id", "distance").checkpoint())
        full = near.groupBy("valence", "energy").count().where(F.col("count") == most)
        if radius >= 2 * SCALE:
            return _union([*found, near])
        found.append(near.join(full, ["valence", "energy"], "left_semi"))
        waiting = waiting.join(full, ["valence", "energy"], "left_anti").checkpoint()
        radius = min(2 * radius, 2 * SCALE)
    return _union(found)


def _union(parts: list[DataFrame]) -> DataFrame:
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return whole


def mood_playlists(messages: DataFrame, mood_words: DataFrame, features: DataFrame, tracks: DataFrame,
                   most: int = PLAYLIST_TRACKS) -> DataFrame:
    """A playlist for every user who has named a mood: the catalog tracks that come nearest to it.

    ``moods`` lists the words of the message that decided. Users who never named
    one have no playlist.
    """
    moods = latest_moods(named_moods(messages, mood_words))
    catalog = features.join(tracks.select("track_id", "title"), "track_id")
    playlists = nearest_tracks(moods, catalog, most)
    return (moods.join(playlists, ["valence", "energy"]).join(tracks.select("track_id", "title"), "track_id")
                 .select("user_id", "sent_at", "moods", "rank", "track_id", "title", "distance"))


def _periods(named: DataFrame, hours: int) -> DataFrame:
    """When each user listens after naming a word: overlapping periods as one, cut by the day."""
    micros = hours * 3_600_000_000
    in_order = Window.partitionBy("user_id", "word").orderBy("start")
    moments = named.select("user_id", "word", F.unix_micros("sent_at").alias("start")).distinct()
    # Periods are equally long, so each ends where the next begins or after its full length.
    ends = F.least(F.col("start") + micros, F.coalesce(F.lead("start").over(in_order), F.col("start") + micros))
    day = 86_400_000_000
    return (moments.withColumn("end", ends)
                   .withColumn("day", F.explode(F.sequence(F.floor(F.col("start") / day), F.floor((F.col("end") - 1) / day)))))


def mood_listening(messages: DataFrame, mood_words: DataFrame, plays: DataFrame, features: DataFrame,
                   hours: int = FOLLOWING_HOURS) -> DataFrame:
    """Per mood word: messages and users naming it, and the plays that follow within ``hours``, with their mean sound."""
    named = named_moods(messages, mood_words).select("message_id", "user_id", "sent_at", "word")
    said = named.groupBy("word").agg(F.count(F.lit(1)).alias("messages"), F.countDistinct("user_id").alias("users"))
    at: Column = F.unix_micros("played_at")
    timed = (distinct_plays(plays, "user_id", "track_id", "played_at")
             .select("user_id", "track_id", at.alias("at"), F.floor(at / 86_400_000_000).alias("day")))
    followed = (timed.join(_periods(named, hours), ["user_id", "day"]).where("at >= start and at < end")
                     .groupBy("word", "track_id").agg(F.count(F.lit(1)).alias("plays"))
                     .join(features, "track_id", "left"))

    def mean(name: str) -> Column:
        weight = F.sum(F.when(F.col(name).isNotNull(), F.col("plays")))
        return (F.sum(F.col(name) * F.col("plays")) / weight).alias(name)

    heard = followed.groupBy("word").agg(F.sum("plays").alias("plays"), mean("valence"), mean("energy"))
    return said.join(heard, "word", "left").select(
        "word", "messages", "users", F.coalesce("plays", F.lit(0)).cast("bigint").alias("plays"), "valence", "energy")
