"""Unheard tracks that sound like a user's favourites.

Tracks lie on two scales of whole numbers from 0 to 100, so the whole catalog has
at most 101 * 101 points. A user with ten favourites takes at most ten tracks from
one point, so the first twenty tracks of a point serve everyone who has heard at
most ten of them; this list is small whatever the catalog's size, and goes to every
task. Only at points of which a user has heard more do they get a list of their own:
of a point with h heard tracks, the first 10 + h hold ten unheard ones if there are as many.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earshot.operators.similarity import heard_tracks

_HEARD, _OWN, _SEED = 0, 1, 2
_FIELDS = ("user_id", "rank", "valence", "energy", "track_id")
_CHOSEN = "user_id string, rank int, seed_track_id long, track_id long, distance long"
# Users are dealt into so many groups, which are chosen for one after the other.
_GROUPS = 512
_FAR = 1 << 40


class _Points:
    """The points of the catalog with their first tracks, in order of track id."""

    def __init__(self, valence: np.ndarray, energy: np.ndarray, tracks: np.ndarray):
        order = np.lexsort((tracks, energy, valence))
        valence, energy, tracks = (values[order].astype(np.int64) for values in (valence, energy, tracks))
        first = np.flatnonzero(np.concatenate([[True], (np.diff(valence) != 0) | (np.diff(energy) != 0)])[:len(tracks)])
        self.valence, self.energy, self.lowest = valence[first], energy[first], tracks[first]
        self.tracks = [part.tolist() for part in np.split(tracks, first[1:])]
        self.at = {point: at for at, point in enumerate(zip(self.valence.tolist(), self.energy.tolist()))}

    def choose(self, seeds: list[tuple], heard: list[tuple], own: dict[int, list[int]]) -> list[tuple]:
        """Rank, seed, track and distance for each seed, by rank: its nearest track that is neither heard nor taken.

        The lowest track id counts on ties. ``own`` replaces the tracks of some points.
        """
        gone, lowest, closed, chosen = {track for _, track in heard}, self.lowest.copy(), np.zeros(len(self.lowest), np.int64), []

        def look(point: int) -> None:
            left = next((track for track in own.get(point, self.tracks[point]) if track not in gone), None)
            lowest[point], closed[point] = (0, _FAR) if left is None else (left, 0)

        for point in {point for point, _ in heard} | own.keys():
            look(point)
        for rank, valence, energy, seed in seeds:
            distance = np.abs(self.valence - valence) + np.abs(self.energy - energy) + closed
            least = int(distance.min(initial=_FAR))
            if least >= _FAR:
                break
            nearest = np.flatnonzero(distance == least)
            point = int(nearest[lowest[nearest].argmin()])
            track = int(lowest[point])
            chosen.append((rank, seed, track, least))
            gone.add(track)
            look(point)
        return chosen


def _choose_for_users(rows: pa.Table, points: _Points) -> pa.Table:
    users = rows.column("user_id").combine_chunks().dictionary_encode("encode")
    user, kind, rank, valence, energy, track = (users.indices.to_numpy(), *(
        rows.column(name).to_numpy() for name in ("kind", "rank", "valence", "energy", "track_id")))
    order = np.lexsort((track, rank, kind, user))
    edges = np.flatnonzero(np.diff(user[order], prepend=-1, append=-1))
    kind, rank, valence, energy, track = (values[order].tolist() for values in (kind, rank, valence, energy, track))
    owners, chosen = [], []
    for begin, end in zip(edges[:-1], edges[1:]):
        seeds, heard, own = [], [], {}
        for at in range(begin, end):
            if kind[at] == _SEED:
                seeds.append((rank[at], valence[at], energy[at], track[at]))
            elif kind[at] == _HEARD:
                heard.append((points.at[valence[at], energy[at]], track[at]))
            else:
                own.setdefault(points.at[valence[at], energy[at]], []).append(track[at])
        found = points.choose(seeds, heard, own) if seeds else []
        owners += [user[order[begin]]] * len(found)
        chosen += found
    columns = list(zip(*chosen)) or [()] * 4
    return pa.table([users.dictionary.take(pa.array(owners, pa.int32())), *(
        pa.array(values, kind) for values, kind in zip(columns, (pa.int32(), pa.int64(), pa.int64(), pa.int64())))],
        ["user_id", "rank", "seed_track_id", "track_id", "distance"])


def recommend_by_sound(plays: DataFrame, ranked: DataFrame, tracks: DataFrame, features: DataFrame,
                       top: int = 10) -> DataFrame:
    """user_id, rank, seed_track_id, track_id, distance: one unheard catalog track for each of a user's top tracks.

    ``ranked`` holds user_id, track_id and rank. Tracks without both values are
    neither seeds nor candidates; seeds need not be in the catalog.
    """
    known = features.where("valence is not null and energy is not null").select("track_id", "valence", "energy")
    seeds = ranked.where(F.col("rank") <= top).join(known, "track_id")
    by_point = Window.partitionBy("valence", "energy").orderBy("track_id")
    catalog = known.join(tracks.select("track_id"), "track_id", "left_semi").withColumn("place", F.row_number().over(by_point))
    first = catalog.where(F.col("place") <= 2 * top).select("valence", "energy", "track_id").toPandas()
    shared = tuple(first[name].to_numpy(np.int64) for name in ("valence", "energy", "track_id"))

    point, part = ["user_id", "valence", "energy"], F.pmod(F.xxhash64("user_id"), F.lit(_GROUPS)).alias("part")
    heard = heard_tracks(plays.where("user_id is not null")).join(catalog, "track_id")
    # One shuffle of these serves to find the points that a user knows well, and to choose.
    among_first = heard.where(F.col("place") <= 2 * top).select(part, *point, "track_id").repartition("part")
    crowded = among_first.groupBy("part", *point).agg(F.count("track_id").alias("first")).where(F.col("first") > top).drop("part")
    later = heard.where(F.col("place") > 2 * top).select(*point, "track_id")
    known_well = crowded.join(later, point, "left").groupBy(*point, "first").agg(F.collect_list("track_id").alias("later"))
    places = F.explode(F.sequence(F.lit(1), (F.col("first") + F.size("later") + top).cast("int")))
    # Heard tracks are in these lists too, and are left out when choosing.
    own = known_well.select(*point, places.alias("place")).join(catalog, ["valence", "energy", "place"])

    def rows(found: DataFrame, kind: int) -> DataFrame:
        return found.select(part, "user_id", F.lit(0).alias("rank"), "valence", "energy", "track_id", F.lit(kind).alias("kind"))

    others = (seeds.select(part, *_FIELDS, F.lit(_SEED).alias("kind"))
              .unionByName(rows(own, _OWN))
              .unionByName(rows(known_well.select(*point, F.explode("later").alias("track_id")), _HEARD))
              .toDF("part", *_FIELDS, "kind"))  # as new columns, for both sides come from the same plays

    def choose(heard: pa.Table, others: pa.Table) -> pa.Table:
        return _choose_for_users(pa.concat_tables([heard, others]), _Points(*shared))

    dealt = among_first.select("part", "user_id", F.lit(0).alias("rank"), "valence", "energy", "track_id", F.lit(_HEARD).alias("kind"))
    return dealt.groupBy("part").cogroup(others.groupBy("part")).applyInArrow(choose, _CHOSEN)
