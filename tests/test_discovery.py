"""Sittings, catalog updates, recaps and mood playlists on rows made up for the tests."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from earshot.operators import catalog, moods, sittings
from earshot.sources.tables import CHAT_MESSAGES, MOOD_WORDS, PLAYS, TRACK_FEATURES, TRACKS

START = datetime(2025, 3, 31, 23, 0, tzinfo=timezone.utc)


def plays(spark, *minutes, track=lambda at: at, user="u"):
    return spark.createDataFrame([(at, user, track(at), START + timedelta(minutes=m), 1000, START) for at, m in enumerate(minutes)], PLAYS)


def test_a_pause_of_thirty_minutes_continues_a_sitting(spark):
    rows = sittings.listening_sittings(plays(spark, 0, 30, 60, 90, 120.001, 200, 230.5, 10_000)).orderBy("started_at").collect()
    assert [row.plays for row in rows] == [4, 1, 1, 1, 1]
    assert (rows[0].ended_at - rows[0].started_at) == timedelta(minutes=90)


def test_sittings_over_many_hours_count_tracks_once(spark):
    found = sittings.listening_sittings(plays(spark, *range(0, 3000, 20), track=lambda at: at % 7 or None)).collect()
    assert [(row.plays, row.tracks, row.ms_played) for row in found] == [(150, 6, 150_000)]


def test_sittings_shuffle_plays_once(spark):
    plan = sittings.listening_sittings(plays(spark, 0, 1))._jdf.queryExecution().executedPlan().toString()
    # Whole sittings and those near midnight start from the same shuffle of plays.
    assert plan.count("Exchange hashpartitioning(") == 3


def test_sittings_match_a_walk_through_each_history(spark):
    draw, minute = random.Random(8), timedelta(minutes=1)
    history, want = [], []
    for user in ("few", "many", None):
        at = START - timedelta(days=2)
        for _ in range(400 if user == "many" else 60):
            at += draw.choice([0, 1, 30, 30, 30, 31, 400] if user == "many" else [30, 300, 1439, 1440]) * minute + draw.choice([0, 0, 1]) * timedelta(microseconds=1)
            history.append((len(history), user, draw.choice([None, 1, 2, 3]), at, draw.choice([None, 5]), START))
    last = {}
    for play, user, track, at, ms, _ in history:
        if user not in last or at - last[user][2] > 30 * minute:
            last[user] = [user, at, at, 0, set(), 0]
            want.append(last[user])
        sitting = last[user]
        sitting[2:] = [at, sitting[3] + 1, sitting[4] | ({track} - {None}), sitting[5] + (ms or 0)]
    for user in (None, "few"):  # Each play without a time is a sitting of its own.
        history.append((len(history), user, 1, None, 5, START))
        want.append([user, None, None, 1, {1}, 5])
    found = sittings.listening_sittings(spark.createDataFrame(history + history[::3], PLAYS))
    got = found.withColumns({name: F.unix_micros(name) for name in ("started_at", "ended_at")}).collect()
    micros = lambda at: at and (at - datetime(1970, 1, 1, tzinfo=timezone.utc)) // timedelta(microseconds=1)
    assert sorted(map(repr, map(tuple, got))) == sorted(
        repr((user, micros(start), micros(end), count, len(tracks), ms)) for user, start, end, count, tracks, ms in want)


def test_recap_breaks_ties_and_counts_first_artists(spark):
    tracks = spark.createDataFrame([(1, "a", ["Zoe", "Ada", "Ada"], "", 1, False), (2, "b", ["Zoe"], "", 1, False),
                                    (3, "c", [None, "Éva"], "", 1, False)], TRACKS)
    history = plays(spark, 0, 1, 2, 3, 70, 71, 72, track=lambda at: [2, 1, 9, None, 3, 1, 9][at])
    march, april = sittings.listening_recap(history, tracks).orderBy("month").collect()
    assert tuple(march)[2:] == (4, 4000, 1, "Zoe", 2)
    assert tuple(april)[2:] == (3, 3000, 1, "Ada", 1)


def test_recap_shuffles_plays_by_track_and_by_user_only(spark):
    tracks = spark.createDataFrame([(1, "a", ["Zoe"], "", 1, False)], TRACKS)
    plan = sittings.listening_recap(plays(spark, 0, 1), tracks)._jdf.queryExecution().executedPlan().toString()
    assert 2 <= plan.count("Exchange hashpartitioning(") <= 3


def test_newest_listing_updates_field_by_field(spark):
    tracks = spark.createDataFrame([(at, f"t{at}", [f"a{at}"], f"album{at}", at, True) for at in range(1, 6)], TRACKS)
    later = START + timedelta(days=1)
    listings = spark.createDataFrame(
        [(1, START, 1, 0, "old", ["old"], 10), (1, later, 1, 0, None, ["new"], None),
         (2, START, 1, 0, "low id", [], 20), (2, START, 2, 0, "high id", [], 21),
         (3, START, 1, 0, "first place", ["x"], 30), (3, START, 1, 5, "last place", ["y", None], 31),
         (9, START, 1, 0, "found", [], None), (None, later, 9, 9, "no id", ["z"], 1)],
        "track_id long, requested_at timestamp, response_id long, place int, name string, artist_names array<string>, duration_ms int")
    rows = {row.track_id: tuple(row)[1:] for row in catalog.refresh_catalog(tracks, listings).collect()}
    assert rows == {1: ("t1", ["new"], "album1", 1, True), 2: ("high id", ["a2"], "album2", 21, True),
                    3: ("last place", ["y", None], "album3", 31, True), 4: ("t4", ["a4"], "album4", 4, True),
                    5: ("t5", ["a5"], "album5", 5, True), 9: ("found", None, None, None, None)}


def message(at, user, text, role="user", minutes=0):
    return at, user, START + timedelta(minutes=minutes), role, text


def test_playlists_follow_the_mood_last_stated(spark):
    words = spark.createDataFrame([("happy", 90, 60), ("sad", 10, 20), ("müde", 30, 8), ("悲しい", 12, 22)], MOOD_WORDS)
    messages = spark.createDataFrame(
        [message(1, "several", "HAPPY, but sad"), message(2, "none", "play on"), message(3, "later", "sad"),
         message(4, "later", "now happy!", minutes=5), message(5, "later", "unhappy ending", minutes=9),
         message(6, "decomposed", "so müde"), message(7, "kana", "今日は 悲しい。"), message(8, "bot", "sad?", role="assistant"),
         message(9, "tie", "sad"), message(10, "tie", "happy"), message(10, "tie", "happy"), message(11, "silent", None)], CHAT_MESSAGES)
    found = {row.user_id: (row.moods, row.valence, row.energy) for row in moods.latest_moods(moods.named_moods(messages, words)).collect()}
    assert found == {"several": (["happy", "sad"], 50, 40), "later": (["happy"], 90, 60), "decomposed": (["müde"], 30, 8),
                     "kana": (["悲しい"], 12, 22), "tie": (["happy"], 90, 60)}
    tracks = spark.createDataFrame([(at, f"t{at}", ["a"], "", 1, False) for at in range(1, 5)], TRACKS)
    features = spark.createDataFrame([(1, 10, 20), (2, 90, 60), (3, 88, 60), (4, None, 5), (7, 90, 60)], TRACK_FEATURES)
    lists = moods.mood_playlists(messages, words, features, tracks, most=2).where("user_id = 'later'").orderBy("rank").collect()
    assert [(row.track_id, row.distance, row.title) for row in lists] == [(2, 0, "t2"), (3, 2, "t3")]


def test_nearest_tracks_match_all_distances(spark):
    draw = random.Random(4)
    tracks = [(at, draw.randrange(101), draw.randrange(60)) for at in range(300)] + [(at, 50, 50) for at in range(300, 330)]
    points = [(0, 0), (100, 100), (50, 50), (20, 95)]
    found = moods.nearest_tracks(spark.createDataFrame(points, "valence int, energy int"), spark.createDataFrame(tracks, TRACK_FEATURES), 12)
    for valence, energy in points:
        want = sorted((abs(v - valence) + abs(e - energy), at) for at, v, e in tracks)[:12]
        got = found.where((F.col("valence") == valence) & (F.col("energy") == energy)).orderBy("rank").collect()
        assert [(row.distance, row.track_id) for row in got] == want
    few = moods.nearest_tracks(spark.createDataFrame(points, "valence int, energy int"), spark.createDataFrame(tracks[:3], TRACK_FEATURES), 12)
    assert few.count() == 12
