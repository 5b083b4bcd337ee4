"""Recommendations by sound, payload shapes and top-ten histories, against plain Python and rows made up for the tests."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from earshot.operators import payload_shapes, sound, top_ten
from earshot.plans import inputs, responses
from earshot.sources.tables import PLAYS


def test_paths_and_types_of_a_payload():
    text = '{"a": [1, "x", {"b": null}], "a.b": {}, "n": ' + "9" * 5000 + ', "k\\ud800": true}'
    assert payload_shapes.paths_of(text) == {
        ("$", "object"), ("$.a", "array"), ("$.a[]", "number"), ("$.a[]", "string"), ("$.a[]", "object"),
        ("$.a[].b", "null"), ("$.a.b", "object"), ("$.n", "number"), ("$.k?", "boolean")}
    for broken in (None, "", "<html>", '{"a": 1} {"b": 2}', '{"a": NaN}', '{"a": 1', "[" * 200_000):
        assert payload_shapes.paths_of(broken) == set()
    assert payload_shapes.paths_of(" 1.5e3 ") == {("$", "number")}


def test_shapes_are_compared_with_the_previous_day_that_has_payloads(spark):
    rows = [("s", date(2025, 1, 1), '{"a": 1, "b": "x"}'), ("s", date(2025, 1, 1), '{"a": null}'),
            ("s", date(2025, 1, 2), "not JSON"), ("s", date(2025, 1, 3), '{"a": 2, "c": []}'),
            ("s", date(2025, 1, 4), '{"a": 2, "c": []}'), ("other", date(2025, 1, 3), '{"z": 1}')]
    shapes = payload_shapes.daily_shapes(spark.createDataFrame(rows, "source string, day date, text string"))
    got = {tuple(map(str, row)) for row in payload_shapes.shape_changes(shapes).collect()}
    assert got == {("s", "2025-01-03", "$.a", "retyped", "['null', 'number']", "['number']"),
                   ("s", "2025-01-03", "$.b", "missing", "['string']", "[]"),
                   ("s", "2025-01-03", "$.c", "new", "[]", "['array']")}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_shape_changes_of_whole_tables(spark, request, which):
    data_dir = request.getfixturevalue(which)
    shapes = defaultdict(lambda: defaultdict(lambda: defaultdict(set)))
    events = inputs.raw_login_events(spark, data_dir)
    payloads = inputs.responses(spark, data_dir).select("endpoint", F.col("requested_at").cast("string"), "body").collect()
    for name in ("profile_json", "grant_json"):
        payloads += events.select(F.lit(name), F.col("login_at").cast("string"), name).collect()
    for source, at, text in payloads:
        for path, kind in payload_shapes.paths_of(text):
            shapes[source][at[:10]][path].add(kind)
    want = set()
    for source, days in shapes.items():
        for earlier, later in zip(sorted(days), sorted(days)[1:]):
            for path in days[earlier].keys() | days[later].keys():
                old, new = sorted(days[earlier].get(path, ())), sorted(days[later].get(path, ()))
                if old != new:
                    want.add((source, later, path, "new" if not old else "missing" if not new else "retyped", str(old), str(new)))
    got = [tuple(map(str, row)) for row in responses.payload_shape_changes(spark, data_dir).collect()]
    assert len(got) == len(want) > 0
    assert set(got) == want


def test_a_further_day_is_ranked_from_stored_counts(spark):
    start = datetime(2025, 1, 1, 12, tzinfo=timezone.utc)
    history = spark.createDataFrame(
        [(at, "u", at % 13, start + timedelta(hours=7 * at), 1, start) for at in range(120)], PLAYS)
    first, split, last = date(2025, 1, 5), date(2025, 1, 20), date(2025, 2, 10)
    whole = top_ten.daily_play_counts(history, date(2024, 7, 1), last)
    parts = top_ten.daily_play_counts(history, date(2024, 7, 1), split).union(top_ten.daily_play_counts(history, split, last))
    assert (sorted(map(tuple, top_ten.top_ten_history(parts, first, last).collect()))
            == sorted(map(tuple, top_ten.top_ten_history(whole, first, last).collect())))
    steps = top_ten.count_steps(whole, first, last, days=3).where("track_id = 0").orderBy("since").collect()
    # Track 0 is played every 91 hours, so it is in a window of three days for three days at a time.
    assert all((step.until - step.since).days <= 2 and step.plays == 1 for step in steps)


def test_rankings_of_all_days_shuffle_the_counts_once(spark):
    counts = spark.createDataFrame([("u", at, date(2025, 1, 1 + at % 9), 1 + at % 4) for at in range(40)],
                                   "user_id string, track_id long, day date, plays long")
    history = top_ten.top_ten_history(counts, date(2025, 1, 5), date(2025, 1, 9), top=2)
    # Track 7 is heard on 8 January and so only passes track 11 in the last ranking.
    assert history._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert {row.track_id: (row.days, row.best_rank) for row in history.collect()} == {3: (5, 1), 11: (4, 2), 7: (1, 2)}


def test_users_are_served_together_also_at_a_point_that_they_know_well(spark):
    tracks = spark.range(60).select(F.col("id").alias("track_id"), F.lit(50).alias("valence"), F.lit(50).alias("energy"))
    history = spark.createDataFrame([("fan", at) for at in range(25)] + [("new", 3), ("new", 0)], "user_id string, track_id long")
    ranked = spark.createDataFrame([("fan", at, at + 1) for at in range(10)] + [("new", 3, 1), ("new", 0, 2)],
                                   "user_id string, track_id long, rank int")
    chosen = sound.recommend_by_sound(history, ranked, tracks, tracks)
    assert sorted((row.user_id, row["rank"], row.track_id) for row in chosen.collect()) == [
        *(("fan", at + 1, 25 + at) for at in range(10)), ("new", 1, 1), ("new", 2, 2)]
    # A call of Python for every single user took most of the time.
    assert "FlatMapGroupsInPandas" not in chosen._jdf.queryExecution().executedPlan().toString()


def test_heard_tracks_are_dealt_to_their_users_once(spark):
    features = spark.range(70).select(F.col("id").alias("track_id"), (F.col("id") % 2).cast("int").alias("valence"), F.lit(50).alias("energy"))
    tracks = features.where("track_id < 60")
    # The fan knows the first point well and one late track of the second; the stranger has heard nothing of the catalog.
    history = spark.createDataFrame([("fan", at) for at in range(0, 50, 2)] * 2 + [("fan", 59), ("stranger", 69), ("fan", None), (None, 3)],
                                    "user_id string, track_id long")
    ranked = spark.createDataFrame([("fan", 0, 1), ("fan", 59, 2), ("fan", 2, 3), ("stranger", 69, 4), ("stranger", 1, 11)],
                                   "user_id string, track_id long, rank int")
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        # As with a catalog that is too large to be sent to every task.
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        chosen = sound.recommend_by_sound(history, ranked, tracks, features)
        assert sorted(map(tuple, chosen.collect())) == [
            ("fan", 1, 0, 50, 0), ("fan", 2, 59, 1, 0), ("fan", 3, 2, 52, 0), ("stranger", 4, 69, 1, 0)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    ran = chosen._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0].splitlines()
    dealt = [line for line in ran if "Exchange hashpartitioning(part" in line and "REPARTITION_BY_COL" in line]
    assert sum("ReusedExchange" not in line for line in dealt) == 1 and len(dealt) > 1
