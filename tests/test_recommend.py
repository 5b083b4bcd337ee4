"""Recommendations: exact against brute force, and better than chance on held-out plays."""

from __future__ import annotations

from collections import defaultdict
from datetime import timedelta
from math import comb

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from earshot import settings as S
from earshot.functions import columns as C
from earshot.operators import recommend as R
from earshot.operators.ordering import number_in_order
from earshot.plans import inputs, listening
from tests.sequential_model import micros


def brute_force(data_dir, top=10):
    plays = list({r["play_id"]: r for r in pq.read_table(f"{data_dir}/plays.parquet").to_pylist()}.values())
    catalog = {r["track_id"]: r["title"] for r in pq.read_table(f"{data_dir}/tracks.parquet").to_pylist()}
    accounts = {r["user_id"] for r in pq.read_table(f"{data_dir}/accounts.parquet").to_pylist()}
    lo, hi = micros(S.AS_OF - timedelta(days=180)), micros(S.AS_OF)
    heard, pairs = defaultdict(set), set()
    for r in plays:
        if r["track_id"] is not None:
            heard[r["user_id"]].add(r["track_id"])
            if lo <= micros(r["played_at"]) < hi:
                pairs.add((r["user_id"], r["track_id"]))
    listeners = defaultdict(int)
    for _, t in pairs:
        listeners[t] += 1
    order = sorted(((t, n) for t, n in listeners.items() if t in catalog), key=lambda x: (-x[1], x[0]))
    out = {}
    for user in {r["user_id"] for r in plays} | accounts:
        picked = [(t, n) for t, n in order if t not in heard[user]][:top]
        for i, (t, n) in enumerate(picked, 1):
            out[(user, i)] = (t, n, catalog[t])
    return out


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_recommendations_match_brute_force(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = {(r.user_id, r.rank): (r.track_id, r.score, r.title)
           for r in listening.recommend_tracks(spark, data_dir).collect()}
    assert got == brute_force(data_dir)
    assert got


def test_number_in_order_is_dense_and_ordered(spark):
    values = [(i, (i * 7919) % 101) for i in range(1000)]
    df = spark.createDataFrame(values, "k long, v long").repartition(7)
    got = sorted((r.place, r.v, r.k) for r in number_in_order(df, F.col("v").desc(), F.col("k").asc()).collect())
    assert [p for p, _, _ in got] == list(range(1, 1001))
    assert [(v, k) for _, v, k in got] == sorted(((v, k) for k, v in values), key=lambda x: (-x[0], x[1]))


def test_heavy_listener_still_gets_unheard_tracks(spark):
    """Made-up plays: one user has heard all but two of the played tracks."""
    from datetime import datetime, timezone
    t = datetime(2025, 6, 1, tzinfo=timezone.utc)
    rows = [(i, "heavy", i % 30, t, 1000, t) for i in range(300) if i % 30 not in (28, 29)]
    rows += [(1000 + i, f"u{i}", i % 30, t, 1000, t) for i in range(60)]
    plays = spark.createDataFrame(rows, "play_id long, user_id string, track_id long, played_at timestamp, "
                                        "ms_played int, ingested_at timestamp")
    tracks = spark.createDataFrame([(i, f"T{i}", [], "A", 1, False) for i in range(30)],
                                   "track_id long, title string, artists array<string>, album string, "
                                   "duration_ms int, explicit boolean")
    accounts = spark.createDataFrame([], "user_id string")
    got = [r.track_id for r in R.recommend(plays, tracks, accounts).where("user_id = 'heavy'").orderBy("rank").collect()]
    assert got == [28, 29]


def test_held_out_plays_are_found_far_more_often_than_by_chance(spark, sf01):
    """Hide the last 60 days, recommend from the rest, count users whose hidden
    plays include a recommended track, and compare with random picks."""
    cut = S.AS_OF - timedelta(days=60)
    plays = inputs.plays(spark, sf01)
    train = plays.where(F.col("played_at") < C.ts_literal(cut))
    recs = R.recommend(train, inputs.tracks(spark, sf01), inputs.accounts(spark, sf01), as_of=cut)
    heard = train.where(F.col("track_id").isNotNull()).select("user_id", "track_id").distinct()
    future = (plays.where((F.col("played_at") >= C.ts_literal(cut)) & (F.col("played_at") < C.ts_literal(S.AS_OF))
                          & F.col("track_id").isNotNull())
              .select("user_id", "track_id").distinct().join(heard, ["user_id", "track_id"], "left_anti"))
    hits = recs.join(future, ["user_id", "track_id"]).select("user_id").distinct().count()
    catalog = inputs.tracks(spark, sf01).count()
    heard_n = {r.user_id: r.n for r in heard.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    new_n = {r.user_id: r.n for r in future.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    recommended = {r.user_id for r in recs.select("user_id").distinct().collect()}
    chance = 0.0
    for user in recommended:
        pool = catalog - heard_n.get(user, 0)
        wanted = new_n.get(user, 0)
        chance += 1 - comb(pool - wanted, 10) / comb(pool, 10) if pool >= 10 else 0
    assert hits > 3 * chance
