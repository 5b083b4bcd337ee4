"""Approximate reports stay within their stated error of the exact answers."""

from __future__ import annotations

import math
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from earshot.plans import listening
from tests.sequential_model import micros


def _distinct_plays(data_dir):
    rows = pq.read_table(f"{data_dir}/plays.parquet").to_pylist()
    return list({r["play_id"]: r for r in rows}.values())


def _rank_ok(values, candidate, q):
    """True when ``candidate`` is a value whose rank is within 0.01 n (>= 1) of q n."""
    values = sorted(values)
    n = len(values)
    tol = max(1.0, 0.01 * n)
    lo = sum(1 for v in values if v < candidate) + 1
    hi = sum(1 for v in values if v <= candidate)
    if lo > hi:
        return False
    target = q * n
    return lo - tol <= target <= hi + tol


@pytest.mark.parametrize("which", ["sf001", "odd", "sf01"])
def test_distinct_listeners_within_bounds(spark, request, which):
    data_dir = request.getfixturevalue(which)
    exact = defaultdict(set)
    for r in _distinct_plays(data_dir):
        if r["track_id"] is not None:
            exact[r["track_id"]].add(r["user_id"])
    got = {r.track_id: r.listeners for r in listening.approx_distinct_listeners(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for track, users in exact.items():
        n = len(users)
        assert abs(got[track] - n) <= (1 if n < 100 else 0.05 * n), (track, n, got[track])


@pytest.mark.parametrize("which", ["sf001", "odd", "sf01"])
def test_daily_active_users_within_two_percent(spark, request, which):
    data_dir = request.getfixturevalue(which)
    exact = defaultdict(set)
    for r in _distinct_plays(data_dir):
        exact[micros(r["played_at"]) // 86_400_000_000].add(r["user_id"])
    got = {r.day.toordinal(): r.listeners for r in listening.approx_daily_active_users(spark, data_dir).collect()}
    epoch = 719163  # date(1970, 1, 1).toordinal()
    assert set(got) == {d + epoch for d in exact}
    for day, users in exact.items():
        assert abs(got[day + epoch] - len(users)) <= 0.02 * len(users)


@pytest.mark.parametrize("which", ["sf001", "odd", "sf01"])
def test_approx_top_tracks_bounds(spark, request, which):
    data_dir = request.getfixturevalue(which)
    counts = defaultdict(int)
    plays = [r for r in _distinct_plays(data_dir) if r["track_id"] is not None]
    for r in plays:
        counts[r["track_id"]] += 1
    n = len(plays)
    ordered = sorted(counts.values(), reverse=True)
    c100 = ordered[min(99, len(ordered) - 1)]
    rows = listening.approx_top_tracks(spark, data_dir).collect()
    assert len(rows) == min(100, len(counts))
    got = {r.track_id: r.plays for r in rows}
    for track, c in counts.items():
        if c > c100 + 0.001 * n:
            assert track in got
        if c < c100 - 0.001 * n:
            assert track not in got
    for track, est in got.items():
        assert abs(est - counts[track]) <= 0.001 * n
    ranks = [r.rank for r in sorted(rows, key=lambda r: (-r.plays, r.track_id))]
    assert ranks == list(range(1, len(rows) + 1))


@pytest.mark.parametrize("which", ["sf001", "odd", "sf01"])
def test_ms_played_quantiles_rank_error(spark, request, which):
    data_dir = request.getfixturevalue(which)
    per_user = defaultdict(list)
    for r in _distinct_plays(data_dir):
        if r["ms_played"] is not None:
            per_user[r["user_id"]].append(r["ms_played"])
    rows = listening.approx_ms_played_quantiles(spark, data_dir).collect()
    assert {r.user_id for r in rows} == set(per_user)
    for r in rows:
        values = per_user[r.user_id]
        assert r.plays == len(values)
        assert _rank_ok(values, r.p50, 0.5)
        assert _rank_ok(values, r.p90, 0.9)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_landing_lag_quantiles(spark, request, which):
    data_dir = request.getfixturevalue(which)
    rows = pq.read_table(f"{data_dir}/login_events.parquet").to_pylist()
    per_day = defaultdict(list)
    for r in {r["login_id"]: r for r in rows}.values():
        lag = math.trunc((micros(r["received_at"]) - micros(r["login_at"])) / 1000)
        per_day[micros(r["login_at"]) // 86_400_000_000].append(lag)
    got = listening.landing_lag_quantiles(spark, data_dir).collect()
    assert len(got) == len(per_day)
    for r in got:
        lags = per_day[r.day.toordinal() - 719163]
        assert r.logins == len(lags)
        assert r.max_lag == max(lags)
        assert _rank_ok(lags, r.p50, 0.5)
        assert _rank_ok(lags, r.p99, 0.99)
