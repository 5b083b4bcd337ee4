"""The sign-in batch against the one-at-a-time model, on real and random input."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from earshot.operators import accounts as A
from earshot.plans import inputs
from earshot.sources import ingest
from earshot.sources.tables import ACCOUNTS, LOGIN_EVENTS
from tests import sequential_model as M

ACCOUNT_FIELDS = ("user_id", "provider_id", "display_name", "email", "country",
                  "access_token", "refresh_token")


def spark_accounts_by_pid(df):
    out = {}
    for row in df.collect():
        rec = row.asDict()
        for c in ("token_expires_at", "created_at", "updated_at"):
            rec[c] = M.micros(rec[c])
        out[rec["provider_id"]] = rec
    return out


def check_against_model(batch, model_accounts, model_outcomes, model_users):
    got = {r.login_id: (r.outcome, r.user_id) for r in batch.outcomes.select("login_id", "outcome", "user_id").collect()}
    want = {k: (v, model_users.get(k)) for k, v in model_outcomes.items()}
    assert got == want
    final = spark_accounts_by_pid(batch.accounts)
    assert final == model_accounts


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_batch_matches_sequential_model(spark, which, request):
    data_dir = request.getfixturevalue(which)
    batch = A.apply_login_batch(inputs.accounts(spark, data_dir), inputs.parsed_logins(spark, data_dir))
    accounts, outcomes, users = M.apply_sequentially(M.load_accounts(data_dir), M.load_logins(data_dir))
    check_against_model(batch, accounts, outcomes, users)


def test_stream_order_matches_model(spark, sf001):
    batch = A.apply_login_batch(inputs.accounts(spark, sf001), inputs.parsed_logins(spark, sf001),
                                order=("received_at",))
    accounts, outcomes, users = M.apply_sequentially(M.load_accounts(sf001), M.load_logins(sf001),
                                                     order=("received_us",))
    check_against_model(batch, accounts, outcomes, users)


def _random_events(rng: random.Random, case: int, n: int, t0: datetime):
    """Made-up sign-ins over few ids and emails, so keys collide often."""
    ids = [f"c{case}-p{i}" for i in range(rng.randint(1, 5))]
    emails = [f"c{case}-e{i}@x" for i in range(rng.randint(1, 4))] + [f"C{case}-E0@x"]
    rows = []
    for i in range(n):
        profile = {"id": rng.choice(ids), "email": rng.choice(emails),
                   "display_name": rng.choice(["N", "", " ", None, "Name"]), "country": rng.choice(["SE", "", "DE"])}
        if rng.random() < 0.1:
            profile.pop("display_name")
        grant = {"access_token": rng.choice(["a1", "a2", ""]),
                 "refresh_token": rng.choice(["r1", "", None]),
                 "expires_in": rng.choice([3600, "3600", "36x", None, 60])}
        profile_text = rng.choice([json.dumps(profile)] * 8 + [None, json.dumps(profile)[:10]])
        grant_text = rng.choice([json.dumps(grant)] * 8 + [None, "[1]"])
        login_at = t0 + timedelta(seconds=rng.randint(0, 40))
        rows.append((case * 1000 + i, login_at, login_at + timedelta(seconds=rng.randint(0, 5)),
                     profile_text, grant_text, f"s{case}-{i}"))
    return rows


def test_random_conflicts_match_model(spark, tmp_path):
    rng = random.Random(7)
    t0 = datetime(2025, 3, 1, tzinfo=timezone.utc)
    events, stored = [], []
    for case in range(150):
        events += _random_events(rng, case, rng.randint(1, 25), t0)
        if rng.random() < 0.5:
            stored.append((f"u{case}", f"c{case}-p0", "Stored", f"c{case}-e1@x", "SE", "a0", "r0",
                           t0, t0 - timedelta(days=1), t0 - timedelta(days=1)))
    events_path, accounts_path = str(tmp_path / "login_events.parquet"), str(tmp_path / "accounts.parquet")
    spark.createDataFrame(events, LOGIN_EVENTS).write.parquet(events_path)
    spark.createDataFrame(stored, ACCOUNTS).write.parquet(accounts_path)
    logins = ingest.validate_logins(ingest.parse_logins(spark.read.parquet(events_path)))
    batch = A.apply_login_batch(spark.read.parquet(accounts_path), logins)
    accounts, outcomes, users = M.apply_sequentially(M.load_accounts(str(tmp_path)), M.load_logins(str(tmp_path)))
    check_against_model(batch, accounts, outcomes, users)


def _chain(n: int, t0: datetime):
    """A path of claims p0-e0, p1-e0, p1-e1, p2-e1, ... in time order.

    Each claim is blocked only by the one before it, so the parallel rounds
    settle one link at a time.
    """
    rows = []
    for k in range(n):
        pid, email = f"p{(k + 1) // 2}", f"e{k // 2}"
        rows.append((k, pid, email, t0 + timedelta(seconds=k)))
    return rows


def _greedy(rows):
    taken_ids, taken_emails, kept = set(), set(), set()
    for login_id, pid, email, _ in sorted(rows, key=lambda r: (r[3], r[0])):
        if pid not in taken_ids and email not in taken_emails:
            kept.add(login_id)
            taken_ids.add(pid)
            taken_emails.add(email)
    return kept


def test_long_conflict_chain_is_resolved_completely(spark):
    rows = _chain(40, datetime(2025, 3, 1, tzinfo=timezone.utc))
    cands = spark.createDataFrame(rows, "login_id bigint, provider_id string, email string, login_at timestamp")
    assert {r.login_id for r in A.accept_first_claims(cands).collect()} == _greedy(rows)


def test_emails_differing_in_case_do_not_conflict(spark):
    t0 = datetime(2025, 3, 1, tzinfo=timezone.utc)
    rows = [(1, "p1", "a@x", t0), (2, "p2", "A@x", t0 + timedelta(seconds=1))]
    cands = spark.createDataFrame(rows, "login_id bigint, provider_id string, email string, login_at timestamp")
    assert {r.login_id for r in A.accept_first_claims(cands).collect()} == {1, 2}


def test_outcome_per_login_and_unique_keys(spark, sf001):
    batch = A.apply_login_batch(inputs.accounts(spark, sf001), inputs.parsed_logins(spark, sf001))
    assert batch.outcomes.count() == inputs.parsed_logins(spark, sf001).count()
    acc = batch.accounts
    for key in ("user_id", "provider_id", "email"):
        assert acc.groupBy(key).count().where(F.col("count") > 1).count() == 0
