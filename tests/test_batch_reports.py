"""Reports derived from the sign-in batch, against the one-at-a-time model."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest

from earshot.plans import accounts as Q
from tests import sequential_model as M

DAY = 86_400_000_000


@pytest.fixture(scope="module", params=["sf001", "odd"])
def case(request):
    data_dir = request.getfixturevalue(request.param)
    stored = M.load_accounts(data_dir)
    logins = M.load_logins(data_dir)
    trace = {}
    final, outcomes, users = M.apply_sequentially(stored, logins, trace=trace)
    return {"dir": data_dir, "stored": stored, "logins": {r["login_id"]: r for r in logins},
            "final": final, "outcomes": outcomes, "users": users, "trace": trace}


def _rows(df):
    out = []
    for row in df.collect():
        rec = row.asDict()
        for k, v in rec.items():
            if hasattr(v, "year") and hasattr(v, "hour"):
                rec[k] = M.micros(v)
        out.append(rec)
    return out


def test_create_accounts(spark, case):
    got = {r["user_id"]: r for r in _rows(Q.create_accounts(spark, case["dir"]))}
    want = {}
    for login_id, outcome in case["outcomes"].items():
        if outcome != "created":
            continue
        login = case["logins"][login_id]
        user_id = hashlib.md5(login["provider_id"].encode()).hexdigest()[:24]
        want[user_id] = {"user_id": user_id, "provider_id": login["provider_id"],
                         "display_name": login["display_name"], "email": login["email"],
                         "country": login["country"], "access_token": login["access_token"],
                         "refresh_token": login["refresh_token"], "token_expires_at": login["expires_us"],
                         "created_at": login["login_us"], "updated_at": login["login_us"]}
    assert got == want


def test_enforce_unique_keys_accepts_exactly_the_created(spark, case):
    got = {r["login_id"] for r in _rows(Q.enforce_unique_keys(spark, case["dir"]))}
    assert got == {k for k, v in case["outcomes"].items() if v == "created"}


def test_session_claims(spark, case):
    got = {r["login_id"]: r for r in _rows(Q.session_claims(spark, case["dir"]))}
    want = {}
    for login_id, outcome in case["outcomes"].items():
        if outcome not in ("created", "updated"):
            continue
        login, acct = case["logins"][login_id], case["trace"][login_id]
        issued = login["login_us"] - login["login_us"] % 1_000_000
        want[login_id] = {"login_id": login_id,
                          "token_hash": hashlib.sha256(login["session_token"].encode()).hexdigest(),
                          "user_id": acct["user_id"], "provider_id": acct["provider_id"],
                          "email": acct["email"], "issued_at": issued,
                          "expires_at": issued + 172_800_000_000}
    assert got == want


def test_account_changes(spark, case):
    got = {r["user_id"]: r for r in _rows(Q.account_changes(spark, case["dir"]))}
    counts = defaultdict(int)
    for login_id, outcome in case["outcomes"].items():
        if outcome in ("created", "updated"):
            counts[case["users"][login_id]] += 1
    stored_by_user = {a["user_id"]: a for a in case["stored"].values()}
    want = {}
    for acct in case["final"].values():
        before = stored_by_user.get(acct["user_id"])
        if before is None:
            change = "created"
        elif any(before[c] != acct[c] for c in ("access_token", "refresh_token", "token_expires_at", "updated_at")):
            change = "tokens_updated"
        else:
            continue
        want[acct["user_id"]] = {"user_id": acct["user_id"], "change": change,
                                 "logins": counts[acct["user_id"]], "updated_at": acct["updated_at"]}
    assert got == want


def test_email_conflicts(spark, case):
    got = {r["login_id"]: r for r in _rows(Q.email_conflicts(spark, case["dir"]))}
    want = {}
    for login_id, outcome in case["outcomes"].items():
        if outcome != "rejected_duplicate_email":
            continue
        login, t = case["logins"][login_id], case["trace"][login_id]
        want[login_id] = {"login_id": login_id, "provider_id": login["provider_id"], "email": login["email"],
                          "holder_user_id": t["holder"], "holder_is_stored": t["holder_is_stored"]}
    assert got == want


def test_login_outcomes_by_day(spark, case):
    got = {(r["day"].toordinal() - 719163, r["outcome"]): (r["logins"], r["accounts"])
           for r in _rows(Q.login_outcomes_by_day(spark, case["dir"]))}
    logins, accts = defaultdict(int), defaultdict(set)
    for login_id, outcome in case["outcomes"].items():
        key = (case["logins"][login_id]["login_us"] // DAY, outcome)
        logins[key] += 1
        if login_id in case["users"]:
            accts[key].add(case["users"][login_id])
    assert got == {k: (v, len(accts[k])) for k, v in logins.items()}


def test_login_batch_upsert_writes_and_matches(spark, case):
    got = {r["provider_id"]: r for r in _rows(Q.login_batch_upsert(spark, case["dir"]))}
    assert got == case["final"]
