"""A plain, one-sign-in-at-a-time Python model of the account rules.

Tests compare the Spark jobs with it. It reads the same Parquet files with
pyarrow, parses payloads with Python's strict ``json`` module and applies the
rules to one sign-in after another, exactly as the app does.
"""

from __future__ import annotations

import hashlib
import json
import re
from datetime import datetime, timezone

import pyarrow.parquet as pq

_DIGITS = re.compile(r"[0-9]{1,18}")
_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def micros(ts) -> int | None:
    if ts is None:
        return None
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=timezone.utc)
    delta = ts - _EPOCH
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def parse_object(text):
    if text is None:
        return None
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def as_string(obj, key):
    if obj is None or key not in obj or obj[key] is None:
        return None
    value = obj[key]
    return value if isinstance(value, str) else json.dumps(value)


def as_lifetime(obj, key):
    if obj is None or key not in obj:
        return None
    value = obj[key]
    if isinstance(value, bool):
        return None
    if isinstance(value, int):
        return value
    if isinstance(value, str) and _DIGITS.fullmatch(value):
        return int(value)
    return None


def filled(value) -> bool:
    return value is not None and value != ""


def load_logins(data_dir: str) -> list[dict]:
    rows = pq.read_table(f"{data_dir}/login_events.parquet").to_pylist()
    seen, logins = set(), []
    for row in rows:
        if row["login_id"] in seen:
            continue
        seen.add(row["login_id"])
        profile, grant = parse_object(row["profile_json"]), parse_object(row["grant_json"])
        expires_in = as_lifetime(grant, "expires_in")
        login_us = micros(row["login_at"])
        logins.append({
            "login_id": row["login_id"], "login_us": login_us,
            "received_us": micros(row["received_at"]),
            "provider_id": as_string(profile, "id"), "email": as_string(profile, "email"),
            "display_name": as_string(profile, "display_name"),
            "country": as_string(profile, "country"),
            "access_token": as_string(grant, "access_token"),
            "refresh_token": as_string(grant, "refresh_token"),
            "expires_in": expires_in,
            "expires_us": None if expires_in is None else login_us + expires_in * 1_000_000,
            "session_token": row["session_token"],
        })
    return logins


def load_accounts(data_dir: str) -> dict[str, dict]:
    rows = pq.read_table(f"{data_dir}/accounts.parquet").to_pylist()
    out = {}
    for row in rows:
        rec = dict(row)
        for c in ("token_expires_at", "created_at", "updated_at"):
            rec[c] = micros(rec[c])
        out[rec["provider_id"]] = rec
    return out


def apply_sequentially(accounts: dict[str, dict], logins: list[dict], order=("login_us",), trace=None):
    """Returns (final accounts by provider_id, outcome by login_id, user_id by login_id).

    When ``trace`` is a dict it receives, per login_id, the account row right
    after a created or updated login and, for a duplicate email, the holder's
    user_id and whether it was stored before the batch.
    """
    accounts = {k: dict(v) for k, v in accounts.items()}
    stored_ids = {a["user_id"] for a in accounts.values()}
    emails = {a["email"]: a["user_id"] for a in accounts.values()}
    outcomes, users = {}, {}
    for login in sorted(logins, key=lambda r: tuple(r[c] for c in order) + (r["login_id"],)):
        pid = login["provider_id"]
        good = (filled(login["access_token"]) and filled(login["refresh_token"])
                and login["expires_us"] is not None)
        if pid is not None and pid in accounts:
            acct = accounts[pid]
            if good:
                acct.update(access_token=login["access_token"], refresh_token=login["refresh_token"],
                            token_expires_at=login["expires_us"], updated_at=login["login_us"])
                outcomes[login["login_id"]] = "updated"
                users[login["login_id"]] = acct["user_id"]
                if trace is not None:
                    trace[login["login_id"]] = dict(acct)
            else:
                outcomes[login["login_id"]] = "rejected_invalid"
            continue
        valid = good and all(filled(login[c]) for c in ("provider_id", "display_name", "email", "country"))
        if not valid:
            outcomes[login["login_id"]] = "rejected_invalid"
        elif login["email"] in emails:
            outcomes[login["login_id"]] = "rejected_duplicate_email"
            if trace is not None:
                holder = emails[login["email"]]
                trace[login["login_id"]] = {"holder": holder, "holder_is_stored": holder in stored_ids}
        else:
            user_id = hashlib.md5(pid.encode("utf-8")).hexdigest()[:24]
            accounts[pid] = {
                "user_id": user_id, "provider_id": pid, "display_name": login["display_name"],
                "email": login["email"], "country": login["country"],
                "access_token": login["access_token"], "refresh_token": login["refresh_token"],
                "token_expires_at": login["expires_us"], "created_at": login["login_us"],
                "updated_at": login["login_us"]}
            emails[login["email"]] = user_id
            outcomes[login["login_id"]] = "created"
            users[login["login_id"]] = user_id
            if trace is not None:
                trace[login["login_id"]] = dict(accounts[pid])
    return accounts, outcomes, users
