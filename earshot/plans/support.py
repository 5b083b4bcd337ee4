"""Queries that answer for the data of single users: access requests, audits and erasure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from earshot.operators import profile_history as history
from earshot.operators import records
from earshot.plans import inputs
from earshot.plans.accounts import PARSED_LOGINS_CTE
from earshot.plans.requests import AUDITED_REQUESTS_CTE
from earshot.session import new_run_dir
from earshot.sources.store import VersionedTable
from earshot.sources.tables import SCHEMAS, read_distinct, read_table


def account_data_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes everything held about each account, without credentials, and returns it.

    ``operators.records.read_records`` reads one account's part of it alone.
    """
    tables = {name: read_distinct(spark, data_dir, name) for name in records.DATED_BY}
    for name in ("plays", "chat_messages"):
        tables[name] = records.distinct_in_slices(read_table(spark, data_dir, name))
    path = f"{new_run_dir(spark, 'account_data_export')}/records"
    records.write_records(records.account_records(tables, inputs.parsed_logins(spark, data_dir, ("provider_id",))), path)
    return records.read_records(spark, path)


def request_profiles_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each authenticated request with the user's provider profile as it was then; writes the profile history."""
    logins = inputs.parsed_logins(spark, data_dir, ("login_at", "provider_id", "profile_ok", *history.PROFILE)).where("profile_ok")
    table = VersionedTable(spark, new_run_dir(spark, "profile_history"))
    periods = table.read(table.write(history.profile_history(inputs.accounts(spark, data_dir), logins)))
    return history.profiles_as_of(inputs.audited_requests(spark, data_dir).where("outcome = 'ok'"), periods)


def departed_user_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes six tables anew without the records of users whose account is gone, and returns what was removed."""
    root = new_run_dir(spark, "departed_user_erasure")
    tables = {name: read_table(spark, data_dir, name) for name in ("accounts", *records.ERASED)}
    log = VersionedTable(spark, f"{root}/removed")
    removed = log.read(log.write(records.departed_records(tables)))
    for name in records.ERASED:
        VersionedTable(spark, f"{root}/{name}", SCHEMAS[name]).write(records.without_records(tables[name], name, removed))
    return removed


# ---------------------------------------------------------------------------
# The same results in DuckDB SQL, over the tables registered as views by name;
# the tests compare each query with its SQL.
# ---------------------------------------------------------------------------
REQUEST_PROFILES_AS_OF_SQL = f"""
WITH {AUDITED_REQUESTS_CTE}, {PARSED_LOGINS_CTE},
entries AS (
  SELECT user_id, created_at AS moment, NULL::BIGINT AS login_id, display_name, email, country FROM accounts
  UNION ALL
  SELECT a.user_id, l.login_at, l.login_id, l.display_name, l.email, l.country
  FROM logins l JOIN accounts a ON a.provider_id = l.provider_id WHERE l.profile_ok),
single AS (
  SELECT *, {{'d': display_name, 'e': email, 'c': country}} AS profile FROM entries
  QUALIFY row_number() OVER (PARTITION BY user_id, moment ORDER BY login_id DESC NULLS LAST) = 1),
changes AS (
  SELECT * FROM single
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY moment) = 1
       OR profile IS DISTINCT FROM lag(profile) OVER (PARTITION BY user_id ORDER BY moment)),
periods AS (SELECT *, moment AS valid_from, lead(moment) OVER (PARTITION BY user_id ORDER BY moment) AS valid_to FROM changes)
SELECT r.request_id, r.request_at, r.user_id, p.display_name, p.email, p.country, p.valid_from, p.valid_to
FROM audit r LEFT JOIN periods p
ON p.user_id = r.user_id AND r.request_at >= p.valid_from AND (p.valid_to IS NULL OR r.request_at < p.valid_to)
WHERE r.outcome = 'ok'
"""

DEPARTED_USER_ERASURE_SQL = f"""
WITH {AUDITED_REQUESTS_CTE},
held AS (
  SELECT 'auth_sessions' AS source, token_hash AS record_id, user_id FROM auth_sessions
  UNION SELECT 'token_grants', user_id, user_id FROM token_grants
  UNION SELECT 'provider_responses', response_id::VARCHAR, user_id FROM provider_responses
  UNION SELECT 'plays', play_id::VARCHAR, user_id FROM plays
  UNION SELECT 'chat_messages', message_id::VARCHAR, user_id FROM chat_messages
  UNION SELECT 'api_requests', request_id::VARCHAR, user_id
        FROM hashed JOIN auth_sessions USING (token_hash))
SELECT source, record_id, user_id FROM held WHERE user_id NOT IN (SELECT user_id FROM accounts)
"""
