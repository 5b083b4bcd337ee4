"""Queries over the account table and the sign-in batch.

Each public function takes ``(spark, data_dir)``, where ``data_dir`` holds the
app's tables as ``<name>.parquet``, and returns a DataFrame. Queries whose job
must leave a table behind (the next account version, the outcome log, the
session table, the public table, the quarantine table) write it into a fresh
run folder of the workspace (see ``earshot.session``) and return what was
written, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.functions import columns as C
from earshot.operators import accounts as A
from earshot.plans import inputs
from earshot.session import new_run_dir
from earshot.sources import ingest
from earshot.sources.store import VersionedTable
from earshot.sources.tables import ACCOUNTS, distinct_rows


# ---------------------------------------------------------------------------
# Jobs that write
# ---------------------------------------------------------------------------
def run_login_batch(spark: SparkSession, accounts: DataFrame, logins: DataFrame,
                    store_root: str, order: tuple[str, ...] = A.DEFAULT_ORDER) -> dict[str, DataFrame]:
    """Apply a sign-in batch and write its results under ``store_root``.

    Changes the newest account version, or ``accounts`` in an empty store, into the
    next one. Also writes the outcome of every sign-in and the sessions issued for accepted ones. No token
    reaches the outcome log. Returns the new account version and outcomes, and
    the whole session table, read back.
    """
    batch = None

    def signed_in(stored: DataFrame) -> DataFrame:
        nonlocal batch
        batch = A.apply_login_batch(stored, logins, order)
        return batch.accounts.select(*A.ACCOUNT_COLUMNS)

    table = VersionedTable(spark, f"{store_root}/accounts", ACCOUNTS)
    version = table.update(signed_in, initial=accounts)
    outcome_log = VersionedTable(spark, f"{store_root}/login_outcomes")
    logged = outcome_log.write(batch.outcomes.select("login_id", "login_at", "provider_id", "user_id", "outcome"))
    session_table = VersionedTable(spark, f"{store_root}/sessions")
    session_table.write(A.session_claims(batch.outcomes))
    return {"accounts": table.read(version), "outcomes": outcome_log.read(logged),
            "sessions": session_table.read_all()}


def _batch(spark: SparkSession, data_dir: str):
    return A.apply_login_batch(inputs.accounts(spark, data_dir), inputs.parsed_logins(spark, data_dir))


# ---------------------------------------------------------------------------
# Lookups and projections
# ---------------------------------------------------------------------------
def lookup_by_provider_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct sign-in with the user_id of the stored account of its provider id."""
    logins = inputs.parsed_logins(spark, data_dir, ("provider_id",))
    return A.lookup_by_provider_id(logins, inputs.accounts(spark, data_dir)).select(
        "login_id", "provider_id", "user_id")


def lookup_by_user_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each issued session with whether its account still exists, and the account's name and country."""
    keys = inputs.sessions(spark, data_dir).select("token_hash", "user_id")
    return A.lookup_by_user_id(keys, inputs.accounts(spark, data_dir)).select(
        "token_hash", "user_id", "found", "display_name", "country")


def public_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the credential-free account table and returns it read back."""
    table = VersionedTable(spark, new_run_dir(spark, "public_profiles"))
    version = table.write(A.public_profiles(inputs.accounts(spark, data_dir)))
    return table.read(version)


def email_case_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored accounts whose emails collide once lower-cased (they stay distinct accounts)."""
    return A.email_case_collisions(inputs.accounts(spark, data_dir))


def accounts_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the accounts as the next version and read the newest complete one."""
    table = VersionedTable(spark, f"{new_run_dir(spark, 'accounts_snapshot')}/accounts", ACCOUNTS)
    table.write(inputs.accounts(spark, data_dir))
    return table.read()


# ---------------------------------------------------------------------------
# The sign-in batch
# ---------------------------------------------------------------------------
def login_batch_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the sign-in batch and return the next account table, as written."""
    written = run_login_batch(spark, inputs.accounts(spark, data_dir),
                              inputs.parsed_logins(spark, data_dir),
                              new_run_dir(spark, "login_batch"))
    return written["accounts"]


def login_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the batch did with each distinct sign-in, and to which account."""
    return _batch(spark, data_dir).outcomes.select("login_id", "user_id", "outcome")


def create_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The accounts the batch creates, as they are when created."""
    return _batch(spark, data_dir).created.select(*A.ACCOUNT_COLUMNS)


def enforce_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first-time sign-ins allowed to create accounts with both keys unique."""
    candidates = A.creation_candidates(inputs.parsed_logins(spark, data_dir),
                                       inputs.accounts(spark, data_dir))
    return A.accept_first_claims(candidates).select("login_id", "provider_id", "email", "login_at")


def update_login_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored accounts with the tokens of their last good sign-in; profiles untouched."""
    return A.update_login_tokens(inputs.accounts(spark, data_dir),
                                 inputs.parsed_logins(spark, data_dir)).select(*A.ACCOUNT_COLUMNS)


def new_account_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provider ids first seen in the batch, with their stable account key."""
    # Copies of a sign-in cannot change its provider's first one, so they need not be collapsed.
    return A.new_account_keys(ingest.parse_logins(inputs.raw_login_events(spark, data_dir)), inputs.accounts(spark, data_dir))


def session_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issues sessions for accepted sign-ins, appends them to the session table and returns all of it."""
    written = run_login_batch(spark, inputs.accounts(spark, data_dir),
                              inputs.parsed_logins(spark, data_dir),
                              new_run_dir(spark, "login_batch"))
    return written["sessions"]


def account_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch's change feed: created accounts and accounts with new tokens."""
    before = inputs.accounts(spark, data_dir)
    batch = A.apply_login_batch(before, inputs.parsed_logins(spark, data_dir))
    return A.account_changes(before, batch.accounts, batch.outcomes)


def email_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each sign-in refused for a taken email, the account holding it."""
    stored = inputs.accounts(spark, data_dir)
    batch = A.apply_login_batch(stored, inputs.parsed_logins(spark, data_dir))
    return A.email_conflicts(batch.outcomes, stored, batch.kept_claims)


def login_outcomes_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sign-in outcomes per UTC day, with the accounts they touched."""
    outcomes = _batch(spark, data_dir).outcomes
    return (outcomes.groupBy(C.utc_day("login_at").alias("day"), "outcome")
                    .agg(F.count(F.lit(1)).alias("logins"),
                         F.countDistinct("user_id").alias("accounts")))


def profile_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored accounts whose latest readable provider profile differs from the stored one."""
    return A.profile_drift(inputs.accounts(spark, data_dir), inputs.parsed_logins(spark, data_dir))


# ---------------------------------------------------------------------------
# Parsing and validation of landed sign-ins
# ---------------------------------------------------------------------------
def parse_login_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four profile fields of each distinct sign-in, exactly as sent."""
    return inputs.parsed_logins(spark, data_dir, ("provider_id", "email", "display_name", "country")).select(
        "login_id", "provider_id", "email", "display_name", "country")


def parse_login_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """The token fields and lifetime of each distinct sign-in's grant."""
    return inputs.parsed_logins(spark, data_dir, ("access_token", "refresh_token", "expires_in")).select(
        "login_id", "access_token", "refresh_token", "expires_in")


def validate_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """The required account fields each distinct sign-in lacks."""
    # Validated before copies are collapsed, so that no parsed field is shuffled.
    validated = ingest.validate_logins(ingest.parse_logins(inputs.raw_login_events(spark, data_dir)))
    return distinct_rows(validated, "login_id", ("missing_fields", "is_valid"))


def token_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """The instant each sign-in's provider token expires."""
    return inputs.parsed_logins(spark, data_dir, ("login_at", "expires_in", "token_expires_at")).select(
        "login_id", "login_at", "expires_in", "token_expires_at")


def malformed_login_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the quarantine table (no credential or JSON text) and returns it."""
    logins = inputs.parsed_logins(spark, data_dir, ("login_at", "received_at", "profile_ok", "grant_ok"))
    quarantined = (logins.where(~F.col("profile_ok") | ~F.col("grant_ok"))
                         .select("login_id", "login_at", "received_at",
                                 (~F.col("profile_ok")).alias("bad_profile"),
                                 (~F.col("grant_ok")).alias("bad_grant")))
    table = VersionedTable(spark, new_run_dir(spark, "login_quarantine"))
    version = table.write(quarantined)
    return table.read(version)


def login_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sign-in callbacks that landed more than once, with their copy count."""
    events = inputs.raw_login_events(spark, data_dir)
    return (events.groupBy("login_id")
                  .agg(F.count(F.lit(1)).alias("copies"), F.max("received_at").alias("received_at"))
                  .where(F.col("copies") > 1))


# ---------------------------------------------------------------------------
# The same results in DuckDB SQL, over the tables registered as views by name;
# the tests compare each query with its SQL.
# ---------------------------------------------------------------------------
PARSED_LOGINS_CTE = """
events AS (SELECT DISTINCT ON (login_id) * FROM login_events),
payloads AS (
  SELECT login_id, login_at, received_at, session_token,
         CASE WHEN json_valid(profile_json) AND json_type(profile_json) = 'OBJECT'
              THEN profile_json END AS pj,
         CASE WHEN json_valid(grant_json) AND json_type(grant_json) = 'OBJECT'
              THEN grant_json END AS gj
  FROM events),
logins AS (
  SELECT login_id, login_at, received_at, session_token,
         pj IS NOT NULL AS profile_ok, gj IS NOT NULL AS grant_ok,
         json_extract_string(pj, '$.id') AS provider_id,
         json_extract_string(pj, '$.email') AS email,
         json_extract_string(pj, '$.display_name') AS display_name,
         json_extract_string(pj, '$.country') AS country,
         json_extract_string(gj, '$.access_token') AS access_token,
         json_extract_string(gj, '$.refresh_token') AS refresh_token,
         CASE WHEN json_type(gj, '$.expires_in') IN ('BIGINT', 'UBIGINT')
                THEN CAST(json_extract_string(gj, '$.expires_in') AS BIGINT)
              WHEN json_type(gj, '$.expires_in') = 'VARCHAR'
                   AND regexp_full_match(json_extract_string(gj, '$.expires_in'), '[0-9]{1,18}')
                THEN CAST(json_extract_string(gj, '$.expires_in') AS BIGINT) END AS expires_in
  FROM payloads),
checked AS (
  SELECT *, login_at + to_microseconds(expires_in * 1000000) AS token_expires_at,
         list_filter([
           CASE WHEN coalesce(provider_id, '') = '' THEN 'provider_id' END,
           CASE WHEN coalesce(display_name, '') = '' THEN 'display_name' END,
           CASE WHEN coalesce(email, '') = '' THEN 'email' END,
           CASE WHEN coalesce(country, '') = '' THEN 'country' END,
           CASE WHEN coalesce(access_token, '') = '' THEN 'access_token' END,
           CASE WHEN coalesce(refresh_token, '') = '' THEN 'refresh_token' END,
           CASE WHEN expires_in IS NULL THEN 'token_expires_at' END], lambda x: x IS NOT NULL) AS missing_fields
  FROM logins)
"""

PARSE_LOGIN_PROFILES_SQL = f"""
WITH {PARSED_LOGINS_CTE}
SELECT login_id, provider_id, email, display_name, country FROM checked
"""

PARSE_LOGIN_GRANTS_SQL = f"""
WITH {PARSED_LOGINS_CTE}
SELECT login_id, access_token, refresh_token, expires_in FROM checked
"""

VALIDATE_LOGINS_SQL = f"""
WITH {PARSED_LOGINS_CTE}
SELECT login_id, missing_fields, len(missing_fields) = 0 AS is_valid FROM checked
"""

TOKEN_EXPIRY_SQL = f"""
WITH {PARSED_LOGINS_CTE}
SELECT login_id, login_at, expires_in, token_expires_at FROM checked
"""

MALFORMED_LOGIN_EVENTS_SQL = f"""
WITH {PARSED_LOGINS_CTE}
SELECT login_id, login_at, received_at, NOT profile_ok AS bad_profile, NOT grant_ok AS bad_grant
FROM checked WHERE NOT profile_ok OR NOT grant_ok
"""

LOGIN_REDELIVERIES_SQL = """
SELECT login_id, count(*) AS copies, max(received_at) AS received_at
FROM login_events GROUP BY login_id HAVING count(*) > 1
"""

LOOKUP_BY_PROVIDER_ID_SQL = f"""
WITH {PARSED_LOGINS_CTE}
SELECT l.login_id, l.provider_id, a.user_id
FROM checked l LEFT JOIN accounts a ON a.provider_id = l.provider_id
"""

LOOKUP_BY_USER_ID_SQL = """
SELECT s.token_hash, s.user_id, a.user_id IS NOT NULL AS found, a.display_name, a.country
FROM auth_sessions s LEFT JOIN accounts a ON a.user_id = s.user_id
"""

PUBLIC_PROFILES_SQL = """
SELECT user_id, provider_id, display_name, email, country, created_at, updated_at FROM accounts
"""

ACCOUNTS_SNAPSHOT_SQL = """
SELECT user_id, provider_id, display_name, email, country, access_token, refresh_token,
       token_expires_at, created_at, updated_at
FROM accounts
"""

EMAIL_CASE_COLLISIONS_SQL = """
WITH keyed AS (SELECT user_id, email, lower(email) AS email_key FROM accounts),
sharing AS (SELECT email_key, count(*) AS accounts_sharing FROM keyed GROUP BY email_key HAVING count(*) >= 2)
SELECT k.user_id, k.email, k.email_key, s.accounts_sharing FROM keyed k JOIN sharing s USING (email_key)
"""

NEW_ACCOUNT_KEYS_SQL = f"""
WITH {PARSED_LOGINS_CTE}
SELECT provider_id, substr(md5(provider_id), 1, 24) AS user_id, min(login_at) AS first_login_at
FROM checked
WHERE provider_id IS NOT NULL AND provider_id NOT IN (SELECT provider_id FROM accounts)
GROUP BY provider_id
"""

UPDATE_LOGIN_TOKENS_SQL = f"""
WITH {PARSED_LOGINS_CTE},
good AS (
  SELECT provider_id, access_token, refresh_token, token_expires_at, login_at,
         row_number() OVER (PARTITION BY provider_id ORDER BY login_at DESC, login_id DESC) AS rn
  FROM checked
  WHERE coalesce(access_token, '') <> '' AND coalesce(refresh_token, '') <> ''
    AND expires_in IS NOT NULL AND provider_id IS NOT NULL)
SELECT a.user_id, a.provider_id, a.display_name, a.email, a.country,
       g.access_token, g.refresh_token, g.token_expires_at, a.created_at, g.login_at AS updated_at
FROM accounts a JOIN good g ON g.provider_id = a.provider_id AND g.rn = 1
"""

PROFILE_DRIFT_SQL = f"""
WITH {PARSED_LOGINS_CTE},
latest AS (
  SELECT *, row_number() OVER (PARTITION BY provider_id ORDER BY login_at DESC, login_id DESC) AS rn
  FROM checked WHERE profile_ok AND provider_id IS NOT NULL),
compared AS (
  SELECT a.user_id, l.login_id,
         list_filter([
           CASE WHEN l.display_name IS DISTINCT FROM a.display_name THEN 'display_name' END,
           CASE WHEN l.email IS DISTINCT FROM a.email THEN 'email' END,
           CASE WHEN l.country IS DISTINCT FROM a.country THEN 'country' END], lambda x: x IS NOT NULL) AS changed_fields
  FROM accounts a JOIN latest l ON l.provider_id = a.provider_id AND l.rn = 1)
SELECT * FROM compared WHERE len(changed_fields) > 0
"""
