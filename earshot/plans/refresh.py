"""Queries of the token refresh run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from earshot.operators import refresh as R
from earshot.operators.accounts import ACCOUNT_COLUMNS
from earshot.plans import inputs
from earshot.session import new_run_dir
from earshot.sources import ingest
from earshot.sources.store import VersionedTable
from earshot.sources.tables import ACCOUNTS


def _refreshed(spark: SparkSession, data_dir: str) -> DataFrame:
    grants = ingest.parse_refresh_grants(inputs.token_grants(spark, data_dir))
    return R.apply_refresh(inputs.accounts(spark, data_dir), grants)


def run_token_refresh(spark: SparkSession, accounts: DataFrame, grants: DataFrame,
                      store_root: str) -> dict[str, DataFrame]:
    """Refresh due accounts and write the next account version and the outcomes.

    The newest version of the store is refreshed, also when sign-ins change it
    meanwhile; ``accounts`` is where an empty store starts from. The outcome log
    holds user_id, outcome and the new expiry only: no token.
    """
    result = None

    def refreshed(stored: DataFrame) -> DataFrame:
        nonlocal result
        result = R.apply_refresh(stored, ingest.parse_refresh_grants(grants))
        return result.select(*ACCOUNT_COLUMNS)

    table = VersionedTable(spark, f"{store_root}/accounts", ACCOUNTS)
    version = table.update(refreshed, initial=accounts)
    outcome_log = VersionedTable(spark, f"{store_root}/refresh_outcomes")
    outcome_log.write(result.select("user_id", "outcome", "token_expires_at"), version=version)
    return {"accounts": table.read(version), "outcomes": outcome_log.read(version)}


def refresh_due(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts whose token has expired or expires within the margin, with ms left."""
    return R.refresh_due(inputs.accounts(spark, data_dir))


def token_refresh_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the refresh and return the next account table, as written."""
    written = run_token_refresh(spark, inputs.accounts(spark, data_dir),
                                inputs.token_grants(spark, data_dir),
                                new_run_dir(spark, "token_refresh"))
    return written["accounts"]


def refresh_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the refresh run refreshed, skipped or failed each account."""
    return _refreshed(spark, data_dir).select("user_id", "outcome", "token_expires_at")


def parse_refresh_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """The token fields of each refresh response, and whether it is an error."""
    return ingest.parse_refresh_grants(inputs.token_grants(spark, data_dir))


# ---------------------------------------------------------------------------
# The same results in DuckDB SQL, over the tables registered as views by name;
# the tests compare each query with its SQL.
# ---------------------------------------------------------------------------
REFRESH_DUE_SQL = """
SELECT user_id, token_expires_at,
       (epoch_us(token_expires_at) - epoch_us(TIMESTAMPTZ '2025-07-01 00:00:00+00')) // 1000 AS ms_left
FROM accounts
WHERE epoch_us(token_expires_at) - epoch_us(TIMESTAMPTZ '2025-07-01 00:00:00+00') < 300000000
"""

PARSED_REFRESH_GRANTS_CTE = """
bodies AS (
  SELECT user_id, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS b
  FROM token_grants),
grants AS (
  SELECT user_id,
         json_extract_string(b, '$.access_token') AS access_token,
         json_extract_string(b, '$.refresh_token') AS refresh_token,
         CASE WHEN json_type(b, '$.expires_in') IN ('BIGINT', 'UBIGINT')
                THEN CAST(json_extract_string(b, '$.expires_in') AS BIGINT)
              WHEN json_type(b, '$.expires_in') = 'VARCHAR'
                   AND regexp_full_match(json_extract_string(b, '$.expires_in'), '[0-9]{1,18}')
                THEN CAST(json_extract_string(b, '$.expires_in') AS BIGINT) END AS expires_in,
         coalesce(json_exists(b, '$.error'), false) AS is_error
  FROM bodies)
"""

PARSE_REFRESH_GRANTS_SQL = f"""
WITH {PARSED_REFRESH_GRANTS_CTE}
SELECT user_id, access_token, refresh_token, expires_in, is_error FROM grants
"""

REFRESHED_ACCOUNTS_CTE = f"""
{PARSED_REFRESH_GRANTS_CTE},
joined AS (
  SELECT a.*, g.access_token AS g_access, g.refresh_token AS g_refresh, g.expires_in AS g_ttl,
         epoch_us(a.token_expires_at) - epoch_us(TIMESTAMPTZ '2025-07-01 00:00:00+00') < 300000000 AS due
  FROM accounts a LEFT JOIN grants g USING (user_id)),
decided AS (
  SELECT *, due AND coalesce(g_access, '') <> '' AND g_ttl IS NOT NULL AS refreshed FROM joined)
"""

REFRESH_OUTCOMES_SQL = f"""
WITH {REFRESHED_ACCOUNTS_CTE}
SELECT user_id,
       CASE WHEN NOT due THEN 'not_due' WHEN refreshed THEN 'refreshed' ELSE 'refresh_failed' END AS outcome,
       CASE WHEN refreshed THEN TIMESTAMPTZ '2025-07-01 00:00:00+00' + to_microseconds(g_ttl * 1000000)
            ELSE token_expires_at END AS token_expires_at
FROM decided
"""

TOKEN_REFRESH_RUN_SQL = f"""
WITH {REFRESHED_ACCOUNTS_CTE}
SELECT user_id, provider_id, display_name, email, country,
       CASE WHEN refreshed THEN g_access ELSE access_token END AS access_token,
       CASE WHEN refreshed AND coalesce(g_refresh, '') <> '' THEN g_refresh ELSE refresh_token END AS refresh_token,
       CASE WHEN refreshed THEN TIMESTAMPTZ '2025-07-01 00:00:00+00' + to_microseconds(g_ttl * 1000000)
            ELSE token_expires_at END AS token_expires_at,
       created_at,
       CASE WHEN refreshed THEN TIMESTAMPTZ '2025-07-01 00:00:00+00' ELSE updated_at END AS updated_at
FROM decided
"""
