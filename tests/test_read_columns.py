"""Queries on sign-ins and requests read only the columns they need."""

from __future__ import annotations

import re

import pytest

from earshot.plans import accounts, inputs


@pytest.mark.parametrize("query, unread", [
    (accounts.token_expiry, ("profile_json", "session_token")),
    (accounts.parse_login_profiles, ("grant_json", "session_token")),
    (accounts.parse_login_grants, ("profile_json", "session_token")),
    (accounts.lookup_by_provider_id, ("grant_json", "session_token")),
    (inputs.audited_requests, ("limit_raw", "offset_raw")),
])
def test_scans_leave_out_unused_columns(spark, sf001, query, unread):
    plan = query(spark, sf001)._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    schemas = " ".join(re.findall(r"ReadSchema: (.*)", plan))
    assert schemas and not any(column in schemas for column in unread)
