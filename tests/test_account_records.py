"""Data export and erasure: nothing is missed, no credential appears, and one account can be read alone."""

from __future__ import annotations

import json
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from earshot.operators import records
from earshot.plans import support
from earshot.sources.tables import SCHEMAS
from tests.compare import duckdb_connection

OWNED = """
SELECT user_id, 'accounts' AS source, user_id AS record_id, updated_at AS recorded_at FROM accounts
UNION SELECT user_id, 'token_grants', user_id, fetched_at FROM token_grants
UNION SELECT user_id, 'auth_sessions', token_hash, issued_at FROM auth_sessions
UNION SELECT user_id, 'provider_responses', response_id::VARCHAR, requested_at FROM provider_responses
UNION SELECT user_id, 'plays', play_id::VARCHAR, played_at FROM plays
UNION SELECT user_id, 'chat_messages', message_id::VARCHAR, sent_at FROM chat_messages
"""


@pytest.fixture(scope="module")
def export(spark, sf001):
    return support.account_data_export(spark, sf001).cache()


def test_export_has_each_record_of_stored_accounts_once(export, sf001):
    con = duckdb_connection(sf001)
    want = con.execute(f"SELECT source, count(*) FROM ({OWNED}) WHERE user_id IN (SELECT user_id FROM accounts) GROUP BY 1").fetchall()
    found = {row.source: row["count"] for row in export.groupBy("source").count().collect()}
    assert found.pop("login_events") > 0 and found.pop("api_requests") > 0 and found == dict(want)
    assert export.count() == export.select("user_id", "source", "record_id").distinct().count()


def test_export_holds_no_credentials(export, spark, sf001):
    secrets = [value for row in spark.read.parquet(f"{sf001}/accounts.parquet").limit(40).collect()
               for value in (row.access_token, row.refresh_token)]
    rows = export.where(F.col("record").rlike("|".join(secrets)) | F.col("record").rlike("(access|refresh|session)_token|Bearer"))
    assert rows.count() == 0
    play = export.where("source = 'plays'").first()
    assert set(json.loads(play.record)) == {"track_id", "ms_played", "ingested_at"}


def test_plays_are_shuffled_once_before_they_are_written(spark, sf001, monkeypatch):
    plans = []
    monkeypatch.setattr(records, "write_records", lambda rows, path: plans.append(rows))
    monkeypatch.setattr(records, "read_records", lambda spark, path: None)
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        # As with an account table that is too large to be sent to every task.
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        support.account_data_export(spark, sf001)
        plan = plans[0].where("source = 'plays'")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    assert plan.count("Exchange hashpartitioning(") == 2  # the plays and the accounts


def test_one_account_is_read_without_the_other_files(spark, tmp_path):
    rows = [(f"u{at % 40}", "plays", str(at), None, "{}") for at in range(4000)]
    path = f"{tmp_path}/export"
    records.write_records(spark.createDataFrame(
        rows, "user_id string, source string, record_id string, recorded_at timestamp, record string"), path)
    alone, every = records.read_records(spark, path, "u7"), records.read_records(spark, path)
    assert alone.count() == 100 and every.count() == 4000
    read = {row.file for row in alone.select(F.input_file_name().alias("file")).distinct().collect()}
    folders = {file.split("/")[-2] for file in read}
    assert len(folders) == 1 and len({file.split("/")[-2] for file in every.inputFiles()}) > 20
    plan = alone._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(shard" in plan


def test_records_are_made_once_and_a_large_account_is_split(spark, tmp_path):
    made = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            made.add(batch.num_rows)
            yield batch

    kind = "user_id string, source string, record_id string, recorded_at timestamp, record string"
    rows = spark.range(0, 20_000, numPartitions=8).select(
        F.lit("u").alias("user_id"), F.lit("plays").alias("source"), F.col("id").cast("string").alias("record_id"),
        F.lit(None).cast("timestamp").alias("recorded_at"), F.sha2(F.col("id").cast("string"), 256).alias("record"))
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    try:
        spark.conf.set(size, "200k")
        records.write_records(rows.mapInArrow(count, kind), f"{tmp_path}/export")
    finally:
        spark.conf.set(size, before)
    alone = records.read_records(spark, f"{tmp_path}/export", "u")
    assert made.value == alone.count() == 20_000
    assert len(alone.inputFiles()) > 2


def test_copies_count_once_and_odd_users_are_left_out(spark):
    at = datetime(2025, 1, 1, tzinfo=timezone.utc)
    tables = {name: spark.createDataFrame([], SCHEMAS[name]) for name in records.DATED_BY}
    tables["accounts"] = spark.createDataFrame([("u", "p", *"nectr", at, at, at)], SCHEMAS["accounts"])
    plays = [(1, "u", None, at, None, at), (1, "u", None, at, None, at), (2, "u", 5, at, 9, at), (3, None, 5, at, 9, at), (4, "gone", 5, at, 9, at)]
    tables["plays"] = records.distinct_in_slices(spark.createDataFrame(plays, SCHEMAS["plays"]))
    found = records.account_records(tables, spark.createDataFrame([], "login_id long, provider_id string")).where("source = 'plays'")
    late = '"ingested_at":"2025-01-01T00:00:00.000000Z"'
    assert sorted((row.user_id, row.record_id, row.record) for row in found.collect()) == [
        ("u", "1", f'{{"track_id":null,"ms_played":null,{late}}}'), ("u", "2", f'{{"track_id":5,"ms_played":9,{late}}}')]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_a_second_erasure_removes_nothing(spark, request, which):
    data_dir = request.getfixturevalue(which)
    tables = {name: spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet") for name in ("accounts", *records.ERASED)}
    removed = records.departed_records(tables).cache()
    left = {name: records.without_records(tables[name], name, removed) for name in records.ERASED}
    assert removed.count() > 0
    assert records.departed_records({"accounts": tables["accounts"], **left}).count() == 0
