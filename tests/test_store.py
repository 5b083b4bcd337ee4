"""The versioned table store: complete versions only, never over a version in use."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from earshot.plans import accounts, inputs, refresh
from earshot.sources.store import VersionedTable
from tests.compare import spark_rows


def test_reads_only_complete_versions_and_never_reuses_a_number(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"))
    assert table.latest_version() is None
    assert table.write(spark.createDataFrame([(1,)], "x int")) == 0
    # A version left without its completion marker, as by a failed writer.
    (tmp_path / "t" / "v=00000001").mkdir()
    (tmp_path / "t" / "v=00000001" / "part-0.parquet").write_bytes(b"not parquet")
    assert table.versions() == [0]
    assert [r.x for r in table.read().collect()] == [1]
    assert table.write(spark.createDataFrame([(2,)], "x int")) == 2
    assert [r.x for r in table.read().collect()] == [2]
    assert [r.x for r in table.read(0).collect()] == [1]
    with pytest.raises(FileNotFoundError):
        table.read(1)


def test_explicit_version_is_rewritten_only_when_asked(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"))
    table.write(spark.createDataFrame([(1,)], "x int"), version=3)
    with pytest.raises(Exception):
        table.write(spark.createDataFrame([(2,)], "x int"), version=3)
    table.write(spark.createDataFrame([(2,)], "x int"), version=3, overwrite=True)
    assert [r.x for r in table.read(3).collect()] == [2]


def test_snapshot_round_trip_keeps_instants(spark, sf001):
    assert spark_rows(accounts.accounts_snapshot(spark, sf001)) == spark_rows(inputs.accounts(spark, sf001))


def test_a_change_is_made_again_when_another_writer_was_faster(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"))
    with pytest.raises(FileNotFoundError):
        table.update(lambda stored: stored)
    assert table.update(lambda stored: stored, initial=spark.createDataFrame([(1, 1)], "x int, y int")) == 0
    tries = []

    def slow(stored):
        tries.append(stored)
        if len(tries) == 1:
            table.update(lambda other: other.withColumn("y", F.lit(7)))
        return stored.withColumn("x", F.lit(5))

    assert table.update(slow, step="s") == 2
    assert len(tries) == 2 and table.has_step("s") and table.step_base("s") == 1
    assert [tuple(row) for row in table.read().collect()] == [(5, 7)]
    assert not list((tmp_path / "t").glob("_staged-*"))


def test_sign_ins_during_a_refresh_run_survive(spark, sf001, tmp_path, monkeypatch):
    store, apply_refresh, runs = str(tmp_path / "store"), refresh.R.apply_refresh, []
    stored = inputs.accounts(spark, sf001)

    def overtaken(current, grants):
        runs.append(current)
        if len(runs) == 1:
            accounts.run_login_batch(spark, stored, inputs.parsed_logins(spark, sf001), store)
        return apply_refresh(current, grants)

    monkeypatch.setattr(refresh.R, "apply_refresh", overtaken)
    written = refresh.run_token_refresh(spark, stored, inputs.token_grants(spark, sf001), store)["accounts"]
    signed_in = accounts.login_batch_upsert(spark, sf001)
    want = apply_refresh(signed_in, refresh.ingest.parse_refresh_grants(inputs.token_grants(spark, sf001)))
    assert len(runs) == 2
    assert spark_rows(written) == spark_rows(want.select(*written.columns))
