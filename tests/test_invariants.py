"""Invariants: one outcome per key, pages tile rankings, partitioning changes nothing."""

from __future__ import annotations

from pyspark.sql import functions as F

from earshot.operators import accounts as A
from earshot.operators import ranking
from earshot.plans import accounts, inputs
from tests.compare import spark_rows


def test_every_request_gets_exactly_one_outcome(spark, odd):
    audited = inputs.audited_requests(spark, odd)
    raw_ids = inputs.requests(spark, odd).select("request_id").distinct().count()
    assert audited.count() == raw_ids
    assert audited.where(F.col("outcome").isNull()).count() == 0
    assert audited.where((F.col("outcome") == "ok") != F.col("user_id").isNotNull()).count() == 0


def test_pages_tile_the_ranking(spark, sf001):
    ranked = ranking.rank_tracks(inputs.plays(spark, sf001))
    deepest = ranked.agg(F.max("rank")).collect()[0][0]
    pages = None
    for offset in range(0, deepest, 10):
        page = ranking.page(ranked, limit=10, offset=offset)
        pages = page if pages is None else pages.unionByName(page)
    assert spark_rows(pages) == spark_rows(ranked)


def test_repartitioned_input_gives_the_same_batch(spark, sf001):
    stored, logins = inputs.accounts(spark, sf001), inputs.parsed_logins(spark, sf001)
    first = A.apply_login_batch(stored, logins)
    second = A.apply_login_batch(stored.repartition(3), logins.repartition(11, "email"))
    assert spark_rows(first.accounts) == spark_rows(second.accounts)
    assert spark_rows(first.outcomes.select("login_id", "user_id", "outcome")) == \
        spark_rows(second.outcomes.select("login_id", "user_id", "outcome"))
