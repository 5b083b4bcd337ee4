"""Physical plans: no Python rows, no cartesian products, pushdown and pruning."""

from __future__ import annotations

import contextlib
import inspect
import io

import pytest

from earshot.plans import accounts, listening, refresh, responses


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_refresh_filter_reaches_the_scan(spark, sf001):
    text = plan_text(refresh.refresh_due(spark, sf001))
    assert "PushedFilters: [IsNotNull(token_expires_at), LessThan(token_expires_at," in text


def test_window_filter_reaches_the_scan_and_prunes_columns(spark, sf001):
    text = plan_text(listening.rank_top_tracks(spark, sf001))
    assert "GreaterThanOrEqual(played_at," in text and "LessThan(played_at," in text
    assert "ReadSchema: struct<play_id:bigint,user_id:string,track_id:bigint,played_at:timestamp>" in text


def test_default_page_uses_a_group_limit(spark, sf001):
    assert "WindowGroupLimit" in plan_text(listening.page_top_tracks(spark, sf001))


def test_daily_report_reads_only_needed_columns(spark, sf001):
    text = plan_text(listening.daily_listeners(spark, sf001))
    assert "ingested_at" not in text and "track_id" not in text
