"""Scores of the URL models against a plain model, on URLs made up for the tests."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from earshot.llm import url_filter
from earshot.llm.url_filter import HELD_OUT, ORDER, SMOOTHING


def plain_scores(urls, learned):
    """``urls`` maps each URL to whether it is allowed (None: undecided) and how often it occurs."""
    counts = {True: Counter(), False: Counter()}
    for url, (allow, times) in urls.items():
        if allow is not None and learned[url]:
            padded = "\x02" * ORDER + url
            for at in range(ORDER, len(padded)):
                for order in range(ORDER + 1):
                    counts[allow][padded[at - order:at], padded[at]] += times
                    counts[allow][padded[at - order:at], None] += times

    def chance(kind, context, char):
        rate = 1 / 65536
        for order in range(ORDER + 1):
            key = context[ORDER - order:]
            rate = (counts[kind][key, char] + SMOOTHING * rate) / (counts[kind][key, None] + SMOOTHING)
        return rate

    scores = {}
    for url in urls:
        padded = "\x02" * ORDER + url
        scores[url] = sum(math.log(chance(False, padded[at - ORDER:at], padded[at]) / chance(True, padded[at - ORDER:at], padded[at]))
                          for at in range(ORDER, len(padded))) / len(url)
    return scores


@pytest.mark.parametrize("frequent", [1e-4, 0.02, 1.0])
def test_scores_equal_a_plain_model(spark, monkeypatch, frequent):
    monkeypatch.setattr(url_filter, "FREQUENT", frequent)
    draw = random.Random(2)
    urls = [f"http://{draw.choice(['a.org', 'b.com', 'c.net'])}/{draw.choice(['fr', 'de', 'é'])}/{draw.randrange(40)}?q={draw.choice('xyz')}"
            for _ in range(300)] + ["z", "http://c.net/" + "long" * 5000]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = url_filter.judge_urls(pages).collect()
    allow = {urls[r.page_id]: None if r.rule is None else r.verdict == "allow" for r in rows}
    learned = {r.url: r.learned for r in pages.select("url", (F.pmod(F.xxhash64("url"), F.lit(HELD_OUT)) != 0).alias("learned")).collect()}
    want = plain_scores({url: (allow[url], times) for url, times in Counter(urls).items()}, learned)
    assert len(rows) == len(urls)
    for row in rows:
        assert row.score == pytest.approx(want[urls[row.page_id]], abs=1e-9)
