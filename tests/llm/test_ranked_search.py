"""Ranked search against scoring every document, on texts made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from earshot.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_ranking(docs, items, most):
    split = [(doc_id, Counter(terms_of(text))) for doc_id, text in docs]
    size, total = sum(bool(terms) for _, terms in split), sum(terms.total() for _, terms in split)
    held, ranking = Counter(term for _, terms in split for term in terms), []
    for item_id, text in items:
        weight = {t: math.floor(1000 * math.log((2 * size + 2) / (2 * held[t] + 1))) for t in set(terms_of(text))}
        scores = []
        for doc_id, terms in split:
            m = 50 + 50 * terms.total() * size // total
            score = sum(w * (10 ** 9 * terms[t] // (1000 * terms[t] + 20 * m)) for t, w in weight.items() if terms[t])
            if score:
                scores.append((-score, doc_id))
        ranking += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:most], 1)]
    return sorted(ranking)


def made_up_texts():
    draw = random.Random(11)
    words = [f"w{at}" for at in range(300)]
    weights = [1 / (at + 1) for at in range(300)]
    docs = [" ".join(draw.choices(words, weights, k=draw.randrange(1, 90))) for _ in range(900)]
    docs += [None, "", "...", "W1-w2_w3", "Été w5", "日本 w7"] + ["w1 w2 w3 w200"] * 30 + ["w9 " * 50_000]
    items = [" ".join(draw.choices(words, k=8)) for _ in range(12)] + ["w1, W1 w2!", "été", "unheard", "日本", "w200"]
    return list(enumerate(docs)), [(f"i{at}", item) for at, item in enumerate(items)]


@pytest.mark.parametrize("most,block_bytes,rows", [(10, 1 << 18, 8192), (50, 150, 100)])
def test_ranking_matches_scoring_every_document(spark, monkeypatch, most, block_bytes, rows):
    monkeypatch.setattr(ranked_search, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(ranked_search, "_MOST_ROWS", rows)
    docs, items = made_up_texts()
    found = ranked_search.rank_documents(
        spark.createDataFrame([(*doc, 1, "x") for doc in docs], "doc_id long, text string, item long, rank string").repartition(3),
        spark.createDataFrame([*items, items[0], ("none", None), ("empty", "")], "item_id string, text string"), most)
    assert sorted(map(tuple, found.collect())) == plain_ranking(docs, items, most)


def test_documents_without_id_come_last_among_equals(spark):
    docs = spark.createDataFrame([(None, "a b"), (7, "a b"), (3, "a b"), (4, "c")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id int, text string")
    assert [row.doc_id for row in ranked_search.rank_documents(docs, items).orderBy("rank").collect()] == [3, 7, None]


def test_empty_tables_give_no_ranking(spark):
    docs, items = spark.createDataFrame([(1, "a")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id int, text string")
    assert ranked_search.rank_documents(docs.where("false"), items).count() == 0
    assert ranked_search.rank_documents(docs, items.where("false")).count() == 0
