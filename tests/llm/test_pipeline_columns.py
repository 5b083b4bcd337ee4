"""Pipeline stages keep extra columns, whatever their names; all texts are made up for the tests."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from earshot.llm import pieces

EXTRA = ("row", "_row", "place", "score", "lang_pred", "_label", "_least", "_found", "spans", "text_key", "_key", "_id",
         "_copies", "_copy", "size", "rank", "component_id", "token_ids", "decoded", "count", "a.b")
WORDS = [hashlib.md5(str(n).encode()).hexdigest()[:6] for n in range(3000)]


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES[:-1])
def test_stages_keep_columns_named_like_their_own(spark, name, stage):
    rows = [(at, " ".join(WORDS[at % 40 * 20:at % 40 * 20 + 60]) + " username: bob password=hunter2hunter2", "en", "web", 1)
            for at in range(60)]
    docs = (spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
                 .select("*", *(F.concat(F.lit(f"{extra} "), "doc_id").alias(extra) for extra in EXTRA)))
    kept = stage(spark, docs, "")
    assert kept.columns == docs.columns
    found = kept.collect()
    assert found and all(row[extra] == f"{extra} {row.doc_id}" for row in found for extra in EXTRA)


def test_remembered_words_stay_within_their_limit(monkeypatch):
    path = corpus_pipeline.tokenizer_model()
    with open(path, "rb") as file:
        codec = pieces.PieceCodec(file.read())
    texts = [" ".join(WORDS[at:at + 50]) for at in range(0, 3000, 50)]
    want = [ids.tolist() for ids in codec.encode(texts)]
    codec.forget()
    monkeypatch.setattr(pieces, "_CACHE_BYTES", 20_000)
    found = []
    for text in texts:
        found += [ids.tolist() for ids in codec.encode([text])]
        assert codec.held < 60_000
    assert found == want and [codec.decode(ids) for ids in codec.encode(texts)] == texts
