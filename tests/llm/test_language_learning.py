"""Languages are learned from every labelled document; all texts are made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from earshot.llm import language_id


def test_words_of_two_documents_among_many_are_learned(spark):
    rare = ["zuqxivo", "wyjkepa", "qohvbix", "xefzugy"]
    docs = (spark.range(12_000).select(F.col("id").alias("doc_id"), F.lit("en").alias("lang"), F.when(
        F.col("id") % 3000 < 2, F.element_at(F.array(*map(F.lit, rare)), (F.floor(F.col("id") / 3000) + 1).cast("int")))
        .otherwise(F.concat(F.lit("plain words "), F.translate(F.hex("id"), "0123456789", "ghijklmnop"))).alias("text")))
    model = language_id.train_language_filter(docs)
    assert model.predict(rare)[1] == pytest.approx([1.0] * 4)
    scores = language_id.predict_languages(docs, model).agg(F.avg("score"), F.stddev_pop("score")).first()
    assert tuple(language_id.usual_scores(docs, model).first())[1:] == pytest.approx(tuple(scores), abs=1e-12)
