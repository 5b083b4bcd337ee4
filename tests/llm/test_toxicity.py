"""Toxicity: the composed grammar, and how well learned insults carry over to other texts, all made up for the tests."""

from __future__ import annotations

import random
from itertools import product

from earshot.llm import toxicity
from earshot.llm.toxicity import (ALONE, AIMED, END, GRAMMAR, INSULT, NEGATED, NEGATION, OTHER, QUOTE, REPORT, REPORTED,
                                  TARGET, THREAT)


def read(symbols):
    state, found = 0, []
    for symbol in symbols:
        state, out = GRAMMAR[state][symbol]
        found += [out] if out >= REPORTED else []
    return found


def test_grammar_tells_kinds_of_matches_apart():
    assert read([INSULT]) == [ALONE]
    assert read([TARGET, OTHER, INSULT, END, INSULT]) == [AIMED, ALONE]
    assert read([NEGATION, OTHER, OTHER, INSULT]) == [NEGATED]
    assert read([NEGATION, OTHER, OTHER, OTHER, INSULT]) == [ALONE]
    assert read([REPORT, TARGET, INSULT, END, INSULT]) == [REPORTED, ALONE]
    assert read([QUOTE, INSULT, END, INSULT, QUOTE, INSULT]) == [REPORTED, REPORTED, ALONE]
    assert read([THREAT, OTHER, END, TARGET]) == []
    assert read([THREAT, TARGET]) == read([TARGET, THREAT]) == [AIMED]


def test_composed_table_equals_the_transducers_in_turn():
    steps = toxicity._reported_speech, toxicity._negated, toxicity._aimed
    for symbols in product(range(END + 1), repeat=4):
        states, state = [0, 0, 0], 0
        for symbol in symbols:
            state, out = GRAMMAR[state][symbol]
            for at, step in enumerate(steps):
                states[at], symbol = step(states[at], symbol)
            assert out == symbol


def made_up_texts(seed, size):
    draw = random.Random(seed)
    words = ["".join(draw.choices("aeioubdfgklmnprst", k=draw.randrange(2, 9))) for _ in range(400)]
    rows = []
    for at in range(size):
        text, toxic = draw.choices(words, k=draw.randrange(5, 200)), at % 8 == 0
        for _ in range(draw.randrange(1, 4) * toxic):
            # "zworg" and "quibnik" are invented insults, with endings of their own.
            text.insert(draw.randrange(len(text)), draw.choice(["Zworg", "quibnik"]) + draw.choice(["", "s", "heit", "eux"]))
        rows.append((at, " ".join(text), int(toxic), "kept"))
    return rows


def test_learned_insults_find_held_out_texts(spark):
    schema = "doc_id long, text string, toxic int, score string"
    model = toxicity.train_toxicity(spark.createDataFrame(made_up_texts(1, 1200), schema))
    assert {stem[:4] for stem in model.stems} == {"zwor", "quib"}
    found = toxicity.score_toxicity(spark.createDataFrame(made_up_texts(1, 1200) + made_up_texts(2, 400), schema), model)
    assert all((row.score >= 0.5) == bool(row.toxic) for row in found.collect())


def test_odd_texts_are_scored_as_clean(spark):
    model = toxicity.train_toxicity(spark.createDataFrame(made_up_texts(1, 1200), "doc_id long, text string, toxic int, a string"))
    texts = [None, "", " \n", "日本語" * 50, "word " * 300_000, "x" * 2_000_000, "état", "word " * 300_000 + "zworg"]
    docs = spark.createDataFrame([(text, 1, "x") for text in texts], "text string, row int, _matches string")
    rows = toxicity.score_toxicity(docs, model).select("row", "_matches", "score").collect()
    assert all((row.row, row["_matches"]) == (1, "x") and 0 <= row.score < 0.5 for row in rows[:7]) and len(rows) == 8
    assert toxicity.score_toxicity(docs.where("false"), model).count() == 0


def test_without_labels_of_both_kinds_nothing_is_learned(spark):
    rows = spark.createDataFrame([("a b", 1), ("c", 1), (None, 0), ("d", None)], "text string, toxic int")
    model = toxicity.train_toxicity(rows)
    assert model.stems == {} and toxicity.score_toxicity(rows, model).select("score").distinct().count() == 1
