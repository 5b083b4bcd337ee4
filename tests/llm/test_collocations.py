"""Collocations against a plain count of all phrases, on texts made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from earshot.llm import collocations


def plain_collocations(rows, least, most):
    counts, sizes = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for size in range(1, 6):
                counts.update((lang, tuple(words[at:at + size])) for at in range(len(words) - size + 1))
    found = {key: a for key, a in counts.items() if len(key[1]) > 1 and a >= least}
    inside = {(lang, phrase[at:at + size]) for (lang, phrase), a in found.items() for size in range(2, len(phrase))
              for at in range(len(phrase) - size + 1) if a >= counts[lang, phrase[at:at + size]]}
    rows = {}
    for (lang, phrase), a in found.items():
        if (lang, phrase) not in inside:
            score, cut = min((1000 * a * sizes[lang] // (counts[lang, phrase[:k]] * counts[lang, phrase[k:]]), k)
                             for k in range(1, len(phrase)))
            rows.setdefault(lang, []).append((-score, -a, " ".join(phrase).encode(), counts[lang, phrase[:cut]],
                                              counts[lang, phrase[cut:]], sizes[lang]))
    return sorted((lang, rank, phrase.decode(), -a, l, r, n, -score) for lang, found in rows.items()
                  for rank, (score, a, phrase, l, r, n) in enumerate(sorted(found)[:most], 1))


def made_up_texts():
    draw = random.Random(5)
    words = [f"w{at}" for at in range(12)] + ["Été", "zoé", "ÀB", "x" * 300, "日本"]
    texts = [(" ".join(draw.choices(words, k=draw.randrange(60))).replace("w3", "w3.").replace("w5 ", "w5\n"),
              draw.choice(["en", "fr", None])) for _ in range(150)]
    hot = ("The cat sat on The mat " * 400, "en")
    return texts + [hot, hot, (None, "en"), ("", "fr"), (" \t ", "de"), ("one", None), ("a,,b..a;b", "en"), ("x\0y x\0y", "en")]


@pytest.mark.parametrize("least,most,buffer", [(3, 2000, 1_000_000), (8, 20, 50)])
def test_collocations_match_a_plain_count(spark, monkeypatch, least, most, buffer):
    monkeypatch.setattr(collocations, "_BUFFER", buffer)
    rows = made_up_texts()
    docs = spark.createDataFrame([(*row, "x", 1) for row in rows], "text string, lang string, word string, id int")
    found = collocations.mine_collocations(docs.repartition(5), least, most)
    assert sorted(map(tuple, found.collect())) == plain_collocations(rows, least, most)


def test_an_empty_table_has_no_collocations(spark):
    assert collocations.mine_collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_runs_split_over_tasks_add_up():
    draw = np.random.default_rng(3)
    suffixes = np.array(sorted(map(tuple, draw.integers(1, 4, (3000, 5)))))
    suffixes[::7, 3:] = 0
    suffixes = suffixes[np.lexsort(suffixes.T[::-1])]
    want = Counter(tuple(row[:size]) for row in suffixes.tolist() for size in range(2, 6) if 0 not in row[:size])
    found = Counter()
    for part in np.array_split(suffixes, 17):
        columns, totals = list(part.T), np.ones(len(part), int)
        found.update(collocations._edge_runs(columns, totals, 40) | dict(collocations.frequent_runs(columns, totals, 40)))
    assert {run: total for run, total in found.items() if total >= 40} == {run: t for run, t in want.items() if t >= 40}
