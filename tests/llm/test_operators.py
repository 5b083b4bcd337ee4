"""The text operators against plain models, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import re
from itertools import combinations

import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from earshot.llm import (components, credential_links, hamming_search, language_id, main_text, near_duplicates,
                         order_minhash, page_samples, passages, pieces, source_mixing, url_filter)

WORDS = [hashlib.md5(str(n).encode()).hexdigest()[:5] for n in range(4000)]
SCHEMA = "doc_id long, text string, lang string, source string, spans string, id string"


def documents(spark, texts, first=1):
    """Documents with columns whose names operators use themselves."""
    return spark.createDataFrame([(at, t, "en", f"s{at % 2}", "x", None) for at, t in enumerate(texts, first)], SCHEMA)


def passage(start, count):
    return " ".join(WORDS[start:start + count])


ODD = [None, "", " \n ", "a", "a b", "x" * 70_000, "é 🎉", passage(0, 60), passage(0, 60)]


def jaccard_groups(texts, percent):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[a:a + 5]) for a in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    return [r + 1 for r in root]


def test_near_duplicates_match_all_pairs(spark):
    texts = ODD + ["A B", passage(100, 200), passage(101, 200), passage(130, 200)]
    for at in range(40):
        words = WORDS[1000:1100]
        for edit in range(at % 4):
            words[(at * 13 + edit * 31) % 100] = f"edit{at}.{edit}"
        texts.append(" ".join(words))
    rows = near_duplicates.near_duplicate_groups(documents(spark, texts), 85).collect()
    assert {r.doc_id: r.component_id for r in rows} == dict(enumerate(jaccard_groups(texts, 85), 1))


def test_near_duplicates_among_many_texts_around_the_threshold(spark):
    texts = []
    for at in range(70):
        words = WORDS[2000:2300]
        for edit in range(3 + at % 4):
            words[(at * 37 + edit * 71) % 300] = f"edit{at}.{edit}"
        texts.append(" ".join(words))
    expected = jaccard_groups(texts, 85)
    assert 10 < len(set(expected)) < 70
    rows = near_duplicates.near_duplicate_groups(documents(spark, texts), 85).collect()
    assert {r.doc_id: r.component_id for r in rows} == dict(enumerate(expected, 1))


def test_components_of_chains_rings_and_repeated_links(spark):
    links = [(n, n + 1) for n in range(10, 40)] + [(50, 52), (52, 51), (51, 50), (50, 52), (60, 60), (71, 70)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long"))
    expected = {n: 10 for n in range(11, 41)} | {51: 50, 52: 50, 71: 70}
    assert sorted(map(tuple, found.collect())) == sorted(expected.items())


def test_near_duplicates_of_an_empty_table(spark):
    assert near_duplicates.near_duplicate_groups(documents(spark, ODD).where("false")).count() == 0


def test_passages_match_all_windows(spark):
    texts = ODD + [passage(500, 80), passage(490, 70), "head " + passage(500, 49) + " tail", passage(510, 55) + "\n" + passage(0, 50)]
    seen, want = {}, {}
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    for at, words in enumerate(split, 1):
        keep = [True] * len(words)
        for a in range(len(words) - 49):
            if seen.setdefault(tuple(words[a:a + 50]), at) < at:
                keep[a:a + 50] = [False] * 50
        want[at] = len(words), keep.count(False), " ".join(w for w, k in zip(words, keep) if k)
    rows = passages.drop_repeated_passages(documents(spark, texts).repartition(3)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in rows} == want


def test_plain_secrets_keep_their_places_and_weak_parts_need_each_other(spark):
    # All credentials are invented for this test.
    texts = ['é token = "abcdefgh12" and token: short', "AKIA" + "Z" * 16 + " " + "0123456789abcdef" * 2,
             "username: bob", "username: bob, password=hunter2hunter2 at https://db.example/x", None, ""]
    rows = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans]
            for r in credential_links.credential_spans(documents(spark, texts)).collect()}
    assert rows[1] == [("assign", 2, 21)]
    assert rows[2] == [("access", 0, 20), ("hex", 21, 53)]
    assert rows[3] == rows[5] == rows[6] == []
    assert [kind for kind, *_ in rows[4]] == ["name", "assign", "endpoint"]
    clean = {r.doc_id: r.text for r in credential_links.redact_credentials(documents(spark, texts)).collect()}
    assert clean[1] == 'é [secret]" and token: short' and clean[3] == texts[2] and clean[5] is None
    assert clean[4] == "[secret], [secret] at [secret]"


def test_scope_starts_where_a_long_secret_ends(spark):
    # The secret is invented for this test.
    secret = "token=" + "aB3." * 100
    texts = [secret + " username: bob", "username: bob " + secret, secret + " " * 201 + "username: bob",
             "username: bob" + " - " * 67 + secret]
    rows = {r.doc_id: [s.kind for s in r.spans] for r in credential_links.credential_spans(documents(spark, texts)).collect()}
    assert rows == {1: ["assign", "name"], 2: ["name", "assign"], 3: ["assign"], 4: ["assign"]}


def test_mix_comes_near_the_targets(spark):
    rows = [(at, "w " * (at % 50 + 1), source) for at in range(900) for source in [("a", "b", None)[at % 3]]]
    docs = spark.createDataFrame(rows + [(1000, None, "empty")], "doc_id long, text string, source string")
    plan = source_mixing.mixing_plan(docs).toPandas()
    assert len(plan) == 901 and plan.copies.max() <= 3
    plan["taken"] = plan["size"] * plan.copies
    for _, group in plan.groupby("source", dropna=False):
        assert abs(group.taken.sum() - group.target.iloc[0]) <= 50
    assert source_mixing.mix_sources(docs).count() == plan.copies.sum()


def test_mix_counts_documents_that_share_an_id_or_have_none(spark):
    rows = [(None if at % 2 else 7, f"{WORDS[at]} " * (at % 3 + 1), "ab"[at % 5 == 0]) for at in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = source_mixing.mixing_plan(docs).toPandas()
    assert len(plan) == 300 and set(plan.source_size) == {sum(len(t.split()) for _, t, s in rows if s == x) for x in "ab"}
    mixed = source_mixing.mix_sources(docs).toPandas()
    plan["taken"] = plan["size"] * plan.copies
    words = mixed.text.str.split().str.len().groupby(mixed.source).sum()
    assert words.to_dict() == plan.groupby("source").taken.sum().to_dict()


def test_targets_stop_at_three_times_the_size(spark):
    sources = spark.createDataFrame([("a", 10), ("b", 100), ("c", 100), ("d", 0)], "source string, source_size long")
    got = {r.source: r.target for r in source_mixing.source_targets(sources).collect()}
    assert got["a"] == 30 and got["d"] == 0 and got["b"] == pytest.approx(120) and got["c"] == pytest.approx(60)


def test_languages_on_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    model = language_id.train_language_filter(docs.where("doc_id % 2 = 0"))
    right = language_id.predict_languages(docs.where("doc_id % 2 = 1"), model).select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.97
    odd = {r.doc_id: r.lang_pred for r in language_id.predict_languages(documents(spark, [None, "", "12 .", "the"]), model).collect()}
    assert odd[1] == odd[2] == odd[3] == "und" and odd[4] != "und"


def test_more_languages_than_a_mask_word_has_bits(spark):
    # Made-up languages of 50 words each, and labels that only one document of the first language has.
    rows = [(at * 10 + copy, " ".join(WORDS[at * 50 + copy:at * 50 + 45 + copy]), f"l{at:02}") for at in range(70) for copy in range(4)]
    rows += [(5000 + at, rows[0][1], f"a{at}") for at in range(70)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train_language_filter(docs)
    assert model.languages == [f"l{at:02}" for at in range(70)]
    found = language_id.predict_languages(docs, model).collect()
    assert all(r.lang_pred == (r.lang if r.doc_id < 5000 else "l00") and r.score > 0.5 for r in found)


def test_documents_of_rare_languages_stay(spark):
    # Made-up texts: many in one language, a few in scripts without spaces, and some in no language.
    letters = [word.translate(str.maketrans("0123456789", "ghijklmnop")) for word in WORDS[:300]]
    rows = [(at, " ".join(letters[at % 200:at % 200 + 100]), "en") for at in range(400)]
    rare = ["今日は朝から雨が降っているので、家で本を読みます。", "駅前の新しい店で友達と昼ご飯を食べた。", "来年の春に京都へ旅行する予定です。",
            "彼女は毎晩ピアノを練習しているそうだ。", "この川には昔、大きな橋が架かっていた。"]
    rows += [(500 + at, text, "ja") for at, text in enumerate(rare)]
    rows += [(600, "วันนี้อากาศดีมากเราจึงไปเดินเล่นที่สวน", "th"), (601, "날씨가 좋아서 산책을 했다 " + letters[0], "ko")]
    rows += [(700, "12 . 34", "en"), (701, None, "en"), (702, "", None), (703, "ξψζ φχθ ωξψ ζζξ", "en"), (704, "ξψζ φχθ ωξψ", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()}
    assert kept == {doc_id for doc_id, *_ in rows if doc_id < 700}
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.keep_known_languages(spark, unlabelled, "").count() == len(rows) - 3


def test_one_of_each_group_of_copies_stays_whatever_their_ids(spark):
    rows = [(None, passage(0, 60)), (None, passage(0, 60)), (5, passage(100, 60)), (5, passage(100, 60)), (5, passage(200, 60)),
            (6, passage(200, 60)), (None, passage(200, 60)), (None, None), (8, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(map(repr, map(tuple, kept))) == sorted(map(repr, [rows[0], rows[2], rows[4], rows[7], rows[8]]))


def test_pieces_equal_the_library_and_decode_back(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = ODD + ["  two  spaces\n\ttab", "Tokenization of unbelievable words", "日本語 \u0000"]
    rows = pieces.decode_pieces(pieces.encode_pieces(documents(spark, texts), path), path).collect()
    for row in rows:
        assert row.token_ids == library.encode(row.text or "") and row.decoded == (row.text or "")


def test_fingerprints_follow_edits_and_order(spark):
    base = WORDS[:300]
    texts = [" ".join(base), " ".join(base[:150] + ["new"] + base[150:]), " ".join(base[150:] + base[:150]), passage(1000, 300), None, ""]
    prints = order_minhash.with_fingerprint(documents(spark, texts), "text", "print")
    other = prints.where("doc_id = 1").select(F.col("print").alias("base"))
    near = {r.doc_id: r.near for r in prints.crossJoin(other).select("doc_id", order_minhash.likeness("print", "base").alias("near")).collect()}
    assert near[1] == 1 and near[2] > 0.9 and near[2] > near[3] > near[4] == 0
    assert len({tuple(r.print) for r in prints.where("doc_id > 4").collect()}) == 1


def test_fingerprints_follow_edits_in_text_without_spaces(spark):
    # Made-up paragraphs of characters from a script without spaces; the copy has one more near the start of each.
    paragraphs = ["".join(chr(0x4E00 + int(word, 16) % 2000) for word in WORDS[at:at + 200]) for at in range(0, 2000, 200)]
    texts = ["\n".join(paragraphs), "\n".join(p[:3] + "字" + p[3:] for p in paragraphs), "\n".join(p[::-1] for p in paragraphs)]
    prints = order_minhash.with_fingerprint(documents(spark, texts), "text", "print")
    other = prints.where("doc_id = 1").select(F.col("print").alias("base"))
    near = {r.doc_id: r.near for r in prints.crossJoin(other).select("doc_id", order_minhash.likeness("print", "base").alias("near")).collect()}
    assert near[1] == 1 and near[2] > 0.8 and near[3] < 0.1


def test_search_is_exact(spark):
    codes = [(at, int.from_bytes(hashlib.md5(str(at % 150).encode()).digest()[:8], "big", signed=True)) for at in range(200)]
    table = spark.createDataFrame(codes + [(None, 5), (500, None)], "id long, code long")
    rows = hamming_search.nearest_codes(table, table.where("id < 4"), k=5).collect()
    for query in range(4):
        want = sorted(((codes[query][1] ^ code) & (1 << 64) - 1).bit_count() * 1000 + at for at, code in codes if at != query)[:5]
        got = sorted((r.rank, r.distance * 1000 + r.neighbour_id) for r in rows if r.query_id == query)
        assert [value for _, value in got] == want


def test_main_text_of_varied_pages():
    model = main_text.train_page_model(page_samples.labelled_pages())
    assert model.text("<div class='top-menu'>Home</div><div id=content><h1>T</h1><p>One &amp;\n two<div class='comments'><p>Nice</p></div></div>") == "T\nOne & two"
    assert model.text("<article><p>Text" + "<p>more" * 500 + "</article><footer><p>f</footer>").count("\n") == 500
    assert model.text("<p>Just text") == "Just text" and model.text(None) == model.text("") == model.text("<script>x") == ""


def test_main_text_after_closed_icons_and_open_heads():
    model = main_text.train_page_model(page_samples.labelled_pages())
    assert model.text("<article><svg class='icon' /><p>One</p><svg><title/><path d='m'/></svg><p>Two</p></article>") == "One\nTwo"
    for start in ("<p>One</p>", "<span>One</span>", "One"):
        assert model.text("<head><meta charset=utf-8><title>T</title><style>s</style>" + start) == "One"


def test_url_rules_and_models(spark):
    urls = ["http://A.org/x", "http://example.org/es/1", "http://b.com/fr/", "http://c.com/de/9", "nothing", None, "http://x.net/de/1?a", "http://org"]
    rows = {r.page_id: r for r in url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()}
    assert [rows[at].rule for at in range(8)] == ["org/", "example.org/es/", "com/fr/", "com/de/", None, None, None, None]
    assert rows[0].host == "a.org" and rows[6].path == "/de/1" and rows[4].host == rows[5].path == ""
    assert rows[6].verdict == "block" and rows[4].verdict == "allow"


def test_url_models_judge_whole_urls(spark):
    urls = ["http://a.org/x?topic=science", "http://b.org/x?topic=history", "http://c.com/de/x?topic=casino", "http://d.com/de/x#casino",
            "http://x.net/x?casino", "http://x.net/x?science", "x.net/casino", "x.net/science", "", None]
    rows = {r.page_id: r for r in url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()}
    assert [rows[at].verdict for at in range(4, 10)] == ["block", "allow", "block", "allow", "allow", "allow"]
    assert rows[4].host == "x.net" and rows[6].host == "" and rows[6].score > rows[7].score and rows[8].score is None
