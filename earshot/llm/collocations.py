"""Phrases whose words stand together more often than their parts would by chance.

Every position of a text is a pointer to the suffix of up to ``DEPTH`` words that
starts there. The suffixes are routed to tasks by their leading words (a range
partitioning, so a very common word is split by the words after it), and each
task sorts its pointers by a three-way quicksort, one word deeper at a time. The
pointers that equal the pivot are a phrase, and their number is its count.
Partitions below the least count are abandoned at once, so the sort never reaches
rare phrases. Only a task's first and last phrases can go on in another task;
their parts are added up.

Words are compared by 64-bit hashes that include the language.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earshot.llm.words import join_hashes, mix, replace_bytes, small_batches, text_bytes, word_hashes
from earshot.session import checkpoint_dir

DEPTH = 5
LEAST = 100
UNKNOWN_LANGUAGE = "und"
TASK_WORDS = 4_000_000
MOST_FILTER_BITS = 28
_BUFFER = 1_000_000
_SALTS = 64
_LINE_FEED = 10
_ENDS_PIECE = np.arange(256, dtype=np.uint8)
_ENDS_PIECE[ord("A"):ord("Z") + 1] += 32
_ENDS_PIECE[[ord(mark) for mark in ".,;:!?\n\v\f\r"]] = _LINE_FEED
_SUFFIX = [f"word{at}" for at in range(DEPTH)]


def _split(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Every word's id, the piece it stands in, its text and its first byte, and the texts themselves."""
    texts = replace_bytes(batch.column("text"), _ENDS_PIECE)
    hashes, starts, firsts = word_hashes(texts)
    rows = np.repeat(np.arange(len(texts)), np.diff(firsts))
    languages = batch.column("language").to_numpy(zero_copy_only=False).view(np.uint64)
    data, _ = text_bytes(texts)
    pieces = np.searchsorted(np.flatnonzero(data == _LINE_FEED), starts) + rows
    return mix(hashes + languages[rows]), pieces, rows, starts, texts


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per batch, each distinct word with its id, language and number of occurrences."""
    for batch in small_batches(batches, "text"):
        ids, _, rows, starts, texts = _split(batch)
        ids, at, counts = np.unique(ids, return_index=True, return_counts=True)
        data, offsets = text_bytes(texts)
        white = np.append(np.flatnonzero((data == 32) | ((data >= 9) & (data <= 13))), len(data))
        ends = np.minimum(white[np.searchsorted(white, starts[at])], offsets[rows[at] + 1])
        words = [data[start:end].tobytes().decode("utf-8", "replace") for start, end in zip(starts[at], ends)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids.view(np.int64)), batch.column("lang").take(pa.array(rows[at])), pa.array(words, pa.string()),
             pa.array(counts)], ["id", "lang", "word", "total"])


def _passes(bits: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Whether each id may be among those that made the filter."""
    at = ids & np.uint64(8 * len(bits) - 1)
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _leads(ids: np.ndarray, pieces: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The id of every word with its successor, and whether both are frequent and in one piece."""
    fits = _passes(words, ids)
    return join_hashes(ids[:-1], ids[1:]), fits[:-1] & fits[1:] & (pieces[:-1] == pieces[1:])


def _tally(parts: list[np.ndarray]) -> pa.RecordBatch:
    ids, counts = np.unique(np.concatenate(parts), return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(ids.view(np.int64)), pa.array(counts)], ["id", "total"])


def _count_leads(batches: Iterator[pa.RecordBatch], words: np.ndarray) -> Iterator[pa.RecordBatch]:
    parts, held = [], 0
    for batch in small_batches(batches, "text"):
        ids, pieces, *_ = _split(batch)
        leads, fits = _leads(ids, pieces, words)
        parts.append(leads[fits])
        held += len(parts[-1])
        if held >= _BUFFER:
            yield _tally(parts)
            parts, held = [], 0
    if held:
        yield _tally(parts)


def _merge(parts: list[np.ndarray]) -> pa.RecordBatch:
    """The suffixes of ``parts``, equal ones once, with their number."""
    suffixes = np.concatenate(parts, axis=1)
    key = suffixes[0]
    for words in suffixes[1:]:
        key = join_hashes(key, words)
    _, at, counts = np.unique(key, return_index=True, return_counts=True)
    return pa.RecordBatch.from_arrays([*(pa.array(words[at].view(np.int64)) for words in suffixes), pa.array(counts)],
                                      [*_SUFFIX, "total"])


def _suffixes(batches: Iterator[pa.RecordBatch], words: np.ndarray, leads: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The suffixes that start with a frequent pair, each up to its first infrequent pair (then 0)."""
    parts, held = [], 0
    for batch in small_batches(batches, "text"):
        ids, pieces, *_ = _split(batch)
        pairs, fits = _leads(ids, pieces, words)
        fits &= _passes(leads, pairs)
        starts = np.flatnonzero(fits)
        padded, fits = np.append(ids, np.zeros(DEPTH, np.uint64)), np.append(fits, np.zeros(DEPTH, bool))
        suffix, on = [ids[starts]], np.ones(len(starts), bool)
        for depth in range(1, DEPTH):
            on = on & fits[starts + depth - 1]
            suffix.append(np.where(on, padded[starts + depth], np.uint64(0)))
        parts.append(np.stack(suffix))
        held += len(starts)
        if held >= _BUFFER:
            yield _merge(parts)
            parts, held = [], 0
    if held:
        yield _merge(parts)


def frequent_runs(suffixes: list[np.ndarray], totals: np.ndarray, least: int) -> Iterator[tuple[tuple[int, ...], int]]:
    """Every prefix of two or more words that ``least`` suffixes have, with their number.

    A three-way quicksort of pointers: ``depth`` words are equal in a partition,
    which is split at the next word. 0 stands for the end of a suffix.
    """
    partitions = [(np.arange(len(totals)), 0)]
    while partitions:
        pointers, depth = partitions.pop()
        if totals[pointers].sum() < least:
            continue
        words = suffixes[depth][pointers]
        sample = words[::len(words) // 9 + 1]
        pivot = np.partition(sample, len(sample) // 2)[len(sample) // 2]
        partitions += (pointers[words < pivot], depth), (pointers[words > pivot], depth)
        equal = pointers[words == pivot]
        total = int(totals[equal].sum())
        if pivot and total >= least:
            if depth:
                yield tuple(int(column[equal[0]]) for column in suffixes[:depth + 1]), total
            if depth + 1 < len(suffixes):
                partitions.append((equal, depth + 1))


def _edge_runs(suffixes: list[np.ndarray], totals: np.ndarray, least: int) -> dict[tuple[int, ...], int]:
    """The prefixes of the first and the last suffix that fewer than ``least`` have here: others may be elsewhere."""
    runs = {}
    for outermost in (np.min, np.max):
        pointers, prefix = np.arange(len(totals)), ()
        for words in suffixes:
            word = outermost(words[pointers])
            pointers, prefix = pointers[words[pointers] == word], (*prefix, int(word))
            total = int(totals[pointers].sum())
            if len(prefix) > 1 and word and total < least:
                runs[prefix] = total
            if not word:
                break
    return runs


def _sort_suffixes(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    columns = [np.concatenate(parts) for parts in zip(*(
        [column.to_numpy(zero_copy_only=False) for column in batch.columns] for batch in batches if batch.num_rows))]
    if columns:
        *suffixes, totals = columns
        runs = _edge_runs(suffixes, totals, least) | dict(frequent_runs(suffixes, totals, least))
        yield pa.RecordBatch.from_arrays([pa.array(list(runs), pa.list_(pa.int64())), pa.array(runs.values(), pa.int64())],
                                         ["words", "total"])


def _filter(ids: DataFrame) -> np.ndarray:
    """A bit table of the column ``id``: 16 bits or more for each, but never over 2 ** MOST_FILTER_BITS bits.

    Beyond that size more ids pass that are not in it. That costs time, not results.
    """
    bits = min(MOST_FILTER_BITS, max(15, (16 * ids.count()).bit_length()))
    at = F.col("id").bitwiseAND((1 << bits) - 1) + 1
    parts = (ids.groupBy(F.bitmap_bucket_number(at).alias("part"))
                .agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits")).collect())
    table = np.zeros(1 << (bits - 3), np.uint8)
    for part in parts:
        table[(part.part - 1) * 4096:part.part * 4096] = np.frombuffer(part.bits, np.uint8)
    return table


def _highest(phrases: DataFrame, most: int) -> DataFrame:
    """Each language's ``most`` highest phrases and all that tie with the last, in two steps for large languages."""
    salt = F.pmod(F.hash("words"), F.lit(_SALTS))
    for keys in (["lang", salt], ["lang"]):
        place = F.rank().over(Window.partitionBy(*keys).orderBy(F.desc("score"), F.desc("a")))
        phrases = phrases.withColumn("place", place).where(F.col("place") <= most).drop("place")
    return phrases


def mine_collocations(docs: DataFrame, least: int = LEAST, most: int = 2000) -> DataFrame:
    """Each language's ``most`` strongest phrases of 2 to 5 words that occur ``least`` times or more.

    ``docs`` has ``text`` and ``lang`` (null: ``und``); other columns are ignored.
    A to Z count as a to z. Phrases do not reach over ``. , ; : ! ?`` or line ends.
    Returns ``lang``, ``rank``, ``phrase``, its count ``a``, the counts ``l`` and
    ``r`` of its two parts, the language's words ``n`` and ``score``, which is
    ``1000 * a * n / (l * r)`` rounded down, at the cut that makes it lowest. A
    phrase that only occurs inside a longer one is left out.

    Null and empty texts have no words, repeated rows count each time, texts of any
    length are read whole (batches follow the longest), and an empty table gives
    no rows.
    """
    checkpoint_dir(docs.sparkSession)
    lang = F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE))
    texts = docs.select("text", lang.alias("lang"), F.xxhash64(lang).alias("language")).where("text != ''")
    words = (texts.mapInArrow(_count_words, "id long, lang string, word string, total long")
                  .groupBy("id", "lang", "word").agg(F.sum("total").alias("total"))
                  .checkpoint())
    sizes = words.groupBy("lang").agg(F.sum("total").alias("n"))
    frequent = words.where(F.col("total") >= least)
    known = _filter(frequent)
    leads = (texts.mapInArrow(partial(_count_leads, words=known), "id long, total long")
                  .groupBy("id").agg(F.sum("total").alias("total")).where(F.col("total") >= least).select("id").checkpoint())
    tasks = max(docs.sparkSession.sparkContext.defaultParallelism,
                (words.agg(F.sum("total")).first()[0] or 0) // TASK_WORDS)
    suffixes = texts.mapInArrow(partial(_suffixes, words=known, leads=_filter(leads)),
                                ", ".join(f"{name} long" for name in [*_SUFFIX, "total"]))
    phrases = (suffixes.repartitionByRange(tasks, *_SUFFIX)
                       .mapInArrow(partial(_sort_suffixes, least=least), "words array<long>, total long")
                       .groupBy("words").agg(F.sum("total").alias("a")).where(F.col("a") >= least).checkpoint())
    return _strongest(phrases, frequent, sizes, most)


def _strongest(phrases: DataFrame, words: DataFrame, sizes: DataFrame, most: int) -> DataFrame:
    """Score the counted phrases by their parts, leave out parts of longer ones, and rank."""
    longer = phrases.where(F.size("words") > 2).select(F.explode(F.array(
        F.expr("slice(words, 1, size(words) - 1)"), F.expr("slice(words, 2, size(words) - 1)"))).alias("words"), "a")
    inside = longer.groupBy("words").agg(F.max("a").alias("inside"))
    kept = (phrases.join(inside, "words", "left").where("inside is null or inside < a").drop("inside")
                   .join(words.select("id", "lang"), F.element_at("words", 1) == F.col("id")).drop("id").join(sizes, "lang"))
    counts = phrases.unionByName(words.select(F.array("id").alias("words"), F.col("total").alias("a")))
    cut = (kept.withColumn("cut", F.explode(F.expr("sequence(1, size(words) - 1)")))
               .withColumns({"left": F.expr("slice(words, 1, cut)"), "right": F.expr("slice(words, cut + 1, size(words))")})
               .join(counts.toDF("left", "l"), "left").join(counts.toDF("right", "r"), "right"))
    # Decimals of 38 digits hold these products of counts below 10 ** 17 exactly.
    a, n, l, r = (F.col(name).cast("decimal(17, 0)") for name in "anlr")
    scored = cut.withColumn("scored", F.struct(
        F.call_function("div", F.lit(1000).cast("decimal(4, 0)") * a * n, l * r).alias("score"), "cut", "l", "r"))
    best = scored.groupBy("lang", "words", "a", "n").agg(F.min("scored").alias("best")).select(
        "lang", "words", "a", "n", "best.l", "best.r", "best.score")
    spelled = (_highest(best, most).select("*", F.posexplode("words").alias("at", "id"))
               .join(words.select("id", "word"), "id")
               .groupBy("lang", "words", "a", "l", "r", "n", "score")
               .agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", "word"))), lambda w: w["word"]), " ")
                     .alias("phrase")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (spelled.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= most)
                   .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
