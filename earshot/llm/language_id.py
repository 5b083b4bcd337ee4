"""Language identification with n-gram filters that answer for all languages at once.

One bit-sliced Bloom filter holds the typical character n-grams of every
language: each slot is a bit mask with one bit per language, in as many words of
64 bits as the languages need, and the mask of an n-gram is the AND of its slots. A text's language is the one whose bit is set
in most of its n-grams, after taking off the hits that the filter's fill rate
explains.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earshot.llm.words import mix, small_batches

NGRAM = 4
SLOTS = 1 << 21
HASHES = 3
# Added to a language's number of documents, so that a few of them prove little about its n-grams.
DOUBT = 20
MOST_NGRAMS = 100_000
# N-grams take some hundred times the room of their text while they are counted.
BATCH_BYTES = 1 << 19
UNKNOWN = "und"

_LETTER: list[np.ndarray] = []


def _letters() -> np.ndarray:
    """Which code points are letters; built once per process."""
    if not _LETTER:
        _LETTER.append(np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000))
    return _LETTER[0]


def text_ngrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's n-grams, and where each text starts (plus the end).

    Letters are lower-cased and every run of other characters is one space, also
    at both ends, so that a text with a letter has at least one n-gram.
    """
    codes, lengths = [], []
    gap = np.zeros(NGRAM, np.uint32)
    for text in texts:
        chars = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
        letter = _letters()[chars]
        if letter.any():
            chars = np.concatenate([[0], np.where(letter, chars, 0), gap[1:]]).astype(np.uint32)
            keep = np.concatenate([[True], (chars[1:] != 0) | (chars[:-1] != 0)])
            keep[-NGRAM + 1:] = True
            chars = chars[keep]
        else:
            chars = gap[:0]
        codes.append(chars)
        lengths.append(max(0, len(chars) - NGRAM + 1))
        codes.append(gap[1:] if len(chars) == 0 else gap[:0])
    flat = np.concatenate(codes).astype(np.uint64) if codes else np.zeros(0, np.uint64)
    grams = np.zeros(max(0, len(flat) - NGRAM + 1), np.uint64)
    for at in range(NGRAM):
        grams = grams * np.uint64(0x110000) + flat[at:at + len(grams)]
    # Windows that reach over the end of a text are not n-grams of it.
    ends = np.cumsum([len(c) + len(g) for c, g in zip(codes[::2], codes[1::2])])
    inside = np.ones(len(grams), bool)
    for back in range(1, NGRAM):
        cut = ends - back
        inside[cut[(cut >= 0) & (cut < len(grams))]] = False
    return mix(grams[inside]), np.concatenate([[0], np.cumsum(lengths)])


def _slots(grams: np.ndarray) -> Iterator[np.ndarray]:
    for at in range(HASHES):
        yield (mix(grams + np.uint64(at * 2 + 1)) % np.uint64(SLOTS)).astype(np.int64)


@dataclass
class LanguageFilter:
    """The trained filter: its languages, its slots, and each language's false hit rate.

    ``masks`` has one row of slots for every 64 languages.
    """

    languages: list[str]
    masks: np.ndarray
    false_rate: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """The language and score (0 to 1) of each text; ``und`` and 0 without letters."""
        grams, starts = text_ngrams(texts)
        slots = list(_slots(grams))
        total = np.diff(starts)
        hits = np.zeros((len(self.languages), len(texts)))
        for word, masks in enumerate(self.masks):
            found = np.bitwise_and.reduce([masks[slot] for slot in slots])
            hit = np.flatnonzero(found)
            found, edges = found[hit], np.searchsorted(hit, starts)
            for bit in range(min(64, len(self.languages) - 64 * word)):
                running = np.concatenate([[0], np.cumsum(found >> np.uint64(bit) & np.uint64(1), dtype=np.int64)])
                hits[64 * word + bit] = running[edges[1:]] - running[edges[:-1]]
        rate = self.false_rate[:, None]
        share = np.clip((hits - rate * total) / (1 - rate) / np.maximum(total, 1), 0, 1)
        best = share.argmax(0)
        known = total > 0
        return ([self.languages[b] if k else UNKNOWN for b, k in zip(best, known)],
                np.where(known, share.max(0), 0.0).tolist())


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "text", BATCH_BYTES):
        langs = np.array(batch.column("lang").to_pylist(), object)
        texts = np.array(batch.column("text").to_pylist(), object)
        for lang in sorted(set(langs)):
            grams, starts = text_ngrams(list(texts[langs == lang]))
            own = [np.unique(grams[a:b]) for a, b in zip(starts[:-1], starts[1:])]
            values, docs = np.unique(np.concatenate(own), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(values), pa.string()), pa.array(values.view(np.int64)), pa.array(docs)], ["lang", "gram", "docs"])


def _filled_slots(grams: pa.Table) -> pa.Table:
    """The slots that the n-grams of one language fill, as compressed bits."""
    filled = np.zeros(SLOTS, bool)
    for slot in _slots(grams.column("gram").to_numpy().view(np.uint64)):
        filled[slot] = True
    return pa.table({"lang": grams.column("lang").slice(0, 1), "filled": pa.array([zlib.compress(np.packbits(filled), 1)], pa.binary())})


def _labelled_texts(labelled: DataFrame) -> DataFrame:
    return labelled.where("lang is not null and text is not null").select("lang", "text")


def train_language_filter(labelled: DataFrame, most_ngrams: int = MOST_NGRAMS) -> LanguageFilter:
    """Learn the filter from all ``labelled`` rows (``text``, ``lang``).

    An n-gram is typical of a language when at least two of its
    documents have it and its share of them is at least a fifth of the share in
    any other language; each language keeps its ``most_ngrams`` most frequent
    ones. Any number of languages fits; those without a typical n-gram, such as
    labels of a single document, take no room and are never predicted. Rows with
    a null text or language teach nothing.
    """
    texts = _labelled_texts(labelled)
    seen = texts.groupBy("lang").agg(F.count(F.lit(1)).alias("seen"))
    grams = (texts.mapInArrow(_count_ngrams, "lang string, gram long, docs long")
                  .groupBy("lang", "gram").agg(F.sum("docs").alias("docs"))
                  .where("docs >= 2").join(F.broadcast(seen), "lang"))
    anywhere, often = Window.partitionBy("gram"), Window.partitionBy("lang").orderBy(F.desc("docs"), "gram")
    typical = (grams.withColumn("share", F.col("docs") / (F.col("seen") + DOUBT))
                    .withColumn("most", F.max("share").over(anywhere))
                    .where(F.col("share") * 5 >= F.col("most"))
                    .withColumn("place", F.row_number().over(often)).where(F.col("place") <= most_ngrams)
                    .select("lang", "gram"))
    filled = {r["lang"]: r["filled"] for r in
              typical.groupBy("lang").applyInArrow(_filled_slots, "lang string, filled binary").collect()}
    languages = sorted(filled)
    masks = np.zeros((-(-len(languages) // 64), SLOTS), np.uint64)
    fill = np.zeros(len(languages))
    for at, lang in enumerate(languages):
        own = np.unpackbits(np.frombuffer(zlib.decompress(filled[lang]), np.uint8)).astype(np.uint64)
        masks[at // 64] |= own << np.uint64(at % 64)
        fill[at] = own.mean()
    return LanguageFilter(languages, masks, fill ** HASHES)


def _predict(batches: Iterator[pa.RecordBatch], model: LanguageFilter) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "text", BATCH_BYTES):
        langs, scores = model.predict(batch.column("text").to_pylist())
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                                         [*batch.schema.names, "lang_pred", "score"])


def predict_languages(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """``docs`` plus ``lang_pred`` and ``score``; only ``text`` decides.

    ``docs`` must not have columns of these two names. Null texts and texts
    without a letter are ``und`` with score 0, as is every text when nothing
    was learned.
    """
    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    schema = docs.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    return docs.mapInArrow(partial(_predict, model=model), schema)


def usual_scores(labelled: DataFrame, model: LanguageFilter) -> DataFrame:
    """``lang``, and ``usual`` and ``spread``: mean and standard deviation of its documents' scores.

    Languages of few or
    very different documents score low, as these share few n-grams.
    """
    return (predict_languages(_labelled_texts(labelled), model)
            .groupBy("lang").agg(F.avg("score").alias("usual"), F.stddev_pop("score").alias("spread")))
