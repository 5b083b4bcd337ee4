"""Passages that repeat an earlier document, found by partitioning super-k-mers.

Every window of 50 consecutive words of a document is compared with those of all
other documents. The minimiser of a window is its smallest hashed eight-word run.
Consecutive windows mostly share it; they travel together, as one packed string of
their fingerprints, to the minimiser's bucket, where sorting brings equal windows
side by side and the smallest document id among them is read off.

Two steps keep frequent passages from piling up in one bucket. Each task first
settles the windows that repeat within the rows it holds, so a window leaves it
only for its smallest document. And minimisers with more than ``HEAVY_SHARE`` of
all packed strings (at most 1 / ``HEAVY_SHARE`` can be) are split by window.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import compress
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from earshot.llm.words import mix, run_hashes, small_batches, word_hashes

WINDOW = 50
MINIMISER = 8
HEAVY_SHARE = 1 / 5000
LEAST_HEAVY = 64
CHUNK_BYTES = 8 << 20
PRINT_BYTES = 6
_LAST = (1 << 63) - 1
_PACKED = "bucket long, id long, text_key long, start int, stop int, prints binary"
_RUNS = "id long, text_key long, start int, stop int"


def _windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprint, minimiser, text number and first word of every window of every text."""
    words, _, first = word_hashes(texts)
    prints, grams = run_hashes(words, WINDOW), run_hashes(words, MINIMISER)
    reach, span = WINDOW - MINIMISER + 1, 1
    while span * 2 <= reach:
        grams = np.minimum(grams[:-span], grams[span:]) if len(grams) > span else grams[:0]
        span *= 2
    lowest = np.minimum(grams[:len(prints)], grams[reach - span:reach - span + len(prints)])
    counts = np.maximum(np.diff(first) - WINDOW + 1, 0)
    text = np.repeat(np.arange(len(counts)), counts)
    start = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = first[text] + start
    return prints[at], lowest[at], text, start


def _breaks(*columns: np.ndarray) -> np.ndarray:
    """Where a run of rows equal in all columns starts."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return np.flatnonzero(changed)


def _count_minimisers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "text", CHUNK_BYTES):
        _, lowest, text, _ = _windows(batch.column("text"))
        if len(lowest):
            values, counts = np.unique(lowest[_breaks(lowest, text)], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(counts)], ["bucket", "strings"])


def _runs(batch: pa.RecordBatch, text: np.ndarray, start: np.ndarray, *same: np.ndarray) -> tuple[list, np.ndarray]:
    """Columns id, text_key, start, stop of each run of consecutive windows, and where the runs begin."""
    begin = _breaks(text, start - np.arange(len(start)), *same)
    end = np.append(begin[1:], len(start)) - 1
    rows = pa.array(text[begin])
    return [batch.column("id").take(rows), batch.column("text_key").take(rows),
            pa.array(start[begin].astype(np.int32)), pa.array((start[end] + 1).astype(np.int32))], begin


def _pack(batches: Iterator[pa.RecordBatch], heavy: dict[int, int]) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in _PACKED.split(", ")]
    split_at = np.array(sorted(heavy), np.uint64)
    split_in = np.array([heavy[int(m)] for m in split_at], np.uint64)
    for batch in small_batches(batches, "text", CHUNK_BYTES):
        batch = batch.take(pa.array(np.argsort(batch.column("id").to_numpy(), kind="stable")))
        prints, lowest, text, start = _windows(batch.column("text"))
        if not len(prints):
            continue
        # Equal windows side by side, the smallest document first.
        order = np.argsort(prints, kind="stable")
        groups = _breaks(prints[order])
        ids = batch.column("id").to_numpy()[text]
        repeats = np.empty(len(prints), bool)
        repeats[order] = ids[order] > np.repeat(ids[order][groups], np.diff(np.append(groups, len(order))))
        if repeats.any():
            columns, begin = _runs(batch, text[repeats], start[repeats])
            yield pa.RecordBatch.from_arrays(
                [pa.array(mix(begin.astype(np.uint64)).view(np.int64)), *columns, pa.nulls(len(begin), pa.binary())], names)
        prints, lowest, text, start = (c[~repeats] for c in (prints, lowest, text, start))
        if len(split_at):
            place = np.minimum(np.searchsorted(split_at, lowest), len(split_at) - 1)
            lowest = np.where(split_at[place] == lowest, mix(lowest + prints % split_in[place]), lowest)
        columns, begin = _runs(batch, text, start, lowest)
        packed = np.ascontiguousarray(prints.view(np.uint8).reshape(-1, 8)[:, :PRINT_BYTES]).ravel()
        offsets = np.append(begin, len(prints)).astype(np.int32) * PRINT_BYTES
        strings = pa.Array.from_buffers(pa.binary(), len(begin), [None, pa.py_buffer(offsets), pa.py_buffer(packed)])
        yield pa.RecordBatch.from_arrays([pa.array(lowest[begin].view(np.int64)), *columns, strings], names)


def _whole_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows sorted by bucket so that no bucket is cut."""
    held: list[pa.RecordBatch] = []

    def joined() -> Iterator[pa.RecordBatch]:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches() if held else ()

    for batch in batches:
        if batch.num_rows:
            bucket = batch.column("bucket").to_numpy()
            last = int(np.searchsorted(bucket, bucket[-1]))
            if last:
                held.append(batch.slice(0, last))
            if last or (held and held[-1].column("bucket")[-1].as_py() != bucket[0]):
                yield from joined()
                held = []
            held.append(batch.slice(last))
    yield from joined()


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in _RUNS.split(", ")]
    for batch in _whole_buckets(batches):
        known = pc.is_null(batch.column("prints"))
        yield batch.filter(known).select(names)
        batch = batch.filter(pc.invert(known))
        if not batch.num_rows:
            continue
        strings = batch.column("prints")
        first, stop = (batch.column(c).to_numpy() for c in ("start", "stop"))
        size = stop - first
        row = np.repeat(np.arange(len(size)), size)
        start = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size) + first[row]
        prints = np.zeros((len(row), 8), np.uint8)
        prints[:, :PRINT_BYTES] = np.frombuffer(b"".join(strings.to_pylist()), np.uint8).reshape(-1, PRINT_BYTES)
        prints = prints.view(np.uint64).ravel()
        ids, bucket = batch.column("id").to_numpy()[row], batch.column("bucket").to_numpy()[row]
        order = np.lexsort((ids, prints, bucket))
        groups = _breaks(prints[order], bucket[order])
        repeats = np.empty(len(row), bool)
        repeats[order] = ids[order] > np.repeat(ids[order][groups], np.diff(np.append(groups, len(order))))
        if repeats.any():
            columns, _ = _runs(batch, row[repeats], start[repeats])
            yield pa.RecordBatch.from_arrays(columns, names)


def _drop_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in small_batches([batch], "text"):
            counts, removed, kept = [], [], []
            for text, runs in zip(part.column("text"), part.column("runs")):
                words = (text.as_py() or "").encode().split()
                stays = np.ones(len(words), bool)
                for run in runs.as_py() or ():
                    stays[run["start"]:run["stop"] + WINDOW - 1] = False
                counts.append(len(words))
                removed.append(len(words) - int(stays.sum()))
                kept.append(b" ".join(compress(words, stays.tolist())).decode())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.string())], ["doc_id", "n_words", "n_removed", "kept_text"])


def _heavy_minimisers(texts: DataFrame) -> dict[int, int]:
    """Minimisers with too many packed strings for one bucket, and in how many to split them."""
    total = Observation()
    counts = texts.mapInArrow(_count_minimisers, "bucket long, strings long").groupBy("bucket").agg(
        F.sum("strings").alias("strings"))
    most = (counts.observe(total, F.sum("strings").alias("strings"))
                  .orderBy(F.desc("strings")).limit(int(1 / HEAVY_SHARE)).collect())
    limit = max((total.get["strings"] or 0) * HEAVY_SHARE, LEAST_HEAVY)
    return {row["bucket"] % (1 << 64): ceil(row["strings"] / limit) for row in most if row["strings"] > limit}


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept_text`` of every row of ``docs``.

    A word is removed when a window of 50 words that covers it also starts in a
    document with a smaller ``doc_id``. Windows are judged on the given texts.
    Kept words are joined by one space. Null texts have no words, a null
    ``doc_id`` counts as the largest, and rows that repeat a ``doc_id`` do not
    remove each other's words.
    """
    texts = docs.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)).alias("id"),
                        F.xxhash64("text").alias("text_key"), "text")
    keyed = texts.drop("doc_id")
    runs = (keyed.mapInArrow(partial(_pack, heavy=_heavy_minimisers(texts.select("text"))), _PACKED)
                 .repartition("bucket").sortWithinPartitions("bucket")
                 .mapInArrow(_settle, _RUNS)
                 .groupBy("id", "text_key").agg(F.collect_list(F.struct("start", "stop")).alias("runs")))
    schema = T.StructType([docs.schema["doc_id"], *T.StructType.fromDDL(
        "n_words long, n_removed long, kept_text string").fields])
    return texts.join(runs, ["id", "text_key"], "left").select("doc_id", "text", "runs").mapInArrow(_drop_words, schema)
