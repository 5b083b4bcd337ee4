"""Exact ranked search: the best documents for each item, found in sparse ball trees.

A document's score for an item is the inner product of the item's term weights
with the document's saturated term counts. Every task keeps its documents as
sparse vectors over the terms that items ask for and builds a tree of balls over
them, some thousands at a time. No document of a ball can score more than the
ball's centre does, plus the length of the item's vector times the radius. As
weights are never negative, the most that any document has beyond the centre in
each of the item's terms bounds it too; the lower bound counts. The tree is searched best bound first until no ball can reach the places that
are taken. Bounds are floating-point and rounded up, scores are integers, so the
result is that of scoring every document.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earshot.llm.words import replace_bytes, small_batches, word_hashes

BLOCK_BYTES = 1 << 18
_LEAF = 64
_MOST_ROWS, _MOST_CELLS = 8192, 1 << 23
# More than single-precision centres and reaches can be off.
_ROUNDING = 1e-6
_SALTS = 64
_NO_ID = np.iinfo(np.int64).max
_TERMS = np.arange(256, dtype=np.uint8)
_TERMS[ord("A"):ord("Z") + 1] += 32
_TERMS[[at for at in range(128) if not chr(at).isalnum()]] = ord(" ")


class Items(NamedTuple):
    """The sorted terms that a block of items asks for, and each item's places in them."""

    terms: np.ndarray
    asked: list[np.ndarray]


class Ball(NamedTuple):
    """A node: its children, or the rows of a leaf with where their entries start."""

    children: tuple[int, ...]
    rows: np.ndarray
    starts: np.ndarray
    terms: np.ndarray
    values: np.ndarray


class Tree(NamedTuple):
    """Nodes with the root first, and for each its centre, its reach beyond the centre in each term, and its radius."""

    nodes: list[Ball]
    centres: np.ndarray
    reaches: np.ndarray
    radii: np.ndarray


def _term_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every term, and each text's first term (plus the end)."""
    hashes, _, firsts = word_hashes(replace_bytes(texts, _TERMS))
    return hashes, firsts


def _read_items(texts: list[str | None]) -> Items:
    hashes, firsts = _term_hashes(pa.array(texts, pa.string()))
    terms = np.unique(hashes)
    return Items(terms, [np.searchsorted(terms, np.unique(hashes[at:to])) for at, to in zip(firsts, firsts[1:])])


def _counts(texts: pa.Array, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each text's number of terms; and the row, place in ``terms`` and number of those that it has."""
    hashes, firsts = _term_hashes(texts)
    sizes = np.diff(firsts)
    at = np.minimum(np.searchsorted(terms, hashes), max(0, len(terms) - 1))
    known = terms[at] == hashes if len(terms) else np.zeros(len(hashes), bool)
    keys, counts = np.unique(np.repeat(np.arange(len(sizes)), sizes)[known] * len(terms) + at[known], return_counts=True)
    rows, places = np.divmod(keys, max(1, len(terms)))
    return sizes, rows, places, counts


def _measure(batches: Iterator[pa.RecordBatch], terms: np.ndarray) -> Iterator[pa.RecordBatch]:
    """In how many documents each term is; place -1 counts the documents with terms, -2 all terms."""
    found, size, total = np.zeros(len(terms), np.int64), 0, 0
    for batch in small_batches(batches, "text"):
        sizes, _, places, _ = _counts(batch.column("text"), terms)
        found += np.bincount(places, minlength=len(terms))
        size += int((sizes > 0).sum())
        total += int(sizes.sum())
    held = np.flatnonzero(found)
    yield pa.RecordBatch.from_arrays([pa.array(np.append(held, [-1, -2])), pa.array(np.append(found[held], [size, total]))],
                                     ["place", "total"])


def _ball(rows, terms, values, width) -> tuple[np.ndarray, np.ndarray, float, np.ndarray]:
    """Centre of the documents whose entries are given, their reach beyond it in each term, radius, and distances."""
    centre = (np.bincount(terms, values, width) / (rows[-1] + 1)).astype(np.float32)
    near = centre[terms].astype(float)
    reach = np.zeros(width, np.float32)
    np.maximum.at(reach, terms, (values - near).astype(np.float32))
    apart = np.bincount(rows, (values - near) ** 2 - near ** 2)
    length = (centre.astype(float) ** 2).sum()
    return centre, reach, np.sqrt(max(apart.max() + length, 0) + 1e-9 * length), apart


def _grow(rows: np.ndarray, terms: np.ndarray, values: np.ndarray, width: int) -> Tree:
    """A ball tree over documents given by their entries in order of ``rows``.

    A ball is halved along the line between two documents far from each other.
    """
    nodes, centres, reaches, radii = [], [], [], []
    waiting = [(np.unique(rows), np.unique(rows, return_inverse=True)[1], terms, values, None)]
    children: dict[int, list[int]] = {}
    while waiting:
        ids, rows, terms, values, parent = waiting.pop()
        children.setdefault(parent, []).append(len(nodes))
        centre, reach, radius, apart = _ball(rows, terms, values, width)
        centres.append(centre)
        reaches.append(reach)
        radii.append(radius)
        if len(ids) <= _LEAF:
            nodes.append(Ball((), ids, np.flatnonzero(np.diff(rows, prepend=-1)), terms, values))
            continue
        line = np.zeros(width)
        for far, sign in ((apart.argmax(), 1), (None, -1)):
            if far is None:
                far = np.bincount(rows, values * line[terms]).argmin()
            at, to = np.searchsorted(rows, [far, far + 1])
            line[terms[at:to]] += sign * values[at:to]
        along = np.bincount(rows, values * line[terms])
        upper = np.zeros(len(ids), bool)
        upper[np.argpartition(along, len(ids) // 2)[len(ids) // 2:]] = True
        for side in (upper, ~upper):
            inside, place = side[rows], np.cumsum(side) - 1
            waiting.append((ids[side], place[rows[inside]], terms[inside], values[inside], len(nodes)))
        nodes.append(Ball((), ids, rows[:0], terms[:0], values[:0]))
    nodes = [node._replace(children=tuple(children.get(at, ()))) for at, node in enumerate(nodes)]
    return Tree(nodes, np.array(centres), np.array(reaches), np.array(radii))


def _search(tree: Tree, doc_ids: np.ndarray, asked: np.ndarray,
            weights: np.ndarray, best: list[tuple[int, int]], most: int) -> None:
    """Add the documents of a tree that belong among an item's ``most`` best to the heap ``best``."""
    weight = weights[asked].astype(float)
    beyond = np.minimum(tree.reaches[:, asked] @ weight, tree.radii * np.sqrt(weight @ weight))
    bounds = (tree.centres[:, asked] @ weight + beyond) * (1 + _ROUNDING) + 1
    wanted = np.zeros(len(weights), np.int64)
    wanted[asked] = weights[asked]
    waiting = [(-bounds[0], 0)]
    while waiting:
        bound, at = heapq.heappop(waiting)
        if len(best) == most and -bound < best[0][0]:
            return
        node = tree.nodes[at]
        for child in node.children:
            heapq.heappush(waiting, (-bounds[child], child))
        if not node.children:
            scores = np.add.reduceat(node.values * wanted[node.terms], node.starts)
            good = np.flatnonzero(scores >= (best[0][0] if len(best) == most else 1))
            for score, doc_id in zip(scores[good].tolist(), doc_ids[node.rows[good]].tolist()):
                (heapq.heappush if len(best) < most else heapq.heappushpop)(best, (score, -doc_id))


def _best(batches: Iterator[pa.RecordBatch], items: Items, weights: np.ndarray, size: int, total: int,
          most: int) -> Iterator[pa.RecordBatch]:
    """The best documents of a task for each item."""
    width, best = len(items.terms), [[] for _ in items.asked]
    most_rows = min(_MOST_ROWS, max(_LEAF, _MOST_CELLS // max(1, width) * _LEAF // 2))
    parts, held = [], 0

    def search() -> None:
        doc_ids, rows, terms, values = (np.concatenate(part) for part in zip(*parts))
        if len(rows):
            tree = _grow(rows, terms, values, width)
            for asked, heap in zip(items.asked, best):
                if len(asked):
                    _search(tree, doc_ids, asked, weights, heap, most)

    for batch in small_batches(batches, "text"):
        sizes, rows, places, counts = _counts(batch.column("text"), items.terms)
        # Python's integers hold the product of these three however large the table is.
        lengths = np.array([50 + 50 * n * size // max(1, total) for n in sizes.tolist()], np.int64)
        values = 1_000_000_000 * counts // (1000 * counts + 20 * lengths[rows])
        ids = batch.column("doc_id").fill_null(_NO_ID).to_numpy(zero_copy_only=False)
        parts.append((ids, rows + held, places, values))
        held += len(ids)
        if held >= most_rows:
            search()
            parts, held = [], 0
    if held:
        search()
    found = [(item, score, -doc_id) for item, heap in enumerate(best) for score, doc_id in heap]
    if found:
        item, score, doc_id = (np.array(column, np.int64) for column in zip(*found))
        yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(doc_id, mask=doc_id == _NO_ID), pa.array(score)],
                                         ["item", "doc_id", "score"])


def _search_block(texts: DataFrame, items: DataFrame, most: int) -> DataFrame:
    """The ranking for a block of items that is small enough to be sent to every task."""
    asked = items.collect()
    read = _read_items([item.text for item in asked])
    measured = dict(texts.mapInArrow(partial(_measure, terms=read.terms), "place long, total long")
                         .groupBy("place").agg(F.sum("total")).collect())
    size, total = measured.pop(-1, 0), measured.pop(-2, 0)
    weights = np.zeros(len(read.terms), np.int64)
    for place, found in measured.items():
        weights[place] = math.floor(1000 * math.log((2 * size + 2) / (2 * found + 1)))
    ranked = texts.mapInArrow(partial(_best, items=read, weights=weights, size=size, total=total, most=most),
                              "item long, doc_id long, score long")
    salt = F.pmod(F.xxhash64("doc_id"), F.lit(_SALTS))
    for keys in (["item", salt], ["item"]):
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        ranked = ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    names = texts.sparkSession.createDataFrame(
        [(at, item.item_id) for at, item in enumerate(asked)],
        f"item long, item_id {items.schema['item_id'].dataType.simpleString()}")
    return ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, most: int = 50) -> DataFrame:
    """The ``most`` best documents of ``docs`` for every item: ``item_id``, ``rank``, ``doc_id`` and ``score``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``;
    other columns are ignored. Terms are runs of ASCII letters and digits and of
    all characters beyond ASCII; A to Z count as a to z. Rare terms weigh more,
    repeated ones count less each time, and long documents need more of them.
    Equal scores are ranked by ascending ``doc_id``.

    Null and empty texts have no terms and are never found; an item without a
    common term with any document has no rows, nor have empty tables. Repeated rows of
    ``docs`` are ranked each; repeated rows of ``items`` count once. Texts of any
    length are read whole. Items are searched for in blocks of about
    ``BLOCK_BYTES`` of text, each in two passes over ``docs``.
    """
    texts, items = docs.select("doc_id", "text"), items.select("item_id", "text").where("text != ''").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    return reduce(DataFrame.unionByName, (
        _search_block(texts, items.where(block == at) if blocks > 1 else items, most) for at in range(blocks)))
