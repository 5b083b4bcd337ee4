"""Near-duplicate documents by banded MinHash with sequential Bayesian verification.

A document is the set of its distinct five-word shingles. Documents with equal
sets collapse to one representative. Representatives that agree on a whole band
of minimum hashes are candidates; their signatures are compared batch by batch,
and a pair is dropped as soon as the posterior probability that its similarity
reaches the threshold falls below the chosen miss probability. Survivors are
verified exactly on their full shingle sets.

A bucket of candidates is never expanded into all its pairs. In each round some
of the members outside its largest component lead: every other member of another
component is paired with them, the verified links merge components, and the
leaders leave the bucket. A bucket is finished when its members lie in one
component, so no link between candidates of different components stays untested,
while a large group of alike texts costs about one pair per member.

Large groups of texts just below the threshold would still need all pairs. After
the first round, the documents left are therefore put into new buckets by their
rarest shingles: two sets can only reach the threshold if they share one
among so few of them that texts with edits of their own drop out. This filter is
exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earshot.llm.components import connected_components
from earshot.llm.words import mix, run_hashes, small_batches, word_hashes
from earshot.session import checkpoint_dir

SHINGLE_WORDS = 5
BANDS, ROWS = 24, 6
BATCH = 16
MISS = 1e-6
LEADERS = 30
_PAIR = ["a", "b", "root_a", "root_b"]
_PAIR_SCHEMA = "a long, b long, root_a long, root_b long"

_SEEDS = np.random.default_rng(5).integers(1, 1 << 32, (2, BANDS * ROWS), dtype=np.uint32)
_SKETCH = "id long, n_shingles long, set_key binary, bands array<long>, signature binary"


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; A-Z count as a-z.

    A text with fewer than five words has its whole word sequence as its one
    shingle, and a text without words (or null) has none.
    """
    words, _, first = word_hashes(texts, fold_case=True)
    runs = run_hashes(words, SHINGLE_WORDS)
    sets = []
    for start, end in zip(first[:-1], first[1:]):
        count = end - start
        if count >= SHINGLE_WORDS:
            sets.append(np.unique(runs[start:end - SHINGLE_WORDS + 1]))
        else:
            sets.append(run_hashes(words[start:end], int(count)) if count else words[:0])
    return sets


def _signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of minimum hashes per non-empty set."""
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    shingles = np.concatenate(sets).astype(np.uint32)
    signature = np.empty((len(sets), BANDS * ROWS), np.uint32)
    for at, (factor, shift) in enumerate(_SEEDS.T):
        signature[:, at] = np.minimum.reduceat(shingles * (factor | np.uint32(1)) + shift, starts)
    return signature


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "text"):
        sets = shingle_sets(batch.column("text"))
        full = [at for at, s in enumerate(sets) if len(s)]
        keys, bands, signatures = [None] * len(sets), [None] * len(sets), [None] * len(sets)
        if full:
            rows = _signatures([sets[at] for at in full])
            banded = np.zeros((len(full), BANDS), np.uint64)
            for row in range(ROWS):
                banded = mix(banded + rows[:, row::ROWS])
            banded = mix(banded + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
            short = rows.astype(np.uint16)
            for place, at in enumerate(full):
                s = sets[at]
                keys[at] = np.array([len(s), mix(s).sum(), np.bitwise_xor.reduce(mix(~s))], np.uint64).tobytes()
                bands[at], signatures[at] = banded[place], short[place].tobytes()
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(keys, pa.binary()),
             pa.array(bands, pa.list_(pa.int64())), pa.array(signatures, pa.binary())],
            ["id", "n_shingles", "set_key", "bands", "signature"])


def fewest_matches(threshold: float, miss: float = MISS) -> dict[int, int]:
    """For 16, 32, ... compared hashes, the fewest matches that keep a pair alive.

    With a uniform prior, the similarity after m matches in n is Beta(m+1, n-m+1),
    and its chance of reaching the threshold is that of at most m successes in
    n+1 trials of that probability.
    """
    fewest = {}
    for n in range(BATCH, BANDS * ROWS + 1, BATCH):
        chance, m = 0.0, -1
        while chance < miss:
            m += 1
            chance += comb(n + 1, m) * threshold ** m * (1 - threshold) ** (n + 1 - m)
        fewest[n] = m
    return fewest


def _prune(batches: Iterator[pa.RecordBatch], fewest: dict[int, int]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        left, right = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16)
                         .reshape(-1, BANDS * ROWS) for c in ("signature_a", "signature_b"))
        alive, matches = np.arange(batch.num_rows), np.zeros(batch.num_rows, int)
        for n, least in fewest.items():
            matches = matches + (left[alive, n - BATCH:n] == right[alive, n - BATCH:n]).sum(1)
            alive, matches = alive[matches >= least], matches[matches >= least]
        yield batch.select(_PAIR).take(pa.array(alive))


def _verify(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in small_batches([batch], "text_a"):
            kept = []
            for at in range(part.num_rows):
                left, right = (shingle_sets(part.column(c).slice(at, 1))[0] for c in ("text_a", "text_b"))
                shared = len(np.intersect1d(left, right, assume_unique=True))
                kept.append(100 * shared >= percent * (len(left) + len(right) - shared))
            yield part.select(_PAIR).filter(pa.array(kept, pa.bool_()))


def _undecided(members: DataFrame) -> DataFrame:
    """The members (``band``, ``id``, ``root``) of buckets that span several components."""
    split = members.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    return members.select("band", "id", "root").join(split.select("band"), "band")


def _merge_roots(members: DataFrame, merged: DataFrame) -> DataFrame:
    """``members`` with the roots that theirs now hang on."""
    return (members.join(merged.toDF("root", "merged"), "root", "left")
                   .withColumn("root", F.coalesce("merged", "root")))


def _outsiders(members: DataFrame, most: int) -> DataFrame:
    """In each bucket, up to ``most`` members (``band``, ``id``, ``root``) outside its largest component."""
    largest = (members.groupBy("band", "root").agg(F.count(F.lit(1)).alias("members"))
                      .groupBy("band").agg(F.max(F.struct("members", "root"))["root"].alias("largest")))
    place = F.row_number().over(Window.partitionBy("band").orderBy("id"))
    return (members.join(largest, "band").where("root != largest")
                   .withColumn("place", place).where(F.col("place") <= most).select("band", "id", "root"))


def _linked(pairs: DataFrame, signatures: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The roots of the ``pairs`` (``a``, ``b`` and their roots) that reach the threshold."""
    likely = (pairs.join(signatures.toDF("a", "signature_a"), "a").join(signatures.toDF("b", "signature_b"), "b")
                   .mapInArrow(partial(_prune, fewest=fewest_matches(percent / 100)), _PAIR_SCHEMA))
    return (likely.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
                  .mapInArrow(partial(_verify, percent=percent), _PAIR_SCHEMA).select("root_a", "root_b"))


def _list_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "text"):
        sets = shingle_sets(batch.column("text"))
        sizes = np.array([len(s) for s in sets])
        yield pa.RecordBatch.from_arrays(
            [batch.column("id").take(pa.array(np.repeat(np.arange(len(sets)), sizes))),
             pa.array(np.repeat(sizes, sizes)), pa.array(np.concatenate(sets).view(np.int64))], ["id", "size", "band"])


def _rare_shingle_buckets(texts: DataFrame, percent: int) -> DataFrame:
    """``band`` (a shingle) and ``id`` for the shingles over which a link is possible.

    With the shingles of each set lined up from the rarest on, the first one that
    two sets share must leave both with enough shingles after it to reach the
    overlap that the threshold asks for.
    """
    shingles = texts.mapInArrow(_list_shingles, "id long, size long, band long")
    shared = shingles.groupBy("band").agg(F.count(F.lit(1)).alias("docs")).where("docs > 1")
    own = Window.partitionBy("id")
    placed = (shingles.join(shared, "band")
                      .withColumn("left", F.count(F.lit(1)).over(own)
                                  - F.row_number().over(own.orderBy("docs", "band")) + 1)
                      .where(F.col("left") * 100 >= F.col("size") * percent).checkpoint())
    smallest = placed.groupBy("band").agg(F.min("size").alias("smallest"))
    partner = F.greatest(F.col("smallest"), F.ceil(F.col("size") * percent / 100))
    return (placed.join(smallest, "band")
                  .where(F.col("left") * (100 + percent) >= (F.col("size") + partner) * percent)
                  .select("band", "id"))


def near_duplicate_groups(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Documents
    are linked when their sets share at least ``percent`` hundredths of their
    union, and ``component_id`` is the smallest ``doc_id`` reachable over links.
    Texts that are null or have no words are linked with nothing. Rows that
    repeat a ``doc_id`` are one node; a null ``doc_id`` stays alone, with a null
    ``component_id``.
    """
    checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    sketches = texts.mapInArrow(_sketch, _SKETCH).checkpoint()
    groups = (sketches.where("id is not null and set_key is not null")
                      .groupBy("set_key").agg(F.min("id").alias("first")))
    same = (sketches.where("id is not null and set_key is not null").select("id", "set_key")
                    .join(groups, "set_key").select("id", "first"))
    firsts = (sketches.where("set_key is not null")
                      .join(groups.select(F.col("first").alias("id"), F.col("set_key").alias("first_key")), "id")
                      .where("set_key = first_key"))

    members = firsts.select("id", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.min("id").alias("leader"), F.max("id").alias("last")).where("leader < last")
    waiting = members.join(shared.select("band", "leader"), "band").withColumn("root", F.col("id")).checkpoint()
    involved = waiting.select("id").distinct()
    signatures = firsts.select("id", "signature").join(involved, "id").dropDuplicates(["id", "signature"]).checkpoint()
    candidates = texts.join(involved, "id").dropDuplicates(["id", "text"]).checkpoint()

    links = same.where("id != first").select(F.col("id").alias("node"), F.col("first").alias("root"))
    pairs = waiting.where("id != leader").select(
        F.col("id").alias("a"), F.col("leader").alias("b"), F.col("id").alias("root_a"), F.col("leader").alias("root_b"))
    merged = connected_components(_linked(pairs.distinct(), signatures, candidates, percent))
    links = links.unionByName(merged)
    waiting = _undecided(_merge_roots(waiting.where("id != leader"), merged))
    known = waiting.select("id", "root").distinct().checkpoint()
    if not known.isEmpty():
        rare = _rare_shingle_buckets(candidates.join(known.select("id"), "id"), percent)
        waiting, leading = _undecided(rare.join(known, "id")).checkpoint(), LEADERS
        while not waiting.isEmpty():
            leaders = _outsiders(waiting, leading).checkpoint()
            pairs = (waiting.join(leaders.toDF("band", "leader", "leader_root"), "band").where("root != leader_root")
                            .select(F.greatest("id", "leader").alias("a"), F.least("id", "leader").alias("b"),
                                    F.greatest("root", "leader_root").alias("root_a"),
                                    F.least("root", "leader_root").alias("root_b")))
            merged = connected_components(_linked(pairs.distinct(), signatures, candidates, percent))
            links = links.unionByName(merged)
            rest = waiting.join(leaders.select("band", "id"), ["band", "id"], "left_anti")
            waiting = _undecided(_merge_roots(rest, merged)).checkpoint()
            leading *= LEADERS
    roots = connected_components(links)
    return (sketches.select("id", "n_shingles")
                    .join(roots.withColumnRenamed("node", "id"), "id", "left")
                    .select(F.col("id").alias("doc_id"), "n_shingles", F.coalesce("root", "id").alias("component_id")))
