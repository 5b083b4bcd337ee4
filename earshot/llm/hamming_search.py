"""Exact nearest neighbours of binary codes by multi-index hashing.

A 64-bit code is cut into four segments, each with its own index. A search looks
up, in every segment, the values within a radius that grows round by round. Once
all segments have been searched to radius r, every code within distance
4 (r + 1) - 1 has been seen, because a code further away in each segment differs in
at least 4 (r + 1) bits. A query is finished when its k-th verified neighbour lies
within that distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earshot.session import checkpoint_dir

BITS, SEGMENTS = 64, 4
SEGMENT_BITS = BITS // SEGMENTS
_VALUES = np.arange(1 << SEGMENT_BITS, dtype=np.int64)


def sign_code(embedding: Column) -> Column:
    """One bit for each of the first 64 values: whether it is above zero. Null for null."""
    code = F.lit(0).cast("long")
    for bit in range(BITS):
        code = code.bitwiseOR(F.when(F.get(embedding, bit) > 0, F.lit((1 << bit) - (1 << 64 if bit == 63 else 0))).otherwise(F.lit(0)))
    return F.when(embedding.isNotNull(), code)


def _segment(code: Column, at: int) -> Column:
    return F.shiftrightunsigned(code, at * SEGMENT_BITS).bitwiseAND(F.lit((1 << SEGMENT_BITS) - 1)).bitwiseOR(
        F.lit(at << SEGMENT_BITS))


def _probes(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """For each code, the keys that differ from its segments in exactly ``radius`` bits."""
    flips = _VALUES[np.bitwise_count(_VALUES) == radius]
    for batch in batches:
        for code in batch.column("query").to_numpy():
            own = [(int(code) >> at * SEGMENT_BITS) & len(_VALUES) - 1 | at << SEGMENT_BITS for at in range(SEGMENTS)]
            keys = np.concatenate([key ^ flips for key in own])
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), code)), pa.array(keys)], ["query", "key"])


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest rows of ``codes`` for each row of ``queries``, without the row itself.

    Both have ``id`` and ``code``. Returns ``query_id``, ``rank`` from 1,
    ``neighbour_id`` and ``distance``, ordered by distance, then id. The result is
    exact. Rows with a null id or code take no part; a query gets fewer
    neighbours only when there are fewer rows. Equal codes are searched once, and
    of their ids the ``k + 1`` smallest are kept, which is all a result can hold.
    """
    checkpoint_dir(codes.sparkSession)
    by_id = Window.partitionBy("code").orderBy("id")
    table = (codes.where("id is not null and code is not null").select("id", "code").distinct()
                  .withColumn("place", F.row_number().over(by_id)).where(F.col("place") <= k + 1)
                  .groupBy("code").agg(F.sort_array(F.collect_list("id")).alias("ids")).checkpoint())
    index = table.select("code", F.size("ids").alias("rows"), F.get("ids", 0).alias("first"),
                         F.explode(F.array(*(_segment(F.col("code"), at) for at in range(SEGMENTS)))).alias("key"))
    asked = queries.where("id is not null and code is not null").select("id", "code").distinct()
    waiting = asked.select(F.col("code").alias("query")).distinct().checkpoint()
    needed = min(k + 1, table.agg(F.coalesce(F.sum(F.size("ids")), F.lit(0))).first()[0])
    nearest = Window.partitionBy("query").orderBy("distance", "first")
    best, done = None, []
    for radius in range(SEGMENT_BITS + 1):
        seen = (waiting.mapInArrow(partial(_probes, radius=radius), "query long, key long")
                       .join(index, "key").select("query", "code", "rows", "first").distinct()
                       .withColumn("distance", F.bit_count(F.col("query").bitwiseXOR(F.col("code")))))
        if best is not None:
            seen = seen.unionByName(best.join(waiting, "query", "left_semi")).distinct()
        best = (seen.withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= k + 1)
                    .drop("place").checkpoint())
        covered = SEGMENTS * (radius + 1) - 1
        finished = (best.where(F.col("distance") <= covered).groupBy("query").agg(F.sum("rows").alias("rows"))
                        .where(F.col("rows") >= needed).select("query"))
        done.append(best.join(finished, "query", "left_semi"))
        waiting = waiting.join(finished, "query", "left_anti").checkpoint()
        if waiting.isEmpty():
            break
    found = done[0]
    for part in done[1:]:
        found = found.unionByName(part)
    ranked = Window.partitionBy("query_id").orderBy("distance", "neighbour_id")
    return (asked.select(F.col("id").alias("query_id"), F.col("code").alias("query")).join(found, "query")
                 .join(table, "code").select("query_id", "distance", F.explode("ids").alias("neighbour_id"))
                 .where("query_id != neighbour_id")
                 .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
                 .select("query_id", "rank", "neighbour_id", "distance"))
