"""Mixing sources to target weights by systematic sampling.

Every source gets a target number of words. Its documents then share one
expected number of copies, target / source size. Lined up by size, their
expected copies are summed, one random offset per source is added, and a
document is emitted once for every whole number its stretch crosses. A document
thus gets its expected copies rounded down or up, and since neighbours in the
line are alike in size, the words taken stay close to the target. Of ``DRAWS``
random offsets the one that comes closest is used, which matters only for
sources of a few documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earshot.operators.ordering import number_in_order

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
SEED = 8
DRAWS = 16
_STEPS = 1 << 20


def count_words(text: Column) -> Column:
    """Runs of characters other than space and the controls 9 to 13; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: Sequence[float] = WEIGHTS,
                   most_copies: int = MOST_COPIES) -> DataFrame:
    """``sources`` (one row each: ``source``, ``source_size``) plus ``target`` words.

    Sources in code point order, null last, take the weights in turn and share
    the total size by weight. No target exceeds ``most_copies`` times the
    source's size; what that leaves over goes to the others by weight. The
    sources that end at their limit are those with the lowest limit per weight,
    so one pass in that order finds the final share.
    """
    in_turn = Window.orderBy(F.col("source").asc_nulls_last())
    rising = Window.orderBy("limit_per_weight", F.col("source").asc_nulls_last())
    earlier, everyone = rising.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    turn = F.pmod(F.row_number().over(in_turn) - 1, F.lit(len(weights)))
    weighted = (sources.withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), turn + 1))
                       .withColumn("most", F.col("source_size") * F.lit(float(most_copies)))
                       .withColumn("limit_per_weight", F.col("most") / F.col("weight")))
    left = F.sum("source_size").over(everyone) - F.coalesce(F.sum("most").over(earlier), F.lit(0.0))
    heavier = F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    shares = weighted.withColumn("share", left / heavier)
    # The first source whose limit exceeds the share of what is left fixes the share for all after it.
    shares = shares.withColumn("level", F.min(F.when(F.col("limit_per_weight") > F.col("share"),
                                                     F.struct("limit_per_weight", "share"))).over(everyone)["share"])
    target = F.when(F.col("level").isNull(), F.col("most")).otherwise(
        F.least(F.col("most"), F.col("level") * F.col("weight")))
    return shares.select("source", "source_size", target.alias("target"))


def _copies(rank: Column, offset: Column) -> Column:
    """How many whole numbers the stretch of the document at ``rank`` in its source crosses."""
    return F.floor((rank + 1) * F.col("expected") + offset) - F.floor(rank * F.col("expected") + offset)


def _ranked(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most_copies: int = MOST_COPIES,
            seed: int = SEED) -> DataFrame:
    """Every row's ``rank`` in its source, with the ``expected`` copies and the ``offset`` of the source."""
    sized = docs.select("doc_id", "source", count_words(F.col("text")).alias("size"))
    placed = number_in_order(sized, F.col("source").asc_nulls_last(), F.col("size"), F.col("doc_id"))
    sources = placed.groupBy("source").agg(F.sum("size").alias("source_size"), F.min("place").alias("first"))
    shares = (source_targets(sources.select("source", "source_size"), weights, most_copies)
              .join(sources.select(F.col("source").alias("_source"), "first"), F.col("source").eqNullSafe(F.col("_source")))
              .select(F.col("source").alias("_source"), "source_size", "target", "first",
                      F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size"))
                       .otherwise(F.lit(0.0)).alias("expected")))
    joined = (placed.join(shares, F.col("source").eqNullSafe(F.col("_source")))
                    .withColumn("rank", F.col("place") - F.col("first")))

    draws = [F.pmod(F.xxhash64("source", F.lit(seed), F.lit(draw)), F.lit(_STEPS)) / F.lit(float(_STEPS))
             for draw in range(DRAWS)]
    taken = joined.groupBy("source").agg(F.first("target").alias("target"),
                                         *(F.sum(F.col("size") * _copies(F.col("rank"), draw)).alias(f"taken{at}")
                                           for at, draw in enumerate(draws)))
    nearest = F.array_min(F.array(*(F.struct(F.abs(F.col(f"taken{at}") - F.col("target")).alias("miss"),
                                             draw.alias("offset")) for at, draw in enumerate(draws))))
    offsets = taken.select(F.col("source").alias("_drawn"), nearest["offset"].alias("offset"))
    return joined.join(offsets, F.col("source").eqNullSafe(F.col("_drawn")))


def mixing_plan(docs: DataFrame, **options) -> DataFrame:
    """How often the mix takes each document: ``doc_id``, ``source``, ``size``,
    ``source_size``, ``target`` and ``copies``.

    Every row is a document, also one that repeats a ``doc_id`` or has none.
    Documents without words take no part in the sums but keep their row. The plan
    depends only on the rows and ``seed``, not on how they are partitioned.
    """
    return _ranked(docs, **options).select("doc_id", "source", "size", "source_size", "target",
                                           _copies(F.col("rank"), F.col("offset")).alias("copies"))


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with every row repeated as often as the mix takes it, possibly never."""
    # Rows alike in these three have neighbouring ranks, which they take in the order of their texts.
    key = F.struct("doc_id", "source", "size")
    plan = (_ranked(docs, **options).groupBy(key.alias("_key"))
            .agg(F.min("rank").alias("_first"), F.first("expected").alias("expected"), F.first("offset").alias("offset")))
    alike = Window.partitionBy("_key").orderBy(F.xxhash64("_row.text"))
    rows = (docs.select(F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("_row"),
                        F.struct("doc_id", "source", count_words(F.col("text")).alias("size")).alias("_key"))
                .withColumn("_place", F.row_number().over(alike) - 1))
    copies = _copies(F.col("_first") + F.col("_place"), F.col("offset")).cast("int")
    return (rows.join(plan, "_key").withColumn("_copies", copies).where("_copies > 0")
                .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select("_row.*"))
