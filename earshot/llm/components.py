"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.session import checkpoint_dir


def _is_settled(stars: DataFrame) -> bool:
    """Whether every node has one root and no root hangs on another node."""
    ends = stars.select("node", "root").unionByName(
        stars.select(F.col("root").alias("node"), F.lit(None).cast("long").alias("root")))
    return (ends.groupBy("node").agg(F.min("root").alias("low"), F.max("root").alias("high"),
                                     F.count_if(F.col("root").isNull()).alias("leaves"))
                .where("low < high or (low is not null and leaves > 0)").isEmpty())


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable from it, for all nodes but the roots.

    ``links`` has two columns of integers, in either direction, repeats allowed.
    Every round hangs each node's neighbours on its smallest neighbour, first
    the larger and then the smaller ones, until all links lead straight to a
    root; the number of rounds grows with the logarithm of the longest chain.
    Only minima are aggregated, so a node with very many links is no hot group,
    and only the answer whether another round is needed reaches the driver.
    """
    checkpoint_dir(links.sparkSession)
    a, b = (F.col(c) for c in links.columns)
    stars = (links.where(a != b)
                  .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
                  .distinct().checkpoint())
    while not _is_settled(stars):
        both = stars.unionByName(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
        larger = (stars.select(F.col("root").alias("node"), F.col("node").alias("far"))
                       .join(least, "node")
                       .select(F.col("far").alias("node"), F.col("least").alias("root")).distinct())
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = (larger.join(least, "node")
                         .select(F.when(F.col("root") == F.col("least"), F.col("node"))
                                  .otherwise(F.col("root")).alias("node"),
                                 F.col("least").alias("root")))
        stars = smaller.where("node != root").distinct().checkpoint()
    return stars
