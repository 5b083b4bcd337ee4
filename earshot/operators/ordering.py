"""Numbering rows 1, 2, 3, ... in a global order without a single-task window.

``row_number()`` over an unpartitioned window sends every row through one
task. Instead the rows are sorted globally (range-partitioned, each partition
sorted), tagged with ``monotonically_increasing_id`` (partition index in the
high bits, position in the partition in the low bits), and shifted by the
number of rows in all earlier partitions. Only one row per partition is
aggregated centrally. The sorted, tagged rows are checkpointed once so the
tags are computed exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earshot.session import checkpoint_dir

_ROW_BITS = 33


def number_in_order(df: DataFrame, *order: Column, name: str = "place") -> DataFrame:
    """``df`` plus ``name``: 1 for the first row in ``order``, 2 for the next, ..."""
    checkpoint_dir(df.sparkSession)
    tagged = (df.orderBy(*order)
                .withColumn("_tag", F.monotonically_increasing_id())
                .checkpoint(eager=True)
                .withColumns({"_part": F.shiftright("_tag", _ROW_BITS),
                              "_pos": F.col("_tag").bitwiseAND((1 << _ROW_BITS) - 1)}))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
                     .withColumn("_offset", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
                     .select("_part", "_offset"))
    return (tagged.join(offsets, "_part")
                  .withColumn(name, F.col("_offset") + F.col("_pos") + F.lit(1))
                  .drop("_tag", "_part", "_pos", "_offset"))
