"""Distributed consecutive ranking without a single-partition window.

``Window.orderBy(...)`` with no partition (or a partition key with two values)
moves every row into one task.  Instead the frame is range-partitioned and
sorted by Spark (``orderBy``), and each row's global rank is its partition's
offset plus its index inside the partition.  The offsets are a table of one
small row per partition, which is joined by broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aulytics.session import cut_lineage


def with_global_rank(df: DataFrame, order: list[Column | str], rank_col: str = "rank") -> DataFrame:
    """Add a 0-based consecutive rank in ``order`` (which should be total).

    The sorted frame is materialised with a reliable checkpoint in the
    shared checkpoint folder, so the counted partitions and the ranked rows
    are the same rows even if an executor is lost, and no executor memory
    stays pinned after the call.
    """
    ranked = cut_lineage(df.orderBy(*order)
                           .withColumn("_pid", F.spark_partition_id())
                           .withColumn("_mid", F.monotonically_increasing_id()))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranked.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
                     .select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")))
    # The generated id keeps the partition index in its upper bits.
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (ranked.join(F.broadcast(offsets), "_pid")
                  .withColumn(rank_col, F.col("_offset") + local).drop("_pid", "_mid", "_offset"))
