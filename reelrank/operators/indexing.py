"""Gap-free global numbering without a single-task window.

``row_number()`` over an unpartitioned window pulls every row into one task.
Instead the rows are range-partitioned and sorted on the order key, the
layout is fixed with a reliable checkpoint, each row gets its position inside
its partition (``monotonically_increasing_id`` holds the partition index in
its upper bits and the position in the lower 33), and a table of per-partition
row counts - one row per partition, so its size is bounded by the partition
count - turns positions into global offsets through a broadcast join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_dir, written

_LOW_BITS = (1 << 33) - 1


def global_index(df: DataFrame, order: list[Column | str], name: str = "index",
                 partitions: int | None = None) -> DataFrame:
    """Add column ``name`` = 0-based position of each row in ``order``.

    ``order`` must be a total order over the rows for the numbering to be
    repeatable; ties are numbered in an unspecified order.
    """
    checkpoint_dir(df.sparkSession)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = (df.repartitionByRange(partitions, *order_cols) if partitions
              else df.repartitionByRange(*order_cols))
    fixed = ranged.sortWithinPartitions(*order_cols).checkpoint(eager=True)
    mid = F.monotonically_increasing_id()
    located = (fixed.withColumn("_rr_mid", mid)
                    .withColumn("_rr_part", F.shiftright(F.col("_rr_mid"), 33))
                    .withColumn("_rr_pos", F.col("_rr_mid").bitwiseAND(F.lit(_LOW_BITS))))
    counts = located.groupBy("_rr_part").agg(F.count("*").alias("_rr_n"))
    offsets = counts.select(
        "_rr_part",
        (F.sum("_rr_n").over(Window.orderBy("_rr_part")
                             .rowsBetween(Window.unboundedPreceding, 0))
         - F.col("_rr_n")).alias("_rr_offset"))
    return (located.join(F.broadcast(offsets), "_rr_part")
                   .withColumn(name, (F.col("_rr_offset") + F.col("_rr_pos")).cast("bigint"))
                   .drop("_rr_mid", "_rr_part", "_rr_pos", "_rr_offset"))


def rank_within(df: DataFrame, group: str, order: list[Column | str],
                name: str = "rank") -> DataFrame:
    """Add column ``name`` = position from 1 of each row in its ``group``, by ``order``.

    A group's ranks are its global positions less its first one, so a group of any
    size is sorted by many tasks.
    """
    placed = global_index(df, [group, *order], "_rr_at")
    firsts = written(placed.groupBy(F.col(group).alias("_rr_group"))
                           .agg(F.min("_rr_at").alias("_rr_first")), "group_starts")
    return (placed.join(firsts, F.col(group).eqNullSafe(F.col("_rr_group")))
                  .withColumn(name, (F.col("_rr_at") - F.col("_rr_first") + 1).cast("int"))
                  .drop("_rr_at", "_rr_group", "_rr_first"))
