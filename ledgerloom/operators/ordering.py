"""Consecutive row numbers in a global order, without funnelling rows into one task.

A window with no partition would move every row into a single task. Instead
the rows are range-sorted across partitions and checkpointed, so each row's
partition and position are fixed; a row's number is its position within its
partition plus the row count of all earlier partitions. The per-partition
counts form a table with one row per partition, small by construction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.session import checkpoint_root

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "row_no") -> DataFrame:
    """Add ``name``: 1-based position of each row when ``df`` is sorted by ``order``.

    ``order`` must be a total order for the numbers to be fully determined.
    """
    checkpoint_root(df.sparkSession)
    sorted_rows = (
        df.orderBy(*order)
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("_pos"), _POSITION_BITS)
    local = F.col("_pos") - F.shiftleft(part, _POSITION_BITS)
    counts = sorted_rows.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    numbered = sorted_rows.withColumn("_part", part).join(F.broadcast(offsets), "_part", "left")
    return numbered.select(
        (F.coalesce(F.col("_offset"), F.lit(0)) + local + 1).cast("bigint").alias(name),
        *[F.col(c) for c in df.columns],
    )
