"""Running sums and last values per key, for keys of any size.

A window per key would put all rows of a busy counterparty into one task.
Instead the rows are range-sorted by key and order and checkpointed, so a busy
key spans many partitions. Each partition is summed by itself, and what a key
brings along from earlier partitions is added. Only the first key of a
partition can have begun earlier, so that table has at most one row a partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.session import checkpoint_root

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def running(
    df: DataFrame, key: str, order: Sequence[Column], sums: Sequence[str] = (), lasts: Sequence[str] = (),
    before: bool = False,
) -> DataFrame:
    """``df`` with each column of ``sums`` replaced by its sum, and each of ``lasts`` by its
    last value that is not null, over the rows of the same ``key`` up to and including this one,
    or with ``before`` over those before it.

    ``order`` must be a total order within a key for the result to be fully
    determined. ``key`` must not be null.
    """
    checkpoint_root(df.sparkSession)
    placed = (
        df.orderBy(key, *order)
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
        .withColumn("_part", F.shiftright("_pos", _POSITION_BITS))
    )
    ends = placed.groupBy("_part", key).agg(
        F.count("*").alias("_rows"),
        *[F.sum(c).alias(f"_sum_{c}") for c in sums],
        *[F.max(F.when(F.col(c).isNotNull(), F.struct("_pos", c))).alias(f"_last_{c}") for c in lasts],
    )
    earlier = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    brought = ends.select(
        "_part", key, F.sum("_rows").over(earlier).alias("_before"),
        *[F.sum(f"_sum_{c}").over(earlier).alias(f"_sum_{c}") for c in sums],
        *[F.last(f"_last_{c}", ignorenulls=True).over(earlier)[c].alias(f"_last_{c}") for c in lasts],
    ).where("_before > 0")
    here = Window.partitionBy("_part", key).orderBy("_pos").rowsBetween(Window.unboundedPreceding, -1 if before else 0)
    within = placed.withColumns(
        {c: F.sum(c).over(here) for c in sums} | {c: F.last(c, ignorenulls=True).over(here) for c in lasts}
    )
    types = {f.name: f.dataType for f in df.schema.fields}
    totals = {c: F.coalesce(F.col(c) + F.col(f"_sum_{c}"), F.col(c), F.col(f"_sum_{c}")).cast(types[c]) for c in sums}
    latest = {c: F.coalesce(c, f"_last_{c}") for c in lasts}
    return within.join(F.broadcast(brought), ["_part", key], "left").withColumns(totals | latest).select(*df.columns)
