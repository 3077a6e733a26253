"""Row numbers within a key, without gathering a key's rows in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.tables import keep, shuffle_width

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def rank_within(df: DataFrame, key: str, order: list[str], name: str) -> DataFrame:
    """Add ``name``, replacing a column so named: 0-based position of each row among the rows with its ``key``, sorted by ``order``.

    Rows are range-sorted over all tasks, so a frequent key spans many of them.
    A row's number is its place within its task's share of the key plus the
    sizes of the earlier shares; only those sizes are summed per key.
    ``order`` must tell rows apart, up to equal rows.
    """
    # Names that no column of the caller has.
    mark = "_" * (1 + max(map(len, df.columns)))
    at, task = F.col(f"{mark}at"), F.col(f"{mark}task")
    placed = keep(
        df.repartitionByRange(shuffle_width(df.sparkSession), key, *order)
        .sortWithinPartitions(key, *order)
        .withColumn(f"{mark}at", F.monotonically_increasing_id())
        .withColumn(f"{mark}task", F.shiftright(at, _POSITION_BITS)),
        "ranked",
    )
    shares = placed.groupBy(F.col(key).alias(f"{mark}key"), task.alias(f"{mark}share")).agg(
        F.count("*").alias("n"), F.min(at).alias(f"{mark}first")
    )
    before = F.sum("n").over(Window.partitionBy(f"{mark}key").orderBy(f"{mark}share").rowsBetween(Window.unboundedPreceding, -1))
    starts = shares.withColumn(f"{mark}before", F.coalesce(before, F.lit(0))).drop("n")
    joined = placed.join(starts, F.col(key).eqNullSafe(F.col(f"{mark}key")) & (task == F.col(f"{mark}share")))
    kept = [column for column in df.columns if column != name]
    return joined.select(*kept, (F.col(f"{mark}before") + at - F.col(f"{mark}first")).alias(name))
