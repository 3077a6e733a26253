"""Top-k rows per group without sorting a whole group in one task.

Rows are first ranked within (group, salt bucket), where the bucket is a
hash of the row's identity, and only the best ``k`` of each bucket survive;
the final ranking then sees at most ``k * buckets`` rows per group. A group
holding a large share of the rows is thus split across ``buckets`` tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    identity: Sequence[str],
    buckets: int = 64,
    rank_name: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each ``group`` by ``order`` (a total order),
    with their 1-based ``rank_name``."""
    salted = df.withColumn("_bucket", F.pmod(F.xxhash64(*identity), F.lit(buckets)))
    local = Window.partitionBy(*group, "_bucket").orderBy(*order)
    survivors = salted.withColumn("_r", F.row_number().over(local)).where(F.col("_r") <= k)
    final = Window.partitionBy(*group).orderBy(*order)
    return (
        survivors.withColumn(rank_name, F.row_number().over(final))
        .where(F.col(rank_name) <= k)
        .drop("_bucket", "_r")
    )
