"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.session import fresh_dir


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    The result no longer depends on the tasks that made it: losing an executor
    costs a read, not a recomputation, and several readers share one run.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_width(spark: SparkSession) -> int:
    """The session's number of shuffle partitions, to be sized with the data."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
