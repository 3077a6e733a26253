"""Stored tables built from Parquet folders and one atomic directory rename.

Everything is written to a staging folder by Spark's commit protocol and
then published with one rename, so readers see all of a write or none of
it, and a job that dies before the rename leaves nothing visible.

* ``BatchTable``: a table that grows by batches, each holding named parts
  (rows, a ledger of loaded files, quarantined records) published together.
* ``StoredTable``: a table that every refresh writes anew as a whole; the
  newest complete folder is current.

File-system access (listing, rename) goes through Hadoop's ``FileSystem``,
so the same code works on local disks and HDFS; on object stores a rename
is a copy and loses its atomicity.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def list_files(spark: SparkSession, path: str, suffix: str = "") -> list[str]:
    """Full paths of the files directly under ``path`` ending in ``suffix``, sorted."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(
        s.getPath().toString() for s in fs.listStatus(hpath) if s.isFile() and s.getPath().getName().endswith(suffix)
    )


def publish(spark: SparkSession, staged: str, final: str) -> str:
    """Move a staged folder or file to its final name in one rename; refuses a name that is taken."""
    fs, src = _fs(spark, staged)
    _, dst = _fs(spark, final)
    if fs.exists(dst):  # a rename would put the folder inside the other one
        raise FileExistsError(f"{final} exists already; {staged} was not published")
    fs.mkdirs(dst.getParent())
    if not fs.rename(src, dst):
        raise RuntimeError(f"could not publish {staged} as {final}")
    return final


def drop_staging(spark: SparkSession, staged: str) -> None:
    """Delete a staging folder that the caller made for this one write."""
    fs, path = _fs(spark, staged)
    fs.delete(path, True)


def note_batches(spark: SparkSession, folder: str, batches: Iterable[str]) -> None:
    """Record in a staged table folder which batches its rows include. Readers of the rows skip the notes."""
    for batch in batches:
        fs, path = _fs(spark, f"{folder}/_includes/{batch}")
        fs.mkdirs(path)


class BatchTable:
    """A table made of committed batches, each holding named parts."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def batch_ids(self) -> list[str]:
        return list_dirs(self.spark, f"{self.root}/batches")

    def read_part(self, part: str, schema: str) -> DataFrame:
        """All committed rows of ``part``; an empty frame when there are none."""
        if not self.batch_ids():
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.root}/batches/*/{part}")

    def commit(self, parts: dict[str, DataFrame]) -> str:
        """Write every part of one batch, then publish the batch at once."""
        batch_id = f"{uuid.uuid4().hex}"
        staged = f"{self.root}/_staging/{batch_id}"
        for name, df in parts.items():
            df.write.parquet(f"{staged}/{name}")
        publish(self.spark, staged, f"{self.root}/batches/{batch_id}")
        return batch_id


class StoredTable:
    """A table with one row per key, written as a complete Parquet folder by every refresh.

    Refreshes are numbered, so one that is repeated after a stop finds its
    result in place. Earlier results stay until they are cleared.
    """

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str]):
        self.spark, self.root, self.keys = spark, root.rstrip("/"), list(keys)

    def _numbers(self) -> list[int]:
        return [int(name) for name in list_dirs(self.spark, self.root) if name.isdigit()]

    def pending(self) -> list[int]:
        """Numbers of the refreshes whose results are stored and wait to be cleared, the current one last."""
        return sorted(self._numbers())

    def read(self) -> DataFrame | None:
        """The rows of the latest refresh, or None before the first."""
        numbers = self._numbers()
        return self.spark.read.parquet(f"{self.root}/{max(numbers):09d}") if numbers else None

    def included(self) -> set[str]:
        """Source batches that refreshes have taken in."""
        return {batch for n in self._numbers() for batch in list_dirs(self.spark, f"{self.root}/{n:09d}/_includes")}

    def write(self, df: DataFrame, number: int | None = None, includes: Iterable[str] = ()) -> None:
        """Make ``df``, which includes the given source batches, the table's rows; a number written before is skipped."""
        numbers = self._numbers()
        number = max(numbers, default=-1) + 1 if number is None else number
        if number in numbers:
            return
        staged = f"{self.root}/_staging/{uuid.uuid4().hex}"
        df.write.parquet(staged)
        note_batches(self.spark, staged, includes)
        publish(self.spark, staged, f"{self.root}/{number:09d}")

    def merge(self, rows: DataFrame, number: int | None = None) -> None:
        """Replace the keys of ``rows``, one row each; those with a true ``_deleted`` go."""
        old = self.read()
        gone = F.coalesce(F.col("_deleted"), F.lit(False)) if "_deleted" in rows.columns else F.lit(False)
        both = rows.withColumns({"_deleted": gone, "_new": F.lit(True)})
        if old is not None:
            both = both.unionByName(old.withColumns({"_deleted": F.lit(False), "_new": F.lit(False)}))
        values = [c for c in both.columns if c not in (*self.keys, "_new", "_deleted")]
        latest = both.groupBy(*self.keys).agg(F.max(F.struct("_new", "_deleted", *values)).alias("_row"))
        kept = latest.where(~F.col("_row._deleted"))
        self.write(kept.select(*[F.col(c) if c in self.keys else F.col(f"_row.{c}").alias(c) for c in rows.columns if c != "_deleted"]), number)
