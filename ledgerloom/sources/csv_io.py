"""Writing and reading report CSV files with Spark.

``write_csv`` writes part files in parallel, each starting with the header
record, and can name them from a prefix. ``write_ordered_files`` writes files
whose records have a given order, ``write_single_csv`` just one. Such a file has one
writer, but rows are sorted by all tasks and reach it as blocks of finished
text, so it orders a row per block and copies.
Reads bind columns by header name, never by position.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.csv_text import csv_header, csv_line
from ledgerloom.operators.ordering import number_rows
from ledgerloom.sources.csv_files import read_csv_records
from ledgerloom.sources.landing import column_of, well_formed
from ledgerloom.sources.store import drop_staging, list_dirs, list_files, publish

BLOCK_ROWS = 50_000  # so many records reach the writer of a file as one text
PART_ROWS = 400_000  # a part file of so many records of usual width can be read whole by one task

# Options that make Spark's writer keep to the common dialect: quotes escaped by
# doubling, padding kept, a null written as an empty field and an empty string
# as a quoted empty field (""), so the two stay apart.
WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "escapeQuotes": "true",
    "quoteAll": "false",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}


def _part_name(prefix: str, number: int, count: int) -> str:
    return f"{prefix}-{number:05d}-of-{count:05d}.csv"


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", prefix: str | None = None) -> str:
    """Write ``df`` as CSV part files under ``path``, each with a header line and at most ``PART_ROWS`` records.

    With a ``prefix`` the files are named ``prefix-00000-of-00012.csv`` and so on
    and join what the folder holds; a name that is taken raises.
    """
    if prefix is None:
        df.write.mode(mode).options(**WRITE_OPTIONS, maxRecordsPerFile=PART_ROWS).csv(path)
        return path
    spark, staged = df.sparkSession, f"{path.rstrip('/')}/_staging-{uuid.uuid4().hex}"
    df.write.options(**WRITE_OPTIONS, maxRecordsPerFile=PART_ROWS).csv(staged)
    parts = list_files(spark, staged, ".csv")
    for number, part in enumerate(parts):
        publish(spark, part, f"{path.rstrip('/')}/{_part_name(prefix, number, len(parts))}")
    drop_staging(spark, staged)
    return path


def read_csv_text(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read CSV files, binding ``columns`` as text by each file's own header line.

    Files may order their columns differently and hold others. A file that
    lacks one of ``columns``, or a record with another number of fields than its
    header, raises.
    """
    records = read_csv_records(spark, path, keep_empty=True)
    lacking = F.array_except(F.array(*[F.lit(c) for c in columns]), "header")
    problem = F.when(F.size(lacking) > 0, F.concat(F.lit("lacks columns "), F.array_join(lacking, ", "))).when(
        ~well_formed(), F.concat(F.lit("has another number of fields than its header in record "), F.col("record_no"))
    )
    failed = F.raise_error(F.concat("file_name", F.lit(" "), problem))
    checked = records.withColumn("fields", F.when(problem.isNotNull(), failed).otherwise(F.col("fields")))
    return checked.select(*[column_of(c).alias(c) for c in columns])


def read_csv_typed(spark: SparkSession, path: str, columns: dict[str, str]) -> DataFrame:
    """Read CSV files by header name and cast each column to its declared type.

    Empty fields read as null. A field that does not parse raises, so no
    value is silently lost.
    """
    text = read_csv_text(spark, path, list(columns))

    def typed(name: str, dtype: str) -> Column:
        raw = F.col(name)
        if dtype == "string":
            return raw.alias(name)
        value = raw.try_cast(dtype)
        failed = raw.isNotNull() & (raw != F.lit("")) & value.isNull()
        message = F.concat(F.lit(f"cannot read column {name} as {dtype}: "), raw)
        return F.when(failed, F.raise_error(message)).otherwise(value).cast(dtype).alias(name)

    return text.select(*[typed(c, t) for c, t in columns.items()])


def write_ordered_files(numbered: DataFrame, path: str, columns: Sequence[str], file_no: Column, row_no: str = "row_no") -> list[str]:
    """Write one CSV file for each value of ``file_no``, an integer, with its rows by ``row_no``.

    Every file starts with the header. Returns the files' paths by number; they are
    named after it until the caller renames them.
    """
    spark, staged = numbered.sparkSession, f"{path.rstrip('/')}/_staging-{uuid.uuid4().hex}"
    rows = numbered.select(file_no.cast("int").alias("file"), F.floor(F.col(row_no) / BLOCK_ROWS).alias("block"), F.struct(F.col(row_no).alias("at"), csv_line(columns).alias("line")).alias("row"))
    blocks = rows.groupBy("file", "block").agg(F.array_join(F.array_sort(F.collect_list("row"))["line"], "\n").alias("value"))
    heads = rows.select("file").distinct().select("file", F.lit(-1).alias("block"), F.lit(csv_header(columns)).alias("value"))
    ordered = heads.unionByName(blocks).repartition("file").sortWithinPartitions("file", "block").select("file", "value")
    ordered.write.partitionBy("file").option("lineSep", "\n").text(staged)
    found = {}
    for folder in list_dirs(spark, staged):
        if folder.startswith("file="):
            (part,) = list_files(spark, f"{staged}/{folder}", ".txt")
            found[int(folder.removeprefix("file="))] = publish(spark, part, f"{path.rstrip('/')}/{folder}.csv")
    drop_staging(spark, staged)
    return [found[number] for number in sorted(found)]


def write_files_by(
    df: DataFrame, path: str, columns: Sequence[str], key: str, order: Sequence[Column], prefix: str = "output"
) -> DataFrame:
    """Write one CSV file per value of ``key``, null being one, each with its rows in ``order``.

    Files are numbered by key, nulls first, and named ``prefix-00000-of-00012.csv``
    and so on. Returns their records: ``file_name``, ``record_no`` from 0 for the header, ``record``.
    """
    spark = df.sparkSession
    keys = number_rows(df.select(F.col(key).alias("_key")).distinct(), [F.col("_key").asc_nulls_first()], "_file")
    placed = df.join(keys, F.col(key).eqNullSafe(F.col("_key"))).withColumn("_file", F.col("_file") - 1)
    numbered = number_rows(placed, [F.col("_file"), *order])
    files = write_ordered_files(numbered, path, columns, F.col("_file"))
    for number, file in enumerate(files):
        publish(spark, file, f"{path.rstrip('/')}/{_part_name(prefix, number, len(files))}")
    first = numbered.groupBy("_file").agg(F.min("row_no").alias("first"))
    name = F.format_string(f"{prefix.replace('%', '%%')}-%05d-of-{len(files):05d}.csv", "_file").alias("file_name")
    records = numbered.join(first, "_file").select(name, (F.col("row_no") - F.col("first") + 1).alias("record_no"), csv_line(columns).alias("record"))
    heads = first.select(name, F.lit(0).cast("bigint").alias("record_no"), F.lit(csv_header(columns)).alias("record"))
    return heads.unionByName(records)


def write_single_csv(
    df: DataFrame, path: str, columns: Sequence[str], order: Sequence[Column] | str, file_name: str = "report.csv"
) -> str:
    """Write exactly one CSV file, ``path/file_name``: header first, rows in ``order``.

    ``order`` may also name a column that already numbers the rows. Each record
    is encoded by ``csv_line``, so the dialect is exact. Returns the file's path.
    """
    spark, target = df.sparkSession, f"{path.rstrip('/')}/{file_name}"
    numbered, row_no = (df, order) if isinstance(order, str) else (number_rows(df, order), "row_no")
    files = write_ordered_files(numbered, path, columns, F.lit(0), row_no)
    if files:
        return publish(spark, files[0], target)
    staged = f"{path.rstrip('/')}/_staging-{uuid.uuid4().hex}"
    spark.createDataFrame([(csv_header(columns),)], "value string").coalesce(1).write.option("lineSep", "\n").text(staged)
    (part,) = list_files(spark, staged, ".txt")
    publish(spark, part, target)
    drop_staging(spark, staged)
    return target
