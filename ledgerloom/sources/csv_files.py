"""CSV files on disk as records, each file bound by its own header line.

Files of ordinary size are parsed whole, one per row. Larger ones are read by
many tasks, each taking a byte range. A range may begin inside a quoted field that
holds line breaks, so every task scans its lines for both cases, and the tasks'
findings are then followed in file order to learn which case holds. The piece of a
record that lies beyond a cut goes to the part in which the record began. After
that every part holds whole records and is parsed by itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.session import fresh_dir, ship_package
from ledgerloom.sources.landing import number_records, split_records

SPLIT_ABOVE = 64 << 20  # bytes
PART_CHARS = 4 << 20

# A quote that opens a field (after a comma, a line end or nothing), the field, and its closing quote if there is one.
_QUOTED_FIELD = re.compile(r'"(?<![^,\n]")(?:[^"]++|"")*+("?)')
_OPENING = re.compile(r'"(?<![^,\n]")')
_CLOSING = re.compile(r'(?:[^"]++|"")*+"')

_PART = "file_name string, start bigint, part int, text string, open_after boolean, still_open_after boolean, ends_at int"


def ends_open(text: str, pos: int = 0) -> bool:
    """Whether the text ends inside a quoted field, when a record begins at ``pos``."""
    return any(not field.group(1) for field in _QUOTED_FIELD.finditer(text, pos))


def open_record_end(text: str) -> int | None:
    """Where the record ends in whose quoted field the text begins; None if it goes on beyond the text."""
    closing = _CLOSING.match(text)
    while closing:
        pos = closing.end()
        line_end = text.find("\n", pos)
        line_end = len(text) if line_end < 0 else line_end
        opening = _OPENING.search(text, pos, line_end)
        if opening is None:
            return line_end
        closing = _CLOSING.match(text, opening.end())
    return None


def _pack(batches: Iterator, part_chars: int) -> Iterator:
    """Lines joined to parts of about ``part_chars``, with what a reader of each part has to know about quotes."""
    import pyarrow as pa

    names = [field.split()[0] for field in _PART.split(", ")]
    at, number, lines, size = None, 0, [], 0

    def part() -> pa.RecordBatch:
        text = "\n".join(lines)
        end = open_record_end(text)
        row = (*at, number, text, ends_open(text), end is None or ends_open(text, end), end)
        kinds = (pa.string(), pa.int64(), pa.int32(), pa.string(), pa.bool_(), pa.bool_(), pa.int32())
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds, strict=True)], names=names)

    for batch in batches:
        for file_name, start, line in zip(*(batch.column(k).to_pylist() for k in ("file_name", "start", "value")), strict=True):
            if lines and ((file_name, start) != at or size >= part_chars):
                yield part()
                number, lines, size = number + 1 if (file_name, start) == at else 0, [], 0
            at = (file_name, start)
            lines.append(line)
            size += len(line) + 1
    if lines:
        yield part()


def _first_record(batches: Iterator) -> Iterator:
    import pyarrow as pa

    for batch in batches:
        headers = [next(number_records(text, keep_header=True))[1] for text in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("file_name"), pa.array(headers, pa.list_(pa.string()))], names=["file_name", "header"])


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_records(parts: DataFrame) -> DataFrame:
    """The parts of each file, ``(file_name, nth, text)``, cut anew so that none begins or ends inside a record.

    Only the parts' findings are put in order, not their texts. One small row a part, they are sent to
    the tasks that hold the texts; only a part whose last record goes on in later parts is moved.
    """
    order = Window.partitionBy("file_name").orderBy("start", "part")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # What a part does to the reader's state: settle it, leave it, or turn it round.
    turns = F.sum((F.col("open_after") & ~F.col("still_open_after")).cast("int")).over(so_far)
    settles = F.when(F.col("open_after") == F.col("still_open_after"), F.struct(F.col("open_after").cast("int").alias("open"), "turns"))
    marks = (
        parts.drop("text").withColumn("turns", turns)
        .withColumn("last", F.last(settles, ignorenulls=True).over(so_far))
        .withColumn("open", (F.coalesce("last.open", F.lit(0)) + F.col("turns") - F.coalesce("last.turns", F.lit(0))) % 2 == 1)
        .withColumn("begun", F.lag("open", 1, False).over(order))
        .withColumn("has_start", ~F.col("begun") | F.col("ends_at").isNotNull())
        .withColumn("nth", F.sum(F.col("has_start").cast("int")).over(so_far))
        .withColumn("goes_on", F.lead("begun", 1, False).over(order))
        .select("file_name", "start", "part", "begun", "has_start", "nth", "goes_on")
    )
    placed = parts.join(F.broadcast(marks), ["file_name", "start", "part"])
    end = F.coalesce("ends_at", F.length("text"))
    pieces = (
        placed.where("begun")
        .select("file_name", (F.col("nth") - F.col("has_start").cast("int")).alias("nth"), "start", "part", F.substring("text", F.lit(1), end).alias("piece"))
        .groupBy("file_name", "nth").agg(F.array_sort(F.collect_list(F.struct("start", "part", "piece")))["piece"].alias("rest"))
    )
    own = F.when(F.col("begun"), F.substring("text", end + 2, F.length("text"))).otherwise(F.col("text"))
    begins = placed.where("has_start").withColumn("own", own).select("file_name", "nth", "own", "goes_on")
    joined = begins.where("goes_on").join(pieces, ["file_name", "nth"]).select("file_name", "nth", F.concat_ws("\n", "own", "rest").alias("text"))
    whole = begins.where("not goes_on").select("file_name", "nth", F.col("own").alias("text"))
    return whole.unionByName(joined).withColumn("text", F.concat("text", F.lit("\n")))


def _large_file_records(lines: DataFrame, part_chars: int, keep_header: bool, keep_empty: bool) -> DataFrame:
    parts = _stored(lines.mapInArrow(partial(_pack, part_chars=part_chars), _PART), "csv_parts")
    texts = whole_records(parts)
    filled = texts.where(F.col("text").rlike(r"[^\r\n]"))
    first = filled.groupBy("file_name").agg(F.min("nth").alias("nth"))
    headers = _stored(
        filled.join(F.broadcast(first), ["file_name", "nth"]).select("file_name", "text").mapInArrow(_first_record, "file_name string, header array<string>"),
        "csv_headers",
    )
    records = _stored(split_records(texts.join(F.broadcast(headers), "file_name"), "text", header="header", keep_empty=keep_empty), "csv_records")
    counts = records.groupBy("file_name", "nth").agg(F.max("record_no").alias("n"))
    earlier = Window.partitionBy("file_name").orderBy("nth").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("file_name", "nth", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    numbered = records.join(F.broadcast(before), ["file_name", "nth"]).withColumn("record_no", (F.col("record_no") + F.col("before")).cast("int"))
    if not keep_header:
        return numbered
    fields = {"record_no": F.lit(0), "fields": F.col("header"), "field_count": F.size("header"), "raw": F.lit(None).cast("string")}
    return numbered.unionByName(headers.withColumns(fields), allowMissingColumns=True)


def read_csv_records(
    spark: SparkSession, path: str, keep_header: bool = False, keep_empty: bool = False,
    split_above: int = SPLIT_ABOVE, part_chars: int = PART_CHARS,
) -> DataFrame:
    """The numbered records of the CSV files under ``path``, a folder or glob.

    Columns are ``file_name`` and those of ``landing.split_records``. Files over
    ``split_above`` bytes are shared out among tasks; a single record has to fit
    in one task, and the last line counts as ended. ``keep_header`` adds the
    header as record 0, without its raw text for large files. ``keep_empty`` tells a quoted empty field from a missing one.
    """
    ship_package(spark)
    size, name = F.col("_metadata.file_size"), F.col("_metadata.file_path").alias("file_name")
    whole = spark.read.text(path, wholetext=True).where(size <= split_above).select(name, F.col("value").alias("content"))
    records = split_records(whole, keep_header=keep_header, keep_empty=keep_empty)
    large = spark.read.text(path, lineSep="\n").where(size > split_above)
    if large.isEmpty():
        return records
    lines = large.select(name, F.col("_metadata.file_block_start").alias("start"), "value")
    return records.unionByName(_large_file_records(lines, part_chars, keep_header, keep_empty).select(*records.columns))
