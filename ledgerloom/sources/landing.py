"""Delivered CSV files, stored one file per row, parsed into records.

Dialect: fields split at commas; a field opening with a double quote runs to
its closing quote, may hold commas and line breaks, and a doubled quote
inside stands for one quote; records end at LF or CRLF outside quotes; one
leading U+FEFF is ignored. The first record is the header. Blank records and
records repeating the header are skipped, and the rest are numbered from 1.

Splitting a text into records needs a scan that tracks quoting, so it runs in
Python inside ``mapInArrow``, one text per row; files on disk that are too large
for one row are cut up first (see ``csv_files``). Everything after it -- binding columns by header name, parsing numbers,
validation, counting -- is built from column expressions on the JVM side.
"""

from __future__ import annotations

import csv
import re
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# One quoted field: opening quote, then runs of non-quotes or doubled quotes,
# then the closing quote. Possessive quantifiers keep matching linear.
_QUOTED = re.compile(r'"((?:[^"]++|"")*+)"')
# One bare field: anything up to a comma or a line end; a CR not followed by
# LF is ordinary text.
_BARE = re.compile(r"[^,\r\n]*+(?:\r(?!\n)[^,\r\n]*+)*+")
_BOM = "\ufeff"
_BATCH = 10_000


def _quoted_record(text: str, pos: int) -> tuple[list[str | None], int]:
    """Fields of the record starting at ``pos`` and the position where it ends
    (at its line end or at the end of the text), honouring quotes."""
    n, fields = len(text), []
    while True:
        if pos < n and text[pos] == '"':
            quoted = _QUOTED.match(text, pos)
            if quoted is None:  # unterminated quote: the field runs to the end
                fields.append(text[pos + 1 :].replace('""', '"'))
                return fields, n
            value, pos = quoted.group(1).replace('""', '"'), quoted.end()
            rest = _BARE.match(text, pos)
            value, pos = value + rest.group(0), rest.end()
        else:
            bare = _BARE.match(text, pos)
            value, pos = bare.group(0) or None, bare.end()
        fields.append(value)
        if pos < n and text[pos] == ",":
            pos += 1
            continue
        return fields, pos


def _split_exact(text: str, pos: int = 0) -> Iterator[tuple[str, list[str | None]]]:
    """The dialect scanned character by character from ``pos``: quote-free
    lines are split with string operations, quoted ones by ``_quoted_record``."""
    n = len(text)
    while pos < n:
        line_end = text.find("\n", pos)
        stop = n if line_end < 0 else line_end
        if text.find('"', pos, stop) < 0:
            end = stop - 1 if line_end >= 0 and stop > pos and text[stop - 1] == "\r" else stop
            raw = text[pos:end]
            yield raw, [field or None for field in raw.split(",")]
            pos = stop + 1
            continue
        fields, end = _quoted_record(text, pos)
        raw = text[pos:end]
        pos = end + 2 if text.startswith("\r\n", end) else end + 1
        yield raw, fields


def _strip_line_end(raw: str) -> str:
    if raw.endswith("\r\n"):
        return raw[:-2]
    return raw[:-1] if raw.endswith("\n") else raw


_LONGEST_FIELD = 2**31 - 1  # the C reader refuses fields over 128 KB unless told otherwise
_LONE_CR = re.compile(r"\r(?!\n)")


def split_text(text: str) -> Iterator[tuple[str, list[str | None]]]:
    """Yield ``(raw_text, fields)`` for every record of a CSV text, blank ones included.

    An empty field is None, a quoted empty field an empty string.

    Python's C ``csv`` reader does the splitting; the raw text of a record is
    rebuilt from the physical lines the reader consumed for it. A text with a
    CR outside a CRLF pair, or one the reader rejects (an unterminated quote),
    continues in the exact scanner from the record where
    the reader stopped.
    """
    if text.startswith(_BOM):
        text = text[1:]
    if _LONE_CR.search(text):
        yield from _split_exact(text)
        return
    parts = text.split("\n")
    lines = [line + "\n" for line in parts[:-1]]
    if parts[-1]:
        lines.append(parts[-1])
    csv.field_size_limit(_LONGEST_FIELD)
    reader = csv.reader(lines, quoting=csv.QUOTE_NOTNULL)
    consumed, offset = 0, 0
    try:
        for fields in reader:
            line_num = reader.line_num
            raw = lines[consumed] if line_num == consumed + 1 else "".join(lines[consumed:line_num])
            consumed = line_num
            offset += len(raw)
            yield _strip_line_end(raw), fields or [None]
    except csv.Error:
        yield from _split_exact(text, offset)


def number_records(
    text: str, keep_header: bool = False, header: list[str] | None = None, keep_empty: bool = False
) -> Iterator[tuple[int, list[str], list, str]]:
    """Yield ``(record_no, header, fields, raw)`` for the numbered records of a file.

    The header is yielded as record 0 when ``keep_header`` is set; it is given
    for a text that continues another one. Empty fields become ``None``, quoted
    ones too unless ``keep_empty`` is set; header names keep their exact text.
    """
    number = 0
    for raw, fields in split_text(text or ""):
        if raw == "":
            continue
        if header is None:
            header = [f or "" for f in fields]
            if keep_header:
                yield 0, header, list(header), raw
            continue
        if (fields[0] or "") == header[0] and [f or "" for f in fields] == header:
            continue
        number += 1
        yield number, header, fields if keep_empty else [f or None for f in fields], raw


RECORD_FIELDS = [
    T.StructField("record_no", T.IntegerType()),
    T.StructField("header", T.ArrayType(T.StringType())),
    T.StructField("fields", T.ArrayType(T.StringType())),
    T.StructField("field_count", T.IntegerType()),
    T.StructField("raw", T.StringType()),
]


def split_records(
    files: DataFrame,
    content: str = "content",
    keep_header: bool = False,
    header: str | None = None,
    keep_empty: bool = False,
) -> DataFrame:
    """One row per numbered record of each file in ``files``.

    Every column of ``files`` except ``content`` and ``header`` is carried onto
    its records; ``header`` names a column with the header of texts that lack one.
    Output adds ``record_no``, ``header``, ``fields`` (empty fields null),
    ``field_count`` and ``raw`` (the record's exact text, no terminator).
    Runs as ``mapInArrow``: carried columns are gathered from the input batch
    by index, without passing through Python objects.
    """
    from ledgerloom.session import ship_package

    ship_package(files.sparkSession)
    carried = [f for f in files.schema.fields if f.name not in (content, header)]
    schema = T.StructType([*carried, *RECORD_FIELDS])
    names = [f.name for f in carried]

    def emit(batch, file_headers, rows, numbers, offsets, values, raws):
        import pyarrow as pa
        import pyarrow.compute as pc

        take = pa.array(rows, pa.int64())
        fields = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, pa.string()))
        arrays = [batch.column(name).take(take) for name in names] + [
            pa.array(numbers, pa.int32()),
            pa.array(file_headers, pa.list_(pa.string())).take(take),
            fields,
            pc.list_value_length(fields).cast(pa.int32()),
            pa.array(raws, pa.string()),
        ]
        return pa.RecordBatch.from_arrays(arrays, names=schema.fieldNames())

    def parse(batches):
        for batch in batches:
            texts = batch.column(content).to_pylist()
            # one header per file, gathered onto its records by row index
            file_headers: list = batch.column(header).to_pylist() if header else [None] * len(texts)
            rows, numbers, offsets, values, raws = [], [], [0], [], []
            for i, text in enumerate(texts):
                for record_no, names_found, record, raw in number_records(text or "", keep_header, file_headers[i], keep_empty):
                    file_headers[i] = names_found
                    rows.append(i)
                    numbers.append(record_no)
                    values.extend(record)
                    offsets.append(len(values))
                    raws.append(raw)
                    if len(rows) >= _BATCH:
                        yield emit(batch, file_headers, rows, numbers, offsets, values, raws)
                        rows, numbers, offsets, values, raws = [], [], [0], [], []
            if rows:
                yield emit(batch, file_headers, rows, numbers, offsets, values, raws)

    return files.mapInArrow(parse, schema)


def column_of(name: str) -> Column:
    """The record's field under header ``name``; null when absent or empty."""
    return F.get(F.col("fields"), F.array_position(F.col("header"), F.lit(name)).cast("int") - 1)


def has_column(name: str) -> Column:
    return F.array_contains(F.col("header"), F.lit(name))


def well_formed() -> Column:
    """The record has as many fields as its header."""
    return F.col("field_count") == F.size(F.col("header"))


def bind_columns(records: DataFrame, names: Sequence[str], keep: Sequence[str] = ("file_name", "record_no")) -> DataFrame:
    """Text columns bound by header name, in ``names`` order."""
    return records.select(*keep, *[column_of(n).alias(n) for n in names])


# Field grammars. Surrounding spaces are ignored; digits are ASCII only.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?(?:[0-9]+(?:\.[0-9]{1,2})?|\.[0-9]{1,2})\z"


def parse_integer(col: Column, dtype: str = "bigint") -> Column:
    """The integer a field holds (sign and ASCII digits, spaces around), else null."""
    text = F.trim(col)
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast(dtype))


def parse_decimal(col: Column, dtype: str = "decimal(18,2)") -> Column:
    """The decimal a field holds (at most two places, fitting ``dtype``), else null."""
    text = F.trim(col)
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast(dtype))
