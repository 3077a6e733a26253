"""Rows of several tables gathered by key, side by side.

A key that fills a large share of a table would not fit one row, nor one task if it
were gathered at once. So each key's entries are put in order by a sort across all
tasks, numbered, and gathered in pages of bounded size.
"""

from __future__ import annotations

import functools
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.ordering import number_rows


def grouped_pages(tables: Mapping[str, DataFrame], key: str, page_size: int) -> DataFrame:
    """``(key, page_no, *tables)``: per key, a list of each table's entries, cut into pages of ``page_size``.

    Each table has the columns ``key`` and ``entry``; entries may have any type that sorts, and be null.
    Lists ascend by entry, nulls first. Page n, from 1, holds every list's n-th stretch; a list
    without entries there is empty. Rows without a key are left out.
    """
    tagged = [
        df.where(F.col(key).isNotNull()).select(key, F.lit(at).alias("_table"), F.struct("entry").alias(name))
        for at, (name, df) in enumerate(tables.items())
    ]
    rows = functools.reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)
    numbered = number_rows(rows, [F.col(c).asc_nulls_first() for c in (key, "_table", *tables)], "_row")
    # Stored before it is joined, so that the join may split a key with very many rows.
    starts = numbered.groupBy(key, "_table").agg(F.min("_row").alias("_first")).checkpoint(eager=True)
    page = F.floor((F.col("_row") - F.col("_first")) / page_size) + 1
    gathered = [F.collect_list(F.when(F.col("_table") == at, F.struct("_row", name))).alias(name) for at, name in enumerate(tables)]
    pages = numbered.join(starts, [key, "_table"]).groupBy(key, page.cast("bigint").alias("page_no")).agg(*gathered)
    # Of an array of structs, a field's name gives the array of that field.
    return pages.select(key, "page_no", *[F.array_sort(name)[name]["entry"].alias(name) for name in tables])
