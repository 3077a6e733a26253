"""The report's three measures and their re-aggregation.

A group's measures are the highest rating over all its rows and, per tracked
status, the sum of the values of rows whose status equals it exactly. All of
them are computed in one ``groupBy().agg()`` pass, so Spark runs one partial
aggregation before the shuffle and a hot key costs no more than any other.

Sums are left null when no row contributes a value; ``fill_zero`` turns that
into 0 at the very end. Keeping the null until then lets the same summary
serve both the zero-filled report and the variant that keeps nulls, and lets
subtotals re-aggregate sums of sums without losing that information.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

RATING_MEASURE = "max_rating_by_counterparty"
ARAP = "ARAP"
ACCR = "ACCR"
# Output column for each tracked status; statuses compare exactly, so
# spellings such as 'arap' or ' ARAP' reach neither sum.
STATUS_MEASURES: Mapping[str, str] = {ARAP: "sum_value_arap", ACCR: "sum_value_accr"}
MEASURES = (RATING_MEASURE, *STATUS_MEASURES.values())


def status_value(status: str, status_col: str = "status", value_col: str = "value") -> Column:
    """The row's value when its status is exactly ``status``, else null."""
    return F.when(F.col(status_col) == F.lit(status), F.col(value_col))


def measure_columns(
    rating_col: str = "rating",
    status_col: str = "status",
    value_col: str = "value",
    statuses: Mapping[str, str] = STATUS_MEASURES,
) -> list[Column]:
    """Aggregate expressions for the highest rating and the per-status sums."""
    return [F.max(rating_col).alias(RATING_MEASURE)] + [
        F.sum(status_value(status, status_col, value_col)).alias(name)
        for status, name in statuses.items()
    ]


def summarize(
    invoices: DataFrame,
    keys: Sequence[str],
    rating_col: str = "rating",
    status_col: str = "status",
    value_col: str = "value",
    statuses: Mapping[str, str] = STATUS_MEASURES,
) -> DataFrame:
    """One row per distinct ``keys`` combination (nulls form their own group)."""
    return invoices.groupBy(*keys).agg(*measure_columns(rating_col, status_col, value_col, statuses))


def reaggregate_columns(statuses: Mapping[str, str] = STATUS_MEASURES) -> list[Column]:
    """Coarser measures from finer ones: maximum of maxima, sum of sums."""
    return [F.max(RATING_MEASURE).alias(RATING_MEASURE)] + [
        F.sum(name).alias(name) for name in statuses.values()
    ]


def reaggregate(
    summary: DataFrame, keys: Sequence[str], statuses: Mapping[str, str] = STATUS_MEASURES
) -> DataFrame:
    """Totals over ``keys`` computed from a finer summary, never from raw rows."""
    return summary.groupBy(*keys).agg(*reaggregate_columns(statuses))


def total_type(dtype: T.DataType) -> T.DataType:
    """Type of a report sum: decimal(38, s) for decimals, bigint for integers."""
    if isinstance(dtype, T.DecimalType):
        return T.DecimalType(38, dtype.scale)
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return T.LongType()
    return T.DoubleType()


def fill_zero(df: DataFrame, columns: Sequence[str], value_type: T.DataType) -> DataFrame:
    """Replace null sums by 0 and give every sum the report's total type."""
    out_type = total_type(value_type)
    return df.withColumns(
        {c: F.coalesce(F.col(c).cast(out_type), F.lit(0).cast(out_type)) for c in columns}
    )


def cast_totals(df: DataFrame, columns: Sequence[str], value_type: T.DataType) -> DataFrame:
    """Give every sum the report's total type, keeping nulls."""
    out_type = total_type(value_type)
    return df.withColumns({c: F.col(c).cast(out_type) for c in columns})


def detail_summary(
    invoices: DataFrame,
    keys: Sequence[str] = ("legal_entity", "counter_party"),
    fill: bool = True,
) -> DataFrame:
    """Highest rating and ARAP/ACCR sums per key combination, before any lookup."""
    summary = summarize(invoices, keys)
    value_type = invoices.schema["value"].dataType
    sums = list(STATUS_MEASURES.values())
    return fill_zero(summary, sums, value_type) if fill else cast_totals(summary, sums, value_type)
