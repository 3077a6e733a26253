"""Versions, repeats and timing of invoice rows.

The invoice table is append-only: a batch may be loaded twice, and an invoice
may be re-sent with another value or status. These operators find repeats,
pick the current version of each invoice, and slice rows by time. All of them
aggregate with partial (map-side) aggregation, so an invoice number or day
holding a large share of rows is combined before any shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.calendar import MICROS_PER_DAY, utc_date, whole_days_between
from ledgerloom.operators import measures

INVOICE_ID = "invoice_id"
RECEIVED_AT = "received_at"
ISSUED_AT = "issued_at"


def duplicate_ids(invoices: DataFrame, key: str = INVOICE_ID) -> DataFrame:
    """Invoice numbers occurring in two or more rows, with their row count and
    the number of distinct rows among them (null equal to null).

    Rows of one invoice number are told apart by a 128-bit hash of their other
    columns, so the shuffle carries three numbers a row, whatever the columns.
    """
    # a hash passes over nulls, so each column goes in with its null flag
    others = [part for c in invoices.columns if c != key for part in (F.col(c).isNull(), F.col(c))]
    hashes = [F.xxhash64(F.lit(seed), *others).alias(f"_h{seed}") for seed in (1, 2)]
    distinct_rows = invoices.select(key, *hashes).groupBy(key, "_h1", "_h2").agg(F.count("*").alias("_n"))
    return (
        distinct_rows.groupBy(key)
        .agg(F.sum("_n").alias("rows"), F.count("*").alias("distinct_rows"))
        .where(F.col("rows") >= 2)
    )


def latest_versions(
    invoices: DataFrame,
    key: str = INVOICE_ID,
    order: Sequence[str] = (RECEIVED_AT,),
) -> DataFrame:
    """One row per ``key``: the row that is greatest by ``order``.

    Ties are broken by the remaining columns, so identical repeats collapse
    and the choice among differing rows is deterministic. The maximum of a
    struct is an ordinary aggregate, combined map-side before the shuffle.
    """
    others = [c for c in invoices.columns if c != key and c not in order]
    latest = F.max(F.struct(*[F.col(c) for c in (*order, *others)])).alias("_latest")
    return invoices.groupBy(key).agg(latest).select(
        *[F.col(key) if c == key else F.col(f"_latest.{c}").alias(c) for c in invoices.columns]
    )


def late_rows(invoices: DataFrame, days: int = 7) -> DataFrame:
    """Rows loaded more than ``days`` times 24 hours after issue, with the delay
    in whole days. Rows without an issue time, or loaded before it, never qualify."""
    gap = F.unix_micros(RECEIVED_AT) - F.unix_micros(ISSUED_AT)
    return invoices.where(
        F.col(ISSUED_AT).isNotNull() & (gap > F.lit(days * MICROS_PER_DAY))
    ).withColumn("delay_days", whole_days_between(ISSUED_AT, RECEIVED_AT).cast("int"))


def utc_instant(moment) -> F.Column:
    """A timestamp literal for ``moment``: a datetime (naive means UTC) or ISO text
    with an offset. It does not depend on the session or process time zone."""
    if isinstance(moment, dt.datetime):
        if moment.tzinfo is None:
            moment = moment.replace(tzinfo=dt.timezone.utc)
        moment = moment.isoformat()
    return F.lit(moment).cast("timestamp")


def received_before(invoices: DataFrame, cutoff) -> DataFrame:
    """Rows loaded strictly before ``cutoff`` (see ``utc_instant``)."""
    return invoices.where(F.col(RECEIVED_AT) < utc_instant(cutoff))


def daily_sums(invoices: DataFrame, keys: Sequence[str] = ("legal_entity",)) -> DataFrame:
    """Row counts and ARAP/ACCR sums per UTC issue day and ``keys``; rows
    without an issue time are left out."""
    dated = invoices.where(F.col(ISSUED_AT).isNotNull()).withColumn("issue_date", utc_date(ISSUED_AT))
    out = dated.groupBy("issue_date", *keys).agg(
        F.count("*").alias("invoice_rows"),
        *[
            F.sum(measures.status_value(s)).alias(name)
            for s, name in measures.STATUS_MEASURES.items()
        ],
    )
    return measures.fill_zero(
        out, list(measures.STATUS_MEASURES.values()), invoices.schema["value"].dataType
    )
