"""Streaming jobs: the report, daily sums, tier changes and file ingestion
kept current as rows arrive.

Each job reads a stream, keeps its progress in a checkpoint folder and merges
every micro-batch into a stored table (see ``sinks``), so it can be stopped
and restarted at any point without losing or repeating rows. Aggregating
jobs keep their running totals in Spark's state store, which is checkpointed
with the stream; no watermark is set where late rows must still count.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.functions.calendar import utc_date
from ledgerloom.operators import lookup, measures, subtotals
from ledgerloom.operators.subtotals import REPORT_KEYS
from ledgerloom.operators.tap import tap_stream
from ledgerloom.operators.tier_changes import DELETE, UPSERT
from ledgerloom.sources.store import StoredTable
from ledgerloom.streaming.sinks import upsert_sink

REPORT_ROW_KEYS = ("gid", *REPORT_KEYS)
SUMS = tuple(measures.STATUS_MEASURES.values())


# Micro-batch interval of a continuously running stream; ``available_now``
# runs instead process what has arrived and stop.
TRIGGER_INTERVAL = "1 minute"


def _start(stream: DataFrame, checkpoint: str, sink, mode: str, available_now: bool, name: str) -> StreamingQuery:
    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=TRIGGER_INTERVAL)
    return writer.queryName(name).start()


def observed(invoices: DataFrame, name: str) -> DataFrame:
    """Arriving invoice rows, with the row count and status sums of each micro-batch observed under ``name``."""
    sums = {total: F.sum(measures.status_value(status)) for status, total in measures.STATUS_MEASURES.items()}
    return tap_stream(invoices, name, invoice_rows=F.count("*"), **sums)


def report_updates(invoices: DataFrame, tiers: DataFrame, levels: str | Iterable[int] = "all") -> DataFrame:
    """Streaming report rows: each micro-batch emits the new totals of every
    report row its invoices changed."""
    # the lookup is fixed for the life of the stream: reduce it to one row per
    # counterparty once, rather than in every micro-batch
    fixed = lookup.lowest_tier(tiers).checkpoint(eager=True)
    tiered = invoices.join(fixed, on=lookup.KEY, how="left")
    rows = subtotals.subtotals(tiered, levels, aggregates=measures.measure_columns())
    return measures.fill_zero(rows, SUMS, invoices.schema["value"].dataType)


def start_report_stream(
    invoices: DataFrame,
    tiers: DataFrame,
    root: str,
    available_now: bool = True,
    levels="all",
) -> StreamingQuery:
    """Keep the report under ``root/report`` current as invoice rows stream in."""
    table = report_table(invoices.sparkSession, root)
    sink = upsert_sink(table)
    return _start(report_updates(observed(invoices, "report_arrivals"), tiers, levels), f"{root}/checkpoint", sink, "update", available_now, "invoice_report")


def daily_updates(invoices: DataFrame) -> DataFrame:
    """Streaming daily sums per UTC issue day and entity; late rows update their day."""
    dated = invoices.where(F.col("issued_at").isNotNull()).withColumn("issue_date", utc_date("issued_at"))
    out = dated.groupBy("issue_date", "legal_entity").agg(
        F.count("*").alias("invoice_rows"),
        *[F.sum(measures.status_value(s)).alias(n) for s, n in measures.STATUS_MEASURES.items()],
    )
    return measures.fill_zero(out, SUMS, invoices.schema["value"].dataType)


def start_daily_sums_stream(invoices: DataFrame, root: str, available_now: bool = True) -> StreamingQuery:
    table = StoredTable(invoices.sparkSession, f"{root}/daily", ("issue_date", "legal_entity"))
    sink = upsert_sink(table)
    return _start(daily_updates(observed(invoices, "daily_arrivals")), f"{root}/checkpoint", sink, "update", available_now, "daily_status_sums")


def last_change_updates(changes: DataFrame) -> DataFrame:
    """Streaming last change per counterparty in effective-time order.

    The state holds the greatest (changed_at, change_id) seen so far, so a
    change arriving after a later-effective one never overrides it.
    """
    known = changes.where(F.col("op").isin(UPSERT, DELETE))
    return known.groupBy("counter_party").agg(
        F.max(F.struct("changed_at", "change_id", "op", "tier")).alias("last")
    ).select("counter_party", F.col("last.op").alias("op"), F.col("last.tier").alias("tier"))


def start_tier_changes_stream(
    changes: DataFrame, tiers: DataFrame, root: str, available_now: bool = True
) -> StreamingQuery:
    """Apply tier changes to the stored lookup under ``root/tiers`` as they arrive.

    The lookup starts as the lowest tier per counterparty of ``tiers``.
    """
    table = tier_table(changes.sparkSession, root)
    table.write(lookup.lowest_tier(tiers), number=0)
    sink = upsert_sink(
        table, transform=lambda b: b.select("counter_party", "tier", (F.col("op") == DELETE).alias("_deleted"))
    )
    return _start(last_change_updates(changes), f"{root}/checkpoint", sink, "update", available_now, "tier_changes")


def report_table(spark: SparkSession, root: str) -> StoredTable:
    """The stored report kept by ``start_report_stream``."""
    return StoredTable(spark, f"{root}/report", REPORT_ROW_KEYS)


def daily_table(spark: SparkSession, root: str) -> StoredTable:
    """The stored daily sums kept by ``start_daily_sums_stream``."""
    return StoredTable(spark, f"{root}/daily", ("issue_date", "legal_entity"))


def tier_table(spark: SparkSession, root: str) -> StoredTable:
    """The stored tier lookup kept by ``start_tier_changes_stream``."""
    return StoredTable(spark, f"{root}/tiers", ("counter_party",))


def read_tiers_table(spark: SparkSession, root: str) -> DataFrame:
    return tier_table(spark, root).read().select("counter_party", "tier")


def start_file_ingest_stream(landing: DataFrame, store, root: str, available_now: bool = True) -> StreamingQuery:
    """Load delivered invoice files into ``store`` (an ``InvoiceStore``) as they land.

    Each micro-batch is loaded as one committed batch of the store, which
    skips files it already holds, so a replayed micro-batch adds nothing.
    """

    def load(batch: DataFrame, batch_id: int) -> None:
        store.load(batch)

    return _start(landing, f"{root}/checkpoint", load, "append", available_now, "file_ingest")


def windowed_daily_sums(invoices: DataFrame, lateness: str = "2 days") -> DataFrame:
    """Daily status sums per entity over issue time, closing each day once.

    A day is emitted when the watermark (latest issue time seen minus
    ``lateness``) passes its end; rows for days already closed are dropped.
    """
    value_type = measures.total_type(invoices.schema["value"].dataType)
    out = (
        invoices.where(F.col("issued_at").isNotNull())
        .withWatermark("issued_at", lateness)
        .groupBy(F.window("issued_at", "1 day"), "legal_entity")
        .agg(
            F.count("*").alias("invoice_rows"),
            *[F.sum(measures.status_value(s)).alias(n) for s, n in measures.STATUS_MEASURES.items()],
        )
    )
    return out.select(
        F.col("window.start").alias("day_start"),
        "legal_entity",
        "invoice_rows",
        *[F.coalesce(F.col(n).cast(value_type), F.lit(0).cast(value_type)).alias(n) for n in SUMS],
    )


def start_windowed_sums_stream(invoices: DataFrame, root: str, lateness: str = "2 days", available_now: bool = True) -> StreamingQuery:
    """Append each closed day's sums, once, to parquet under ``root/days``."""
    query = (
        windowed_daily_sums(invoices, lateness)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{root}/days")
        .option("checkpointLocation", f"{root}/checkpoint")
    )
    query = query.trigger(availableNow=True) if available_now else query.trigger(processingTime=TRIGGER_INTERVAL)
    return query.queryName("windowed_daily_sums").start()
