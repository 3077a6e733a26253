"""Streaming jobs fed by small files the tests write, stopped and restarted."""

import os
import tempfile
import time
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerloom.operators.tap import BatchMetrics
from ledgerloom.plans import report
from ledgerloom.sources.store import StoredTable
from ledgerloom.streaming import jobs
from tests import sample
from tests.oracle import norm


def _ts(text):
    return F.lit(text).cast("timestamp")


def rows(df):
    return Counter(tuple(norm(v) for v in r) for r in df.collect())


def test_stored_table_replaces_and_deletes_and_skips_repeats(spark):
    # small made-up rows keyed by letters
    root = tempfile.mkdtemp(prefix="ledgerloom-keyed-")
    table = StoredTable(spark, root, ["k"])
    assert table.read() is None
    table.write(spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "k string, v int"), 0, includes=["x"])
    table.merge(spark.createDataFrame([("a", 10, False), ("b", None, True)], "k string, v int, _deleted boolean"), 1)
    table.merge(spark.createDataFrame([("c", 5), (None, 30)], "k string, v int"), 2)
    want = Counter({("a", 10): 1, ("c", 5): 1, (None, 30): 1})
    assert rows(table.read()) == want
    table.merge(spark.createDataFrame([("a", 99)], "k string, v int"), 2)  # a repeated refresh
    assert rows(table.read()) == want
    table.merge(spark.createDataFrame([("a", 11)], "k string, v int"))
    assert rows(table.read()) == Counter({("a", 11): 1, ("c", 5): 1, (None, 30): 1})
    assert table.included() == {"x"}


def test_report_stream_survives_restart_and_equals_batch_report(spark):
    base = tempfile.mkdtemp(prefix="ledgerloom-stream-")
    source, root = os.path.join(base, "source"), os.path.join(base, "state")
    invoices = sample.invoices_df(spark)
    tiers = sample.tiers_df(spark)
    chunks = [sample.SAMPLE_INVOICES[i::6] for i in range(6)]
    metrics = BatchMetrics("report_arrivals")
    spark.streams.addListener(metrics)
    for round_ in (chunks[:3], chunks[3:]):
        for i, chunk in enumerate(round_):
            sample.invoices_df(spark, chunk).coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(invoices.schema).option("maxFilesPerTrigger", 1).parquet(source)
        jobs.start_report_stream(stream, tiers, root).awaitTermination()
    got = jobs.report_table(spark, root).read()
    assert rows(got) == rows(report.invoice_report(invoices, tiers).select(*got.columns))
    waited = time.time()
    while sum(m["invoice_rows"] for _, m in metrics.batches) < len(sample.SAMPLE_INVOICES) and time.time() < waited + 30:
        time.sleep(0.2)
    spark.streams.removeListener(metrics)
    arap = sum(value for *_, status, value in sample.SAMPLE_INVOICES if status == "ARAP")
    assert sum(m["invoice_rows"] for _, m in metrics.batches) == len(sample.SAMPLE_INVOICES)
    assert sum(m["sum_value_arap"] or 0 for _, m in metrics.batches) == arap


def test_tier_change_stream_keeps_effective_order(spark):
    base = tempfile.mkdtemp(prefix="ledgerloom-tiers-")
    source, root = os.path.join(base, "source"), os.path.join(base, "state")
    # made-up tier changes
    schema = "change_id bigint, counter_party string, tier int, op string, changed_at timestamp"
    first = spark.createDataFrame([(1, "C1", 5, "upsert"), (2, "C2", None, "delete")], "change_id bigint, counter_party string, tier int, op string")
    first.select("change_id", "counter_party", "tier", "op", _ts("2025-02-01T00:00:00Z").alias("changed_at")).write.mode("append").parquet(source)
    stream = spark.readStream.schema(schema).parquet(source)
    jobs.start_tier_changes_stream(stream, sample.tiers_df(spark), root).awaitTermination()
    # arrives later but took effect earlier: must not override change 1
    late = spark.createDataFrame([(3, "C1", 9, "upsert"), (4, "C9", 4, "upsert")], "change_id bigint, counter_party string, tier int, op string")
    late.select("change_id", "counter_party", "tier", "op", _ts("2025-01-01T00:00:00Z").alias("changed_at")).write.mode("append").parquet(source)
    stream = spark.readStream.schema(schema).parquet(source)
    jobs.start_tier_changes_stream(stream, sample.tiers_df(spark), root).awaitTermination()
    got = dict(jobs.read_tiers_table(spark, root).collect())
    assert got == {"C1": 5, "C3": 3, "C4": 4, "C5": 5, "C6": 6, "C9": 4}


def test_daily_sums_stream_counts_late_rows(spark):
    base = tempfile.mkdtemp(prefix="ledgerloom-daily-")
    source, root = os.path.join(base, "source"), os.path.join(base, "state")
    # made-up invoice rows
    schema = "legal_entity string, status string, value decimal(18,2), issued_at timestamp"

    def make(rows):
        return spark.createDataFrame(rows, "legal_entity string, status string, value decimal(18,2), d string").select(
            "legal_entity", "status", "value", F.col("d").cast("timestamp").alias("issued_at")
        )

    make([("L1", "ARAP", Decimal("5"), "2025-03-01T10:00:00Z")]).write.mode("append").parquet(source)
    jobs.start_daily_sums_stream(spark.readStream.schema(schema).parquet(source), root).awaitTermination()
    # a row issued a year earlier arrives after the restart
    make([("L1", "ACCR", Decimal("7"), "2024-03-01T23:59:59Z"), ("L1", "ARAP", Decimal("1"), "2025-03-01T23:00:00Z")]).write.mode("append").parquet(source)
    jobs.start_daily_sums_stream(spark.readStream.schema(schema).parquet(source), root).awaitTermination()
    got = {(str(r["issue_date"]), r["legal_entity"]): (r["invoice_rows"], r["sum_value_arap"], r["sum_value_accr"]) for r in jobs.daily_table(spark, root).read().collect()}
    assert got == {("2025-03-01", "L1"): (2, Decimal("6.00"), Decimal("0.00")), ("2024-03-01", "L1"): (1, Decimal("0.00"), Decimal("7.00"))}


def test_windowed_sums_close_each_day_once_and_drop_too_late_rows(spark):
    base = tempfile.mkdtemp(prefix="ledgerloom-windows-")
    source, root = os.path.join(base, "source"), os.path.join(base, "state")
    schema = "legal_entity string, status string, value decimal(18,2), issued_at timestamp"

    # made-up invoice rows, delivered one file per micro-batch
    def deliver(rows):
        spark.createDataFrame(rows, "legal_entity string, status string, value decimal(18,2), d string").select(
            "legal_entity", "status", "value", F.col("d").cast("timestamp").alias("issued_at")
        ).coalesce(1).write.mode("append").parquet(source)

    def run():
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(source)
        jobs.start_windowed_sums_stream(stream, root, lateness="2 days").awaitTermination()

    deliver([("L1", "ARAP", Decimal("5"), "2025-03-01T10:00:00Z"), ("L1", "ACCR", Decimal("2"), "2025-03-01T11:00:00Z")])
    deliver([("L1", "ARAP", Decimal("1"), "2025-03-05T10:00:00Z")])
    run()
    deliver([("L1", "ARAP", Decimal("100"), "2025-03-01T12:00:00Z")])  # four days late: dropped
    deliver([("L1", "ARAP", Decimal("3"), "2025-03-12T10:00:00Z")])
    run()
    got = {
        (str(r["day_start"])[:10], r["legal_entity"]): (r["invoice_rows"], r["sum_value_arap"], r["sum_value_accr"])
        for r in spark.read.parquet(os.path.join(root, "days")).collect()
    }
    assert got[("2025-03-01", "L1")] == (2, Decimal("5.00"), Decimal("2.00"))
    assert got[("2025-03-05", "L1")] == (1, Decimal("1.00"), Decimal("0.00"))
    assert ("2025-03-12", "L1") not in got  # still open: its day has not closed
    rows = spark.read.parquet(os.path.join(root, "days")).count()
    assert rows == len(got)
