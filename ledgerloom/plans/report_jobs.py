"""Report jobs over the stored invoice and tier tables.

Each job takes the folder holding the tables, builds its report variant with
``ledgerloom.plans.report`` and returns it as a DataFrame. Jobs whose result
is also delivered as files write under a fresh folder below the checkpoint
root; they first checkpoint the report so the invoices are scanned once for
both the files and the returned rows.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.calendar import utc_month
from ledgerloom.functions.csv_text import csv_header, csv_line
from ledgerloom.operators import history, lookup, measures, ordering, subtotals
from ledgerloom.plans import report
from ledgerloom.session import fresh_dir
from ledgerloom.sources import csv_io
from ledgerloom.sources.tables import read_invoices, read_tiers

log = logging.getLogger(__name__)

REPORT_COLUMNS = list(report.REPORT_COLUMNS)
DEFAULT_CUTOFF = dt.datetime(2026, 7, 1)


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_invoices(spark, data_dir), read_tiers(spark, data_dir)


def write_report_csv(rows: DataFrame, path: str) -> str:
    """Write report rows (six columns, no gid) as CSV part files with headers."""
    return csv_io.write_csv(rows.select(*REPORT_COLUMNS), path)


def invoice_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full seven-level report, also written as CSV files."""
    rows = report.invoice_report(*_inputs(spark, data_dir)).checkpoint(eager=True)
    write_report_csv(rows, fresh_dir(spark, "invoice_report"))
    return rows


def requested_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The requested levels: detail, entity, counterparty, tier and
    entity-counterparty totals, also written as CSV."""
    rows = report.invoice_report(*_inputs(spark, data_dir), levels="requested").checkpoint(eager=True)
    write_report_csv(rows, fresh_dir(spark, "requested_report"))
    return rows


def report_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subtotal levels without the grand total."""
    return report.invoice_report(*_inputs(spark, data_dir), levels="subtotals")


def report_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Levels keeping tier in view, with the grand total."""
    return report.invoice_report(*_inputs(spark, data_dir), levels="by_tier")


def report_full_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """All eight subsets of (entity, counterparty, tier)."""
    return report.invoice_report(*_inputs(spark, data_dir), levels="cube")


def report_drop_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full report without rows lacking an entity or a counterparty."""
    return report.invoice_report(*_inputs(spark, data_dir), drop_null_keys=True)


def report_no_zero_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full report with empty sums left null."""
    return report.invoice_report(*_inputs(spark, data_dir), fill=False)


def report_strict_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full report, refusing to run when a counterparty lacks a single tier."""
    return report.invoice_report(*_inputs(spark, data_dir), strict_lookup=True)


def report_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full report with ``row_no``, its 1-based position in report order."""
    rows = report.invoice_report(*_inputs(spark, data_dir))
    return ordering.number_rows(rows, subtotals.presentation_order())


def report_current_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full report over the latest version of each invoice."""
    invoices, tiers = _inputs(spark, data_dir)
    # Only the report's inputs take part in choosing a version: rows that
    # differ elsewhere but tie on load time are equally valid choices.
    needed = invoices.select("invoice_id", "received_at", "legal_entity", "counter_party", "rating", "status", "value")
    return report.invoice_report(history.latest_versions(needed), tiers)


def report_as_of_received(spark: SparkSession, data_dir: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """The full report over rows loaded strictly before ``cutoff`` (UTC)."""
    invoices, tiers = _inputs(spark, data_dir)
    return report.invoice_report(history.received_before(invoices, cutoff), tiers)


def monthly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One full report per UTC month of issue, also written partitioned by month."""
    invoices, tiers = _inputs(spark, data_dir)
    dated = invoices.withColumn("issue_month", utc_month("issued_at"))
    rows = report.invoice_report(dated, tiers, by=["issue_month"])
    out = fresh_dir(spark, "monthly_report")
    # each month's rows meet in few tasks, so a month gets few files; a large month is split by size
    by_month = spark.sql("SELECT /*+ REBALANCE(issue_month) */ * FROM {rows}", rows=rows)
    by_month.write.partitionBy("issue_month").parquet(out)
    # the written table is the result: one materialization, read back with
    # the month restored from the folder names
    written = spark.read.schema(rows.schema).parquet(out)
    return written.select(*rows.columns)


def level_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per level of the full report: rows, sums, highest rating, and whether
    they agree with the grand total."""
    rows = report.invoice_report(*_inputs(spark, data_dir))
    per_level = rows.groupBy("gid").agg(
        F.count("*").alias("report_rows"),
        F.sum("sum_value_arap").cast("decimal(38,2)").alias("sum_arap"),
        F.sum("sum_value_accr").cast("decimal(38,2)").alias("sum_accr"),
        F.max(measures.RATING_MEASURE).alias("max_rating"),
    )
    # per_level has at most eight rows, one per level, so a window over all
    # of them is a one-task job over a bounded input
    everything = Window.partitionBy()
    grand = {
        name: F.max(F.when(F.col("gid") == 7, F.col(name))).over(everything)
        for name in ("sum_arap", "sum_accr", "max_rating")
    }
    agrees = (
        F.col("sum_arap").eqNullSafe(grand["sum_arap"])
        & F.col("sum_accr").eqNullSafe(grand["sum_accr"])
        & F.col("max_rating").eqNullSafe(grand["max_rating"])
    )
    return per_level.select(
        "gid", "report_rows", "sum_arap", "sum_accr", "max_rating", F.coalesce(agrees, F.lit(False)).alias("reconciles")
    )


def observed_report_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full report once, observing flow metrics as rows pass by.

    Metrics are gathered by taps on the summarised invoices and on the
    finished report during the same job that writes the report; they are
    logged and returned as one row.
    """
    from ledgerloom.operators.tap import logged, tap

    invoices, tiers = _inputs(spark, data_dir)
    value_type = measures.total_type(invoices.schema["value"].dataType)
    # row counts travel with the per-pair summary, so only that is joined to the lookup
    per_pair = invoices.groupBy("legal_entity", "counter_party").agg(
        *measures.measure_columns(), F.count("*").alias("_rows")
    )
    arap, accr = (measures.STATUS_MEASURES[status] for status in (measures.ARAP, measures.ACCR))
    null_key = F.col("legal_entity").isNull() | F.col("counter_party").isNull()
    seen, on_invoices = tap(
        lookup.attach_lowest_tier(per_pair, tiers, summary=True),
        "invoices",
        invoice_rows=F.sum("_rows"),
        arap_total=F.sum(arap).cast(value_type),
        accr_total=F.sum(accr).cast(value_type),
        untiered_rows=F.sum(F.when(F.col("tier").isNull(), F.col("_rows"))),
        null_key_rows=F.sum(F.when(null_key, F.col("_rows"))),
    )
    totals = measures.fill_zero(subtotals.subtotals(seen, "all"), list(measures.STATUS_MEASURES.values()), value_type)
    rows, on_report = tap(totals, "report", report_rows=F.count(F.lit(1)))
    write_report_csv(rows, fresh_dir(spark, "observed_report"))
    metrics = {**logged(on_invoices, "invoice rows read"), **logged(on_report, "report rows written")}
    vt = value_type.simpleString()
    schema = (
        f"invoice_rows bigint, report_rows bigint, arap_total {vt}, accr_total {vt}, "
        "untiered_rows bigint, null_key_rows bigint"
    )
    names = [f.split()[0] for f in schema.split(", ")]
    zero = F.lit(0).cast(value_type)
    return spark.createDataFrame([tuple(metrics.get(n) for n in names)], schema).select(
        F.coalesce("invoice_rows", F.lit(0)).cast("bigint").alias("invoice_rows"),
        F.coalesce("report_rows", F.lit(0)).cast("bigint").alias("report_rows"),
        F.coalesce("arap_total", zero).alias("arap_total"),
        F.coalesce("accr_total", zero).alias("accr_total"),
        F.coalesce("untiered_rows", F.lit(0)).cast("bigint").alias("untiered_rows"),
        F.coalesce("null_key_rows", F.lit(0)).cast("bigint").alias("null_key_rows"),
    )


# CSV deliveries ----------------------------------------------------------


def csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each full-report row encoded as one CSV line in report column order."""
    rows = report.invoice_report(*_inputs(spark, data_dir))
    return rows.select("gid", "legal_entity", "counter_party", "tier", csv_line(REPORT_COLUMNS).alias("line"))


def report_sharded_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full report as CSV part files and read the records back as text."""
    rows = report.invoice_report(*_inputs(spark, data_dir))
    path = write_report_csv(rows, fresh_dir(spark, "report_sharded_csv"))
    return csv_io.read_csv_text(spark, path, REPORT_COLUMNS)


def run_report_to_csv(
    spark: SparkSession, invoices_path: str, tiers_path: str, output: str, levels="all"
) -> DataFrame:
    """Report from invoice and tier Parquet tables at the given locations,
    written as CSV part files (header line, six columns) under ``output``."""
    from ledgerloom.sources.tables import INVOICE_COLUMNS, TIER_COLUMNS, conform

    invoices = conform(spark.read.parquet(invoices_path), INVOICE_COLUMNS)
    tiers = conform(spark.read.parquet(tiers_path), TIER_COLUMNS)
    rows = report.invoice_report(invoices, tiers, levels=levels).checkpoint(eager=True)
    write_report_csv(rows, output)
    return rows


def tier_report_sharded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Levels by entity and tier with a grand total, written as CSV part files."""
    base = data_dir.rstrip("/")
    return run_report_to_csv(
        spark, f"{base}/invoices.parquet", f"{base}/tiers.parquet", fresh_dir(spark, "tier_report_sharded"), "by_tier"
    )


def report_file_records(numbered: DataFrame) -> DataFrame:
    """The records of the single report file, numbered by their place in it from 0 for the header."""
    head = numbered.sparkSession.createDataFrame([(0, csv_header(REPORT_COLUMNS))], "record_no bigint, record string")
    return head.unionByName(numbered.select(F.col("row_no").alias("record_no"), csv_line(REPORT_COLUMNS).alias("record")))


def report_single_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full report as one ordered CSV file and return its records."""
    numbered = report_ordered(spark, data_dir)
    csv_io.write_single_csv(numbered, fresh_dir(spark, "report_single_csv"), REPORT_COLUMNS, "row_no")
    return report_file_records(numbered)


def subtotal_report_single_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subtotals without the grand total, written as one ordered CSV file; rows
    carry their position in the file."""
    rows = report.invoice_report(*_inputs(spark, data_dir), levels="subtotals")
    numbered = ordering.number_rows(rows, subtotals.presentation_order())
    csv_io.write_single_csv(numbered, fresh_dir(spark, "subtotal_report"), REPORT_COLUMNS, "row_no")
    return numbered


def entity_report_files(spark: SparkSession, data_dir: str, prefix: str = "output") -> DataFrame:
    """One ordered CSV file per legal entity with its own rows of the report, and the files' records."""
    rows = report.invoice_report(*_inputs(spark, data_dir), levels=(0, 1, 2, 3))
    return csv_io.write_files_by(
        rows, fresh_dir(spark, "entity_reports"), REPORT_COLUMNS, subtotals.ENTITY, subtotals.presentation_order(), prefix
    )


def report_changes_since_cutoff(spark: SparkSession, data_dir: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Report rows that rows loaded at or after ``cutoff`` changed: each row of
    the full report whose measures differ from the report as of the cutoff,
    with both versions side by side (a row new since the cutoff has null
    ``before`` values).

    Both versions come from one scan: each measure is aggregated twice, once
    over all rows and once over rows loaded before the cutoff, and one
    grouping-sets pass rolls both up.
    """
    invoices, tiers = _inputs(spark, data_dir)
    value_type = invoices.schema["value"].dataType
    early = F.col("received_at") < history.utc_instant(cutoff)
    names = [measures.RATING_MEASURE, *measures.STATUS_MEASURES.values()]
    per_pair = invoices.groupBy("legal_entity", "counter_party").agg(
        *measures.measure_columns(),
        F.max(F.when(early, F.col("rating"))).alias("_b0"),
        *[
            F.sum(F.when(early, measures.status_value(status))).alias(f"_b{i}")
            for i, status in enumerate(measures.STATUS_MEASURES, start=1)
        ],
        F.count_if(early).alias("_b_rows"),
    )
    enriched = lookup.attach_lowest_tier(per_pair, tiers, summary=True)
    rolled = subtotals.subtotals(
        enriched,
        "all",
        aggregates=[
            *measures.reaggregate_columns(),
            F.max("_b0").alias("_b0"),
            *[F.sum(f"_b{i}").alias(f"_b{i}") for i in range(1, len(names))],
            F.sum("_b_rows").alias("_b_rows"),
        ],
    )
    sums = list(measures.STATUS_MEASURES.values())
    total = measures.total_type(value_type)
    zero = F.lit(0).cast(total)
    existed = F.col("_b_rows") > 0
    before = {
        names[0]: F.when(existed, F.col("_b0")),
        **{n: F.when(existed, F.coalesce(F.col(f"_b{i}").cast(total), zero)) for i, n in enumerate(names) if i},
    }
    after = {names[0]: F.col(names[0]), **{n: F.coalesce(F.col(n).cast(total), zero) for n in sums}}
    changed = F.lit(False)
    for n in names:
        changed = changed | ~after[n].eqNullSafe(before[n])
    keys = ["gid", "legal_entity", "counter_party", "tier"]
    return rolled.where(~existed | changed).select(
        *keys,
        *[before[n].alias(f"{n}_before") for n in names],
        *[after[n].alias(f"{n}_after") for n in names],
    )


REPORT_CHANGES_SINCE_CUTOFF_SQL = f"""
SELECT a.gid, a.legal_entity, a.counter_party, a.tier,
       b.max_rating_by_counterparty AS max_rating_by_counterparty_before,
       b.sum_value_arap AS sum_value_arap_before, b.sum_value_accr AS sum_value_accr_before,
       a.max_rating_by_counterparty AS max_rating_by_counterparty_after,
       a.sum_value_arap AS sum_value_arap_after, a.sum_value_accr AS sum_value_accr_after
FROM ({report.INVOICE_REPORT_SQL}) a
LEFT JOIN ({report.AS_OF_RECEIVED_REPORT_SQL}) b
  ON a.gid = b.gid AND a.legal_entity IS NOT DISTINCT FROM b.legal_entity
 AND a.counter_party IS NOT DISTINCT FROM b.counter_party AND a.tier IS NOT DISTINCT FROM b.tier
WHERE b.gid IS NULL
   OR a.max_rating_by_counterparty IS DISTINCT FROM b.max_rating_by_counterparty
   OR a.sum_value_arap <> b.sum_value_arap OR a.sum_value_accr <> b.sum_value_accr
"""


# The report over current versions; exact under the same condition as
# ``history_jobs.CURRENT_INVOICES_SQL``.
CURRENT_INVOICES_REPORT_SQL = report.report_sql(
    invoices="""(SELECT DISTINCT i.invoice_id, i.legal_entity, i.counter_party, i.rating, i.status, i.value, i.received_at
       FROM invoices i
       JOIN (SELECT invoice_id, max(received_at) AS latest FROM invoices GROUP BY invoice_id) m
         ON i.invoice_id = m.invoice_id AND i.received_at = m.latest)"""
)


def report_tier_at_issue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full report where each invoice takes the tier its counterparty had
    when the invoice was issued.

    The lookup starts as the lowest tier per counterparty and changes by the
    change feed in effective-time order. An invoice issued at or after a
    change sees it; a delete leaves no tier. Invoices without an issue time
    take the lookup after all changes. Invoices are first reduced to one row
    per (entity, counterparty, issue time), and only distinct (counterparty,
    issue time) pairs go through the as-of lookup.
    """
    from ledgerloom.operators import tier_changes
    from ledgerloom.operators.asof import asof_lookup
    from ledgerloom.sources.tables import read_tier_changes

    invoices, tiers = _inputs(spark, data_dir)
    changes = read_tier_changes(spark, data_dir)
    value_type = invoices.schema["value"].dataType
    states = tier_changes.tier_states(changes)
    by_time = measures.summarize(invoices, ["legal_entity", "counter_party", "issued_at"])
    # only counterparties named in the change feed need the as-of lookup;
    # every other one keeps its starting tier at all times
    moments = (
        by_time.where(F.col("issued_at").isNotNull())
        .select("counter_party", "issued_at")
        .distinct()
        .join(states.select("counter_party").distinct(), "counter_party", "left_semi")
    )
    at_issue = asof_lookup(moments, states, "counter_party", "issued_at", "changed_at", ["deleted", "tier"])
    changed = at_issue.select(
        "counter_party", "issued_at", "matched", F.when(~F.col("deleted"), F.col("tier")).alias("_changed_tier")
    )
    start = lookup.lowest_tier(tiers).select("counter_party", F.col("tier").alias("_start"))
    dated = (
        by_time.where(F.col("issued_at").isNotNull())
        .join(changed, ["counter_party", "issued_at"], "left")
        .join(start, "counter_party", "left")
        .withColumn("tier", F.when(F.col("matched"), F.col("_changed_tier")).otherwise(F.col("_start")))
        .drop("matched", "_changed_tier", "_start")
    )
    final = tier_changes.tiers_after_changes(tiers, changes)
    undated = by_time.where(F.col("issued_at").isNull()).join(final, "counter_party", "left")
    enriched = measures.reaggregate(
        dated.unionByName(undated.select(*dated.columns)), ["legal_entity", "counter_party", "tier"]
    )
    rows = subtotals.subtotals(enriched, "all")
    return measures.fill_zero(rows, list(measures.STATUS_MEASURES.values()), value_type)


# The report with the tier at issue time, via DuckDB's as-of join.
REPORT_TIER_AT_ISSUE_SQL = report.report_sql(
    invoices="""(
  WITH states AS (
    SELECT counter_party, changed_at, op = 'delete' AS deleted, tier FROM (
      SELECT *, row_number() OVER (PARTITION BY counter_party, changed_at ORDER BY change_id DESC) AS rn
      FROM tier_changes WHERE op IN ('upsert', 'delete')) WHERE rn = 1),
  start AS (SELECT counter_party, min(tier) AS tier FROM tiers GROUP BY counter_party),
  last AS (
    SELECT counter_party, op, tier FROM (
      SELECT *, row_number() OVER (PARTITION BY counter_party ORDER BY changed_at DESC, change_id DESC) AS rn
      FROM tier_changes WHERE op IN ('upsert', 'delete')) WHERE rn = 1),
  final AS (
    SELECT coalesce(s.counter_party, l.counter_party) AS counter_party,
           CASE WHEN l.op = 'upsert' THEN l.tier ELSE s.tier END AS tier
    FROM start s FULL JOIN last l ON s.counter_party = l.counter_party
    WHERE l.op IS NULL OR l.op <> 'delete')
  SELECT i.legal_entity, i.counter_party, i.rating, i.status, i.value,
         CASE WHEN i.issued_at IS NULL THEN f.tier
              WHEN c.counter_party IS NOT NULL THEN CASE WHEN c.deleted THEN NULL ELSE c.tier END
              ELSE s.tier END AS asof_tier
  FROM invoices i
  ASOF LEFT JOIN states c ON i.counter_party = c.counter_party AND i.issued_at >= c.changed_at
  LEFT JOIN start s ON i.counter_party = s.counter_party
  LEFT JOIN final f ON i.counter_party = f.counter_party)""",
    tier="i.asof_tier",
)
