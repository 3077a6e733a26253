"""Jobs over the invoice table's history: repeated loads and re-sent
invoices, current versions, load delays, daily and aged sums, and
sketch-based estimates. Plain SQL restating the jobs with an exact result
follows them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import approx, history, lookup, measures
from ledgerloom.sources.tables import read_invoices, read_tiers

# Age buckets of the aging view: upper bounds in whole days since issue.
AGE_BUCKETS = (("0-30", 30), ("31-60", 60), ("61-90", 90), ("91-180", 180))

OLDEST_BUCKET = "181+"


def duplicate_invoice_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice numbers in two or more rows: all rows versus distinct rows."""
    return history.duplicate_ids(read_invoices(spark, data_dir))


def current_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recently loaded version of each invoice."""
    return history.latest_versions(read_invoices(spark, data_dir))


def late_invoices(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Rows loaded more than ``days`` days after issue."""
    late = history.late_rows(read_invoices(spark, data_dir), days)
    return late.select("invoice_id", "legal_entity", "counter_party", "issued_at", "received_at", "delay_days")


def daily_status_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts and ARAP/ACCR sums per UTC issue day and entity."""
    return history.daily_sums(read_invoices(spark, data_dir))


def approx_counterparties_per_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct counterparties per entity, exact when small."""
    return approx.distinct_counterparties(read_invoices(spark, data_dir))


def approx_value_quantiles_per_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 99th percentile of value per lowest tier."""
    inv = read_invoices(spark, data_dir).select("counter_party", "value")
    tiered = lookup.attach_lowest_tier(inv, read_tiers(spark, data_dir))
    return approx.value_quantiles(tiered, "tier")


def receivables_aging(spark: SparkSession, data_dir: str, as_of="2026-07-01T00:00:00+00:00") -> DataFrame:
    """ARAP value per legal entity and age bucket as of a moment: rows loaded
    before ``as_of`` and issued at or before it, aged in whole days since
    issue; rows without an issue time form the bucket 'unknown'."""
    from ledgerloom.functions.calendar import whole_days_between

    inv = history.received_before(read_invoices(spark, data_dir), as_of)
    moment = history.utc_instant(as_of)
    arap = inv.where((F.col("status") == measures.ARAP) & (F.col("issued_at").isNull() | (F.col("issued_at") <= moment)))
    age = whole_days_between(F.col("issued_at"), moment)
    bucket = F.when(F.col("issued_at").isNull(), F.lit("unknown"))
    for name, upper in AGE_BUCKETS:
        bucket = bucket.when(age <= upper, F.lit(name))
    bucket = bucket.otherwise(F.lit(OLDEST_BUCKET))
    value_type = measures.total_type(inv.schema["value"].dataType)
    return (
        arap.groupBy("legal_entity", bucket.alias("age_bucket"))
        .agg(
            F.count("*").alias("invoice_rows"),
            F.coalesce(F.sum("value").cast(value_type), F.lit(0).cast(value_type)).alias("sum_value_arap"),
        )
    )


# Reference SQL ---------------------------------------------------------------

_ARAP = "CAST(coalesce(sum(CASE WHEN status = 'ARAP' THEN value END), 0) AS DECIMAL(38,2))"

_ACCR = "CAST(coalesce(sum(CASE WHEN status = 'ACCR' THEN value END), 0) AS DECIMAL(38,2))"

DUPLICATE_INVOICE_IDS_SQL = """
SELECT invoice_id, sum(n) AS rows, count(*) AS distinct_rows
FROM (SELECT invoice_id, legal_entity, counter_party, rating, status, value,
             issued_at, received_at, source_file, count(*) AS n
      FROM invoices GROUP BY ALL)
GROUP BY invoice_id HAVING sum(n) >= 2
"""

# Latest version per invoice number. Exact whenever no two differing rows of
# one invoice share its latest load time; otherwise any of them is correct.
CURRENT_INVOICES_SQL = """
SELECT DISTINCT i.*
FROM invoices i
JOIN (SELECT invoice_id, max(received_at) AS latest FROM invoices GROUP BY invoice_id) m
  ON i.invoice_id = m.invoice_id AND i.received_at = m.latest
"""

DIFFERING_LATEST_TIES_SQL = """
SELECT count(*) FROM (
  SELECT i.invoice_id
  FROM invoices i
  JOIN (SELECT invoice_id, max(received_at) AS latest FROM invoices GROUP BY invoice_id) m
    ON i.invoice_id = m.invoice_id AND i.received_at = m.latest
  GROUP BY i.invoice_id
  HAVING count(DISTINCT (legal_entity, counter_party, rating, status, value, issued_at, source_file)) > 1)
"""

LATE_INVOICES_SQL = """
SELECT invoice_id, legal_entity, counter_party, issued_at, received_at,
       CAST(floor((epoch_us(received_at) - epoch_us(issued_at)) / 86400000000) AS INTEGER) AS delay_days
FROM invoices
WHERE issued_at IS NOT NULL AND epoch_us(received_at) - epoch_us(issued_at) > 7 * 86400000000
"""

DAILY_STATUS_SUMS_SQL = f"""
SELECT CAST(issued_at AT TIME ZONE 'UTC' AS DATE) AS issue_date, legal_entity,
       count(*) AS invoice_rows, {_ARAP} AS sum_value_arap, {_ACCR} AS sum_value_accr
FROM invoices WHERE issued_at IS NOT NULL
GROUP BY ALL
"""

RECEIVABLES_AGING_SQL = """
WITH rows AS (
  SELECT legal_entity, value,
         CASE WHEN issued_at IS NULL THEN 'unknown'
              ELSE CASE WHEN d <= 30 THEN '0-30' WHEN d <= 60 THEN '31-60' WHEN d <= 90 THEN '61-90'
                        WHEN d <= 180 THEN '91-180' ELSE '181+' END END AS age_bucket
  FROM (SELECT *, floor((epoch_us(TIMESTAMPTZ '2026-07-01 00:00:00+00') - epoch_us(issued_at)) / 86400000000) AS d
        FROM invoices)
  WHERE received_at < TIMESTAMPTZ '2026-07-01 00:00:00+00' AND status = 'ARAP'
    AND (issued_at IS NULL OR issued_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00')
)
SELECT legal_entity, age_bucket, count(*) AS invoice_rows,
       CAST(coalesce(sum(value), 0) AS DECIMAL(38,2)) AS sum_value_arap
FROM rows GROUP BY legal_entity, age_bucket
"""
