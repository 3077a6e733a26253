"""Jobs that set invoices against the payments received for them, followed by
plain SQL that restates them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import settlement
from ledgerloom.sources.tables import read_invoices, read_payments


def counterparty_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statement of account: every invoice and payment of a counterparty with the balance after it."""
    return settlement.statement(read_invoices(spark, data_dir), read_payments(spark, data_dir))


def payment_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cash application: how much of each invoice each payment settles."""
    return settlement.allocate_payments(read_invoices(spark, data_dir), read_payments(spark, data_dir))


def double_payments(spark: SparkSession, data_dir: str, days: int = 14) -> DataFrame:
    """Payments that were probably made twice, to be returned or set off."""
    return settlement.repeated_payments(read_payments(spark, data_dir), days)


# Reference SQL ---------------------------------------------------------------

_RECEIVABLES = """receivables AS (
  SELECT invoice_id, counter_party, issued_at, value FROM (
    SELECT *, row_number() OVER (
      PARTITION BY invoice_id
      ORDER BY received_at DESC, counter_party NULLS LAST, issued_at NULLS LAST, status NULLS LAST, value NULLS LAST
    ) AS place FROM invoices)
  WHERE place = 1 AND status = 'ARAP' AND counter_party IS NOT NULL AND value IS NOT NULL
)"""

COUNTERPARTY_STATEMENT_SQL = f"""
WITH {_RECEIVABLES},
entries AS (
  SELECT counter_party, CAST(issued_at AT TIME ZONE 'UTC' AS DATE) AS entry_date, 'invoice' AS kind,
         invoice_id AS entry_id, value AS amount FROM receivables
  UNION ALL
  SELECT counter_party, paid_on, 'payment', payment_id, -amount FROM payments
)
SELECT counter_party, row_number() OVER account AS entry_no, entry_date, kind, entry_id, amount,
       sum(amount) OVER (account ROWS UNBOUNDED PRECEDING) AS balance
FROM entries
WINDOW account AS (PARTITION BY counter_party ORDER BY entry_date NULLS FIRST, kind, entry_id)
"""

PAYMENT_ALLOCATION_SQL = f"""
WITH {_RECEIVABLES},
due AS (SELECT * FROM receivables WHERE value > 0),
paid AS (SELECT * FROM payments WHERE amount > 0),
named AS (
  SELECT payment_id, invoice_id, least(amount, value - before) AS amount FROM (
    SELECT p.payment_id, p.invoice_id, p.amount, d.value,
           coalesce(sum(p.amount) OVER (PARTITION BY p.invoice_id ORDER BY p.paid_on, p.payment_id
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
    FROM paid p JOIN due d ON p.invoice_id = d.invoice_id AND p.counter_party = d.counter_party)
  WHERE value > before
),
owed AS (
  SELECT *, sum(rest) OVER (PARTITION BY counter_party ORDER BY issued_at NULLS LAST, invoice_id
                            ROWS UNBOUNDED PRECEDING) AS upto
  FROM (SELECT d.*, d.value - coalesce(n.moved, 0) AS rest FROM due d
        LEFT JOIN (SELECT invoice_id, sum(amount) AS moved FROM named GROUP BY invoice_id) n USING (invoice_id))
),
money AS (
  SELECT *, sum(rest) OVER (PARTITION BY counter_party ORDER BY paid_on, payment_id ROWS UNBOUNDED PRECEDING) AS upto
  FROM (SELECT p.payment_id, p.counter_party, p.paid_on, p.amount - coalesce(n.moved, 0) AS rest FROM paid p
        LEFT JOIN (SELECT payment_id, sum(amount) AS moved FROM named GROUP BY payment_id) n USING (payment_id))
),
spent AS (
  SELECT m.payment_id, o.invoice_id, least(m.upto, o.upto) - greatest(m.upto - m.rest, o.upto - o.rest) AS amount
  FROM money m JOIN owed o
    ON m.counter_party = o.counter_party AND m.upto - m.rest < o.upto AND o.upto - o.rest < m.upto
  WHERE m.rest > 0 AND o.rest > 0
)
SELECT payment_id, invoice_id, amount FROM named
UNION ALL SELECT payment_id, invoice_id, amount FROM spent
UNION ALL
SELECT m.payment_id, NULL, m.rest - coalesce(s.moved, 0) FROM money m
LEFT JOIN (SELECT payment_id, sum(amount) AS moved FROM spent GROUP BY payment_id) s USING (payment_id)
WHERE m.rest > coalesce(s.moved, 0)
"""

DOUBLE_PAYMENTS_SQL = """
SELECT p.payment_id, e.payment_id AS earlier_payment_id, p.counter_party, p.amount, p.paid_on
FROM payments p JOIN payments e
  ON p.counter_party = e.counter_party AND p.amount = e.amount AND p.amount > 0
 AND (e.paid_on, e.payment_id) < (p.paid_on, p.payment_id) AND p.paid_on - e.paid_on <= 14
 AND (p.invoice_id = e.invoice_id OR p.invoice_id IS NULL OR e.invoice_id IS NULL)
QUALIFY row_number() OVER (PARTITION BY p.payment_id ORDER BY e.paid_on DESC, e.payment_id DESC) = 1
"""
