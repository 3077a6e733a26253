"""ledgerloom: subtotal reports over invoice tables, built from Spark's own operators.

The library enriches invoices with a counterparty tier, computes the highest
rating and status-conditional value sums per (legal entity, counterparty,
tier), adds labelled subtotal and grand-total rows at chosen grouping levels,
and reads and writes the CSV files such reports travel in. Every step is a
plain ``DataFrame -> DataFrame`` function, so the same code runs on a laptop
and on a cluster.
"""

__version__ = "0.1.0"

from ledgerloom.operators.subtotals import PRESETS
from ledgerloom.plans.report import invoice_report, order_report
from ledgerloom.session import build_session
from ledgerloom.sources.csv_io import read_csv_typed, write_csv, write_single_csv
from ledgerloom.sources.tables import read_invoices, read_landing_files, read_tier_changes, read_tiers

__all__ = [
    "PRESETS",
    "build_session",
    "invoice_report",
    "order_report",
    "read_csv_typed",
    "read_invoices",
    "read_landing_files",
    "read_tier_changes",
    "read_tiers",
    "write_csv",
    "write_single_csv",
]
