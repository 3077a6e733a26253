"""Typed readers for the invoice tables.

Columns are selected by name and cast to the declared types, so a file whose
columns come in another order, or carry extra columns, still reads the same.
Selecting only the named columns also lets Parquet scans prune the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

INVOICE_COLUMNS = {
    "invoice_id": "bigint",
    "legal_entity": "string",
    "counter_party": "string",
    "rating": "int",
    "status": "string",
    "value": "decimal(18,2)",
    "issued_at": "timestamp",
    "received_at": "timestamp",
    "source_file": "string",
}
# The six columns an invoice file carries, in report-file order.
INVOICE_FILE_COLUMNS = ("invoice_id", "legal_entity", "counter_party", "rating", "status", "value")
TIER_COLUMNS = {"counter_party": "string", "tier": "int"}
TIER_CHANGE_COLUMNS = {
    "change_id": "bigint",
    "counter_party": "string",
    "tier": "int",
    "op": "string",
    "changed_at": "timestamp",
}
PAYMENT_COLUMNS = {
    "payment_id": "bigint",
    "counter_party": "string",
    "invoice_id": "bigint",
    "amount": "decimal(18,2)",
    "paid_on": "date",
}
LANDING_COLUMNS = {
    "file_name": "string",
    "kind": "string",
    "received_at": "timestamp",
    "content": "string",
}


def conform(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Select ``columns`` by name, cast to their declared types, in that order."""
    return df.select(*[F.col(name).cast(dtype).alias(name) for name, dtype in columns.items()])


def read_table(spark: SparkSession, data_dir: str, name: str, columns: dict[str, str]) -> DataFrame:
    return conform(spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet"), columns)


def read_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "invoices", INVOICE_COLUMNS)


def read_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tiers", TIER_COLUMNS)


def read_tier_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tier_changes", TIER_CHANGE_COLUMNS)


def read_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "payments", PAYMENT_COLUMNS)


def read_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landing_files", LANDING_COLUMNS)
