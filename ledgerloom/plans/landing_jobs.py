"""Jobs over delivered CSV files: parsing, validation, loading and merging.

Loading is exactly-once per file. A load batch holds the accepted rows of
its files, the names of the files it loaded and their rejected records; it
is committed as a whole (see ``ledgerloom.sources.store``), so a file is
loaded wholly or not at all, and a rerun skips every file already named in
the invoice table or in a committed batch.
"""

from __future__ import annotations

import functools
import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.csv_text import csv_line
from ledgerloom.operators import history, measures, subtotals
from ledgerloom.plans import report
from ledgerloom.session import checkpoint_root, fresh_dir
from ledgerloom.sources import csv_io, inference, invoice_files
from ledgerloom.sources.csv_files import read_csv_records
from ledgerloom.sources.landing import column_of, has_column, well_formed
from ledgerloom.sources.store import BatchTable, StoredTable, exists, publish
from ledgerloom.sources.tables import (
    INVOICE_COLUMNS,
    INVOICE_FILE_COLUMNS,
    conform,
    read_invoices,
    read_landing_files,
    read_tiers,
)

log = logging.getLogger(__name__)

INVOICE_SCHEMA = ", ".join(f"{c} {t}" for c, t in INVOICE_COLUMNS.items())
LOADED_SCHEMA = "file_name string, received_at timestamp"


def _records(spark: SparkSession, data_dir: str, kind: str | None = invoice_files.INVOICES, keep_header: bool = False) -> DataFrame:
    return invoice_files.file_records(read_landing_files(spark, data_dir), kind, keep_header)


def raw_invoice_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed records of invoice files as text, bound by header name."""
    return invoice_files.raw_invoice_records(_records(spark, data_dir))


def typed_invoice_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted records of invoice files with parsed numbers."""
    return invoice_files.typed_invoices(_records(spark, data_dir))


def coerce_integers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice-file fields as text and, where they read as whole numbers, as bigint."""
    return invoice_files.coerced_integers(_records(spark, data_dir))


def conform_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice-file records in the fixed six-column order."""
    return invoice_files.conformed(_records(spark, data_dir))


def export_csv_dialect(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = INVOICE_FILE_COLUMNS, separator: str = ";",
    quote: str = '"', missing: str = "n/a", discard_extras: bool = True,
) -> DataFrame:
    """Well-formed invoice-file records as lines in another system's CSV dialect.

    A column that the file lacks holds ``missing``; an empty field stays empty.
    Columns outside ``columns`` are left out. With ``discard_extras`` off, a
    file that has any, even without records, stops the job.
    """
    if not discard_extras:
        headers = invoice_files.file_records(read_landing_files(spark, data_dir), invoice_files.INVOICES, keep_header=True)
        extras = F.array_except("header", F.array(*[F.lit(c) for c in columns]))
        if found := headers.where(F.size(extras) > 0).select("file_name", extras.alias("extras")).first():
            raise ValueError(f"{found.file_name} has columns outside the export: {found.extras}")
    fields = [F.when(has_column(c), column_of(c)).otherwise(F.lit(missing)) for c in columns]
    return _records(spark, data_dir).where(well_formed()).select(
        "file_name", "record_no", csv_line(fields, separator, quote=quote).alias("line")
    )


def invoice_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected invoice-file records with the first failed check; the records,
    raw text included, are also written to a quarantine folder."""
    rejected = invoice_files.quarantined(_records(spark, data_dir)).checkpoint(eager=True)
    rejected.write.parquet(fresh_dir(spark, "invoice_quarantine"))
    return rejected.select("file_name", "record_no", "reason", "field_count")


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per delivered file: header, record and rejection counts, and
    whether the invoice table already holds it."""
    landing = read_landing_files(spark, data_dir)
    records = invoice_files.with_reason(invoice_files.file_records(landing, keep_header=True))
    # one pass over the parsed records; a file's header is its record 0, so
    # the list collected per file holds exactly one element
    per_file = records.groupBy("file_name").agg(
        F.get(F.collect_list(F.when(F.col("record_no") == 0, F.col("header"))), 0).alias("header"),
        F.count_if(F.col("record_no") > 0).alias("records"),
        F.count_if((F.col("record_no") > 0) & F.col("reason").isNotNull()).alias("rejected"),
    )
    loaded = (
        read_invoices(spark, data_dir)
        .select(F.col("source_file").alias("file_name"))
        .where(F.col("file_name").isNotNull())
        .distinct()
        .withColumn("already_loaded", F.lit(True))
    )
    files = landing.select("file_name", "kind")
    return (
        files.join(per_file, "file_name", "left")
        .join(loaded, "file_name", "left")
        .select(
            "file_name",
            "kind",
            F.coalesce(F.col("header"), F.array().cast("array<string>")).alias("header"),
            F.coalesce(F.col("records"), F.lit(0)).cast("bigint").alias("records"),
            F.coalesce(F.col("rejected"), F.lit(0)).cast("bigint").alias("rejected"),
            F.coalesce(F.col("already_loaded"), F.lit(False)).alias("already_loaded"),
        )
    )


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """The type of every column of every delivered file, found from its fields.

    Each kind's records are also loaded into one table, typed to fit all files of the kind.
    """
    checkpoint_root(spark)
    records = _records(spark, data_dir, kind=None, keep_header=True).drop("raw").checkpoint(eager=True)
    types = inference.column_types(records, by=("kind", "file_name")).checkpoint(eager=True)
    out = fresh_dir(spark, "typed_files")
    for row in types.select("kind").distinct().collect():
        of_kind = F.col("kind") == row["kind"]
        inference.typed_records(records.where(of_kind), types.where(of_kind)).write.parquet(f"{out}/{row['kind']}")
    return types.select("file_name", "column_no", "column_name", "filled_fields", "inferred_type")


def tier_conflicts_in_files(accepted: DataFrame) -> DataFrame:
    """Counterparties given two or more different non-null tiers across tier records."""
    per_value = accepted.where(F.col("tier").isNotNull()).groupBy("counter_party", "tier").agg(F.count("*").alias("records"))
    return per_value.groupBy("counter_party").agg(
        F.array_sort(F.collect_list("tier")).alias("tiers"), F.sum("records").alias("records")
    ).where(F.size("tiers") >= 2)


def load_tier_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted tier-file records; rejects are quarantined and counterparties
    with conflicting tiers are written to a conflicts table."""
    records = _records(spark, data_dir, invoice_files.TIERS).checkpoint(eager=True)
    accepted = invoice_files.typed_tiers(records)
    out = fresh_dir(spark, "tier_files")
    invoice_files.quarantined(records).write.parquet(f"{out}/quarantine")
    tier_conflicts_in_files(accepted).write.parquet(f"{out}/conflicts")
    return accepted


# Stored invoice table ------------------------------------------------------

# Batch rows keep the record number of their file next to the table columns.
ROWS_SCHEMA = INVOICE_SCHEMA + ", record_no int"


class InvoiceStore:
    """The invoice table: a base table, read in place, plus committed load batches."""

    def __init__(self, spark: SparkSession, root: str, base: DataFrame):
        self.spark = spark
        self.base = conform(base, INVOICE_COLUMNS)
        self.batches = BatchTable(spark, root)

    def read(self) -> DataFrame:
        loaded = self.batches.read_part("rows", ROWS_SCHEMA).select(*INVOICE_COLUMNS)
        return self.base.unionByName(loaded)

    def read_batch(self, batch_id: str) -> DataFrame:
        """Rows of one committed batch, with their record numbers."""
        return self.spark.read.schema(ROWS_SCHEMA).parquet(f"{self.batches.root}/batches/{batch_id}/rows")

    def base_files(self) -> DataFrame:
        """Distinct source files of the base table.

        The base table is read in place and never changes, so the list is
        derived once, stored next to the batches, and read from there by
        every later load instead of scanning the base table again.
        """
        path = f"{self.batches.root}/base_files"
        if not exists(self.spark, path):
            names = (
                self.base.select(F.col("source_file").alias("file_name"))
                .where(F.col("file_name").isNotNull())
                .distinct()
            )
            staged = f"{self.batches.root}/_staging/{uuid.uuid4().hex}"
            names.write.parquet(staged)
            publish(self.spark, staged, path)
        return self.spark.read.schema("file_name string").parquet(path)

    def loaded_files(self) -> DataFrame:
        """Names of files whose rows the table holds or that a batch loaded."""
        from_batches = self.batches.read_part("files", LOADED_SCHEMA).select("file_name")
        return self.base_files().unionByName(from_batches).distinct()

    def new_files(self, landing: DataFrame) -> DataFrame:
        """Invoice files whose name is neither in the table nor in a committed batch.

        Of several files with one name the first to arrive counts. A name
        loaded earlier is caught by the ledger.
        """
        new = landing.where(F.col("kind") == invoice_files.INVOICES).join(self.loaded_files(), "file_name", "left_anti")
        names = new.groupBy("file_name").agg(F.count("*").alias("n")).where("n > 1").select("file_name")
        checkpoint_root(self.spark)
        repeated = names.checkpoint(eager=True)
        if repeated.isEmpty():
            return new
        # Only files that share a name are compared, so the contents of all others stay where they are.
        first = Window.partitionBy("file_name").orderBy("received_at", F.xxhash64("content"))
        ranked = new.join(repeated, "file_name", "left_semi").withColumn("_nth", F.row_number().over(first))
        return new.join(repeated, "file_name", "left_anti").unionByName(ranked.where("_nth = 1").drop("_nth"))

    def load(self, landing: DataFrame) -> str | None:
        """Append the accepted records of every new file as one committed batch.

        Returns the batch id, or None when there was nothing new to load.
        """
        files = self.new_files(landing)
        # the emptiness check and the file ledger read names only; the file
        # contents are read once, by the parse, whose records are checkpointed
        if files.select("file_name").isEmpty():
            return None
        records = invoice_files.file_records(files).checkpoint(eager=True)
        rejected = invoice_files.quarantined(records)
        batch = self.batches.commit(
            {
                "rows": new_invoice_rows(records),
                "files": files.select("file_name", "received_at"),
                "quarantine": rejected,
            }
        )
        log.info("loaded batch %s", batch)
        return batch


def new_invoice_rows(records: DataFrame) -> DataFrame:
    """Invoice-table rows for accepted records: no issue time, the file's
    arrival as load time, the file name as source, and the record number."""
    typed = invoice_files.typed_invoices(records, keep=("file_name", "received_at", "record_no"))
    return typed.select(
        *INVOICE_FILE_COLUMNS,
        F.lit(None).cast("timestamp").alias("issued_at"),
        "received_at",
        F.col("file_name").alias("source_file"),
        "record_no",
    )


def load_invoice_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The invoice table after loading every not-yet-loaded invoice file once."""
    store = InvoiceStore(spark, fresh_dir(spark, "invoice_store"), read_invoices(spark, data_dir))
    store.load(read_landing_files(spark, data_dir))
    return store.read()


# Current-invoice table -------------------------------------------------------

CURRENT_COLUMNS = ("invoice_id", "legal_entity", "counter_party", "rating", "status", "value", "received_at", "source_file")
# Where a stored version came from decides ties with later files.
STORED_COLUMNS = (*CURRENT_COLUMNS, "from_file", "record_no")
_PAYLOAD = ("legal_entity", "counter_party", "rating", "status", "value")


def upsert_current(current: DataFrame, loaded: DataFrame) -> DataFrame:
    """Merge freshly loaded rows into ``current`` by invoice number.

    The latest ``received_at`` wins; on a tie a row from a file beats one of
    the base table, then the greater file name, then the greater record number.
    ``current`` has the columns of ``STORED_COLUMNS``, as has the result;
    ``loaded`` has the current columns plus ``record_no``.
    """
    stored = current.select(*STORED_COLUMNS)
    fresh = loaded.select(*CURRENT_COLUMNS, F.lit(1).alias("from_file"), "record_no")
    winner = F.max(F.struct("received_at", "from_file", "source_file", "record_no", *_PAYLOAD)).alias("w")
    return stored.unionByName(fresh).groupBy("invoice_id").agg(winner).select(
        "invoice_id", *[F.col(f"w.{c}").alias(c) for c in STORED_COLUMNS if c != "invoice_id"]
    )


class CurrentInvoices:
    """A stored table with one current row per invoice number, kept in step with an ``InvoiceStore``."""

    def __init__(self, spark: SparkSession, root: str, invoices: InvoiceStore):
        self.table = StoredTable(spark, f"{root}/current", ["invoice_id"])
        self.invoices = invoices

    def _fold(self) -> None:
        """Take in every committed batch that the table lacks, so a run that stopped half-way is made good."""
        stored = self.table.read()
        if stored is None:
            first = history.latest_versions(self.invoices.base.select(*CURRENT_COLUMNS))
            self.table.write(first.withColumns({"from_file": F.lit(0), "record_no": F.lit(None).cast("int")}))
            stored = self.table.read()
        if missing := set(self.invoices.batches.batch_ids()) - self.table.included():
            loaded = functools.reduce(DataFrame.unionByName, map(self.invoices.read_batch, sorted(missing)))
            self.table.write(upsert_current(stored, loaded), includes=missing)

    def read(self) -> DataFrame:
        self._fold()
        return self.table.read().select(*CURRENT_COLUMNS)

    def refresh(self, landing: DataFrame) -> None:
        """Load new files into the invoice store, then fold their rows in."""
        self.invoices.load(landing)
        self._fold()


def upsert_invoices_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per invoice number after folding in the new files."""
    root = fresh_dir(spark, "current_invoices")
    store = InvoiceStore(spark, f"{root}/invoices", read_invoices(spark, data_dir))
    current = CurrentInvoices(spark, root, store)
    current.refresh(read_landing_files(spark, data_dir))
    return current.read().select(*CURRENT_COLUMNS)


# Incrementally maintained report --------------------------------------------

PAIR = ("legal_entity", "counter_party")


class StoredReport:
    """The full report kept with its per-pair summary, so new invoice files
    update the summary and the report without rescanning the invoice table.

    A refresh adds its files' own summary to the stored one and recomputes the
    report from that, which holds one row per pair.
    """

    def __init__(self, spark: SparkSession, root: str, invoices: InvoiceStore, tiers: DataFrame, levels="all"):
        self.summary = StoredTable(spark, f"{root}/pairs", PAIR)
        self.report = StoredTable(spark, f"{root}/report", ("gid", *subtotals.REPORT_KEYS))
        self.invoices, self.tiers, self.levels = invoices, tiers, levels
        self.value_type = invoices.base.schema["value"].dataType

    def _fold(self) -> None:
        """Take in every committed batch that the summary or the report lacks, also after a stop in between."""
        batches = set(self.invoices.batches.batch_ids())
        summary = self.summary.read()
        if summary is None:
            self.summary.write(report.pair_summary(self.invoices.read()), includes=batches)
        elif missing := batches - self.summary.included():
            loaded = functools.reduce(DataFrame.unionByName, map(self.invoices.read_batch, sorted(missing)))
            both = summary.unionByName(report.pair_summary(loaded))
            self.summary.write(measures.reaggregate(both, PAIR), includes=missing)
        if self.report.read() is None or self.summary.included() - self.report.included():
            rows = report.report_from_summary(self.summary.read(), self.tiers, self.levels, value_type=self.value_type)
            self.report.write(rows, includes=self.summary.included())

    def read(self) -> DataFrame:
        self._fold()
        return self.report.read()

    def refresh(self, landing: DataFrame) -> None:
        """Fold files not loaded yet into the invoice table, the summary and the report."""
        self._fold()
        if self.invoices.load(landing) is not None:
            self._fold()


def report_merge_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored report after folding in the invoice files not yet loaded."""
    root = fresh_dir(spark, "stored_report")
    store = InvoiceStore(spark, f"{root}/invoices", read_invoices(spark, data_dir))
    stored = StoredReport(spark, root, store, read_tiers(spark, data_dir))
    stored.refresh(read_landing_files(spark, data_dir))
    return stored.read()


# End-to-end job from files --------------------------------------------------


def _records_from(spark: SparkSession, source: DataFrame | str, kind: str) -> DataFrame:
    """Numbered records of ``source``, a frame of file contents or a folder or glob of CSV files.

    Only rejected records keep their raw text.
    """
    if isinstance(source, DataFrame):
        records = invoice_files.file_records(source.withColumn("kind", F.lit(kind))).drop("received_at")
    else:
        records = read_csv_records(spark, source).withColumn("kind", F.lit(kind))
    judged = invoice_files.with_reason(records)
    return judged.withColumn("raw", F.when(F.col("reason").isNotNull(), F.col("raw"))).drop("reason")


def run_file_report(
    spark: SparkSession, invoice_files_in, tier_files_in, output: str, levels="all", single_file: bool = False, **options
) -> DataFrame:
    """Report from delivered files to CSV.

    ``invoice_files_in`` and ``tier_files_in`` are folders (or globs) of CSV
    files, or frames of file contents; ``output`` receives ``report/`` (CSV
    with a header, six columns) and ``quarantine/`` (rejected records with
    file, record number, reason and raw text). With ``single_file`` the report
    is one file, ``report/report.csv``, in presentation order. ``options`` go to
    ``report.invoice_report`` (``fill``, ``strict_lookup``, ``drop_null_keys``).
    Returns the report with gid.
    """
    checkpoint_root(spark)
    records = _records_from(spark, invoice_files_in, invoice_files.INVOICES).unionByName(
        _records_from(spark, tier_files_in, invoice_files.TIERS)
    ).checkpoint(eager=True)
    invoices = invoice_files.typed_invoices(records.where(F.col("kind") == invoice_files.INVOICES))
    tiers = invoice_files.typed_tiers(records.where(F.col("kind") == invoice_files.TIERS))
    invoice_files.quarantined(records).write.parquet(f"{output}/quarantine")
    rows = report.invoice_report(invoices, tiers, levels, **options).checkpoint(eager=True)
    if single_file:
        csv_io.write_single_csv(rows, f"{output}/report", report.REPORT_COLUMNS, subtotals.presentation_order())
    else:
        csv_io.write_csv(rows.select(*report.REPORT_COLUMNS), f"{output}/report")
    return rows


def file_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full report built only from the delivered invoice and tier files."""
    landing = read_landing_files(spark, data_dir)
    return run_file_report(
        spark,
        landing.where(F.col("kind") == invoice_files.INVOICES),
        landing.where(F.col("kind") == invoice_files.TIERS),
        fresh_dir(spark, "file_report"),
    )


def csv_roundtrip_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six invoice-file columns written as CSV and read back by header name."""
    six = {c: INVOICE_COLUMNS[c] for c in INVOICE_FILE_COLUMNS}
    path = csv_io.write_csv(read_invoices(spark, data_dir).select(*six), fresh_dir(spark, "csv_roundtrip"))
    return csv_io.read_csv_typed(spark, path, six)
