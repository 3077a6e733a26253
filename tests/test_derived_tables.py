"""Tables derived from the invoice store: stopped runs, ties over several refreshes, files delivered twice."""

import datetime as dt
import os
from collections import Counter

import pytest

from ledgerloom.plans import landing_jobs, report, report_jobs
from ledgerloom.session import fresh_dir
from ledgerloom.sources.store import publish
from ledgerloom.sources.tables import read_invoices, read_landing_files, read_tiers
from tests.oracle import norm


def rows(df, cols=None):
    cols = cols or df.columns
    return Counter(tuple(norm(r[c]) for c in cols) for r in df.collect())


@pytest.fixture
def tables(spark, data_root):
    """A fresh store with its report, and the files waiting to be loaded."""
    data_dir = f"{data_root}/sf0.001"
    root = fresh_dir(spark, "test_derived")
    store = landing_jobs.InvoiceStore(spark, f"{root}/invoices", read_invoices(spark, data_dir))
    stored = landing_jobs.StoredReport(spark, root, store, read_tiers(spark, data_dir))
    return root, store, stored, read_landing_files(spark, data_dir)


def recomputed(store, stored):
    want = report.invoice_report(store.read(), stored.tiers)
    return rows(want.select(*stored.read().columns))


def test_report_takes_in_a_load_after_which_the_run_stopped(tables):
    _, store, stored, landing = tables
    before = rows(stored.read())
    assert store.load(landing) is not None  # the run stops here
    stored.refresh(landing)
    assert rows(stored.read()) == recomputed(store, stored) != before


def test_report_catches_up_when_only_its_summary_was_updated(tables, monkeypatch):
    _, store, stored, landing = tables
    stored.read()

    def stop(*args, **options):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(stored.report, "write", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            stored.refresh(landing)
    stored.refresh(landing)
    assert rows(stored.read()) == recomputed(store, stored)


def test_a_file_named_twice_in_one_delivery_loads_once(tables):
    _, store, _, landing = tables
    held = store.read().count()
    once = landing_jobs.new_invoice_rows(landing_jobs.invoice_files.file_records(store.new_files(landing))).count()
    store.load(landing.unionByName(landing))
    assert store.read().count() == held + once


def test_ties_go_to_the_greater_file_name_over_two_refreshes(spark, tables):
    root, store, _, landing = tables
    current = landing_jobs.CurrentInvoices(spark, root, store)
    arrived = dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)

    def delivery(name, value):
        text = f"invoice_id,legal_entity,counter_party,rating,status,value\n987654321,L1,C1,1,ARAP,{value}\n"
        columns = "file_name string, kind string, received_at timestamp, content string"
        return spark.createDataFrame([(name, "invoices", arrived, text)], columns)

    for name, value in (("m.csv", 1), ("a.csv", 2), ("z.csv", 3), ("b.csv", 4)):
        current.refresh(delivery(name, value))
    (row,) = current.read().where("invoice_id = 987654321").collect()
    assert (row["source_file"], row["value"]) == ("z.csv", 3)


def test_publishing_refuses_a_name_that_is_taken(spark):
    root = fresh_dir(spark, "test_publish")
    for name, count in (("first", 3), ("second", 5)):
        spark.range(count).write.parquet(f"{root}/{name}")
    publish(spark, f"{root}/first", f"{root}/table")
    with pytest.raises(FileExistsError):
        publish(spark, f"{root}/second", f"{root}/table")
    assert spark.read.parquet(f"{root}/table").count() == 3
    assert spark.read.parquet(f"{root}/second").count() == 5


def test_monthly_report_writes_few_files_a_month(spark, data_root):
    months = report_jobs.monthly_report(spark, f"{data_root}/sf0.01")
    files = months.inputFiles()
    folders = {os.path.dirname(path) for path in files}
    assert len(folders) > 12 and len(files) == len(folders)
