import csv
import io
from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from ledgerloom.plans import landing_jobs
from ledgerloom.sources import landing
from tests import landing_reference as ref
from tests.oracle import norm


def files(data_dir, kind=None):
    sql = f"SELECT file_name, kind, content FROM '{data_dir}/landing_files.parquet'"
    return [r for r in duckdb.sql(sql).fetchall() if kind is None or r[1] == kind]


def rows(df, cols=None):
    cols = cols or df.columns
    return Counter(tuple(norm(r[c]) for c in cols) for r in df.collect())


@pytest.fixture(params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def test_split_text_handles_quotes_line_ends_and_bom():
    # made-up file text: BOM, CRLF, quoted line break, blank line, repeated header, open quote
    text = '\ufeffa,b\r\n"x, ""y""\nz",2\n\n,\na,b\n"open'
    got = list(landing.number_records(text))
    assert [(n, f) for n, _, f, _ in got] == [(1, ['x, "y"\nz', "2"]), (2, [None, None]), (3, ["open"])]
    assert got[0][3] == '"x, ""y""\nz",2'


def test_raw_records_bind_by_header_name(spark, data_dir):
    got = landing_jobs.raw_invoice_records(spark, data_dir)
    want = Counter()
    for name, _, content in files(data_dir, "invoices"):
        header, recs = ref.records(content)
        for n, h, f in recs:
            if len(f) == len(h):
                want[(name, n, *[ref.bind(h, f, c) for c in ref.SIX])] += 1
    assert rows(got, ["file_name", "record_no", *ref.SIX]) == want


def test_typed_scan_and_quarantine_partition_the_records(spark, data_dir):
    typed = landing_jobs.typed_invoice_scan(spark, data_dir)
    quarantine = landing_jobs.invoice_quarantine(spark, data_dir)
    want_typed, want_q = Counter(), Counter()
    for name, _, content in files(data_dir, "invoices"):
        _, recs = ref.records(content)
        for n, h, f in recs:
            reason = ref.invoice_reason(h, f)
            if reason:
                want_q[(name, n, reason, len(f))] += 1
                continue
            v = {c: ref.bind(h, f, c) for c in ref.SIX}
            want_typed[
                (name, n, ref.as_int(v["invoice_id"]), v["legal_entity"], v["counter_party"],
                 ref.as_int(v["rating"], 32), v["status"], norm(ref.as_decimal(v["value"])))
            ] += 1
    assert rows(typed, ["file_name", "record_no", *ref.SIX]) == want_typed
    assert rows(quarantine, ["file_name", "record_no", "reason", "field_count"]) == want_q


def test_coerce_integers(spark, data_dir):
    got = landing_jobs.coerce_integers(spark, data_dir)
    want = Counter()
    for name, _, content in files(data_dir, "invoices"):
        _, recs = ref.records(content)
        for n, h, f in recs:
            if len(f) != len(h):
                continue
            out = [name, n]
            for c in ("invoice_id", "counter_party", "rating", "value"):
                t = ref.bind(h, f, c)
                out += [t, ref.as_int(t)]
            want[tuple(out)] += 1
    assert rows(got) == want


def test_conform_columns(spark, data_dir):
    got = landing_jobs.conform_columns(spark, data_dir)
    want = Counter()
    for name, _, content in files(data_dir, "invoices"):
        _, recs = ref.records(content)
        for n, h, f in recs:
            if len(f) != len(h):
                continue
            vals = [ref.bind(h, f, c) if c in h else "" for c in ref.SIX]
            dropped = tuple(x for x in h if x not in ref.SIX)
            want[(name, n, *vals, dropped)] += 1
    assert rows(got) == want


def test_tier_files(spark, data_dir):
    got = landing_jobs.load_tier_files(spark, data_dir)
    want = Counter()
    for name, _, content in files(data_dir, "tiers"):
        _, recs = ref.records(content)
        for n, h, f in recs:
            if ref.tier_reason(h, f) is None:
                want[(name, n, ref.bind(h, f, "counter_party"), ref.as_int(ref.bind(h, f, "tier"), 32))] += 1
    assert rows(got, ["file_name", "record_no", "counter_party", "tier"]) == want


def test_landing_file_audit(spark, data_dir):
    got = landing_jobs.landing_file_audit(spark, data_dir)
    loaded = {
        r[0] for r in duckdb.sql(
            f"SELECT DISTINCT source_file FROM '{data_dir}/invoices.parquet' WHERE source_file IS NOT NULL"
        ).fetchall()
    }
    want = Counter()
    for name, kind, content in files(data_dir):
        header, recs = ref.records(content)
        check = ref.invoice_reason if kind == "invoices" else ref.tier_reason
        rejected = sum(1 for _, h, f in recs if check(h, f))
        want[(name, kind, tuple(header or ()), len(recs), rejected, name in loaded)] += 1
    assert rows(got) == want


def test_parse_numbers_grammar(spark):
    df = spark.createDataFrame(
        [(" 12 ",), ("+7",), ("07",), ("7.5",), ("1,234.00",), ("abc",), ("١٢",), (".5",), ("12.",), ("99999999999999999.00",)],
        "t string",
    )
    from pyspark.sql import functions as F

    out = df.select(landing.parse_integer(F.col("t")).alias("i"), landing.parse_decimal(F.col("t")).alias("d")).collect()
    assert [r["i"] for r in out] == [12, 7, 7, None, None, None, None, None, None, None]
    assert [r["d"] for r in out] == [
        Decimal("12.00"), Decimal("7.00"), Decimal("7.00"), Decimal("7.50"), None, None, None, Decimal("0.50"), None, None,
    ]


def test_numbers_followed_by_a_line_break_are_not_numbers(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([("7\n",), ("7\r\n",), ("\n7",), ("7.5\n",)], "t string")
    out = df.select(landing.parse_integer(F.col("t")), landing.parse_decimal(F.col("t"))).collect()
    assert {tuple(r) for r in out} == {(None, None)}


def test_tier_file_conflicts_are_written(spark, data_dir):
    from ledgerloom.plans.landing_jobs import tier_conflicts_in_files

    accepted = landing_jobs.load_tier_files(spark, data_dir)
    got = {r["counter_party"]: list(r["tiers"]) for r in tier_conflicts_in_files(accepted).collect()}
    per_cp = {}
    for name, _, content in files(data_dir, "tiers"):
        _, recs = ref.records(content)
        for n, h, f in recs:
            if ref.tier_reason(h, f) is None:
                tier = ref.as_int(ref.bind(h, f, "tier"), 32)
                if tier is not None:
                    per_cp.setdefault(ref.bind(h, f, "counter_party"), set()).add(tier)
    assert got == {cp: sorted(ts) for cp, ts in per_cp.items() if len(ts) >= 2}


def test_export_reads_back_in_its_dialect(spark, data_dir):
    columns = ["value", "status", "comment", "counter_party", "rating"]
    lines = landing_jobs.export_csv_dialect(spark, data_dir, columns, separator="|", quote="'", missing="it's n/a").collect()
    got = {(r.file_name, r.record_no): next(csv.reader(io.StringIO(r.line, newline=""), delimiter="|", quotechar="'")) for r in lines}
    want = {}
    for name, _, content in files(data_dir, "invoices"):
        _, recs = ref.records(content)
        for n, h, f in recs:
            if len(h) == len(f):
                want[name, n] = [(ref.bind(h, f, c) or "") if c in h else "it's n/a" for c in columns]
    assert got == want


def test_export_refuses_columns_it_would_drop(spark, data_dir):
    with pytest.raises(ValueError, match="comment"):
        landing_jobs.export_csv_dialect(spark, data_dir, discard_extras=False)
