from collections import Counter
from decimal import Decimal

import pytest

from ledgerloom.operators.subtotals import PRESETS
from ledgerloom.plans import report
from ledgerloom.sources import tables
from tests import oracle, sample

COLS = ["gid", "legal_entity", "counter_party", "tier", "max_rating_by_counterparty", "sum_value_arap", "sum_value_accr"]


def rows(df):
    return Counter(tuple(oracle.norm(v) for v in r) for r in df.select(*COLS).collect())


def test_sample_report_matches_golden_rows(spark):
    got = report.invoice_report(sample.invoices_df(spark), sample.tiers_df(spark))
    want = Counter(tuple(oracle.norm(v) for v in r) for r in sample.expected_rows())
    assert rows(got) == want
    assert got.count() == 40


@pytest.mark.parametrize("preset", ["requested", "subtotals", "by_tier", "all"])
def test_presets_are_subsets_of_the_full_report(spark, preset):
    got = report.invoice_report(sample.invoices_df(spark), sample.tiers_df(spark), levels=preset)
    want = Counter(
        tuple(oracle.norm(v) for v in r) for r in sample.expected_rows() if r[0] in PRESETS[preset]
    )
    assert rows(got) == want


def test_cube_adds_the_counterparty_tier_level(spark):
    got = report.invoice_report(sample.invoices_df(spark), sample.tiers_df(spark), levels="cube")
    assert got.count() == 46
    by_gid = {(r["counter_party"]): r for r in got.where("gid = 4").collect()}
    for r in got.where("gid = 5").collect():
        c = by_gid[r["counter_party"]]
        assert (c[4], c[5], c[6]) == (r[4], r[5], r[6])


def test_moving_a_counterparty_to_another_tier_changes_tier_totals(spark):
    tiers = [(c, 3 if c == "C4" else t) for c, t in sample.SAMPLE_TIERS]
    got = report.invoice_report(sample.invoices_df(spark), sample.tiers_df(spark, tiers))
    assert got.count() == 38
    t3 = got.where("gid = 6 and tier = '3'").first()
    assert (t3[4], t3[5], t3[6]) == (6, Decimal("45.00"), Decimal("297.00"))


def test_untiered_counterparty_lands_in_a_null_tier(spark):
    tiers = [(c, t) for c, t in sample.SAMPLE_TIERS if c != "C3"]
    got = report.invoice_report(sample.invoices_df(spark), sample.tiers_df(spark, tiers))
    null_tier = got.where("gid = 6 and tier is null").first()
    assert (null_tier[4], null_tier[5], null_tier[6]) == (6, Decimal("5.00"), Decimal("197.00"))
    grand = got.where("gid = 7").first()
    assert (grand[5], grand[6]) == (Decimal("1250.00"), Decimal("512.00"))


def test_entity_named_total_stays_apart(spark):
    inv = [(r[0], "Total" if r[1] == "L1" else r[1], *r[2:]) for r in sample.SAMPLE_INVOICES]
    got = report.invoice_report(sample.invoices_df(spark, inv), sample.tiers_df(spark))
    assert got.count() == 40
    assert got.where("gid = 3 and legal_entity = 'Total'").count() == 1


def test_no_zero_fill_keeps_null_sums(spark):
    got = report.invoice_report(sample.invoices_df(spark), sample.tiers_df(spark), fill=False)
    r = got.where("gid = 0 and legal_entity = 'L1' and counter_party = 'C1'").first()
    assert r["sum_value_accr"] is None and r["sum_value_arap"] == Decimal("40.00")


def test_empty_invoices_give_no_rows(spark):
    got = report.invoice_report(sample.invoices_df(spark, []), sample.tiers_df(spark))
    assert got.count() == 0


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_report_matches_reference_sql(spark, data_root, which):
    data_dir = f"{data_root}/{which}"
    got = report.invoice_report(tables.read_invoices(spark, data_dir), tables.read_tiers(spark, data_dir))
    oracle.assert_same(got, oracle.duck(data_dir), report.INVOICE_REPORT_SQL, COLS)
