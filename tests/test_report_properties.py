"""Property tests: the report equals a brute-force computation on random
small tables with nulls, repeated rows, odd statuses and a key named Total."""

from collections import Counter
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerloom.plans import report
from tests import brute_report
from tests.oracle import norm
from tests.sample import INVOICE_SCHEMA, TIER_SCHEMA

entities = st.sampled_from(["L1", "L2", "Total", " L1", None])
counterparties = st.sampled_from(["C1", "C2", "07", "7", "a,b", None])
statuses = st.sampled_from(["ARAP", "ACCR", "arap", "PEND", " ARAP", None])
values = st.one_of(st.none(), st.decimals(min_value=-1000, max_value=1000, places=2, allow_nan=False))
invoice = st.tuples(st.integers(1, 5), entities, counterparties, st.one_of(st.none(), st.integers(1, 10)), statuses, values)
tier_row = st.tuples(st.sampled_from(["C1", "C2", "07", "C9"]), st.one_of(st.none(), st.integers(1, 12)))


def as_counter(rows):
    return Counter(tuple(norm(v) for v in r) for r in rows)


@settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(invoice, max_size=30), st.lists(tier_row, max_size=8), st.booleans())
def test_report_equals_brute_force(spark, invoices, tiers, fill):
    inv = spark.createDataFrame(invoices, INVOICE_SCHEMA)
    tdf = spark.createDataFrame(tiers, TIER_SCHEMA)
    got = report.invoice_report(inv, tdf, fill=fill).collect()
    assert as_counter(got) == as_counter(brute_report.report(invoices, tiers, fill=fill))
    keys = [(r["gid"], r["legal_entity"], r["counter_party"], r["tier"]) for r in got]
    assert len(keys) == len(set(keys))


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(invoice, min_size=1, max_size=30), st.lists(tier_row, max_size=8))
def test_levels_reconcile_and_ignore_partitioning(spark, invoices, tiers):
    inv = spark.createDataFrame(invoices, INVOICE_SCHEMA)
    tdf = spark.createDataFrame(tiers, TIER_SCHEMA)
    base = report.invoice_report(inv, tdf).collect()
    shuffled = report.invoice_report(inv.repartition(5).orderBy("value"), tdf.repartition(3)).collect()
    assert as_counter(base) == as_counter(shuffled)
    grand = [r for r in base if r["gid"] == 7][0]
    for gid in (0, 1, 2, 3, 5, 6):
        level = [r for r in base if r["gid"] == gid]
        assert sum((r["sum_value_arap"] for r in level), Decimal(0)) == grand["sum_value_arap"]
        assert sum((r["sum_value_accr"] for r in level), Decimal(0)) == grand["sum_value_accr"]
        ratings = [r["max_rating_by_counterparty"] for r in level if r["max_rating_by_counterparty"] is not None]
        assert (max(ratings) if ratings else None) == grand["max_rating_by_counterparty"]


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    st.lists(invoice, max_size=25),
    st.lists(tier_row, max_size=6),
    st.lists(st.integers(0, 7), min_size=1, max_size=8),
)
def test_any_level_subset_equals_brute_force(spark, invoices, tiers, gids):
    inv = spark.createDataFrame(invoices, INVOICE_SCHEMA)
    tdf = spark.createDataFrame(tiers, TIER_SCHEMA)
    got = report.invoice_report(inv, tdf, levels=gids).collect()
    assert as_counter(got) == as_counter(brute_report.report(invoices, tiers, gids=tuple(dict.fromkeys(gids))))
