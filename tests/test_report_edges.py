"""One change to the 18-invoice sample per case, with the expected effect."""

from decimal import Decimal

import pytest

from ledgerloom.operators import subtotals
from ledgerloom.plans import report
from tests import sample


def run(spark, invoices=sample.SAMPLE_INVOICES, tiers=sample.SAMPLE_TIERS, **kw):
    return report.invoice_report(sample.invoices_df(spark, invoices), sample.tiers_df(spark, tiers), **kw)


def measures(df, cond):
    r = df.where(cond).collect()
    assert len(r) == 1, r
    return (r[0]["max_rating_by_counterparty"], r[0]["sum_value_arap"], r[0]["sum_value_accr"])


def changed(index, **fields):
    rows = [list(r) for r in sample.SAMPLE_INVOICES]
    names = ["invoice_id", "legal_entity", "counter_party", "rating", "status", "value"]
    for k, v in fields.items():
        rows[index][names.index(k)] = v
    return [tuple(r) for r in rows]


def test_conflicting_tier_uses_lowest_or_fails_when_strict(spark):
    tiers = sample.SAMPLE_TIERS + [("C1", 2)]
    assert run(spark, tiers=tiers).count() == 40
    with pytest.raises(Exception, match="counterparty 'C1' has conflicting tiers"):
        run(spark, tiers=tiers, strict_lookup=True).collect()


def test_missing_tier_fails_when_strict(spark):
    with pytest.raises(Exception, match="counterparty 'C3' has no tier"):
        run(spark, tiers=[t for t in sample.SAMPLE_TIERS if t[0] != "C3"], strict_lookup=True).collect()


def test_repeated_and_unused_tier_rows_change_nothing(spark):
    got = run(spark, tiers=sample.SAMPLE_TIERS + [("C1", 1), ("C7", 7)])
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, run(spark).collect()))


def test_null_entity_is_its_own_group_and_can_be_dropped(spark):
    inv = changed(15, legal_entity=None)
    got = run(spark, inv)
    assert measures(got, "gid = 3 and legal_entity is null") == (6, Decimal("5.00"), Decimal("0.00"))
    dropped = run(spark, inv, drop_null_keys=True)
    assert measures(dropped, "gid = 7")[1] == Decimal("1245.00")


def test_fractional_and_null_values(spark):
    got = run(spark, changed(0, value=Decimal("10.25")))
    assert measures(got, "gid = 0 and legal_entity = 'L1' and counter_party = 'C1'")[1] == Decimal("40.25")
    got = run(spark, changed(0, value=None))
    assert measures(got, "gid = 0 and legal_entity = 'L1' and counter_party = 'C1'")[1] == Decimal("30.00")


def test_numeric_looking_codes_stay_text(spark):
    inv = [(i, e, {"C1": "007", "C2": "7"}.get(c, c), r, s, v) for i, e, c, r, s, v in sample.SAMPLE_INVOICES]
    tiers = [({"C1": "007", "C2": "7"}.get(c, c), t) for c, t in sample.SAMPLE_TIERS]
    got = run(spark, inv, tiers)
    assert got.where("gid = 5 and counter_party in ('007', '7')").count() == 2


def test_null_rating_and_other_status_spelling(spark):
    got = run(spark, changed(13, rating=None))
    assert measures(got, "gid = 0 and legal_entity = 'L2' and counter_party = 'C3'")[0] is None
    got = run(spark, changed(15, status="arap"))
    assert measures(got, "gid = 0 and legal_entity = 'L1' and counter_party = 'C3'") == (6, Decimal("0.00"), Decimal("0.00"))


def test_repeated_invoice_counts_twice(spark):
    got = run(spark, sample.SAMPLE_INVOICES + [sample.SAMPLE_INVOICES[0]])
    assert measures(got, "gid = 0 and legal_entity = 'L1' and counter_party = 'C1'")[1] == Decimal("50.00")


def test_tier_ten_sorts_after_tier_five(spark):
    tiers = [(c, 10 if c == "C6" else t) for c, t in sample.SAMPLE_TIERS]
    ordered = report.order_report(run(spark, tiers=tiers)).where("gid = 6").collect()
    assert [r["tier"] for r in ordered] == ["1", "2", "3", "4", "5", "10"]


def test_presentation_order_of_blocks(spark):
    ordered = report.order_report(run(spark)).collect()
    gids = []
    for r in ordered:
        if not gids or gids[-1] != r["gid"]:
            gids.append(r["gid"])
    assert gids == [0, 3, 5, 6, 1, 2, 7]
    assert tuple(ordered[0])[1:4] == ("L1", "C1", "1")


def test_repeated_level_is_computed_once(spark):
    assert subtotals.resolve_levels([0, 3, 3, 7]) == (0, 3, 7)
    assert run(spark, levels=[0, 3, 3, 7]).count() == 12


def test_report_plan_scans_once_expands_once_and_stays_in_the_jvm(spark, tmp_path, capsys):
    src = str(tmp_path / "inv")
    sample.invoices_df(spark).write.parquet(src)
    inv = spark.read.parquet(src)
    capsys.readouterr()
    report.invoice_report(inv, sample.tiers_df(spark)).explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan parquet") == 1
    assert plan.count("Expand") == 1
    assert "Python" not in plan
    # every aggregation is split into a map-side partial step and a final step
    assert plan.count("partial_max") == 2 and plan.count("partial_sum") == 4


def test_empty_report_writes_a_header_only_csv(spark, tmp_path):
    import glob

    from ledgerloom.sources import csv_io

    empty = run(spark, [])
    path = str(tmp_path / "out")
    csv_io.write_csv(empty.select(*report.REPORT_COLUMNS), path)
    lines = [ln for f in glob.glob(f"{path}/part-*.csv") for ln in open(f).read().splitlines()]
    assert lines == [",".join(report.REPORT_COLUMNS)]


def test_typed_csv_read_refuses_text_in_a_number_column(spark, tmp_path):
    from ledgerloom.sources import csv_io

    path = tmp_path / "inv"
    path.mkdir()
    # a made-up file whose value field holds text
    (path / "a.csv").write_text("value,invoice_id\nabc,1\n")
    old = spark.conf.get("spark.sql.ansi.enabled")
    try:
        for ansi in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", ansi)
            with pytest.raises(Exception, match="value"):
                csv_io.read_csv_typed(spark, str(path), {"invoice_id": "bigint", "value": "decimal(18,2)"}).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)
