import os
import tempfile
from collections import Counter

import pytest

from ledgerloom import cli
from ledgerloom.functions.csv_text import csv_header, csv_line
from ledgerloom.operators.columns import conform_to, promote_integer_columns
from tests import sample
from decimal import Decimal


def test_conform_to_fills_absent_and_drops_extras(spark):
    df = spark.createDataFrame([("1", "L1", "x")], "invoice_id string, legal_entity string, comment string")
    out = conform_to(df, ["invoice_id", "legal_entity", "rating"])
    assert out.columns == ["invoice_id", "legal_entity", "rating"]
    assert out.first()["rating"] == ""
    with pytest.raises(ValueError):
        conform_to(df, ["invoice_id"], discard_extras=False)


def test_promote_integer_columns_only_when_every_value_parses(spark):
    df = spark.createDataFrame(
        [("1", "07", "C1", None), (" 2", "7", "C2", None), ("-3", None, "3", None)],
        "a string, b string, c string, d string",
    )
    out = promote_integer_columns(df)
    assert dict(out.dtypes) == {"a": "bigint", "b": "bigint", "c": "string", "d": "bigint"}
    assert [r["b"] for r in out.collect()] == [7, 7, None]


def test_cli_writes_report_from_csv_folders(spark):
    base = tempfile.mkdtemp(prefix="ledgerloom-cli-")
    os.makedirs(f"{base}/inv")
    os.makedirs(f"{base}/tiers")
    with open(f"{base}/inv/a.csv", "w", newline="") as fh:
        fh.write("invoice_id,legal_entity,counter_party,rating,status,value\r\n")
        for r in sample.SAMPLE_INVOICES:
            fh.write(",".join(str(x) for x in r) + "\r\n")
        # a deliberately broken record, made up for the test
        fh.write("19,L1,C1,abc,ARAP,5\r\n")
    with open(f"{base}/tiers/t.csv", "w") as fh:
        fh.write("tier,counter_party\n" + "".join(f"{t},{c}\n" for c, t in sample.SAMPLE_TIERS))
    cli.main(["--invoices", f"{base}/inv", "--tiers", f"{base}/tiers", "--output", f"{base}/out"])
    back = spark.read.option("header", "true").csv(f"{base}/out/report")
    want = Counter((e, c, t, m, Decimal(a), Decimal(b)) for _, e, c, t, m, a, b in sample.expected_rows())
    got = Counter((r[0], r[1], r[2], int(r[3]), Decimal(r[4]), Decimal(r[5])) for r in back.collect())
    assert got == want
    quarantine = spark.read.parquet(f"{base}/out/quarantine").collect()
    assert [(q["record_no"], q["reason"]) for q in quarantine] == [(19, "rating")]


def test_cli_writes_one_ordered_file(spark):
    base = tempfile.mkdtemp(prefix="ledgerloom-cli-")
    os.makedirs(f"{base}/inv")
    os.makedirs(f"{base}/tiers")
    with open(f"{base}/inv/a.csv", "w") as fh:
        fh.write("invoice_id,legal_entity,counter_party,rating,status,value\n1,L1,C1,2,ARAP,10\n")
    with open(f"{base}/tiers/t.csv", "w") as fh:
        fh.write("counter_party,tier\nC1,1\n")
    cli.main(["--invoices", f"{base}/inv", "--tiers", f"{base}/tiers", "--output", f"{base}/out", "--levels", "0,7", "--single-file"])
    with open(f"{base}/out/report/report.csv") as fh:
        assert fh.read().splitlines()[1:] == ["L1,C1,1,2,10.00,0.00", "Total,Total,Total,2,10.00,0.00"]


def test_csv_line_with_another_separator_and_missing_value(spark):
    df = spark.createDataFrame([("a;b", "c,d", None, "")], "w string, x string, y string, z string")
    assert df.select(csv_line(df.columns, separator=";", missing="NA")).first()[0] == '"a;b";c,d;NA;'
    assert df.select(csv_line(df.columns)).first()[0] == 'a;b,"c,d",,'
    assert csv_header(["a;b", "c,d"], separator=";") == '"a;b";c,d'


def test_cli_strict_lookup_refuses_a_missing_tier(spark):
    base = tempfile.mkdtemp(prefix="ledgerloom-cli-")
    os.makedirs(f"{base}/inv")
    os.makedirs(f"{base}/tiers")
    with open(f"{base}/inv/a.csv", "w") as fh:
        fh.write("invoice_id,legal_entity,counter_party,rating,status,value\n1,L1,C1,1,ARAP,10\n2,L1,C9,1,ARAP,5\n")
    with open(f"{base}/tiers/t.csv", "w") as fh:
        fh.write("counter_party,tier\nC1,1\n")
    with pytest.raises(Exception, match="counterparty 'C9' has no tier"):
        cli.main(["--invoices", f"{base}/inv", "--tiers", f"{base}/tiers", "--output", f"{base}/out", "--strict-lookup"])


def test_cli_levels_accept_presets_and_ids():
    assert cli._levels("by_tier") == "by_tier"
    assert cli._levels("0,3,3,7") == (0, 3, 7)
    with pytest.raises(Exception):
        cli._levels("9")
