"""Inferred column types against a plain restatement of the rules."""

import re
from collections import defaultdict
from decimal import Decimal

import pytest

from ledgerloom.plans import landing_jobs
from ledgerloom.sources.landing import number_records
from ledgerloom.sources.tables import read_landing_files


def plain_type(fields):
    texts = [f.strip(" ") for f in fields]
    integer = [re.fullmatch(r"[+-]?[0-9]+", t) and -(2**63) <= int(t) < 2**63 for t in texts]
    number = [re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", t) and len(re.findall("[0-9]", t)) <= 38 for t in texts]
    if not texts:
        return "text"
    return "integer" if all(integer) else "decimal" if all(a or b for a, b in zip(integer, number, strict=True)) else "text"


@pytest.mark.parametrize("name", ["sf_dir", "odd_dir"])
def test_types_of_delivered_files(spark, request, name):
    data_dir = request.getfixturevalue(name)
    want = []
    for file in read_landing_files(spark, data_dir).collect():
        cells, header = defaultdict(list), []
        for _, header, fields, _ in number_records(file["content"], keep_header=True):
            if _ is not None and len(fields) == len(header) and fields != header:
                for at, field in enumerate(fields):
                    cells[at] += [field] if field else []
        want += [(file["file_name"], at + 1, title, len(cells[at]), plain_type(cells[at])) for at, title in enumerate(header)]
    got = [tuple(r) for r in landing_jobs.infer_column_types(spark, data_dir).collect()]
    assert sorted(got) == sorted(want)
    assert {r[4] for r in got} >= {"integer", "text"}
