"""Brute-force restatement of the delivered-file rules in plain Python.

Records come from Python's csv module; every check is written out directly
from the rules, independently of the Spark implementation under test.
"""

from __future__ import annotations

import csv
import io
import re
from decimal import Decimal

INT_RE = re.compile(r"[+-]?[0-9]+")
DEC_RE = re.compile(r"[+-]?(?:[0-9]+(?:\.[0-9]{1,2})?|\.[0-9]{1,2})")
SIX = ["invoice_id", "legal_entity", "counter_party", "rating", "status", "value"]


def records(content: str):
    """(record_no, header, fields) for numbered records; empty fields as None."""
    if content.startswith("\ufeff"):
        content = content[1:]
    rows = [r for r in csv.reader(io.StringIO(content, newline="")) if r != []]
    if not rows:
        return None, []
    header, out, n = rows[0], [], 0
    for r in rows[1:]:
        if r == header:
            continue
        n += 1
        out.append((n, header, [x if x != "" else None for x in r]))
    return header, out


def as_int(text, bits=64):
    if text is None:
        return None
    t = text.strip(" ")
    if not INT_RE.fullmatch(t):
        return None
    v = int(t)
    return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None


def as_decimal(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not DEC_RE.fullmatch(t):
        return None
    v = Decimal(t)
    return v if abs(v) < Decimal(10) ** 16 else None


def bind(header, fields, name):
    return fields[header.index(name)] if name in header else None


def invoice_reason(header, fields):
    if len(fields) != len(header):
        return "field_count"
    if as_int(bind(header, fields, "invoice_id")) is None:
        return "invoice_id"
    rating = bind(header, fields, "rating")
    if rating is not None and as_int(rating, 32) is None:
        return "rating"
    value = bind(header, fields, "value")
    if value is not None and as_decimal(value) is None:
        return "value"
    return None


def tier_reason(header, fields):
    if len(fields) != len(header):
        return "field_count"
    if bind(header, fields, "counter_party") is None:
        return "counter_party"
    tier = bind(header, fields, "tier")
    if tier is not None and as_int(tier, 32) is None:
        return "tier"
    return None
