"""The subtotal report computed row by row in plain Python, for comparison."""

from __future__ import annotations

from decimal import Decimal

KEYS = ("legal_entity", "counter_party", "tier")


def lowest_tiers(tiers):
    out = {}
    for cp, tier in tiers:
        if tier is not None and (cp not in out or out[cp] is None or tier < out[cp]):
            out[cp] = tier
        else:
            out.setdefault(cp, None)
    return out


def report(invoices, tiers, gids=(0, 1, 2, 3, 5, 6, 7), fill=True):
    """invoices: (invoice_id, entity, counterparty, rating, status, value) tuples."""
    lookup = lowest_tiers(tiers)
    groups = {}
    for _, e, c, rating, status, value in invoices:
        t = lookup.get(c) if c is not None else None
        t = None if t is None else str(t)
        for gid in gids:
            key = tuple("Total" if (gid >> (2 - i)) & 1 else k for i, k in enumerate((e, c, t)))
            g = groups.setdefault((gid, *key), [None, None, None])
            if rating is not None:
                g[0] = rating if g[0] is None else max(g[0], rating)
            for slot, wanted in ((1, "ARAP"), (2, "ACCR")):
                if status == wanted and value is not None:
                    g[slot] = Decimal(value) if g[slot] is None else g[slot] + Decimal(value)
    out = []
    for key, (m, a, b) in groups.items():
        if fill:
            a = Decimal(0) if a is None else a
            b = Decimal(0) if b is None else b
        out.append((*key, m, a, b))
    return out
