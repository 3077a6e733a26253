"""Subtotal levels over (legal entity, counterparty, tier), labelled with 'Total'.

A level is the set of keys kept; the others are rolled up. Levels are named
by ``gid``, the bitmask of rolled-up keys (entity 4, counterparty 2, tier 1),
which is Spark's ``grouping_id()`` over the three keys. The gid keeps a real
key spelled 'Total', or a null key, apart from a rolled-up one.

All chosen levels come out of a single ``groupingSets`` aggregation: Spark
expands each input row once per level, aggregates partially, shuffles once on
(keys, gid) and finishes. The input is normally the per-pair summary rather
than raw invoices, so the expansion multiplies summary rows, not invoices.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.operators.measures import STATUS_MEASURES, reaggregate_columns

ENTITY, COUNTERPARTY, TIER = "legal_entity", "counter_party", "tier"
REPORT_KEYS = (ENTITY, COUNTERPARTY, TIER)
TOTAL_LABEL = "Total"

# Named level lists, as gids.
PRESETS: Mapping[str, tuple[int, ...]] = {
    # every level the report shows: detail, (E,C), (E,T), (E), (C), (T), grand total
    "all": (0, 1, 2, 3, 5, 6, 7),
    # the requested report: detail, entity, counterparty, tier and pair totals
    "requested": (0, 1, 3, 5, 6),
    # subtotals without the grand total
    "subtotals": (0, 1, 2, 3, 5, 6),
    # the levels that keep tier in view, with the grand total
    "by_tier": (0, 1, 2, 3, 6, 7),
    # all eight subsets, including (C,T)
    "cube": (0, 1, 2, 3, 4, 5, 6, 7),
}

# Presentation order of the level blocks: detail, then entity, counterparty
# and tier totals, then the pairs, then the grand total; (C,T) last of all.
BLOCK_ORDER = (0, 3, 5, 6, 1, 2, 7, 4)


def resolve_levels(levels: str | Iterable[int]) -> tuple[int, ...]:
    """A preset name or gids, deduplicated in first-seen order."""
    gids = PRESETS[levels] if isinstance(levels, str) else tuple(levels)
    seen: list[int] = []
    for gid in gids:
        if not 0 <= gid < 8:
            raise ValueError(f"level gid {gid} is outside 0..7")
        if gid not in seen:
            seen.append(gid)
    return tuple(seen)


def kept_keys(gid: int, keys: Sequence[str] = REPORT_KEYS) -> list[str]:
    """Keys kept at level ``gid`` (bit set = rolled up; first key is the high bit)."""
    n = len(keys)
    return [k for i, k in enumerate(keys) if not (gid >> (n - 1 - i)) & 1]


def subtotals(
    summary: DataFrame,
    levels: str | Iterable[int] = "all",
    keys: Sequence[str] = REPORT_KEYS,
    statuses: Mapping[str, str] = STATUS_MEASURES,
    label: str = TOTAL_LABEL,
    by: Sequence[str] = (),
    aggregates: Sequence[Column] | None = None,
) -> DataFrame:
    """Re-aggregate ``summary`` at each level, with gid and labelled keys.

    ``summary`` holds the report measures per finest key combination. Key
    columns come out as text: rolled-up keys read ``label``, kept keys their
    value (null stays null). Columns in ``by`` (a reporting period, say) are
    kept at every level, so each of their values gets a report of its own.
    ``aggregates`` replaces the default re-aggregation (maximum of maxima,
    sum of sums), e.g. to aggregate raw invoice rows directly.
    """
    gids = resolve_levels(levels)
    n = len(keys)
    sets = [[*by, *kept_keys(g, keys)] for g in gids]
    grouped = summary.groupingSets(sets, *by, *keys).agg(
        # ``by`` columns lead and are never rolled up, so their bits are 0
        # and the id over all grouping columns equals the mask of ``keys``
        *(aggregates if aggregates is not None else reaggregate_columns(statuses)), F.grouping_id().alias("gid")
    )
    labelled = [
        F.when((F.col("gid").bitwiseAND(1 << (n - 1 - i))) != 0, F.lit(label))
        .otherwise(F.col(k).cast(T.StringType()))
        .alias(k)
        for i, k in enumerate(keys)
    ]
    measures = [F.col(c) for c in grouped.columns if c not in (*by, *keys, "gid")]
    return grouped.select(*by, F.col("gid").cast("bigint").alias("gid"), *labelled, *measures)


def block_rank(gid_col: str = "gid") -> F.Column:
    """Position of a row's level block in the presentation order."""
    rank = F.lit(len(BLOCK_ORDER))
    for position, gid in reversed(list(enumerate(BLOCK_ORDER))):
        rank = F.when(F.col(gid_col) == gid, F.lit(position)).otherwise(rank)
    return rank


def presentation_order(keys: Sequence[str] = REPORT_KEYS, numeric_keys: Sequence[str] = (TIER,)) -> list[F.Column]:
    """Sort expressions for report order: block, then each key ascending with
    nulls first; text compares by code point, ``numeric_keys`` as numbers."""
    order = [block_rank().asc()]
    for k in keys:
        if k in numeric_keys:
            order.append(F.col(k).try_cast("decimal(38,0)").asc_nulls_first())
        order.append(F.col(k).asc_nulls_first())
    return order
