"""The invoice subtotal report, composed from the operators.

Plan shape (default lowest-tier lookup):

    scan invoices (entity, counterparty, rating, status, value)
      -> partial aggregate -> shuffle on (entity, counterparty) -> final aggregate
      -> left join with the per-counterparty lowest tier
      -> expand once per level -> partial aggregate
      -> shuffle on (keys, gid) -> final aggregate, labels, zero fill

Aggregating to one row per (entity, counterparty) before the lookup is exact
because the tier is a function of the counterparty, and the subtotals are
re-aggregated from that summary because maximum and sum compose. The invoice
table is therefore scanned once and its rows cross the network only as
partial aggregates.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators import lookup, measures, subtotals
from ledgerloom.operators.subtotals import COUNTERPARTY, ENTITY, REPORT_KEYS, TIER

REPORT_COLUMNS = (ENTITY, COUNTERPARTY, TIER, *measures.MEASURES)


def pair_summary(invoices: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Measures per (legal entity, counterparty), sums left null when empty."""
    return measures.summarize(invoices, (*by, ENTITY, COUNTERPARTY))


def report_from_summary(
    summary: DataFrame,
    tiers: DataFrame,
    levels: str | Iterable[int] = "all",
    fill: bool = True,
    value_type=None,
    label: str = subtotals.TOTAL_LABEL,
    by: Sequence[str] = (),
    strict_lookup: bool = False,
) -> DataFrame:
    """Subtotal rows from a per-pair summary and a tier lookup."""
    attach = lookup.attach_single_tier if strict_lookup else lookup.attach_lowest_tier
    enriched = attach(summary, tiers, summary=True)
    rows = subtotals.subtotals(enriched, levels, REPORT_KEYS, label=label, by=by)
    sums = list(measures.STATUS_MEASURES.values())
    value_type = value_type or summary.schema[sums[0]].dataType
    if fill:
        return measures.fill_zero(rows, sums, value_type)
    return measures.cast_totals(rows, sums, value_type)


def invoice_report(
    invoices: DataFrame,
    tiers: DataFrame,
    levels: str | Iterable[int] = "all",
    fill: bool = True,
    strict_lookup: bool = False,
    drop_null_keys: bool = False,
    label: str = subtotals.TOTAL_LABEL,
    by: Sequence[str] = (),
) -> DataFrame:
    """The subtotal report: gid, the three keys as text, and the three measures.

    ``levels`` is a preset name (``all``, ``requested``, ``subtotals``,
    ``by_tier``, ``cube``) or a list of gids. ``fill=False`` keeps a sum null
    when no row contributes to it. With ``strict_lookup``, reading the report fails
    before its first row if an invoice's counterparty has no tier or several.
    ``drop_null_keys`` leaves out rows lacking an entity or a counterparty.
    ``by`` names columns kept at every level, giving one report per value.
    """
    if drop_null_keys:
        invoices = invoices.where(F.col(ENTITY).isNotNull() & F.col(COUNTERPARTY).isNotNull())
    value_type = invoices.schema["value"].dataType
    return report_from_summary(pair_summary(invoices, by), tiers, levels, fill, value_type, label, by, strict_lookup)


def order_report(report: DataFrame) -> DataFrame:
    """Sort report rows into presentation order (blocks, then keys)."""
    return report.orderBy(*subtotals.presentation_order())


# Reference SQL ---------------------------------------------------------------
# Plain SQL statements of the report over raw rows (join first, then one
# GROUPING SETS aggregation), written independently of the plan above and
# used by the tests to check it. They run on DuckDB and Spark SQL alike.

def report_sql(
    gids=(0, 1, 2, 3, 5, 6, 7),
    invoices: str = "invoices",
    fill: bool = True,
    where: str = "TRUE",
    value_type: str = "DECIMAL(38,2)",
    extra_key: str | None = None,
    tier: str = "l.tier",
) -> str:
    """SQL of the report at levels ``gids`` over the relation ``invoices``;
    ``tier`` is the expression giving an invoice row ``i`` its tier (by
    default the lowest tier ``l.tier`` of the lookup)."""
    def total(status: str) -> str:
        s = f"sum(CASE WHEN status = '{status}' THEN value END)"
        return f"CAST(coalesce({s}, 0) AS {value_type})" if fill else f"CAST({s} AS {value_type})"

    key = f"{extra_key}, " if extra_key else ""
    names = ("legal_entity", "counter_party", "tier")
    sets = ", ".join(
        "(" + ", ".join([*([extra_key] if extra_key else []), *[k for i, k in enumerate(names) if not (g >> (2 - i)) & 1]]) + ")"
        for g in gids
    )
    return f"""
WITH lookup AS (
  SELECT counter_party, min(tier) AS tier FROM tiers GROUP BY counter_party
), rows AS (
  SELECT i.*, CAST({tier} AS VARCHAR) AS tier
  FROM (SELECT * FROM {invoices} WHERE {where}) i
  LEFT JOIN lookup l ON i.counter_party = l.counter_party
)
SELECT {key}CAST(GROUPING(legal_entity, counter_party, tier) AS BIGINT) AS gid,
       CASE WHEN GROUPING(legal_entity) = 1 THEN 'Total' ELSE legal_entity END AS legal_entity,
       CASE WHEN GROUPING(counter_party) = 1 THEN 'Total' ELSE counter_party END AS counter_party,
       CASE WHEN GROUPING(tier) = 1 THEN 'Total' ELSE tier END AS tier,
       max(rating) AS max_rating_by_counterparty,
       {total('ARAP')} AS sum_value_arap,
       {total('ACCR')} AS sum_value_accr
FROM rows
GROUP BY GROUPING SETS ({sets})
"""


INVOICE_REPORT_SQL = report_sql()
REQUESTED_REPORT_SQL = report_sql((0, 1, 3, 5, 6))
SUBTOTALS_REPORT_SQL = report_sql((0, 1, 2, 3, 5, 6))
BY_TIER_REPORT_SQL = report_sql((0, 1, 2, 3, 6, 7))
FULL_CUBE_REPORT_SQL = report_sql((0, 1, 2, 3, 4, 5, 6, 7))
DROP_NULL_KEYS_REPORT_SQL = report_sql(where="legal_entity IS NOT NULL AND counter_party IS NOT NULL")
NO_ZERO_FILL_REPORT_SQL = report_sql(fill=False)
AS_OF_RECEIVED_REPORT_SQL = report_sql(where="received_at < TIMESTAMPTZ '2026-07-01 00:00:00+00'")
MONTHLY_REPORT_SQL = report_sql(
    invoices="(SELECT *, CAST(date_trunc('month', issued_at AT TIME ZONE 'UTC') AS DATE) AS issue_month FROM invoices)",
    extra_key="issue_month",
)

# Block order of report_ordered: detail, entity, counterparty, tier, pairs, grand total.
ORDERED_REPORT_SQL = f"""
SELECT row_number() OVER (
         ORDER BY CASE gid WHEN 0 THEN 0 WHEN 3 THEN 1 WHEN 5 THEN 2 WHEN 6 THEN 3
                           WHEN 1 THEN 4 WHEN 2 THEN 5 WHEN 7 THEN 6 ELSE 7 END,
                  legal_entity NULLS FIRST, counter_party NULLS FIRST,
                  TRY_CAST(tier AS DECIMAL(38,0)) NULLS FIRST, tier NULLS FIRST) AS row_no,
       *
FROM ({INVOICE_REPORT_SQL}) r
"""

LEVEL_RECONCILIATION_SQL = f"""
WITH r AS ({INVOICE_REPORT_SQL}),
levels AS (
  SELECT gid, count(*) AS report_rows,
         CAST(sum(sum_value_arap) AS DECIMAL(38,2)) AS sum_arap,
         CAST(sum(sum_value_accr) AS DECIMAL(38,2)) AS sum_accr,
         max(max_rating_by_counterparty) AS max_rating
  FROM r GROUP BY gid
)
SELECT l.*, coalesce(l.sum_arap IS NOT DISTINCT FROM g.sum_arap
                 AND l.sum_accr IS NOT DISTINCT FROM g.sum_accr
                 AND l.max_rating IS NOT DISTINCT FROM g.max_rating, FALSE) AS reconciles
FROM levels l LEFT JOIN (SELECT * FROM levels WHERE gid = 7) g ON TRUE
"""
