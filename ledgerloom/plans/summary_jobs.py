"""Jobs over the stored invoice and tier tables: the report's measures at
single levels, their alignment and stacking, status audits and a
concentration view. Each takes the folder holding the tables and returns a
DataFrame; nothing is collected. Plain SQL restating each job follows the
jobs; the tests run it on DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import audits, lookup, measures
from ledgerloom.sources.tables import read_invoices, read_tiers

PAIR = ("legal_entity", "counter_party")

SUMS = tuple(measures.STATUS_MEASURES.values())


def max_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest rating per (entity, counterparty), over every status."""
    inv = read_invoices(spark, data_dir)
    return inv.groupBy(*PAIR).agg(F.max("rating").alias(measures.RATING_MEASURE))


def status_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """ARAP and ACCR value sums per (entity, counterparty), 0 when none."""
    return measures.detail_summary(read_invoices(spark, data_dir), PAIR).select(*PAIR, *SUMS)


def detail_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """All three measures per (entity, counterparty), before any lookup."""
    return measures.detail_summary(read_invoices(spark, data_dir), PAIR)


def entity_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per entity, re-aggregated from the per-pair summary."""
    inv = read_invoices(spark, data_dir)
    pairs = measures.summarize(inv, PAIR)
    totals = measures.reaggregate(pairs, ["legal_entity"])
    return measures.fill_zero(totals, SUMS, inv.schema["value"].dataType)


def counterparty_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per counterparty across all entities."""
    return measures.detail_summary(read_invoices(spark, data_dir), ["counter_party"])


def tier_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per lowest tier (null for untiered invoices), from the per-counterparty summary."""
    inv = read_invoices(spark, data_dir)
    per_cp = measures.summarize(inv, ["counter_party"])
    tiered = lookup.attach_lowest_tier(per_cp, read_tiers(spark, data_dir), summary=True)
    totals = measures.reaggregate(tiered, ["tier"])
    return measures.fill_zero(totals, SUMS, inv.schema["value"].dataType)


def grand_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row over all invoices; no row when there are none."""
    inv = read_invoices(spark, data_dir)
    out = inv.groupBy(F.lit(1).alias("_all")).agg(
        F.count("*").alias("invoice_rows"), *measures.measure_columns()
    )
    return measures.fill_zero(out, SUMS, inv.schema["value"].dataType).drop("_all")


def measures_outer_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three separately computed measures lined up by a full outer join on the
    pair, null keys matching null keys; absent measures stay null."""
    inv = read_invoices(spark, data_dir)
    value_type = measures.total_type(inv.schema["value"].dataType)
    ratings = inv.groupBy(*PAIR).agg(F.max("rating").alias(measures.RATING_MEASURE))
    parts = [ratings]
    for status, name in measures.STATUS_MEASURES.items():
        parts.append(
            inv.where(F.col("status") == status).groupBy(*PAIR).agg(F.sum("value").cast(value_type).alias(name))
        )
    joined = parts[0]
    for part in parts[1:]:
        left, right = joined.alias("l"), part.alias("r")
        cond = [F.col(f"l.{k}").eqNullSafe(F.col(f"r.{k}")) for k in PAIR]
        joined = left.join(right, cond, "full").select(
            *[F.coalesce(F.col(f"l.{k}"), F.col(f"r.{k}")).alias(k) for k in PAIR],
            *[F.col(f"l.{c}") for c in left.columns if c not in PAIR],
            *[F.col(f"r.{c}") for c in right.columns if c not in PAIR],
        )
    return joined


def union_detail_and_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detail rows and entity total rows stacked by column name."""
    inv = read_invoices(spark, data_dir)
    value_type = inv.schema["value"].dataType
    pairs = lookup.attach_lowest_tier(measures.summarize(inv, PAIR), read_tiers(spark, data_dir), summary=True)
    detail = measures.fill_zero(pairs, SUMS, value_type).select(
        F.lit("detail").alias("level"),
        "legal_entity",
        "counter_party",
        F.col("tier").cast("string").alias("tier"),
        measures.RATING_MEASURE,
        *SUMS,
    )
    entity = measures.fill_zero(measures.reaggregate(pairs, ["legal_entity"]), SUMS, value_type).select(
        F.lit("entity").alias("level"),
        "legal_entity",
        F.lit("Total").alias("counter_party"),
        F.lit("Total").alias("tier"),
        measures.RATING_MEASURE,
        *SUMS,
    )
    return detail.unionByName(entity, allowMissingColumns=True)


def unsummed_status_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows reaching neither sum, per status spelling."""
    return audits.unsummed_statuses(read_invoices(spark, data_dir))


def filter_and_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices with status exactly ARAP, identifying columns and value."""
    inv = read_invoices(spark, data_dir)
    return inv.where(F.col("status") == measures.ARAP).select(
        "invoice_id", "legal_entity", "counter_party", F.col("value").alias("arap_value")
    )


def max_rating_by_counterparty_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pair, the pair's own highest rating and its counterparty's highest
    rating across every entity: the counterparty-wide reading of the maximum."""
    inv = read_invoices(spark, data_dir)
    pairs = inv.groupBy(*PAIR).agg(F.max("rating").alias("pair_max_rating"))
    per_cp = pairs.groupBy("counter_party").agg(F.max("pair_max_rating").alias(measures.RATING_MEASURE))
    left, right = pairs.alias("p"), per_cp.alias("c")
    return left.join(right, F.col("p.counter_party").eqNullSafe(F.col("c.counter_party")), "left").select(
        "p.legal_entity", "p.counter_party", "p.pair_max_rating", f"c.{measures.RATING_MEASURE}"
    )


def top_counterparties_per_entity(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Per legal entity, the ``k`` counterparties with the largest ARAP plus
    ACCR value, ties broken by counterparty code: a concentration view."""
    from ledgerloom.operators.topk import top_k

    inv = read_invoices(spark, data_dir)
    pairs = measures.fill_zero(measures.summarize(inv, PAIR), SUMS, inv.schema["value"].dataType)
    pairs = pairs.withColumn("value_total", F.col("sum_value_arap") + F.col("sum_value_accr"))
    ranked = top_k(
        pairs,
        ["legal_entity"],
        [F.col("value_total").desc(), F.col("counter_party").asc_nulls_first()],
        k,
        identity=["counter_party"],
    )
    return ranked.select("legal_entity", "rank", "counter_party", "value_total", *SUMS, measures.RATING_MEASURE)


# Reference SQL ---------------------------------------------------------------

_ARAP = "CAST(coalesce(sum(CASE WHEN status = 'ARAP' THEN value END), 0) AS DECIMAL(38,2))"

_ACCR = "CAST(coalesce(sum(CASE WHEN status = 'ACCR' THEN value END), 0) AS DECIMAL(38,2))"

_LOOKUP = "(SELECT counter_party, min(tier) AS tier FROM tiers GROUP BY counter_party)"

MAX_RATING_SQL = """
SELECT legal_entity, counter_party, max(rating) AS max_rating_by_counterparty
FROM invoices GROUP BY legal_entity, counter_party
"""

STATUS_SUMS_SQL = f"""
SELECT legal_entity, counter_party, {_ARAP} AS sum_value_arap, {_ACCR} AS sum_value_accr
FROM invoices GROUP BY legal_entity, counter_party
"""

DETAIL_SUMMARY_SQL = f"""
SELECT legal_entity, counter_party, max(rating) AS max_rating_by_counterparty,
       {_ARAP} AS sum_value_arap, {_ACCR} AS sum_value_accr
FROM invoices GROUP BY legal_entity, counter_party
"""

ENTITY_TOTALS_SQL = f"""
SELECT legal_entity, max(rating) AS max_rating_by_counterparty,
       {_ARAP} AS sum_value_arap, {_ACCR} AS sum_value_accr
FROM invoices GROUP BY legal_entity
"""

COUNTERPARTY_TOTALS_SQL = f"""
SELECT counter_party, max(rating) AS max_rating_by_counterparty,
       {_ARAP} AS sum_value_arap, {_ACCR} AS sum_value_accr
FROM invoices GROUP BY counter_party
"""

TIER_TOTALS_SQL = f"""
SELECT l.tier, max(i.rating) AS max_rating_by_counterparty,
       CAST(coalesce(sum(CASE WHEN i.status = 'ARAP' THEN i.value END), 0) AS DECIMAL(38,2)) AS sum_value_arap,
       CAST(coalesce(sum(CASE WHEN i.status = 'ACCR' THEN i.value END), 0) AS DECIMAL(38,2)) AS sum_value_accr
FROM invoices i LEFT JOIN {_LOOKUP} l ON i.counter_party = l.counter_party
GROUP BY l.tier
"""

GRAND_TOTAL_SQL = f"""
SELECT count(*) AS invoice_rows, max(rating) AS max_rating_by_counterparty,
       {_ARAP} AS sum_value_arap, {_ACCR} AS sum_value_accr
FROM invoices HAVING count(*) > 0
"""

MEASURES_OUTER_JOIN_SQL = """
SELECT legal_entity, counter_party, max(rating) AS max_rating_by_counterparty,
       CASE WHEN count_if(status = 'ARAP') > 0
            THEN CAST(sum(CASE WHEN status = 'ARAP' THEN value END) AS DECIMAL(38,2)) END AS sum_value_arap,
       CASE WHEN count_if(status = 'ACCR') > 0
            THEN CAST(sum(CASE WHEN status = 'ACCR' THEN value END) AS DECIMAL(38,2)) END AS sum_value_accr
FROM invoices GROUP BY legal_entity, counter_party
"""

UNION_DETAIL_AND_TOTALS_SQL = f"""
SELECT 'detail' AS level, i.legal_entity, i.counter_party, CAST(l.tier AS VARCHAR) AS tier,
       max(i.rating) AS max_rating_by_counterparty,
       CAST(coalesce(sum(CASE WHEN i.status = 'ARAP' THEN i.value END), 0) AS DECIMAL(38,2)) AS sum_value_arap,
       CAST(coalesce(sum(CASE WHEN i.status = 'ACCR' THEN i.value END), 0) AS DECIMAL(38,2)) AS sum_value_accr
FROM invoices i LEFT JOIN {_LOOKUP} l ON i.counter_party = l.counter_party
GROUP BY i.legal_entity, i.counter_party, l.tier
UNION ALL
SELECT 'entity', legal_entity, 'Total', 'Total', max(rating), {_ARAP}, {_ACCR}
FROM invoices GROUP BY legal_entity
"""

UNSUMMED_STATUS_AUDIT_SQL = """
SELECT status, count(*) AS invoice_rows,
       CAST(coalesce(sum(value), 0) AS DECIMAL(38,2)) AS value_sum,
       count_if(value IS NULL) AS null_values
FROM invoices WHERE status IS NULL OR status NOT IN ('ARAP', 'ACCR')
GROUP BY status
"""

FILTER_AND_PROJECT_SQL = """
SELECT invoice_id, legal_entity, counter_party, value AS arap_value
FROM invoices WHERE status = 'ARAP'
"""

MAX_RATING_BY_COUNTERPARTY_GLOBAL_SQL = """
SELECT p.legal_entity, p.counter_party, p.pair_max_rating, c.max_rating_by_counterparty
FROM (SELECT legal_entity, counter_party, max(rating) AS pair_max_rating
      FROM invoices GROUP BY legal_entity, counter_party) p
JOIN (SELECT counter_party, max(rating) AS max_rating_by_counterparty
      FROM invoices GROUP BY counter_party) c
  ON p.counter_party IS NOT DISTINCT FROM c.counter_party
"""

TOP_COUNTERPARTIES_PER_ENTITY_SQL = f"""
SELECT legal_entity, rank, counter_party, value_total, sum_value_arap, sum_value_accr, max_rating_by_counterparty
FROM (
  SELECT *, row_number() OVER (PARTITION BY legal_entity
                               ORDER BY value_total DESC, counter_party NULLS FIRST) AS rank
  FROM (SELECT legal_entity, counter_party, max(rating) AS max_rating_by_counterparty,
               {_ARAP} AS sum_value_arap, {_ACCR} AS sum_value_accr,
               CAST({_ARAP} + {_ACCR} AS DECIMAL(38,2)) AS value_total
        FROM invoices GROUP BY legal_entity, counter_party))
WHERE rank <= 5
"""
