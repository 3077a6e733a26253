"""Checks of the tier lookup and of statuses that reach no sum.

Each check reduces both sides to one row per counterparty (or per status)
with partial aggregation before joining them, so the joins run on small,
key-unique inputs whatever the skew of the invoice table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators import measures
from ledgerloom.operators.lookup import KEY, TIER


def invoice_counts(invoices: DataFrame, key: str = KEY) -> DataFrame:
    """Rows and the sum of non-null values per counterparty."""
    return invoices.groupBy(key).agg(
        F.count("*").alias("invoice_rows"), F.sum("value").alias("value_total")
    )


def tier_conflicts(tiers: DataFrame, invoices: DataFrame, key: str = KEY, tier: str = TIER) -> DataFrame:
    """Counterparties whose lookup rows hold two or more different non-null tiers.

    ``tiers`` lists the distinct values ascending; ``tier_rows`` counts all of
    the counterparty's lookup rows; ``invoice_rows`` its invoice rows.
    """
    per_value = tiers.groupBy(key, tier).agg(F.count("*").alias("_n"))
    profile = per_value.groupBy(key).agg(
        F.array_sort(F.collect_list(tier)).alias("tiers"), F.sum("_n").alias("tier_rows")
    )
    conflicted = profile.where(F.size("tiers") >= 2)
    used = invoices.groupBy(key).agg(F.count("*").alias("invoice_rows"))
    return conflicted.join(used, key, "left").select(
        key, "tiers", "tier_rows", F.coalesce("invoice_rows", F.lit(0)).alias("invoice_rows")
    )


def untiered_counterparties(invoices: DataFrame, tiers: DataFrame, key: str = KEY, tier: str = TIER) -> DataFrame:
    """Counterparties used by invoices with no non-null tier in the lookup."""
    value_type = measures.total_type(invoices.schema["value"].dataType)
    lookup = tiers.groupBy(key).agg(F.min(tier).alias("_tier"), F.max(F.lit(True)).alias("_listed"))
    used = invoice_counts(invoices.where(F.col(key).isNotNull()), key)
    return (
        used.join(lookup, key, "left")
        .where(F.col("_tier").isNull())
        .select(
            key,
            "invoice_rows",
            F.coalesce(F.col("value_total").cast(value_type), F.lit(0).cast(value_type)).alias("value_total"),
            # the join found lookup rows, all with a null tier
            F.coalesce(F.col("_listed"), F.lit(False)).alias("null_tier_only"),
        )
    )


def unused_tiers(tiers: DataFrame, invoices: DataFrame, key: str = KEY, tier: str = TIER) -> DataFrame:
    """Lookup (counterparty, tier) pairs, with their row count, for
    counterparties that no invoice row uses."""
    used = invoices.select(key).where(F.col(key).isNotNull()).distinct()
    return (
        tiers.join(used, key, "left_anti")
        .groupBy(key, tier)
        .agg(F.count("*").alias("tier_rows"))
    )


def unsummed_statuses(invoices: DataFrame, statuses=measures.STATUS_MEASURES) -> DataFrame:
    """Rows whose status reaches no sum, per status spelling (null included)."""
    value_type = measures.total_type(invoices.schema["value"].dataType)
    tracked = F.col("status").isin(list(statuses))
    return (
        invoices.where(~tracked | F.col("status").isNull())
        .groupBy("status")
        .agg(
            F.count("*").alias("invoice_rows"),
            F.coalesce(F.sum("value").cast(value_type), F.lit(0).cast(value_type)).alias("value_sum"),
            F.count_if(F.col("value").isNull()).alias("null_values"),
        )
    )
