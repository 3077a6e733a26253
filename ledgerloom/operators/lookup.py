"""Attaching a counterparty's tier to invoice rows, and checking the lookup.

The lookup as delivered enforces no key: a counterparty may have no row, a row
with a null tier, repeated identical rows, or rows with different tiers. The
functions here give each of those cases one explicit meaning.

Every join is an equi-join on the counterparty code, compared exactly as
stored. Lookups are first reduced to one row per counterparty, so they never
multiply invoices (except ``left_lookup``, whose job is to show that effect).
The reduced lookup grows with the number of counterparties, not with
invoices; the optimizer broadcasts it when its measured size is under the
broadcast threshold and otherwise shuffles both sides, and adaptive skew
handling splits a counterparty that carries a large share of invoices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.session import checkpoint_root

KEY = "counter_party"
TIER = "tier"


def _settled(lookup: DataFrame) -> DataFrame:
    """The reduced lookup, checkpointed.

    Spark splits a frequent key only when nothing but a shuffle lies between
    the stored rows and the join, so the lookup's aggregate has to end first.
    """
    checkpoint_root(lookup.sparkSession)
    return lookup.checkpoint(eager=True)


def lowest_tier(tiers: DataFrame, key: str = KEY, tier: str = TIER) -> DataFrame:
    """One row per counterparty with its lowest non-null tier (null if none)."""
    return tiers.groupBy(key).agg(F.min(tier).alias(tier))


def tier_profile(tiers: DataFrame, key: str = KEY, tier: str = TIER) -> DataFrame:
    """Per counterparty: lowest non-null tier and the number of distinct non-null tiers."""
    return tiers.groupBy(key).agg(
        F.min(tier).alias(tier), F.count_distinct(tier).alias("distinct_tiers")
    )


def attach_lowest_tier(df: DataFrame, tiers: DataFrame, key: str = KEY, tier: str = TIER, summary: bool = False) -> DataFrame:
    """Add the counterparty's lowest tier; never multiplies rows; null when none.

    ``summary`` says that ``df`` is aggregated, so that no counterparty can fill
    it: the lookup then joins as it is, without a job of its own.
    """
    lowest = lowest_tier(tiers, key, tier)
    return df.join(lowest if summary else _settled(lowest), on=key, how="left")


def left_lookup(df: DataFrame, tiers: DataFrame, key: str = KEY, tier: str = TIER) -> DataFrame:
    """Plain left join on the counterparty: unmatched rows keep a null tier and
    every matching lookup row, repeats included, yields its own output row."""
    return df.join(tiers.select(key, tier), on=key, how="left")


def attach_single_tier(df: DataFrame, tiers: DataFrame, key: str = KEY, tier: str = TIER, summary: bool = False) -> DataFrame:
    """Add the one tier of each row's counterparty; any row without one fails the job that reads the result.

    A counterparty (a null one included) must have a non-null tier and no two
    different ones; the error names one that does not. Identical repeated lookup
    rows and lookup rows no invoice uses are accepted. ``summary`` is as for
    :func:`attach_lowest_tier`.
    """
    profile = tier_profile(tiers, key, tier)
    found = df.join(profile if summary else _settled(profile), on=key, how="left")
    problem = F.when(F.col(tier).isNull(), F.lit("no tier")).otherwise(F.lit("conflicting tiers"))
    shown = F.coalesce(F.concat(F.lit("'"), F.col(key), F.lit("'")), F.lit("null"))
    message = F.concat(F.lit("counterparty "), shown, F.lit(" has "), problem, F.lit(" in the tier lookup"))
    single = F.coalesce(F.col("distinct_tiers") == 1, F.lit(False))
    # A filter, since an unused column would be pruned, and the check with it.
    return found.where(F.assert_true(single, message).isNull()).drop("distinct_tiers")


def tier_lists(tiers: DataFrame, key: str = KEY, tier: str = TIER) -> DataFrame:
    """Per counterparty, every non-null tier of its lookup rows, ascending, repeats kept.

    Rows are first counted per (counterparty, tier), so the list is built
    from one small record per distinct tier, then expanded by its count.
    """
    counted = tiers.where(F.col(tier).isNotNull()).groupBy(key, tier).agg(F.count("*").alias("n"))
    return counted.groupBy(key).agg(
        F.flatten(
            F.transform(
                F.array_sort(F.collect_list(F.struct(F.col(tier).alias("t"), F.col("n")))),
                lambda e: F.array_repeat(e["t"], e["n"].cast("int")),
            )
        ).alias("tiers")
    )


def cogroup_tiers(df: DataFrame, tiers: DataFrame, key: str = KEY, tier: str = TIER) -> DataFrame:
    """Each row once, with all of its counterparty's tiers as a sorted list.

    The list is empty, not null, when the counterparty has no tier rows or is
    null. Lookup rows of unused counterparties produce nothing.
    """
    lists = _settled(tier_lists(tiers, key, tier))
    empty = F.array().cast("array<int>")
    return (
        df.join(lists, on=key, how="left")
        .withColumn("tiers", F.coalesce(F.col("tiers"), empty))
        .withColumn("tier_count", F.size("tiers"))
    )
