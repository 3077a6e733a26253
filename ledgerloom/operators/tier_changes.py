"""Folding a change feed into the tier lookup.

Changes apply in effective-time order (``changed_at``, ties by ``change_id``)
whatever their arrival order. Since an upsert overwrites and a delete
removes, a counterparty's final state depends only on its last change in that
order, so the fold is one aggregate (the maximum of a struct led by the
ordering columns, combined map-side) and one outer join with the start state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators.lookup import KEY, TIER, lowest_tier

UPSERT, DELETE = "upsert", "delete"


def last_changes(changes: DataFrame, key: str = KEY) -> DataFrame:
    """Each counterparty's last change in effective-time order."""
    last = F.max(F.struct("changed_at", "change_id", "op", TIER)).alias("_last")
    known = changes.where(F.col("op").isin(UPSERT, DELETE))
    return known.groupBy(key).agg(last).select(
        key,
        F.col("_last.changed_at").alias("changed_at"),
        F.col("_last.change_id").alias("change_id"),
        F.col("_last.op").alias("op"),
        F.col(f"_last.{TIER}").alias(TIER),
    )


def apply_changes(state: DataFrame, changes: DataFrame, key: str = KEY) -> DataFrame:
    """The lookup after all ``changes``, starting from ``state`` (one row per key)."""
    last = last_changes(changes, key).select(key, F.col("op").alias("_op"), F.col(TIER).alias("_tier"))
    merged = state.join(last, key, "full")
    return merged.where(F.col("_op").isNull() | (F.col("_op") != DELETE)).select(
        key, F.when(F.col("_op") == UPSERT, F.col("_tier")).otherwise(F.col(TIER)).alias(TIER)
    )


def tiers_after_changes(tiers: DataFrame, changes: DataFrame) -> DataFrame:
    """Start from the lowest tier per counterparty, then apply every change."""
    return apply_changes(lowest_tier(tiers), changes)


def tier_states(changes: DataFrame) -> DataFrame:
    """The lookup state each change instant leaves: per counterparty and
    ``changed_at``, the change with the highest ``change_id`` decides."""
    known = changes.where(F.col("op").isin(UPSERT, DELETE))
    last = F.max(F.struct("change_id", "op", TIER)).alias("_c")
    return known.groupBy(KEY, "changed_at").agg(last).select(
        KEY,
        "changed_at",
        (F.col("_c.op") == DELETE).alias("deleted"),
        F.col(f"_c.{TIER}").alias(TIER),
    )


def tier_periods(tiers: DataFrame, changes: DataFrame) -> DataFrame:
    """``(counter_party, tier, valid_from, valid_to)``: every period in which a counterparty held one tier.

    ``valid_from`` is null for a tier held from the start, ``valid_to`` for one
    still held. A deleted entry leaves a gap; a change to the tier already held
    starts no new period. The windows hold the changes of one counterparty, of
    which there are few, never its invoices.
    """
    start = lowest_tier(tiers).select(
        KEY, F.lit(None).cast("timestamp").alias("changed_at"), F.lit(False).alias("deleted"), TIER
    )
    in_turn = Window.partitionBy(KEY).orderBy(F.col("changed_at").asc_nulls_first())
    held = F.struct("deleted", F.when(~F.col("deleted"), F.col(TIER)).alias(TIER))
    turns = (
        start.unionByName(tier_states(changes))
        .withColumn("_held", held)
        .withColumn("_before", F.lag("_held").over(in_turn))
        .where(~F.col("_held").eqNullSafe(F.col("_before")))
        .withColumn("valid_to", F.lead("changed_at").over(in_turn))
    )
    return turns.where(~F.col("deleted")).select(KEY, TIER, F.col("changed_at").alias("valid_from"), "valid_to")
