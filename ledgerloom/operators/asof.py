"""As-of lookup: for each fact, the latest event of its key at or before its time.

Spark has no as-of join, and an equi-join on the key followed by a time
filter would pair every fact with every event of its key. Instead the facts
and events are merged into one range-sorted sequence by (key, time), events
before facts at equal times, and checkpointed so each row's partition and
position are fixed. Within a partition, a running "last event" fills each
fact. A fact whose partition holds no earlier event of its key takes the
last event of that key from the nearest earlier partition: the candidates
are one summary row per (partition, key), so their number is bounded by the
partition count whatever the skew of a key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.session import checkpoint_root

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def asof_lookup(
    facts: DataFrame,
    events: DataFrame,
    key: str,
    fact_time: str,
    event_time: str,
    values: Sequence[str],
) -> DataFrame:
    """``facts`` with ``values`` of the latest ``events`` row of the same key
    whose ``event_time`` is at or before the fact's ``fact_time``.

    ``events`` must hold at most one row per (key, event time). Facts with no
    such event, or with a null key or time, get null values and
    ``matched = false``. Facts keep all their columns and their multiplicity.
    """
    checkpoint_root(facts.sparkSession)
    state = F.struct(*[F.col(v) for v in values])
    state_type = events.select(state.alias("s")).schema["s"].dataType
    ev = events.select(
        F.col(key).alias("_key"), F.col(event_time).alias("_time"), F.lit(0).alias("_kind"),
        state.alias("_state"), F.lit(None).cast(facts.select(F.struct(*facts.columns)).schema[0].dataType).alias("_fact"),
    )
    fa = facts.select(
        F.col(key).alias("_key"), F.col(fact_time).alias("_time"), F.lit(1).alias("_kind"),
        F.lit(None).cast(state_type).alias("_state"), F.struct(*facts.columns).alias("_fact"),
    )
    merged = (
        ev.unionByName(fa)
        .orderBy(F.col("_key").asc_nulls_first(), F.col("_time").asc_nulls_first(), "_kind")
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
        .withColumn("_part", F.shiftright("_pos", _POSITION_BITS))
    )
    running = Window.partitionBy("_part", "_key").orderBy("_pos").rowsBetween(Window.unboundedPreceding, 0)
    filled = merged.withColumn("_local", F.last("_state", ignorenulls=True).over(running))
    # the last event of each key in each partition, for facts of later partitions
    tails = (
        merged.where(F.col("_kind") == 0)
        .groupBy(F.col("_part").alias("_tail_part"), "_key")
        .agg(F.max(F.struct("_pos", "_state")).alias("_tail"))
    )
    # carry-in is computed for every (partition, key) holding facts; facts
    # already filled within their partition ignore it
    fact_groups = merged.where((F.col("_kind") == 1) & F.col("_time").isNotNull()).select("_part", "_key").distinct()
    marks = fact_groups.select("_part", "_key", F.lit(0).alias("_after")).unionByName(
        tails.select(F.col("_tail_part").alias("_part"), "_key", F.lit(1).alias("_after"), "_tail"),
        allowMissingColumns=True,
    )
    earlier = Window.partitionBy("_key").orderBy("_part", "_after").rowsBetween(Window.unboundedPreceding, 0)
    carried = (
        marks.withColumn("_carry", F.last("_tail", ignorenulls=True).over(earlier))
        .where((F.col("_after") == 0) & F.col("_carry").isNotNull())
        .select("_part", "_key", "_carry")
    )
    found = filled.where(F.col("_kind") == 1).join(carried, ["_part", "_key"], "left")
    resolved = F.when(F.col("_time").isNull(), F.lit(None).cast(state_type)).otherwise(
        F.coalesce(F.col("_local"), F.col("_carry._state"))
    )
    return found.select(
        *[F.col(f"_fact.{c}").alias(c) for c in facts.columns],
        *[resolved[v].alias(v) for v in values],
        resolved.isNotNull().alias("matched"),
    )
