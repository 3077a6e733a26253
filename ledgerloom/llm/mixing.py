"""Mixing sources to target weights by systematic sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.ranks import rank_within
from ledgerloom.llm.tables import keep

MOST_COPIES = 3
OFFSETS = 64


def word_count(text: str | Column) -> Column:
    """Words of a text, separated by ASCII white space; null counts as none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sources: DataFrame, most_copies: int = MOST_COPIES) -> DataFrame:
    """Add ``target`` to ``sources (source, weight, source_size)``.

    All sizes together are shared out by weight. No source gets more than
    ``most_copies`` times its size; what is above goes to the others by weight,
    until none is above. In the order of size per weight the sources that stop
    at their limit come first, and the level at which the rest share is the
    highest of the levels that would follow each of them. A source without
    weight gets nothing, but its size is shared out with the rest.
    """
    limit = F.col("source_size") * F.lit(float(most_copies))
    everything = Window.partitionBy(F.lit(0))
    weighs = F.col("weight") > 0
    order = (~weighs, F.try_divide(limit, "weight"), "source")
    earlier = everything.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(earlier), F.lit(0.0))
    weights = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    return (
        sources.withColumn("_level", F.when(weighs, F.try_divide(left, weights)))
        .withColumn("target", F.when(weighs, F.least(limit, F.col("weight") * F.max("_level").over(everything))).otherwise(0.0))
        .drop("_level")
    )


def cycling_weights(sources: DataFrame, cycle: int = 3) -> DataFrame:
    """Add ``weight``: 1, 2, up to ``cycle``, and again, over the sources by code point, null last."""
    order = Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())
    return sources.withColumn("weight", ((F.row_number().over(order) - 1) % cycle + 1).cast("double"))


def _copies(rate: Column, offset: Column) -> Column:
    """Whole numbers that a document's step passes in its source's running sum of expected copies."""
    passed = F.floor((F.col("_rank") + 1) * rate + offset) - F.floor(F.col("_rank") * rate + offset)
    return F.least(passed, F.ceil(rate))


def mix_sources(
    docs: DataFrame, weights: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text",
    source_col: str = "source", most_copies: int = MOST_COPIES, seed: int = 0,
) -> DataFrame:
    """How often a mix takes each document, so that every source comes near its target.

    ``weights (source, weight)`` states the shares; without it the sources weigh
    1, 2, 3 in turn. Sources that ``weights`` lacks weigh nothing. Within a source
    every document is expected equally often. The documents are lined up by
    size, their expected copies are summed up from a random offset, and a
    document is taken once for each whole number its step passes. Short and long
    ones thus come in due proportion, and reruns agree. In a source of few
    documents much depends on the offset, so of ``OFFSETS`` evenly spaced ones
    each source has the one that brings it nearest to its target.

    Returns ``(id, source, size, source_size, target, copies, taken)``, one row
    per row of ``docs``, repeated ids too. Sizes are words; null and blank texts
    have none, and a null source is a source of its own.
    """
    sized = docs.select(
        F.col(id_col).alias("_id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"),
        F.xxhash64(F.col(id_col), F.lit(seed)).alias("_draw"),
    )
    sized = keep(sized, "sizes")  # the sort below reads its input twice, which should not count words again
    ranked = rank_within(sized, "source", ["size", "_draw", "_id"], "_rank")
    sources = ranked.groupBy("source").agg(F.sum("size").alias("source_size"))
    if weights is None:
        sources = cycling_weights(sources)
    else:
        given = weights.select(F.col("source").alias("_given"), F.col("weight").cast("double").alias("weight"))
        sources = sources.join(given, F.col("source").eqNullSafe(F.col("_given")), "left").drop("_given")
        sources = sources.withColumn("weight", F.coalesce("weight", F.lit(0.0)))
    targets = source_targets(sources, most_copies).select(F.col("source").alias("_source"), "source_size", "target")
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    start = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 20)) / F.lit(float(1 << 20))
    offsets = [(start + k) / OFFSETS for k in range(OFFSETS)]
    joined = ranked.join(targets, F.col("source").eqNullSafe(F.col("_source")))
    # Sums per source for all offsets at once, from numbers alone.
    tried = joined.groupBy("_source", "source", "target", "source_size").agg(
        F.array(*[F.sum(F.col("size") * _copies(rate, offset)) for offset in offsets]).alias("_sums")
    )
    misses = F.transform("_sums", lambda taken, at: F.struct(F.abs(taken - F.col("target")).alias("miss"), at.alias("at")))
    best = tried.select(
        "_source", "target", "source_size", ((start + F.array_min(misses)["at"]) / OFFSETS).alias("_offset")
    )
    best = keep(best, "offsets")
    return (
        ranked.join(best, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("copies", _copies(rate, F.col("_offset")))
        .select(
            F.col("_id").alias(id_col), "source", "size", "source_size", "target", "copies",
            (F.col("size") * F.col("copies")).alias("taken"),
        )
    )
