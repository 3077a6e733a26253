"""Sketch-based estimates over the whole invoice history.

Distinct counterparties per entity come from a HyperLogLog sketch, merged
map-side so that only one small sketch per entity and partition is shuffled.
The sketch is exact while it holds few codes. Value quantiles come from Spark's approximate
percentile sketch, again merged map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ENTITY, COUNTERPARTY = "legal_entity", "counter_party"
# Base-2 logarithm of the distinct-count sketch's slots; the error is about 0.6 percent.
DISTINCT_LG_SLOTS = 14
# Accuracy of the percentile sketch: rank error is about 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def distinct_counterparties(invoices: DataFrame, lg_slots: int = DISTINCT_LG_SLOTS) -> DataFrame:
    """Per entity: row count and estimated distinct non-null counterparties."""
    # The sketch ignores empty strings, which are codes here; a prefix makes them count.
    code = F.concat(F.lit("c"), F.col(COUNTERPARTY))
    return invoices.groupBy(ENTITY).agg(
        F.count("*").alias("invoice_rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg(code, lg_slots)).cast("double").alias("counterparties_estimate"),
    )


def value_quantiles(rows: DataFrame, key: str, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per ``key``: count of non-null values and approximate median and 99th percentile."""
    value = F.col("value").cast("double")
    q = F.percentile_approx(value, [0.5, 0.99], accuracy)
    return rows.groupBy(key).agg(F.count("value").alias("value_rows"), q.alias("_q")).select(
        key, "value_rows", F.col("_q")[0].alias("p50_value"), F.col("_q")[1].alias("p99_value")
    )
