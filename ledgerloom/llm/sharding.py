"""Shards of near equal size that never split a group of equal texts."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.ranks import rank_within

GROUP_BITS = 16
ROW_BYTES = 8


def minimax_cuts(sizes: np.ndarray, shards: int) -> np.ndarray:
    """Where each shard starts when ``sizes`` are cut, in order, so that the largest shard is as small as can be.

    A binary search finds the smallest capacity with which filling shards one
    after another needs no more than ``shards``. Under that capacity each cut
    goes where the rest divides most evenly.
    """
    ends = np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))
    total, count = int(ends[-1]), len(sizes)

    def reach(start: int, capacity: int) -> int:
        return int(np.searchsorted(ends, ends[start] + capacity, side="right")) - 1

    def fits(capacity: int) -> bool:
        start = 0
        for _ in range(shards):
            start = reach(start, capacity)
        return start == count

    low, high = max(int(max(sizes, default=0)), -(-total // shards)), total
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(middle) else (middle + 1, high)
    latest = [count]  # the earliest start from which the rest fits into 0, 1, 2, ... shards
    for _ in range(shards):
        latest.append(int(np.searchsorted(ends, ends[latest[-1]] - low)))
    starts = [0]
    for left in range(shards, 1, -1):
        even = ends[starts[-1]] + (total - ends[starts[-1]]) / left
        nearest = int(np.searchsorted(ends, even))
        if nearest > 0 and even - ends[nearest - 1] < ends[min(nearest, count)] - even:
            nearest -= 1
        starts.append(min(max(nearest, latest[left - 1], starts[-1]), reach(starts[-1], low)))
    return np.array(starts)


def assign_shards(docs: DataFrame, shards: int, text_col: str = "text") -> DataFrame:
    """``docs`` with ``size``, ``text_crc32`` and ``shard`` (0 to ``shards`` - 1), replacing columns so named.

    A document counts its text's UTF-8 bytes plus 8; a null text counts as
    empty. Equal texts share a checksum, and the checksum's leading 16 bits are
    the groups that are cut, in their order. So the driver sees 65,536 sums,
    however many documents there are, and equal texts stay together. A shard is
    larger than its even share only where one group is.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    sized = docs.withColumns(
        {"size": F.octet_length(text).cast("bigint") + ROW_BYTES, "text_crc32": F.crc32(text)}
    )
    group = F.shiftright("text_crc32", 32 - GROUP_BITS)
    sums = sized.groupBy(group.alias("g")).agg(F.sum("size").alias("n")).toPandas()
    sizes = np.zeros(1 << GROUP_BITS, np.int64)
    sizes[sums["g"].to_numpy(int)] = sums["n"].to_numpy(np.int64)
    starts = minimax_cuts(sizes, shards)
    # Starts rise, so the number of starts up to a group, less one, is its shard.
    passed = F.expr(f"array({', '.join(f'{int(s)}' for s in starts)})")
    return sized.withColumn("shard", F.size(F.filter(passed, lambda s: s <= group)) - 1)


def number_slots(sharded: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Add ``slot``: the row's place in its shard, from 0 without gaps, by checksum and id."""
    return rank_within(sharded, "shard", ["text_crc32", id_col], "slot")
