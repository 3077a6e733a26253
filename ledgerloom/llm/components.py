"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.tables import keep


def group_links(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``group`` holds the first member of each point's group; joins the groups of ``a`` and ``b``, pair by pair."""
    while len(a):
        a, b = group[a], group[b]
        apart = a != b
        a, b = a[apart], b[apart]
        np.minimum.at(group, np.maximum(a, b), np.minimum(a, b))
        while (group != group[group]).any():
            group = group[group]
    return group


def _settled(links: DataFrame) -> bool:
    """Whether every node either links to one other node or is only linked to."""
    up, down = (links.select(F.col(end).alias("node"), F.lit(n).alias("up")) for end, n in (("u", 1), ("v", 0)))
    ends = up.unionByName(down).groupBy("node").agg(F.sum("up").alias("up"), F.count("*").alias("n"))
    return not ends.agg(F.bool_or(F.expr("up > 1 or (up = 1 and n > 1)"))).first()[0]


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges (a, b)``; the smallest node names the component.

    Alternates two steps until all links lead straight to the smallest node: every node hands its larger
    neighbours to its smallest one, then its smaller neighbours too. The number
    of rounds grows with the logarithm of the longest path. Every step is an
    aggregate and a join. The aggregate is stored first, since Spark splits a
    node with very many neighbours among tasks only where stored rows are joined.
    """
    links = keep(
        edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "edges"
    )
    while not _settled(links):
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = keep(both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m")), "least")
        upward = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        upward = keep(upward, "upward")
        lowest = keep(upward.groupBy("u").agg(F.min("v").alias("m")), "lowest")
        down = upward.join(lowest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = keep(down.unionByName(lowest.withColumnRenamed("m", "v")).distinct(), "edges")
    roots = links.select(F.col("v").alias("node")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component"))
    )
