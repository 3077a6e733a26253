"""A Merkle manifest of a dataset: one root digest, and for every row the proof that it is part of it.

Rows are leaves of one hash tree per part of the dataset (a language, say), and the
parts' roots are leaves of a last tree. Every node hashes up to eight consecutive
nodes of the level below. The work is done in aligned blocks, of 512 leaves by default:

* One builder per block appends nodes to a log in the order in which they are
  completed, children before parents. Its last node is the block's root, which is a
  leaf for the builders one layer up, until a single root is left.
* That order is a postorder, so the sizes of complete subtrees give each node's
  place in the log in closed form. Proofs read the siblings at those places.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerloom.llm.ranks import rank_within
from ledgerloom.llm.tables import keep
from ledgerloom.session import ship_package

FAN = 8
BLOCK_LEVELS = 3
DIGEST = 64  # hexadecimal digits

PROOF = "array<struct<left: string, right: string>>"
_LOG = "tree bigint, at bigint, size bigint, digest string, log string"
_STEPS = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))


def row_digest(*columns: Column | str) -> Column:
    """SHA-256 of the columns' values, each with its length in bytes in front, or ``-`` if null."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` leads to with its ``proof``; another than the manifest's if either was changed."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def height(leaves: int) -> int:
    """Levels above the leaves of a whole tree."""
    levels = 0
    while leaves > FAN**levels:
        levels += 1
    return levels


def position(level: int, at: int, leaves: int, levels: int) -> int:
    """Place in the log of node ``at`` of ``level``, in a tree with so many ``leaves`` and ``levels`` above them.

    The nodes before it are those of its own subtree, and all that were complete when that began.
    """
    start, end = at * FAN**level, min((at + 1) * FAN**level, leaves)
    own = sum(-(-end // FAN**below) for below in range(level + 1))
    return own - 1 + sum(start // FAN**above for above in range(level + 1, levels + 1))


def append_log(leaves: list[str], levels: int) -> list[str]:
    """All nodes over ``leaves`` in the order of their completion; the last is the root."""
    log: list[str] = []
    waiting: list[list[str]] = [[] for _ in range(levels + 1)]

    def complete(node: str, level: int) -> None:
        log.append(node)
        waiting[level].append(node)

    def join(level: int) -> None:
        node = hashlib.sha256("".join(waiting[level]).encode()).hexdigest()
        waiting[level] = []
        complete(node, level + 1)

    for leaf in leaves:
        complete(leaf, 0)
        for level in range(levels):
            if len(waiting[level]) < FAN:
                break
            join(level)
    for level in range(levels):
        if waiting[level]:
            join(level)
    return log


def _build(block: pa.Table, most: int) -> pa.Table:
    """The log of one block of leaves."""
    size = block["size"][0].as_py()
    log = append_log(block.sort_by("at")["digest"].to_pylist(), min(most, height(size)))
    tree, at = block["tree"][0].as_py(), block["at"][0].as_py() // FAN**most
    return pa.Table.from_pylist([{"tree": tree, "at": at, "size": -(-size // FAN**most), "digest": log[-1], "log": "".join(log)}])


def _prove(members: pa.Table, logs: pa.Table, most: int) -> pa.Table:
    """Adds each member's proof: its siblings within the block, then the proof of the block itself."""
    log, above = logs["log"][0].as_py(), logs["proof"][0].as_py()
    leaves, levels = len(members), min(most, height(members["size"][0].as_py()))
    runs = []
    for level in range(levels):
        count = -(-leaves // FAN**level)
        nodes = [log[(p := DIGEST * position(level, at, leaves, levels)) : p + DIGEST] for at in range(count)]
        runs.append(["".join(nodes[k : k + FAN]) for k in range(0, count, FAN)])
    proofs = []
    for at in members["at"].to_pylist():
        at, steps = at % FAN**most, []
        for run in runs:
            cut = DIGEST * (at % FAN)
            at //= FAN
            steps.append({"left": run[at][:cut], "right": run[at][cut + DIGEST :]})
        proofs.append(steps + above)
    return members.append_column("proof", pa.array(proofs, _STEPS))


def _block(most: int) -> Column:
    return F.shiftright("at", most * (FAN.bit_length() - 1)).alias("block")


def _proved(members: DataFrame, logs: DataFrame, most: int) -> DataFrame:
    blocks = logs.select("tree", F.col("at").alias("block"), "log", "proof").groupBy("tree", "block")
    schema = StructType([*members.schema.fields, *logs.select("proof").schema.fields])
    return members.groupBy("tree", _block(most)).cogroup(blocks).applyInArrow(lambda a, b: _prove(a, b, most), schema)


def build_manifest(rows: DataFrame, leaf: str, part: str, order: str, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """``rows`` with their ``subroot``, ``root`` and ``proof``.

    ``leaf`` names the column with each row's digest (see :func:`row_digest`), ``part`` the one that says
    which tree it belongs to, and ``order`` the one by which leaves ascend; nulls come first, and ties
    go by digest, so repeated rows stand side by side. Parts ascend too. ``proof`` lists, from the leaf's
    level up to the root, the siblings' digests to the left and to the right. A part with one row has
    its leaf as ``subroot``. Without rows there is no root, and the result is empty. Columns named
    like the new ones are replaced.
    """
    spark = rows.sparkSession
    ship_package(spark)
    kept = [name for name in rows.columns if name not in ("subroot", "root", "proof")]
    packed = rows.select(
        F.col(part).alias("part"), F.col(order).alias("place"), F.col(leaf).alias("digest"), F.struct(*kept).alias("row")
    )
    placed = rank_within(packed, "part", ["place", "digest"], "at")
    parts = keep(packed.groupBy("part").agg(F.count("*").alias("size")).withColumn("all", F.lit(0)), "parts")
    numbered = keep(rank_within(parts, "all", ["part"], "tree").select(F.col("part").alias("of"), "tree", "size"), "trees")
    trees, largest = numbered.agg(F.count("*"), F.max("size")).first()
    members = keep(
        placed.join(numbered, F.col("part").eqNullSafe(F.col("of"))).select("tree", "at", "size", "digest", "row"), "leaves"
    )

    def layers(below: DataFrame, size: int) -> list[DataFrame]:
        logs = []
        while not logs or size > 1:
            blocks = below.select("tree", "at", "size", "digest").groupBy("tree", _block(block_levels))
            below = keep(blocks.applyInArrow(lambda block: _build(block, block_levels), _LOG), "log")
            logs.append(below)
            size = -(-size // FAN**block_levels)
        return logs

    own = layers(members, largest or 0)
    tops = own[-1].select(F.lit(0).cast("bigint").alias("tree"), F.col("tree").alias("at"), F.lit(trees).cast("bigint").alias("size"), "digest", "log")
    joint = layers(tops, trees)
    root = joint[-1].first()
    known = joint[-1].withColumn("proof", F.array().cast(PROOF))
    for logs in reversed(joint[:-1]):
        known = keep(_proved(logs, known, block_levels), "proofs")
    subroots = own[-1].select(F.col("tree").alias("of"), F.col("digest").alias("subroot"))
    known = keep(_proved(tops, known, block_levels).withColumn("tree", F.col("at")).withColumn("at", F.lit(0).cast("bigint")), "proofs")
    for logs in reversed(own[:-1]):
        known = keep(_proved(logs, known, block_levels), "proofs")
    found = _proved(members, known, block_levels).join(subroots, F.col("tree") == F.col("of"))
    return found.select("row.*", "subroot", F.lit(root["digest"] if root else None).cast("string").alias("root"), "proof")
