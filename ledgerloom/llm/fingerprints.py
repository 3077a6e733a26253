"""Near-duplicate documents by SimHash, linked through vantage-point trees.

A document's 64-bit fingerprint sums up its three-word shingles, so documents
that differ in a few words differ in a few bits. Finding all fingerprints within
two bits of each other takes these steps:

* Documents with one fingerprint collapse to one point.
* A vantage point and a radius halve the points: by the triangle inequality a
  point near the border can have partners on both sides, one further off cannot.
  Points just inside the border are therefore given to both halves, and each
  half is complete by itself.
* A tree drawn from a small sample deals the points to one shard per task. Each
  task goes on halving its shard until the parts are small enough to compare.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.components import connected_components, group_links
from ledgerloom.llm.tables import keep, shuffle_width
from ledgerloom.session import ship_package

SHINGLE_WORDS = 3
MOST_BITS = 2
SEED = 42
SAMPLE_PER_SHARD = 64
LEAST_SAMPLE_STEP = 16  # at most one fingerprint in so many goes into the sample
PART_POINTS = 512  # parts of so many points are compared directly
WORTH_HALVING = 0.85  # larger parts too, if halving them leaves more than this share of the comparisons

_SPACE = re.compile(rb"[ \t-\r]")
_BLOCK = 1 << 20

Tree = int | tuple[np.uint64, int, "Tree", "Tree"]


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The bits that over half of the text's shingle hashes have; 0 without words.

    A text with fewer words than a shingle is one shingle.
    """
    ones, total, at, words = np.zeros(64, np.int64), 0, 0, []
    while at < len(text):
        gap = _SPACE.search(text, at + _BLOCK)
        end = gap.start() if gap else len(text)
        words = words[len(words) - shingle_words + 1 :] if total else words
        words += text[at:end].lower().split()  # of bytes: A-Z only, and only ASCII white space
        at = end
        if len(words) < shingle_words and (at < len(text) or total or not words):
            continue
        line = b" ".join(words)
        starts = np.cumsum([0, *[len(word) + 1 for word in words]])
        width = min(shingle_words, len(words))
        spans = zip(starts[:-width].tolist(), (starts[width:] - 1).tolist(), strict=True)
        hashes = np.array([xxhash.xxh64_intdigest(line[a:b], SEED) for a, b in spans], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, np.int64)
        total += len(hashes)
    return int.from_bytes(np.packbits(2 * ones > total, bitorder="little").tobytes(), "little")


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").cast(pa.large_binary())
        found = np.array([fingerprint(t.as_py() or b"", shingle_words) for t in texts], np.uint64)
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found.view(np.int64))], names=["id", "point"])


def halve(points: np.ndarray, bits: int, rng: np.random.Generator) -> tuple[np.uint64, int] | None:
    """The vantage point and radius that save most comparisons of a few tried.

    None where the points lie so close together that hardly any would be saved.
    """
    best = (WORTH_HALVING * len(points) ** 2, None)
    for vantage in rng.choice(points, 4):
        within = np.cumsum(np.bincount(np.bitwise_count(points ^ vantage), minlength=65))
        for radius in range(bits, 64):
            inner, outer = int(within[radius]), len(points) - int(within[radius - bits])
            best = min(best, (inner**2 + outer**2, (vantage, radius)), key=lambda x: x[0])
    return best[1]


def sides(points: np.ndarray, vantage: np.uint64, radius: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Which points lie inside, and which outside or so near the border that they can have partners there."""
    distance = np.bitwise_count(points ^ vantage)
    return distance <= radius, distance > radius - bits


def grow_tree(sample: np.ndarray, shards: int, bits: int) -> Tree:
    """A vantage-point tree with up to ``shards`` leaves, numbered from 0; the fullest part is halved first."""
    rng = np.random.default_rng(SEED)
    root: list = [None]
    parts, done, made = [(-len(sample), 0, sample, root, 0)], [], 1
    while parts and len(parts) + len(done) < shards:
        _, _, points, parent, slot = heapq.heappop(parts)
        split = halve(points, bits, rng) if len(points) >= LEAST_SAMPLE_STEP else None
        if split is None:
            done.append((parent, slot))
            continue
        node = [*split, None, None]
        parent[slot] = node
        for side, inside in enumerate(sides(points, *split, bits)):
            heapq.heappush(parts, (-int(inside.sum()), made, points[inside], node, 2 + side))
            made += 1
    for number, (parent, slot) in enumerate(done + [part[3:] for part in parts]):
        parent[slot] = number
    return root[0]


def _route(batches: Iterator[pa.RecordBatch], tree: Tree, bits: int) -> Iterator[pa.RecordBatch]:
    """Every point once for each shard in which it can have partners."""
    for batch in batches:
        todo = [(tree, batch.column("point").to_numpy().view(np.uint64))]
        while todo:
            node, points = todo.pop()
            if isinstance(node, int):
                shard = np.full(len(points), node, np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(shard), pa.array(points.view(np.int64))], names=["shard", "point"])
                continue
            inside, outside = sides(points, node[0], node[1], bits)
            todo += [(node[2], points[inside]), (node[3], points[outside])]


def near_points(points: np.ndarray, bits: int) -> np.ndarray:
    """For each point the first of its group; points within ``bits`` of each other share a group."""
    rng, group, todo = np.random.default_rng(SEED), np.arange(len(points)), [np.arange(len(points))]
    while todo:
        at = todo.pop()
        part = points[at]
        split = halve(part, bits, rng) if len(part) > PART_POINTS else None
        if split is not None:
            todo += [at[side] for side in sides(part, *split, bits)]
            continue
        for start in range(0, len(part), PART_POINTS):
            row, other = np.nonzero(np.bitwise_count(part[start : start + PART_POINTS, None] ^ part[None, start:]) <= bits)
            apart = row < other
            if apart.any():
                group = group_links(group, at[row[apart] + start], at[other[apart] + start])
    return group


def _search(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    points = np.concatenate([np.empty(0, np.uint64), *[b.column("point").to_numpy().view(np.uint64) for b in batches]])
    group = near_points(points, bits)
    linked = group != np.arange(len(points))
    ends = [pa.array(side[linked].view(np.int64)) for side in (points, points[group])]
    yield pa.RecordBatch.from_arrays(ends, names=["a", "b"])


def similar_fingerprints(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS,
) -> DataFrame:
    """``(id, fingerprint, component_id)`` for every row of ``docs``; the fingerprint as 16 hexadecimal digits.

    Words are runs of characters other than ASCII white space, compared with A-Z
    lower-cased. Documents link when their fingerprints differ in at most
    ``most_bits`` bits, and ``component_id`` is the smallest id that links lead
    to, its own included. Null, empty and blank texts have fingerprint zero and
    link like any other. Rows that repeat an id each get a row. Rows without an
    id take part; a group of nothing else has no ``component_id``. Other columns
    of ``docs`` are not read.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shards = shuffle_width(spark)
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    described = keep(texts.mapInArrow(partial(_fingerprints, shingle_words=shingle_words), "id bigint, point bigint"), "fingerprints")
    points = keep(described.groupBy("point").agg(F.min("id").alias("first_id")), "points")
    step = max(LEAST_SAMPLE_STEP, points.count() // (shards * SAMPLE_PER_SHARD))
    sample = points.where(F.expr(f"pmod(xxhash64(point), {step}) = 0")).select("point").toPandas()["point"]
    tree = grow_tree(np.sort(sample.to_numpy(np.int64).view(np.uint64)), shards, most_bits)
    links = (
        points.select("point").mapInArrow(partial(_route, tree=tree, bits=most_bits), "shard int, point bigint")
        .repartitionById(shards, "shard").mapInArrow(partial(_search, bits=most_bits), "a bigint, b bigint")
    )
    groups = keep(
        points.join(connected_components(links), F.col("point") == F.col("node"), "left")
        .select("point", "first_id", F.coalesce("component", "point").alias("component")),
        "point-groups",
    )
    # Stored before it is joined, so that the join may split a component with very many points.
    smallest = keep(groups.groupBy("component").agg(F.min("first_id").alias("component_id")), "components")
    named = keep(groups.join(smallest, "component").select("point", "component_id"), "named-points")
    return described.join(named, "point").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("point"), 16, "0")).alias("fingerprint"), "component_id"
    )
