"""Near-duplicate documents: an exact Jaccard join on word shingles.

A document is the set of its distinct five-word shingles. Two documents are
linked when their sets overlap by at least 75 percent of their union, and the
connected groups are reported. No link is missed and none is guessed:

* Equal sets collapse to one node, so copies never meet each other.
* Sets with too many shingles that no other set holds are left out first (``lone_shingles``).
* Shingles are ordered from rare to frequent. Linked sets share at least one
  shingle, or a pair of shingles, within short prefixes of that order. Rare
  shingles are indexed singly. Frequent ones would bring together everything
  that quotes the same passage, so they are dealt into classes and indexed as
  pairs within a class, over a prefix that is longer by one shingle a class.
* Sharing an entry makes a pair possible, not likely: documents put together from
  common sentences share many. So each set carries a short parity sketch, whose
  differing bits are a lower bound of the sets' differing shingles, and pairs that
  this bound rules out are dropped where they meet.
* The pairs left form blocks. Inside a block, overlaps are
  counted exactly against up to ``HUBS`` nodes at a time, until every node
  outside the block's largest group has been compared with all others. A group
  of copies therefore costs its size times a few hubs, not its square.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm import postings
from ledgerloom.llm.components import connected_components, group_links
from ledgerloom.llm.lone_shingles import possible_partners
from ledgerloom.llm.tables import keep, shuffle_width
from ledgerloom.llm.words import hash_ngrams, hash_words, mix, text_slices
from ledgerloom.session import ship_package

SHINGLE_WORDS = 5
PERCENT = 75
RARE = 32  # shingles in at most so many distinct sets are indexed singly
CLASS_SIZE = 16  # one class of frequent shingles for so many shingles of a set
HUBS = 256
TILE = 512
SKETCH_WORDS = 8  # 64-bit words of a set's parity sketch
LOCAL_MEETING = 32  # entries that so many sets of one batch share are not met pair by pair
MEETING = 256  # nor are entries that so many sets share in all
COMMON_SHARE = 64  # shingles in more than a 64th of the sets skip the count by bucket
_COMMON_FREQ = np.iinfo(np.int32).max


def shingle_sets(column: pa.Array, n: int) -> Iterator[np.ndarray]:
    """Each text's sorted distinct shingle hashes; a shorter text is one shingle, an empty one none."""
    offsets, words = hash_words(column, lower=True)
    grams = hash_ngrams(words, n)
    for start, end in zip(offsets[:-1], offsets[1:], strict=True):
        if end - start >= n:
            yield np.unique(grams[start : end - n + 1])
        elif end > start:
            yield hash_ngrams(words[start:end], int(end - start)) ^ np.uint64(end - start)
        else:
            yield words[:0]


def _set_id(shingles: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def _describe(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    """Per document its set's size and id; the last row of each run also lists locally common shingles."""
    for batch in batches:
        for part in text_slices(batch, "text"):
            sets = list(shingle_sets(part.column("text"), n))
            ids = [_set_id(s) if len(s) else None for s in sets]
            distinct = {i: s for i, s in zip(ids, sets, strict=True) if i is not None}
            common = []
            if distinct:
                token, count = np.unique(np.concatenate(list(distinct.values())), return_counts=True)
                often = count >= max(16, len(distinct) / COMMON_SHARE / 2)
                common = [
                    {"token": t, "n": c}
                    for t, c in zip(token[often].view(np.int64).tolist(), count[often].tolist(), strict=True)
                ]
            kind = pa.list_(pa.struct([("token", pa.int64()), ("n", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(ids, pa.int64()),
                    pa.array([None] * (len(sets) - 1) + [common], kind),
                ],
                names=["id", "n_shingles", "set_id", "common"],
            )


def _post(batches: Iterator[pa.RecordBatch], n: int, buckets: int, common: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Postings of each distinct set, by shingle; those of common shingles need no count."""
    seen: set[int] = set()
    for batch in batches:
        for part in text_slices(batch, "text"):
            fresh: dict[int, np.ndarray] = {}
            for shingles in shingle_sets(part.column("text"), n):
                if len(shingles) > 1 and (key := _set_id(shingles)) not in seen:
                    seen.add(key)
                    fresh[key] = shingles
            if not fresh:
                continue
            ids = np.fromiter(fresh, np.int64, len(fresh))
            sizes = np.array([len(s) for s in fresh.values()], np.int64)
            owner, token = np.repeat(np.arange(len(ids)), sizes), np.concatenate(list(fresh.values()))
            if len(common):
                hit = common[np.minimum(np.searchsorted(common, token), len(common) - 1)] == token
                if hit.any():
                    freq = np.full(int(hit.sum()), _COMMON_FREQ)
                    yield from postings.deal(
                        (ids[owner[hit]] % buckets).astype(np.int32), owner[hit], token[hit], ids, sizes, freq, True
                    )
                owner, token = owner[~hit], token[~hit]
            yield from postings.deal((token % np.uint64(buckets)).astype(np.int32), owner, token, ids, sizes)


def _count(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """Shingles that two or more sets hold, with their counts, dealt out by set."""
    waiting = []
    for batch in batches:
        done = np.array(batch.column("done").to_pylist(), bool)
        if done.any():
            yield batch.filter(pa.array(done))
        waiting.append(batch.filter(pa.array(~done)))
    ids, sizes, owner, token, _ = postings.gather(waiting)
    order = np.lexsort((owner, token))
    owner, token = owner[order], token[order]
    once = np.ones(len(token), bool)  # the same set sent by several tasks counts once
    once[1:] = (token[1:] != token[:-1]) | (owner[1:] != owner[:-1])
    owner, token = owner[once], token[once]
    cuts = np.flatnonzero(np.concatenate(([True], token[1:] != token[:-1]))) if len(token) else np.zeros(0, int)
    counts = np.diff(np.append(cuts, len(token)))
    freq = np.repeat(counts, counts)
    shared = freq > 1
    owner, token, freq = owner[shared], token[shared], freq[shared]
    order = np.argsort(owner, kind="stable")
    owner, token, freq = owner[order], token[order], freq[order]
    yield from postings.deal((ids[owner] % buckets).astype(np.int32), owner, token, ids, sizes, freq, True)


def prefix_signatures(shared: np.ndarray, freq: np.ndarray, size: int, percent: int) -> np.ndarray:
    """Index entries of a set with ``size`` shingles, ``shared`` being those that other sets hold too.

    A linked set lacks at most ``spare`` of them. A prefix in which more than
    ``spare`` shingles would have to be missing before nothing indexed is
    shared cannot be passed by; each class of frequent shingles may share one
    without a pair. Class numbers depend on the size band, and linked sets lie
    in the same or the next band, so every set is indexed for both.
    """
    spare = size - -(-size * percent // 100)
    need = spare + 1 - (size - len(shared))
    if need <= 0:
        return shared[:0]
    order = np.lexsort((shared, freq))
    shared, rare = shared[order], freq[order] <= RARE
    band = math.floor(math.log(size) / math.log(100 / percent))
    out = []
    for level in (band, band + 1):
        classes = max(1, int((100 / percent) ** (level - 1) // CLASS_SIZE))
        group = np.where(rare, -1, (mix(shared) % np.uint64(classes)).astype(np.int64))
        gain = np.ones(len(shared), bool)
        frequent = np.flatnonzero(~rare)
        gain[frequent[np.unique(group[frequent], return_index=True)[1]]] = False
        end = int(np.searchsorted(np.cumsum(gain), need)) + 1
        head, group = shared[:end], group[:end]
        salt = mix(np.array([level], np.uint64))
        out.append(mix(head[group < 0] ^ salt))
        order = np.argsort(group, kind="stable")
        order = order[group[order] >= 0]
        head, group = head[order], group[order]
        for step in range(1, len(head)):  # pairs at this distance within a class
            same = group[step:] == group[:-step]
            if not same.any():
                break
            one, two = head[step:][same], head[:-step][same]
            out.append(mix(mix(np.minimum(one, two) ^ salt) + np.maximum(one, two)))
    return np.unique(np.concatenate(out))


def _index(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Sets that share enough to have a partner, with their shared shingles and index entries."""
    ids, sizes, owner, token, freq = postings.gather(batches)
    order = np.lexsort((token, owner))
    owner, token, freq = owner[order], token[order], freq[order]
    once = np.ones(len(token), bool)
    once[1:] = (token[1:] != token[:-1]) | (owner[1:] != owner[:-1])
    owner, token, freq = owner[once], token[once], freq[once]
    cuts = np.searchsorted(owner, np.arange(len(ids) + 1))
    rows: list[tuple] = []
    for k, (start, end) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
        entries = prefix_signatures(token[start:end], freq[start:end], int(sizes[k]), percent)
        if len(entries):
            rows.append((int(ids[k]), int(sizes[k]), token[start:end].tobytes(), entries.tobytes()))
        if len(rows) == 1000:
            yield _node_batch(rows)
            rows = []
    yield _node_batch(rows)


_NODES = pa.schema([("node", pa.int64()), ("size", pa.int32()), ("shingles", pa.binary()), ("entries", pa.binary())])


def _node_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([row[k] for row in rows], field.type) for k, field in enumerate(_NODES)], schema=_NODES
    )


def _edge_batch(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    pairs = np.unique(np.stack([a, b], axis=1)[a != b], axis=0)
    return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])


def parity_sketch(shared: np.ndarray) -> np.ndarray:
    """Bits that tell, for each bucket of shingles, whether the set has an odd number of them."""
    buckets = mix(shared ^ np.uint64(SKETCH_WORDS)) % np.uint64(64 * SKETCH_WORDS)
    odd = np.bincount(buckets.astype(np.int64), minlength=64 * SKETCH_WORDS) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.uint64)


def _runs(token: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal tokens starts, and its length."""
    cuts = np.flatnonzero(np.concatenate(([True], token[1:] != token[:-1]))) if len(token) else np.zeros(0, int)
    return cuts, np.diff(np.append(cuts, len(token)))


def _deal_entries(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """Index entries by bucket, with their sets' sketches and spare differences.

    Of an entry that very many sets of the batch share, the smallest set stands for all: the others
    link to it, in rows that are already edges (``done``).
    """
    for batch in batches:
        lists = [np.frombuffer(x, np.uint64) for x in batch.column("entries").to_pylist()]
        shared = [np.frombuffer(x, np.uint64) for x in batch.column("shingles").to_pylist()]
        ids = np.array(batch.column("node").to_pylist(), np.int64)
        if not len(ids):
            continue
        sketches = np.stack([parity_sketch(x) for x in shared])
        # What a set holds alone is a difference to any other set.
        sizes = np.array(batch.column("size").to_pylist(), np.int64)
        alone = sizes - [len(x) for x in shared]
        notes = np.column_stack([sketches, alone.astype(np.uint64)])
        owner, token = np.repeat(np.arange(len(ids)), [len(x) for x in lists]), np.concatenate(lists)
        order = np.lexsort((ids[owner], token))
        owner, token = owner[order], token[order]
        cuts, lengths = _runs(token)
        crowded, first = np.repeat(lengths > LOCAL_MEETING, lengths), np.repeat(owner[cuts], lengths)
        stays = ~crowded
        stays[cuts] = True
        if not stays.all():
            pairs = np.unique(np.stack([owner[~stays], first[~stays]], axis=1), axis=0)
            yield from postings.deal(
                (ids[pairs[:, 0]] % buckets).astype(np.int32), np.arange(len(pairs)), ids[pairs[:, 1]].view(np.uint64),
                ids[pairs[:, 0]], np.zeros(len(pairs)), done=True,
            )
        owner, token, freq = owner[stays], token[stays], crowded[stays].astype(np.int32)
        order = np.argsort(owner, kind="stable")
        owner, token, freq = owner[order], token[order], freq[order]
        yield from postings.deal((token % np.uint64(buckets)).astype(np.int32), owner, token, ids, sizes, freq, notes=notes)


def _meet(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Connects the sets that share an entry and may overlap enough, or that share it with very many, by the fewest edges."""
    waiting = []
    for batch in batches:
        done = np.array(batch.column("done").to_pylist(), bool)
        if done.any():
            ids, _, owner, other, _ = postings.gather([batch.filter(pa.array(done))])
            yield _edge_batch(ids[owner], other.view(np.int64))
        waiting.append(batch.filter(pa.array(~done)))
    ids, sizes, owner, token, crowded, notes = postings.gather_noted(waiting, SKETCH_WORDS + 1)
    sketches, alone = notes[:, :-1], notes[:, -1].astype(np.int64)
    order = np.lexsort((owner, token))
    owner, token, crowded = owner[order], token[order], crowded[order]
    cuts, lengths = _runs(token)
    if not len(cuts):
        return
    star = np.repeat((lengths > MEETING) | (np.maximum.reduceat(crowded, cuts) > 0), lengths)
    group = group_links(np.arange(len(ids)), owner[star], np.repeat(owner[cuts], lengths)[star])
    owner, token = owner[~star], token[~star]
    for step in range(1, MEETING):  # pairs at this distance within an entry
        at = np.flatnonzero(token[step:] == token[:-step])
        if not len(at):
            break
        pairs = np.unique(np.stack([owner[at], owner[at + step]], axis=1), axis=0)
        pairs = pairs[group[pairs[:, 0]] != group[pairs[:, 1]]]
        for start in range(0, len(pairs), 1 << 16):
            a, b = pairs[start : start + (1 << 16)].T
            differ = np.bitwise_count(sketches[a] ^ sketches[b]).sum(axis=1, dtype=np.int64) + alone[a] + alone[b]
            near = (100 + percent) * differ <= (100 - percent) * (sizes[a].astype(np.int64) + sizes[b])
            group = group_links(group, a[near], b[near])
    yield _edge_batch(ids, ids[group])


def candidate_blocks(nodes: DataFrame, percent: int, buckets: int) -> DataFrame:
    """``(node, component)``: sets that may be linked, directly or through others, share a component."""
    edges = (
        nodes.mapInArrow(partial(_deal_entries, buckets=buckets), postings.SCHEMA)
        .repartitionById(buckets, "bucket").mapInArrow(partial(_meet, percent=percent), "a bigint, b bigint")
    )
    return connected_components(edges)


def _compare(nodes: pa.Table, hubs: pa.Table, percent: int) -> pa.Table:
    """Exact links between ``nodes`` and ``hubs``, as the fewest edges that connect the same groups."""
    ids = np.array(nodes["node"].to_pylist() + hubs["node"].to_pylist(), np.int64)
    count = len(nodes)
    group = np.arange(len(ids))
    if count and len(hubs):
        lists = [np.frombuffer(x, np.uint64) for x in nodes["shingles"].to_pylist()]
        token = np.concatenate(lists)
        order = np.argsort(token, kind="stable")
        owner, token = np.repeat(np.arange(count), [len(x) for x in lists])[order], token[order]
        sizes = np.array(nodes["size"].to_pylist(), np.int64)
        for k, (size, blob) in enumerate(zip(hubs["size"].to_pylist(), hubs["shingles"].to_pylist(), strict=True)):
            own = np.frombuffer(blob, np.uint64)
            low, high = np.searchsorted(token, own), np.searchsorted(token, own, side="right")
            spans = high - low
            at = np.repeat(low - np.concatenate(([0], np.cumsum(spans)[:-1])), spans) + np.arange(spans.sum())
            both = np.bincount(owner[at], minlength=count)
            linked = np.flatnonzero(100 * both >= percent * (sizes + size - both))
            joined = np.unique(group[np.append(linked, count + k)])
            if len(joined) > 1:
                group[np.isin(group, joined)] = joined[0]
    edges = _edge_batch(ids, ids[group])
    return pa.Table.from_batches([edges])


def _link(nodes: DataFrame, blocks: DataFrame, percent: int) -> DataFrame:
    """The exact groups within each block, as ``(node, component)``."""
    members = blocks.select("node", F.col("component").alias("block"))
    sizes = members.groupBy("block").agg(F.count("*").alias("members"))
    # Sizes join the members first, so that the shingles are moved only once.
    state = keep(nodes.select("node", "size", "shingles").join(members.join(sizes, "block"), "node"), "blocks")
    tiled = state.withColumn("tile", F.expr(f"pmod(xxhash64(node, 1), ceil(members / {TILE}))"))
    todo = state.select("node", "block", "members").withColumn("left", F.col("members"))
    compared, groups = None, None
    while True:
        chosen = keep(todo.where(F.expr(f"pmod(xxhash64(node, 2), left) < {HUBS}")).select("node"), "hubs")
        hubs = state.join(chosen, "node").select(
            *[F.col(name).alias(name) for name in ("block", "node", "size", "shingles")],
            F.explode(F.expr(f"sequence(0, cast(ceil(members / {TILE}) as bigint) - 1)")).alias("tile"),
        )
        found = keep(
            tiled.groupBy("block", "tile").cogroup(hubs.groupBy("block", "tile"))
            .applyInArrow(partial(_compare, percent=percent), "a bigint, b bigint"),
            "links",
        )
        compared = chosen if compared is None else compared.unionByName(chosen)
        known = found if groups is None else found.unionByName(groups.toDF("a", "b"))
        groups = keep(connected_components(known), "groups")
        # Only blocks with more nodes than hubs can have pairs that were not compared.
        large = state.where(F.col("members") > HUBS).select("node", "block", "members").join(groups, "node", "left")
        large = large.withColumn("component", F.coalesce("component", "node"))
        largest = (
            large.groupBy("block", "component").agg(F.count("*").alias("n"))
            .groupBy("block").agg(F.max(F.struct("n", "component")).alias("top"))
        )
        rest = (
            large.join(largest, "block").where(F.col("component") != F.col("top.component"))
            .join(compared, "node", "left_anti")
        )
        counts = rest.groupBy("block").agg(F.count("*").alias("left"))
        todo = keep(rest.select("node", "block", "members").join(counts, "block"), "uncompared")
        if todo.isEmpty():
            return groups


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT,
) -> DataFrame:
    """``(id, n_shingles, component_id)`` for every row of ``docs``.

    Words are runs of characters other than ASCII white space, compared with
    A-Z lower-cased. A text of fewer than ``shingle_words`` words is one
    shingle. Null, empty and blank texts have no shingle, link with nothing and
    name themselves as component. Rows that repeat an id each get a row.
    ``component_id`` is the smallest id that links lead to, its own included.
    Rows without an id take part, but a group of nothing else has no ``component_id``.
    Other columns of ``docs`` are not read.
    """
    spark = docs.sparkSession
    ship_package(spark)
    buckets = shuffle_width(spark)
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    described = keep(
        texts.mapInArrow(
            partial(_describe, n=shingle_words),
            "id bigint, n_shingles bigint, set_id bigint, common array<struct<token: bigint, n: bigint>>",
        ),
        "shingle-sets",
    )
    # At most COMMON_SHARE times the mean set size pass this test, however many documents there are.
    least = described.count() // COMMON_SHARE
    common = (
        described.select(F.explode("common").alias("c")).groupBy("c.token").agg(F.sum("c.n").alias("n"))
        .where(F.col("n") > max(least, 16)).select("token").toPandas()["token"].to_numpy(np.int64)
    )
    common = np.sort(common.view(np.uint64))
    possible = keep(
        possible_partners(texts, partial(shingle_sets, n=shingle_words), _set_id, percent, buckets)
        .withColumnRenamed("id", "possible_id"),
        "possible",
    )
    nodes = keep(
        texts.join(possible, F.col("id").eqNullSafe(F.col("possible_id")), "left_semi").mapInArrow(partial(_post, n=shingle_words, buckets=buckets, common=common), postings.SCHEMA)
        .repartitionById(buckets, "bucket")
        .mapInArrow(partial(_count, buckets=buckets), postings.SCHEMA)
        .repartitionById(buckets, "bucket")
        .mapInArrow(partial(_index, percent=percent), "node bigint, size int, shingles binary, entries binary"),
        "nodes",
    )
    groups = _link(nodes, candidate_blocks(nodes, percent, buckets), percent)
    owners = (
        described.where("set_id is not null").groupBy("set_id").agg(F.min("id").alias("first_id"))
        .join(groups, F.col("set_id") == F.col("node"), "left")
        .select("set_id", "first_id", F.coalesce("component", "set_id").alias("component"))
    )
    # Stored before it is joined, so that the join may split a component with very many sets.
    smallest = keep(owners.groupBy("component").agg(F.min("first_id").alias("component_id")), "smallest")
    named = keep(owners.join(smallest, "component").select("set_id", "component_id"), "components")
    return described.join(named, "set_id", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id")
    )
