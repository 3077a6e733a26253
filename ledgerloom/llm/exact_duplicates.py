"""Exact duplicates, found by keeping whole texts in compressed radix tries.

Every task puts its texts into a trie. Equal texts end in the same leaf, which
holds how many there were and the id that stays. The distinct texts then go to
the task that owns their length and content hash, sorted by both, and are put
into a trie again. So texts are compared byte by byte, never by hash alone, and
a text that a third of all documents repeat reaches its owner once per task.
When a trie exceeds its memory limit, its finished subtrees are written out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.tables import keep, shuffle_width
from ledgerloom.llm.words import text_slices
from ledgerloom.session import ship_package

TRIE_BYTES = 64 << 20


class Leaf:
    __slots__ = ("copies", "digest", "key", "members", "owner")

    def __init__(self, key: bytes):
        self.key, self.owner, self.copies, self.digest, self.members = key, None, 0, "", []

    def add(self, owner: int | None, copies: int, largest: bool) -> None:
        if owner is not None:
            better = self.owner is None or (owner > self.owner if largest else owner < self.owner)
            self.owner = owner if better else self.owner
        self.copies += copies


class Fork:
    __slots__ = ("at", "next")

    def __init__(self, at: int):
        self.at, self.next = at, {}


def _byte(key: bytes, at: int) -> int:
    return key[at] if at < len(key) else -1


def _first_difference(a: bytes, b: bytes) -> int:
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class PatriciaTrie:
    """Byte strings in a radix trie whose forks hold only the position at which keys part."""

    def __init__(self):
        self.root: Fork | Leaf | None = None
        self.held = 0

    def leaf(self, key: bytes) -> Leaf:
        """The leaf of ``key``, made if it is new."""
        node = self.root
        while isinstance(node, Fork):
            node = node.next.get(_byte(key, node.at)) or next(iter(node.next.values()))
        if node is not None and node.key == key:
            return node
        new = Leaf(key)
        self.held += len(key) + 300
        if node is None:
            self.root = new
            return new
        at = _first_difference(key, node.key)
        above, node = None, self.root
        while isinstance(node, Fork) and node.at < at:
            above, node = node, node.next[_byte(key, node.at)]
        if not (isinstance(node, Fork) and node.at == at):
            fork = Fork(at)
            below = node
            while isinstance(below, Fork):
                below = next(iter(below.next.values()))
            fork.next[_byte(below.key, at)] = node
            if above is None:
                self.root = fork
            else:
                above.next[_byte(key, above.at)] = fork
            node = fork
        node.next[_byte(key, at)] = new
        return new

    def drain(self) -> Iterator[Leaf]:
        """All leaves; the trie is empty afterwards."""
        stack, self.root, self.held = [self.root] if self.root else [], None, 0
        while stack:
            node = stack.pop()
            if isinstance(node, Fork):
                stack.extend(node.next.values())
            else:
                yield node


_ROWS = pa.schema([
    ("id", pa.int64()), ("text_sha256", pa.string()), ("member", pa.int64()), ("owner", pa.int64()),
    ("copies", pa.int64()), ("length", pa.int64()), ("body", pa.binary()),
])


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], f.type) for k, f in enumerate(schema)], schema=schema)


def _collapse(batches: Iterator[pa.RecordBatch], largest: bool) -> Iterator[pa.RecordBatch]:
    """A row for each document, naming its distinct text, and a row for each distinct text of the task."""
    trie, made = PatriciaTrie(), TaskContext.get().partitionId() << 33

    def texts() -> Iterator[pa.RecordBatch]:
        rows = []
        for leaf in trie.drain():
            rows.append((None, leaf.digest, leaf.members[0], leaf.owner, leaf.copies, len(leaf.key), leaf.key))
            if len(rows) == 200:
                yield _batch(rows, _ROWS)
                rows = []
        yield _batch(rows, _ROWS)

    for batch in batches:
        for part in text_slices(batch, "text"):
            rows = []
            keys = part.column("text").cast(pa.binary()).to_pylist()
            for doc, key in zip(part.column("id").to_pylist(), keys, strict=True):
                key = (key or b"").lower()  # of bytes: A-Z only
                leaf = trie.leaf(key)
                if not leaf.copies:
                    leaf.digest, leaf.members = hashlib.sha256(key).hexdigest(), [made]
                    made += 1
                leaf.add(doc, 1, largest)
                rows.append((doc, leaf.digest, leaf.members[0], None, None, None, None))
            yield _batch(rows, _ROWS)
            if trie.held > TRIE_BYTES:
                yield from texts()
    yield from texts()


_OWNED = pa.schema([("member", pa.int64()), ("keep_id", pa.int64()), ("group_size", pa.int64())])


def _settle(batches: Iterator[pa.RecordBatch], largest: bool) -> Iterator[pa.RecordBatch]:
    """The final owner of each distinct text; rows come sorted by length and hash."""
    trie, last = PatriciaTrie(), None

    def owners() -> pa.RecordBatch:
        return _batch([(m, leaf.owner, leaf.copies) for leaf in trie.drain() for m in leaf.members], _OWNED)

    for batch in batches:
        columns = [batch.column(n).to_pylist() for n in ("length", "text_sha256", "member", "owner", "copies", "body")]
        for length, digest, member, owner, copies, body in zip(*columns, strict=True):
            if trie.held > TRIE_BYTES and (length, digest) != last:  # nothing can still join an earlier subtree
                yield owners()
            last = (length, digest)
            leaf = trie.leaf(length.to_bytes(8, "big") + bytes.fromhex(digest) + body)
            leaf.add(owner, copies, largest)
            leaf.members.append(member)
    yield owners()


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep_largest: bool = True
) -> DataFrame:
    """``(id, keep_id, group_size, kept, text_sha256)`` for every row of ``docs``.

    Texts are equal when they are identical after lower-casing A-Z; null counts
    as empty. Of equal texts the row with the largest id stays, or the smallest.
    Rows that repeat both id and text are all marked as kept. A row without an id
    stays only if no row of equal text has one. Other columns of ``docs`` are not
    read.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    rows = keep(
        texts.mapInArrow(
            partial(_collapse, largest=keep_largest),
            "id bigint, text_sha256 string, member bigint, owner bigint, copies bigint, length bigint, body binary",
        ),
        "distinct-texts",
    )
    owned = (
        rows.where("body is not null").drop("id")
        .repartition(shuffle_width(spark), "length", "text_sha256").sortWithinPartitions("length", "text_sha256")
        .mapInArrow(partial(_settle, largest=keep_largest), "member bigint, keep_id bigint, group_size bigint")
    )
    members = rows.where("body is null").select("id", "text_sha256", "member")
    return members.join(owned, "member").select(
        F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
