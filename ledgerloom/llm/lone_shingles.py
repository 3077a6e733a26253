"""A first look at shingle sets that drops those which cannot have a near duplicate.

A set that overlaps another by ``percent`` lacks few of its shingles there. One with more shingles
that no other set holds has no partner, and its postings need not be moved. Half of the
shingles, the same half in every set, are enough to show that for most sets.

Each run of texts sends one row per bucket with 32-bit marks of its shingles. Equal marks of
different shingles only let a set pass, they never drop one. The bucket's task answers
with the marks it saw once, and the run's rows are judged by their number.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.words import text_slices

_NO_OWNER = 0xFFFF  # of a shingle that several sets of a run hold
_RUN_ROWS = 1 << 15
_MARKS = pa.schema([("bucket", pa.int32()), ("run", pa.int64()), ("owners", pa.binary()), ("marks", pa.binary())])
_MARKS_SQL = "bucket int, run bigint, owners binary, marks binary, members array<struct<id: bigint, set_id: bigint, spare: bigint>>"
_MEMBERS = pa.list_(pa.struct([("id", pa.int64()), ("set_id", pa.int64()), ("spare", pa.int64())]))
_SCHEMA = _MARKS.append(pa.field("members", _MEMBERS))


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([row[k] for row in rows], f.type) for k, f in enumerate(_SCHEMA)], schema=_SCHEMA)


def _mark(batches: Iterator[pa.RecordBatch], sets_of: Callable, set_id: Callable, percent: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """Per run of texts its distinct sets (``members``), and per bucket the marks of their shingles."""
    for batch in batches:
        for part in text_slices(batch, "text"):
            for at in range(0, len(part), _RUN_ROWS):
                some = part.slice(at, _RUN_ROWS)
                sets: dict[int, tuple] = {}
                for row, shingles in zip(some.column("id").to_pylist(), sets_of(some.column("text")), strict=True):
                    if len(shingles) > 1:
                        sets.setdefault(set_id(shingles), (row, shingles))
                if not sets:
                    continue
                members = [
                    {"id": row, "set_id": key, "spare": len(s) - -(-len(s) * percent // 100)} for key, (row, s) in sets.items()
                ]
                run = int.from_bytes(hashlib.blake2b(repr(members).encode(), digest_size=8).digest(), "little", signed=True)
                token = np.concatenate([s for _, s in sets.values()])
                owner = np.repeat(np.arange(len(sets), dtype=np.uint16), [len(s) for _, s in sets.values()])
                half = token >> np.uint64(31) & np.uint64(1) == 0
                token, first, count = np.unique(token[half], return_index=True, return_counts=True)
                owner = np.where(count > 1, _NO_OWNER, owner[half][first]).astype(np.uint16)
                bucket = (token % np.uint64(buckets)).astype(np.int32)
                order = np.argsort(bucket, kind="stable")
                bucket, owner, mark = bucket[order], owner[order], (token[order] >> np.uint64(32)).astype(np.uint32)
                cuts = np.flatnonzero(np.diff(bucket, prepend=-1))
                rows = [(run % buckets, run, None, None, members)]
                for start, end in zip(cuts, np.append(cuts[1:], len(bucket)), strict=True):
                    rows.append((int(bucket[start]), run, owner[start:end].tobytes(), mark[start:end].tobytes(), None))
                yield _batch(rows)


def _answer(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """For each run the owners of the marks that nothing else in the bucket has; members pass through."""
    runs, owners, marks = [], [], []
    for batch in batches:
        lists = batch.column("members").is_valid()
        if lists.true_count:
            yield batch.filter(lists)
        batch = batch.filter(pc.invert(lists))
        runs += batch.column("run").to_pylist()
        owners += batch.column("owners").to_pylist()
        marks += batch.column("marks").to_pylist()
    if not runs:
        return
    mark = np.frombuffer(b"".join(marks), np.uint32)
    order = np.argsort(mark, kind="stable")
    differs = np.concatenate(([True], mark[order][1:] != mark[order][:-1], [True]))
    lone = np.zeros(len(mark), bool)
    lone[order[differs[1:] & differs[:-1]]] = True
    at = 0
    for run, blob in zip(runs, owners, strict=True):
        owner = np.frombuffer(blob, np.uint16)
        found = owner[lone[at : at + len(owner)] & (owner != _NO_OWNER)]
        at += len(owner)
        if len(found):
            yield _batch([(run % buckets, run, found.tobytes(), None, None)])


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One text for each set of a run that may have a partner."""
    members: dict[int, list[dict]] = {}
    lone: dict[int, list[bytes]] = {}
    for batch in batches:
        for run, owners, listed in zip(*(batch.column(k).to_pylist() for k in ("run", "owners", "members")), strict=True):
            if listed is None:
                lone.setdefault(run, []).append(owners)
            else:
                members[run] = listed
    for run, listed in members.items():
        count = np.bincount(np.frombuffer(b"".join(lone.get(run, [])), np.uint16), minlength=len(listed))
        stay = [m for m, n in zip(listed, count.tolist(), strict=True) if n <= m["spare"]]
        yield pa.RecordBatch.from_arrays(
            [pa.array([m[k] for m in stay], pa.int64()) for k in ("id", "set_id")], names=["id", "set_id"]
        )


def possible_partners(texts: DataFrame, sets_of: Callable, set_id: Callable, percent: int, buckets: int) -> DataFrame:
    """``(id)`` of one text in ``texts (id, text)`` for each set that may overlap another by ``percent``.

    ``sets_of`` gives the shingle sets of a column of texts, ``set_id`` a number that names a set.
    """
    found = (
        texts.mapInArrow(partial(_mark, sets_of=sets_of, set_id=set_id, percent=percent, buckets=buckets), _MARKS_SQL)
        .repartitionById(buckets, "bucket").mapInArrow(partial(_answer, buckets=buckets), _MARKS_SQL)
        .repartitionById(buckets, "bucket").mapInArrow(_judge, "id bigint, set_id bigint")
    )
    return found.groupBy("set_id").agg(F.min("id").alias("id")).select("id").distinct()
