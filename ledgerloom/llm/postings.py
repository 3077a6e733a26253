"""Postings (token, owner) packed into one binary row per bucket.

Moving single postings as rows would cost a row's overhead for every few bytes.
Here each task sends one row per bucket, holding numpy arrays, and the task
that owns the bucket reads them back as arrays.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

SCHEMA = "bucket int, done boolean, owners binary, sizes binary, counts binary, tokens binary, freqs binary, notes binary"
_ARROW = pa.schema(
    [("bucket", pa.int32()), ("done", pa.bool_())]
    + [(name, pa.binary()) for name in ("owners", "sizes", "counts", "tokens", "freqs", "notes")]
)


def deal(
    bucket: np.ndarray, owner: np.ndarray, token: np.ndarray, ids: np.ndarray, sizes: np.ndarray,
    freq: np.ndarray | None = None, done: bool = False, notes: np.ndarray | None = None,
) -> Iterator[pa.RecordBatch]:
    """Pack postings by ``bucket``; ``owner`` indexes ``ids``, ``sizes`` and ``notes`` and must not fall within a bucket."""
    if not len(bucket):
        return
    order = np.argsort(bucket, kind="stable")
    bucket, owner, token = bucket[order], owner[order], token[order]
    freq = np.zeros(0, np.int32) if freq is None else freq[order].astype(np.int32)
    cuts = np.flatnonzero(np.diff(bucket, prepend=-1))
    rows = []
    for start, end in zip(cuts, np.append(cuts[1:], len(bucket)), strict=True):
        first = np.flatnonzero(np.diff(owner[start:end], prepend=-1))
        who = owner[start:end][first]
        rows.append((
            int(bucket[start]), done, ids[who].tobytes(), sizes[who].astype(np.int32).tobytes(),
            np.diff(np.append(first, end - start)).astype(np.int32).tobytes(),
            token[start:end].tobytes(), freq[start:end].tobytes(), b"" if notes is None else notes[who].tobytes(),
        ))
    yield pa.RecordBatch.from_arrays(
        [pa.array(column, field.type) for column, field in zip(zip(*rows, strict=True), _ARROW, strict=True)],
        schema=_ARROW,
    )


def gather(batches: Iterable[pa.RecordBatch]) -> tuple[np.ndarray, ...]:
    """All postings of the given rows: ids, sizes, and per posting the owner's index, token and frequency.

    An owner may arrive in many rows; its postings then share one index.
    """
    return gather_noted(batches, 0)[:5]


def gather_noted(batches: Iterable[pa.RecordBatch], width: int) -> tuple[np.ndarray, ...]:
    """As :func:`gather`, and each owner's ``width`` noted numbers."""
    parts: dict[str, list[bytes]] = {name: [] for name in ("owners", "sizes", "counts", "tokens", "freqs", "notes")}
    for batch in batches:
        for name, values in parts.items():
            values.extend(batch.column(name).to_pylist())
    kinds = {"owners": np.int64, "sizes": np.int32, "counts": np.int32, "tokens": np.uint64, "freqs": np.int32, "notes": np.uint64}
    read = {name: np.frombuffer(b"".join(values), kinds[name]) for name, values in parts.items()}
    ids, first, index = np.unique(read["owners"], return_index=True, return_inverse=True)
    notes = read["notes"].reshape(-1, width)[first] if width else read["notes"]
    return ids, read["sizes"][first], np.repeat(index, read["counts"]), read["tokens"], read["freqs"], notes
