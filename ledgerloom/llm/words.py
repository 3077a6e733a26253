"""Words of many texts at once, as 64-bit hashes in numpy arrays.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return, so accents, other scripts and no-break spaces belong
to words. Texts are scanned in blocks of bounded size, so a text of any length
needs eight bytes per word and not a multiple of its length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18

_BASE = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_BYTE_LOWER = _BYTE.copy()
_BYTE_LOWER[65:91] = _BYTE[97:123]


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP = _powers(int(_BASE), BLOCK_BYTES + 1)
_DOWN = _powers(pow(int(_BASE), -1, 1 << 64), BLOCK_BYTES + 1)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column, end to end, and each text's offsets; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, dtype=np.uint8)
    return (raw[offsets[0] : offsets[-1]], offsets - offsets[0]) if len(column) else (raw[:0], np.zeros(1, np.int64))


Trim = Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def _hash_span(
    raw: np.ndarray, table: np.ndarray, text_starts: np.ndarray, trim: Trim | None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte, hash and kind of each word in ``raw``; words end at spaces and where a text starts."""
    solid = ~_SPACE[raw]
    edge = np.zeros(len(raw) + 1, dtype=bool)
    edge[text_starts] = True
    edge[0] = edge[-1] = True
    starts = np.flatnonzero(solid & (edge[:-1] | np.concatenate(([True], ~solid[:-1]))))
    ends = np.flatnonzero(solid & (edge[1:] | np.concatenate((~solid[1:], [True])))) + 1
    first, kinds = starts, np.zeros(len(starts), np.int8)
    if trim is not None:
        starts, ends, kinds = trim(raw, starts, ends)
    up, down = (_UP, _DOWN) if len(raw) <= BLOCK_BYTES else (
        _powers(int(_UP[1]), len(raw) + 1), _powers(int(_DOWN[1]), len(raw) + 1))
    total = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(table[raw] * up[: len(raw)], out=total[1:])
    return first, mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64)), kinds


def hash_words(column: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Word offsets of each text (one more than texts) and the hash of every word.

    ``lower`` makes A-Z equal to a-z and leaves all other characters alone.
    """
    return hash_trimmed_words(column, lower, None)[:2]


def hash_trimmed_words(column: pa.Array, lower: bool, trim: Trim | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """As :func:`hash_words`, with each word's kind.

    ``trim(raw, starts, ends)`` may narrow the words before they are hashed,
    and says of what kind each is.
    """
    raw, offsets = text_bytes(column)
    table = _BYTE_LOWER if lower else _BYTE
    starts, hashes, kinds, at = [], [], [], 0
    while at < len(raw):
        end = min(at + BLOCK_BYTES, len(raw))
        while end < len(raw):  # move the cut to a space, so that no word is split
            spaces = np.flatnonzero(_SPACE[raw[max(at, end - 4096) : end]])
            if len(spaces):
                end = max(at, end - 4096) + int(spaces[-1]) + 1
                break
            ahead = np.flatnonzero(_SPACE[raw[end : end + BLOCK_BYTES]])
            end = end + int(ahead[0]) + 1 if len(ahead) else min(end + BLOCK_BYTES, len(raw))
            if len(ahead):
                break
        inner = offsets[np.searchsorted(offsets, at) : np.searchsorted(offsets, end)] - at
        first, found, kind = _hash_span(raw[at:end], table, inner, trim)
        starts.append(first + at)
        hashes.append(found)
        kinds.append(kind)
        at = end
    if not starts:
        return np.zeros(len(offsets), dtype=np.int64), np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int8)
    return np.searchsorted(np.concatenate(starts), offsets), np.concatenate(hashes), np.concatenate(kinds)


def hash_ngrams(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` consecutive words; empty when there are fewer."""
    count = len(words) - n + 1
    if count <= 0:
        return np.empty(0, dtype=np.uint64)
    out = np.zeros(count, dtype=np.uint64)
    for j in range(n):
        out = (out + words[j : j + count]) * _BASE
        out ^= out >> np.uint64(29)
    return mix(out)


def text_slices(batch: pa.RecordBatch, text: str, most_bytes: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``most_bytes`` together."""
    _, offsets = text_bytes(batch.column(text))
    at = 0
    while at < len(batch):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most_bytes, side="right")) - 1)
        yield batch.slice(at, end - at)
        at = end
