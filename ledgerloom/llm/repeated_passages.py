"""Passages that repeat text of earlier documents, cut out word by word.

A window is 50 consecutive words. Every window belongs to the smallest id among
the documents it occurs in, and is removed from all others. Tasks settle the
windows that their own documents share and send one posting for each distinct
window to the task that owns its hash. What comes back to a document is the
list of its windows that belong to earlier ones.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm import postings
from ledgerloom.llm.tables import keep, shuffle_width
from ledgerloom.llm.words import hash_ngrams, hash_words, text_slices
from ledgerloom.session import ship_package

WINDOW_WORDS = 50
SLOTS = 1 << 20
LAST_ID = (1 << 63) - 1


def _windows(column: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows within one text each, and the text's number."""
    offsets, words = hash_words(column)
    grams = hash_ngrams(words, n)
    text = np.repeat(np.arange(len(column)), np.diff(offsets))[: len(grams)]
    inside = np.arange(len(grams)) + n <= offsets[text + 1]
    return grams[inside], text[inside]


def _own_and_owe(token: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the distinct (token, owner) postings, and which of them are not their token's first owner."""
    order = np.lexsort((owner, token))
    token, owner = token[order], owner[order]
    new = np.concatenate(([True], token[1:] != token[:-1])) if len(token) else np.zeros(0, bool)
    distinct = new.copy()
    distinct[1:] |= owner[1:] != owner[:-1]
    return order[distinct], ~new[distinct]


def _post(batches: Iterator[pa.RecordBatch], n: int, buckets: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, "text"):
            token, text = _windows(part.column("text"), n)
            ids, rank = np.unique(part.column("id").to_numpy(zero_copy_only=False), return_inverse=True)
            order, later = _own_and_owe(token, rank[text])
            for chosen, done in ((order[later], True), (order[~later], False)):
                chosen = chosen[np.argsort(rank[text[chosen]], kind="stable")]
                owner, mine = rank[text[chosen]], token[chosen]
                bucket = ids[owner] % buckets if done else mine % np.uint64(buckets)
                yield from postings.deal(bucket.astype(np.int32), owner, mine, ids, np.zeros(len(ids)), done=done)


def _settle(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """Sends windows back to the documents that do not own them."""
    waiting = []
    for batch in batches:
        done = np.array(batch.column("done").to_pylist(), bool)
        if done.any():
            yield batch.filter(pa.array(done))
        waiting.append(batch.filter(pa.array(~done)))
    ids, _, owner, token, _ = postings.gather(waiting)
    order, later = _own_and_owe(token, owner)
    order = order[later]
    order = order[np.argsort(owner[order], kind="stable")]
    owner, token = owner[order], token[order]
    yield from postings.deal((ids[owner] % buckets).astype(np.int32), owner, token, ids, np.zeros(len(ids)), done=True)


def _by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ids, _, owner, token, _ = postings.gather(batches)
    order = np.argsort(owner, kind="stable")
    owner, token = owner[order], token[order]
    cuts = np.searchsorted(owner, np.arange(len(ids) + 1))
    for at in range(0, len(ids), 1000):
        some = range(at, min(at + 1000, len(ids)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids[at : at + 1000]), pa.array([token[cuts[k] : cuts[k + 1]].tobytes() for k in some], pa.binary())],
            names=["owner", "windows"],
        )


def without_windows(text: Column, windows: Column, n: int = WINDOW_WORDS) -> Column:
    """Counts and hash of a text after removing every word that one of ``windows`` covers."""

    @F.arrow_udf("struct<n_words: bigint, n_removed: bigint, kept_sha256: string, kept_text: string>")
    def cut(texts: pa.Array, listed: pa.Array) -> pa.Array:
        rows = []
        for one, blob in zip(texts.cast(pa.binary()), listed, strict=True):
            words, gone = (one.as_py() or b"").split(), 0
            kept, blob = words, blob.as_py()
            if blob:
                hashes, _ = _windows(pa.array([one.as_py()]), n)
                hit = np.flatnonzero(np.isin(hashes, np.frombuffer(blob, np.uint64)))
                change = np.zeros(len(words) + 1, np.int64)
                np.add.at(change, hit, 1)
                np.add.at(change, hit + n, -1)
                free = np.flatnonzero(np.cumsum(change)[:-1] == 0)
                gone, kept = len(words) - len(free), [words[k] for k in free]
            left = b" ".join(kept)
            rows.append({
                "n_words": len(words), "n_removed": gone, "kept_sha256": hashlib.sha256(left).hexdigest(),
                "kept_text": left.decode() if gone else None,
            })
        return pa.array(rows, pa.struct([
            ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_sha256", pa.string()), ("kept_text", pa.string()),
        ]))

    return cut(text, windows)


def remove_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window_words: int = WINDOW_WORDS
) -> DataFrame:
    """``(id, n_words, n_removed, kept_sha256, kept_text)`` for every row of ``docs``.

    Every word is removed that lies in a window whose words also follow each
    other in a document with a smaller id. Words are runs of characters other
    than ASCII white space and are compared as they are. ``kept_text`` joins the
    remaining words by one space; it is null where nothing was removed. Null,
    blank and short texts lose nothing. Rows that repeat an id count as one
    document. So do rows without an id, which come after all others: they lose
    what any document with an id has, and take nothing from it. Other columns of
    ``docs`` are not read.
    """
    spark = docs.sparkSession
    ship_package(spark)
    buckets = shuffle_width(spark)
    given = F.col(id_col).cast("bigint")
    texts = docs.select(
        F.coalesce(given, F.lit(LAST_ID)).alias("id"), given.isNull().alias("unnamed"), F.col(text_col).alias("text")
    )
    repeated = keep(
        texts.select("id", "text").mapInArrow(partial(_post, n=window_words, buckets=buckets), postings.SCHEMA)
        .repartitionById(buckets, "bucket")
        .mapInArrow(partial(_settle, buckets=buckets), postings.SCHEMA)
        .repartitionById(buckets, "bucket")
        .mapInArrow(_by_document, "owner bigint, windows binary"),
        "repeated-windows",
    )
    # Most documents repeat nothing. A table of at most SLOTS numbers tells which
    # ones may, so that only their texts are shuffled.
    def slot(name: str) -> Column:
        return F.pmod(F.xxhash64(name), F.lit(SLOTS))

    touched = F.broadcast(repeated.select(slot("owner").alias("slot")).distinct())
    texts = texts.withColumn("slot", slot("id"))
    some = texts.join(touched, "slot", "left_semi").join(repeated, F.col("id") == F.col("owner"), "left")
    rest = texts.join(touched, "slot", "left_anti").withColumn("windows", F.lit(None).cast("binary"))
    columns = ["id", "unnamed", "text", "windows"]
    both = some.select(columns).unionByName(rest.select(columns))
    return both.withColumn("r", without_windows(F.col("text"), F.col("windows"), window_words)).select(
        F.when(~F.col("unnamed"), F.col("id")).alias(id_col), "r.*"
    )
