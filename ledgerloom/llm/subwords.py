"""Text classifier on averaged, hashed subword vectors.

A text is the mean of the vectors of its features, runs of two to four bytes
hashed into a fixed number of rows. On request whole words are features too; they
are averaged by themselves and count as much as all runs of bytes together. A linear
softmax on that mean gives the label. Vectors and softmax are learned together
by stochastic gradient descent on a sample of stated size. Afterwards both are
multiplied into one table of scores per feature, so predicting is a lookup and
a sum over the whole text, whatever its length.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.words import hash_words, text_bytes
from ledgerloom.session import ship_package

ROWS = 1 << 17
ORDERS = (2, 3, 4)
DIMENSIONS = 16
BLOCK = 1 << 19
PER_LABEL = 1500  # texts to learn from, for each label
LEAST_STEPS = 8000  # small samples are gone through more often
LONGEST = 20_000  # bytes of a text to learn from; predictions take texts of any length


def _byte_runs(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(text number, feature row) pairs, block by block, text numbers rising within a block."""
    raw, offsets = text_bytes(column)
    for at in range(0, len(raw), BLOCK):
        part = raw[at : at + BLOCK + max(ORDERS) - 1].astype(np.uint32)
        count = min(BLOCK, len(raw) - at)
        part = np.concatenate([part, np.zeros(count + max(ORDERS) - 1 - len(part), np.uint32)])
        text = np.searchsorted(offsets, np.arange(at, at + count, 1), side="right") - 1 if len(offsets) > 2 else (
            np.zeros(count, np.int64))
        left = offsets[text + 1] - np.arange(at, at + count)
        for n in ORDERS:
            key = part[:count].copy()
            for j in range(1, n):
                key |= part[j : j + count] << np.uint32(8 * j)
            key = (key + np.uint32(n)) * np.uint32(2654435761)
            whole = left >= n
            yield text[whole], (key >> np.uint32(15))[whole]


def _whole_words(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(text number, feature row) pairs of words; a word said twice in a row is one feature, whatever the word."""
    starts, hashes = hash_words(column, lower=True)
    text = np.repeat(np.arange(len(column)), np.diff(starts))
    again = np.flatnonzero((hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])) + 1
    hashes[again] = 0
    yield text, hashes % np.uint64(ROWS)


def _kinds(words: bool) -> list[Callable[[pa.Array], Iterator[tuple[np.ndarray, np.ndarray]]]]:
    return [_byte_runs, _whole_words] if words else [_byte_runs]


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=-1, keepdims=True))
    return x / x.sum(axis=-1, keepdims=True)


@dataclass
class SubwordClassifier:
    labels: list
    table: np.ndarray  # score of each feature row for each label
    bias: np.ndarray
    share: np.ndarray  # of each label among the labelled rows
    words: bool
    heat: float = 1.0

    def probabilities(self, column: pa.Array) -> np.ndarray:
        """One row per text; null and empty texts get the labels' shares among the labelled rows."""
        kinds, mean = _kinds(self.words), np.zeros((len(column), len(self.labels)))
        blank = np.ones(len(column), bool)
        for features in kinds:
            total, count = np.zeros_like(mean), np.zeros(len(column))
            for text, row in features(column):
                count += np.bincount(text, minlength=len(column))
                for k in range(len(self.labels)):
                    total[:, k] += np.bincount(text, self.table[k][row], len(column))
            mean += total / np.maximum(count, 1)[:, None] / len(kinds)
            blank &= count == 0
        found = _softmax(mean / self.heat + self.bias)
        found[blank] = self.share
        return found


def draw_sample(rows: DataFrame, per_label: int = PER_LABEL) -> tuple[DataFrame, dict]:
    """About ``per_label`` rows of each label of ``rows (id, label, ...)``, and how many rows each label has.

    The choice depends on the ids alone, so reruns agree.
    """
    counts = rows.groupBy("label").agg(F.count("*").alias("_of")).where("label is not null")
    # One row per label, which the driver gets as well; joined without moving any text.
    sample = rows.join(F.broadcast(counts), "label").where(F.expr(f"pmod(xxhash64(id, 7), _of) < {per_label}")).drop("_of")
    return sample, {row["label"]: row["_of"] for row in counts.collect()}


def fit_sample(sample: DataFrame, counts: dict, words: bool = False) -> SubwordClassifier:
    """:func:`fit` on ``sample (id, label, text)`` in one task; only the model comes back to the driver."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted(((r["id"], r["text"], r["label"]) for b in batches for r in b.to_pylist()), key=lambda r: r[:2])
        model = fit([text for _, text, _ in rows], [label for _, _, label in rows], counts, words)
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)], pa.binary())], names=["model"])

    ship_package(sample.sparkSession)
    found = sample.select("id", "text", "label").repartition(1).mapInArrow(learn, "model binary").collect()
    return pickle.loads(found[0]["model"]) if found else fit([], [], {}, words)


def _example(text: str, words: bool) -> tuple[np.ndarray, np.ndarray]:
    """A text's distinct feature rows and their weights, which add up to one."""
    rows, weights = [np.zeros(0, np.int32)], [np.zeros(0, np.float32)]
    for features in _kinds(words):
        found = np.concatenate([row.astype(np.int32) for _, row in features(pa.array([text]))] or rows[:1])
        row, count = np.unique(found, return_counts=True)
        rows.append(row)
        weights.append((count / max(1, count.sum()) / len(_kinds(words))).astype(np.float32))
    row, at = np.unique(np.concatenate(rows), return_inverse=True)
    return row, np.bincount(at, np.concatenate(weights), len(row)).astype(np.float32)


def fit(
    texts: list[str], labels: list, counts: dict, words: bool = False, epochs: int = 4, rate: float = 0.2, seed: int = 0
) -> SubwordClassifier:
    """Learn from labelled texts; a fifth of them is kept back to calibrate the probabilities.

    ``counts`` holds how common each label is where predictions are wanted. The
    sample is gone through ``epochs`` times, or more until ``LEAST_STEPS`` texts were seen.
    """
    known = sorted(counts)
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (ROWS, DIMENSIONS)).astype(np.float32)
    weights = rng.normal(0, 0.1, (DIMENSIONS, len(known))).astype(np.float32)
    moved = np.full(ROWS, 1e-12, np.float32)
    share = np.array([counts[label] for label in known], float)
    share /= max(1, share.sum())
    answers = np.array([known.index(label) for label in labels], int)
    # Rare labels can be rarer in the sample too; what the model learns of that must not count twice.
    drawn = np.bincount(answers, minlength=len(known)) + 1
    bias = np.log(share) - np.log(drawn / drawn.sum()) if len(known) else share
    examples = [_example(text, words) for text in texts]
    order = rng.permutation(len(texts))
    kept, learned = order[: len(order) // 5], order[len(order) // 5 :]
    epochs = max(epochs, -(-LEAST_STEPS // max(1, len(learned))))
    for epoch in range(epochs):
        step = np.float32(rate * (1 - epoch / epochs))
        for i in rng.permutation(learned):
            row, weight = examples[i]
            near = vectors[row]
            mean = weight @ near
            error = _softmax(mean @ weights)
            error[answers[i]] -= 1
            slope = weight[:, None] * (weights @ error)
            weights -= step * np.outer(mean, error)
            # Steps shrink with what a row has moved so far, so that rare features also learn.
            moved[row] += (slope * slope).sum(axis=1)
            vectors[row] = near - step * slope / np.sqrt(moved[row])[:, None]
    model = SubwordClassifier(known, np.ascontiguousarray((vectors @ weights).T), bias, share, words)
    if len(kept):
        logits = np.array([examples[i][1] @ vectors[examples[i][0]] @ weights for i in kept])
        heats = np.geomspace(0.1, 10, 41)
        right = [np.log(_softmax(logits / h)[np.arange(len(kept)), answers[kept]] + 1e-12).mean() for h in heats]
        model.heat = float(heats[int(np.argmax(right))])
    return model
