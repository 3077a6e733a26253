"""Whitening of embeddings on exact integer covariances.

Entries are quantised to integers. Their cross-products are then counted in bits:
all rows' values of one dimension are cut into bit planes, each packed into 64-bit
words across rows, and the set bits that two planes have in common, weighted by
both planes' places, add up to the products. Counts are integers, so the sums are
the same however the rows are dealt to tasks, and centring them loses nothing.
Only the decomposition of the finished matrix uses floating point.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.tables import keep, shuffle_width
from ledgerloom.session import ship_package

SCALE = 256
COMPONENTS = 4
BLOCK_ROWS = 1 << 14
_LEAST_SHARE = 1e-12  # components with less of the variance than this are rounding noise


@dataclass(frozen=True)
class Whitening:
    """Mean and leading components of the distinct vectors, from :func:`fit_whitening`."""

    n: int
    sums: list[int]  # of each dimension
    components: np.ndarray  # one unit vector a row
    variances: np.ndarray
    explained: np.ndarray  # each variance's share of the total

    def apply(self, x: np.ndarray) -> np.ndarray:
        """Whitened coordinates of quantised vectors."""
        mean = np.array([s / self.n for s in self.sums])
        return (x - mean) @ self.components.T / np.sqrt(self.variances)


def quantised(vectors: DataFrame, vector_col: str, scale: int = SCALE) -> DataFrame:
    """Adds ``x``, the entries times ``scale`` rounded down; rows with a null or an unusable entry go."""
    usable = ~F.exists(vector_col, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return vectors.where(F.col(vector_col).isNotNull() & usable).withColumn(
        "x", F.transform(vector_col, lambda c: F.floor(c.cast("double") * scale).cast("bigint"))
    )


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def bit_products(x: np.ndarray, least: int, bits: int) -> np.ndarray:
    """Sums of ``u * u`` over the rows, for ``u`` the values above ``least`` followed by a one.

    Entry ``[p, i, j]`` counts for ``2 ** p``. The last row and column hold the sums and the number of rows.
    """
    u = np.ones((len(x), x.shape[1] + 1), np.uint64)
    u[:, :-1] = x.view(np.uint64) - np.array([least], np.int64).view(np.uint64)
    u = np.pad(u, ((0, -len(u) % 64), (0, 0)))
    planes = []
    for bit in range(bits):
        plane = (u >> np.uint64(bit) & np.uint64(1)).astype(np.uint8)
        planes.append(np.ascontiguousarray(np.packbits(plane, axis=0).T).view(np.uint64))
    out = np.zeros((2 * bits - 1, u.shape[1], u.shape[1]), np.int64)
    for low, one in enumerate(planes):
        rows = np.flatnonzero(one.any(axis=1))
        for high, other in enumerate(planes[low:], start=low):
            if not other.any():
                continue
            for i in rows:
                both = np.bitwise_count(one[i] & other).sum(axis=1, dtype=np.int64)
                out[low + high, i] += both
                if high > low:
                    out[low + high, :, i] += both
    return out


def _products(batches: Iterator[pa.RecordBatch], width: int, least: int, bits: int) -> Iterator[pa.RecordBatch]:
    """One row per dimension, with its products as decimal text: they may exceed 64 bits."""
    total = np.zeros((2 * bits - 1, width + 1, width + 1), np.int64)
    for batch in batches:
        x = _matrix(batch.column("x"), width)
        for start in range(0, len(x), BLOCK_ROWS):
            total += bit_products(np.ascontiguousarray(x[start : start + BLOCK_ROWS]), least, bits)
    yield from _rows(sum(part.astype(object) << power for power, part in enumerate(total)))


def _rows(matrix: np.ndarray) -> Iterator[pa.RecordBatch]:
    for at, row in enumerate(matrix):
        yield pa.RecordBatch.from_arrays(
            [pa.array([at], pa.int32()), pa.array([[str(v) for v in row]], pa.list_(pa.string()))], names=["dim", "products"]
        )


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for at, row in zip(batch.column("dim").to_pylist(), batch.column("products").to_pylist(), strict=True):
            total[at] = total.get(at, 0) + np.array([int(v) for v in row], object)
    for at, row in total.items():
        for part in _rows(row[None]):
            yield part.set_column(0, "dim", pa.array([at], pa.int32()))


def fit_whitening(fit: DataFrame, most: int = COMPONENTS) -> Whitening | None:
    """Whitening learned from vectors ``x`` of whole numbers, all of one length; None if they do not vary.

    The driver receives one matrix of dimensions by dimensions, whatever the number of rows.
    """
    spark = fit.sparkSession
    ship_package(spark)
    least, largest, width = fit.agg(F.min(F.array_min("x")), F.max(F.array_max("x")), F.max(F.size("x"))).first()
    if least is None or least == largest:
        return None
    dims = min(shuffle_width(spark), width + 1)
    shape = partial(_products, width=width, least=least, bits=(largest - least).bit_length())
    rows = (
        fit.select("x").mapInArrow(shape, "dim int, products array<string>")
        .withColumn("part", F.col("dim") % dims).repartitionById(dims, "part")
        .mapInArrow(_add_up, "dim int, products array<string>").collect()
    )
    table = np.array([[int(v) for v in row["products"]] for row in sorted(rows)], object)
    n, sums = table[-1, -1], table[-1, :-1]
    scatter = n * table[:-1, :-1] - np.outer(sums, sums)
    values, vectors = np.linalg.eigh((scatter / n**2).astype(float))
    total = int(np.trace(scatter)) / n**2
    if not total:
        return None
    kept = [k for k in range(len(values) - 1, -1, -1) if values[k] > _LEAST_SHARE * total][:most]
    return Whitening(n, [int(s) + n * least for s in sums], vectors[:, kept].T, values[kept], values[kept] / total)


def _whiten(batches: Iterator[pa.RecordBatch], model: Whitening) -> Iterator[pa.RecordBatch]:
    sums = np.array(model.sums, object)
    room = (2**62 // len(sums)) ** 0.5  # squares of smaller numbers add up within 64 bits
    for batch in batches:
        x = _matrix(batch.column("x"), len(sums))
        small = len(x) and model.n * (max(-int(x.min()), int(x.max())) + 1) + max(map(abs, model.sums)) < room
        apart = model.n * (x if small else x.astype(object)) - (sums.astype(np.int64) if small else sums)
        squares = [int(v) for v in (apart * apart).sum(axis=1)] if len(x) else []
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("id"), pa.array([Decimal(v) if v < 10**38 else None for v in squares], pa.decimal128(38, 0)),
                pa.array(list(model.apply(x)), pa.list_(pa.float64())),
            ],
            names=["id", "deviation", "whitened"],
        )


def _spread(batches: Iterator[pa.RecordBatch], model: Whitening) -> Iterator[pa.RecordBatch]:
    size = len(model.variances)
    total = np.zeros((size, size))
    for batch in batches:
        y = model.apply(_matrix(batch.column("x"), len(model.sums)))
        total += y.T @ y
    i, j = np.indices(total.shape, np.int32)
    yield pa.RecordBatch.from_arrays([pa.array(v.ravel()) for v in (i, j, total)], names=["i", "j", "s"])


def identity_error(fit: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened ``fit`` vectors is from the identity, at its worst entry."""
    sums = fit.select("x").mapInArrow(partial(_spread, model=model), "i int, j int, s double").groupBy("i", "j").agg(F.sum("s").alias("s"))
    return sums.agg(F.max(F.abs(F.col("s") / model.n - (F.col("i") == F.col("j")).cast("double")))).first()[0]


def whiten(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = SCALE, most: int = COMPONENTS
) -> tuple[DataFrame, Whitening | None, float | None]:
    """``(id, deviation, whitened)`` per usable vector, the whitening used, and its :func:`identity_error`.

    Rows without a vector, or with a null or non-finite entry, are left out; entries whose multiple
    exceeds 64 bits count as the nearest limit. Vectors of another length than most distinct ones have
    (the longer length wins a tie) cannot be compared and are left out too.
    The covariance counts equal vectors once. ``whitened`` holds up to ``most`` coordinates, those
    with variance; without any variance the result is empty and there is no whitening. ``deviation``
    is the exact squared distance from the mean, times the square of the number of distinct vectors;
    null beyond 38 digits. Repeated rows are all returned; other columns are not read.
    """
    usable = quantised(vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("v")), "v", scale).select("id", "x")
    distinct = keep(usable.select("x").distinct(), "distinct-vectors")
    lengths = distinct.groupBy(F.size("x").alias("length")).agg(F.count("*").alias("n"))
    usual = lengths.agg(F.max(F.struct("n", "length"))["length"]).first()[0] or 0
    fit = distinct.where(F.size("x") == usual)
    model = fit_whitening(fit, most)
    if model is None:
        none = usable.where("false").select(
            F.col("id").alias(id_col), F.lit(None).cast("decimal(38,0)").alias("deviation"), F.array().cast("array<double>").alias("whitened")
        )
        return none, None, None
    kind = usable.schema["id"].dataType.simpleString()
    found = usable.where(F.size("x") == usual).mapInArrow(
        partial(_whiten, model=model), f"id {kind}, deviation decimal(38,0), whitened array<double>"
    )
    return found.withColumnRenamed("id", id_col), model, identity_error(fit, model)
