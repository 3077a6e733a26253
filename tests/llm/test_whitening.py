"""Whitened embeddings against exact integer sums and plain numpy."""

import math

import numpy as np
import pytest

from ledgerloom.llm import whitening

SCHEMA = "vec_id bigint, embedding array<float>, x string, id string"


def test_bit_planes_count_exact_products():
    rng = np.random.default_rng(1)
    for rows, low, high in ((1, 5, 6), (130, -300, 900), (70, -(2**62), 2**62)):
        x = rng.integers(low, high, (rows, 5))
        least = int(x.min())
        parts = whitening.bit_products(x, least, max(1, (int(x.max()) - least).bit_length()))
        got = sum(part.astype(object) << power for power, part in enumerate(parts))
        u = np.column_stack([x.astype(object) - least, np.ones(rows, object)])
        assert (got == u.T @ u).all()


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "extra", "extra") for i, v in vectors], SCHEMA).repartition(4)


def test_whitening_equals_numpy(spark):
    rng = np.random.default_rng(2)
    made = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6))).astype(np.float32)
    vectors = [(i, v.tolist()) for i, v in enumerate(made)]
    vectors += [(900 + i, vectors[0][1]) for i in range(200)] + [(5, vectors[5][1])]
    odd = [(2000, None), (2001, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (2002, [math.nan] * 6), (2003, [math.inf] * 6), (2004, [1.0]), (2005, [])]
    found, model, error = whitening.whiten(table(spark, vectors + odd))
    x = np.floor(256 * made.astype(float)).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    got = found.collect()
    assert sorted(r["vec_id"] for r in got) == sorted(i for i, _ in vectors)
    assert model.n == n and model.sums == sums.tolist() and error < 1e-9
    assert np.allclose(model.explained, values[::-1][:4] / values.sum())
    rows = {r["vec_id"]: r for r in got}
    for i in range(len(made)):
        assert int(rows[i]["deviation"]) == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[i], sums, strict=True))
        want = (x[i] - sums / n) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
        assert np.allclose(np.abs(rows[i]["whitened"]), np.abs(want))
    assert rows[900]["whitened"] == rows[0]["whitened"]


def test_huge_entries_stay_exact(spark):
    vectors = [(1, [1e30, 0.0]), (2, [0.0, 1.0]), (3, [3.0, 1.0])]
    found, model, error = whitening.whiten(table(spark, vectors))
    assert model.sums[0] == 2**63 - 1 + 768 and model.sums[1] == 512 and error < 1e-6
    assert [len(r["whitened"]) for r in found.collect()] == [1] * 3


@pytest.mark.parametrize("vectors", [[], [(1, None)], [(1, [])], [(1, [2.0, 1.0]), (2, [2.0, 1.0])], [(1, [2.0, 2.0])]])
def test_without_variance_there_is_nothing_to_whiten(spark, vectors):
    found, model, error = whitening.whiten(table(spark, vectors))
    assert found.collect() == [] and model is None and error is None


def test_constant_dimensions_and_few_vectors_give_fewer_coordinates(spark):
    found, model, error = whitening.whiten(table(spark, [(1, [1.0, 5.0, 0.0]), (2, [2.0, 5.0, 0.0]), (2, [2.0, 5.0, 0.0])]))
    assert sorted((r["vec_id"], round(abs(r["whitened"][0]), 9), len(r["whitened"])) for r in found.collect()) == [(1, 1, 1), (2, 1, 1), (2, 1, 1)]
    assert model.explained.tolist() == [1.0] and error < 1e-9
