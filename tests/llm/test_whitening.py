"""Whitening against plain linear algebra, on made-up vectors."""

import math

import numpy as np
import pytest

from bizlytics.llm.whitening import Inertia, largest_eigenpairs, whiten


def symmetric(values, seed=0):
    q, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))
    return (q * values) @ q.T


SPECTRA = {
    "spread": np.arange(1, 41.0),
    "steep": 10.0 ** -np.arange(12.0),
    "equal": np.ones(20),
    "equal pairs": np.repeat([9.0, 9.0000001, 4.0, 2.0, 1.0], 2),
    "low rank": np.array([5.0, 3.0] + [0.0] * 15),
    "single": np.array([3.0]),
    "halves": 2.0 ** -np.arange(10.0),
}


@pytest.mark.parametrize("name", SPECTRA)
def test_largest_eigenpairs(name):
    matrix = symmetric(SPECTRA[name])
    matrix = (matrix + matrix.T) / 2
    expected = np.sort(np.linalg.eigvalsh(matrix))[::-1]
    positive = expected[expected > 1e-12 * expected[0]][:4]
    values, vectors = largest_eigenpairs(matrix, 4)
    scale = expected[0]
    assert np.allclose(values, positive, rtol=0, atol=1e-13 * scale)
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-13
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-13 * scale


def test_inertia_counts_eigenvalues():
    matrix = symmetric(np.arange(-10, 11.0), 3)
    inertia = Inertia((matrix + matrix.T) / 2)
    assert [inertia.above(x + 0.5) for x in range(-11, 11)] == list(range(21, -1, -1))


def test_no_variance():
    values, vectors = largest_eigenpairs(np.zeros((6, 6)), 4)
    assert len(values) == 0 and vectors.shape == (6, 0)


def test_whitened_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.standard_normal((400, 10)) * np.arange(1, 11) + 1000).astype(np.float32)
    rows = [(k, v.tolist(), "x") for k, v in enumerate(vectors)] + [(900 + k, vectors[0].tolist(), "x") for k in range(200)]
    odd = [(2001, None, "x"), (2002, [1.0] * 9 + [None], "x"), (2003, [math.nan] * 10, "x"), (2004, [math.inf] + [0.0] * 9, "x"), (2005, [], "x"), (2006, [1.0], "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, n string")
    got = whiten(table).collect()
    x = np.floor(vectors.astype(float) * 256).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - sums / n
    v = centred.T @ centred / n
    values, columns = np.linalg.eigh(v)
    assert len(got) == 4 * len(rows)
    by_key = {(r["vec_id"], r["component"]): r for r in got}
    for k in range(4):
        expected = (x - sums / n) @ columns[:, -1 - k] / math.sqrt(values[-1 - k])
        found = np.array([by_key[i, k + 1]["whitened"] for i in range(len(x))])
        assert min(np.abs(found - expected).max(), np.abs(found + expected).max()) < 1e-9
        assert by_key[0, k + 1]["explained"] == pytest.approx(values[-1 - k] / np.trace(v), rel=1e-9)
        assert by_key[950, k + 1]["whitened"] == by_key[0, k + 1]["whitened"]
    assert all(by_key[i, 1]["deviation"] == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[i], sums, strict=True)) for i in range(len(x)))
    assert {(r["n"], r["identity_error"]) for r in got} == {(n, got[0]["identity_error"])} and got[0]["identity_error"] < 1e-10


def test_nothing_to_whiten(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, None)], "vec_id long, embedding array<double>")
    assert whiten(same).count() == 0 and whiten(same.limit(0)).count() == 0
    huge = spark.createDataFrame([(1, [1e15, 0.0]), (2, [-1e15, 1.0])], "vec_id long, embedding array<double>")
    assert {(r["vec_id"], r["component"], r["deviation"]) for r in whiten(huge).collect()} == {(1, 1, None), (2, 1, None)}
