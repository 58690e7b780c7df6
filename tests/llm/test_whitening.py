"""Whitening against numpy's own eigenvectors."""

import math

import numpy as np
import pytest

from lendscope.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, component string"


def test_eigenvectors_also_of_matrices_with_equal_eigenvalues():
    rng = np.random.default_rng(3)
    basis = np.linalg.qr(rng.normal(size=(12, 12)))[0]
    for values in (np.arange(12.0), [5.0] * 6 + [1.0] * 6, [1e6] + [1.0] * 10 + [0.0], [2.0] * 12, [0.0] * 12):
        a = basis * values @ basis.T
        a = (a + a.T) / 2
        found, vectors = whitening.eigenvectors(a)
        size = max(values)
        assert np.allclose(found, sorted(values, reverse=True), atol=1e-12 * size)
        assert np.allclose(vectors.T @ vectors, np.eye(12), atol=1e-12)
        assert np.allclose(a @ vectors, vectors * found, atol=1e-12 * size)


def test_whitened_vectors_equal_those_of_a_direct_computation(spark):
    rng = np.random.default_rng(4)
    entries = (rng.normal(size=(300, 10)) * np.arange(1, 11)).astype(np.float32)
    odd = [None, [], [1.0] * 9, [math.nan] * 10, [math.inf] + [0.0] * 9, [None] + [0.0] * 9, [3e38] * 10]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(entries)] + [(None, entries[0].tolist(), "x")] * 2
    rows += [(1000 + i, v, None) for i, v in enumerate(odd)]
    found = whitening.whiten(spark.createDataFrame(rows, SCHEMA).repartition(5)).toPandas()

    x = np.floor(np.vstack([entries, entries[:1], entries[:1]]).astype(float) * 1024).astype(int) + 100_000
    n, sums = len(x), x.sum(0)
    centred = x - sums / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    assert len(found) == n * 8 and set(found["vec_id"].dropna()) == set(range(300)) and set(found["n"]) == {n}
    known = found[found["vec_id"].notna()]
    for k in range(8):
        ours = known[known["component"] == k + 1].sort_values("vec_id")
        theirs = centred[:300] @ vectors[:, -1 - k] / math.sqrt(values[-1 - k])
        ours_ = ours["whitened"].to_numpy()
        assert np.allclose(ours_ * np.sign(ours_[0]), theirs * np.sign(theirs[0]), atol=1e-9)
        assert np.allclose(ours["explained"], values[-1 - k] / values.sum(), rtol=1e-10)
        assert ours["deviation"].tolist() == [int(((n * v - sums) ** 2).sum()) for v in x[:300]]
    assert found["identity_error"].nunique() == 1 and found["identity_error"].max() < 1e-9


def test_distances_beyond_a_long_are_null():
    x = np.array([[10**5, 0], [10**9, 5]])
    n, sums = 10**4, np.array([3, 4])
    assert whitening._deviations(x, n, sums) == [(n * 10**5 - 3) ** 2 + 16, None]


@pytest.mark.parametrize("rows", [[], [(1, [1.0, 2.0], "x")], [(1, [1.0, 2.0], "x")] * 3, [(1, None, "x")]])
def test_no_components_without_variance(spark, rows):
    assert whitening.whiten(spark.createDataFrame(rows, SCHEMA)).collect() == []
