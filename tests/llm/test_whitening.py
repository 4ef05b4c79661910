"""Whitening against numpy on small vectors; all values are made up for the tests."""

import numpy as np
import pytest

from tracemetrics.llm.spectral import leading_eigenpairs, polar_factor
from tracemetrics.llm.whitening import STEPS, ZERO, whitened_vectors

SCHEMA = "vec_id long, embedding array<float>, n string, whitened string"


@pytest.mark.parametrize("matrix", [
    np.diag([1.0, 2, 3]), np.diag([1.0, 2, 2, 2, 3, 3, 0, 0]), 4 * np.eye(5), np.zeros((4, 4)), np.array([[5.0]]), np.array([[0.0, 1], [1, 0]]),
    np.diag(10.0 ** -np.arange(20)), np.cov(np.random.default_rng(1).standard_normal((40, 12)) @ np.random.default_rng(2).standard_normal((12, 30)), rowvar=False),
], ids=["mean is an eigenvalue", "repeated", "identity", "zero", "single", "indefinite", "steep", "low rank"])
def test_eigenpairs(matrix):
    size = len(matrix)
    for wanted in (1, 3, size):
        values, vectors = leading_eigenpairs(matrix, wanted)
        assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:wanted], rtol=0, atol=1e-13 * max(1, np.linalg.norm(matrix)))
        assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)
        assert np.allclose(matrix @ vectors, vectors * values, atol=1e-13 * max(1, np.linalg.norm(matrix)))


def test_polar_factor_has_the_signs_of_the_eigenvalues():
    turn, _ = np.linalg.qr(np.random.default_rng(3).standard_normal((6, 6)))
    signs = polar_factor(turn @ np.diag([5, 1, 1e-9, -1e-12, -2, -7]) @ turn.T)
    assert np.allclose(signs, turn @ np.diag([1, 1, 1, -1, -1, -1]) @ turn.T, atol=1e-3)


def test_vectors_match_numpy(spark):
    random = np.random.default_rng(4)
    good = (random.standard_normal((400, 6)) @ random.standard_normal((6, 6)) + 30).astype(np.float32)
    good[50:150] = good[50]  # a quarter of all rows is one vector
    good[7] = 2.0 ** 20  # its squares exceed 64 bits
    odd = [None, [], [1.0] * 5, [1.0, None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 6, [float("inf")] + [0.0] * 5, [3e38] * 6]
    rows = [(k, v.tolist(), "n", "w") for k, v in enumerate(good)] + [(1000 + k, v, "n", "w") for k, v in enumerate(odd)] + [(None, good[0].tolist(), "n", "w")]
    got = whitened_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5), 4).collect()
    fitted = np.vstack((good, good[:1]))
    whole = np.floor(STEPS * fitted.astype(float)).astype(np.int64) + ZERO
    assert sorted(r.vec_id for r in got if r.vec_id is not None) == list(range(400)) and len(got) == 401
    sums, n = [int(s) for s in whole.sum(axis=0)], len(whole)
    centred = whole - whole.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    expected = centred @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    signs = None
    for r in got:
        place = n - 1 if r.vec_id is None else r.vec_id
        assert r.n == n and int(r.deviation) == sum((n * int(x) - s) ** 2 for x, s in zip(whole[place], sums))
        signs = np.sign(expected[place] * r.whitened) if signs is None else signs
        assert np.allclose(r.whitened, signs * expected[place], atol=1e-5)
        assert np.allclose(r.explained, values[::-1][:4] / values.sum()) and 0 <= r.identity_error < 1e-4


def test_tables_without_variance(spark):
    assert whitened_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    assert whitened_vectors(spark.createDataFrame([(1, None, "", ""), (2, [], "", "")], SCHEMA)).count() == 0
    same = whitened_vectors(spark.createDataFrame([(1, [1.0, 2.0], "", "")] * 3, SCHEMA)).collect()
    assert [(r.vec_id, r.n, int(r.deviation), r.whitened, r.explained, r.identity_error) for r in same] == [(1, 3, 0, [], [], None)] * 3
