"""Whitened embeddings against a dense eigensolver."""

import numpy as np
import pytest

from gaffer.llm import whitening

SCHEMA = "vec_id long, embedding array<double>, n int"


def test_components_equal_those_of_the_covariance_matrix(spark):
    rng = np.random.default_rng(4)
    rows = (rng.standard_normal((300, 24)) * np.linspace(3, 0.1, 24) @ rng.standard_normal((24, 24))).tolist()
    rows += [rows[0]] * 20 + [rows[1][:20]]
    odd = [None, [None] * 24, [float("nan")] * 24, [float("inf")] + [0.0] * 23]
    frame = spark.createDataFrame([(i, v, 7) for i, v in enumerate(rows + odd)], SCHEMA)
    x = np.array([[int(np.floor(1024 * c)) + 100_000 for c in v + [0.0] * (24 - len(v))] for v in rows])
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    values, vectors = values[::-1][:8], vectors[:, ::-1][:, :8]
    white = centred @ vectors / np.sqrt(values)
    got = whitening.whiten(frame).orderBy("vec_id", "component").collect()
    assert [(r.vec_id, r.component) for r in got] == [(i, c) for i in range(len(rows)) for c in range(1, 9)]
    found = np.array([r.whitened for r in got]).reshape(-1, 8)
    assert np.abs(found * np.sign((found * white).sum(axis=0)) - white).max() < 1e-9
    sums = x.sum(axis=0)
    exact = [sum((len(x) * int(a) - int(s)) ** 2 for a, s in zip(v, sums)) for v in x]
    assert [r.deviation for r in got[::8]] == exact and {r.n for r in got} == {len(x)}
    assert [r.explained for r in got[:8]] == pytest.approx((values / centred.var(axis=0).sum()).tolist())
    assert got[0].identity_error < 1e-9


def test_wide_vectors_with_close_eigenvalues():
    rng = np.random.default_rng(5)
    basis = np.linalg.qr(rng.standard_normal((400, 400)))[0]
    true = np.sort(1 + rng.random(400))[::-1]
    true[:2] = 3, 3
    matrix = basis * true @ basis.T
    values, vectors = whitening.leading_eigenvectors(lambda v: matrix @ v, 400, 8)
    assert values == pytest.approx(true[:8], rel=1e-12)
    assert np.linalg.norm(matrix @ vectors - vectors * values, axis=0).max() < 1e-12


def test_without_variance_there_are_no_components(spark):
    for rows in ([], [(1, None, 0)], [(1, [1.0, 2.0], 0)], [(1, [1.0], 0), (2, [1.0], 0)], [(1, [], 0)]):
        assert whitening.whiten(spark.createDataFrame(rows, SCHEMA)).count() == 0
    # Two rows leave one direction, and numbers near the end of a double stay in range.
    got = whitening.whiten(spark.createDataFrame([(1, [0.0, 1e300], 0), (2, [1.0, 0.0], 0)], SCHEMA)).collect()
    assert sorted(abs(r.whitened) for r in got) == pytest.approx([1, 1]) and got[0].deviation is None
