"""Whitened embeddings against a full decomposition of their covariance."""

from __future__ import annotations

import numpy as np
import pytest

from salesmart.llm import whitening

SCHEMA = "vec_id long, embedding array<double>"


def plain(vectors, count):
    """Deviations, components and shares as numpy finds them."""
    grid = np.floor(np.array(vectors) * whitening.GRID).astype(np.int64)
    n, total = len(grid), grid.sum(axis=0)
    centred = grid - total / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    values, directions = values[::-1][:count], directions[:, ::-1][:, :count]
    return ((n * grid - total) ** 2).sum(axis=1), centred @ directions / np.sqrt(values), values / np.trace(centred.T @ centred / n)


def test_components_match_a_full_decomposition(spark):
    rng = np.random.default_rng(2)
    good = (rng.standard_normal((400, 12)) * np.linspace(3, 0.2, 12) + 5000) @ np.linalg.qr(rng.standard_normal((12, 12)))[0]
    good[7] = good[8]
    rows = [(i, v.tolist()) for i, v in enumerate(good)]
    odd = [(900, None), (901, []), (902, [1.0] * 11), (903, [None] + [1.0] * 11), (904, [float("nan")] * 12), (905, [float("-inf")] * 12)]
    frame = spark.createDataFrame(rows + odd, SCHEMA).repartition(4).selectExpr("*", "1 as n", "'x' as whitened", "3 as length")
    found = whitening.whiten(frame, 5).orderBy("vec_id").collect()
    assert [r.vec_id for r in found] == list(range(400))
    deviation, whitened, explained = plain(good, 5)
    assert [int(r.deviation) for r in found] == deviation.tolist()
    got = np.array([r.whitened for r in found])
    assert np.allclose(got * np.sign((got * whitened).sum(axis=0)), whitened, atol=1e-8)
    assert np.allclose(found[0].explained, explained, rtol=1e-10)
    assert {r.n for r in found} == {400} and found[0].identity_error < 1e-8
    parts = whitening.component_rows(whitening.whiten(frame, 5))
    assert parts.count() == 2000 and parts.agg({"component": "max"}).first()[0] == 5


@pytest.mark.parametrize("values", [[5, 4, 4, 4, 1, 0], [2] * 6, [1e6, 3 + 1e-9, 3, 1, 1e-3, 0], [0] * 6, [7, 0, 0, 0, 0, 0]])
def test_equal_and_missing_eigenvalues(values):
    turn = np.linalg.qr(np.random.default_rng(4).standard_normal((6, 6)))[0]
    matrix = turn @ np.diag(np.array(values, float)) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = whitening.leading_eigenpairs(matrix, 6)
    assert np.allclose(found, [v for v in values if v], rtol=1e-6)
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-10)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-9 * max(values + [1]))


def test_counts_number_the_eigenvalues():
    rng = np.random.default_rng(5)
    matrix = rng.standard_normal((30, 30))
    matrix = matrix @ matrix.T
    values = np.linalg.eigvalsh(matrix)
    shifts = (values[1:] + values[:-1]) / 2
    assert whitening.count_above(*whitening.tridiagonal(matrix), shifts).tolist() == list(range(29, 0, -1))


def test_vectors_without_variance_and_huge_entries(spark):
    equal = spark.createDataFrame([(1, [0.5, 2.0]), (2, [0.5, 2.0])], SCHEMA)
    assert [(r.n, int(r.deviation), r.whitened) for r in whitening.whiten(equal).collect()] == [(2, 0, [])] * 2
    assert whitening.whiten(equal.limit(0)).count() == 0
    huge = spark.createDataFrame([(1, [1e11, 0.0]), (2, [0.0, 1.0]), (3, [-1e11, 0.5])], SCHEMA)
    deviations = {r.vec_id: int(r.deviation) for r in whitening.whiten(huge).collect()}
    grid = {1: (64 * 10**11, 0), 2: (0, 64), 3: (-64 * 10**11, 32)}
    assert deviations == {k: (3 * a) ** 2 + (3 * b - 96) ** 2 for k, (a, b) in grid.items()}
    assert whitening.component_rows(whitening.whiten(huge)).where("vec_id = 1 and deviation is null").count() == 1


def test_crowded_eigenvalues_keep_their_numbers():
    rng = np.random.default_rng(6)
    values = np.sort(np.r_[400, 130, 60 + rng.random(62)])[::-1]
    turn = np.linalg.qr(rng.standard_normal((64, 64)))[0]
    matrix = (turn * values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = whitening.leading_eigenpairs(matrix, 32)
    assert np.allclose(found, values[:32], rtol=1e-12)
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-10
