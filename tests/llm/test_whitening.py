import numpy as np
import pytest

from showstats.llm.whitening import cholesky, fit, orthogonal_columns, whiten

SCHEMA = "vec_id long, embedding array<float>, component string"


def table(spark, vectors):
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v], "other") for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, SCHEMA)


def test_factor_gives_eigenvalues_and_vectors():
    rng = np.random.default_rng(5)
    half = rng.normal(size=(9, 6)) * np.logspace(0, -4, 6)
    matrix = half @ half.T
    factor = cholesky(matrix)
    assert factor.shape == (9, 6)
    assert np.allclose(factor @ factor.T, matrix, rtol=0, atol=1e-13)
    columns = orthogonal_columns(factor)
    values = (columns * columns).sum(axis=0)
    assert np.allclose(values, np.linalg.svd(half, compute_uv=False) ** 2, rtol=1e-6)
    assert np.allclose(matrix @ columns, columns * values, atol=1e-12)


def test_equals_dense_solver_with_odd_rows(spark):
    rng = np.random.default_rng(7)
    plain = (rng.normal(size=(300, 6)) * [5, 3, 2, 1, 0.5, 0.1] + 2).astype(np.float32)
    odd = [None, [], [1.0] * 5, [None] * 6, [float("nan")] * 6, [float("inf")] + [0.0] * 5, [1e30] * 6]
    embeddings = table(spark, [*plain, *odd, *plain[:40]])
    rows = whiten(embeddings, fit(embeddings)).collect()

    x = np.floor(plain.astype(np.float64) * 256).astype(np.int64)
    used = np.unique(x, axis=0)
    n, sums = len(used), used.sum(axis=0)
    covariance = np.cov(used.T, bias=True)
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:4], vectors[:, ::-1][:, :4]
    white = (x - sums / n) @ vectors / np.sqrt(values)
    assert len(rows) == 4 * (300 + 40)
    got = np.array([r.whitened for r in rows]).reshape(-1, 4)
    order = np.array([r.vec_id for r in rows]).reshape(-1, 4)[:, 0]
    at = np.where(order < 300, order, order - 300 - len(odd))
    signs = np.sign((got * white[at]).sum(axis=0))
    assert np.allclose(got, white[at] * signs, atol=1e-9)
    assert [r.deviation for r in rows[::4]] == [int(((n * x[k] - sums) ** 2).sum()) for k in at]
    assert np.allclose([r.explained for r in rows[:4]], values / np.trace(covariance))
    assert {r.n for r in rows} == {n} and rows[0].identity_error < 1e-9


@pytest.mark.parametrize("vectors", [[], [None, []], [[1, 2], [1, 2]]])
def test_no_rows_without_two_different_vectors(spark, vectors):
    embeddings = table(spark, vectors)
    assert whiten(embeddings, fit(embeddings)).collect() == []


def test_lower_rank_gives_fewer_components(spark):
    embeddings = table(spark, [[k, 2 * k, 0] for k in range(5)])
    rows = whiten(embeddings, fit(embeddings)).collect()
    assert {r.component for r in rows} == {1} and len(rows) == 5
    assert abs(rows[0].explained - 1) < 1e-12
