"""Whitening against a plain eigendecomposition."""

import math

import numpy as np
import pytest

from stewardry.llm.whitening import jacobi, pivoted_cholesky, whiten

SCHEMA = "vec_id bigint, embedding array<float>, n string"


@pytest.mark.parametrize("rank", [0, 1, 3, 9])
def test_factor_gives_eigenvalues_and_vectors(rank):
    half = np.random.default_rng(rank).normal(size=(9, rank)) * 3.0 ** np.arange(rank)
    scatter = half @ half.T
    factor = pivoted_cholesky(scatter)
    assert factor.shape == (9, rank) and np.allclose(factor @ factor.T, scatter, rtol=1e-12, atol=0 if rank else 1)
    values, vectors = jacobi(factor)
    want = np.linalg.svd(half, compute_uv=False) ** 2 if rank else np.zeros(0)
    assert np.allclose(values, want, rtol=1e-6)
    assert np.allclose(vectors.T @ vectors, np.eye(rank), atol=1e-12)


def test_whitening_matches_an_eigendecomposition(spark):
    rng = np.random.default_rng(0)
    vectors = (rng.normal(size=(400, 6)) * [5, 3, 2, 1, 0.5, 0.1]) @ np.linalg.qr(rng.normal(size=(6, 6)))[0]
    rows = [(i, v.tolist(), "mine") for i, v in enumerate(vectors)]
    # Copies count once; vectors that aren't whole are left out.
    rows += [(k, vectors[0].tolist(), None) for k in (0, 900, None)]
    rows += [(901, None, None), (902, [None] * 6, None), (903, [math.nan] * 6, None), (904, [math.inf] * 6, None), (905, [], None)]
    found = whiten(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert len(found) == 403 and {r["n"] for r in found} == {400}

    fit = np.floor(vectors.astype(np.float32).astype(float) * 256).astype(int)
    centred = fit - fit.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / 400)
    values, axes = values[::-1], axes[:, ::-1]
    want = centred @ axes[:, :4] / np.sqrt(values[:4])
    got = np.array([r["whitened"] for r in sorted(found, key=lambda r: (r["vec_id"] is None, r["vec_id"]))[1:401]])
    assert np.allclose(np.abs(got), np.abs(want), atol=1e-9)
    exact = [sum((400 * int(x) - int(s)) ** 2 for x, s in zip(row, fit.sum(axis=0))) for row in fit]
    assert {r["vec_id"]: int(r["deviation"]) for r in found if r["vec_id"] is not None and r["vec_id"] < 400} == dict(enumerate(exact))
    assert np.allclose(found[0]["explained"], values[:4] / values.sum())
    assert found[0]["identity_error"] < 1e-9


def test_vectors_of_few_dimensions(spark):
    line = [(i, [float(i), 2.0 * i, 0.0], None) for i in range(9)]
    assert {len(r["whitened"]) for r in whiten(spark.createDataFrame(line, SCHEMA)).collect()} == {1}
    for rows in ([], [(1, None, None)], [(1, [1.0, 2.0], None), (2, [1.0, 2.0], None)]):
        assert whiten(spark.createDataFrame(rows, SCHEMA)).collect() == []
