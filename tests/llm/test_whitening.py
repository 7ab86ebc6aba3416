"""Whitened vectors against a dense eigendecomposition of made-up vectors."""

from fractions import Fraction

import numpy as np
import pytest

from viewcast.llm.whitening import leading_eigenpairs, minres, whitened


@pytest.mark.parametrize("dimension, decay", [(1, 0), (10, 0), (64, 0), (200, 0), (200, 2)])
def test_eigenpairs_match_a_dense_solver(dimension, decay):
    x = np.random.default_rng(1).standard_normal((500, dimension)) * np.linspace(2, 0.1, dimension) ** decay
    matrix = x.T @ x / len(x)
    values, axes = leading_eigenpairs(lambda block: matrix @ block, dimension, 16)
    wanted, vectors = np.linalg.eigh(matrix)
    count = min(16, dimension)
    assert np.allclose(values, wanted[::-1][:count], rtol=1e-12)
    assert np.allclose(np.abs((axes * vectors[:, ::-1][:, :count]).sum(axis=0)), 1, atol=1e-12)


def test_minres_solves_indefinite_systems():
    rng = np.random.default_rng(2)
    matrix = rng.standard_normal((12, 12))
    matrix += matrix.T
    right = rng.standard_normal((12, 3))
    assert np.allclose(matrix @ minres(lambda v: matrix @ v, right, 12), right, atol=1e-6)


def test_whitened_vectors(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.standard_normal((300, 20)) @ rng.standard_normal((20, 20)) / 3).astype(np.float32)
    vectors[200:] = vectors[0]                        # copies must not weigh more
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [None] * 20), (902, [float("nan")] * 20), (903, [float("inf")] * 20), (904, []), (905, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").selectExpr("*", "1 AS n", "2 AS x")
    found = whitened(table).toPandas().sort_values(["vec_id", "component"])
    whole = np.floor(vectors.astype(float) * 64).astype(int)
    fit = np.unique(whole, axis=0)
    centred = fit - fit.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(fit))
    values, axes = values[::-1][:16], axes[:, ::-1][:, :16]
    wanted = (whole - fit.mean(axis=0)) @ axes / np.sqrt(values)
    got = found["whitened"].to_numpy().reshape(300, 16)
    signs = np.sign((got * wanted).sum(axis=0))
    assert np.allclose(got, wanted * signs, atol=1e-9)
    assert (found["n"] == len(fit)).all() and found["identity_error"].max() < 1e-9
    assert np.allclose(found["explained"][:16], values / np.trace(centred.T @ centred / len(fit)))
    sums = fit.sum(axis=0)
    assert found["deviation"].iloc[::16].tolist() == [int(sum((len(fit) * Fraction(int(x)) - int(s)) ** 2 for x, s in zip(v, sums)))
                                                       for v in whole]
    same = table.where("vec_id >= 200")
    assert whitened(same).count() == 0 and whitened(table.limit(0)).count() == 0
