"""Whitening against numpy's own eigenvectors. All vectors are made up."""

import numpy as np
import pytest

from finguard.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, component string, n string"


def _rows(vectors):
    """Rows with extra columns whose names the operator uses itself."""
    return [(i, None if v is None else [None if x is None else float(x) for x in v], "x", "y") for i, v in vectors]


def test_components_match_numpy():
    rng = np.random.default_rng(1)
    basis = np.linalg.qr(rng.normal(size=(7, 7)))[0]
    for wanted in ([7, 6, 5, 4, 3, 2, 1], [3, 3, 3, 1, 1, 1, 1], [9, 0, 0, 0, 0, 0, 0], [1e6, 1, 1e-3, 0, 0, 0, 0], [2] * 7, [2, 1, 0, 0, 0, 0, 0]):
        matrix = basis @ np.diag(np.array(wanted, float)) @ basis.T
        values, vectors = whitening.leading_components(matrix, 4)
        kept = [w for w in wanted[:4] if w]
        assert np.allclose(values, kept, rtol=1e-6) and np.allclose(matrix @ vectors, vectors * values, atol=1e-12 * wanted[0])
        assert np.allclose(vectors.T @ vectors, np.eye(len(kept)), atol=1e-12)


def test_rows_are_whitened(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(300, 10)) * np.linspace(1, 0.01, 10) + 5
    vectors = [*enumerate(x), (7, x[7]), (None, x[8]), (900, None), (901, [None, *x[0][1:]]), (902, [float("nan"), *x[0][1:]]), (903, [float("inf")] * 10)]
    found = whitening.whiten(spark.createDataFrame(_rows(vectors), SCHEMA)).toPandas()
    whole = np.floor(1024 * np.vstack([x, x[7], x[8]]).astype(np.float32).astype(float)).astype(int) + whitening.OFFSET
    n, sums = len(whole), whole.sum(axis=0)
    assert len(found) == 8 * n and set(found["n"]) == {n} and found["identity_error"].max() < 1e-9
    first = found[found["vec_id"] == 3].sort_values("component")
    values, vectors = np.linalg.eigh(np.cov(whole.T, bias=True))
    expected = (whole[3] - sums / n) @ vectors[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    assert np.allclose(np.abs(first["whitened"]), np.abs(expected))
    assert np.allclose(first["explained"], values[::-1][:8] / values.sum())
    assert set(first["deviation"]) == {int(((n * whole[3] - sums) ** 2).sum())}


def test_deviations_stay_exact_beyond_64_bits():
    x, n = np.array([[10**6, 5]]), 10**11
    assert whitening._deviations(x, n, np.array([3, 4])).to_pylist() == [(10**17 - 3) ** 2 + (5 * 10**11 - 4) ** 2]


@pytest.mark.parametrize(("vectors", "rows"), [([], 0), ([(1, None)], 0), ([(1, [1, 2])], 0), ([(1, []), (2, [])], 0), ([(1, [1]), (2, [3, 0])], 2)])
def test_tables_without_variance_give_no_rows(spark, vectors, rows):
    assert whitening.whiten(spark.createDataFrame(_rows(vectors), SCHEMA)).count() == rows
