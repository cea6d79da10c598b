"""Whitened vectors against NumPy's own eigenvalues, on vectors made up for the tests."""

import numpy as np
import pytest

from soundframe.llm import whitening


@pytest.mark.parametrize("spectrum", [[9, 7, 5, 3, 1, 1], [4, 4, 4, 4, 4, 4], [5, 5, 1, 0, 0, 0], [3], [1e-9, 1e-12, 0], list(range(1, 90))])
def test_components_of_a_matrix(spectrum):
    turn, _ = np.linalg.qr(np.random.default_rng(1).standard_normal((len(spectrum),) * 2))
    matrix = turn * np.array(spectrum, float) @ turn.T
    matrix = (matrix + matrix.T) / 2
    values, vectors = whitening.main_components(matrix, 4)
    expected = [v for v in sorted(spectrum, reverse=True)[:4] if v]
    assert np.allclose(values, expected, rtol=1e-12, atol=0 if spectrum[0] > 1 else 1e-20)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-12 * max(spectrum))


def test_whitened_vectors(spark):
    random = np.random.default_rng(2)
    vectors = (random.standard_normal((300, 12)) * np.linspace(3, 0.3, 12)).tolist()
    vectors[40:90] = vectors[:1] * 50
    odd = [None, [], [None] * 12, [float("nan")] + [1.0] * 11, [float("-inf")] * 12, [1.0] * 5, [1e30] * 12]
    rows = [(i, v, "x") for i, v in enumerate(vectors + odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, component string").repartition(3)
    found = whitening.whitened_vectors(table).toPandas().sort_values(["component", "vec_id"])
    assert len(found) == 4 * len(vectors)

    x = np.floor(256 * np.array(vectors, np.float32).astype(float)).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    values, turned = np.linalg.eigh(np.cov(fit.T, bias=True))
    for c in range(1, 5):
        part = found[found["component"] == c]
        value, vector = values[-c], turned[:, -c]
        expected = (x - sums / n) @ vector / np.sqrt(value)
        assert np.allclose(np.abs(part["whitened"]), np.abs(expected), atol=1e-9)
        assert np.allclose(part["explained"], value / values.sum(), rtol=1e-9)
        assert (part["n"] == n).all() and (part["deviation"].to_numpy() == ((n * x - sums) ** 2).sum(1)).all()
    assert found["identity_error"].nunique() == 1 and found["identity_error"].iloc[0] < 1e-9


def test_tables_without_components(spark):
    schema = "vec_id long, embedding array<float>"
    for rows in ([], [(1, None)], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):
        assert not whitening.whitened_vectors(spark.createDataFrame(rows, schema)).collect()
