"""Whitened embeddings against a plain numpy version, on vectors made up for these tests."""

import numpy as np
import pytest

from shardshift.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n long, component string"


def correlated(n, d, seed=2):
    rng = np.random.default_rng(seed)
    return (rng.normal(size=(n, d)) @ rng.normal(size=(d, d)) * 0.3 + 5).astype(np.float32)


def rows_of(vectors):
    return [(i, [float(x) for x in v], 7, "x") for i, v in enumerate(vectors)]


def test_components_equal_a_plain_decomposition(spark):
    vectors = correlated(500, 12)
    odd = [(-1, None, 0, ""), (-2, [], 0, ""), (-3, [None] * 12, 0, ""), (-4, [float("nan")] * 12, 0, ""), (-5, [float("-inf")] + [0.0] * 11, 0, ""),
           (-6, [1.0] * 5, 0, ""), (-7, [1.0, None, *[0.0] * 10], 0, ""), (-8, [3e38] * 12, 0, "")]
    rows = rows_of(vectors) + odd + rows_of(vectors[:2])
    x = np.floor(1024 * np.concatenate([vectors, vectors[:2]]).astype(float)).astype(int) + 100_000
    n, sums = len(x), x.sum(axis=0)
    covariance = np.cov(x.T, bias=True)
    values, directions = np.linalg.eigh(covariance)
    found = whitening.whiten(spark.createDataFrame(rows, SCHEMA).repartition(5)).toPandas()
    assert len(found) == 8 * n and set(found.vec_id) == set(range(500)) and set(found.n) == {n}
    assert found.identity_error.nunique() == 1 and found.identity_error.max() < 1e-9
    first = found.drop_duplicates(["vec_id", "component"]).pivot(index="vec_id", columns="component")
    assert (first["deviation"][1].to_numpy() == ((n * x[:500] - sums) ** 2).sum(axis=1)).all()
    for k in range(1, 9):
        own = (x[:500] - sums / n) @ directions[:, -k] / np.sqrt(values[-k])
        white = first["whitened"][k].to_numpy()
        assert np.allclose(white * np.sign(white @ own), own, atol=1e-8)
        assert first["explained"][k].iloc[0] == pytest.approx(values[-k] / covariance.trace(), rel=1e-9)


def test_directions_without_variance_have_no_component(spark):
    flat = correlated(50, 3)[:, [0, 1, 2, 0, 1]]
    found = whitening.whiten(spark.createDataFrame(rows_of(flat), SCHEMA))
    assert found.columns == [c.split()[0] for c in whitening.COLUMNS.split(", ")]
    assert sorted({r.component for r in found.collect()}) == [1, 2, 3]
    for rows in ([], [(1, None, 0, "")], rows_of(np.ones((9, 4)))):
        assert whitening.whiten(spark.createDataFrame(rows, SCHEMA)).count() == 0


def test_deviations_beyond_64_bits_are_null(spark):
    found = whitening.whiten(spark.createDataFrame(rows_of(np.array([[0.0], [4e9]])), SCHEMA)).collect()
    assert [r.deviation for r in found] == [None, None] and {round(r.whitened) for r in found} == {-1, 1}


def test_jacobi_rotations_on_random_matrices():
    for d in (1, 2, 7, 40):
        matrix = np.cov(correlated(200, d, seed=d).T.astype(float)).reshape(d, d)
        values, directions = whitening.principal_components(matrix)
        assert np.allclose(directions @ np.diag(values) @ directions.T, matrix, rtol=0, atol=1e-12 * matrix.max())
        assert np.allclose(directions.T @ directions, np.eye(d), atol=1e-12) and (np.diff(values) <= 0).all()
