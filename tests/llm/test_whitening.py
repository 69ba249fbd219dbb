"""Whitening against numpy's own eigenvalues; all vectors are made up."""

import numpy as np
import pytest

from cellmetry.llm import whitening

SCHEMA = "vec_id long, vector array<long>, deviation double"


@pytest.mark.parametrize("matrix", [np.eye(6) * 3, np.ones((4, 4)), np.zeros((3, 3)), np.diag([1e8, 1.0, 1.0, 1e-3]), np.kron(np.eye(5), [[2.0, 1], [1, 2]])])
def test_leading_values_repeated_or_missing(matrix):
    values, vectors = whitening.leading(matrix, 4)
    wanted = np.linalg.eigvalsh(matrix)[::-1][:4]
    assert np.allclose(values, wanted[: len(values)], rtol=1e-12)
    assert (wanted[len(values) :] < 1e-9).all()
    assert np.allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-12)
    assert np.allclose(matrix @ vectors.T, vectors.T * values, atol=1e-7)


def test_whitening_far_from_zero(spark):
    chance = np.random.default_rng(5)
    points = np.floor(chance.normal(size=(300, 12)) @ chance.normal(size=(12, 12)) * 9).astype(int) + 1_000_000
    odd = [(900, None, 0.0), (901, [], 0.0), (902, [1], 0.0), (903, [None] * 12, 0.0), (904, [1 << 50] * 12, 0.0)]
    rows = [(k, x.tolist(), 0.0) for k, x in enumerate(points)] + [(None, points[0].tolist(), 0.0), (1, points[1].tolist(), 0.0)]
    table = spark.createDataFrame(rows + odd, SCHEMA).repartition(5)
    points = np.vstack([points, points[0], points[1]])
    model = whitening.fit(table, 7)
    assert model.n == 302
    assert model.sums.tolist() == points.sum(0).tolist()
    covariance = np.cov(points.T, bias=True)
    values, vectors = np.linalg.eigh(covariance)
    assert np.allclose(model.variances, values[::-1][:7], rtol=1e-9)
    assert np.isclose(model.total, np.trace(covariance))
    assert model.identity_error(table) < 1e-9
    got = {r.vec_id: r for r in model.apply(table).collect()}
    assert len(got) == 301 and None in got
    for k in (0, 17, 299):
        assert got[k].deviation == sum((302 * int(a) - int(s)) ** 2 for a, s in zip(points[k], points.sum(0)))
        wanted = (points[k] - points.mean(0)) @ vectors[:, ::-1][:, :7] / np.sqrt(values[::-1][:7])
        assert np.allclose(np.abs(got[k].whitened), np.abs(wanted), atol=1e-6)


@pytest.mark.parametrize("rows", [[], [(1, None, 0.0)], [(1, [5, 6], 0.0)] * 3])
def test_tables_without_variance(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA)
    model = whitening.fit(table)
    assert len(model.variances) == 0 and model.identity_error(table) == 0
    assert [r.whitened for r in model.apply(table).collect()] == [[]] * (model.n)
