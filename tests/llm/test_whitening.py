"""Whitening against numpy over small tables, and its eigenvectors on hard matrices."""

import numpy as np
import pytest

from fleetreport.llm import whitening

ROWS = "vec_id long, embedding array<long>"


@pytest.mark.parametrize("values", [
    np.linspace(1, 2, 20), np.repeat([3.0, 1.0], 10), 1 + 1e-9 * np.arange(20.0), np.r_[np.ones(5), 1 + 1e-12, np.zeros(14)],
    np.logspace(-12, 3, 20)])
def test_eigenvectors_reach_double_precision(values):
    basis = np.linalg.qr(np.random.default_rng(3).normal(size=(20, 20)))[0]
    matrix = basis @ np.diag(values) @ basis.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = whitening.eigenvectors(matrix)
    assert np.abs(vectors.T @ vectors - np.eye(20)).max() < 1e-15
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-15 * max(values) * 4
    assert np.abs(found - np.sort(values)[::-1]).max() < 1e-14 * max(values)


def test_whitened_vectors_equal_numpy(spark):
    draw = np.random.default_rng(4)
    data = 10**5 + (draw.normal(size=(500, 6)) @ draw.normal(size=(6, 6)) * 200).astype(int)
    rows = [(i, row) for i, row in enumerate(data.tolist())]
    odd = [(900, [1, 2]), (901, []), (0, data[0].tolist())]  # other lengths are left out, repeated rows count
    table = spark.createDataFrame(rows + odd, ROWS).repartition(4).selectExpr("*", "1 AS size", "2 AS total")
    model = whitening.fitted(table, components=3)
    data = np.vstack([data, data[:1]])
    values, vectors = np.linalg.eigh(np.cov(data.T.astype(float), bias=True))
    assert model.n == 501 and model.sums.tolist() == data.sum(axis=0).tolist() and model.identity_error < 1e-12
    assert np.allclose(model.values, values[::-1][:3], rtol=1e-12)
    found = {row["vec_id"]: row for row in whitening.whitened(table, model).collect()}
    assert sorted(found) == list(range(500))
    expected = (data - data.mean(axis=0)) @ vectors[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    for i in (0, 7, 499):
        assert np.allclose(np.abs(found[i]["whitened"]), np.abs(expected[i]), atol=1e-9)
        assert found[i]["deviation"] == sum((501 * int(x) - int(s)) ** 2 for x, s in zip(data[i], data.sum(axis=0)))


def test_odd_tables(spark):
    floats = spark.createDataFrame(
        [(1, [1.0, 2.0]), (2, None), (3, [1.0, None]), (4, [float("nan"), 1.0]), (5, [1.0, float("-inf")]), (6, [])],
        "vec_id long, embedding array<float>")
    assert sorted(row["vec_id"] for row in whitening.usable(floats).collect()) == [1, 6]
    assert whitening.fitted(spark.createDataFrame([], ROWS)) is None
    same = spark.createDataFrame([(1, [5, 5]), (2, [5, 5])], ROWS)
    assert [row["whitened"] for row in whitening.whitened(same, whitening.fitted(same)).collect()] == [[], []]
    far = spark.createDataFrame([(1, [2**40, 0]), (2, [0, 1])], ROWS)
    assert {row["deviation"] for row in whitening.whitened(far, whitening.fitted(far)).collect()} == {None}
