"""Whitening, held against numpy's own solvers."""

import numpy as np
import pytest

from tabulary.llm import whitening
from tabulary.llm.singular import right_singular_vectors

RNG = np.random.default_rng(4)
TURN = np.linalg.qr(RNG.normal(size=(50, 50)))[0]


@pytest.mark.parametrize("rows", [
    RNG.normal(size=(300, 64)),
    RNG.normal(size=(200, 90)) * np.logspace(0, -6, 90),
    RNG.normal(size=(20, 40)),
    np.eye(20) * np.repeat([3.0, 2, 2, 1], 5),
    TURN * np.repeat([3.0, 1], 25) @ TURN.T,
    TURN * (1 + 1e-11 * np.arange(50)) @ TURN,
    np.hstack([RNG.normal(size=(60, 5))] * 2 + [np.zeros((60, 2))]),
    np.zeros((4, 4)), np.array([[2.0]]),
])
def test_singular_vectors(rows):
    r = whitening._triangle([rows])
    squared = np.linalg.svd(rows, compute_uv=False) ** 2
    values, vectors = right_singular_vectors(r, 1000)
    assert len(values) == np.linalg.matrix_rank(rows)
    assert np.allclose(values, squared[:len(values)], rtol=1e-6, atol=1e-13)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-11)
    assert np.allclose(rows.T @ (rows @ vectors), vectors * values, atol=1e-11 * squared[:1].sum())


def steps(rows):
    return np.floor(64 * np.array(rows, float)).astype(np.int64) + 1_000_000


def test_whitened_vectors_equal_an_eigendecomposition(spark, monkeypatch):
    monkeypatch.setattr(whitening, "TRIANGLES", 2)
    vectors = (RNG.normal(size=(400, 40)) * np.linspace(0.2, 2, 40) + 3).tolist()
    odd = [None, [], [1.0, None] * 20, [float("nan")] * 40, [float("inf")] * 40]
    short = [[float(i % 3), float(i % 5)] for i in range(30)]
    rows = [(i, v, "x") for i, v in enumerate([*vectors, vectors[0], *odd, *short])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, n string").repartition(7)
    got = whitening.whitened(table).toPandas()

    for length, first, fitted in ((32, 0, [*vectors, vectors[0]]), (2, 406, short)):
        x = steps(fitted)
        own = got[got.vec_id.between(first, first + len(x) - 1)].sort_values(["vec_id", "component"])
        w = own.whitened.to_numpy().reshape(len(x), length)
        value, vector = np.linalg.eigh(np.cov(x.T, bias=True))
        expected = (x - x.mean(axis=0)) @ vector[:, ::-1][:, :length] / np.sqrt(value[::-1][:length])
        assert np.allclose(np.abs(w), np.abs(expected), atol=1e-8)
        assert np.allclose(np.cov(w.T, bias=True), np.eye(length), atol=1e-9)
        assert np.allclose(own.explained[:length], value[::-1][:length] / value.sum())
        assert own.identity_error.max() < 1e-9 and set(own.n) == {len(x)}
        deviation = ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1)
        assert own.deviation.tolist() == np.repeat(deviation, length).tolist()
    assert set(got.vec_id) == {*range(401), *range(406, 436)}


def test_no_vectors_and_equal_vectors(spark):
    schema = "vec_id bigint, embedding array<float>"
    assert whitening.whitened(spark.createDataFrame([], schema)).collect() == []
    assert whitening.whitened(spark.createDataFrame([(1, None)], schema)).collect() == []
    assert whitening.whitened(spark.createDataFrame([(i, [1.0, 2.0]) for i in range(5)], schema)).collect() == []


def test_deviations_beyond_64_bits_are_null():
    model = whitening.Whitening(10 ** 9, np.array([0]), 1.0, np.ones(1), np.ones((1, 1)))
    assert model.deviations(np.array([[2], [10]])).to_pylist() == [4 * 10 ** 18, None]
