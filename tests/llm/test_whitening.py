"""Whitened vectors against numpy's eigenvectors, with odd vectors between them."""

from __future__ import annotations

import numpy as np
import pytest

from aspectra.llm.whitening import leading_eigenvectors, whiten


def spread(kind: str) -> np.ndarray:
    rng = np.random.default_rng(5)
    if kind == "random":
        a = rng.normal(size=(40, 60))
    elif kind == "few dimensions":
        a = rng.normal(size=(40, 3))
    elif kind == "equal eigenvalues":
        return np.kron(np.diag([5.0, 5.0, 2.0]), np.eye(7))
    else:
        a = np.zeros((6, 1))
    return a @ a.T


@pytest.mark.parametrize("kind", ["random", "few dimensions", "equal eigenvalues", "none"])
def test_eigenvectors(kind):
    matrix = spread(kind)
    values, vectors = leading_eigenvectors(matrix, 5)
    want = np.linalg.eigvalsh(matrix)[::-1][:5]
    want = want[want > 1e-9]
    assert len(values) == len(want) and np.allclose(values, want, rtol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-11 * matrix.max(initial=1))
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)


def test_whitened_vectors_far_from_zero(spark):
    rng = np.random.default_rng(6)
    x = np.floor(rng.normal(size=(500, 12)) @ rng.normal(size=(12, 12)) * 20).astype(int) + 10**6
    rows = [(int(i), v.tolist(), 0) for i, v in enumerate(x)]
    odd = [(None, None, 0), (2**60 + 1, [1, None] + [1] * 10, 0), (7, [], 0), (8, [1, 2], 0)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, vector array<long>, component int").repartition(4)
    got = whiten(frame, 5).toPandas()
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    assert len(got) == 500 * 5 and set(got["n"]) == {500} and got["identity_error"].iloc[0] < 1e-9
    exact = [sum((500 * int(a) - int(s)) ** 2 for a, s in zip(v, x.sum(axis=0))) for v in x]
    for component, part in got.sort_values("vec_id").groupby("component"):
        want = centred @ vectors[:, -component] / np.sqrt(values[-component])
        assert min(np.abs(part["whitened"] - want).max(), np.abs(part["whitened"] + want).max()) < 1e-8
        assert np.allclose(part["explained"], values[-component] / values.sum())
        assert part["deviation"].tolist() == exact


def test_numbers_with_fractions_large_ids_and_nothing_to_whiten(spark):
    schema = "vec_id long, vector array<double>"
    rows = [(None, [0.5, 1.0]), (2**60 + 1, [1.5, 1.0]), (2, [float("nan"), 1.0]), (3, [float("inf"), 0.0])]
    got = whiten(spark.createDataFrame(rows, schema)).collect()
    assert {r.vec_id: abs(r.whitened) for r in got} == {None: 1.0, 2**60 + 1: 1.0}
    assert [(r.component, r.explained, r.deviation) for r in got] == [(1, 1.0, 1)] * 2
    assert whiten(spark.createDataFrame(rows[2:], schema)).count() == 0
    assert whiten(spark.createDataFrame([(1, [2.0, 2.0])] * 3, schema)).count() == 0


def test_deviations_beyond_a_long_are_null(spark):
    rows = spark.createDataFrame([(1, [0]), (2, [2**33])], "vec_id long, vector array<long>")
    assert [r.deviation for r in whiten(rows).collect()] == [None, None]
