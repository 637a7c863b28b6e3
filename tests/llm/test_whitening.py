from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.whitening import count_above, leading_eigenpairs, whiten

SCHEMA = "vec_id long, embedding array<float>"


def spectrum(values: list[float]) -> np.ndarray:
    """A symmetric matrix with these eigenvalues."""
    q, _ = np.linalg.qr(np.random.default_rng(7).standard_normal((len(values), len(values))))
    return (q * values) @ q.T


@pytest.mark.parametrize("values", [
    [2.0 ** -k for k in range(40)], [5.0] * 30, [9.0, 9.0, 9.0 - 1e-9, 1.0, 1.0], [1.0 + k / 1000 for k in range(60)], [3.0, 2.0] + [0.0] * 20])
def test_leading_eigenpairs(values):
    matrix = spectrum(values)
    found, vectors = leading_eigenpairs(matrix, 16)
    want = np.sort([v for v in values if v > 1e-12 * sum(values)])[::-1][:16]
    assert np.allclose(found, want, rtol=1e-10, atol=1e-12 * sum(values))
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-12)
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-11 * sum(values)
    for shift in (0.5, 1.0301, 7.0):
        assert count_above(matrix, shift) == sum(v > shift for v in values)


def test_whitened_vectors_match_a_dense_solution(spark):
    made = np.random.default_rng(2)
    vectors = np.float32(made.standard_normal((300, 20)) @ made.standard_normal((20, 20)) + 40)
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(1_000 + k, vectors[0].tolist()) for k in range(150)]  # copies don't count
    got = whiten(spark.createDataFrame(rows, SCHEMA)).toPandas()
    x = np.floor(vectors.astype(float) * 64).astype(int) + 1_000_000
    different = np.unique(x, axis=0)
    n, sums = len(different), different.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(different.T, bias=True))
    white = (x - sums / n) @ axes[:, ::-1][:, :16] / np.sqrt(values[::-1][:16])
    assert len(got) == 450 * 16 and set(got["n"]) == {n}
    table = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.allclose(np.abs(table[:300]), np.abs(white), atol=1e-7) and np.allclose(table[300:], table[0])
    assert np.allclose(np.cov(np.unique(table.round(9), axis=0).T, bias=True), np.eye(16), atol=1e-6)
    assert got["identity_error"].nunique() == 1 and got["identity_error"][0] < 1e-9
    assert np.allclose(got.groupby("component")["explained"].first(), values[::-1][:16] / values.sum())
    away = dict(zip(got["vec_id"], got["deviation"]))
    assert [away[k] for k in range(300)] == [sum(int(d) ** 2 for d in n * row - sums) for row in x]


def test_unusable_vectors_and_flat_tables(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 2.0]), (2, [3.0, 2.0]), (3, None), (4, []), (5, [1.0, None]), (6, [nan, 1.0]), (7, [inf, 1.0]), (None, [3.0, 2.0]),
            (8, [1.0, 2.0, 3.0]), (2, [3.0, 2.0])]
    frame = spark.createDataFrame(rows, SCHEMA).withColumns({"id": F.lit(0), "x": F.lit("x"), "n": F.lit(0)})
    got = whiten(frame).collect()
    assert sorted((r.vec_id or 0, r.component, round(abs(r.whitened), 9), r.n) for r in got) == [(0, 1, 1.0, 2), (1, 1, 1.0, 2), (2, 1, 1.0, 2), (2, 1, 1.0, 2)]
    assert whiten(frame.where("vec_id = 2")).count() == 0  # one vector has no variance
    assert whiten(frame.limit(0)).count() == 0


def test_deviations_beyond_a_long_are_null(spark):
    got = whiten(spark.createDataFrame([(1, [-3e38]), (2, [3e38]), (3, [0.0])], SCHEMA)).collect()
    assert {r.vec_id: r.deviation is None for r in got} == {1: True, 2: True, 3: False}
