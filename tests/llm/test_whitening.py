"""Whitened components equal those of a direct eigendecomposition; polynomial and roots are exact."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pytest

from trestle.llm.whitening import characteristic_polynomial, embedding_components, largest_roots, whiten


def determinant(matrix):
    """By elimination with fractions."""
    rows, value = [[Fraction(v) for v in row] for row in matrix], Fraction(1)
    for k in range(len(rows)):
        pivot = next((i for i in range(k, len(rows)) if rows[i][k]), None)
        if pivot is None:
            return 0
        if pivot != k:
            rows[k], rows[pivot], value = rows[pivot], rows[k], -value
        value *= rows[k][k]
        for i in range(k + 1, len(rows)):
            factor = rows[i][k] / rows[k][k]
            rows[i] = [a - factor * b for a, b in zip(rows[i], rows[k], strict=True)]
    return value


@pytest.mark.parametrize("size, rank, scale", [(1, 1, 3), (2, 1, 50), (5, 5, 9), (7, 3, 10**6), (8, 8, 2)])
def test_polynomial_equals_determinants(size, rank, scale):
    y = np.random.default_rng(size).integers(-scale, scale, (rank, size)).astype(object)
    matrix = (y.T @ y).tolist()
    found = characteristic_polynomial(matrix)
    assert found[-1] == 1
    for t in range(-1, size + 1):
        shifted = [[(t if i == j else 0) - v for j, v in enumerate(row)] for i, row in enumerate(matrix)]
        assert sum(c * t**k for k, c in enumerate(found)) == determinant(shifted)


def test_repeated_and_close_roots():
    # (t - 5)^2 (t - 3) t, and two roots that differ by one part in a million million.
    roots, power = largest_roots([0, -75, 55, -13, 1], 4, 13)
    assert [r / 2**power for r in roots] == [5, 5, 3, 0]
    a, b = 10**12, 10**12 + 1
    roots, power = largest_roots([a * b, -a - b, 1], 2, a + b)
    assert [r >> power for r in roots] == [b, a]


def check(rows, found, count=16):
    """``rows``: (vec_id, vector) that take part; ``found``: the operator's rows."""
    x = {i: np.floor(64 * np.asarray(v, float)).astype(np.int64) + 1_000_000 for i, v in rows}
    fit = np.array(sorted({tuple(v) for v in x.values()}))
    n, sums = len(fit), fit.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True).reshape(fit.shape[1], -1))
    order = np.argsort(-values)[:count]
    order = order[values[order] > 1e-6]
    got = {(r.vec_id, r.component): r for r in found}
    assert len(got) == len(found) == len({i for i, _ in rows}) * len(order)
    for place, k in enumerate(order, 1):
        sign = None
        for i, v in x.items():
            r = got[i, place]
            assert r.n == n and r.deviation == ((n * v - sums) ** 2).sum() and r.identity_error < 1e-9
            assert r.explained == pytest.approx(values[k] / values.sum(), rel=1e-9)
            want = (v - sums / n) @ vectors[:, k] / np.sqrt(values[k])
            sign = sign or (1 if want * r.whitened > 0 else -1)
            assert r.whitened == pytest.approx(sign * want, abs=1e-6)


def test_stored_embeddings(spark, sf0001):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{sf0001}/embeddings.parquet").collect()]
    check(rows, embedding_components(spark, sf0001).collect())


def test_odd_vectors(spark):
    # Made-up vectors: repeated, broken, of another length; the last dimension never changes.
    sound = [(1, [0.5, -1.0, 2.0]), (2, [0.5, -1.0, 2.0]), (3, [3.0, 0.25, 2.0]), (4, [-7.0, 1e6, 2.0]), (None, [1.0, 1.0, 2.0])]
    broken = [(5, None), (6, []), (7, [1.0, None, 2.0]), (8, [1.0, float("nan"), 2.0]), (9, [1.0, float("-inf"), 2.0]), (10, [1.0])]
    rows = spark.createDataFrame([(*r, 1, "x") for r in sound + broken], "vec_id long, embedding array<float>, n int, x string")
    check(sound, whiten(rows).collect())
    check(sound, whiten(rows, count=1).collect(), count=1)
    assert whiten(rows.where("vec_id < 3")).count() == whiten(rows.limit(0)).count() == 0


def test_equal_eigenvalues(spark):
    # The corners of a square and of a cube have the same variance in every direction.
    corners = [(i, [float(i >> k & 1) for k in range(3)]) for i in range(8)]
    found = whiten(spark.createDataFrame(corners, "vec_id long, embedding array<double>")).collect()
    table = np.zeros((8, 3))
    for r in found:
        table[r.vec_id, r.component - 1] = r.whitened
        assert r.explained == pytest.approx(1 / 3) and r.identity_error < 1e-9
    assert np.allclose(table.T @ table / 8, np.identity(3))
