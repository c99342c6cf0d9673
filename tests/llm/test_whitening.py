"""Exact parts against plain integer arithmetic, whitened rows against numpy's eigenvectors."""

from fractions import Fraction

import numpy as np
import pytest

from skytrack.llm.whitening import FRACTION, characteristic_polynomial, exact_products, largest_roots, null_space, whitened_components


def plain_polynomial(matrix):
    """Characteristic polynomial by Faddeev and Le Verrier's recurrence in fractions."""
    n = len(matrix)
    a = np.array([[Fraction(int(x)) for x in row] for row in matrix], object)
    unit = np.array([[Fraction(int(i == j)) for j in range(n)] for i in range(n)], object)
    coefficients, m = [Fraction(1)], unit * 0
    for k in range(1, n + 1):
        m = a @ m + coefficients[-1] * unit
        coefficients.append(-np.trace(a @ m) / k)
    return [int(c) for c in reversed(coefficients)]


@pytest.fixture
def table(spark):
    def build(rows, **extra):
        frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
        return frame.selectExpr("*", *[f"{v!r} as {k}" for k, v in extra.items()])

    return build


def test_polynomials_are_exact(spark):
    rng = np.random.default_rng(1)
    for size, rank in ((1, 1), (2, 2), (6, 6), (7, 3)):
        half = rng.integers(-(10**9), 10**9, (rank, size)).astype(object)
        matrix = half.T @ half
        assert characteristic_polynomial(spark, matrix) == plain_polynomial(matrix)
    blocks = np.array([[2, 0, 0], [0, 2, 0], [0, 0, 5]], object)
    assert characteristic_polynomial(spark, blocks) == plain_polynomial(blocks) == [-20, 24, -9, 1]


def test_roots_with_repeats():
    assert [r / 2**FRACTION for r in largest_roots([-20, 24, -9, 1], 8)] == [5, 2, 2]
    assert [r / 2**FRACTION for r in largest_roots([0, 0, -2, 1], 8)] == [2]
    root = largest_roots([1, -3, 1], 1)[0]  # (3 + sqrt 5) / 2
    assert (2 * root - 3 * 2**FRACTION) ** 2 // 2 ** (2 * FRACTION) in (4, 5)


def test_null_space_of_a_repeated_root():
    matrix = np.array([[2, 0, 0], [0, 2, 0], [0, 0, 5]], object)
    a, b = null_space(matrix, 2 << FRACTION, 2)
    assert abs(a @ b) < 1e-15 and abs(a[2]) + abs(b[2]) < 1e-15 and np.isclose([a @ a, b @ b], 1).all()


def test_products_of_large_numbers():
    values = np.random.default_rng(5).integers(-(2**42), 2**42, (1500, 3))
    exact = values.astype(object)
    assert (exact_products(values) == exact.T @ exact).all()


def test_whitened_rows(table):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(700, 12)) @ rng.normal(size=(12, 12)) / 9).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(3, rows[3][1]), (None, rows[4][1])]
    odd = [(900, None), (901, [None] + rows[0][1][1:]), (902, [float("nan")] * 12), (903, [float("-inf")] + [0.0] * 11), (904, []), (905, [1.0])]
    got = whitened_components(table(rows + odd, component=7, n="n", whitened=0)).collect()
    x = np.floor(1024 * np.array([v for _, v in rows])) + 100000
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    assert len(got) == 8 * len(rows) and {r.n for r in got} == {len(rows)}
    assert {r.identity_error for r in got} == {got[0].identity_error} and got[0].identity_error < 1e-9
    sums = [int(s) for s in x.sum(axis=0)]
    for c in range(1, 9):
        expected = (x - x.mean(axis=0)) @ directions[:, -c] / np.sqrt(values[-c])
        one = [r for r in got if r.component == c]
        found = {r.vec_id: r.whitened for r in one}
        sign = np.sign(found[0] * expected[0])
        assert np.allclose([found[i] for i, _ in rows], sign * expected, atol=1e-9)
        assert np.isclose(one[0].explained, values[-c] / values.sum(), rtol=1e-9)
        assert {r.vec_id: r.deviation for r in one} == {i: sum((len(rows) * int(a) - s) ** 2 for a, s in zip(v, sums)) for (i, _), v in zip(rows, x)}


def test_few_or_equal_vectors(table):
    assert whitened_components(table([])).count() == 0
    assert whitened_components(table([(1, None)])).count() == 0
    assert whitened_components(table([(1, [0.5, 1.0]), (2, [0.5, 1.0])])).count() == 0
    rows = whitened_components(table([(1, [0.5, 1.0]), (2, [0.5, 2.0])])).collect()
    assert [(r.vec_id, r.component, abs(r.whitened), r.explained) for r in rows] == [(1, 1, 1.0, 1.0), (2, 1, 1.0, 1.0)]
    huge = whitened_components(table([(1, [3e30, 0.0]), (2, [-3e30, 0.0]), (3, [0.0, 0.0])])).collect()
    assert {r.vec_id: r.deviation for r in huge} == {1: None, 2: None, 3: 0}
