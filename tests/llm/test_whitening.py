from decimal import Decimal
from fractions import Fraction

import numpy as np
import pytest

from lexiscope.llm import exact_spectrum, whitening


def polynomial_by_traces(matrix):
    """Exact coefficients of det(xI - matrix) by Newton's identities."""
    size, coefficients = len(matrix), [Fraction(1)]
    power, traces = np.eye(size, dtype=int).astype(object), []
    for k in range(1, size + 1):
        power = power.dot(matrix)
        traces.append(int(np.trace(power)))
        coefficients.append(-sum(coefficients[k - i] * traces[i - 1] for i in range(1, k + 1)) / k)
    return [int(c) for c in coefficients]


@pytest.mark.parametrize("size", [1, 2, 5, 9])
def test_characteristic_polynomial_is_exact(spark, size):
    values = np.random.default_rng(size).integers(-10**6, 10**6, (size + 1, size)).astype(object)
    matrix = values.T.dot(values)
    assert exact_spectrum.characteristic_polynomial(spark, matrix) == polynomial_by_traces(matrix)


def test_equal_close_and_zero_roots(spark):
    # Eigenvalues 10**12 + 1, 10**12 (twice), 7, 0 (twice), hidden by a rotation over the integers.
    half = np.array([[1, 1, 1, 1], [1, -1, 1, -1], [1, 1, -1, -1], [1, -1, -1, 1]], object)
    matrix = np.zeros((6, 6), object)
    matrix[:4, :4] = half.dot(np.diag([10**12, 10**12, 10**12 + 1, 0]).astype(object)).dot(half)
    matrix[4, 4] = 28
    roots, vectors = exact_spectrum.largest_components(spark, matrix, 10)
    assert roots.tolist() == [4 * 10**12 + 4, 4 * 10**12, 4 * 10**12, 28]
    assert np.allclose(vectors @ vectors.T, np.eye(4), atol=1e-15)
    assert np.allclose(np.abs(vectors[0]), [0.5, 0.5, 0.5, 0.5, 0, 0], atol=1e-15)
    assert np.allclose(vectors @ matrix.astype(float), roots[:, None] * vectors, rtol=1e-14, atol=1e-2)


def test_small_roots_keep_their_digits():
    # x**2 - 10**12 x + 1 has one root near 10**12 and one near 10**-12.
    polynomial = [1, -(10**12), 1]
    (large, _), (small, _) = exact_spectrum.largest_roots(polynomial, 2)
    unit = exact_spectrum.root_unit(polynomial)
    assert abs(large * unit * small * unit - 1) < Decimal("1e-25")


def vectors_df(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, n string")


def test_whitened_rows_equal_a_direct_solution(spark):
    rng = np.random.default_rng(3)
    values = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) / 4).astype(np.float32)
    odd = [None, [], [float("nan")] * 6, [float("inf")] * 6, [0.5, None, 0.5, 0.5, 0.5, 0.5], [1.0, 2.0]]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(values)] + [(1000 + i, v, None) for i, v in enumerate(odd)]
    rows += [(None, [0.25] * 6, None), (7, values[7].tolist(), "x")]
    found = whitening.whiten(vectors_df(spark, rows).repartition(5), components=4).collect()

    kept = np.array([v for _, v, _ in rows[:300] + rows[-2:]], np.float32).astype(np.float64)
    x = np.floor(64 * kept).astype(np.int64) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    variances, directions = np.linalg.eigh(centred.T @ centred / n)
    order = np.argsort(-variances)[:4]
    expected = centred @ directions[:, order] / np.sqrt(variances[order])
    assert len(found) == 4 * n and {r.n for r in found} == {n}
    assert max(r.identity_error for r in found) < 1e-10
    by_place = {(r.vec_id, r.component): r for r in found}
    for component, at in enumerate(order, 1):
        got = np.array([by_place[i, component].whitened for i in range(300)])
        sign = np.sign(got @ expected[:300, component - 1])
        assert np.allclose(sign * got, expected[:300, component - 1], atol=1e-9)
        assert by_place[0, component].explained == pytest.approx(variances[at] / variances.sum())
    for i in range(300):
        assert by_place[i, 1].deviation == sum(int(d) ** 2 for d in n * x[i] - sums)


def test_large_entries_stay_exact(spark):
    rows = [(1, [2.0**30, 1.0], "x"), (2, [-(2.0**30), 3.0], "x"), (3, [2.0**39, 2.0], "x"), (4, [2.0**41, 0.0], "x")]
    found = {(r.vec_id, r.component): r for r in whitening.whiten(vectors_df(spark, rows)).collect()}
    assert set(found) == {(i, c) for i in (1, 2, 3) for c in (1, 2)} and found[3, 1].deviation is None
    assert found[1, 1].identity_error < 1e-4


def test_tables_without_variance(spark):
    assert whitening.whiten(vectors_df(spark, [])).collect() == []
    assert whitening.whiten(vectors_df(spark, [(1, None, "x")])).collect() == []
    assert whitening.whiten(vectors_df(spark, [(1, [0.5, 1.0], "x"), (2, [0.5, 1.0], "x")])).collect() == []
