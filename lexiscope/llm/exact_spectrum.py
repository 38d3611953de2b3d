"""Eigenvalues and eigenvectors of a symmetric integer matrix, as exact as wanted.

The characteristic polynomial is found modulo many primes and put together by the
Chinese remainder theorem. All its roots are real, so the number of roots above any
point can be read from signs of coefficients; that isolates every root, however close
to the next. Primes and eigenvectors are worked on in Spark tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal, localcontext
from itertools import count, islice
from math import gcd

import numpy as np
import pandas as pd
from pyspark.sql import SparkSession

# Binary digits of a root after the point, and decimal digits of the equations solved with it.
ROOT_BITS = 160
DIGITS = 120


def _is_prime(n: int) -> bool:
    """Strong pseudoprime test to bases 2, 3, 5 and 7, which decides all odd numbers from 11 to 3.2 billion."""
    twos = ((n - 1) & (1 - n)).bit_length() - 1
    for base in (2, 3, 5, 7):
        power = pow(base, n >> twos, n)
        if power != 1 and n - 1 not in (pow(power, 2**i, n) for i in range(twos)):
            return False
    return True


def primes_below_31_bits() -> Iterator[int]:
    """Primes from 2**31 - 1 downwards, whose products fit 64-bit integers."""
    return filter(_is_prime, count(2**31 - 1, -2))


def polynomial_modulo(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Coefficients of det(xI - matrix) modulo a prime, the highest power first."""
    h = (matrix % prime).astype(np.int64)
    size = len(h)
    # Similar steps on rows and columns leave one diagonal below the main one.
    for k in range(size - 2):
        below = np.flatnonzero(h[k + 1 :, k])
        if not len(below):
            continue
        pivot = k + 1 + below[0]
        h[[k + 1, pivot]] = h[[pivot, k + 1]]
        h[:, [k + 1, pivot]] = h[:, [pivot, k + 1]]
        times = h[k + 2 :, k] * pow(int(h[k + 1, k]), -1, prime) % prime
        h[k + 2 :] = (h[k + 2 :] - times[:, None] * h[k + 1] % prime) % prime
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2 :] * times % prime).sum(axis=1)) % prime
    # The polynomials of the leading parts follow from each other, lowest power first.
    leading = np.zeros((size + 1, size + 1), np.int64)
    leading[0, 0] = 1
    for k in range(size):
        factors, product = np.zeros(k + 1, np.int64), 1
        for i in range(k, -1, -1):
            factors[i] = h[i, k] * product % prime
            product = product * int(h[i, i - 1]) % prime if i else 0
        leading[k + 1, 1:] = leading[k, :-1]
        leading[k + 1] = (leading[k + 1] - (factors[:, None] * leading[: k + 1] % prime).sum(axis=0)) % prime
    return leading[size, ::-1]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients of det(xI - matrix) for a matrix of integers without negative eigenvalues."""
    size = len(matrix)
    # No coefficient exceeds the product of all (1 + eigenvalue), which is largest if they are equal.
    bound = 2 * (int(np.trace(matrix)) // size + 2) ** size
    primes = list(islice(primes_below_31_bits(), bound.bit_length() // 30 + 1))

    def solve(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame.assign(rest=[polynomial_modulo(matrix, p) for p in frame["prime"].tolist()])

    tasks = min(len(primes), spark.sparkContext.defaultParallelism)
    table = spark.createDataFrame(pd.DataFrame({"prime": primes})).repartition(tasks, "prime")
    found, modulus = np.zeros(size + 1, object), 1
    for prime, rest in table.mapInPandas(solve, "prime long, rest array<long>").collect():
        found += modulus * ((np.array(rest, object) - found) * pow(modulus, -1, prime) % prime)
        modulus *= prime
    return [c - modulus if 2 * c > modulus else c for c in found.tolist()]


def _roots_above(polynomial: list[int], point: int) -> int:
    """How many roots exceed ``point``: the sign changes of the polynomial moved there, if all roots are real."""
    moved = list(polynomial)
    for end in range(len(moved), 1, -1):
        for i in range(1, end):
            moved[i] += point * moved[i - 1]
    signs = [c > 0 for c in moved if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def _root_within(polynomial: list[int], low: int, high: int, above: int) -> int:
    """The only root in (low, high], rounded up, where ``above`` further roots exceed it."""
    while high - low > 1:
        middle = (low + high) // 2
        value = 0
        for c in polynomial:
            value = value * middle + c
        # Each root above a point turns the sign there once.
        if value and (value < 0) != (above % 2 == 1):
            low = middle
        else:
            high = middle
    return high


def largest_roots(polynomial: list[int], wanted: int) -> list[tuple[int, int]]:
    """The largest positive roots with how often each counts, falling, in units of ``root_unit(polynomial)``.

    The polynomial starts with 1 and has only real roots, none negative.
    """
    bits = _fraction_bits(polynomial)
    degree = max(i for i, c in enumerate(polynomial) if c)
    scaled = [c << (i * bits) for i, c in enumerate(polynomial[: degree + 1])]
    roots, parts = [], [(0, 1 - scaled[1], degree, 0)] if degree else []
    while parts:
        low, high, above_low, above_high = parts.pop()
        if above_low == above_high or above_high >= wanted:
            continue
        if above_low - above_high == 1:
            roots.append((_root_within(scaled, low, high, above_high), 1))
        elif high - low == 1:
            roots.append((high, above_low - above_high))
        else:
            middle = (low + high) // 2
            above = _roots_above(scaled, middle)
            parts += [(low, middle, above_low, above), (middle, high, above, above_high)]
    return roots


def _fraction_bits(polynomial: list[int]) -> int:
    """Binary digits after the point that give the smallest positive root ROOT_BITS significant ones."""
    last = [abs(c).bit_length() for c in polynomial if c][-2:]
    return ROOT_BITS + max(0, last[0] - last[-1] + 1)


def root_unit(polynomial: list[int]) -> Decimal:
    """The unit in which ``largest_roots`` counts."""
    with localcontext(prec=2 * DIGITS):
        return Decimal(1) / (1 << _fraction_bits(polynomial))


def null_space(matrix: np.ndarray, root: Decimal, times: int) -> np.ndarray:
    """``times`` unit vectors, as rows, that the matrix stretches by ``root``; they are at right angles.

    Inverse iteration: solving for a vector with the root taken off the diagonal leaves
    little but the null space, since the root is known to far more digits than a double has.
    """
    size = len(matrix)
    with localcontext(prec=DIGITS):
        left = np.array([[Decimal(int(v)) for v in row] for row in matrix], object)
        left[np.diag_indices(size)] -= root
        starts = np.random.default_rng(size).integers(-1000, 1000, (times, size))
        right = np.array([[Decimal(int(v)) for v in row] for row in starts], object).T
        tiny = (1 + abs(root)) * Decimal(10) ** (10 - DIGITS)
        swaps, steps = [], []
        for k in range(size):
            pivot = k + int(np.argmax(abs(left[k:, k])))
            left[[k, pivot]] = left[[pivot, k]]
            left[k, k] = left[k, k] or tiny
            factors = left[k + 1 :, k] / left[k, k]
            left[k + 1 :, k:] -= np.multiply.outer(factors, left[k, k:])
            swaps.append(pivot)
            steps.append(factors)
        for _ in range(2):
            for k in range(size):
                right[[k, swaps[k]]] = right[[swaps[k], k]]
                right[k + 1 :] -= np.multiply.outer(steps[k], right[k])
            for k in range(size - 1, -1, -1):
                right[k] = (right[k] - left[k, k + 1 :].dot(right[k + 1 :])) / left[k, k]
            for i in range(times):
                for j in range(i):
                    right[:, i] -= right[:, j].dot(right[:, i]) * right[:, j]
                right[:, i] /= right[:, i].dot(right[:, i]).sqrt()
    return right.T.astype(np.float64)


def largest_components(spark: SparkSession, matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest positive eigenvalues, falling, at most ``wanted``, and their unit eigenvectors as rows.

    ``matrix`` holds integers and has no negative eigenvalue. Equal eigenvalues get
    vectors at right angles to each other.
    """
    common = gcd(*matrix.ravel().tolist()) or 1
    matrix = matrix // common
    polynomial = characteristic_polynomial(spark, matrix)
    unit = root_unit(polynomial)
    with localcontext(prec=DIGITS):
        roots = [(i, str(root * unit), times) for i, (root, times) in enumerate(largest_roots(polynomial, wanted))]
    if not roots:
        return np.empty(0), np.empty((0, len(matrix)))

    def solve(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for place, root, times in frame.itertuples(index=False):
                vectors = null_space(matrix, Decimal(root), times)
                yield pd.DataFrame({"place": place, "root": float(root), "vector": list(vectors)})

    table = spark.createDataFrame(roots, "place int, root string, times int")
    tasks = min(len(roots), spark.sparkContext.defaultParallelism)
    found = table.repartition(tasks, "place").mapInPandas(solve, "place int, root double, vector array<double>").collect()
    found = sorted(found, key=lambda r: r.place)[:wanted]
    return common * np.array([r.root for r in found]), np.array([r.vector for r in found])
