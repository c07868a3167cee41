"""Largest eigenvalues and eigenvectors of a symmetric integer matrix, from its exact characteristic polynomial.

The polynomial is computed modulo many primes, each as a row of its own on the
cluster, and put together by the Chinese remainder theorem. Its roots are then
found by exact sign counts, and each eigenvector by inverse iteration in long
decimals. So equal, close and zero eigenvalues are told apart without rounding.
The matrix has no negative eigenvalues, as is true of a scatter matrix.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from decimal import Decimal, localcontext
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import SparkSession

# Binary digits of the roots behind the point, and decimal digits of the vectors' arithmetic.
FRACTION = 80
DIGITS = 60


def primes_below(limit: int) -> Iterator[int]:
    """Primes in falling order; the test is exact for odd numbers from 9 to 3,215,031,750."""
    for n in range(limit - 1 - limit % 2, 7, -2):
        odd, twos = n - 1, 0
        while odd % 2 == 0:
            odd, twos = odd // 2, twos + 1
        if all(
            pow(base, odd, n) == 1 or any(pow(base, odd << i, n) == n - 1 for i in range(twos)) for base in (2, 3, 5, 7)
        ):
            yield n


def polynomial_modulo(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Coefficients of det(xI - matrix) modulo a prime below 2**31, the constant first."""
    a, size = matrix.copy(), len(matrix)
    for k in range(size - 2):
        rows = np.flatnonzero(a[k + 1 :, k])
        if not len(rows):
            continue
        pivot = k + 1 + rows[0]
        a[[k + 1, pivot]] = a[[pivot, k + 1]]
        a[:, [k + 1, pivot]] = a[:, [pivot, k + 1]]
        factor = a[k + 2 :, k] * pow(int(a[k + 1, k]), -1, prime) % prime
        a[k + 2 :] = (a[k + 2 :] - factor[:, None] * a[k + 1]) % prime
        a[:, k + 1] = (a[:, k + 1] + (a[:, k + 2 :] * factor % prime).sum(axis=1)) % prime
    # Expand the determinants of the leading blocks of the Hessenberg matrix, one after the other.
    blocks = np.zeros((size + 1, size + 1), np.int64)
    blocks[0, 0] = 1
    for k in range(size):
        weights, product = np.zeros(k + 1, np.int64), 1
        for i in range(k, -1, -1):
            weights[i] = int(a[i, k]) * product % prime
            product = product * int(a[i, i - 1]) % prime if i else 0
        blocks[k + 1, 1:] = blocks[k, :-1]
        blocks[k + 1] = (blocks[k + 1] - (blocks[: k + 1] * weights[:, None] % prime).sum(axis=0)) % prime
    return blocks[size]


def characteristic_polynomial(spark: SparkSession, matrix: list[list[int]]) -> list[int]:
    """Exact coefficients of det(xI - matrix), the constant first."""
    size = len(matrix)
    # Eigenvalues are not negative, so no coefficient exceeds (1 + their mean) ** size.
    bound = 2 * (2 + sum(matrix[i][i] for i in range(size)) // max(size, 1)) ** size
    primes, product = [], 1
    for prime in primes_below(1 << 31):
        if product > bound:
            break
        primes.append(prime)
        product *= prime

    def reduce(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [
                polynomial_modulo(np.array([[x % p for x in row] for row in matrix], np.int64), p)
                for p in frame["prime"].tolist()
            ]
            yield pd.DataFrame({"prime": frame["prime"], "rest": found})

    rows = spark.createDataFrame([(p,) for p in primes], "prime bigint").repartition(
        spark.sparkContext.defaultParallelism
    )
    totals = [0] * (size + 1)
    for prime, rest in rows.mapInPandas(reduce, "prime bigint, rest array<bigint>").collect():
        others = product // prime
        unit = others * pow(others, -1, prime)
        totals = [t + r * unit for t, r in zip(totals, rest)]
    return [(t + product // 2) % product - product // 2 for t in totals]


def largest_roots(polynomial: list[int], many: int) -> list[int]:
    """The largest roots, repeated ones as often as they occur, in units of ``2 ** -FRACTION``.

    All roots are real and none is negative. So the sign changes in the
    coefficients of p(x + a) count the roots above a, repeated ones included.
    """
    size = len(polynomial) - 1
    scaled = [c << FRACTION * (size - i) for i, c in enumerate(polynomial)]

    @cache
    def above(at: int) -> int:
        shifted = scaled.copy()
        for start in range(size):
            for i in range(size - 1, start - 1, -1):
                shifted[i] += at * shifted[i + 1]
        signs = [c > 0 for c in shifted if c]
        return sum(a != b for a, b in zip(signs, signs[1:]))

    def value(at: int) -> int:
        total = 0
        for c in reversed(scaled):
            total = total * at + c
        return total

    roots = []
    for place in range(1, min(many, size) + 1):
        low, high = -1, -scaled[-2]
        while high - low > 1:
            middle = (low + high) // 2
            if above(low) == place == above(high) + 1:
                # A single root is left: the sign tells its side.
                larger = value(middle) * (-1) ** place > 0
            else:
                larger = above(middle) >= place
            low, high = (middle, high) if larger else (low, middle)
        roots.append(high)
    return roots


def null_vectors(matrix: list[list[int]], roots: list[int]) -> np.ndarray:
    """A unit eigenvector for every root; those of equal roots are orthogonal."""
    size = len(matrix)
    found: list[np.ndarray] = []
    with localcontext() as context:
        context.prec = DIGITS
        tiny = Decimal(2) ** -FRACTION
        for place, root in enumerate(roots):
            lower = np.array([[Decimal(x) for x in row] for row in matrix], object)
            lower[np.arange(size), np.arange(size)] -= root * tiny
            order = np.arange(size)
            for k in range(size):
                pivot = k + int(np.argmax(np.abs(lower[k:, k])))
                lower[[k, pivot]], order[[k, pivot]] = lower[[pivot, k]], order[[pivot, k]]
                # The matrix is singular but for the root's rounding.
                lower[k, k] = lower[k, k] or tiny
                lower[k + 1 :, k] /= lower[k, k]
                lower[k + 1 :, k + 1 :] -= lower[k + 1 :, k, None] * lower[k, k + 1 :]
            vector = np.array([Decimal(1 + (i * (place + 3)) % 7) for i in range(size)], object)
            for _ in range(3):
                vector = vector[order]
                for k in range(size):
                    vector[k] -= lower[k, :k] @ vector[:k] if k else 0
                for k in range(size - 1, -1, -1):
                    vector[k] = (vector[k] - (lower[k, k + 1 :] @ vector[k + 1 :] if k + 1 < size else 0)) / lower[k, k]
                vector = vector / max(np.abs(vector))
                for other in found:
                    vector = vector - (vector @ other) * other
                vector = vector / (vector @ vector).sqrt()
            found.append(vector)
    return np.array([[float(x) for x in v] for v in found]).reshape(len(roots), size)


def largest_components(spark: SparkSession, matrix: list[list[int]], many: int) -> tuple[list[float], np.ndarray]:
    """The largest eigenvalues above zero, in falling order, and their eigenvectors as rows."""
    shared = math.gcd(*[x for row in matrix for x in row]) or 1
    matrix = [[x // shared for x in row] for row in matrix]
    roots = [r for r in largest_roots(characteristic_polynomial(spark, matrix), many) if r > 0]
    return [shared * r / 2**FRACTION for r in roots], null_vectors(matrix, roots)
