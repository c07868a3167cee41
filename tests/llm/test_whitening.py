"""Whitened vectors against a plain computation, with repeated, equal and missing variance."""

from __future__ import annotations

import math

import numpy as np
import pytest

from courtrate.llm import queries, spectrum, whitening

SCHEMA = "vec_id bigint, vector array<bigint>, n string, component string"


def characteristic(matrix: list[list[int]]) -> list[int]:
    """The polynomial by the Faddeev-LeVerrier recurrence, in plain integers."""
    size = len(matrix)
    a, m, coefficients = np.array(matrix, object), np.zeros((size, size), object), [1]
    unit = np.array([[int(i == j) for j in range(size)] for i in range(size)], object)
    for k in range(1, size + 1):
        m = a @ m + coefficients[-1] * unit
        coefficients.append(-sum((a @ m)[i, i] for i in range(size)) // k)
    return coefficients[::-1]


def scattered(vectors: np.ndarray) -> list[list[int]]:
    vectors = vectors.astype(object)
    sums = vectors.sum(axis=0)
    return (len(vectors) * vectors.T @ vectors - sums[:, None] * sums).tolist()


def test_polynomial_is_exact(spark):
    draw = np.random.default_rng(1)
    vectors = draw.integers(-(10**9), 10**9, (40, 7))
    vectors[:, 4] = vectors[:, 2]
    assert spectrum.characteristic_polynomial(spark, scattered(vectors)) == characteristic(scattered(vectors))


@pytest.mark.parametrize("diagonal", [[9, 9, 9, 4, 4, 1, 0, 0], [5, 0, 0], [7], [3, 3]])
def test_repeated_eigenvalues_have_orthogonal_vectors(spark, diagonal):
    # A reflection hides the eigenvalues; times 4 it keeps whole numbers for these sizes.
    size = len(diagonal)
    turn = size * np.eye(size, dtype=int) - 2 * np.ones((size, size), int)
    matrix = (turn @ np.diag(diagonal) @ turn).tolist()
    values, vectors = spectrum.largest_components(spark, matrix, size)
    expected = [d * size * size for d in sorted(diagonal, reverse=True) if d]
    assert values == pytest.approx(expected, rel=1e-14)
    assert vectors @ vectors.T == pytest.approx(np.eye(len(expected)), abs=1e-14)
    assert np.array(matrix) @ vectors.T == pytest.approx(vectors.T * expected, abs=1e-10 * size**2)


def test_whitening_matches_plain_covariance(spark):
    draw = np.random.default_rng(2)
    vectors = (draw.normal(0, 40, (300, 6)) @ draw.normal(0, 1, (6, 6))).astype(int)
    rows = [(i, v, "clash", "clash") for i, v in enumerate(vectors.tolist())]
    odd = [(0, rows[0][1], "", ""), (900, rows[5][1], "", ""), (901, None, "", ""), (902, [1, None], "", ""), (None, rows[7][1], "", "")]
    found = whitening.whiten(spark.createDataFrame(rows + odd, SCHEMA), components=4).collect()
    assert len(found) == 4 * (len(rows) + 3)

    distinct = np.unique(vectors, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    covariance = np.cov(distinct.T, bias=True)
    values, axes = np.linalg.eigh(covariance)
    white = (vectors - distinct.mean(axis=0)) @ axes[:, ::-1] / np.sqrt(values[::-1])
    signs = {}
    for r in found:
        if r.vec_id is None or r.vec_id >= 900:
            continue
        expected = white[r.vec_id, r.component - 1]
        sign = signs.setdefault(r.component, 1 if r.whitened * expected > 0 else -1)
        assert r.whitened == pytest.approx(sign * expected, abs=1e-9)
        assert r.deviation == int(((n * vectors[r.vec_id] - sums) ** 2).sum())
        assert r.explained == pytest.approx(values[-r.component] / values.sum())
        assert r.n == n and r.identity_error < 1e-9


def test_equal_vectors_and_empty_tables_give_no_rows(spark):
    for rows in ([], [(1, [3, 4], "", ""), (2, [3, 4], "", "")], [(1, [], "", "")]):
        assert whitening.whiten(spark.createDataFrame(rows, SCHEMA)).count() == 0


def test_short_vectors_end_in_zeros(spark):
    rows = [(1, [5], "", ""), (2, [5, 2], "", ""), (3, [-5, -2], "", "")]
    found = whitening.whiten(spark.createDataFrame(rows, SCHEMA), components=1).collect()
    assert {r.vec_id: r.deviation for r in found}[1] == (3 * 5 - 5) ** 2 + 0


def test_long_deviations_are_null(spark):
    rows = [(1, [1 << 31, 0], "", ""), (2, [-(1 << 31), 0], "", ""), (3, [0, 1], "", "")]
    found = whitening.whiten(spark.createDataFrame(rows, SCHEMA), components=1).collect()
    assert {r.vec_id: r.deviation for r in found} == {1: None, 2: None, 3: 4}


def test_query_skips_broken_embeddings(spark, tmp_path):
    draw = np.random.default_rng(4)
    rows = [(i, v) for i, v in enumerate(draw.normal(0, 0.2, (60, 20)).tolist())]
    odd = [(70, None), (71, [math.nan] * 20), (72, [None] * 20), (73, [-math.inf] * 20)]
    spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = queries.whitened_embeddings(spark, str(tmp_path))
    assert found.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    assert {(r.vec_id, r.component) for r in found.collect()} == {(i, c) for i in range(60) for c in range(1, 17)}
