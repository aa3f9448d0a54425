"""Whitening against a covariance in exact fractions, on vectors made up for the test."""

from __future__ import annotations

import math
import random
from fractions import Fraction

import numpy as np
import pytest

from pitwall.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, component string"


def made_up_vectors(n, size):
    rng = random.Random(4)
    base = [[rng.gauss(0, 1) for _ in range(size)] for _ in range(n)]
    # Float32 values, so that the test floors what the table holds.
    return [[float(np.float32(v[0] * 0.5 + x + 3)) for x in v] for v in base]


def exact_covariance(rows):
    n = len(rows)
    means = [Fraction(sum(column), n) for column in zip(*rows)]
    return [[sum((r[i] - means[i]) * (r[j] - means[j]) for r in rows) / n for j in range(len(means))] for i in range(len(means))], means


def test_whitened_values_and_deviation(spark):
    vectors = made_up_vectors(60, 5)
    table = [(i, v, "x") for i, v in enumerate(vectors)]
    table += [(0, vectors[0], "x"), (None, vectors[1], None), (90, None, None), (91, [1.0, None, 1.0, 1.0, 1.0], None), (92, [math.nan] * 5, None), (93, [math.inf] * 5, None)]
    found = whitening.whiten(spark.createDataFrame(table, SCHEMA), components=3).collect()
    assert len(found) == 3 * 62 and {r.vec_id for r in found} == {None, *range(60)}
    grid = [[math.floor(64 * c) + 1_000_000 for c in v] for v in vectors]
    fit = sorted(set(map(tuple, grid)))
    matrix, means = exact_covariance(fit)
    values, directions = np.linalg.eigh(np.array(matrix, float))
    n, sums = len(fit), [sum(column) for column in zip(*fit)]
    for row in found:
        if row.vec_id is None:
            continue
        x = grid[row.vec_id]
        at = -row.component
        expected = float(np.dot([float(a - m) for a, m in zip(x, means)], directions[:, at]) / values[at] ** 0.5)
        assert abs(abs(row.whitened) - abs(expected)) < 1e-9
        assert row.n == n and row.deviation == sum((n * a - s) ** 2 for a, s in zip(x, sums))
        assert row.explained == pytest.approx(values[at] / values.sum())
        assert row.identity_error < 1e-9


def test_sums_past_64_bits_stay_exact(spark):
    table = [(i, [float(x), 1.0]) for i, x in enumerate((0, 2**52, 2**53, 5))]
    found = whitening.whiten(spark.createDataFrame(table, "vec_id long, embedding array<double>")).collect()
    grid = [int(x) * 64 for x in (0, 2**52, 2**53, 5)]
    assert {r.vec_id: int(r.deviation) for r in found} == {i: (4 * x - sum(grid)) ** 2 for i, x in enumerate(grid)}
    assert {r.component for r in found} == {1}


def test_tables_without_variance_give_nothing(spark):
    for rows in ([], [(1, [1.0, 2.0], "x")] * 3, [(1, None, None)], [(1, [], None)]):
        found = whitening.whiten(spark.createDataFrame(rows, SCHEMA))
        assert found.count() == 0 and found.columns[:2] == ["vec_id", "component"]


def test_vectors_of_several_lengths_are_refused(spark):
    with pytest.raises(ValueError, match="1 to 2 entries"):
        whitening.whiten(spark.createDataFrame([(1, [1.0], None), (2, [1.0, 2.0], None)], SCHEMA))
