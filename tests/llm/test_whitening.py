"""Whitened vectors against covariances in exact fractions."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pytest

from typevote.llm import queries, whitening

SCHEMA = "vec_id long, embedding array<double>, whitened string, deviation string"


def table(spark, workdir, vectors):
    rows = [(i, v, "x", "y") for i, v in enumerate(vectors)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{workdir}/embeddings.parquet")
    return queries.whitened_embeddings(spark, workdir)


def vectors(n, size, seed=1):
    pick = np.random.default_rng(seed)
    return (pick.normal(size=(n, size)) @ pick.normal(size=(size, size)) + 3).tolist()


def test_components_equal_exact_ones(spark, workdir):
    good = vectors(120, 10) + vectors(1, 10, 5) * 30
    odd = [None, [], [1.0] * 3, [None] + [1.0] * 9, [math.nan] * 10, [math.inf] * 10]
    found = table(spark, workdir, good + odd).collect()
    x = [[math.floor(1024 * c) + 100000 for c in v] for v in good]
    n, sums = len(x), [sum(column) for column in zip(*x)]
    centred = [[n * a - s for a, s in zip(row, sums)] for row in x]
    cov = np.array([[float(Fraction(sum(r[a] * r[b] for r in centred), n ** 3)) for b in range(10)] for a in range(10)])
    values, directions = np.linalg.eigh(cov)
    assert len(found) == 8 * n and {r.n for r in found} == {n}
    for r in found:
        at = 10 - r.component
        expected = np.dot(np.array(centred[r.vec_id], float) / n, directions[:, at]) / values[at] ** 0.5
        assert abs(r.whitened) == pytest.approx(abs(expected), abs=1e-8)
        assert r.deviation == sum(c * c for c in centred[r.vec_id])
        assert r.explained == pytest.approx(values[at] / values.sum()) and r.identity_error < 1e-9


def test_huge_values_stay_exact(spark):
    rows = [[1e9, 3.0], [-1e9, 4.0], [2e9, -5e8], [7.0, 1e12]]
    model = whitening.fit_whitening(spark.createDataFrame([(v,) for v in rows], "embedding array<double>"))
    x = np.array([[math.floor(1024 * c) for c in v] for v in rows], object)
    cov = np.cov(x.astype(float).T, bias=True)
    assert model.variances == pytest.approx(np.linalg.eigvalsh(cov)[::-1], rel=1e-9)


@pytest.mark.parametrize("rows", [[], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 5])
def test_nothing_to_whiten(spark, workdir, rows):
    assert table(spark, workdir, rows).count() == 0


def test_flat_directions_are_left_out(spark, workdir):
    found = table(spark, workdir, [[float(a), 2.0 * a, 1.0] for a in range(20)]).collect()
    assert {r.component for r in found} == {1} and len(found) == 20
