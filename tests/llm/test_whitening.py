"""Whitened components against a direct decomposition of the covariance matrix."""

import math

import numpy as np
import pytest

from eventide.llm import whitening


def brute_force(rows):
    """Per usable vector its grid point; eigenvalues and eigenvectors of the covariance of the distinct points."""
    points = {i: [math.floor(64 * c) + 1_000_000 for c in v] for i, v in rows if v is not None and all(c is not None and math.isfinite(c) for c in v)}
    distinct = sorted(set(map(tuple, points.values())))
    n, sums = len(distinct), [sum(column) for column in zip(*distinct)]
    centred = np.array([[(n * c - s) / n for c, s in zip(v, sums)] for v in distinct])
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    return points, n, sums, values[::-1], vectors[:, ::-1]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_whole_table(spark, data_root, folder):
    table = spark.read.parquet(f"{data_root}/{folder}/embeddings.parquet")
    rows = [(i, r.embedding) for i, r in enumerate(table.collect())]
    points, n, sums, values, vectors = brute_force(rows)
    numbered = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = {(r.vec_id, r.component): r for r in whitening.whitened(numbered).collect()}
    assert found.keys() == {(i, k) for i in points for k in range(1, 17)}
    signs = {}
    for (i, k), r in found.items():
        assert r.n == n and r.deviation == sum((n * c - s) ** 2 for c, s in zip(points[i], sums))
        assert r.explained == pytest.approx(values[k - 1] / values.sum(), rel=1e-9) and r.identity_error < 1e-9
        expected = sum((n * c - s) / n * v for c, s, v in zip(points[i], sums, vectors[:, k - 1])) / math.sqrt(values[k - 1])
        sign = signs.setdefault(k, np.sign(r.whitened * expected) or 1)
        assert r.whitened * sign == pytest.approx(expected, abs=1e-7)
    assert whitening.whitened_embeddings(spark, f"{data_root}/{folder}").count() == len(found)


def test_dependent_directions_and_odd_rows(spark):
    # Made-up vectors: the third entry is the sum of the others, the last never changes.
    good = [(i, [a / 64, b / 64, (a + b) / 64, 0.5]) for i, (a, b) in enumerate([(3, 1), (40, 7), (-90, 2), (5, -60), (3, 1)])]
    odd = [(None, [1.0, 1.0, 2.0, 0.5]), (9, None), (10, []), (11, [1.0, None, 1.0, 1.0]), (12, [float("nan")] * 4), (13, [float("inf")] * 4), (14, [1.0, 2.0])]
    table = spark.createDataFrame([(*r, 7, 8) for r in good + odd], "vec_id long, embedding array<double>, n long, x long")
    found = whitening.whitened(table).collect()
    assert sorted({(r.vec_id is None, r.vec_id or 0) for r in found}) == [(False, i) for i in range(5)] + [(True, 0)]
    assert {r.component for r in found} == {1, 2} and {r.n for r in found} == {5}
    assert all(r.identity_error < 1e-6 for r in found) and sum(r.explained for r in found if r.vec_id == 0) == pytest.approx(1)


def test_nothing_to_whiten(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, None)], "vec_id long, embedding array<float>")
    assert whitening.whitened(table).count() == 0
    assert whitening.whitened(table.where("false")).count() == 0
