"""Whitening against numpy's eigenvectors of the exact covariance."""

import numpy as np
import pytest

from webtally.llm.whitening import whiten


def _rows(spark, vectors, ids=None):
    data = [(i if ids is None else ids[i], v) for i, v in enumerate(vectors)]
    return spark.createDataFrame(data, "vec_id long, embedding array<double>").selectExpr("*", "1 AS x", "2 AS id", "3 AS n")


def _exact(vectors):
    x = np.floor(64 * np.array(vectors, float)).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - sums / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    return x, n, sums, values[::-1], directions[:, ::-1]


@pytest.mark.parametrize("dependent", [False, True])
def test_coordinates_are_those_of_the_covariance(spark, dependent):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(300, 6)) * [9, 5, 3, 2, 1, 0.5] + 100
    if dependent:  # a constant dimension and one that equals another
        vectors[:, 4], vectors[:, 5] = 7, vectors[:, 0]
    vectors[200:] = vectors[0]
    odd = [None, [], [1.0], [float("nan")] * 6, [float("inf")] * 6, [None] * 6, [1e300] * 6]
    got = whiten(_rows(spark, [*vectors.tolist(), *odd]), 5).collect()
    x, n, sums, values, directions = _exact(vectors)
    count = 4 if dependent else 5
    assert {(r.vec_id, r.component) for r in got} == {(i, c) for i in range(300) for c in range(1, count + 1)} and len(got) == 300 * count
    for component in range(1, count + 1):
        own = sorted((r for r in got if r.component == component), key=lambda r: r.vec_id)
        want = (x - sums / n) @ directions[:, component - 1] / np.sqrt(values[component - 1])
        whitened = np.array([r.whitened for r in own])
        assert np.allclose(whitened * np.sign(whitened[0] * want[0]), want, rtol=1e-7, atol=1e-7)
        assert own[0].explained == pytest.approx(values[component - 1] / values.sum(), rel=1e-6)
    assert all(r.n == n and r.identity_error < 1e-6 for r in got)
    assert [int(r.deviation) for r in sorted(got, key=lambda r: r.vec_id) if r.component == 1] == ((n * x - sums) ** 2).sum(axis=1).tolist()


def test_deviations_beyond_64_bits_stay_exact(spark):
    vectors = [[2.0**35, 0.0], [-(2.0**35), 1.0], [5.0, 2.0]]
    x, n, sums, *_ = _exact(vectors)
    want = [sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, sums)) for row in x]
    assert [int(r.deviation) for r in whiten(_rows(spark, vectors), 1).orderBy("vec_id").collect()] == want


def test_tables_without_variance(spark):
    assert whiten(_rows(spark, [[1.0, 2.0]] * 3)).count() == 0
    assert whiten(_rows(spark, [[1.0, 2.0]]).limit(0)).count() == 0
    repeated = whiten(_rows(spark, [[1.0], [2.0], [2.0]], ids=[4, 4, None]))
    assert sorted((str(r.vec_id), round(r.whitened ** 2, 9)) for r in repeated.collect()) == [("4", 1.0), ("4", 1.0), ("None", 1.0)]
