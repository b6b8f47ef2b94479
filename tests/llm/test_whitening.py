"""Whitened vectors against numpy's covariance, on vectors that are made up for the tests."""

import math

import numpy as np
import pytest

from aulytics.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n int, deviation int, component string"


def frame(spark, vectors):
    return spark.createDataFrame([(i, v, 1, 2, "x") for i, v in vectors], SCHEMA)


def test_matches_the_plain_covariance(spark):
    rng = np.random.default_rng(1)
    good = [(i, (rng.normal(size=6) * [3, 1, 1, 0.5, 0.2, 9]).astype(np.float32).tolist()) for i in range(300)]
    bad = [(900, None), (901, [1.0, None, *[1.0] * 4]), (902, [1.0, math.nan, *[1.0] * 4]), (903, [math.inf, *[1.0] * 5]), (904, []), (905, [1.0, 2.0])]
    got = whitening.whiten(frame(spark, [*good, *bad, good[5]]), components=4).toPandas()
    x = np.floor(64 * np.array([v for _, v in [*good, good[5]]], np.float64)).astype(int) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    variance, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    assert len(got) == 4 * n and set(got.n) == {n} and set(got.vec_id) == {i for i, _ in good}
    assert got.identity_error.max() < 1e-9
    for k in range(1, 5):
        part = got[got.component == k].sort_values("vec_id")
        order = np.argsort([i for i, _ in [*good, good[5]]], kind="stable")
        assert [int(v) for v in part.deviation] == ((n * x - sums) ** 2).sum(axis=1)[order].tolist()
        expected = ((x - sums / n) @ axes[:, -k] / np.sqrt(variance[-k]))[order]
        assert np.allclose(part.whitened, expected, atol=1e-8) or np.allclose(part.whitened, -expected, atol=1e-8)
        assert np.allclose(part.explained, variance[-k] / variance.sum(), rtol=1e-9)


def test_vectors_without_variance(spark):
    assert whitening.whiten(frame(spark, [(1, None)])).count() == 0
    got = whitening.whiten(frame(spark, [(1, [0.5, 2.0]), (None, [0.5, 2.0])])).collect()
    assert {(r.vec_id, r.component, r.whitened, r.explained, int(r.deviation)) for r in got} == {(i, c, None, 0.0, 0) for i in (1, None) for c in (1, 2)}


@pytest.mark.parametrize("rows", [1, 63, 64, 700])
def test_bit_planes_give_exact_products(rows):
    rng = np.random.default_rng(rows)
    y = rng.integers(0, 90, (rows, 5))
    y[:, 3] = 0
    y[-1, 2] = 2**27 - 1
    low, high = whitening.cross_products(y)
    exact = y.astype(object).T @ y.astype(object)
    assert (low.astype(object) + (high.astype(object) << whitening.HIGH_BIT) == np.triu(exact)).all()
