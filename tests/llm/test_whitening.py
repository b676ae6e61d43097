"""Whitening against a dense eigendecomposition. All vectors are made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest

from rxstar.llm import whitening

VECTOR = "vec_id bigint, embedding array<float>, label int"


def report(spark, rows):
    return whitening.whitening_report(spark.createDataFrame([(k, v, 0) for k, v in rows], VECTOR).repartition(3)).collect()


def test_whitened_vectors_match_a_dense_solution(spark):
    rng = np.random.default_rng(2)
    points = (rng.standard_normal((400, 24)) @ rng.standard_normal((24, 24)) + 50).astype(np.float32)
    rows = [(k, p.tolist()) for k, p in enumerate(points)]
    rows += [(1000 + k, points[0].tolist()) for k in range(300)]  # copies weigh nothing in the fit
    rows += [(2000, None), (2001, [None] + [0.0] * 23), (2002, [math.nan] * 24), (2003, [math.inf] + [1.0] * 23), (2004, []), (2005, [1.0])]
    got = report(spark, rows)
    x = np.unique(np.floor(64 * points.astype(float)).astype(np.int64) + 1_000_000, axis=0)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    assert {r["vec_id"] for r in got} == {k for k, _ in rows if k < 2000} and len(got) == 700 * 16
    assert {r["n"] for r in got} == {len(x)}
    for component in range(16):
        mine = {r["vec_id"]: r["whitened"] for r in got if r["component"] == component + 1}
        own = np.floor(64 * points.astype(float)) + 1_000_000
        expected = (own - x.mean(axis=0)) @ vectors[:, component] / np.sqrt(values[component])
        sign = np.sign(expected[0] * mine[0])
        assert np.allclose([mine[k] for k in range(400)], sign * expected, atol=1e-8)
        assert mine[1005] == mine[0]
        share = {r["explained"] for r in got if r["component"] == component + 1}
        assert len(share) == 1 and share.pop() == pytest.approx(values[component] / values.sum())
    total, n = [int(s) for s in x.sum(axis=0)], len(x)
    for r in got[::97]:
        own = np.floor(64 * points[r["vec_id"] % 1000 if r["vec_id"] < 1000 else 0].astype(float)).astype(int) + 1_000_000
        assert r["deviation"] == sum((n * int(a) - s) ** 2 for a, s in zip(own, total))
        assert r["identity_error"] < 1e-12


def test_few_equal_or_no_vectors(spark):
    assert report(spark, []) == [] and report(spark, [(1, None)]) == []
    assert report(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])]) == [], "nothing varies"
    flat = report(spark, [(1, [1.0, 2.0, 0.0]), (2, [3.0, 2.0, 0.0]), (None, [5.0, 2.0, 0.0])])
    assert {r["component"] for r in flat} == {1} and len(flat) == 3
    huge = report(spark, [(1, [3e38, 1.0]), (2, [-3e38, 1.0]), (3, [0.0, 5.0])])
    assert {r["vec_id"] for r in huge} == {1, 2, 3} and any(r["deviation"] is None for r in huge)


@pytest.mark.parametrize("rows, size", [(500, 64), (40, 64), (300, 120)])
def test_solver_reaches_double_precision(rows, size):
    c = np.random.default_rng(rows).standard_normal((rows, size))
    values, vectors = whitening.leading_eigenpairs(lambda w: c.T @ (c @ w), size, 16)
    assert np.allclose(values, np.linalg.eigvalsh(c.T @ c)[::-1][:16], rtol=1e-12)
    assert np.abs(c.T @ (c @ vectors) - values * vectors).max() < 1e-12 * values[0]
