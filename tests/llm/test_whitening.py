"""Whitened embeddings against a direct eigendecomposition and exact integers."""

import math

import numpy as np
import pytest

from tallyflow.llm.whitening import Spectrum, add_direction, whiten
from tallyflow.session import fresh_dir

SCHEMA = "vec_id long, embedding array<float>, n string, x string, component string"


def _whiten(spark, rows, **how):
    frame = spark.createDataFrame([(*r, "x", "x", "x") for r in rows], SCHEMA).repartition(5)
    return whiten(frame, fresh_dir(spark, "whiten"), **how).collect()


def test_rank_one_updates():
    rng = np.random.default_rng(1)
    matrix, values, vectors = np.zeros((9, 9)), np.zeros(9), np.eye(9)
    directions = [*np.eye(9)[:3], np.eye(9)[0], *rng.normal(size=(30, 9)), np.zeros(9),
                  *rng.normal(size=(5, 9)) * 1e-6, *rng.normal(size=(5, 9)) * 1e6]
    for direction in directions:
        add_direction(values, vectors, direction)
        matrix += np.outer(direction, direction)
        scale = max(matrix.max(), 1)
        assert np.allclose((vectors * values) @ vectors.T, matrix, atol=1e-12 * scale)
        assert np.allclose(vectors.T @ vectors, np.eye(9), atol=1e-12)
        assert (np.diff(values) >= 0).all()


def test_merged_spectra():
    points = np.random.default_rng(2).normal(size=(90, 6)) * [1, 1, 2, 3, 0, 9] + 5
    spectra = [Spectrum(6) for _ in range(3)]
    for i, point in enumerate(points):
        spectra[i % 3].add(point)
    spectra[0].merge(spectra[1])
    spectra[0].merge(spectra[2])
    assert spectra[0].count == 90 and np.allclose(spectra[0].mean, points.mean(0))
    assert np.allclose(spectra[0].values, np.linalg.eigvalsh(np.cov(points.T, bias=True) * 90), atol=1e-9)


def test_matches_direct_solution(spark):
    rng = np.random.default_rng(3)
    data = (rng.normal(size=(300, 12)) @ rng.normal(size=(12, 12))).astype(np.float32)
    data[200:] = data[0]  # a third of the rows are copies
    odd = [(900, None), (901, []), (902, [None] * 12), (903, [math.nan] * 12), (904, [math.inf] * 12), (905, [1.0])]
    got = _whiten(spark, [(i, v.tolist()) for i, v in enumerate(data)] + odd, components=8)
    x = np.floor(data.astype(float) * 64).astype(int) + 1_000_000
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    want = (x - x.mean(0)) @ axes[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    assert len(got) == 300 * 8 and {r.n for r in got} == {300}
    result = np.zeros((300, 8))
    for r in got:
        result[r.vec_id, r.component - 1] = r.whitened
        assert r.deviation == sum((300 * int(v) - int(s)) ** 2 for v, s in zip(x[r.vec_id], x.sum(0)))
        assert r.explained == pytest.approx(values[-r.component] / values.sum(), rel=1e-9)
    assert np.allclose(result * np.sign((result * want).sum(0)), want, atol=1e-8)
    error = np.abs(result.T @ result / 300 - np.eye(8)).max()
    assert {r.identity_error for r in got} == {got[0].identity_error}
    assert got[0].identity_error == pytest.approx(error, abs=1e-10) and error < 1e-9


def test_little_data(spark):
    assert _whiten(spark, []) == []
    assert _whiten(spark, [(1, None), (2, [])]) == []
    assert _whiten(spark, [(1, [1.0, 2.0]), (None, [1.0, 2.0])]) == []
    two = _whiten(spark, [(1, [0.0, 0.0]), (1, [1.0, 1.0]), (None, [1.0, 1.0])])
    assert len(two) == 3 and {r.component for r in two} == {1} and two[0].explained == pytest.approx(1)
