"""Whitened vectors and their components, against a plain eigenvalue decomposition."""

from __future__ import annotations

import math

import numpy as np
import pytest

from epilake.llm import whitening as W


def _symmetric(values, seed=1):
    basis = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values),) * 2))[0]
    matrix = basis * np.array(values) @ basis.T
    return (matrix + matrix.T) / 2


def test_counts_of_eigenvalues_above_a_shift():
    values = [9, 4, 4, 1.5, 0.2, 0, 0, -1, -7]
    matrix = _symmetric(values)
    for shift in (-8, -2, -0.5, 0.1, 1, 3, 5, 10):
        assert W.count_above(matrix, shift) == sum(v > shift for v in values)
    # No entry on the diagonal can serve as a pivot here.
    assert W.count_above(np.array([[0.0, 1.0], [1.0, 0.0]]), 0) == 1
    assert W.count_above(np.zeros((3, 3)), 0) == 0


@pytest.mark.parametrize("values", [[9, 4, 1, 0.5, 0.1], [5, 5, 5, 2, 1], [3, 3 - 1e-9, 1, 1, 0], [7, 0, 0, 0, 0], [1e-9, 1e-12, 0, 0, 0], [2, 1]])
def test_leading_components(values):
    matrix = _symmetric(values, 5)
    found, vectors = W.leading_components(matrix, 4)
    want = [v for v in values if v > 0][:4]
    assert found == pytest.approx(want, rel=1e-6, abs=1e-14 * max(values))
    assert np.abs(vectors.T @ vectors - np.eye(len(want))).max() < 1e-12
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-13 * max(values)


def _plain(rows, scale=256):
    kept = [(i, [math.floor(scale * float(np.float32(c))) for c in v]) for i, v in rows if v and all(c is not None and math.isfinite(c) for c in v) and len(v) == 6]
    fit = np.array(sorted({tuple(x) for _, x in kept}), float)
    values, vectors = np.linalg.eigh((fit - fit.mean(axis=0)).T @ (fit - fit.mean(axis=0)) / len(fit))
    return kept, fit, values[::-1], vectors[:, ::-1]


@pytest.mark.parametrize("shift", [0.0, 50_000.0])
def test_whitened_rows(spark, shift):
    rng = np.random.default_rng(2)
    data = (rng.normal(size=(300, 6)) * [5, 3, 2, 1, 0.3, 0.1] @ np.linalg.qr(rng.normal(size=(6, 6)))[0] + shift).tolist()
    odd = [None, [], [1.0, None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 6, [float("inf")] + [0.0] * 5, [1.0, 2.0]]
    rows = list(enumerate(data + odd)) + [(1, data[1])] + [(1000 + k, data[7]) for k in range(200)]
    frame = spark.createDataFrame([(i, v, "x", 1) for i, v in rows], "vec_id long, embedding array<float>, x string, component int")
    kept, fit, values, vectors = _plain(rows)
    found = W.whiten(frame).collect()
    assert len(found) == 4 * len(kept) == 4 * 501
    n, total = len(fit), fit.sum(axis=0)
    want = {(i, k + 1): ((np.array(x) - total / n) @ vectors[:, k] / math.sqrt(values[k]), sum((n * c - int(s)) ** 2 for c, s in zip(x, total))) for i, x in kept for k in range(4)}
    signs = {}
    for r in found:
        expected, deviation = want[r["vec_id"], r["component"]]
        sign = signs.setdefault(r["component"], math.copysign(1, expected * r["whitened"]))
        assert r["whitened"] * sign == pytest.approx(expected, abs=1e-9)
        assert (r["n"], r["deviation"]) == (n, deviation)
        assert r["explained"] == pytest.approx(values[r["component"] - 1] / values.sum(), rel=1e-9)
        assert r["identity_error"] < 1e-9


def test_tables_without_variance(spark):
    make = lambda rows: W.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    assert make([]).collect() == [] == make([(1, None)]).collect()
    assert make([(1, [1.0, 2.0]), (2, [1.0, 2.0])]).collect() == []
    assert {r["component"] for r in make([(1, [1.0, 2.0]), (2, [2.0, 3.0])]).collect()} == {1}


def test_entries_beyond_a_long(spark):
    rows = [(1, [3e38, 0.0]), (2, [-3e38, 0.0]), (3, [0.0, 1.0])]
    found = W.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), count=1).collect()
    assert [r["deviation"] for r in sorted(found)] [:2] == [None, None]
    assert all(math.isfinite(r["whitened"]) for r in found)
