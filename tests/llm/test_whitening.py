"""Whitening against numpy's own eigenvectors, with rows that have to be left out."""

from __future__ import annotations

import math

import numpy as np
import pytest

from papertrail.llm.whitening import orthogonal_columns, pivoted_cholesky, whitened_rows

SCHEMA = "vec_id long, embedding array<double>, x string"


def by_vector(rows):
    """``{vec_id: entries by component}``; vectors must not repeat."""
    found = {}
    for r in sorted(rows, key=lambda r: (r.vec_id, r.component)):
        found.setdefault(r.vec_id, []).append(r.whitened)
    return found


def test_whitened_rows_match_eigenvectors(spark):
    rng = np.random.default_rng(1)
    data = rng.normal(size=(300, 7)) @ rng.normal(size=(7, 7)) * np.array([1e-1, 1, 1, 5, 1, 1, 30]) + 3
    unusable = [None, [], [1.0] * 6 + [None], [1.0] * 6 + [math.nan], [math.inf] + [1.0] * 6, [1.0, 2.0]]
    rows = [(i, v.tolist(), "a") for i, v in enumerate(data)] + [(1000 + i, v, None) for i, v in enumerate(unusable)]
    got = whitened_rows(spark.createDataFrame(rows, SCHEMA).repartition(5), k=4).collect()
    x = np.floor(data * 64).astype(np.int64) + 1_000_000
    centred = x - x.mean(axis=0)
    variances, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    expected = (centred @ vectors / np.sqrt(variances))[:, ::-1][:, :4]
    found = by_vector(got)
    assert sorted(found) == list(range(300))
    found = np.array([found[i] for i in range(300)])
    assert np.abs(found * np.sign((found * expected).sum(axis=0)) - expected).max() < 1e-9
    deviations = ((300 * x - x.sum(axis=0)) ** 2).sum(axis=1)
    assert {(r.vec_id, r.deviation) for r in got} == set(enumerate(deviations.tolist()))
    assert {r.n for r in got} == {300} and {r.identity_error for r in got if r.identity_error < 1e-9}
    shares = {r.component: r.explained for r in got}
    assert np.allclose([shares[c] for c in (1, 2, 3, 4)], variances[::-1][:4] / variances.sum())


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 5])
def test_no_variance_gives_no_rows(spark, vectors):
    table = spark.createDataFrame([(i, v, "") for i, v in enumerate(vectors)], SCHEMA)
    assert whitened_rows(table).count() == 0


def test_dependent_dimensions_give_no_component(spark):
    rows = [(i % 20, [float(i), -2.0 * i, 7.0, float(i % 3)], "") for i in range(40)]
    got = whitened_rows(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.component for r in got} == {1, 2} and len(got) == 80
    assert max(r.identity_error for r in got) < 1e-9


def test_small_eigenvalues_are_accurate():
    columns = np.linalg.qr(np.random.default_rng(2).normal(size=(9, 9)))[0]
    factor = pivoted_cholesky(columns @ np.diag(10.0 ** np.arange(0, -9, -1)) @ columns.T)
    turned = orthogonal_columns(factor)
    products = turned.T @ turned
    assert np.allclose(sorted(products.diagonal())[::-1], 10.0 ** np.arange(0, -9, -1), rtol=1e-6)
    assert np.abs(products - np.diag(products.diagonal())).max() < 1e-15
