"""Whitening against plain NumPy."""

from __future__ import annotations

import numpy as np
import pytest

from laptrace.llm import whitening

SCHEMA = "id bigint, v array<bigint>, whitened string, copies string"


def rows(spark, vectors):
    return spark.createDataFrame([(i, [int(c) for c in v], "own", "own") for i, v in enumerate(vectors)], SCHEMA)


@pytest.mark.parametrize("weigh_copies", [True, False])
def test_equals_numpy_despite_a_large_mean(spark, weigh_copies):
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(60, 6)) * [50, 40, 30, 20, 10, 5]).astype(int) + 10**9
    vectors = np.concatenate([vectors, np.repeat(vectors[:1], 200, axis=0)])  # a group of copies
    result = whitening.whiten(rows(spark, vectors), "v", components=4, weigh_copies=weigh_copies)
    fit = vectors if weigh_copies else np.unique(vectors, axis=0)
    centred = (vectors * len(fit) - fit.sum(axis=0)) / len(fit)
    values, axes = np.linalg.eigh(np.cov(fit.T - 10**9, bias=True))
    want = centred @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    found = sorted(result.rows.collect())
    got = np.array([r.whitened for r in sorted(found, key=lambda r: r.id)])
    assert result.rows.columns == ["v", "id", "copies", "whitened"] and len(found) == 260
    assert np.allclose(got * np.sign((got * want).sum(axis=0)), want, atol=1e-9)
    assert np.allclose(result.explained, values[::-1][:4] / values.sum()) and result.identity_error < 1e-9
    assert result.fit.n == len(fit) and result.fit.sums.tolist() == fit.sum(axis=0).tolist()


@pytest.mark.parametrize("vectors", [[], [[1, 2]], [[3, 4]] * 5])
def test_nothing_varies(spark, vectors):
    result = whitening.whiten(rows(spark, vectors), "v")
    assert [r.whitened for r in result.rows.collect()] == [[]] * len(vectors)
    assert result.identity_error == 0 and len(result.explained) == 0


def test_flat_directions_are_left_out(spark):
    result = whitening.whiten(rows(spark, [[k, 2 * k, 7] for k in range(10)]), "v")
    assert {len(r.whitened) for r in result.rows.collect()} == {1} and result.explained == pytest.approx([1])


def test_only_finite_vectors_take_part(spark):
    bad = [None, [], [1.0, None], [float("nan"), 1.0], [1.0, float("-inf")]]
    df = spark.createDataFrame([(i, v) for i, v in enumerate([*bad, [1.0, 2.0]])], "id bigint, v array<float>")
    assert [r.id for r in whitening.finite_vectors(df, "v").collect()] == [5]
