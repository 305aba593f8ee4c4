"""Forests on made-up rows: branches grown in one task equal those split together, and saved ones predict the same."""

from __future__ import annotations

import tempfile

import numpy as np
import pandas as pd
import pytest

from laptrace.operators import forests


@pytest.fixture(scope="module")
def rows(spark):
    # Made-up signals for the test: the label steps with a, bends with b and ignores c.
    rng = np.random.default_rng(3)
    t = pd.DataFrame({"a": rng.random(4000), "b": rng.normal(size=4000), "c": rng.random(4000)})
    t["y"] = 5.0 * (t.a > 0.6) + t.b**2
    t["kind"] = np.select([t.a > 0.6, t.b > 0.5], [2.0, 1.0], 0.0)
    return spark.createDataFrame(t).persist()


def _fit(rows, **settings):
    return forests.Forest(inputCols=["a", "b", "c"], numTrees=6, **settings).fit(rows)


def test_forest_learns_and_spreads_large_nodes_without_a_difference(rows, monkeypatch):
    whole = _fit(rows, labelCol="y", maxDepth=8, tries=3, leastRows=5)
    p = whole.transform(rows).toPandas()
    assert ((p.prediction - p.y) ** 2).mean() < 0.03 * p.y.var()
    assert whole.featureImportances[2] < 0.02
    monkeypatch.setattr(forests, "BRANCH_ROWS", 500)  # most splits now come from histograms of all partitions
    shared = _fit(rows, labelCol="y", maxDepth=8, tries=3, leastRows=5).transform(rows).toPandas()
    assert np.allclose(shared.prediction, p.prediction, rtol=1e-6)
    assert all(len(t) <= 2**9 - 1 for t in whole.trees)


def test_forest_classifies_and_loads_as_saved(rows):
    model = _fit(rows, labelCol="kind", classify=True, maxDepth=10, tries=2)
    p = model.transform(rows).toPandas()
    assert (p.prediction == p.kind).mean() > 0.98
    path = tempfile.mkdtemp(prefix="laptrace-test-forest-") + "/model"
    model.save(path)
    assert forests.ForestModel.load(path).transform(rows).toPandas().prediction.tolist() == p.prediction.tolist()


def test_importances_count_only_signals_that_matter(rows):
    model = _fit(rows, labelCol="kind", classify=True, maxDepth=6, tries=2)
    importances = model.featureImportances.toArray()
    assert importances.sum() == pytest.approx(1) and importances[2] < 0.02 < importances[1] < importances[0]


def test_leaves_hold_the_least_rows():
    # Made-up bins and labels for the test.
    rng = np.random.default_rng(5)
    x, y = rng.integers(0, 16, (2, 600)).astype("u1"), rng.normal(size=600)
    nodes = forests.grow(x, np.stack([np.ones(600), y], axis=1), 9, 2, 20, np.tile(np.arange(15.0), (2, 1)), rng)
    at, sizes = np.unique(forests.follow(nodes, x), return_counts=True)
    assert len(at) > 10 and sizes.min() >= 20
    assert np.allclose(nodes["value"][at, 0], [y[forests.follow(nodes, x) == n].mean() for n in at], atol=1e-6)


def test_class_weights_are_summed_by_node_and_bin():
    # Made-up bins, classes and weights for the test.
    rng = np.random.default_rng(6)
    x, slot, kind, weight = rng.integers(0, 8, (3, 500)).astype("u1"), rng.integers(0, 2, 500), rng.integers(0, 3, 500), rng.random(500)
    picked = np.array([2, 0])  # each node looks at a feature of its own
    sums = forests.histogram(x, np.stack([weight, kind], axis=1), slot, picked, 8, classes=3)
    for node, b in np.ndindex(2, 8):
        own = (slot == node) & (x[picked[node]] == b)
        assert np.allclose(sums[node, b], [weight[own].sum(), *[weight[own & (kind == k)].sum() for k in range(3)]])
