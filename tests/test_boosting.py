"""Boosted trees on made-up rows: gradients summed over partitions find the best splits, and saved trees predict the same."""

from __future__ import annotations

import tempfile

import numpy as np
import pandas as pd
import pytest

from laptrace.operators import boosting


@pytest.fixture(scope="module")
def rows(spark):
    # Made-up signals for the test: the label steps with a, bends with b and ignores c.
    rng = np.random.default_rng(3)
    t = pd.DataFrame({"a": rng.random(4000), "b": rng.normal(size=4000), "c": rng.random(4000)})
    t["y"] = 5.0 * (t.a > 0.6) + t.b**2
    t["kind"] = np.select([t.a > 0.6, t.b > 0.5], [2.0, 1.0], 0.0)
    return spark.createDataFrame(t).persist()


def _fit(rows, **settings):
    return boosting.Boosting(inputCols=["a", "b", "c"], tries=3, **settings).fit(rows)


def test_one_round_is_the_best_tree_of_all_partitions(rows, monkeypatch):
    monkeypatch.setattr(boosting, "TASK_ROWS", 700)
    model = _fit(rows, labelCol="y", numTrees=1, maxDepth=1, stepSize=1.0, rowShare=1.0)
    t = rows.toPandas()
    x, y = t[["a", "b", "c"]].to_numpy().T, t.y.to_numpy() - t.y.mean()
    best = max((sum(y[s].sum() ** 2 / (s.sum() + 1) for s in (x[f] <= c, x[f] > c)), f, c) for f in range(3) for c in model.rounds.cuts[f][:-1])
    right = x[best[1]] > best[2]
    want = t.y.mean() + np.where(right, y[right].sum() / (right.sum() + 1), y[~right].sum() / ((~right).sum() + 1))
    assert np.allclose(model.transform(rows).toPandas().prediction, want, atol=1e-5)


def test_rounds_lower_the_loss_past_a_cut_of_the_lineage(rows, monkeypatch):
    monkeypatch.setattr(boosting, "CHECKPOINT_ROUNDS", 4)
    model = _fit(rows, labelCol="y", numTrees=10, maxDepth=4, stepSize=0.3, leastRows=5)
    losses = model.losses(rows).orderBy("round").toPandas().loss
    p = model.transform(rows).toPandas()
    assert len(losses) == 10 and (losses.diff()[1:] < 0).all() and losses.iloc[-1] < 0.05 * p.y.var()
    assert losses.iloc[-1] == pytest.approx(((p.prediction - p.y) ** 2).mean())


def test_classes_are_told_apart_and_load_as_saved(rows):
    model = _fit(rows, labelCol="kind", classify=True, numTrees=8, maxDepth=3, stepSize=0.3)
    p = model.transform(rows).toPandas()
    assert (p.prediction == p.kind).mean() > 0.98
    path = tempfile.mkdtemp(prefix="laptrace-test-boosting-") + "/model"
    model.save(path)
    assert boosting.BoostedModel.load(path).transform(rows).toPandas().prediction.tolist() == p.prediction.tolist()


def test_rows_reach_the_same_nodes_however_many_a_level_has(monkeypatch):
    # Made-up bins and splits for the test: eight levels, the last of 128 nodes.
    rng = np.random.default_rng(7)
    x, features, splits = rng.integers(0, 64, (3, 2000)).astype("u1"), rng.integers(0, 3, 255), rng.integers(0, 64, 255)
    want = []
    for row in x.T:
        at = 0
        while at < 255:
            at = 2 * at + 1 + (row[features[at]] > splits[at])
        want.append(at - 255)
    for few in (0, 64, 1000):
        monkeypatch.setattr(boosting, "FEW_NODES", few)
        assert boosting.below(x, features, splits).tolist() == want
