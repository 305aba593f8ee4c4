"""Exact quantiles against NumPy, with brackets much narrower than the groups."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from laptrace.operators.quantiles import exact_quantiles


def test_quantiles_equal_numpy(spark):
    rng = np.random.default_rng(3)
    groups = {
        1: rng.normal(0, 50, 20_000),
        2: np.where(rng.random(20_000) < 0.4, 0.0, rng.exponential(5, 20_000)),  # many equal values
        3: np.array([4.0]),
        4: np.array([1.0, 2.0]),
    }
    pdf = pd.concat([pd.DataFrame({"g": g, "value": v}) for g, v in groups.items()])
    df = spark.createDataFrame(pdf).repartition(7).unionByName(spark.createDataFrame([(1, None), (5, None)], "g long, value double"))
    probs = [0.0, 0.01, 0.25, 0.5, 0.9, 1.0]
    got = {r.g: r for r in exact_quantiles(df, ["g"], probs, accuracy=1000).collect()}
    assert set(got) == set(groups)
    for g, v in groups.items():
        assert got[g].n == len(v)
        assert got[g].quantiles == pytest.approx(list(np.quantile(v, probs)), rel=1e-12, abs=1e-12)
