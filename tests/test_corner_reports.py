"""Corner reports against pandas, on made-up corners: two sessions, laps of three to five corners, missing values."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from laptrace.operators import corners as ops

RNG = np.random.default_rng(10)
FIGURES = ["dist_m", "apex_speed_kmh", "entry_speed_kmh", "exit_speed_kmh", "speed_loss_kmh", "max_lat_g"]
CORNERS = pd.DataFrame(
    [(s, lap, n, *RNG.uniform(20, 200, len(FIGURES))) for s in (1, 2) for lap in (1, 2, 3, 5) for n in range(1, 4 + (lap + s) % 3)],
    columns=["session_id", "lap", "corner_num", *FIGURES],
)
#: Samples with the corner window they fall in, -1 outside.
SAMPLES = pd.DataFrame(
    [(s, lap * 100 + n if n else -1, *RNG.uniform(0, 90, 2), *RNG.normal(size=2), RNG.uniform(0, 100))
     for s in (1, 2) for lap in (1, 2, 3) for n in range(5) for _ in range(RNG.integers(1, 9))],
    columns=["session_id", "corner_id", "speed_kmh", "lat_g_abs", "understeer_index", "combined_slip_avg", "brake_pct"],
)
PASSES = (
    SAMPLES[SAMPLES.corner_id >= 0].assign(u=SAMPLES.understeer_index.abs()).groupby(["session_id", "corner_id"])
    .agg(samples=("speed_kmh", "size"), mean=("speed_kmh", "mean"), apex=("speed_kmh", "min"), g=("lat_g_abs", "max"),
         u=("u", "mean"), slip=("combined_slip_avg", "mean"), brake=("brake_pct", "mean")).reset_index()
)
PASSES["lap"], PASSES["corner_num"] = PASSES.corner_id // 100, PASSES.corner_id % 100


def assert_rows(df, keys: list[str], want: pd.DataFrame, digits: dict[str, int] | None = None) -> None:
    """Same rows and columns; rounded columns may differ by one in their last place."""
    got = df.toPandas().sort_values(keys).reset_index(drop=True)
    want = want.sort_values(keys).reset_index(drop=True)
    assert set(got.columns) == set(want.columns) and len(got) == len(want) > 0
    for c in want.columns:
        if want[c].dtype.kind in "if":
            step = 1.001 * 10.0 ** -digits[c] if digits and c in digits else 1e-9
            assert np.allclose(got[c].astype(float), want[c].astype(float), rtol=1e-12, atol=step, equal_nan=True), c
            if digits and c in digits:
                assert np.allclose(got[c], got[c].round(digits[c])), c
        else:
            assert got[c].tolist() == want[c].tolist(), c


@pytest.fixture(scope="module")
def corners(spark):
    return spark.createDataFrame(CORNERS)


@pytest.fixture(scope="module")
def samples(spark):
    return spark.createDataFrame(SAMPLES)


def test_corner_profiles(corners):
    groups = CORNERS.groupby(["session_id", "corner_num"])
    want = groups[["apex_speed_kmh", "entry_speed_kmh", "exit_speed_kmh", "speed_loss_kmh", "max_lat_g"]].mean()
    want["apex_consistency"] = groups.apex_speed_kmh.std().fillna(0.0)
    assert_rows(ops.corner_profiles(corners), ["session_id", "corner_num"], want.reset_index())


def test_corner_stats_and_difficulty(corners):
    groups = CORNERS.groupby(["session_id", "corner_num"])
    apex = groups.apex_speed_kmh
    want = pd.DataFrame(
        {
            "avg_dist_m": groups.dist_m.mean(), "avg_apex_speed_kmh": apex.mean(), "min_apex_speed_kmh": apex.min(),
            "max_apex_speed_kmh": apex.max(), "apex_speed_range_kmh": apex.max() - apex.min(), "avg_max_lat_g": groups.max_lat_g.mean(),
            "avg_speed_loss_kmh": groups.speed_loss_kmh.mean(), "avg_entry_speed_kmh": groups.entry_speed_kmh.mean(), "laps": groups.size(),
        }
    ).reset_index()
    digits = {c: 1 for c in want.columns if c.endswith("kmh")} | {"avg_dist_m": 0, "avg_max_lat_g": 3}
    stats = ops.corner_stats(corners)
    assert_rows(stats, ["session_id", "corner_num"], want, digits)
    s = stats.toPandas()
    loss, g, v = (s[c] / s.groupby("session_id")[c].transform("max") for c in ("avg_speed_loss_kmh", "avg_max_lat_g", "avg_apex_speed_kmh"))
    s["difficulty_score"] = 0.4 * loss + 0.4 * g + 0.2 * (1 - v)
    got = ops.corner_difficulty(stats)
    assert_rows(got.drop("label"), ["session_id", "corner_num"], s[["session_id", "corner_num", "difficulty_score"]], {"difficulty_score": 3})
    assert got.select("label", "corner_num").distinct().count() == s.corner_num.nunique()


def test_corner_lap_grid_has_every_lap_at_the_first_laps_corners(spark, corners):
    laps = pd.DataFrame([(s, lap) for s in (1, 2) for lap in (1, 2, 3, 4, 5)], columns=["session_id", "lap_number"])
    base = CORNERS[CORNERS.lap == 1][["session_id", "corner_num"]]
    own = CORNERS.rename(columns={"lap": "lap_number"})[["session_id", "lap_number", "corner_num", "apex_speed_kmh", "max_lat_g"]]
    want = laps.merge(base).merge(own, how="left")
    assert want.apex_speed_kmh.isna().sum() >= 6  # lap 4 has no corners
    assert_rows(ops.corner_lap_grid(corners, spark.createDataFrame(laps)), ["session_id", "lap_number", "corner_num"], want)


def test_corner_window_stats(samples):
    names = {"samples": "samples_in_window", "mean": "avg_speed_kmh", "apex": "apex_speed_kmh", "g": "peak_lat_g", "u": "avg_abs_understeer", "slip": "avg_slip"}
    digits = {"avg_speed_kmh": 1, "apex_speed_kmh": 1, "peak_lat_g": 3, "avg_abs_understeer": 5, "avg_slip": 5}
    assert_rows(ops.corner_window_stats(samples), ["session_id", "corner_id"], PASSES.drop(columns="brake").rename(columns=names), digits)


def test_slowest_corners(samples):
    p = PASSES.assign(apex=PASSES.apex.round(1)).sort_values(["session_id", "apex", "corner_id"])
    p["rank"] = p.groupby("session_id").cumcount() + 1
    want = p[p["rank"] <= 4].rename(columns={"apex": "apex_speed_kmh", "g": "peak_lat_g", "brake": "avg_brake_pct"})
    assert_rows(ops.slowest_corners(samples, 4), ["session_id", "rank"], want.drop(columns=["samples", "mean", "u", "slip"]), {"peak_lat_g": 3, "avg_brake_pct": 1, "apex_speed_kmh": 1})


def test_corner_apex_rank(samples):
    groups = PASSES.groupby(["session_id", "corner_num"]).apex
    want = PASSES.assign(speed_rank=groups.rank(ascending=False, method="min"), vs_corner_avg=PASSES.apex - groups.transform("mean"))
    want = want.rename(columns={"lap": "lap_number", "apex": "apex_speed_kmh", "g": "peak_lat_g"})
    columns = ["session_id", "corner_num", "lap_number", "apex_speed_kmh", "speed_rank", "peak_lat_g", "vs_corner_avg"]
    assert_rows(ops.corner_apex_rank(samples), columns[:3], want[columns], {"apex_speed_kmh": 1, "peak_lat_g": 3, "vs_corner_avg": 1})


def test_apex_positions(spark):
    rows = pd.DataFrame([(1, lap, i, float(i), -float(i), i * 2.5, 10.0 + i) for lap in (1, 2) for i in range(6)],
                        columns=["session_id", "lap_number", "sample_idx", "position_x", "position_z", "lap_dist_m", "speed"])
    apexes = pd.DataFrame([(1, 1, 2, 1), (1, 1, 4, 2), (1, 2, 3, 1)], columns=["session_id", "lap_number", "sample_idx", "corner_num"])
    want = rows.merge(apexes).assign(apex_speed_kmh=lambda d: d.speed * 3.6).drop(columns=["speed", "sample_idx"])
    assert_rows(ops.apex_positions(spark.createDataFrame(rows), spark.createDataFrame(apexes)), ["lap_number", "corner_num"], want)
