"""Valley detection against a brute-force reading of its rules, and corner jobs against pandas."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from laptrace.config import CornerParams
from laptrace.operators.corners import detect_corners
from laptrace.operators.valleys import valley_positions
from laptrace.plans import corners as jobs


def brute_valleys(speeds: list[float], distance: int, prominence: float) -> list[int]:
    """Valley positions by the plain rules; rows without a speed (NaN) are passed over but counted."""
    at = [i for i, x in enumerate(speeds) if x == x]
    v = [speeds[i] for i in at]
    n = len(v)
    cands = {}
    for i in range(n):
        a = i
        while a > 0 and v[a - 1] == v[i]:
            a -= 1
        b = i
        while b < n - 1 and v[b + 1] == v[i]:
            b += 1
        if a == 0 or b == n - 1:
            continue
        if v[a - 1] > v[i] and v[b + 1] > v[i]:
            cands[(at[a] + at[b]) // 2] = (v[i], i)
    order = sorted(cands, key=lambda p: (cands[p][0], -p))
    visited, removed, kept = set(), set(), []
    for p in order:
        visited.add(p)
        if p in removed:
            continue
        kept.append(p)
        for q in cands:
            if q not in visited and abs(q - p) < distance:
                removed.add(q)
    out = []
    for p in sorted(kept):
        x, i = cands[p]
        left_hi = x
        j = i - 1
        while j >= 0 and v[j] >= x:
            left_hi = max(left_hi, v[j])
            j -= 1
        right_hi = x
        j = i + 1
        while j < n and v[j] >= x:
            right_hi = max(right_hi, v[j])
            j += 1
        if min(left_hi, right_hi) - x >= prominence:
            out.append(p)
    return out


@pytest.mark.parametrize(
    "v,distance,prominence,expected",
    [
        ([5, 3, 3, 3, 3, 5], 1, 2, [2]),
        ([1, 5, 5, 1], 1, 0, []),
        ([9, 1, 9, 2, 9, 3, 9], 3, 0, [1, 5]),
        ([9, 1, 9, 2, 9, 3, 9], 2, 0, [1, 3, 5]),
        ([0, 2, 1, 20, 5, 20], 3, 10, []),
    ],
)
def test_hand_worked_valleys(v, distance, prominence, expected):
    assert list(valley_positions(np.array(v, float), distance, prominence)) == expected


@settings(max_examples=1500, deadline=None)
@given(
    st.lists(st.one_of(st.integers(0, 6), st.just(float("nan"))), min_size=0, max_size=60),
    st.integers(1, 6),
    st.sampled_from([0.0, 1.0, 2.5]),
    st.sampled_from([1, 2, 3, 7, 15, 100]),
)
def test_valleys_match_brute_force_for_any_block_size(v, distance, prominence, rows_per_block):
    got = list(valley_positions(np.array(v, float), distance, prominence, rows_per_block))
    assert got == brute_valleys([float(x) for x in v], distance, prominence)


def test_detection_does_not_depend_on_blocks(spark):
    rng = np.random.default_rng(5)
    rows, expected = [], []
    for lap in (1, 2):
        speeds = np.round(30 + 15 * np.sin(np.arange(900) / 40) + rng.normal(0, 0.4, 900), 1)
        speeds[200:260] = speeds[200]  # a flat stretch across block edges
        speeds[rng.choice(900, 40, replace=False)] = np.nan
        idx = np.flatnonzero(rng.random(2000) < 0.5)[:900] + lap * 5000  # dropped packets leave gaps
        rows += [(1, lap, int(i), None if np.isnan(x) else float(x)) for i, x in zip(idx, speeds)]
        found = brute_valleys(list(speeds * 3.6), 20, 10.0)
        expected += [(lap, n, int(idx[p]), p) for n, p in enumerate(found, start=1)]
    df = spark.createDataFrame(rows, "session_id long, lap_number int, sample_idx long, speed double")
    for rows_per_block in (64, 1 << 16):
        out = detect_corners(df, CornerParams(distance=20), rows_per_block).collect()
        assert sorted((r.lap_number, r.corner_num, r.sample_idx, r.apex_pos) for r in out) == expected


def _pandas_racing(sf_dir: str, cols: list[str]) -> pd.DataFrame:
    df = pd.read_parquet(f"{sf_dir}/samples.parquet", columns=["session_id", "sample_idx", "lap_number"] + cols)
    df = df[df.lap_number >= 1].drop_duplicates(["session_id", "sample_idx"])
    return df.sort_values(["session_id", "lap_number", "sample_idx"]).reset_index(drop=True)


def test_detection_and_windows_match_pandas(spark, data_dir):
    df = _pandas_racing(data_dir, ["speed"])
    expect_apex, expect_label = [], {}
    for (s, lap), g in df.groupby(["session_id", "lap_number"]):
        kmh = g.speed.to_numpy() * 3.6
        found = brute_valleys(list(kmh), 60, 10.0)
        idx = g.sample_idx.to_numpy()
        labels = np.full(len(g), -1, dtype=np.int64)
        for num, p in enumerate(found, start=1):
            expect_apex.append((s, lap, num, int(idx[p]), int(p)))
            labels[max(0, p - 60) : p + 61] = lap * 100 + num
        for i, lab in zip(idx, labels):
            expect_label[(s, int(i))] = int(lab)
    got = sorted(
        (r.session_id, r.lap_number, r.corner_num, r.sample_idx, r.apex_pos)
        for r in jobs.corner_detection(spark, data_dir).collect()
    )
    assert got == sorted(expect_apex)
    labels = {(r.session_id, r.sample_idx): r.corner_id for r in jobs.corner_windows(spark, data_dir).collect()}
    assert labels == expect_label


def _same(got, expected) -> bool:
    """Equal within rounding, where a missing value (null in Spark, NaN in pandas) equals a missing value."""
    if expected is None or np.isnan(expected):
        return got is None or np.isnan(got)
    return got == pytest.approx(expected)


def test_corner_table_matches_pandas(spark, data_dir):
    df = _pandas_racing(data_dir, ["speed", "distance_traveled", "acceleration_x", "brake", "acceleration"])
    got = {(r.session_id, r.lap, r.corner_num): r for r in jobs.corner_table(spark, data_dir).collect()}
    n = 0
    for (s, lap), g in df.groupby(["session_id", "lap_number"]):
        g = g.reset_index(drop=True)
        kmh = g.speed.to_numpy() * 3.6
        for num, p in enumerate(brute_valleys(list(kmh), 60, 10.0), start=1):
            lo, hi = max(0, p - 60), min(len(g) - 1, p + 60)
            r = got[(s, lap, num)]
            n += 1
            assert r.corner_id == lap * 100 + num
            assert _same(r.entry_speed_kmh, kmh[lo])
            assert _same(r.exit_speed_kmh, kmh[hi])
            assert _same(r.apex_speed_kmh, kmh[p])
            assert _same(r.max_lat_g, np.nanmax(np.abs(g.acceleration_x.to_numpy()[lo : hi + 1])) / 9.81)
            assert _same(r.min_brake_entry, g.brake[lo] / 255)
            assert _same(r.max_throttle_exit, g.acceleration[hi] / 255)
            first = g.distance_traveled.dropna().iloc[0]
            assert _same(r.dist_m, g.distance_traveled[p] - first)
    assert n == len(got) and n > 0


def test_overlapping_windows_later_corner_wins(spark):
    from laptrace.config import CornerParams
    from laptrace.operators.corners import label_corner_windows

    rows = [(1, 1, i) for i in range(300)]
    df = spark.createDataFrame(rows, "session_id long, lap_number int, sample_idx long")
    apexes = spark.createDataFrame([(1, 1, 1, 100), (1, 1, 2, 170)], "session_id long, lap_number int, corner_num int, sample_idx long")
    got = {r.sample_idx: r.corner_id for r in label_corner_windows(df, apexes, CornerParams(half_width=60)).collect()}
    assert all(got[i] == 101 for i in range(40, 110))
    assert all(got[i] == 102 for i in range(110, 231))
    assert all(got[i] == -1 for i in list(range(0, 40)) + list(range(231, 300)))


def test_consistency_by_driver_counts_the_slowest_apex_per_place(spark):
    from laptrace.operators.corners import consistency_by_driver

    apexes = spark.createDataFrame(
        [(1, 1, 1, 110.0, 90.0), (1, 1, 2, 120.0, 80.0), (1, 2, 1, 115.0, 100.0), (2, 1, 1, 100.0, 84.0), (2, 1, 2, 500.0, 60.0),
         (3, 1, 1, 110.0, 70.0)],
        "session_id long, lap_number int, corner_num int, lap_dist_m double, apex_speed_kmh double",
    )
    manifests = spark.createDataFrame([(1, 7, 5), (2, 7, 5)], "session_id long, driver_id long, track_id long")
    places = spark.createDataFrame(
        [(5, 51, 100.0, 200.0), (5, 52, 110.0, 300.0), (6, 61, 0.0, 900.0)],
        "track_id long, corner_id long, start_m double, end_m double",
    )
    (r,) = consistency_by_driver(apexes, manifests, places).collect()
    assert (r.driver_id, r.track_id, r.corner_id, r.sessions, r.passes) == (7, 5, 51, 2, 3)
    assert (r.avg_apex_speed_kmh, r.apex_speed_range_kmh) == (88.0, 20.0)
    assert r.apex_consistency == pytest.approx(np.std([80, 100, 84], ddof=1))
