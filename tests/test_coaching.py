"""Comparisons of laps and drivers against their SQL statements, a dense solution and small hand-made laps."""

from __future__ import annotations

import numpy as np
import pytest

from laptrace.operators import comparisons as ops
from laptrace.plans import coaching, sessions
from tests.conftest import assert_frames_match, run_sql

JOBS = {
    "braking_zones": (coaching.braking_zones, coaching.BRAKING_ZONES_SQL, ["session_id", "first_sample_idx"]),
    "racing_line_offset": (
        coaching.racing_line_offset, coaching.RACING_LINE_OFFSET_SQL, ["session_id", "lap_number", "grid_point"]),
    "coaching_reference_lap": (coaching.coaching_reference_lap, coaching.COACHING_REFERENCE_LAP_SQL, ["session_id"]),
    "track_corner_survey": (coaching.track_corner_survey, coaching.TRACK_CORNER_SURVEY_SQL, ["track_id", "corner_no"]),
    "lap_completeness": (sessions.lap_completeness, sessions.LAP_COMPLETENESS_SQL, ["session_id", "lap_number"]),
}


@pytest.mark.parametrize("name", JOBS)
def test_jobs_match_sql(spark, data_dir, name):
    job, sql, key = JOBS[name]
    expected = run_sql(data_dir, sql)
    assert len(expected)
    assert_frames_match(job(spark, data_dir), expected, key, rel=1e-7, abs_=1e-6)


@pytest.mark.parametrize("block", [1, 2, 3, 100])
def test_braking_zones_run_on_over_blocks_and_missing_indices(spark, block):
    brake = [0, 26, 200, None, 30, 40, 50, 60, 25, 90]
    rows = [(1, 1, i, i * 2, None, 10.0 * i, 50.0 - i, b) for i, b in enumerate(brake)]
    fields = "session_id long, lap_number int, pos long, sample_idx long, ts timestamp, lap_dist_m double, speed double, brake int"
    corners = spark.createDataFrame([(1, 7, 20.0), (1, 5, 45.0), (1, 4, 45.0)], "session_id long, corner_id long, end_m double")
    zones = ops.braking_zones(spark.createDataFrame(rows, fields), corners, block).orderBy("first_sample_idx").collect()
    assert [(z.first_sample_idx, z.rows, z.start_m, z.end_m, z.corner_id) for z in zones] == [
        (2, 2, 10.0, 20.0, 7), (8, 4, 40.0, 70.0, 4), (18, 1, 90.0, 90.0, None)
    ]
    assert [z.peak_brake_pct for z in zones] == pytest.approx([200 / 2.55, 60 / 2.55, 90 / 2.55])


def test_line_offset_tells_the_side_and_skips_unknown_directions(spark):
    best = [(k, 0.0, 10.0 * k) for k in range(6) if k != 4]
    beside = [(k, 3.0 if k < 3 else -2.0, 10.0 * k) for k in range(6)]
    rows = [(1, lap, k, 5.0 * k, x, z) for lap, line in ((2, best), (1, beside)) for k, x, z in line]
    points = spark.createDataFrame(
        rows, "session_id long, lap_number int, grid_point int, dist_m double, position_x double, position_z double"
    )
    got = ops.line_offsets(points, spark.createDataFrame([(1, 2)], "session_id long, lap_number int")).collect()
    assert {(r.lap_number, r.grid_point): r.offset_m for r in got} == {(2, 1): 0.0, (2, 2): 0.0, (1, 1): 3.0, (1, 2): 3.0}


def _laps_to_compare(count: int):
    rng = np.random.default_rng(5)
    laps = [(s, 1, 1 + s % 2, "A", int(rng.integers(4)), float(rng.integers(60, 70))) for s in range(count)]
    speeds = rng.integers(100, 103, (count, 3)).astype(float)  # few values, so that ties occur
    speeds[rng.random((count, 3)) < 0.3] = np.nan
    return laps, speeds


@pytest.mark.parametrize("block", [3, 1000])
def test_closest_faster_lap_equals_all_pairs(spark, block):
    laps, speeds = _laps_to_compare(40)
    expected = {}
    for s, _, track, _, driver, time in laps:
        pairs = []
        for t, _, other_track, _, other_driver, other_time in laps:
            both = ~np.isnan(speeds[s]) & ~np.isnan(speeds[t])
            if other_track == track and other_driver != driver and other_time < time and both.any():
                pairs.append((np.sqrt(np.mean((speeds[s] - speeds[t])[both] ** 2)), t, time - other_time))
        if pairs:
            expected[s] = min(pairs)
    points = [(s, 1, k * 100, None if np.isnan(v) else float(v)) for s, row in enumerate(speeds) for k, v in enumerate(row)]
    got = ops.closest_faster_laps(
        spark.createDataFrame(
            laps, "session_id long, lap_number int, track_id long, car_class string, driver_id long, lap_time_s double"
        ),
        spark.createDataFrame(points, "session_id long, lap_number int, grid_point int, speed_kmh double"),
        block,
    ).collect()
    assert {r.session_id: r.ref_session_id for r in got} == {s: p[1] for s, p in expected.items()}
    assert all((r.speed_diff_kmh, r.gap_s) == pytest.approx(expected[r.session_id][::2]) for r in got)


def test_profile_corners_take_the_last_of_equal_peaks(spark):
    speed = [90, 100, 100, 80, 80, 80, 95, 93, 100, 60, 100]
    rows = [(1, k, 10.0 * k, float(v), k) for k, v in enumerate(speed)] + [(2, 0, 0.0, 50.0, 1)]
    profiles = spark.createDataFrame(rows, "track_id long, grid_point int, dist_m double, speed_kmh double, laps long")
    got = [tuple(r) for r in ops.corners_of_profiles(profiles).orderBy("corner_no").collect()]
    assert got == [(1, 1, 20.0, 40.0, 80.0, 80.0, 4), (1, 2, 80.0, 90.0, 100.0, 60.0, 9)]


def _dense_factors(rows: list[tuple]) -> dict:
    terms = sorted({(kind, r[i]) for r in rows for i, kind in enumerate(("track", "car", "driver"))})
    place = {t: i + 1 for i, t in enumerate(terms)}
    x = np.zeros((len(rows), len(terms) + 1))
    x[:, 0] = 1
    for n, r in enumerate(rows):
        for i, kind in enumerate(("track", "car", "driver")):
            x[n, place[kind, r[i]]] = 1
    penalty = np.eye(len(terms) + 1)
    penalty[0, 0] = 0
    solution = np.linalg.solve(x.T @ x + penalty, x.T @ np.log([r[3] for r in rows]))
    return {t: (np.exp(solution[i]), int(x[:, i].sum())) for t, i in place.items()}


def test_pace_factors_equal_the_dense_solution(spark):
    rng = np.random.default_rng(3)
    rows = [(int(rng.integers(3)), int(rng.integers(4)), int(rng.integers(1, 30) ** 0.5), float(rng.uniform(60, 200))) for _ in range(300)]
    rows.append((9, 9, 99, 75.0))  # neither shares its track nor its car with others
    fields = "track_id long, car_id long, driver_id long, lap_time_s double"
    got = {(r.kind, r.id): (r.time_factor, r.laps) for r in ops.pace_factors(spark.createDataFrame(rows, fields)).collect()}
    expected = _dense_factors(rows)
    assert got.keys() == expected.keys()
    assert all(got[k] == pytest.approx(expected[k], rel=1e-9) for k in got)
    assert ops.pace_factors(spark.createDataFrame([], fields)).count() == 0


def test_driver_car_pace_uses_complete_laps(spark, data_dir):
    laps = sessions.lap_completeness(spark, data_dir).filter("complete AND lap_time_s > 0").toPandas()
    manifests = coaching._manifests(spark, data_dir).toPandas()
    rows = laps.merge(manifests, on="session_id")[["track_id", "car_id", "driver_id", "lap_time_s"]]
    expected = _dense_factors(list(rows.itertuples(index=False, name=None)))
    got = {(r.kind, r.id): (r.time_factor, r.laps) for r in coaching.driver_car_pace(spark, data_dir).collect()}
    assert got.keys() == expected.keys()
    assert all(got[k] == pytest.approx(expected[k], rel=1e-8) for k in got)
