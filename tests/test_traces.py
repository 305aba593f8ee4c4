"""Sensor dropouts and distance-aligned laps against their SQL statements and small hand-made sessions."""

from __future__ import annotations

import datetime as dt

import pytest

from laptrace.operators.traces import align_by_distance, sensor_dropouts
from laptrace.plans import traces
from tests.conftest import assert_frames_match, run_sql


def test_dropouts_match_sql(spark, data_dir):
    key = ["session_id", "signal", "first_sample_idx"]
    assert_frames_match(traces.sensor_dropouts(spark, data_dir), run_sql(data_dir, traces.SENSOR_DROPOUTS_SQL), key)


def test_aligned_laps_match_sql(spark, data_dir):
    got = traces.lap_trace_alignment(spark, data_dir)
    key = ["session_id", "lap_number", "grid_point"]
    assert_frames_match(got, run_sql(data_dir, traces.LAP_TRACE_ALIGNMENT_SQL), key, rel=1e-7, abs_=1e-7)


def test_dropouts_run_on_over_blocks_laps_and_missing_indices(spark):
    start = dt.datetime(2024, 1, 1)
    gone = {2, 3, 4, 5, 6, 7, 8, 9, 12}
    rows = [
        (1, i * 3, 0 if i < 5 else 1, start + dt.timedelta(seconds=i), None if i in gone else 1.0, None) for i in range(14)
    ]
    df = spark.createDataFrame(rows, "session_id long, sample_idx long, lap_number int, ts timestamp, a double, b double")
    for block in (1, 2, 3, 5, 100):
        out = {(r.signal, r.first_sample_idx): r for r in sensor_dropouts(df, ["a", "b"], block).collect()}
        assert {k: (r.last_sample_idx, r.rows, r.duration_s, r.lap_number) for k, r in out.items()} == {
            ("a", 6): (27, 8, 7.0, 0),
            ("a", 36): (36, 1, 0.0, 1),
            ("b", 0): (39, 14, 13.0, 0),
        }


@pytest.mark.parametrize("chunk", [1, 2, 100])
def test_grid_points_take_the_first_row_that_reaches_them(spark, chunk):
    dist = [0.0, 10.0, 26.0, 24.0, 40.0]  # the car rolls back once
    df = spark.createDataFrame(
        [(1, 1, i, d, float(i)) for i, d in enumerate(dist)],
        "session_id long, lap_number int, sample_idx long, lap_dist_m double, v double",
    )
    lengths = spark.createDataFrame([(1, 50.0)], "session_id long, length_m double")
    got = {r.grid_point: r.v for r in align_by_distance(df, lengths, ["v"], 10, chunk).collect()}
    expected = {0: 0.0, 1: 0.5, 2: 1.0, 3: 1 + 5 / 16, 4: 1 + 10 / 16, 5: 1 + 15 / 16, 6: 3 + 6 / 16, 7: 3 + 11 / 16, 8: 4.0}
    assert got == pytest.approx(expected)
