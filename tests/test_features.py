"""Per-sample feature jobs against their SQL statements, and hand-worked cases."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from laptrace.functions.expressions import row_mean
from laptrace.operators import features as fx
from laptrace.operators.lapframes import lap_frames, primary
from laptrace.plans import features as jobs
from tests.conftest import assert_frames_match, run_sql

K = ["session_id", "sample_idx"]
CASES = [
    (jobs.section_labels, jobs.SECTION_LABELS_SQL, K),
    (jobs.lap_distance, jobs.LAP_DISTANCE_SQL, K),
    (jobs.lap_time_progress, jobs.LAP_TIME_PROGRESS_SQL, K),
    (jobs.speed_delta, jobs.SPEED_DELTA_SQL, K),
    (jobs.handling_indices, jobs.HANDLING_INDICES_SQL, K),
    (jobs.rolling_window_features, jobs.ROLLING_WINDOW_FEATURES_SQL, K),
    (jobs.delta_time_to_best, jobs.DELTA_TIME_TO_BEST_SQL, K),
    (jobs.reference_profile, jobs.REFERENCE_PROFILE_SQL, ["session_id", "lap_bin_200"]),
    (jobs.delta_summary, jobs.DELTA_SUMMARY_SQL, ["session_id", "lap_number"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_dir, job, sql, key):
    assert_frames_match(job(spark, data_dir), run_sql(data_dir, sql), key, rel=1e-7, abs_=1e-9)


def test_section_thresholds_and_priority(spark):
    df = spark.createDataFrame(
        [(1, 25.5, 0.5 * 9.81, 0.60 * 255), (2, 0.11 * 255, 2 * 9.81, 255.0), (3, None, 2 * 9.81, 255.0)],
        "id int, brake double, acceleration_x double, acceleration double",
    )
    got = {r.id: r.track_section for r in fx.classify_section(df).collect()}
    assert got == {1: "STRAIGHT", 2: "BRAKING", 3: "CORNER"}


def test_row_mean_skips_nulls(spark):
    df = spark.createDataFrame([(1.0, None, 3.0, None), (None, None, None, None)], "a double, b double, c double, d double")
    got = [r.m for r in df.select(row_mean(["a", "b", "c", "d"]).alias("m")).collect()]
    assert got == [2.0, None]


def test_spin_null_and_lock_zero_when_front_still(spark):
    df = spark.createDataFrame(
        [(1, 1, 0, 255, 0.0, 0.0, 10.0, 10.0)],
        "session_id long, lap_number int, sample_idx long, brake int, wheel_rotation_speed_front_left double, "
        "wheel_rotation_speed_front_right double, wheel_rotation_speed_rear_left double, "
        "wheel_rotation_speed_rear_right double",
    )
    for c in ["tire_slip_angle_front_left", "tire_slip_angle_front_right", "tire_slip_angle_rear_left",
              "tire_slip_angle_rear_right", "tire_combined_slip_front_left", "tire_combined_slip_front_right",
              "tire_combined_slip_rear_left", "tire_combined_slip_rear_right"]:
        df = df.withColumn(c, F.lit(0.1))
    r = fx.handling_indices(df).first()
    assert r.wheel_spin_index is None and r.wheel_lock_flag == 0


def test_speed_delta_cases(spark):
    speeds = [100, 101, 150, 151]
    dts = [0, 0.5, 0.01, 0]
    df = spark.createDataFrame(
        [(1, 1, i, s / 3.6, int(d * 1e9)) for i, (s, d) in enumerate(zip(speeds, dts))],
        "session_id long, lap_number int, sample_idx long, speed double, since_last_ns long",
    )
    got = [r.speed_delta_kmh_s for r in fx.speed_delta(df).orderBy("sample_idx").collect()]
    assert got[0] == 0 and got[1] == pytest.approx(2) and got[2] == 500 and got[3] is None


def test_rolling_partial_window(spark):
    df = spark.createDataFrame(
        [(1, 1, i, v / 3.6, 0, 0, 0.0, 0.1) for i, v in enumerate([1.0, 3.0, 5.0])],
        "session_id long, lap_number int, sample_idx long, speed double, acceleration int, brake int, "
        "acceleration_x double, combined_slip_avg double",
    )
    rows = fx.rolling_features(df, window=2).orderBy("sample_idx").collect()
    assert [round(r.roll_speed_mean, 9) for r in rows] == [1, 2, 4]
    assert [round(r.roll_speed_std, 9) for r in rows] == [0, round(math.sqrt(2), 9), round(math.sqrt(2), 9)]


def test_equal_width_bin_right_closed(spark):
    df = spark.createDataFrame([(1, 0.0), (1, 0.5), (1, 0.51), (1, 100.0)], "session_id long, x double")
    got = sorted(r.b for r in fx.equal_width_bin(df, "x", 200, "b").collect())
    assert got == [0, 0, 1, 199]


def test_constant_column_single_bin(spark):
    df = spark.createDataFrame([(1, 3.0), (1, 3.0)], "session_id long, x double")
    assert {r.b for r in fx.equal_width_bin(df, "x", 20, "b").collect()} == {0}


def test_chunked_frames_equal_whole_lap_windows(spark, data_dir):
    """Tiny chunks and index blocks force halos at every edge; results must equal whole-lap windows."""
    from laptrace.operators import corners as corner_ops
    from laptrace.operators.lapframes import lap_frames, primary
    from laptrace.sources.samples import distinct_samples

    cols = ["since_last_ns", "speed", "acceleration", "brake", "acceleration_x", "tire_combined_slip_front_left",
            "tire_combined_slip_front_right", "tire_combined_slip_rear_left", "tire_combined_slip_rear_right"]
    base = distinct_samples(spark, data_dir, cols).withColumn(
        "combined_slip_avg", row_mean(["tire_combined_slip_front_left", "tire_combined_slip_front_right",
                                       "tire_combined_slip_rear_left", "tire_combined_slip_rear_right"]))
    apexes = corner_ops.detect_corners(base)

    def run(df):
        df = fx.rolling_features(fx.speed_delta(df), window=5)
        from laptrace.config import CornerParams

        df = corner_ops.label_corner_windows(df, apexes, CornerParams(half_width=3))
        return primary(df).select("session_id", "sample_idx", "speed_delta_kmh_s", "roll_speed_mean", "roll_speed_std",
                                  "roll_brake_max", "corner_id")

    whole = run(base).toPandas().sort_values(["session_id", "sample_idx"]).reset_index(drop=True)
    framed = lap_frames(base, before=4, after=3, rows_per_chunk=7, bucket=F.floor(F.col("sample_idx") / 5))
    chunked = run(framed).toPandas().sort_values(["session_id", "sample_idx"]).reset_index(drop=True)
    assert len(whole) == len(chunked)
    pd_testing = __import__("pandas").testing
    pd_testing.assert_frame_equal(whole, chunked, check_exact=False, rtol=1e-9, atol=1e-9)


@pytest.mark.parametrize("window", [1, 2, 7, 40])
def test_rolling_statistics_equal_sliding_frames(spark, window):
    """Made-up laps, longer and shorter than the frame, with missing and constant speeds, in chunks with halos."""
    rng = np.random.default_rng(8)
    rows = [
        (lap, i, None if rng.random() < 0.2 else 50.0 if lap == 2 else float(rng.normal(50, 9)), int(rng.integers(0, 256)), int(rng.integers(0, 256)), float(rng.normal()), float(rng.random()))
        for lap, n in ((1, 100), (2, 33), (3, 5)) for i in range(n)
    ]
    df = spark.createDataFrame(rows, "lap_number int, sample_idx long, speed double, acceleration int, brake int, acceleration_x double, combined_slip_avg double")
    df = df.withColumn("session_id", F.lit(1).cast("long"))
    got = primary(fx.rolling_features(lap_frames(df, before=40, after=0, rows_per_chunk=41), window)).toPandas()
    for _, lap in got.groupby("lap_number"):
        lap = lap.sort_values("sample_idx")
        frame = lap.assign(v=lap.speed * 3.6, t=lap.acceleration / 255, b=lap.brake / 255, g=lap.acceleration_x.abs() / 9.81).rolling(window, min_periods=1)
        assert np.allclose(lap.roll_speed_mean, frame.v.mean(), equal_nan=True)
        std = [np.nan if not len(w := x[~np.isnan(x)]) else w.std(ddof=1) if len(w) > 1 else 0.0 for x in (lap.speed.to_numpy(float)[max(0, i - window + 1) : i + 1] * 3.6 for i in range(len(lap)))]
        assert np.allclose(lap.roll_speed_std, std, equal_nan=True, atol=1e-9)
        for column, want in (("roll_throttle_mean", frame.t.mean()), ("roll_brake_max", frame.b.max()), ("roll_lat_g_max", frame.g.max()), ("roll_slip_mean", frame.combined_slip_avg.mean())):
            assert np.allclose(lap[column], want), column
