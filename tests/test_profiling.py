"""Profiling jobs against their SQL statements, and distribution edge cases."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from laptrace.operators import profiling as ops
from laptrace.plans import profiling as jobs
from tests.conftest import assert_frames_match, run_sql

S = ["session_id"]
CASES = [
    (jobs.dataset_shape, jobs.DATASET_SHAPE_SQL, S),
    (jobs.duplicate_rows, jobs.DUPLICATE_ROWS_SQL, S),
    (jobs.sampling_rate, jobs.SAMPLING_RATE_SQL, S),
    (jobs.signal_summary, jobs.SIGNAL_SUMMARY_SQL, ["session_id", "signal"]),
    (jobs.signal_extremes, jobs.SIGNAL_EXTREMES_SQL, ["session_id", "signal"]),
    (jobs.signal_histogram, jobs.SIGNAL_HISTOGRAM_SQL, ["signal", "bin"]),
    (jobs.speed_quantiles, jobs.SPEED_QUANTILES_SQL, ["session_id", "prob"]),
    (jobs.speed_box_by_gear, jobs.SPEED_BOX_BY_GEAR_SQL, ["session_id", "gear"]),
    (jobs.tire_temp_box, jobs.TIRE_TEMP_BOX_SQL, ["session_id", "lap_number", "tire"]),
    (jobs.speed_density_by_lap, jobs.SPEED_DENSITY_BY_LAP_SQL, ["session_id", "lap_number", "point"]),
    (jobs.percentile_curve, jobs.PERCENTILE_CURVE_SQL, ["session_id", "i"]),
    (jobs.signal_correlations, jobs.SIGNAL_CORRELATIONS_SQL, ["session_id", "signal_a", "signal_b"]),
    (jobs.top_speed_correlations, jobs.TOP_SPEED_CORRELATIONS_SQL, ["session_id", "rank"]),
    (jobs.power_curve, jobs.POWER_CURVE_SQL, ["session_id", "bin"]),
    (jobs.torque_curve, jobs.TORQUE_CURVE_SQL, ["session_id", "bin"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_dir, job, sql, key):
    assert_frames_match(job(spark, data_dir), run_sql(data_dir, sql), key, rel=1e-6, abs_=1e-9)


def test_column_null_profile_counts_nan(spark, sf_dir):
    got = {r.column_name: r for r in jobs.column_null_profile(spark, sf_dir).collect()}
    raw = pd.read_parquet(f"{sf_dir}/samples.parquet")
    assert set(got) == set(raw.columns)
    for c in raw.columns:
        assert got[c].null_count == int(raw[c].isna().sum()), c
    assert got["ts"].data_type == "timestamp" and got["speed"].data_type == "double"
    assert got["speed"].type_columns == sum(1 for r in got.values() if r.data_type == "double")


def test_approx_quantiles_within_rank_error(spark, sf_dir):
    got = {r.prob: r.speed_kmh for r in jobs.speed_quantiles_approx(spark, sf_dir).collect()}
    raw = pd.read_parquet(f"{sf_dir}/samples.parquet", columns=["session_id", "sample_idx", "lap_number", "speed"])
    raw = raw[raw.lap_number >= 1].drop_duplicates(["session_id", "sample_idx"])
    v = np.sort(raw.speed.dropna().to_numpy() * 3.6)
    n = len(v)
    for p, q in got.items():
        lo = np.searchsorted(v, q, "left")
        hi = np.searchsorted(v, q, "right")
        assert hi > lo, "the quantile must be an observed value"
        assert lo - 0.001 * n - 1 <= p * n <= hi + 0.001 * n + 1


def test_median_interpolates(spark):
    df = spark.createDataFrame([(1, float(x)) for x in [1, 2, 3, 4]], "session_id long, value double")
    q = ops.quantiles(df, ["session_id"], [0.5]).first()
    assert q.value == 2.5


def test_histogram_max_in_last_bin(spark):
    df = spark.createDataFrame([("x", 0.0), ("x", 5.0), ("x", 10.0)], "signal string, value double")
    got = sorted((r.bin, r["count"]) for r in ops.histogram(df, {"x": 2}).collect())
    assert got == [(0, 1), (1, 2)]


def test_constant_correlation_is_null(spark):
    df = spark.createDataFrame([(1, 5.0, float(i)) for i in range(5)], "session_id long, a double, b double")
    rows = {(r.signal_a, r.signal_b): r.r for r in ops.correlation_matrix(df, ["session_id"], ["a", "b"]).collect()}
    assert rows[("a", "b")] is None and rows[("a", "a")] is None and rows[("b", "b")] == 1.0
