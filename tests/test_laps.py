"""Lap jobs against their SQL statements, and hand-worked lap cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from laptrace.functions.expressions import format_lap_time
from laptrace.operators import laps as ops
from laptrace.plans import laps as jobs
from tests.conftest import assert_frames_match, run_sql

CASES = [
    (jobs.lap_sample_counts, jobs.LAP_SAMPLE_COUNTS_SQL, ["session_id", "lap_number"], {}),
    (jobs.lap_times, jobs.LAP_TIMES_SQL, ["session_id", "lap_number"], {}),
    (jobs.fuel_per_lap, jobs.FUEL_PER_LAP_SQL, ["session_id", "lap_number"], {}),
    (jobs.fuel_total, jobs.FUEL_TOTAL_SQL, ["session_id"], {}),
    (jobs.lap_stats, jobs.LAP_STATS_SQL, ["session_id", "lap_number"],
     {"lap_time_s": 3, "avg_speed_kmh": 1, "max_speed_kmh": 1, "min_speed_kmh": 1, "avg_throttle_pct": 1,
      "pct_full_throttle": 1, "pct_braking": 1, "fuel_consumed_pct": 4}),
    (jobs.lap_ranking, jobs.LAP_RANKING_SQL, ["session_id", "lap_number"],
     {"lap_time_s": 3, "gap_to_best_s": 3, "avg_speed_kmh": 1, "fuel_used_pct": 4, "vs_avg_s": 3}),
    (jobs.running_lap_totals, jobs.RUNNING_LAP_TOTALS_SQL, ["session_id", "lap_number"],
     {"lap_time_s": 3, "fuel_used_pct": 4, "cumulative_fuel_pct": 4, "running_best_s": 3,
      "gap_to_running_best_s": 3, "moving_avg_3laps_s": 3}),
    (jobs.lap_radar, jobs.LAP_RADAR_SQL, ["session_id", "lap_number"], {}),
    (jobs.fuel_profile, jobs.FUEL_PROFILE_SQL, ["session_id", "lap_number", "dist_pct"], {}),
    (jobs.stint_degradation, jobs.STINT_DEGRADATION_SQL, ["session_id"], {}),
]


@pytest.mark.parametrize("job,sql,key,rounding", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_dir, job, sql, key, rounding):
    assert_frames_match(job(spark, data_dir), run_sql(data_dir, sql), key, rel=1e-7, abs_=1e-9, rounding=rounding)


def test_format_lap_time(spark):
    row = spark.range(1).select(format_lap_time(F.lit(125.25)).alias("t"), format_lap_time(F.lit(None).cast("double")).alias("n")).first()
    assert row.t == "2:05.250"
    assert row.n is None


def _laps(spark, times, fuel=None):
    rows = []
    for lap, t in enumerate(times, start=1):
        rows.append((1, lap * 10, lap, t, 0.0, 50.0, 0.5 if fuel is None else fuel[lap - 1], 0, 0))
    return spark.createDataFrame(
        rows, "session_id long, sample_idx long, lap_number int, current_lap_time double, current_race_time double, "
        "speed double, fuel double, acceleration int, brake int"
    )


def test_rank_ties_share(spark):
    got = {r.lap_number: (r.rank, r.gap_to_best_s) for r in ops.lap_ranking(_laps(spark, [10.0, 10.0, 12.0])).collect()}
    assert got == {1: (1, 0.0), 2: (1, 0.0), 3: (3, 2.0)}


def test_fastest_flag_first_only_and_best_lap_all(spark):
    df = _laps(spark, [10.0, 10.0, 12.0])
    fastest = {r.lap_number: r.is_fastest for r in ops.lap_times(df).collect()}
    assert fastest == {1: True, 2: False, 3: False}
    best = {r.lap_number: r.best_lap for r in ops.lap_stats(df).collect()}
    assert best == {1: True, 2: True, 3: False}


def test_fuel_first_minus_last_versus_range(spark):
    df = spark.createDataFrame(
        [(1, 0, 1, 1.0, 0.0, 50.0, 0.5, 0, 0), (1, 1, 1, 2.0, 1.0, 50.0, 0.9, 0, 0), (1, 2, 1, 3.0, 2.0, 50.0, 0.4, 0, 0)],
        "session_id long, sample_idx long, lap_number int, current_lap_time double, current_race_time double, "
        "speed double, fuel double, acceleration int, brake int",
    )
    assert ops.fuel_per_lap(df).first().fuel_used_pct == pytest.approx(10.0)
    assert ops.lap_stats(df).first().fuel_consumed_pct == pytest.approx(50.0)


def test_stint_degradation_against_least_squares(spark):
    import numpy as np

    temps = "tire_temp_front_left double, tire_temp_front_right double, tire_temp_rear_left double, tire_temp_rear_right double"
    schema = f"session_id long, sample_idx long, lap_number int, current_lap_time double, fuel double, {temps}"
    rows = []
    # Session 1: three laps; one row has a missing wheel temperature and one a missing fuel level.
    clocks = {1: 100.0, 2: 102.5, 3: 104.0}
    idx = 0
    for lap, clock in clocks.items():
        for k in range(4):
            t = 80.0 + 5 * lap + k
            fuel = 1.0 - 0.03 * (lap - 1) - 0.01 * k
            rows.append((1, idx, lap, clock * (k + 1) / 4, None if (lap, k) == (2, 3) else fuel,
                         t, None if (lap, k) == (3, 0) else t + 1, t + 2, t + 3))
            idx += 1
    # Session 2: one lap only, so no slope.
    rows += [(2, 0, 1, 50.0, 0.9, 70.0, 70.0, 70.0, 70.0), (2, 1, 1, 60.0, 0.8, 72.0, 72.0, 72.0, 72.0)]
    got = {r.session_id: r for r in ops.stint_degradation(spark.createDataFrame(rows, schema)).collect()}

    lap_t, lap_temp = [], []
    for lap in clocks:
        rs = [r for r in rows if r[0] == 1 and r[2] == lap]
        lap_t.append(max(r[3] for r in rs))
        lap_temp.append(np.mean([np.mean([v for v in r[5:] if v is not None]) for r in rs]))
    laps = np.array(list(clocks), dtype=float)
    s1 = got[1]
    assert s1.timed_laps == 3 and s1.best_lap_time_s == 100.0 and s1.last_lap_time_s == 104.0
    assert s1.lap_time_slope_s == pytest.approx(np.polyfit(laps, lap_t, 1)[0])
    assert s1.tire_temp_slope_c == pytest.approx(np.polyfit(laps, lap_temp, 1)[0])
    assert s1.time_temp_corr == pytest.approx(np.corrcoef(lap_t, lap_temp)[0, 1])
    # Fuel used per lap: first minus last present level, in percent.
    used = [(1.0 - 0.03 * (lap - 1)) - (1.0 - 0.03 * (lap - 1) - 0.01 * (2 if lap == 2 else 3)) for lap in clocks]
    assert s1.fuel_per_lap_pct == pytest.approx(np.mean(used) * 100)
    s2 = got[2]
    assert s2.timed_laps == 1 and s2.lap_time_slope_s is None and s2.tire_temp_slope_c is None
    assert s2.time_temp_corr is None
