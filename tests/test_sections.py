"""Section, share, safety and tire jobs against their SQL statements."""

from __future__ import annotations

import pytest

from laptrace.plans import sections as jobs
from tests.conftest import assert_frames_match, run_sql

S = ["session_id"]
L = ["session_id", "lap_number"]
CASES = [
    (jobs.gear_usage, jobs.GEAR_USAGE_SQL, ["session_id", "gear"]),
    (jobs.section_shares, jobs.SECTION_SHARES_SQL, ["session_id", "track_section"]),
    (jobs.speed_band_shares, jobs.SPEED_BAND_SHARES_SQL, S),
    (jobs.handling_balance, jobs.HANDLING_BALANCE_SQL, S),
    (jobs.driver_input_shares, jobs.DRIVER_INPUT_SHARES_SQL, S),
    (jobs.section_stats, jobs.SECTION_STATS_SQL, ["session_id", "track_section"]),
    (jobs.section_by_lap, jobs.SECTION_BY_LAP_SQL, L + ["track_section"]),
    (jobs.oversteer_by_section, jobs.OVERSTEER_BY_SECTION_SQL, ["session_id", "track_section"]),
    (jobs.understeer_by_section, jobs.UNDERSTEER_BY_SECTION_SQL, L + ["track_section"]),
    (jobs.understeer_pivot, jobs.UNDERSTEER_PIVOT_SQL, ["session_id", "track_section"]),
    (jobs.temp_slip_corr, jobs.TEMP_SLIP_CORR_SQL, L + ["track_section"]),
    (jobs.safety_events, jobs.SAFETY_EVENTS_SQL, L),
    (jobs.tire_summary, jobs.TIRE_SUMMARY_SQL, L),
    (jobs.tire_fuel_summary, jobs.TIRE_FUEL_SUMMARY_SQL, L),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_dir, job, sql, key):
    assert_frames_match(job(spark, data_dir), run_sql(data_dir, sql), key, rel=1e-7, abs_=1e-9)
