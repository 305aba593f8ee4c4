"""Chart-data and manifest jobs against their SQL statements, plus sampling and upsert properties."""

from __future__ import annotations

import os
import tempfile

import pytest

from laptrace.plans import charts, sessions
from laptrace.sources.tables import read_table
from tests.conftest import assert_frames_match, run_sql

K = ["session_id", "sample_idx"]
CASES = [
    (charts.track_map, charts.TRACK_MAP_SQL, K),
    (charts.input_zones, charts.INPUT_ZONES_SQL, K),
    (charts.spin_positions, charts.SPIN_POSITIONS_SQL, K),
    (charts.safety_event_map, charts.SAFETY_EVENT_MAP_SQL, K),
    (charts.tire_temps_long, charts.TIRE_TEMPS_LONG_SQL, K + ["tire"]),
    (charts.tire_fuel_trace, charts.TIRE_FUEL_TRACE_SQL, K),
    (sessions.session_overview, sessions.SESSION_OVERVIEW_SQL, ["session_id"]),
    (sessions.late_sample_audit, sessions.LATE_SAMPLE_AUDIT_SQL, ["session_id"]),
    (sessions.track_leaderboard, sessions.TRACK_LEADERBOARD_SQL, ["track_id", "car_class", "driver_id"]),
    (sessions.car_class_lap_stats, sessions.CAR_CLASS_LAP_STATS_SQL, ["track_id", "car_class"]),
    (sessions.session_manifest_upsert, sessions.SESSION_MANIFEST_UPSERT_SQL, ["session_id"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_dir, job, sql, key):
    assert_frames_match(job(spark, data_dir), run_sql(data_dir, sql), key, rel=1e-7, abs_=1e-9)


def test_sample_rows_read_the_samples_themselves(spark, sf_dir):
    assert {os.path.dirname(f.removeprefix("file://")) for f in charts.sample_rows(spark, sf_dir).inputFiles()} == {sf_dir}


def test_sample_rows_exact_count_and_repeatable(spark, sf_dir):
    a = charts.sample_rows(spark, sf_dir, n=500, seed=7)
    b = charts.sample_rows(spark, sf_dir, n=500, seed=7)
    ka = sorted((r.session_id, r.sample_idx) for r in a.collect())
    assert len(ka) == 500 and len(set(ka)) == 500
    assert ka == sorted((r.session_id, r.sample_idx) for r in b.collect())
    everything = charts.sample_rows(spark, sf_dir, n=10**7, seed=7).count()
    racing = run_sql(sf_dir, "SELECT count(DISTINCT (session_id, sample_idx)) AS n FROM samples WHERE lap_number >= 1").n[0]
    assert everything == racing


def test_upsert_is_idempotent_in_any_split(spark, sf_dir):
    table = tempfile.mkdtemp(prefix="laptrace-test-dim-") + "/dim"
    incoming = read_table(spark, sf_dir, "sessions")
    halves = incoming.randomSplit([0.5, 0.5], seed=3)
    sessions.manifest_upsert(spark, halves[1], table)
    sessions.manifest_upsert(spark, halves[0], table)
    once = sorted(tuple(r) for r in sessions.manifest_upsert(spark, incoming, table).collect())
    expect = sorted(
        tuple(r) for r in run_sql(sf_dir, sessions.SESSION_MANIFEST_UPSERT_SQL).itertuples(index=False, name=None)
    )
    assert len(once) == len(expect)
    assert [r[0] for r in once] == [r[0] for r in expect]
