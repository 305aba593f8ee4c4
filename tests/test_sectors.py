"""Sector and lag/lead jobs against their SQL statements, and sector sizes."""

from __future__ import annotations

import pytest

from laptrace.operators.sectors import assign_sectors
from laptrace.plans import sectors as jobs
from tests.conftest import assert_frames_match, run_sql

L = ["session_id", "lap_number"]
CASES = [
    (jobs.sector_breakdown, jobs.SECTOR_BREAKDOWN_SQL, L + ["sector"]),
    (jobs.best_sectors, jobs.BEST_SECTORS_SQL, L + ["sector"]),
    (jobs.speed_lag_lead, jobs.SPEED_LAG_LEAD_SQL, ["session_id", "sample_idx"]),
    (jobs.speed_lag_lead_slice, jobs.SPEED_LAG_LEAD_SLICE_SQL, ["session_id", "row_num"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_dir, job, sql, key):
    assert_frames_match(job(spark, data_dir), run_sql(data_dir, sql), key, rel=1e-7, abs_=1e-9)


def test_seven_rows_five_sectors(spark):
    df = spark.createDataFrame([(1, 1, i, float(i)) for i in range(7)], "session_id long, lap_number int, sample_idx long, lap_dist_pct double")
    sizes = sorted(
        (r.sector, r["count"]) for r in assign_sectors(df, 5).groupBy("sector").count().collect()
    )
    assert sizes == [(1, 2), (2, 2), (3, 1), (4, 1), (5, 1)]


def test_lag_filtered_after_versus_before_window(spark):
    from pyspark.sql import functions as F

    from laptrace.operators.sectors import speed_lag_lead, speed_lag_lead_slice

    df = spark.createDataFrame(
        [(1, 1, i, float(i), float(i)) for i in range(101)],
        "session_id long, lap_number int, sample_idx long, lap_dist_pct double, speed_kmh double",
    ).withColumn("track_section", F.lit("STRAIGHT")).withColumn("gear", F.lit(3))
    after = {r.dist_pct: r.speed_1s_ago for r in speed_lag_lead(df).collect()}
    assert after[12.0] == 0.0
    before = {r.dist_pct: r.speed_1s_ago for r in speed_lag_lead_slice(df).collect()}
    assert before[12.0] is None


def test_look_back_does_not_depend_on_chunks(spark, sf_dir):
    from laptrace.operators.sectors import speed_lag_lead

    df = jobs._distance_features(spark, sf_dir).filter("session_id % 10 = 0")
    whole = sorted(map(str, speed_lag_lead(df).collect()))
    assert whole and sorted(map(str, speed_lag_lead(df, rows_per_chunk=12).collect())) == whole
