"""Sector and lag/lead jobs along lap distance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from laptrace.operators import features as fx
from laptrace.operators import sectors as ops
from laptrace.plans.sections import _ROW_COLS
from laptrace.plans.sql_parts import LAP_DISTANCE_CTE, ROW_FEATURES_CTE, clean_cte
from laptrace.sources.samples import distinct_samples


def _distance_features(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = _ROW_COLS + ["distance_traveled", "current_lap_time"]
    df = distinct_samples(spark, data_dir, cols)
    return fx.sample_features(fx.lap_distance(df))


_BASE = f"""WITH {clean_cte()}, {LAP_DISTANCE_CTE}, {ROW_FEATURES_CTE.replace('FROM r)', 'FROM d)')}"""
_ORDER = "ORDER BY lap_dist_pct ASC NULLS FIRST, sample_idx"


def sector_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five equal-count sectors per lap: speed, g, pedals, understeer and slip."""
    return ops.sector_breakdown(_distance_features(spark, data_dir), 5)


SECTOR_BREAKDOWN_SQL = f"""{_BASE},
s AS (SELECT *, ntile(5) OVER (PARTITION BY session_id, lap_number {_ORDER}) AS sector FROM f)
SELECT session_id, lap_number, CAST(sector AS INTEGER) AS sector, round(avg(speed_kmh), 1) AS avg_speed_kmh,
  round(median(speed_kmh), 1) AS median_speed_kmh, round(max(lat_g_abs), 3) AS peak_lat_g,
  round(avg(throttle_pct), 1) AS avg_throttle_pct, round(avg(brake_pct), 1) AS avg_brake_pct,
  round(avg(understeer), 4) AS avg_understeer, round(avg(slip), 5) AS avg_slip
FROM s GROUP BY session_id, lap_number, sector
"""


def best_sectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three equal-count sectors per lap, timed and compared with the session's best."""
    return ops.best_sectors(_distance_features(spark, data_dir), 3)


BEST_SECTORS_SQL = f"""{_BASE},
s AS (SELECT *, ntile(3) OVER (PARTITION BY session_id, lap_number {_ORDER}) AS sector FROM f),
t AS (SELECT session_id, lap_number, sector, max(current_lap_time) - min(current_lap_time) AS t FROM s
      GROUP BY 1, 2, 3),
b AS (SELECT session_id, sector, min(t) AS best, arg_min(lap_number, (t, lap_number)) AS best_lap FROM t
      WHERE t IS NOT NULL GROUP BY 1, 2)
SELECT session_id, lap_number, CAST(sector AS INTEGER) AS sector, round(t, 3) AS sector_time_s,
  round(best, 3) AS best_sector_s, CAST(best_lap AS INTEGER) AS best_lap, round(t - best, 3) AS gap_to_best_s,
  CAST(CASE WHEN t IS NOT NULL THEN rank() OVER (PARTITION BY session_id, sector ORDER BY t ASC NULLS LAST) END AS INTEGER)
    AS sector_rank
FROM t LEFT JOIN b USING (session_id, sector)
"""


def speed_lag_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speed now, 12 samples back and ahead along each lap, for 10-90% of lap distance."""
    return ops.speed_lag_lead(_distance_features(spark, data_dir))


SPEED_LAG_LEAD_SQL = f"""{_BASE},
s AS (SELECT *, lag(speed_kmh, 12) OVER w AS ago, lead(speed_kmh, 12) OVER w AS ahead FROM f
      WINDOW w AS (PARTITION BY session_id, lap_number {_ORDER}))
SELECT session_id, sample_idx, lap_number, round(lap_dist_pct, 2) AS dist_pct, round(speed_kmh, 1) AS speed_now,
  round(ago, 1) AS speed_1s_ago, round(ahead, 1) AS speed_1s_ahead, round(speed_kmh - ago, 1) AS accel_1s,
  track_section, gear
FROM s WHERE lap_dist_pct BETWEEN 10 AND 90
"""


def speed_lag_lead_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 20 rows within 10-90% of each session's last lap, with speed 12 samples back and ahead."""
    return ops.speed_lag_lead_slice(_distance_features(spark, data_dir))


SPEED_LAG_LEAD_SLICE_SQL = f"""{_BASE},
k AS (SELECT * FROM f WHERE lap_number = (SELECT max(lap_number) FROM f f2 WHERE f2.session_id = f.session_id)
      AND lap_dist_pct BETWEEN 10 AND 90),
s AS (SELECT *, CAST(row_number() OVER w AS INTEGER) AS row_num, lag(speed_kmh, 12) OVER w AS ago,
      lead(speed_kmh, 12) OVER w AS ahead FROM k WINDOW w AS (PARTITION BY session_id, lap_number {_ORDER}))
SELECT session_id, row_num, lap_number, round(lap_dist_pct, 2) AS dist_pct, round(speed_kmh, 1) AS speed_kmh,
  round(ago, 1) AS speed_1s_ago, round(ahead, 1) AS speed_1s_ahead, round(speed_kmh - ago, 1) AS speed_change_1s
FROM s WHERE row_num <= 20
"""
