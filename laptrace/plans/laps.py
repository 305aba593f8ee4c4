"""Lap jobs: times, ranking, fuel, running totals, radar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from laptrace.operators import laps as ops
from laptrace.plans.sql_parts import LAP_DISTANCE_CTE, SLIP, TEMP, clean_cte, guarded_corr
from laptrace.functions.expressions import wheel_cols
from laptrace.sources.samples import distinct_samples

_LAP_COLS = ["sample_idx", "current_lap_time", "current_race_time", "speed", "fuel", "acceleration", "brake"]


def lap_sample_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples and summed time steps per lap, the out-lap included."""
    return ops.lap_sample_counts(distinct_samples(spark, data_dir, ["since_last_ns"], racing=False))


LAP_SAMPLE_COUNTS_SQL = f"""
WITH {clean_cte('r', racing=False, columns=['session_id', 'sample_idx', 'lap_number', 'since_last_ns'])}
SELECT session_id, lap_number, count(*) AS samples,
       coalesce(sum(since_last_ns), 0) / 1e9 AS duration_s
FROM r WHERE lap_number IS NOT NULL GROUP BY session_id, lap_number
"""


def lap_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lap time with its text form and the session's first fastest lap flagged."""
    return ops.lap_times(distinct_samples(spark, data_dir, ["current_lap_time"]))


LAP_TIMES_SQL = f"""
WITH {clean_cte(columns=['session_id', 'sample_idx', 'lap_number', 'current_lap_time'])},
l AS (SELECT session_id, lap_number, max(current_lap_time) AS lap_time_s FROM r GROUP BY 1, 2),
b AS (SELECT session_id, arg_min(lap_number, (lap_time_s, lap_number)) AS best FROM l
      WHERE lap_time_s IS NOT NULL GROUP BY 1)
SELECT l.session_id, l.lap_number, lap_time_s,
  CASE WHEN lap_time_s IS NOT NULL THEN
    printf('%d:%06.3f', CAST(floor(lap_time_s / 60) AS BIGINT), lap_time_s - floor(lap_time_s / 60) * 60) END
    AS lap_time_text,
  coalesce(l.lap_number = b.best, false) AS is_fastest
FROM l LEFT JOIN b USING (session_id)
"""


def fuel_per_lap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuel used per lap in percent of tank, with the race time at which the lap starts."""
    return ops.fuel_per_lap(distinct_samples(spark, data_dir, _LAP_COLS))


FUEL_PER_LAP_SQL = f"""
WITH {clean_cte(columns=['session_id', 'sample_idx', 'lap_number', 'fuel', 'current_race_time'])}
SELECT session_id, lap_number,
  (arg_min(fuel, sample_idx) FILTER (WHERE fuel IS NOT NULL)
   - arg_max(fuel, sample_idx) FILTER (WHERE fuel IS NOT NULL)) * 100 AS fuel_used_pct,
  (SELECT current_race_time FROM r r2 WHERE r2.session_id = r.session_id AND r2.lap_number = r.lap_number
   ORDER BY sample_idx LIMIT 1) AS lap_start_race_time_s
FROM r GROUP BY session_id, lap_number
"""


def fuel_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuel used over each session's racing laps and its mean per lap."""
    return ops.fuel_total(distinct_samples(spark, data_dir, _LAP_COLS))


FUEL_TOTAL_SQL = f"""
WITH {clean_cte(columns=['session_id', 'sample_idx', 'lap_number', 'fuel'])},
a AS (SELECT session_id,
  (arg_min(fuel, sample_idx) FILTER (WHERE fuel IS NOT NULL)
   - arg_max(fuel, sample_idx) FILTER (WHERE fuel IS NOT NULL)) * 100 AS fuel_used_pct,
  count(DISTINCT lap_number) AS laps FROM r GROUP BY 1)
SELECT session_id, fuel_used_pct, laps, fuel_used_pct / laps AS fuel_per_lap_pct FROM a
"""


def lap_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded per-lap report: time, speeds, pedal shares, fuel and the best-lap flag."""
    return ops.lap_stats(distinct_samples(spark, data_dir, _LAP_COLS))


LAP_STATS_SQL = f"""
WITH {clean_cte(columns=['session_id', 'sample_idx', 'lap_number', 'current_lap_time', 'speed', 'acceleration', 'brake', 'fuel'])},
l AS (SELECT session_id, lap_number, max(current_lap_time) AS t,
  avg(speed * 3.6) AS av, max(speed * 3.6) AS mx, min(speed * 3.6) AS mn,
  avg(acceleration / 255e0 * 100) AS thr,
  count(*) FILTER (WHERE acceleration / 255e0 > 0.95) * 100e0 / count(*) AS ft,
  count(*) FILTER (WHERE brake / 255e0 > 0.10) * 100e0 / count(*) AS br,
  (max(fuel) - min(fuel)) * 100 AS fu
  FROM r GROUP BY 1, 2)
SELECT session_id, lap_number, round(t, 3) AS lap_time_s, round(av, 1) AS avg_speed_kmh,
  round(mx, 1) AS max_speed_kmh, round(mn, 1) AS min_speed_kmh, round(thr, 1) AS avg_throttle_pct,
  round(ft, 1) AS pct_full_throttle, round(br, 1) AS pct_braking, round(fu, 4) AS fuel_consumed_pct,
  coalesce(t = min(t) OVER (PARTITION BY session_id), false) AS best_lap
FROM l
"""


def lap_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Laps ranked within each session by time, with gaps to the best and the mean."""
    return ops.lap_ranking(distinct_samples(spark, data_dir, _LAP_COLS))


LAP_RANKING_SQL = f"""
WITH {clean_cte(columns=['session_id', 'sample_idx', 'lap_number', 'current_lap_time', 'speed', 'fuel'])},
l AS (SELECT session_id, lap_number, max(current_lap_time) AS t, avg(speed * 3.6) AS v,
  (max(fuel) - min(fuel)) * 100 AS fu FROM r GROUP BY 1, 2)
SELECT session_id, lap_number, round(t, 3) AS lap_time_s,
  CAST(CASE WHEN t IS NOT NULL THEN rank() OVER (PARTITION BY session_id ORDER BY t ASC NULLS LAST) END AS INTEGER) AS rank,
  round(t - min(t) OVER (PARTITION BY session_id), 3) AS gap_to_best_s,
  round(v, 1) AS avg_speed_kmh, round(fu, 4) AS fuel_used_pct,
  round(avg(t) OVER (PARTITION BY session_id) - t, 3) AS vs_avg_s
FROM l
"""


def running_lap_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative fuel, running best lap and a centred three-lap moving average, in lap order."""
    return ops.running_lap_totals(distinct_samples(spark, data_dir, _LAP_COLS))


RUNNING_LAP_TOTALS_SQL = f"""
WITH {clean_cte(columns=['session_id', 'sample_idx', 'lap_number', 'current_lap_time', 'fuel'])},
l AS (SELECT session_id, lap_number, max(current_lap_time) AS t, (max(fuel) - min(fuel)) * 100 AS fu
      FROM r GROUP BY 1, 2)
SELECT session_id, lap_number, round(t, 3) AS lap_time_s, round(fu, 4) AS fuel_used_pct,
  round(sum(fu) OVER (PARTITION BY session_id ORDER BY lap_number ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 4)
    AS cumulative_fuel_pct,
  round(min(t) OVER (PARTITION BY session_id ORDER BY lap_number ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 3)
    AS running_best_s,
  round(t - min(t) OVER (PARTITION BY session_id ORDER BY lap_number ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 3)
    AS gap_to_running_best_s,
  round(avg(t) OVER (PARTITION BY session_id ORDER BY lap_number ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING), 3)
    AS moving_avg_3laps_s
FROM l
"""


def lap_radar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six lap metrics min-max scaled within each session, for a radar chart."""
    cols = [
        "speed",
        "acceleration",
        "acceleration_x",
        "current_engine_rpm",
        "tire_temp_front_left",
        "tire_temp_front_right",
        "tire_temp_rear_left",
        "tire_temp_rear_right",
        "tire_combined_slip_front_left",
        "tire_combined_slip_front_right",
        "tire_combined_slip_rear_left",
        "tire_combined_slip_rear_right",
    ]
    return ops.lap_radar(distinct_samples(spark, data_dir, cols))


def _scaled(c: str) -> str:
    w = "OVER (PARTITION BY session_id)"
    m = f"m_{c}"
    return f"({m} - min({m}) {w}) / (max({m}) {w} - min({m}) {w} + 1e-9) AS {c}"


LAP_RADAR_SQL = f"""
WITH {clean_cte()},
l AS (SELECT session_id, lap_number, avg(speed * 3.6) AS m_speed_avg_kmh,
  count(*) FILTER (WHERE acceleration / 255e0 > 0.95) * 100e0 / count(*) AS m_pct_full_throttle,
  max(abs(acceleration_x) / 9.81) AS m_max_lat_g, avg({TEMP}) AS m_tire_temp_avg_c,
  avg({SLIP}) AS m_combined_slip_avg, avg(current_engine_rpm) AS m_rpm_avg
  FROM r GROUP BY 1, 2)
SELECT session_id, lap_number, {', '.join(_scaled(c) for c in ['speed_avg_kmh', 'pct_full_throttle', 'max_lat_g', 'tire_temp_avg_c', 'combined_slip_avg', 'rpm_avg'])}
FROM l
"""


def fuel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean fuel level at each whole percent of lap distance, per lap."""
    from pyspark.sql import functions as F

    from laptrace.functions.expressions import rounded
    from laptrace.operators.features import lap_distance

    df = lap_distance(distinct_samples(spark, data_dir, ["distance_traveled", "fuel"]))
    return (
        df.filter(F.col("lap_dist_pct").isNotNull())
        .groupBy("session_id", "lap_number", F.round("lap_dist_pct").cast("int").alias("dist_pct"))
        .agg(rounded(F.avg(F.col("fuel") * 100), 3).alias("fuel_level_pct"))
    )


FUEL_PROFILE_SQL = f"""
WITH {clean_cte(columns=['session_id', 'sample_idx', 'lap_number', 'distance_traveled', 'fuel'])}, {LAP_DISTANCE_CTE}
SELECT session_id, lap_number, CAST(round(lap_dist_pct) AS INTEGER) AS dist_pct, round(avg(fuel * 100), 3) AS fuel_level_pct
FROM d WHERE lap_dist_pct IS NOT NULL GROUP BY session_id, lap_number, CAST(round(lap_dist_pct) AS INTEGER)
"""


def stint_degradation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session: lap-time and tire-temperature slopes over lap number, fuel per lap, and their correlation."""
    return ops.stint_degradation(distinct_samples(spark, data_dir, ["current_lap_time", "fuel", *wheel_cols("tire_temp")]))


_STINT_COLS = ["session_id", "sample_idx", "lap_number", "current_lap_time", "fuel", *wheel_cols("tire_temp")]
STINT_DEGRADATION_SQL = f"""
WITH {clean_cte(columns=_STINT_COLS)},
l AS (
  SELECT session_id, lap_number, max(current_lap_time) AS lap_time_s, avg({TEMP}) AS tire_temp_c,
    (arg_min(fuel, sample_idx) FILTER (WHERE fuel IS NOT NULL)
     - arg_max(fuel, sample_idx) FILTER (WHERE fuel IS NOT NULL)) * 100 AS fuel_used_pct
  FROM r GROUP BY 1, 2)
SELECT session_id,
  count(lap_time_s) AS timed_laps,
  min(lap_time_s) AS best_lap_time_s,
  arg_max(lap_time_s, lap_number) FILTER (WHERE lap_time_s IS NOT NULL) AS last_lap_time_s,
  CASE WHEN var_pop(CAST(lap_number AS DOUBLE)) FILTER (WHERE lap_time_s IS NOT NULL) > 0
       THEN regr_slope(lap_time_s, CAST(lap_number AS DOUBLE)) END AS lap_time_slope_s,
  CASE WHEN var_pop(CAST(lap_number AS DOUBLE)) FILTER (WHERE tire_temp_c IS NOT NULL) > 0
       THEN regr_slope(tire_temp_c, CAST(lap_number AS DOUBLE)) END AS tire_temp_slope_c,
  avg(fuel_used_pct) AS fuel_per_lap_pct,
  {guarded_corr('lap_time_s', 'tire_temp_c')} AS time_temp_corr
FROM l GROUP BY 1
"""
