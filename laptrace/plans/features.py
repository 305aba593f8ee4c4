"""Per-sample feature jobs: sections, lap distance, dynamics, rolling windows, delta time.

Window jobs read distinct samples partitioned by lap (one exchange) and keep
every later window, join and lap aggregate on that partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laptrace.config import MS_TO_KMH, PEDAL_MAX
from laptrace.functions.expressions import wheel_cols
from laptrace.operators import features as fx
from laptrace.operators.lapframes import lap_frames, primary
from laptrace.plans.sql_parts import (
    DELTA_CTE,
    LAP_DISTANCE_CTE,
    SECTION,
    SLIP,
    SPIN,
    LOCK,
    TEMP,
    TEMP_FR,
    TEMP_LR,
    UNDERSTEER,
    clean_cte,
)
from laptrace.sources.samples import distinct_samples

KEY = ["session_id", "sample_idx"]


def section_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track section of every racing sample by pedal and lateral-g thresholds."""
    df = distinct_samples(spark, data_dir, ["brake", "acceleration", "acceleration_x"])
    return fx.classify_section(df).select(*KEY, "lap_number", "track_section")


SECTION_LABELS_SQL = f"""
WITH {clean_cte(columns=['session_id', 'sample_idx', 'lap_number', 'brake', 'acceleration', 'acceleration_x'])}
SELECT session_id, sample_idx, lap_number, {SECTION} AS track_section FROM r
"""


def lap_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance into the lap in metres and as a clipped percent of the lap's covered distance."""
    df = distinct_samples(spark, data_dir, ["distance_traveled"])
    return fx.lap_distance(df).select(*KEY, "lap_dist_m", "lap_dist_pct")


_DIST_COLS = ["session_id", "sample_idx", "lap_number", "distance_traveled"]

LAP_DISTANCE_SQL = f"""
WITH {clean_cte(columns=_DIST_COLS)}, {LAP_DISTANCE_CTE}
SELECT session_id, sample_idx, lap_dist_m, lap_dist_pct FROM d
"""


def lap_time_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent of the lap clock elapsed, with speed and pedals, to overlay laps."""
    df = distinct_samples(spark, data_dir, ["current_lap_time", "speed", "acceleration", "brake"])
    return fx.lap_time_progress(df).select(
        *KEY,
        "lap_number",
        "progress_pct",
        (F.col("speed") * MS_TO_KMH).alias("speed_kmh"),
        (F.col("acceleration") / PEDAL_MAX * 100).alias("throttle_pct"),
        (F.col("brake") / PEDAL_MAX * 100).alias("brake_pct"),
    )


LAP_TIME_PROGRESS_SQL = f"""
WITH {clean_cte(columns=['session_id', 'sample_idx', 'lap_number', 'current_lap_time', 'speed', 'acceleration', 'brake'])}
SELECT session_id, sample_idx, lap_number,
  (current_lap_time - min(current_lap_time) OVER w) / (max(current_lap_time) OVER w - min(current_lap_time) OVER w + 1e-9) * 100
    AS progress_pct,
  speed * 3.6 AS speed_kmh, acceleration / 255e0 * 100 AS throttle_pct, brake / 255e0 * 100 AS brake_pct
FROM r WINDOW w AS (PARTITION BY session_id, lap_number)
"""


def speed_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate of speed change since the previous sample of the lap, clipped to ±500 km/h/s."""
    df = lap_frames(distinct_samples(spark, data_dir, ["since_last_ns", "speed"], by_lap=True), before=1, after=0)
    return primary(fx.speed_delta(df)).select(*KEY, "dt_s", "speed_delta_kmh_s")


SPEED_DELTA_SQL = f"""
WITH {clean_cte(columns=['session_id', 'sample_idx', 'lap_number', 'since_last_ns', 'speed'])},
s AS (SELECT *, since_last_ns / 1e9 AS dt_s,
    speed * 3.6 - lag(speed * 3.6) OVER w AS dv, row_number() OVER w AS rn
  FROM r WINDOW w AS (PARTITION BY session_id, lap_number ORDER BY sample_idx))
SELECT session_id, sample_idx, dt_s,
  CASE WHEN rn = 1 THEN 0e0 WHEN dt_s <> 0 THEN
    CASE WHEN dv / dt_s < -500 THEN -500e0 WHEN dv / dt_s > 500 THEN 500e0 ELSE dv / dt_s END END AS speed_delta_kmh_s
FROM s
"""

_HANDLING_COLS = (
    ["brake"]
    + wheel_cols("tire_slip_angle")
    + wheel_cols("wheel_rotation_speed")
    + wheel_cols("tire_temp")
    + wheel_cols("tire_combined_slip")
)


def handling_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Understeer, wheel spin, wheel lock and tire temperature balance of every racing sample."""
    df = distinct_samples(spark, data_dir, _HANDLING_COLS)
    df = fx.tire_degradation(fx.tire_temp_features(fx.handling_indices(df)))
    return df.select(
        *KEY,
        "understeer_index",
        "wheel_spin_index",
        "wheel_lock_flag",
        "tire_temp_avg",
        "tire_temp_fr_delta",
        "tire_temp_lr_delta",
        "tire_temp_deg_proxy",
    )


HANDLING_INDICES_SQL = f"""
WITH {clean_cte()},
h AS (SELECT session_id, sample_idx, lap_number, {UNDERSTEER} AS understeer_index, {SPIN} AS wheel_spin_index,
    {LOCK} AS wheel_lock_flag, {TEMP} AS tire_temp_avg, {TEMP_FR} AS tire_temp_fr_delta, {TEMP_LR} AS tire_temp_lr_delta
  FROM r)
SELECT session_id, sample_idx, understeer_index, wheel_spin_index, CAST(wheel_lock_flag AS INTEGER) AS wheel_lock_flag,
  tire_temp_avg, tire_temp_fr_delta, tire_temp_lr_delta,
  tire_temp_avg - first(tire_temp_avg) OVER (PARTITION BY session_id, lap_number ORDER BY sample_idx
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS tire_temp_deg_proxy
FROM h
"""


def rolling_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 120-row statistics within each lap."""
    cols = ["speed", "acceleration", "brake", "acceleration_x"] + wheel_cols("tire_combined_slip")
    df = lap_frames(distinct_samples(spark, data_dir, cols, by_lap=True), before=119, after=0)
    df = fx.rolling_features(df.withColumn("combined_slip_avg", fx.row_mean(wheel_cols("tire_combined_slip"))))
    return primary(df).select(
        *KEY,
        "roll_speed_mean",
        "roll_speed_std",
        "roll_throttle_mean",
        "roll_brake_max",
        "roll_lat_g_max",
        "roll_slip_mean",
    )


ROLLING_WINDOW_FEATURES_SQL = f"""
WITH {clean_cte()}
SELECT session_id, sample_idx,
  avg(speed * 3.6) OVER w AS roll_speed_mean,
  CASE WHEN count(speed) OVER w > 0 THEN coalesce(stddev_samp(speed * 3.6) OVER w, 0e0) END AS roll_speed_std,
  avg(acceleration / 255e0) OVER w AS roll_throttle_mean,
  max(brake / 255e0) OVER w AS roll_brake_max,
  max(abs(acceleration_x) / 9.81) OVER w AS roll_lat_g_max,
  avg({SLIP}) OVER w AS roll_slip_mean
FROM r WINDOW w AS (PARTITION BY session_id, lap_number ORDER BY sample_idx ROWS BETWEEN 119 PRECEDING AND CURRENT ROW)
"""

_DELTA_COLS = ["distance_traveled", "current_lap_time"]


def _delta_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    df = distinct_samples(spark, data_dir, _DELTA_COLS)
    return fx.delta_time(fx.lap_distance(df))


def delta_time_to_best(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per racing sample, time lost against the session's fastest lap at the same distance bin."""
    return _delta_frame(spark, data_dir).select(*KEY, "lap_number", "lap_bin_200", "delta_time_s")


_DELTA_BASE = f"""
WITH {clean_cte(columns=['session_id', 'sample_idx', 'lap_number', 'distance_traveled', 'current_lap_time'])},
{LAP_DISTANCE_CTE}, {DELTA_CTE}
"""

DELTA_TIME_TO_BEST_SQL = _DELTA_BASE + "SELECT session_id, sample_idx, lap_number, lap_bin_200, delta_time_s FROM dt"


def reference_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median lap clock of each session's fastest lap per lap-distance bin."""
    from laptrace.operators.laps import fastest_lap, lap_time_table

    df = fx.lap_distance(distinct_samples(spark, data_dir, _DELTA_COLS))
    binned = fx.lap_bins(df)
    best = fastest_lap(lap_time_table(df)).select("session_id", "best_lap_number")
    return fx.reference_profile(binned, best).select("session_id", "lap_bin_200", "best_lap_number", "ref_time_s")


REFERENCE_PROFILE_SQL = _DELTA_BASE + "SELECT session_id, lap_bin_200, best_lap_number, ref_time_s FROM ref"


def delta_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and maximum time lost against the session's fastest lap, per lap."""
    return (
        _delta_frame(spark, data_dir)
        .groupBy("session_id", "lap_number")
        .agg(F.avg("delta_time_s").alias("mean_delta_s"), F.max("delta_time_s").alias("max_delta_s"))
    )


DELTA_SUMMARY_SQL = _DELTA_BASE + """
SELECT session_id, lap_number, avg(delta_time_s) AS mean_delta_s, max(delta_time_s) AS max_delta_s
FROM dt GROUP BY session_id, lap_number
"""
