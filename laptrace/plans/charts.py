"""Chart-data jobs: maps, zones, event positions, scatter samples and traces."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from laptrace.functions.expressions import wheel_cols
from laptrace.operators import charts as ops
from laptrace.operators import features as fx
from laptrace.plans.sql_parts import (
    LAP_DISTANCE_CTE,
    LOCK,
    SECTION,
    SLIP,
    SPIN,
    SUSP,
    clean_cte,
)
from laptrace.sources.samples import KEY, distinct_samples, nan_as_null, racing_rows, read_samples, samples_path

KEYS = ["session_id", "sample_idx", "lap_number"]


def track_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map points coloured by speed, capped slip and yaw rate, and suspension travel."""
    cols = ["position_x", "position_z", "speed", "angular_velocity_z"] + wheel_cols("tire_combined_slip") + wheel_cols(
        "normalized_suspension_travel"
    )
    return ops.track_map(distinct_samples(spark, data_dir, cols))


TRACK_MAP_SQL = f"""
WITH {clean_cte()},
p AS (SELECT session_id, sample_idx, lap_number, position_x, position_z, speed * 3.6 AS speed_kmh, {SLIP} AS slip,
  abs(angular_velocity_z) AS yaw, {SUSP} AS susp FROM r),
c AS (SELECT session_id, quantile_cont(slip, 0.99) AS sc, quantile_cont(yaw, 0.98) AS yc FROM p GROUP BY 1)
SELECT session_id, sample_idx, lap_number, position_x, position_z, speed_kmh,
  CASE WHEN slip > sc THEN sc ELSE slip END AS slip, CASE WHEN yaw > yc THEN yc ELSE yaw END AS yaw, susp
FROM p LEFT JOIN c USING (session_id)
"""


def input_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Braking (> 20%) and full-throttle (> 90%) zones on the map, per racing lap."""
    return ops.input_zones(distinct_samples(spark, data_dir, ["position_x", "position_z", "brake", "acceleration"]))


INPUT_ZONES_SQL = f"""
WITH {clean_cte(columns=KEYS + ['position_x', 'position_z', 'brake', 'acceleration'])}
SELECT session_id, sample_idx, lap_number, position_x, position_z,
  coalesce(brake / 255e0 * 100 > 20, false) AS in_brake_zone,
  coalesce(acceleration / 255e0 * 100 > 90, false) AS in_throttle_zone
FROM r WHERE brake / 255e0 * 100 > 20 OR acceleration / 255e0 * 100 > 90
"""

_EVENT_COLS = ["position_x", "position_z", "brake", "acceleration", "acceleration_x", "distance_traveled"] + wheel_cols(
    "wheel_rotation_speed"
) + wheel_cols("tire_slip_angle") + wheel_cols("tire_combined_slip") + wheel_cols("tire_temp")


def spin_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every racing sample with wheel spin: lap distance, map position, spin index and section."""
    df = distinct_samples(spark, data_dir, _EVENT_COLS)
    df = fx.classify_section(fx.handling_indices(fx.lap_distance(df)))
    return ops.spin_positions(df)


SPIN_POSITIONS_SQL = f"""
WITH {clean_cte()}, {LAP_DISTANCE_CTE}
SELECT session_id, sample_idx, lap_number, round(lap_dist_pct, 1) AS dist_pct, round(position_x, 1) AS pos_x,
  round(position_z, 1) AS pos_z, round({SPIN}, 4) AS spin_index, {SECTION} AS track_section
FROM d WHERE {SPIN} > 0.05
"""


def safety_event_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map positions of wheel-spin and wheel-lock samples, labelled by kind."""
    df = fx.handling_indices(distinct_samples(spark, data_dir, _EVENT_COLS))
    return ops.safety_event_map(df)


SAFETY_EVENT_MAP_SQL = f"""
WITH {clean_cte()},
e AS (SELECT *, coalesce({SPIN} > 0.05, false) AS sp, {LOCK} = 1 AS lk FROM r)
SELECT session_id, sample_idx, lap_number, position_x, position_z,
  CASE WHEN sp AND NOT lk THEN 'spin' WHEN lk AND NOT sp THEN 'lock' ELSE 'both' END AS event
FROM e WHERE sp OR lk
"""


def sample_rows(spark: SparkSession, data_dir: str, n: int = 12000, seed: int = 42) -> DataFrame:
    """A repeatable random sample of racing rows for scatter charts such as the G-G diagram."""
    cols = ["acceleration_x", "acceleration_z", "speed", "current_engine_rpm", "gear", "acceleration", "brake"]
    rows = read_samples(spark, samples_path(data_dir)).select(*KEY, "lap_number", *cols)  # few columns: no need for the clean copy of all
    return ops.sample_rows(nan_as_null(racing_rows(rows)).dropDuplicates(KEY), n, seed)


def tire_temps_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four tire temperatures of each racing sample as one row per tire."""
    return ops.tire_temps_long(distinct_samples(spark, data_dir, wheel_cols("tire_temp")))


TIRE_TEMPS_LONG_SQL = f"""
WITH {clean_cte(columns=KEYS + wheel_cols('tire_temp'))}
{' UNION ALL '.join(f"SELECT session_id, sample_idx, '{t}' AS tire, lap_number, {c} AS temp_c FROM r" for t, c in ops.TIRE_CODES.items())}
"""


def tire_fuel_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tire temperatures and fuel level against race time, for trend charts."""
    return ops.tire_fuel_trace(distinct_samples(spark, data_dir, ["current_race_time", "fuel"] + wheel_cols("tire_temp")))


TIRE_FUEL_TRACE_SQL = f"""
WITH {clean_cte(columns=KEYS + ['current_race_time', 'fuel'] + wheel_cols('tire_temp'))}
SELECT session_id, sample_idx, current_race_time, {', '.join(wheel_cols('tire_temp'))}, fuel * 100 AS fuel_pct FROM r
"""
