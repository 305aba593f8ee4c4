"""Section, share, safety and tire jobs over distinct racing samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laptrace.functions.expressions import wheel_cols
from laptrace.operators import features as fx
from laptrace.operators import sections as ops
from laptrace.plans.sql_parts import ROW_FEATURES_CTE, clean_cte, guarded_corr
from laptrace.sources.samples import distinct_samples

_ROW_COLS = (
    ["speed", "acceleration", "brake", "steer", "acceleration_x", "acceleration_z", "power", "gear", "fuel"]
    + wheel_cols("tire_slip_angle")
    + wheel_cols("wheel_rotation_speed")
    + wheel_cols("tire_temp")
    + wheel_cols("tire_combined_slip")
)


def featured_samples(spark: SparkSession, data_dir: str, by_lap: bool = False) -> DataFrame:
    """Distinct racing samples with the row-level features (unused ones are pruned by the optimizer)."""
    return fx.sample_features(distinct_samples(spark, data_dir, _ROW_COLS, by_lap=by_lap))


_F = f"WITH {clean_cte()}, {ROW_FEATURES_CTE}"


def gear_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and percent of racing samples in each gear, per session."""
    return ops.value_shares(featured_samples(spark, data_dir), "gear").select("session_id", "gear", "samples", "pct")


GEAR_USAGE_SQL = f"""{_F}
SELECT session_id, gear, count(*) AS samples, count(*) * 100e0 / sum(count(*)) OVER (PARTITION BY session_id) AS pct
FROM f GROUP BY session_id, gear
"""


def section_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and percent of racing samples in each track section, per session."""
    return ops.value_shares(featured_samples(spark, data_dir), "track_section").select(
        "session_id", "track_section", "samples", "pct"
    )


SECTION_SHARES_SQL = f"""{_F}
SELECT session_id, track_section, count(*) AS samples,
  count(*) * 100e0 / sum(count(*)) OVER (PARTITION BY session_id) AS pct
FROM f GROUP BY session_id, track_section
"""


def speed_band_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent of racing samples above 150 km/h and below 80 km/h, per session."""
    return ops.speed_band_shares(featured_samples(spark, data_dir))


SPEED_BAND_SHARES_SQL = f"""{_F}
SELECT session_id, count(*) FILTER (WHERE speed_kmh > 150) * 100e0 / count(*) AS pct_above_150,
  count(*) FILTER (WHERE speed_kmh < 80) * 100e0 / count(*) AS pct_below_80
FROM f GROUP BY session_id
"""


def handling_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent of racing samples in oversteer and in understeer, per session."""
    return ops.handling_balance(featured_samples(spark, data_dir))


HANDLING_BALANCE_SQL = f"""{_F}
SELECT session_id, count(*) FILTER (WHERE understeer < 0) * 100e0 / count(*) AS pct_oversteer,
  count(*) FILTER (WHERE understeer > 0) * 100e0 / count(*) AS pct_understeer
FROM f GROUP BY session_id
"""


def driver_input_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent of racing samples at full throttle, braking, coasting and with pedal overlap."""
    return ops.driver_input_shares(featured_samples(spark, data_dir))


DRIVER_INPUT_SHARES_SQL = f"""{_F}
SELECT session_id,
  count(*) FILTER (WHERE throttle_pct > 95) * 100e0 / count(*) AS pct_full_throttle,
  count(*) FILTER (WHERE brake_pct > 5) * 100e0 / count(*) AS pct_braking,
  count(*) FILTER (WHERE throttle_pct < 5 AND brake_pct < 5) * 100e0 / count(*) AS pct_coasting,
  count(*) FILTER (WHERE throttle_pct > 5 AND brake_pct > 5) * 100e0 / count(*) AS pct_overlap
FROM f GROUP BY session_id
"""


def section_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session and section: samples, share, speeds, lateral g, pedals and slip."""
    return ops.section_stats(featured_samples(spark, data_dir))


SECTION_STATS_SQL = f"""{_F}
SELECT session_id, track_section, count(*) AS samples,
  round(count(*) * 100e0 / sum(count(*)) OVER (PARTITION BY session_id), 1) AS pct_total,
  round(avg(speed_kmh), 1) AS avg_speed_kmh, round(max(speed_kmh), 1) AS max_speed_kmh,
  round(avg(lat_g_abs), 3) AS avg_abs_lat_g, round(avg(throttle_pct), 1) AS avg_throttle_pct,
  round(avg(brake_pct), 1) AS avg_brake_pct, round(avg(slip), 5) AS avg_slip
FROM f GROUP BY session_id, track_section
"""


def section_by_lap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per lap and section: samples, share of the lap and mean speed."""
    return ops.section_by_lap(featured_samples(spark, data_dir))


SECTION_BY_LAP_SQL = f"""{_F}
SELECT session_id, lap_number, track_section, count(*) AS samples,
  round(count(*) * 100e0 / sum(count(*)) OVER (PARTITION BY session_id, lap_number), 1) AS pct_of_lap,
  round(avg(speed_kmh), 1) AS avg_speed_kmh
FROM f GROUP BY session_id, lap_number, track_section
"""


def oversteer_by_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where oversteer happens: count, share and severity per section."""
    return ops.oversteer_by_section(featured_samples(spark, data_dir))


OVERSTEER_BY_SECTION_SQL = f"""{_F}
SELECT session_id, track_section, count(*) AS oversteer_samples,
  round(count(*) * 100e0 / sum(count(*)) OVER (PARTITION BY session_id), 1) AS pct_of_all_oversteer,
  round(avg(understeer), 5) AS avg_understeer_idx, round(avg(speed_kmh), 1) AS avg_speed_at_event
FROM f WHERE understeer < -0.01 GROUP BY session_id, track_section
"""


def understeer_by_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per lap and section: mean and spread of understeer, mean slip and samples."""
    return ops.understeer_by_section(featured_samples(spark, data_dir))


UNDERSTEER_BY_SECTION_SQL = f"""{_F}
SELECT session_id, lap_number, track_section, round(avg(understeer), 5) AS avg_understeer,
  round(stddev_samp(understeer), 5) AS std_understeer, round(avg(slip), 5) AS avg_slip, count(*) AS samples
FROM f GROUP BY session_id, lap_number, track_section
"""


def understeer_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean understeer as a grid of session and section rows against laps 1 to 5."""
    return ops.understeer_pivot(featured_samples(spark, data_dir))


UNDERSTEER_PIVOT_SQL = f"""{_F},
u AS (SELECT session_id, lap_number, track_section, round(avg(understeer), 5) AS v FROM f
      GROUP BY session_id, lap_number, track_section)
SELECT session_id, track_section,
  {', '.join(f'max(v) FILTER (WHERE lap_number = {n}) AS lap_{n}' for n in range(1, 6))}
FROM u GROUP BY session_id, track_section
"""


def temp_slip_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per lap and section: mean tire temperature, mean slip and their correlation."""
    return ops.temp_slip_corr(featured_samples(spark, data_dir))


TEMP_SLIP_CORR_SQL = f"""{_F}
SELECT session_id, lap_number, track_section, round(avg(temp), 2) AS avg_tire_temp_c, round(avg(slip), 5) AS avg_slip,
  round({guarded_corr('temp', 'slip')}, 4) AS temp_slip_corr
FROM f GROUP BY session_id, lap_number, track_section
"""


def safety_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per lap: counts and percents of wheel-spin, wheel-lock and oversteer samples."""
    return ops.safety_events(featured_samples(spark, data_dir))


SAFETY_EVENTS_SQL = f"""{_F}
SELECT session_id, lap_number, count(*) FILTER (WHERE spin > 0.05) AS spin_events,
  count(*) FILTER (WHERE lock = 1) AS lock_events, count(*) FILTER (WHERE understeer < -0.01) AS oversteer_samples,
  round(count(*) FILTER (WHERE spin > 0.05) * 100e0 / count(*), 2) AS spin_pct,
  round(count(*) FILTER (WHERE lock = 1) * 100e0 / count(*), 2) AS lock_pct,
  round(count(*) FILTER (WHERE understeer < -0.01) * 100e0 / count(*), 2) AS oversteer_pct
FROM f GROUP BY session_id, lap_number
"""


def tire_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per lap: tire temperature start, peak, mean, rise and balance."""
    return ops.tire_summary(featured_samples(spark, data_dir))


_TIRE = """round(min(temp), 2) AS {p}start_c, round(max(temp), 2) AS {p}peak_c, round(avg(temp), 2) AS {p}avg_c,
  round(max(temp) - min(temp), 3) AS {p}rise_c"""

TIRE_SUMMARY_SQL = f"""{_F}
SELECT session_id, lap_number, {_TIRE.format(p='temp_')},
  round(avg(temp_fr), 4) AS front_rear_imbalance_c, round(avg(temp_lr), 4) AS left_right_imbalance_c
FROM f GROUP BY session_id, lap_number
"""


def tire_fuel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per lap: tire temperature figures with fuel used and mean slip."""
    return ops.tire_fuel_summary(featured_samples(spark, data_dir))


TIRE_FUEL_SUMMARY_SQL = f"""{_F}
SELECT session_id, lap_number, {_TIRE.format(p='tire_temp_')},
  round(avg(temp_fr), 4) AS fr_imbalance_c, round(avg(temp_lr), 4) AS lr_imbalance_c,
  round((max(fuel) - min(fuel)) * 100, 4) AS fuel_consumed_pct, round(avg(slip), 5) AS avg_slip
FROM f GROUP BY session_id, lap_number
"""
