"""The feature table and the lap table built from distinct racing samples.

``build_features`` chains every per-sample stage: units, lap distance, bins,
sections, corners, dynamics, tires, rolling windows and delta time.  Its input
comes from ``distinct_samples(by_lap=True)``: rows are ranked within their
lap by chunk offsets and cut into chunks with halo rows, so the ordered
stages never hold a whole lap in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laptrace.config import DEFAULT_CORNERS, DEFAULT_THRESHOLDS, CornerParams, Thresholds
from laptrace.functions.expressions import wheel_cols
from laptrace.operators import corners as corner_ops
from laptrace.operators import features as fx
from laptrace.operators.lapframes import lap_frames, primary
from laptrace.config import ROLLING_WINDOW

# The exported feature columns, in order, after the two keys.
FEATURE_COLUMNS = [
    "lap_number", "lap_dist_m", "lap_dist_pct", "current_lap_time", "current_race_time",
    "position_x", "position_y", "position_z", "throttle_norm", "brake_norm", "steer_norm", "gear",
    "speed_kmh", "speed_delta_kmh_s", "current_engine_rpm", "power_kw", "torque", "boost", "g_lateral", "g_longitudinal",
    "tire_temp_avg", "tire_temp_fr_delta", "tire_temp_lr_delta", "tire_temp_deg_proxy",
    "combined_slip_avg", "understeer_index", "wheel_spin_index", "wheel_lock_flag",
    "normalized_suspension_travel_front_left", "normalized_suspension_travel_front_right",
    "normalized_suspension_travel_rear_left", "normalized_suspension_travel_rear_right",
    "track_section", "corner_id", "roll_speed_mean", "roll_speed_std", "roll_throttle_mean",
    "roll_brake_max", "roll_lat_g_max", "roll_slip_mean", "delta_time_s", "fuel",
]

RAW_FEATURE_INPUTS = (
    [
        "ts", "since_last_ns", "current_lap_time", "current_race_time", "distance_traveled",
        "position_x", "position_y", "position_z", "speed", "acceleration", "brake", "steer", "gear",
        "current_engine_rpm", "power", "torque", "boost", "acceleration_x", "acceleration_z", "fuel",
    ]
    + wheel_cols("wheel_rotation_speed")
    + wheel_cols("tire_slip_angle")
    + wheel_cols("tire_combined_slip")
    + wheel_cols("tire_temp")
    + wheel_cols("normalized_suspension_travel")
)


def build_features(
    samples: DataFrame,
    t: Thresholds = DEFAULT_THRESHOLDS,
    corners: CornerParams = DEFAULT_CORNERS,
    keep_bins: bool = False,
    with_corners: bool = True,
) -> DataFrame:
    """Per-sample feature table: the two keys and ``FEATURE_COLUMNS`` (plus ``lap_bin_200`` if asked).

    Without corners the apex scan is skipped and ``corner_id`` left out.
    """
    framed = lap_frames(samples, before=max(ROLLING_WINDOW - 1, corners.half_width), after=corners.half_width)
    df = fx.sample_features(framed, t)
    df = fx.lap_distance(df)
    df = fx.speed_delta(df, t.speed_delta_limit)
    df = fx.tire_degradation(df)
    df = fx.rolling_features(df)
    # Delta time joins lap and bin aggregates back onto the rows; doing it
    # before the corner labels keeps the apex scan to one pass.
    df = fx.delta_time(df)
    if with_corners:
        df = corner_ops.label_corner_windows(df, corner_ops.detect_corners(samples, corners), corners)
    df = primary(df)
    cols = ["session_id", "sample_idx", *[c for c in FEATURE_COLUMNS if with_corners or c != "corner_id"]] + (["lap_bin_200"] if keep_bins else [])
    return df.select(*cols)


def lap_summary_from_samples(samples: DataFrame, t: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """``lap_summary`` straight from distinct samples.

    The lap statistics need only row-level features and the lap's start
    distance, so the windowed features, corner scan and delta time of the
    full feature table are skipped.
    """
    return lap_summary(fx.lap_distance(fx.sample_features(samples, t)), t)


def lap_summary(features: DataFrame, t: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """One row per lap with 29 lap statistics (and ``session_id``) from the feature table."""
    n = F.count(F.lit(1))
    thr, brk = F.col("throttle_norm"), F.col("brake_norm")
    temp_order = F.when(F.col("tire_temp_avg").isNotNull(), F.col("sample_idx"))
    fuel_order = F.when(F.col("fuel").isNotNull(), F.col("sample_idx"))
    agg = features.groupBy("session_id", "lap_number").agg(
        F.max("current_lap_time").alias("lap_time_s"),
        F.avg("speed_kmh").alias("speed_avg_kmh"),
        F.max("speed_kmh").alias("speed_max_kmh"),
        F.min("speed_kmh").alias("speed_min_kmh"),
        F.stddev_samp("speed_kmh").alias("speed_std_kmh"),
        F.max("lap_dist_m").alias("total_dist_m"),
        F.avg(thr).alias("throttle_mean"),
        (F.count_if(thr > t.full_throttle) * 100.0 / n).alias("pct_full_throttle"),
        (F.count_if(brk > t.braking) * 100.0 / n).alias("pct_braking"),
        (F.count_if((thr < t.coasting) & (brk < t.coasting)) * 100.0 / n).alias("pct_coasting"),
        (F.count_if((thr > t.coasting) & (brk > t.coasting)) * 100.0 / n).alias("pct_throttle_brake_overlap"),
        F.max(F.abs("g_lateral")).alias("max_lat_g"),
        F.avg(F.abs("g_lateral")).alias("avg_lat_g"),
        F.max("g_longitudinal").alias("max_long_g_accel"),
        F.min("g_longitudinal").alias("max_long_g_brake"),
        F.avg("tire_temp_avg").alias("tire_temp_avg_c"),
        F.max("tire_temp_avg").alias("tire_temp_max_c"),
        (F.max_by("tire_temp_avg", temp_order) - F.min_by("tire_temp_avg", temp_order)).alias("tire_temp_delta_c"),
        F.avg("combined_slip_avg").alias("combined_slip_avg"),
        F.max("combined_slip_avg").alias("combined_slip_max"),
        F.avg("understeer_index").alias("understeer_mean"),
        (F.avg("wheel_lock_flag") * 100).alias("wheel_lock_pct"),
        F.min_by("fuel", fuel_order).alias("fuel_start"),
        F.max_by("fuel", fuel_order).alias("fuel_end"),
        F.avg("current_engine_rpm").alias("rpm_avg"),
        F.max("current_engine_rpm").alias("rpm_max"),
        F.avg(F.when(F.col("power_kw") > 0, F.col("power_kw"))).alias("power_kw_avg"),
    )
    return agg.withColumn("fuel_consumed_pct", (F.col("fuel_start") - F.col("fuel_end")) * 100)
