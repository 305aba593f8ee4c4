"""Data behind map, scatter and trend charts: one row per sample, no drawing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laptrace.config import DEFAULT_THRESHOLDS, GRAVITY, MS_TO_KMH, PEDAL_MAX, Thresholds
from laptrace.functions.expressions import rounded, row_mean, wheel_cols
from laptrace.operators.quantiles import exact_quantiles


def cap(value: Column, limit: Column) -> Column:
    """``value`` limited to ``limit`` from above; null stays null."""
    return F.when(value > limit, limit).otherwise(value)


def track_map(df: DataFrame, slip_q: float = 0.99, yaw_q: float = 0.98) -> DataFrame:
    """Map points with speed, slip and yaw rate (capped at session percentiles) and suspension travel."""
    pts = df.select(
        "session_id",
        "sample_idx",
        "lap_number",
        "position_x",
        "position_z",
        (F.col("speed") * MS_TO_KMH).alias("speed_kmh"),
        row_mean(wheel_cols("tire_combined_slip")).alias("slip"),
        F.abs("angular_velocity_z").alias("yaw"),
        row_mean(wheel_cols("normalized_suspension_travel")).alias("susp"),
    )

    def limit(signal: str, q: float) -> DataFrame:
        caps = exact_quantiles(pts, ["session_id"], [q], signal)
        return caps.select("session_id", F.col("quantiles")[0].alias(f"_{signal}_cap"))

    return pts.join(limit("slip", slip_q), "session_id", "left").join(limit("yaw", yaw_q), "session_id", "left").select(
        "session_id",
        "sample_idx",
        "lap_number",
        "position_x",
        "position_z",
        "speed_kmh",
        cap(F.col("slip"), F.col("_slip_cap")).alias("slip"),
        cap(F.col("yaw"), F.col("_yaw_cap")).alias("yaw"),
        "susp",
    )


def input_zones(df: DataFrame, brake_pct: float = 20.0, throttle_pct: float = 90.0) -> DataFrame:
    """Samples in a braking zone or a full-throttle zone; a sample can be in both."""
    b = F.col("brake") / PEDAL_MAX * 100 > brake_pct
    t = F.col("acceleration") / PEDAL_MAX * 100 > throttle_pct
    return df.filter(b | t).select(
        "session_id",
        "sample_idx",
        "lap_number",
        "position_x",
        "position_z",
        F.coalesce(b, F.lit(False)).alias("in_brake_zone"),
        F.coalesce(t, F.lit(False)).alias("in_throttle_zone"),
    )


def spin_positions(df: DataFrame, t: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Samples with wheel spin: lap distance, rounded map position, spin index and section."""
    return df.filter(F.col("wheel_spin_index") > t.spin_event).select(
        "session_id",
        "sample_idx",
        "lap_number",
        rounded("lap_dist_pct", 1).alias("dist_pct"),
        rounded("position_x", 1).alias("pos_x"),
        rounded("position_z", 1).alias("pos_z"),
        rounded("wheel_spin_index", 4).alias("spin_index"),
        "track_section",
    )


def safety_event_map(df: DataFrame, t: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Map positions of wheel-spin and wheel-lock samples, labelled spin, lock or both."""
    spin = F.coalesce(F.col("wheel_spin_index") > t.spin_event, F.lit(False))
    lock = F.col("wheel_lock_flag") == 1
    event = F.when(spin & ~lock, "spin").when(lock & ~spin, "lock").otherwise("both")
    return df.filter(spin | lock).select(
        "session_id", "sample_idx", "lap_number", "position_x", "position_z", event.alias("event")
    )


def sample_rows(df: DataFrame, n: int = 12000, seed: int = 42) -> DataFrame:
    """Exactly ``min(n, rows)`` distinct rows, the same for the same seed and data.

    Rows are ranked by a seeded hash of their key and the first ``n`` kept;
    Spark plans this as a per-partition top-n followed by one merge, so at
    most ``n`` rows per task move.
    """
    h = F.xxhash64(F.lit(seed), "session_id", "sample_idx")
    return (
        df.orderBy(h, "session_id", "sample_idx")
        .limit(n)
        .select(
            "session_id",
            "sample_idx",
            (F.col("acceleration_x") / GRAVITY).alias("lat_g"),
            (F.col("acceleration_z") / GRAVITY).alias("long_g"),
            (F.col("speed") * MS_TO_KMH).alias("speed_kmh"),
            "current_engine_rpm",
            "gear",
            (F.col("acceleration") / PEDAL_MAX * 100).alias("throttle_pct"),
            (F.col("brake") / PEDAL_MAX * 100).alias("brake_pct"),
        )
    )


TIRE_CODES = {"FL": "tire_temp_front_left", "FR": "tire_temp_front_right", "RL": "tire_temp_rear_left", "RR": "tire_temp_rear_right"}


def tire_temps_long(df: DataFrame) -> DataFrame:
    """One row per sample and tire (FL, FR, RL, RR) with its temperature; nulls kept."""
    wide = df.select("session_id", "sample_idx", "lap_number", *[F.col(c).alias(t) for t, c in TIRE_CODES.items()])
    return wide.unpivot(["session_id", "sample_idx", "lap_number"], list(TIRE_CODES), "tire", "temp_c").select(
        "session_id", "sample_idx", "tire", "lap_number", "temp_c"
    )


def tire_fuel_trace(df: DataFrame) -> DataFrame:
    """Tire temperatures and fuel level (percent) against race time."""
    return df.select(
        "session_id",
        "sample_idx",
        "current_race_time",
        *wheel_cols("tire_temp"),
        (F.col("fuel") * 100).alias("fuel_pct"),
    )
