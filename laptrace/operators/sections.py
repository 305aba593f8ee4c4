"""Section, tire, safety and share reports over row-level features.

All are grouped aggregates with partial aggregation before the shuffle;
shares divide by all rows of the group (null values included), and each
percent denominator is a window over the already aggregated table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laptrace.config import DEFAULT_THRESHOLDS, Thresholds
from laptrace.functions.expressions import guarded_corr, rounded

LAP_KEYS = ["session_id", "lap_number"]


def _share(count_col: str, by: list[str]) -> F.Column:
    return F.col(count_col) * 100.0 / F.sum(count_col).over(Window.partitionBy(*by))


def value_shares(df: DataFrame, col: str, by: list[str] | None = None) -> DataFrame:
    """Count and percent of rows per value of ``col`` within each ``by`` group (null is a value)."""
    by = by or ["session_id"]
    return (
        df.groupBy(*by, col)
        .agg(F.count(F.lit(1)).alias("samples"))
        .withColumn("pct", _share("samples", by))
    )


def rate(cond: F.Column) -> F.Column:
    """Percent of the group's rows where ``cond`` holds; null counts as false."""
    return F.count_if(cond) * 100.0 / F.count(F.lit(1))


def speed_band_shares(df: DataFrame, high: float = 150.0, low: float = 80.0) -> DataFrame:
    return df.groupBy("session_id").agg(
        rate(F.col("speed_kmh") > high).alias("pct_above_150"),
        rate(F.col("speed_kmh") < low).alias("pct_below_80"),
    )


def handling_balance(df: DataFrame) -> DataFrame:
    return df.groupBy("session_id").agg(
        rate(F.col("understeer_index") < 0).alias("pct_oversteer"),
        rate(F.col("understeer_index") > 0).alias("pct_understeer"),
    )


def driver_input_shares(df: DataFrame) -> DataFrame:
    thr, brk = F.col("throttle_pct"), F.col("brake_pct")
    return df.groupBy("session_id").agg(
        rate(thr > 95).alias("pct_full_throttle"),
        rate(brk > 5).alias("pct_braking"),
        rate((thr < 5) & (brk < 5)).alias("pct_coasting"),
        rate((thr > 5) & (brk > 5)).alias("pct_overlap"),
    )


def section_stats(df: DataFrame) -> DataFrame:
    by = ["session_id", "track_section"]
    agg = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("samples"),
        F.avg("speed_kmh").alias("av"),
        F.max("speed_kmh").alias("mx"),
        F.avg("lat_g_abs").alias("lg"),
        F.avg("throttle_pct").alias("thr"),
        F.avg("brake_pct").alias("brk"),
        F.avg("combined_slip_avg").alias("slip"),
    )
    return agg.select(
        *by,
        "samples",
        rounded(_share("samples", ["session_id"]), 1).alias("pct_total"),
        rounded("av", 1).alias("avg_speed_kmh"),
        rounded("mx", 1).alias("max_speed_kmh"),
        rounded("lg", 3).alias("avg_abs_lat_g"),
        rounded("thr", 1).alias("avg_throttle_pct"),
        rounded("brk", 1).alias("avg_brake_pct"),
        rounded("slip", 5).alias("avg_slip"),
    )


def section_by_lap(df: DataFrame) -> DataFrame:
    by = LAP_KEYS + ["track_section"]
    agg = df.groupBy(*by).agg(F.count(F.lit(1)).alias("samples"), F.avg("speed_kmh").alias("av"))
    return agg.select(
        *by,
        "samples",
        rounded(_share("samples", LAP_KEYS), 1).alias("pct_of_lap"),
        rounded("av", 1).alias("avg_speed_kmh"),
    )


def oversteer_by_section(df: DataFrame, t: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    by = ["session_id", "track_section"]
    agg = (
        df.filter(F.col("understeer_index") < t.oversteer_event)
        .groupBy(*by)
        .agg(
            F.count(F.lit(1)).alias("oversteer_samples"),
            F.avg("understeer_index").alias("u"),
            F.avg("speed_kmh").alias("v"),
        )
    )
    return agg.select(
        *by,
        "oversteer_samples",
        rounded(_share("oversteer_samples", ["session_id"]), 1).alias("pct_of_all_oversteer"),
        rounded("u", 5).alias("avg_understeer_idx"),
        rounded("v", 1).alias("avg_speed_at_event"),
    )


def understeer_by_section(df: DataFrame) -> DataFrame:
    by = LAP_KEYS + ["track_section"]
    return df.groupBy(*by).agg(
        rounded(F.avg("understeer_index"), 5).alias("avg_understeer"),
        rounded(F.stddev_samp("understeer_index"), 5).alias("std_understeer"),
        rounded(F.avg("combined_slip_avg"), 5).alias("avg_slip"),
        F.count(F.lit(1)).alias("samples"),
    )


def understeer_pivot(df: DataFrame, laps: tuple[int, ...] = (1, 2, 3, 4, 5)) -> DataFrame:
    """``avg_understeer`` as one row per session and section and one column per lap.

    The lap values are listed, so Spark needs no extra job to find them.
    """
    agg = understeer_by_section(df)
    wide = agg.groupBy("session_id", "track_section").pivot("lap_number", list(laps)).agg(F.first("avg_understeer"))
    return wide.select("session_id", "track_section", *[F.col(str(n)).alias(f"lap_{n}") for n in laps])


def temp_slip_corr(df: DataFrame) -> DataFrame:
    by = LAP_KEYS + ["track_section"]
    return df.groupBy(*by).agg(
        rounded(F.avg("tire_temp_avg"), 2).alias("avg_tire_temp_c"),
        rounded(F.avg("combined_slip_avg"), 5).alias("avg_slip"),
        rounded(guarded_corr("tire_temp_avg", "combined_slip_avg"), 4).alias("temp_slip_corr"),
    )


def safety_events(df: DataFrame, t: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Per lap: rows with wheel spin, wheel lock and oversteer; rows are counted, not episodes."""
    agg = df.groupBy(*LAP_KEYS).agg(
        F.count_if(F.col("wheel_spin_index") > t.spin_event).alias("spin_events"),
        F.count_if(F.col("wheel_lock_flag") == 1).alias("lock_events"),
        F.count_if(F.col("understeer_index") < t.oversteer_event).alias("oversteer_samples"),
        F.count(F.lit(1)).alias("n"),
    )
    return agg.select(
        *LAP_KEYS,
        "spin_events",
        "lock_events",
        "oversteer_samples",
        rounded(F.col("spin_events") * 100.0 / F.col("n"), 2).alias("spin_pct"),
        rounded(F.col("lock_events") * 100.0 / F.col("n"), 2).alias("lock_pct"),
        rounded(F.col("oversteer_samples") * 100.0 / F.col("n"), 2).alias("oversteer_pct"),
    )


def _tire_aggs() -> list[F.Column]:
    return [
        F.min("tire_temp_avg").alias("lo"),
        F.max("tire_temp_avg").alias("hi"),
        F.avg("tire_temp_avg").alias("av"),
        F.avg("tire_temp_fr_delta").alias("fr"),
        F.avg("tire_temp_lr_delta").alias("lr"),
    ]


def tire_summary(df: DataFrame) -> DataFrame:
    agg = df.groupBy(*LAP_KEYS).agg(*_tire_aggs())
    return agg.select(
        *LAP_KEYS,
        rounded("lo", 2).alias("temp_start_c"),
        rounded("hi", 2).alias("temp_peak_c"),
        rounded("av", 2).alias("temp_avg_c"),
        rounded(F.col("hi") - F.col("lo"), 3).alias("temp_rise_c"),
        rounded("fr", 4).alias("front_rear_imbalance_c"),
        rounded("lr", 4).alias("left_right_imbalance_c"),
    )


def tire_fuel_summary(df: DataFrame) -> DataFrame:
    agg = df.groupBy(*LAP_KEYS).agg(
        *_tire_aggs(),
        ((F.max("fuel") - F.min("fuel")) * 100).alias("fuel"),
        F.avg("combined_slip_avg").alias("slip"),
    )
    return agg.select(
        *LAP_KEYS,
        rounded("lo", 2).alias("tire_temp_start_c"),
        rounded("hi", 2).alias("tire_temp_peak_c"),
        rounded("av", 2).alias("tire_temp_avg_c"),
        rounded(F.col("hi") - F.col("lo"), 3).alias("tire_temp_rise_c"),
        rounded("fr", 4).alias("fr_imbalance_c"),
        rounded("lr", 4).alias("lr_imbalance_c"),
        rounded("fuel", 4).alias("fuel_consumed_pct"),
        rounded("slip", 5).alias("avg_slip"),
    )
