"""Lap-level reports: times, ranking, fuel, running totals and radar metrics.

Inputs are distinct racing samples.  Lap aggregates are ``groupBy`` with
partial aggregation before the shuffle, so a lap with many rows costs one
small partial row per input partition; session-level ranks then run over the
tiny per-lap table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laptrace.config import DEFAULT_THRESHOLDS, GRAVITY, MS_TO_KMH, PEDAL_MAX, Thresholds
from laptrace.functions.expressions import format_lap_time, guarded_corr, rounded, row_mean, wheel_cols

LAP_KEYS = ["session_id", "lap_number"]


def _session(order=None):
    w = Window.partitionBy("session_id")
    return w.orderBy(*order) if order else w


def lap_sample_counts(df: DataFrame) -> DataFrame:
    """Samples and summed duration per lap, including the out-lap 0."""
    return (
        df.filter(F.col("lap_number").isNotNull())
        .groupBy(*LAP_KEYS)
        .agg(
            F.count(F.lit(1)).alias("samples"),
            (F.coalesce(F.sum("since_last_ns"), F.lit(0)) / 1e9).alias("duration_s"),
        )
    )


def lap_time_table(df: DataFrame) -> DataFrame:
    """``lap_time_s`` = the lap clock's maximum, per lap."""
    return df.groupBy(*LAP_KEYS).agg(F.max("current_lap_time").alias("lap_time_s"))


def fastest_lap(laps: DataFrame) -> DataFrame:
    """Per session the lap with the smallest time, the lowest lap number on ties."""
    return (
        laps.filter(F.col("lap_time_s").isNotNull())
        .groupBy("session_id")
        .agg(
            F.min_by("lap_number", F.struct("lap_time_s", "lap_number")).alias("best_lap_number"),
            F.min("lap_time_s").alias("best_lap_time_s"),
        )
    )


def lap_times(df: DataFrame) -> DataFrame:
    """Lap time, its ``m:ss.mmm`` text, and a flag on each session's first fastest lap."""
    laps = lap_time_table(df)
    best = fastest_lap(laps).select("session_id", "best_lap_number")
    return laps.join(best, "session_id", "left").select(
        *LAP_KEYS,
        "lap_time_s",
        format_lap_time("lap_time_s").alias("lap_time_text"),
        F.coalesce(F.col("lap_number") == F.col("best_lap_number"), F.lit(False)).alias("is_fastest"),
    )


def _first_last_fuel(df: DataFrame, keys: list[str]) -> DataFrame:
    order = F.when(F.col("fuel").isNotNull(), F.col("sample_idx"))
    return df.groupBy(*keys).agg(
        F.min_by("fuel", order).alias("_fuel_first"),
        F.max_by("fuel", order).alias("_fuel_last"),
        F.min_by("current_race_time", F.col("sample_idx")).alias("_start_race_time"),
        F.countDistinct("lap_number").alias("_laps"),
    )


def fuel_per_lap(df: DataFrame) -> DataFrame:
    """Fuel used in each lap (first minus last non-null level, percent of tank) and the lap's start time."""
    return _first_last_fuel(df, LAP_KEYS).select(
        *LAP_KEYS,
        ((F.col("_fuel_first") - F.col("_fuel_last")) * 100).alias("fuel_used_pct"),
        F.col("_start_race_time").alias("lap_start_race_time_s"),
    )


def fuel_total(df: DataFrame) -> DataFrame:
    """Fuel used over a session's racing rows and its mean per lap."""
    used = (F.col("_fuel_first") - F.col("_fuel_last")) * 100
    return _first_last_fuel(df, ["session_id"]).select(
        "session_id",
        used.alias("fuel_used_pct"),
        F.col("_laps").cast("long").alias("laps"),
        (used / F.col("_laps")).alias("fuel_per_lap_pct"),
    )


def lap_stats(df: DataFrame, t: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Per lap: time, speed statistics, throttle and braking shares and fuel used, rounded."""
    v = F.col("speed") * MS_TO_KMH
    n = F.count(F.lit(1))
    laps = df.groupBy(*LAP_KEYS).agg(
        F.max("current_lap_time").alias("t"),
        F.avg(v).alias("avg_v"),
        F.max(v).alias("max_v"),
        F.min(v).alias("min_v"),
        F.avg(F.col("acceleration") / PEDAL_MAX * 100).alias("thr"),
        (F.count_if(F.col("acceleration") / PEDAL_MAX > t.full_throttle) * 100.0 / n).alias("full"),
        (F.count_if(F.col("brake") / PEDAL_MAX > t.braking) * 100.0 / n).alias("brk"),
        ((F.max("fuel") - F.min("fuel")) * 100).alias("fuel"),
    )
    best = F.min("t").over(_session())
    return laps.select(
        *LAP_KEYS,
        rounded("t", 3).alias("lap_time_s"),
        rounded("avg_v", 1).alias("avg_speed_kmh"),
        rounded("max_v", 1).alias("max_speed_kmh"),
        rounded("min_v", 1).alias("min_speed_kmh"),
        rounded("thr", 1).alias("avg_throttle_pct"),
        rounded("full", 1).alias("pct_full_throttle"),
        rounded("brk", 1).alias("pct_braking"),
        rounded("fuel", 4).alias("fuel_consumed_pct"),
        F.coalesce(F.col("t") == best, F.lit(False)).alias("best_lap"),
    )


def lap_ranking(df: DataFrame) -> DataFrame:
    """Rank laps in each session by time, with gaps to the best and to the session mean."""
    laps = df.groupBy(*LAP_KEYS).agg(
        F.max("current_lap_time").alias("t"),
        F.avg(F.col("speed") * MS_TO_KMH).alias("v"),
        ((F.max("fuel") - F.min("fuel")) * 100).alias("fuel"),
    )
    has_t = F.col("t").isNotNull()
    rank = F.rank().over(_session([F.col("t").asc_nulls_last()]))
    return laps.select(
        *LAP_KEYS,
        rounded("t", 3).alias("lap_time_s"),
        F.when(has_t, rank).cast("int").alias("rank"),
        rounded(F.col("t") - F.min("t").over(_session()), 3).alias("gap_to_best_s"),
        rounded("v", 1).alias("avg_speed_kmh"),
        rounded("fuel", 4).alias("fuel_used_pct"),
        rounded(F.avg("t").over(_session()) - F.col("t"), 3).alias("vs_avg_s"),
    )


def running_lap_totals(df: DataFrame) -> DataFrame:
    """Cumulative fuel, running best time and gap, and a centred three-lap moving average."""
    laps = df.groupBy(*LAP_KEYS).agg(
        F.max("current_lap_time").alias("t"),
        ((F.max("fuel") - F.min("fuel")) * 100).alias("fuel"),
    )
    upto = _session(["lap_number"]).rowsBetween(Window.unboundedPreceding, 0)
    around = _session(["lap_number"]).rowsBetween(-1, 1)
    running_best = F.min("t").over(upto)
    return laps.select(
        *LAP_KEYS,
        rounded("t", 3).alias("lap_time_s"),
        rounded("fuel", 4).alias("fuel_used_pct"),
        rounded(F.sum("fuel").over(upto), 4).alias("cumulative_fuel_pct"),
        rounded(running_best, 3).alias("running_best_s"),
        rounded(F.col("t") - running_best, 3).alias("gap_to_running_best_s"),
        rounded(F.avg("t").over(around), 3).alias("moving_avg_3laps_s"),
    )


def lap_radar_metrics(df: DataFrame, t: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Six lap metrics, unscaled: speed, full-throttle share, peak lateral g, tire temp, slip, rpm."""
    return df.groupBy(*LAP_KEYS).agg(
        F.avg(F.col("speed") * MS_TO_KMH).alias("speed_avg_kmh"),
        (F.count_if(F.col("acceleration") / PEDAL_MAX > t.full_throttle) * 100.0 / F.count(F.lit(1))).alias(
            "pct_full_throttle"
        ),
        F.max(F.abs(F.col("acceleration_x")) / GRAVITY).alias("max_lat_g"),
        F.avg(row_mean(wheel_cols("tire_temp"))).alias("tire_temp_avg_c"),
        F.avg(row_mean(wheel_cols("tire_combined_slip"))).alias("combined_slip_avg"),
        F.avg("current_engine_rpm").alias("rpm_avg"),
    )


def minmax_normalize(df: DataFrame, cols: list[str], by: list[str], eps: float = 1e-9) -> DataFrame:
    """``(x - min) / (max - min + eps)`` within each ``by`` group; null stays null."""
    w = Window.partitionBy(*by)
    return df.withColumns({c: (F.col(c) - F.min(c).over(w)) / (F.max(c).over(w) - F.min(c).over(w) + eps) for c in cols})


RADAR_METRICS = ["speed_avg_kmh", "pct_full_throttle", "max_lat_g", "tire_temp_avg_c", "combined_slip_avg", "rpm_avg"]


def lap_radar(df: DataFrame) -> DataFrame:
    """Radar chart data: the six lap metrics scaled to 0..1 within each session."""
    return minmax_normalize(lap_radar_metrics(df), RADAR_METRICS, ["session_id"]).select(*LAP_KEYS, *RADAR_METRICS)


def stint_degradation(df: DataFrame) -> DataFrame:
    """Per session: how lap time, tire temperature and fuel drift from lap to lap.

    A first partially aggregated pass gives each lap's time (largest lap
    clock), mean tire temperature (rows averaged over their present wheels)
    and fuel used; a second, per session, fits least-squares slopes against
    lap number with ``regr_slope``.  Lap time rising while the tires heat up
    points at tire wear; lap time falling at a steady fuel burn points at a
    lighter car.  A slope needs two laps with values and distinct lap
    numbers, else it is null.  A partial final lap counts like any other.
    Only one row per lap crosses the second shuffle.
    """
    order = F.when(F.col("fuel").isNotNull(), F.col("sample_idx"))
    laps = df.groupBy(*LAP_KEYS).agg(
        F.max("current_lap_time").alias("lap_time_s"),
        F.avg(row_mean(wheel_cols("tire_temp"))).alias("tire_temp_c"),
        ((F.min_by("fuel", order) - F.max_by("fuel", order)) * 100).alias("fuel_used_pct"),
    )
    n = F.col("lap_number").cast("double")
    t = F.col("lap_time_s")
    return laps.groupBy("session_id").agg(
        F.count(t).alias("timed_laps"),
        F.min(t).alias("best_lap_time_s"),
        F.max_by(t, F.when(t.isNotNull(), F.col("lap_number"))).alias("last_lap_time_s"),
        F.regr_slope(t, n).alias("lap_time_slope_s"),
        F.regr_slope(F.col("tire_temp_c"), n).alias("tire_temp_slope_c"),
        F.avg("fuel_used_pct").alias("fuel_per_lap_pct"),
        guarded_corr("lap_time_s", "tire_temp_c").alias("time_temp_corr"),
    )
