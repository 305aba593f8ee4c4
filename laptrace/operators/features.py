"""Per-sample features: units, handling indices, tire balance and per-lap windows.

Row-level features are plain column expressions.  Ordered lap features (lag,
rolling frames) use ``chunk_window``: on frames prepared by
``lapframes.lap_frames`` a long lap is split into chunks with halo rows, so
no single task holds a whole lap; whole-lap values (first distance, lap
maxima) are lap aggregates joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from laptrace.config import (
    DEFAULT_THRESHOLDS,
    DISTANCE_BINS,
    GRAVITY,
    MS_TO_KMH,
    PEDAL_MAX,
    ROLLING_WINDOW,
    STEER_MAX,
    Thresholds,
)
from laptrace.operators.lapframes import chunk_window, is_chunked, with_lap_values
from laptrace.functions.expressions import (
    clip,
    row_mean,
    safe_divide,
    section_rule,
    wheel_cols,
)

LAP_KEYS = ["session_id", "lap_number"]


def lap_window(order: str | Column = "sample_idx") -> WindowSpec:
    """Rows of one lap in sample order."""
    return Window.partitionBy(*LAP_KEYS).orderBy(order)


# ---------------------------------------------------------------- row level


def display_units(df: DataFrame) -> DataFrame:
    """Pedals in percent, speed in km/h and power in kW."""
    return df.withColumns(
        {
            "throttle_pct": F.col("acceleration") / PEDAL_MAX * 100,
            "brake_pct": F.col("brake") / PEDAL_MAX * 100,
            "speed_kmh": F.col("speed") * MS_TO_KMH,
            "power_kw": F.col("power") / 1000,
        }
    )


def normalize_signals(df: DataFrame) -> DataFrame:
    """Pedals and steering scaled to 0..1 and -1..1, accelerations in g; no clipping."""
    return df.withColumns(
        {
            "throttle_norm": F.col("acceleration") / PEDAL_MAX,
            "brake_norm": F.col("brake") / PEDAL_MAX,
            "steer_norm": F.col("steer") / STEER_MAX,
            "g_lateral": F.col("acceleration_x") / GRAVITY,
            "g_longitudinal": F.col("acceleration_z") / GRAVITY,
            "speed_kmh": F.col("speed") * MS_TO_KMH,
            "power_kw": F.col("power") / 1000,
        }
    )


def classify_section(df: DataFrame, t: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """``track_section`` by pedal and lateral-g thresholds (BRAKING, CORNER, ACCELERATION, STRAIGHT)."""
    return df.withColumn(
        "track_section",
        section_rule(
            F.col("brake") / PEDAL_MAX,
            F.abs(F.col("acceleration_x")) / GRAVITY,
            F.col("acceleration") / PEDAL_MAX,
            t,
        ),
    )


def understeer_expr() -> Column:
    """Mean absolute front slip angle minus mean absolute rear slip angle."""
    front = row_mean([F.abs(F.col(c)) for c in wheel_cols("tire_slip_angle", ("front_left", "front_right"))])
    rear = row_mean([F.abs(F.col(c)) for c in wheel_cols("tire_slip_angle", ("rear_left", "rear_right"))])
    return front - rear


def wheel_spin_expr() -> Column:
    """Rear wheel speed relative to the front; null when the front mean is 0 or null."""
    front = row_mean(wheel_cols("wheel_rotation_speed", ("front_left", "front_right")))
    rear = row_mean(wheel_cols("wheel_rotation_speed", ("rear_left", "rear_right")))
    return safe_divide(rear - front, front)


def lock_expr(spin: Column, t: Thresholds = DEFAULT_THRESHOLDS) -> Column:
    """1 when braking hard while the wheels turn slower than the car, else 0 (also for nulls)."""
    cond = (F.col("brake") / PEDAL_MAX > t.lock_brake) & (spin < t.lock_spin)
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def handling_indices(df: DataFrame, t: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """``understeer_index``, ``wheel_spin_index``, ``wheel_lock_flag`` and ``combined_slip_avg``."""
    df = df.withColumns(
        {
            "understeer_index": understeer_expr(),
            "wheel_spin_index": wheel_spin_expr(),
            "combined_slip_avg": row_mean(wheel_cols("tire_combined_slip")),
        }
    )
    return df.withColumn("wheel_lock_flag", lock_expr(F.col("wheel_spin_index"), t))


def tire_temp_features(df: DataFrame) -> DataFrame:
    """Mean tire temperature and its front-rear and left-right balance."""
    def t(w: str) -> Column:
        return F.col(f"tire_temp_{w}")

    return df.withColumns(
        {
            "tire_temp_avg": row_mean(wheel_cols("tire_temp")),
            "tire_temp_fr_delta": row_mean([t("front_left"), t("front_right")])
            - row_mean([t("rear_left"), t("rear_right")]),
            "tire_temp_lr_delta": row_mean([t("front_left"), t("rear_left")])
            - row_mean([t("front_right"), t("rear_right")]),
        }
    )


def suspension_mean(df: DataFrame) -> DataFrame:
    return df.withColumn("suspension_avg", row_mean(wheel_cols("normalized_suspension_travel")))


# ---------------------------------------------------------------- lap level


def lap_position(df: DataFrame) -> DataFrame:
    """``pos``: 0-based position of the row among its lap's rows (kept if already present)."""
    if "pos" in df.columns:
        return df
    return df.withColumn("pos", F.row_number().over(lap_window()) - 1)


def _first_row(df: DataFrame) -> Column:
    return F.col("pos") == 0 if "pos" in df.columns else F.row_number().over(chunk_window(df)) == 1


def lap_distance(df: DataFrame) -> DataFrame:
    """Distance into the lap in metres and as a clipped percent of the lap's covered distance.

    The lap's first non-null distance and its largest distance are a lap
    aggregate joined back, so no window spans a whole lap.
    """
    present = F.when(F.col("distance_traveled").isNotNull(), F.col("sample_idx"))
    df = with_lap_values(
        df,
        F.min_by("distance_traveled", present).alias("_first_dist"),
        F.max("distance_traveled").alias("_max_dist"),
    )
    lap_max = F.col("_max_dist") - F.col("_first_dist")
    return (
        df.withColumn("lap_dist_m", F.col("distance_traveled") - F.col("_first_dist"))
        .withColumn("lap_dist_pct", clip(safe_divide(F.col("lap_dist_m"), lap_max) * 100, 0.0, 100.0))
        .drop("_first_dist", "_max_dist")
    )


def lap_time_progress(df: DataFrame) -> DataFrame:
    """Percent of the lap's elapsed clock, to overlay laps of different length."""
    df = with_lap_values(df, F.min("current_lap_time").alias("_lo"), F.max("current_lap_time").alias("_hi"))
    pct = (F.col("current_lap_time") - F.col("_lo")) / (F.col("_hi") - F.col("_lo") + 1e-9) * 100
    return df.withColumn("progress_pct", pct).drop("_lo", "_hi")


def speed_delta(df: DataFrame, limit: float = DEFAULT_THRESHOLDS.speed_delta_limit) -> DataFrame:
    """``dt_s`` and the clipped rate of speed change since the previous row of the lap.

    0 on a lap's first row; null when the time step is 0 or null or a speed is null.
    """
    w = chunk_window(df)
    v = F.col("speed") * MS_TO_KMH
    df = df.withColumn("dt_s", F.col("since_last_ns") / 1e9)
    rate = clip(safe_divide(v - F.lag(v).over(w), F.col("dt_s")), -limit, limit)
    return df.withColumn("speed_delta_kmh_s", F.when(_first_row(df), F.lit(0.0)).otherwise(rate))


def tire_degradation(df: DataFrame) -> DataFrame:
    """``tire_temp_deg_proxy``: mean tire temperature minus its value on the lap's first row."""
    first = F.min_by("tire_temp_avg", F.col("sample_idx")).alias("_first_temp")
    df = with_lap_values(df, first)
    return df.withColumn("tire_temp_deg_proxy", F.col("tire_temp_avg") - F.col("_first_temp")).drop("_first_temp")


def _running(values: dict[str, Column], largest: dict[str, Column], w: WindowSpec) -> Column:
    """Rows, mean and squared deviations of each of ``values`` and the maximum of each of ``largest`` so far."""
    parts = []
    for name, c in values.items():
        n = F.count(c).over(w)
        parts += [n.alias(f"{name}_n"), F.avg(c).over(w).alias(f"{name}_mean"), (F.var_pop(c).over(w) * n).alias(f"{name}_sq")]
    return F.struct(*parts, *[F.max(c).over(w).alias(name) for name, c in largest.items()])


def rolling_features(df: DataFrame, window: int = ROLLING_WINDOW) -> DataFrame:
    """Trailing ``window``-row statistics within the lap; partial frames at lap start.

    Expects ``combined_slip_avg`` (see ``handling_indices``).  On chunked
    frames the halo must reach ``window - 1`` rows back.

    Rows are cut into blocks as long as the frame.  A frame is then the end of
    one block and the start of the next, so running results from both ends of
    the blocks are enough, and the work does not grow with the frame.
    """
    df = lap_position(df).withColumn("_block", F.floor(F.col("pos") / window))
    values = {"speed": F.col("speed") * MS_TO_KMH, "throttle": F.col("acceleration") / PEDAL_MAX, "slip": F.col("combined_slip_avg")}
    largest = {"brake": F.col("brake") / PEDAL_MAX, "lat_g": F.abs(F.col("acceleration_x")) / GRAVITY}
    block = Window.partitionBy(*LAP_KEYS, *(["_chunk"] if is_chunked(df) else []), "_block")
    so_far = (Window.unboundedPreceding, Window.currentRow)
    df = df.withColumn("_to_end", _running(values, largest, block.orderBy(F.desc("pos")).rowsBetween(*so_far)))
    df = df.withColumn("_from_start", _running(values, largest, block.orderBy("pos").rowsBetween(*so_far)))
    whole = F.col("pos") % window == window - 1  # the frame is just this row's block
    df = df.withColumn("_before", F.when(~whole, F.lag("_to_end", window - 1).over(chunk_window(df))))

    def joined(name: str) -> tuple[Column, Column, Column]:
        n1, n2 = (F.coalesce(F.col(f"{part}.{name}_n"), F.lit(0)) for part in ("_before", "_from_start"))
        m1, m2 = (F.coalesce(F.col(f"{part}.{name}_mean"), F.lit(0.0)) for part in ("_before", "_from_start"))
        s1, s2 = (F.coalesce(F.col(f"{part}.{name}_sq"), F.lit(0.0)) for part in ("_before", "_from_start"))
        n = n1 + n2
        share = F.when(n > 0, n1 / n)
        return n, m2 + (m1 - m2) * share, s1 + s2 + (m1 - m2) * (m1 - m2) * n2 * share

    n, mean, squares = joined("speed")
    return df.withColumns(
        {
            "roll_speed_mean": mean,
            "roll_speed_std": F.when(n > 1, F.sqrt(squares / (n - 1))).when(n == 1, 0.0),
            "roll_throttle_mean": joined("throttle")[1],
            "roll_brake_max": F.greatest("_before.brake", "_from_start.brake"),
            "roll_lat_g_max": F.greatest("_before.lat_g", "_from_start.lat_g"),
            "roll_slip_mean": joined("slip")[1],
        }
    ).drop("_block", "_to_end", "_from_start", "_before")


def equal_width_bin(
    df: DataFrame, col: str, bins: int, out: str, by: list[str] | None = None, lower_edge_rows: bool = True
) -> DataFrame:
    """Right-closed 0-based equal-width bin of ``col`` over its observed range per ``by`` group.

    ``bin = ceil((x - min) / w) - 1`` clamped to ``0 .. bins-1`` with
    ``w = (max - min) / bins``; a constant column lands in bin 0.  The group
    range is a small aggregate joined back on the group key.
    """
    by = by or ["session_id"]
    rng = df.groupBy(*by).agg(F.min(col).alias("_lo"), F.max(col).alias("_hi"))
    df = df.join(rng, by, "left")
    w = (F.col("_hi") - F.col("_lo")) / bins
    raw = F.ceil((F.col(col) - F.col("_lo")) / w) - 1
    b = F.when(F.col(col).isNull(), F.lit(None)).when(F.col("_hi") == F.col("_lo"), F.lit(0)).otherwise(
        F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1))
    )
    return df.withColumn(out, b.cast("int")).drop("_lo", "_hi")


def lap_bins(df: DataFrame, bins: int = DISTANCE_BINS) -> DataFrame:
    """``lap_bin_200``: right-closed bin of ``lap_dist_pct`` over the session's observed range."""
    return equal_width_bin(df, "lap_dist_pct", bins, "lap_bin_200", ["session_id"])


def sample_features(df: DataFrame, t: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Row-level features used by most reports (no window)."""
    df = normalize_signals(df)
    df = df.withColumns(
        {
            "throttle_pct": F.col("acceleration") / PEDAL_MAX * 100,
            "brake_pct": F.col("brake") / PEDAL_MAX * 100,
            "lat_g_abs": F.abs(F.col("acceleration_x")) / GRAVITY,
        }
    )
    df = classify_section(df, t)
    df = handling_indices(df, t)
    return tire_temp_features(df)


# ---------------------------------------------------------- delta to best lap


def reference_profile(binned: DataFrame, best: DataFrame) -> DataFrame:
    """Median lap clock per distance bin of each session's fastest lap.

    ``binned`` carries ``lap_bin_200``; ``best`` has one row per session with
    ``best_lap_number``.  The result holds at most ``bins`` rows per session.
    """
    rows = binned.join(
        best.select("session_id", F.col("best_lap_number").alias("lap_number"), "best_lap_number"),
        ["session_id", "lap_number"],
        "inner",
    ).filter(F.col("current_lap_time").isNotNull() & F.col("lap_bin_200").isNotNull())
    return rows.groupBy("session_id", "lap_bin_200").agg(
        F.first("best_lap_number").alias("best_lap_number"),
        F.median("current_lap_time").alias("ref_time_s"),
    )


def delta_time(df: DataFrame, bins: int = DISTANCE_BINS, best: DataFrame | None = None) -> DataFrame:
    """``lap_bin_200`` and ``delta_time_s``: time lost against the best lap at the same distance bin.

    A step lookup, no interpolation: a bin the best lap never visited gives
    null.  ``best`` overrides the per-session fastest lap (one row per
    session with ``best_lap_number``).

    One per-lap aggregate yields lap times and distance ranges; a one-row-
    per-session table (range and best lap) is joined back, and the best
    lap's median clock per bin (at most ``bins`` rows per session) is joined
    on ``(session_id, lap_bin_200)``.
    """
    t = F.col("t")
    # Halo copies of a chunked lap frame take no part in the aggregates.
    own = F.col("_primary") if is_chunked(df) else F.lit(True)
    laps = df.filter(own).groupBy(*LAP_KEYS).agg(
        F.max("current_lap_time").alias("t"),
        F.min("lap_dist_pct").alias("lo"),
        F.max("lap_dist_pct").alias("hi"),
    )
    sess = laps.groupBy("session_id").agg(
        F.min("lo").alias("_lo"),
        F.max("hi").alias("_hi"),
        F.min_by("lap_number", F.when(t.isNotNull(), F.struct(t, F.col("lap_number")))).alias("best_lap_number"),
    )
    if best is not None:
        sess = sess.drop("best_lap_number").join(best.select("session_id", "best_lap_number"), "session_id", "left")
    w = (F.col("_hi") - F.col("_lo")) / bins
    raw = F.ceil((F.col("lap_dist_pct") - F.col("_lo")) / w) - 1
    b = (
        F.when(F.col("lap_dist_pct").isNull(), F.lit(None))
        .when(F.col("_hi") == F.col("_lo"), F.lit(0))
        .otherwise(F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1)))
    )
    binned = df.join(sess, "session_id", "left").withColumn("lap_bin_200", b.cast("int"))
    ref = (
        binned.filter(
            own
            & (F.col("lap_number") == F.col("best_lap_number"))
            & F.col("current_lap_time").isNotNull()
            & F.col("lap_bin_200").isNotNull()
        )
        .groupBy("session_id", "lap_bin_200")
        .agg(F.median("current_lap_time").alias("ref_time_s"))
    )
    return (
        binned.join(ref, ["session_id", "lap_bin_200"], "left")
        .withColumn("delta_time_s", F.col("current_lap_time") - F.col("ref_time_s"))
        .drop("ref_time_s", "_lo", "_hi", "best_lap_number")
    )
