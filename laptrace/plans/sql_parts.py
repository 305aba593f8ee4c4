"""SQL fragments shared by the DuckDB statements that state what the jobs return.

Every statement reads the raw ``samples`` view.  ``racing_cte`` repeats the
cleaning rules of ``distinct_samples``: racing laps only, NaN as null, one row
per sample key.
"""

from __future__ import annotations

from laptrace.sources.samples import DOUBLE_COLUMNS, SAMPLE_COLUMNS


def _clean_list(columns: list[str]) -> str:
    out = []
    for c in columns:
        # Written as "finite or infinite" because DuckDB may fold isnan() to false from Parquet statistics.
        out.append(f"CASE WHEN isfinite({c}) OR isinf({c}) THEN {c} END AS {c}" if c in DOUBLE_COLUMNS else c)
    return ", ".join(out)


def clean_cte(name: str = "r", racing: bool = True, columns: list[str] | None = None) -> str:
    """``<name> AS (SELECT DISTINCT ...)``: distinct samples with NaN turned into null."""
    cols = columns or SAMPLE_COLUMNS
    where = "WHERE lap_number >= 1" if racing else ""
    return f"{name} AS (SELECT DISTINCT {_clean_list(cols)} FROM samples {where})"


def mean2(a: str, b: str) -> str:
    return (
        f"(CASE WHEN ({a}) IS NULL AND ({b}) IS NULL THEN NULL ELSE "
        f"(coalesce({a}, 0e0) + coalesce({b}, 0e0)) / "
        f"((CASE WHEN ({a}) IS NULL THEN 0 ELSE 1 END) + (CASE WHEN ({b}) IS NULL THEN 0 ELSE 1 END)) END)"
    )


def mean4(prefix: str) -> str:
    w = [f"{prefix}_front_left", f"{prefix}_front_right", f"{prefix}_rear_left", f"{prefix}_rear_right"]
    cnt = " + ".join(f"(CASE WHEN {c} IS NULL THEN 0 ELSE 1 END)" for c in w)
    tot = " + ".join(f"coalesce({c}, 0e0)" for c in w)
    return f"(CASE WHEN ({cnt}) = 0 THEN NULL ELSE ({tot}) / ({cnt}) END)"


UNDERSTEER = (
    f"({mean2('abs(tire_slip_angle_front_left)', 'abs(tire_slip_angle_front_right)')} - "
    f"{mean2('abs(tire_slip_angle_rear_left)', 'abs(tire_slip_angle_rear_right)')})"
)
_FRONT_WHEEL = mean2("wheel_rotation_speed_front_left", "wheel_rotation_speed_front_right")
_REAR_WHEEL = mean2("wheel_rotation_speed_rear_left", "wheel_rotation_speed_rear_right")
SPIN = f"(CASE WHEN {_FRONT_WHEEL} <> 0 THEN ({_REAR_WHEEL} - {_FRONT_WHEEL}) / {_FRONT_WHEEL} END)"
LOCK = f"(CASE WHEN brake / 255e0 > 0.3 AND {SPIN} < -0.05 THEN 1 ELSE 0 END)"
SLIP = mean4("tire_combined_slip")
TEMP = mean4("tire_temp")
SUSP = mean4("normalized_suspension_travel")
TEMP_FR = f"({mean2('tire_temp_front_left', 'tire_temp_front_right')} - {mean2('tire_temp_rear_left', 'tire_temp_rear_right')})"
TEMP_LR = f"({mean2('tire_temp_front_left', 'tire_temp_rear_left')} - {mean2('tire_temp_front_right', 'tire_temp_rear_right')})"
SECTION = (
    "(CASE WHEN brake / 255e0 > 0.10 THEN 'BRAKING' "
    "WHEN abs(acceleration_x) / 9.81 > 0.5 THEN 'CORNER' "
    "WHEN acceleration / 255e0 > 0.60 THEN 'ACCELERATION' ELSE 'STRAIGHT' END)"
)


def guarded_corr(y: str, x: str) -> str:
    den = f"sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x}))"
    return f"(CASE WHEN {den} <> 0 THEN regr_sxy({y}, {x}) / {den} END)"


# Racing rows with lap distance columns, as ``d``; needs ``r`` from clean_cte.
LAP_DISTANCE_CTE = """
d0 AS (
  SELECT *, distance_traveled - first(distance_traveled IGNORE NULLS) OVER (
      PARTITION BY session_id, lap_number ORDER BY sample_idx
      ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS lap_dist_m
  FROM r),
d AS (
  SELECT *, CASE WHEN m <> 0 THEN
      CASE WHEN lap_dist_m / m * 100 < 0 THEN 0e0 WHEN lap_dist_m / m * 100 > 100 THEN 100e0
           ELSE lap_dist_m / m * 100 END END AS lap_dist_pct
  FROM (SELECT *, max(lap_dist_m) OVER (PARTITION BY session_id, lap_number) AS m FROM d0))
"""

# Row-level features over ``r`` as ``f``.
ROW_FEATURES_CTE = f"""
f AS (SELECT *, speed * 3.6 AS speed_kmh, acceleration / 255e0 * 100 AS throttle_pct,
  brake / 255e0 * 100 AS brake_pct, abs(acceleration_x) / 9.81 AS lat_g_abs,
  {SECTION} AS track_section, {UNDERSTEER} AS understeer, {SPIN} AS spin, {LOCK} AS lock,
  {SLIP} AS slip, {TEMP} AS temp, {TEMP_FR} AS temp_fr, {TEMP_LR} AS temp_lr
  FROM r)
"""

# Session range bins of lap_dist_pct over ``d`` as ``b``; fastest lap per session as ``best``;
# reference profile as ``ref``.
DELTA_CTE = """
rng AS (SELECT session_id, min(lap_dist_pct) AS lo, max(lap_dist_pct) AS hi FROM d GROUP BY 1),
b AS (SELECT d.*, CAST(CASE WHEN lap_dist_pct IS NULL THEN NULL WHEN hi = lo THEN 0
    ELSE least(greatest(ceil((lap_dist_pct - lo) / ((hi - lo) / 200)) - 1, 0), 199) END AS INTEGER) AS lap_bin_200
  FROM d JOIN rng USING (session_id)),
lt AS (SELECT session_id, lap_number, max(current_lap_time) AS t FROM r GROUP BY 1, 2),
best AS (SELECT session_id, arg_min(lap_number, (t, lap_number)) AS best_lap FROM lt WHERE t IS NOT NULL GROUP BY 1),
ref AS (SELECT b.session_id, lap_bin_200, any_value(best.best_lap) AS best_lap_number,
    median(current_lap_time) AS ref_time_s
  FROM b JOIN best ON b.session_id = best.session_id AND b.lap_number = best.best_lap
  WHERE current_lap_time IS NOT NULL AND lap_bin_200 IS NOT NULL GROUP BY 1, 2),
dt AS (SELECT b.*, current_lap_time - ref_time_s AS delta_time_s FROM b LEFT JOIN ref USING (session_id, lap_bin_200))
"""
