"""Jobs that show drivers where they can gain time: braking points, driven lines, laps to learn from, corners and pace."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laptrace.config import MS_TO_KMH
from laptrace.operators import comparisons as ops
from laptrace.operators.features import lap_distance
from laptrace.operators.quantiles import exact_quantiles
from laptrace.plans.sessions import _LATEST, LAP_COMPLETENESS_CTE, _manifests, lap_completeness
from laptrace.plans.sql_parts import LAP_DISTANCE_CTE, clean_cte
from laptrace.plans.traces import aligned_cte, aligned_laps
from laptrace.sources.samples import distinct_samples
from laptrace.sources.tables import read_table


def _speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return aligned_laps(spark, data_dir, {"speed_kmh": ("speed", F.col("speed") * MS_TO_KMH)})


def _clean(*columns: str) -> str:
    return clean_cte(columns=["session_id", "sample_idx", "lap_number", "distance_traveled", *columns])


def braking_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every braking phase: where it starts, how hard it is and which corner it is for, to compare braking points."""
    samples = distinct_samples(spark, data_dir, ["ts", "distance_traveled", "speed", "brake"], by_lap=True)
    corners = _manifests(spark, data_dir).select("session_id", "track_id").join(
        read_table(spark, data_dir, "track_corners"), "track_id"
    )
    return ops.braking_zones(lap_distance(samples), corners)


BRAKING_ZONES_SQL = f"""
WITH {_LATEST}, {_clean('ts', 'speed', 'brake')}, {LAP_DISTANCE_CTE},
p AS (SELECT *, row_number() OVER (PARTITION BY session_id, lap_number ORDER BY sample_idx) AS pos FROM d),
b AS (SELECT *, pos - row_number() OVER (PARTITION BY session_id, lap_number ORDER BY pos) AS run FROM p WHERE brake / 255e0 > 0.10),
z AS (SELECT session_id, lap_number, min(sample_idx) AS first_sample_idx, count(*) AS rows,
    arg_min(row(lap_dist_m, speed, ts), pos) AS a, arg_max(row(lap_dist_m, speed, ts), pos) AS e, max(brake) AS peak
  FROM b GROUP BY session_id, lap_number, run)
SELECT session_id, lap_number, first_sample_idx, rows, a[1] AS start_m, e[1] AS end_m,
  (epoch_us(e[3]) - epoch_us(a[3])) / 1e6 AS duration_s, a[2] * 3.6 AS entry_speed_kmh, e[2] * 3.6 AS exit_speed_kmh,
  peak / 255e0 * 100 AS peak_brake_pct,
  (SELECT arg_min(c.corner_id, (c.end_m, c.corner_id)) FROM track_corners c
    WHERE c.track_id = m.track_id AND c.end_m > a[1]) AS corner_id
FROM z LEFT JOIN m USING (session_id)
"""


def racing_line_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each lap's driven line lies beside that of the session's best lap, at every track position."""
    points = aligned_laps(spark, data_dir, {c: (c, F.col(c)) for c in ("position_x", "position_z")})
    best = lap_completeness(spark, data_dir).filter("is_best").select("session_id", "lap_number")
    return ops.line_offsets(points, best)


RACING_LINE_OFFSET_SQL = f"""
WITH {_LATEST}, {_clean('current_lap_time', 'position_x', 'position_z')}, {LAP_DISTANCE_CTE}, {LAP_COMPLETENESS_CTE},
{aligned_cte({'x': 'position_x', 'z': 'position_z'})},
bl AS (SELECT al.* FROM al JOIN lc USING (session_id, lap_number) WHERE is_best),
dir AS (SELECT h.session_id, h.lap_number AS best_lap_number, h.grid_point, h.x AS rx, h.z AS rz, n.x - p.x AS dx, n.z - p.z AS dz
  FROM bl h JOIN bl p ON p.session_id = h.session_id AND p.grid_point = h.grid_point - 1
  JOIN bl n ON n.session_id = h.session_id AND n.grid_point = h.grid_point + 1),
o AS (SELECT al.session_id, al.lap_number, al.grid_point, dist_m, best_lap_number,
    ((x - rx) * dz - (z - rz) * dx) / sqrt(dx * dx + dz * dz) AS offset_m
  FROM al JOIN dir USING (session_id, grid_point) WHERE dx <> 0 OR dz <> 0)
SELECT * FROM o WHERE offset_m IS NOT NULL
"""


def coaching_reference_lap(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each session's best lap, the most similar faster lap of another driver: the lap to learn from."""
    cars = read_table(spark, data_dir, "cars").select("car_id", F.trim("car_class").alias("car_class"))
    laps = (
        lap_completeness(spark, data_dir)
        .filter("is_best")
        .join(_manifests(spark, data_dir).select("session_id", "track_id", "car_id", "driver_id"), "session_id")
        .join(read_table(spark, data_dir, "tracks").select("track_id"), "track_id")
        .join(cars, "car_id")
    )
    return ops.closest_faster_laps(laps, _speeds(spark, data_dir))


COACHING_REFERENCE_LAP_SQL = f"""
WITH {_LATEST}, {_clean('current_lap_time', 'speed')}, {LAP_DISTANCE_CTE}, {LAP_COMPLETENESS_CTE},
{aligned_cte({'speed_kmh': 'speed * 3.6'})},
b AS (SELECT lc.session_id, lc.lap_number, lap_time_s, m.track_id, m.driver_id, trim(car_class) AS car_class
  FROM lc JOIN m USING (session_id) JOIN tracks ON tracks.track_id = m.track_id JOIN cars ON cars.car_id = m.car_id WHERE is_best),
s AS (SELECT b.*, grid_point, speed_kmh FROM b JOIN al USING (session_id, lap_number) WHERE speed_kmh IS NOT NULL),
c AS (SELECT s.session_id, s.lap_number, f.session_id AS ref_session_id, f.lap_number AS ref_lap_number,
    sqrt(avg((s.speed_kmh - f.speed_kmh) ** 2)) AS speed_diff_kmh, any_value(s.lap_time_s - f.lap_time_s) AS gap_s
  FROM s JOIN s f ON f.track_id = s.track_id AND f.car_class = s.car_class AND f.grid_point = s.grid_point
    AND f.driver_id <> s.driver_id AND f.lap_time_s < s.lap_time_s GROUP BY 1, 2, 3, 4)
SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY speed_diff_kmh, ref_session_id) = 1
"""


def track_corner_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each track's corners as its laps show them, so that tracks without mapped corners can be analysed too."""
    tracks = read_table(spark, data_dir, "tracks").select("track_id", "length_m")
    sessions = _manifests(spark, data_dir).select("session_id", "track_id")
    points = _speeds(spark, data_dir).join(sessions, "session_id")
    profiles = exact_quantiles(points, ["track_id", "grid_point"], [0.5], "speed_kmh").join(tracks, "track_id")
    return ops.corners_of_profiles(
        profiles.select(
            "track_id",
            "grid_point",
            (F.col("grid_point") * F.col("length_m") / ops.GRID_STEPS).alias("dist_m"),
            F.col("quantiles")[0].alias("speed_kmh"),
            F.col("n").alias("laps"),
        )
    )


TRACK_CORNER_SURVEY_SQL = f"""
WITH {_LATEST}, {_clean('speed')}, {LAP_DISTANCE_CTE}, {aligned_cte({'speed_kmh': 'speed * 3.6'})},
p AS (SELECT track_id, dist_m, median(speed_kmh) AS v, count(*) AS laps,
    row_number() OVER (PARTITION BY track_id ORDER BY dist_m) - 1 AS pos
  FROM al JOIN m USING (session_id) WHERE speed_kmh IS NOT NULL GROUP BY track_id, dist_m),
e AS (SELECT *, sum(new) OVER (PARTITION BY track_id ORDER BY pos) AS run
  FROM (SELECT *, CASE WHEN v = lag(v) OVER (PARTITION BY track_id ORDER BY pos) THEN 0 ELSE 1 END AS new FROM p)),
f AS (SELECT track_id, run, any_value(v) AS v, (min(pos) + max(pos)) // 2 AS pos FROM e GROUP BY 1, 2),
low AS (SELECT * FROM f WINDOW w AS (PARTITION BY track_id ORDER BY run) QUALIFY lag(v) OVER w > v AND lead(v) OVER w > v),
reach AS (SELECT low.*,
    (SELECT coalesce(max(p.pos), -1) FROM p WHERE p.track_id = low.track_id AND p.pos < low.pos AND p.v < low.v) AS a,
    (SELECT coalesce(min(p.pos), 1000) FROM p WHERE p.track_id = low.track_id AND p.pos > low.pos AND p.v < low.v) AS b FROM low),
deep AS (SELECT * FROM reach WHERE v + 10 <= least(
    (SELECT max(p.v) FROM p WHERE p.track_id = reach.track_id AND p.pos > a AND p.pos < reach.pos),
    (SELECT max(p.v) FROM p WHERE p.track_id = reach.track_id AND p.pos < b AND p.pos > reach.pos))),
n AS (SELECT *, coalesce(lag(pos) OVER w, 0) AS before, coalesce(lead(pos) OVER w, 1000) AS after, row_number() OVER w AS no
  FROM deep WINDOW w AS (PARTITION BY track_id ORDER BY pos))
SELECT n.track_id, CAST(no AS INTEGER) AS corner_no,
  arg_max(p.dist_m, (p.v, p.pos)) FILTER (WHERE p.pos BETWEEN before AND n.pos) AS start_m,
  max(p.dist_m) FILTER (WHERE p.pos = n.pos) AS apex_m,
  arg_max(p.dist_m, (p.v, p.pos)) FILTER (WHERE p.pos BETWEEN n.pos AND after) AS end_m,
  any_value(n.v) AS apex_speed_kmh, max(laps) FILTER (WHERE p.pos = n.pos) AS laps
FROM n JOIN p ON p.track_id = n.track_id GROUP BY n.track_id, no
"""


def driver_car_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """How fast drivers are apart from their cars and tracks, so that drivers who never met can be compared."""
    laps = lap_completeness(spark, data_dir).filter("complete AND lap_time_s > 0 AND lap_time_s < double('Infinity')")
    return ops.pace_factors(laps.join(_manifests(spark, data_dir), "session_id"))
