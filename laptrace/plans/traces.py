"""Jobs over signals along a session or a lap: sensor dropouts and laps aligned by distance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laptrace.config import MS_TO_KMH, PEDAL_MAX
from laptrace.operators import traces as ops
from laptrace.operators.features import lap_distance
from laptrace.operators.sessions import latest_manifests
from laptrace.plans.sessions import _LATEST
from laptrace.plans.sql_parts import LAP_DISTANCE_CTE, clean_cte
from laptrace.sources.samples import DOUBLE_COLUMNS, SAMPLE_COLUMNS, distinct_samples
from laptrace.sources.tables import read_table

SIGNALS = [c for c in SAMPLE_COLUMNS if c in DOUBLE_COLUMNS]


def sensor_dropouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches in which a sensor delivered no value, to find failing sensors and unusable laps."""
    return ops.sensor_dropouts(distinct_samples(spark, data_dir, ["ts", *SIGNALS], racing=False), SIGNALS)


SENSOR_DROPOUTS_SQL = f"""
WITH {clean_cte(racing=False, columns=['session_id', 'sample_idx', 'lap_number', 'ts', *SIGNALS])},
p AS (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY sample_idx) AS pos FROM r),
u AS (SELECT session_id, sample_idx, lap_number, ts, pos,
  unnest([{', '.join(f"CASE WHEN {c} IS NULL THEN '{c}' END" for c in SIGNALS)}]) AS signal FROM p),
g AS (SELECT *, pos - row_number() OVER (PARTITION BY session_id, signal ORDER BY pos) AS run FROM u WHERE signal IS NOT NULL)
SELECT session_id, signal, min(sample_idx) AS first_sample_idx, max(sample_idx) AS last_sample_idx,
  arg_min(lap_number, pos) AS lap_number, arg_min(ts, pos) AS start_ts, count(*) AS rows,
  (epoch_us(arg_max(ts, pos)) - epoch_us(arg_min(ts, pos))) / 1e6 AS duration_s
FROM g GROUP BY session_id, signal, run
"""


def aligned_laps(spark: SparkSession, data_dir: str, values: dict[str, tuple[str, Column]]) -> DataFrame:
    """``values`` (name: sample column and expression) of every lap at 200 equal distance steps of its track."""
    columns = ["distance_traveled", *[column for column, _ in values.values()]]
    samples = lap_distance(distinct_samples(spark, data_dir, columns, by_lap=True))
    samples = samples.withColumns({name: value for name, (_, value) in values.items()})
    tracks = read_table(spark, data_dir, "tracks").select("track_id", "length_m")
    lengths = latest_manifests(read_table(spark, data_dir, "sessions")).join(tracks, "track_id")
    return ops.align_by_distance(samples, lengths.select("session_id", "length_m"), list(values))


def lap_trace_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every lap at 200 equal distance steps of its track, so laps logged at different rates compare point by point."""
    return aligned_laps(
        spark,
        data_dir,
        {
            "lap_time_s": ("current_lap_time", F.col("current_lap_time")),
            "speed_kmh": ("speed", F.col("speed") * MS_TO_KMH),
            "throttle_pct": ("acceleration", F.col("acceleration") / PEDAL_MAX * 100),
            "brake_pct": ("brake", F.col("brake") / PEDAL_MAX * 100),
        },
    )


def aligned_cte(values: dict[str, str]) -> str:
    """``al``: ``values`` (name: SQL expression) of every lap at its grid points; needs ``m`` and ``d``."""
    steps = ", ".join(f"{v} AS v_{c}, lag({v}) OVER w AS p_{c}" for c, v in values.items())
    between = "p_{0} + (v_{0} - p_{0}) * (dist_m - p_dist) / (lap_dist_m - p_dist)"
    points = ", ".join(f"CASE WHEN lap_dist_m = dist_m THEN v_{c} ELSE {between.format(c)} END AS {c}" for c in values)
    return f"""
q AS (SELECT session_id, lap_number, sample_idx, length_m, lap_dist_m, lag(lap_dist_m) OVER w AS p_dist, {steps}
  FROM d JOIN m USING (session_id) JOIN tracks USING (track_id) WHERE lap_dist_m IS NOT NULL
  WINDOW w AS (PARTITION BY session_id, lap_number ORDER BY sample_idx)),
g AS (SELECT q.*, k, k * length_m / 200 AS dist_m,
    row_number() OVER (PARTITION BY session_id, lap_number, k ORDER BY sample_idx) AS n
  FROM q JOIN range(201) AS steps(k) ON lap_dist_m >= k * length_m / 200),
al AS (SELECT session_id, lap_number, CAST(k AS INTEGER) AS grid_point, dist_m, {points}
  FROM g WHERE n = 1 AND (lap_dist_m = dist_m OR p_dist IS NOT NULL))
"""


_TRACE = {
    "lap_time_s": "current_lap_time",
    "speed_kmh": "speed * 3.6",
    "throttle_pct": "acceleration / 255e0 * 100",
    "brake_pct": "brake / 255e0 * 100",
}
LAP_TRACE_ALIGNMENT_SQL = f"""
WITH {_LATEST},
{clean_cte(columns=['session_id', 'sample_idx', 'lap_number', 'distance_traveled', 'current_lap_time', 'speed', 'acceleration', 'brake'])},
{LAP_DISTANCE_CTE}, {aligned_cte(_TRACE)}
SELECT * FROM al
"""
