"""Streaming jobs run to completion over the samples present now (``availableNow``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from laptrace.operators.sessions import latest_manifests
from laptrace.plans.sessions import _LATEST
from laptrace.plans.sql_parts import LAP_DISTANCE_CTE, clean_cte
from laptrace.session import shared_dir, source_tag
from laptrace.sources.samples import samples_path
from laptrace.sources.tables import read_table, trimmed
from laptrace.streaming import coaching
from laptrace.streaming import samples as streams


def _source(data_dir: str) -> str:
    """A glob naming the samples table, whether it is stored as one file or as a folder of files.

    The file stream source needs a pattern here: a plain path to a single
    file would be taken as the base folder for partition discovery.
    """
    path = samples_path(data_dir)
    return path[:-1] + "[" + path[-1] + "]"


def sample_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream samples into a table with one row for each key; rerunning resumes from the checkpoint."""
    base = shared_dir(spark, f"streams/ingest_{source_tag(data_dir)}")
    q = streams.start_ingest(spark, _source(data_dir), f"{base}/table", f"{base}/checkpoint")
    q.awaitTermination()
    return streams.read_ingested(spark, f"{base}/table").select("session_id", "sample_idx", "lap_number", "received_at")


def live_lap_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream samples into a per-lap board of lap times and return it with the fastest laps flagged."""
    base = shared_dir(spark, f"streams/board_{source_tag(data_dir)}")
    q = streams.start_lap_board(spark, _source(data_dir), f"{base}/board", f"{base}/checkpoint")
    q.awaitTermination()
    return streams.read_lap_board(spark, f"{base}/board")


def session_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track and car class of every session whose manifest names a known car."""
    cars = read_table(spark, data_dir, "cars").select("car_id", trimmed("car_class").alias("car_class"))
    manifests = latest_manifests(read_table(spark, data_dir, "sessions")).select("session_id", "track_id", "car_id")
    return manifests.join(cars, "car_id").drop("car_id")


def live_corner_coaching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time lost in each corner of each lap against the fastest pass by any car of the same class."""
    base = shared_dir(spark, f"streams/coaching_{source_tag(data_dir)}")
    corners = read_table(spark, data_dir, "track_corners")
    q = coaching.start_coaching(
        spark, _source(data_dir), session_cars(spark, data_dir), corners, f"{base}/board", f"{base}/checkpoint"
    )
    q.awaitTermination()
    return coaching.read_coaching(spark, f"{base}/board")


LIVE_CORNER_COACHING_SQL = f"""
WITH {_LATEST}, {clean_cte(columns=['session_id', 'sample_idx', 'lap_number', 'distance_traveled', 'current_lap_time'])},
{LAP_DISTANCE_CTE},
p AS (SELECT session_id, lap_number, sample_idx, lap_dist_m AS d1, current_lap_time AS t1,
    lag(lap_dist_m) OVER w AS d0, lag(current_lap_time) OVER w AS t0
  FROM d WHERE lap_dist_m IS NOT NULL WINDOW w AS (PARTITION BY session_id, lap_number ORDER BY sample_idx)),
k AS (SELECT m.session_id, trim(c.car_class) AS car_class, t.corner_id, t.corner_no, unnest([t.start_m, t.end_m]) AS x, unnest([0, 1]) AS edge
  FROM m JOIN cars c USING (car_id) JOIN track_corners t USING (track_id)),
e AS (SELECT session_id, lap_number, car_class, corner_id, corner_no, edge,
    arg_min(struct_pack(t := t0 + (t1 - t0) * (x - d0) / nullif(d1 - d0, 0)), sample_idx).t AS t
  FROM p JOIN k USING (session_id) WHERE d1 >= x GROUP BY ALL),
c AS (SELECT session_id, lap_number, car_class, corner_id, corner_no,
    max(t) FILTER (WHERE edge = 1) - max(t) FILTER (WHERE edge = 0) AS corner_time_s FROM e GROUP BY 1, 2, 3, 4, 5)
SELECT session_id, lap_number, corner_id, corner_no, corner_time_s,
  min(corner_time_s) OVER (PARTITION BY car_class, corner_id) AS best_time_s, corner_time_s - best_time_s AS lost_s
FROM c WHERE corner_time_s IS NOT NULL
"""

LIVE_LAP_BOARD_SQL = """
WITH r AS (SELECT DISTINCT session_id, sample_idx, lap_number,
    CASE WHEN isfinite(current_lap_time) OR isinf(current_lap_time) THEN current_lap_time END AS current_lap_time
  FROM samples WHERE lap_number >= 1),
l AS (SELECT session_id, lap_number, max(current_lap_time) AS lap_time_s, count(*) AS samples FROM r GROUP BY 1, 2)
SELECT session_id, lap_number, lap_time_s, samples,
  coalesce(lap_time_s = min(lap_time_s) OVER (PARTITION BY session_id), false) AS is_fastest FROM l
"""

SAMPLE_STREAM_INGEST_SQL = """
SELECT session_id, sample_idx, lap_number, received_at FROM samples
WHERE session_id IS NOT NULL AND sample_idx IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY session_id, sample_idx ORDER BY received_at DESC, since_last_ns DESC) = 1
"""
