"""Jobs over session manifests joined with telemetry and the catalogues."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from laptrace.operators import laps as lap_ops
from laptrace.operators import sessions as ops
from laptrace.operators.features import lap_distance
from laptrace.plans.sql_parts import LAP_DISTANCE_CTE, clean_cte
from laptrace.session import shared_dir, source_tag
from laptrace.sources.samples import distinct_samples
from laptrace.sources.tables import read_table
from laptrace.sources.versions import latest_version, write_version


def _manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.latest_manifests(read_table(spark, data_dir, "sessions"))


def _laps(spark: SparkSession, data_dir: str) -> DataFrame:
    return lap_ops.lap_time_table(distinct_samples(spark, data_dir, ["current_lap_time"]))


_LATEST = """
m AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY started_at DESC NULLS LAST,
    capture_file DESC NULLS LAST, notes IS NOT NULL DESC, notes DESC NULLS LAST, driver_id DESC, car_id DESC,
    track_id DESC, game_mode DESC, weather DESC, log_rate_hz DESC, laps_planned DESC, client_version DESC) AS rn
  FROM (SELECT DISTINCT * FROM sessions WHERE session_id IS NOT NULL)) WHERE rn = 1)
"""
_LAPS = f"""{clean_cte(columns=['session_id', 'sample_idx', 'lap_number', 'current_lap_time'])},
l AS (SELECT session_id, lap_number, max(current_lap_time) AS lap_time_s FROM r GROUP BY 1, 2)"""


def manifest_upsert(spark: SparkSession, incoming: DataFrame, table: str) -> DataFrame:
    """Merge manifests into the session table at ``table``; one row per session, re-runnable.

    The merge is written as a new version beside the old one, so a stop at
    any point leaves the manifests merged before in place.
    """
    merged = incoming.select(*ops.SESSION_COLUMNS)
    current = latest_version(spark, table)
    if current is not None:
        merged = merged.unionByName(current.select(*ops.SESSION_COLUMNS))
    return write_version(ops.latest_manifests(merged), table)


def session_manifest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the manifests into the session dimension of this source and return it.

    The dimension lives in the shared folder under a name derived from
    ``data_dir``, so each source keeps its own dimension and rerunning merges
    into it.
    """
    table = shared_dir(spark, f"tables/session_dim_{source_tag(data_dir)}")
    return manifest_upsert(spark, read_table(spark, data_dir, "sessions"), table)


SESSION_MANIFEST_UPSERT_SQL = f"WITH {_LATEST} SELECT {', '.join(ops.SESSION_COLUMNS)} FROM m"


def session_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per session with manifest details, sample counts, laps and best lap time."""
    samples = distinct_samples(spark, data_dir, ["ts", "current_lap_time"], racing=False)
    laps = lap_ops.lap_time_table(samples.filter(F.col("lap_number") >= 1))
    return ops.session_overview(samples, laps, _manifests(spark, data_dir))


SESSION_OVERVIEW_SQL = f"""
WITH {_LATEST}, {clean_cte('a', racing=False, columns=['session_id', 'sample_idx', 'lap_number', 'ts', 'current_lap_time'])},
s AS (SELECT session_id, count(*) AS samples, count(DISTINCT lap_number) FILTER (WHERE lap_number >= 1) AS racing_laps,
  min(ts) AS first_ts, max(ts) AS last_ts FROM a GROUP BY 1),
l AS (SELECT session_id, lap_number, max(current_lap_time) AS t FROM a WHERE lap_number >= 1 GROUP BY 1, 2),
b AS (SELECT session_id, min(t) AS best FROM l GROUP BY 1)
SELECT coalesce(s.session_id, m.session_id) AS session_id, m.session_id IS NOT NULL AS has_manifest,
  s.session_id IS NOT NULL AS has_samples, coalesce(samples, 0) AS samples, coalesce(racing_laps, 0) AS racing_laps,
  b.best AS best_lap_time_s, first_ts, last_ts, track_id, car_id, driver_id
FROM s LEFT JOIN b USING (session_id) FULL OUTER JOIN m ON s.session_id = m.session_id
"""


def late_sample_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session: late arrivals, worst delay and samples stored after a later sample."""
    return ops.late_sample_audit(distinct_samples(spark, data_dir, ["ts", "received_at"], racing=False))


LATE_SAMPLE_AUDIT_SQL = f"""
WITH {clean_cte(racing=False, columns=['session_id', 'sample_idx', 'lap_number', 'ts', 'received_at'])},
d AS (SELECT *, (epoch_us(received_at) - epoch_us(ts)) / 1e6 AS delay,
  max(epoch_us(received_at)) OVER (PARTITION BY session_id ORDER BY sample_idx
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM r)
SELECT session_id, count(delay) AS samples, count(*) FILTER (WHERE delay > 10) AS late_samples,
  max(delay) AS max_delay_s, count(*) FILTER (WHERE epoch_us(received_at) < prev) AS out_of_order
FROM d GROUP BY session_id
"""


def track_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fastest lap per track, car class and driver, ranked within track and class."""
    return ops.track_leaderboard(
        _laps(spark, data_dir),
        _manifests(spark, data_dir),
        read_table(spark, data_dir, "tracks"),
        read_table(spark, data_dir, "cars"),
        read_table(spark, data_dir, "drivers"),
    )


TRACK_LEADERBOARD_SQL = f"""
WITH {_LATEST}, {_LAPS},
j AS (SELECT m.track_id, trim(c.car_class) AS car_class, m.driver_id, d.handle, l.lap_time_s
  FROM l JOIN m USING (session_id) JOIN tracks t ON t.track_id = m.track_id JOIN cars c ON c.car_id = m.car_id
  JOIN drivers d ON d.driver_id = m.driver_id),
b AS (SELECT track_id, car_class, driver_id, handle, min(lap_time_s) AS best_lap_time_s, count(lap_time_s) AS laps
  FROM j GROUP BY 1, 2, 3, 4)
SELECT *, CAST(CASE WHEN best_lap_time_s IS NOT NULL THEN rank() OVER (PARTITION BY track_id, car_class
  ORDER BY best_lap_time_s ASC NULLS LAST) END AS INTEGER) AS rank FROM b
"""


def car_class_lap_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lap time and pedal use per track and car class."""
    racing = distinct_samples(spark, data_dir, ["current_lap_time", "acceleration", "brake"])
    laps = lap_ops.lap_time_table(racing)
    return ops.car_class_lap_stats(racing, laps, _manifests(spark, data_dir), read_table(spark, data_dir, "cars"))


CAR_CLASS_LAP_STATS_SQL = f"""
WITH {_LATEST}, {clean_cte(columns=['session_id', 'sample_idx', 'lap_number', 'current_lap_time', 'acceleration', 'brake'])},
l AS (SELECT session_id, lap_number, max(current_lap_time) AS lap_time_s FROM r GROUP BY 1, 2),
k AS (SELECT m.session_id, m.track_id, trim(c.car_class) AS car_class FROM m JOIN cars c ON c.car_id = m.car_id),
a AS (SELECT track_id, car_class, count(lap_time_s) AS laps, median(lap_time_s) AS median_lap_time_s
  FROM l JOIN k USING (session_id) GROUP BY 1, 2),
p AS (SELECT track_id, car_class,
  count(*) FILTER (WHERE acceleration / 255e0 > 0.95) * 100e0 / count(*) AS pct_full_throttle,
  count(*) FILTER (WHERE brake / 255e0 > 0.10) * 100e0 / count(*) AS pct_braking
  FROM r JOIN k USING (session_id) GROUP BY 1, 2)
SELECT coalesce(a.track_id, p.track_id) AS track_id, coalesce(a.car_class, p.car_class) AS car_class,
  coalesce(laps, 0) AS laps, median_lap_time_s, pct_full_throttle, pct_braking
FROM a FULL OUTER JOIN p ON a.track_id = p.track_id AND a.car_class = p.car_class
"""


def lap_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which laps are complete, and each session's best complete lap, so that no aborted lap passes as a record.

    A lap is complete if the session goes on with a later lap, or if it
    covers at least 90 percent of its track's length; where neither can be
    told, ``complete`` is null.
    """
    samples = lap_distance(distinct_samples(spark, data_dir, ["current_lap_time", "distance_traveled"]))
    laps = samples.groupBy("session_id", "lap_number").agg(
        F.max("current_lap_time").alias("lap_time_s"), F.max("lap_dist_m").alias("reach")
    )
    lengths = _manifests(spark, data_dir).select("session_id", "track_id").join(
        read_table(spark, data_dir, "tracks").select("track_id", "length_m"), "track_id"
    )
    session = Window.partitionBy("session_id")
    covered = F.col("reach") * 100 / F.col("length_m")
    goes_on = F.col("lap_number") < F.max("lap_number").over(session)
    judged = laps.join(lengths, "session_id", "left").select(
        "session_id", "lap_number", "lap_time_s", covered.alias("covered_pct"),
        F.when(goes_on, True).otherwise(covered >= 90).alias("complete"),
    )
    counts = F.coalesce(F.col("complete"), F.lit(False)) & F.col("lap_time_s").isNotNull()
    best = F.min(F.when(counts, F.struct("lap_time_s", "lap_number"))).over(session)["lap_number"]
    return judged.withColumn("is_best", F.coalesce(counts & (F.col("lap_number") == best), F.lit(False)))


# Every lap with ``complete`` and ``is_best`` as ``lc``; needs ``m`` and ``d``.
LAP_COMPLETENESS_CTE = """
lr AS (SELECT session_id, lap_number, max(current_lap_time) AS lap_time_s, max(lap_dist_m) AS reach FROM d GROUP BY 1, 2),
ll AS (SELECT session_id, length_m FROM m JOIN tracks USING (track_id)),
lj AS (SELECT session_id, lap_number, lap_time_s, reach * 100 / length_m AS covered_pct,
    lap_number < max(lap_number) OVER (PARTITION BY session_id) OR reach * 100 / length_m >= 90 AS complete
  FROM lr LEFT JOIN ll USING (session_id)),
lb AS (SELECT session_id, arg_min(lap_number, (lap_time_s, lap_number)) AS best_lap_number
  FROM lj WHERE complete AND lap_time_s IS NOT NULL GROUP BY 1),
lc AS (SELECT lj.*, coalesce(lap_number = best_lap_number, false) AS is_best FROM lj LEFT JOIN lb USING (session_id))
"""
LAP_COMPLETENESS_SQL = f"""
WITH {_LATEST}, {clean_cte(columns=['session_id', 'sample_idx', 'lap_number', 'current_lap_time', 'distance_traveled'])},
{LAP_DISTANCE_CTE}, {LAP_COMPLETENESS_CTE}
SELECT * FROM lc
"""
