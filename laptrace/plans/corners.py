"""Corner jobs: apex detection, corner windows, the corner table and corner reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laptrace.functions.expressions import wheel_cols
from laptrace.operators import corners as ops
from laptrace.operators import features as fx
from laptrace.operators.lapframes import lap_frames, primary
from laptrace.operators.sessions import latest_manifests
from laptrace.session import source_tag
from laptrace.sources.samples import distinct_samples
from laptrace.sources.tables import read_table, written

_CORNER_COLS = ["speed", "distance_traveled", "acceleration_x", "brake", "acceleration", "position_x", "position_z"]
_LABEL_COLS = (
    ["speed", "acceleration", "brake", "steer", "acceleration_x", "acceleration_z", "power", "gear", "fuel"]
    + wheel_cols("tire_slip_angle")
    + wheel_cols("wheel_rotation_speed")
    + wheel_cols("tire_temp")
    + wheel_cols("tire_combined_slip")
)


def _lap_samples(spark: SparkSession, data_dir: str, cols: list[str]) -> DataFrame:
    """Distinct racing samples cut into lap chunks with halos reaching the corner window."""
    return lap_frames(distinct_samples(spark, data_dir, cols, by_lap=True), before=60, after=60)


def corner_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apexes per lap: speed valleys at least 60 rows apart and 10 km/h prominent."""
    return ops.detect_corners(distinct_samples(spark, data_dir, ["speed"]))


def corner_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each racing sample labelled with the corner whose apex window holds it (-1 if none)."""
    df = _lap_samples(spark, data_dir, ["speed"])
    return primary(ops.label_corner_windows(df, ops.detect_corners(df))).select(
        "session_id", "sample_idx", "lap_number", "corner_id"
    )


def corner_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per detected corner with entry, apex and exit figures (not written)."""
    df = _lap_samples(spark, data_dir, _CORNER_COLS)
    return ops.corner_catalog(df, ops.detect_corners(df))


def corner_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect corners and write the corner table; returns the stored table."""
    return written(spark, corner_rows(spark, data_dir), f"corners_{source_tag(data_dir)}")


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _lap_samples(spark, data_dir, _LABEL_COLS)
    return primary(ops.label_corner_windows(fx.sample_features(df), ops.detect_corners(df)))


def corner_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per surviving corner label: samples, speeds, peak lateral g, understeer and slip."""
    return ops.corner_window_stats(_labelled(spark, data_dir))


def slowest_corners(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten slowest corner passes of each session by apex speed."""
    return ops.slowest_corners(_labelled(spark, data_dir), 10)


def corner_apex_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Laps ranked at each corner number by apex speed, with the gap to that corner's mean."""
    return ops.corner_apex_rank(_labelled(spark, data_dir))


def corner_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per corner number across laps: position, apex speed spread, lateral g, loss and entry speed."""
    return ops.corner_stats(corner_rows(spark, data_dir))


def corner_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Difficulty score of each corner number, from its rounded statistics."""
    return ops.corner_difficulty(ops.corner_stats(corner_rows(spark, data_dir)))


def corner_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per corner number: mean speeds, loss, lateral g and apex consistency."""
    return ops.corner_profiles(corner_rows(spark, data_dir))


def corner_lap_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every lap against the corner numbers of the session's first racing lap."""
    df = _lap_samples(spark, data_dir, _CORNER_COLS)
    corners = ops.corner_catalog(df, ops.detect_corners(df))
    laps = primary(df).select("session_id", "lap_number").distinct()
    return ops.corner_lap_grid(corners, laps)


def apex_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map position, lap distance and speed of every apex."""
    df = fx.lap_distance(distinct_samples(spark, data_dir, _CORNER_COLS))
    return ops.apex_positions(df, ops.detect_corners(df))


def corner_consistency_by_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each driver's apex speed varies at each corner place of a track, over all their sessions there."""
    df = fx.lap_distance(distinct_samples(spark, data_dir, _CORNER_COLS))
    return ops.consistency_by_driver(
        ops.apex_positions(df, ops.detect_corners(df)),
        latest_manifests(read_table(spark, data_dir, "sessions")),
        read_table(spark, data_dir, "track_corners"),
    )
