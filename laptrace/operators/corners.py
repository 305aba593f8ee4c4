"""Corner detection and corner reports.

A corner apex is a speed valley within a lap.  Long laps are cut into blocks:
a first grouped map scans each block with NumPy and leaves a summary of a few
dozen numbers, a second one joins the summaries of each lap (see
``valleys``).  Only the lap key, ``sample_idx`` and speed cross into Python.
Everything after detection (windows around apexes, corner tables, rankings)
is plain Spark.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laptrace.config import DEFAULT_CORNERS, GRAVITY, MS_TO_KMH, PEDAL_MAX, CornerParams
from laptrace.functions.expressions import corner_key, corner_label, rounded
from laptrace.operators.lapframes import chunk_window, is_chunked, with_lap_values
from laptrace.operators.valleys import BLOCK_FIELDS, BLOCK_TYPES, join_blocks, scan_block
from laptrace.sources.samples import INDEX_BUCKET

LAP_KEYS = ["session_id", "lap_number"]

APEX_SCHEMA = (
    "session_id long, lap_number int, corner_num int, sample_idx long, apex_pos int, apex_speed_kmh double"
)


def _block_kernel(distance: int, prominence: float):
    schema = pa.schema({"session_id": pa.int64(), "lap_number": pa.int32(), "block": pa.int64(), **BLOCK_TYPES})

    def run(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("sample_idx")
        kmh = rows["speed"].to_numpy().astype(float) * MS_TO_KMH
        found = scan_block(kmh, rows["sample_idx"].to_numpy(), distance, prominence)
        return pa.Table.from_pydict({c: [v] for c, v in zip(schema.names, [*key, *found.values()])}, schema)

    return run


def _lap_kernel(distance: int):
    schema = pa.schema(
        {"session_id": pa.int64(), "lap_number": pa.int32(), "corner_num": pa.int32(), "sample_idx": pa.int64(),
         "apex_pos": pa.int32(), "apex_speed_kmh": pa.float64()}
    )

    def run(key: tuple, blocks: pa.Table) -> pa.Table:
        pos, idx, speed = join_blocks(blocks.sort_by("block").to_pydict(), distance)
        n = len(pos)
        columns = [[key[0]] * n, [key[1]] * n, np.arange(1, n + 1), idx, pos, speed]
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types)], schema=schema)

    return run


def detect_corners(
    df: DataFrame, params: CornerParams = DEFAULT_CORNERS, rows_per_block: int = INDEX_BUCKET
) -> DataFrame:
    """One row per apex: lap, ``corner_num`` (1.. in sample order), ``sample_idx``, position, speed.

    ``df`` holds distinct racing samples with ``speed``.  Positions count the
    lap's rows from 0 in ``sample_idx`` order, for the distance rule as well;
    rows with null speed count as positions but are passed over by the scan.
    Blocks are the chunks that ``df`` carries, else ``rows_per_block``
    consecutive sample indices.
    """
    if is_chunked(df):
        df, block = df.filter(F.col("_primary")), F.col("_chunk")
    else:
        block = F.floor(F.col("sample_idx") / rows_per_block)
    keyed = df.select(*LAP_KEYS, block.cast("long").alias("block"), "sample_idx", "speed")
    blocks = keyed.groupBy(*LAP_KEYS, "block").applyInArrow(
        _block_kernel(params.distance, params.prominence), f"session_id long, lap_number int, block long, {BLOCK_FIELDS}"
    )
    return blocks.groupBy(*LAP_KEYS).applyInArrow(_lap_kernel(params.distance), APEX_SCHEMA)


def _with_apex(df: DataFrame, apexes: DataFrame, base: int) -> DataFrame:
    tag = apexes.select(
        *LAP_KEYS, "sample_idx", corner_key("lap_number", "corner_num", base).alias("_apex_id"), "corner_num"
    )
    return df.join(tag, [*LAP_KEYS, "sample_idx"], "left")


def label_corner_windows(df: DataFrame, apexes: DataFrame, params: CornerParams = DEFAULT_CORNERS) -> DataFrame:
    """``corner_id`` of the latest apex within ``half_width`` rows of each row, else -1.

    Apex ids rise with position inside a lap, so the latest apex of the
    window is the maximum id over a centred row frame.
    """
    hw = params.half_width
    w = chunk_window(df).rowsBetween(-hw, hw)
    tagged = _with_apex(df, apexes, params.id_base)
    return tagged.withColumn("corner_id", F.coalesce(F.max("_apex_id").over(w), F.lit(-1).cast("long"))).drop(
        "_apex_id", "corner_num"
    )


def corner_catalog(df: DataFrame, apexes: DataFrame, params: CornerParams = DEFAULT_CORNERS) -> DataFrame:
    """One row per apex with entry, apex and exit figures over its full window.

    The window is the apex position ± ``half_width`` rows cut at the lap's
    ends; entry and exit are its first and last rows.  ``df`` needs
    ``distance_traveled``, ``speed``, ``acceleration_x``, ``brake`` and
    ``acceleration``.
    """
    hw = params.half_width
    frame = chunk_window(df).rowsBetween(-hw, hw)
    v = F.col("speed") * MS_TO_KMH
    present = F.when(F.col("distance_traveled").isNotNull(), F.col("sample_idx"))
    # The lap's start distance comes before the apex join, so detection feeds the plan once.
    tagged = _with_apex(with_lap_values(df, F.min_by("distance_traveled", present).alias("_d0")), apexes, params.id_base)
    if "_primary" in tagged.columns:
        tagged = tagged.withColumn("_apex_id", F.when(F.col("_primary"), F.col("_apex_id")))
    rows = tagged.select(
        *LAP_KEYS,
        "corner_num",
        "_apex_id",
        (F.col("distance_traveled") - F.col("_d0")).alias("dist_m"),
        F.first(v, ignorenulls=False).over(frame).alias("entry_speed_kmh"),
        v.alias("apex_speed_kmh"),
        F.last(v, ignorenulls=False).over(frame).alias("exit_speed_kmh"),
        F.max(F.abs(F.col("acceleration_x")) / GRAVITY).over(frame).alias("max_lat_g"),
        F.first(F.col("brake") / PEDAL_MAX, ignorenulls=False).over(frame).alias("min_brake_entry"),
        F.last(F.col("acceleration") / PEDAL_MAX, ignorenulls=False).over(frame).alias("max_throttle_exit"),
    )
    return rows.filter(F.col("_apex_id").isNotNull()).select(
        "session_id",
        F.col("lap_number").alias("lap"),
        "corner_num",
        F.col("_apex_id").alias("corner_id"),
        "dist_m",
        "entry_speed_kmh",
        "apex_speed_kmh",
        "exit_speed_kmh",
        "max_lat_g",
        "min_brake_entry",
        "max_throttle_exit",
        (F.col("entry_speed_kmh") - F.col("apex_speed_kmh")).alias("speed_loss_kmh"),
    )


def apex_positions(df: DataFrame, apexes: DataFrame) -> DataFrame:
    """Map position, lap distance and speed of every apex; ``df`` carries ``lap_dist_m``."""
    return df.join(apexes.select(*LAP_KEYS, "sample_idx", "corner_num"), [*LAP_KEYS, "sample_idx"], "inner").select(
        *LAP_KEYS,
        "corner_num",
        "position_x",
        "position_z",
        "lap_dist_m",
        (F.col("speed") * MS_TO_KMH).alias("apex_speed_kmh"),
    )


def corner_lap_grid(corners: DataFrame, laps: DataFrame) -> DataFrame:
    """Every lap of a session against the corner numbers of its first racing lap; null where missing.

    ``laps`` lists ``(session_id, lap_number)``; grid size is laps × base
    corners per session.
    """
    first = laps.groupBy("session_id").agg(F.min("lap_number").alias("lap"))
    base = corners.join(first, ["session_id", "lap"], "inner").select("session_id", "corner_num")
    grid = laps.join(base, "session_id", "inner")
    vals = corners.select(
        "session_id", F.col("lap").alias("lap_number"), "corner_num", "apex_speed_kmh", "max_lat_g"
    )
    return grid.join(vals, ["session_id", "lap_number", "corner_num"], "left").select(
        "session_id", "lap_number", "corner_num", "apex_speed_kmh", "max_lat_g"
    )


def corner_profiles(corners: DataFrame) -> DataFrame:
    """Per corner number: mean speeds, loss, lateral g and apex consistency (sample std, 0 for one lap)."""
    return corners.groupBy("session_id", "corner_num").agg(
        F.avg("apex_speed_kmh").alias("apex_speed_kmh"),
        F.avg("entry_speed_kmh").alias("entry_speed_kmh"),
        F.avg("exit_speed_kmh").alias("exit_speed_kmh"),
        F.avg("speed_loss_kmh").alias("speed_loss_kmh"),
        F.avg("max_lat_g").alias("max_lat_g"),
        F.coalesce(F.stddev_samp("apex_speed_kmh"), F.lit(0.0)).alias("apex_consistency"),
    )


def corner_stats(corners: DataFrame) -> DataFrame:
    """Per corner number across laps, rounded.  Corner numbers are ordinals within a lap, not places."""
    agg = corners.groupBy("session_id", "corner_num").agg(
        F.avg("dist_m").alias("d"),
        F.avg("apex_speed_kmh").alias("a"),
        F.min("apex_speed_kmh").alias("lo"),
        F.max("apex_speed_kmh").alias("hi"),
        F.avg("max_lat_g").alias("g"),
        F.avg("speed_loss_kmh").alias("loss"),
        F.avg("entry_speed_kmh").alias("entry"),
        F.count(F.lit(1)).alias("laps"),
    )
    return agg.select(
        "session_id",
        "corner_num",
        rounded("d", 0).alias("avg_dist_m"),
        rounded("a", 1).alias("avg_apex_speed_kmh"),
        rounded("lo", 1).alias("min_apex_speed_kmh"),
        rounded("hi", 1).alias("max_apex_speed_kmh"),
        rounded(F.col("hi") - F.col("lo"), 1).alias("apex_speed_range_kmh"),
        rounded("g", 3).alias("avg_max_lat_g"),
        rounded("loss", 1).alias("avg_speed_loss_kmh"),
        rounded("entry", 1).alias("avg_entry_speed_kmh"),
        "laps",
    )


def corner_difficulty(stats: DataFrame, weights: tuple[float, float, float] = (0.4, 0.4, 0.2)) -> DataFrame:
    """Difficulty from the rounded corner means: speed loss, lateral g and (inverted) apex speed."""
    s = Window.partitionBy("session_id")
    wl, wg, wa = weights

    def term(c: str) -> F.Column:
        m = F.max(c).over(s)
        return F.when(m != 0, F.col(c) / m)

    score = wl * term("avg_speed_loss_kmh") + wg * term("avg_max_lat_g") + wa * (1 - term("avg_apex_speed_kmh"))
    return stats.select(
        "session_id", "corner_num", corner_label("corner_num").alias("label"), rounded(score, 3).alias("difficulty_score")
    )


def window_passes(labelled: DataFrame, base: int = DEFAULT_CORNERS.id_base) -> DataFrame:
    """Aggregates per surviving corner label (rows whose ``corner_id`` is not -1)."""
    from laptrace.functions.expressions import corner_lap, corner_number

    return (
        labelled.filter(F.col("corner_id") != -1)
        .groupBy("session_id", "corner_id")
        .agg(
            F.count(F.lit(1)).alias("samples_in_window"),
            F.avg("speed_kmh").alias("avg_v"),
            F.min("speed_kmh").alias("apex_v"),
            F.max("lat_g_abs").alias("peak_g"),
            F.avg(F.abs("understeer_index")).alias("abs_u"),
            F.avg("combined_slip_avg").alias("slip"),
            F.avg("brake_pct").alias("brk"),
        )
        .withColumn("lap", corner_lap("corner_id", base))
        .withColumn("corner_num", corner_number("corner_id", base))
    )


def corner_window_stats(labelled: DataFrame) -> DataFrame:
    p = window_passes(labelled)
    return p.select(
        "session_id",
        "corner_id",
        "lap",
        "corner_num",
        "samples_in_window",
        rounded("avg_v", 1).alias("avg_speed_kmh"),
        rounded("apex_v", 1).alias("apex_speed_kmh"),
        rounded("peak_g", 3).alias("peak_lat_g"),
        rounded("abs_u", 5).alias("avg_abs_understeer"),
        rounded("slip", 5).alias("avg_slip"),
    )


def slowest_corners(labelled: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` corner passes with the lowest rounded apex speed per session, ties by ``corner_id``."""
    p = window_passes(labelled).filter(F.col("apex_v").isNotNull())
    p = p.withColumn("apex_r", rounded("apex_v", 1))
    w = Window.partitionBy("session_id").orderBy("apex_r", "corner_id")
    return (
        p.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select(
            "session_id",
            F.col("rank").cast("int").alias("rank"),
            "corner_id",
            "lap",
            "corner_num",
            F.col("apex_r").alias("apex_speed_kmh"),
            rounded("peak_g", 3).alias("peak_lat_g"),
            rounded("brk", 1).alias("avg_brake_pct"),
        )
    )


def corner_apex_rank(labelled: DataFrame) -> DataFrame:
    """Rank laps at each corner number by apex speed (fastest first), with the gap to the corner's mean."""
    p = window_passes(labelled)
    w = Window.partitionBy("session_id", "corner_num")
    return p.select(
        "session_id",
        "corner_num",
        F.col("lap").alias("lap_number"),
        rounded("apex_v", 1).alias("apex_speed_kmh"),
        F.rank().over(w.orderBy(F.col("apex_v").desc_nulls_last())).cast("int").alias("speed_rank"),
        rounded("peak_g", 3).alias("peak_lat_g"),
        rounded(F.col("apex_v") - F.avg("apex_v").over(w), 1).alias("vs_corner_avg"),
    )


def consistency_by_driver(apexes: DataFrame, manifests: DataFrame, track_corners: DataFrame) -> DataFrame:
    """Spread of each driver's apex speed at each corner place of a track, over all sessions and cars.

    ``apexes`` carries ``lap_dist_m``, which decides the place: the corner
    whose stretch of the track holds the apex.  Where a lap has several
    apexes in one corner, the slowest counts.
    """
    places = track_corners.select("track_id", "corner_id", "start_m", "end_m")
    inside = (F.col("lap_dist_m") >= F.col("start_m")) & (F.col("lap_dist_m") < F.col("end_m"))
    placed = (
        apexes.join(manifests.select("session_id", "driver_id", "track_id"), "session_id")
        .join(places, "track_id")
        .filter(inside)
        .groupBy("driver_id", "track_id", *LAP_KEYS, "corner_num")
        .agg(F.min("corner_id").alias("corner_id"), F.first("apex_speed_kmh").alias("v"))
    )
    passes = placed.groupBy("driver_id", "track_id", "corner_id", *LAP_KEYS).agg(F.min("v").alias("v"))
    return passes.groupBy("driver_id", "track_id", "corner_id").agg(
        F.count_distinct("session_id").alias("sessions"),
        F.count(F.lit(1)).alias("passes"),
        F.avg("v").alias("avg_apex_speed_kmh"),
        F.min("v").alias("min_apex_speed_kmh"),
        F.max("v").alias("max_apex_speed_kmh"),
        (F.max("v") - F.min("v")).alias("apex_speed_range_kmh"),
        F.coalesce(F.stddev_samp("v"), F.lit(0.0)).alias("apex_consistency"),
    )
