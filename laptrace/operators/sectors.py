"""Equal-count sectors and speed look-back/look-ahead along lap distance.

Both order a lap's rows by ``lap_dist_pct`` (nulls first) then
``sample_idx``.  Positions come from counts per percent of lap distance and
look-back frames from chunks (see ``lapframes``), so a long lap spreads over
many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laptrace.functions.expressions import rounded
from laptrace.operators.lapframes import ROWS_PER_CHUNK, chunk_window, positioned, primary, with_halos, with_lap_values

LAP_KEYS = ["session_id", "lap_number"]


def along_distance(df: DataFrame) -> DataFrame:
    """Adds ``pos``: the row's position in its lap along lap distance."""
    return positioned(
        df,
        order=[F.col("lap_dist_pct").asc_nulls_first(), F.col("sample_idx")],
        bucket=F.coalesce(F.floor("lap_dist_pct"), F.lit(-1)),
    )


def assign_sectors(df: DataFrame, n: int) -> DataFrame:
    """``sector`` 1..n: equal row counts along lap distance, earlier sectors one larger when uneven."""
    df = along_distance(with_lap_values(df, F.count(F.lit(1)).alias("_rows")))
    size, larger = F.floor(F.col("_rows") / n), F.col("_rows") % n
    in_larger = larger * (size + 1)
    sector = F.when(F.col("pos") < in_larger, F.floor(F.col("pos") / (size + 1))).otherwise(
        larger + F.floor((F.col("pos") - in_larger) / F.greatest(size, F.lit(1)))
    )
    return df.withColumn("sector", (sector + 1).cast("int")).drop("pos", "_rows")


def sector_breakdown(df: DataFrame, n: int = 5) -> DataFrame:
    """Per lap and sector: speed, g, pedals, understeer and slip (``df`` has row features and lap distance)."""
    s = assign_sectors(df, n)
    return s.groupBy(*LAP_KEYS, "sector").agg(
        rounded(F.avg("speed_kmh"), 1).alias("avg_speed_kmh"),
        rounded(F.median("speed_kmh"), 1).alias("median_speed_kmh"),
        rounded(F.max("lat_g_abs"), 3).alias("peak_lat_g"),
        rounded(F.avg("throttle_pct"), 1).alias("avg_throttle_pct"),
        rounded(F.avg("brake_pct"), 1).alias("avg_brake_pct"),
        rounded(F.avg("understeer_index"), 4).alias("avg_understeer"),
        rounded(F.avg("combined_slip_avg"), 5).alias("avg_slip"),
    )


def best_sectors(df: DataFrame, n: int = 3) -> DataFrame:
    """Sector times per lap against the session's best time in that sector."""
    times = (
        assign_sectors(df, n)
        .groupBy(*LAP_KEYS, "sector")
        .agg((F.max("current_lap_time") - F.min("current_lap_time")).alias("t"))
    )
    best = (
        times.filter(F.col("t").isNotNull())
        .groupBy("session_id", "sector")
        .agg(F.min("t").alias("best"), F.min_by("lap_number", F.struct("t", "lap_number")).alias("best_lap"))
    )
    w = Window.partitionBy("session_id", "sector").orderBy(F.col("t").asc_nulls_last())
    return (
        times.join(best, ["session_id", "sector"], "left")  # a sector that no lap has timed keeps its rows
        .select(
            *LAP_KEYS,
            "sector",
            rounded("t", 3).alias("sector_time_s"),
            rounded("best", 3).alias("best_sector_s"),
            F.col("best_lap").cast("int").alias("best_lap"),
            rounded(F.col("t") - F.col("best"), 3).alias("gap_to_best_s"),
            F.when(F.col("t").isNotNull(), F.rank().over(w)).cast("int").alias("sector_rank"),
        )
    )


def speed_lag_lead(
    df: DataFrame, offset: int = 12, lo: float = 10.0, hi: float = 90.0, rows_per_chunk: int = ROWS_PER_CHUNK
) -> DataFrame:
    """Speed now, ``offset`` rows back and ahead along lap distance; kept for ``lo``..``hi`` percent after the window."""
    df = with_halos(along_distance(df), offset, offset, rows_per_chunk)
    w = chunk_window(df)
    now = F.col("speed_kmh")
    df = primary(df.withColumns({"ago": F.lag(now, offset).over(w), "ahead": F.lead(now, offset).over(w)}))
    out = df.select(
        "session_id",
        "sample_idx",
        "lap_number",
        "lap_dist_pct",
        now.alias("now"),
        "ago",
        "ahead",
        "track_section",
        "gear",
    )
    return out.filter(F.col("lap_dist_pct").between(lo, hi)).select(
        "session_id",
        "sample_idx",
        "lap_number",
        rounded("lap_dist_pct", 2).alias("dist_pct"),
        rounded("now", 1).alias("speed_now"),
        rounded("ago", 1).alias("speed_1s_ago"),
        rounded("ahead", 1).alias("speed_1s_ahead"),
        rounded(F.col("now") - F.col("ago"), 1).alias("accel_1s"),
        "track_section",
        "gear",
    )


def speed_lag_lead_slice(
    df: DataFrame, offset: int = 12, lo: float = 10.0, hi: float = 90.0, limit: int = 20
) -> DataFrame:
    """For each session's last racing lap: filter to ``lo``..``hi`` percent first, then look back and ahead.

    Only the first ``limit`` rows along lap distance are kept: a short excerpt
    for a table in a report.
    """
    last = df.groupBy("session_id").agg(F.max("lap_number").alias("lap_number"))
    kept = df.join(last, LAP_KEYS, "left_semi").filter(F.col("lap_dist_pct").between(lo, hi))
    # The excerpt's last row looks ``offset`` rows ahead; nothing further is needed.
    kept = along_distance(kept).filter(F.col("pos") < limit + offset)
    w = Window.partitionBy(*LAP_KEYS).orderBy("pos")
    now = F.col("speed_kmh")
    ago = F.lag(now, offset).over(w)
    out = kept.select(
        "session_id",
        (F.col("pos") + 1).cast("int").alias("row_num"),
        "lap_number",
        rounded("lap_dist_pct", 2).alias("dist_pct"),
        rounded(now, 1).alias("speed_kmh"),
        rounded(ago, 1).alias("speed_1s_ago"),
        rounded(F.lead(now, offset).over(w), 1).alias("speed_1s_ahead"),
        rounded(now - ago, 1).alias("speed_change_1s"),
    )
    return out.filter(F.col("row_num") <= limit)
