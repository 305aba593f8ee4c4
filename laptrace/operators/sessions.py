"""Reports that join telemetry with session manifests and the car, track and driver catalogues."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laptrace.config import PEDAL_MAX

SESSION_COLUMNS = [
    "session_id",
    "driver_id",
    "car_id",
    "track_id",
    "started_at",
    "game_mode",
    "weather",
    "log_rate_hz",
    "laps_planned",
    "client_version",
    "capture_file",
    "notes",
]


def latest_manifests(sessions: DataFrame) -> DataFrame:
    """One manifest per session: latest ``started_at``, then latest ``capture_file``, then a present note.

    A total order over all columns breaks any remaining tie, so the pick does
    not depend on input order or partitioning.  Text is kept as given.
    """
    s = sessions.filter(F.col("session_id").isNotNull())
    order = F.struct(
        F.col("started_at"),
        F.col("capture_file"),
        F.col("notes").isNotNull(),
        F.col("notes"),
        *[F.col(c) for c in SESSION_COLUMNS if c not in ("session_id", "started_at", "capture_file", "notes")],
    )
    row = F.struct(*[F.col(c) for c in SESSION_COLUMNS if c != "session_id"])
    return s.groupBy("session_id").agg(F.max_by(row, order).alias("m")).select("session_id", "m.*")


def session_overview(samples: DataFrame, laps: DataFrame, manifests: DataFrame) -> DataFrame:
    """One row per session seen in samples or manifests, with counts, laps and best lap time."""
    stats = samples.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("samples"),
        F.count_distinct(F.when(F.col("lap_number") >= 1, F.col("lap_number"))).alias("racing_laps"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    best = laps.groupBy("session_id").agg(F.min("lap_time_s").alias("best_lap_time_s"))
    stats = stats.join(best, "session_id", "left")
    m = manifests.select("session_id", "track_id", "car_id", "driver_id", F.lit(True).alias("_m"))
    j = stats.withColumn("_s", F.lit(True)).join(m, "session_id", "full")
    return j.select(
        "session_id",
        F.coalesce("_m", F.lit(False)).alias("has_manifest"),
        F.coalesce("_s", F.lit(False)).alias("has_samples"),
        F.coalesce("samples", F.lit(0)).cast("long").alias("samples"),
        F.coalesce("racing_laps", F.lit(0)).cast("long").alias("racing_laps"),
        "best_lap_time_s",
        "first_ts",
        "last_ts",
        "track_id",
        "car_id",
        "driver_id",
    )


def late_sample_audit(df: DataFrame, late_s: float = 10.0, chunk: int = 4096) -> DataFrame:
    """Per session: samples with both times, late arrivals, worst delay, and out-of-order arrivals.

    A row is out of order when an earlier sample of its session was stored
    after it.  The running maximum of ``received_at`` is computed in chunks
    of ``chunk`` consecutive sample indices, so a long session spreads over
    many tasks; the maximum of all earlier chunks comes from a small table of
    chunk maxima.
    """
    rec = F.unix_micros("received_at")
    d = df.select(
        "session_id",
        "sample_idx",
        rec.alias("rec"),
        ((rec - F.unix_micros("ts")) / 1e6).alias("delay"),
        F.floor(F.col("sample_idx") / chunk).alias("chunk"),
    )
    within = Window.partitionBy("session_id", "chunk").orderBy("sample_idx").rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("prev_in_chunk", F.max("rec").over(within))
    chunks = d.groupBy("session_id", "chunk").agg(F.max("rec").alias("chunk_max"))
    before = Window.partitionBy("session_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.withColumn("prev_chunks", F.max("chunk_max").over(before)).select("session_id", "chunk", "prev_chunks")
    j = d.join(chunks, ["session_id", "chunk"], "left")
    prev = F.greatest("prev_in_chunk", "prev_chunks")
    return j.groupBy("session_id").agg(
        F.count(F.col("delay")).alias("samples"),
        F.count_if(F.col("delay") > late_s).alias("late_samples"),
        F.max("delay").alias("max_delay_s"),
        F.count_if(F.col("rec") < prev).alias("out_of_order"),
    )


def track_leaderboard(laps: DataFrame, manifests: DataFrame, tracks: DataFrame, cars: DataFrame, drivers: DataFrame) -> DataFrame:
    """Best lap per track, car class and driver, ranked within track and class."""
    j = (
        laps.join(manifests.select("session_id", "track_id", "car_id", "driver_id"), "session_id")
        .join(tracks.select("track_id"), "track_id")
        .join(cars.select("car_id", F.trim("car_class").alias("car_class")), "car_id")
        .join(drivers.select("driver_id", "handle"), "driver_id")
    )
    best = j.groupBy("track_id", "car_class", "driver_id", "handle").agg(
        F.min("lap_time_s").alias("best_lap_time_s"), F.count("lap_time_s").alias("laps")
    )
    w = Window.partitionBy("track_id", "car_class").orderBy(F.col("best_lap_time_s").asc_nulls_last())
    return best.select(
        "track_id",
        "car_class",
        "driver_id",
        "handle",
        "best_lap_time_s",
        "laps",
        F.when(F.col("best_lap_time_s").isNotNull(), F.rank().over(w)).cast("int").alias("rank"),
    )


def car_class_lap_stats(racing: DataFrame, laps: DataFrame, manifests: DataFrame, cars: DataFrame) -> DataFrame:
    """Lap time and pedal-use statistics per track and car class."""
    per_session = racing.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("acceleration") / PEDAL_MAX > 0.95).alias("full"),
        F.count_if(F.col("brake") / PEDAL_MAX > 0.10).alias("braking"),
    )
    keyed = manifests.select("session_id", "track_id", "car_id").join(
        cars.select("car_id", F.trim("car_class").alias("car_class")), "car_id"
    )
    lap_part = laps.join(keyed, "session_id").groupBy("track_id", "car_class").agg(
        F.count("lap_time_s").alias("laps"), F.median("lap_time_s").alias("median_lap_time_s")
    )
    row_part = per_session.join(keyed, "session_id").groupBy("track_id", "car_class").agg(
        (F.sum("full") * 100.0 / F.sum("rows")).alias("pct_full_throttle"),
        (F.sum("braking") * 100.0 / F.sum("rows")).alias("pct_braking"),
    )
    return lap_part.join(row_part, ["track_id", "car_class"], "full").select(
        "track_id",
        "car_class",
        F.coalesce("laps", F.lit(0)).cast("long").alias("laps"),
        "median_lap_time_s",
        "pct_full_throttle",
        "pct_braking",
    )
