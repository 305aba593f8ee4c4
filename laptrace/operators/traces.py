"""Signals along a session or a lap: stretches without values, and laps resampled by distance."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laptrace.operators.lapframes import LAP_KEYS, ROWS_PER_CHUNK, chunk_window, lap_frames, positioned, primary


def unbroken_runs(
    rows: DataFrame, keys: list[str], largest: list[str] | None = None, rows_per_block: int = ROWS_PER_CHUNK
) -> DataFrame:
    """Runs of rows at consecutive positions within ``keys``: their ``first`` and ``last`` row and the number of ``rows``.

    ``rows`` holds the keys and a struct ``row`` that begins with ``pos``; of
    the columns ``largest`` each run has the largest value.  Runs are first
    found within blocks of positions; those that touch a block's edge, at most
    two per key and block, are then joined with their neighbours.
    """
    peaks = [F.max(c).alias(c) for c in largest or []]
    blocks = [*keys, "block"]
    rows = rows.withColumn("block", F.floor(F.col("row.pos") / rows_per_block))
    in_block = Window.partitionBy(*blocks).orderBy("row.pos")
    runs = (
        rows.withColumn("run", F.col("row.pos") - F.row_number().over(in_block))
        .groupBy(*blocks, "run")
        .agg(F.min("row").alias("first"), F.max("row").alias("last"), F.count(F.lit(1)).alias("rows"), *peaks)
    )
    touches = (F.col("first.pos") % rows_per_block == 0) | (F.col("last.pos") % rows_per_block == rows_per_block - 1)
    runs = runs.withColumn("block", F.when(touches, F.lit(-1)).otherwise(F.col("block")))
    in_order = Window.partitionBy(*blocks).orderBy("first.pos")
    follows = F.coalesce(F.col("first.pos") == F.lag("last.pos").over(in_order) + 1, F.lit(False))
    runs = runs.withColumn("starts", F.when(follows, 0).otherwise(1)).withColumn("run", F.sum("starts").over(in_order))
    return (
        runs.groupBy(*blocks, "run")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("rows").alias("rows"), *peaks)
        .drop("block", "run")
    )


def sensor_dropouts(samples: DataFrame, signals: list[str], rows_per_block: int = ROWS_PER_CHUNK) -> DataFrame:
    """Every unbroken run of rows without a value, per session and signal; only missing values are unpivoted."""
    missing = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in signals])
    cells = positioned(samples, keys=["session_id"]).select(
        "session_id",
        F.struct("pos", "sample_idx", "lap_number", "ts").alias("row"),
        F.explode(F.array_compact(missing)).alias("signal"),
    )
    whole = unbroken_runs(cells, ["session_id", "signal"], rows_per_block=rows_per_block)
    return whole.select(
        "session_id",
        "signal",
        F.col("first.sample_idx").alias("first_sample_idx"),
        F.col("last.sample_idx").alias("last_sample_idx"),
        F.col("first.lap_number").alias("lap_number"),
        F.col("first.ts").alias("start_ts"),
        "rows",
        ((F.unix_micros("last.ts") - F.unix_micros("first.ts")) / 1e6).alias("duration_s"),
    )


def align_by_distance(
    samples: DataFrame, lengths: DataFrame, values: list[str], steps: int = 200, rows_per_chunk: int = ROWS_PER_CHUNK
) -> DataFrame:
    """``values`` of every lap at ``steps`` equal distance steps of its track (``lengths``: session, ``length_m``).

    A grid point takes the first row that has reached it, interpolated with
    the row before.  Only rows that pass a grid point can be that first row,
    so each row is compared with its predecessor and the earliest passing row
    wins; no window spans a lap.
    """
    known = samples.filter(F.col("lap_dist_m").isNotNull()).join(lengths, "session_id")
    framed = lap_frames(known, before=1, after=0, rows_per_chunk=rows_per_chunk)
    now = F.struct(F.col("lap_dist_m").alias("at"), *values)
    rows = primary(framed.withColumn("now", now).withColumn("prev", F.lag("now").over(chunk_window(framed))))
    step = F.col("length_m") / steps
    lowest = F.greatest(F.lit(0), F.coalesce(F.floor(F.col("prev.at") / step), F.lit(0)))
    highest = F.least(F.lit(steps), F.ceil(F.col("now.at") / step))

    def dist(k):
        return k * F.col("length_m") / steps

    passed = F.filter(
        F.sequence(lowest, highest),
        lambda k: (dist(k) <= F.col("now.at")) & (F.col("prev").isNull() | (dist(k) > F.col("prev.at"))),
    )
    points = (
        rows.filter((highest >= lowest) & (F.col("prev").isNull() | (F.col("now.at") > F.col("prev.at"))))
        .select(*LAP_KEYS, "sample_idx", "length_m", "now", "prev", F.explode(passed).alias("grid_point"))
        .groupBy(*LAP_KEYS, "grid_point", "length_m")
        .agg(F.min_by(F.struct("now", "prev"), "sample_idx").alias("r"))
        .select(*LAP_KEYS, F.col("grid_point").cast("int").alias("grid_point"), dist(F.col("grid_point")).alias("dist_m"), "r.*")
        .filter((F.col("now.at") == F.col("dist_m")) | F.col("prev").isNotNull())
    )
    share = (F.col("dist_m") - F.col("prev.at")) / (F.col("now.at") - F.col("prev.at"))
    return points.select(
        *LAP_KEYS,
        "grid_point",
        "dist_m",
        *[
            F.when(F.col("now.at") == F.col("dist_m"), F.col(f"now.{c}"))
            .otherwise(F.col(f"prev.{c}") + (F.col(f"now.{c}") - F.col(f"prev.{c}")) * share)
            .alias(c)
            for c in values
        ],
    )
