"""Per-lap ordered windows that split long laps across tasks.

A window partitioned by lap puts every row of a lap into one task.  Laps grow
with the logging rate, so instead:

1. Rows get their exact position in the lap from chunk offsets: rows are
   bucketed by a monotone function of the order key, each bucket is ranked
   locally, and a small table of bucket sizes gives each bucket's offset.
2. Rows are cut into chunks of ``rows_per_chunk`` positions.  A row near a
   chunk edge is also copied into the neighbouring chunk as a halo row, so a
   frame reaching ``before`` rows back or ``after`` rows ahead sees exactly
   the rows it would see in the whole lap.

Windows then partition by ``(session_id, lap_number, _chunk)`` and order by
``pos``; results are kept for ``_primary`` rows only.  Whole-lap values come
from lap aggregates joined back, never from whole-lap windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from laptrace.sources.samples import INDEX_BUCKET

LAP_KEYS = ["session_id", "lap_number"]
ROWS_PER_CHUNK = 1 << 16
# Frame reach of the per-lap features: 119 rows back (rolling window), 60 rows either side (corner windows).
DEFAULT_BEFORE = 119
DEFAULT_AFTER = 60


def positioned(
    df: DataFrame,
    order: list[Column] | None = None,
    bucket: Column | None = None,
    keys: list[str] = LAP_KEYS,
) -> DataFrame:
    """Adds ``pos``: 0-based position of the row in its lap (or other ``keys``) by ``order``.

    ``bucket`` must be non-decreasing in ``order`` (default: ``sample_idx``
    in blocks of 65,536).  Bucket sizes per lap are a small table whose
    running sum gives each bucket's first position.
    """
    if bucket is None and order is None and "_bucket" in df.columns:
        bucket = F.col("_bucket")
    order = order or [F.col("sample_idx")]
    bucket = bucket if bucket is not None else F.floor(F.col("sample_idx") / INDEX_BUCKET)
    df = df.withColumn("_bucket", bucket)
    sizes = df.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*keys, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    local = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    return (
        df.withColumn("_rank", F.row_number().over(local))  # before the join, which would lose the order
        .join(offsets, [*keys, "_bucket"], "left")
        .withColumn("pos", F.col("_off") + F.col("_rank") - 1)
        .drop("_bucket", "_off", "_rank")
    )


def with_halos(
    df: DataFrame, before: int = DEFAULT_BEFORE, after: int = DEFAULT_AFTER, rows_per_chunk: int = ROWS_PER_CHUNK
) -> DataFrame:
    """Assigns ``_chunk`` by position and copies edge rows into neighbouring chunks (``_primary`` false)."""
    if rows_per_chunk < max(before, after, 1):
        raise ValueError("rows_per_chunk must be at least the frame reach")
    k = F.floor(F.col("pos") / rows_per_chunk)
    r = F.col("pos") - k * rows_per_chunk
    copies = F.array(
        F.struct(k.alias("c"), F.lit(True).alias("p")),
        F.when(r >= rows_per_chunk - before, F.struct((k + 1).alias("c"), F.lit(False).alias("p"))),
        F.when((r < after) & (k > 0), F.struct((k - 1).alias("c"), F.lit(False).alias("p"))),
    )
    return (
        df.withColumn("_copy", F.explode(F.filter(copies, lambda x: x.isNotNull())))
        .withColumn("_chunk", F.col("_copy.c"))
        .withColumn("_primary", F.col("_copy.p"))
        .drop("_copy")
    )


def lap_frames(
    df: DataFrame,
    before: int = DEFAULT_BEFORE,
    after: int = DEFAULT_AFTER,
    rows_per_chunk: int = ROWS_PER_CHUNK,
    order: list[Column] | None = None,
    bucket: Column | None = None,
) -> DataFrame:
    """``positioned`` then ``with_halos``: ready for ``chunk_window`` frames.

    Rows that bring their position by sample index, ``pos``, keep it.
    """
    known = "pos" in df.columns and order is None
    return with_halos(df if known else positioned(df, order, bucket), before, after, rows_per_chunk)


def is_chunked(df: DataFrame) -> bool:
    return "_chunk" in df.columns


def chunk_window(df: DataFrame) -> WindowSpec:
    """Lap rows in order: by chunk when ``df`` carries chunks, else the whole lap by ``sample_idx``."""
    if is_chunked(df):
        return Window.partitionBy(*LAP_KEYS, "_chunk").orderBy("pos")
    return Window.partitionBy(*LAP_KEYS).orderBy("sample_idx")


def primary(df: DataFrame) -> DataFrame:
    """Drops halo copies and the chunk bookkeeping."""
    if not is_chunked(df):
        return df
    return df.filter(F.col("_primary")).drop("_chunk", "_primary")


def lap_aggregate(df: DataFrame, *aggs: Column) -> DataFrame:
    """One row per lap of ``aggs`` over the lap's own rows (halo copies excluded)."""
    base = df.filter(F.col("_primary")) if is_chunked(df) else df
    return base.groupBy(*LAP_KEYS).agg(*aggs)


def with_lap_values(df: DataFrame, *aggs: Column) -> DataFrame:
    """Adds lap-level values to every row: a lap aggregate joined back on the lap key."""
    return df.join(lap_aggregate(df, *aggs), LAP_KEYS, "left")
