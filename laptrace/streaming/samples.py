"""Streaming ingest and a live lap board.

Both read sample files as a stream with the declared schema and keep their
progress in a checkpoint folder, so a stopped job resumes where it left off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from laptrace.sources.samples import INDEX_BUCKET, KEY, SAMPLE_SCHEMA, nan_as_null
from laptrace.sources.versions import latest_version, write_version
from laptrace.streaming.blocks import BlockTable, stream_id


def sample_stream(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    """Samples under ``source`` (a file, folder or glob) as a stream."""
    reader = spark.readStream.schema(SAMPLE_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def sample_table(path: str) -> BlockTable:
    """Stored samples, one row for each key: of different rows the one received last, then the longest time step."""
    return BlockTable(path, KEY, ["received_at", "since_last_ns"], {"index_block": f"sample_idx div {INDEX_BUCKET}"})


def start_ingest(
    spark: SparkSession, source: str, table: str, checkpoint: str, available_now: bool = True, max_files: int | None = None
) -> StreamingQuery:
    """Merge each micro-batch of samples into the table at ``table`` (see ``read_ingested``).

    Rows without a key are skipped.  Resent packets and rows arriving late
    (hours after their timestamp) meet the stored rows of their block of
    sample indices, so no key is written twice, also across restarts, and no
    state holds the keys seen so far.
    """
    rows = sample_stream(spark, source, max_files).filter(F.col("session_id").isNotNull() & F.col("sample_idx").isNotNull())
    stored = sample_table(table)
    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, number: stored.merge(batch, stream_id(spark, checkpoint), number)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    """The samples that ``start_ingest`` has stored, columns unchanged."""
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SAMPLE_SCHEMA.fields)
    return sample_table(table).read(spark, schema)


def start_lap_board(
    spark: SparkSession, source: str, board: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep per-lap time and sample count of racing laps up to date at ``board``.

    The aggregate is small (one row per lap) and is written whole, as a new
    version, after each micro-batch, so a late sample updates its lap and a
    stop during a write leaves the last board in place.
    """
    rows = nan_as_null(sample_stream(spark, source).select("session_id", "sample_idx", "lap_number", "current_lap_time"))
    racing = rows.filter(F.col("lap_number") >= 1).dropDuplicates(KEY)
    laps = racing.groupBy("session_id", "lap_number").agg(
        F.max("current_lap_time").alias("lap_time_s"), F.count(F.lit(1)).alias("samples")
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_version(batch, board)

    writer = laps.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_lap_board(spark: SparkSession, board: str) -> DataFrame:
    """The board with ``is_fastest`` on every lap equal to its session's best time."""
    laps = latest_version(spark, board)
    best = F.min("lap_time_s").over(Window.partitionBy("session_id"))
    return laps.select(
        "session_id",
        "lap_number",
        "lap_time_s",
        F.col("samples").cast("long").alias("samples"),
        F.coalesce(F.col("lap_time_s") == best, F.lit(False)).alias("is_fastest"),
    )
