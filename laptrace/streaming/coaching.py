"""Live coaching: the time each lap loses in each corner, kept up to date while samples arrive.

The stream keeps the distance and clock of every sample of a lap as state, 24
bytes a row, since a late row can move all distances of its lap.  Whenever
rows of a lap arrive, all its corner times are worked out anew and replace
those on the board.  On a cluster, use the RocksDB state store.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from laptrace.sources.samples import nan_as_null
from laptrace.streaming.blocks import BlockTable, stream_id
from laptrace.streaming.samples import sample_stream

POINT = np.dtype([("sample_idx", "<i8"), ("distance", "<f8"), ("clock", "<f8")])
PASS = "session_id long, lap_number int, car_class string, corner_id long, corner_no int, corner_time_s double"


def clock_at(points: np.ndarray, metres: np.ndarray) -> np.ndarray:
    """Lap clock at distances from the lap's start, linear between the two rows around each; NaN where one is missing.

    ``points`` are a lap's rows by sample index.  Rows without distance are
    skipped; the row after a place is the first that reaches it.
    """
    points = points[~np.isnan(points["distance"])]
    if len(points) < 2:
        return np.full(len(metres), np.nan)
    distance = points["distance"] - points["distance"][0]
    after = np.searchsorted(np.maximum.accumulate(distance), metres)
    found = (after > 0) & (after < len(points))
    after = np.where(found, after, 1)
    d0, d1, t0, t1 = distance[after - 1], distance[after], points["clock"][after - 1], points["clock"][after]
    with np.errstate(invalid="ignore", divide="ignore"):
        return np.where(found, t0 + (t1 - t0) * (metres - d0) / (d1 - d0), np.nan)


def with_rows(points: np.ndarray, rows: pd.DataFrame) -> np.ndarray:
    """A lap's points with further rows, by sample index; repeated rows count once."""
    new = np.empty(len(rows), POINT)
    new["sample_idx"], new["distance"], new["clock"] = rows["sample_idx"], rows["distance_traveled"], rows["current_lap_time"]
    joined = np.concatenate([points, new])
    return joined[np.unique(joined["sample_idx"], return_index=True)[1]]


def corner_passes(samples: DataFrame, corners: dict[int, list[tuple[int, int, float, float]]]) -> DataFrame:
    """Corner times of every lap that gets new rows, null where a corner can't be timed (yet).

    ``samples`` is a stream of racing rows with ``track_id`` and ``car_class``
    of their session; both may still be null, until its manifest is known.
    ``corners`` lists each track's corner id, number, start and end in metres.
    """

    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        points, track, car_class = np.zeros(0, POINT), None, None
        if state.exists:
            packed, track, car_class = state.get
            points = np.frombuffer(packed, POINT)
        for rows in batches:
            points = with_rows(points, rows)
            known = rows.dropna(subset=["track_id", "car_class"])
            if len(known):
                track, car_class = int(known["track_id"].iloc[0]), known["car_class"].iloc[0]
        state.update((points.tobytes(), track, car_class))
        own = corners.get(track, [])
        if own:
            ids, numbers, starts, ends = zip(*own)
            took = clock_at(points, np.array(ends)) - clock_at(points, np.array(starts))
            yield pd.DataFrame(
                {
                    "session_id": key[0], "lap_number": key[1], "car_class": car_class, "corner_id": ids, "corner_no": numbers,
                    "corner_time_s": pd.array(np.where(np.isnan(took), None, took), "Float64"),
                }
            )

    return samples.groupBy("session_id", "lap_number").applyInPandasWithState(
        update, PASS, "points binary, track_id long, car_class string", "update", GroupStateTimeout.NoTimeout
    )


def coaching_table(path: str) -> BlockTable:
    """Corner passes as last worked out, in blocks of sessions."""
    return BlockTable(path, ["session_id", "lap_number", "corner_id"], ["updated_at"], {"session_block": "pmod(session_id, 64)"})


def start_coaching(
    spark: SparkSession,
    source: str,
    cars: DataFrame,
    corners: DataFrame,
    board: str,
    checkpoint: str,
    available_now: bool = True,
    max_files: int | None = None,
) -> StreamingQuery:
    """Keep the board of corner times at ``board`` up to date with the samples under ``source``.

    ``cars`` has ``session_id``, ``track_id`` and ``car_class``.  ``corners`` is
    a hand-made catalogue of places (a few dozen a track) and goes to every task.
    """
    places: dict[int, list[tuple[int, int, float, float]]] = {}
    for c in corners.select("track_id", "corner_id", "corner_no", "start_m", "end_m").collect():
        places.setdefault(c.track_id, []).append((c.corner_id, c.corner_no, c.start_m, c.end_m))
    columns = ["session_id", "lap_number", "sample_idx", "distance_traveled", "current_lap_time"]
    racing = nan_as_null(sample_stream(spark, source, max_files).where("lap_number >= 1").select(*columns))
    passes = corner_passes(racing.join(cars, "session_id", "left"), places)
    stored = coaching_table(board)

    def publish(batch: DataFrame, number: int) -> None:
        stored.merge(batch.withColumn("updated_at", F.current_timestamp()), stream_id(spark, checkpoint), number)

    writer = passes.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(publish)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_coaching(spark: SparkSession, board: str) -> DataFrame:
    """Every timed corner pass with the fastest pass by any car of its class, and the time lost to it."""
    passes = coaching_table(board).read(spark, f"{PASS}, updated_at timestamp").where("corner_time_s is not null")
    best = passes.groupBy("car_class", "corner_id").agg(F.min("corner_time_s").alias("best_time_s"))
    return passes.join(best, ["car_class", "corner_id"]).select(
        "session_id", "lap_number", "corner_id", "corner_no", "corner_time_s", "best_time_s",
        (F.col("corner_time_s") - F.col("best_time_s")).alias("lost_s"),
    )
