"""Streaming jobs: restart from the checkpoint with files arriving in parts, against batch results."""

from __future__ import annotations

import os
import tempfile

import numpy as np
from pyspark.sql import functions as F

from laptrace.plans import streams
from laptrace.sources.samples import SAMPLE_COLUMNS, SAMPLE_SCHEMA, read_samples, samples_path
from laptrace.sources.tables import read_table
from laptrace.streaming import coaching
from laptrace.streaming import samples as st
from tests.conftest import assert_frames_match, run_sql


def _split_source(spark, sf_dir, work):
    """Write the samples as several files, in two arrivals, shuffled so late rows come last."""
    raw = read_samples(spark, samples_path(sf_dir))
    src = os.path.join(work, "src")
    a, b = raw.randomSplit([0.6, 0.4], seed=11)
    a.repartition(3).write.parquet(os.path.join(src, "part=a"))
    return src, b


def test_ingest_resumes_without_loss_or_repeats(spark, sf_dir):
    work = tempfile.mkdtemp(prefix="laptrace-test-stream-")
    src, rest = _split_source(spark, sf_dir, work)
    table, ckpt = os.path.join(work, "table"), os.path.join(work, "ckpt")
    st.start_ingest(spark, src + "/*/*.parquet", table, ckpt).awaitTermination()
    rest.repartition(2).write.parquet(os.path.join(src, "part=b"))
    st.start_ingest(spark, src + "/*/*.parquet", table, ckpt).awaitTermination()
    st.start_ingest(spark, src + "/*/*.parquet", table, ckpt).awaitTermination()
    got = st.read_ingested(spark, table)
    assert got.columns == SAMPLE_COLUMNS
    keys = got.groupBy("session_id", "sample_idx").count()
    assert keys.filter(F.col("count") > 1).count() == 0
    expect = run_sql(sf_dir, streams.SAMPLE_STREAM_INGEST_SQL)
    assert got.count() == len(expect)


def test_last_received_of_conflicting_rows_stays(spark):
    """Rows made up for the test: copies of one key that differ arrive in any order, in several runs."""
    work = tempfile.mkdtemp(prefix="laptrace-test-merge-")
    table, ckpt = os.path.join(work, "table"), os.path.join(work, "ckpt")
    arrivals = [[(1, 5, 20, 7, 1), (1, 6, 20, 7, 1)], [(1, 5, 10, 9, 2), (2, 5, 10, None, 2)], [(1, 6, 30, 1, 3), (2, 5, 10, 4, 3), (1, 1 << 20, 1, 1, 3)], []]
    for n, rows in enumerate(arrivals):
        made = spark.createDataFrame(rows, "session_id long, sample_idx long, at int, since_last_ns long, lap_number int")
        made = made.withColumn("received_at", F.timestamp_seconds("at")).drop("at")
        full = made.select(*[(F.col(f.name) if f.name in made.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in SAMPLE_SCHEMA])
        full.write.parquet(os.path.join(work, f"src/part={n}"))
        st.start_ingest(spark, work + "/src/*/*.parquet", table, ckpt, max_files=1).awaitTermination()
    got = {(r.session_id, r.sample_idx): r.lap_number for r in st.read_ingested(spark, table).collect()}
    assert got == {(1, 5): 1, (1, 6): 3, (2, 5): 3, (1, 1 << 20): 3}
    assert st.read_ingested(spark, table).count() == 4


def test_a_batch_merges_once(spark):
    """Stopped after the ledger was written but before the stream noted it, a batch comes again."""
    from laptrace.streaming.blocks import BlockTable

    table = BlockTable(tempfile.mkdtemp(prefix="laptrace-test-blocks-") + "/t", ["k"], ["v"], {"b": "k div 10"})
    for stream, number, rows in [("s", 0, [(1, 1), (11, 1)]), ("s", 1, [(1, 2), (21, 5)]), ("s", 1, [(1, 9)]), ("other", 0, [(1, 3)])]:
        table.merge(spark.createDataFrame(rows, "k long, v long"), stream, number)
    assert sorted(map(tuple, table.read(spark, "k long, v long").collect())) == [(1, 3), (11, 1), (21, 5)]


def test_lap_board_matches_batch_after_restart(spark, sf_dir):
    work = tempfile.mkdtemp(prefix="laptrace-test-board-")
    src, rest = _split_source(spark, sf_dir, work)
    board, ckpt = os.path.join(work, "board"), os.path.join(work, "ckpt")
    st.start_lap_board(spark, src + "/*/*.parquet", board, ckpt).awaitTermination()
    rest.repartition(2).write.parquet(os.path.join(src, "part=b"))
    st.start_lap_board(spark, src + "/*/*.parquet", board, ckpt).awaitTermination()
    assert_frames_match(st.read_lap_board(spark, board), run_sql(sf_dir, streams.LIVE_LAP_BOARD_SQL),
                        ["session_id", "lap_number"])


def test_coaching_corrects_itself_for_late_rows(spark, data_dir):
    """Shuffled rows arrive in three runs; the odd rows of every lap, its first ones among them, come last."""
    work = tempfile.mkdtemp(prefix="laptrace-test-coach-")
    raw = read_samples(spark, samples_path(data_dir))
    board, ckpt = os.path.join(work, "board"), os.path.join(work, "ckpt")
    late = F.col("sample_idx") % 3
    corners = read_table(spark, data_dir, "track_corners")
    for n in (1, 2, 0):
        raw.where(late == n).orderBy(F.hash("sample_idx", "session_id")).repartition(2).write.parquet(os.path.join(work, f"src/part={n}"))
        cars = streams.session_cars(spark, data_dir)
        coaching.start_coaching(spark, work + "/src/*/*.parquet", cars, corners, board, ckpt, max_files=1).awaitTermination()
    expect = run_sql(data_dir, streams.LIVE_CORNER_COACHING_SQL)
    assert len(expect) > 100
    assert_frames_match(coaching.read_coaching(spark, board), expect, ["session_id", "lap_number", "corner_id"], abs_=1e-6)


def test_clock_between_rows():
    """Made-up lap: one row without distance, one without clock, one step back."""
    rows = [(0, 100.0, 1.0), (1, np.nan, 2.0), (2, 110.0, 3.0), (3, 105.0, 4.0), (4, 120.0, np.nan), (5, 140.0, 7.0), (6, 150.0, 8.0)]
    got = coaching.clock_at(np.array(rows, coaching.POINT), np.array([0, 5, 10, 12, 30, 45, 50, 51]))
    assert np.allclose(got, [np.nan, 2, 3, np.nan, np.nan, 7.5, 8, np.nan], equal_nan=True)


def test_registered_jobs_run(spark, sf_dir):
    assert_frames_match(streams.live_lap_board(spark, sf_dir), run_sql(sf_dir, streams.LIVE_LAP_BOARD_SQL),
                        ["session_id", "lap_number"])
    assert_frames_match(streams.sample_stream_ingest(spark, sf_dir), run_sql(sf_dir, streams.SAMPLE_STREAM_INGEST_SQL),
                        ["session_id", "sample_idx"])
