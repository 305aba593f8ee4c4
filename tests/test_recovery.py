"""Stops at awkward moments, and inputs at the edge of what a result can hold."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from laptrace.functions import corner_key
from laptrace.operators.sectors import best_sectors
from laptrace.plans import store
from laptrace.sources.versions import latest_version, write_version


def test_half_written_version_is_passed_over(spark, tmp_path):
    path = str(tmp_path / "dimension")
    assert latest_version(spark, path) is None
    write_version(spark.range(3), path)
    os.makedirs(f"{path}/v2/_temporary")  # as a stop during the next write leaves it
    assert latest_version(spark, path).count() == 3
    write_version(spark.range(5), path)
    assert latest_version(spark, path).count() == 5


def test_model_counts_as_saved_only_with_its_marker(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "shared_dir", lambda _, name: str(tmp_path / name))
    train = spark.range(20).select(F.col("id").cast("double").alias("x"), (F.col("id") * 2.0).alias("label"))

    def pipeline(penalty: float = 0.0) -> Pipeline:
        return Pipeline(stages=[VectorAssembler(inputCols=["x"], outputCol="features"), LinearRegression(regParam=penalty)])

    first = store.fitted(spark, "line", "k", pipeline, train)
    saved = [p for p in os.listdir(tmp_path / "models") if p.endswith("-saved")]
    os.rename(tmp_path / "models" / saved[0], tmp_path / "marker")  # as if the save had stopped before it
    again = store.fitted(spark, "line", "k", pipeline, train)
    assert again.stages[-1].coefficients == first.stages[-1].coefficients
    other = store.fitted(spark, "line", "k", lambda: pipeline(50.0), train)
    assert other.stages[-1].coefficients[0] < first.stages[-1].coefficients[0] - 0.1


def test_corner_ids_never_run_into_the_next_lap(spark):
    laps = spark.createDataFrame([(1, 99), (2, None)], "lap int, n int")
    assert [r[0] for r in laps.select(corner_key("lap", "n")).collect()] == [199, None]
    with pytest.raises(PySparkException, match="fewer than 100 corners"):
        spark.createDataFrame([(1, 100)], "lap int, n int").select(corner_key("lap", "n")).collect()


def test_untimed_sectors_keep_their_rows(spark):
    rows = [(1, 1, i, float(i) if i < 6 else None, float(i)) for i in range(9)]
    samples = spark.createDataFrame(rows, "session_id long, lap_number int, sample_idx long, current_lap_time double, lap_dist_pct double")
    got = {r.sector: r.best_sector_s for r in best_sectors(samples).collect()}
    assert got == {1: 2.0, 2: 2.0, 3: None}


def test_lap_completeness_against_plain_rules(spark, data_dir):
    from laptrace.plans import features, sessions
    from laptrace.sources.samples import distinct_samples

    clocks = distinct_samples(spark, data_dir, ["current_lap_time"]).toPandas()
    places = features.lap_distance(spark, data_dir).select("session_id", "sample_idx", "lap_dist_m").toPandas()
    reach = clocks.merge(places, on=["session_id", "sample_idx"]).groupby(["session_id", "lap_number"])["lap_dist_m"].max()
    times = clocks.groupby(["session_id", "lap_number"])["current_lap_time"].max()
    tracks = spark.read.parquet(f"{data_dir}/tracks.parquet").toPandas().set_index("track_id")["length_m"]
    own = spark.read.parquet(f"{data_dir}/sessions.parquet").toPandas().drop_duplicates("session_id").set_index("session_id")["track_id"]
    got = sessions.lap_completeness(spark, data_dir).toPandas()
    assert len(got) == len(times) > 0
    last = got.groupby("session_id")["lap_number"].max()
    for row in got.itertuples():
        key = (row.session_id, row.lap_number)
        length = tracks.get(own.get(row.session_id))
        covered = None if length is None or np.isnan(reach[key]) else reach[key] * 100 / length
        assert (covered is None and np.isnan(row.covered_pct)) or np.isclose(covered, row.covered_pct)
        want = True if row.lap_number < last[row.session_id] else None if covered is None else covered >= 90
        assert row.complete == want
    complete = got[got["complete"].eq(True) & got["lap_time_s"].notna()]
    best = complete.sort_values(["lap_time_s", "lap_number"]).groupby("session_id").head(1)
    assert set(best.index) == set(got.index[got["is_best"]])
