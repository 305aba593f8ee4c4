"""Stored-table jobs: ingest against SQL, feature table against the single jobs, incremental refresh."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from laptrace.plans import features, tables
from laptrace.operators import pipeline
from laptrace.plans.tables import validate_samples
from laptrace.session import shared_dir, source_tag
from laptrace.sources.samples import read_samples, samples_path
from tests.conftest import assert_frames_match, run_sql


def test_raw_ingest_matches_sql(spark, data_dir):
    assert_frames_match(tables.raw_sample_ingest(spark, data_dir), run_sql(data_dir, tables.RAW_SAMPLE_INGEST_SQL),
                        ["session_id", "sample_idx"])


def test_ingest_rejects_conflicts_and_bad_rows(spark):
    from laptrace.sources.samples import SAMPLE_SCHEMA

    base = {f.name: None for f in SAMPLE_SCHEMA.fields}

    def row(**kw):
        r = dict(base, session_id=1, sample_idx=0, lap_number=1, since_last_ns=0, speed=10.0)
        r.update(kw)
        return tuple(r[f.name] for f in SAMPLE_SCHEMA.fields)

    rows = [
        row(sample_idx=0), row(sample_idx=0),  # an exact repeat counts once
        row(sample_idx=1, speed=1.0), row(sample_idx=1, speed=2.0),  # conflicting rows for one key
        row(sample_idx=2, lap_number=-1),
        row(sample_idx=3, since_last_ns=-5),
        row(sample_idx=4, speed=float("nan"), wheel_on_rumble_strip_front_left="TRUE"),
    ]
    clean, rejected = validate_samples(spark.createDataFrame(rows, SAMPLE_SCHEMA))
    got = {r.sample_idx: r for r in clean.collect()}
    assert sorted(got) == [0, 4]
    assert got[4].speed is None and got[4].wheel_on_rumble_strip_front_left is None
    reasons = sorted((r.sample_idx, r.reason) for r in rejected.collect())
    assert [i for i, _ in reasons] == [1, 1, 2, 3]


def test_feature_table_agrees_with_single_jobs(spark, sf_dir):
    ft = tables.feature_rows(spark, sf_dir)
    assert ft.columns == ["session_id", "sample_idx", *pipeline.FEATURE_COLUMNS]
    for job, cols in [
        (features.lap_distance, ["lap_dist_m", "lap_dist_pct"]),
        (features.speed_delta, ["speed_delta_kmh_s"]),
        (features.rolling_window_features, ["roll_speed_mean", "roll_speed_std", "roll_slip_mean"]),
        (features.delta_time_to_best, ["delta_time_s"]),
        (features.handling_indices, ["understeer_index", "wheel_lock_flag", "tire_temp_deg_proxy"]),
    ]:
        other = job(spark, sf_dir).select("session_id", "sample_idx", *[F.col(c).alias(f"o_{c}") for c in cols])
        j = ft.join(other, ["session_id", "sample_idx"], "full")
        def differs(c):
            a, b = F.col(c), F.col(f"o_{c}")
            return (a.isNull() != b.isNull()) | (F.abs(a - b) > 1e-9)

        cond = differs(cols[0])
        for c in cols[1:]:
            cond = cond | differs(c)
        bad = j.filter(cond).count()
        assert bad == 0, job.__name__


def test_incremental_refresh_equals_full_build(spark, sf_dir):
    work = tempfile.mkdtemp(prefix="laptrace-test-inc-")
    src = os.path.join(work, "src")
    store = os.path.join(work, "store")
    raw = read_samples(spark, samples_path(sf_dir))
    first = raw.filter(F.col("session_id") % 3 == 0)
    first.write.parquet(os.path.join(src, "samples.parquet"))
    tables.refresh_features(spark, src, store)
    raw.write.mode("overwrite").parquet(os.path.join(work, "full", "samples.parquet"))
    full_src = os.path.join(work, "full")
    tables.refresh_features(spark, full_src, store)
    again = tables.refresh_features(spark, full_src, store)
    got = again.select("session_id", "sample_idx", *pipeline.FEATURE_COLUMNS)
    expect = tables.feature_rows(spark, sf_dir)
    assert got.count() == expect.count()
    assert got.select("session_id", "sample_idx").exceptAll(expect.select("session_id", "sample_idx")).count() == 0
    diff = got.join(expect.select("session_id", "sample_idx", F.col("delta_time_s").alias("e")), ["session_id", "sample_idx"])
    assert diff.filter(~F.col("delta_time_s").eqNullSafe(F.col("e"))).count() == 0


def test_refresh_reads_only_files_with_changed_sessions(spark, small_dir, monkeypatch):
    work = tempfile.mkdtemp(prefix="laptrace-test-files-")
    src, store = os.path.join(work, "src"), os.path.join(work, "store")
    raw = read_samples(spark, samples_path(small_dir))
    ids = [r.session_id for r in raw.where("lap_number >= 1").groupBy("session_id").count().orderBy("session_id").limit(4).collect()]

    def add(condition, mode="append"):
        raw.where(condition).coalesce(1).write.mode(mode).parquet(samples_path(src))

    def rows():
        built = []
        monkeypatch.setattr(tables.pipeline, "build_features", lambda df, real=pipeline.build_features: built.append({r.session_id for r in df.select("session_id").distinct().collect()}) or real(df))
        got = tables.refresh_features(spark, src, store).groupBy("session_id").count().collect()
        monkeypatch.undo()
        return built, {r.session_id: r["count"] for r in got}

    whole = {r.session_id: r["count"] for r in raw.where("lap_number >= 1").select("session_id", "sample_idx").distinct().groupBy("session_id").count().collect()}
    add(f"session_id = {ids[0]}")
    add(f"session_id = {ids[1]} AND sample_idx % 2 = 0")
    assert rows()[0] == [{ids[0], ids[1]}]
    assert rows()[0] == []
    add(f"session_id = {ids[1]} AND sample_idx % 2 = 1 OR session_id = {ids[2]}")
    assert rows() == ([{ids[1], ids[2]}], {i: whole[i] for i in ids[:3]})
    add(f"session_id = {ids[3]}", "overwrite")  # all earlier files are gone
    assert rows() == ([{ids[3]}], {ids[3]: whole[ids[3]]})


def test_exported_summaries_read_back_unchanged(spark, data_dir):
    from laptrace.operators import pipeline
    from laptrace.session import shared_dir, source_tag
    from laptrace.sources.samples import distinct_samples
    from laptrace.sources.tables import read_csv

    for _ in range(2):  # a second run replaces the files
        counts = {r.table_name: r["rows"] for r in tables.summary_tables_export(spark, data_dir).collect()}
    assert set(counts) == {"features_per_lap", "features_per_corner", "corner_clusters"}
    laps = pipeline.lap_summary_from_samples(distinct_samples(spark, data_dir, pipeline.RAW_FEATURE_INPUTS))
    folder = shared_dir(spark, f"exports/{source_tag(data_dir)}")
    stored = read_csv(spark, f"{folder}/features_per_lap", laps.schema)
    keys = ["session_id", "lap_number"]
    assert counts["features_per_lap"] == stored.count() == laps.count()
    exact = [c for c in laps.columns if "max" in c or "min" in c or c in keys]  # means may differ by summation order
    assert sorted(map(str, stored.select(exact).collect())) == sorted(map(str, laps.select(exact).collect()))
    for name in counts:
        assert spark.read.text(f"{folder}/{name}").first() is not None


def test_analysis_tables_store_each_feature_row_once(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="laptrace-test-saved-")
    for name in os.listdir(small_dir):
        os.symlink(os.path.join(small_dir, name), os.path.join(folder, name))
    counts = {r.table_name: r.rows for r in tables.analysis_tables_save(spark, folder, "laptrace_once").collect()}
    assert counts["telemetry"] == tables.feature_rows(spark, folder).count()
    assert counts["lap_summary"] == spark.table("laptrace_once.telemetry").select("session_id", "lap_number").distinct().count()
    assert not os.path.exists(shared_dir(spark, f"tables/features_{source_tag(folder)}"))
