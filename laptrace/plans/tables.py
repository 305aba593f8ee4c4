"""Jobs that build and store tables: clean samples, features, laps, catalog tables and refreshes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from laptrace.functions.expressions import guarded_corr, row_mean
from laptrace.operators import corners as corner_ops
from laptrace.operators import pipeline
from laptrace.operators.lapframes import lap_frames
from laptrace.session import shared_dir, source_tag
from laptrace.sources.samples import (
    CLEAN_SAMPLE_SCHEMA,
    INDEX_BUCKET,
    KEY,
    SAMPLE_COLUMNS,
    SAMPLE_SCHEMA,
    distinct_samples,
    nan_as_null,
    parse_flags,
    read_samples,
    samples_path,
)
from laptrace.sources.stored import cleaned, source_files
from laptrace.sources.tables import clustered, read_csv, write_csv, write_parquet, written
from laptrace.sources.versions import latest_version, write_version


# ------------------------------------------------------------------ raw ingest


def validated_samples(raw: DataFrame) -> DataFrame:
    """Raw samples with a ``reason`` column: null for the one kept row of a clean key, else why it is rejected.

    Required keys must be present, laps non-negative and time steps
    non-negative or null.  Exact repeats count once; a key carried by two
    different valid rows is rejected as a whole.  NaN becomes null and rumble
    flags become boolean.

    Valid rows take one exchange, on the session and a block of sample
    indices, so all copies of a key meet in one task while a long session
    still spreads over many; a single window over the key then finds the
    smallest and largest copy (equal only when every copy is the same row)
    and numbers the copies.
    """
    df = parse_flags(nan_as_null(raw))
    reason = (
        F.when(F.col("session_id").isNull(), "session_id is null")
        .when(F.col("sample_idx").isNull(), "sample_idx is null")
        .when(F.col("lap_number").isNull(), "lap_number is null")
        .when(F.col("lap_number") < 0, "lap_number is negative")
        .when(F.col("since_last_ns") < 0, "since_last_ns is negative")
    )
    df = df.withColumn("reason", reason)
    bad = df.filter(F.col("reason").isNotNull())
    cols = [c for c in df.columns if c != "reason"]
    good = (
        df.filter(F.col("reason").isNull())
        .withColumn("_block", F.floor(F.col("sample_idx") / INDEX_BUCKET))
        .repartition("session_id", "_block")
    )
    key = Window.partitionBy("session_id", "_block", "sample_idx").orderBy("sample_idx")
    whole = key.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    row = F.struct(*cols)
    marked = good.select(
        *cols,
        F.min(row).over(whole).eqNullSafe(F.max(row).over(whole)).alias("_same"),
        F.row_number().over(key).alias("_copy"),
    )
    checked = marked.filter(~F.col("_same") | (F.col("_copy") == 1)).select(
        *cols, F.when(~F.col("_same"), F.lit("different rows share the key")).alias("reason")
    )
    return checked.unionByName(bad)


def validate_samples(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw samples into clean rows (one per key) and rejected rows with a reason."""
    v = validated_samples(raw)
    return v.filter(F.col("reason").isNull()).drop("reason"), v.filter(F.col("reason").isNotNull())


def raw_sample_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate raw samples, quarantine rejects, and store the clean table partitioned by session.

    One pass writes both outputs: ``outcome=clean`` holds the clean table and
    ``outcome=rejected`` the quarantine with its reasons, each partitioned by
    session and sorted by sample index within its files.
    """
    v = validated_samples(read_samples(spark, samples_path(data_dir)))
    v = v.withColumn("outcome", F.when(F.col("reason").isNull(), "clean").otherwise("rejected"))
    path = shared_dir(spark, f"tables/ingest_{source_tag(data_dir)}")
    write_parquet(v.sortWithinPartitions("outcome", "session_id", "sample_idx"), path, ["outcome", "session_id"])
    return spark.read.schema(CLEAN_SAMPLE_SCHEMA).parquet(f"{path}/outcome=clean").select(*SAMPLE_COLUMNS)


# -------------------------------------------------------------- feature tables


def feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-sample feature table, not stored."""
    return pipeline.build_features(distinct_samples(spark, data_dir, pipeline.RAW_FEATURE_INPUTS, by_lap=True))


def feature_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the per-sample feature table from raw samples and store it partitioned by session."""
    return written(spark, feature_rows(spark, data_dir), f"features_{source_tag(data_dir)}", ["session_id"], "sample_idx").select(
        "session_id", "sample_idx", *pipeline.FEATURE_COLUMNS
    )


def lap_summary_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the feature table to one row per lap with 29 statistics and store it."""
    samples = distinct_samples(spark, data_dir, pipeline.RAW_FEATURE_INPUTS)
    return written(spark, pipeline.lap_summary_from_samples(samples), f"lap_summary_{source_tag(data_dir)}")


def analysis_tables_save(spark: SparkSession, data_dir: str, database: str = "laptrace") -> DataFrame:
    """Store telemetry, corners and lap_summary as catalog tables, replacing old copies; list row counts."""
    location = shared_dir(spark, f"warehouse/{database}.db")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    corner_df = lap_frames(
        distinct_samples(
            spark, data_dir, ["speed", "distance_traveled", "acceleration_x", "brake", "acceleration"], by_lap=True
        ),
        before=60,
        after=60,
    )
    tables = {
        "telemetry": lambda: feature_rows(spark, data_dir).select("session_id", "sample_idx", *pipeline.FEATURE_COLUMNS),
        "corners": lambda: corner_ops.corner_catalog(corner_df, corner_ops.detect_corners(corner_df)),
        "lap_summary": lambda: pipeline.lap_summary(spark.table(f"{database}.telemetry")),  # the features as just stored
    }
    counts = []
    for name, build in tables.items():
        # Tables live at fixed paths in the shared folder, so a new session replaces the files of an earlier one.
        build().write.mode("overwrite").option("path", f"{location}/{name}").saveAsTable(f"{database}.{name}")
        counts.append(spark.table(f"{database}.{name}").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows"
        ))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def summary_tables_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the lap, corner and corner-tier tables as CSV files with headers; list the records written.

    Each table replaces its earlier copy in the ``exports`` folder of this source.
    """
    from laptrace.plans.corners import corner_rows
    from laptrace.plans.models import corner_tiers

    samples = distinct_samples(spark, data_dir, pipeline.RAW_FEATURE_INPUTS)
    tables = {
        "features_per_lap": pipeline.lap_summary_from_samples(samples),
        "features_per_corner": corner_rows(spark, data_dir),
        "corner_clusters": corner_tiers(spark, data_dir),
    }
    folder = shared_dir(spark, f"exports/{source_tag(data_dir)}")
    counts = []
    for name, df in tables.items():
        write_csv(df, f"{folder}/{name}")
        stored = read_csv(spark, f"{folder}/{name}", df.schema)
        counts.append(stored.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows"))
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


# -------------------------------------------------------------- incremental


FILE = ["file_name", "file_size", "modified_ms"]


def _file_sessions(rows: DataFrame) -> DataFrame:
    """Which sessions each file of a scan holds; reads no other column."""
    meta = F.col("_metadata")
    return rows.select(
        meta["file_name"].alias("file_name"), meta["file_size"].alias("file_size"),
        F.unix_millis(meta["file_modification_time"]).alias("modified_ms"), "session_id",
    ).distinct()


def refresh_features(spark: SparkSession, data_dir: str, store: str) -> DataFrame:
    """Bring the stored feature table at ``store`` up to date with the samples in ``data_dir``.

    A ledger lists the sessions of every file read so far.  Sessions in new,
    changed or missing files are rebuilt whole, from just the files that hold
    them, and their partitions overwritten (dynamic partition overwrite, so
    other sessions are untouched); then a new version of the ledger is
    written.  A stop at any point only makes the next run rebuild those
    sessions again, so no row is lost or repeated.  Without a change, no
    sample is read.
    """
    paths: dict[tuple, list[str]] = {}
    for path, size, modified in source_files(spark, samples_path(data_dir)):
        name = path.rsplit("/", 1)[-1]
        if name[0] not in "._":
            paths.setdefault((name, size, modified), []).append(path)
    table_path, ledger_path = f"{store}/features", f"{store}/_files"
    ledger = latest_version(spark, ledger_path)
    if ledger is None:
        ledger = spark.createDataFrame([], "file_name string, file_size long, modified_ms long, session_id long")
    present = spark.createDataFrame(list(paths) or [("", 0, 0)], "file_name string, file_size long, modified_ms long")
    known = {tuple(r) for r in ledger.select(*FILE).distinct().collect()}  # as many rows as the folder has files
    if known != set(paths):
        new = [p for key, own in paths.items() if key not in known for p in own]
        kept = ledger.join(present, FILE, "left_semi")
        fresh = _file_sessions(spark.read.schema(SAMPLE_SCHEMA).parquet(*new)) if new else ledger.limit(0)
        gone = ledger.join(present, FILE, "left_anti")
        todo = fresh.select("session_id").union(gone.select("session_id")).distinct().checkpoint()
        ledger = kept.unionByName(fresh).checkpoint()
        holding = [p for r in ledger.join(todo, "session_id").select(*FILE).distinct().collect() for p in paths[tuple(r)]]
        if holding:
            raw = spark.read.schema(SAMPLE_SCHEMA).parquet(*holding).join(todo, "session_id", "left_semi").where("lap_number >= 1")
            feats = pipeline.build_features(cleaned(raw.select(*KEY, "lap_number", *pipeline.RAW_FEATURE_INPUTS)).drop("index_block"))
            previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
            spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
            try:
                clustered(feats, ["session_id"], "sample_idx").write.mode("overwrite").partitionBy("session_id").parquet(table_path)
            finally:
                spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
        ledger = write_version(ledger, ledger_path)
    return spark.read.parquet(table_path).join(ledger.select("session_id").distinct(), "session_id", "left_semi")


def incremental_feature_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored feature table for new or changed sessions; report rows and laps per session."""
    feats = refresh_features(spark, data_dir, shared_dir(spark, f"tables/refresh_{source_tag(data_dir)}"))
    return feats.groupBy("session_id").agg(
        F.count_distinct("session_id", "sample_idx").alias("racing_rows"),
        F.count_distinct("lap_number").alias("laps"),
    )


def _ingest_select() -> str:
    from laptrace.plans.sql_parts import _clean_list

    cols = []
    for c in SAMPLE_COLUMNS:
        if "rumble" in c:
            cols.append(f"CASE WHEN {c} = 'True' THEN true WHEN {c} = 'False' THEN false END AS {c}")
        else:
            cols.append(_clean_list([c]))
    return ", ".join(cols)


RAW_SAMPLE_INGEST_SQL = f"""
WITH v AS (SELECT DISTINCT {_ingest_select()} FROM samples
  WHERE session_id IS NOT NULL AND sample_idx IS NOT NULL AND lap_number IS NOT NULL AND lap_number >= 0
    AND (since_last_ns IS NULL OR since_last_ns >= 0)),
k AS (SELECT *, count(*) OVER (PARTITION BY session_id, sample_idx) AS variants FROM v)
SELECT {', '.join(SAMPLE_COLUMNS)} FROM k WHERE variants = 1
"""


# Engineered numeric feature columns whose lap means are compared with lap time.
ENGINEERED = [
    "lap_dist_m", "lap_dist_pct", "throttle_norm", "brake_norm", "steer_norm", "speed_kmh", "speed_delta_kmh_s",
    "power_kw", "g_lateral", "g_longitudinal", "tire_temp_avg", "tire_temp_fr_delta", "tire_temp_lr_delta",
    "tire_temp_deg_proxy", "combined_slip_avg", "understeer_index", "wheel_spin_index", "wheel_lock_flag",
    "roll_speed_mean", "roll_speed_std", "roll_throttle_mean", "roll_brake_max", "roll_lat_g_max", "roll_slip_mean",
    "delta_time_s",
]

# Axle means behind the handling indices, which the feature table itself does not keep.
AXLE_MEANS = {
    "front_slip_avg": ("tire_slip_angle_front_left", "tire_slip_angle_front_right"),
    "rear_slip_avg": ("tire_slip_angle_rear_left", "tire_slip_angle_rear_right"),
    "front_wheel_speed_avg": ("wheel_rotation_speed_front_left", "wheel_rotation_speed_front_right"),
    "rear_wheel_speed_avg": ("wheel_rotation_speed_rear_left", "wheel_rotation_speed_rear_right"),
}


def axle_lap_means(samples: DataFrame) -> DataFrame:
    """Per lap, the mean of each of ``AXLE_MEANS``; slip angles count by size, whichever way they point."""
    means = {
        name: row_mean([F.abs(c) if "slip" in c else F.col(c) for c in wheels]) for name, wheels in AXLE_MEANS.items()
    }
    return samples.groupBy("session_id", "lap_number").agg(*[F.round(F.avg(m), 9).alias(n) for n, m in means.items()])


def lap_time_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session, each engineered feature's lap mean correlated with lap time, ascending.

    Lap means are rounded to 9 decimals first so that summation noise does
    not make a constant feature look variable.
    """
    feats = pipeline.build_features(
        distinct_samples(spark, data_dir, pipeline.RAW_FEATURE_INPUTS, by_lap=True), with_corners=False
    )
    laps = feats.groupBy("session_id", "lap_number").agg(
        F.max("current_lap_time").alias("lap_time_s"),
        *[F.round(F.avg(F.col(c).cast("double")), 9).alias(c) for c in ENGINEERED],
    )
    axles = axle_lap_means(distinct_samples(spark, data_dir, [c for wheels in AXLE_MEANS.values() for c in wheels]))
    laps = laps.join(axles, ["session_id", "lap_number"])
    long = laps.unpivot(["session_id", "lap_number", "lap_time_s"], [*ENGINEERED, *AXLE_MEANS], "feature", "lap_mean")
    return (
        long.groupBy("session_id", "feature")
        .agg(guarded_corr("lap_mean", "lap_time_s").alias("r"), F.count("lap_mean").alias("laps"))
        .orderBy("session_id", F.col("r").asc_nulls_last(), "feature")
    )
