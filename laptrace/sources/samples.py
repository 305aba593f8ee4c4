"""Declared schema, reader and cleaning rules for raw telemetry samples.

One row per received sample, keyed by ``(session_id, sample_idx)``.  A
logger can resend packets, so a key can appear more than once; such rows are
always exact copies.  Corrupt packets carry NaN, which is turned into null so
that comparisons and means skip it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from laptrace.functions.expressions import WHEELS, nan_to_null, wheel_cols

KEY = ["session_id", "sample_idx"]
# Block of consecutive sample indices used to spread a lap over tasks.
INDEX_BUCKET = 1 << 16
LAP = ["session_id", "lap_number"]

_D = T.DoubleType()
_I = T.IntegerType()
_L = T.LongType()

SAMPLE_SCHEMA = T.StructType(
    [
        T.StructField("session_id", _L),
        T.StructField("sample_idx", _L),
        T.StructField("ts", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("lap_number", _I),
        T.StructField("since_last_ns", _L),
        T.StructField("current_lap_time", _D),
        T.StructField("current_race_time", _D),
        T.StructField("distance_traveled", _D),
        T.StructField("position_x", _D),
        T.StructField("position_y", _D),
        T.StructField("position_z", _D),
        T.StructField("speed", _D),
        T.StructField("acceleration", _I),
        T.StructField("brake", _I),
        T.StructField("steer", _I),
        T.StructField("gear", _I),
        T.StructField("current_engine_rpm", _D),
        T.StructField("power", _D),
        T.StructField("torque", _D),
        T.StructField("boost", _D),
        T.StructField("acceleration_x", _D),
        T.StructField("acceleration_z", _D),
        T.StructField("angular_velocity_z", _D),
        T.StructField("fuel", _D),
    ]
    + [T.StructField(c, _D) for c in wheel_cols("wheel_rotation_speed")]
    + [T.StructField(c, _D) for c in wheel_cols("tire_slip_angle")]
    + [T.StructField(c, _D) for c in wheel_cols("tire_combined_slip")]
    + [T.StructField(c, _D) for c in wheel_cols("tire_temp")]
    + [T.StructField(c, _D) for c in wheel_cols("normalized_suspension_travel")]
    + [T.StructField(c, T.StringType()) for c in wheel_cols("wheel_on_rumble_strip")]
    + [T.StructField(c, _D) for c in wheel_cols("wheel_in_puddle_depth")]
)

SAMPLE_COLUMNS = [f.name for f in SAMPLE_SCHEMA.fields]
# The same columns after cleaning, with rumble flags parsed to boolean.
CLEAN_SAMPLE_SCHEMA = T.StructType(
    [
        T.StructField(f.name, T.BooleanType()) if f.name.startswith("wheel_on_rumble_strip") else f
        for f in SAMPLE_SCHEMA.fields
    ]
)
DOUBLE_COLUMNS = {f.name for f in SAMPLE_SCHEMA.fields if isinstance(f.dataType, T.DoubleType)}
RUMBLE_COLUMNS = wheel_cols("wheel_on_rumble_strip")


def samples_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/samples.parquet"


def read_samples(spark: SparkSession, path: str) -> DataFrame:
    """Scan raw samples with the declared schema (no inference)."""
    return spark.read.schema(SAMPLE_SCHEMA).parquet(path)


def nan_as_null(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Replace NaN by null in the double columns (all of them by default)."""
    doubles = [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, T.DoubleType) and (columns is None or f.name in columns)
    ]
    return df.withColumns({c: nan_to_null(c) for c in doubles}) if doubles else df


def parse_flags(df: DataFrame, match: str = "rumble") -> DataFrame:
    """Text flags in columns whose name contains ``match`` become boolean.

    Exactly ``'True'`` is true and ``'False'`` false; any other text (other
    case, blank, ``'nan'``) and null give null.  Columns already boolean are
    kept.
    """
    out = {}
    for f in df.schema.fields:
        if match in f.name and isinstance(f.dataType, T.StringType):
            c = F.col(f.name)
            out[f.name] = F.when(c == "True", F.lit(True)).when(c == "False", F.lit(False)).otherwise(
                F.lit(None).cast("boolean")
            )
    return df.withColumns(out) if out else df


def distinct_samples(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] | None = None,
    *,
    racing: bool = True,
    by_lap: bool = False,
) -> DataFrame:
    """Sample rows counted once, NaN as null, optionally racing laps only.

    They come from the stored clean copy of the samples (see ``stored``), of
    which only ``columns``, the key and ``lap_number`` are read.  With
    ``by_lap=True`` each row also has its position ``pos`` in its lap.
    """
    from laptrace.sources.stored import clean_samples  # it builds on this module

    keep = list(dict.fromkeys(KEY + ["lap_number"] + list(columns or SAMPLE_COLUMNS) + (["pos"] if by_lap else [])))
    df = clean_samples(spark, data_dir).select(*keep)
    return df.filter(F.col("lap_number") >= 1) if racing else df


def racing_rows(df: DataFrame, first_lap: int = 1) -> DataFrame:
    """Keep samples of racing laps (lap 0 is the out-lap before the start line)."""
    return df.filter(F.col("lap_number") >= first_lap)


__all__ = [
    "CLEAN_SAMPLE_SCHEMA",
    "DOUBLE_COLUMNS",
    "KEY",
    "LAP",
    "RUMBLE_COLUMNS",
    "SAMPLE_COLUMNS",
    "SAMPLE_SCHEMA",
    "WHEELS",
    "distinct_samples",
    "nan_as_null",
    "parse_flags",
    "racing_rows",
    "read_samples",
    "samples_path",
]
