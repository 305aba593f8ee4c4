"""Raw CSV captures read without losing a value.

Captures come from different logger versions, with columns in any order and
columns of their own.  Each file's header tells where a column stands; what
has no place in the sample schema, or doesn't fit its type, is kept as text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from laptrace.session import shared_dir, source_tag
from laptrace.sources.samples import KEY, SAMPLE_SCHEMA, nan_as_null, parse_flags

#: A line that names these columns is a header.
HEADER_NAMES = ("lap_number", "current_lap_time")
SESSION_FOLDER = r"session_id=(-?\d+)"
SPARE_COLUMNS = 8  # for records that are longer than their header

_FIELDS = [f for f in SAMPLE_SCHEMA.fields if f.name != "session_id"]


def capture_headers(spark: SparkSession, path: str) -> DataFrame:
    """Column names of each file under ``path``: ``file`` and ``names``; the first column is always the row index."""
    lines = spark.read.option("recursiveFileLookup", True).text(path).select("value", F.col("_metadata.file_path").alias("file"))
    fields = F.regexp_extract_all(F.concat(F.lit(","), F.regexp_replace("value", r"^\x{FEFF}|\r$", "")), F.lit(',("(?:[^"]|"")*"|[^,]*)'), 1)
    names = F.transform(fields, lambda n: F.trim(F.regexp_replace(F.regexp_replace(n, '^"|"$', ""), '""', '"')))
    named = lines.where(F.expr(" AND ".join(f"contains(value, '{n}')" for n in HEADER_NAMES))).select("file", names.alias("names"))
    for name in HEADER_NAMES:
        named = named.where(F.array_contains("names", name))
    first = F.concat(F.array(F.lit("sample_idx")), F.slice("names", 2, F.greatest(F.size("names") - 1, F.lit(0))))
    return named.select("file", first.alias("names"))


def _fits(text: Column, kind: T.DataType) -> Column:
    value = text.try_cast(kind)
    return F.when(text.rlike(r"^\s*[+-]?\d+\s*$"), value) if isinstance(kind, T.IntegralType) else value


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """Samples from all CSV captures under ``path``, with the columns of the sample schema and ``rescued``.

    Columns are matched by name.  ``session_id`` comes from a folder named
    ``session_id=<number>``, else from a hash of the file's path.  A value
    that doesn't fit its column's type becomes null; ``rescued`` lists such
    values and those of unknown columns as ``name=text``, by name, joined by
    ``;``, and is null if there are none.  Text in quotes may hold commas,
    quotes and line breaks, so a file is read by one task.
    """
    stored = shared_dir(spark, f"tables/capture_headers_{source_tag(path)}")
    capture_headers(spark, path).write.mode("overwrite").parquet(stored)  # its true size decides how it is joined
    headers = spark.read.parquet(stored)
    width = (headers.agg(F.max(F.size("names"))).first()[0] or 0) + SPARE_COLUMNS
    places = F.struct(*[(F.array_position("names", f.name) - 1).cast("int").alias(f.name) for f in _FIELDS])
    schema = ", ".join(f"c{k} string" for k in range(width))
    records = (
        spark.read.schema(schema).option("recursiveFileLookup", True).option("multiLine", True).option("escape", '"').csv(path)
        .select(F.array(*[f"c{k}" for k in range(width)]).alias("texts"), F.col("_metadata.file_path").alias("file"))
        .where(~F.arrays_overlap("texts", F.array(F.lit(HEADER_NAMES[0]))) | F.array_position("texts", HEADER_NAMES[1]).eqNullSafe(0))
        .join(headers.select("file", "names", places.alias("at")), "file")
    )
    texts = {f.name: F.get("texts", F.col(f"at.{f.name}")) for f in _FIELDS}
    typed = {f.name: _fits(texts[f.name], f.dataType) for f in _FIELDS}
    unread = [
        F.when(texts[f.name].isNotNull() & (F.trim(texts[f.name]) != "") & typed[f.name].isNull(), F.struct(F.lit(f.name).alias("name"), texts[f.name].alias("text")))
        for f in _FIELDS if not isinstance(f.dataType, T.StringType)
    ]
    known = F.array(*[F.lit(f.name) for f in _FIELDS])
    named = F.transform("texts", lambda t, k: F.struct(F.coalesce(F.get("names", k), F.concat(F.lit("column_"), (k + 1).cast("string"))).alias("name"), t.alias("text")))
    unknown = F.filter(named, lambda n: n["text"].isNotNull() & ~F.array_contains(known, n["name"]))
    rescued = F.array_sort(F.concat(F.filter(F.array(*unread), lambda n: n.isNotNull()), unknown))
    listed = F.array_join(F.transform(rescued, lambda n: F.concat_ws("=", n["name"], n["text"])), ";")
    session = F.regexp_extract("file", SESSION_FOLDER, 1)
    return records.select(
        F.when(session != "", session.try_cast("long")).otherwise(F.abs(F.xxhash64("file"))).alias("session_id"),
        *[typed[f.name].alias(f.name) for f in _FIELDS], F.nullif(listed, F.lit("")).alias("rescued"),
    )


def import_captures(spark: SparkSession, path: str) -> DataFrame:
    """Import the captures under ``path`` into a stored table of distinct samples; NaN becomes null, flags boolean.

    Rows whose index can't be read have no key; all different ones are kept.
    """
    rows = parse_flags(nan_as_null(read_captures(spark, path)))
    keyless = F.when(F.col("sample_idx").isNull(), F.xxhash64(*rows.columns))
    table = shared_dir(spark, f"tables/captures_{source_tag(path)}")
    rows.withColumn("_row", keyless).dropDuplicates([*KEY, "_row"]).drop("_row").write.mode("overwrite").parquet(table)
    return spark.read.parquet(table)
