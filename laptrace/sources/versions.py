"""Tables that are replaced by writing a new version beside the old one.

A version is a folder that Spark's writer has marked as complete.  Readers
take the newest complete version, so a stop during a write leaves the last
good one in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _versions(spark: SparkSession, path: str) -> list[tuple[int, bool]]:
    """Number of each version under ``path``, and whether its write has finished."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    folder = hadoop.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return []
    names = [status.getPath().getName() for status in files.listStatus(folder)]
    return sorted((int(n[1:]), files.exists(hadoop.Path(f"{path}/{n}/_SUCCESS"))) for n in names if n[:1] == "v" and n[1:].isdigit())


def latest_version(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest complete version, or None if there is none yet."""
    complete = [number for number, done in _versions(spark, path) if done]
    return spark.read.parquet(f"{path}/v{complete[-1]}") if complete else None


def write_version(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the next version and read it back."""
    spark = df.sparkSession
    numbers = [number for number, _ in _versions(spark, path)]
    target = f"{path}/v{max(numbers, default=0) + 1}"
    df.write.parquet(target)
    return spark.read.parquet(target)
