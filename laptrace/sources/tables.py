"""Dimension readers, catalog helpers and table writers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laptrace.session import shared_dir


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Overwrite ``path`` with ``df`` as Parquet, optionally partitioned."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


# Sample indices per file when a partitioned table spreads one partition value over tasks.
WRITE_BLOCK_ROWS = 1 << 20


def clustered(df: DataFrame, partition_by: list[str], spread_by: str | None = None) -> DataFrame:
    """Gather rows by partition values before a partitioned write.

    Rows are hash-partitioned by the partition columns (and by blocks of
    ``spread_by``, so one large value still spreads over tasks) and sorted
    within tasks, so each task writes one file per value it holds rather than
    every task writing a small file for every value.
    """
    keys = [F.col(c) for c in partition_by]
    order = list(partition_by)
    if spread_by:
        keys.append(F.floor(F.col(spread_by) / WRITE_BLOCK_ROWS))
        order.append(spread_by)
    return df.repartition(*keys).sortWithinPartitions(*order)


def written(
    spark: SparkSession,
    df: DataFrame,
    name: str,
    partition_by: list[str] | None = None,
    spread_by: str | None = None,
) -> DataFrame:
    """Write ``df`` under the session's shared folder and read it back.

    The stored table is the result; reading it back also cuts the lineage, so
    a lost executor recomputes nothing before the write.  A partitioned table
    is ``clustered`` first.
    """
    path = shared_dir(spark, f"tables/{name}")
    write_parquet(clustered(df, partition_by, spread_by) if partition_by else df, path, partition_by)
    return spark.read.parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with a headed CSV (one file per partition)."""
    df.write.mode("overwrite").option("header", True).csv(path)


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a headed CSV written by ``write_csv`` with a declared schema."""
    return spark.read.schema(schema).option("header", True).csv(path)


def register_views(spark: SparkSession, tables: dict[str, DataFrame]) -> None:
    """Name DataFrames so that SQL text can query them."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def trimmed(col: str) -> F.Column:
    return F.trim(F.col(col))
