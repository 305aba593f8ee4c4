"""Tables written under the session's shared folder, to cut lineage and to learn their true size."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from laptrace.session import shared_dir


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under ``spark.checkpoint.dir`` and read it back.

    Lost executors cost no more than the tasks they ran, since later steps
    read committed files.  The planner also sees the table's real size, so a
    join broadcasts it only below ``spark.sql.autoBroadcastJoinThreshold``.
    """
    spark = df.sparkSession
    path = shared_dir(spark, f"staged/{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
