"""Stored intermediate tables and fitted models, keyed by a digest of their input rows.

Several jobs need the same model input or the same fitted model.  Each is
written once under the session's shared folder, named by a digest of the
rows it was built from, and read back by later jobs; different input gives a
different name, so nothing stale is reused.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laptrace.session import shared_dir


def digest(df: DataFrame, cols: list[str] | None = None) -> str:
    """Order-independent digest of a DataFrame's rows: row count and the sum of row hashes."""
    cols = cols or df.columns
    row = df.agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64(*cols).cast("decimal(38,0)")).cast("string").alias("h")
    ).first()
    return hashlib.sha1(f"{row.n}:{row.h}:{','.join(cols)}".encode()).hexdigest()[:16]


def _complete(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.text(f"{path}/_SUCCESS").count()
        return True
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return False
        raise


def stored_table(spark: SparkSession, name: str, key: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The table ``name`` for input ``key``: read if a completed copy exists, else built and written."""
    path = shared_dir(spark, f"cache/{name}_{key}")
    if not _complete(spark, path):
        build().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _settings(pipeline: Pipeline) -> str:
    """All parameters of the stages, without their random ids."""
    return repr([(type(s).__name__, sorted((p.name, str(v)) for p, v in s.extractParamMap().items())) for s in pipeline.getStages()])


def fitted(spark: SparkSession, name: str, key: str, pipeline: Callable[[], Pipeline], train: DataFrame) -> PipelineModel:
    """The pipeline ``name`` fitted on ``train`` (whose digest is ``key``), loaded if already saved.

    Other parameters give another model.  A model counts as saved once the
    marker that is written after it exists.
    """
    stages = pipeline()
    names = re.sub(r"[A-Za-z]+_[0-9a-f]{12}", "", _settings(stages))
    path = shared_dir(spark, f"models/{name}_{key}_{hashlib.sha1(names.encode()).hexdigest()[:12]}")
    if _complete(spark, f"{path}-saved"):
        return PipelineModel.load(path)
    model = stages.fit(train)
    model.write().overwrite().save(path)
    spark.range(1).write.mode("overwrite").parquet(f"{path}-saved")
    return model
