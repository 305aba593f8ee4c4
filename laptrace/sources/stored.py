"""The samples cleaned once: every report reads this copy instead of removing repeats again.

The copy is a table in buckets of lap and block of sample indices, so work
that groups by these needs no exchange.  Its name holds a digest of the source
files' paths, sizes and times; after a change of the source, the next job
writes a new copy.
"""

from __future__ import annotations

import hashlib
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laptrace.operators.lapframes import positioned
from laptrace.session import shared_dir
from laptrace.sources.samples import INDEX_BUCKET, KEY, LAP, nan_as_null, read_samples, samples_path

BUCKET_KEYS = [*LAP, "index_block"]
BUCKET_BYTES = 16 << 20  # of source files; rows take several times as much memory while they are sorted
LEAST_BUCKETS, MOST_BUCKETS = 8, 100_000  # the upper one is Spark's own limit


def source_files(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Path, size and modification time of every file under ``path``, one listing for each folder."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    folder = hadoop.Path(path)
    system = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    files, folders = [], [folder]
    while folders:
        listing = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(system.listStatus(folders.pop()))
        for name, is_folder, rest in re.findall(r"path=(.*?); isDirectory=(true|false);(.*?)(?=Status\{|$)", listing):
            if is_folder == "true":
                folders.append(hadoop.Path(name))
            else:
                files.append((name, *(int(re.search(rf"{key}=(\d+)", rest)[1]) for key in ("length", "modification_time"))))
    return sorted(files)


def cleaned(raw: DataFrame, buckets: int | None = None) -> DataFrame:
    """One row for each sample key of ``raw``, NaN as null, with its position ``pos`` in its lap.

    The only exchange of whole rows brings repeats and the rows of a block
    together; with ``buckets`` it deals them out as a table's buckets are.
    """
    rows = nan_as_null(raw).withColumn("index_block", F.floor(F.col("sample_idx") / INDEX_BUCKET))
    rows = rows.repartition(*([buckets] if buckets else []), *BUCKET_KEYS).dropDuplicates([*BUCKET_KEYS, "sample_idx"])
    return positioned(rows.withColumn("_bucket", F.col("index_block")))


def clean_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """All distinct samples of ``data_dir`` with ``index_block`` and ``pos``, from the stored copy of its current files."""
    files = source_files(spark, samples_path(data_dir))
    buckets = min(max(sum(size for _, size, _ in files) // BUCKET_BYTES, LEAST_BUCKETS), MOST_BUCKETS)
    digest = hashlib.sha1(repr((files, buckets)).encode()).hexdigest()[:16]
    name, folder = f"laptrace_samples_{digest}", shared_dir(spark, f"samples/{digest}")
    if spark.catalog.tableExists(name):
        return spark.table(name)
    path = _finished_copy(spark, folder)
    if path:  # written by another session
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in spark.read.parquet(path).schema.fields)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet LOCATION '{path}' "
            f"CLUSTERED BY ({', '.join(BUCKET_KEYS)}) SORTED BY (sample_idx) INTO {buckets} BUCKETS"
        )
        return spark.table(name)
    rows = cleaned(read_samples(spark, samples_path(data_dir)), buckets)  # one file for each bucket
    writer = rows.write.mode("overwrite").bucketBy(buckets, *BUCKET_KEYS).sortBy("sample_idx")
    writer.option("path", f"{folder}/{uuid.uuid4().hex}").saveAsTable(name)  # sessions that start together don't meet
    return spark.table(name)


def _finished_copy(spark: SparkSession, folder: str) -> str | None:
    """A copy under ``folder`` whose write has ended, if there is one."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    marks = hadoop.Path(f"{folder}/*/_SUCCESS")
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks)
    return found[0].getPath().getParent().toString() if found else None
