"""Tables that a stream merges into block by block.

A micro-batch touches few blocks of a large table.  Their rows are merged
with the batch and written beside the old ones; then a small ledger names, for
each block, the write that holds it.  Nothing is remembered between batches
but these files, so memory does not grow with the number of keys.

A stop leaves the last ledger in force: rows written without one are never
read, and a batch that the ledger already holds is not merged again.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laptrace.sources.versions import latest_version, write_version


class BlockTable(NamedTuple):
    """Where a table lies, what identifies a row, which copy of a row stays, and how rows form blocks.

    Of rows with equal ``keys`` the one with the greatest ``newest`` columns
    stays, in their order; a hash of the row decides what is still tied.
    ``blocks`` are expressions over the keys.
    """

    path: str
    keys: list[str]
    newest: list[str]
    blocks: dict[str, str]

    def _marked(self, rows: DataFrame) -> DataFrame:
        return rows.withColumns({name: F.expr(e) for name, e in self.blocks.items()})

    def _rows(self, spark: SparkSession, ledger: DataFrame, schema: str) -> DataFrame:
        stored = spark.read.schema(f"{schema}, {self._block_schema(ledger)}, write string").parquet(f"{self.path}/rows")
        return stored.join(ledger, [*self.blocks, "write"], "left_semi").drop("write")

    def _block_schema(self, ledger: DataFrame) -> str:
        return ", ".join(f"{name} {ledger.schema[name].dataType.simpleString()}" for name in self.blocks)

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """All rows as of the last merged batch, with the columns of ``schema``; empty before the first."""
        ledger = latest_version(spark, f"{self.path}/ledger")
        if ledger is None:
            return spark.createDataFrame([], schema)
        return self._rows(spark, ledger, schema).drop(*self.blocks)

    def merge(self, batch: DataFrame, stream: str, number: int) -> None:
        """Merge batch ``number`` of ``stream`` unless the table already holds it."""
        spark = batch.sparkSession
        ledger = latest_version(spark, f"{self.path}/ledger")
        last = ledger.select("stream", "batch").first() if ledger is not None else None
        if last and last.stream == stream and last.batch >= number:
            return
        batch = self._marked(batch)
        if ledger is not None:
            touched = batch.select(*self.blocks).distinct()
            schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in batch.schema.fields if f.name not in self.blocks)
            old = self._rows(spark, ledger, schema).join(touched, list(self.blocks), "left_semi")
            batch = old.unionByName(batch)
        write = f"w-{uuid.uuid4().hex}"
        self._one_per_key(batch).write.parquet(f"{self.path}/rows/write={write}")
        written = spark.read.parquet(f"{self.path}/rows/write={write}").select(*self.blocks).distinct()
        entries = written.withColumn("write", F.lit(write))
        if ledger is not None:
            kept = ledger.select(*self.blocks, "write").join(written, list(self.blocks), "left_anti")
            entries = kept.unionByName(entries)
        write_version(entries.withColumns({"stream": F.lit(stream), "batch": F.lit(number).cast("long")}), f"{self.path}/ledger")

    def _one_per_key(self, rows: DataFrame) -> DataFrame:
        by = [*self.blocks, *self.keys]
        rest = [c for c in rows.columns if c not in by]
        order: list[Column] = [F.col(c) for c in self.newest]
        best = F.max_by(F.struct(*rest), F.struct(*order, F.xxhash64(*rest)))
        return rows.groupBy(*by).agg(best.alias("row")).select(*by, "row.*")


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that a streaming query keeps in its checkpoint across restarts."""
    return spark.read.text(f"{checkpoint}/metadata").first()[0]
