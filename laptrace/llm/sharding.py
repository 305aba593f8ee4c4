"""Spread documents over shards of near-equal bytes by sampled splitters.

Keys are ordered by a hash of the text, so equal texts are neighbours.  A
size-weighted sample of keys gives quantile boundaries, records fall into the
ranges between them, and a range that turns out too heavy is subdivided by
another hash of the text.  A text heavy enough to fill ranges has one of its own,
which is subdivided by the document id.  There are many more ranges than shards; exact range
totals then place every record at its offset in the whole order, and equal
stretches of bytes make the shards.  Equal texts share a shard unless together
they weigh more than a hundredth of it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laptrace.llm.columns import restored, set_aside
from laptrace.llm.staging import staged

RECORD_BYTES = 8
RANGES_PER_SHARD = 16
SAMPLES_PER_RANGE = 32
OVERFULL = 2.0
WHOLE_GROUP = 0.01  # equal texts up to this share of a shard stay together


def _unit(column: Column) -> Column:
    """A hash as a number from 0 up to 1."""
    return F.shiftrightunsigned(column, 11) / F.lit(float(1 << 53))


def splitters(keyed: DataFrame, ranges: int, total: int) -> np.ndarray:
    """Quantile boundaries of ``_key`` from a sample in which a record's chance grows with its size.

    A key that is more than one quantile gets a range that holds only itself.
    About ``ranges * SAMPLES_PER_RANGE`` keys reach the driver, whatever the
    size of the table.
    """
    chance = F.col("shard_size") * F.lit(ranges * SAMPLES_PER_RANGE / max(total, 1))
    # A record heavier than one sampling step counts as often as it has steps.
    draws = F.floor(chance) + (_unit(F.xxhash64(F.lit("sample"), "doc_id")) < chance - F.floor(chance)).cast("int")
    sample = keyed.select("_key", draws.alias("n")).where("n > 0").toPandas().sort_values("_key")
    keys = np.repeat(sample["_key"].to_numpy(np.int64), sample["n"].to_numpy(np.int64))
    if not len(keys):
        return np.zeros(0, np.int64)
    bounds, times = np.unique(keys[(np.arange(1, ranges) * len(keys)) // ranges], return_counts=True)
    heavy = bounds[(times > 1) & (bounds < np.iinfo(np.int64).max)]
    return np.union1d(bounds, heavy + 1)


def assign_shards(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Add ``shard_size`` (UTF-8 bytes of ``text`` plus 8), ``shard`` and ``slot`` to each document.

    Slots count from 0 without gaps in each shard.  Null texts have 8 bytes.
    Rows that repeat a ``doc_id`` get slots of their own.  An empty table
    stays empty.  Columns that already have one of the added names are replaced.
    """
    keyed = docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + RECORD_BYTES).cast("long").alias("shard_size"),
        F.xxhash64("text").alias("_key"),
        *set_aside(docs),
    )
    total = keyed.agg(F.sum("shard_size")).first()[0] or 0
    ranges = shards * RANGES_PER_SHARD
    bounds = splitters(keyed, ranges, total)

    @F.pandas_udf("int")
    def range_of(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, key.to_numpy(np.int64), side="right").astype(np.int32))

    ranged = keyed.withColumn("_range", range_of("_key"))
    weights = ranged.groupBy("_range").agg(F.sum("shard_size").alias("w"))
    fair = max(total / ranges, 1.0)
    # At most one entry per range, so this map is bounded by the range count.
    parts = {r["_range"]: int(np.ceil(r["w"] / fair)) for r in weights.where(F.col("w") > OVERFULL * fair).collect()}
    cut = F.lit(1)
    if parts:
        cut = F.coalesce(F.create_map(*[F.lit(x) for kv in sorted(parts.items()) for x in kv])[F.col("_range")], cut)
    of_one_text = [int(i) + 1 for i in np.flatnonzero(np.diff(bounds) == 1)]
    spread_by = F.when(F.col("_range").isin(of_one_text), F.col("doc_id")).otherwise(F.col("_key"))
    ranged = ranged.withColumn("_part", F.floor(_unit(F.xxhash64(F.lit("part"), spread_by)) * cut).cast("int"))

    totals = ranged.groupBy("_range", "_part").agg(F.sum("shard_size").alias("_w"), F.count(F.lit(1)).alias("_n"))
    ahead = Window.orderBy("_range", "_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = staged(totals, "range-weights").select(
        "_range",
        "_part",
        F.coalesce(F.sum("_w").over(ahead), F.lit(0)).alias("_bytes_before"),
        F.coalesce(F.sum("_n").over(ahead), F.lit(0)).alias("_rows_before"),
    )
    order = Window.partitionBy("_range", "_part").orderBy("_key", "doc_id")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    equal = Window.partitionBy("_range", "_part", "_key")
    together = ~F.col("_range").isin(of_one_text) & (F.sum("shard_size").over(equal) <= WHOLE_GROUP * total / shards)
    placed = (
        ranged.withColumns({"_middle": F.sum("shard_size").over(upto) - F.col("shard_size") / 2, "_row": F.row_number().over(order)})
        .withColumn("_middle", F.when(together, F.min("_middle").over(equal)).otherwise(F.col("_middle")))
        .join(F.broadcast(offsets), ["_range", "_part"], "left")  # one row per range or part of a range
        .withColumn(
            "shard",
            F.least(F.floor((F.col("_bytes_before") + F.col("_middle")) * shards / max(total, 1)), F.lit(shards - 1)).cast("int"),
        )
        .withColumn("_row", F.col("_rows_before") + F.col("_row") - 1)
    )
    firsts = staged(placed.groupBy("shard").agg(F.min("_row").alias("_first")), "shard-starts")
    return placed.join(F.broadcast(firsts), "shard", "left").select(  # one row per shard
        *restored(docs, ("shard_size", "shard", "slot")),
        "shard_size",
        "shard",
        (F.col("_row") - F.col("_first")).alias("slot"),
    )
