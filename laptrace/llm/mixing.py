"""Mix sources to target weights by repeating or thinning their documents.

Only built-in column functions run here: document sizes are summed per
source, each source gets a repetition rate, and a document is emitted
``floor(rate)`` times plus once more with probability ``rate - floor(rate)``,
drawn from hashes of a seed, so that reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laptrace.llm.columns import restored, set_aside
from laptrace.llm.staging import staged

MAX_REPEATS = 3
STRATUM_DOCS = 10_000
ADDED = ("mix_size", "mix_source_size", "mix_target", "mix_copies")
_SPACES = r"[\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    words = F.size(F.split(F.regexp_replace(text, rf"^{_SPACES}|{_SPACES}$", ""), _SPACES))
    return F.when(text.isNull() | ~text.rlike(r"[^\x20\x09-\x0D]"), 0).otherwise(words).cast("long")


def source_targets(sizes: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Words that each source should give to the mix, from columns ``source`` and ``source_size``.

    Sources weigh 1, 2, 3, 1, ... in code point order, null last, and share
    the size of the whole corpus.  No target exceeds ``max_repeats`` times its
    source; what is cut off goes to the others by weight.  With sources in
    order of cap per weight, the capped ones come first.  Running sums give the
    share per weight that is left if all sources before one are capped; it
    grows while they should be and shrinks after, so its peak is the answer.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = sizes.withColumn(
        "weight",
        ((F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % 3 + 1).cast("double"),
    ).withColumn("cap", F.col("source_size").cast("double") * max_repeats)
    by_room = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    total = F.sum(F.col("source_size").cast("double")).over(everything)
    share = (total - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    shares = ranked.withColumn("share", share)
    common = F.max("share").over(everything)
    return shares.withColumn("common", common).select(
        "source",
        "source_size",
        F.least(F.col("cap"), F.col("common") * F.col("weight")).alias("target"),
    )


def repetition_counts(docs: DataFrame, seed: int = 0, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``mix_size``, ``mix_source_size``, ``mix_target`` and ``mix_copies`` to each document.

    The draws of a source are spread evenly: documents stand in order of size,
    each moves a hash-seeded start on by the rate's fraction, and those that
    reach the next whole number get the extra copy.  Every document has the
    fraction as its chance, and the words taken stay close to the target even
    where a few long documents make up a source.  Large sources are drawn in
    strata of about ``STRATUM_DOCS``, so no task holds a whole source.

    Null and empty texts have size 0.  An empty table stays empty.  Columns
    that already have one of the added names are replaced.
    """
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("mix_size"), *set_aside(docs))
    sizes = sized.groupBy("source").agg(F.sum("mix_size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
    sizes = staged(sizes, "source-sizes")
    targets = source_targets(sizes, max_repeats).join(
        sizes.select(F.col("source").alias("_same"), "n_docs"), F.col("source").eqNullSafe(F.col("_same"))
    )
    targets = staged(targets, "source-targets").select(
        F.col("source").alias("_source"),
        F.col("source_size").alias("mix_source_size"),
        F.col("target").alias("mix_target"),
        F.ceil(F.col("n_docs") / STRATUM_DOCS).alias("_strata"),
    )
    rate = F.when(F.col("mix_source_size") > 0, F.col("mix_target") / F.col("mix_source_size")).otherwise(1.0)
    joined = sized.join(targets, F.col("source").eqNullSafe(F.col("_source")), "left").withColumns(
        {"_stratum": F.pmod(F.xxhash64(F.lit("stratum"), "doc_id"), F.col("_strata")), "_rate": rate}
    )
    stratum = Window.partitionBy("source", "_stratum").orderBy("mix_size", F.xxhash64(F.lit(seed), "doc_id"), "doc_id")
    start = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("source"), F.col("_stratum")), 11) / F.lit(float(1 << 53))
    before, fraction = F.col("_before"), F.col("_rate") - F.floor("_rate")
    extra = F.floor(start + (before + 1) * fraction) - F.floor(start + before * fraction)
    return (
        joined.withColumn("_before", F.row_number().over(stratum) - 1)
        .withColumn("mix_copies", (F.floor("_rate") + extra).cast("int"))
        .select(*restored(docs, ADDED), *ADDED)
    )


def mix_sources(docs: DataFrame, seed: int = 0, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The mixed corpus: each document as often as its source's rate asks, columns unchanged."""
    wrapped = docs.select("doc_id", "source", "text", *set_aside(docs))
    counted = repetition_counts(wrapped, seed, max_repeats).where("mix_copies > 0")
    return counted.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("mix_copies")))).select(restored(docs))
