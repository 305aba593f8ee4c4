"""Benchmark passages in training documents, found by spaced seeds.

Fixed masks look at 5 of 8 consecutive words and ignore the other 3, so a
hash of the words under a mask survives substitutions elsewhere.  The four
masks together meet every stretch of 13 words with up to 3 substitutions.
Items of 8 to 12 words use two more masks, which with these meet every copy
with up to 3 changes in 13 words, in proportion; shorter items are hashed whole.
Documents emit only hashes that a compact filter of the benchmark's hashes
lets pass; these are joined to the benchmark, and the words around each hit
are compared one by one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laptrace.llm.staging import staged
from laptrace.llm.textbytes import chunks, for_python, mix, word_hashes

MASKS = ("10100111", "11001011", "11010101", "11100011")
SHORT_MASKS = ("111101", "111011")
OVERLAP_WORDS = 13
SUBSTITUTIONS = 3
SHORTEST_TOLERANT = 8  # words of the shortest item that may differ at all
SHORTEST_PASSAGE = 4  # words of the shortest item that is looked for inside longer texts
FILTER_BITS = 25

# Each mask with the least and greatest number of words of the items that use it.
SHAPES = [
    *[(mask, SHORTEST_TOLERANT, np.inf) for mask in MASKS],
    *[(mask, SHORTEST_TOLERANT, OVERLAP_WORDS - 1) for mask in SHORT_MASKS],
    *[("1" * n, n, n) for n in range(1, SHORTEST_TOLERANT)],
]
_BEFORE = OVERLAP_WORDS - 1 - len(SHORT_MASKS[0])  # the farthest that a seed can lie inside a passage
_AROUND = _BEFORE + OVERLAP_WORDS
_ODD = np.array([0x9E3779B97F4A7C15 * (2 * k + 1) % 2**64 | 1 for k in range(len(MASKS[0]))], np.uint64)


def _seeds(
    words: np.ndarray, rows: np.ndarray, sizes: np.ndarray, lengths: list[int] | None
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each mask: the first words of its windows inside one text, and their masked hashes.

    ``sizes`` are the texts' numbers of words.  Benchmark items (``lengths``
    is None) use the masks for their own length; documents use those for the
    items' ``lengths``.
    """
    for number, (mask, least, greatest) in enumerate(SHAPES):
        n = len(words) - len(mask) + 1
        if n <= 0 or (lengths is not None and not any(least <= size <= greatest for size in lengths)):
            continue
        inside = rows[:n] == rows[len(mask) - 1 :]
        if lengths is None or greatest < SHORTEST_PASSAGE:
            size = sizes[rows[:n]]
            inside &= (size >= least) & (size <= greatest)
        h = np.full(n, number, np.uint64)
        for k in (k for k, c in enumerate(mask) if c == "1"):
            h += words[k : k + n] * _ODD[k]
        inside = np.flatnonzero(inside)
        yield inside, mix(h[inside])


def _probes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    low = np.uint64((1 << FILTER_BITS) - 1)
    return (hashes & low).astype(np.int64), ((hashes >> np.uint64(32)) & low).astype(np.int64)


def _scan(passes: Callable[[np.ndarray], np.ndarray], key: str, lengths: list[int] | None = None):
    """Turn texts into seeds that ``passes`` accepts, each with the words around it."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(key).to_numpy(zero_copy_only=False)
            for chunk in chunks(pc.utf8_lower(batch.column("text"))):
                words, rows = word_hashes(chunk)
                firsts = np.searchsorted(rows, np.arange(chunk.rows + 1))
                for inside, hashes in _seeds(words, rows, np.diff(firsts), lengths):
                    hit = np.flatnonzero(passes(hashes))
                    if not len(hit):
                        continue
                    at = inside[hit]
                    row = rows[at]
                    place = at[:, None] + np.arange(-_BEFORE, OVERLAP_WORDS)
                    out = (place < firsts[row][:, None]) | (place >= firsts[row + 1][:, None])
                    around = pa.array(words[np.where(out, 0, place)].reshape(-1).view(np.int64), mask=out.reshape(-1))
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(hashes[hit].view(np.int64)),
                            pa.array(ids[chunk.first + row]),
                            pa.array(at - firsts[row]),
                            pa.array(firsts[row + 1] - firsts[row]),
                            pa.ListArray.from_arrays(np.arange(len(at) + 1, dtype=np.int32) * _AROUND, around),
                        ],
                        names=["seed", "id", "word", "n_words", "around"],
                    )

    return scan


_SCHEMA = "seed bigint, id bigint, word bigint, n_words bigint, around array<bigint>"


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Document and benchmark item pairs that share a passage.

    A passage is 13 words in a row of which at most 3 differ, or a whole item
    of 8 to 12 words of which at most 3 in 13 differ (1 of 8, else 2).  Items of
    4 to 7 words must stand in the text unchanged, and items of 1 to 3 words
    must be the whole text, since such phrases occur anywhere.  Words are runs of letters and digits in any case.  Returns
    ``doc_id``, ``item_id``, ``doc_word`` (the first seed's word number),
    ``equal_words`` (most equal words within a stretch).  Null and empty
    texts match nothing.
    """
    spark = docs.sparkSession
    seeds = benchmark.select("item_id", "text").mapInArrow(_scan(lambda h: np.ones(len(h), bool), "item_id"), _SCHEMA)
    seeds = staged(seeds.where("id is not null"), "benchmark-seeds")
    low = (1 << FILTER_BITS) - 1
    both = F.array(F.col("seed").bitwiseAND(low), F.shiftrightunsigned("seed", 32).bitwiseAND(low))
    probes = seeds.select(F.explode(both).alias("bit"))
    bits = np.zeros(1 << FILTER_BITS, bool)  # 2^25 bits at most, however large the benchmark is
    bits[probes.distinct().toPandas()["bit"].to_numpy(np.int64)] = True
    packed = spark.sparkContext.broadcast(np.packbits(bits, bitorder="little"))

    def passes(hashes: np.ndarray) -> np.ndarray:
        table = packed.value
        first, second = _probes(hashes)
        good = ((table[first >> 3] >> (first & 7)) & 1).astype(bool)
        maybe = np.flatnonzero(good)
        good[maybe] = (table[second[maybe] >> 3] >> (second[maybe] & 7)) & 1
        return good

    lengths = [r.n for r in seeds.select(F.least("n_words", F.lit(OVERLAP_WORDS)).alias("n")).distinct().collect()]
    hits = for_python(docs.select("doc_id", "text")).mapInArrow(_scan(passes, "doc_id", lengths), _SCHEMA)
    item = seeds.select("seed", F.col("id").alias("item_id"), F.col("n_words").alias("item_words"), F.col("around").alias("wanted"))
    same = F.zip_with("around", "wanted", lambda a, b: F.coalesce((a == b).cast("int"), F.lit(0)))
    # A window counts only where both texts have all its words.
    whole = F.zip_with("around", "wanted", lambda a, b: (a.isNotNull() & b.isNotNull()).cast("int"))

    def add(column: str, k: int) -> Column:
        return F.aggregate(F.slice(column, k, OVERLAP_WORDS), F.lit(0), lambda x, y: x + y)

    best = F.greatest(*[F.when(add("whole", k) == OVERLAP_WORDS, add("same", k)).otherwise(0) for k in range(1, _BEFORE + 2)])
    total = F.aggregate("same", F.lit(0), lambda x, y: x + y)
    complete = F.aggregate("whole", F.lit(0), lambda x, y: x + y) == F.col("item_words")
    short = F.col("item_words") < OVERLAP_WORDS
    tolerated = F.when(
        F.col("item_words") >= SHORTEST_TOLERANT,
        F.floor(F.least("item_words", F.lit(OVERLAP_WORDS)) * SUBSTITUTIONS / OVERLAP_WORDS),
    ).otherwise(0)
    compared = (
        hits.join(item.hint("merge"), "seed")
        .select("id", "item_id", "word", "item_words", same.alias("same"), whole.alias("whole"))
        .withColumn("equal_words", F.when(~short, best).when(complete, total).otherwise(0))
        .where(F.col("equal_words") >= F.least("item_words", F.lit(OVERLAP_WORDS)) - tolerated)
    )
    return compared.groupBy(F.col("id").alias("doc_id"), "item_id").agg(
        F.min("word").alias("doc_word"), F.max("equal_words").cast("int").alias("equal_words")
    )


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that share no passage with the benchmark; columns unchanged."""
    found = staged(benchmark_overlaps(docs, benchmark).select("doc_id").distinct(), "contaminated")
    return docs.join(found.hint("merge"), "doc_id", "left_anti").select(docs.columns)
