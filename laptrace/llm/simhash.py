"""Near-duplicate documents by SimHash, found through the codewords of a covering code.

A 64-bit fingerprint is read as two 23-bit halves and 18 further bits.  The
perfect binary Golay code covers each half: every 23-bit word is within 3
bits of exactly one codeword.  A pair of codewords is an *anchor*.  Each
fingerprint lives at its nearest anchor and is also copied to every anchor
within the covering radius plus the allowed distance, so two fingerprints
that differ in at most ``max_bits`` bits always meet at the home of either.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laptrace.llm.components import component_labels
from laptrace.llm.staging import staged
from laptrace.llm.textbytes import for_python

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42

_GENERATOR = 0b110001110101  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
_LENGTH, _RADIUS = 23, 3
_HALF = (1 << _LENGTH) - 1


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles: a bit is set if over half the shingle hashes have it.

    A text of fewer words is one shingle; one without words (or null) gives 0.
    """
    parts = (text or "").encode("utf-8", "surrogatepass").lower().split()  # both treat ASCII only
    if not parts:
        return 0
    flat, n = b" ".join(parts), max(len(parts) - words + 1, 1)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1)
    starts = np.concatenate(([0], ends[: n - 1])).tolist()
    stops = (ends[min(words, len(parts)) - 1 :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(flat[a:b], SEED) for a, b in zip(starts, stops)), np.uint64, n)
    set_bits = np.zeros(64, np.int64)
    for k in range(0, n, 1 << 15):
        part = np.unpackbits(hashes[k : k + (1 << 15)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_bits += part.sum(axis=0, dtype=np.int32)
    return int(np.packbits(set_bits * 2 > n, bitorder="little").view(np.uint64)[0])


def with_fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and signed 64-bit ``fingerprint`` of each document's whole text."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(t.as_py(), words) for t in batch.column("text")), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    return for_python(docs.select("doc_id", "text")).mapInArrow(scan, "doc_id bigint, fingerprint bigint")


def _syndrome(words: np.ndarray) -> np.ndarray:
    """Remainder of each 23-bit word by the code's generator polynomial; 0 for codewords."""
    words = words.copy()
    for bit in range(_LENGTH - 1, 10, -1):
        words ^= ((words >> bit) & 1) * (_GENERATOR << (bit - 11))
    return words


@lru_cache(maxsize=4)
def _nearby_codewords(extra: int) -> tuple[np.ndarray, np.ndarray]:
    """By syndrome: bit flips that lead to a codeword, and by how much each exceeds the covering radius."""
    flips, excess = [], []
    for weight in range(_RADIUS + extra + 1):
        for bits in combinations(range(_LENGTH), weight):
            flips.append(sum(1 << b for b in bits))
            excess.append(max(weight - _RADIUS, 0))
    flips, excess = np.array(flips, np.int64), np.array(excess, np.int8)
    syndrome = _syndrome(flips)
    order = np.lexsort((excess, syndrome))
    syndrome, flips, excess = syndrome[order], flips[order], excess[order]
    rank = np.arange(len(order)) - np.searchsorted(syndrome, syndrome)
    table = np.zeros((1 << 11, int(rank.max()) + 1), np.int64)
    over = np.full(table.shape, 99, np.int8)
    table[syndrome, rank], over[syndrome, rank] = flips, excess
    return table, over


def anchors(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Row number and anchor of every copy of the fingerprints; a row's first anchor is its home."""
    table, over = _nearby_codewords(max_bits)
    low, high = prints & _HALF, (prints >> _LENGTH) & _HALF
    s, t = _syndrome(low), _syndrome(high)
    row, i, j = np.nonzero(over[s][:, :, None] + over[t][:, None, :] <= max_bits)
    return row, (low[row] ^ table[s[row], i]) | ((high[row] ^ table[t[row], j]) << _LENGTH)


def linked_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``a < b`` of distinct fingerprints (column ``fingerprint``) that differ in at most ``max_bits`` bits."""

    def spread(home_only: bool):
        def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for k in range(0, len(batch), 2048):
                    own = batch["fingerprint"].to_numpy(np.int64)[k : k + 2048]
                    row, anchor = anchors(own, 0 if home_only else max_bits)
                    yield pd.DataFrame({"anchor": anchor, "fingerprint": own[row]})

        return scan

    schema = "anchor bigint, fingerprint bigint"
    home = prints.mapInPandas(spread(True), schema).withColumnRenamed("fingerprint", "a")
    copies = prints.mapInPandas(spread(False), schema).withColumnRenamed("fingerprint", "b")
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    return home.join(copies.hint("merge"), (home["anchor"] == copies["anchor"]) & near).select("a", "b")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``, the smallest ``doc_id`` linked to the document.

    Documents link when their fingerprints differ in at most ``max_bits``
    bits, and links chain.  Equal fingerprints are handled as one, so copies
    never meet in pairs.  Texts without words share fingerprint 0.  Both sides
    of every join grow with the documents, so all are merge joins: none is
    gathered on the driver for a broadcast.
    """
    prints = staged(with_fingerprints(docs, words), "fingerprints")
    classes = staged(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprint-classes")
    pairs = staged(linked_fingerprints(classes.select("fingerprint"), max_bits), "fingerprint-links")
    labels = component_labels(pairs).withColumnRenamed("node", "fingerprint")
    linked = labels.join(classes.hint("merge"), "fingerprint")
    smallest = linked.groupBy("label").agg(F.min("first_id").alias("component_id"))
    joined = staged(linked.join(smallest.hint("merge"), "label").select("fingerprint", "component_id"), "fingerprint-components")
    groups = staged(
        classes.join(joined.hint("merge"), "fingerprint", "left").select("fingerprint", F.coalesce("component_id", "first_id").alias("component_id")),
        "fingerprint-groups",
    )
    return prints.join(groups.hint("merge"), "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Documents without near-duplicates of a smaller ``doc_id``; columns unchanged."""
    groups = near_duplicates(docs, words, max_bits)
    spare = staged(groups.where("doc_id <> component_id").select("doc_id"), "spare-copies")
    return docs.join(spare.hint("merge"), "doc_id", "left_anti").select(docs.columns)
