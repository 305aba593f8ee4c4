"""Language of documents from n-gram filters that hold all languages at once.

The filter is an array of bit masks: bit L of a cell says that language L put
an n-gram there.  An n-gram is looked up in two cells; the bits set in both
name every language that has it.  Each language's count of such n-grams,
corrected for those that its share of filled cells lets through by chance,
decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laptrace.llm.columns import restored, set_aside
from laptrace.llm.textbytes import chunks, for_python, mix

GRAM = 4
CELL_BITS = 20
CHUNK_BYTES = 1 << 20  # each byte of a chunk takes about 100 bytes of working memory
TRAIN_DOCS = 3000
#: An n-gram belongs to a language if it makes up this share of the language's n-grams.
LEAST_SHARE = 1 / 30_000
UNKNOWN = "und"

_LETTERS = np.full(256, 32, np.uint8)
for _b in [*range(97, 123), *range(128, 256)]:
    _LETTERS[_b] = _b


class LanguageFilter(NamedTuple):
    languages: list[str]
    cells: np.ndarray  # masks, one row for every 64 languages
    chance: np.ndarray  # by language: how often an n-gram of none of its own gets through


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed n-grams of letters and spaces, and the row of each; other bytes count as a space."""
    n = len(data) - GRAM + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    letters = _LETTERS[data]
    packed = np.zeros(n, np.uint32)
    for k in range(GRAM):
        packed |= letters[k : k + n].astype(np.uint32) << np.uint32(8 * k)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    keep = np.flatnonzero((row[:n] == row[GRAM - 1 :]) & (packed != 0x20202020))
    return packed[keep], row[keep]


def _padded(texts: pa.Array) -> pa.Array:
    texts = pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), ""))
    space = pa.scalar(" ", pa.large_string())
    return pc.binary_join_element_wise(space, texts, space, pa.scalar("", pa.large_string()))


#: A text this long is rejected if less than this share of its n-grams belongs to one learned language.
LEAST_LETTERS, LEAST_SCORE = 60, 0.15


def _cells(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    h = mix(grams.astype(np.uint64) + np.uint64(1))
    low = np.uint64((1 << CELL_BITS) - 1)
    return (h & low).astype(np.int64), ((h >> np.uint64(32)) & low).astype(np.int64)


def train_filter(labelled: DataFrame, train_docs: int = TRAIN_DOCS) -> LanguageFilter:
    """Learn from columns ``doc_id``, ``text`` and ``lang``; rows without a language are left out.

    About ``train_docs`` documents of each language are read, drawn by a hash
    of their ids.  At most ``1 / LEAST_SHARE`` n-grams of a language can be
    frequent enough to reach the driver.
    """
    labelled = for_python(labelled).where("lang is not null")
    counts = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    languages = sorted(counts)
    cells = np.zeros((max(-(-len(languages) // 64), 1), 1 << CELL_BITS), np.uint64)
    if not languages:
        return LanguageFilter([], cells, np.zeros(0))
    rate = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, train_docs / counts[k]))])[F.col("lang")]
    draw = F.shiftrightunsigned(F.xxhash64(F.lit("language"), "doc_id"), 11) / F.lit(float(1 << 53))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = np.array(batch.column("lang").to_pylist(), object)
            for chunk in chunks(_padded(batch.column("text")), CHUNK_BYTES):
                grams, rows = _grams(chunk.data, chunk.offsets)
                own = names[chunk.first : chunk.first + chunk.rows]
                for name in sorted(set(own)):
                    found, n = np.unique(grams[(own == name)[rows]], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([name] * len(found), pa.string()), pa.array(found.astype(np.int64)), pa.array(n)], ["lang", "gram", "n"])

    grams = (
        labelled.where(draw < rate).select("text", "lang").mapInArrow(count, "lang string, gram bigint, n bigint")
        .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    )
    totals = grams.groupBy("lang").agg(F.sum("n").alias("total"))
    common = grams.join(totals, "lang").where(F.col("n") >= F.col("total") * LEAST_SHARE).select("lang", "gram").toPandas()
    filled = np.zeros(len(languages))
    for k, name in enumerate(languages):
        bit, own = np.uint64(1 << (k % 64)), common.loc[common["lang"] == name, "gram"].to_numpy(np.uint64)
        for cell in _cells(own):
            cells[k // 64, cell] |= bit
        filled[k] = np.count_nonzero(cells[k // 64] & bit) / (1 << CELL_BITS)
    return LanguageFilter(languages, cells, filled**2)


def identify(texts: pa.Array, model: LanguageFilter) -> tuple[list[str], np.ndarray]:
    """Language and score of each text.

    The score is the corrected share of the text's n-grams that the language
    has.  Ties go to the first language by name.  A null text, and one
    without any letter, is ``und`` with score 0, as is every text when there
    is nothing to learn from.
    """
    names, scores = [], []
    has_letter = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
    for chunk in chunks(_padded(texts), CHUNK_BYTES):
        grams, rows = _grams(chunk.data, chunk.offsets)
        first, second = _cells(grams)
        total = np.maximum(np.bincount(rows, minlength=chunk.rows), 1)
        share = np.zeros((max(len(model.languages), 1), chunk.rows))
        for word, cells in enumerate(model.cells):
            masks = cells[first] & cells[second]
            for k in range(64 * word, min(64 * word + 64, len(model.languages))):
                hits = np.bincount(rows, weights=(masks >> np.uint64(k % 64)) & np.uint64(1), minlength=chunk.rows)
                share[k] = (hits / total - model.chance[k]) / max(1 - model.chance[k], 1e-9)
        best = share.argmax(axis=0)
        known = has_letter[chunk.first : chunk.first + chunk.rows] & bool(model.languages)
        names += [model.languages[b] if ok else UNKNOWN for b, ok in zip(best, known)]
        scores.append(np.where(known, np.clip(share.max(axis=0), 0, 1), 0))
    return names, np.concatenate(scores) if scores else np.zeros(0)


def with_language(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score``, judged from ``text`` alone.

    Other columns pass unchanged; columns that already have one of the two names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # 8 MB for every 64 languages

    @F.pandas_udf("lang_pred string, lang_score double")
    def judge(text: pd.Series) -> pd.DataFrame:
        names, scores = identify(pa.array(text, pa.large_string(), from_pandas=True), shared.value)
        return pd.DataFrame({"lang_pred": names, "lang_score": scores})

    judged = for_python(docs).select(*set_aside(docs), judge("text").alias("judged"))
    return judged.select(*restored(docs, ("lang_pred", "lang_score")), "judged.*")


def keep_known(docs: DataFrame, train_docs: int = TRAIN_DOCS) -> DataFrame:
    """Documents in a language that the table's own labels teach; columns unchanged.

    Texts without letters go, null and empty ones among them, and so do texts
    of at least ``LEAST_LETTERS`` characters of which less than
    ``LEAST_SCORE`` looks like any language learned: other languages, encoded
    data.  Shorter texts tell too little and stay.  Repeated rows are judged
    alike.  Without any label there is no language to learn, and every text
    with a letter stays.
    """
    model = train_filter(docs, train_docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    judged = with_language(docs, model).where(F.col("lang_pred") != UNKNOWN)
    return judged.where((F.col("lang_score") >= LEAST_SCORE) | (F.length("text") < LEAST_LETTERS)).select(docs.columns)
