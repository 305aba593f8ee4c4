"""Whole texts as flat byte arrays, so that NumPy can scan many documents at once."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

CHUNK_BYTES = 4 << 20
BATCH_ROWS = 1000


def for_python(docs: DataFrame) -> DataFrame:
    """``docs``, with the session set to send ``BATCH_ROWS`` rows at a time to Python.

    Texts can be long; Spark's usual 10,000 of them would fill the buffers of
    an executor and of its Python workers.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    return docs


class Chunk(NamedTuple):
    """Consecutive rows of a column: their UTF-8 bytes end to end, and where each row starts."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


def chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Split a string column into runs of whole rows of about ``limit`` bytes; nulls are empty.

    A longer text makes a chunk of its own; no text is ever cut.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    body = texts.buffers()[2]
    data = np.frombuffer(body, np.uint8) if body is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield Chunk(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


class Words(NamedTuple):
    """Hash of every word of a chunk, and the chunk row that each word belongs to."""

    hashes: np.ndarray
    rows: np.ndarray


_HEAD = 64  # bytes of a word that the polynomial covers
_BASE = np.uint64(0x9E3779B97F4A7C15)
_IS_WORD = np.zeros(256, bool)
for _b in b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ":
    _IS_WORD[_b] = True
_IS_WORD[128:] = True  # every byte of a letter outside ASCII


def _powers(n: int) -> np.ndarray:
    out = np.full(n, _BASE, np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread a 64-bit value over all its bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def word_hashes(chunk: Chunk) -> Words:
    """Hash each run of letters and digits, in order; runs end at the end of their text.

    The hash is a polynomial of the word's first 64 bytes plus a digest of
    any rest, so equal words hash equally wherever they stand.
    """
    data, offsets = chunk.data, chunk.offsets
    n = len(data)
    if not n:
        return Words(np.zeros(0, np.uint64), np.zeros(0, np.int64))
    inside = _IS_WORD[data]
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    start = np.flatnonzero(inside & (edge[:n] | ~np.concatenate(([False], inside[:-1]))))
    end = np.flatnonzero(inside & (edge[1:] | ~np.concatenate((inside[1:], [False])))) + 1
    hashes = np.zeros(len(start), np.uint64)
    alive, length = np.arange(len(start)), end - start
    for k, power in enumerate(_powers(_HEAD)):
        alive = alive[length[alive] > k]
        if not len(alive):
            break
        hashes[alive] += (data[start[alive] + k].astype(np.uint64) + np.uint64(1)) * power
    for i in np.flatnonzero(length > _HEAD):
        tail = hashlib.blake2b(data[start[i] + _HEAD : end[i]].tobytes(), digest_size=8).digest()
        hashes[i] += np.frombuffer(tail, np.uint64)[0]
    return Words(mix(hashes), np.searchsorted(offsets, start, side="right") - 1)
