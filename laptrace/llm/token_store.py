"""Token ids of whole documents, stored in range-coded segments and read back.

Documents are range-partitioned and sorted by ``doc_id``, encoded with a
tokenizer file, and packed into segments of consecutive whole documents.  A
segment is one row of a Parquet file: its place in the order, the ids and
lengths of its documents, and the blocks of ``id_coder``.  Spark's own writer
commits the files, so a lost executor leaves no half-written segment.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from laptrace.llm import id_coder
from laptrace.llm.textbytes import chunks, for_python

END_ID = 2
SEGMENT_IDS = 500_000
TEXT_BYTES = 1 << 20  # split into words at once; a word takes ten times its length meanwhile
_SEGMENTS = "part int, segment int, n_ids bigint, doc_ids binary, lengths binary, code binary"
_PER_CALL = 1 << 14

#: Ids of the first words that this worker met, among them the frequent ones, for one tokenizer.
_WORD_IDS: dict[str, bytes] = {}
_REMEMBERED = 100_000


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> Tokenizer:
    _WORD_IDS.clear()
    return Tokenizer.from_str(definition)


def token_ids(texts: pa.Array, tokenizer: Tokenizer) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts end to end, and the number of ids of each; null is empty.

    Only for tokenizers that split at white space and drop it: each distinct
    word is then encoded once, with the same ids as in place.
    """
    words = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    flat = words.flatten().dictionary_encode()
    distinct = flat.dictionary.to_pylist()
    new, fresh = [w for w in distinct if w not in _WORD_IDS], {}
    for k in range(0, len(new), _PER_CALL):
        part = new[k : k + _PER_CALL]
        for word, e in zip(part, tokenizer.encode_batch_fast(part, add_special_tokens=False)):
            fresh[word] = array("H", e.ids).tobytes()
    codes = [fresh[w] if w in fresh else _WORD_IDS[w] for w in distinct]
    if len(_WORD_IDS) < _REMEMBERED:
        _WORD_IDS.update(fresh)
    sizes = np.fromiter(map(len, codes), np.int64, len(codes)) // 2
    parts = np.frombuffer(b"".join(codes), np.uint16)
    at = flat.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    each = sizes[at]
    ends = np.cumsum(each)
    first = (np.cumsum(sizes) - sizes)[at] - (ends - each)
    ids = parts[np.repeat(first, each) + np.arange(int(ends[-1]) if len(ends) else 0)]
    bounds = np.concatenate(([0], ends))[np.concatenate(([0], np.cumsum(pc.list_value_length(words).to_numpy(zero_copy_only=False))))]
    return ids, np.diff(bounds)


def _with_end(ids: np.ndarray, lengths: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    return np.insert(ids, np.cumsum(lengths), end_id), lengths + 1


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int = END_ID) -> None:
    """Encode ``text`` of every document in ascending ``doc_id`` order, each closed by ``end_id``.

    ``tokenizer_json`` is the content of a tokenizer file.  A null text gives
    the end id alone; rows that repeat a ``doc_id`` are all kept; other
    columns are ignored.  An empty table gives files without segments.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer_json)  # a vocabulary, whatever the corpus

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part, segment = _tokenizer(definition.value), TaskContext.get().partitionId(), 0
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def flush() -> pa.RecordBatch:
            nonlocal segment
            doc_ids, ids, lengths = (np.concatenate(x) for x in zip(*held))
            held.clear()
            row = [part, segment, len(ids), doc_ids.astype("<i8").tobytes(), lengths.astype("<i8").tobytes(), id_coder.encode(ids)]
            segment += 1
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds)], names=[c.split()[0] for c in _SEGMENTS.split(", ")])

        waiting = 0
        for batch in batches:
            doc_ids, texts = batch.column("doc_id").to_numpy(zero_copy_only=False), batch.column("text")
            for chunk in chunks(texts, TEXT_BYTES):
                rows = slice(chunk.first, chunk.first + chunk.rows)
                ids, lengths = _with_end(*token_ids(texts[rows], tokenizer), end_id)
                held.append((doc_ids[rows], ids, lengths))
                waiting += len(ids)
                if waiting >= SEGMENT_IDS:
                    yield flush()
                    waiting = 0
        if held:
            yield flush()

    ordered = for_python(docs).select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(pack, _SEGMENTS).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per stored document: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``, from the files alone.

    ``start`` counts the ids of all documents before it.  A block that fails
    its checksum raises an error.
    """
    segments = spark.read.schema(_SEGMENTS).parquet(path)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = id_coder.decode(row["code"])
                doc_ids, lengths = np.frombuffer(row["doc_ids"], "<i8"), np.frombuffer(row["lengths"], "<i8")
                ends = np.cumsum(lengths)
                sums = [zlib.crc32(ids[a:b]) for a, b in zip((ends - lengths).tolist(), ends.tolist())]
                same = np.ones(len(doc_ids), np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (same * row["part"], same * row["segment"], doc_ids, ends - lengths, lengths, np.array(sums, np.int64))],
                    names=["part", "segment", "doc_id", "inner", "n_tokens", "ids_crc32"],
                )

    documents = segments.select("part", "segment", "doc_ids", "lengths", "code").mapInArrow(
        unpack, "part int, segment int, doc_id bigint, inner bigint, n_tokens bigint, ids_crc32 bigint"
    )
    # Offsets in two steps: segments within their partition, then one row per partition.
    sizes = segments.select("part", "segment", "n_ids")
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before")
    )
    inner = Window.partitionBy("part").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("within", F.coalesce(F.sum("n_ids").over(inner), F.lit(0))).join(parts, "part")
    offsets = offsets.select("part", "segment", (F.col("before") + F.col("within")).alias("offset"))
    return documents.join(offsets, ["part", "segment"]).select(
        "doc_id", (F.col("offset") + F.col("inner")).alias("start"), "n_tokens", "ids_crc32"
    )
