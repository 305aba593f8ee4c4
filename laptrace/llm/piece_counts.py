"""Token counts under a unigram vocabulary, by dynamic programming over shared prefixes.

The distinct words of a batch are visited in sorted order, which walks their
trie depth first: a word keeps the scores of the prefix it shares with the
word before it and scores only its new characters.  The count stored at a
word's end serves every occurrence.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from laptrace.llm.textbytes import chunks

WORD_START = "▁"
#: How much less likely a character outside the vocabulary is than the rarest piece.
UNKNOWN_PENALTY = 10.0


class Pieces(NamedTuple):
    scores: dict[str, float]
    endings: frozenset[str]  # every ending of a piece, so that a scan to the left knows when to stop
    unknown: float


def unigram_pieces(model_file: str) -> Pieces:
    """Pieces of a SentencePiece model file, most frequent first, with log-probabilities by Zipf's law of ranks."""
    model = SentencePieceProcessor(model_file=model_file)
    names = [
        model.id_to_piece(i)
        for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
    ]
    return pieces_from(names)


def pieces_from(names: list[str]) -> Pieces:
    """Vocabulary from piece names in order of falling frequency."""
    norm = math.log(sum(1 / (k + 1) for k in range(len(names)))) if names else 0.0
    scores = {name: -math.log(k + 1) - norm for k, name in enumerate(names)}
    return Pieces(scores, frozenset(n[k:] for n in names for k in range(len(n))), min(scores.values(), default=0.0) - UNKNOWN_PENALTY)


def count_pieces(words: list[str], pieces: Pieces) -> np.ndarray:
    """Tokens in the most probable segmentation of each distinct word.

    A character that no piece covers stands for its UTF-8 bytes, one token each.
    """
    counts = np.zeros(len(words), np.int64)
    scores, endings, unknown = pieces
    last, best, tokens = "", [0.0], [0]
    for index in sorted(range(len(words)), key=words.__getitem__):
        word = WORD_START + words[index]
        shared, most = 0, min(len(last), len(word))
        while shared < most and last[shared] == word[shared]:
            shared += 1
        del best[shared + 1 :], tokens[shared + 1 :]
        for end in range(shared + 1, len(word) + 1):
            top, n = best[end - 1] + unknown, tokens[end - 1] + len(word[end - 1].encode("utf-8", "surrogatepass"))
            start = end - 1
            while start >= 0 and (piece := word[start:end]) in endings:
                score = scores.get(piece)
                if score is not None and best[start] + score > top:
                    top, n = best[start] + score, tokens[start] + 1
                start -= 1
            best.append(top)
            tokens.append(n)
        counts[index] = tokens[-1]
        last = word
    return counts


def with_piece_counts(docs: DataFrame, pieces: Pieces) -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens`` of each whole text; null and empty texts have none.

    Words are runs of characters other than ASCII white space.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pieces)  # a vocabulary, whatever the corpus

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            for chunk in chunks(texts, 32 << 20):
                part = slice(chunk.first, chunk.first + chunk.rows)
                words = pc.ascii_split_whitespace(pc.fill_null(texts[part], ""))
                flat = words.flatten().dictionary_encode()
                distinct = flat.dictionary.to_pylist()
                each = count_pieces(distinct, shared.value)
                if "" in distinct:  # left where a text starts or ends with white space
                    each[distinct.index("")] = 0
                at = flat.indices.to_numpy(zero_copy_only=False)
                row = np.repeat(np.arange(chunk.rows), pc.list_value_length(words).to_numpy(zero_copy_only=False))
                n_tokens = np.bincount(row, weights=each[at], minlength=chunk.rows).astype(np.int64)
                n_words = np.bincount(row, weights=each[at] > 0, minlength=chunk.rows).astype(np.int64)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[part], pa.array(n_words), pa.array(n_tokens)], ["doc_id", "n_words", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(scan, "doc_id bigint, n_words bigint, n_tokens bigint")
