"""License notices in whole texts, small differences in wording or spelling included.

A notice may differ from its phrase in a few letters.  By the pigeonhole
principle, a phrase cut into one piece more than it may have edits keeps at
least one piece unchanged.  One pass over a text finds all such pieces; only
the few letters around each hit are then compared with the phrase, by a
regular expression with bounded errors.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from laptrace.llm.textbytes import for_python

#: Phrases whose exact places are counted apart, and their labels.
BASE_NOTICES = (
    ("gnu general public license", "gpl"),
    ("apache license", "apache"),
    ("cc by", "cc-by"),
    ("mit license", "mit"),
)
#: Names and opening words of further licenses.
MORE_NOTICES = (
    ("gnu lesser general public license", "lgpl"),
    ("gnu affero general public license", "agpl"),
    ("mozilla public license", "mpl"),
    ("eclipse public license", "epl"),
    ("bsd license", "bsd"),
    ("isc license", "isc"),
    ("boost software license", "bsl"),
    ("creative commons attribution", "cc-by"),
    ("cc by sa", "cc-by-sa"),
    ("cc by nc", "cc-by-nc"),
    ("cc by nd", "cc-by-nd"),
    ("permission is hereby granted free of charge to any person obtaining a copy", "mit"),
    ("redistribution and use in source and binary forms with or without modification", "bsd"),
    ("this is free and unencumbered software released into the public domain", "unlicense"),
)

EXACT_LETTERS = 3  # words of so few letters must stand as they are
LETTERS_PER_EDIT = 8
LEAST_FUZZY = 7  # letters a run of longer words needs to be allowed one edit

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_FOLD = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256)
)


class Notice(NamedTuple):
    """A phrase, how many edits it may have in all, and the expression that checks a place."""

    phrase: str
    label: str
    edits: int
    pattern: regex.Pattern


def compile_notice(phrase: str, label: str) -> Notice:
    """Allow each run of longer words one edit for every eight letters, and short words none."""
    parts, edits = [], 0
    for run in re.findall(rf"(?:\b\w{{1,{EXACT_LETTERS}}}\b ?)+|(?:\b\w{{{EXACT_LETTERS + 1},}}\b ?)+", phrase):
        words = run.rstrip()
        budget = 0 if len(words.split()[0]) <= EXACT_LETTERS or len(words) < LEAST_FUZZY else max(1, len(words) // LETTERS_PER_EDIT)
        parts.append(f"(?:{words}){{e<={budget}}}" if budget else words)
        edits += budget
    return Notice(phrase, label, edits, regex.compile(rf"(?b)(?<= ){' '.join(parts)}(?= )"))


def seeds(notice: Notice) -> Iterator[tuple[str, int]]:
    """The phrase in one piece more than its edits, each piece with its place in the phrase."""
    pieces, n = notice.edits + 1, len(notice.phrase)
    for k in range(pieces):
        start, end = k * n // pieces, (k + 1) * n // pieces
        yield notice.phrase[start:end], start


class Place(NamedTuple):
    """Where a notice stands in a text of folded words, and in how many edits it differs."""

    notice: int
    start: int
    end: int
    edits: int


class NoticeFinder:
    """All seeds of all notices in one automaton, and the check of each candidate place."""

    def __init__(self, notices: Sequence[tuple[str, str]]):
        self.notices = [compile_notice(*n) for n in notices]
        found: dict[str, list[tuple[int, int]]] = {}
        for k, notice in enumerate(self.notices):
            for piece, offset in seeds(notice):
                found.setdefault(piece, []).append((k, offset))
        self.automaton = ahocorasick.Automaton()
        for piece, uses in found.items():
            self.automaton.add_word(piece, (len(piece), uses))
        if found:
            self.automaton.make_automaton()
        self.check = lru_cache(100_000)(self._check)

    def _check(self, k: int, window: str) -> tuple[int, int, int] | None:
        match = self.notices[k].pattern.search(window)
        return match and (*match.span(), sum(match.fuzzy_counts))

    def places(self, folded: str) -> list[Place]:
        """Places in ``folded``, which has a space on either side of every word, by start."""
        if not self.notices:
            return []
        best: set[Place] = set()
        for last, (length, uses) in self.automaton.iter(folded):
            for k, offset in uses:
                notice = self.notices[k]
                start = max(0, last + 1 - length - offset - notice.edits - 1)
                hit = self.check(k, folded[start : last + 2 - length - offset + len(notice.phrase) + notice.edits])
                if hit:
                    best.add(Place(k, start + hit[0], start + hit[1], hit[2]))
        kept: list[Place] = []
        for place in sorted(best, key=lambda p: (p.notice, p.start, p.edits, p.end)):
            if kept and kept[-1].notice == place.notice and place.start < kept[-1].end:
                if place.edits < kept[-1].edits:
                    kept[-1] = place
            else:
                kept.append(place)
        return sorted(kept, key=lambda p: (p.start, p.notice))


def fold(text: str) -> tuple[str, int]:
    """Lower-cased words (letters, digits, all beyond ASCII) with one space around each, and their number."""
    words = text.encode().translate(_FOLD).split()
    return f" {b' '.join(words).decode()} ", len(words)


_FOUND = pa.list_(
    pa.struct([("phrase", pa.string()), ("label", pa.string()), ("word", pa.int64()), ("start", pa.int64()), ("end", pa.int64()), ("edits", pa.int32())])
)
_SCHEMA = (
    "doc_id bigint, n_words bigint, "
    "notices array<struct<phrase:string,label:string,word:bigint,start:bigint,end:bigint,edits:int>>"
)


def find_notices(docs: DataFrame, notices: Sequence[tuple[str, str]] = BASE_NOTICES + MORE_NOTICES) -> DataFrame:
    """``doc_id``, the number of words ``n_words`` and the ``notices`` found in each whole text.

    A notice has its phrase and label, the number of its first word (from 0),
    its code points in the text (end exclusive) and its edits, 0 where it
    stands word for word.  Null and empty texts have no words and no notices.
    Repeated rows are judged each on their own; other columns are ignored.
    """
    wanted = tuple(notices)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = NoticeFinder(wanted)
        for batch in batches:
            counts, rows = [], []
            for value in batch.column("text"):
                text = value.as_py() or ""
                folded, n = fold(text)
                found = []
                places = finder.places(folded)
                spans = [m.span() for m in _WORD.finditer(text)] if places else []
                word = at = 0
                for place in places:
                    word += folded.count(" ", at, place.start)
                    at = place.start
                    last = word - 1 + folded.count(" ", place.start, place.end)
                    notice = finder.notices[place.notice]
                    found.append((notice.phrase, notice.label, word - 1, spans[word - 1][0], spans[last][1], place.edits))
                counts.append(n)
                rows.append(found)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(rows, _FOUND)], ["doc_id", "n_words", "notices"])

    return for_python(docs.select("doc_id", "text")).mapInArrow(scan, _SCHEMA)
