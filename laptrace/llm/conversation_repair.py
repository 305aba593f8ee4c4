"""Repair chat conversations so that roles alternate and no turn is blank, repeated or cut off.

Every turn becomes one letter for its role and fault, every conversation a
word of such letters.  Words that end alike share the nodes of an automaton
built from the end.  For each node and each place in the grammar of roles,
the cheapest way to finish is worked out once, whatever the number of
conversations that pass through it.

A repaired conversation is empty, or an optional system turn followed by
pairs of user and assistant.  Roles count by their initials.  Keeping a turn
is free, a new role costs 3, a deletion 4, an inserted empty turn 3, and a
truncated turn that stays 3 more.  Blank turns and duplicates are deleted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laptrace.llm.staging import staged
from laptrace.llm.textbytes import for_python

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3

#: A letter for each fault and each role: system, user, assistant, any other.
LETTERS = {"none": "suao", "truncated": "SUAO", "blank": "wxyz", "duplicate": "WXYZ"}
_INITIALS = "sua"
_GONE = "d"  # a turn that must go; its role no longer matters
_WHITE = " \t\n\x0b\x0c\r"
_BLOCK_BITS = 12
_RANGE_LETTERS = 64

# Places in the grammar: at the start, after system, after user, after assistant.
_STEP = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}
_WANTED = "uuau"  # the one role besides system that may follow each place
_ENDS = (0, 3)


class Node(NamedTuple):
    """From here to the end of a conversation: the cost from each place in the grammar and the first edit.

    Costs are relative to the cheapest place, so endings that differ by a
    constant only are one node; ``rise`` is that constant.
    """

    rise: int
    costs: tuple[int, ...]
    edits: tuple[str, ...]


def _with_inserts(options: list[tuple[float, str]]) -> Node:
    """Add insertions before the next turn; of equal costs the edit that sorts first wins."""
    best = list(options)
    for _ in range(3):  # no cheapest repair inserts more than two turns in a row
        best = [min(options[q], (best[_STEP[q, _WANTED[q]]][0] + INSERT, "I")) for q in range(4)]
    rise = min(cost for cost, _ in best)
    return Node(int(rise), tuple(int(cost - rise) for cost, _ in best), tuple(edit for _, edit in best))


END = _with_inserts([(0 if q in _ENDS else float("inf"), "") for q in range(4)])


@lru_cache(100_000)
def extend(letter: str, costs: tuple[int, ...]) -> Node:
    """The node of a turn followed by an ending with these costs."""
    options = []
    for q in range(4):
        ways = [(costs[q] + DELETE, "D")]
        if letter != _GONE:
            stays = TRUNCATED if letter.isupper() else 0
            ways.append((costs[_STEP[q, _WANTED[q]]] + REROLE + stays, "R"))
            if (q, letter.lower()) in _STEP:
                ways.append((costs[_STEP[q, letter.lower()]] + stays, "K"))
        options.append(min(ways))
    return _with_inserts(options)


def next_place(place: int, edit: str, initial: str) -> int:
    """Where an edit of a turn with this role leads in the grammar."""
    if edit == "D":
        return place
    return _STEP[place, initial if edit == "K" else _WANTED[place]]


def cheapest_repairs(words: Iterable[str]) -> Iterator[tuple[int, str]]:
    """Cost and edits of each word of turn letters, given in the order of the reversed words.

    In this order a node's words follow one another, so keeping the nodes of
    the last word is enough to build each node once.
    """
    last, nodes, costs = "", [END], [END.rise]
    for word in words:
        ending = word[::-1]
        shared = next((k for k, (a, b) in enumerate(zip(ending, last)) if a != b), min(len(ending), len(last)))
        del nodes[shared + 1 :], costs[shared + 1 :]
        for letter in ending[shared:]:
            nodes.append(extend(letter, nodes[-1].costs))
            costs.append(costs[-1] + nodes[-1].rise)
        last, place, edits = ending, 0, []
        for k in range(len(word), -1, -1):
            while nodes[k].edits[place] == "I":
                edits.append("I")
                place = next_place(place, "I", "")
            if k:
                edits.append(nodes[k].edits[place])
                place = next_place(place, edits[-1], ending[k - 1].lower())
        yield costs[-1] + nodes[-1].costs[0], "".join(edits)


def _letter(role: Column, fault: Column) -> Column:
    initial = F.left(role, F.lit(1))
    known = F.when(initial.isin(*_INITIALS), initial).otherwise("o")
    return F.coalesce(*[F.when(fault == name, F.translate(known, LETTERS["none"], row)) for name, row in LETTERS.items()])


def marked_turns(turns: DataFrame) -> DataFrame:
    """All turns in order with ``place``, a number that rises through each conversation, and their ``letter``.

    Turns are ordered by ``turn``, nulls first, then role and text.  A null
    role or text is one space.  Rows without ``conv_id`` belong to no
    conversation and are left out.
    """
    rows = turns.where("conv_id is not null").select(
        "conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")]
    )
    # A long conversation spreads over several tasks; equal turns stay side by side.
    ordered = rows.repartitionByRange("conv_id", "turn", "role").sortWithinPartitions("conv_id", "turn", "role", "text")
    end = F.right(F.rtrim("text", F.lit(_WHITE)), F.lit(1))
    ordered = staged(
        ordered.select(
            "*", F.monotonically_increasing_id().alias("place"), F.unhex(F.sha2("text", 256)).alias("digest"),
            F.when(end == "", "blank").when(end.isin(".", "!", "?"), "none").otherwise("truncated").alias("fault"),
        ),
        "ordered-turns",
    )
    first = ordered.groupBy("conv_id", "role", "digest").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    fault = F.when((F.col("fault") != "blank") & F.col("first").isNull(), "duplicate").otherwise(F.col("fault"))
    return ordered.join(first, "place", "left").select(
        "conv_id", "turn", "role", "text", "place", _letter(F.col("role"), fault).alias("letter")
    )


def _joined(parts: str, by: str) -> Column:
    """The strings that a group collected, end to end in the order of ``by``."""
    return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(by, parts))), lambda p: p[parts]), "")


def _count(letters: str) -> Column:
    return F.length("word") - F.length(F.translate("word", letters, ""))


def conversation_audits(marked: DataFrame) -> DataFrame:
    """One row for each conversation of ``marked_turns``: its faults and its cheapest repair.

    ``gaps`` are the turn numbers missing between the first and the last,
    ``blank``, ``duplicate`` and ``truncated`` count turns by their first
    fault, ``illegal`` the neighbours whose roles may not follow each other.
    ``cost`` and ``audit`` describe the repair: the initials of its edits in
    order (keep, rerole, delete, insert), of equally cheap ones those that
    sort first.
    """
    # Blocks keep what a task collects at once small, however long a conversation is.
    blocks = marked.groupBy("conv_id", F.shiftright("place", _BLOCK_BITS).alias("block")).agg(_joined("letter", "place").alias("part"))
    words = blocks.groupBy("conv_id").agg(_joined("part", "block").alias("word"))
    gaps = marked.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn"), F.lit(0)).alias("gaps")
    )
    gone = LETTERS["blank"] + LETTERS["duplicate"]
    words = staged(words.join(gaps, "conv_id").withColumn("key", F.translate("word", gone, _GONE * len(gone))), "turn-letters")

    def repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = (key for batch in batches for key in batch.column("key").to_pylist())
        rows: list[tuple[str, int, str]] = []
        seen: list[str] = []

        def passed() -> Iterator[str]:
            for key in keys:
                seen.append(key)
                yield key

        size = 0
        for cost, audit in cheapest_repairs(passed()):
            rows.append((seen.pop(), cost, audit))
            size += len(audit)
            if size > 1 << 22 or len(rows) == 10_000:
                yield _batch(rows, _REPAIRS)
                rows, size = [], 0
        yield _batch(rows, _REPAIRS)

    ending = F.reverse(F.right("key", F.lit(_RANGE_LETTERS)))
    distinct = words.select("key").distinct().repartitionByRange(ending).sortWithinPartitions(F.reverse("key"))
    found = distinct.mapInArrow(repairs, "key string, cost bigint, audit string")
    roles = F.translate("word", "".join(LETTERS.values()), LETTERS["none"] * len(LETTERS))
    return words.join(found, "key").select(
        "conv_id", "gaps",
        *[_count(LETTERS[fault]).cast("long").alias(fault) for fault in ("blank", "duplicate", "truncated")],
        (F.length("word") - 1 - F.regexp_count(roles, F.lit("(?=su|ua|au)"))).cast("long").alias("illegal"),
        "cost", "audit",
    )


_REPAIRS = pa.schema([("key", pa.string()), ("cost", pa.int64()), ("audit", pa.string())])
_TURNS = pa.schema([("conv_id", pa.int64()), ("number", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())])
_DIGESTS = pa.schema([("conv_id", pa.int64()), ("digest", pa.string())])


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply each conversation's edits, which come as its first row, to the turns after it."""
    conv, edits, at, place, number = None, "", 0, 0, 0
    rows: list[tuple] = []

    def insert() -> None:
        nonlocal at, place, number
        while edits[at : at + 1] == "I":
            rows.append((conv, number, "I", "assistant" if place == 2 else "user", ""))
            at, place, number = at + 1, next_place(place, "I", ""), number + 1

    for batch in batches:
        for next_conv, audit, role, text in zip(*[batch.column(c).to_pylist() for c in ("conv_id", "audit", "role", "text")]):
            if audit is not None:
                insert()
                conv, edits, at, place, number = next_conv, audit, 0, 0, 0
                continue
            insert()
            edit = edits[at]
            if edit != "D":
                role = role if edit == "K" else "assistant" if place == 2 else "user"
                rows.append((conv, number, edit, role, text))
                number += 1
            at, place = at + 1, next_place(place, edit, role[:1])
        yield _batch(rows, _TURNS)
        rows.clear()
    insert()
    yield _batch(rows, _TURNS)


def _digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each conversation's ``role:text`` lines; rows of one conversation follow one another."""
    conv, digest = None, None
    for batch in batches:
        rows = []
        for next_conv, role, text in zip(*[batch.column(c).to_pylist() for c in ("conv_id", "role", "text")]):
            if digest is None or next_conv != conv:
                if digest:
                    rows.append((conv, digest.hexdigest()))
                conv, digest = next_conv, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode())
        yield _batch(rows, _DIGESTS)
    yield _batch([(conv, digest.hexdigest())] if digest else [], _DIGESTS)


def repaired_turns(marked: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns of each conversation after its repair.

    ``number`` counts them from 0, ``edit`` tells how each came about.  The
    turns of a conversation pass through one task in order, a batch at a
    time; they are never held together.
    """
    turn = F.when(~F.col("letter").isin(*LETTERS["blank"], *LETTERS["duplicate"]), F.col("text"))
    rows = marked.select("conv_id", "place", "role", turn.alias("text"), F.lit(None).cast("string").alias("audit"))
    first = audits.select("conv_id", F.lit(-1).cast("long").alias("place"), F.lit(None).alias("role"), F.lit(None).alias("text"), "audit")
    ordered = rows.union(first).repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return for_python(ordered).mapInArrow(_edited, "conv_id bigint, number bigint, edit string, role string, text string")


def repair_report(turns: DataFrame) -> DataFrame:
    """``conversation_audits`` of all turns, with the SHA-256 of each repaired conversation.

    ``repaired_sha256`` covers its lines ``role:text``; an empty conversation
    has the digest of the empty string.
    """
    marked = staged(marked_turns(turns), "marked-turns")
    audits = staged(conversation_audits(marked), "audits")
    digests = repaired_turns(marked, audits).mapInArrow(_digested, "conv_id bigint, digest string")
    return audits.join(digests, "conv_id", "left").select(
        *audits.columns, F.coalesce("digest", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256")
    )
