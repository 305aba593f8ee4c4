"""Conversation repair against a search over all edits, on small made-up conversations."""

from __future__ import annotations

import hashlib
import heapq
import itertools
import random

import pytest

from laptrace.llm import conversation_repair as repair

STEPS = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}
SCHEMA = "conv_id bigint, turn bigint, role string, text string, place string"


def cheapest(turns):
    """Shortest path over turn number and grammar place; equal costs by the edits' letters."""
    heap, seen = [(0, "", 0, 0, ())], set()
    while heap:
        cost, edits, k, place, out = heapq.heappop(heap)
        if k == len(turns) and place in (0, 3):
            return cost, edits, out
        if (k, place) in seen:
            continue
        seen.add((k, place))
        roles = [r for r in ("user", "assistant") if (place, r[0]) in STEPS]
        for role in roles:
            heapq.heappush(heap, (cost + 3, edits + "I", k, STEPS[place, role[0]], (*out, (role, ""))))
        if k < len(turns):
            role, text, fault = turns[k]
            heapq.heappush(heap, (cost + 4, edits + "D", k + 1, place, out))
            if fault not in ("blank", "duplicate"):
                stays = 3 if fault else 0
                if (place, role[:1]) in STEPS:
                    heapq.heappush(heap, (cost + stays, edits + "K", k + 1, STEPS[place, role[0]], (*out, (role, text))))
                for new in roles:
                    heapq.heappush(heap, (cost + 3 + stays, edits + "R", k + 1, STEPS[place, new[0]], (*out, (new, text))))


def expected(rows):
    """One conversation's report, straight from the rules."""
    rows = sorted(((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, turns = set(), []
    for _, role, text in rows:
        body = text.strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not body else "duplicate" if (role, text) in seen else None if body[-1] in ".!?" else "truncated"
        seen.add((role, text))
        turns.append((role, text, fault))
    numbers = [t for t, _, _ in rows if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    faults = [sum(f == name for _, _, f in turns) for name in ("blank", "duplicate", "truncated")]
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(turns))
    cost, audit, out = cheapest(turns)
    return (gaps, *faults, illegal, cost, audit, hashlib.sha256("\n".join(f"{r}:{x}" for r, x in out).encode()).hexdigest()), out


#: Chat turns made up for the test: complete, cut off, blank, with odd ends.
TEXTS = ["Yes.", "No!", "and then", "", " \t\n", None, "end. \n", "é", "?", "a\x0bb\n.\x0b"]
ROLES = ["user", "assistant", "user", "assistant", "system", "tool", None, ""]


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(3)
    found = {c: [(rng.choice([None, *range(9)]), rng.choice(ROLES), rng.choice(TEXTS)) for _ in range(rng.randint(1, 9))] for c in range(400)}
    found[-1] = [(k, ("user", "assistant")[k % 2], f"Turn {k}.") for k in range(9000)]  # longer than a block
    found[-2] = [(0, "user", "Same.")] * 50
    return found


def test_reports_equal_a_search_over_all_edits(spark, conversations):
    rows = [(c, t, r, x, "own column") for c, turns in conversations.items() for t, r, x in turns]
    rows.append((None, 1, "user", "belongs to no conversation.", None))
    random.Random(4).shuffle(rows)
    report = repair.repair_report(spark.createDataFrame(rows, SCHEMA).repartition(5))
    assert report.columns == ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    got = {r[0]: tuple(r[1:]) for r in report.collect()}
    assert got == {c: expected(turns)[0] for c, turns in conversations.items()}


def test_repaired_turns_follow_the_grammar(spark, conversations):
    few = {c: turns for c, turns in conversations.items() if 0 <= c < 60}
    marked = repair.marked_turns(spark.createDataFrame([(c, t, r, x, None) for c, turns in few.items() for t, r, x in turns], SCHEMA))
    rows = repair.repaired_turns(marked, repair.conversation_audits(marked)).orderBy("conv_id", "number").collect()
    for c, turns in few.items():
        assert [(r.role, r.text) for r in rows if r.conv_id == c] == list(expected(turns)[1])


def test_each_ending_is_built_once(monkeypatch):
    calls = []
    monkeypatch.setattr(repair, "extend", lambda letter, costs, real=repair.extend: calls.append(letter) or real(letter, costs))
    words = sorted(["uaua", "saua", "uua", "ua"], key=lambda w: w[::-1])
    assert [cost for cost, _ in repair.cheapest_repairs(words)] == [0 if w in ("ua", "uaua") else 3 if w == "saua" else 3 for w in words]
    assert len(calls) == len({w[k:] for w in words for k in range(len(w))})


def test_no_conversations(spark):
    assert repair.repair_report(spark.createDataFrame([], SCHEMA)).collect() == []
