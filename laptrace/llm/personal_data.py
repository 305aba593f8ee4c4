"""Personal data in texts by weak supervision.

Spans that match a strict format and its checks are always reported.  Looser
candidates (unprefixed phone numbers, spelled-out addresses, card numbers
with a wrong digit) are reported only if a classifier accepts them.  No spans
are labelled by hand: regular expressions, gazetteers and context words vote
on every candidate, expectation-maximisation over all votes of the corpus
estimates how reliable each voter is, and a logistic classifier learns from
the resulting probabilities.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laptrace.llm.staging import staged
from laptrace.llm.textbytes import for_python

KINDS = ("email", "ip", "card", "phone")
VOTERS = ("format", "checksum", "gazetteer", "context")
ACCEPT = 0.9
ROUNDS = 50
SMOOTHING = 0.1  # share of the candidates

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_LOOSE_PHONE = re.compile(r"(?<![\w+.-])\(?[0-9]{2,4}\)?[\x20.-][0-9]{3,4}[\x20.-][0-9]{3,4}(?![\w-])")
_SPELLED_EMAIL = re.compile(
    r"(?<!\w)[A-Za-z0-9._%+-]{1,64}\x20?[\[(]\x20?(?:at|@)\x20?[\])]\x20?[A-Za-z0-9-]{1,63}(?:(?:\.|\x20?[\[(]\x20?(?:dot|\.)\x20?[\])]\x20?)[A-Za-z0-9-]{1,63})+",
    re.IGNORECASE,
)

#: Frequent top-level domains, and words that stand before personal data or before other numbers.
TOP_DOMAINS = frozenset("com org net edu gov info io de fr es it nl uk us eu ch at be".split())
PERSONAL_WORDS = {
    "email": frozenset("mail email e-mail contact write correo courriel kontakt".split()),
    "ip": frozenset("ip address host client server from".split()),
    "card": frozenset("card visa mastercard amex credit debit tarjeta carte karte payment".split()),
    "phone": frozenset("phone tel telephone call mobile cell fax contact telefon telefono handy whatsapp".split()),
}
OTHER_WORDS = frozenset("order invoice isbn issn serial version id ref token build tracking account no article item".split())
_WORD = re.compile(r"[^\W\d_][\w-]*")
_CONTEXT = 40


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """Kind, start and end of each strict match: leftmost, not overlapping within a kind, checks passed.

    A match that fails its check is dropped without trying a shorter one.
    """
    spans, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and _LOCAL.fullmatch(text, start - 1, start):
            start -= 1
        match = _DOMAIN.match(text, at + 1) if start < at else None
        if match:
            end = match.end()
            spans.append((0, start, end))
        at = text.find("@", max(end, at + 1))
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match.group().split(".")):
            spans.append((1, *match.span()))
    for match in _CARD.finditer(text):
        digits = _digits(match.group())
        if 12 <= len(digits) <= 19 and _luhn(digits):
            spans.append((2, *match.span()))
    for match in _PHONE.finditer(text) if "+" in text else ():
        if 9 <= len(_digits(match.group())) <= 15:
            spans.append((3, *match.span()))
    return sorted(spans, key=lambda s: (s[1], s[0]))


def loose_spans(text: str, taken: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Further candidates that touch no strict match and not each other."""
    found = [(3, *m.span()) for m in _LOOSE_PHONE.finditer(text)]
    found += [(2, *m.span()) for m in _CARD.finditer(text) if 12 <= len(_digits(m.group())) <= 19]
    if "(" in text or "[" in text:
        found += [(0, *m.span()) for m in _SPELLED_EMAIL.finditer(text)]
    free, end, strict = [], 0, sorted((s, e) for _, s, e in taken)
    k = 0
    for kind, start, stop in sorted(found, key=lambda s: (s[1], -s[2])):
        while k < len(strict) and strict[k][1] <= start:
            k += 1
        if start >= end and not (k < len(strict) and strict[k][0] < stop):
            free.append((kind, start, stop))
            end = stop
    return free


def votes(text: str, kind: int, start: int, end: int, strict: bool) -> tuple[int, ...]:
    """For, against or abstaining (1, -1, 0), in the order of ``VOTERS``."""
    span = text[start:end]
    digits = _digits(span)
    checksum = gazetteer = 0
    if kind == 0:
        gazetteer = 1 if re.split(r"[^A-Za-z0-9]+", span.rstrip("])"))[-1].lower() in TOP_DOMAINS else -1
    elif kind == 1:
        checksum = -1 if any(len(p) > 1 and p[0] == "0" for p in span.split(".")) else 1
    elif kind == 2:
        checksum = 1 if _luhn(digits) else -1
        gazetteer = 1 if digits[0] in "3456" else -1  # first digits of payment networks
    else:
        checksum = -1 if len(set(digits)) < 3 else 0
        gazetteer = 1 if span[0] in "+(" else 0
    before = {w.lower() for w in _WORD.findall(text, max(0, start - _CONTEXT), start)}
    context = 1 if before & PERSONAL_WORDS[KINDS[kind]] else -1 if before & OTHER_WORDS else 0
    return (1 if strict else -1), checksum, gazetteer, context


def _pattern(kind: int, ballot: tuple[int, ...]) -> int:
    """A kind and its votes as one small number."""
    for vote in ballot:
        kind = kind * 3 + vote + 1
    return kind


PATTERNS = [(kind, *ballot) for kind in range(len(KINDS)) for ballot in product((-1, 0, 1), repeat=len(VOTERS))]


def estimate_truth(counts: np.ndarray) -> np.ndarray:
    """Probability that a candidate with each vote pattern is personal data, by expectation-maximisation.

    ``counts`` has the number of candidates for each of ``PATTERNS``.  Strict
    matches are known to be personal data.  They stay out of the format
    voter's estimate, which would only repeat that; the votes that the others
    cast on them count as votes on true candidates, with at most the weight
    of all loose ones.  Voters start as right in four of five votes, the
    format voter as undecided; each round re-estimates how often each votes
    for and against true and false candidates of a kind.  Smoothing towards
    the start grows with the number of candidates, so the outcome does not
    turn with the size of the corpus.
    """
    table = np.array(PATTERNS)
    truth = np.ones(len(table))
    for kind in range(len(KINDS)):
        strict, loose = (np.flatnonzero((table[:, 0] == kind) & ((table[:, 1] == 1) == known)) for known in (True, False))
        ballots, n = table[loose, 1:], counts[loose].astype(float)
        smooth = max(10, SMOOTHING * n.sum())
        taught = _tally(table[strict, 1:], counts[strict] * min(1, n.sum() / max(counts[strict].sum(), 1)))
        taught[0] = taught[:, 1] = 0
        if KINDS[kind] == "phone":  # the plus sign that makes a match strict also decides the gazetteer's vote
            taught[VOTERS.index("gazetteer")] = 0
        start = [np.tile(r, (len(VOTERS), 1)) for r in ([0.14, 0.3, 0.56], [0.56, 0.3, 0.14])]  # against, abstain, for: if true, if false
        start[0][0] = start[1][0] = (_tally(ballots, n)[0] + 1) / (n.sum() + 3)
        rates, share = start, 0.5
        for _ in range(ROUNDS):
            logs = [np.log(r)[np.arange(len(VOTERS)), ballots + 1].sum(axis=1) for r in rates]
            chance = 1 / (1 + np.exp(logs[1] - logs[0]) * (1 - share) / share)
            rates = [_tally(ballots, n * chance) + taught + smooth * start[0], _tally(ballots, n * (1 - chance)) + smooth * start[1]]
            rates = [r / r.sum(axis=1, keepdims=True) for r in rates]
            share = ((n * chance).sum() + smooth / 2) / (n.sum() + smooth)
        truth[loose] = chance
    return truth


def _tally(ballots: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Weight of the votes against, abstaining and for, one row for each voter."""
    return np.stack([weight @ (ballots == vote) for vote in (-1, 0, 1)], axis=1)


def train_classifier(counts: np.ndarray) -> np.ndarray:
    """Score of each vote pattern by a logistic classifier trained on the estimated truth.

    It learns from the loose candidates, each kind with equal weight; strict
    matches score 1.  Its features are the votes for and against and the kind;
    Newton steps with a ridge penalty fit it to the weighted patterns.
    """
    table, truth = np.array(PATTERNS), estimate_truth(counts)
    loose = table[:, 1] != 1
    features = np.hstack([table[:, 1:] == 1, table[:, 1:] == -1, table[:, :1] == np.arange(len(KINDS))]).astype(float)
    total = np.bincount(table[:, 0], counts * loose)
    weights = loose * (counts / np.maximum(total, 1)[table[:, 0]] * 250 + 0.01)
    beta = np.zeros(features.shape[1])
    for _ in range(25):
        score = 1 / (1 + np.exp(-features @ beta))
        slope = features.T @ (weights * (truth - score)) - 0.1 * beta
        curve = (features * (weights * score * (1 - score))[:, None]).T @ features + 0.1 * np.eye(len(beta))
        beta += np.linalg.solve(curve, slope)
    return np.where(loose, 1 / (1 + np.exp(-features @ beta)), 1.0)


_CANDIDATES = "doc_id bigint, spans array<struct<start:bigint,kind:int,end:bigint,strict:boolean,pattern:int>>"


def candidates(docs: DataFrame) -> DataFrame:
    """``doc_id`` and all candidate spans of each whole text with their votes; a null text has none."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind_of = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64()), ("strict", pa.bool_()), ("pattern", pa.int32())]))
        for batch in batches:
            rows = []
            for value in batch.column("text"):
                text = value.as_py() or ""
                strict = base_spans(text)
                found = [(s, True) for s in strict] + [(s, False) for s in loose_spans(text, strict)]
                rows.append([(a, k, b, ok, _pattern(k, votes(text, k, a, b, ok))) for (k, a, b), ok in found])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, kind_of)], ["doc_id", "spans"])

    return for_python(docs.select("doc_id", "text")).mapInArrow(scan, _CANDIDATES)


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, by start and then kind, joined by commas."""
    name = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", F.get(name, s["kind"]), s["start"], s["end"])), ","
    )


def find_personal_data(docs: DataFrame, accept: float = ACCEPT) -> DataFrame:
    """Per document: ``doc_id``, the number of strict matches of each kind, and both span lists.

    ``base_spans`` lists the strict matches, ``spans`` also the accepted
    candidates; positions are code points, ends exclusive.  Both are empty
    for null and empty texts.
    """
    found = staged(candidates(docs), "span-candidates")
    votes_cast = found.select(F.explode("spans.pattern").alias("pattern")).groupBy("pattern").count()
    counts = np.zeros(len(PATTERNS), np.int64)
    for row in votes_cast.collect():  # at most one row for each vote pattern
        counts[row["pattern"]] = row["count"]
    good = F.array(*[F.lit(int(p)) for p in np.flatnonzero(train_classifier(counts) >= accept)]).cast("array<int>")
    strict = F.filter("spans", lambda s: s["strict"])
    kept = F.filter("spans", lambda s: s["strict"] | F.array_contains(good, s["pattern"]))
    kinds = F.transform(strict, lambda s: s["kind"])
    number = [F.size(F.array_remove(kinds, k)) for k in range(len(KINDS))]
    number = [(F.size(kinds) - n).cast("long").alias(f"n_{name}") for n, name in zip(number, KINDS)]
    return found.select("doc_id", *number, _listed(strict).alias("base_spans"), _listed(kept).alias("spans"))
