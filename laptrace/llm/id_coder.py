"""An adaptive context-mixing range coder for token ids.

Ids are cut into blocks of ``BLOCK`` ids.  Every block starts with a fresh
model and carries the CRC-32 of its ids, so it decodes, and is checked, alone.
The chance of the next id is a mixture of three predictions:

* order 2: the id that last followed these two ids,
* order 1: the id that last followed this one id,
* order 0: how often ids of each size class occur (vocabularies list frequent ids first).

The mixing weights adapt to how far the first two have been right before.
Whichever part of the mixture the id falls in is narrowed down by a carryless
range coder with 64-bit bounds and 16-bit output words.  All arithmetic is in
integers, so any machine decodes what another has written.  The blocks of a
segment advance side by side, one id of each per step, as NumPy vectors.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

BLOCK = 1024
MAX_ID = 0xFFFF
_HEADER = struct.Struct("<III")  # ids, words of code, CRC-32 of the ids as little-endian unsigned 32-bit integers

_SLOTS = 1024
_MIX_BITS, _CLASS_BITS = 12, 14
_WORD, _LOW = np.uint64(48), np.uint64((1 << 48) - 1)


def _classes() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Half octaves of the id range: class of each id, first id and bits of each class."""
    firsts, bits = [0, 2], [1, 1]
    for k in range(2, 16):
        firsts += [1 << k, 3 << (k - 1)]
        bits += [k - 1, k - 1]
    firsts = np.array(firsts)
    return (np.searchsorted(firsts, np.arange(MAX_ID + 1), side="right") - 1).astype(np.int16), firsts, np.array(bits, np.uint64)


_CLASS, _FIRST, _BITS = _classes()
_KINDS = len(_FIRST)
_INNER = np.arange(1, _KINDS, dtype=np.int16)[:, None]
_REST = np.int16((1 << _CLASS_BITS) - _KINDS)


class _Model:
    """Predictions of many blocks at once; the coder and the decoder drive the same steps."""

    def __init__(self, lanes: int):
        self.two, self.one = np.zeros(lanes * _SLOTS, np.int32), np.zeros(lanes * _SLOTS, np.int32)
        self.base = np.arange(lanes) * _SLOTS
        self.last, self.before = np.zeros(lanes, np.int64), np.zeros(lanes, np.int64)
        self.trust2, self.trust1 = np.full(lanes * 32, 16000, np.int32), np.full(lanes * 32, 8000, np.int32)
        self.lane_state = np.arange(lanes) * 32
        #: Cumulative frequencies, one row for each class boundary; the outer two never move.
        self.bounds = np.repeat((np.arange(_KINDS + 1) * (1 << _CLASS_BITS) // _KINDS).astype(np.int16)[:, None], lanes, axis=1)

    def shrink(self, lanes: int) -> None:
        """Go on with the first ``lanes`` blocks; the others have ended."""
        for name in ("base", "last", "before", "lane_state"):
            setattr(self, name, getattr(self, name)[:lanes])
        self.bounds = self.bounds[:, :lanes].copy()

    def predict(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids that orders 2 and 1 expect, and the bounds of their shares of 4096."""
        spread = self.last * 40503
        self.slot1 = self.base + ((spread >> 5) & (_SLOTS - 1))
        self.slot2 = self.base + (((spread + self.before * 25173) >> 5) & (_SLOTS - 1))
        self.cell2, self.cell1 = self.two.take(self.slot2), self.one.take(self.slot1)
        id2, id1 = self.cell2 >> 2, self.cell1 >> 2
        self.state = self.lane_state + (((self.cell2 & 3) << 3) + ((self.cell1 & 3) << 1) + (id2 == id1))
        self.old2, self.old1 = self.trust2.take(self.state), self.trust1.take(self.state)
        first = (self.old2 >> 4) + 8
        return id2, id1, first, first + (self.old1 >> 4) + 8

    def learn(self, ids: np.ndarray, hit2: np.ndarray, hit1: np.ndarray) -> None:
        """Move the weights, the class frequencies and the two contexts' memories towards ``ids``."""
        self.trust2[self.state] = self.old2 + ((hit2 * np.int32(65000) - self.old2) >> 5)
        self.trust1[self.state] = self.old1 + ((hit1 * np.int32(65000) - self.old1) >> 5)
        inner = self.bounds[1:-1]
        goal = (_INNER > _CLASS.take(ids)).view(np.int8) * _REST
        goal += _INNER  # each class keeps a share of at least 1
        goal -= inner
        goal >>= 5
        inner += goal
        fresh = ((ids << 2) | 1).astype(np.int32)
        for table, slot, cell in ((self.two, self.slot2, self.cell2), (self.one, self.slot1, self.cell1)):
            trust, right = cell & 3, (cell ^ fresh) < 4
            right &= cell ^ fresh >= 0
            table[slot] = np.where(right, cell + (trust < 3), np.where(trust < 2, fresh, cell - 1))
        self.before, self.last = self.last, ids


def _settle(low: np.ndarray, width: np.ndarray):
    """Yield the lanes whose next 16 bits are settled, before shifting them out, until each has 48 bits of room."""
    lanes = np.flatnonzero((((low ^ (low + width)) >> _WORD) == 0) | (width <= _LOW))
    while len(lanes):
        a, w = low.take(lanes), width.take(lanes)
        split = ((a ^ (a + w)) >> _WORD) != 0
        if split.any():  # narrow to the side whose top bits agree
            w = np.where(split, (~a + np.uint64(1)) & _LOW, w)
        yield lanes, a >> _WORD
        a <<= np.uint64(16)
        w <<= np.uint64(16)
        low[lanes], width[lanes] = a, w
        lanes = lanes[(((a ^ (a + w)) >> _WORD) == 0) | (w <= _LOW)]


def _mixed(hit2: np.ndarray, hit1: np.ndarray, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and width, of 4096, of the part of the mixture that an id falls in."""
    start = np.where(hit1, first, second)
    start[hit2] = 0
    end = np.where(hit2, first, np.where(hit1, second, 1 << _MIX_BITS))
    return start.astype(np.uint64), (end - start).astype(np.uint64)


def _class_share(bounds: np.ndarray, kind: np.ndarray, lanes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and width, of 16384, of each lane's class."""
    at = kind * np.int64(bounds.shape[1]) + lanes
    flat = bounds.reshape(-1)
    start = flat.take(at)
    return start.astype(np.uint64), (flat.take(at + bounds.shape[1]) - start).astype(np.uint64)


def _lengths(total: int) -> np.ndarray:
    return np.diff(np.append(np.arange(0, total, BLOCK), total))


def encode(ids: np.ndarray) -> bytes:
    """Blocks of the given ids (0 to 65535), one after another."""
    total = len(ids)
    if not total:
        return b""
    if int(ids.min()) < 0 or int(ids.max()) > MAX_ID:
        raise ValueError(f"ids must lie between 0 and {MAX_ID}")
    lengths = _lengths(total)
    lanes = len(lengths)
    grid = np.zeros(lanes * BLOCK, np.int64)
    grid[:total] = ids
    grid = np.ascontiguousarray(grid.reshape(lanes, BLOCK).T)
    out_words = 3 * BLOCK + 8
    model, out = _Model(lanes), np.zeros(lanes * out_words, np.uint16)
    used, low, width = np.zeros(lanes, np.int64), np.zeros(lanes, np.uint64), np.full(lanes, np.uint64(2**64 - 1))
    ended = None
    for step in range(int(lengths[0])):
        if step == lengths[-1] and lanes > 1:  # only the last block can be shorter
            ended = low[-1]
            model.shrink(lanes - 1)
            low, width = low[:-1].copy(), width[:-1].copy()
        now = grid[step, : len(low)]
        id2, id1, first, second = model.predict()
        hit2 = id2 == now
        hit1 = (id1 == now) & ~hit2
        start, share = _mixed(hit2, hit1, first, second)
        unit = width >> np.uint64(_MIX_BITS)
        low += unit * start
        width = unit * share
        rest = np.flatnonzero(~(hit2 | hit1))
        value = now.take(rest)
        kind = _CLASS.take(value)
        start, share = _class_share(model.bounds, kind, rest)
        unit = width.take(rest) >> np.uint64(_CLASS_BITS)
        inner = (unit * share) >> _BITS.take(kind)
        low[rest] += unit * start + inner * (value - _FIRST.take(kind)).astype(np.uint64)
        width[rest] = inner
        model.learn(now, hit2, hit1)
        for which, word in _settle(low, width):
            at = used.take(which)
            out[at + which * out_words] = word
            used[which] = at + 1
    ends = low if ended is None else np.append(low, ended)
    out = out.reshape(lanes, out_words)
    for k in range(4):
        out[np.arange(lanes), used + k] = (ends >> np.uint64(48 - 16 * k)) & np.uint64(0xFFFF)
    used += 4
    plain, parts = np.ascontiguousarray(ids, "<u4"), []
    for lane in range(lanes):
        own = plain[lane * BLOCK : lane * BLOCK + lengths[lane]]
        parts += [_HEADER.pack(len(own), used[lane], zlib.crc32(own)), out[lane, : used[lane]].astype("<u2").tobytes()]
    return b"".join(parts)


def decode(blob: bytes) -> np.ndarray:
    """The ids of all blocks, as unsigned 32-bit integers; raises ``ValueError`` if a block fails its checksum."""
    counts, sums, starts, sizes, at = [], [], [], [], 0
    while at < len(blob):
        count, words, crc = _HEADER.unpack_from(blob, at)
        counts.append(count), sums.append(crc), starts.append(at + _HEADER.size), sizes.append(words)
        at += _HEADER.size + 2 * words
    if not counts:
        return np.zeros(0, np.uint32)
    lanes = len(counts)
    code = np.zeros((lanes, max(sizes) + 4), np.uint16)
    for lane, (a, n) in enumerate(zip(starts, sizes)):
        code[lane, :n] = np.frombuffer(blob, "<u2", n, a)
    flat = code.reshape(-1)
    grid = np.zeros((max(counts), lanes), np.int64)
    model, used = _Model(lanes), np.full(lanes, 4)
    low, width = np.zeros(lanes, np.uint64), np.full(lanes, np.uint64(2**64 - 1))
    value = sum(code[:, k].astype(np.uint64) << np.uint64(48 - 16 * k) for k in range(4))
    for step in range(counts[0]):
        if step == counts[-1] and lanes > 1:
            model.shrink(lanes - 1)
            low, width, value = low[:-1].copy(), width[:-1].copy(), value[:-1].copy()
        id2, id1, first, second = model.predict()
        unit = width >> np.uint64(_MIX_BITS)
        room = value - low
        hit2, miss = room < unit * first.astype(np.uint64), room >= unit * second.astype(np.uint64)
        hit1 = ~(hit2 | miss)
        start, share = _mixed(hit2, hit1, first, second)
        low += unit * start
        width = unit * share
        now = np.where(hit2, id2, id1).astype(np.int64)
        rest = np.flatnonzero(miss)
        room = value.take(rest) - low.take(rest)
        unit = width.take(rest) >> np.uint64(_CLASS_BITS)
        target = np.minimum(room // unit, np.uint64((1 << _CLASS_BITS) - 1)).astype(np.int16)
        kind = (model.bounds[1:-1].take(rest, axis=1) <= target).sum(axis=0, dtype=np.int8)
        start, share = _class_share(model.bounds, kind, rest)
        bits = _BITS.take(kind)
        inner = (unit * share) >> bits
        offset = np.minimum((room - unit * start) // inner, (np.uint64(1) << bits) - np.uint64(1))
        low[rest] += unit * start + inner * offset
        width[rest] = inner
        now[rest] = _FIRST.take(kind) + offset.astype(np.int64)
        model.learn(now, hit2, hit1)
        grid[step, : len(now)] = now
        for which, _ in _settle(low, width):
            at = used.take(which)
            value[which] = value.take(which) << np.uint64(16) | flat.take(at + which * code.shape[1], mode="clip")
            used[which] = at + 1
    ids = np.ascontiguousarray(grid.T).reshape(-1)[: (lanes - 1) * BLOCK + counts[-1]].astype("<u4")
    for lane, crc in enumerate(sums):
        if zlib.crc32(ids[lane * BLOCK : lane * BLOCK + counts[lane]]) != crc:
            raise ValueError(f"block {lane} fails its checksum")
    return ids
