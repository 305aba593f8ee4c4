"""Speed valleys of a lap, found block by block.

``scan_block`` looks at one block of a lap's rows and keeps only what the
rest of the lap can still change: dips whose spacing depends on a neighbouring
block, dips deep enough so far, the runs at its two ends and three numbers
that tell how a walk through the block would end.  ``join_blocks`` puts these
small summaries together, so no step holds a lap's rows.

The rules, for speeds in row order with positions counted from 0:

1. A dip is a row or a run of equal speeds whose nearest different speeds on
   both sides are higher; a run stands at its middle position, rounded down.
   Runs touching the lap's first or last speed are no dips.  Rows without a
   speed are passed over but count as positions.
2. Dips are visited from the lowest speed up, later positions first on ties;
   each one kept removes the unvisited ones fewer than ``distance`` positions
   away.
3. A kept dip is a valley if, walking either way, a speed at least
   ``prominence`` higher comes before a lower one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_LONGS, _DOUBLES = pa.list_(pa.int64()), pa.list_(pa.float64())
BLOCK_TYPES = {
    "rows": pa.int64(), "low": pa.float64(), "reach_back": pa.float64(), "reach_ahead": pa.float64(),
    "tip_start": _LONGS, "tip_end": _LONGS, "tip_speed": _DOUBLES,
    "dip_pos": _LONGS, "dip_idx": _LONGS, "dip_speed": _DOUBLES, "dip_back": _LONGS, "dip_ahead": _LONGS,
    "jump_pos": _LONGS, "jump_idx": _LONGS,
}
_SPARK_NAMES = {pa.int64(): "long", pa.float64(): "double", _LONGS: "array<long>", _DOUBLES: "array<double>"}
BLOCK_FIELDS = ", ".join(f"{name} {_SPARK_NAMES[kind]}" for name, kind in BLOCK_TYPES.items())
HIGHER, OPEN, LOWER = 1, 0, -1


def _visit_order(pos: np.ndarray, speed: np.ndarray) -> np.ndarray:
    return np.lexsort((-pos, speed))


def _near(pos: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """For each dip, the slice of dips fewer than ``distance`` positions away (itself included)."""
    reach = max(distance, 1) - 1
    return np.searchsorted(pos, pos - reach, "left"), np.searchsorted(pos, pos + reach, "right")


def spaced(pos: np.ndarray, speed: np.ndarray, distance: int) -> np.ndarray:
    """Mask of the dips that rule 2 keeps; ``pos`` ascends."""
    lo, hi = _near(pos, distance)
    removed = np.zeros(len(pos), dtype=bool)
    kept = np.zeros(len(pos), dtype=bool)
    for i in _visit_order(pos, speed):
        if not removed[i]:
            kept[i] = True
            removed[lo[i] : hi[i]] = True
    return kept


def _first_in_reach(pos: np.ndarray, speed: np.ndarray, distance: int) -> np.ndarray:
    """Mask of the dips visited before every other dip in reach: these are kept whatever lies elsewhere."""
    if len(pos) == 0:
        return np.zeros(0, dtype=bool)
    turn = np.empty(len(pos), dtype=np.int64)
    turn[_visit_order(pos, speed)] = np.arange(len(pos))
    lo, hi = _near(pos, distance)
    earliest = np.minimum.reduceat(np.append(turn, len(pos)), np.column_stack((lo, hi)).ravel())[::2]
    return earliest == turn


def _walk(speeds: np.ndarray, speed: float, prominence: float) -> int:
    """What a walk over ``speeds`` meets first: a speed high enough, a lower one, or neither."""
    start, size = 0, 256
    while start < len(speeds):
        part = speeds[start : start + size]
        ends = (part < speed) | (part - speed >= prominence)
        if ends.any():
            return HIGHER if part[np.argmax(ends)] >= speed else LOWER
        start, size = start + size, size * 4
    return OPEN


def _reach(speeds: np.ndarray, prominence: float) -> float:
    """The highest dip speed for which a walk over ``speeds`` meets a high enough speed before a lower one."""
    return float(np.minimum(speeds - prominence, np.minimum.accumulate(speeds)).max())


def scan_block(speed: np.ndarray, idx: np.ndarray, distance: int, prominence: float) -> dict:
    """Summary of one block; ``speed`` (NaN where missing) and ``idx`` are its rows in order."""
    at = np.flatnonzero(~np.isnan(speed))
    v = speed[at]
    if len(v) == 0:
        first = last = tips = np.empty(0, dtype=np.int64)
        level = np.empty(0)
    else:
        starts = np.concatenate(([0], np.flatnonzero(v[1:] != v[:-1]) + 1))
        first, last, level = at[starts], at[np.append(starts[1:], len(v)) - 1], v[starts]
        tips = np.unique(np.clip([0, 1, len(level) - 2, len(level) - 1], 0, len(level) - 1))
    inner = np.arange(1, len(level) - 1)
    dips = inner[(level[inner - 1] > level[inner]) & (level[inner + 1] > level[inner])]
    pos, low = (first[dips] + last[dips]) // 2, level[dips]

    # Between the first and the last dip that no other block can remove, spacing is settled here.
    settled = np.zeros(len(dips), dtype=bool)
    keep = np.ones(len(dips), dtype=bool)
    if len(dips):
        certain = _first_in_reach(pos, low, distance) & (pos - last[0] >= distance) & (first[-1] - pos >= distance)
        anchors = np.flatnonzero(certain)
        if len(anchors):
            a, b = anchors[0], anchors[-1] + 1
            keep[a:b] = spaced(pos[a:b], low[a:b], distance)
            settled[a + 1 : b - 1] = True
    back = np.zeros(len(dips), dtype=np.int64)
    ahead = np.zeros(len(dips), dtype=np.int64)
    for i in np.flatnonzero(keep):
        p = np.searchsorted(at, first[dips[i]])
        back[i] = _walk(v[:p][::-1], low[i], prominence)
        ahead[i] = _walk(v[p:], low[i], prominence)
    keep &= ~(settled & ((back == LOWER) | (ahead == LOWER)))

    # Sample indices of the rows that an end run may share with the next block, as starts of unbroken stretches.
    rows = np.arange(len(idx))
    ends = (rows <= last[0]) | (rows >= first[-1]) if len(v) else np.ones(len(idx), dtype=bool)
    breaks = np.ones(len(idx), dtype=bool)
    breaks[1:] = (idx[1:] != idx[:-1] + 1) | ~ends[:-1]
    jumps = np.flatnonzero(ends & breaks)
    return {
        "rows": len(idx),
        "low": float(v.min()) if len(v) else np.inf,
        "reach_back": _reach(v[::-1], prominence) if len(v) else -np.inf,
        "reach_ahead": _reach(v, prominence) if len(v) else -np.inf,
        "tip_start": first[tips],
        "tip_end": last[tips],
        "tip_speed": level[tips],
        "dip_pos": pos[keep],
        "dip_idx": idx[pos[keep]],
        "dip_speed": low[keep],
        "dip_back": back[keep],
        "dip_ahead": ahead[keep],
        "jump_pos": jumps,
        "jump_idx": idx[jumps],
    }


def _beyond(reach: np.ndarray, low: np.ndarray, speed: float) -> bool:
    """Whether a walk through whole blocks, given in walking order, meets a high enough speed first."""
    ends = (reach >= speed) | (low < speed)
    return bool(ends.any() and reach[np.argmax(ends)] >= speed)


def join_blocks(blocks: dict[str, list], distance: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Position, sample index and speed of a lap's valleys, from the columns of its block summaries in row order."""
    n = len(blocks["rows"])
    offset = np.cumsum(blocks["rows"]) - np.asarray(blocks["rows"])
    low, back_reach, ahead_reach = (np.asarray(blocks[c], dtype=float) for c in ("low", "reach_back", "reach_ahead"))

    def flat(column: str, kind: type) -> np.ndarray:
        return np.concatenate([np.asarray(a, dtype=kind) for a in blocks[column]])

    def owner(column: str) -> np.ndarray:
        return np.repeat(np.arange(n), [len(a) for a in blocks[column]])

    def back_from(block: int, speed: float) -> bool:
        return _beyond(back_reach[: block + 1][::-1], low[: block + 1][::-1], speed)

    def ahead_from(block: int, speed: float) -> bool:
        return _beyond(ahead_reach[block:], low[block:], speed)

    home = owner("dip_pos")
    pos, idx, speed = flat("dip_pos", np.int64) + offset[home], flat("dip_idx", np.int64), flat("dip_speed", float)
    deep = [
        (b == HIGHER or (b == OPEN and back_from(k - 1, s))) and (a == HIGHER or (a == OPEN and ahead_from(k + 1, s)))
        for k, s, b, a in zip(home, speed, flat("dip_back", int), flat("dip_ahead", int))
    ]

    # Runs at block ends: equal speeds on both sides of an edge are one run.
    of = owner("tip_start")
    start, end, level = flat("tip_start", np.int64) + offset[of], flat("tip_end", np.int64) + offset[of], flat("tip_speed", float)
    new = np.ones(len(of), dtype=bool)
    new[1:] = (of[1:] == of[:-1]) | (level[1:] != level[:-1])
    head = np.flatnonzero(new)
    tail = np.append(head[1:], len(of)) - 1
    at_edge = np.ones(len(of), dtype=bool)
    at_edge[1:-1] = (of[1:-1] != of[:-2]) | (of[1:-1] != of[2:])
    jump_pos, jump_idx = flat("jump_pos", np.int64) + offset[owner("jump_pos")], flat("jump_idx", np.int64)
    extra = []
    for g in range(1, len(head) - 1):
        h, t = head[g], tail[g]
        if at_edge[h] and level[h - 1] > level[h] < level[t + 1]:
            p = (start[h] + end[t]) // 2
            j = np.searchsorted(jump_pos, p, "right") - 1
            extra.append(
                (p, jump_idx[j] + p - jump_pos[j], level[h], back_from(of[h - 1], level[h]) and ahead_from(of[t + 1], level[h]))
            )
    if extra:
        more = [np.asarray(column) for column in zip(*extra)]
        pos, idx, speed, deep = (np.concatenate(pair) for pair in zip((pos, idx, speed, np.asarray(deep, dtype=bool)), more))
    order = np.argsort(pos)
    pos, idx, speed, deep = pos[order], idx[order], speed[order], np.asarray(deep, dtype=bool)[order]
    found = spaced(pos, speed, distance) & deep
    return pos[found], idx[found], speed[found]


def valley_positions(speed: np.ndarray, distance: int, prominence: float, rows_per_block: int = 1 << 16) -> np.ndarray:
    """Positions of the valleys in an array, ascending."""
    speed = np.asarray(speed, dtype=float)
    idx = np.arange(len(speed))
    cuts = range(0, len(speed), rows_per_block)
    blocks = [scan_block(speed[c : c + rows_per_block], idx[c : c + rows_per_block], distance, prominence) for c in cuts]
    return join_blocks({c: [b[c] for b in blocks] for c in BLOCK_TYPES}, distance)[0] if blocks else np.empty(0, dtype=np.int64)
