"""Suffix ordering and anchor sampling on numpy arrays, used inside Spark tasks.

``suffix_ranks`` sorts suffixes by induction.  Every suffix is smaller (S) or
larger (L) than its right neighbour; an S suffix after an L one is a *leftmost
smaller* (LMS) suffix.  The substrings between LMS positions are sorted and
named, the string of names is sorted recursively (it is at most half as long),
and the order of any other suffix follows from the symbols up to its next LMS
position and that position's rank.  All steps are array operations.

``ruled_windows`` picks anchors: of the ``k``-symbol hashes inside a window of
``length`` symbols the smallest one (the leftmost on a tie) rules the window.
Equal windows have equal rulers, so repeated windows can be searched for ruler
by ruler.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

ANCHOR = 40  # symbols in an anchor
_POS_BITS = 22
BLOCK = 1 << 16  # window starts handled at once; below 1 << _POS_BITS
_BASE = 0x9E3779B97F4A7C15


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


@lru_cache(1)
def _byte_values() -> np.ndarray:
    return _mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


@lru_cache(4)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2**64."""
    up, down = np.full(n, _BASE, np.uint64), np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


class RollingHash:
    """Hashes of any substring of a byte array in constant time."""

    def __init__(self, data: np.ndarray):
        n = 1 << max(12, int(len(data)).bit_length())
        self.up, down = _powers(n)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_byte_values()[data] * down[: len(data)], out=self.sums[1:])

    def __call__(self, start: np.ndarray | slice, stop: np.ndarray | slice) -> np.ndarray:
        return _mix((self.sums[stop] - self.sums[start]) * self.up[start])


def _sliding_min(a: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while size * 2 <= width:
        a = np.minimum(a[:-size], a[size:])
        size *= 2
    rest = width - size
    return np.minimum(a[:-rest], a[rest:]) if rest else a


def ruled_windows(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of window starts with one ruler, over texts laid end to end.

    ``ends`` holds the end of each text in ``data``; no window crosses one.
    Returns per run: the ruler's hash, a hash of all bytes its windows cover,
    the text's index, the first start within ``data`` and the number of starts.
    """
    k = min(ANCHOR, length)
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    parts = []
    for lo in range(0, max(len(data) - length + 1, 0), BLOCK):
        piece = data[lo : lo + BLOCK + length - 1]
        rolling = RollingHash(piece)
        n = len(piece) - k + 1
        hashes = rolling(slice(0, n), slice(k, k + n))
        low = np.uint64((1 << _POS_BITS) - 1)
        ruler = (_sliding_min((hashes & ~low) | np.arange(n, dtype=np.uint64), length - k + 1) & low).astype(np.int64)
        good = np.ones(len(ruler), bool)
        for end in ends[np.searchsorted(ends, lo) : np.searchsorted(ends, lo + len(piece)) + 1].tolist():
            good[max(end - length + 1 - lo, 0) : max(end - lo, 0)] = False
        first = good.copy()
        first[1:] &= (ruler[1:] != ruler[:-1]) | ~good[:-1]
        begin = np.flatnonzero(first)
        last = good.copy()
        last[:-1] &= first[1:] | ~good[1:]
        size = np.flatnonzero(last) - begin + 1
        text = np.searchsorted(ends, begin + lo, side="right")
        parts.append((hashes[ruler[begin]], rolling(begin, begin + size + length - 1), text, begin + lo, size))
    if not parts:
        return np.empty(0, np.uint64), np.empty(0, np.uint64), *(np.empty(0, np.int64) for _ in range(3))
    anchor, whole, text, start, size = (np.concatenate(x) for x in zip(*parts))
    return anchor, whole, text, start - starts[text], size


def _split(rank: np.ndarray, rows: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Order ``rows`` by rank, then ``key``; return those that are still tied.

    Rows of one rank form a group and must all be given; a group's rank is the
    place of its first member.
    """
    order = np.lexsort((key, rank[rows])) if rank.any() else np.argsort(key)
    rows, key = rows[order], key[order]
    group, place = rank[rows], np.arange(len(rows))
    first = np.ones(len(rows), bool)
    first[1:] = group[1:] != group[:-1]
    fresh = first.copy()
    fresh[1:] |= key[1:] != key[:-1]
    since = np.maximum.accumulate(np.where(first, place, 0))
    rank[rows] = group + np.maximum.accumulate(np.where(fresh, place, 0)) - since
    return rows[~(fresh & np.append(fresh[1:], True))]


def _rank_pieces(symbols: np.ndarray, start: np.ndarray, stop: np.ndarray, tie: np.ndarray | None = None) -> np.ndarray:
    """Rank the substrings ``symbols[start : stop + 1]``, equal ones by ``tie``."""
    bits = int(symbols.max()).bit_length()
    width = max(1, 63 // bits)
    rank, live, done = np.zeros(len(start), np.int64), np.arange(len(start)), 0
    while len(live):
        at = start[live] + done
        left = stop[live] - at
        key = np.zeros(len(live), np.int64)
        for j in range(width):
            key = (key << bits) | np.where(j <= left, symbols[np.minimum(at + j, len(symbols) - 1)], 0)
        live = _split(rank, live, key)
        done += width
        over = start[live] + done > stop[live]
        if tie is not None:
            _split(rank, live[over], tie[live[over]])
        live = live[~over]
    return rank


def suffix_ranks(text: np.ndarray, rows: np.ndarray | None = None) -> np.ndarray:
    """Ranks of the suffixes of ``text`` (integers from 1 up) that begin at ``rows``."""
    rows = np.arange(len(text)) if rows is None else rows
    if not len(text):
        return np.empty(0, np.int64)
    text = np.append(text, 0).astype(np.int64)
    step = np.diff(text)
    differs = np.where(step != 0, np.arange(len(step)), len(step))
    smaller = np.append(step[np.minimum.accumulate(differs[::-1])[::-1]] > 0, True)
    lms = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    symbols = text * 2 + smaller
    lms_rank = np.zeros(len(lms), np.int64)
    if len(lms) > 1:
        names, named = np.unique(_rank_pieces(symbols, lms[:-1], lms[1:]), return_inverse=True)
        lms_rank[:-1] = 1 + (named if len(names) == len(named) else suffix_ranks(named + 1))
    following = np.searchsorted(lms, rows, side="right")
    return _rank_pieces(symbols, rows, lms[following], lms_rank[following])


def common_prefixes(data: np.ndarray, rows: np.ndarray, other: np.ndarray, most: int) -> np.ndarray:
    """Length of the common prefix of the suffixes at ``rows`` and at ``other``.

    Rows are in text order.  Where both positions moved on by one, the prefix is
    one shorter than the row before; only the remaining rows are compared, by
    bisection on hashes.  Lengths are right up to ``most``.
    """
    rolling, place = RollingHash(data), np.arange(len(rows))
    head = np.ones(len(rows), bool)
    head[1:] = (np.diff(rows) != 1) | (np.diff(other) != 1)
    common, fresh = np.zeros(len(rows), np.int64), head
    while fresh.any():
        at = np.flatnonzero(fresh)
        a, b, size = rows[at], other[at], np.zeros(len(at), np.int64)
        for power in reversed(range(int(most).bit_length())):
            step = 1 << power
            fits = np.maximum(a, b) + size + step <= len(data)
            u, v = np.where(fits, a + size, 0), np.where(fits, b + size, 0)
            size += np.where(fits & (rolling(u, u + np.where(fits, step, 0)) == rolling(v, v + np.where(fits, step, 0))), step, 0)
        common[at] = size
        since = np.maximum.accumulate(np.where(head, place, 0))
        carried = common[since] - (place - since)
        fresh = carried < 0
        fresh[1:] &= carried[:-1] >= 0
        head = head | fresh
    return carried if len(rows) else common


def repeated_starts(texts: list[bytes], counts: np.ndarray, length: int) -> list[np.ndarray]:
    """Per text, which of its first ``counts`` windows of ``length`` bytes also
    start elsewhere in these texts.  One suffix ordering covers all of them."""
    data = np.frombuffer(b"\0".join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts], np.int64)
    begin = np.cumsum(sizes + 1) - sizes - 1
    rows = np.repeat(begin - np.cumsum(counts) + counts, counts) + np.arange(int(counts.sum()))
    symbols = data.astype(np.int64) + 2
    symbols[(begin[1:] - 1)] = 1
    order = np.argsort(suffix_ranks(symbols, rows))
    before = np.empty(len(rows), np.int64)
    before[order[1:]] = order[:-1]
    if len(order):
        before[order[0]] = order[0]
    alike = common_prefixes(data, rows, rows[before], 2 * length) >= length
    if len(order):
        alike[order[0]] = False
    found = alike.copy()
    found[before[alike]] = True
    return np.split(found, np.cumsum(counts)[:-1])
