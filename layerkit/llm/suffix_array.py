"""Maximal repeats of a set of strings, from an enhanced suffix array."""

from __future__ import annotations

import numpy as np

_PACKED = 7  # symbols of nine bits in one 64-bit key
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _ranks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the keys and the rank of each, equal keys sharing one."""
    order = np.argsort(keys)
    ordered = keys[order]
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(np.concatenate([[1], ordered[1:] != ordered[:-1]]))
    return order, ranks


def _repeated_parts(strings: list[bytes], least: int) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """The parts of the strings that can hold repeats: (which string, start, part).

    A part reaches from the first to the last run of ``least`` bytes whose hash
    occurs again.  Equal runs have equal hashes, so no repeat is cut or lost.
    """
    sizes = np.array([len(s) for s in strings], np.int64)
    counts = np.maximum(sizes - least + 1, 0)  # runs that start in each string
    begins = np.cumsum(sizes) - sizes
    hashes = np.frombuffer(b"".join(strings), np.uint8).astype(np.uint64)
    width = 1
    while width < least:
        step = min(width, least - width)
        hashes = hashes[:-step] * _ODD + hashes[step:]
        hashes = (hashes ^ (hashes >> np.uint64(29))) * _ODD
        width += step
    which = np.repeat(np.arange(len(strings)), counts)
    start = np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts)
    hashes = hashes[begins[which] + start]
    order = np.argsort(hashes)
    equal = hashes[order[1:]] == hashes[order[:-1]]
    again = np.zeros(len(which), bool)
    again[order[1:][equal]] = again[order[:-1][equal]] = True
    which, start = which[again], start[again]
    first = np.flatnonzero(np.diff(which, prepend=-1))
    last = np.flatnonzero(np.diff(which, append=-1))
    which, start, end = which[first], start[first], start[last] + least
    return which, start, [strings[i][a:b] for i, a, b in zip(which.tolist(), start.tolist(), end.tolist())]


def maximal_repeats(strings: list[bytes], least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All maximal repeats of at least ``least`` bytes with all their occurrences.

    Returns (lengths, bounds, which, offsets): repeat r has ``lengths[r]`` bytes
    and occurs in string ``which[i]`` at ``offsets[i]`` for i from ``bounds[r]``
    to ``bounds[r + 1]``.

    Suffixes are sorted by doubling the compared length.  A scan with a stack
    over the common prefixes of neighbours yields the intervals of the prefix
    tree; an interval is a maximal repeat if its suffixes follow different bytes.
    Only the parts of the strings that can hold repeats are sorted.
    """
    whole, cut, strings = _repeated_parts(strings, least)
    if not strings:
        none = np.array([], np.int64)
        return none, np.array([0]), none, none
    sizes = np.array([len(s) for s in strings], np.int64)
    ends = np.cumsum(sizes + 1) - 1  # every string is followed by an end mark, the lowest symbol
    symbols = np.frombuffer(b"\0".join(strings) + b"\0", np.uint8).astype(np.uint64) + np.uint64(1)
    symbols[ends] = 0
    n = len(symbols)
    packed = np.concatenate([symbols, np.zeros(_PACKED, np.uint64)])
    keys = np.zeros(n, np.uint64)
    for i in range(_PACKED):
        keys = (keys << np.uint64(9)) | packed[i : i + n]
    order, ranks = _ranks(keys)
    levels, length = [(_PACKED, ranks)], _PACKED
    while length < sizes.max():
        following = np.zeros(n, np.int64)
        following[: max(0, n - length)] = ranks[length:]
        order, ranks = _ranks(ranks * (n + 1) + following)
        length *= 2
        levels.append((length, ranks))
    which = np.repeat(np.arange(len(strings)), sizes + 1)
    left = ends[which] - np.arange(n)
    order = order[left[order] >= least]
    a, b = order[:-1].copy(), order[1:].copy()
    for length, ranks in reversed(levels):
        same = (a < n) & (b < n)
        same[same] = ranks[a[same]] == ranks[b[same]]
        a += same * length
        b += same * length
    # Up to seven symbols are left to compare one by one.
    for _ in range(_PACKED):
        same = (a < n) & (b < n)
        same[same] = symbols[a[same]] == symbols[b[same]]
        a += same
        b += same
    common = np.minimum(a - order[:-1], np.minimum(left[order[:-1]], left[order[1:]]))
    found: list[tuple[int, int, int]] = []  # length, first and last suffix
    stack: list[tuple[int, int]] = []
    long = np.flatnonzero(common >= least)
    previous = -2
    for i, value in zip(long.tolist(), common[long].tolist()):
        if i != previous + 1:
            found += [(size, first, previous + 1) for size, first in stack]
            stack = []
        first = i
        while stack and stack[-1][0] > value:
            size, first = stack.pop()
            found.append((size, first, i))
        if not stack or stack[-1][0] < value:
            stack.append((value, first))
        previous = i
    found += [(size, first, previous + 1) for size, first in stack]
    lengths, firsts, lasts = np.array(found, np.int64).reshape(-1, 3).T
    # A suffix at the start of its string counts as following a byte of its own.
    before = np.where(order > 0, symbols[order - 1], 0)
    changes = np.concatenate([[0], np.cumsum((before[1:] != before[:-1]) | (before[1:] == 0))])
    diverse = changes[lasts] > changes[firsts] if len(firsts) else np.array([], bool)
    lengths, firsts, counts = lengths[diverse], firsts[diverse], (lasts - firsts + 1)[diverse]
    bounds = np.concatenate([[0], np.cumsum(counts)])
    at = order[np.repeat(firsts - bounds[:-1], counts) + np.arange(bounds[-1])]
    part = which[at]
    return lengths, bounds, whole[part], cut[part] + sizes[part] - left[at]
