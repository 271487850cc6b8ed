"""Groups of sets that may overlap enough, found by traversing trees of bitmaps.

A leaf is a set, seen as a bitmap of its tokens. An inner node holds the OR of
its sets' bitmaps and the range of their sizes. Two nodes are compared by the
largest overlap that any of their sets can have, and their children are visited
only if that could be enough. Sets that are joined already aren't compared, and
the result names a group for each set, so it never holds more than a row a set.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

BITMAP_BITS = 2048
_FAN = 8
_MOST_PAIRS = 20_000
_CONFIRMED_AT_ONCE = 256


def bitmap(tokens: np.ndarray, size: int = BITMAP_BITS) -> bytes:
    """The bitmap of a set of 64-bit token hashes; ``size`` is a power of two."""
    bits = np.zeros(size, bool)
    bits[tokens & np.uint64(size - 1)] = True
    return np.packbits(bits).tobytes()


@dataclass
class _Level:
    bits: np.ndarray
    least: np.ndarray  # size of the smallest set below
    most: np.ndarray
    hidden: np.ndarray  # most tokens that share their bit with another of the same set
    low: np.ndarray  # range of the components below
    high: np.ndarray
    child: np.ndarray  # first child of each node, and the end


def _levels(bits, sizes, described, components, groups) -> tuple[list[_Level], np.ndarray]:
    hidden = described - np.bitwise_count(bits).sum(axis=1)
    levels = [_Level(bits, sizes, sizes, hidden, components, components, np.zeros(0, int))]
    first = np.concatenate([[0], np.flatnonzero(np.diff(groups)) + 1, [len(groups)]])
    while True:
        below, counts = levels[-1], np.diff(first)
        parents = -(-counts // _FAN)
        new_first = np.concatenate([[0], np.cumsum(parents)])
        within = np.arange(new_first[-1]) - np.repeat(new_first[:-1], parents)
        child = np.repeat(first[:-1], parents) + _FAN * within
        levels.append(
            _Level(
                np.bitwise_or.reduceat(below.bits, child), np.minimum.reduceat(below.least, child),
                np.maximum.reduceat(below.most, child), np.maximum.reduceat(below.hidden, child),
                np.minimum.reduceat(below.low, child), np.maximum.reduceat(below.high, child),
                np.append(child, len(below.least)),
            )
        )
        first = new_first
        if (parents == 1).all():
            return levels, np.arange(len(parents))


def _possible(level: _Level, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets below ``a`` and ``b`` of other components may be similar enough."""
    common = np.bitwise_count(level.bits[a] & level.bits[b]).sum(axis=1)
    overlap = common + np.minimum(level.hidden[a], level.hidden[b])
    overlap = np.minimum(overlap, np.minimum(level.most[a], level.most[b]))
    # |x & y| >= p/100 * |x | y| means (100 + p) * |x & y| >= p * (|x| + |y|).
    enough = (100 + percent) * overlap >= percent * (level.least[a] + level.least[b])
    joined = (level.low[a] == level.high[a]) & (level.low[b] == level.high[b])
    return enough & ~(joined & (level.low[a] == level.low[b]))


def _merge(joined: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of the rows ``a`` and ``b``; ``joined`` names each row's first one."""
    while True:
        one, other = joined[a], joined[b]
        apart = one != other
        if not apart.any():
            return
        a, b, one, other = a[apart], b[apart], one[apart], other[apart]
        np.minimum.at(joined, np.maximum(one, other), np.minimum(one, other))
        while (joined[joined] != joined).any():
            joined[:] = joined[joined]


def join_similar_rows(
    bits: np.ndarray,
    sizes: np.ndarray,
    described: np.ndarray,
    components: np.ndarray,
    groups: np.ndarray,
    percent: int,
    confirm: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None,
) -> np.ndarray:
    """For each row the first one that pairs whose similarity may reach ``percent`` join it with.

    Rows are sorted by group and, within it, by component; those of one group
    and component count as joined. ``bits`` are rows of 64-bit words, and
    ``described`` is how many tokens of each set they stand for: tokens in no
    other set can be left out. Where each of these has a bit of its own, the
    similarity is exact. Otherwise ``confirm`` can decide pairs of rows.
    """
    levels, roots = _levels(bits, sizes, described, components, groups)
    first = np.ones(len(sizes), bool)
    first[1:] = (groups[1:] != groups[:-1]) | (components[1:] != components[:-1])
    joined = np.flatnonzero(first)[np.cumsum(first) - 1]
    todo = [(len(levels) - 1, roots, roots)]
    while todo:
        depth, a, b = todo.pop()
        if len(a) > _MOST_PAIRS:
            half = len(a) // 2
            todo += [(depth, a[:half], b[:half]), (depth, a[half:], b[half:])]
            continue
        if depth == 0:
            apart = joined[a] != joined[b]
            a, b = a[apart], b[apart]
        fits = _possible(levels[depth], a, b, percent)
        a, b = a[fits], b[fits]
        if not len(a):
            continue
        if depth == 0:
            step = _CONFIRMED_AT_ONCE if confirm else len(a)
            while len(a):
                now = a[:step], b[:step]
                if confirm:
                    right = confirm(*now)
                    now = now[0][right], now[1][right]
                _merge(joined, *now)
                a, b = a[step:], b[step:]
                apart = joined[a] != joined[b]
                a, b = a[apart], b[apart]
            continue
        child = levels[depth].child
        wide, high = child[a + 1] - child[a], child[b + 1] - child[b]
        each = np.arange((wide * high).sum()) - np.repeat(np.cumsum(wide * high) - wide * high, wide * high)
        pair = np.repeat(np.arange(len(a)), wide * high)
        left = child[a[pair]] + each // high[pair]
        right = child[b[pair]] + each % high[pair]
        once = (left < right) if depth == 1 else (left <= right)
        once |= a[pair] != b[pair]
        todo.append((depth - 1, left[once], right[once]))
    return joined


def own_bitmaps(tokens: np.ndarray, sizes: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray, bool]:
    """Bitmaps with a bit for each token that several sets of a group share.

    ``tokens`` holds the sets one after the other, ``sizes`` their lengths.
    Returns the bitmaps, how many shared tokens each set has, and whether each
    of them has a bit of its own (groups with very many have to fold them).
    """
    row = np.repeat(np.arange(len(sizes)), sizes)
    group = groups[row]
    order = np.lexsort((tokens, group))
    new = np.ones(len(order), bool)
    new[1:] = (tokens[order[1:]] != tokens[order[:-1]]) | (group[order[1:]] != group[order[:-1]])
    run = np.cumsum(new) - 1
    shared = np.bincount(run, minlength=1) > 1
    before = np.cumsum(shared) - shared
    group_of_run = group[order[new]]
    number = (before - before[np.searchsorted(group_of_run, group_of_run)])[run]
    kept = shared[run]
    row, number = row[order[kept]], number[kept]
    most = int(number.max(initial=0)) + 1
    width = min(BITMAP_BITS * 4, -(-most // 64) * 64)
    bits = np.zeros((len(sizes), width // 64), np.uint64)
    by_row = np.argsort(row, kind="stable")
    row, number = row[by_row], number[by_row] % width
    for low in range(0, len(sizes), 1024):
        first, last = np.searchsorted(row, [low, low + 1024])
        part = np.zeros((min(1024, len(sizes) - low), width), bool)
        part[row[first:last] - low, number[first:last]] = True
        bits[low : low + 1024] = np.packbits(part, axis=1).view(np.uint64)
    return bits, np.bincount(row, minlength=len(sizes)), most <= width
