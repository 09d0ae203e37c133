"""Similar pairs among element sets, found by walking a signature tree against itself.

Each node holds the OR of its sets' bitmaps and the range of their sizes. Two nodes can hold a
similar pair only if enough elements could be in both, so most pairs of nodes end early.
"""

from __future__ import annotations

import numpy as np

WORDS = 32  # 64-bit words of a bitmap
FANOUT = 8
_PAIRS_AT_ONCE = 10_000  # pairs of nodes compared together; their children are up to FANOUT ** 2 times as many


def bitmap(elements: np.ndarray) -> np.ndarray:
    """One bit for each element, by the high bits of its hash."""
    bits = np.zeros(WORDS * 64, dtype=np.uint8)
    bits[elements >> np.uint64(64 - 11)] = 1
    return np.packbits(bits).view(np.uint64)


class _Level:
    def __init__(self, bits: np.ndarray, low: np.ndarray, high: np.ndarray, spare: np.ndarray):
        self.bits, self.low, self.high = bits, low, high
        self.spare = spare  # most elements of one set that share bits with others of it

    def above(self) -> _Level:
        cuts = np.arange(0, len(self.low), FANOUT)
        return _Level(np.bitwise_or.reduceat(self.bits, cuts), np.minimum.reduceat(self.low, cuts),
                      np.maximum.reduceat(self.high, cuts), np.maximum.reduceat(self.spare, cuts))


class Links:
    """Groups that grow by links; the smallest member names a group."""

    def __init__(self, n: int):
        self.parent = np.arange(n)

    def find(self, x: int) -> int:
        parent = self.parent
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def join(self, x: int, y: int) -> None:
        x, y = self.find(x), self.find(y)
        self.parent[max(x, y)] = min(x, y)

    def names(self) -> np.ndarray:
        while (up := self.parent[self.parent]) is not None and (up != self.parent).any():
            self.parent = up
        return self.parent


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Group of each set (the place of its first member), linking sets with
    ``100 * intersection >= percent * union``. Each set is sorted and distinct.

    Sets that are already in one group are not compared again.
    """
    links = Links(len(sets))
    if len(sets) < 2:
        return links.names()
    sizes = np.array([len(s) for s in sets])
    maps = np.array([bitmap(s) for s in sets])
    # Neighbours in the tree have similar sizes and share their smallest elements.
    order = np.lexsort(([s[0] if len(s) else 0 for s in sets], np.log(np.maximum(sizes, 1)) // 0.2))
    spare = sizes - np.bitwise_count(maps).sum(axis=1)
    levels = [_Level(maps[order], sizes[order], sizes[order], spare[order])]
    while len(levels[-1].low) > 1:
        levels.append(levels[-1].above())

    def possible(level: _Level, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the largest overlap of a pair below nodes ``a`` and ``b`` could be enough."""
        keep = (100 * level.high[a] >= percent * level.low[b]) & (100 * level.high[b] >= percent * level.low[a])
        a, b = a[keep], b[keep]
        common = np.bitwise_count(level.bits[a] & level.bits[b]).sum(axis=1) + np.minimum(level.spare[a],
                                                                                          level.spare[b])
        most = np.minimum(common, np.minimum(level.high[a], level.high[b]))
        keep[keep] = (100 + percent) * most >= percent * (level.low[a] + level.low[b])
        return keep

    def verify(a: np.ndarray, b: np.ndarray) -> None:
        for x, y in zip(order[a].tolist(), order[b].tolist()):
            if links.find(x) != links.find(y):
                both = len(np.intersect1d(sets[x], sets[y], assume_unique=True))
                if 100 * both >= percent * (sizes[x] + sizes[y] - both):
                    links.join(x, y)

    todo = [(len(levels) - 1, np.zeros(1, dtype=np.int64), np.zeros(1, dtype=np.int64))]
    while todo:
        depth, a, b = todo.pop()
        if len(a) > _PAIRS_AT_ONCE:
            half = len(a) // 2
            todo += [(depth, a[half:], b[half:]), (depth, a[:half], b[:half])]
            continue
        keep = possible(levels[depth], a, b)
        a, b = a[keep], b[keep]
        if not depth:
            verify(a, b)
        elif len(a):
            child = np.arange(FANOUT)
            a, b = np.broadcast_arrays(a[:, None, None] * FANOUT + child[:, None], b[:, None, None] * FANOUT + child)
            a, b = a.ravel(), b.ravel()
            n = len(levels[depth - 1].low)
            inside = (a < n) & (b < n) & ((a < b) if depth == 1 else (a <= b))
            todo.append((depth - 1, a[inside], b[inside]))
    return links.names()
