"""Set similarity inside one bounded group of sets, by a signature tree.

Each set gets a bitmap with one bit per hashed element.  Nodes of the tree
hold the OR of the bitmaps below them and the range of the set sizes.  Two
nodes are compared from the root down, and a pair of nodes is dropped as soon
as no two sets below them could overlap enough; pairs of sets that are left
are compared exactly.
"""

from __future__ import annotations

import numpy as np

FANOUT = 8
_BATCH = 100_000


def _bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    longest = sorted(map(len, sets))[len(sets) // 2]
    bits = 1 << int(np.clip(np.ceil(np.log2(4 * longest + 1)), 9, 14))
    out = np.zeros((len(sets), bits // 64), dtype=np.uint64)
    row = np.zeros(bits, dtype=bool)
    for i, s in enumerate(sets):
        row[:] = False
        row[s & np.uint64(bits - 1)] = True
        out[i] = np.packbits(row).view(np.uint64)
    return out


class _Level:
    """Nodes of one height: bitmaps, smallest and largest set, and the most
    elements that any set below has beyond its number of set bits."""

    def __init__(self, bits: np.ndarray, low: np.ndarray, high: np.ndarray, excess: np.ndarray):
        self.bits, self.low, self.high, self.excess = bits, low, high, excess

    def above(self) -> _Level:
        starts = np.arange(0, len(self.low), FANOUT)
        return _Level(np.bitwise_or.reduceat(self.bits, starts), np.minimum.reduceat(self.low, starts),
                      np.maximum.reduceat(self.high, starts), np.maximum.reduceat(self.excess, starts))

    def possible(self, x: np.ndarray, y: np.ndarray, share: int, out_of: int) -> np.ndarray:
        """Could sets below x and y overlap enough?  An overlap is at most the
        common bits plus the elements of one set that share a bit."""
        keep = ((out_of * self.high[x] >= share * self.low[y])
                & (out_of * self.high[y] >= share * self.low[x]))
        x, y = x[keep], y[keep]
        common = np.bitwise_count(self.bits[x] & self.bits[y]).sum(axis=1, dtype=np.int64)
        most = common + np.minimum(self.excess[x], self.excess[y])
        keep[keep] = (out_of + share) * most >= share * (self.low[x] + self.low[y])
        return keep


def _overlap(a: np.ndarray, b: np.ndarray) -> int:
    if len(a) > len(b):
        a, b = b, a
    at = np.searchsorted(b, a)
    at[at == len(b)] = 0
    return int(np.count_nonzero(b[at] == a))


def similar_groups(sets: list[np.ndarray], share: int = 80, out_of: int = 100) -> np.ndarray:
    """For each set (sorted distinct hashes, not empty) the position of the
    first set that it is connected with by links, where two sets link when
    ``out_of * intersection >= share * union``.  Every such link counts: a
    pair is left out only when its sets are already connected."""
    n = len(sets)
    order = np.array(sorted(range(n), key=lambda i: (len(sets[i]), sets[i][0])))
    sets = [sets[i] for i in order]
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    bits = _bitmaps(sets)
    excess = sizes - np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
    levels = [_Level(bits, sizes, sizes, excess)]
    while len(levels[-1].low) > 1:
        levels.append(levels[-1].above())
    parent = list(range(n))

    def find(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    zero = np.zeros(1, dtype=np.int64)
    waiting = [(len(levels) - 1, zero, zero)]
    step = np.arange(FANOUT)
    while waiting:
        height, x, y = waiting.pop()
        if height == 0:
            roots = np.array([find(i) for i in range(n)])
            new = roots[x] != roots[y]
            for i, j in zip(x[new].tolist(), y[new].tolist()):
                a, b = find(i), find(j)
                if a != b:
                    common = _overlap(sets[i], sets[j])
                    if out_of * common >= share * (sizes[i] + sizes[j] - common):
                        parent[max(a, b)] = min(a, b)
            continue
        below = levels[height - 1]
        count = len(below.low)
        a = (x[:, None, None] * FANOUT + step[None, :, None] + 0 * step[None, None, :]).ravel()
        b = (y[:, None, None] * FANOUT + step[None, None, :] + 0 * step[None, :, None]).ravel()
        real = (a < count) & (b < count) & ((a < b) if height == 1 else (a <= b))
        a, b = a[real], b[real]
        keep = below.possible(a, b, share, out_of)
        a, b = a[keep], b[keep]
        size = _BATCH if height == 1 else _BATCH // FANOUT ** 2
        waiting += [(height - 1, a[i:i + size], b[i:i + size]) for i in range(0, len(a), size)]
    first: dict[int, int] = {}
    out = np.empty(n, dtype=np.int64)
    for i in range(n):
        root = find(i)
        first[root] = min(first.get(root, n), int(order[i]))
    for i in range(n):
        out[order[i]] = first[find(i)]
    return out
