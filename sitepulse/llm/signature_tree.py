"""Self-join of token sets by Jaccard similarity with a tree of bitmap signatures.

A leaf is one set: a bitmap of its hashed tokens and its size. An inner node
combines its children: the OR of their bitmaps and the range of their sizes.
From two nodes' signatures follows the largest overlap that any of their sets
can have, so a whole pair of subtrees is skipped when that is too small.
"""

from __future__ import annotations

import numpy as np

FANOUT = 8


class SignatureTree:
    """Finds links that connect all sets of similarity ``percent``/100 or more.

    ``sets`` are sorted arrays of distinct 64-bit hashes, none of them empty.
    ``groups`` gives sets that are known to be connected the same number. Pairs
    within one connected group add nothing to the components and are skipped,
    so a family of n near copies takes about n comparisons and not n squared.
    """

    def __init__(self, sets: list[np.ndarray], percent: int, groups: list[int] | None = None):
        order = sorted(range(len(sets)), key=lambda i: (int(sets[i][0]), len(sets[i])))
        self.order, self.percent = order, percent
        self.sets = [sets[i] for i in order]
        self.parent = list(range(len(sets)))
        self.links: list[tuple[int, int]] = []
        sizes = np.array([len(s) for s in self.sets], np.int64)
        words = 1 << int(np.clip(np.ceil(np.log2(max(1.0, np.median(sizes)) / 8)), 2, 10))
        bits = np.zeros((len(sets), words * 8), np.uint8)
        for row, tokens in zip(bits, self.sets):
            slots = (tokens >> np.uint64(20)).astype(np.int64) & (words * 64 - 1)
            np.bitwise_or.at(row, slots >> 3, (1 << (slots & 7)).astype(np.uint8))
        bits = bits.view(np.uint64)
        # Tokens of a set that share a bit with another one of it: they may overlap unseen.
        hidden = sizes - np.bitwise_count(bits).sum(1, dtype=np.int64)
        self.levels = [(bits, sizes, sizes, hidden)]
        self.joined = [np.ones(len(sets), bool)]
        while len(bits) > 1:
            at = np.arange(0, len(bits), FANOUT)
            _, low, high, hidden = self.levels[-1]
            bits = np.bitwise_or.reduceat(bits, at, axis=0)
            self.levels.append((bits, np.minimum.reduceat(low, at), np.maximum.reduceat(high, at),
                                np.maximum.reduceat(hidden, at)))
            self.joined.append(np.zeros(len(at), bool))
        if groups is not None:
            first: dict[int, int] = {}
            for i, source in enumerate(order):
                self.parent[i] = self.root(first.setdefault(groups[source], i))

    def root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = self.parent[self.parent[i]]
            i = self.parent[i]
        return i

    def connecting_links(self) -> list[tuple[int, int]]:
        """Pairs of positions in ``sets``, each of them similar enough, that join all components."""
        if self.sets:
            self._within(len(self.levels) - 1, 0)
        return [(self.order[a], self.order[b]) for a, b in self.links]

    def _children(self, level: int, i: int) -> range:
        return range(i * FANOUT, min((i + 1) * FANOUT, len(self.levels[level - 1][1])))

    def _is_joined(self, level: int, i: int) -> bool:
        """Whether all sets below the node are known to be in one component."""
        if not self.joined[level][i]:
            below = self._children(level, i)
            self.joined[level][i] = all(self.joined[level - 1][c] for c in below) and len(
                {self.root(c * FANOUT ** (level - 1)) for c in below}) == 1
        return bool(self.joined[level][i])

    def _within(self, level: int, i: int) -> None:
        if level == 0:
            return
        below = self._children(level, i)
        for child in below:
            self._within(level - 1, child)
        self._between(level - 1, below, below)
        self._is_joined(level, i)

    def _between(self, level: int, left: range, right: range) -> None:
        """Follow those pairs of nodes whose sets can still be similar enough."""
        bits, low, high, hidden = self.levels[level]
        a, b = slice(left.start, left.stop), slice(right.start, right.stop)
        shared = np.bitwise_count(bits[a, None] & bits[None, b]).sum(2, dtype=np.int64)
        most = np.minimum(np.minimum(high[a, None], high[None, b]),
                          shared + np.minimum(hidden[a, None], hidden[None, b]))
        least = low[a, None] + low[None, b]
        # overlap / (size + size - overlap) >= percent / 100
        possible = most * (100 + self.percent) >= self.percent * least
        possible &= (high[a, None] * 100 >= self.percent * low[None, b])
        possible &= (high[None, b] * 100 >= self.percent * low[a, None])
        for x, y in zip(*(part.tolist() for part in np.nonzero(possible))):
            x, y = x + left.start, y + right.start
            if left is right and x >= y:
                continue
            span = FANOUT ** level
            if self._is_joined(level, x) and self._is_joined(level, y) and self.root(x * span) == self.root(y * span):
                continue
            if level:
                self._between(level - 1, self._children(level, x), self._children(level, y))
            elif self._similar(x, y):
                self.parent[self.root(max(x, y))] = self.root(min(x, y))
                self.links.append((x, y))

    def _similar(self, x: int, y: int) -> bool:
        both = np.sort(np.concatenate([self.sets[x], self.sets[y]]), kind="stable")
        overlap = int((both[1:] == both[:-1]).sum())
        return 100 * overlap >= self.percent * (len(both) - overlap)
