"""Longest common extensions of positions in a sequence, with a sorted sample of its suffixes.

Only suffixes at positions of a difference cover are sorted. From any two positions the same few
steps lead to a sampled position each; up to there words are compared one by one. What the two
sampled suffixes share comes from the least common prefix between them in sorted order, which a
sparse table of range minima gives at once.
"""

from __future__ import annotations

import numpy as np

#: A perfect difference set: every difference modulo 31 occurs between two of its members.
MODULUS, COVER = 31, (0, 1, 3, 8, 12, 18)
_BASE = np.uint64(0x9E3779B97F4A7C17)

_SLOT = np.full(MODULUS, -1)
_SLOT[list(COVER)] = range(len(COVER))
#: By difference of two positions: the cover's member that the first one has to reach.
_MEET = np.array([next(a for a in COVER if (a + r) % MODULUS in COVER) for r in range(MODULUS)])


class CommonExtension:
    """Answer how many items two positions have in common from there on.

    ``items`` are unsigned 64-bit values. Its last item must occur nowhere else, so that every
    extension ends within the sequence.
    """

    def __init__(self, items: np.ndarray) -> None:
        n = len(items)
        # Blocks that reach over the end stay different, as each holds the unique last item at another place.
        self._items = np.concatenate([items, np.zeros(2 * MODULUS, np.uint64)])
        at = (np.arange(0, n + MODULUS, MODULUS)[:, None] + np.array(COVER)).ravel()
        at = at[at < n]
        blocks = np.zeros(len(at), np.uint64)
        for k in range(MODULUS):
            blocks *= _BASE
            blocks += self._items[at + k]
        self._rank(np.unique(blocks, return_inverse=True)[1])

    def _rank(self, ranks: np.ndarray) -> None:
        """Sort the sampled suffixes as sequences of blocks, by prefix doubling."""
        n, step, levels = len(ranks), len(COVER), [ranks]
        while len(ranks) and ranks.max() + 1 < n:
            ahead = np.full(n, -1)
            ahead[: max(0, n - step)] = ranks[step:]
            ranks = np.unique(ranks * (n + 1) + ahead + 1, return_inverse=True)[1]
            levels.append(ranks)
            step *= 2
        self._place = ranks
        order = np.argsort(ranks)
        one, other = order[:-1].copy(), order[1:].copy()
        shared = np.zeros(len(one), np.int64)
        for k in range(len(levels) - 1, -1, -1):
            inside = np.flatnonzero((one < n) & (other < n))
            same = inside[levels[k][one[inside]] == levels[k][other[inside]]]
            shared[same] += 1 << k
            one[same] += len(COVER) << k
            other[same] += len(COVER) << k
        self._least = [shared]
        width = 1
        while 2 * width <= len(shared):
            last = self._least[-1]
            self._least.append(np.minimum(last[:-width], last[width:]))
            width *= 2

    def _compare(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """The number of equal items from ``a`` and ``b`` on, ``most`` at most."""
        found = np.zeros(len(a), np.int64)
        left = np.flatnonzero(most > 0)
        k = 0
        while len(left):
            left = left[self._items[a[left] + k] == self._items[b[left] + k]]
            k += 1
            found[left] = k
            left = left[most[left] > k]
        return found

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The common extension of each pair of different positions."""
        ahead = (_MEET[(b - a) % MODULUS] - a) % MODULUS
        found = self._compare(a, b, ahead)
        far = np.flatnonzero(found == ahead)
        if len(far) == 0:
            return found
        a, b = a[far] + ahead[far], b[far] + ahead[far]
        inside = np.maximum(a, b) < len(self._items) - 2 * MODULUS
        far, a, b = far[inside], a[inside], b[inside]
        one, other = (self._place[x // MODULUS * len(COVER) + _SLOT[x % MODULUS]] for x in (a, b))
        low, high = np.minimum(one, other), np.maximum(one, other)
        level = np.frexp(high - low)[1] - 1
        shared = np.zeros(len(far), np.int64)
        for k in np.unique(level):
            rows = np.flatnonzero(level == k)
            table = self._least[k]
            shared[rows] = np.minimum(table[low[rows]], table[high[rows] - (1 << k)])
        shared *= MODULUS
        found[far] += shared + self._compare(a + shared, b + shared, np.full(len(far), MODULUS))
        return found
