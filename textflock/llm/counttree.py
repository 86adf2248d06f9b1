"""An R-tree over count vectors that finds sets which may overlap enough.

The members of a set are hashed to groups; how many fall in each is its point.  Two
sets share at most the sum over groups of the smaller count.  A node's box keeps
the largest count of each group and the smallest set size below it, so the same sum
bounds all pairs under two nodes, and most pairs are never looked at.
"""

from __future__ import annotations

import numpy as np

from textflock.llm.packed import pack, unpack

GROUPS = 64
_FAN = 8


def count_vector(hashes: np.ndarray) -> np.ndarray:
    return np.bincount((hashes & np.uint64(GROUPS - 1)).astype(np.int64), minlength=GROUPS)


def fine_counts(hashes: np.ndarray) -> bytes:
    """Counts of about eight members a group, which bound long sets closely too."""
    groups = max(GROUPS, 1 << (len(hashes) // 8).bit_length())
    return pack(np.bincount((hashes & np.uint64(groups - 1)).astype(np.int64), minlength=groups).astype(np.uint32))


def most_common(a: bytes, b: bytes) -> int:
    """The most members that two sets with these fine counts can share."""
    x, y = unpack(a, np.uint32), unpack(b, np.uint32)
    groups = min(len(x), len(y))
    return int(np.minimum(x.reshape(-1, groups).sum(0), y.reshape(-1, groups).sum(0)).sum())


def close_pairs(counts: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs, first below second, whose bound allows ``percent`` of the union to be shared."""
    order = np.lexsort((counts[:, 0], sizes))
    levels = [(counts[order].astype(np.int32), sizes[order])]
    while len(levels[-1][1]) > _FAN:
        most, least = levels[-1]
        at = np.arange(0, len(least), _FAN)
        levels.append((np.maximum.reduceat(most, at), np.minimum.reduceat(least, at)))
    a, b = np.triu_indices(len(levels[-1][1]))
    for depth in range(len(levels) - 1, -1, -1):
        most, least = levels[depth]
        if depth < len(levels) - 1:  # from two nodes to the pairs of their children
            child = np.arange(_FAN)
            a, b = ((x[:, None, None] * _FAN + c).repeat(_FAN, axis).reshape(-1) for x, c, axis in ((a, child[None, :, None], 2), (b, child[None, None, :], 1)))
            keep = (a <= b) & (b < len(least))
            a, b = a[keep], b[keep]
        keep = np.empty(len(a), bool)
        for i in range(0, len(a), 1 << 16):
            x, y = a[i:i + (1 << 16)], b[i:i + (1 << 16)]
            keep[i:i + len(x)] = (100 + percent) * np.minimum(most[x], most[y]).sum(1) >= percent * (least[x] + least[y])
        a, b = a[keep], b[keep]
    a, b = order[a[a < b]], order[b[a < b]]
    return np.minimum(a, b), np.maximum(a, b)
