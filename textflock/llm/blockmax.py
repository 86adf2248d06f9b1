"""An inverted index whose lists carry the largest weight in each block of items.

Items are numbered, and neighbours form a block.  The sum over a query's
terms of their largest weights in a block bounds every score in it, so blocks
that can't reach the wanted score are skipped.  Results are exact.
"""

from __future__ import annotations

import numpy as np

from textflock.llm.words import ragged

_CELLS = 1 << 21  # scores held at a time
_FIRST = 8  # blocks of each query that are scored first


class BlockMaxIndex:
    """``item``, ``term`` and ``weight`` are one posting each; terms are numbers from 0."""

    def __init__(self, item: np.ndarray, term: np.ndarray, weight: np.ndarray, terms: int, size: int = 16):
        self.size = size  # items in a block
        order = np.lexsort((item, term))
        self.item, self.weight = item[order], weight[order]
        self.first = np.searchsorted(term[order], np.arange(terms + 1))
        self.items = int(item.max()) + 1 if len(item) else 0
        key = term[order] * (self.items // self.size + 1) + self.item // self.size
        at = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else np.empty(0, np.int64)
        self.block = self.item[at] // self.size
        self.most = np.maximum.reduceat(self.weight, at) if len(at) else np.empty(0)
        self.first_block = np.searchsorted(at, self.first)

    def matches(self, query: np.ndarray, term: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All items that score ``least`` or more for many queries at once.

        ``query`` and ``term`` are the queries' terms, sorted by query, each of weight 1.
        Returns query, item and score of every match.
        """
        out = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        blocks, step = self.items // self.size + 1, max(1, _CELLS // max(self.items, 1))
        for low in range(0, int(query.max(initial=-1)) + 1, step):
            a, b = np.searchsorted(query, (low, low + step))
            q, t = query[a:b] - low, term[a:b]
            counts = self.first_block[t + 1] - self.first_block[t]
            at = ragged(self.first_block[t], counts)
            wanted = np.bincount(np.repeat(q, counts) * blocks + self.block[at], self.most[at], step * blocks) >= least - 1e-9
            some = wanted.reshape(step, blocks).any(1)[q]
            q, t = q[some], t[some]
            counts = self.first[t + 1] - self.first[t]
            at, q = ragged(self.first[t], counts), np.repeat(q, counts)
            some = wanted[q * blocks + self.item[at] // self.size]
            at, q = at[some], q[some]
            scores = np.bincount(q * self.items + self.item[at], self.weight[at])
            found = np.flatnonzero(scores >= least)
            out.append((found // max(self.items, 1) + low, found % max(self.items, 1), scores[found]))
        return tuple(map(np.concatenate, zip(*out)))

    def nearest(self, query: np.ndarray, term: np.ndarray, weight: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ``k`` highest scores over 0 of many queries at once; ties go to the lower item.

        ``query``, ``term`` and ``weight`` are the queries' terms, sorted by query.  Returns
        query, item and score, sorted by query and falling score.
        """
        out = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        step = max(1, _CELLS // max(self.items, 1))
        for low in range(0, (int(query.max(initial=-1)) + 1) if self.items else 0, step):
            a, b = np.searchsorted(query, (low, low + step))
            used, column = np.unique(term[a:b], return_inverse=True)
            dense = np.zeros((int(query[a:b].max(initial=low)) - low + 1, len(used)))
            dense[query[a:b] - low, column] = weight[a:b]
            found, item, score = self._nearest(dense, used, k)
            out.append((found + low, item, score))
        return tuple(map(np.concatenate, zip(*out)))

    def _nearest(self, dense: np.ndarray, used: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        counts = self.first_block[used + 1] - self.first_block[used]
        at = ragged(self.first_block[used], counts)
        most = np.zeros((len(used), self.items // self.size + 1))
        most[np.repeat(np.arange(len(used)), counts), self.block[at]] = self.most[at]
        bounds = dense @ most
        counts = self.first[used + 1] - self.first[used]
        at, row = ragged(self.first[used], counts), np.repeat(np.arange(len(used)), counts)
        order = np.argsort(self.item[at] // self.size, kind="stable")
        at, row = at[order], row[order]
        cuts = np.searchsorted(self.item[at] // self.size, np.arange(most.shape[1] + 1))
        scores = np.zeros((len(dense), most.shape[1] * self.size))

        def fill(wanted: np.ndarray) -> np.ndarray:
            """Score the wanted blocks of each query; the k-th best score so far."""
            for block in np.flatnonzero(wanted.any(0)).tolist():
                part = slice(cuts[block], cuts[block + 1])
                lists = np.zeros((len(used), self.size))
                lists[row[part], self.item[at[part]] % self.size] = self.weight[at[part]]
                some = np.flatnonzero(wanted[:, block])
                scores[some, block * self.size:(block + 1) * self.size] = dense[some] @ lists
            return np.partition(scores, -k, axis=1)[:, -k, None] if k < scores.shape[1] else np.zeros((len(dense), 1))

        best = min(_FIRST, bounds.shape[1])
        first = bounds >= np.partition(bounds, -best, axis=1)[:, -best, None]
        least = fill(first & (bounds > 0))
        least = fill(~first & (bounds > 0) & (bounds >= least - 1e-9))
        query, item = np.nonzero((scores > 0) & (scores >= least - 1e-9))
        score = scores[query, item].round(12)  # sums differ in the last digits with the queries' number
        order = np.lexsort((item, -score, query))
        query, item, score = query[order], item[order], score[order]
        keep = np.arange(len(query)) - np.searchsorted(query, query) < k
        return query[keep], item[keep], score[keep]
