"""Kneser-Ney probabilities computed in memory, to compare with."""

from __future__ import annotations

import numpy as np


class KneserNey:
    """Interpolated modified Kneser-Ney probabilities, one sorted array per order."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray, order: int):
        self.order, self.levels = order, []
        by_order = [(grams, counts)]
        for k in range(order - 1, 0, -1):  # lower orders count the different bytes in front
            grams, counts = np.unique(by_order[-1][0] & np.uint64((1 << 8 * k) - 1), return_counts=True)
            by_order.append((grams, counts))
        below = None
        for grams, counts in reversed(by_order):
            below = self._level(grams, counts.astype(float), below)
            self.levels.append(below)

    def _level(self, grams: np.ndarray, counts: np.ndarray, below: tuple | None) -> tuple:
        n = [max(1, int((counts == k).sum())) for k in (1, 2, 3, 4)]
        y = n[0] / (n[0] + 2 * n[1])
        discount = np.clip([0, *(k - (k + 1) * y * n[k] / n[k - 1] for k in (1, 2, 3))], 0.05, [1, 0.95, 1.9, 2.85])
        taken = discount[np.minimum(counts, 3).astype(int)]
        order = np.argsort(grams >> np.uint64(8), kind="stable")
        contexts, first = np.unique((grams >> np.uint64(8))[order], return_index=True)
        total = np.add.reduceat(counts[order], first)
        rest = np.add.reduceat(taken[order], first) / total
        where = np.searchsorted(contexts, grams >> np.uint64(8))
        if below is None:
            lower = np.full(len(grams), 1 / 256)
        else:
            lower = np.exp(below[1][np.searchsorted(below[0], grams & np.uint64((1 << 8 * len(self.levels)) - 1))])
        p = (counts - taken) / total[where] + rest[where] * lower
        return grams, np.log(p).astype(np.float32), contexts, np.log(rest).astype(np.float32)

    def log_probability(self, code: np.ndarray) -> np.ndarray:
        result, todo = np.zeros(len(code), np.float32), np.arange(len(code))
        for k in range(self.order - 1, -1, -1):
            grams, p, contexts, rest = self.levels[k]
            code = code & np.uint64((1 << 8 * (k + 1)) - 1)
            at = np.minimum(np.searchsorted(grams, code), len(grams) - 1)
            found = grams[at] == code
            result[todo[found]] += p[at[found]]
            todo, code = todo[~found], code[~found]
            if not len(todo):
                return result
            at = np.minimum(np.searchsorted(contexts, code >> np.uint64(8)), len(contexts) - 1)
            known = contexts[at] == code >> np.uint64(8)
            result[todo[known]] += rest[at[known]]
        result[todo] -= np.log(256)
        return result
