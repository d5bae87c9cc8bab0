"""N-grams of bytes with a number each, in a few bytes an n-gram.

Level k of the trie holds all runs of k bytes that some n-gram contains, sorted.  A node's successors are
consecutive nodes of the next level, so their bounds rise from node to node and an Elias-Fano sequence holds them
in about two bits each.  A byte is stored as its rank among the successors of the context that is one byte shorter;
that context has every successor that the longer one has.  All arrays are views of one Arrow file, which the
workers of a machine share by mapping it into memory.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

WORD = 64
#: Place of the n-th set bit of a byte.
BIT = np.array([([i for i in range(8) if b >> i & 1] + [0] * 8)[:8] for b in range(256)], np.uint8)


def contained(grams: np.ndarray, order: int) -> list[np.ndarray]:
    """The distinct runs of 1, 2, ... and ``order`` bytes inside of sorted n-grams."""
    levels = [grams]
    for k in range(order - 1, 0, -1):
        levels.append(np.unique(np.concatenate([levels[-1] >> np.uint64(8), levels[-1] & np.uint64((1 << 8 * k) - 1)])))
    return levels[::-1]


class Rising:
    """A rising sequence of integers by Elias and Fano: low bits in planes, high bits as gaps between set bits."""

    def __init__(self, parts: dict[str, np.ndarray]):
        self.bits, self.before, self.samples = parts["bits"].view(np.uint64), parts["before"].view(np.uint32), parts["samples"].view(np.uint32)
        planes = int(parts["planes"].view(np.int64)[0])
        self.low = np.split(parts["low"], planes) if planes else []

    @staticmethod
    def parts(values: np.ndarray) -> dict[str, np.ndarray]:
        planes = max(0, int((values[-1] + 1) // len(values)).bit_length() - 1)
        at = (values >> planes) + np.arange(len(values))
        filled = np.zeros((int(at[-1]) // WORD + 1) * WORD, np.uint8)
        filled[at] = 1
        bits = np.packbits(filled, bitorder="little").view(np.uint64)
        before = np.append(0, np.cumsum(np.bitwise_count(bits), dtype=np.int64)).astype(np.uint32)
        low = [np.packbits((values >> j & 1).astype(np.uint8), bitorder="little") for j in range(planes)]
        return {"bits": bits, "before": before, "samples": (at[::WORD] // WORD).astype(np.uint32),
                "low": np.concatenate(low) if low else np.zeros(0, np.uint8), "planes": np.array([planes])}

    def __getitem__(self, i: np.ndarray) -> np.ndarray:
        word = self.samples[i // WORD].astype(np.int64)
        behind = np.flatnonzero(self.before[word + 1] <= i)
        while len(behind):
            word[behind] += 1
            behind = behind[self.before[word[behind] + 1] <= i[behind]]
        left, x, at = i - self.before[word], self.bits[word], word * WORD
        for half in (32, 16, 8):
            inside = np.bitwise_count(x & np.uint64((1 << half) - 1))
            beyond = left >= inside
            left = left - inside * beyond
            x, at = x >> (beyond * np.uint64(half)), at + half * beyond
        value = at + BIT[(x & np.uint64(255)).astype(np.int64), left] - i << len(self.low)
        for j, plane in enumerate(self.low):
            value |= ((plane[i >> 3] >> (i & 7).astype(np.uint8)) & 1).astype(np.int64) << j
        return value


class Trie:
    """Looks up n-grams of ``order`` bytes in the arrays made by :meth:`build`."""

    def __init__(self, arrays: dict[str, np.ndarray]):
        self.first, self.numbers = arrays["first"].view(np.uint64), arrays["numbers"].view(np.uint16)
        self.order = int(arrays["order"].view(np.int64)[0])
        self.ranks = [arrays[f"ranks{k}"] for k in range(2, self.order + 1)]
        self.bounds = [Rising({n.split(".")[1]: a for n, a in arrays.items() if n.startswith(f"bounds{k}.")}) for k in range(2, self.order + 1)]

    @staticmethod
    def build(grams: np.ndarray, numbers: np.ndarray, order: int) -> pa.Table:
        """Sorted distinct n-grams with numbers below 65536, as a table of named arrays."""
        levels = contained(grams, order)
        arrays = {"order": np.array([order]), "first": levels[0], "numbers": numbers.astype(np.uint16)}
        lower = np.zeros(1, np.int64)  # where the successors of each shorter context begin
        for k in range(2, order + 1):
            shorter, level = levels[k - 2], levels[k - 1]
            ending = np.searchsorted(shorter, level & np.uint64((1 << 8 * (k - 1)) - 1))
            context = np.searchsorted(levels[k - 3], shorter[ending] >> np.uint64(8)) if k > 2 else np.zeros(len(level), np.int64)
            arrays[f"ranks{k}"] = (ending - lower[context]).astype(np.uint8)
            lower = np.searchsorted(level >> np.uint64(8), np.append(shorter, shorter[-1:] + np.uint64(1)))
            arrays |= {f"bounds{k}.{name}": part for name, part in Rising.parts(lower).items()}
        return pa.table({"name": list(arrays), "data": pa.array([a.tobytes() for a in arrays.values()], pa.binary())})

    @classmethod
    def mapped(cls, path: str) -> Trie:
        with pa.memory_map(path) as file:
            table = pa.ipc.open_file(file).read_all()
        return cls({name.as_py(): np.frombuffer(data.as_buffer(), np.uint8) for name, data in zip(table["name"], table["data"], strict=True)})

    def find(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of sorted distinct n-grams, 0 for those that are not here, and whether they are here."""
        levels = contained(grams, self.order)
        node = np.minimum(np.searchsorted(self.first, levels[0]), len(self.first) - 1)
        node[self.first[node] != levels[0]] = -1
        rank = node  # among the successors of the node's context
        for k in range(2, self.order + 1):
            level, shorter = levels[k - 1], levels[k - 2]
            context = node[np.searchsorted(shorter, level >> np.uint64(8))]
            wanted = np.where(context < 0, -1, rank[np.searchsorted(shorter, level & np.uint64((1 << 8 * (k - 1)) - 1))])
            at = np.flatnonzero(wanted >= 0)
            found, begin = self.successor(k, context[at], wanted[at])
            node, rank = np.full(len(level), -1), np.full(len(level), -1)
            node[at], rank[at] = found, np.where(found < 0, -1, found - begin)
        return np.where(node < 0, 0, self.numbers[node]), node >= 0

    def successor(self, k: int, context: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The node with the wanted rank among the successors of each context, or -1, and where these begin."""
        ranks, begin = self.ranks[k - 2], self.bounds[k - 2][context]
        low, high = begin.copy(), self.bounds[k - 2][context + 1]
        last = high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) >> 1
            less = ranks[middle] < wanted[active]
            low[active[less]], high[active[~less]] = middle[less] + 1, middle[~less]
            active = active[low[active] < high[active]]
        here = low < last
        here[here] = ranks[low[here]] == wanted[here]
        return np.where(here, low, -1), begin
