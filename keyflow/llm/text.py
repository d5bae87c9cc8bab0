"""Words of whole texts as numpy arrays, batch by batch.

A document's words are never built as Python objects: each gets a 64-bit hash
computed from the UTF-8 bytes with a handful of vector operations.  Work is cut
into slices of about a quarter of a megabyte of text, so a task's memory does not depend on
the number of rows in an Arrow batch; one document is never cut.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))

_random = np.random.default_rng(20260302)
BYTE_VALUES = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, modulo 2**64."""
    if len(_powers["up"]) < n:
        size = max(n, SLICE_BYTES + 1)
        for name, base in (("up", BASE), ("down", INVERSE)):
            steps = np.full(size, base)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"][:n], _powers["down"][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span ``values[start:end]``; equal spans have equal hashes wherever they stand."""
    up, down = powers(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


class Words:
    """Hashes of the words of a slice of documents; document i has words ``offsets[i]:offsets[i+1]``.

    ``cuts`` marks, for all bytes of the slice, where a new word starts inside of a word.
    """

    def __init__(self, texts: pa.Array, spaces: np.ndarray = SPACES, lower: bool = False,
                 cuts: Callable[[np.ndarray], np.ndarray] | None = None):
        raw, bounds = text_bytes(texts)
        inside = ~spaces[raw]
        starts, ends = inside.copy(), inside.copy()
        starts[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        if cuts:
            at = np.flatnonzero(cuts(raw)[1:] & inside[1:] & inside[:-1]) + 1
            starts[at], ends[at - 1] = True, True
        filled = bounds[:-1][bounds[1:] > bounds[:-1]]
        starts[filled] = inside[filled]
        last = bounds[1:][bounds[1:] > bounds[:-1]] - 1
        ends[last] = inside[last]
        self.raw, self.bounds, self.inside = raw, bounds, inside
        self.starts, self.ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        table = BYTE_VALUES[LOWER] if lower else BYTE_VALUES
        self.hashes = span_hashes(table[raw], self.starts, self.ends)
        self.offsets = np.searchsorted(self.starts, bounds)

    def windows(self, size: int) -> np.ndarray:
        """Starts of all runs of ``size`` words that lie in one document."""
        return runs_inside(self.offsets, size)


def runs_inside(offsets: np.ndarray, size: int) -> np.ndarray:
    """Positions from which ``size`` positions follow in the same group of ``offsets``."""
    counts = np.maximum(np.diff(offsets) - size + 1, 0)
    return expand(offsets[:-1], counts)


def expand(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``counts[i]`` consecutive integers from ``starts[i]``, one after another."""
    total = np.cumsum(counts)
    if not len(total) or not total[-1]:
        return np.zeros(0, np.int64)
    return np.arange(total[-1]) + np.repeat(starts - total + counts, counts)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a string array without nulls, and the document bounds in them."""
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]] if data else np.zeros(0, np.uint8)
    return raw, bounds - bounds[0]


def slices(batches: Iterator[pa.RecordBatch], text: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows with about ``size`` bytes of text; null texts become empty."""
    for batch in batches:
        k = batch.schema.get_field_index(text)
        column = pc.fill_null(batch.column(k), "")
        batch = batch.set_column(k, pa.field(text, column.type), column)
        ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < len(batch):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def rows(schema: pa.Schema, **columns: np.ndarray) -> pa.RecordBatch:
    """A record batch of numpy columns; unsigned hashes are stored as signed 64-bit values."""
    return pa.RecordBatch.from_arrays(
        [pa.array(c.view(np.int64) if isinstance(c, np.ndarray) and c.dtype == np.uint64 else c, f.type)
         for c, f in zip((columns[f.name] for f in schema), schema, strict=True)], schema=schema)
