"""Aggregations: keyed totals, tumbling windows, running totals and ordered folds.

Every aggregate here is either decomposable, so Spark combines partial results
map-side before the shuffle and a hot key costs one row per task, or it is
split into bounded slices of the order before any per-key sequential step.
"""

from __future__ import annotations

from typing import Callable, Iterable, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_PARTIAL = {"sum": F.sum, "count": F.count, "max": F.max, "min": F.min}
_COMBINE = {"sum": F.sum, "count": F.sum, "max": F.max, "min": F.min}


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def window_bounds(df: DataFrame, window_col: str = "window",
                  names: tuple[str, str] = ("window_start", "window_end")) -> DataFrame:
    """Replace a window struct by its start and end columns."""
    others = [F.col(c) for c in df.columns if c != window_col]
    return df.select(*others, F.col(f"{window_col}.start").alias(names[0]),
                     F.col(f"{window_col}.end").alias(names[1]))


def tumbling(df: DataFrame, keys: Sequence[str | Column], time_col: str, size: str,
             aggs: Sequence[Column], bounds: bool = True) -> DataFrame:
    """Aggregate per key and epoch-aligned ``[start, end)`` window of ``size``.

    Windows without rows have no output row.  The window is part of the
    grouping key, so Spark's partial aggregation applies unchanged.
    """
    grouped = df.groupBy(*keys, F.window(time_col, size).alias("window")).agg(*aggs)
    return window_bounds(grouped) if bounds else grouped


def seeded_max(c: str | Column, seed=0) -> Column:
    """Maximum starting from ``seed``: an all-negative group reports the seed."""
    m = F.max(_col(c))
    return m if seed is None else F.greatest(F.lit(seed), m)


def running_totals(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   aggs: Mapping[str, tuple[str, str | Column]], slice_col: Column,
                   inclusive: bool = True, dedupe_on: Sequence[str] | None = None,
                   fanout: int = 4096, spread: bool = False) -> DataFrame:
    """Per row, aggregates over the rows of its key up to it in ``order``.

    ``aggs`` maps an output name to ``(kind, column)`` with kind ``sum``,
    ``count``, ``max`` or ``min``.  With ``inclusive=False`` the row itself is
    left out (``null`` when nothing precedes it).

    A plain ``Window.partitionBy(keys)`` would put every row of a hot key in
    one task.  Instead the order is cut into slices by ``slice_col``, which
    must not decrease along ``order`` (a second of event time, a block of
    offsets).  Rows are shuffled once by ``(keys, slice)``; each slice's totals
    are reduced to one row; the totals of all earlier slices come from two
    small windows, one over blocks of ``fanout`` slices per key and one over
    the slices inside each block; a window inside each slice adds the running
    part.  Every window, and every task, therefore holds at most one slice of
    one key, ``fanout`` slice totals, or one total per block of a key.

    ``dedupe_on`` removes whole-row copies (equal record ids) in the same
    shuffle, which is exact because copies fall in the same slice.  Copies are
    neighbours once a slice is sorted, so the sort that the running part needs
    anyway finds them, and a task keeps no table of its rows.

    ``spread`` keeps all of the session's shuffle partitions.  Adaptive execution
    otherwise merges them by their compressed size, and narrow log records
    take some ten times that in memory.  It suits results that are aggregated
    next; written as they are, they would come in many small files.
    """
    keys, order = list(keys), list(order)
    others = [c for c in df.columns if c not in keys]
    # one struct for keys and slice: structs with equal null fields are equal, so the shuffle and the sort by it also serve the join
    sliced = df.withColumn("_slice", slice_col).withColumn("_part", F.struct(*keys, "_slice"))
    partitions = [int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))] if spread else []
    base = (sliced.select("_part", *others).repartition(*partitions, "_part")
            .select("_part", *[F.col("_part")[k].alias(k) for k in keys], *others))
    records = _without_copies(base, "_part", order, others) if dedupe_on else base
    names = list(aggs)
    kinds = {n: k for n, (k, _) in aggs.items()}
    # copies change no maximum or minimum, so these are totalled before the rows are shuffled
    totalled = records if {"sum", "count"} & set(kinds.values()) else sliced
    per_slice = (totalled.groupBy("_part").agg(*[_PARTIAL[k](_col(c)).alias(n) for n, (k, c) in aggs.items()])
                 .select("_part", *[F.col("_part")[k].alias(k) for k in keys], *names,
                         F.floor(F.col("_part._slice") / F.lit(fanout)).alias("_block")))
    per_block = per_slice.groupBy(*keys, "_block").agg(*[_COMBINE[kinds[n]](F.col(n)).alias(n) for n in names])
    earlier_blocks = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    block_before = per_block.select(*[F.col(c).alias(f"_b_{c}") for c in keys + ["_block"]],
                                    *[_COMBINE[kinds[n]](F.col(n)).over(earlier_blocks).alias(f"_bb_{n}")
                                      for n in names])
    earlier_slices = (Window.partitionBy(*keys, "_block").orderBy("_part._slice")
                      .rowsBetween(Window.unboundedPreceding, -1))
    slice_before = per_slice.select("_part", *keys, "_block", *[_COMBINE[kinds[n]](F.col(n)).over(earlier_slices)
                                                                .alias(f"_bs_{n}") for n in names])
    prefix = slice_before.join(block_before, _null_safe_on(slice_before, block_before, keys + ["_block"], "_b_"),
                               "inner")
    prefix = prefix.select("_part", *[_merge(kinds[n], F.col(f"_bb_{n}"), F.col(f"_bs_{n}")).alias(f"_before_{n}")
                                      for n in names])
    end = 0 if inclusive else -1
    inside = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    within = records.select("_part", *others, *[_PARTIAL[k](_col(c)).over(inside).alias(f"_in_{n}") for n, (k, c) in aggs.items()])
    joined = within.join(prefix, "_part")
    outs = [_merge(kinds[n], F.col(f"_before_{n}"), F.col(f"_in_{n}")).alias(n) for n in names]
    return joined.select(*[F.col("_part")[c].alias(c) if c in keys else F.col(c) for c in df.columns], *outs)


def _without_copies(df: DataFrame, part: str, order: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """One of the rows that agree in ``part`` and all ``columns``, found beside each other in ``order``."""
    sorted_rows = Window.partitionBy(part).orderBy(*order, *[c for c in columns if c not in order])
    row = F.struct(*columns)
    return df.withColumn("_copy", row.eqNullSafe(F.lag(row).over(sorted_rows))).where(~F.col("_copy")).drop("_copy")


def _null_safe_on(left: DataFrame, right: DataFrame, cols: Sequence[str], prefix: str) -> Column:
    cond = None
    for c in cols:
        eq = left[c].eqNullSafe(right[prefix + c])
        cond = eq if cond is None else cond & eq
    return cond


def _merge(kind: str, a: Column, b: Column) -> Column:
    """Combine two partial totals, either of which may be missing (null)."""
    if kind in ("sum", "count"):
        return F.when(a.isNull() & b.isNull(), F.lit(None)).otherwise(
            F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)))
    return F.greatest(a, b) if kind == "max" else F.least(a, b)


def time_slice(time_col: str, millis: int = 1000) -> Column:
    """Slice of event time: ``millis``-wide buckets of the timestamp."""
    return F.floor(F.unix_millis(F.col(time_col)) / F.lit(millis))


def offset_slice_id(offset_col: str = "offset", width: int = 65536) -> Column:
    """Slice of a log partition: blocks of ``width`` consecutive offsets."""
    return F.floor(F.col(offset_col) / F.lit(width))


def late_records(df: DataFrame, time_col: str, window_size: str, partition_col: str = "partition",
                 offset_col: str = "offset", width: int = 65536, dedupe: bool = False) -> DataFrame:
    """Flag records that a windowed aggregate without grace period drops.

    Per log partition, in offset order, stream time is the largest timestamp
    of the records before; a record is late when its window has ended by then.
    Adds ``stream_time`` and ``late``.
    """
    flagged = running_totals(df, [partition_col], [offset_col],
                             {"stream_time": ("max", time_col)},
                             offset_slice_id(offset_col, width), inclusive=False,
                             dedupe_on=[offset_col] if dedupe else None)
    window_end = F.window(F.col(time_col), window_size).end
    return flagged.withColumn("late", F.coalesce(window_end <= F.col("stream_time"), F.lit(False)))


def fold_float32(df: DataFrame, keys: Sequence[str], order: Sequence[str], amount: str,
                 count_col: str | None, out_total: str, out_count: str | None = None,
                 dedupe_on: Sequence[str] | None = None) -> DataFrame:
    """Per key, fold ``amount`` in ``order`` with 32-bit float rounding at every step.

    Floating-point addition is not associative, so the fold cannot be split;
    rows are hash-partitioned by key and sorted, and each task streams its
    sorted rows through ``mapInPandas`` carrying one accumulator across Arrow
    batches, so memory stays bounded even for a hot key.  Within a batch,
    short runs of many keys advance together one step at a time and long runs
    are folded in C by ``np.add.accumulate``.  ``count_col`` is summed as a
    32-bit integer alongside.  ``dedupe_on`` drops whole-row copies (equal
    record ids) inside the same shuffle.
    """
    from keyflow.session import ship_package

    ship_package(df.sparkSession)
    keys, order = list(keys), list(order)
    extra = [c for c in (dedupe_on or []) if c not in keys + order]
    data = df.select(*keys, *order, *extra, amount, *([count_col] if count_col else [])).repartition(*keys)
    if dedupe_on:
        data = data.dropDuplicates(keys + list(dedupe_on))
    data = data.sortWithinPartitions(*keys, *order)
    fields = [df.schema[k] for k in keys] + [T.StructField(out_total, T.FloatType(), True)]
    if count_col:
        fields.append(T.StructField(out_count or count_col, T.IntegerType(), True))
    schema = T.StructType(fields)

    def run(batches: Iterable[pd.DataFrame]):
        carry_key, carry_total, carry_count = None, np.float32(0), 0
        for pdf in batches:
            if pdf.empty:
                continue
            key_frame = pdf[keys]
            change = np.ones(len(pdf), dtype=bool)
            if len(pdf) > 1:
                change[1:] = (key_frame.iloc[1:].values != key_frame.iloc[:-1].values).any(axis=1)
            first_key = tuple(key_frame.iloc[0])
            continues = carry_key is not None and first_key == carry_key
            if carry_key is not None and not continues:
                yield _fold_row(keys, carry_key, carry_total, carry_count, out_total, count_col, out_count)
            seg = np.cumsum(change) - 1
            starts = np.nonzero(change)[0]
            nseg = int(seg[-1]) + 1
            lengths = np.diff(np.r_[starts, len(pdf)])
            values = pdf[amount].to_numpy(dtype=np.float32)
            totals = np.zeros(nseg, dtype=np.float32)
            if continues:
                totals[0] = carry_total
            _fold_segments(values, starts, lengths, totals)
            counts = None
            if count_col:
                counts = np.bincount(seg, weights=pdf[count_col].to_numpy(dtype=np.float64), minlength=nseg).astype(np.int64)
                if continues:
                    counts[0] += carry_count
            # every segment but the last is complete
            done = pd.DataFrame({k: key_frame[k].to_numpy()[starts[:-1]] for k in keys})
            done[out_total] = totals[:-1]
            if count_col:
                done[out_count or count_col] = counts[:-1].astype(np.int32)
            if len(done):
                yield done
            carry_key = tuple(key_frame.iloc[starts[-1]])
            carry_total = totals[-1]
            carry_count = int(counts[-1]) if count_col else 0
        if carry_key is not None:
            yield _fold_row(keys, carry_key, carry_total, carry_count, out_total, count_col, out_count)

    return data.mapInPandas(run, schema)


SHORT_RUN = 16


def _fold_segments(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray, totals: np.ndarray) -> None:
    """Fold each segment of ``values`` onto ``totals`` with float32 rounding after every addition.

    Short segments advance together, one step per round; each long segment
    is folded by ``np.add.accumulate`` in float32, which adds strictly left
    to right in that precision.
    """
    short = lengths <= SHORT_RUN
    for step in range(int(lengths[short].max()) if short.any() else 0):
        active = short & (lengths > step)
        idx = starts[active] + step
        totals[active] = (totals[active].astype(np.float64) + values[idx].astype(np.float64)).astype(np.float32)
    for seg in np.nonzero(~short)[0]:
        run = values[starts[seg]:starts[seg] + lengths[seg]]
        totals[seg] = np.add.accumulate(np.concatenate([[totals[seg]], run]).astype(np.float32),
                                        dtype=np.float32)[-1]


def _fold_row(keys, key, total, count, out_total, count_col, out_count) -> pd.DataFrame:
    row = {k: [v] for k, v in zip(keys, key)}
    row[out_total] = np.array([total], dtype=np.float32)
    if count_col:
        row[out_count or count_col] = np.array([count], dtype=np.int64).astype(np.int32)
    return pd.DataFrame(row)


def keyed_fold(df: DataFrame, keys: Sequence[str], order: Sequence[str], step: Callable, init: Callable,
               out_schema: T.StructType, finish: Callable | None = None,
               dedupe_on: Sequence[str] | None = None) -> DataFrame:
    """A user's fold per key, over the key's rows in ``order``, with typed state.

    ``init()`` gives a key's starting state, ``step(state, rows)`` folds a
    pandas frame of consecutive rows of one key (in order) into a new state,
    and ``finish(key_tuple, state)`` returns the output row as a dict (by
    default the key columns and the state, when the state is a dict).  Rows
    are hash-partitioned by key and sorted; each task streams its rows in
    Arrow batches and carries one state across batch boundaries, so a hot key
    costs time, not memory.  Prefer the decomposable aggregates when the fold
    is a sum, count or maximum.
    """
    from keyflow.session import ship_package

    ship_package(df.sparkSession)
    keys, order = list(keys), list(order)
    data = df.repartition(*keys)
    if dedupe_on:
        data = data.dropDuplicates(keys + list(dedupe_on))
    data = data.sortWithinPartitions(*keys, *order)
    finish = finish or (lambda key, state: {**dict(zip(keys, key)), **state})

    def run(batches: Iterable[pd.DataFrame]):
        current, state = None, None
        out = []
        for pdf in batches:
            if pdf.empty:
                continue
            key_values = list(zip(*[pdf[k].tolist() for k in keys]))
            change = [0] + [i for i in range(1, len(pdf)) if key_values[i] != key_values[i - 1]] + [len(pdf)]
            for a, b in zip(change[:-1], change[1:]):
                key = key_values[a]
                if key != current:
                    if current is not None:
                        out.append(finish(current, state))
                    current, state = key, init()
                state = step(state, pdf.iloc[a:b])
            if out:
                yield pd.DataFrame(out, columns=out_schema.names)
                out = []
        if current is not None:
            yield pd.DataFrame([finish(current, state)], columns=out_schema.names)

    return data.mapInPandas(run, out_schema)
