"""Enriching events from keyed tables: current-table joins and as-of joins.

Tables here (devices, titles) are small next to the event streams, but their
size is data, not a promise, so the choice is left to adaptive execution: it
broadcasts a side whose measured bytes allow it, and splits a hot key's
partition otherwise.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.operators.aggregates import running_totals, time_slice


def join_table(events: DataFrame, table: DataFrame, on: Sequence[str] | Column, how: str = "inner") -> DataFrame:
    """Join events to a keyed table."""
    return events.join(table, on=list(on) if not isinstance(on, Column) else on, how=how)


def asof_join(events: DataFrame, versions: DataFrame, key: str, event_time: str, version_time: str,
              version_order: Sequence[str], slice_ms: int = 3_600_000) -> DataFrame:
    """Attach to each event the version of its key current at the event's time.

    A version is current from its own time (inclusive, so a version and an
    event at the same instant pair up) until the next version of the key, in
    ``version_order`` (which starts with ``version_time``).  Events before a key's
    first version, of unknown keys or without key drop.

    Events and versions are laid on one time line and the latest version is
    carried forward as a running maximum, slice by slice of ``slice_ms``.  So
    every event and every version moves once, a hot key is spread over its
    slices, and the versions may reach back or forward any length of time.
    Version columns keep their names; event columns must not clash with them.
    """
    vcols = [c for c in versions.columns if c != key]
    version = F.struct(*version_order, *[c for c in vcols if c not in version_order])
    row = F.struct(*events.columns)
    known = versions.where(F.col(key).isNotNull()).select(
        key, F.col(version_time).alias("_time"), F.lit(False).alias("_event"), version.alias("_version"),
        F.lit(None).cast(events.select(row).schema[0].dataType).alias("_row"))
    asked = events.where(F.col(key).isNotNull()).select(
        key, F.col(event_time).alias("_time"), F.lit(True).alias("_event"),
        F.lit(None).cast(versions.select(version).schema[0].dataType).alias("_version"), row.alias("_row"))
    carried = running_totals(known.unionByName(asked), [key], ["_time", "_event"], {"_current": ("max", "_version")},
                             time_slice("_time", slice_ms))
    return (carried.where(F.col("_event") & F.col("_current").isNotNull())
            .select(*[F.col("_row")[c].alias(c) for c in events.columns], *[F.col("_current")[c].alias(c) for c in vcols]))


def previous_row(rows: DataFrame, key: str, time_col: str, order: Sequence[str], values: Sequence[str],
                 slice_ms: int = 86_400_000) -> DataFrame:
    """Add ``previous``: the ``order`` and ``values`` columns of the row before in its key, null for the first.

    ``order`` starts with ``time_col`` and tells all rows of a key apart.
    """
    return running_totals(rows, [key], order, {"previous": ("max", F.struct(*order, *values))},
                          time_slice(time_col, slice_ms), inclusive=False)


def next_time(rows: DataFrame, key: str, time_col: str, name: str, slice_ms: int = 86_400_000) -> DataFrame:
    """Add ``name``: the time of the row after in its key, null for the last; times of a key differ."""
    back = rows.withColumn("_back", -F.unix_micros(time_col))
    return running_totals(back, [key], ["_back"], {name: ("min", time_col)},
                          F.floor(F.col("_back") / F.lit(slice_ms * 1000)), inclusive=False).drop("_back")
