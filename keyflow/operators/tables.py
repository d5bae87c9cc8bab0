"""Tables from changelogs: latest value per key, tombstones, compaction.

A keyed log read as a table holds, per key, the value of its last record;
a null value (tombstone) deletes the key, a later value revives it, and
records without key are ignored.  "Last" is an explicit order, usually the
arrival order (timestamp, partition, offset).

``max_by`` over the order is a partial aggregate: each task reduces its rows
to one per key before the shuffle, so a key written a billion times moves one
row per task.  Copies of a record are harmless, as the maximum is idempotent.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.sources.archive import ARRIVAL_ORDER


def latest_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str] = ARRIVAL_ORDER,
                  values: Sequence[str] | None = None) -> DataFrame:
    """The last row per key by ``order``: keys plus the ``values`` (and order) columns of that row.

    Values travel as one struct so nulls inside it (tombstones) are kept, not
    skipped.
    """
    keys, order = list(keys), list(order)
    values = [c for c in (values if values is not None else df.columns) if c not in keys]
    carried = list(dict.fromkeys(values + [c for c in order if c not in keys]))
    latest = df.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in carried]), F.struct(*[F.col(c) for c in order])).alias("_last"))
    return latest.select(*keys, *[F.col(f"_last.{c}").alias(c) for c in carried])


def current_table(df: DataFrame, keys: Sequence[str], present: str | Column,
                  order: Sequence[str] = ARRIVAL_ORDER, values: Sequence[str] | None = None) -> DataFrame:
    """Table semantics over a changelog.

    Rows with a null key are ignored, the last row per key wins, and keys
    whose last row is a tombstone (``present`` false) are absent.  ``present``
    names a boolean column or is a Column telling a value from a tombstone.
    """
    flag = F.col(present) if isinstance(present, str) else present
    marked = df.where(_all_not_null(keys)).withColumn("_present", flag)
    latest = latest_by_key(marked, keys, order, (list(values) if values is not None else df.columns) + ["_present"])
    return latest.where(F.col("_present")).drop("_present")


def compact_log(df: DataFrame, key: str = "key", partition: str = "partition", offset: str = "offset") -> DataFrame:
    """Log compaction: per (partition, key) keep only the record with the highest offset.

    Tombstones and undecodable values stay; records without key are removed.
    Whole envelope rows are kept unchanged.
    """
    keyed = df.where(F.col(key).isNotNull())
    return latest_by_key(keyed, [partition, key], [offset], values=df.columns).select(*df.columns)


def _all_not_null(cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond
