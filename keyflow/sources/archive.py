"""Topic archives: logs stored with the Kafka consumer's columns.

An archive has the envelope ``key, value, topic, partition, offset, timestamp,
headers``, exactly the columns Spark's ``kafka`` source produces, so every
operator runs unchanged on a live topic or on its Parquet archive.

Archives are dirty: the same record (topic, partition, offset) can be stored
twice as a whole row.  :func:`distinct_records` removes those copies; since
copies are identical, every per-row step (decode, filter, explode) treats them
the same, so jobs deduplicate as late and on as few columns as they can.
"""

from __future__ import annotations

import os
from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ENVELOPE = T.StructType([
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("headers", T.ArrayType(T.StructType([
        T.StructField("key", T.StringType(), True),
        T.StructField("value", T.BinaryType(), True),
    ]), True), True),
])

RECORD_ID = ("partition", "offset")
ARRIVAL_ORDER = ("timestamp", "partition", "offset")


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in a folder of tables (``name.parquet`` or ``name/``)."""
    single = os.path.join(root, f"{name}.parquet")
    if "://" in root or os.path.exists(single):
        return single
    return os.path.join(root, name)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read a topic archive (Parquet file or folder) in the envelope layout."""
    return spark.read.schema(ENVELOPE).parquet(path)


def read_topic(spark: SparkSession, bootstrap_servers: str, topic: str,
               starting_offsets: str = "earliest", ending_offsets: str = "latest",
               options: dict[str, str] | None = None) -> DataFrame:
    """Read a live topic in batch with headers, as the envelope layout.

    Needs the ``spark-sql-kafka`` package on the cluster.
    """
    reader = (spark.read.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("includeHeaders", "true")
              .option("startingOffsets", starting_offsets)
              .option("endingOffsets", ending_offsets))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(*ENVELOPE.names)


def distinct_records(df: DataFrame, id_cols: Sequence[str] = RECORD_ID) -> DataFrame:
    """One row per record: whole-row copies of a (partition, offset) count once.

    Copies are equal in every column, and stay equal through any per-row
    step, so a plain ``distinct`` of the projected row removes them: a hash
    aggregate, partially applied before its shuffle, which hashes the whole
    row (``id_cols`` among it) and so spreads evenly and never skews.
    Callers project to the columns they need first; ``id_cols`` must be
    among them.
    """
    missing = [c for c in id_cols if c not in df.columns]
    if missing:
        raise ValueError(f"record id columns {missing} are not selected")
    return df.distinct()


def key_text(col: str | Column = "key") -> Column:
    """The record key as UTF-8 text; a null key stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("string")


def header_count(col: str = "headers") -> Column:
    """Number of headers; 0 when the headers column is null."""
    return F.when(F.col(col).isNull(), 0).otherwise(F.size(F.col(col))).cast("int")


def normalize_headers(col: str = "headers") -> Column:
    """Headers in stored order; a null list becomes an empty one."""
    return F.coalesce(F.col(col), F.array().cast(ENVELOPE["headers"].dataType))


def offset_slice(df: DataFrame, start: int | dict[int, int] | None = None,
                 end: int | dict[int, int] | None = None) -> DataFrame:
    """Records with ``start <= offset < end`` in each partition.

    Bounds are one number for every partition or a ``{partition: offset}``
    map; partitions absent from a map are unbounded on that side.  The
    condition is a plain range, so it reaches the Parquet scan as a pushed
    filter and skips row groups by their statistics.
    """
    cond = F.lit(True)
    for bound, op in ((start, "ge"), (end, "lt")):
        if bound is None:
            continue
        if isinstance(bound, dict):
            parts = [(F.col("partition") == p) & _cmp(F.col("offset"), op, o) for p, o in bound.items()]
            known = F.col("partition").isin(list(bound))
            cond = cond & (~known | _any(parts))
        else:
            cond = cond & _cmp(F.col("offset"), op, bound)
    return df.where(cond)


def _cmp(c: Column, op: str, v: int) -> Column:
    return c >= F.lit(v) if op == "ge" else c < F.lit(v)


def _any(conds: Iterable[Column]) -> Column:
    out = F.lit(False)
    for c in conds:
        out = out | c
    return out
