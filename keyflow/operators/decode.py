"""Decode, audit and re-encode framed payloads as whole-table jobs.

Decoding runs in ``mapInArrow``: Spark hands each task Arrow batches of the
columns the job keeps plus the binary value, and the batch decoder of
:mod:`keyflow.functions.avro` turns the value into a ``payload`` struct.  Only
the requested payload fields are materialised; the caller projects the
envelope columns it needs before decoding, since Catalyst cannot prune
through a Python step.
"""

from __future__ import annotations

from typing import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyflow.functions.avro import FrameDecoder, RecordSchema, encode_frame_column
from keyflow.session import ship_package
from keyflow.sources.registry import SchemaRegistry

PAYLOAD = "payload"
SCHEMA_ID = "schema_id"
REASON = "reason"
DECODED, QUARANTINED = "decoded", "quarantined"


def record_status(reason_col: str = REASON):
    """``decoded`` or ``quarantined``: a partition column splitting one decode into its two outputs."""
    return F.when(F.col(reason_col).isNull(), F.lit(DECODED)).otherwise(F.lit(QUARANTINED))


def decode_frames(df: DataFrame, decoder: FrameDecoder, keep: Sequence[str] | None = None,
                  value_col: str = "value", payload_col: str = PAYLOAD,
                  with_reason: bool = False, with_schema_id: bool = False) -> DataFrame:
    """Decode the framed ``value_col`` of every row.

    Returns ``keep`` columns, optionally ``schema_id`` and ``reason``, and the
    decoded struct ``payload_col`` (left out when ``payload_col`` is None).  Without ``with_reason`` undecodable rows are
    dropped inside the task; with it every row comes back and ``reason`` names
    why a row failed (null when it decoded).
    """
    keep = list(keep) if keep is not None else [c for c in df.columns if c != value_col]
    fields = [df.schema[c] for c in keep]
    if with_schema_id:
        fields.append(T.StructField(SCHEMA_ID, T.IntegerType(), True))
    if with_reason:
        fields.append(T.StructField(REASON, T.StringType(), True))
    if payload_col:
        fields.append(T.StructField(payload_col, decoder.spark_struct(), True))
    out_schema = T.StructType(fields)
    names = [f.name for f in fields]

    def run(batches):
        for batch in batches:
            sid, reason, payload = decoder.decode(batch.column(value_col))
            cols = [batch.column(c) for c in keep]
            if with_schema_id:
                cols.append(sid)
            if with_reason:
                cols.append(reason)
            if payload_col:
                cols.append(payload)
            out = pa.RecordBatch.from_arrays(cols, names=names)
            if not with_reason:
                out = out.filter(reason.is_null())
            yield out

    ship_package(df.sparkSession)
    inputs = keep + ([value_col] if value_col not in keep else [])
    return df.select(*inputs).mapInArrow(run, out_schema)


def decode_topic(records: DataFrame, registry: SchemaRegistry, *, ids: Iterable[int] | None = None,
                 subject: str | None = None, reader: str | RecordSchema | None = None,
                 fields: Iterable[str] | None = None, keep: Sequence[str] | None = None,
                 with_reason: bool = False, with_schema_id: bool = False) -> DataFrame:
    """Decode a topic's values with the writer schemas the registry holds for it."""
    decoder = registry.decoder(ids=ids, subject=subject, reader=reader, fields=fields)
    return decode_frames(records, decoder, keep=keep, with_reason=with_reason, with_schema_id=with_schema_id)


def flatten(df: DataFrame, payload_col: str = PAYLOAD, rename: dict[str, str] | None = None) -> DataFrame:
    """Lift payload fields to top-level columns (optionally renamed)."""
    rename = rename or {}
    others = [F.col(c) for c in df.columns if c != payload_col]
    inner = df.schema[payload_col].dataType.names
    return df.select(*others, *[F.col(f"{payload_col}.{n}").alias(rename.get(n, n)) for n in inner])


def audit_frames(records: DataFrame, registry: SchemaRegistry, subject: str,
                 keep: Sequence[str] = ("partition", "offset")) -> DataFrame:
    """Every record with the first reason its contract rejects it, or ``valid``.

    Reasons, in order: ``null_value``, ``bad_frame``, ``unknown_schema``,
    ``wrong_subject``, ``bad_body`` (including leftover bytes) and
    ``incompatible_schema``.
    """
    decoder = registry.decoder(subject=subject, fields=[])
    decoded = decode_frames(records, decoder, keep=list(keep) + ["value"], payload_col=None, with_reason=True)
    return decoded.select(*keep, "value", F.coalesce(F.col(REASON), F.lit("valid")).alias(REASON))


def encode_frames(df: DataFrame, registry: SchemaRegistry, schema_id: int,
                  columns: dict | None = None, value_col: str = "value") -> DataFrame:
    """Add ``value_col``: the framed Avro encoding under registered ``schema_id``.

    The id is checked against the registry before any data is read, so a job
    writing under an unregistered schema fails at once.
    """
    entry = registry.require(schema_id)
    return df.withColumn(value_col, encode_frame_column(schema_id, entry.text, columns))
