"""Shared steps of the jobs: topics, their registry subjects, decoded records.

A folder of tables holds each topic archive as ``<name>.parquet`` next to the
``schema_versions`` registry table.  Jobs take that folder as their argument.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession

from keyflow.operators.decode import decode_frames, flatten
from keyflow.sources.archive import distinct_records, read_archive, read_table, table_path
from keyflow.sources.registry import SchemaRegistry

REGISTRY_TABLE = "schema_versions"

# archive table -> registry subject of its values
SUBJECTS = {
    "sensor_log": "sensor-telemetry-value",
    "sales_log": "sales-transactions-value",
    "temperature_log": "temperature-telemetry-value",
    "device_log": "devices-value",
    "users_log": "users-value",
    "title_log": "titles-value",
}


def registry(spark: SparkSession, data_dir: str) -> SchemaRegistry:
    return SchemaRegistry.from_table(read_table(spark, data_dir, REGISTRY_TABLE))


def archive(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_archive(spark, table_path(data_dir, table))


def decoded(spark: SparkSession, data_dir: str, table: str, fields: Sequence[str] | None,
            keep: Sequence[str] = ("partition", "offset", "timestamp"), *,
            reg: SchemaRegistry | None = None, reader: str | None = None,
            rename: dict[str, str] | None = None, dedupe: bool = True,
            with_schema_id: bool = False) -> DataFrame:
    """Decodable records of a topic archive, payload fields flattened.

    Only ``keep`` envelope columns and the value are read, only ``fields`` of
    the payload are built.  With ``dedupe`` whole-row copies are removed after
    decoding, on the narrow decoded rows.
    """
    reg = reg or registry(spark, data_dir)
    decoder = reg.decoder(subject=SUBJECTS[table], reader=reader, fields=fields)
    records = archive(spark, data_dir, table).select(*keep, "value")
    out = flatten(decode_frames(records, decoder, keep=list(keep), with_schema_id=with_schema_id), rename=rename)
    return distinct_records(out) if dedupe else out


def declare_stream(df: DataFrame, name: str) -> DataFrame:
    """Expose a decoded topic (batch or streaming) as a named relation for SQL queries."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
