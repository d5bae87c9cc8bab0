"""Audits of topic archives that jobs can rely on: completeness per partition, schemas in use."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators.aggregates import offset_slice_id, running_totals
from keyflow.plans.common import REGISTRY_TABLE, SUBJECTS, archive
from keyflow.sources.archive import read_table

TOPICS = (*SUBJECTS, "production_changes")


def topic_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic and partition: records, copies, missing offsets, empty keys and values, late records.

    A record is late when one at a lower offset of its partition has a later time.
    """
    rows = reduce(DataFrame.union, [archive(spark, data_dir, t).select(
        "topic", "partition", "offset", "timestamp", F.col("key").isNull().alias("no_key"),
        F.octet_length("value").alias("size")) for t in TOPICS])
    stored = rows.groupBy("topic", "partition").agg(F.count("*").alias("stored"))
    records = running_totals(rows, ["topic", "partition"], ["offset"], {"latest": ("max", "timestamp")}, offset_slice_id(),
                             inclusive=False, dedupe_on=["offset"], spread=True)
    audit = records.groupBy("topic", "partition").agg(
        F.count("*").alias("records"), F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.count_if("no_key").alias("null_keys"), F.count_if(F.col("size").isNull()).alias("null_values"),
        F.count_if(F.col("timestamp") < F.col("latest")).alias("late_records"),
        F.min("timestamp").alias("first_timestamp"), F.max("timestamp").alias("last_timestamp"),
        F.coalesce(F.sum("size"), F.lit(0)).alias("value_bytes"))
    return audit.join(stored, ["topic", "partition"]).select(
        "topic", "partition", "records", (F.col("stored") - F.col("records")).alias("copies"), "first_offset", "last_offset",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("records")).alias("missing_offsets"),
        "null_keys", "null_values", "late_records", "first_timestamp", "last_timestamp", "value_bytes")


def schema_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per topic and schema id, with the registered subject and version; unused versions have no topic."""
    value = F.col("value")
    framed = (F.octet_length(value) >= 5) & (F.hex(F.substring(value, 1, 1)) == "00")
    carried = F.conv(F.hex(F.substring(value, 2, 4)), 16, 10).cast("long")
    records = reduce(DataFrame.union, [archive(spark, data_dir, t).where(framed).select(
        "topic", "partition", "offset", "timestamp", carried.alias("schema_id")) for t in SUBJECTS]).distinct()
    used = records.groupBy("topic", "schema_id").agg(
        F.count("*").alias("records"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"))
    known = read_table(spark, data_dir, REGISTRY_TABLE).select(F.col("schema_id").cast("long").alias("schema_id"), "subject", "version")
    return used.join(known, "schema_id", "full").select(
        "topic", "schema_id", "subject", "version", F.coalesce("records", F.lit(0)).alias("records"), "first_seen", "last_seen")
