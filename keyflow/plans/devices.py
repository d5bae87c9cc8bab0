"""The device registry over time: version history, coverage by telemetry, effect of firmware changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators.aggregates import running_totals, time_slice
from keyflow.operators.decode import REASON, decode_frames, flatten
from keyflow.operators.joins import asof_join, next_time, previous_row
from keyflow.operators.tables import latest_by_key
from keyflow.plans.common import SUBJECTS, archive, registry
from keyflow.plans.temperature import DEVICE_FIELDS, device_table, device_versions, reading_rows
from keyflow.session import scratch_path
from keyflow.sources.archive import distinct_records, key_text
from keyflow.sources.sinks import write_table


def device_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every device with the period in which it was valid.

    Of versions with the same time only the last counts, and a version that repeats the one before,
    byte for byte, changes nothing.  The current version has no end; a deleted device that
    returns leaves a gap.
    """
    decoder = registry(spark, data_dir).decoder(subject=SUBJECTS["device_log"], fields=DEVICE_FIELDS)
    records = archive(spark, data_dir, "device_log").where(F.col("key").isNotNull()).select(
        key_text().alias("key"), "partition", "offset", "timestamp", "value")
    rows = flatten(decode_frames(records, decoder, keep=["key", "partition", "offset", "timestamp", "value"], with_reason=True))
    usable = rows.where(F.col(REASON).isNull() | (F.col(REASON) == "null_value")).drop(REASON)
    counting = latest_by_key(usable, ["key", "timestamp"], ["partition", "offset"])
    followed = previous_row(counting, "key", "timestamp", ["timestamp"], ["value"])
    changes = followed.where(F.col("previous").isNull() | ~F.col("value").eqNullSafe(F.col("previous.value"))).drop("previous")
    changes = write_table(changes, scratch_path(spark, "device_changes"))
    return next_time(changes, "key", "timestamp", "valid_to").where(F.col("value").isNotNull()).select(
        "key", F.col("timestamp").alias("valid_from"), "valid_to", *DEVICE_FIELDS)


def device_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which registered devices send readings, which are silent, and which keys send without being registered."""
    registered = device_table(spark, data_dir).select("key", F.lit(True).alias("registered"))
    readings = distinct_records(reading_rows(spark, data_dir, ("temperature",)).where(F.col("key").isNotNull()))
    seen = readings.groupBy("key").agg(F.count("*").alias("readings"), F.min("timestamp").alias("first_seen"),
                                       F.max("timestamp").alias("last_seen"))
    status = (F.when(F.col("registered").isNull(), "unregistered").when(F.col("readings").isNull(), "silent")
              .otherwise("reporting"))
    return registered.join(seen, "key", "full").select(
        "key", status.alias("status"), F.coalesce("readings", F.lit(0)).alias("readings"), "first_seen", "last_seen")


def firmware_change_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings and threshold alerts of devices before and after each kind of firmware change.

    A device's versions form spans of equal firmware; a deletion ends a span without a change.  Each change
    compares the whole span before it with the whole span after it.
    """
    reg = registry(spark, data_dir)
    order = ["version_ts", "version_partition", "version_offset"]
    versions = device_versions(spark, data_dir, reg).select(
        "key", F.col("timestamp").alias("version_ts"), F.col("partition").alias("version_partition"),
        F.col("offset").alias("version_offset"), "present", "firmware", "temperature_threshold").distinct()
    versions = previous_row(versions, "key", "version_ts", order, ["present", "firmware"])
    goes_on = F.col("present") & F.coalesce(F.col("previous.present"), F.lit(False))
    same = goes_on & (F.col("firmware") == F.col("previous.firmware"))
    versions = (versions.withColumn("old_firmware", F.when(goes_on & ~same, F.col("previous.firmware")))
                .withColumn("starts", F.when(same, 0).otherwise(1)).drop("previous"))
    versions = write_table(versions, scratch_path(spark, "device_versions"))
    spanned = running_totals(versions, ["key"], order, {"span": ("sum", "starts")}, time_slice("version_ts", 86_400_000))
    versions = write_table(spanned, scratch_path(spark, "device_spans"))

    readings = distinct_records(reading_rows(spark, data_dir, ("temperature",), reg=reg))
    current = asof_join(readings, versions.select("key", *order, "span", "present", "temperature_threshold"),
                        "key", "timestamp", "version_ts", order).where("present")
    alert = F.col("temperature") > F.col("temperature_threshold")
    spans = current.groupBy("key", "span").agg(F.count("*").alias("readings"), F.count(F.when(alert, 1)).alias("alerts"))
    spans = write_table(spans, scratch_path(spark, "firmware_spans"))

    changes = versions.where("old_firmware is not null").select("key", "span", "old_firmware", F.col("firmware").alias("new_firmware"))
    before = spans.select("key", (F.col("span") + 1).alias("span"), F.col("readings").alias("readings_before"),
                          F.col("alerts").alias("alerts_before"))
    after = spans.select("key", "span", F.col("readings").alias("readings_after"), F.col("alerts").alias("alerts_after"))
    sums = ["readings_before", "alerts_before", "readings_after", "alerts_after"]
    return (changes.join(before, ["key", "span"], "left").join(after, ["key", "span"], "left")
            .groupBy("old_firmware", "new_firmware")
            .agg(F.count("*").alias("changes"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in sums]))
