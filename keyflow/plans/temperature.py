"""Device temperature telemetry: mixed schema versions, filters, tables, maxima and device joins.

Readings arrive on ``temperature-telemetry`` framed with one of three
registered versions: v1 ``(id, temperature)``, v2 adds nullable ``humidity``,
v3 adds nullable ``read_at`` (local milliseconds, no zone).  Devices arrive on
the compacted ``devices`` topic, where a null value deletes a device.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.avro import REASONS
from keyflow.functions.rules import severity
from keyflow.operators.aggregates import seeded_max, tumbling
from keyflow.operators.decode import (DECODED, REASON, audit_frames, decode_frames, encode_frames, flatten,
                                      record_status)
from keyflow.operators.joins import asof_join, join_table
from keyflow.operators.tables import compact_log, current_table, latest_by_key
from keyflow.plans.common import SUBJECTS, archive, registry
from keyflow.session import scratch_path
from keyflow.sources.archive import distinct_records, key_text
from keyflow.sources.sinks import write_table
from keyflow.sources.topics import forward_to_archive, key_partition, read_written_archive, write_archive

TOPIC = "temperature_log"
DEVICE_FIELDS = ("id", "serial", "firmware", "model", "temperature_threshold", "latitude", "longitude")


def reading_rows(spark: SparkSession, data_dir: str, fields=("id", "temperature"), *, reader_id: int | None = None,
                 keep=("partition", "offset", "key", "timestamp"), with_reason: bool = False,
                 with_schema_id: bool = False, extra=(), reg=None) -> DataFrame:
    """Temperature records decoded under all registered versions (not deduplicated).

    ``key`` is the record key as text.  ``reader_id`` selects a registered
    version as reader schema; by default every field any version has.
    """
    reg = reg or registry(spark, data_dir)
    reader = reg.require(reader_id).text if reader_id else None
    decoder = reg.decoder(subject=SUBJECTS[TOPIC], reader=reader, fields=fields)
    env = archive(spark, data_dir, TOPIC)
    cols = [key_text().alias("key") if c == "key" else F.col(c) for c in keep] + [F.col(c) for c in extra]
    records = env.select(*cols, "value")
    return flatten(decode_frames(records, decoder, keep=list(keep) + list(extra), with_reason=with_reason,
                                 with_schema_id=with_schema_id))


def temperature_decode_versions(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Every decodable reading with its writer schema id and version; rejects are quarantined."""
    reg = registry(spark, data_dir)
    rows = distinct_records(reading_rows(spark, data_dir, ("id", "temperature", "humidity", "read_at"),
                                         with_reason=True, with_schema_id=True, reg=reg))
    versions = F.create_map(*[x for i in reg.ids(SUBJECTS[TOPIC]) for x in (F.lit(i), F.lit(reg.version(i)))])
    path = quarantine or scratch_path(spark, "temperature_decode")
    stored = write_table(rows.withColumn("status", record_status()), path, partition_by=["status"])
    return stored.where(F.col("status") == DECODED).select(
        "partition", "offset", "key", "timestamp", "schema_id", versions[F.col("schema_id")].alias("version"),
        "id", "temperature", "humidity", "read_at")


def evolve_backward(spark: SparkSession, data_dir: str, reader_id: int = 23) -> DataFrame:
    """Read all versions under the newest schema; fields a writer lacks take the reader's defaults."""
    rows = reading_rows(spark, data_dir, ("id", "temperature", "humidity", "read_at"), reader_id=reader_id,
                        keep=("partition", "offset"))
    return distinct_records(rows)


def evolve_forward(spark: SparkSession, data_dir: str, reader_id: int = 21) -> DataFrame:
    """Read all versions under the oldest schema; fields it does not know are skipped."""
    rows = reading_rows(spark, data_dir, ("id", "temperature"), reader_id=reader_id, keep=("partition", "offset"))
    return distinct_records(rows)


def contract_audit(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Records per reason a contract rejects them (or ``valid``), stored by reason.

    One pass: the records are written unchanged, one folder per reason, while an observation counts
    them.  Jobs go on from the ``valid`` folder; the others are the quarantine.
    """
    reg = registry(spark, data_dir)
    records = distinct_records(archive(spark, data_dir, TOPIC).select("partition", "offset", "value"))
    audited = audit_frames(records, reg, SUBJECTS[TOPIC])
    reasons = ("valid",) + REASONS
    counts = Observation("contract_audit")
    observed = audited.observe(counts, *[F.sum((F.col(REASON) == r).cast("long")).alias(r) for r in reasons])
    path = quarantine or scratch_path(spark, "temperature_quarantine")
    observed.write.partitionBy(REASON).parquet(path)
    found = [(r, int(counts.get[r] or 0)) for r in reasons]
    return spark.createDataFrame([(r, n) for r, n in found if n > 0], "reason string, records long")


def avro_encode(spark: SparkSession, data_dir: str, target_id: int = 22) -> DataFrame:
    """Readings re-encoded as framed Avro of registered schema ``target_id``."""
    reg = registry(spark, data_dir)
    target = reg.require(target_id)  # fails before any data is read
    rows = distinct_records(reading_rows(spark, data_dir, ("id", "temperature", "humidity"),
                                         keep=("partition", "offset", "key"), reg=reg))
    encoded = encode_frames(rows, reg, target.schema_id)
    return encoded.select("partition", "offset", "key", "value")


def json_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings as string-keyed JSON records ``{"id":..,"temperature":..}``."""
    rows = distinct_records(reading_rows(spark, data_dir, keep=("partition", "offset")))
    return rows.select("partition", "offset", F.col("id").cast("string").alias("key"),
                       F.to_json(F.struct("id", "temperature")).alias("value"))


def rekey_by_payload_id(spark: SparkSession, data_dir: str, partitions: int | None = None) -> DataFrame:
    """Readings re-keyed by the payload's device id and redistributed by the new key."""
    rows = distinct_records(reading_rows(spark, data_dir, keep=("partition", "offset", "key")))
    rekeyed = rows.select("partition", "offset", F.col("key").alias("old_key"),
                          F.col("id").cast("string").alias("key"), "id", "temperature")
    return rekeyed.repartition(partitions, "key") if partitions else rekeyed.repartition("key")


def high_temperature_rows(spark: SparkSession, data_dir: str, threshold: int = 30) -> DataFrame:
    rows = reading_rows(spark, data_dir, ("temperature",), keep=("partition", "offset", "key", "timestamp"),
                        extra=("value",))
    return distinct_records(rows.where(F.col("temperature") >= threshold))


def high_temperature(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Readings of 30 degrees or more, forwarded to an output topic archive with key and value unchanged."""
    return forward_high_temperature(high_temperature_rows(spark, data_dir), output or scratch_path(spark, "high_temperature"))


def forward_high_temperature(kept: DataFrame, path: str) -> DataFrame:
    """Write filtered readings as records of their own topic archive."""
    back = forward_to_archive(kept, path, "high-temperature", F.encode(F.col("key"), "UTF-8"), F.col("value"),
                              "partition", "timestamp", ["timestamp", "partition", "offset"],
                              carry=["offset", "temperature"])
    return back.select(F.col("out_partition").alias("partition"), "offset", key_text("out_key").alias("key"),
                       F.col("out_value").alias("value"), F.col("out_timestamp").alias("timestamp"), "temperature")


def observe_flow(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Records in and out of each step of the high-temperature job, measured in the same run.

    The counts are Spark observations on the job's own plan; the filtered
    output is written exactly as the unmeasured job writes it.
    """
    reg = registry(spark, data_dir)
    decoder = reg.decoder(subject=SUBJECTS[TOPIC], fields=["temperature"])
    read_obs, dec_obs, out_obs = Observation("read"), Observation("decode"), Observation("filter")
    records = distinct_records(archive(spark, data_dir, TOPIC).select(
        "partition", "offset", key_text().alias("key"), "timestamp", "value"))
    records = records.observe(read_obs, F.count(F.lit(1)).alias("n"))
    dec = flatten(decode_frames(records, decoder, keep=["partition", "offset", "key", "timestamp", "value"]))
    dec = dec.observe(dec_obs, F.count(F.lit(1)).alias("n"))
    kept = dec.where(F.col("temperature") >= 30).observe(out_obs, F.count(F.lit(1)).alias("n"))
    path = output or scratch_path(spark, "observed_high_temperature")
    forward_high_temperature(write_table(kept, scratch_path(spark, "observed_rows")), path)
    n_read, n_dec, n_out = (o.get["n"] for o in (read_obs, dec_obs, out_obs))
    return spark.createDataFrame([("read", n_read, n_read), ("decode", n_read, n_dec), ("filter", n_dec, n_out)],
                                 "step string, rows_in long, rows_out long")


def low_temperature(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Changelog of the below-30 table (updates below 30 kept, deletions removed), written as a topic archive."""
    rows = reading_rows(spark, data_dir, keep=("partition", "offset", "key", "timestamp"), extra=("value",))
    kept = distinct_records(rows.where(F.col("key").isNotNull() & (F.col("temperature") < 30)))
    path = output or scratch_path(spark, "low_temperature")
    back = forward_to_archive(kept, path, "low-temperature", F.encode(F.col("key"), "UTF-8"), F.col("value"),
                              "partition", "timestamp", ["timestamp", "partition", "offset"],
                              carry=["offset", "id", "temperature"])
    return back.select(F.col("out_partition").alias("partition"), "offset", key_text("out_key").alias("key"),
                       "id", "temperature", F.col("out_timestamp").alias("timestamp"))


def readings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current reading per key text: null keys ignored, tombstones delete, undecodable values skipped."""
    rows = reading_rows(spark, data_dir, keep=("partition", "offset", "key", "timestamp"), with_reason=True)
    usable = rows.where(F.col(REASON).isNull() | (F.col(REASON) == "null_value"))
    return current_table(usable, ["key"], F.col(REASON).isNull(),
                         values=["id", "temperature", "timestamp", "partition", "offset"])


def low_temperature_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys whose latest reading is below 30 (filtering before taking the latest would be wrong)."""
    return readings_table(spark, data_dir).where(F.col("temperature") < 30).select("key", "id", "temperature",
                                                                                  "timestamp")


def low_temperature_last_below(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key, its most recent reading below 30, whatever came after."""
    rows = reading_rows(spark, data_dir, keep=("partition", "offset", "key", "timestamp"))
    below = rows.where(F.col("key").isNotNull() & (F.col("temperature") < 30))
    return latest_by_key(below, ["key"], values=["id", "temperature", "timestamp", "partition", "offset"]).select(
        "key", "id", "temperature", "timestamp", "partition", "offset")


def max_temperature_windows(spark: SparkSession, data_dir: str, window: str = "1 minute") -> DataFrame:
    """Per key and window, the maximum temperature seeded with 0."""
    rows = reading_rows(spark, data_dir, ("temperature",), keep=("key", "timestamp")).where(F.col("key").isNotNull())
    out = tumbling(rows, ["key"], "timestamp", window, [seeded_max("temperature", 0).alias("max_temperature")])
    return out.select("key", "window_start", "window_end", "max_temperature")


def max_temperature(spark: SparkSession, data_dir: str, output: str | None = None, partitions: int = 3) -> DataFrame:
    """Per key and minute, the seeded maximum as text, written as (key, value) records without window bounds."""
    windows = max_temperature_windows(spark, data_dir).withColumn(
        "out_partition", key_partition("key", partitions, spread=("key", "window_start")))
    path = output or scratch_path(spark, "max_temperature")
    back = forward_to_archive(windows, path, "max-temperature", F.encode(F.col("key"), "UTF-8"),
                              F.encode(F.col("max_temperature").cast("string"), "UTF-8"), "out_partition",
                              "window_start", ["window_start", "key"])
    return back.select(key_text("out_key").alias("key"), key_text("out_value").alias("value"))


def max_temperature_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unwindowed maximum temperature per key, seeded with 0."""
    rows = reading_rows(spark, data_dir, ("temperature",), keep=("key",)).where(F.col("key").isNotNull())
    return rows.groupBy("key").agg(seeded_max("temperature", 0).cast("int").alias("max_temperature"))


# -- devices -----------------------------------------------------------------

def device_versions(spark: SparkSession, data_dir: str, reg=None) -> DataFrame:
    """Device log records usable as table updates: keyed, decodable or tombstone (``present`` false)."""
    reg = reg or registry(spark, data_dir)
    decoder = reg.decoder(subject=SUBJECTS["device_log"], fields=DEVICE_FIELDS)
    records = archive(spark, data_dir, "device_log").where(F.col("key").isNotNull()).select(
        key_text().alias("key"), "partition", "offset", "timestamp", "value")
    rows = flatten(decode_frames(records, decoder, keep=["key", "partition", "offset", "timestamp"],
                                 with_reason=True))
    usable = rows.where(F.col(REASON).isNull() | (F.col(REASON) == "null_value"))
    return usable.withColumn("present", F.col(REASON).isNull()).drop(REASON)


def device_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current device per key: last version by (timestamp, partition, offset); deleted keys absent."""
    table = current_table(device_versions(spark, data_dir), ["key"], "present",
                          values=list(DEVICE_FIELDS) + ["timestamp"])
    return table.select("key", *DEVICE_FIELDS, F.col("timestamp").alias("updated_at"))


def stored_device_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The device table written once, so joins read (and measure) it without recomputing."""
    return write_table(device_table(spark, data_dir), scratch_path(spark, "device_table"))


def threshold_alerts(joined: DataFrame) -> DataFrame:
    """Grade readings against their device threshold; only exceeding readings stay."""
    excess = (F.col("temperature") - F.col("temperature_threshold")).cast("int")
    return (joined.withColumn("excess", excess).withColumn("alert_level", severity(F.col("excess")))
            .where(F.col("alert_level").isNotNull())
            .withColumn("alert_timestamp", F.localtimestamp()))


ALERT_COLUMNS = ["partition", "offset", "id", "temperature", "temperature_threshold", "excess", "alert_level",
                 "alert_timestamp"]


def critical_temperature(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Readings above their device's threshold, joined to the current device table, written out."""
    devices = stored_device_table(spark, data_dir).select("key", "temperature_threshold")
    rows = reading_rows(spark, data_dir, keep=("partition", "offset", "key", "timestamp")).where(
        F.col("key").isNotNull())
    joined = join_table(distinct_records(rows), devices, ["key"])
    alerts = threshold_alerts(joined).select(*ALERT_COLUMNS, "key", "timestamp")
    path = output or scratch_path(spark, "critical_temperature")
    value = F.to_json(F.struct(*ALERT_COLUMNS[2:]))
    back = forward_to_archive(alerts, path, "critical-temperature", F.encode(F.col("key"), "UTF-8"), value,
                              "partition", "timestamp", ["timestamp", "partition", "offset"], carry=ALERT_COLUMNS[1:])
    return back.select(F.col("out_partition").alias("partition"), *ALERT_COLUMNS[1:])


def critical_temperature_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Threshold alerts where each reading sees the device version current at its own time."""
    reg = registry(spark, data_dir)
    versions = device_versions(spark, data_dir, reg).select(
        "key", F.col("timestamp").alias("version_ts"), F.col("partition").alias("version_partition"),
        F.col("offset").alias("version_offset"), "present", "temperature_threshold")
    rows = distinct_records(reading_rows(spark, data_dir, keep=("partition", "offset", "key", "timestamp"), reg=reg)
                            .where(F.col("key").isNotNull()))
    joined = asof_join(rows, versions, "key", "timestamp", "version_ts",
                       ["version_ts", "version_partition", "version_offset"])
    return threshold_alerts(joined.where(F.col("present"))).select(*ALERT_COLUMNS)


def readings_with_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading with its device's model, firmware and threshold (null when unknown)."""
    devices = stored_device_table(spark, data_dir).select("key", "model", "firmware", "temperature_threshold")
    rows = distinct_records(reading_rows(spark, data_dir, keep=("partition", "offset", "key")))
    return join_table(rows, devices, ["key"], "left").select(
        "partition", "offset", "key", "id", "temperature", "model", "firmware", "temperature_threshold")


def critical_alerts_per_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Threshold alerts per device model, alert level and hour of the reading's record time."""
    devices = stored_device_table(spark, data_dir).select("key", "model", "temperature_threshold")
    rows = reading_rows(spark, data_dir, keep=("partition", "offset", "key", "timestamp")).where(
        F.col("key").isNotNull())
    alerts = threshold_alerts(join_table(distinct_records(rows), devices, ["key"]))
    counted = tumbling(alerts, ["model", "alert_level"], "timestamp", "1 hour", [F.count(F.lit(1)).alias("alerts")])
    return counted.select("model", "alert_level", "window_start", "alerts")


def device_log_compact(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The device log as compaction leaves it: last record per (partition, key), tombstones kept."""
    compacted = compact_log(archive(spark, data_dir, "device_log"))
    path = output or scratch_path(spark, "device_log_compacted")
    write_archive(compacted, path)
    return read_written_archive(spark, path)


# The same result in DuckDB SQL (tables as views under their names): highest offset per (partition, key).
DEVICE_LOG_COMPACT_SQL = """
SELECT key, value, topic, partition, "offset", timestamp, headers
FROM (SELECT *, row_number() OVER (PARTITION BY partition, key ORDER BY "offset" DESC) AS rn
      FROM device_log WHERE key IS NOT NULL)
WHERE rn = 1
"""
