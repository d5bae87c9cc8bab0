"""Farm sensor telemetry: decoding, rule alerts, alert sinks and sensor state.

Readings arrive on ``sensor-telemetry`` as framed Avro (``sensor_id``,
``timestamp`` in epoch ms, ``temperature``, ``humidity``, ``soil_fertility`` as
32-bit floats).  A reading above 35 degrees raises ``HIGH_TEMPERATURE``, one
with humidity below 30 ``LOW_HUMIDITY``; NaN raises nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyflow.functions.rules import HIGH_TEMPERATURE, LOW_HUMIDITY, rule_alerts, sensor_rules
from keyflow.operators.aggregates import running_totals, time_slice, tumbling
from keyflow.operators.decode import DECODED, QUARANTINED, decode_frames, flatten, record_status
from keyflow.operators.tables import latest_by_key
from keyflow.plans.common import SUBJECTS, archive, decoded, registry
from keyflow.session import scratch_path
from keyflow.sources.archive import distinct_records, header_count, key_text, normalize_headers, offset_slice
from keyflow.sources.documents import count_documents, document_id, read_documents, write_documents
from keyflow.sources.sinks import write_table
from keyflow.sources.topics import assign_offsets, key_partition, read_written_archive, to_envelope, write_archive

READING_FIELDS = ("sensor_id", "timestamp", "temperature", "humidity", "soil_fertility")
ALERT_COLUMNS = ["partition", "offset", "sensor_id", "alert_type", "timestamp", "details"]
ALERT_TOPIC = "sensor-alerts"

DOCUMENT_SCHEMA = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("sensor_id", T.StringType()),
    T.StructField("alert_type", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("details", T.StringType()),
    T.StructField("source_partition", T.IntegerType()),
    T.StructField("source_offset", T.LongType()),
])


def readings(spark: SparkSession, data_dir: str, fields=("sensor_id", "timestamp", "temperature", "humidity"),
             dedupe: bool = True) -> DataFrame:
    """Decodable readings with their log position; ``timestamp`` is the payload time."""
    return decoded(spark, data_dir, "sensor_log", fields, keep=("partition", "offset"), dedupe=dedupe)


def sensor_readings_decode(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Typed readings with log position; undecodable records go to a quarantine with a reason.

    Decoding runs once: every record is written with its reason, partitioned
    by whether it was quarantined, and both sides are read back from there.
    """
    reg = registry(spark, data_dir)
    decoder = reg.decoder(subject=SUBJECTS["sensor_log"], fields=READING_FIELDS)
    records = archive(spark, data_dir, "sensor_log").select(
        key_text().alias("key"), "partition", "offset", F.col("timestamp").alias("event_ts"),
        header_count().alias("header_count"), "value")
    rows = decode_frames(records, decoder, keep=["key", "partition", "offset", "event_ts", "header_count"],
                         with_reason=True)
    rows = flatten(distinct_records(rows)).withColumn("status", record_status())
    path = output or scratch_path(spark, "sensor_readings")
    stored = write_table(rows, path, partition_by=["status"])
    return stored.where(F.col("status") == DECODED).select(
        "key", "partition", "offset", "event_ts", *READING_FIELDS, "header_count")


def sensor_quarantine(stored: DataFrame) -> DataFrame:
    """Rejected records of a stored decode: partition, offset, reason."""
    return stored.where(F.col("status") == QUARANTINED).select("partition", "offset", "reason")


def alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (reading, matched rule), copies of records removed."""
    found = rule_alerts(readings(spark, data_dir, dedupe=False), sensor_rules())
    # copies decode and match alike, so deduplicate only the (few) alert rows
    return distinct_records(found, ["partition", "offset", "alert_type"]).select(*ALERT_COLUMNS)


def alert_documents_frame(alert_rows: DataFrame) -> DataFrame:
    """Alerts shaped as documents with a stable ``_id`` per (partition, offset, alert type)."""
    return alert_rows.select(
        document_id("partition", "offset", "alert_type").alias("_id"), "sensor_id", "alert_type", "timestamp",
        "details", F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"))


def load_alert_documents(spark: SparkSession, data_dir: str, collection: str) -> DataFrame:
    write_documents(alert_documents_frame(alerts(spark, data_dir)), collection)
    return read_documents(spark, collection, DOCUMENT_SCHEMA)


def sensor_alerts(spark: SparkSession, data_dir: str, collection: str | None = None) -> DataFrame:
    """Rule alerts loaded into a document collection; the loaded alerts are returned."""
    docs = load_alert_documents(spark, data_dir, collection or scratch_path(spark, "sensor_alerts"))
    return docs.select(F.col("source_partition").alias("partition"), F.col("source_offset").alias("offset"),
                       "sensor_id", "alert_type", "timestamp", "details")


def alert_documents(spark: SparkSession, data_dir: str, collection: str | None = None) -> DataFrame:
    """The alert documents as stored: one per alert, replaced on reload."""
    return load_alert_documents(spark, data_dir, collection or scratch_path(spark, "alert_documents"))


def alert_document_count(spark: SparkSession, data_dir: str, collection: str | None = None) -> DataFrame:
    """Documents per alert type, counted from the collection after loading."""
    docs = load_alert_documents(spark, data_dir, collection or scratch_path(spark, "alert_documents"))
    return count_documents(docs, by="alert_type")


def alerts_to_topic(spark: SparkSession, data_dir: str, output: str | None = None, partitions: int = 3) -> DataFrame:
    """Alerts as keyed JSON records in an alert topic archive, read back as text."""
    found = alerts(spark, data_dir)
    value = F.to_json(F.struct("sensor_id", "alert_type", F.unix_millis("timestamp").alias("timestamp"), "details"))
    placed = found.withColumn("out_partition", key_partition("sensor_id", partitions))
    numbered = assign_offsets(placed, "out_partition", ["timestamp", "partition", "offset", "alert_type"],
                              "timestamp")
    env = to_envelope(numbered, ALERT_TOPIC, F.col("sensor_id"), value, F.col("out_partition"),
                      F.col("out_offset"), F.col("timestamp"))
    path = output or scratch_path(spark, "sensor_alerts_topic")
    write_archive(env, path)
    back = read_written_archive(spark, path)
    return back.select("topic", key_text("key").alias("key"), key_text("value").alias("value"))


def sensor_alerts_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts per sensor, alert type and 1-hour window of the reading time."""
    counted = tumbling(alerts(spark, data_dir), ["sensor_id", "alert_type"], "timestamp", "1 hour",
                       [F.count(F.lit(1)).alias("alerts")])
    return counted.select("sensor_id", "alert_type", "window_start", "alerts")


def sensor_alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unbroken runs of hot or dry readings per sensor, in order of reading time, with duration and peak.

    A run is known by the number of readings before it that did not match its rule.  That count is carried
    from slice to slice, so a busy sensor is spread over tasks.
    """
    order = ["timestamp", "partition", "offset"]
    rules = [(name, F.coalesce(match, F.lit(False))) for name, match, _ in sensor_rules()]
    counted = running_totals(readings(spark, data_dir, dedupe=False), ["sensor_id"], order,
                             {f"breaks_{name}": ("sum", F.when(match, 0).otherwise(1)) for name, match in rules},
                             time_slice("timestamp", 3_600_000), dedupe_on=["partition", "offset"])
    measured = {HIGH_TEMPERATURE[0]: F.col("temperature"), LOW_HUMIDITY[0]: -F.col("humidity")}
    found = counted.select("sensor_id", *order, F.explode(F.array(*[
        F.when(match, F.struct(F.lit(name).alias("alert_type"), F.col(f"breaks_{name}").alias("run"), measured[name].alias("peak")))
        for name, match in rules])).alias("hit")).where("hit is not null")
    runs = found.groupBy("sensor_id", "hit.alert_type", "hit.run").agg(
        F.min(F.struct(*order)).alias("first"), F.max("timestamp").alias("ended_at"), F.count("*").alias("readings"),
        F.max("hit.peak").alias("peak"))
    peak = F.when(F.col("alert_type") == LOW_HUMIDITY[0], -F.col("peak")).otherwise(F.col("peak"))
    return runs.select("first.partition", "first.offset", "alert_type", "sensor_id", F.col("first.timestamp").alias("started_at"),
                       "ended_at", "readings", peak.cast("float").alias("peak"))


def sensor_daily_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per sensor and UTC day, with lowest, mean and highest values; NaN is left out."""
    rows = readings(spark, data_dir, READING_FIELDS)
    day = F.date_from_unix_date(F.floor(F.unix_seconds("timestamp") / 86_400).cast("int"))
    values = {c: F.when(~F.isnan(c), F.col(c)) for c in READING_FIELDS[2:]}
    return rows.groupBy("sensor_id", day.alias("day")).agg(F.count("*").alias("readings"), *[
        f(v).alias(f"{c}_{name}") for c, v in values.items() for name, f in (("min", F.min), ("mean", F.avg), ("max", F.max))])


def sensor_latest_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest reading of every sensor in arrival order (record timestamp, partition, offset)."""
    reg = registry(spark, data_dir)
    decoder = reg.decoder(subject=SUBJECTS["sensor_log"], fields=READING_FIELDS)
    records = archive(spark, data_dir, "sensor_log").select(
        "partition", "offset", F.col("timestamp").alias("record_ts"), "value")
    rows = flatten(decode_frames(records, decoder, keep=["partition", "offset", "record_ts"]))
    latest = latest_by_key(rows, ["sensor_id"], ["record_ts", "partition", "offset"],
                           ["timestamp", "temperature", "humidity", "soil_fertility", "partition", "offset"])
    return latest.select("sensor_id", "timestamp", "temperature", "humidity", "soil_fertility",
                         "partition", "offset")


def sink_partitioned(spark: SparkSession, data_dir: str, partitions: int = 8, output: str | None = None) -> DataFrame:
    """Readings written to an ``partitions``-partition log, placed by key and in arrival order.

    Every record of a key lands in one output partition, whose offsets count
    0, 1, 2 ... following (timestamp, source partition, source offset).
    Records without a key have no order to keep and are left out of the keyed
    log.
    """
    reg = registry(spark, data_dir)
    decoder = reg.decoder(subject=SUBJECTS["sensor_log"], fields=READING_FIELDS)
    records = archive(spark, data_dir, "sensor_log").where(F.col("key").isNotNull()).select(
        "key", "partition", "offset", "timestamp", "value")
    rows = flatten(decode_frames(records, decoder, keep=["key", "partition", "offset", "timestamp"]),
                   rename={"timestamp": "reading_ts"})
    rows = distinct_records(rows).withColumn("out_partition", key_partition(key_text("key"), partitions))
    numbered = assign_offsets(rows, "out_partition", ["timestamp", "partition", "offset"], "timestamp")
    value = F.to_json(F.struct(*[F.col(c if c != "timestamp" else "reading_ts").alias(c) for c in READING_FIELDS]))
    env = to_envelope(numbered, "sensor-telemetry-by-key", F.col("key"), value, F.col("out_partition"),
                      F.col("out_offset"), F.col("timestamp"),
                      F.array(F.struct(F.lit("source").alias("key"),
                                       F.encode(F.concat_ws(":", "partition", "offset"), "UTF-8").alias("value"))))
    path = output or scratch_path(spark, "sensor_by_key")
    write_archive(env, path)
    back = read_written_archive(spark, path)
    source = F.split(F.col("headers")[0]["value"].cast("string"), ":")
    return back.select(key_text("key").alias("key"), source[0].cast("int").alias("partition"),
                       source[1].cast("long").alias("offset"), F.col("partition").alias("out_partition"),
                       F.col("offset").alias("out_offset"))


def topic_archive_scan(spark: SparkSession, data_dir: str, table: str = "sensor_log") -> DataFrame:
    """Every record with metadata and headers, as a consumer from the earliest offset sees it."""
    recs = distinct_records(archive(spark, data_dir, table))
    return recs.select("key", "value", "topic", "partition", "offset", "timestamp",
                       normalize_headers().alias("headers"))


def scan_from_offset(spark: SparkSession, data_dir: str, start: int = 100, end: int = 5000,
                     table: str = "sensor_log") -> DataFrame:
    """Records with ``start <= offset < end`` in every partition; nothing decoded."""
    sliced = offset_slice(archive(spark, data_dir, table).select("partition", "offset", "key", "timestamp", "value"),
                          start, end)
    return distinct_records(sliced).select("partition", "offset", key_text().alias("key"), "timestamp", "value")


def generate_sensor_table(spark: SparkSession, data_dir: str, rows: int = 1_000_000, seed: int = 5) -> DataFrame:
    """A sensor telemetry table of ``rows`` rows from field rules, typed by the registered reading schema."""
    import datetime as dt

    from keyflow.sources.generate import Iteration, Range, Regex, generate_table

    schema = registry(spark, data_dir).decoder(subject=SUBJECTS["sensor_log"]).reader.spark_schema()
    rules = {
        "sensor_id": Regex("sensor_0[0-1][0-9]"),
        "timestamp": Iteration(dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc), dt.timedelta(seconds=30)),
        "temperature": Range(-2, 40, "float"),
        "humidity": Range(0, 80, "float"),
        "soil_fertility": Range(30, 90, "float"),
    }
    table = generate_table(spark, rows, rules, seed)
    return table.select("row", *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


# The same results in DuckDB SQL (tables as views under their names) for the raw scans.
TOPIC_ARCHIVE_SCAN_SQL = """
SELECT DISTINCT ON (partition, "offset")
       key, value, topic, partition, "offset", timestamp,
       coalesce(headers, []::STRUCT(key VARCHAR, value BLOB)[]) AS headers
FROM sensor_log
"""

SCAN_FROM_OFFSET_SQL = """
SELECT DISTINCT ON (partition, "offset")
       partition, "offset", decode(key) AS key, timestamp, value
FROM sensor_log
WHERE "offset" >= 100 AND "offset" < 5000
"""
