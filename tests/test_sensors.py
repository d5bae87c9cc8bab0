"""Sensor jobs: rule boundaries, alerts against brute force, sinks and their laws."""

import math
import os
import tempfile

import numpy as np
from pyspark.sql import functions as F

import brute
from keyflow.functions.rules import rule_alerts, sensor_rules
from keyflow.plans import sensors
from keyflow.sources.documents import read_documents


def _expected_alerts(sf001):
    b = brute.decoded(sf001, "sensor_log")
    out = set()
    for r in b.itertuples():
        if not math.isnan(r.p_temperature) and r.p_temperature > 35:
            out.add((r.partition, r.offset, "HIGH_TEMPERATURE"))
        if not math.isnan(r.p_humidity) and r.p_humidity < 30:
            out.add((r.partition, r.offset, "LOW_HUMIDITY"))
    return b, out


def test_rule_boundaries(spark):
    rows = [(1, 35.0, 30.0), (2, 36.0, 30.0), (3, 35.0, 29.0), (4, 36.0, 29.0), (5, float("nan"), float("nan")),
            (6, None, None)]
    df = spark.createDataFrame(rows, "n int, temperature float, humidity float")
    got = sorted((r.n, r.alert_type) for r in rule_alerts(df, sensor_rules()).collect())
    assert got == [(2, "HIGH_TEMPERATURE"), (3, "LOW_HUMIDITY"), (4, "HIGH_TEMPERATURE"), (4, "LOW_HUMIDITY")]
    details = {r.alert_type: r.details for r in rule_alerts(df, sensor_rules()).collect()}
    assert details["HIGH_TEMPERATURE"] == "Temperature exceeded 35ºC"
    assert details["LOW_HUMIDITY"] == "Humidity dropped below 30%"


def test_alerts_match_brute_force(spark, sf001):
    _, expected = _expected_alerts(sf001)
    got = sensors.sensor_alerts(spark, sf001).toPandas()
    assert set(zip(got.partition, got.offset, got.alert_type)) == expected
    assert len(got) == len(expected)


def test_documents_are_replaced_on_reload(spark, sf001):
    collection = tempfile.mkdtemp(prefix="docs-")
    first = sensors.alert_document_count(spark, sf001, collection).toPandas().set_index("alert_type")
    second = sensors.alert_document_count(spark, sf001, collection).toPandas().set_index("alert_type")
    assert dict(first.documents) == dict(second.documents)
    docs = read_documents(spark, collection, sensors.DOCUMENT_SCHEMA)
    assert dict(docs.dtypes)["timestamp"] == "timestamp"
    assert docs.select("_id").distinct().count() == docs.count() == int(first.documents.sum())
    assert len(os.listdir(collection)) >= 2  # two loads stored, one document per id visible


def test_readings_decode_with_quarantine(spark, sf001):
    b = brute.decoded(sf001, "sensor_log")
    out = tempfile.mkdtemp(prefix="readings-")
    got = sensors.sensor_readings_decode(spark, sf001, os.path.join(out, "t")).toPandas()
    assert len(got) == len(b)
    stored = spark.read.parquet(os.path.join(out, "t"))
    quarantined = sensors.sensor_quarantine(stored).toPandas()
    total = brute.records(sf001, "sensor_log")
    assert len(quarantined) + len(got) == len(total)
    assert set(quarantined.reason) <= {"null_value", "bad_frame", "unknown_schema", "wrong_subject", "bad_body"}
    nan_rows = got.temperature.isna().sum()
    assert nan_rows == sum(1 for x in b.p_temperature if math.isnan(x))


def test_sink_partitioned_laws(spark, sf001):
    got = sensors.sink_partitioned(spark, sf001, partitions=8).toPandas()
    b = brute.decoded(sf001, "sensor_log")
    assert len(got) == int(b.key.notna().sum())
    assert got.out_partition.between(0, 7).all()
    assert (got.groupby("key").out_partition.nunique() == 1).all()
    arrival = b.set_index(["partition", "offset"]).ts_ms
    for _, part in got.groupby("out_partition"):
        part = part.sort_values("out_offset")
        assert (part.out_offset.values == np.arange(len(part))).all()
        order = [(arrival[(p, o)], p, o) for p, o in zip(part.partition, part.offset)]
        assert order == sorted(order)


def test_alerts_topic_records(spark, sf001):
    got = sensors.alerts_to_topic(spark, sf001).toPandas()
    _, expected = _expected_alerts(sf001)
    assert len(got) == len(expected) and set(got.topic) == {"sensor-alerts"}
    sample = got.value.iloc[0]
    assert sample.startswith('{"sensor_id":"') and '"timestamp":' in sample and " " not in sample.split('"details"')[0]


def test_latest_reading_per_sensor(spark, sf001):
    b = brute.arrival_sorted(brute.decoded(sf001, "sensor_log"))
    last = b.groupby("p_sensor_id").tail(1).set_index("p_sensor_id")
    got = sensors.sensor_latest_reading(spark, sf001).toPandas().set_index("sensor_id")
    assert len(got) == len(last)
    assert (got.loc[last.index, "offset"].values == last.offset.values).all()


def test_offset_slice_and_archive_scan(spark, sf001):
    recs = brute.records(sf001, "sensor_log")
    got = sensors.scan_from_offset(spark, sf001, 100, 5000).toPandas()
    assert len(got) == ((recs.offset >= 100) & (recs.offset < 5000)).sum()
    scan = sensors.topic_archive_scan(spark, sf001)
    assert scan.count() == len(recs)
    assert scan.where(F.col("headers").isNull()).count() == 0


def test_generated_table_is_reproducible(spark, sf001):
    a = sensors.generate_sensor_table(spark, sf001, rows=2000, seed=5)
    b = sensors.generate_sensor_table(spark, sf001, rows=2000, seed=5).repartition(7)
    c = sensors.generate_sensor_table(spark, sf001, rows=2000, seed=6)
    assert a.exceptAll(b).count() == 0
    pa_, pc = a.orderBy("row").toPandas(), c.orderBy("row").toPandas()
    assert (pa_.timestamp == pc.timestamp).all() and not (pa_.temperature == pc.temperature).all()
    assert pa_.sensor_id.str.fullmatch(r"sensor_0[0-1][0-9]").all()
    assert pa_.temperature.between(-2, 40).all() and pa_.humidity.between(0, 80).all()
    assert pa_.soil_fertility.between(30, 90).all()
    steps = (pa_.timestamp.diff().dropna().dt.total_seconds() == 30).all()
    assert steps and str(pa_.timestamp.iloc[0]).startswith("2026-03-02 00:00:00")
