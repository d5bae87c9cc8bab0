"""The main jobs on the small tables with nulls, repeated rows and repeated keys, against brute force."""

import math
import os

import numpy as np
import pytest

import brute
from keyflow.plans import sensors, temperature, titles

ODD = os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture(scope="module")
def odd():
    return ODD


def test_alerts(spark, odd):
    b = brute.decoded(odd, "sensor_log")
    expected = {(r.partition, r.offset, t) for r in b.itertuples()
                for t, hit in (("HIGH_TEMPERATURE", not math.isnan(r.p_temperature) and r.p_temperature > 35),
                               ("LOW_HUMIDITY", not math.isnan(r.p_humidity) and r.p_humidity < 30)) if hit}
    got = sensors.alerts(spark, odd).toPandas()
    assert len(got) == len(expected) and set(zip(got.partition, got.offset, got.alert_type)) == expected


def test_device_table(spark, odd):
    writers = {31: brute.registry(odd).set_index("schema_id").loc[31, "schema_text"]}
    recs = brute.arrival_sorted(brute.records(odd, "device_log"))
    table = {}
    for r in recs.itertuples():
        if r.key is None:
            continue
        k = bytes(r.key).decode()
        if r.value is None:
            table.pop(k, None)
            continue
        _, rec = brute.decode_frame(r.value, writers)
        if rec is not None:
            table[k] = rec["temperature_threshold"]
    got = temperature.device_table(spark, odd).toPandas()
    assert dict(zip(got.key, got.temperature_threshold)) == table


def test_snapshot_and_titles(spark, odd):
    b = brute.decoded(odd, "temperature_log")
    decodable = dict(zip(zip(b.partition, b.offset), b.p_temperature))
    last = {}
    for r in brute.arrival_sorted(brute.records(odd, "temperature_log")).itertuples():
        if r.key is None:
            continue
        if r.value is None:
            last[bytes(r.key).decode()] = None
        elif (r.partition, r.offset) in decodable:
            last[bytes(r.key).decode()] = decodable[(r.partition, r.offset)]
    snap = temperature.low_temperature_snapshot(spark, odd).toPandas()
    assert sorted(snap.key) == sorted(k for k, t in last.items() if t is not None and t < 30)
    writers = {51: brute.registry(odd).set_index("schema_id").loc[51, "schema_text"]}
    table = {}
    for r in brute.arrival_sorted(brute.records(odd, "title_log")).itertuples():
        if r.key is None or len(r.key) != 4:
            continue
        tid = int.from_bytes(bytes(r.key), "big", signed=True)
        if r.value is None:
            table.pop(tid, None)
        else:
            _, rec = brute.decode_frame(r.value, writers)
            if rec is not None:
                table[tid] = rec["TITLE"]
    got = titles.titles_table(spark, odd).toPandas()
    assert dict(zip(got.id, got.title)) == table
