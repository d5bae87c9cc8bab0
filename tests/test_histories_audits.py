"""Brute-force checks of device histories, incidents, billing, archive audits and the jobs that end in a topic."""

import json
import math
import os
import tempfile
from collections import Counter, defaultdict
from itertools import groupby

import pandas as pd
import pyarrow.parquet as pq
import pytest

import brute
from keyflow.plans import devices, health, sensors, temperature
from keyflow.plans.common import archive, registry
from rowwise_avro import decode_frame


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    path = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def ms(x):
    return None if x is None or pd.isna(x) else round(x.timestamp() * 1000)


def versions_by_key(folder):
    """Usable device records per key in order: (time, partition, offset, value bytes, payload or None)."""
    schemas = {int(r.schema_id): r.schema_text for r in brute.registry(folder).itertuples() if r.subject == "devices-value"}
    found = defaultdict(list)
    for r in brute.records(folder, "device_log").itertuples():
        if r.key is None:
            continue
        payload = None if r.value is None else decode_frame(r.value, schemas)[1]
        if r.value is None or payload is not None:
            found[bytes(r.key).decode()].append((r.ts_ms, r.partition, r.offset, r.value, payload))
    return {k: sorted(v, key=lambda x: x[:3]) for k, v in found.items()}


def test_device_history(spark, folder):
    want = {}
    for key, versions in versions_by_key(folder).items():
        last = [list(g)[-1] for _, g in groupby(versions, key=lambda v: v[0])]
        changes = [v for i, v in enumerate(last) if i == 0 or v[3] != last[i - 1][3]]
        for v, after in zip(changes, changes[1:] + [None]):
            if v[3] is not None:
                want[key, v[0]] = (after and after[0], v[4]["firmware"], v[4]["temperature_threshold"])
    got = {(r.key, ms(r.valid_from)): (ms(r.valid_to), r.firmware, r.temperature_threshold)
           for r in devices.device_history(spark, folder).toPandas().itertuples()}
    assert got == want


def test_device_coverage(spark, folder):
    registered = {k for k, v in versions_by_key(folder).items() if v[-1][3] is not None}
    times = defaultdict(list)
    for r in brute.decoded(folder, "temperature_log").itertuples():
        if r.key is not None:
            times[bytes(r.key).decode()].append(r.ts_ms)
    want = {k: ("unregistered" if k not in registered else "reporting" if k in times else "silent", len(times.get(k, [])),
                min(times[k]) if k in times else None, max(times[k]) if k in times else None) for k in registered | set(times)}
    got = {r.key: (r.status, r.readings, ms(r.first_seen), ms(r.last_seen))
           for r in devices.device_coverage(spark, folder).toPandas().itertuples()}
    assert got == want


def test_firmware_change_effect(spark, folder):
    readings = defaultdict(list)
    for r in brute.decoded(folder, "temperature_log").itertuples():
        if r.key is not None:
            readings[bytes(r.key).decode()].append((r.ts_ms, r.p_temperature))
    want = defaultdict(lambda: [0] * 5)
    for key, versions in versions_by_key(folder).items():
        spans = []  # firmware (None: deleted), readings, alerts
        for i, v in enumerate(versions):
            until = versions[i + 1][0] if i + 1 < len(versions) else math.inf
            firmware = v[4] and v[4]["firmware"]
            if not spans or firmware is None or spans[-1][0] != firmware:
                spans.append([firmware, 0, 0])
            if firmware is not None:
                held = [t for at, t in readings[key] if v[0] <= at < until]
                spans[-1][1] += len(held)
                spans[-1][2] += sum(t > v[4]["temperature_threshold"] for t in held)
        for a, b in zip(spans, spans[1:]):
            if a[0] is not None and b[0] is not None:
                row = want[a[0], b[0]]
                row[:] = [x + y for x, y in zip(row, [1, *a[1:], *b[1:]])]
    got = {(r[0], r[1]): list(r[2:]) for r in devices.firmware_change_effect(spark, folder).collect()}
    assert got == dict(want)


def test_sensor_alert_episodes(spark, folder):
    want, by_sensor = {}, defaultdict(list)
    for r in brute.decoded(folder, "sensor_log").itertuples():
        by_sensor[r.p_sensor_id].append((r.p_timestamp, r.partition, r.offset, r.p_temperature, r.p_humidity))
    for sensor, rows in by_sensor.items():
        rows.sort(key=lambda r: r[:3])
        for name, hit, peak in (("HIGH_TEMPERATURE", lambda r: r[3] > 35, lambda g: max(r[3] for r in g)),
                                ("LOW_HUMIDITY", lambda r: r[4] < 30, lambda g: min(r[4] for r in g))):
            for matched, group in groupby(rows, key=hit):
                if matched:
                    g = list(group)
                    want[g[0][1], g[0][2], name] = (sensor, g[0][0], g[-1][0], len(g), pytest.approx(peak(g)))
    got = {(r.partition, r.offset, r.alert_type): (r.sensor_id, ms(r.started_at), ms(r.ended_at), r.readings, r.peak)
           for r in sensors.sensor_alert_episodes(spark, folder).toPandas().itertuples()}
    assert got == want


def test_sensor_daily_climate(spark, folder):
    rows = brute.decoded(folder, "sensor_log")
    rows["day"] = rows.p_timestamp // 86_400_000
    want = rows.groupby(["p_sensor_id", "day"]).agg(n=("offset", "size"), low=("p_temperature", "min"), mean=("p_humidity", "mean"),
                                                     high=("p_soil_fertility", "max"))
    got = sensors.sensor_daily_climate(spark, folder).toPandas()
    assert len(got) == len(want)
    for r in got.itertuples():
        w = want.loc[(r.sensor_id, (r.day - pd.Timestamp(0).date()).days)]
        assert r.readings == w.n
        assert [r.temperature_min, r.humidity_mean, r.soil_fertility_max] == pytest.approx([w.low, w["mean"], w.high], nan_ok=True)


def test_topic_health(spark, folder):
    want = {}
    for table in health.TOPICS:
        stored = pq.read_table(os.path.join(folder, f"{table}.parquet")).to_pandas()
        for (topic, part), rows in stored.groupby(["topic", "partition"]):
            once = rows.drop_duplicates("offset").sort_values("offset")
            late = (once.timestamp < once.timestamp.cummax()).sum()
            want[topic, part] = (len(once), len(rows) - len(once), once.offset.max() - once.offset.min() + 1 - len(once),
                                 once.key.isna().sum(), once.value.isna().sum(), late, once.value.dropna().map(len).sum())
    got = {(r.topic, r.partition): (r.records, r.copies, r.missing_offsets, r.null_keys, r.null_values, r.late_records, r.value_bytes)
           for r in health.topic_health(spark, folder).collect()}
    assert got == want


def test_schema_usage(spark, folder):
    want = Counter()
    for table in brute.SUBJECT_OF:
        for r in brute.records(folder, table).itertuples():
            if r.value is not None and len(r.value) >= 5 and r.value[0] == 0:
                want[r.topic, int.from_bytes(r.value[1:5], "big")] += 1
    known = set(brute.registry(folder).schema_id)
    want.update({(None, i): 0 for i in known - {i for _, i in want}})
    got = health.schema_usage(spark, folder).collect()
    assert {(r.topic, r.schema_id): r.records for r in got} == dict(want)
    assert all((r.subject is not None) == (r.schema_id in known) for r in got)
