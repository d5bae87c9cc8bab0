"""Brute-force versions of the jobs, in pandas over row-by-row decoded records.

Slow and simple on purpose: they read the same tables, decode each record
with :mod:`rowwise_avro` and compute results the obvious way.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pyarrow.parquet as pq

from rowwise_avro import decode_frame

SUBJECT_OF = {
    "sensor_log": "sensor-telemetry-value", "sales_log": "sales-transactions-value",
    "temperature_log": "temperature-telemetry-value", "device_log": "devices-value",
    "users_log": "users-value", "title_log": "titles-value",
}


def registry(data_dir: str) -> pd.DataFrame:
    return pq.read_table(os.path.join(data_dir, "schema_versions.parquet")).to_pandas()


def records(data_dir: str, table: str) -> pd.DataFrame:
    """Distinct (partition, offset) records, arrival columns as epoch ms."""
    df = pq.read_table(os.path.join(data_dir, f"{table}.parquet")).to_pandas()
    df = df.drop_duplicates(["partition", "offset"]).reset_index(drop=True)
    df["ts_ms"] = df["timestamp"].astype("int64") // 10**6 if df["timestamp"].dt.unit == "ns" else \
        df["timestamp"].astype("int64") // 10**3
    return df


def decoded(data_dir: str, table: str) -> pd.DataFrame:
    """Records whose value decodes, with payload fields as columns (prefixed ``p_``)."""
    reg = registry(data_dir)
    subject = SUBJECT_OF[table]
    schemas = {int(r.schema_id): r.schema_text for r in reg.itertuples() if r.subject == subject}
    df = records(data_dir, table)
    out = []
    for row in df.itertuples(index=False):
        sid, rec = decode_frame(row.value, schemas)
        if rec is None:
            continue
        d = row._asdict()
        d["schema_id"] = sid
        for k, v in rec.items():
            d["p_" + k] = v
        out.append(d)
    return pd.DataFrame(out)


def window_start_ms(ts_ms: pd.Series, size_ms: int) -> pd.Series:
    return (ts_ms // size_ms) * size_ms


def arrival_sorted(df: pd.DataFrame) -> pd.DataFrame:
    return df.sort_values(["ts_ms", "partition", "offset"], kind="mergesort").reset_index(drop=True)


def f32(x) -> np.float32:
    return np.float32(x)
