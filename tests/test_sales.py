"""Sales jobs against brute force, plus the window and lateness boundary cases."""

import datetime as dt

import numpy as np

import brute
from keyflow.operators.aggregates import late_records


def _ms(series):
    return series.astype("int64") // (10**6 if str(series.dtype).endswith("[ns]") else 10**3)


def _events(sf001):
    b = brute.decoded(sf001, "sales_log")
    b["rev"] = b.p_price.astype("float64") * b.p_quantity
    return b


def test_late_rule_drops_only_records_of_closed_windows(spark):
    # arrivals stamped 10, 70, 20, 65 seconds in one partition: only 20 is late
    t0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows = [(0, i, t0 + dt.timedelta(seconds=s)) for i, s in enumerate([10, 70, 20, 65])]
    df = spark.createDataFrame(rows, "partition int, offset long, timestamp timestamp")
    flagged = late_records(df, "timestamp", "1 minute", width=2).orderBy("offset").collect()
    assert [r.late for r in flagged] == [False, False, True, False]
