"""Plan shape of the batch jobs, and properties that must not depend on how the work is split."""

import datetime as dt
import re

import numpy as np
import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keyflow.operators.aggregates import running_totals, time_slice
from keyflow.operators.joins import asof_join
from keyflow.plans import health, temperature

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


rows_strategy = st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 40), st.integers(-5, 5)),
                         min_size=1, max_size=40, unique_by=lambda r: r[1])


@settings(max_examples=15, deadline=None)
@given(rows_strategy, st.sampled_from([1, 7, 1000, 3_600_000]), st.sampled_from([1, 2, 5, 4096]))
def test_running_totals_match_cumulative_sums(spark, rows, slice_ms, fanout):
    data = [(k, T0 + dt.timedelta(seconds=s), s, v) for k, s, v in rows]
    df = spark.createDataFrame(data, "k string, t timestamp, o long, v int")
    out = running_totals(df, ["k"], ["t", "o"], {"s": ("sum", "v"), "m": ("max", "v")}, time_slice("t", slice_ms),
                         fanout=fanout)
    got = {(r.k, r.o): (r.s, r.m) for r in out.collect()}
    pdf = pd.DataFrame(rows, columns=["k", "o", "v"]).sort_values("o")
    pdf["k"] = pdf["k"].fillna("<null>")
    pdf["s"] = pdf.groupby("k").v.cumsum()
    pdf["m"] = pdf.groupby("k").v.cummax()
    want = {(None if r.k == "<null>" else r.k, r.o): (r.s, r.m) for r in pdf.itertuples()}
    assert got == want


def test_running_totals_count_copies_once(spark):
    rows = [("a", 1, 5, None), ("a", 2, 3, "x"), ("a", 2, 3, "x"), (None, 3, 4, None), (None, 3, 4, None), (None, 9, 1, "y"), ("a", 9, 7, "x")]
    df = spark.createDataFrame(rows * 2, "k string, o long, v int, note string")
    want = {("a", 1): (None, None), ("a", 2): (5, 5), ("a", 9): (8, 5), (None, 3): (None, None), (None, 9): (4, 4)}
    for width in (1, 4, 100):
        for spread in (False, True):
            out = running_totals(df, ["k"], ["o"], {"s": ("sum", "v"), "m": ("max", "v")}, F.floor(F.col("o") / width), inclusive=False,
                                 dedupe_on=["o"], spread=spread).collect()
            assert len(out) == len(want) and {(r.k, r.o): (r.s, r.m) for r in out} == want


def test_topic_health_keeps_no_table_of_records(spark, sf0001):
    """Tasks sort their records, which needs less memory than hashing them, and hold one shuffle partition each."""
    plan = _plan(health.topic_health(spark, sf0001))
    assert not re.search(r"HashAggregate\(keys=\[[^\]]*offset#", plan)
    assert "REPARTITION_BY_NUM" in plan


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["d1", "d2"]), st.integers(0, 20_000), st.sampled_from([None, 30, 35, 40])),
                max_size=8),
       st.lists(st.tuples(st.sampled_from(["d1", "d2", "d3"]), st.integers(0, 20_000)), min_size=1, max_size=15),
       st.sampled_from([60, 3600]))
def test_asof_join_matches_brute_force(spark, versions, events, bucket):
    vdata = [(k, T0 + dt.timedelta(seconds=s), 0, i, th is not None, th) for i, (k, s, th) in enumerate(versions)]
    edata = [(k, T0 + dt.timedelta(seconds=s), i) for i, (k, s) in enumerate(events)]
    vdf = spark.createDataFrame(vdata, "key string, vt timestamp, vp int, vo long, present boolean, th int")
    edf = spark.createDataFrame(edata, "key string, et timestamp, eid long")
    got = {r.eid: (r.present, r.th) for r in asof_join(edf, vdf, "key", "et", "vt", ["vt", "vp", "vo"],
                                                       slice_ms=1000 * bucket).collect()}
    want = {}
    for k, et, eid in edata:
        current = None
        for v in sorted((v for v in vdata if v[0] == k), key=lambda v: (v[1], v[2], v[3])):
            if v[1] <= et:
                current = v
        if current is not None:
            want[eid] = (current[4], current[5])
    assert got == want


def test_keyed_fold_in_order(spark):
    from pyspark.sql import types as T

    from keyflow.operators.aggregates import keyed_fold
    rows = [("a", 3, 1), ("a", 1, 10), ("b", 2, 5), ("a", 2, 100), ("b", 1, 7)]
    df = spark.createDataFrame(rows, "k string, o int, v int").repartition(3)
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("seq", T.StringType())])
    out = keyed_fold(df, ["k"], ["o"], step=lambda s, part: s + [str(v) for v in part["v"]], init=list,
                     out_schema=schema, finish=lambda key, s: {"k": key[0], "seq": ",".join(s)})
    assert sorted((r.k, r.seq) for r in out.collect()) == [("a", "10,100,1"), ("b", "7,5")]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["x", "y", "z"]), st.integers(0, 30), st.floats(0, 500, width=32)),
                min_size=1, max_size=40))
def test_float_fold_across_arrow_batch_boundaries(spark, rows):
    from keyflow.operators.aggregates import fold_float32
    data = [(k, o, np.float32(v).item(), 1) for k, o, v in rows]
    df = spark.createDataFrame(data, "k string, o int, v float, q int")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")  # keys then span many batches
    try:
        got = {r.k: (r.total, r.n) for r in fold_float32(df, ["k"], ["o"], "v", "q", "total", "n").collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    want = {}
    for k, o, v, q in sorted(data, key=lambda r: (r[0], r[1])):
        total, n = want.get(k, (np.float32(0), 0))
        want[k] = (np.float32(total + np.float32(v)), n + q)
    assert {k: (np.float32(t).tobytes(), n) for k, (t, n) in got.items()} == \
        {k: (t.tobytes(), n) for k, (t, n) in want.items()}


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 300)), min_size=1, max_size=40, unique=True),
       st.sampled_from([1, 2, 3, 65536]))
def test_late_flags_match_brute_force(spark, records, width):
    from keyflow.operators.aggregates import late_records
    # offsets per partition in list order, timestamps arbitrary (some late)
    seen, data = {}, []
    for p, secs in records:
        seen[p] = seen.get(p, -1) + 1
        data.append((p, seen[p], T0 + dt.timedelta(seconds=secs)))
    df = spark.createDataFrame(data, "partition int, offset long, timestamp timestamp")
    got = {(r.partition, r.offset): r.late for r in late_records(df, "timestamp", "1 minute", width=width).collect()}
    want, stream_time = {}, {}
    for p, o, t in data:
        st_ = stream_time.get(p)
        window_end = T0 + dt.timedelta(seconds=((t - T0).total_seconds() // 60 + 1) * 60)
        want[(p, o)] = st_ is not None and window_end <= st_
        stream_time[p] = t if st_ is None else max(st_, t)
    assert got == want


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["x", "y", "z"]), st.integers(0, 50), st.integers(-9, 9)),
                min_size=1, max_size=40, unique_by=lambda r: (r[0], r[1])))
def test_keyed_fold_across_arrow_batch_boundaries(spark, rows):
    from pyspark.sql import types as T

    from keyflow.operators.aggregates import keyed_fold
    df = spark.createDataFrame(rows, "k string, o int, v int")
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("seq", T.StringType())])
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    try:
        out = keyed_fold(df, ["k"], ["o"], step=lambda s, part: s + [str(v) for v in part["v"]], init=list,
                         out_schema=schema, finish=lambda key, s: {"k": key[0], "seq": ",".join(s)}).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    want = {}
    for k, o, v in sorted(rows, key=lambda r: (r[0], r[1])):
        want.setdefault(k, []).append(str(v))
    assert {r.k: r.seq for r in out} == {k: ",".join(v) for k, v in want.items()}
