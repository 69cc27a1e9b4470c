"""Randomised checks of the arrival-ordered scans against plain Python, strict parsing,
and reruns of the loading jobs."""

import datetime as dt
import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.operators.arrival import keyed_running, with_high_water, with_next_in_key
from tidemark.plans import access_logs, metrics, orders

T0 = dt.datetime(2025, 1, 1)

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", None]), st.integers(-50, 50), st.integers(0, 100)),
    min_size=1, max_size=60)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows_strategy, st.integers(2, 6))
def test_high_water_and_running_match_python(spark, rows, buckets):
    data = [(i, k, v, T0 + dt.timedelta(seconds=t)) for i, (k, v, t) in enumerate(rows)]
    random.Random(len(data)).shuffle(data)
    df = spark.createDataFrame(data, "seq long, k string, v int, ts timestamp").repartition(3)
    from tidemark.operators.arrival import arrival_splits
    splits = arrival_splits(df, "seq", buckets)
    got = {r.seq: r.hi for r in with_high_water(df, "seq", "ts", splits=splits).collect()}
    ordered = sorted(data)
    expect, hi = {}, None
    for seq, _, _, ts in ordered:
        expect[seq] = hi
        hi = ts if hi is None else max(hi, ts)
    assert got == expect
    run = keyed_running(df, ["k"], ["seq"], [("s", "sum", F.col("v").cast("bigint")),
                                              ("m", "max", F.col("v"))], splits=splits)
    got_run = {r.seq: (r.s, r.m) for r in run.collect()}
    totals = {}
    for seq, k, v, _ in ordered:
        s, m = totals.get(k, (0, None))
        totals[k] = (s + v, v if m is None else max(m, v))
        assert got_run[seq] == totals[k]
    nxt = {r.seq: (r.next.seq if r.next else None)
           for r in with_next_in_key(df, ["k"], ["seq"], ["seq"], splits=splits).collect()}
    last = {}
    expect_next = {}
    for seq, k, _, _ in reversed(ordered):
        expect_next[seq] = last.get(k)
        last[k] = seq
    assert nxt == expect_next


def test_strict_parsing_fails_on_first_bad_line(spark, tables):
    # Lines made up for the test; the second and third are deliberately malformed.
    folder = tables(metric_lines=[(1, "k,2024-05-15 09:10:00,1", T0), (2, "k,2024-05-15 09-10-00,1", T0),
                                  (3, "", T0)])
    with pytest.raises(metrics.InvalidLineError, match="line 2"):
        metrics.parse_event_lines(spark, folder, strict=True)
    assert metrics.parse_event_lines(spark, folder).count() == 1
    assert {r.line_no: r.reason for r in metrics.event_line_rejects(spark, folder).collect()} == {
        2: "time", 3: "fields"}


def test_loads_are_unchanged_by_a_rerun(spark, tmp_path):
    import os
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out = str(tmp_path / "load")
    first = sorted(map(tuple, access_logs.access_log_ingest(spark, folder, out).collect()))
    second = sorted(map(tuple, access_logs.access_log_ingest(spark, folder, out).collect()))
    assert first == second and len(first) > 0
    quarantined = spark.read.parquet(f"{out}/quarantine")
    raw_distinct = spark.read.parquet(f"{folder}/access_logs.parquet").select("seq").distinct().count()
    assert len(first) + quarantined.count() == raw_distinct
    o_out = str(tmp_path / "orders")
    a = orders.order_ingest(spark, folder, o_out).count()
    assert orders.order_ingest(spark, folder, o_out).count() == a


def test_range_bounds_do_not_change_results(spark):
    df = spark.range(0, 3000).select(((F.col("id") * 7919) % 5003).alias("seq"), (F.col("id") % 3).alias("k"))
    want = None
    for splits in (None, [float("-inf"), 10.0, float("inf")], [float("-inf"), 1000.0, 1001.0, 4000.0, float("inf")]):
        rows = keyed_running(df, ["k"], ["seq"], [("n", "sum", F.lit(1).cast("bigint"))], splits=splits)
        got = sorted((r.seq, r.n) for r in rows.collect())
        want = want or got
        assert got == want


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.integers(0, 400), min_size=1, max_size=40),
       st.sampled_from([(60, 5, 3, 60), (10, 10, 3, 0), (10, 10, 3, 60), (20, 5, 0, 7)]))
def test_window_plan_matches_row_by_row_rules(spark, times, params):
    from tidemark.operators.lateness import window_plan
    size, slide, delay, lateness = params
    data = [(i, T0 + dt.timedelta(seconds=t)) for i, t in enumerate(times)]
    df = spark.createDataFrame(data, "seq long, ts timestamp")
    rows = with_high_water(df, "seq", "ts", splits=[float("-inf"), 10.0, float("inf")])
    us = 1_000_000
    plan = window_plan(F.col("ts"), F.col("hi"), size * us, slide * us, delay * us, lateness * us)
    got = {r.seq: (r.p.n_excluded, r.p.n_not_on_time)
           for r in rows.select("seq", plan.alias("p")).collect()}
    hi = None
    for seq, ts in data:
        t = int((ts - dt.datetime(1970, 1, 1)).total_seconds())
        ends = sorted(s + size for s in range(t - t % slide - size + slide, t - t % slide + 1, slide))
        excluded = sum(1 for e in ends if hi is not None and hi >= e + delay + lateness)
        not_on_time = sum(1 for e in ends if hi is not None and hi >= e + delay)
        assert got[seq] == (excluded, not_on_time), (seq, t, hi)
        hi = t if hi is None else max(hi, t)


def test_a_hot_key_is_spread_over_arrival_ranges(spark):
    from tidemark.operators.arrival import arrival_splits, with_bucket
    # Made-up orders: one title holds 60% of 20,000 rows.
    rows = [(i, "hot" if i % 5 < 3 else f"t{i % 7}") for i in range(20_000)]
    df = spark.createDataFrame(rows, "seq long, title string")
    splits = arrival_splits(df, "seq", 8)
    cells = with_bucket(df, "seq", splits).groupBy("title", "_bucket").count()
    hot = [r["count"] for r in cells.where("title = 'hot'").collect()]
    assert len(hot) == 8
    assert max(hot) <= 1.2 * 12_000 / 8
