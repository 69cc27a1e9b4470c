"""Caller-supplied logic against brute force on the same rows."""

import unicodedata

from pyspark.sql import functions as F

from table_checks import data_dir
from tidemark.plans import access_logs, orders, topics


def test_keyed_fold_matches_running_aggregates(spark):
    folder = data_dir("sf0.01")
    folded = {r.seq: (r.orders, r.revenue) for r in orders.keyed_fold(spark, folder).collect()}
    counts = {r.seq: r["count"] for r in orders.running_count(spark, folder).collect()}
    sums = {r.seq: r.money for r in orders.running_sum(spark, folder).collect()}
    assert folded == {s: (counts[s], sums[s]) for s in counts}


def test_window_custom_matches_builtin_aggregates(spark):
    folder = data_dir("sf0.01")
    got = sorted(map(tuple, orders.window_custom(spark, folder).collect()), key=repr)
    o = orders.orders(spark, folder)
    ws = F.unix_micros("ingest_time") - F.pmod(F.unix_micros("ingest_time"), F.lit(5_000_000))
    brute = (o.withColumn("_ws", ws).groupBy("title", "_ws").agg(
        F.count("*").alias("orders"),
        F.countDistinct(F.when(F.col("user_id") != 0, F.col("user_id"))).alias("buyers"),
        F.min("money").alias("money_min"), F.max("money").alias("money_max"),
        F.count(F.when(F.col("money") < 0, 1)).alias("refunds"))
        .select("title", F.timestamp_micros("_ws").alias("window_start"),
                F.timestamp_micros(F.col("_ws") + 5_000_000).alias("window_end"),
                "orders", "buyers", "money_min", "money_max", "refunds"))
    assert got == sorted(map(tuple, brute.collect()), key=repr)


def test_map_with_resource_matches_plain_python(spark):
    folder = data_dir("sf0.01")
    got = {(r.topic, r.partition, r.offset): (r.tokens, r.normalized)
           for r in topics.map_with_resource(spark, folder).collect()}
    expected = {}
    for r in topics.messages(spark, folder).where(F.col("value").isNotNull()).collect():
        parts = r.value.split(",")
        while parts and parts[-1] == "":
            parts.pop()
        norm = ",".join(unicodedata.normalize("NFKC", p).strip().casefold() for p in parts if p)
        expected[(r.topic, r.partition, r.offset)] = (len(parts), norm)
    assert got == expected


def test_traffic_anomaly_flags_a_burst(spark):
    folder = data_dir("sf0.01")
    out = access_logs.url_traffic_anomaly(spark, folder)
    rows = out.collect()
    assert any(r.is_anomaly for r in rows)
    # A URL's first minute has no history to compare with.
    assert any(r.score is None and not r.is_anomaly for r in rows)
    assert out.count() == access_logs.url_error_rate(spark, folder).count()


def test_traffic_anomaly_on_a_made_up_burst(spark, tables):
    import datetime as dt
    t0 = dt.datetime(2025, 3, 3)
    rows, seq = [], 0
    for minute in range(90):
        for i in range(120 if minute == 80 else 10):
            seq += 1
            rows.append((seq, "p", "/steady", "GET", 200, "", t0 + dt.timedelta(minutes=minute, seconds=i % 60),
                         "1", ""))
    folder = tables(access_logs=rows)
    flagged = {r.window_start.minute + 60 * (r.window_start.hour) for r in
               access_logs.url_traffic_anomaly(spark, folder).where("is_anomaly").collect()}
    assert flagged == {80}


def test_sequential_and_chunked_folds_agree(spark):
    folder = data_dir("sf0.01")
    chunked = sorted(map(tuple, orders.keyed_fold(spark, folder).collect()))
    sequential = sorted(map(tuple, orders.keyed_fold(spark, folder, combine=None).collect()))
    assert chunked == sequential and len(chunked) > 0
