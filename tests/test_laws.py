"""Relations that must hold between jobs over the same tables."""

import pytest
from table_checks import data_dir
from pyspark.sql import functions as F
from pyspark.sql import Window

from tidemark.plans import access_logs, logins, metrics, orders, topics


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


def test_late_table_and_report_partition_valid_lines(spark, folder):
    valid = metrics.valid_events(spark, folder).select("line_no").distinct().count()
    in_report = metrics.tumbling_event_report_late(spark, folder).select(
        F.sum(F.size("event_times"))).first()[0]
    diverted = metrics.late_side_output(spark, folder).count()
    assert in_report + diverted == valid and diverted > 0
    dropped = metrics.late_drop(spark, folder).count()
    strict = metrics.tumbling_event_report(spark, folder).select(F.sum(F.size("event_times"))).first()[0]
    assert strict + dropped == valid


def test_refire_ends_at_final_totals(spark, folder):
    fired = metrics.late_refire(spark, folder)
    last = fired.groupBy("key", "start_time").agg(
        F.max_by("total", F.coalesce("trigger_line", F.lit(-1))).alias("total"))
    final = metrics.tumbling_event_report_late(spark, folder).select("key", "start_time", "total")
    assert sorted(map(tuple, last.collect())) == sorted(map(tuple, final.collect()))


def test_watermarks_never_decrease(spark, folder):
    for df in (metrics.watermark_bounded(spark, folder), logins.watermark_monotonic(spark, folder)):
        marks = [r.watermark for r in df.orderBy("line_no").collect()]
        seen = [m for m in marks if m is not None]
        assert seen == sorted(seen) and marks[0] is None


def test_status_counts_sum_to_url_counts(spark, folder):
    by_status = (access_logs.monitor_url_status(spark, folder)
                 .groupBy("url", "start_time").agg(F.sum("count").alias("count")))
    pv = access_logs.monitor_url_pv(spark, folder).select("url", "start_time", "count")
    assert sorted(map(tuple, by_status.collect())) == sorted(map(tuple, pv.collect()))
    assert pv.agg(F.max("count")).first()[0] > 0


def test_diverted_requests_count_nowhere(spark, folder):
    late = access_logs.monitor_late_logs(spark, folder)
    assert late.count() > 0
    firings = access_logs.monitor_url_status_firings(spark, folder)
    triggers = firings.where(F.col("trigger_seq").isNotNull()).select(F.col("trigger_seq").alias("seq"))
    assert late.join(triggers, "seq").count() == 0


def test_running_rows_end_at_final_values(spark, folder):
    final = {r.title: (r.orders, r.money_sum, r.money_max, r.max_trade_no, r.first_trade_no)
             for r in orders.keyed_final(spark, folder).collect()}
    w = Window.partitionBy("title").orderBy(F.col("seq").desc())

    def last(df, cols):
        top = df.withColumn("_r", F.row_number().over(w)).where("_r = 1")
        return {r.title: tuple(r[c] for c in cols) for r in top.collect()}
    counts = last(orders.running_count(spark, folder), ["count"])
    sums = last(orders.running_sum(spark, folder), ["money", "trade_no"])
    maxes = last(orders.running_max(spark, folder), ["money"])
    best = last(orders.running_max_by(spark, folder), ["trade_no"])
    for title, (n, total, top, top_trade, first_trade) in final.items():
        assert counts[title] == (n,)
        assert sums[title] == (total, first_trade)
        assert maxes[title] == (top,)
        assert best[title] == (top_trade,)


def test_alerts_are_repeated_failures(spark, folder):
    alerts = logins.login_failure_alert(spark, folder)
    repeated = logins.login_failure_repeated(spark, folder)
    got = set(map(tuple, alerts.collect()))
    assert got and got <= set(map(tuple, repeated.collect()))


def test_tag_counts_cover_non_empty_tokens(spark, folder):
    toks = topics.split_message_tokens(spark, folder).where(F.col("token") != "").count()
    assert topics.tag_count(spark, folder).agg(F.sum("count")).first()[0] == toks


def test_clean_plus_quarantine_is_every_request(spark, folder, tmp_path):
    clean = access_logs.access_log_ingest(spark, folder, str(tmp_path)).count()
    bad = access_logs.access_log_quarantine(spark, folder).count()
    raw = access_logs.read_access_logs(spark, folder).select("seq").distinct().count()
    assert clean + bad == raw


def test_window_process_equals_window_apply(spark, folder):
    a = sorted(map(tuple, orders.window_apply(spark, folder).collect()), key=repr)
    p = sorted(map(tuple, orders.window_process(spark, folder).collect()), key=repr)
    assert a == p and len(a) > 0


def test_status_monitoring_writes_counts_and_late_tables(spark, folder, tmp_path):
    out = str(tmp_path / "monitor")
    counts = access_logs.monitor_url_status(spark, folder, out)
    late = spark.read.parquet(f"{out}/late")
    assert spark.read.parquet(f"{out}/window_counts").count() == counts.count() > 0
    assert sorted(map(tuple, late.collect())) == sorted(map(tuple, access_logs.late_requests(spark, folder).collect()))


def test_monitor_firings_end_at_final_counts(spark, folder):
    fired = access_logs.monitor_url_status_firings(spark, folder)
    last = fired.groupBy(F.struct("url", "code").alias("k"), "start_time").agg(
        F.max_by("count", F.coalesce("trigger_seq", F.lit(-1))).alias("count"))
    final = access_logs.url_status_counts(spark, folder).select(
        F.struct("url", "code").alias("k"), "start_time", "count")
    assert sorted(map(tuple, last.collect()), key=repr) == sorted(map(tuple, final.collect()), key=repr)
    assert fired.where(F.col("trigger_seq").isNotNull()).count() > 0
