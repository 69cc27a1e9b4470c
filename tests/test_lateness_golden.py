"""Event-time lateness on hand-checked arrival sequences."""

import datetime as dt

from table_checks import at, text_at

from tidemark.plans import access_logs, metrics

# Made up for the test: (arrival, seconds after the origin, value) giving on-time, late
# and diverted lines.
LATENESS_CASE = [(1, 1, 10), (2, 12, 20), (3, 8, 5), (4, 13, 1), (5, 5, 7), (6, 73, 2),
                 (7, 6, 100), (8, 15, 3), (9, 7, 1000)]


def metric_rows():
    return [(n, f"java,{text_at(t)},{v}", at(t)) for n, t, v in LATENESS_CASE]


def test_report_without_lateness(spark, tables):
    folder = tables(metric_lines=metric_rows())
    rep = metrics.tumbling_event_report(spark, folder)
    got = {(r.start_time, r.total) for r in rep.collect()}
    assert got == {(text_at(0), 15), (text_at(10), 21), (text_at(70), 2)}
    assert sorted(r.line_no for r in metrics.late_drop(spark, folder).collect()) == [5, 7, 8, 9]


def test_report_with_lateness(spark, tables):
    folder = tables(metric_lines=metric_rows())
    rep = {r.start_time: (r.total, r.event_times) for r in
           metrics.tumbling_event_report_late(spark, folder).collect()}
    assert rep[text_at(0)] == (22, [text_at(1), text_at(8), text_at(5)])
    assert rep[text_at(10)][0] == 24 and rep[text_at(70)][0] == 2
    assert sorted(r.line_no for r in metrics.late_side_output(spark, folder).collect()) == [7, 9]
    fired = sorted((r.start_time, r.trigger_line or 0, r.total)
                   for r in metrics.late_refire(spark, folder).collect())
    assert fired == [(text_at(0), 0, 15), (text_at(0), 5, 22), (text_at(10), 0, 21),
                     (text_at(10), 8, 24), (text_at(70), 0, 2)]


def test_watermark_trails_progress(spark, tables):
    folder = tables(metric_lines=metric_rows())
    wm = {r.line_no: r.watermark for r in metrics.watermark_bounded(spark, folder).collect()}
    assert wm[1] is None
    assert wm[5] == at(13) - dt.timedelta(seconds=3, milliseconds=1)


def log(seq, url, code, t):
    return (seq, "page", url, "GET", code, "", at(t), "1", "")


# Requests made up for the test, including blank URLs.
MONITOR_CASE = [log(1, "/a", 200, 1), log(2, "/a", 502, 4), log(3, "/b", 200, 6), log(4, "/a", 200, 7),
                log(5, "", 200, 500), log(6, "\t", 200, 500), log(7, None, 200, 500),
                log(8, "/b", 403, 130), log(9, "/a", 200, 2), log(10, "/a", 200, 12)]


def test_monitoring_counts_and_side_output(spark, tables):
    # Repeated delivery of request 4, made up for the test.
    folder = tables(access_logs=MONITOR_CASE + [MONITOR_CASE[3]])
    pv = access_logs.monitor_url_pv(spark, folder).collect()
    st = access_logs.monitor_url_status(spark, folder).collect()
    assert len(pv) == 38 and len(st) == 50
    assert sum(r["count"] for r in pv) == sum(r["count"] for r in st) == 61
    late = access_logs.monitor_late_logs(spark, folder).collect()
    assert [r.seq for r in late] == [9]
    tenth = [r for r in pv if r.url == "/a" and r.start_time == text_at(10)]
    assert tenth[0]["count"] == 1


def test_windows_are_counted_after_the_shuffle(spark):
    # A request lies in 12 windows; spread over them before the shuffle it would be sent 12 times.
    import datetime as dt
    from tidemark.plans import access_logs
    minutes = [dt.datetime(2025, 3, 3, 9, m, 59) for m in (0, 8, 9, 9, 10)]
    logs = spark.createDataFrame([(i, "/a", t) for i, t in enumerate(minutes)], "seq bigint, url string, create_time timestamp")
    counts = access_logs.window_counts(access_logs.plan_windows(logs), ["url"])
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert plan.index("explode(sequence") < plan.index("Exchange hashpartitioning")
    start = {int(r["_ws"] // 1_000_000 - minutes[0].replace(tzinfo=dt.timezone.utc).timestamp() + 59): r["count"] for r in counts.collect()}
    want = {}
    for t in minutes:
        for k in range(12):
            ws = t.minute * 60 + 55 - 5 * k
            want[ws] = want.get(ws, 0) + 1
    assert start == want
