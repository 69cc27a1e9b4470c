"""Streaming forms agree with their batch forms, also across a stop and restart.

Input tables are written by the test as files that land in two phases; the second
phase resumes from the first phase's checkpoint.
"""

import os
import shutil

import pytest
from pyspark.sql import functions as F
from table_checks import data_dir

from tidemark.operators.windows import seconds
from tidemark.plans import logins, orders
from tidemark.sources.tables import COURSE_ORDERS, LOGIN_LINES, read_course_orders, read_login_lines
from tidemark.streaming import jobs, running
from tidemark.streaming.sources import read_file_stream


def _land_in_two_phases(df, order_col, work, start):
    staged = os.path.join(work, "staged")
    df.repartitionByRange(6, order_col).sortWithinPartitions(order_col).write.parquet(staged)
    files = sorted(f for f in os.listdir(staged) if f.endswith(".parquet"))
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    for i, name in enumerate(files):
        os.utime(os.path.join(staged, name), (1_700_000_000 + i, 1_700_000_000 + i))
    for part in (files[:3], files[3:]):
        for name in part:
            shutil.copy2(os.path.join(staged, name), landing)
        query = start(landing)
        query.awaitTermination()
        assert query.exception() is None


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="module")
def running_out(spark, tmp_path_factory):
    work = str(tmp_path_factory.mktemp("running"))
    folder = data_dir("sf0.001")
    out = os.path.join(work, "out")
    _land_in_two_phases(read_course_orders(spark, folder), "seq", work, lambda landing: running.start_running_orders(
        read_file_stream(spark, landing, COURSE_ORDERS, 1), out, os.path.join(work, "ckpt")))
    return folder, out


@pytest.mark.parametrize("kind,batch", [("count", orders.running_count), ("sum", orders.running_sum),
                                        ("reduce", orders.running_reduce), ("max", orders.running_max),
                                        ("max_by", orders.running_max_by)])
def test_running_orders_stream_equals_batch(spark, running_out, kind, batch):
    folder, out = running_out
    assert _rows(running.running_view(spark, out, kind)) == _rows(batch(spark, folder))


@pytest.mark.parametrize("gaps,batch,limit", [(False, logins.login_failure_alert, 5),
                                              (True, logins.login_failure_repeated, 10)])
def test_login_stream_equals_batch(spark, tmp_path, gaps, batch, limit):
    folder = data_dir("sf0.01")
    work = str(tmp_path)
    stage, alerts = os.path.join(work, "stage"), os.path.join(work, "alerts")

    def start(landing):
        first = jobs.start_login_stage(read_file_stream(spark, landing, LOGIN_LINES, 2), stage,
                                       os.path.join(work, "ckpt"))
        first.awaitTermination()
        return jobs.start_login_alerts(spark, stage, alerts, os.path.join(work, "ckpt2"),
                                       seconds(limit), gaps_allowed=gaps)
    _land_in_two_phases(read_login_lines(spark, folder), "line_no", work, start)
    got = _rows(spark.read.parquet(alerts).select("user", "first_line", "second_line",
                                                  "first_time", "second_time"))
    assert got == _rows(batch(spark, folder)) and len(got) > 0


def test_more_stream_forms_equal_batch(spark, tmp_path):
    from tidemark.plans import metrics
    from tidemark.sources.tables import METRIC_LINES, read_metric_lines
    folder = data_dir("sf0.001")
    work = str(tmp_path)
    out = os.path.join(work, "sliding")
    _land_in_two_phases(read_course_orders(spark, folder), "seq", os.path.join(work, "o"),
                        lambda landing: running.start_sliding_counts(
                            read_file_stream(spark, landing, COURSE_ORDERS, 1), out,
                            os.path.join(work, "ck1")))
    assert _rows(running.sliding_count_table(spark, out)) == _rows(orders.sliding_count_window_sum(spark, folder))

    rep, marks = os.path.join(work, "rep"), os.path.join(work, "marks")

    def start(landing):
        q = jobs.start_event_report(read_file_stream(spark, landing, METRIC_LINES, 1), rep,
                                    os.path.join(work, "ck2"), lateness_us=0)
        q.awaitTermination()
        return jobs.start_watermarks(read_file_stream(spark, landing, METRIC_LINES, 1), marks,
                                     os.path.join(work, "ck3"), seconds(3))
    _land_in_two_phases(read_metric_lines(spark, folder), "line_no", os.path.join(work, "m"), start)
    assert _rows(jobs.event_report_table(spark, rep)) == _rows(metrics.tumbling_event_report(spark, folder))
    late = spark.read.parquet(os.path.join(rep, "late")).drop("batch_id")
    assert _rows(late) == _rows(metrics.late_drop(spark, folder))
    got = jobs.watermark_table(spark, marks).select("line_no", "key", "ts", "watermark")
    assert _rows(got) == _rows(metrics.watermark_bounded(spark, folder))


def test_stream_windows_with_first_known_time(spark, tmp_path):
    folder, work = data_dir("sf0.01"), str(tmp_path)
    out = os.path.join(work, "out")
    _land_in_two_phases(read_course_orders(spark, folder), "seq", work, lambda landing: jobs.start_ingest_windows(
        read_file_stream(spark, landing, COURSE_ORDERS, 2), out, os.path.join(work, "ck"), size_s=5))
    assert _rows(jobs.ingest_window_table(spark, out, 5, first_known_time=True)) == _rows(orders.window_aggregate(spark, folder))
    # Each window is written once, when no order can enter it any more.
    final = spark.read.parquet(os.path.join(out, "final"))
    assert final.count() == final.select("title", "_ws").distinct().count() > 0


def test_running_max_resumes_from_saved_state(spark, tmp_path):
    import datetime as dt
    from tidemark.sources.tables import METRIC_LINES
    t0 = dt.datetime(2024, 5, 15, 9, 10)
    values = [-5, -7, 10, 3, 12]
    landing, out, ckpt = (str(tmp_path / p) for p in ("landing", "out", "ckpt"))
    for run, part in enumerate((values[:3], values[3:])):
        offset = 0 if run == 0 else 3
        rows = [(offset + i + 1, f"k,2024-05-15 09:10:0{offset + i},{v}", t0) for i, v in enumerate(part)]
        spark.createDataFrame(rows, METRIC_LINES).coalesce(1).write.mode("append").parquet(landing)
        query = running.start_running_max(read_file_stream(spark, landing, METRIC_LINES), out, ckpt)
        query.awaitTermination()
    got = [r.max_value for r in running.running_max_table(spark, out).orderBy("line_no").collect()]
    assert got == [-5, -5, 10, 10, 12]


def test_monitor_survives_a_crash_inside_a_batch(spark, tmp_path, monkeypatch):
    from tidemark.plans import access_logs
    from tidemark.sources.tables import ACCESS_LOGS, read_access_logs
    from tidemark.streaming import jobs as stream_jobs
    folder = data_dir("sf0.001")
    work = str(tmp_path)
    real_write = stream_jobs.write_batch
    crashed = []

    def flaky_write(df, path, batch_id):
        real_write(df, path, batch_id)
        if path.endswith("/late") and batch_id == 1 and not crashed:
            crashed.append(batch_id)
            raise RuntimeError("simulated loss after the window counts were written")
    monkeypatch.setattr(stream_jobs, "write_batch", flaky_write)
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    staged = os.path.join(work, "staged")
    read_access_logs(spark, folder).repartitionByRange(4, "seq").sortWithinPartitions("seq").write.parquet(staged)
    names = sorted(f for f in os.listdir(staged) if f.endswith(".parquet"))
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    for i, name in enumerate(names):
        os.utime(os.path.join(staged, name), (1_700_000_000 + i,) * 2)
        shutil.copy2(os.path.join(staged, name), landing)

    def start():
        return stream_jobs.start_url_monitor(read_file_stream(spark, landing, ACCESS_LOGS, 1), out, ckpt)
    first = start()
    with pytest.raises(Exception):
        first.awaitTermination()
    assert crashed == [1]
    start().awaitTermination()
    got = _rows(stream_jobs.monitor_table(spark, out))
    assert got == _rows(access_logs.url_status_counts(spark, folder))


def test_login_alerts_survive_a_replayed_first_step(spark, tmp_path, monkeypatch):
    from tidemark.sources.tables import LOGIN_LINES, read_login_lines
    from tidemark.streaming import jobs as stream_jobs
    folder = data_dir("sf0.01")
    work = str(tmp_path)
    real_write = stream_jobs.write_batch
    crashed = []

    def flaky_write(df, path, batch_id):
        real_write(df, path, batch_id)
        if path.endswith("/kept") and batch_id == 1 and not crashed:
            crashed.append(batch_id)
            raise RuntimeError("simulated loss after the kept lines were written")
    monkeypatch.setattr(stream_jobs, "write_batch", flaky_write)
    stage, alerts = os.path.join(work, "stage"), os.path.join(work, "alerts")
    staged = os.path.join(work, "staged")
    read_login_lines(spark, folder).repartitionByRange(4, "line_no").sortWithinPartitions("line_no") \
        .write.parquet(staged)
    names = sorted(f for f in os.listdir(staged) if f.endswith(".parquet"))
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    for i, name in enumerate(names):
        os.utime(os.path.join(staged, name), (1_700_000_000 + i,) * 2)
        shutil.copy2(os.path.join(staged, name), landing)

    def run_stage():
        return stream_jobs.start_login_stage(read_file_stream(spark, landing, LOGIN_LINES, 1), stage,
                                             os.path.join(work, "ckpt"))

    def run_alerts():
        stream_jobs.start_login_alerts(spark, stage, alerts, os.path.join(work, "ckpt2"),
                                       seconds(5)).awaitTermination()
    first = run_stage()
    with pytest.raises(Exception):
        first.awaitTermination()
    run_alerts()
    run_stage().awaitTermination()
    run_alerts()
    got = _rows(spark.read.parquet(alerts).select("user", "first_line", "second_line",
                                                  "first_time", "second_time"))
    assert crashed == [1] and got == _rows(logins.login_failure_alert(spark, folder))


def test_event_report_stream_side_tables(spark, tmp_path):
    from tidemark.plans import metrics
    from tidemark.sources.tables import METRIC_LINES, read_metric_lines
    folder = data_dir("sf0.01")
    work = str(tmp_path)
    rep = os.path.join(work, "rep")
    _land_in_two_phases(read_metric_lines(spark, folder), "line_no", work, lambda landing: jobs.start_event_report(
        read_file_stream(spark, landing, METRIC_LINES, 2), rep, os.path.join(work, "ck")))
    assert _rows(jobs.side_table(spark, rep, "late")) == _rows(metrics.diverted_lines(spark, folder))
    assert _rows(jobs.side_table(spark, rep, "rejects")) == _rows(metrics.rejected_lines(spark, folder))
    assert _rows(jobs.event_report_table(spark, rep)) == _rows(metrics.tumbling_event_report_late(spark, folder))


def test_late_unseen_orders_are_kept_and_repeats_dropped(spark, tmp_path):
    # Orders made up for the test: the second arrival repeats one order and brings one that the
    # collector received two days before the others.
    import datetime as dt
    t = dt.datetime(2025, 3, 3)
    first = [("a", "x", 1, 1, t, t, 5), ("b", "x", 2, 1, t, t, 6)]
    second = [first[1], ("c", "x", 4, 1, t, t - dt.timedelta(days=2), 7)]
    landing, out, ckpt = (str(tmp_path / n) for n in ("landing", "out", "ckpt"))
    for rows in (first, second):
        spark.createDataFrame(rows, COURSE_ORDERS).write.mode("append").parquet(landing)
        running.start_running_orders(read_file_stream(spark, landing, COURSE_ORDERS), out, ckpt).awaitTermination()
    assert sorted((r.seq, r.money) for r in running.running_view(spark, out, "sum").collect()) == [(5, 1), (6, 3), (7, 7)]


def test_windows_are_written_once_final(spark, tmp_path):
    from tidemark.plans import access_logs, metrics
    from tidemark.sources.tables import ACCESS_LOGS, METRIC_LINES, read_access_logs, read_metric_lines
    folder = data_dir("sf0.001")
    work = str(tmp_path)
    mon, rep = os.path.join(work, "mon"), os.path.join(work, "rep")
    _land_in_two_phases(read_access_logs(spark, folder), "seq", os.path.join(work, "a"),
                        lambda landing: jobs.start_url_monitor(
                            read_file_stream(spark, landing, ACCESS_LOGS, 1), mon,
                            os.path.join(work, "ck1")))
    _land_in_two_phases(read_metric_lines(spark, folder), "line_no", os.path.join(work, "m"),
                        lambda landing: jobs.start_event_report(
                            read_file_stream(spark, landing, METRIC_LINES, 1), rep,
                            os.path.join(work, "ck2")))
    for out, keys in ((mon, ["url", "http_code", "_ws"]), (rep, ["key", "_ws"])):
        final = spark.read.parquet(os.path.join(out, "final"))
        assert final.count() == final.select(*keys).distinct().count() > 0
    assert _rows(jobs.monitor_table(spark, mon)) == _rows(access_logs.url_status_counts(spark, folder))
    assert _rows(jobs.event_report_table(spark, rep)) == _rows(metrics.tumbling_event_report_late(spark, folder))


def _arriving_requests(spark, tmp_path, start):
    # Requests made up for the test: the second arrival repeats one and brings one with a lower number.
    import datetime as dt
    from tidemark.sources.tables import ACCESS_LOGS
    t = dt.datetime(2025, 3, 3)
    first = [(seq, "x", "/a", "GET", 200, "", t, None, None) for seq in (5, 6, 9)]
    second = [first[1], *((seq, *first[0][1:]) for seq in (7, 12, 12))]
    landing, out, ckpt = (str(tmp_path / n) for n in ("landing", "out", "ckpt"))
    for rows in (first, second):
        spark.createDataFrame(rows, ACCESS_LOGS).write.mode("append").parquet(landing)
        query = start(read_file_stream(spark, landing, ACCESS_LOGS), out, ckpt)
        query.awaitTermination()
    return out, query.lastProgress


@pytest.mark.parametrize("by_status", [True, False])
def test_monitor_tells_repeats_without_state(spark, tmp_path, by_status):
    out, progress = _arriving_requests(spark, tmp_path, lambda *a: jobs.start_url_monitor(*a, by_status))
    counts = [r["count"] for r in jobs.monitor_table(spark, out, by_status).collect()]
    # State has a fixed number of partitions, which would grow with the input.
    assert counts == [6 - 1] * 12 and not progress["stateOperators"]


def test_status_updates_tell_repeats_without_state(spark, tmp_path):
    out, progress = _arriving_requests(spark, tmp_path, jobs.start_status_updates)
    assert [r["count"] for r in jobs.status_updates_table(spark, out).collect()] == [5] * 12 and not progress["stateOperators"]


def test_login_alerts_across_batches_need_no_state_per_user(spark, tmp_path):
    # Logins made up for the test: one user's failures, the second of them in a later arrival.
    import datetime as dt
    t = dt.datetime(2025, 3, 3)
    landing, stage, alerts = (str(tmp_path / n) for n in ("landing", "stage", "alerts"))
    for lines in ([(1, "u,2025-03-03 09:00:00,-1", t), (2, "v,2025-03-03 09:00:00,-1", t)], [(4, "u,2025-03-03 09:00:03,-1", t), (5, "v,2025-03-03 09:00:03,0", t)]):
        spark.createDataFrame(lines, LOGIN_LINES).write.mode("append").parquet(landing)
        jobs.start_login_stage(read_file_stream(spark, landing, LOGIN_LINES), stage, str(tmp_path / "c1")).awaitTermination()
        query = jobs.start_login_alerts(spark, stage, alerts, str(tmp_path / "c2"), seconds(5))
        query.awaitTermination()
    found = jobs.copied_table(spark, alerts, "user string, first_line bigint, second_line bigint").collect()
    assert [tuple(r) for r in found] == [("u", 1, 4)] and not query.lastProgress["stateOperators"]
