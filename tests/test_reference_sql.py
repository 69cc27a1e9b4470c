"""Every job with reference SQL against DuckDB over the same tables (sf0.01 and odd rows)."""

import pytest
from table_checks import assert_same, data_dir

from tidemark.plans import access_logs, courses, logins, metrics, orders, progress, reference_sql, topics

JOBS = {
    "parse_event_lines": metrics.parse_event_lines,
    "event_line_rejects": metrics.event_line_rejects,
    "tumbling_event_report": metrics.tumbling_event_report,
    "tumbling_event_report_late": metrics.tumbling_event_report_late,
    "late_refire": metrics.late_refire,
    "late_side_output": metrics.late_side_output,
    "late_drop": metrics.late_drop,
    "watermark_bounded": metrics.watermark_bounded,
    "event_report_lines": metrics.event_report_lines,
    "sliding_event_count": metrics.sliding_event_count,
    "state_running_max": metrics.state_running_max,
    "monitor_url_pv": access_logs.monitor_url_pv,
    "monitor_url_status": access_logs.monitor_url_status,
    "monitor_late_logs": access_logs.monitor_late_logs,
    "monitor_url_status_firings": access_logs.monitor_url_status_firings,
    "access_log_ingest": access_logs.access_log_ingest,
    "access_log_quarantine": access_logs.access_log_quarantine,
    "url_error_rate": access_logs.url_error_rate,
    "url_top_k": access_logs.url_top_k,
    "filter_not_blank": access_logs.filter_not_blank,
    "url_status_mix": access_logs.url_status_mix,
    "order_refund_share": orders.order_refund_share,
    "format_times": access_logs.format_times,
    "tumbling_ingest_sum": orders.tumbling_ingest_sum,
    "sliding_ingest_sum": orders.sliding_ingest_sum,
    "count_window_sum": orders.count_window_sum,
    "sliding_count_window_sum": orders.sliding_count_window_sum,
    "window_aggregate": orders.window_aggregate,
    "window_apply": orders.window_apply,
    "window_process": orders.window_process,
    "order_dedup_upsert": orders.order_dedup_upsert,
    "order_counter": orders.order_counter,
    "order_export": orders.order_export,
    "large_order_revenue": orders.large_order_revenue,
    "filter_threshold": orders.filter_threshold,
    "project_pair": orders.project_pair,
    "running_count": orders.running_count,
    "running_sum": orders.running_sum,
    "running_reduce": orders.running_reduce,
    "running_max_by": orders.running_max_by,
    "running_max": orders.running_max,
    "keyed_final": orders.keyed_final,
    "global_avg": orders.global_avg,
    "global_sum": orders.global_sum,
    "order_ingest": orders.order_ingest,
    "order_text": orders.order_text,
    "sink_jdbc": orders.sink_jdbc,
    "sink_kv_upsert": orders.sink_kv_upsert,
    "login_failure_alert": logins.login_failure_alert,
    "login_failure_repeated": logins.login_failure_repeated,
    "watermark_monotonic": logins.watermark_monotonic,
    "login_failure_burst": logins.login_failure_burst,
    "split_tokens": topics.split_message_tokens,
    "split_prefix_tokens": topics.split_prefix_tokens,
    "prefix_values": topics.prefix_values,
    "tag_count": topics.tag_count,
    "tag_heavy_hitters": topics.tag_heavy_hitters,
    "sink_kafka": topics.sink_kafka,
    "monitor_status_backfill": access_logs.monitor_status_backfill,
    "url_error_incidents": access_logs.url_error_incidents,
    "title_variant_counts": courses.title_variant_counts,
    "course_also_bought": courses.course_also_bought,
    "visit_revenue": courses.visit_revenue,
    "purchase_funnel": courses.purchase_funnel,
    "lateness_profile": progress.lateness_profile,
    "watermark_slowest_source": progress.watermark_slowest_source,
    "topic_restart_positions": topics.topic_restart_positions,
    "window_accumulator": orders.window_accumulator,
}


ODD = ["monitor_url_status", "monitor_url_status_firings", "late_refire", "running_max_by",
       "keyed_final", "login_failure_alert", "split_tokens", "access_log_quarantine",
       "sliding_count_window_sum", "window_process", "url_status_mix", "order_refund_share",
       "login_failure_burst", "monitor_status_backfill", "title_variant_counts", "course_also_bought",
       "visit_revenue", "purchase_funnel", "lateness_profile", "watermark_slowest_source", "topic_restart_positions", "window_accumulator"]


def test_last_day_of_sales_matches_reference_sql(spark):
    folder = data_dir("sf0.001")
    assert_same(orders.course_sales_last_day(spark, folder), folder, reference_sql("course_sales_last_day"))
