"""Readers with declared schemas: parquet tables, text files and streams."""

from tidemark.sources.tables import (
    ACCESS_LOGS, COURSE_ORDERS, LOGIN_LINES, METRIC_LINES, TOPIC_MESSAGES,
    read_table, read_access_logs, read_course_orders, read_metric_lines,
    read_login_lines, read_topic_messages,
)
