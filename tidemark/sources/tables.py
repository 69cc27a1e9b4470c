"""Declared schemas of the shop's raw tables and batch readers for them.

Every reader passes an explicit schema, so no file is sampled for inference and a
renamed or retyped column fails loudly.  Times are UTC instants (``timestamp``).
A table lives in ``<folder>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType, IntegerType, LongType, StringType, StructField, StructType, TimestampType,
)

ACCESS_LOGS = StructType([
    StructField("seq", LongType()),
    StructField("title", StringType()),
    StructField("url", StringType()),
    StructField("method", StringType()),
    StructField("http_code", IntegerType()),
    StructField("body", StringType()),
    StructField("create_time", TimestampType()),
    StructField("user_id", StringType()),
    StructField("city", StringType()),
])

COURSE_ORDERS = StructType([
    StructField("trade_no", StringType()),
    StructField("title", StringType()),
    StructField("money", IntegerType()),
    StructField("user_id", LongType()),
    StructField("create_time", TimestampType()),
    StructField("ingest_time", TimestampType()),
    StructField("seq", LongType()),
])

METRIC_LINES = StructType([
    StructField("line_no", LongType()),
    StructField("line", StringType()),
    StructField("received_at", TimestampType()),
])

LOGIN_LINES = METRIC_LINES

TOPIC_MESSAGES = StructType([
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("msg_key", StringType()),
    StructField("value", StringType()),
    StructField("msg_time", TimestampType()),
])

# Records as a message broker connector delivers them (key and value as bytes).
BROKER_RECORDS = StructType([
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
])

SCHEMAS = {
    "access_logs": ACCESS_LOGS,
    "course_orders": COURSE_ORDERS,
    "metric_lines": METRIC_LINES,
    "login_lines": LOGIN_LINES,
    "topic_messages": TOPIC_MESSAGES,
}

# Columns whose equal values mark repeated deliveries of one record.
IDENTITY = {
    "access_logs": ["seq"],
    "course_orders": ["trade_no"],
    "metric_lines": ["line_no"],
    "login_lines": ["line_no"],
    "topic_messages": ["topic", "partition", "offset"],
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_access_logs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "access_logs")


def read_course_orders(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "course_orders")


def read_metric_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "metric_lines")


def read_login_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "login_lines")


def read_topic_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "topic_messages")
