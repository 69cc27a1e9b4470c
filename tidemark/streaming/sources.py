"""Streaming readers with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_file_stream(spark: SparkSession, folder: str, schema: StructType,
                     max_files_per_trigger: int | None = None, fmt: str = "parquet") -> DataFrame:
    """An unbounded table over files arriving in ``folder`` (oldest files first)."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)


def read_line_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Text files arriving in ``folder`` as one row per line (``value``); a carriage
    return just before the newline is removed."""
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(folder).select(F.regexp_replace("value", "\r\\z", "").alias("value"))


def read_broker_stream(spark: SparkSession, servers: str, topic: str,
                       starting_offsets: str = "earliest") -> DataFrame:
    """Records of ``topic`` from a Kafka-compatible broker (needs the Kafka connector)."""
    return (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic).option("startingOffsets", starting_offsets).load())


def decode_broker_records(records: DataFrame) -> DataFrame:
    """Broker records (binary key and value) as ``topic, partition, offset, msg_time, value``."""
    return records.select("topic", "partition", "offset", F.col("timestamp").alias("msg_time"),
                          F.col("value").cast("string").alias("value"))
