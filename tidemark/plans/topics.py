"""Topic-message jobs: token splitting, prefixes, tag counts and topic publishing.

A message is one distinct ``(topic, partition, offset)``.  Values split at every comma
with trailing empty tokens removed (``tidemark.functions.text.split_tokens``).
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from tidemark.functions.text import prefixed, split_tokens
from tidemark.operators.custom import map_with_resource as map_rows_with_resource
from tidemark.operators.runs import number_runs, with_missing
from tidemark.session import run_dir
from tidemark.sinks.topics import publish, read_published
from tidemark.sources.tables import read_topic_messages

POSITION = ["topic", "partition", "offset"]


def messages(spark: SparkSession, tables: str) -> DataFrame:
    return read_topic_messages(spark, tables).dropDuplicates(POSITION)


def tokens(df: DataFrame) -> DataFrame:
    """One row per token: ``topic, partition, offset, position`` (1-based) and ``token``."""
    exploded = df.select(*POSITION, F.posexplode(split_tokens(F.col("value"))).alias("_pos", "token"))
    return exploded.select(*POSITION, (F.col("_pos") + 1).alias("position"), "token")


def split_message_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Each message value split into one row per token, duplicates kept."""
    return tokens(messages(spark, tables))


def split_prefix_tokens(spark: SparkSession, tables: str, prefix: str = "flatmap:") -> DataFrame:
    """Tokens with ``prefix`` in front; an empty token gives the bare prefix."""
    out = tokens(messages(spark, tables))
    return out.withColumn("token", prefixed(F.col("token"), prefix))


def prefix_values(spark: SparkSession, tables: str, prefix: str = "richmap:") -> DataFrame:
    """Each message value with ``prefix`` in front; a null value stays null."""
    return messages(spark, tables).select(*POSITION, prefixed(F.col("value"), prefix).alias("value"))


def tag_counts(df: DataFrame) -> DataFrame:
    """Occurrences of each non-empty token (exact comparison), map-side combined."""
    toks = df.select(F.explode(split_tokens(F.col("value"))).alias("token"))
    return toks.where(F.col("token") != "").groupBy("token").count()


def tag_count(spark: SparkSession, tables: str) -> DataFrame:
    """How often each tag occurs across all message values."""
    return tag_counts(messages(spark, tables))


def tag_heavy_hitters(spark: SparkSession, tables: str, share: float = 0.01) -> DataFrame:
    """Tags holding at least ``share`` of all tag occurrences, with their counts.

    Counts are exact (a partial aggregate per task, then one merge per tag), which is
    within any error bound.  The total number of occurrences is one aggregate pass that
    returns a single number to the driver; the threshold is then a literal filter.
    """
    counts = tag_counts(messages(spark, tables))
    total = counts.agg(F.sum("count")).first()[0] or 0
    return counts.where(F.col("count") >= F.lit(total * share)).select(
        "token", F.col("count").alias("est_count"))


def relay_records(df: DataFrame, prefix: str = "***:") -> DataFrame:
    """Messages with a value, prefixed, as unkeyed records with their source position."""
    kept = df.where(F.col("value").isNotNull())
    return kept.select("partition", "offset", prefixed(F.col("value"), prefix).alias("value"))


def sink_kafka(spark: SparkSession, tables: str, topic: str = "course-tags-copy",
               source_topic: str = "course-tags", servers: str | None = None,
               folder: str | None = None) -> DataFrame:
    """Publish the values of ``source_topic`` unchanged to ``topic`` as unkeyed records.

    Returns the records sent, with their source positions.
    """
    src = messages(spark, tables).where(F.col("topic") == source_topic)
    recs = src.where(F.col("value").isNotNull()).select("partition", "offset", "value")
    if servers:
        publish(recs, topic, servers=servers)
        return recs
    folder = folder or run_dir(spark, "sink_kafka")
    publish(recs, topic, folder=folder)
    return read_published(spark, topic, folder)


TOKEN_SUMMARY = StructType([
    StructField("topic", StringType()), StructField("partition", IntegerType()),
    StructField("offset", LongType()), StructField("tokens", IntegerType()),
    StructField("normalized", StringType()),
])


class TagNormalizer:
    """Example task resource: a per-task cache of NFKC case-folded tags."""

    def __init__(self):
        self.cache: dict[str, str] = {}

    def normalize(self, tag: str) -> str:
        if tag not in self.cache:
            self.cache[tag] = unicodedata.normalize("NFKC", tag).strip().casefold()
        return self.cache[tag]

    def close(self) -> None:
        self.cache.clear()


def normalize_message(resource: TagNormalizer, row: dict):
    """Example per-row function: count a message's tags and emit them normalised."""
    value = row["value"]
    if value is None:
        return []
    parts = value.split(",")
    while parts and parts[-1] == "":
        parts.pop()
    norm = [resource.normalize(p) for p in parts if p != ""]
    return [{"topic": row["topic"], "partition": row["partition"], "offset": row["offset"],
             "tokens": len(parts), "normalized": ",".join(norm)}]


def map_with_resource(spark: SparkSession, tables: str, open_fn=TagNormalizer,
                      row_fn=normalize_message, close_fn=TagNormalizer.close,
                      schema: StructType = TOKEN_SUMMARY) -> DataFrame:
    """Apply a per-row function that uses a resource opened once per task."""
    df = messages(spark, tables).select(*POSITION, "value")
    return map_rows_with_resource(df, open_fn, row_fn, close_fn, schema)


def topic_restart_positions(spark: SparkSession, tables: str) -> DataFrame:
    """Offset ranges read from each topic partition, the gaps between them, and the next offset."""
    source = ["topic", "partition"]
    runs = number_runs(read_topic_messages(spark, tables), source, "offset")
    following = runs.groupBy(*source).agg((F.max("last") + 1).alias("next_offset"))
    return with_missing(runs, source).join(following, source).select(
        *source, F.col("first").alias("first_offset"), F.col("last").alias("last_offset"), "missing", "next_offset")
