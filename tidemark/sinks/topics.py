"""Topic sink: unkeyed string records to a message broker.

With ``servers`` the records go to the broker through Spark's Kafka connector (the
connector package must be on the classpath).  Without, they are appended as
broker-shaped records (``key`` null, ``value`` text, ``topic``) under ``folder``, one
sub-folder per topic, which is how jobs are exercised without a broker.  Either way
delivery is at least once: a retried task may publish a record again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.streaming.batches import read_table


def publish(df: DataFrame, topic: str, servers: str | None = None, folder: str | None = None,
            keep: list[str] | None = None) -> None:
    """Publish the ``value`` column of ``df`` to ``topic`` without a key."""
    if servers:
        (df.select(F.col("value").cast("string").alias("value"))
         .write.format("kafka").option("kafka.bootstrap.servers", servers)
         .option("topic", topic).save())
        return
    if folder is None:
        raise ValueError("pass broker servers or a folder")
    extra = keep if keep is not None else [c for c in df.columns if c != "value"]
    recs = df.select(F.lit(None).cast("binary").alias("key"), F.col("value").cast("string").alias("value"),
                     F.lit(topic).alias("topic"), *extra)
    recs.write.mode("append").parquet(f"{folder}/topic={topic}")


def read_published(spark: SparkSession, topic: str, folder: str) -> DataFrame:
    """Records published to ``topic`` under ``folder`` (source position and value)."""
    return read_table(spark, f"{folder}/topic={topic}", "partition int, offset bigint, value string")
