"""Key-value hash sink (``HSET hash field value``): a table kept by Spark, or a server.

Values are absolute (counts, latest amounts) and callers hand in one row per field, so writing
the same rows again changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import ship_library
from tidemark.streaming.batches import carried, carry, last_batch

FIELDS = "hash string, field string, value string"


def merge_hash(df: DataFrame, folder: str) -> None:
    """Set every ``(hash, field, value)`` row in the hash table at ``folder``; other fields stay.

    Each merge writes a new state of the table beside the last one, which is there until the
    merge after it.  A merge that fails half-way leaves the last state as it was.
    """
    last = last_batch(df.sparkSession, folder)
    before = carried(df.sparkSession, folder, last, FIELDS).withColumnRenamed("value", "_before")
    merged = df.select("hash", "field", "value").join(before, ["hash", "field"], "full")
    carry(merged.select("hash", "field", F.coalesce("value", "_before").alias("value")), folder, last + 1)


def read_hash(spark: SparkSession, folder: str) -> DataFrame:
    """The hash table at ``folder`` as ``(hash, field, value)`` rows."""
    return carried(spark, folder, last_batch(spark, folder), FIELDS)


class RedisHash:
    """Client for a Redis server (needs the ``redis`` package on the executors)."""

    def __init__(self, host: str, port: int = 6379, password: str | None = None):
        import redis
        self.client = redis.Redis(host=host, port=port, password=password)
        self.pipe = self.client.pipeline(transaction=False)

    def hset(self, name: str, field: str, value: str) -> None:
        self.pipe.hset(name, field, value)

    def close(self) -> None:
        self.pipe.execute()
        self.client.close()


def write_hash(df: DataFrame, client_factory: Callable[[], object]) -> None:
    """Send every ``(hash, field, value)`` row to a server; ``client_factory`` makes one client per task."""
    ship_library(df.sparkSession)

    def write_partition(rows) -> None:
        client = client_factory()
        try:
            for row in rows:
                client.hset(row["hash"], row["field"], row["value"])
        finally:
            client.close()
    df.select("hash", "field", "value").foreachPartition(write_partition)
