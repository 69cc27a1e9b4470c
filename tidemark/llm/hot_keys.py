"""Joins on keys of which a few may hold most rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A key is common if it holds over one in so many rows, so there are no more common keys than that.
COMMON_KEYS = 1000


def join_counted(rows: DataFrame, table: DataFrame, keys: list[str], spread: Column | str, count: str = "n", how: str = "left") -> DataFrame:
    """Join ``rows`` with a table of one row per key, without sending a common key to one task.

    ``table`` has the key columns, ``count`` (how many of ``rows`` may have that key) and values;
    it is read three times, so hand in a written or checkpointed one.  The few common keys are
    copied to every task, where their rows are joined in place and then dealt by ``spread``; only
    other rows meet by key.  ``how`` is left or inner.  Adds the values, not ``count``.  Null keys match nothing.
    """
    values = [c for c in table.columns if c not in (*keys, count)]
    limit = (table.agg(F.sum(count)).first()[0] or 0) / COMMON_KEYS
    body = F.struct(F.lit(True).alias("_found"), *values)
    common = table.where(F.col(count) > limit).select(*keys, body.alias("_common"))
    others = table.where(F.col(count) <= limit).select(*keys, F.xxhash64(*keys).alias("_deal"), body.alias("_other"))
    placed = rows.join(F.broadcast(common), keys, "left")
    # Rows that found their key match nothing in the second join, wherever they go.  Others carry a hash
    # of their key: Spark would take a constant out of the join's keys and send common rows by key again.
    placed = placed.withColumn("_deal", F.when(F.col("_common").isNull(), F.xxhash64(*keys)).otherwise(F.xxhash64(spread)))
    joined = placed.join(others, [*keys, "_deal"], "left").withColumn("_value", F.coalesce("_common", "_other"))
    if how == "inner":
        joined = joined.where(F.col("_value").isNotNull())
    return joined.select(*rows.columns, *(F.col(f"_value.{c}").alias(c) for c in values))
