"""Runs of consecutive numbers, such as the offsets that a reader has taken in."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.arrival import with_next_in_key

#: Numbers are cut into blocks of 2^16, so that no task orders more than that many at a time.
BLOCK_BITS = 16


def number_runs(df: DataFrame, keys: list[str], number: str) -> DataFrame:
    """The longest runs of consecutive numbers of each key: keys, first, last.

    Repeated numbers count once.  Runs are found block by block; only those that touch the edge
    of a block, two at most, are joined with their neighbours.
    """
    points = df.select(*keys, F.col(number).cast("bigint").alias("_n")).distinct()
    points = points.withColumn("_block", F.shiftright("_n", BLOCK_BITS))
    place = F.row_number().over(Window.partitionBy(*keys, "_block").orderBy("_n"))
    runs = (points.withColumn("_run", F.col("_n") - place).groupBy(*keys, "_block", "_run")
            .agg(F.min("_n").alias("first"), F.max("_n").alias("last")))
    edge = (F.shiftright(F.col("first") - 1, BLOCK_BITS) < F.col("_block")) | (F.shiftright(F.col("last") + 1, BLOCK_BITS) > F.col("_block"))
    return runs.where(~edge).select(*keys, "first", "last").unionByName(joined_runs(runs.where(edge).select(*keys, "first", "last"), keys))


def joined_runs(runs: DataFrame, keys: list[str]) -> DataFrame:
    """Runs (keys, first, last) that don't overlap, with those that follow on each other made one."""
    in_order = Window.partitionBy(*keys).orderBy("first")
    starts = F.coalesce((F.col("first") > F.lag("last").over(in_order) + 1).cast("int"), F.lit(1))
    return (runs.withColumn("_start", starts).withColumn("_run", F.sum("_start").over(in_order))
            .groupBy(*keys, "_run").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("_run"))


def with_missing(runs: DataFrame, keys: list[str]) -> DataFrame:
    """Add missing: how many numbers lie between a run and the key's run before it (0 for its first)."""
    back = with_next_in_key(runs.withColumn("_back", -F.col("first")), keys, ["_back"], ["last"], "_before")
    return back.withColumn("missing", F.coalesce(F.col("first") - F.col("_before.last") - 1, F.lit(0))).drop("_back", "_before")
