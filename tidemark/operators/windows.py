"""Epoch-aligned time windows, count windows and sliding-window pane aggregation.

Window arithmetic is done on integer microseconds (floor division through ``pmod``),
so bounds are exact and no ``Expand`` of every row into every window is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.arrival import MERGE

US = 1_000_000


def seconds(s: float) -> int:
    """Microseconds in ``s`` seconds."""
    return int(round(s * US))


def floor_to(us: Column, step_us: int) -> Column:
    """Round microseconds down to a multiple of ``step_us`` (also for times before 1970)."""
    return us - F.pmod(us, F.lit(step_us))


def tumbling_agg(df: DataFrame, keys: list[str], ts_col: str, size_us: int,
                 aggs: list[Column]) -> DataFrame:
    """Aggregate per key and tumbling window ``[start, start + size)``; empty windows give no row."""
    start_us = floor_to(F.unix_micros(F.col(ts_col)), size_us)
    out = (df.where(F.col(ts_col).isNotNull())
           .withColumn("_ws", start_us)
           .groupBy(*keys, "_ws").agg(*aggs))
    return (out.withColumn("window_start", F.timestamp_micros("_ws"))
            .withColumn("window_end", F.timestamp_micros(F.col("_ws") + size_us))
            .drop("_ws"))


def sliding_agg(df: DataFrame, keys: list[str], ts_col: str, size_us: int, slide_us: int,
                partials: list[tuple[str, str, Column]]) -> DataFrame:
    """Aggregate per key and sliding window (``size`` every ``slide``), via panes.

    Rows are first combined per ``slide``-long pane, then each pane's partial result is
    fanned out to the ``size / slide`` windows covering it and merged.  ``partials`` are
    ``(name, kind, expr)`` with kind ``sum``, ``min`` or ``max`` (mergeable aggregates).
    """
    if size_us % slide_us:
        raise ValueError("the slide must divide the window size")
    m = size_us // slide_us
    merge = {"sum": F.sum, "min": F.min, "max": F.max}
    panes = (df.where(F.col(ts_col).isNotNull())
             .withColumn("_pane", floor_to(F.unix_micros(F.col(ts_col)), slide_us))
             .groupBy(*keys, "_pane")
             .agg(*[merge[kind](expr).alias(name) for name, kind, expr in partials]))
    fanned = panes.withColumn("_j", F.explode(F.sequence(F.lit(0), F.lit(m - 1))))
    fanned = fanned.withColumn("_ws", F.col("_pane") + (F.col("_j") + 1) * slide_us - size_us)
    out = fanned.groupBy(*keys, "_ws").agg(
        *[merge[kind](F.col(name)).alias(name) for name, kind, _ in partials])
    return (out.withColumn("window_start", F.timestamp_micros("_ws"))
            .withColumn("window_end", F.timestamp_micros(F.col("_ws") + size_us))
            .drop("_ws"))


def long_sliding_agg(df: DataFrame, keys: list[str], ts_col: str, size_us: int, slide_us: int,
                     partials: list[tuple[str, str, Column]]) -> DataFrame:
    """The result of `sliding_agg`, for windows that are thousands of slides long.

    Time is cut into blocks as long as a window, so a window is the end of one block and the
    beginning of the next.  Running aggregates from a block's either end give both halves of every
    window, in two rows for each window however long it is.  A task orders one key's panes of one
    block at a time, ``size / slide`` at most.
    """
    if size_us % slide_us:
        raise ValueError("the slide must divide the window size")
    panes = (df.where(F.col(ts_col).isNotNull())
             .withColumn("_pane", floor_to(F.unix_micros(F.col(ts_col)), slide_us)).groupBy(*keys, "_pane")
             .agg(*[MERGE[kind](expr).alias(name) for name, kind, expr in partials])
             .withColumn("_block", floor_to(F.col("_pane"), size_us)))
    block = Window.partitionBy(*keys, "_block").orderBy("_pane")
    # Both run from an end of the block: Spark adds a row to such a frame, but would add up one
    # that reaches to the far end anew for every row.
    before, after = (Window.partitionBy(*keys, "_block").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
                     for order in ("_pane", F.desc("_pane")))
    panes = panes.select(
        *keys, "_pane", *[F.struct(*[MERGE[kind](name).over(half).alias(name) for name, kind, _ in partials]).alias(alias)
                          for alias, half in (("_head", before), ("_tail", after))],
        (F.coalesce(F.lag("_pane").over(block), F.col("_block") - slide_us) + slide_us).alias("_since"),
        # The whole block is the tail of the window that starts with it.
        F.coalesce(F.lead("_pane").over(block), F.col("_block") + size_us - slide_us).alias("_until"))
    tails = F.transform(F.sequence("_since", "_pane", F.lit(slide_us)), lambda at: F.struct(at.alias("_ws"), F.col("_tail").alias("_half")))
    heads = F.transform(F.sequence(F.col("_pane") + slide_us, F.greatest("_until", F.col("_pane") + slide_us), F.lit(slide_us)),
                        lambda at: F.struct((at - size_us).alias("_ws"), F.col("_head").alias("_half")))
    halves = F.concat(tails, F.when(F.col("_until") > F.col("_pane"), heads).otherwise(F.slice(heads, 1, 0)))
    out = panes.select(*keys, F.inline(halves)).groupBy(*keys, "_ws").agg(
        *[MERGE[kind](f"_half.{name}").alias(name) for name, kind, _ in partials])
    return (out.withColumn("window_start", F.timestamp_micros("_ws"))
            .withColumn("window_end", F.timestamp_micros(F.col("_ws") + size_us)).drop("_ws"))
