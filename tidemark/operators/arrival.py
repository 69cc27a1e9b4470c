"""Arrival-ordered scans without a single-partition window.

Many results depend on arrival order across *all* keys: the greatest event time seen
so far, a key's running total, the next row of a user.  A window with no partition
key, or one partitioned by a hot key, would send a third of the data to one task.

Instead rows are cut into contiguous ranges of the arrival column (balanced by a small
sample), each range is scanned in parallel, and the small table of
per-range summaries is scanned in order and joined back as a carry.  The range count
follows ``spark.sql.shuffle.partitions``, so the carry table has a fixed size bound
and can be broadcast safely.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"
#: Rows looked at for each range; they only decide how even the ranges are.
ROWS_SAMPLED = 250


def arrival_splits(df: DataFrame, order_col: str, buckets: int | None = None) -> list[float]:
    """Split points that cut ``order_col`` into ranges of about equal row count.

    There is one range per shuffle partition unless ``buckets`` says otherwise.  The points
    come from a few hundred rows per range, chosen by a hash of the column, so the driver gets
    a small, known number of values.  Any points give the same results.
    """
    n = max(2, buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    order = F.col(order_col).cast("double").alias("x")
    one_in = max(1, df.count() // (ROWS_SAMPLED * n))
    x = df.select(order).where("x is not null").where(F.pmod(F.xxhash64("x"), F.lit(one_in)) == 0).toArrow()["x"].to_numpy()
    points = np.unique(np.quantile(x, np.arange(1, n) / n, method="nearest")).tolist() if len(x) else [0.0]
    return [-math.inf, *points, math.inf]


def with_bucket(df: DataFrame, order_col: str, splits: list[float]) -> DataFrame:
    """Add ``_bucket``: the index of the arrival range holding each row (monotone in order).

    Rows that have it already keep it, so that later steps can use the same partitioning.
    """
    if BUCKET in df.columns:
        return df
    tmp = "_order_double"
    out = Bucketizer(splits=splits, inputCol=tmp, outputCol=BUCKET).transform(
        df.withColumn(tmp, F.col(order_col).cast("double")))
    return out.withColumn(BUCKET, F.col(BUCKET).cast("int")).drop(tmp)


def _drop_repeats(df: DataFrame, window, identity: list[str]) -> DataFrame:
    ident = F.struct(*identity)
    marked = df.withColumn("_prev_identity", F.lag(ident).over(window))
    prev = F.col("_prev_identity")
    return marked.where(prev.isNull() | (prev != ident)).drop("_prev_identity")


def with_high_water(df: DataFrame, order_col: str, time_col: str, out_col: str = "hi",
                    splits: list[float] | None = None,
                    identity: list[str] | None = None, initial: int | None = None,
                    keep_bucket: bool = False) -> DataFrame:
    """Add ``out_col``: the greatest ``time_col`` among rows with a smaller ``order_col``.

    Null for the first row, or ``initial`` (epoch microseconds; progress carried from earlier
    input, as in a stream's previous micro-batches).  Rows whose ``time_col`` is null never raise it.  With
    ``identity``, rows repeating the previous row's identity columns (exact repeated
    deliveries, adjacent in arrival order) are dropped in the same pass.  ``keep_bucket``
    leaves the arrival range in ``_bucket`` for a following step over the same ranges.
    """
    if splits is None:
        splits = arrival_splits(df, order_col)
    bucketed = with_bucket(df, order_col, splits)
    order = [order_col] + [c for c in (identity or []) if c != order_col]
    w = Window.partitionBy(BUCKET).orderBy(*order)
    rows = _drop_repeats(bucketed, w, order) if identity else bucketed
    local = F.max(time_col).over(w.rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("_local_hi", local)
    # Per-range maxima come straight from the scan: repeats don't change a maximum, so each
    # task sends one row per range.  One task then orders a row per range.
    tops = bucketed.groupBy(BUCKET).agg(F.max(time_col).alias("_top"))
    carry = tops.select(
        BUCKET,
        F.max("_top").over(Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1))
        .alias("_carry"))
    out = rows.join(F.broadcast(carry), BUCKET, "left")
    start = F.timestamp_micros(F.lit(initial).cast("bigint"))
    return (out.withColumn(out_col, F.greatest("_local_hi", "_carry", start))
            .drop("_local_hi", "_carry", *([] if keep_bucket else [BUCKET])))


#: Aggregates whose partial results merge by the same aggregate.
MERGE = {"sum": F.sum, "max": F.max, "min": F.min}


def _combine(kind: str, carry: Column, local: Column) -> Column:
    if kind == "sum":
        return F.coalesce(carry, F.lit(0)) + local
    if kind == "max":
        return F.greatest(carry, local)
    return F.least(carry, local)


def keyed_running(df: DataFrame, keys: list[str], order: list[str],
                  measures: list[tuple[str, str, Column]],
                  splits: list[float] | None = None,
                  identity: list[str] | None = None) -> DataFrame:
    """Running aggregates per key in arrival order, one output per input row.

    ``measures`` are ``(name, kind, expr)`` with kind ``sum``, ``max`` or ``min``; the
    value at a row covers the key's rows up to and including it.  ``min`` and ``max``
    over a struct give first-row and max-by semantics.  Keys compare null-safely (a null
    key is a key of its own).  A hot key is split over arrival ranges, each scanned in
    parallel, and the ranges' totals are carried forward from a small per-key table.
    ``identity`` drops exact repeated deliveries in the same pass.
    """
    order_col = order[0]
    if splits is None:
        splits = arrival_splits(df, order_col)
    keyed = with_bucket(df.withColumn("_k", F.struct(*keys)), order_col, splits)
    w = Window.partitionBy("_k", BUCKET).orderBy(*order)
    if identity:
        keyed = _drop_repeats(keyed, w, order + [c for c in identity if c not in order])
    frame = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = keyed.select("*", *[MERGE[kind](expr).over(frame).alias(f"_r_{name}")
                               for name, kind, expr in measures])
    cells = rows.groupBy("_k", BUCKET).agg(
        *[MERGE[kind](expr).alias(f"_c_{name}") for name, kind, expr in measures])
    before = Window.partitionBy("_k").orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = cells.select("_k", BUCKET, *[
        MERGE[kind](F.col(f"_c_{name}")).over(before).alias(f"_carry_{name}")
        for name, kind, _ in measures])
    out = rows.join(carry, ["_k", BUCKET], "left")
    out = out.select("*", *[_combine(kind, F.col(f"_carry_{name}"), F.col(f"_r_{name}")).alias(name)
                            for name, kind, _ in measures])
    drop = ["_k", BUCKET] + [f"_{p}_{name}" for name, _, _ in measures for p in ("r", "carry")]
    return out.drop(*drop)


def with_next_in_key(df: DataFrame, keys: list[str], order: list[str], payload: list[str],
                     out_col: str = "next", splits: list[float] | None = None) -> DataFrame:
    """Add ``out_col``: a struct of ``payload`` from the key's next row in ``order``.

    Null for a key's last row.  The lookup crosses arrival ranges through a small
    per-key table of each range's first row, so a hot key never lands in one task.
    """
    order_col = order[0]
    if splits is None:
        splits = arrival_splits(df, order_col)
    keyed = with_bucket(df.withColumn("_k", F.struct(*keys)), order_col, splits)
    w = Window.partitionBy("_k", BUCKET).orderBy(*order)
    body = F.struct(*[F.col(c) for c in payload])
    rows = keyed.withColumn("_lead", F.lead(body).over(w))
    firsts = rows.groupBy("_k", BUCKET).agg(
        F.min(F.struct(*[F.col(c) for c in order], body.alias("_body"))).alias("_first"))
    following = firsts.select(
        "_k", BUCKET,
        F.lead(F.col("_first._body")).over(Window.partitionBy("_k").orderBy(BUCKET))
        .alias("_following"))
    out = rows.join(following, ["_k", BUCKET], "left")
    return (out.withColumn(out_col, F.coalesce("_lead", "_following"))
            .drop("_k", BUCKET, "_lead", "_following"))
