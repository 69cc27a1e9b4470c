"""Login-line jobs: event-time order checks and repeated-failure alerts.

Lines are ``user,yyyy-MM-dd HH:mm:ss,status`` (status -1 is a failed login).  With
timestamps expected to rise, a valid line whose time is below ``hi`` (the greatest time
of earlier valid lines, any user) is late and dropped before matching.

Kept lines never go back in time along arrival (each is at least every earlier time),
so ordering a user's kept lines by ``(time, line_no)`` is the same as by ``line_no``;
the pattern steps use arrival ranges of ``line_no`` for that reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.parse import with_parsed
from tidemark.operators.arrival import (
    arrival_splits, keyed_running, with_high_water, with_next_in_key,
)
from tidemark.operators.patterns import two_stage_matches
from tidemark.operators.windows import seconds
from tidemark.sources.tables import read_login_lines

FAILED = -1


def valid_logins(spark: SparkSession, tables: str) -> DataFrame:
    raw = read_login_lines(spark, tables).select("line_no", "line")
    parsed = with_parsed(raw, "line").where(F.col("reason").isNull())
    return parsed.select("line_no", F.col("key").alias("user"), "event_time", "ts",
                         F.col("value").alias("status"))


def _progress(spark: SparkSession, tables: str) -> DataFrame:
    splits = arrival_splits(read_login_lines(spark, tables), "line_no")
    rows = with_high_water(valid_logins(spark, tables), "line_no", "ts", splits=splits,
                           identity=["line_no"], keep_bucket=True)
    return rows, splits


def watermark_monotonic(spark: SparkSession, tables: str) -> DataFrame:
    """Each valid line with the zero-delay watermark (``hi - 1 ms``) and whether it is out
    of order (time below ``hi``; equal times are in order)."""
    rows, _ = _progress(spark, tables)
    wm = F.timestamp_micros(F.unix_micros("hi") - 1000)
    late = F.coalesce(F.col("ts") < F.col("hi"), F.lit(False))
    return rows.select("line_no", "user", "ts", wm.alias("watermark"), late.alias("out_of_order"))


def kept_logins(spark: SparkSession, tables: str) -> tuple[DataFrame, list[float]]:
    rows, splits = _progress(spark, tables)
    return rows.where(F.col("hi").isNull() | (F.col("ts") >= F.col("hi"))).drop("hi"), splits


def failure_pairs(rows: DataFrame, limit_us: int, contiguous: bool = True,
                  splits: list[float] | None = None) -> DataFrame:
    """Failed logins that follow on each other, less than ``limit_us`` apart, over kept lines."""
    failed = F.col("status") == FAILED
    out = two_stage_matches(rows, ["user"], ["line_no"], "ts", failed, failed, limit_us,
                            ["line_no", "event_time"], contiguous=contiguous, splits=splits)
    return out.select("user", F.col("line_no").alias("first_line"),
                      F.col("next.line_no").alias("second_line"),
                      F.col("event_time").alias("first_time"),
                      F.col("next.event_time").alias("second_time"))


def login_failure_alert(spark: SparkSession, tables: str, within_s: float = 5) -> DataFrame:
    """Two failed logins in a row of one user, under ``within_s`` apart (strict).

    Any line of the user in between, even a success, breaks the pair; matches overlap.
    """
    kept, splits = kept_logins(spark, tables)
    return failure_pairs(kept, seconds(within_s), True, splits)


def login_failure_repeated(spark: SparkSession, tables: str, within_s: float = 10) -> DataFrame:
    """A failed login and the user's next failed login under ``within_s`` apart; other
    logins may come between."""
    kept, splits = kept_logins(spark, tables)
    return failure_pairs(kept, seconds(within_s), False, splits)


def login_failure_burst(spark: SparkSession, tables: str, gap_s: float = 60,
                        min_failures: int = 3) -> DataFrame:
    """Bursts of failed logins: runs of a user's failures (other logins ignored) in which
    each failure comes less than ``gap_s`` after the previous one, with at least
    ``min_failures`` failures.  One row per burst with its first and last line.

    Runs are found without gathering a user's lines: the next failure of the user marks
    where a run ends, and a running count of run ends numbers the runs.
    """
    kept, splits = kept_logins(spark, tables)
    failures = kept.where(F.col("status") == FAILED).select("user", "line_no", "ts", "event_time")
    nxt = with_next_in_key(failures, ["user"], ["line_no"], ["ts"], splits=splits)
    gap = F.unix_micros(F.col("next.ts")) - F.unix_micros(F.col("ts"))
    ends = nxt.withColumn("_end", F.when(F.col("next").isNull() | (gap >= seconds(gap_s)), 1)
                          .otherwise(0))
    numbered = keyed_running(ends, ["user"], ["line_no"], [("_ends", "sum", F.col("_end"))],
                             splits=splits)
    numbered = numbered.withColumn("_run", F.col("_ends") - F.col("_end"))
    first = F.min(F.struct("line_no", "event_time"))
    last = F.max(F.struct("line_no", "event_time"))
    runs = numbered.groupBy(F.struct("user").alias("_u"), "_run").agg(
        F.count("*").alias("failures"), first.alias("_first"), last.alias("_last"))
    return runs.where(F.col("failures") >= min_failures).select(
        F.col("_u.user").alias("user"), "failures",
        F.col("_first.line_no").alias("first_line"), F.col("_last.line_no").alias("last_line"),
        F.col("_first.event_time").alias("first_time"), F.col("_last.event_time").alias("last_time"))
