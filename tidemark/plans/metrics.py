"""Metric-line jobs: parsing ``key,time,amount`` lines and event-time reports with lateness.

A line is one distinct ``line_no``; ``line_no`` orders arrival.  Event-time progress
``hi`` is the greatest event time among *valid* lines that arrived earlier (any key);
rejected lines never advance it.  Reports use 10 s tumbling windows with a 3 s delay,
optionally 60 s of allowed lateness (see ``tidemark.operators.lateness``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.parse import with_parsed
from tidemark.functions.times import utc_text
from tidemark.operators.arrival import arrival_splits, keyed_running, with_high_water
from tidemark.operators.lateness import window_plan, window_start_us
from tidemark.operators.windows import seconds
from tidemark.session import run_dir
from tidemark.sinks.tables import write_table
from tidemark.sources.tables import read_metric_lines

SIZE = seconds(10)
DELAY = seconds(3)
LATENESS = seconds(60)

# Fixed text of a rendered report line, as the downstream log readers expect it.  The
# character after 窗 is the Kangxi radical U+2F1D, not the ideograph U+53E3.
REPORT_KEY = "分组key:"
REPORT_TOTAL = ",聚合值:"
REPORT_BOUNDS = ",窗⼝开始结束:["
REPORT_TIMES = "),窗⼝所有事件时间:["


class InvalidLineError(ValueError):
    """Raised in strict mode for the first malformed line."""


def parsed_lines(spark: SparkSession, tables: str, check_time: bool = True) -> DataFrame:
    """Raw lines with parsed columns key, event_time, ts, value and reason (null if valid)."""
    raw = read_metric_lines(spark, tables).select("line_no", "line")
    return with_parsed(raw, "line", check_time)


def valid_events(spark: SparkSession, tables: str) -> DataFrame:
    """Valid lines (repeats not yet removed) as ``line_no, key, event_time, ts, value``."""
    return (parsed_lines(spark, tables).where(F.col("reason").isNull())
            .select("line_no", "key", "event_time", "ts", "value"))


def rejected_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Malformed lines with the reason: ``fields``, ``time`` or ``value``."""
    bad = parsed_lines(spark, tables).where(F.col("reason").isNotNull())
    return bad.dropDuplicates(["line_no"]).select("line_no", "line", "reason")


def event_line_rejects(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Write the reject table of malformed lines and return it."""
    out_dir = out_dir or run_dir(spark, "event_line_rejects")
    return write_table(rejected_lines(spark, tables), f"{out_dir}/rejects")


def parse_event_lines(spark: SparkSession, tables: str, strict: bool = False,
                      out_dir: str | None = None) -> DataFrame:
    """Typed events from raw lines; invalid lines go to a reject table.

    In strict mode the job fails on the first invalid line (by arrival) instead.
    """
    if strict:
        first_bad = (parsed_lines(spark, tables).where(F.col("reason").isNotNull())
                     .orderBy("line_no").limit(1).collect())
        if first_bad:
            row = first_bad[0]
            raise InvalidLineError(f"line {row['line_no']} rejected ({row['reason']}): {row['line']!r}")
    out_dir = out_dir or run_dir(spark, "parse_event_lines")
    events = valid_events(spark, tables).dropDuplicates(["line_no"])
    if not strict:
        write_table(rejected_lines(spark, tables), f"{out_dir}/rejects")
    return write_table(events, f"{out_dir}/events")


def _progress(spark: SparkSession, tables: str, splits: list[float] | None = None) -> DataFrame:
    # Arrival ranges are balanced on the raw arrival column; no parsing needed for that.
    splits = splits or arrival_splits(read_metric_lines(spark, tables), "line_no")
    return with_high_water(valid_events(spark, tables), "line_no", "ts", splits=splits,
                           identity=["line_no"])


def watermark_bounded(spark: SparkSession, tables: str, delay_s: float = 3) -> DataFrame:
    """Event-time progress seen by each valid line: ``hi - delay - 1 ms`` (null at first)."""
    rows = _progress(spark, tables)
    wm = F.timestamp_micros(F.unix_micros("hi") - seconds(delay_s) - 1000)
    return rows.select("line_no", "key", "ts", wm.alias("watermark"))


def _tumbling(spark: SparkSession, tables: str, lateness: int, splits: list[float] | None = None) -> DataFrame:
    rows = _progress(spark, tables, splits)
    return rows.withColumn("_w", window_plan(F.col("ts"), F.col("hi"), SIZE, SIZE, DELAY, lateness))


def _report(rows: DataFrame) -> DataFrame:
    times = F.transform(F.array_sort(F.collect_list(F.struct("line_no", "event_time"))),
                        lambda x: x["event_time"])
    out = rows.groupBy("key", F.col("_w.pane").alias("_ws")).agg(
        F.sum(F.col("value").cast("bigint")).alias("total"), times.alias("event_times"))
    return out.select("key", "total", utc_text(F.timestamp_micros("_ws")).alias("start_time"),
                      utc_text(F.timestamp_micros(F.col("_ws") + SIZE)).alias("end_time"),
                      "event_times")


def tumbling_event_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per key and 10 s window: total and event times (arrival order); lines later than the
    3 s delay are dropped."""
    rows = _tumbling(spark, tables, 0)
    return _report(rows.where(F.col("_w.n_excluded") == 0))


def tumbling_event_report_late(spark: SparkSession, tables: str) -> DataFrame:
    """The 10 s report when lines up to 60 s late still update their window (final state)."""
    rows = _tumbling(spark, tables, LATENESS)
    return _report(rows.where(F.col("_w.n_excluded") == 0))


def late_drop(spark: SparkSession, tables: str) -> DataFrame:
    """Valid lines the no-lateness report discards."""
    rows = _tumbling(spark, tables, 0)
    return rows.where(F.col("_w.n_excluded") == 1).select("line_no", "key", "event_time", "value")


def diverted_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Valid lines too late even with 60 s of lateness: the report's side output."""
    rows = _tumbling(spark, tables, LATENESS)
    return rows.where(F.col("_w.n_excluded") == 1).select("line_no", "key", "event_time", "value")


def late_side_output(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Write the side output of the late-tolerant report to its own late table and return it."""
    out_dir = out_dir or run_dir(spark, "late_side_output")
    return write_table(diverted_lines(spark, tables), f"{out_dir}/late")


def late_refire(spark: SparkSession, tables: str) -> DataFrame:
    """Every emission of the late-tolerant report: the on-time result of a window
    (``trigger_line`` null), then the full updated total at each accepted late line."""
    splits = arrival_splits(read_metric_lines(spark, tables), "line_no")
    rows = _tumbling(spark, tables, LATENESS, splits).select(
        "key", F.col("_w.pane").alias("_ws"), "line_no", F.col("value").cast("bigint").alias("value"), "_w")
    window = F.struct("key", "_ws")
    on_time = rows.where(F.col("_w.n_not_on_time") == 0).groupBy("key", "_ws").agg(F.sum("value").alias("total"))
    late = rows.where((F.col("_w.n_not_on_time") == 1) & (F.col("_w.n_excluded") == 0)).drop("_w")
    # A window with very many late lines is added up in arrival ranges.
    added = keyed_running(late, ["key", "_ws"], ["line_no"], [("added", "sum", F.col("value"))], splits=splits)
    updates = (added.withColumn("_k", window).join(on_time.select(window.alias("_k"), "total"), "_k", "left")
               .select("key", "_ws", F.col("line_no").alias("trigger_line"), (F.coalesce("total", F.lit(0)) + F.col("added")).alias("total")))
    out = on_time.withColumn("trigger_line", F.lit(None).cast("bigint")).unionByName(updates)
    return out.select("key", utc_text(F.timestamp_micros("_ws")).alias("start_time"),
                      utc_text(F.timestamp_micros(F.col("_ws") + SIZE)).alias("end_time"), "trigger_line", "total")


def event_report_lines(spark: SparkSession, tables: str) -> DataFrame:
    """The late-tolerant report rendered as one text line per key and window."""
    rep = tumbling_event_report_late(spark, tables)
    line = F.concat(F.lit(REPORT_KEY), F.col("key"), F.lit(REPORT_TOTAL), F.col("total").cast("string"),
                    F.lit(REPORT_BOUNDS), F.col("start_time"), F.lit("~"), F.col("end_time"),
                    F.lit(REPORT_TIMES), F.array_join("event_times", ", "), F.lit("]"))
    return rep.select("key", "start_time", line.alias("report"))


def sliding_event_count(spark: SparkSession, tables: str, size_s: float = 60,
                        slide_s: float = 5) -> DataFrame:
    """Lines per key in 60 s windows every 5 s, 3 s delay and 60 s lateness; final counts."""
    size, slide = seconds(size_s), seconds(slide_s)
    rows = _progress(spark, tables)
    rows = rows.withColumn("_w", window_plan(F.col("ts"), F.col("hi"), size, slide, DELAY, LATENESS))
    counted = rows.where(F.col("_w.n_excluded") < F.col("_w.n"))
    panes = counted.groupBy("key", F.col("_w.pane").alias("pane"), F.col("_w.n_excluded").alias("skip"),
                            F.col("_w.n").alias("n")).count()
    fanned = panes.withColumn("_j", F.explode(F.sequence("skip", F.col("n") - 1)))
    fanned = fanned.withColumn("_ws", window_start_us(F.col("pane"), F.col("_j"), size, slide))
    out = fanned.groupBy("key", "_ws").agg(F.sum("count").alias("count"))
    return out.select("key", utc_text(F.timestamp_micros("_ws")).alias("start_time"),
                      utc_text(F.timestamp_micros(F.col("_ws") + size)).alias("end_time"), "count")


def usable_amounts(spark: SparkSession, tables: str) -> DataFrame:
    """Lines with at least three fields and an integer third field (time not checked)."""
    return (parsed_lines(spark, tables, check_time=False).where(F.col("reason").isNull())
            .select("line_no", "key", "value"))


def running_max_rows(lines: DataFrame, splits: list[float] | None = None) -> DataFrame:
    """``(line_no, key, max_value)``: the key's greatest value up to each line."""
    out = keyed_running(lines, ["key"], ["line_no"], [("max_value", "max", F.col("value"))],
                        splits=splits, identity=["line_no"])
    return out.select("line_no", "key", "max_value")


def state_running_max(spark: SparkSession, tables: str) -> DataFrame:
    """For every usable amount line, its key and the key's highest amount so far."""
    splits = arrival_splits(read_metric_lines(spark, tables), "line_no")
    return running_max_rows(usable_amounts(spark, tables), splits)
