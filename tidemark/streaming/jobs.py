"""Streaming jobs.  Each ``start_*`` takes a streaming DataFrame and folders for output
and checkpoint, and returns the running query; each ``*_table`` reads the job's final
result.  Stopping a query at any point and starting it again with the same checkpoint
gives the same final result as one uninterrupted run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tidemark.functions.parse import with_parsed
from tidemark.functions.text import prefixed
from tidemark.functions.times import utc_text
from tidemark.operators.arrival import with_high_water
from tidemark.operators.custom import window_custom
from tidemark.operators.lateness import window_plan
from tidemark.operators.windows import floor_to, seconds, sliding_agg
from tidemark.plans import access_logs as logs_plan
from tidemark.plans import logins as logins_plan
from tidemark.plans import metrics as metrics_plan
from tidemark.plans.orders import COUNTER_HASH, jdbc_rows, order_counts
from tidemark.sinks.jdbc import append_jdbc, append_once
from tidemark.sinks.kv import merge_hash, read_hash
from tidemark.sinks.topics import publish, read_published
from tidemark.sources.tables import ACCESS_LOGS, COURSE_ORDERS
from tidemark.streaming import stateful
from tidemark.streaming.batches import (
    carried, carried_max, carry, keep_windows, last_batch, progress, read_batches, read_table, save_progress, settle,
    settled_and_open, sized_for, start_batches, stream_partitions, write_batch,
)
from tidemark.streaming.seen import new_numbers, unseen

URL_COUNTS = "url string, _ws bigint, count bigint"
STATUS_COUNTS = "url string, http_code int, _ws bigint, count bigint"
REPORT = "key string, _ws bigint, total bigint, times array<struct<line_no: bigint, event_time: string>>"
SIDE_TABLES = {"late": "line_no bigint, key string, event_time string, value int", "rejects": "line_no bigint, line string, reason string"}
INGEST_WINDOWS = ("title string, _ws bigint, money bigint, first struct<seq: bigint, trade_no: string, user_id: bigint, create_time: timestamp>, "
                  "known struct<seq: bigint, create_time: timestamp>")


def _ended(top: int | None, after_start_us: int) -> Column:
    """Whether progress ``top`` is at least this long after a window's start ``_ws``."""
    return F.lit(False) if top is None else F.col("_ws") + after_start_us <= F.lit(top)


# ----------------------------------------------------------------- pass-through sources

def start_copy(stream: DataFrame, out_path: str, checkpoint: str,
               available_now: bool = True) -> StreamingQuery:
    """Land a stream in a parquet table (the file sink commits each batch exactly once)."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.format("parquet").start(out_path)


def copied_table(spark: SparkSession, out_path: str, schema: str | StructType) -> DataFrame:
    return read_table(spark, out_path, schema)


# ----------------------------------------------------------------- access logs

def start_access_log_ingest(logs: DataFrame, out_dir: str, checkpoint: str,
                            available_now: bool = True) -> StreamingQuery:
    """Clean and quarantine tables from a stream of access logs, once per request."""
    distinct = logs.dropDuplicates(["seq"])

    def step(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_batch(logs_plan.usable(batch), f"{out_dir}/clean", batch_id)
        bad = logs_plan.quarantine_rows(batch.select("seq", "url", "create_time"))
        write_batch(bad, f"{out_dir}/quarantine", batch_id)
        batch.unpersist()
    return start_batches(distinct, checkpoint, available_now, step)


def ingested_tables(spark: SparkSession, out_dir: str) -> tuple[DataFrame, DataFrame]:
    clean = read_batches(spark, f"{out_dir}/clean", ACCESS_LOGS)
    bad = read_batches(spark, f"{out_dir}/quarantine", "seq bigint, url string, create_time timestamp, reason string")
    return clean.drop("batch_id"), bad.drop("batch_id")


def start_url_monitor(logs: DataFrame, out_dir: str, checkpoint: str, by_status: bool = True,
                      available_now: bool = True) -> StreamingQuery:
    """Monitoring counts (60 s windows every 5 s, 3 s delay, 60 s lateness) on a stream.

    Each micro-batch judges lateness against the greatest event time of all earlier
    requests (carried from earlier batches plus earlier rows of the batch).  Windows that
    no request can enter any more go to the final table; counts of the others are carried on.
    Repeated requests are told by the ``seq`` numbers taken in so far, in a table of their own.
    """
    keys = ["url", "http_code"] if by_status else ["url"]
    cols = ["seq", "url", "http_code", "create_time", "user_id", "title"]

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        with sized_for(batch):
            initial = carried_max(spark, f"{out_dir}/progress", batch_id)
            rows = logs_plan.plan_windows(new_numbers(batch, "seq", f"{out_dir}/seen", batch_id), initial).persist()
            top = progress(rows, "create_time", initial)
            spans = logs_plan.window_spans(rows, keys).unionByName(_open_spans(spark, out_dir, batch_id, keys))
            keep_windows(logs_plan.counted_windows(spans, keys), out_dir, batch_id,
                         _ended(top, logs_plan.WINDOW + logs_plan.DELAY + logs_plan.LATENESS))
            late = rows.where(F.col("_w.n_excluded") == F.col("_w.n")).select(*cols)
            write_batch(late, f"{out_dir}/late", batch_id)
            save_progress(spark, f"{out_dir}/progress", batch_id, top)
            rows.unpersist()
    return start_batches(logs_plan.usable(logs).select(*cols), checkpoint, available_now, step)


def _open_spans(spark: SparkSession, out_dir: str, batch_id: int, keys: list[str]) -> DataFrame:
    """Counts carried on by the batch before, each as a span of one window."""
    before = carried(spark, f"{out_dir}/open", batch_id - 1, STATUS_COUNTS if "http_code" in keys else URL_COUNTS)
    return before.select(*keys, F.col("_ws").alias("_first"), F.col("_ws").alias("_last"), "count")


def monitor_table(spark: SparkSession, out_dir: str, by_status: bool = True) -> DataFrame:
    """Window counts: final ones, and those so far of windows that may still change."""
    keys = ["url", "http_code"] if by_status else ["url"]
    return logs_plan.format_counts(settled_and_open(spark, out_dir, STATUS_COUNTS if by_status else URL_COUNTS), keys)


def start_status_updates(logs: DataFrame, out_dir: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Append every result of status monitoring to a table as it arises.

    A window's on-time count is appended once progress has passed the window's end and the
    delay, and one more row for each late request that is still accepted.  Requests too late
    for every window go to the ``late`` table.  Counts of windows that may still change are
    carried on.
    """
    keys = ["url", "http_code"]
    on_time_until = logs_plan.WINDOW + logs_plan.DELAY

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        with sized_for(batch):
            initial = carried_max(spark, f"{out_dir}/progress", batch_id)
            rows = logs_plan.plan_windows(new_numbers(batch, "seq", f"{out_dir}/seen", batch_id), initial).persist()
            top = progress(rows, "create_time", initial)
            updates = logs_plan.late_updates(rows, keys).persist()
            spans = logs_plan.window_spans(rows, keys, "n_not_on_time").unionByName(_open_spans(spark, out_dir, batch_id, keys))
            base = logs_plan.counted_windows(spans, keys).persist()
            closed_now = _ended(top, on_time_until) & ~_ended(initial, on_time_until)
            firsts = base.where(closed_now).withColumn("trigger_seq", F.lit(None).cast("bigint"))
            write_batch(firsts.unionByName(logs_plan.with_base(updates, base, keys)), f"{out_dir}/final", batch_id)
            added = updates.groupBy(*keys, "_ws").agg(F.count("*").alias("count"))
            counts = base.unionByName(added).groupBy(*keys, "_ws").agg(F.sum("count").alias("count"))
            carry(counts.where(~_ended(top, on_time_until + logs_plan.LATENESS)), f"{out_dir}/open", batch_id)
            late = rows.where(F.col("_w.n_excluded") == F.col("_w.n")).select(*logs_plan.LATE_COLUMNS)
            write_batch(late, f"{out_dir}/late", batch_id)
            save_progress(spark, f"{out_dir}/progress", batch_id, top)
            for kept in (base, updates, rows):
                kept.unpersist()
    return start_batches(logs_plan.usable(logs).select(*logs_plan.LATE_COLUMNS), checkpoint, available_now, step)


def status_updates_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """All results so far, with the batch that appended each; windows that are still open give
    their on-time count."""
    last = last_batch(spark, f"{out_dir}/progress")
    top = carried_max(spark, f"{out_dir}/progress", last + 1)
    now = (carried(spark, f"{out_dir}/open", last, STATUS_COUNTS).where(~_ended(top, logs_plan.WINDOW + logs_plan.DELAY))
           .withColumn("trigger_seq", F.lit(None).cast("bigint")).withColumn("batch_id", F.lit(last).cast("bigint")))
    rows = read_batches(spark, f"{out_dir}/final", f"{STATUS_COUNTS}, trigger_seq bigint", before=last + 1)
    out = logs_plan.format_firings(rows.unionByName(now))
    return out.select("url", "code", "start_time", "end_time", "trigger_seq", "count", "batch_id")


def side_table(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """A side table of an event-time stream of lines: ``late`` or ``rejects``."""
    return read_batches(spark, f"{out_dir}/{name}", SIDE_TABLES[name]).drop("batch_id")


# ----------------------------------------------------------------- metric lines

def start_event_report(lines: DataFrame, out_dir: str, checkpoint: str,
                       available_now: bool = True,
                       lateness_us: int | None = None) -> StreamingQuery:
    """The 10 s report on a stream of lines, with reject and late tables.

    ``lateness_us`` defaults to 60 s; with 0 the late table holds the lines the report
    drops (later than the 3 s delay).
    """
    lateness = metrics_plan.LATENESS if lateness_us is None else lateness_us
    distinct = lines.select("line_no", "line", "received_at").dropDuplicates(["line_no"]).select("line_no", "line")

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parsed = with_parsed(batch, "line").persist()
        write_batch(parsed.where(F.col("reason").isNotNull()).select("line_no", "line", "reason"),
                    f"{out_dir}/rejects", batch_id)
        valid = parsed.where(F.col("reason").isNull()).select("line_no", "key", "event_time", "ts", "value")
        initial = carried_max(spark, f"{out_dir}/progress", batch_id)
        rows = with_high_water(valid, "line_no", "ts", identity=["line_no"], initial=initial)
        rows = rows.withColumn("_w", window_plan(F.col("ts"), F.col("hi"), metrics_plan.SIZE,
                                                 metrics_plan.SIZE, metrics_plan.DELAY,
                                                 lateness)).persist()
        part = (rows.where(F.col("_w.n_excluded") == 0)
                .groupBy("key", F.col("_w.pane").alias("_ws"))
                .agg(F.sum(F.col("value").cast("bigint")).alias("total"),
                     F.collect_list(F.struct("line_no", "event_time")).alias("times")))
        top = progress(valid, "ts", initial)
        settle(part, ["key", "_ws"], [F.sum("total").alias("total"), F.flatten(F.collect_list("times")).alias("times")],
               out_dir, batch_id, _ended(top, metrics_plan.SIZE + metrics_plan.DELAY + lateness))
        late = rows.where(F.col("_w.n_excluded") == 1).select("line_no", "key", "event_time", "value")
        write_batch(late, f"{out_dir}/late", batch_id)
        save_progress(spark, f"{out_dir}/progress", batch_id, top)
        rows.unpersist()
        parsed.unpersist()
    return start_batches(distinct, checkpoint, available_now, step)


def event_report_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The report: final windows, and the current state of those that may still change."""
    merged = settled_and_open(spark, out_dir, REPORT).withColumn("_times", F.array_sort("times"))
    return merged.select("key", "total", utc_text(F.timestamp_micros("_ws")).alias("start_time"),
                         utc_text(F.timestamp_micros(F.col("_ws") + metrics_plan.SIZE)).alias("end_time"),
                         F.transform("_times", lambda x: x["event_time"]).alias("event_times"))


def start_watermarks(lines: DataFrame, out_dir: str, checkpoint: str, delay_us: int,
                     available_now: bool = True) -> StreamingQuery:
    """Per valid line: its event time, the watermark it sees (greatest earlier event time
    minus ``delay_us`` and 1 ms) and whether it is behind that progress."""
    distinct = lines.select("line_no", "line", "received_at").dropDuplicates(["line_no"]).select("line_no", "line")

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        valid = (with_parsed(batch, "line").where(F.col("reason").isNull())
                 .select("line_no", "key", "ts")).persist()
        initial = carried_max(spark, f"{out_dir}/progress", batch_id)
        rows = with_high_water(valid, "line_no", "ts", identity=["line_no"], initial=initial)
        marks = rows.select("line_no", "key", "ts",
                            F.timestamp_micros(F.unix_micros("hi") - delay_us - 1000).alias("watermark"),
                            F.coalesce(F.col("ts") < F.col("hi"), F.lit(False)).alias("out_of_order"))
        write_batch(marks, f"{out_dir}/marks", batch_id)
        save_progress(spark, f"{out_dir}/progress", batch_id, progress(valid, "ts", initial))
        valid.unpersist()
    return start_batches(distinct, checkpoint, available_now, step)


def watermark_table(spark: SparkSession, out_dir: str) -> DataFrame:
    marks = "line_no bigint, key string, ts timestamp, watermark timestamp, out_of_order boolean"
    return read_batches(spark, f"{out_dir}/marks", marks).drop("batch_id")


def start_keyed_state(lines: DataFrame, out_path: str, checkpoint: str, fn, schema: StructType,
                      available_now: bool = True) -> StreamingQuery:
    """Run ``fn(state, line) -> (state, rows)`` over usable amount lines, with a saved state per key."""
    parsed = with_parsed(lines.select("line_no", "line").dropDuplicates(["line_no"]), "line", check_time=False)
    usable = parsed.where(F.col("reason").isNull()).select("line_no", "key", "value")
    return start_copy(stateful.keyed_state_stream(usable, "key", "line_no", fn, schema), out_path, checkpoint, available_now)


# ----------------------------------------------------------------- login lines

def start_login_stage(lines: DataFrame, out_dir: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """First step of login alerts: valid lines not behind event-time progress, per batch."""
    distinct = lines.select("line_no", "line", "received_at").dropDuplicates(["line_no"]).select("line_no", "line")

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parsed = with_parsed(batch, "line").where(F.col("reason").isNull())
        valid = parsed.select("line_no", F.col("key").alias("user"), "event_time", "ts",
                              F.col("value").alias("status")).persist()
        initial = carried_max(spark, f"{out_dir}/progress", batch_id)
        rows = with_high_water(valid, "line_no", "ts", identity=["line_no"], initial=initial)
        kept = rows.where(F.col("hi").isNull() | (F.col("ts") >= F.col("hi"))).drop("hi")
        write_batch(kept, f"{out_dir}/kept", batch_id)
        save_progress(spark, f"{out_dir}/progress", batch_id, progress(valid, "ts", initial))
        valid.unpersist()
    return start_batches(distinct, checkpoint, available_now, step)


KEPT_LOGINS = "line_no long, user string, event_time string, ts timestamp, status int, batch_id long"


def start_login_alerts(spark: SparkSession, stage_dir: str, out_path: str, checkpoint: str,
                       within_us: int, gaps_allowed: bool = False,
                       available_now: bool = True) -> StreamingQuery:
    """Second step: failure pairs per user over the staged kept lines.

    Adjacent failures by default; with ``gaps_allowed`` each failure pairs with the
    user's next failure, other logins between them ignored.  A busy user's lines are spread over
    tasks; only each user's last line is carried from batch to batch.
    """
    # A replayed first-step batch rewrites its folder under new file names: files that vanished
    # are skipped and lines taken in before are dropped.
    kept = (spark.readStream.schema(KEPT_LOGINS).option("basePath", f"{stage_dir}/kept")
            .option("ignoreMissingFiles", "true").parquet(f"{stage_dir}/kept").drop("batch_id"))
    failed = F.col("status") == logins_plan.FAILED
    if gaps_allowed:
        kept = kept.where(failed)

    def step(batch: DataFrame, batch_id: int) -> None:
        with sized_for(batch):
            arrived = batch.dropDuplicates(["line_no"]).persist()
            lines = new_numbers(arrived, "line_no", f"{checkpoint}/carried/lines", batch_id)
            # A user's last login waits for the next one.
            rows = lines.unionByName(carried(batch.sparkSession, f"{checkpoint}/carried/last", batch_id - 1, lines.schema)).persist()
            write_batch(logins_plan.failure_pairs(rows, within_us), out_path, batch_id)
            last = rows.groupBy("user").agg(F.max(F.struct("line_no", *[c for c in rows.columns if c not in ("line_no", "user")])).alias("_last"))
            carry(last.select("user", "_last.*"), f"{checkpoint}/carried/last", batch_id)
            for kept_rows in (rows, arrived):
                kept_rows.unpersist()
    return start_batches(kept, checkpoint, available_now, step)


# ----------------------------------------------------------------- orders

def start_order_totals(orders: DataFrame, out_dir: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Per-title count, revenue, highest amount and identifying orders, upserted per batch.

    Each batch replaces the table: a native streaming aggregate gives the current row of
    every title.
    """
    distinct = orders.dropDuplicates(["trade_no"])
    totals = distinct.groupBy("title").agg(
        F.count("*").alias("orders"), F.sum(F.col("money").cast("bigint")).alias("money_sum"),
        F.max("money").alias("money_max"),
        F.max(F.struct("money", (-F.col("seq")).alias("neg_seq"), "trade_no")).alias("_best"),
        F.min(F.struct("seq", "trade_no")).alias("_first"))
    rows = totals.select("title", "orders", "money_sum", "money_max",
                         F.col("_best.trade_no").alias("max_trade_no"),
                         F.col("_first.trade_no").alias("first_trade_no"))

    def step(batch: DataFrame, batch_id: int) -> None:
        carry(batch, f"{out_dir}/rows", batch_id)
    return start_batches(rows, checkpoint, available_now, step, output_mode="complete")


def order_totals_table(spark: SparkSession, out_dir: str) -> DataFrame:
    totals = "title string, orders bigint, money_sum bigint, money_max int, max_trade_no string, first_trade_no string"
    return carried(spark, f"{out_dir}/rows", last_batch(spark, f"{out_dir}/rows"), totals)


def start_order_counter(orders: DataFrame, store_dir: str, checkpoint: str,
                        hash_name: str = COUNTER_HASH, available_now: bool = True) -> StreamingQuery:
    """Per-title order counts written to a key-value hash each batch (absolute values)."""
    counts = order_counts(orders.dropDuplicates(["trade_no"]), hash_name)

    def step(batch: DataFrame, batch_id: int) -> None:
        merge_hash(batch, store_dir)
    return start_batches(counts, checkpoint, available_now, step, output_mode="update")


def counter_hash(spark: SparkSession, store_dir: str) -> DataFrame:
    return read_hash(spark, store_dir)


def start_ingest_windows(orders: DataFrame, out_dir: str, checkpoint: str, size_s: float = 20,
                         slide_s: float = 5, available_now: bool = True) -> StreamingQuery:
    """Amount per title in processing-time windows (``ingest_time``), one row each.

    A window is final once a later order has reached its end.  Totals of open windows are
    carried on, so that `ingest_window_table` has them too.
    """
    size, slide = seconds(size_s), seconds(slide_s)
    first = F.struct("seq", "trade_no", "user_id", "create_time")
    known = F.when(F.col("create_time").isNotNull(), F.struct("seq", "create_time"))
    partials = [("money", "sum", F.col("money").cast("bigint")), ("first", "min", first), ("known", "min", known)]

    def step(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        top = progress(batch, "ingest_time", carried_max(batch.sparkSession, f"{out_dir}/progress", batch_id))
        parts = sliding_agg(batch, ["title"], "ingest_time", size, slide, partials).withColumn(
            "_ws", F.unix_micros("window_start")).drop("window_start", "window_end")
        settle(parts, ["title", "_ws"], _window_totals(), out_dir, batch_id, _ended(top, size))
        save_progress(batch.sparkSession, f"{out_dir}/progress", batch_id, top)
        batch.unpersist()
    return start_batches(orders.dropDuplicates(["trade_no"]), checkpoint, available_now, step)


def _window_totals() -> list[Column]:
    return [F.sum("money").alias("money"), F.min("first").alias("first"), F.min("known").alias("known")]


def ingest_window_table(spark: SparkSession, out_dir: str, size_s: float = 20,
                        first_known_time: bool = False) -> DataFrame:
    """Totals per title and window, open windows included.

    The window's first order gives trade number, user and order time.  With
    ``first_known_time`` the time is the first one known, and the order is not named.
    An order that came after its window was final left a second row, which is merged here.
    """
    rows = settled_and_open(spark, out_dir, INGEST_WINDOWS).groupBy("title", "_ws").agg(*_window_totals())
    trade, user, time = F.col("first.trade_no"), F.col("first.user_id"), F.col("first.create_time")
    if first_known_time:
        trade, user, time = F.lit(None).cast("string"), F.lit(0).cast("bigint"), F.col("known.create_time")
    return rows.select("title", F.timestamp_micros("_ws").alias("window_start"),
                       F.timestamp_micros(F.col("_ws") + seconds(size_s)).alias("window_end"), "money",
                       trade.alias("trade_no"), user.alias("user_id"), time.alias("create_time"))


def start_custom_windows(orders: DataFrame, out_dir: str, checkpoint: str, fn, schema: StructType,
                         size_s: float = 5, available_now: bool = True) -> StreamingQuery:
    """Apply ``fn((title, window_start, window_end), orders)`` to each complete processing-time window.

    Orders of open windows are carried on.  ``ingest_time`` must not fall between batches.
    """
    size = seconds(size_s)

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.unionByName(carried(spark, f"{out_dir}/open", batch_id - 1, batch.schema)).persist()
        top = progress(batch, "ingest_time", carried_max(spark, f"{out_dir}/progress", batch_id))
        start = floor_to(F.unix_micros("ingest_time"), size)
        ended = F.lit(False) if top is None else start + size <= F.lit(top)
        write_batch(window_custom(rows.where(ended), ["title"], "ingest_time", size, fn, schema, order=["seq"]),
                    f"{out_dir}/final", batch_id)
        carry(rows.where(~ended), f"{out_dir}/open", batch_id)
        save_progress(spark, f"{out_dir}/progress", batch_id, top)
        rows.unpersist()
    return start_batches(orders.dropDuplicates(["trade_no"]), checkpoint, available_now, step)


def custom_window_table(spark: SparkSession, out_dir: str, fn, schema: StructType, size_s: float = 5) -> DataFrame:
    """Results of all windows; ``fn`` is applied to the orders so far of open ones."""
    last = last_batch(spark, f"{out_dir}/progress")
    still_open = carried(spark, f"{out_dir}/open", last, COURSE_ORDERS)
    now = window_custom(still_open, ["title"], "ingest_time", seconds(size_s), fn, schema, order=["seq"])
    return read_batches(spark, f"{out_dir}/final", schema, before=last + 1).drop("batch_id").unionByName(now)


def start_order_export(orders: DataFrame, url: str, table: str, checkpoint: str, threshold: int = 5,
                       properties: dict | None = None, available_now: bool = True) -> StreamingQuery:
    """Insert orders above ``threshold`` into a relational table as they arrive.

    Delivery is at least once: a replayed batch, or an order delivered twice, is inserted again,
    so read distinct rows.  No state is kept.
    """
    def step(batch: DataFrame, batch_id: int) -> None:
        append_jdbc(jdbc_rows(batch.dropDuplicates(["trade_no"])), url, table, properties)
    return start_batches(orders.where(F.col("money") > threshold), checkpoint, available_now, step)


def start_order_export_once(orders: DataFrame, url: str, table: str, checkpoint: str, threshold: int = 5,
                            properties: dict | None = None, available_now: bool = True) -> StreamingQuery:
    """Insert orders above ``threshold`` into a relational table as they arrive, each exactly once."""
    def step(batch: DataFrame, batch_id: int) -> None:
        append_once(jdbc_rows(batch), url, table, checkpoint, batch_id, properties)
    return start_batches(orders.where(F.col("money") > threshold).dropDuplicates(["trade_no"]), checkpoint, available_now, step)


def start_clock_windows(orders: DataFrame, out_path: str, checkpoint: str, size_s: float = 5) -> StreamingQuery:
    """Total orders per title in windows of the job's own clock, and append each once its time is over.

    The query keeps running and closes windows whether or not orders follow; see `close_windows`.
    """
    totals = stateful.clock_window_stream(orders.dropDuplicates(["trade_no"]), seconds(size_s))
    return (totals.writeStream.option("checkpointLocation", checkpoint).trigger(processingTime="1 second")
            .format("parquet").start(out_path))


def close_windows(query: StreamingQuery, wait: bool = True) -> None:
    """Stop a query of `start_clock_windows` after all input at hand is taken in and its windows are
    closed; without ``wait``, open windows are left to the next run from the checkpoint.

    Such a query runs batches without input too, so that clocks are watched; two in a row mean
    that no input is left.
    """
    def busy() -> bool:
        last = query.recentProgress[-2:]
        still_open = wait and any(op["numRowsTotal"] for op in last[-1]["stateOperators"] if op["operatorName"] == "applyInPandasWithState") if last else True
        return len(last) < 2 or still_open or any(p["numInputRows"] for p in last)
    while busy() and not query.awaitTermination(1):
        pass
    query.stop()


# ----------------------------------------------------------------- topics

POSITION = ["topic", "partition"]


def start_topic_copy(records: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Land topic records in a table, each once; what was read is remembered as offset ranges."""
    def step(batch: DataFrame, batch_id: int) -> None:
        new = unseen(batch, POSITION, "offset", f"{out_dir}/seen", batch_id)
        write_batch(new, f"{out_dir}/rows", batch_id)
        new.unpersist()
    return start_batches(records, checkpoint, available_now, step)


def topic_table(spark: SparkSession, out_dir: str) -> DataFrame:
    columns = "topic string, partition int, offset bigint, msg_time timestamp, value string"
    return read_batches(spark, f"{out_dir}/rows", columns).drop("batch_id")


def start_topic_relay(records: DataFrame, topic: str, checkpoint: str, seen_dir: str, source_topic: str,
                      prefix: str = "***:", servers: str | None = None,
                      folder: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Relay ``source_topic`` to ``topic`` with ``prefix`` on every value, unkeyed.

    Offset ranges relayed so far are kept at ``seen_dir``.
    """
    def step(batch: DataFrame, batch_id: int) -> None:
        new = unseen(batch, POSITION, "offset", seen_dir, batch_id)
        out = new.where(F.col("value").isNotNull()).select("partition", "offset", prefixed(F.col("value"), prefix).alias("value"))
        publish(out, topic, servers=servers, folder=folder)
        new.unpersist()
    return start_batches(records.where(F.col("topic") == source_topic), checkpoint, available_now, step)


def relayed(spark: SparkSession, topic: str, folder: str) -> DataFrame:
    return read_published(spark, topic, folder)
