"""Course-order jobs: running aggregates, processing-time and count windows, totals, exports.

An order is one distinct ``trade_no`` (repeated deliveries are exact copies) and ``seq``
orders arrival.  Titles are keys compared exactly; a null title is a key of its own.
Amount sums are 64-bit, so totals past 2^31 do not wrap.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType, LongType, StringType, StructField, StructType, TimestampType,
)

from tidemark.functions.times import utc_text
from tidemark.operators.arrival import keyed_running
from tidemark.operators.custom import keyed_fold as fold_by_key
from tidemark.operators.custom import Accumulator, window_accumulate
from tidemark.operators.custom import window_custom as custom_per_window
from tidemark.operators.windows import long_sliding_agg, seconds, sliding_agg, tumbling_agg
from tidemark.session import run_dir
from tidemark.sinks.jdbc import append_jdbc, local_database_url, read_jdbc
from tidemark.sinks.kv import merge_hash, read_hash
from tidemark.sinks.tables import write_table
from tidemark.sources.tables import COURSE_ORDERS, read_course_orders
from tidemark.streaming.batches import read_table

ORDER = ["seq", "trade_no"]
IDENTITY = ["trade_no"]
COUNTER_HASH = "VIDEO_ORDER_COUNTER"


def orders(spark: SparkSession, tables: str) -> DataFrame:
    """One row per order (repeated deliveries removed)."""
    return read_course_orders(spark, tables).dropDuplicates(IDENTITY)


def _first_order() -> Column:
    return F.struct("seq", "trade_no", "user_id", "create_time")


def _running(df: DataFrame, measures) -> DataFrame:
    # df is a plain scan (or a filter of one), so balancing ranges on it reads one column.
    return keyed_running(df, ["title"], ORDER, measures, identity=IDENTITY)


def running_count(spark: SparkSession, tables: str) -> DataFrame:
    """Orders so far per title, one row per order."""
    raw = read_course_orders(spark, tables).select("seq", "trade_no", "title")
    out = _running(raw, [("count", "sum", F.lit(1).cast("bigint"))])
    return out.select("seq", "title", "count")


def _running_sum(df: DataFrame) -> DataFrame:
    out = _running(df, [("money_total", "sum", F.col("money").cast("bigint")),
                        ("first", "min", _first_order())])
    return out.select("seq", F.col("first.trade_no").alias("trade_no"), "title",
                      F.col("money_total").alias("money"), F.col("first.user_id").alias("user_id"),
                      F.col("first.create_time").alias("create_time"))


def running_sum(spark: SparkSession, tables: str) -> DataFrame:
    """Running amount per title; other fields from the title's first order."""
    return _running_sum(read_course_orders(spark, tables))


def large_order_revenue(spark: SparkSession, tables: str, threshold: int = 20) -> DataFrame:
    """Running revenue per title over orders with amount strictly above ``threshold``."""
    return _running_sum(read_course_orders(spark, tables).where(F.col("money") > threshold))


def running_reduce(spark: SparkSession, tables: str) -> DataFrame:
    """Left fold per title: the first order passes unchanged; later rows hold the title,
    the running total, user 0 and nulls elsewhere."""
    out = _running(read_course_orders(spark, tables),
                   [("money_total", "sum", F.col("money").cast("bigint")),
                    ("n", "sum", F.lit(1))])
    first = F.col("n") == 1
    return out.select("seq", F.when(first, F.col("trade_no")).alias("trade_no"), "title",
                      F.col("money_total").alias("money"),
                      F.when(first, F.col("user_id")).otherwise(F.lit(0).cast("bigint")).alias("user_id"),
                      F.when(first, F.col("create_time")).alias("create_time"))


def running_max_by(spark: SparkSession, tables: str) -> DataFrame:
    """For each order, the title's highest-amount order so far; the earliest wins ties."""
    best = F.struct("money", (-F.col("seq")).alias("neg_seq"), "trade_no", "user_id", "create_time")
    out = _running(read_course_orders(spark, tables), [("best", "max", best)])
    return out.select("seq", F.col("best.trade_no").alias("trade_no"), "title",
                      F.col("best.money").cast("bigint").alias("money"),
                      F.col("best.user_id").alias("user_id"),
                      F.col("best.create_time").alias("create_time"))


def running_max(spark: SparkSession, tables: str) -> DataFrame:
    """Highest amount so far per title; other fields from the title's first order."""
    out = _running(read_course_orders(spark, tables),
                   [("money_max", "max", F.col("money")), ("first", "min", _first_order())])
    return out.select("seq", F.col("first.trade_no").alias("trade_no"), "title",
                      F.col("money_max").cast("bigint").alias("money"),
                      F.col("first.user_id").alias("user_id"),
                      F.col("first.create_time").alias("create_time"))


def keyed_final(spark: SparkSession, tables: str) -> DataFrame:
    """Per title: orders, total, highest amount, the order holding it (earliest on ties)
    and the first order."""
    best = F.max(F.struct("money", (-F.col("seq")).alias("neg_seq"), "trade_no"))
    first = F.min(F.struct("seq", "trade_no"))
    out = orders(spark, tables).groupBy("title").agg(
        F.count("*").alias("orders"), F.sum(F.col("money").cast("bigint")).alias("money_sum"),
        F.max("money").alias("money_max"), best.alias("_best"), first.alias("_first"))
    return out.select("title", "orders", "money_sum", "money_max",
                      F.col("_best.trade_no").alias("max_trade_no"),
                      F.col("_first.trade_no").alias("first_trade_no"))


def global_avg(spark: SparkSession, tables: str) -> DataFrame:
    """Mean amount over all orders; 0.0 when there are none."""
    return orders(spark, tables).agg(
        F.coalesce(F.avg("money"), F.lit(0.0)).alias("avg_money"))


def global_sum(spark: SparkSession, tables: str) -> DataFrame:
    """Total amount over all orders as a 64-bit integer; 0 when there are none."""
    return orders(spark, tables).agg(
        F.coalesce(F.sum(F.col("money").cast("bigint")), F.lit(0).cast("bigint")).alias("total_money"))


def filter_threshold(spark: SparkSession, tables: str, threshold: int = 5) -> DataFrame:
    """Orders with amount strictly above ``threshold``."""
    kept = read_course_orders(spark, tables).where(F.col("money") > threshold)
    return kept.dropDuplicates(IDENTITY).select("trade_no", "title", "money", "user_id",
                                                "create_time", "seq")


def project_pair(spark: SparkSession, tables: str) -> DataFrame:
    """Each order as a ``(title, 1)`` pair for counting."""
    return orders(spark, tables).select("title", F.lit(1).alias("one"))


def _window_first(df: DataFrame, size: int, slide: int | None = None) -> DataFrame:
    partials = [("money", "sum", F.col("money").cast("bigint")), ("_first", "min", _first_order())]
    if slide is None:
        out = tumbling_agg(df, ["title"], "ingest_time", size,
                           [F.sum(F.col("money").cast("bigint")).alias("money"),
                            F.min(_first_order()).alias("_first")])
    else:
        out = sliding_agg(df, ["title"], "ingest_time", size, slide, partials)
    return out.select("title", "window_start", "window_end", "money",
                      F.col("_first.trade_no").alias("trade_no"),
                      F.col("_first.user_id").alias("user_id"),
                      F.col("_first.create_time").alias("create_time"))


def tumbling_ingest_sum(spark: SparkSession, tables: str, size_s: float = 5) -> DataFrame:
    """Amount per title in tumbling processing-time windows; fields of the window's first order."""
    return _window_first(orders(spark, tables), seconds(size_s))


def sliding_ingest_sum(spark: SparkSession, tables: str, size_s: float = 20,
                       slide_s: float = 5) -> DataFrame:
    """Amount per title in sliding processing-time windows (20 s every 5 s)."""
    return _window_first(orders(spark, tables), seconds(size_s), seconds(slide_s))


def window_apply(spark: SparkSession, tables: str, size_s: float = 5) -> DataFrame:
    """Per title and 5 s processing-time window: total with the first order's fields, null or not."""
    return _window_first(orders(spark, tables), seconds(size_s))


def window_aggregate(spark: SparkSession, tables: str, size_s: float = 5) -> DataFrame:
    """Per title and 5 s window: total with the first non-null order time (an incremental
    aggregate cannot keep order identity, so trade_no is null and user_id 0)."""
    known = F.min(F.when(F.col("create_time").isNotNull(), F.struct("seq", "create_time")))
    out = tumbling_agg(orders(spark, tables), ["title"], "ingest_time", seconds(size_s),
                       [F.sum(F.col("money").cast("bigint")).alias("money"), known.alias("_known")])
    return out.select("title", "window_start", "window_end", "money",
                      F.lit(None).cast("string").alias("trade_no"),
                      F.lit(0).cast("bigint").alias("user_id"),
                      F.col("_known.create_time").alias("create_time"))


def window_process(spark: SparkSession, tables: str, size_s: float = 5) -> DataFrame:
    """The window totals of ``window_apply``, produced by a step over all rows of a window.

    The step receives the window bounds and the window's rows as an array, sorts them
    by arrival and folds them, all with built-in array functions (no Python).
    """
    size = seconds(size_s)
    df = orders(spark, tables)
    start_us = F.unix_micros("ingest_time") - F.pmod(F.unix_micros("ingest_time"), F.lit(size))
    rows = F.array_sort(F.collect_list(F.struct("seq", "money", "trade_no", "user_id", "create_time")))
    windows = (df.where(F.col("ingest_time").isNotNull()).withColumn("_ws", start_us)
               .groupBy("title", "_ws").agg(rows.alias("_rows")))
    total = F.aggregate("_rows", F.lit(0).cast("bigint"), lambda acc, r: acc + r["money"])
    first = F.col("_rows")[0]
    return windows.select("title", F.timestamp_micros("_ws").alias("window_start"),
                          F.timestamp_micros(F.col("_ws") + size).alias("window_end"),
                          total.alias("money"), first["trade_no"].alias("trade_no"),
                          first["user_id"].alias("user_id"), first["create_time"].alias("create_time"))


WINDOW_SUMMARY = StructType([
    StructField("title", StringType()), StructField("window_start", TimestampType()),
    StructField("window_end", TimestampType()), StructField("orders", LongType()),
    StructField("buyers", LongType()), StructField("money_min", IntegerType()),
    StructField("money_max", IntegerType()), StructField("refunds", LongType()),
])

WINDOW_TOTAL = StructType([
    StructField("title", StringType()), StructField("window_start", TimestampType()),
    StructField("window_end", TimestampType()), StructField("money", LongType()),
    StructField("create_time", TimestampType()),
])


def total_window(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """Caller logic that totals a window and keeps its first order's time."""
    title, start, end = key
    return pd.DataFrame({"title": [title], "window_start": [start], "window_end": [end],
                         "money": [int(rows["money"].astype("int64").sum())],
                         "create_time": [rows["create_time"].iloc[0]]})


def summarise_window(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """Example of caller logic: order count, distinct known buyers, amount range and refunds."""
    title, start, end = key
    known = rows.loc[rows["user_id"] != 0, "user_id"]
    return pd.DataFrame({
        "title": [title], "window_start": [start], "window_end": [end],
        "orders": [len(rows)], "buyers": [int(known.nunique())],
        "money_min": [int(rows["money"].min())], "money_max": [int(rows["money"].max())],
        "refunds": [int((rows["money"] < 0).sum())],
    })


def window_custom(spark: SparkSession, tables: str, fn=summarise_window,
                  schema: StructType = WINDOW_SUMMARY, size_s: float = 5) -> DataFrame:
    """Apply a caller-supplied function to all orders of each title and 5 s window."""
    df = orders(spark, tables).select("title", "money", "seq", "trade_no", "user_id",
                                      "create_time", "ingest_time")
    return custom_per_window(df, ["title"], "ingest_time", seconds(size_s), fn, schema,
                             order=["seq"])


def _positions(spark: SparkSession, tables: str) -> DataFrame:
    raw = read_course_orders(spark, tables)
    return _running(raw, [("position", "sum", F.lit(1).cast("bigint"))])


def count_window_sum(spark: SparkSession, tables: str, size: int = 5) -> DataFrame:
    """Sum of each consecutive group of ``size`` orders per title; an incomplete tail gives no row."""
    pos = _positions(spark, tables)
    wno = F.floor((F.col("position") - 1) / size).cast("bigint") + 1
    out = (pos.withColumn("window_no", wno).groupBy("title", "window_no")
           .agg(F.count("*").alias("_n"), F.sum(F.col("money").cast("bigint")).alias("money"),
                F.min(_first_order()).alias("_first")))
    return out.where(F.col("_n") == size).select(
        "title", "window_no", "money", F.col("_first.trade_no").alias("trade_no"),
        F.col("_first.user_id").alias("user_id"), F.col("_first.create_time").alias("create_time"))


def sliding_count_window_sum(spark: SparkSession, tables: str, size: int = 5,
                             every: int = 3) -> DataFrame:
    """On every ``every``-th order of a title, the sum of its last ``size`` orders (fewer at first)."""
    pos = _positions(spark, tables).select("title", "position", "money")
    q = F.col("position")
    first_target = F.ceil(q / every).cast("bigint") * every
    last_target = F.floor((q + size - 1) / every).cast("bigint") * every
    out = (pos.where(first_target <= last_target)
           .withColumn("_p", F.explode(F.sequence(first_target, last_target, F.lit(every).cast("bigint"))))
           .groupBy("title", "_p")
           .agg(F.sum(F.col("money").cast("bigint")).alias("money"),
                F.max(F.col("_p") == q).alias("_ends")))
    return out.where("_ends").select("title", F.col("_p").alias("position"), "money")


def order_refund_share(spark: SparkSession, tables: str) -> DataFrame:
    """Per title and event-time hour: orders, refund corrections (negative amounts), gross
    revenue of positive amounts, refunded amount and its share of gross revenue."""
    df = orders(spark, tables)
    money = F.col("money").cast("bigint")
    out = tumbling_agg(df, ["title"], "create_time", seconds(3600), [
        F.count("*").alias("orders"), F.count(F.when(money < 0, 1)).alias("refunds"),
        F.coalesce(F.sum(F.when(money > 0, money)), F.lit(0).cast("bigint")).alias("gross"),
        F.coalesce(F.sum(F.when(money < 0, -money)), F.lit(0).cast("bigint")).alias("refunded")])
    share = F.when(F.col("gross") > 0, F.col("refunded") / F.col("gross"))
    return out.select("title", F.col("window_start").alias("hour_start"), "orders", "refunds",
                      "gross", "refunded", share.alias("refund_share"))


def order_money_quantiles(spark: SparkSession, tables: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of amounts per title (rank error 1/accuracy)."""
    q = F.percentile_approx("money", [0.5, 0.9], accuracy)
    out = orders(spark, tables).groupBy("title").agg(q.alias("_q"))
    return out.select("title", F.col("_q")[0].cast("int").alias("p50"),
                      F.col("_q")[1].cast("int").alias("p90"))


def usable_orders(df: DataFrame) -> DataFrame:
    return df.where(F.col("title").isNotNull() & F.col("create_time").isNotNull())


def order_quarantine(df: DataFrame) -> DataFrame:
    reason = (F.when(F.col("title").isNull(), F.lit("no_title"))
              .when(F.col("create_time").isNull(), F.lit("no_event_time")))
    return df.withColumn("reason", reason).where(F.col("reason").isNotNull())


def order_ingest(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Load the clean order table (one row per trade number) and the quarantine table.

    Unusable orders (no title, checked first, or no event time) go to quarantine with a
    reason.  Both tables are rewritten whole, so a rerun leaves them unchanged.
    """
    out_dir = out_dir or run_dir(spark, "order_ingest")
    all_orders = orders(spark, tables)
    clean = write_table(usable_orders(all_orders), f"{out_dir}/clean")
    write_table(order_quarantine(all_orders), f"{out_dir}/quarantine")
    return clean


def arrival_day() -> Column:
    """Days from 1970 to an order's arrival, whatever the session's time zone; 0 if it is unknown."""
    return F.coalesce(F.floor(F.unix_micros("ingest_time") / seconds(86_400)), F.lit(0)).cast("int").alias("arrival_day")


def merge_orders(incoming: DataFrame, target_path: str) -> None:
    """Merge orders into the table at ``target_path`` keyed by trade number.

    Only trade numbers the table lacks are appended, so merging any input again, in any split or
    order, changes nothing.  The table is partitioned by day of arrival, which repeated deliveries
    share: a merge reads the trade numbers of its own days only, however old the table is, and
    only the numbers of those days come to the driver.
    """
    key = ["arrival_day", "trade_no"]
    fresh = incoming.select(*COURSE_ORDERS.fieldNames(), arrival_day()).dropDuplicates(key)
    days = [r[0] for r in incoming.select(arrival_day()).distinct().collect()]
    stored = read_table(incoming.sparkSession, target_path, COURSE_ORDERS, "arrival_day int")
    known = stored.where(F.col("arrival_day").isin(days)).select(*key)
    # Spark splits a busy day over several files and writes a quiet one as a single file.
    (fresh.join(known, key, "left_anti").hint("rebalance", F.col("arrival_day"))
     .write.mode("append").partitionBy("arrival_day").parquet(target_path))


def read_order_table(spark: SparkSession, target_path: str) -> DataFrame:
    """The merged order table with its own columns (the day of arrival dropped)."""
    return read_table(spark, target_path, COURSE_ORDERS).select(*COURSE_ORDERS.fieldNames())


class TotalAndFirstTime:
    """Accumulator of a window's orders: their total, and the first known order time by arrival."""

    def create(self) -> tuple:
        return 0, None, None

    def add(self, state: tuple, row: dict) -> tuple:
        seen = (row["money"], row["seq"], row["create_time"]) if row["create_time"] is not None else (row["money"], None, None)
        return self.merge(state, seen)

    def merge(self, left: tuple, right: tuple) -> tuple:
        known = [(seq, time) for _, seq, time in (left, right) if seq is not None]
        return left[0] + right[0], *min(known, default=(None, None))

    def result(self, state: tuple) -> dict:
        return {"money": state[0], "create_time": state[2]}


def window_accumulator(spark: SparkSession, tables: str, accumulator: Accumulator | None = None,
                       result: str | StructType = "money bigint, create_time timestamp") -> DataFrame:
    """Summarise the orders of each title and 5 s processing-time window with a caller's accumulator."""
    return window_accumulate(orders(spark, tables), ["title"], "ingest_time", seconds(5), accumulator or TotalAndFirstTime(), result)


def course_sales_last_day(spark: SparkSession, tables: str, size_s: float = 24 * 3600, slide_s: float = 5) -> DataFrame:
    """Every 5 s, each title's orders, revenue and highest amount over the last 24 hours of order time."""
    money = F.col("money").cast("bigint")
    rows = orders(spark, tables).select("title", "create_time", "money")
    out = long_sliding_agg(rows, ["title"], "create_time", seconds(size_s), seconds(slide_s),
                           [("orders", "sum", F.lit(1).cast("bigint")), ("revenue", "sum", money), ("top_money", "max", F.col("money"))])
    return out.select("title", "window_start", "window_end", "orders", "revenue", "top_money")


def order_dedup_upsert(spark: SparkSession, tables: str, target_path: str | None = None) -> DataFrame:
    """Merge all orders into an order table keyed by trade number and return the table."""
    target_path = target_path or run_dir(spark, "order_dedup_upsert") + "/orders"
    merge_orders(read_course_orders(spark, tables), target_path)
    return read_order_table(spark, target_path)


def order_counts(df: DataFrame, hash_name: str = COUNTER_HASH) -> DataFrame:
    """``(hash, field, value)`` rows: the order count per non-null title as decimal text."""
    counts = df.where(F.col("title").isNotNull()).groupBy("title").count()
    return counts.select(F.lit(hash_name).alias("hash"), F.col("title").alias("field"),
                         F.col("count").cast("string").alias("value"))


def order_counter(spark: SparkSession, tables: str, store_dir: str | None = None,
                  hash_name: str = COUNTER_HASH) -> DataFrame:
    """Write the order count of each title into a key-value hash; return the hash content.

    Values are absolute counts, so replaying the job rewrites the same values.
    """
    store_dir = store_dir or run_dir(spark, "order_counter")
    merge_hash(order_counts(orders(spark, tables), hash_name), store_dir)
    return read_hash(spark, store_dir)


def latest_amounts(df: DataFrame, hash_name: str = COUNTER_HASH) -> DataFrame:
    """``(hash, field, value)``: per title, the amount of its latest order by ``seq``."""
    latest = df.where(F.col("title").isNotNull()).groupBy("title").agg(
        F.max_by("money", "seq").alias("money"))
    return latest.select(F.lit(hash_name).alias("hash"), F.col("title").alias("field"),
                         F.col("money").cast("string").alias("value"))


def sink_kv_upsert(spark: SparkSession, tables: str, store_dir: str | None = None,
                   hash_name: str = COUNTER_HASH) -> DataFrame:
    """Write title -> latest amount into a hash, one value per field per batch (last write wins)."""
    store_dir = store_dir or run_dir(spark, "sink_kv_upsert")
    merge_hash(latest_amounts(orders(spark, tables), hash_name), store_dir)
    return read_hash(spark, store_dir)


def jdbc_rows(df: DataFrame) -> DataFrame:
    """Orders as rows of a relational table, the order time as its UTC date."""
    day = F.to_date(F.convert_timezone(F.current_timezone(), F.lit("UTC"),
                                       F.col("create_time").cast("timestamp_ntz")))
    return df.select("user_id", "money", "title", "trade_no", day.alias("create_time"))


def sink_jdbc(spark: SparkSession, tables: str, url: str | None = None,
              table: str = "COURSE_ORDER", properties: dict | None = None) -> DataFrame:
    """Append every order to a relational table, the order time stored as its UTC date.

    Inserts are plain appends in batches: delivery is at least once, so a replayed batch
    may insert an order again; the returned rows are the table's distinct rows.
    """
    url = url or local_database_url(spark, "sink_jdbc")
    append_jdbc(jdbc_rows(orders(spark, tables)), url, table, properties)
    return read_jdbc(spark, url, table, properties, split="user_id").distinct()


def order_export(spark: SparkSession, tables: str, url: str | None = None,
                 table: str = "COURSE_ORDER", threshold: int = 5,
                 properties: dict | None = None) -> DataFrame:
    """Store orders with amount above ``threshold`` in a relational table (at least once)."""
    url = url or local_database_url(spark, "order_export")
    kept = read_course_orders(spark, tables).where(F.col("money") > threshold)
    append_jdbc(jdbc_rows(kept.dropDuplicates(IDENTITY)), url, table, properties)
    return read_jdbc(spark, url, table, properties, split="user_id").distinct()


def order_lines(df: DataFrame, label: str) -> DataFrame:
    """Render orders as labelled text lines ``VideoOrder{...}``; nulls print as ``null``."""
    def text(c: Column) -> Column:
        return F.coalesce(c.cast("string"), F.lit("null"))
    line = F.concat(F.lit("VideoOrder{tradeNo='"), text(F.col("trade_no")),
                    F.lit("', title='"), text(F.col("title")),
                    F.lit("', money="), text(F.col("money")),
                    F.lit(", userId="), text(F.col("user_id")),
                    F.lit(", createTime="), text(utc_text(F.col("create_time"))), F.lit("}"))
    return df.select("trade_no", F.lit(label).alias("label"), line.alias("text"))


def order_text(spark: SparkSession, tables: str, label: str = "orders",
               out_dir: str | None = None) -> DataFrame:
    """Render each order as a labelled line and write the lines to a text sink."""
    out_dir = out_dir or run_dir(spark, "order_text")
    lines = order_lines(orders(spark, tables), label)
    lines.select(F.concat_ws("> ", "label", "text").alias("value")).write.mode("overwrite").text(out_dir)
    return lines


FOLD_STATE = StructType([
    StructField("seq", LongType()), StructField("title", StringType()),
    StructField("orders", LongType()), StructField("revenue", LongType()),
    StructField("refunds", LongType()),
])


def combine_revenue(a: dict, b: dict) -> dict:
    """Two folded revenue states one after the other: counts and totals add up."""
    return {k: a[k] + b[k] for k in ("orders", "revenue", "refunds")}


def revenue_fold(state: dict | None, row: dict) -> tuple[dict, dict]:
    """Example fold: running order count, revenue and number of refund corrections."""
    state = state or {"orders": 0, "revenue": 0, "refunds": 0}
    state = {"orders": state["orders"] + 1, "revenue": state["revenue"] + int(row["money"]),
             "refunds": state["refunds"] + (1 if row["money"] < 0 else 0)}
    return state, {"seq": row["seq"], "title": row["title"], **state}


def keyed_fold(spark: SparkSession, tables: str, fn=revenue_fold,
               schema: StructType = FOLD_STATE, combine=combine_revenue) -> DataFrame:
    """Fold each title's orders in arrival order with a caller-supplied function.

    The example fold is associative (``combine``), so a hot title is folded in parallel
    over arrival ranges; pass ``combine=None`` for a fold without that property.
    """
    df = orders(spark, tables).select("title", "seq", "money")
    return fold_by_key(df, ["title"], ["seq"], fn, schema, combine=combine)
