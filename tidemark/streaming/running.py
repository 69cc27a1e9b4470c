"""Running results per key on a stream, one output per row or per group of rows.

Each micro-batch is scanned like a whole table: a key's rows are spread over arrival ranges,
however many they are.  Only one row per key is carried to the next batch, and it enters the
scan as if it came before the batch's rows.  So no key's rows or state sit in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.parse import with_parsed
from tidemark.operators.arrival import MERGE, keyed_running
from tidemark.streaming.batches import carried, carry, read_batches, settle, settled_table, start_batches, write_batch

#: Stands before every arrival number.
BEFORE = -2**63

ORDER = "seq bigint, trade_no string, user_id bigint, create_time timestamp"
RUNNING_ORDERS = (f"seq bigint, title string, trade_no string, money int, user_id bigint, create_time timestamp, n bigint, total bigint, "
                  f"best struct<money: int, earliest: bigint, trade_no: string, user_id: bigint, create_time: timestamp>, "
                  f"first struct<{ORDER.replace(' ', ': ').replace(',:', ',')}>")
RUNNING_MAX = "line_no bigint, key string, max_value int"
COUNT_WINDOWS = f"title string, number bigint, orders bigint, money bigint, first struct<{ORDER.replace(' ', ': ').replace(',:', ',')}>"


def continued(batch: DataFrame, keys: list[str], order: list[str], measures: list[tuple[str, str, Column]],
              out_dir: str, batch_id: int) -> DataFrame:
    """The batch's rows with running ``measures``, continued from the batch before.

    ``measures`` are those of `keyed_running`; each key's totals are carried on in ``totals``.
    """
    spark = batch.sparkSession
    rows = batch.select("*", *(expr.alias(f"_m_{name}") for name, _, expr in measures))
    totals = rows.select(*keys, *(f"_m_{name}" for name, _, _ in measures))
    before = carried(spark, f"{out_dir}/totals", batch_id - 1, totals.schema)
    start = before.withColumn(order[0], F.lit(BEFORE).cast(dict(batch.dtypes)[order[0]]))
    merged = totals.unionByName(before).groupBy(*keys).agg(*(MERGE[kind](f"_m_{name}").alias(f"_m_{name}") for name, kind, _ in measures))
    running = keyed_running(rows.unionByName(start, allowMissingColumns=True), keys, order,
                            [(name, kind, F.col(f"_m_{name}")) for name, kind, _ in measures])
    carry(merged, f"{out_dir}/totals", batch_id)
    return running.where(F.col(order[0]) > BEFORE).select(*batch.columns, *(name for name, _, _ in measures))


def start_running_orders(orders: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running count, total, highest amount (earliest order on ties) and first order per title, for
    every order; repeats in later batches are ignored."""
    best = F.struct("money", (-F.col("seq")).alias("earliest"), "trade_no", "user_id", "create_time")
    measures = [("n", "sum", F.lit(1).cast("bigint")), ("total", "sum", F.col("money").cast("bigint")), ("best", "max", best),
                ("first", "min", F.struct("seq", "trade_no", "user_id", "create_time"))]

    def step(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        columns = batch.select("seq", "title", "trade_no", "money", "user_id", "create_time")
        write_batch(continued(columns, ["title"], ["seq", "trade_no"], measures, out_dir, batch_id), f"{out_dir}/rows", batch_id)
        batch.unpersist()
    return start_batches(orders.dropDuplicates(["trade_no"]), checkpoint, available_now, step)


def running_view(spark: SparkSession, out_dir: str, kind: str) -> DataFrame:
    """Running orders as one of: count, sum, reduce, max, max_by."""
    df = read_batches(spark, f"{out_dir}/rows", RUNNING_ORDERS)
    named = {"sum": ("first", "total"), "max": ("first", "best.money"), "max_by": ("best", "best.money")}
    if kind == "count":
        return df.select("seq", "title", F.col("n").alias("count"))
    if kind == "reduce":
        lead = F.col("n") == 1
        return df.select("seq", F.when(lead, F.col("trade_no")).alias("trade_no"), "title", F.col("total").alias("money"),
                         F.when(lead, F.col("user_id")).otherwise(0).cast("bigint").alias("user_id"),
                         F.when(lead, F.col("create_time")).alias("create_time"))
    order, money = named[kind]
    return df.select("seq", f"{order}.trade_no", "title", F.col(money).cast("bigint").alias("money"), f"{order}.user_id", f"{order}.create_time")


def start_running_max(lines: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """For every usable amount line, its key's greatest value so far, also over earlier runs."""
    parsed = with_parsed(lines.select("line_no", "line").dropDuplicates(["line_no"]), "line", check_time=False)

    def step(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        rows = continued(batch, ["key"], ["line_no"], [("max_value", "max", F.col("value"))], out_dir, batch_id)
        write_batch(rows.select("line_no", "key", "max_value"), f"{out_dir}/rows", batch_id)
        batch.unpersist()
    usable = parsed.where(F.col("reason").isNull()).select("line_no", "key", "value")
    return start_batches(usable, checkpoint, available_now, step)


def running_max_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir}/rows", RUNNING_MAX).drop("batch_id")


def _start_count_windows(orders: DataFrame, out_dir: str, checkpoint: str, available_now: bool, windows: Column, full: Column) -> StreamingQuery:
    """Total the numbered groups that each order belongs to by its position ``n`` in its title;
    a group is final once ``full`` holds, until then its total is carried on."""
    def step(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        rows = continued(batch, ["title"], ["seq", "trade_no"], [("n", "sum", F.lit(1).cast("bigint"))], out_dir, batch_id)
        parts = rows.select("title", F.explode(windows).alias("number"), F.lit(1).cast("bigint").alias("orders"), F.col("money").cast("bigint").alias("money"),
                            F.struct("seq", "trade_no", "user_id", "create_time").alias("first"))
        merge = [F.sum("orders").alias("orders"), F.sum("money").alias("money"), F.min("first").alias("first")]
        settle(parts, ["title", "number"], merge, out_dir, batch_id, full)
        batch.unpersist()
    columns = orders.dropDuplicates(["trade_no"]).select("title", "seq", "trade_no", "money", "user_id", "create_time")
    return start_batches(columns, checkpoint, available_now, step)


def start_count_windows(orders: DataFrame, out_dir: str, checkpoint: str, size: int = 5, available_now: bool = True) -> StreamingQuery:
    """Sum each complete group of ``size`` orders per title."""
    group = F.array(F.ceil(F.col("n") / size).cast("bigint"))
    return _start_count_windows(orders, out_dir, checkpoint, available_now, group, F.col("orders") == size)


def count_window_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return settled_table(spark, out_dir, COUNT_WINDOWS).select(
        "title", F.col("number").alias("window_no"), "money", "first.trade_no", "first.user_id", "first.create_time")


def start_sliding_counts(orders: DataFrame, out_dir: str, checkpoint: str, size: int = 5, every: int = 3,
                         available_now: bool = True) -> StreamingQuery:
    """On every ``every``-th order of a title, sum its last ``size`` orders."""
    # An order counts at its own position and the ``size - 1`` after it, where these are multiples.
    near = F.sequence(F.ceil(F.col("n") / every).cast("bigint"), F.floor((F.col("n") + size - 1) / every).cast("bigint"))
    some = F.floor((F.col("n") + size - 1) / every) >= F.ceil(F.col("n") / every)
    windows = F.when(some, F.transform(near, lambda k: k * every)).otherwise(F.array().cast("array<bigint>"))
    return _start_count_windows(orders, out_dir, checkpoint, available_now, windows, F.col("orders") == F.least("number", F.lit(size)))


def sliding_count_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return settled_table(spark, out_dir, COUNT_WINDOWS).select("title", F.col("number").alias("position"), "money")
