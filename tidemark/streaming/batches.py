"""Per-micro-batch outputs that are safe to replay.

Every output of a ``foreachBatch`` step is written under ``batch_id=<n>`` with dynamic
partition overwrite: a batch that is run again after a failure replaces exactly what
its earlier attempt wrote.

What a later batch still needs (event-time progress, windows that may change) is carried from
batch to batch in two slots in turn: a batch reads what the one before left and overwrites the
slot of the one before that.  So nothing grows with the age of the stream, and a batch that is
run again finds its input unchanged.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

PROGRESS = "hi bigint"
#: Rows of a micro-batch that one task is to take in.
TASK_ROWS = 500_000


@contextmanager
def stream_partitions(spark: SparkSession, partitions: int):
    """Start streaming queries inside this block with ``partitions`` shuffle partitions.

    A query takes the session settings when it starts, and the number of state
    partitions is fixed by its first start; streams are sized by their throughput, not by
    the batch jobs' setting.  The session's own value is restored on exit.
    """
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(partitions))
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def sized_for(batch: DataFrame):
    """Inside this block, shuffles have as many partitions as the rows of ``batch`` call for.

    So a large micro-batch makes more tasks, not larger ones.  For steps of streams without state.
    """
    spark = batch.sparkSession
    return stream_partitions(spark, max(int(spark.conf.get("spark.sql.shuffle.partitions")), batch.count() // TASK_ROWS + 1))


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))


def read_table(spark: SparkSession, path: str, *schemas: str | StructType) -> DataFrame:
    """A parquet table with the columns that ``schemas`` declare; empty if nothing was written."""
    declared = StructType([field for part in schemas for field in (StructType.fromDDL(part) if isinstance(part, str) else part)])
    try:
        return spark.read.schema(declared).parquet(path).select(*declared.fieldNames())
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], declared)
        raise


def read_batches(spark: SparkSession, path: str, schema: str | StructType, before: int | None = None) -> DataFrame:
    """All batches written at ``path`` (only those below ``before`` if given), with ``batch_id``."""
    rows = read_table(spark, path, schema, "batch_id bigint")
    return rows if before is None else rows.where(F.col("batch_id") < before)


def carry(df: DataFrame, path: str, batch_id: int) -> None:
    """Keep ``df`` for the next batch."""
    (df.withColumn("batch_id", F.lit(batch_id).cast("bigint")).withColumn("slot", F.lit(batch_id % 2))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("slot").parquet(path))


def carried(spark: SparkSession, path: str, batch_id: int, schema: str | StructType) -> DataFrame:
    """What batch ``batch_id`` kept; no rows if it kept nothing."""
    rows = read_table(spark, path, schema, "batch_id bigint, slot int")
    return rows.where((F.col("slot") == batch_id % 2) & (F.col("batch_id") == batch_id)).drop("slot", "batch_id")


def carried_max(spark: SparkSession, path: str, batch_id: int) -> int | None:
    """Event-time progress after the batch before ``batch_id``, in epoch microseconds."""
    return carried(spark, path, batch_id - 1, PROGRESS).agg(F.max("hi")).first()[0]


def progress(batch: DataFrame, col: str, before: int | None) -> int | None:
    """The greatest ``col`` of the batch and of earlier progress, in epoch microseconds."""
    top = batch.agg(F.unix_micros(F.max(col))).first()[0]
    return max((t for t in (top, before) if t is not None), default=None)


def save_progress(spark: SparkSession, path: str, batch_id: int, top: int | None) -> None:
    """Record progress as the last step of a batch: readers trust batches that have it."""
    carry(spark.range(1).select(F.lit(top).cast("bigint").alias("hi")), path, batch_id)


def last_batch(spark: SparkSession, path: str) -> int:
    """The latest batch that carried something on at ``path``, -1 before the first."""
    top = read_table(spark, path, "batch_id bigint, slot int").agg(F.max("batch_id")).first()[0]
    return -1 if top is None else top


def settle(parts: DataFrame, keys: list[str], merge: list, out_dir: str, batch_id: int, settled: Column) -> None:
    """Merge a batch's partial window results with those carried so far, by ``keys``.

    Windows for which ``settled`` holds can't change any more and go to the ``final`` table,
    one row each; the others are carried on in ``open``.
    """
    before = carried(parts.sparkSession, f"{out_dir}/open", batch_id - 1, parts.schema)
    keep_windows(parts.unionByName(before).groupBy(*keys).agg(*merge), out_dir, batch_id, settled)


def keep_windows(merged: DataFrame, out_dir: str, batch_id: int, settled: Column) -> None:
    """Write settled windows to the ``final`` table and carry the others on in ``open``."""
    merged = merged.persist()
    write_batch(merged.where(settled), f"{out_dir}/final", batch_id)
    carry(merged.where(~settled), f"{out_dir}/open", batch_id)
    merged.unpersist()


def settled_table(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    """The final windows."""
    return read_batches(spark, f"{out_dir}/final", schema).drop("batch_id")


def settled_and_open(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    """All windows: the final ones and the current state of the open ones."""
    last = last_batch(spark, f"{out_dir}/progress")
    final = read_batches(spark, f"{out_dir}/final", schema, before=last + 1).drop("batch_id")
    return final.unionByName(carried(spark, f"{out_dir}/open", last, schema))


def start_batches(df: DataFrame, checkpoint: str, available_now: bool, step: Callable[[DataFrame, int], None],
                  output_mode: str = "append") -> StreamingQuery:
    """Start a query that hands every micro-batch to ``step``; by default it ends with the input at hand."""
    writer = df.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.foreachBatch(step).start()
