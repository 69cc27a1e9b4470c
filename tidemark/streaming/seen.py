"""Drop what a stream delivered before, and remember it as ranges or a table of numbers.

Where numbers are consecutive, as the offsets of a topic partition are, all that was seen is one
range, however long the stream has run; a gap costs one more until it is filled.  Numbers with
wide gaps between them gain nothing from this; `new_numbers` keeps those one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.arrival import keyed_running
from tidemark.operators.runs import joined_runs, number_runs
from tidemark.streaming.batches import carried, carried_max, carry, read_batches, save_progress, write_batch


def unseen(batch: DataFrame, keys: list[str], number: str, path: str, batch_id: int) -> DataFrame:
    """The batch's rows whose ``number`` no earlier batch had for these keys, each once.

    Ranges seen so far are carried from batch to batch at ``path``.  Rows are compared with them in
    one ordered scan, so neither many ranges nor a busy key end up in one task.
    """
    rows = batch.dropDuplicates([*keys, number]).withColumn("_row", F.lit(1))
    kind = dict(batch.dtypes)
    seen = carried(batch.sparkSession, path, batch_id - 1, ", ".join([*(f"`{k}` {kind[k]}" for k in keys), "first bigint", "last bigint"]))
    ranges = seen.select(*keys, F.col("first").cast(kind[number]).alias(number), F.col("last").alias("_reach"), F.lit(0).alias("_row"))
    scanned = keyed_running(rows.unionByName(ranges, allowMissingColumns=True), keys, [number, "_row"], [("_seen_to", "max", F.col("_reach"))])
    new = scanned.where((F.col("_row") == 1) & F.coalesce(F.col("_seen_to") < F.col(number), F.lit(True))).select(*batch.columns).persist()
    carry(joined_runs(number_runs(new, keys, number).unionByName(seen), keys), path, batch_id)
    return new


def new_numbers(batch: DataFrame, number: str, path: str, batch_id: int) -> DataFrame:
    """The batch's rows whose ``number`` no earlier batch had; repeats within the batch stay.

    For numbers that mostly rise from batch to batch.  Those above all earlier ones are new; only the
    others are looked up in the table of numbers at ``path``, to which each batch adds its own.
    """
    spark = batch.sparkSession
    before = carried_max(spark, f"{path}/top", batch_id)
    low, high = batch.agg(F.min(number).cast("bigint"), F.max(number).cast("bigint")).first()
    write_batch(batch.select(F.col(number).cast("bigint").alias("n")), f"{path}/numbers", batch_id)
    save_progress(spark, f"{path}/top", batch_id, max((n for n in (before, high) if n is not None), default=None))
    if before is None or low is None or low > before:
        return batch
    known = read_batches(spark, f"{path}/numbers", "n bigint", before=batch_id).where(F.col("n") >= low).select(F.col("n").alias(number))
    behind = batch.where(F.col(number) <= before).join(known, number, "left_anti")
    return batch.where(F.col(number) > before).unionByName(behind)
