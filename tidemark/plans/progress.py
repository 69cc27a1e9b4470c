"""How event time advances over API requests: their delays, and progress with several sources."""

from __future__ import annotations

from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.text import trim_blank
from tidemark.operators.arrival import BUCKET, arrival_splits, with_bucket, with_high_water
from tidemark.operators.windows import US, seconds
from tidemark.plans.access_logs import usable
from tidemark.session import ship_library
from tidemark.sources.tables import read_access_logs

DELAY = seconds(3)


def lateness_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Requests by how many seconds they came behind event time, and the share that each delay covers."""
    rows = usable(read_access_logs(spark, tables).select("seq", "url", "create_time")).select("seq", "create_time")
    behind = F.coalesce(F.greatest(F.unix_micros("hi") - F.unix_micros("create_time"), F.lit(0)), F.lit(0))
    counts = (with_high_water(rows, "seq", "create_time", identity=["seq"])
              .groupBy(F.ceil(behind / US).cast("bigint").alias("behind_s")).agg(F.count("*").alias("requests")))
    # One row for each second of delay that occurs, whatever the number of requests.
    up_to = F.sum("requests").over(Window.orderBy("behind_s"))
    total = F.sum("requests").over(Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return counts.select("behind_s", "requests", (up_to / total).alias("covered"))


def slowest_progress(rows: pa.Table, earlier: pa.Table, sources: int) -> tuple[list, list, list]:
    """For each distinct ``seq`` in order: its row, and the least progress of all sources before it.

    ``earlier`` has the progress that each source (``name``) ``reached`` before these rows.  Null until all ``sources`` have some.
    """
    progress = dict(zip(earlier["name"].to_pylist(), earlier["reached"].to_pylist()))
    queue = []
    for source, top in progress.items():
        heappush(queue, (top, source))
    kept, least, slowest, last = [], [], [], None
    columns = (rows[c].to_pylist() for c in ("seq", "source", "ts"))
    for number, (seq, source, ts) in enumerate(zip(*columns)):
        if seq == last:
            continue
        last = seq
        while queue and queue[0][0] < progress[queue[0][1]]:
            _, behind = heappop(queue)
            heappush(queue, (progress[behind], behind))
        ready = len(progress) == sources
        kept.append(number)
        least.append(queue[0][0] if ready else None)
        slowest.append(queue[0][1] if ready else None)
        if source not in progress:
            progress[source] = ts
            heappush(queue, (ts, source))
        elif ts > progress[source]:
            progress[source] = ts
    return kept, least, slowest


def watermark_slowest_source(spark: SparkSession, tables: str, delay_us: int = DELAY) -> DataFrame:
    """Per request, the event-time progress of the slowest city before it, and that city.

    Arrival ranges are scanned in parallel.  Each starts from the greatest event time that every
    source had reached by then, a table of one row per range and source.
    """
    ship_library(spark)
    raw = read_access_logs(spark, tables)
    kept = usable(raw.select("seq", "url", "create_time", "city"))
    source = F.coalesce(F.lower(trim_blank(F.col("city"))), F.lit(""))
    splits = arrival_splits(raw, "seq")
    rows = with_bucket(kept.select("seq", source.alias("source"), F.unix_micros("create_time").alias("ts")), "seq", splits)
    tops = rows.groupBy("source", BUCKET).agg(F.max("ts").alias("top"))
    ranges = len(splits) - 1
    every = tops.groupBy("source").agg(F.min(BUCKET).alias("_first")).select(
        "source", F.explode(F.sequence("_first", F.lit(ranges))).alias(BUCKET))
    before = Window.partitionBy("source").orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    earlier = every.join(tops, ["source", BUCKET], "left").select(
        F.col(BUCKET).alias("_at"), F.col("source").alias("name"), F.max("top").over(before).alias("reached")).where("reached is not null")
    sources = tops.select(F.count_distinct("source")).first()[0]

    def scan(some: pa.Table, before: pa.Table) -> pa.Table:
        some = some.sort_by("seq")
        numbers, least, slowest = slowest_progress(some, before, sources)
        found = some.take(pa.array(numbers, pa.int64()))
        return pa.table({"seq": found["seq"], "source": found["source"], "ts": found["ts"],
                         "least": pa.array(least, pa.int64()), "slowest": pa.array(slowest, pa.string())})
    scanned = rows.groupBy(BUCKET).cogroup(earlier.groupBy("_at")).applyInArrow(
        scan, "seq bigint, source string, ts bigint, least bigint, slowest string")
    return scanned.select("seq", "source", F.timestamp_micros("ts").alias("create_time"),
                          F.timestamp_micros(F.col("least") - delay_us - 1000).alias("watermark"), "slowest")
