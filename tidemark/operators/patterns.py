"""Two-stage event patterns per key: an event matching one condition followed by an event
matching another, within a time limit.

Stage conditions are Boolean columns supplied by the caller.  With strict contiguity the
second event must be the key's very next event; with relaxed contiguity events matching
neither stage are skipped (the next event matching either stage must match the second).
Matches overlap: every event can start a match.  The next-event lookup crosses arrival
ranges through a small carried table, so a hot key never sits in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.arrival import with_next_in_key


def two_stage_matches(df: DataFrame, keys: list[str], order: list[str], time_col: str,
                      first: Column, second: Column, within_us: int, payload: list[str],
                      contiguous: bool = True, splits: list[float] | None = None) -> DataFrame:
    """Rows of ``df`` that start a match, with the matching event as struct ``next``.

    ``within_us`` is strict: the second event's time minus the first's must be below it
    (equal times match).  ``payload`` columns are carried into ``next``.
    """
    marked = df.withColumn("_first", first).withColumn("_second", second)
    if not contiguous:
        marked = marked.where(F.col("_first") | F.col("_second"))
    carried = list(dict.fromkeys([*payload, time_col, "_second"]))
    nxt = with_next_in_key(marked, keys, order, carried, splits=splits)
    gap = F.unix_micros(F.col(f"next.{time_col}")) - F.unix_micros(F.col(time_col))
    match = (F.col("next").isNotNull() & F.col("_first") & F.col("next._second")
             & (gap < within_us))
    return nxt.where(match).drop("_first", "_second")
