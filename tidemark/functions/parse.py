"""Parsing of ``key,yyyy-MM-dd HH:mm:ss,int`` lines as a text socket delivers them.

A line is valid when, with trailing empty fields dropped, it has at least three
comma-separated fields: the key (as written, no trimming), a real date-time read as
UTC and a 32-bit signed integer (optional sign, ASCII digits, no spaces).  Further
fields are ignored.  Invalid lines carry a reason: ``fields``, then ``time``, then
``value``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import split_tokens
from tidemark.functions.times import parse_utc

INT_SHAPE = r"\A[+-]?[0-9]+\z"


def parse_int(text: Column) -> Column:
    """A 32-bit integer from strict text (no spaces, no fraction); null otherwise."""
    return F.when(text.rlike(INT_SHAPE), text.try_cast("int"))


def parse_line(line: Column, check_time: bool = True) -> Column:
    """Struct ``(key, event_time, ts, value, reason)``; ``reason`` is null for valid lines.

    With ``check_time=False`` the time field is neither parsed nor required to be valid.
    """
    fields = split_tokens(line)
    n = F.size(fields)
    key = F.get(fields, 0)
    time_text = F.get(fields, 1)
    value = parse_int(F.get(fields, 2))
    ts = parse_utc(time_text) if check_time else F.lit(None).cast("timestamp")
    reason = F.when(n < 3, F.lit("fields"))
    if check_time:
        reason = reason.when(ts.isNull(), F.lit("time"))
    reason = reason.when(value.isNull(), F.lit("value"))
    return F.struct(key.alias("key"), time_text.alias("event_time"), ts.alias("ts"),
                    value.alias("value"), reason.alias("reason"))


def with_parsed(lines: DataFrame, line_col: str = "line", check_time: bool = True) -> DataFrame:
    """Add the parsed fields of ``line_col`` as columns key, event_time, ts, value, reason."""
    return (lines.withColumn("_p", parse_line(F.col(line_col), check_time))
            .select("*", "_p.*").drop("_p"))
