"""Time columns: UTC text rendering and parsing of ``yyyy-MM-dd HH:mm:ss``.

Rendering and parsing are pinned to UTC whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"
TEXT_SHAPE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def utc_text(ts: Column) -> Column:
    """Render an instant as ``yyyy-MM-dd HH:mm:ss`` in UTC (fraction dropped).

    The session zone is a constant of the query, so the optimizer keeps only one branch:
    plain formatting in a UTC session, a zone conversion otherwise.
    """
    wall = F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz"))
    return F.when(F.current_timezone() == F.lit("UTC"), F.date_format(ts, TEXT_FORMAT)).otherwise(
        F.date_format(wall, TEXT_FORMAT))


def epoch_millis(ts: Column) -> Column:
    """Whole milliseconds since the epoch, rounded down."""
    return F.unix_millis(ts)


def millis_text(ms: Column) -> Column:
    """Render epoch milliseconds as UTC text."""
    return utc_text(F.timestamp_millis(ms))


def parse_utc(text: Column) -> Column:
    """Parse strict ``yyyy-MM-dd HH:mm:ss`` text as a UTC instant; null when malformed
    or not a real date-time (30 February, hour 24)."""
    parsed = F.try_to_timestamp(F.concat(text, F.lit("+00:00")), F.lit(TEXT_FORMAT + "XXX"))
    return F.when(text.rlike(TEXT_SHAPE), parsed)
