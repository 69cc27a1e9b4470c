"""Text files as one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line (``value``), without the newline and one carriage return before it.

    Only ``\\n`` ends a line, so a carriage return inside a line is kept as data.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.select(F.regexp_replace("value", "\r\\z", "").alias("value"))
