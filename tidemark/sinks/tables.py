"""Parquet tables written whole or merged by key."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as parquet at ``path`` and return the written table read back.

    Reading back cuts the lineage: later steps start from the stored files.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path) if not partition_by else \
        df.sparkSession.read.parquet(path)
