"""Reading embedding columns: which vectors count, and Arrow lists as numpy rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_direction(rows: DataFrame, vector: str = "embedding") -> DataFrame:
    """Rows whose vector has a direction: not null, not zero, only finite components."""
    v = F.col(vector)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(v.isNotNull() & finite & F.exists(v, lambda x: x != 0))


def usable_vectors(rows: DataFrame, vector: str = "embedding") -> DataFrame:
    """Rows whose vector has a direction and the most frequent length."""
    v, good = F.col(vector), with_direction(rows, vector)
    size = good.groupBy(F.size(v).alias("size")).count().orderBy(F.desc("count"), "size").first()
    return good.where(F.size(v) == (size["size"] if size else 0))


def as_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of equal length as rows of doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1) if len(column) else np.zeros((0, 0))
