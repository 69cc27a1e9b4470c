"""Texts in Python tasks: few at a time, and compressed where they are shuffled."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Bytes of text that a task splits into words at once.
TEXT_BYTES = 2**22


def packed(text: str = "text") -> list[Column]:
    """Columns packed and size: a text compressed well, so that a shuffle writes a third of it."""
    @F.arrow_udf("binary")
    def pack(texts: pa.Array) -> pa.Array:
        codec = pa.Codec("zstd", 1)
        return pa.array([None if t is None else codec.compress(t, asbytes=True) for t in texts.cast(pa.binary()).to_pylist()], pa.binary())
    return [pack(text).alias("packed"), F.octet_length(text).alias("size")]


def unpacked(texts: pa.Array, sizes: pa.Array) -> Iterator[bytes | None]:
    """Texts from the columns of `packed`, one after another."""
    codec = pa.Codec("zstd")
    for text, size in zip(texts, sizes.to_pylist()):
        yield None if size is None else codec.decompress(text.as_buffer(), size, asbytes=True)


def text_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """The same rows in batches of about `TEXT_BYTES`, one text at least, with their texts in UTF-8.

    Texts are in a column ``text`` or in those of `packed`; null texts are empty.  However long
    texts are, a task holds the words of few at a time.
    """
    for batch in batches:
        whole = "text" in batch.schema.names
        size = pc.fill_null(pc.binary_length(batch["text"]) if whole else batch["size"], 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(size, dtype=np.int64) // TEXT_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                rows = batch.slice(a, b - a)
                texts = rows["text"].cast(pa.binary()).to_pylist() if whole else unpacked(rows["packed"], rows["size"])
                yield rows, [text or b"" for text in texts]
