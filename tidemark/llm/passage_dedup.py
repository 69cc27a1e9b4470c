"""Remove passages that an earlier document has too, wherever they stand in the text.

A passage is any run of so many consecutive words.  Comparing all of them would shuffle the
corpus once per word, so lengths are doubled level by level, and only what is repeated at one
length is looked at in the next.  At a length below the full one, each passage is stood for by
the one of its parts of that length with the smallest hash.  Neighbouring passages mostly share
that part, and equal passages always have equal parts, so few rows are shuffled and no repeat
is lost.  At the full length passages themselves are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.hot_keys import join_counted
from tidemark.llm.texts import packed, text_slices, unpacked
from tidemark.session import run_dir

PASSAGE_WORDS = 50
#: The first level's length is half the full one, halved again while that leaves this many words.
FEWEST_WORDS = 20
SEEDS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def levels(words: int) -> list[int]:
    """Lengths from the first level to ``words``, each at most twice the one before."""
    lengths = [(words + 1) // 2, words]
    while lengths[0] >= 2 * FEWEST_WORDS:
        lengths.insert(0, (lengths[0] + 1) // 2)
    return lengths


def run_hashes(words: np.ndarray, length: int, seed: int = SEEDS[0]) -> np.ndarray:
    """Hash of every run of ``length`` words, from the words' hashes.

    Runs double too: two neighbouring or overlapping runs make up the next longer one.
    """
    runs, size = words, 1
    while size < length:
        step = min(size, length - size)
        runs = runs[:-step] * np.uint64(seed) + (runs[step:] ^ (runs[step:] >> np.uint64(32)))
        runs = (runs ^ (runs >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        runs ^= runs >> np.uint64(32)
        size += step
    return runs


def smallest(hashes: np.ndarray, width: int) -> np.ndarray:
    """Where the smallest of each ``width`` neighbouring hashes is, the first one if equal."""
    at, size = np.arange(len(hashes)), 1
    while size < width:
        step = min(size, width - size)
        left, right = at[:-step], at[step:]
        at = np.where(hashes[right] < hashes[left], right, left)
        size += step
    return at


class Passages:
    """All passages of a batch of texts: words split at ASCII white space, case kept."""

    def __init__(self, texts: list[bytes], length: int):
        words = [text.split() for text in texts]
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        flat = np.empty(int(sizes.sum()), object)
        flat[:] = list(chain.from_iterable(words))
        self.words = pd.util.hash_array(flat) if len(flat) else np.zeros(0, np.uint64)
        self.length = length
        first = np.cumsum(sizes) - sizes
        count = np.maximum(sizes - length + 1, 0)
        #: Each passage's text, and its first word in the batch and in the text.
        self.text = np.repeat(np.arange(len(words)), count)
        self.place = np.arange(len(self.text)) - np.repeat(np.cumsum(count) - count, count)
        self.start = np.repeat(first, count) + self.place

    def parts(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Where the part that stands for each passage begins in the batch, and the hashes of all parts."""
        hashes = run_hashes(self.words, length)
        return smallest(hashes, self.length - length + 1)[self.start], hashes

    def among(self, length: int, repeated: list[np.ndarray]) -> np.ndarray:
        """Which passages have a part of this length among their text's repeated ones."""
        part, hashes = self.parts(length)
        alive = np.zeros(len(self.text), bool)
        ends = np.searchsorted(self.text, np.arange(len(repeated) + 1))
        for wanted, a, b in zip(repeated, ends, ends[1:]):
            if len(wanted) and b > a:
                alive[a:b] = np.isin(hashes[part[a:b]], wanted)
        return alive


def _read(batch: pa.RecordBatch, texts: list[bytes], words: int, level: int | None) -> tuple[Passages, np.ndarray]:
    """The batch's passages, and which of them are repeated as far as the last level tells."""
    passages = Passages(texts, words)
    if level is None:
        return passages, np.ones(len(passages.text), bool)
    lists = batch["repeated"]
    values, ends = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64), pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    return passages, passages.among(level, np.split(values, np.cumsum(ends)[:-1]))


def _parts_of(words: int, length: int, level: int | None):
    """Per text, hashes of the parts that stand for its passages at this length."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            passages, alive = _read(batch, texts, words, level)
            hashes, text = np.zeros(0, np.uint64), passages.text[alive]
            if len(text):
                part, all_hashes = passages.parts(length)
                part = part[alive]
                new = np.concatenate([[True], (part[1:] != part[:-1]) | (text[1:] != text[:-1])])
                hashes, text = all_hashes[part[new]], text[new]
            ends = np.searchsorted(text, np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("_id", "_a", "_b")), pa.ListArray.from_arrays(ends, hashes.view(np.int64))],
                                             names=["_id", "_a", "_b", "parts"])
    return run


def _whole(words: int, level: int | None):
    """One row for each passage whose part was repeated at the last level."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            passages, alive = _read(batch, texts, words, level)
            if alive.any():
                keys = [run_hashes(passages.words, words, seed)[passages.start[alive]].view(np.int64) for seed in SEEDS]
                rows = pa.array(passages.text[alive])
                yield pa.RecordBatch.from_arrays([*(batch[c].take(rows) for c in ("_id", "_a")), *map(pa.array, keys),
                                                  pa.array(passages.place[alive].astype(np.int32))], names=["_id", "_a", "u", "v", "start"])
    return run


def cut_words(text: bytes | None, starts: np.ndarray | None, whole: bool, words: int) -> tuple[bytes | None, int, int]:
    """The text without words covered by a passage at ``starts`` (any passage if ``whole``), all
    words, and removed ones.  Words that stay are joined by one space."""
    if text is None:
        return None, 0, 0
    found = text.split()
    if whole and len(found) >= words:
        return b"", len(found), len(found)
    if starts is None or not len(starts):
        return b" ".join(found), len(found), 0
    change = np.zeros(len(found) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + words, -1)
    stays = np.cumsum(change[:-1]) == 0
    kept = [word for word, stay in zip(found, stays.tolist()) if stay]
    return b" ".join(kept), len(found), len(found) - len(kept)


def _cut(words: int) -> Column:
    @F.arrow_udf("text string, n_words bigint, n_removed bigint")
    def cut(packed_text: pa.Array, size: pa.Array, starts: pa.Array, whole: pa.Array) -> pa.Array:
        rows = [cut_words(t, None if s.as_py() is None else s.values.to_numpy(), w, words)
                for t, s, w in zip(unpacked(packed_text, size), starts, whole.to_pylist())]
        columns = list(zip(*rows)) or [(), (), ()]
        return pa.StructArray.from_arrays([pa.array(columns[0], pa.binary()).cast(pa.string()), pa.array(columns[1], pa.int64()),
                                           pa.array(columns[2], pa.int64())], names=["text", "n_words", "n_removed"])
    # Otherwise Spark would cut once for each of the three fields.
    return cut.asNondeterministic()("packed", "size", "_starts", F.coalesce("_whole", F.lit(False)))


def _written(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Written and read again: many sorted numbers take a third of what a checkpoint would."""
    rows.write.parquet(f"{folder}/{name}")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/{name}")


def remove_repeated_passages(docs: DataFrame, words: int = PASSAGE_WORDS) -> DataFrame:
    """Remove every word covered by ``words`` consecutive words that also stand, in this order, in a
    document with a smaller doc_id.

    Reads ``doc_id`` and ``text`` and keeps all rows and columns.  ``text`` becomes the words that
    stay, joined by one space; n_words and n_removed (bigint) are added, in place of columns of
    those names.  Passages are judged on the input, not on what is left.  Null texts stay null and
    have no words; texts of fewer than ``words`` words lose none.  A null doc_id counts as larger
    than any other, and rows that share a doc_id take nothing from each other.
    """
    folder = run_dir(docs.sparkSession, "passages")
    docs = docs.drop("n_words", "n_removed")
    others = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text"))
    named = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(2**63 - 1)).alias("_id"), F.xxhash64("text").alias("_a"),
                        F.xxhash64(F.lit(1), "text").alias("_b"), others.alias("_row"), "text")
    texts = named.select("_id", "_a", "_b", *packed())
    shorter, copies, repeated = None, None, None
    for length in levels(words)[:-1]:
        rows = named.select("_id", "_a", "_b", "text") if repeated is None else texts.join(repeated, "_id")
        listed = _written(rows.mapInArrow(_parts_of(words, length, shorter), "_id bigint, _a bigint, _b bigint, parts array<bigint>"), folder, f"parts{length}")
        if copies is None:
            # Of equal texts only the first is searched; the others lose all that it could find in them.
            equal = listed.groupBy("_a", "_b").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("n")).where("n > 1").checkpoint()
            copies = join_counted(listed.drop("parts"), equal, ["_a", "_b"], "_id", how="inner").where("_id > _first").select("_id", "_a").distinct()
            copies = copies.withColumn("_whole", F.lit(True)).checkpoint()
        parts = listed.join(copies, ["_id", "_a"], "left_anti").select("_id", F.explode("parts").alias("part"))
        found = parts.groupBy("part").agg(F.count(F.lit(1)).alias("n")).where("n > 1").withColumn("_again", F.lit(True)).checkpoint()
        repeated = join_counted(parts, found, ["part"], "_id", how="inner").groupBy("_id").agg(F.collect_set("part").alias("repeated"))
        shorter = length
    searched = texts.join(repeated, "_id").join(copies, ["_id", "_a"], "left_anti")
    passages = _written(searched.mapInArrow(_whole(words, shorter), "_id bigint, _a bigint, u bigint, v bigint, start int"), folder, "whole")
    first = passages.groupBy("u", "v").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("n")).where("n > 1").checkpoint()
    later = join_counted(passages, first, ["u", "v"], "_id", how="inner").where("_id > _first")
    gone = later.groupBy("_id", "_a").agg(F.collect_set("start").alias("_starts")).withColumn("_whole", F.lit(False))
    gone = gone.unionByName(copies.withColumn("_starts", F.lit(None).cast("array<int>")))
    cut = named.select("_id", "_a", "_row", *packed()).join(gone, ["_id", "_a"], "left").withColumn("_cut", _cut(words))
    return cut.select(*(F.col("_cut.text" if c == "text" else f"_row.`{c}`").alias(c) for c in docs.columns), "_cut.n_words", "_cut.n_removed")
