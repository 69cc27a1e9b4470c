"""Near-duplicate documents by the distance of 64-bit fingerprints.

A fingerprint holds the majority bits of the hashes of a text's word shingles, so texts that
share most shingles differ in few bits.  All pairs within the distance are found exactly: cut
into bands, two such fingerprints agree in all but a few bands, so every choice of bands that
must agree deals fingerprints into buckets, and buckets are compared in full.

Comparison is bit-sliced.  Bit b of 64 neighbouring fingerprints forms one machine word, so
64 distances grow at a time, by adding words of differing bits to counters that are themselves
spread over words; words in which every distance exceeds the radius are abandoned.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components, into_cells
from tidemark.session import shared_dir

SEED = 42
SHINGLE_WORDS = 4
MAX_BITS = 4
#: Bands of a fingerprint.  More bands make buckets smaller and more numerous: with 6 bands and
#: 4 bits, buckets agree in 21 bits and each fingerprint is in 15 of them.
BANDS = 6
BUCKET_ROWS = 8_192
COMPARE_ROWS = 2**18


def text_fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Unsigned fingerprint of a whole text; 0 if it has no words.

    Words are what ASCII white space separates, with A-Z in lower case.  A bit is set if over
    half of the shingles' hashes set it; a shorter text is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(joined, SEED)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[:-shingle_words]]).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, (ends[shingle_words - 1:] - 1).tolist())], "<u8")
    counts = np.zeros(64, np.int64)
    for rows in range(0, len(hashes), 255 * 256):
        bits = np.unpackbits(hashes[rows:rows + 255 * 256].view(np.uint8), bitorder="little").reshape(-1, 64)
        for part in range(0, len(bits), 255):  # sums of 255 bits fit a byte
            counts += np.add.reduce(bits[part:part + 255], axis=0, dtype=np.uint8)
    return int(np.packbits(counts > len(hashes) / 2, bitorder="little").view("<u8")[0])


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """`text_fingerprint` of a text column as bigint (the same 64 bits, signed)."""
    @F.arrow_udf("bigint")
    def fingerprints(texts: pa.Array) -> pa.Array:
        found = np.array([text_fingerprint(t.as_py(), shingle_words) for t in texts], np.uint64)
        return pa.array(found.view(np.int64))
    return fingerprints(text)


class Distances:
    """Distances from each of many fingerprints to the one ``shift`` places further on."""

    def __init__(self, fingerprints: np.ndarray):
        words = len(fingerprints) // 64 + 3
        bits = np.unpackbits(fingerprints.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        planes = np.zeros((64, words * 8), np.uint8)
        packed = np.packbits(bits.T, axis=1, bitorder="little")
        planes[:, :packed.shape[1]] = packed
        self.planes = planes.view(np.uint64)

    def within(self, radius: int, shift: int, lanes: np.ndarray) -> np.ndarray:
        """Those of ``lanes`` (positions) at most ``radius`` bits from their partner."""
        asked = np.zeros(self.planes.shape[1] * 64, bool)
        asked[lanes] = True
        asked = np.packbits(asked, bitorder="little").view(np.uint64)
        at = np.flatnonzero(asked)
        asked = asked[at]
        counters = [np.zeros(len(at), np.uint64) for _ in range(radius.bit_length())]
        over = np.zeros(len(at), np.uint64)
        skip, turn = divmod(shift, 64)
        for bit in range(0, 64, 2):
            x, y = (self._differing(b, at, skip, turn) for b in (bit, bit + 1))
            low = counters[0]
            half = low ^ x
            carry = (low & x) | (half & y)
            counters[0] = half ^ y
            for i in range(1, len(counters)):
                counters[i], carry = counters[i] ^ carry, counters[i] & carry
            over |= carry
            if bit % 8 == 6:
                near = asked & ~self._beyond(counters, over, radius)
                kept = near != 0
                if not kept.all():
                    at, asked, over = at[kept], near[kept], over[kept]
                    counters = [c[kept] for c in counters]
                    if not len(at):
                        return at
                else:
                    asked = near
        lane = np.unpackbits(asked.view(np.uint8), bitorder="little").reshape(-1, 64)
        word, place = np.nonzero(lane)
        return at[word] * 64 + place

    def _differing(self, bit: int, at: np.ndarray, skip: int, turn: int) -> np.ndarray:
        plane = self.planes[bit]
        partner = plane[np.minimum(at + skip, len(plane) - 1)]
        if turn:
            further = plane[np.minimum(at + skip + 1, len(plane) - 1)]
            partner = (partner >> np.uint64(turn)) | (further << np.uint64(64 - turn))
        return plane[at] ^ partner

    @staticmethod
    def _beyond(counters: list[np.ndarray], over: np.ndarray, radius: int) -> np.ndarray:
        more, equal = over.copy(), ~np.zeros_like(over)
        for i in reversed(range(len(counters))):
            if radius >> i & 1:
                equal = equal & counters[i]
            else:
                more |= equal & counters[i]
                equal = equal & ~counters[i]
        return more


def bucket_links(bucket: np.ndarray, fingerprints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all fingerprints of a bucket connected within ``radius`` bits.

    ``bucket`` is sorted.  Links that would join what is already joined are left out, so there
    are fewer links than rows however similar the rows are.  Returns positions.
    """
    n = len(bucket)
    ends = np.searchsorted(bucket, bucket, side="right")
    distances, root = Distances(fingerprints), np.arange(n)
    left, right = [], []
    lanes, shift = np.arange(n), 0

    def top(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    while True:
        shift += 1
        lanes = lanes[lanes + shift < ends[lanes]]
        if not len(lanes):
            return np.array(left, np.int64), np.array(right, np.int64)
        apart = lanes[root[lanes] != root[lanes + shift]]
        if not len(apart):
            continue
        joined = False
        for i in distances.within(radius, shift, apart).tolist():
            a, b = top(i), top(i + shift)
            if a != b:
                root[max(a, b)] = min(a, b)
                left.append(i)
                right.append(i + shift)
                joined = True
        while joined:
            flat = root[root]
            joined = bool((flat != root).any())
            root = flat


def _compare(radius: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple[np.ndarray, np.ndarray]] = []

        def links(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
            a, b = bucket_links(keys, prints, radius)
            return pa.record_batch([pa.array(prints[a]), pa.array(prints[b])], names=["a", "b"])

        for batch in batches:
            waiting.append(tuple(c.to_numpy(zero_copy_only=False) for c in batch.columns[:2]))
            if sum(len(k) for k, _ in waiting) >= COMPARE_ROWS:
                keys, prints = (np.concatenate(c) for c in zip(*waiting))
                whole = int(np.searchsorted(keys, keys[-1]))  # the last bucket may go on
                yield links(keys[:whole], prints[:whole])
                waiting = [(keys[whole:], prints[whole:])]
        if waiting:
            yield links(*(np.concatenate(c) for c in zip(*waiting)))
    return compare


def fingerprint_links(fingerprints: DataFrame, max_bits: int = MAX_BITS, bands: int = BANDS) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints at most ``max_bits`` bits apart.

    The first column holds distinct bigint fingerprints.  Links within one connected group may
    be left out where others already connect it.
    """
    if not 0 <= max_bits < bands:
        raise ValueError("bands must outnumber max_bits")
    edges = [64 * i // bands for i in range(bands + 1)]
    masks = [sum(((1 << (edges[i + 1] - edges[i])) - 1) << edges[i] for i in chosen) for chosen in combinations(range(bands), bands - max_bits)]
    signed = [m - 2**64 if m >= 2**63 else m for m in masks]
    entry = F.explode(F.array(*(F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m).cast("bigint"))) for i, m in enumerate(signed))))
    entries = fingerprints.toDF("fingerprint").select(entry.alias("bucket"), "fingerprint")
    dealt = into_cells(entries, "bucket", "fingerprint", BUCKET_ROWS)
    cells = dealt.select(F.when(F.col("_cell") > 0, F.xxhash64("bucket", "_cell")).otherwise(F.col("bucket")).alias("bucket"), "fingerprint")
    return cells.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_compare(max_bits), "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Reads ``doc_id`` and ``text``.  Returns one row per document: doc_id, fingerprint (bigint)
    and component_id, the smallest doc_id of its group (null if the group has none).  Null texts
    and texts without words have fingerprint 0 and are linked like any other; an empty table
    gives no rows.
    """
    shared_dir(docs.sparkSession)
    prints = docs.select(F.col("doc_id").cast("bigint"), fingerprint("text", shingle_words).alias("fingerprint")).checkpoint()
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(fingerprint_links(classes.select("fingerprint"), max_bits))
    grouped = classes.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest doc_id.

    Keeps all columns.  Null doc_ids come last, and different texts may share a doc_id: among
    those of one group a hash of the text decides.
    """
    shared_dir(docs.sparkSession)
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"),
                   F.xxhash64("text").alias("a"), F.xxhash64(F.lit(1), "text").alias("b"))
    prints = docs.select(row.alias("_row"), fingerprint("text", shingle_words).alias("node")).checkpoint()
    classes = prints.groupBy("node").agg(F.min("_row").alias("_row"))
    groups = connected_components(fingerprint_links(classes.select("node"), max_bits))
    first = (classes.join(groups, "node", "left").groupBy(F.coalesce("component", "node").alias("component"))
             .agg(F.min("_row").alias("_row")))
    # Only rows equal in doc_id and text are left to choose from.
    return docs.withColumn("_row", row).join(first, "_row", "left_semi").dropDuplicates(["_row"]).drop("_row")
