"""Rank documents for search items by the terms that they share.

Only terms of the items matter to a score, so each document is reduced to a bag: how often it
has each of these terms.  Many documents then become equal, copies and short ones above all.
Bags are hashed and compared together with the length factor, each class of equal ones is
scored once, and its score goes to its members by ascending doc_id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.texts import text_slices
from tidemark.session import shared_dir

TOP = 10
#: Terms of items that are searched for in one pass over the documents; more items take more passes.
BLOCK_TERMS = 2**16
#: Cells of the table of terms and classes that a task fills at once.
TABLE_CELLS = 2**22
NO_ID = 2**63 - 1
#: Letters A-Z become small, other ASCII characters that are no letters or digits separate terms.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: bytes) -> list[bytes]:
    """Terms of a UTF-8 text: runs of digits, letters and characters beyond ASCII."""
    return text.translate(TERM_BYTES).split()


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in text_slices(batches):
        found = [sorted(set(terms(text))) for text in texts]
        rows = pa.array(np.repeat(np.arange(len(found)), list(map(len, found))))
        yield pa.RecordBatch.from_arrays([batch["item_id"].take(rows), pa.array(list(chain.from_iterable(found)), pa.binary())], names=["item_id", "term"])


def _bags(vocabulary: list[bytes]):
    """Per document, its number of terms, and (term, times) pairs of the vocabulary's terms."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = {term: i for i, term in enumerate(vocabulary)}
        for batch, texts in text_slices(batches):
            found = [terms(text) for text in texts]
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            term = np.fromiter(map(number.get, chain.from_iterable(found), repeat(-1)), np.int64, int(sizes.sum()))
            keys, times = np.unique((np.repeat(np.arange(len(found)), sizes) * len(number) + term)[term >= 0], return_counts=True)
            doc, term = np.divmod(keys, max(1, len(number)))
            pairs = np.stack([term, times], axis=1).astype("<i4")
            ends = (np.searchsorted(doc, np.arange(len(found) + 1)) * 8).astype(np.int32)
            bags = pa.BinaryArray.from_buffers(pa.binary(), len(found), [None, pa.py_buffer(ends), pa.py_buffer(pairs.tobytes())])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes), bags], names=["doc_id", "n", "bag"])
    return run


def _pairs(bags: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, term and times of every pair of the bags."""
    found = bags.to_pylist()
    pairs = np.frombuffer(b"".join(found), "<i4").reshape(-1, 2).astype(np.int64)
    return np.repeat(np.arange(len(found)), [len(b) // 8 for b in found]), pairs[:, 0], pairs[:, 1]


def _holders(size: int):
    """How many of a task's documents hold each term."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(size, np.int64)
        for batch in batches:
            held += np.bincount(_pairs(batch["bag"])[1], minlength=size)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(held)], names=["term", "held"])
    return run


class Best:
    """The highest-scoring documents of one item so far."""

    def __init__(self, top: int):
        self.top, self.score, self.doc = top, np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, scores: np.ndarray, members: list[np.ndarray]) -> None:
        """Take in classes by their scores, and the first members of each."""
        least = self.score[-1] if len(self.score) == self.top else 1
        found = np.flatnonzero(scores >= least)
        if len(found) > self.top:
            found = found[scores[found] >= np.partition(scores[found], -self.top)[-self.top]]
        if len(found):
            docs = [members[i] for i in found]
            score = np.concatenate([self.score, np.repeat(scores[found], list(map(len, docs)))])
            doc = np.concatenate([self.doc, *docs])
            order = np.lexsort((doc, -score))[:self.top]
            self.score, self.doc = score[order], doc[order]


def _score(item_ids: pa.Array, item_terms: list[np.ndarray], weight: np.ndarray, top: int):
    """Score classes for every item, and keep each item's best documents of the task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(top) for _ in item_terms]
        rows = max(1, TABLE_CELLS // len(weight))
        for batch in chain.from_iterable((b.slice(i, rows) for i in range(0, b.num_rows, rows)) for b in batches):
            row, term, times = _pairs(batch["bag"])
            share = np.zeros((len(weight), batch.num_rows), np.int64)
            share[term, row] = weight[term] * (1_000_000_000 * times // (1000 * times + 8 * batch["m"].to_numpy()[row]))
            members = [np.array(ids) for ids in batch["members"].to_pylist()]
            for mine, own in zip(best, item_terms):
                mine.add(share[own].sum(axis=0), members)
        rows = pa.array(np.repeat(np.arange(len(best)), [len(b.doc) for b in best]))
        yield pa.RecordBatch.from_arrays([item_ids.take(rows), *(pa.array(np.concatenate([getattr(b, c) for b in best])) for c in ("doc", "score"))],
                                         names=["item_id", "doc_id", "score"])
    return run


def _search(docs: DataFrame, block: pa.Table, top: int) -> DataFrame:
    """Best documents for one block of (item_id, term) rows; each task's best, not yet merged."""
    vocabulary, numbers = np.unique(np.array(block["term"].to_pylist(), object), return_inverse=True)
    ids = block["item_id"].combine_chunks().dictionary_encode("encode")
    item = ids.indices.to_numpy()
    own = [numbers[item == i] for i in range(len(ids.dictionary))]
    bags = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID)).alias("doc_id"), "text").mapInArrow(
        _bags(vocabulary.tolist()), "doc_id bigint, n bigint, bag binary").checkpoint()
    count, length = bags.where("n > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(1))).first()
    held = bags.mapInArrow(_holders(len(vocabulary)), "term bigint, held bigint").groupBy("term").agg(F.sum("held").alias("held")).toArrow()
    weight = np.zeros(len(vocabulary), np.int64)
    for term, documents in zip(held["term"].to_pylist(), held["held"].to_pylist()):
        weight[term] = math.floor(1000 * math.log((2 * count + 2) / (2 * documents + 1)))
    m = F.expr(f"100 - 90 + (90 * n * {count}L) div {length}L").alias("m")
    same = ["_hash", "bag", "m"]
    # Equal hashes are verified by comparing the bags themselves.
    classed = bags.where("length(bag) > 0").select("doc_id", "bag", m).withColumn("_hash", F.xxhash64("bag", "m"))
    # Members of a class score alike, so the first few are all that can be among an item's best.
    first = classed.withColumn("_place", F.row_number().over(Window.partitionBy(*same).orderBy("doc_id"))).where(F.col("_place") <= top)
    classes = first.groupBy(*same).agg(F.collect_list("doc_id").alias("members"))
    return classes.select("bag", "m", "members").mapInArrow(_score(ids.dictionary, own, weight, top), _result_type(block))


def _result_type(block: pa.Table) -> str:
    return f"item_id {'string' if pa.types.is_string(block.schema.field('item_id').type) else 'bigint'}, doc_id bigint, score bigint"


def rank_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` highest-scoring documents of each item: item_id, rank, doc_id, score.

    Reads ``doc_id`` and ``text`` of ``docs``, and ``item_id`` (a number or string) and ``text`` of
    ``items``.  A term that occurs in fewer documents weighs more, further occurrences in one
    document add less and less, and long documents score less.  Only scores above 0 count; equal
    ones are ranked by ascending doc_id, null ids last.  Null texts have no terms.  Rows that share
    an item_id are one item, rows that share a doc_id are documents of their own.
    """
    shared_dir(docs.sparkSession)
    kind = "string" if dict(items.dtypes)["item_id"] == "string" else "bigint"
    found = items.select(F.col("item_id").cast(kind), "text").mapInArrow(_item_terms, f"item_id {kind}, term binary").distinct().checkpoint()
    blocks = math.ceil(found.count() / BLOCK_TERMS)
    results = None
    for number in range(blocks):
        block = found.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == number).toArrow()
        if block.num_rows:
            part = _search(docs, block, top)
            results = part if results is None else results.unionByName(part)
    if results is None:
        results = docs.sparkSession.createDataFrame([], f"item_id {kind}, doc_id bigint, score bigint")
    place = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return results.withColumn("rank", place).where(F.col("rank") <= top).select(
        "item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")
