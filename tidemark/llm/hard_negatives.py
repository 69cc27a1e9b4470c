"""Mine hard negatives: vectors of other labels that score nearly as high as an anchor's positives.

The score is an inner product, and what is wanted are all scores inside a window below a
positive's.  Candidates get one more coordinate that brings them all to the same norm; then the
nearer a candidate is to an anchor, the higher it scores.  Each task keeps its candidates in
cover trees: a node's centre and covering radius bound all scores below it.  Nodes are visited from
the highest bound down, those outside the window are skipped, and what is left is scored exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import shared_dir

SCALE = 256
POSITIVES = 5
NEGATIVES = 10
#: Scores wanted of a negative, in hundredths of the positive's.
LEAST, MOST = 30, 90
#: Anchors that every task searches for in one pass over the candidates.
BLOCK_ANCHORS = 2**13
TREE_ROWS = 4096
#: Groups of fewer candidates than this are bounded together, not visited one by one.
NODE_ROWS = 64


class CoverTree:
    """Candidates of equal length below nested balls, each level's at most half as wide."""

    def __init__(self, vectors: np.ndarray, labels: np.ndarray, ids: np.ndarray):
        norms = np.einsum("ij,ij->i", vectors, vectors, dtype=np.float64)
        self.top = norms.max()
        lifted = np.column_stack([vectors, np.sqrt(np.maximum(self.top - norms, 0))])
        self.vectors, self.labels, self.ids = vectors, labels, ids
        #: Per node: the groups below it (centre, radius, rows) that are small, and its child nodes.
        self.nodes: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = []
        self._add(lifted, np.arange(len(vectors)))

    def _add(self, lifted: np.ndarray, rows: np.ndarray) -> int:
        number = len(self.nodes)
        self.nodes.append(())
        away = np.linalg.norm(lifted[rows] - lifted[rows[0]], axis=1)
        reach = away.max() / 2
        groups, rest = [], rows
        while len(rest):
            inside = away <= reach
            groups.append((rest[0], away[inside].max(), rest[inside]))
            rest = rest[~inside]
            if len(rest):
                away = np.linalg.norm(lifted[rest] - lifted[rest[0]], axis=1)
        # Copies can't be parted, whatever their number.
        large = [g for g in groups if len(g[2]) >= NODE_ROWS and g[1] > 0]
        small = [g for g in groups if len(g[2]) < NODE_ROWS or g[1] == 0]
        children = [self._add(lifted, g[2]) for g in large]

        def columns(found: list) -> tuple[np.ndarray, np.ndarray]:
            return np.array([g[0] for g in found], np.int64), np.array([g[1] for g in found])
        self.nodes[number] = (*columns(small), np.repeat(np.arange(len(small)), [len(g[2]) for g in small]),
                              np.concatenate([g[2] for g in small]) if small else np.zeros(0, np.int64),
                              *columns(large), np.array(children, np.int64))
        return number

    def bounds(self, query: np.ndarray, centres: np.ndarray, radii: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest score possible within the radius of each centre."""
        whole = query @ query + self.top
        away = np.sqrt(np.maximum(whole - 2 * (self.vectors[centres].astype(np.float64) @ query), 0))
        slack = 1e-9 * whole + 1
        return (whole - (away + radii) ** 2) / 2 - slack, (whole - np.maximum(away - radii, 0) ** 2) / 2 + slack

    def search(self, anchor: np.ndarray, wanted, least: float, most: float, best: "Best") -> None:
        """Add to ``best`` the candidates that ``wanted(rows)`` lets through and that score in the window."""
        query = anchor.astype(np.float64)
        queue = [(-math.inf, 0)]
        while queue and -queue[0][0] >= max(least, best.least()):
            centres, radii, group, rows, child_centres, child_radii, children = self.nodes[heappop(queue)[1]]
            if len(rows):
                low, high = self.bounds(query, centres, radii)
                rows = rows[((high >= max(least, best.least())) & (low <= most))[group]]
                rows = rows[wanted(rows)]
                score = self.vectors[rows] @ anchor
                inside = (score >= least) & (score <= most)
                best.add(score[inside], self.ids[rows[inside]])
            if len(children):
                low, high = self.bounds(query, child_centres, child_radii)
                for i in np.flatnonzero((high >= max(least, best.least())) & (low <= most)):
                    heappush(queue, (-high[i], int(children[i])))


class Best:
    """The highest scores of one search so far, equal ones by ascending id."""

    def __init__(self, size: int):
        self.size, self.score, self.id = size, np.zeros(0, np.int64), np.zeros(0, np.int64)

    def least(self) -> float:
        """No lower score can enter any more."""
        return int(self.score[-1]) if len(self.score) == self.size else -math.inf

    def add(self, score: np.ndarray, ids: np.ndarray) -> None:
        enters = score >= self.least()
        if enters.any():
            score, ids = np.concatenate([self.score, score[enters]]), np.concatenate([self.id, ids[enters]])
            order = np.lexsort((ids, -score))[:self.size]
            self.score, self.id = score[order], ids[order]


def _as_rows(batch: pa.RecordBatch | pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and whole-number vectors, for each length of vector."""
    column = batch["vector"]
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    size = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    for length in np.unique(size):
        rows = np.flatnonzero(size == length)
        yield rows, column.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).reshape(len(rows), length)


def _trees(batches: Iterator[pa.RecordBatch]) -> Iterator[CoverTree]:
    waiting, count = [], 0

    def plant():
        table = pa.Table.from_batches(waiting)
        for rows, vectors in _as_rows(table):
            labels, ids = (table[c].to_numpy()[rows] for c in ("label", "vec_id"))
            for a in range(0, len(rows), TREE_ROWS):
                yield CoverTree(vectors[a:a + TREE_ROWS], labels[a:a + TREE_ROWS], ids[a:a + TREE_ROWS])
    for batch in batches:
        if batch.num_rows:
            waiting.append(batch)
            count += batch.num_rows
        if count >= TREE_ROWS:
            yield from plant()
            waiting, count = [], 0
    if waiting:
        yield from plant()


def _searched(rows: DataFrame, asked: pa.Table, size: int, same_label: bool) -> DataFrame:
    """The ``size`` best candidates of each row of ``asked`` (vector, label, vec_id, least, most).

    Returns ask (its row number), vec_id and score of each task's best, merged over tasks.
    """
    vectors: list = [None] * asked.num_rows
    for found, part in _as_rows(asked):
        for i, vector in zip(found, part):
            vectors[i] = vector
    labels, ids, least, most = (asked[c].to_numpy() for c in ("label", "vec_id", "least", "most"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(size) for _ in vectors]
        for tree in _trees(batches):
            for i, vector in enumerate(vectors):
                if len(vector) == tree.vectors.shape[1]:
                    def wanted(rows, label=labels[i], own=ids[i]):
                        return ((tree.labels[rows] == label) == same_label) & (tree.ids[rows] != own)
                    tree.search(vector, wanted, least[i], most[i], best[i])
        ask = np.repeat(np.arange(len(best)), [len(b.id) for b in best])
        columns = [np.concatenate([np.zeros(0, np.int64), *(getattr(b, c) for b in best)]) for c in ("id", "score")]
        yield pa.RecordBatch.from_arrays(list(map(pa.array, (ask, *columns))), names=["ask", "vec_id", "score"])
    place = F.row_number().over(Window.partitionBy("ask").orderBy(F.desc("score"), "vec_id"))
    return rows.mapInArrow(run, "ask bigint, vec_id bigint, score bigint").withColumn("rank", place).where(F.col("rank") <= size)


def hard_negatives(rows: DataFrame, anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   least: int = LEAST, most: int = MOST, scale: int = SCALE) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels whose score is from
    ``least`` to ``most`` hundredths of the positive's.

    Reads ``vec_id``, ``embedding`` and ``label`` (whole numbers); ``anchor`` says which rows are
    anchors.  The score is the inner product after each component x became floor(scale * x), and
    must fit 64 bits.  An anchor's positives are its ``positives`` best rows of the same label.
    Returns anchor_id, positive_id, rank, negative_id, positive_score and negative_score; equal
    scores are ranked by ascending vec_id.  Rows with a null vec_id, label or vector, or a null or
    non-finite component, take no part; vectors of different length have no score.  Rows that share
    an anchor's vec_id are neither its positives nor its negatives, and anchors equal in vec_id,
    label and vector are one.
    """
    spark = rows.sparkSession
    shared_dir(spark)
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("bigint"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
    columns = [F.col("vec_id").cast("bigint"), F.col("label").cast("bigint"), vector.alias("vector")]
    ready, anchors = usable.select(*columns), usable.where(anchor).select(*columns).distinct()
    blocks, results = math.ceil(anchors.count() / BLOCK_ANCHORS), None
    for number in range(blocks):
        asked = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number).toArrow()
        everything = [pa.array(np.full(asked.num_rows, edge)) for edge in (-math.inf, math.inf)]
        found = _searched(ready, asked.append_column("least", everything[0]).append_column("most", everything[1]), positives, True).toArrow()
        # One search for each positive, in the window below its score.
        ask, score = found["ask"].to_numpy(), found["score"].to_numpy()
        windows = asked.take(pa.array(ask)).append_column("least", pa.array(-(-least * score // 100))).append_column("most", pa.array(most * score // 100))
        pairs = spark.createDataFrame(pa.table({"ask": np.arange(len(ask)), "anchor_id": windows["vec_id"].to_numpy(),
                                                "positive_id": found["vec_id"], "positive_score": score}))
        part = _searched(ready, windows, negatives, False).join(F.broadcast(pairs), "ask").select(
            "anchor_id", "positive_id", F.col("rank").cast("int"), F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
        results = part if results is None else results.unionByName(part)
    if results is None:
        return spark.createDataFrame([], "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint")
    return results
