"""Nearest neighbours by inner product, with learned partitions.

On a bounded sample, the neighbour graph is cut into parts of equal size that keep neighbours
together, and a small network learns which part a vector's neighbours lie in.  It then assigns
every vector to its likeliest part and sends each query to as many likely parts as it took on
the sample to reach the wanted recall.  Parts that are still large are split again in the same
way, each by a sample and network of its own, so their number grows with the table and their
size doesn't.  Queries are compared exactly with all vectors of their parts.
"""

from __future__ import annotations

import math
import pickle
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.vectors import as_matrix, with_direction
from tidemark.session import run_dir

#: Vectors that one split is learned from, about; all vectors are indexed.
SAMPLE_ROWS = 8192
PARTS_PER_SPLIT = 32
#: Parts of more vectors are split.
PART_ROWS = 4096
GRAPH_NEIGHBOURS = 10
WANTED_RECALL = 0.97
BLOCK_ROWS = 4096
BLOCK_QUERIES = 16_384


def neighbour_graph(x: np.ndarray, k: int) -> np.ndarray:
    """For each row the ``k`` other rows of largest inner product."""
    out = np.zeros((len(x), k), np.int64)
    for a in range(0, len(x), 1024):
        scores = x[a:a + 1024] @ x.T
        scores[np.arange(len(scores)), np.arange(a, a + len(scores))] = -np.inf
        out[a:a + 1024] = np.argpartition(-scores, k - 1, axis=1)[:, :k]
    return out


def balanced_parts(x: np.ndarray, graph: np.ndarray, parts: int, sweeps: int = 8, slack: float = 1.05) -> np.ndarray:
    """Cut the neighbour graph into parts of nearly equal size with few edges between them.

    Starts from equal slices along the direction of most spread, then moves each row to the
    part that holds most of its neighbours, those with most to gain first, while there is room.
    """
    n = len(x)
    spread = np.linalg.svd(x - x.mean(axis=0), full_matrices=False)[2][0]
    part = np.empty(n, np.int64)
    part[np.argsort(x @ spread, kind="stable")] = np.arange(n) * parts // n
    room = int(np.ceil(slack * n / parts))
    source = np.repeat(np.arange(n), graph.shape[1])
    for _ in range(sweeps):
        ties = np.zeros((n, parts))
        np.add.at(ties, (source, part[graph.ravel()]), 1)
        np.add.at(ties, (graph.ravel(), part[source]), 1)
        wanted = np.argsort(-ties, axis=1, kind="stable")
        gain = ties.max(axis=1) - ties.mean(axis=1)
        sizes = [0] * parts
        for row in np.argsort(-gain, kind="stable").tolist():
            part[row] = next(p for p in wanted[row].tolist() if sizes[p] < room)
            sizes[part[row]] += 1
    return part


@dataclass
class Router:
    """Tells how likely each part is to hold a vector's neighbours; `probes` parts are searched."""

    weights: list[np.ndarray]
    probes: int

    def likelihood(self, x: np.ndarray) -> np.ndarray:
        w, b, v, c = self.weights
        return np.maximum(x @ w + b, 0) @ v + c


def fit_router(x: np.ndarray, wanted_recall: float = WANTED_RECALL, seed: int = 3, epochs: int = 30) -> Router:
    """Learn parts and router from sampled vectors; a fifth of them sets the number of probes."""
    random, dimensions = np.random.default_rng(seed), x.shape[1] if x.ndim == 2 else 1
    parts = min(PARTS_PER_SPLIT, len(x) // (2 * GRAPH_NEIGHBOURS))
    if parts < 2:
        return Router([np.zeros((dimensions, 1)), np.zeros(1), np.zeros((1, 1)), np.zeros(1)], 1)
    graph = neighbour_graph(x, GRAPH_NEIGHBOURS)
    part = balanced_parts(x, graph, parts)
    wanted = np.zeros((len(x), parts))
    np.add.at(wanted, (np.repeat(np.arange(len(x)), GRAPH_NEIGHBOURS), part[graph.ravel()]), 1 / GRAPH_NEIGHBOURS)
    order = random.permutation(len(x))
    held, learned = order[:len(x) // 5], order[len(x) // 5:]
    scale = np.sqrt((x**2).mean()) + 1e-12
    w = random.normal(size=(dimensions, 128)) / np.sqrt(dimensions) / scale
    weights = [w, np.zeros(128), random.normal(size=(128, parts)) * 0.05, np.zeros(parts)]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in weights]
    step = 0
    for _ in range(epochs):
        for rows in np.array_split(random.permutation(learned), max(1, len(learned) // 256)):
            step += 1
            hidden = np.maximum(x[rows] @ weights[0] + weights[1], 0)
            score = hidden @ weights[2] + weights[3]
            p = np.exp(score - score.max(axis=1, keepdims=True))
            error = (p / p.sum(axis=1, keepdims=True) - wanted[rows]) / len(rows)
            back = (error @ weights[2].T) * (hidden > 0)
            for i, slope in enumerate((x[rows].T @ back, back.sum(axis=0), hidden.T @ error, error.sum(axis=0))):
                mean, square = moments[i]
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope**2 - square)
                rate = 0.003 / (scale if i == 0 else 1)
                weights[i] -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    router = Router(weights, parts)
    at = router.likelihood(x).argmax(axis=1)
    ranks = np.argsort(np.argsort(-router.likelihood(x[held]), axis=1), axis=1)
    needed = ranks[np.arange(len(held))[:, None], at[graph[held]]]
    router.probes = int(np.quantile(needed, wanted_recall, method="higher")) + 1
    return router


def best(queries: np.ndarray, query_ids: np.ndarray, x: np.ndarray, ids: np.ndarray, k: int):
    """Row pairs (query, vector) of each query's ``k`` largest inner products, and those.

    Ties go to the smaller id; a row never finds its own id.
    """
    out = []
    for a in range(0, len(queries), 512):
        q = queries[a:a + 512]
        scores = q @ x.T
        scores[query_ids[a:a + 512, None] == ids[None, :]] = -np.inf
        last = np.partition(scores, -k, axis=1)[:, -k] if k < len(ids) else np.full(len(q), -np.inf)
        # Sums in a matrix product may differ in the last bits, so near ties are summed anew.
        row, found = np.nonzero((scores >= (last - 1e-9 * np.abs(last))[:, None]) & (scores > -np.inf) if k < len(ids) else scores > -np.inf)
        exact = (q[row] * x[found]).sum(axis=1)
        order = np.lexsort((ids[found], -exact, row))
        row, found, exact = row[order], found[order], exact[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        out.append((row[place < k] + a, found[place < k], exact[place < k]))
    return [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, int)] * 3


class Parts:
    """Vectors and queries by part; parts that are too large are split again, each by a router of its own.

    Both tables have vec_id, embedding and part, the path of routers' choices that led to a part.
    Tables are written to ``folder`` after every step, so Spark knows how large they are.
    """

    def __init__(self, vectors: DataFrame, queries: DataFrame, folder: str, enough: int) -> None:
        self.folder, self.steps, self.enough = folder, 0, enough
        self.vectors, self.queries = self.written(vectors), self.written(queries)

    def written(self, rows: DataFrame) -> DataFrame:
        self.steps += 1
        rows.write.parquet(f"{self.folder}/{self.steps}")
        return rows.sparkSession.read.parquet(f"{self.folder}/{self.steps}")

    def sizes(self, rows: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
        """Rows of each part, and the number of blocks of bounded size that they are dealt to."""
        return self.written(rows.groupBy("part").agg(F.count(F.lit(1)).alias("n")).withColumn("blocks", F.ceil(F.col("n") / block_rows)))

    def split(self, wanted_recall: float) -> bool:
        """Split every part of more than `PART_ROWS` vectors; false if there is none."""
        large = self.sizes(self.vectors).where(F.col("n") > PART_ROWS)
        if large.isEmpty():
            return False
        chance = F.xxhash64(F.lit(2), "vec_id") / F.lit(2.0**64) + 0.5
        sample = self.vectors.join(large, "part").where(chance < F.lit(SAMPLE_ROWS) / F.col("n"))

        def fit(table: pa.Table) -> pa.Table:
            table = table.sort_by("vec_id")
            return pa.table({"part": table["part"][:1], "router": [pickle.dumps(fit_router(as_matrix(table["embedding"]), wanted_recall))]})

        routers = self.written(sample.select("part", "vec_id", "embedding").groupBy("part").applyInArrow(fit, "part string, router binary"))
        self.vectors = self.written(self.moved(self.vectors, routers.withColumn("held", F.lit(None).cast("array<struct<child:int,n:bigint>>"))))
        held = self.vectors.groupBy("part").agg(F.count(F.lit(1)).alias("n")).select(
            F.regexp_replace("part", "/[^/]*$", "").alias("part"), F.substring_index("part", "/", -1).cast("int").alias("child"), "n")
        held = held.groupBy("part").agg(F.collect_list(F.struct("child", "n")).alias("held"))
        self.queries = self.written(self.moved(self.queries, routers.join(held, "part")))
        return True

    def moved(self, rows: DataFrame, routers: DataFrame) -> DataFrame:
        """Rows in the parts that their router finds likeliest: one, or as many as a search needs if
        the router comes with the sizes of its parts (``held``)."""
        sizes, enough = self.sizes(rows), self.enough

        def move(table: pa.Table, router: pa.Table) -> pa.Table:
            if not table.num_rows or not router.num_rows:
                return table.drop_columns("block")
            learned, held = pickle.loads(router["router"][0].as_py()), router["held"][0].as_py()
            likely = learned.likelihood(as_matrix(table["embedding"]))
            if held is None:
                row, part = np.arange(len(likely)), likely.argmax(axis=1)
            else:
                count = np.zeros(likely.shape[1], np.int64)
                count[[h["child"] for h in held]] = [h["n"] for h in held]
                order = np.argsort(-likely, axis=1, kind="stable")
                # Go on past the usual number of parts until they hold enough vectors.
                before = np.cumsum(count[order], axis=1) - count[order]
                row, rank = np.nonzero(((np.arange(order.shape[1]) < learned.probes) | (before < enough)) & (count[order] > 0))
                part = order[row, rank]
            out = table.drop_columns("block").take(pa.array(row))
            names = np.array([f"{table['part'][0].as_py()}/{c}" for c in range(likely.shape[1])], object)
            return out.set_column(out.schema.get_field_index("part"), "part", pa.array(names[part], pa.string()))

        dealt = rows.join(sizes, "part").select(*rows.columns, F.pmod(F.xxhash64("vec_id"), "blocks").alias("block"))
        copies = routers.join(sizes, "part").select("part", "router", "held", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("block"))
        schema = ", ".join(f"{name} {kind}" for name, kind in rows.dtypes)
        return dealt.groupBy("part", "block").cogroup(copies.groupBy("part", "block")).applyInArrow(move, schema)

    def found(self, k: int) -> DataFrame:
        """The ``k`` best vectors of each query in every block of its parts."""
        blocks, asked = self.sizes(self.vectors), self.sizes(self.queries, BLOCK_QUERIES)
        both = self.written(blocks.select("part", "blocks").join(asked.select("part", F.col("blocks").alias("query_blocks")), "part"))

        def each(count: str) -> Column:
            return F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(count) - 1))
        base = self.vectors.join(both, "part").select("part", "vec_id", "embedding", F.pmod(F.xxhash64("vec_id"), "blocks").alias("block"),
                                                      each("query_blocks").alias("query_block"))
        queries = self.queries.join(both, "part").select("part", "vec_id", "embedding", "twin", each("blocks").alias("block"),
                                                         F.pmod(F.xxhash64("vec_id"), "query_blocks").alias("query_block"))

        def search(asks: pa.Table, table: pa.Table) -> pa.Table:
            query_ids, ids = asks["vec_id"].to_numpy(), table["vec_id"].to_numpy()
            some = asks.num_rows and table.num_rows
            q, v, score = best(as_matrix(asks["embedding"]), query_ids, as_matrix(table["embedding"]), ids, k) if some else [np.zeros(0, int)] * 3
            return pa.table({"query_id": query_ids[q], "twin": asks["twin"].to_numpy()[q], "vec_id": ids[v], "score": score.astype(float)})

        keys = ["part", "block", "query_block"]
        return queries.groupBy(*keys).cogroup(base.groupBy(*keys)).applyInArrow(search, "query_id bigint, twin bigint, vec_id bigint, score double")


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, wanted_recall: float = WANTED_RECALL) -> DataFrame:
    """The ``k`` vectors of largest inner product for every row that ``is_query`` marks.

    Reads vec_id and embedding.  Returns query_id, rank (from 1), vec_id and score, nearest
    first, ties by vec_id; candidates are all vectors with a direction (see `with_direction`) and
    of the query's length except its own id, and all of them if there are at most ``k``.  Rows
    repeated with the same id and vector count once; different vectors under one id are ranked,
    and ask, each on its own.  Null ids take no part.  No usable vectors, no rows.
    """
    rows = with_direction(vectors.select("vec_id", "embedding", F.coalesce(is_query, F.lit(False)).alias("asks"))).where("vec_id is not null")
    rows = rows.withColumn("part", F.size("embedding").cast("string"))
    # Of equal vectors only those with the smallest ids can be among the k nearest; one may be the query's own.
    copies = Window.partitionBy(F.xxhash64("embedding"), F.xxhash64(F.lit(1), "embedding")).orderBy("vec_id")
    base = (rows.select("vec_id", "embedding", "part").distinct().withColumn("copy", F.row_number().over(copies))
            .where(F.col("copy") <= k + 1).drop("copy"))
    queries = rows.where("asks").select("vec_id", "embedding", "part", F.xxhash64("embedding").alias("twin")).distinct()
    parts = Parts(base, queries, run_dir(vectors.sparkSession, "nearest"), k + 1)
    levels = math.ceil(math.log(max(1, parts.vectors.count() / PART_ROWS), PARTS_PER_SPLIT / 2))
    for _ in range(levels):
        if not parts.split(wanted_recall ** (1 / levels)):
            break
    order = Window.partitionBy("query_id", "twin").orderBy(F.desc("score"), "vec_id")
    return (parts.found(k).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
