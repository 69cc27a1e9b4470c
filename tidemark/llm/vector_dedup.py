"""Near-duplicate vectors by spherical-cap filters.

Many fixed directions cover the sphere, and each vector belongs to every direction that its
inner product exceeds a threshold with.  Vectors at a small angle share a direction almost
surely, others rarely, so only vectors that share one are compared, exactly.

A direction joins one code word from each of two small codes, one for either half of the
(rotated) coordinates.  A vector's inner products with all words of both codes then give its
directions without visiting them all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components, into_cells
from tidemark.llm.vectors import as_matrix, usable_vectors

MIN_COSINE = 0.98
#: Directions that a vector belongs to, on average.
DIRECTIONS_EACH = 32
#: Codes that the directions come from.
CODES = 8
#: Vectors that a direction should gather, on average; more directions are used for more vectors.
DIRECTION_ROWS = 1024
CELL_ROWS = 2048
#: Rows compared at once with all others of a cell, to hold few numbers in memory.
TILE = 256


class ProductCode:
    """Directions made of two code words each, one for either half of the rotated coordinates."""

    def __init__(self, dimensions: int, share: float, each: float, random: np.random.Generator):
        self.words = int(np.ceil(np.sqrt(each / share)))
        self.rotation = np.linalg.qr(random.normal(size=(dimensions, dimensions)))[0]
        self.half = (dimensions + 1) // 2
        self.codes = []
        for size in (self.half, dimensions - self.half):
            code = random.normal(size=(self.words, size))
            self.codes.append(code / np.maximum(np.linalg.norm(code, axis=1, keepdims=True), 1e-9) / np.sqrt(2))
        # The threshold is what that share of directions exceeds for vectors spread evenly.
        probe = random.normal(size=(2000, dimensions))
        left, right = self._products(probe / np.linalg.norm(probe, axis=1, keepdims=True))
        pick = random.integers(0, self.words, (2, 2000, 500))
        rows = np.arange(2000)[:, None]
        self.threshold = np.quantile(left[rows, pick[0]] + right[rows, pick[1]], 1 - share)

    def _products(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        turned = units @ self.rotation
        return turned[:, :self.half] @ self.codes[0].T, turned[:, self.half:] @ self.codes[1].T

    def directions(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All (row, direction) pairs beyond the threshold."""
        left, right = self._products(units)
        # Only words that the best partner could lift over the threshold are followed up.
        row, word = np.nonzero(left + right.max(axis=1, keepdims=True) > self.threshold)
        entry, partner = np.nonzero(right[row] > (self.threshold - left[row, word])[:, None])
        return row[entry], word[entry] * self.words + partner


class CapFilters:
    """The directions for vectors of one length, the same wherever they are built.

    Several codes with rotations of their own leave far fewer vectors without a shared
    direction than one code with as many directions.
    """

    def __init__(self, dimensions: int, vectors: int, each: int = DIRECTIONS_EACH, codes: int = CODES, seed: int = 7):
        random = np.random.default_rng(seed)
        share = min(1 / 64, DIRECTION_ROWS / max(1, vectors))
        self.codes = [ProductCode(dimensions, share, each / codes, random) for _ in range(codes)]

    def directions(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All (row, direction) pairs beyond the thresholds, by row and direction."""
        found = [code.directions(units) for code in self.codes]
        row = np.concatenate([r for r, _ in found])
        direction = np.concatenate([d + i * self.codes[i].words**2 for i, (_, d) in enumerate(found)])
        order = np.lexsort((direction, row))
        return row[order], direction[order]


def count_links(units: np.ndarray, copies: np.ndarray, block: np.ndarray, direction: int,
                directions: list[np.ndarray], min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Links that fall to one direction: for each vector their number, and its group's first row.

    A link falls to the smallest direction that both vectors share, so it counts once however
    many they share.  Where the rows come from two blocks, only links between the blocks count.
    """
    close = np.empty((len(units), len(units)), bool)
    tiles = [slice(i, i + TILE) for i in range(0, len(units), TILE)]
    for tile in tiles:
        close[tile] = units[tile] @ units.T >= min_cosine
    np.fill_diagonal(close, False)
    if block.min() != block.max():
        for tile in tiles:
            close[tile] &= block[tile, None] != block[None, :]
    links, first = np.zeros(len(units), np.int64), np.arange(len(units))
    rows = np.flatnonzero(close.any(axis=1))
    if not len(rows):
        return links, first
    close = close[np.ix_(rows, rows)]
    tiles = [slice(i, i + TILE) for i in range(0, len(rows), TILE)]
    earlier = [directions[r][directions[r] < direction] for r in rows]
    if any(map(len, earlier)):
        names, column = np.unique(np.concatenate(earlier), return_inverse=True)
        holder = np.repeat(np.arange(len(rows)), list(map(len, earlier)))
        for start in range(0, len(names), TILE):
            member, some = np.zeros((len(rows), TILE), np.float32), (column >= start) & (column < start + TILE)
            member[holder[some], column[some] - start] = 1
            for tile in tiles:
                close[tile] &= member[tile] @ member.T == 0
    for tile in tiles:
        links[rows[tile]] = close[tile] @ copies[rows]
    group = np.arange(len(rows))
    while True:
        lower = np.minimum(group, np.concatenate([np.where(close[tile], group, len(rows)).min(axis=1) for tile in tiles]))
        if (lower == group).all():
            break
        group = lower
    first[rows] = rows[group]
    return links, first


def near_duplicate_vectors(rows: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Link vectors of the same label whose cosine, in double precision, is at least ``min_cosine``.

    Reads vec_id, embedding and label.  Returns one row per input row: vec_id, n_links (other
    vectors linked directly) and component_id (smallest vec_id reachable through links).
    Unusable vectors (see `usable_vectors`) and null labels link with nothing; rows repeated
    under one vec_id count as vectors of their own.  An empty table gives no rows.
    """
    ids = rows.select("vec_id", "label", "embedding")
    # Equal vectors are compared once, with their number as weight.
    same = [F.xxhash64("embedding").alias("_h1"), F.xxhash64(F.lit(1), "embedding").alias("_h2")]
    usable = usable_vectors(ids).where(F.col("label").isNotNull()).select("*", *same)
    classes = usable.groupBy("label", "_h1", "_h2").agg(
        F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"), F.min_by("embedding", "vec_id").alias("embedding")).checkpoint()
    size = classes.agg(F.max(F.size("embedding")), F.count(F.lit(1))).first()
    filters = CapFilters(size[0] or 1, size[1])

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            units = as_matrix(batch["embedding"])
            units /= np.linalg.norm(units, axis=1, keepdims=True)
            row, direction = filters.directions(units)
            ends = np.searchsorted(row, np.arange(len(units) + 1))
            own = pa.array([direction[a:b].astype("<i4").tobytes() for a, b in zip(ends, ends[1:])], pa.binary())
            out = batch.select(["label", "node", "copies", "embedding"]).take(pa.array(row))
            yield pa.RecordBatch.from_arrays([*out.columns, pa.array(direction.astype(np.int32)), own.take(pa.array(row))],
                                             names=["label", "node", "copies", "embedding", "direction", "directions"])

    kind = dict(classes.dtypes)
    entries = classes.select("label", "node", "copies", "embedding").mapInArrow(
        listed, f"label {kind['label']}, node bigint, copies bigint, embedding {kind['embedding']}, direction int, directions binary")
    cells = into_cells(entries.withColumn("_bucket", F.xxhash64("label", "direction")), "_bucket", "node", CELL_ROWS)

    def compare(table: pa.Table) -> pa.Table:
        units = as_matrix(table["embedding"])
        units /= np.linalg.norm(units, axis=1, keepdims=True)
        node = table["node"].to_numpy()
        links, first = count_links(units, table["copies"].to_numpy(), table["_block"].to_numpy(), table["direction"][0].as_py(),
                                   [np.frombuffer(d.as_py(), "<i4") for d in table["directions"]], min_cosine)
        found = np.flatnonzero(links)
        return pa.table({"node": node[found], "links": links[found], "first": node[first[found]]})

    found = (cells.groupBy("label", "direction", "_cell").applyInArrow(compare, "node bigint, links bigint, first bigint").checkpoint())
    groups = connected_components(found.select("node", "first"))
    named = (classes.join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
             .join(groups, "node", "left")
             .select("label", "_h1", "_h2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "node").alias("component_id")))
    return (ids.select("vec_id", "label", *same).join(named, ["label", "_h1", "_h2"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")))
