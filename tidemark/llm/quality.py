"""A quality score for documents, learned from labelled ones.

The score comes from gradient-boosted trees over statistics of the whole text: which kinds
of characters it uses, how words and lines repeat, how long they are.  The trees are grown
on histograms of the statistics, from a bounded sample of labels, and kept as flat arrays, so
that a batch of documents walks down all trees at once with a few numpy steps.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents used for learning, at most; which ones depends on their ids alone.
MAX_LABELS = 20_000
REJECT_BELOW = 0.7

#: Kinds of bytes whose shares are statistics, in the order of the statistics.
BYTE_KINDS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b" ", b"\n",
              b".,;:", b"!?", b"'\"()-", b"#$%&*+/<=>@[\\]^_`{|}~", bytes(range(128, 256))]
STATISTICS = len(BYTE_KINDS) + 8
_KIND = np.zeros((256, len(BYTE_KINDS)))
for _i, _kind in enumerate(BYTE_KINDS):
    _KIND[list(_kind), _i] = 1


def text_statistics(text: str | None) -> list[float]:
    """Numbers that describe a whole text; all zero for null and empty text."""
    data = (text or "").encode()
    if not data:
        return [0.0] * STATISTICS
    shares = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ _KIND / len(data)
    words, lines = text.split(), text.split("\n")
    n = max(1, len(words))
    distinct = len(set(words))
    upper = sum(map(str.isupper, words))
    plain = sum(map(str.isalpha, words))
    return [*shares.tolist(), np.log1p(len(data)), np.log1p(len(words)), len(text) / n, distinct / n,
            upper / n, plain / n, np.log1p(len(text) / len(lines)), len(set(lines)) / len(lines)]


def statistics(text: Column | str) -> Column:
    """`text_statistics` of a text column as ``array<double>``."""
    @F.arrow_udf("array<double>")
    def measured(texts: pa.Array) -> pa.Array:
        return pa.array([text_statistics(t.as_py()) for t in texts], pa.list_(pa.float64()))
    return measured(text)


@dataclass
class Trees:
    """Complete binary trees of one depth as arrays: a row per tree."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        total = np.full(len(x), self.base)
        trees = np.arange(len(self.feature))
        depth = int(np.log2(self.leaf.shape[1])) if len(trees) else 0
        for rows in range(0, len(x), 4096):
            part = x[rows:rows + 4096]
            node = np.zeros((len(part), len(trees)), np.int64)
            each = np.arange(len(part))[:, None]
            for _ in range(depth):
                right = part[each, self.feature[trees, node]] > self.threshold[trees, node]
                node = 2 * node + 1 + right
            total[rows:rows + 4096] += self.leaf[trees, node - (2**depth - 1)].sum(axis=1)
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray, rounds: int = 60, depth: int = 4, rate: float = 0.2,
              bins: int = 64, smoothing: float = 1.0) -> Trees:
    """Boost trees for the log-odds of ``y`` (0 or 1); each split is the best histogram border.

    Without any rows the score is 1 everywhere, as nothing speaks against a document.
    """
    if not len(y):
        return Trees(np.zeros((0, 1), int), np.zeros((0, 1)), np.zeros((0, 1)), np.inf)
    rate_of_ones = (y.sum() + 1) / (len(y) + 2)
    base = float(np.log(rate_of_ones / (1 - rate_of_ones)))
    borders = np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], axis=0)
    binned = np.stack([np.searchsorted(borders[:, f], x[:, f]) for f in range(x.shape[1])], axis=1)
    columns = np.arange(x.shape[1]) * bins
    inner, total = 2**depth - 1, np.full(len(y), base)
    feature, threshold = np.zeros((rounds, inner), int), np.full((rounds, inner), np.inf)
    leaf = np.zeros((rounds, inner + 1))
    for tree in range(rounds):
        p = 1 / (1 + np.exp(-total))
        slope, bend = y - p, p * (1 - p)
        node = np.zeros(len(y), int)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            place = ((node - first)[:, None] * x.shape[1] * bins + columns + binned).ravel()
            shape = (width, x.shape[1], bins)
            g, h = (np.bincount(place, np.repeat(w, x.shape[1]), width * x.shape[1] * bins).reshape(shape).cumsum(axis=2) for w in (slope, bend))
            g_all, h_all = g[..., -1:], h[..., -1:]
            gain = (g**2 / (h + smoothing) + (g_all - g)**2 / (h_all - h + smoothing) - g_all**2 / (h_all + smoothing))[..., :-1]
            best = gain.reshape(width, -1).argmax(axis=1)
            f, b = np.divmod(best, bins - 1)
            useful = gain.reshape(width, -1)[np.arange(width), best] > 1e-6
            feature[tree, first:first + width] = f
            threshold[tree, first:first + width] = np.where(useful, borders[b, f], np.inf)
            at = node - first
            node = 2 * node + 1 + (x[np.arange(len(y)), f[at]] > threshold[tree, node])
        at = node - inner
        leaf[tree] = rate * np.bincount(at, slope, inner + 1) / (np.bincount(at, bend, inner + 1) + smoothing)
        total += leaf[tree, at]
    return Trees(feature, threshold, leaf, base)


def in_training(doc_id: Column | str) -> Column:
    """Whether a document's label may be learned from; a fixed quarter of ids is held out."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % 4 != 2


def learn_quality(docs: DataFrame, labels: DataFrame, max_labels: int = MAX_LABELS) -> Trees:
    """Learn from documents (doc_id, text) and labels (doc_id, quality 0 or 1).

    Uses at most ``max_labels`` labels, those whose ids have the smallest hashes, and none of
    the held-out quarter.  Null ids and other label values are ignored.
    """
    chosen = (labels.where(F.col("quality").isin(0, 1) & in_training("doc_id"))
              .select(F.col("doc_id").alias("_id"), F.col("quality").cast("double").alias("_label"))
              .orderBy(F.xxhash64("_id"), "_id", "_label").limit(max_labels))
    # The sample has a fixed bound, so each task can hold it.
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_id"))
            .select(statistics("text").alias("x"), "_label").toArrow())
    x = rows["x"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, STATISTICS)
    return fit_trees(x, rows["_label"].to_numpy())


def quality_score(text: Column | str, trees: Trees) -> Column:
    """Score of a text column, 0 to 1; higher means label 1 is likelier."""
    @F.arrow_udf("double")
    def score(rows: pa.Array) -> pa.Array:
        x = rows.flatten().to_numpy(zero_copy_only=False)
        return pa.array(trees.score(x.reshape(-1, STATISTICS)))
    return score(statistics(text))
