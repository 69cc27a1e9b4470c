"""Exact document lengths in tokens, and what every context limit would keep.

Documents are counted by encoded length first, so everything after works on one row per
distinct length.  Suffix sums over those rows then answer, for any limit, how many
documents are longer and how many tokens remain when each is cut to the limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import shared_dir

#: Lengths are summed in ranges of this width, and the ranges' totals are carried over, so
#: that no single task orders all lengths.
RANGE_WIDTH = 1024


def length_histogram(lengths: DataFrame, column: str = "n_tokens") -> DataFrame:
    """One row per distinct length: n_tokens, documents, tokens.  Null lengths count as 0."""
    n = F.coalesce(F.col(column).cast("bigint"), F.lit(0).cast("bigint"))
    return (lengths.select(n.alias("n_tokens")).groupBy("n_tokens").agg(F.count(F.lit(1)).alias("documents"))
            .withColumn("tokens", F.col("n_tokens") * F.col("documents")))


def context_limits(histogram: DataFrame) -> DataFrame:
    """What each context limit keeps, one row per length that occurs.

    Columns: n_tokens (the limit), documents and tokens of exactly this length,
    documents_longer (more tokens than the limit), tokens_kept (all documents cut to the
    limit), tokens_cut, and share_whole (documents that fit).  An empty histogram gives no rows.
    """
    # Read three times below; without a checkpoint documents would be encoded as often.
    shared_dir(histogram.sparkSession)
    histogram = histogram.checkpoint()
    ranged = histogram.withColumn("_range", F.floor(F.col("n_tokens") / RANGE_WIDTH))
    sums = ranged.groupBy("_range").agg(F.sum("documents").alias("_d"), F.sum("tokens").alias("_t"))
    # One row per thousand lengths that occur: small however many documents there are.
    later = Window.orderBy(F.col("_range").desc()).rowsBetween(Window.unboundedPreceding, -1)
    carried = sums.select(
        "_range", F.coalesce(F.sum("_d").over(later), F.lit(0)).alias("_d_later"),
        F.coalesce(F.sum("_t").over(later), F.lit(0)).alias("_t_later"),
        F.sum("_d").over(Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_d_all"),
        F.sum("_t").over(Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_t_all"))
    longer = Window.partitionBy("_range").orderBy(F.col("n_tokens").desc()).rowsBetween(Window.unboundedPreceding, -1)
    rows = (ranged.join(carried, "_range")
            .withColumn("documents_longer", F.coalesce(F.sum("documents").over(longer), F.lit(0)) + F.col("_d_later"))
            .withColumn("_t_longer", F.coalesce(F.sum("tokens").over(longer), F.lit(0)) + F.col("_t_later"))
            .withColumn("tokens_cut", F.col("_t_longer") - F.col("n_tokens") * F.col("documents_longer")))
    return rows.select(
        "n_tokens", "documents", "tokens", "documents_longer",
        (F.col("_t_all") - F.col("tokens_cut")).alias("tokens_kept"), "tokens_cut",
        (1 - F.col("documents_longer") / F.col("_d_all")).alias("share_whole"))


def tokens_within(limits: DataFrame, limit: int) -> DataFrame:
    """Answer for any one limit, also one that no document has: documents_longer,
    tokens_kept and tokens_cut.  One row; all null for an empty table."""
    below = F.max(F.when(F.col("n_tokens") <= limit, F.struct("n_tokens", "documents_longer", "tokens_kept", "tokens_cut")))
    all_tokens, documents = F.sum("tokens"), F.sum("documents")
    at = limits.agg(below.alias("at"), all_tokens.alias("all"), documents.alias("n"))
    longer = F.coalesce(F.col("at.documents_longer"), F.col("n"))
    step = limit - F.coalesce(F.col("at.n_tokens"), F.lit(0))
    kept = F.coalesce(F.col("at.tokens_kept"), F.lit(0)) + step * longer
    return at.select(longer.alias("documents_longer"), kept.alias("tokens_kept"), (F.col("all") - kept).alias("tokens_cut"))


def length_quantile(limits: DataFrame, share: float) -> DataFrame:
    """The smallest length that at least this share of documents does not exceed (one row)."""
    return limits.where(F.col("share_whole") >= share).agg(F.min("n_tokens").alias("n_tokens"))
