"""Connected components of a link table, and even work for very large groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every node that has a link: node, component (its smallest node).

    ``links`` has two bigint columns, the ends of a link in either order; nulls are ignored.
    Every round hangs each node under the smallest node that it or its neighbour sees, which
    halves the distance to the component's smallest node or better.  Rounds are written to the
    checkpoint folder, so a lost executor costs one round at most.
    """
    shared_dir(links.sparkSession)
    a, b = (F.col(f"`{c}`") for c in links.columns[:2])
    edges = (links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("below"))
             .distinct().checkpoint())
    before = None
    while (now := edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "below"))).first()) != before:
        before = now
        # Every node hangs under the least neighbour of the node that it hung under ...
        least = edges.groupBy("node").agg(F.min("below").alias("least"))
        up = edges.join(least.withColumnRenamed("node", "below"), "below", "left").select(
            "node", F.coalesce("least", "below").alias("below")).distinct()
        # ... and nodes that one node hangs under hang under the least of them.
        least = up.groupBy("node").agg(F.min("below").alias("least"))
        edges = (up.join(least, "node").select(F.explode(F.array("node", "below")).alias("node"), F.col("least").alias("below"))
                 .where("node != below").distinct().checkpoint())
    return edges.select("node", F.col("below").alias("component"))


def into_cells(rows: DataFrame, key: str, spread: str, size: int) -> DataFrame:
    """Split groups of over ``size`` rows into blocks, and give each pair of blocks a cell.

    Adds _block and _cell.  Rows of a small group share one cell.  In a large group each row
    appears once for every block of the group, so that any two rows meet in some cell and no
    cell holds more than about two blocks.  Rows are dealt to blocks by a hash of ``spread``.
    """
    large = (rows.groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > size)
             .select(key, F.ceil(F.col("_rows") / size).cast("int").alias("_blocks")))
    dealt = rows.join(large, key, "left").withColumn("_blocks", F.coalesce("_blocks", F.lit(1)))
    dealt = dealt.withColumn("_block", F.pmod(F.xxhash64(spread), F.col("_blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    return (dealt.withColumn("_other", other)
            .withColumn("_cell", F.least("_block", "_other") * F.col("_blocks") + F.greatest("_block", "_other"))
            .drop("_other", "_blocks"))
